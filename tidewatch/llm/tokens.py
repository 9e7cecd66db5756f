"""Token ids of texts, by a vocabulary file of the ``tokenizers`` library."""

from __future__ import annotations

import os
import re
from functools import lru_cache

import numpy as np

END_ID = 1
#: Little-endian unsigned 32-bit ids, as they are written and checksummed.
ID = np.dtype("<u4")
END = np.array([END_ID], ID).tobytes()


def vocabulary_file(folder: str | None = None) -> str:
    """The word-level BPE vocabulary in ``folder``, which defaults to the folder TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


class _Remembered(dict):
    """Results by word. At ``limit`` entries it starts afresh, so its memory is bounded."""

    def __init__(self, compute, limit: int):
        super().__init__()
        self.compute, self.limit = compute, limit

    def __missing__(self, word: str) -> bytes:
        if len(self) >= self.limit:
            self.clear()
        value = self[word] = self.compute(word)
        return value


class WordEncoder:
    """Encodes texts to the same ids as the library's own ``encode``, several times faster.

    The vocabulary drops white space, and no token crosses it: each word is encoded alone and its
    ids are remembered. Words of ASCII and Latin-1 letters are cut where the vocabulary's own split
    pattern cuts them and go straight to its BPE model; any other word goes through the library whole.
    """

    #: The vocabulary's split pattern, over lower-cased ASCII and Latin-1 letters.
    PIECES = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-zß-öø-ÿ]+|[0-9]|[!-/:-@\[-`{-~]+")
    #: Other characters, and what may begin a special token.
    OTHER = re.compile(r"[^!-~À-ÖØ-öø-ÿ]|<\|")

    def __init__(self, path: str, words: int = 300_000, pieces: int = 600_000):
        from tokenizers import Tokenizer, pre_tokenizers

        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        byte_level = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        letters = [chr(c) for c in range(0xDF, 0x100) if c != 0xF7]
        self.bytes_of = {ord(c): byte_level.pre_tokenize_str(c)[0][0] for c in letters}
        self.pieces = _Remembered(self._piece, pieces)
        self.words = _Remembered(self._word, words)

    def _piece(self, piece: str) -> bytes:
        text = piece if piece.isascii() else piece.translate(self.bytes_of)
        return np.array([t.id for t in self.model.tokenize(text)], ID).tobytes()

    def _word(self, word: str) -> bytes:
        if self.OTHER.search(word):
            return np.array(self.tokenizer.encode(word, add_special_tokens=False).ids, ID).tobytes()
        return b"".join(map(self.pieces.__getitem__, self.PIECES.findall(word.lower())))

    def encode(self, text: str | None) -> bytes:
        """The text's ids as bytes of little-endian 32-bit integers; none for a null text."""
        if not text:
            return b""
        for space in "\n\t\r":
            text = text.replace(space, " ")
        return b"".join(map(self.words.__getitem__, text.split(" ")))


@lru_cache(maxsize=1)
def encoder(path: str) -> WordEncoder:
    """One encoder per Python worker, so that what it remembers serves all tasks of that worker."""
    return WordEncoder(path)
