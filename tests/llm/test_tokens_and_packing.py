"""Token ids, packing and token files against the tokenizers library and exact round trips."""

import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from tidewatch.llm.packing import pack_documents, plan_sequences
from tidewatch.llm.token_planes import from_planes, read_token_planes, to_planes, write_token_planes
from tidewatch.llm.tokens import WordEncoder


def _ids(tokenizer, text):
    return np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [1], "<u4").tobytes()


@pytest.mark.parametrize("text", [
    "It's they'LL 1234 a-b...c", "Ärger über Straßen, café", "İstanbul ΣΑΣ ﬁ x²", "tab\there\x0bvertical\x1cfile",
    "<|endoftext|> and <|x|>", "é ́", "日本語 text", " ", "a" * 500, " nbsp ", "'s 't's"])
def test_encoder_equals_library(vocabulary, text):
    encoder = WordEncoder(vocabulary, words=3, pieces=3)
    want = Tokenizer.from_file(vocabulary).encode(text, add_special_tokens=False).ids
    assert np.frombuffer(encoder.encode(text), "<u4").tolist() == want


def test_plan_fills_gaps_exactly_and_uses_every_piece():
    counts = np.zeros(101, np.int64)
    counts[[60, 40, 25, 15, 10, 7]] = [5, 3, 4, 9, 2, 1]
    plan = plan_sequences(counts)
    used = np.zeros(101, np.int64)
    for lengths, times in plan:
        assert sum(n * k for n, k in lengths.items()) <= 100
        for n, k in lengths.items():
            used[n] += k * times
    assert used.tolist() == counts.tolist()
    total = int((counts * np.arange(101)).sum())
    assert sum(times for _, times in plan) == -(-total // 100)


def test_random_plans_stay_near_the_bound():
    random = np.random.default_rng(1)
    for _ in range(5):
        counts = np.bincount(random.integers(1, 513, 3000), minlength=513)
        total = int((counts * np.arange(513)).sum())
        assert sum(times for _, times in plan_sequences(counts)) <= -(-total // 512) * 1.02


def test_packed_pieces_give_the_documents_back(odd_documents, vocabulary):
    capacity = 512
    rows = pack_documents(odd_documents, vocabulary, capacity, with_ids=True).collect()
    tokenizer = Tokenizer.from_file(vocabulary)
    documents = odd_documents.select("doc_id", "text").collect()
    whole = sorted(_ids(tokenizer, d["text"]) for d in documents if d["doc_id"] in (1, 9))
    pieces = [b"".join(r["ids"] for r in sorted((r for r in rows if r["doc_id"] == k), key=lambda r: r["piece"])) for k in (1, 9)]
    assert sorted(pieces) == whole
    assert sum(r["length"] for r in rows) == sum(len(_ids(tokenizer, d["text"])) // 4 for d in documents)
    sequences = {}
    for r in rows:
        assert zlib.crc32(r["ids"]) == r["ids_crc32"] and len(r["ids"]) == 4 * r["length"]
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= capacity


def test_packing_nothing(no_documents, vocabulary):
    assert pack_documents(no_documents, vocabulary).count() == 0


@pytest.mark.parametrize("ids", [[], [0], [1], [49_407] * 9, list(range(1000)), [2**31 + 5, 3]])
def test_planes_round_trip(ids):
    given = np.array(ids, "<u4")
    assert from_planes(len(given), *to_planes(given, block=64), block=64).tolist() == ids


def test_token_files_round_trip(spark, odd_documents, no_documents, vocabulary, tmp_path):
    path, tokenizer = str(tmp_path / "tokens"), Tokenizer.from_file(vocabulary)
    write_token_planes(odd_documents, vocabulary, path, block=1000, shard=500)
    rows = read_token_planes(spark, path, block=1000, with_ids=True).orderBy("start").collect()
    order = sorted(odd_documents.collect(), key=lambda d: (d["doc_id"] is not None, d["doc_id"] or 0, d["text"] is not None, d["text"] or ""))
    start = 0
    for row, document in zip(rows, order, strict=True):
        ids = _ids(tokenizer, document["text"])
        assert (row["doc_id"], row["start"], row["n_tokens"], row["ids"]) == (document["doc_id"], start, len(ids) // 4, ids)
        assert row["ids_crc32"] == zlib.crc32(ids)
        start += len(ids) // 4
    write_token_planes(no_documents, vocabulary, path + "-none")
    assert read_token_planes(spark, path + "-none").count() == 0
