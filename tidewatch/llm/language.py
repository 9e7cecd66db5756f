"""Language of documents, by averaged vectors of character n-grams and a linear softmax."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tidewatch.llm.corpus import ArrowSink, arrow_rows, free_name
from tidewatch.llm.subwords import SubwordModel, fit, sample_labelled

BITS = 12
#: Texts of each language that the model is fitted on; a language with fewer gives all it has.
TEXTS_PER_LANGUAGE = 1500
UNDETERMINED = "und"

#: Letters, and a few numbers like fractions.
_LETTER = re.compile(r"[^\W\d_]")

#: Share of the right answers whose confidence is too low to tell what is usual.
ODD = 0.005


def plain(chances: np.ndarray, sharpness: float) -> np.ndarray:
    """Probabilities as they were before they were sharpened: these still tell strange texts from known ones."""
    powers = chances ** (1 / sharpness)
    return powers / powers.sum(-1, keepdims=True)


@dataclass
class LanguageModel:
    """A fitted classifier and the plain confidence below which its answer is rejected."""

    model: SubwordModel | None
    least: float

    def identify(self, text: str | None) -> tuple[str, float, bool]:
        """Language, confidence from 0 to 1, and whether to trust it; ``und`` for a text without letters."""
        if self.model is None or not text or not any(m[0].isalpha() for m in _LETTER.finditer(text)):
            return UNDETERMINED, 0.0, False
        chances = self.model.probabilities(text)
        best = int(chances.argmax())
        return self.model.classes[best], float(chances[best]), bool(plain(chances, self.model.sharpness).max() >= self.least)


def train_language_model(texts: DataFrame, per_language: int = TEXTS_PER_LANGUAGE) -> LanguageModel:
    """Fit on ``texts`` (``doc_id``, ``text``, ``label``); a fifth of the sample calibrates and is not fitted on.

    There, the probabilities are sharpened or softened until they are as often right as they say. A text in an unknown
    language is a little like each known one. An answer is rejected if its plain confidence is under half of what
    all right answers but :data:`ODD` of them reach, so that texts in two known languages stay. Without
    labelled texts, every answer is ``und``.
    """
    sample = sample_labelled(texts, texts.select("doc_id", "label"), per_language, BITS)
    if not len(sample.labels):
        return LanguageModel(None, 1.0)
    train, rest = sample.split()
    if len(rest) < 5:
        train = rest = np.arange(len(sample.labels))
    model = fit(sample.bags, train, sample.labels, sample.classes, BITS, epochs=15)
    chosen = np.arange(len(rest)), sample.labels[rest]

    def probabilities() -> np.ndarray:
        return np.array([model.of_bag(sample.bags.dense([k])[0]) for k in rest])

    def loss(sharpness: float) -> float:
        model.sharpness = sharpness
        return float(-np.log(np.maximum(probabilities()[chosen], 1e-12)).mean())

    model.sharpness = min((0.5, 0.7, 1.0, 1.4, 2.0, 2.8, 4.0), key=loss)
    chances = probabilities()
    right = chances.argmax(1) == sample.labels[rest]
    usual = plain(chances[right], model.sharpness).max(1)
    return LanguageModel(model, float(np.quantile(usual, ODD)) / 2 if len(usual) else 1.0)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` with ``lang_pred``, ``lang_score`` and ``lang_accepted``, from the whole ``text`` alone.

    All rows and columns stay. Null texts and texts without a letter are ``und`` with score 0, not accepted.
    """
    columns = docs.columns
    added = [free_name(docs, n) for n in ("lang_pred", "lang_score", "lang_accepted")]
    schema = pa.schema(zip(added, (pa.string(), pa.float64(), pa.bool_()), strict=True))

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = ArrowSink(schema)
            for text, in arrow_rows(iter([batch]), "text"):
                out.add(*model.identify(text))
            yield pa.RecordBatch.from_arrays([*batch.columns, *out.take().columns], names=[*columns, *added])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    return docs.mapInArrow(identify, f"{fields}, `{added[0]}` string, `{added[1]}` double, `{added[2]}` boolean")
