"""Toxicity of documents, by averaged vectors of character n-grams and a linear softmax."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tidewatch.llm.corpus import ArrowSink, arrow_rows, free_name
from tidewatch.llm.subwords import SubwordModel, fit, sample_labelled

BITS = 13
SIZES = (3, 4, 5)
#: Labelled texts of each class that the model is fitted on; a class with fewer gives all it has.
TEXTS_PER_CLASS = 2000


def train_toxicity_model(texts: DataFrame, labels: DataFrame, per_class: int = TEXTS_PER_CLASS) -> SubwordModel | None:
    """Fit on ``texts`` (``doc_id``, ``text``) by ``labels`` (``doc_id``, ``label`` 1 if toxic, else 0).

    Gives None unless both labels occur.

    A few words make a text toxic, so n-grams weigh more the fewer texts have them. Four fifths of the
    sample are fitted on; on the rest, the score is moved so that 0.5 parts the classes best (by F1).
    """
    sample = sample_labelled(texts, labels, per_class, BITS, SIZES)
    if len(sample.classes) < 2:
        return None
    train, rest = sample.split()
    seen = sample.bags.texts_with(train)
    rarity = np.log((1 + len(train)) / (1 + seen)) ** 2
    model = fit(sample.bags, train, sample.labels, sample.classes, BITS, SIZES, dims=8, epochs=20, rate=0.1,
                weights=rarity)
    toxic = sample.labels[rest] == 1
    if toxic.any() and not toxic.all():
        chances = np.clip([model.of_bag(sample.bags.dense([k])[0])[1] for k in rest], 1e-12, 1 - 1e-12)
        odds = np.log(chances / (1 - chances))
        # A text stands for all that its class's share left out.
        count = 1 / sample.shares[sample.labels[rest]]
        order = np.argsort(-odds)
        hits, taken = np.cumsum((count * toxic)[order]), np.cumsum(count[order])
        best = int(np.argmax(2 * hits / (taken + hits[-1])))
        after = odds[order[best + 1]] if best + 1 < len(order) else odds[order[best]] - 1
        model.bias[1] -= (odds[order[best]] + after) / 2
    return model


def score_toxicity(docs: DataFrame, model: SubwordModel | None) -> DataFrame:
    """``docs`` with ``toxicity``, from 0 to 1, of the whole ``text`` alone.

    All rows and columns stay. A null or empty text has the score of a text without n-grams; without a
    model all scores are 0.
    """
    columns, added = docs.columns, free_name(docs, "toxicity")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = ArrowSink(pa.schema([(added, pa.float64())]))
            for text, in arrow_rows(iter([batch]), "text"):
                out.add(float(model.probabilities(text or "")[1]) if model else 0.0)
            yield pa.RecordBatch.from_arrays([*batch.columns, *out.take().columns], names=[*columns, added])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    return docs.mapInArrow(score, f"{fields}, `{added}` double")
