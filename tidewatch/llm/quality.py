"""Quality rules whose limits come from the documents themselves, by language and source."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewatch.llm.corpus import ArrowSink, arrow_rows, kept_table

SYMBOLS = "#*$%&|<>"
COUNTS = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words")

MIN_WORDS = 50
MAX_REPEATED = 0.5
#: A group's quantiles are taken as if it had so many further documents that are like its whole language's,
#: and a language's as if it had as many like all documents. So small groups lean on larger ones, without a step.
LENT_ROWS = 50
#: Size of the quantile sketches: about 0.3 % error in rank.
SKETCH_SIZE = 1000


@dataclass(frozen=True)
class Measure:
    """A number per document, and how far from its group's others it may lie.

    The usual range runs between two quantiles. A value may lie beyond it by ``reach`` times its width, or by
    ``least_room`` where the range is narrow, so that rare slips don't count.
    """

    name: str
    value: Column
    quantiles: tuple[float, float]
    reach: float
    least_room: float
    only_high: bool = False


def measures() -> list[Measure]:
    """Two measures with values on both sides of a middle, and two shares that are 0 for most documents.

    Quartiles say nothing about the latter, so their limits come from the highest hundredth.
    """
    words, lines = (F.greatest(F.col(c), F.lit(1)) for c in ("n_words", "n_lines"))
    middle, tail = (0.25, 0.75), (0.5, 0.99)
    return [Measure("word_length", F.col("word_chars") / words, middle, 3.0, 1.5),
            Measure("symbol_share", F.col("n_symbols") / words, middle, 3.0, 0.15),
            Measure("dup_line_share", F.col("n_dup_lines") / lines, tail, 1.0, 0.2, only_high=True),
            Measure("repeat_share", F.col("n_repeat_words") / words, tail, 1.0, 0.15, only_high=True)]


def repeated_words(words: list[bytes], window: int = 3) -> int:
    """How many words lie in runs of ``window`` words that occur more than once."""
    if len(words) <= window:
        return 0
    numbers: dict[bytes, int] = {}
    ids = np.array([numbers.setdefault(w, len(numbers)) for w in words], np.int64)
    runs = ids[:-2] if window == 3 else ids[:len(ids) - window + 1]
    for k in range(1, window):
        # Renumbering keeps the combined numbers small, so that different runs never meet.
        runs = np.unique(runs * len(numbers) + ids[k:k + len(runs)], return_inverse=True)[1]
    again = np.flatnonzero(np.bincount(runs)[runs] > 1)
    covered = np.zeros(len(words), bool)
    for k in range(window):
        covered[again + k] = True
    return int(covered.sum())


def text_counts(text: str | None) -> tuple[int, ...]:
    """The numbers of :data:`COUNTS` for a whole text; all 0 for a null one.

    Words are parted by ASCII white space. ``n_lines`` are lines with a word, and ``n_dup_lines`` those among them
    that equal an earlier line.
    """
    if not text:
        return (0,) * len(COUNTS)
    words = text.encode("utf-8", "surrogatepass").split()
    chars = len(text) - sum(map(text.count, " \t\n\v\f\r"))
    lines = Counter(line for line in text.split("\n") if line.strip(" \t\v\f\r"))
    n_lines = sum(lines.values())
    return len(words), chars, sum(map(text.count, SYMBOLS)), n_lines, n_lines - len(lines), repeated_words(words)


def count_texts(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``lang`` and ``source`` of ``docs`` with the counts of each whole ``text``."""
    schema = pa.schema([("doc_id", pa.int64()), ("lang", pa.string()), ("source", pa.string()),
                        *((c, pa.int64()) for c in COUNTS)])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out = ArrowSink(schema)
        for doc_id, lang, source, text in arrow_rows(batches, "doc_id", "lang", "source", "text"):
            out.add(doc_id, lang, source, *text_counts(text))
        yield out.take()

    return docs.select("doc_id", "lang", "source", "text").mapInArrow(
        count, "doc_id long, lang string, source string, " + ", ".join(f"{c} long" for c in COUNTS))


def group_limits(counts: DataFrame, lent_rows: int = LENT_ROWS) -> DataFrame:
    """For each ``lang`` and ``source``, the lowest and highest accepted value of every measure.

    Each group has one quantile sketch a measure. Sketches merge, so those of a language and of all documents
    come from the groups' sketches without reading the documents again. The quantiles of the three levels are
    averaged, weighted by their rows and ``lent_rows``.
    """
    every = measures()
    groups = counts.groupBy("lang", "source").agg(
        F.count(F.lit(1)).alias("rows"), *(F.kll_sketch_agg_double(m.value, SKETCH_SIZE).alias(m.name) for m in every))
    groups = kept_table(groups, "quality-sketches")
    merged = [F.sum("rows").alias("rows"), *(F.kll_merge_agg_double(m.name, SKETCH_SIZE).alias(m.name) for m in every)]

    def quantiles(sketches: DataFrame, *names: str) -> DataFrame:
        found = [F.kll_sketch_get_quantile_double(m.name, F.lit(q)) for m in every for q in m.quantiles]
        keys = [c for c in ("lang", "source") if c in sketches.columns]
        return sketches.select(*keys, "rows", F.array(*found)).toDF(*names)

    def lean(own: str, rows: str, on: Column) -> Column:
        return F.zip_with(own, on, lambda a, b: (a * F.col(rows) + b * lent_rows) / (F.col(rows) + lent_rows))

    own = quantiles(groups, "lang", "source", "rows", "own")
    by_lang = quantiles(groups.groupBy("lang").agg(*merged), "_lang", "lang_rows", "of_lang")
    overall = quantiles(groups.agg(*merged), "all_rows", "of_all")
    by_lang = by_lang.crossJoin(overall).withColumn("of_lang", lean("of_lang", "lang_rows", F.col("of_all")))
    leaning = own.join(by_lang, own["lang"].eqNullSafe(by_lang["_lang"])).withColumn("at", lean("own", "rows", F.col("of_lang")))
    limits = []
    for k, m in enumerate(every):
        low, high = F.col("at")[2 * k], F.col("at")[2 * k + 1]
        room = F.greatest(m.reach * (high - low), F.lit(m.least_room))
        least = F.lit(0.0) if m.only_high else low - room
        limits.append(F.struct(least.alias("low"), (high + room).alias("high")).alias(m.name))
    return leaning.select("lang", "source", F.struct(*limits).alias("limits"))


def judge_quality(docs: DataFrame, min_words: int = MIN_WORDS, max_repeated: float = MAX_REPEATED) -> DataFrame:
    """Counts of every document, ``base_failed``, ``kept``, and in ``unusual`` the measures that speak against it.

    Too few words or too many repeated ones fail a document at once. The others set the limits of their
    language and source, and those outside them are not kept. Null texts have no words; a null language or
    source is a group. Rows may repeat.
    """
    counts = kept_table(count_texts(docs), "text-counts")
    failed = (F.col("n_words") < min_words) | (F.col("n_repeat_words") > F.col("n_words") * max_repeated)
    limits = group_limits(counts.where(~failed)).toDF("_lang", "_source", "limits")
    joined = counts.join(limits, counts["lang"].eqNullSafe(limits["_lang"])
                         & counts["source"].eqNullSafe(limits["_source"]), "left")
    outside = [F.when(~m.value.between(F.col("limits")[m.name]["low"], F.col("limits")[m.name]["high"]), m.name)
               for m in measures()]
    unusual = F.array_compact(F.array(*outside))
    return joined.select(*counts.columns, failed.alias("base_failed"),
                         (~failed & (F.size(unusual) == 0)).alias("kept"), unusual.alias("unusual"))
