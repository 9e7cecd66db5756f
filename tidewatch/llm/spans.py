"""Removing passages that repeat across documents, by hashes of runs of consecutive sentences.

Long sentences are cut at their commas, and what is still long at places that its own words choose. So the copies
of a passage are cut alike inside, wherever it begins and ends, and any long one holds whole runs.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewatch.llm.corpus import WORD, ArrowSink, arrow_rows, free_name, kept_table

#: Sentences in a run.
RUN_SENTENCES = 2
#: A repeated passage shorter than this stays: short phrases are common property.
MIN_WORDS = 25
#: A sentence of more words is cut, so that passages within it can be found.
LONG_SENTENCE = 12
#: The places of a run that occurs more often are compared with its first one in several tasks.
PLACES_PER_TASK = 100_000

_SENTENCE_END = re.compile(r"[.!?…]+[\"')\]»”’]*\s+|\s*\n\s*|[。！？]+")
_CLAUSE_END = re.compile(r"[,;:|]\s+")
_WORD = re.compile(WORD)


def cuts_within(words: list[bytes]) -> list[int]:
    """Which words of a long clause begin a new piece: about every fifth.

    A word does so if its hash is less than those of the two words on either side. Where none is for
    ``LONG_SENTENCE`` words, as in a repeated word, the clause is cut after as many.
    """
    hashes = [xxhash.xxh32_intdigest(w) for w in words]
    cuts, last = [], 0
    for at, (a, b, own, c, d) in enumerate(zip(hashes, hashes[1:], hashes[2:], hashes[3:], hashes[4:], strict=False), 2):
        if (own < a and own < b and own <= c and own <= d) or at - last == LONG_SENTENCE:
            cuts.append(at)
            last = at
    return cuts


def sentences(text: str) -> tuple[list[int], list[list[bytes]]]:
    """Ends of a text's sentences, or pieces of long ones, with the white space after them, and the words of each."""
    ends, words, at = [], [], 0

    def add(start: int, end: int) -> None:
        own = text[start:end].encode("utf-8", "surrogatepass").split()
        if not own and ends:
            ends[-1] = end
            return
        cuts = cuts_within(own) if len(own) > LONG_SENTENCE else []
        if cuts:
            begins = [m.start() for m in _WORD.finditer(text, start, end)]
            ends.extend(begins[cut] for cut in cuts)
        ends.append(end)
        words.extend(own[a:b] for a, b in zip([0, *cuts], [*cuts, len(own)], strict=True))

    for end in [*(m.end() for m in _SENTENCE_END.finditer(text)), len(text)]:
        if end > at:
            if text.count(" ", at, end) > LONG_SENTENCE:
                for clause in _CLAUSE_END.finditer(text, at, end):
                    add(at, clause.end())
                    at = clause.end()
            if end > at:
                add(at, end)
            at = end
    return ends, words


def run_hashes(words: list[list[bytes]], run: int = RUN_SENTENCES) -> list[int]:
    """A signed 64-bit hash of each run of ``run`` sentences; a shorter text is one run."""
    if not words:
        return []
    each = b"".join(xxhash.xxh64_digest(b" ".join(w)) for w in words)
    size = 8 * min(run, len(words))
    hashes = [xxhash.xxh64_intdigest(each[at:at + size]) for at in range(0, len(each) - size + 1, 8)]
    return np.array(hashes, np.uint64).view(np.int64).tolist()


def without_runs(text: str, repeated: list[int], run: int = RUN_SENTENCES, min_words: int = MIN_WORDS) -> tuple[str, int]:
    """The text without the runs that begin at the sentences ``repeated``, and how many words went.

    Runs that touch or overlap make one passage, which goes if it has at least ``min_words`` words.
    """
    ends, words = sentences(text)
    starts, before = [0, *ends], [0, *accumulate(map(len, words))]
    passages = []
    for first in sorted(repeated):
        after = min(first + run, len(ends))
        if passages and first <= passages[-1][1]:
            passages[-1][1] = after
        else:
            passages.append([first, after])
    kept, at, gone = [], 0, 0
    for first, after in passages:
        count = before[after] - before[first]
        if count >= min_words:
            kept.append(text[at:starts[first]])
            at, gone = starts[after], gone + count
    return "".join([*kept, text[at:]]), gone


def remove_repeated_spans(docs: DataFrame, run: int = RUN_SENTENCES, min_words: int = MIN_WORDS) -> DataFrame:
    """``docs`` with every passage that an earlier document or place has too taken out of ``text``.

    Each run of ``run`` sentences is hashed. Of the places where one occurs, the first by ``doc_id`` and position
    keeps it; elsewhere it goes if it and its repeated neighbours have ``min_words`` words or more.
    The column ``removed_words`` counts what went. All rows and other columns stay.

    Rows with the same ``doc_id`` and text count as one document. Null and empty texts stay as they are; a
    null ``doc_id`` comes before all others. ``docs`` is read twice and should be a stored table.
    """
    text_key = F.xxhash64("text")
    schema = pa.schema([("run", pa.int64()), ("doc_id", pa.int64()), ("text_key", pa.int64()), ("at", pa.int32())])

    def list_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out = ArrowSink(schema, max_bytes=20_000_000)
        for doc_id, text, key in arrow_rows(batches, "doc_id", "text", "text_key"):
            for at, hashed in enumerate(run_hashes(sentences(text)[1], run)):
                out.add(hashed, doc_id, key, at)
            if out.full():
                yield out.take()
        yield out.take()

    runs = kept_table(docs.where(F.col("text") != "").select("doc_id", "text", text_key.alias("text_key"))
                      .mapInArrow(list_runs, "run long, doc_id long, text_key long, at int"), "sentence-runs")
    place = F.struct("doc_id", "text_key", "at")
    # Most runs occur once. They are left out by their counts alone, before places are compared. The counts are
    # stored, as Spark splits the places of a frequent run over tasks only if it joins them with a plain table.
    common = kept_table(runs.groupBy("run").agg(F.count(F.lit(1)).alias("places")).where("places > 1"), "run-counts")
    runs = kept_table(runs.join(common, "run").withColumn("shares", F.ceil(F.col("places") / PLACES_PER_TASK)).drop("places"),
                      "repeated-runs")
    firsts = runs.groupBy("run", "shares").agg(F.min(place).alias("first"))
    firsts = firsts.select("run", "first", F.explode(F.sequence(F.lit(1), "shares")).alias("share"))
    runs = runs.withColumn("share", F.pmod(F.xxhash64("doc_id", "at"), "shares") + 1)
    repeats = (runs.join(firsts, ["run", "share"]).where(~place.eqNullSafe(F.col("first")))
               .groupBy("doc_id", "text_key").agg(F.collect_list("at").alias("repeated")))

    key, found, counted = (free_name(docs, n) for n in ("text_key", "repeated", "removed_words"))
    repeats = repeats.select(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key"), F.col("repeated").alias(found))
    keyed = docs.withColumn(key, text_key)
    joined = keyed.join(repeats, keyed["doc_id"].eqNullSafe(repeats["_id"]) & (keyed[key] == repeats["_key"]), "left")
    joined = joined.select(*(keyed[c] for c in docs.columns), found)
    columns, text_at = docs.columns, docs.columns.index("text")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, gone = [], []
            for text, repeated in arrow_rows(iter([batch]), "text", found):
                text, count = without_runs(text, repeated, run, min_words) if repeated else (text, 0)
                texts.append(text)
                gone.append(count)
            arrays = batch.columns[:len(columns)]
            arrays[text_at] = pa.array(texts, arrays[text_at].type)
            yield pa.RecordBatch.from_arrays([*arrays, pa.array(gone, pa.int64())], names=[*columns, counted])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    return joined.mapInArrow(cut, f"{fields}, `{counted}` long")
