"""Document fingerprints by consistent weighted sampling.

A document is its words, each weighing as much as it occurs. A sample picks one word and one step of its
weight so that two documents pick alike with a probability equal to their generalised Jaccard similarity:
the sum of the smaller weights over the sum of the larger. Several samples make a fingerprint, and the share
of equal samples estimates the similarity.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewatch.llm.corpus import WORD

SAMPLES = 32


def _part(number: Column, shift: int, bits: int) -> Column:
    """``bits`` bits of a hash as a number above 0 and below 1."""
    return (F.shiftrightunsigned(number, shift).bitwiseAND((1 << bits) - 1) + 0.5) / float(1 << bits)


def _sampled(term: Column, logs: list[Column], sample: int) -> list[Column]:
    """What a term bids in one sample, for each of several weights given by their logarithms.

    By Ioffe's scheme: ``rate`` and ``level`` follow a gamma distribution of shape 2, ``offset`` a uniform
    one, all fixed by term and sample. The weight is rounded down to a step on a log scale, and the bid
    depends on the step alone. The lowest bid wins, so it names the term and the step.
    """
    one, two = F.xxhash64(term, F.lit(sample)), F.xxhash64(term, F.lit(sample), F.lit(1))
    rate = -F.log(_part(one, 0, 21) * _part(one, 21, 21))
    level = F.log(-F.log(_part(two, 0, 31) * _part(two, 31, 31)))
    offset = _part(one, 42, 21)
    return [level - rate * (F.floor(log / rate + offset) - offset + 1) for log in logs]


def signatures(texts: DataFrame, keys: list[str], columns: list[str], samples: int = SAMPLES) -> DataFrame:
    """For each of the text ``columns``, its samples as an array of doubles; ``keys`` name a row.

    Texts without a word, and null ones, have samples of 0. If ``texts`` is dealt out by some of the ``keys``,
    nothing is shuffled.
    """
    which = F.posexplode(F.array(*columns)).alias("_which", "_text")
    words = (texts.select(*keys, which)
             .select(*keys, "_which", F.explode(F.split(F.coalesce("_text", F.lit("")), r"[\x20\x09-\x0D]+")).alias("_word")))
    counts = (words.select(*keys, "_which", F.xxhash64("_word").alias("_term"), (F.col("_word") != "").cast("int").alias("_one"))
              .groupBy(*keys, "_term")
              .agg(*(F.sum(F.when(F.col("_which") == k, F.col("_one"))).alias(f"_n{k}") for k in range(len(columns)))))
    logs = [F.when(F.col(f"_n{k}") > 0, F.log(F.col(f"_n{k}").cast("double"))) for k in range(len(columns))]
    bids = [_sampled(F.col("_term"), logs, s) for s in range(samples)]
    lowest = counts.groupBy(*keys).agg(*(F.min(bids[s][k]).alias(f"_s{k}_{s}")
                                         for k in range(len(columns)) for s in range(samples)))
    return lowest.select(*keys, *(F.array(*(F.coalesce(f"_s{k}_{s}", F.lit(0.0)) for s in range(samples))).alias(c)
                                  for k, c in enumerate(columns)))


def likeness(one: Column, other: Column) -> Column:
    """The share of equal samples of two signatures."""
    same = F.zip_with(one, other, lambda a, b: (a == b).cast("int"))
    return F.aggregate(same, F.lit(0), lambda total, x: total + x) / F.size(one)


def digits(signature: Column) -> Column:
    """A signature as text: 8 hexadecimal digits a sample."""
    return F.array_join(F.transform(signature, lambda x: F.lpad(F.hex(F.xxhash64(x).bitwiseAND(0xFFFFFFFF)), 8, "0")), "")


def in_ranges(docs: DataFrame, ranges: int) -> tuple[DataFrame, DataFrame]:
    """``docs`` with ``_range``, the number of its range of ``doc_id``, and the first id of each range.

    Ranges hold about as many rows each, by approximate quantiles. Null ids come first.
    """
    cuts = [k / ranges for k in range(1, ranges)]
    bounds = docs.agg(F.percentile_approx("doc_id", F.array(*map(F.lit, cuts or [0.5])), 10 * ranges)).first()[0] or []
    bounds = sorted(set(bounds)) if cuts else []
    # The number of bounds up to an id, found in the sorted list by halves.
    at = _count_up_to(F.col("doc_id"), bounds, 0, len(bounds))
    ranged = docs.withColumn("_range", F.coalesce(at, F.lit(0)))
    return ranged, ranged.groupBy("_range").agg(F.min(F.struct("doc_id", F.xxhash64("text").alias("_key"))).alias("_first"))


def _count_up_to(value: Column, bounds: list[int], low: int, high: int) -> Column:
    if low == high:
        return F.lit(low)
    middle = (low + high) // 2
    return F.when(value < bounds[middle], _count_up_to(value, bounds, low, middle)).otherwise(
        _count_up_to(value, bounds, middle + 1, high))


def compare_with_next(docs: DataFrame, ranges: int, samples: int = SAMPLES) -> DataFrame:
    """Fingerprints of every text, of an edited one, and how alike it is to that and to the next document's.

    In the edited text, the last quarter of the characters gives way to as many from the start of the next
    document by ``doc_id`` (after the last comes the first). Null texts are empty. Rows that share a
    ``doc_id`` follow one another by a hash of their texts. ``ranges`` says in how many parts of the
    order the work is dealt out; everything after that stays within a part, so texts move only once.
    """
    ranged, firsts = in_ranges(docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")), ranges)
    firsts = firsts.orderBy("_range").collect()
    if not firsts:
        return docs.sparkSession.createDataFrame([], "doc_id long, n_chars long, edited_sha256 string, "
                                                     "fingerprint string, edited_fingerprint string, "
                                                     "near_edited double, near_next double")
    # The first document of each range also ends the range before it, to be the next one there.
    ends = [(firsts[k - 1]["_range"], *firsts[k]["_first"]) for k in range(len(firsts))]
    ends = F.broadcast(docs.sparkSession.createDataFrame(ends, "_before int, _id long, _key long"))
    copies = (ranged.join(ends, ranged["doc_id"].eqNullSafe(ends["_id"]) & (F.xxhash64("text") == ends["_key"]))
              .select("doc_id", "text", F.col("_before").alias("_range"), F.lit(True).alias("_end")))
    order = Window.partitionBy("_range").orderBy("_end", "doc_id", F.xxhash64("text"))
    placed = ranged.withColumn("_end", F.lit(False)).unionByName(copies).withColumns(
        {"_row": F.row_number().over(order), "_next": F.lead("text").over(order)})
    chars = F.char_length("text")
    cut = F.floor(chars / 4).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), chars - cut), F.substring(F.coalesce("_next", F.lit("")), F.lit(1), cut))
    texts = placed.select("_range", "_row", "_end", "doc_id", "text", chars.cast("long").alias("n_chars"), edited.alias("edited"))
    keys = ["_range", "_row", "_end", "doc_id", "n_chars", "edited_sha256"]
    signed = signatures(texts.withColumn("edited_sha256", F.sha2(F.col("edited").cast("binary"), 256)), keys,
                        ["text", "edited"], samples)
    after = Window.partitionBy("_range").orderBy("_row")
    return (signed.withColumn("_next", F.lead("text").over(after)).where(~F.col("_end"))
            .select("doc_id", "n_chars", "edited_sha256", digits(F.col("text")).alias("fingerprint"),
                    digits(F.col("edited")).alias("edited_fingerprint"), likeness(F.col("text"), F.col("edited")).alias("near_edited"),
                    likeness(F.col("text"), F.col("_next")).alias("near_next")))
