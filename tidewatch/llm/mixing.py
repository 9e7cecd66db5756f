"""Mixing sources to target weights by a low-discrepancy schedule.

The mix is a row of slots, each taking one block of words from one source. The slots' points of the van
der Corput sequence fall evenly everywhere, so mapping them through the sources' cumulative shares gives
any stretch of the mix nearly the shares of the whole. A source's documents are shuffled into one stream
of words, cut into equal blocks, and taken block by block, again from the start where the target is above
the source's size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewatch.llm.corpus import free_name, kept_table, word_count

BLOCK_WORDS = 4096
MAX_REPEATS = 3
#: Rows of one source that are ordered in one task.
SHARE_ROWS = 50_000


def _running(df: DataFrame, group: str, order: list[str], value: Column, name: str) -> DataFrame:
    """Add ``name``: the sum of ``value`` over the rows before it in its group.

    ``_share`` must rise with ``order``. Shares are summed first, so no task sees a whole group. ``_place``,
    the row's number in its share, tells apart rows that are equal otherwise.
    """
    before = Window.partitionBy(group).orderBy("_share").rowsBetween(Window.unboundedPreceding, -1)
    starts = (df.groupBy(group, "_share").agg(F.sum(value).alias("_sum"))
              .select(group, "_share", F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_before")))
    ordered = Window.partitionBy(group, "_share").orderBy(*order)
    within = ordered.rowsBetween(Window.unboundedPreceding, -1)
    inside = df.withColumns({"_within": F.coalesce(F.sum(value).over(within), F.lit(0)),
                             "_place": F.row_number().over(ordered)})
    return (inside.join(starts, [group, "_share"])
            .withColumn(name, F.col("_within") + F.col("_before")).drop("_within", "_before", "_share"))


def source_targets(sizes: DataFrame, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Add to ``source`` and ``source_size`` (one row per source) the ``target`` in words.

    Sources in order (null last) weigh 1, 2, 3 and again from 1, and share all words by weight. No target
    is above ``max_repeats`` times its source's size; what is over goes to the others by weight. Sources
    reach that limit in order of size per weight, so running sums in this order show which do.
    The result also has ``source_no``, the source's place in the order, from 0.
    """
    by_name = Window.orderBy(F.col("source").isNull(), "source")
    weight, limit = F.col("source_no") % 3 + 1, F.col("source_size") * max_repeats
    fill = F.col("source_size") / weight
    order, everything = Window.orderBy(fill, "source_no"), Window.partitionBy()
    # Words for each unit of weight, if all sources before this one stop at their limit.
    each = ((F.sum("source_size").over(everything)
             - F.coalesce(F.sum(limit).over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
            / F.sum(weight).over(order.rowsBetween(0, Window.unboundedFollowing)))
    shared = (sizes.withColumn("source_no", F.row_number().over(by_name) - 1)
              .withColumns({"_fill": fill, "_each": each})
              .withColumn("_free", F.min(F.when(F.col("_each") * weight <= limit, F.struct("_fill", "source_no", "_each")))
                          .over(everything)["_each"]))
    return shared.select("source", "source_no", "source_size",
                         F.least(limit.cast("double"), F.col("_free") * weight).alias("target"))


def _turned(number: Column, bits: int) -> Column:
    """The number whose ``bits`` binary digits are those of ``number`` in reverse."""
    return F.conv(F.reverse(F.lpad(F.bin(number), bits, "0")), 2, 10).cast("long")


def schedule(sources: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """The slots of the mix: ``slot``, ``source_no``, ``pass``, ``block`` and ``words`` to take of that block.

    A source needs one slot for each block up to its target; the last takes only what is missing. Over
    a power of two, the van der Corput points are all numbers from 0, in the order of their reversed
    binary digits. The sources' needs lie one after another on them, so that each source gets just its slots;
    slots whose point lies beyond the last source are left out.
    """
    size, quota = F.col("source_size"), F.round("target").cast("long")
    blocks = F.ceil(size / block_words)
    before = Window.orderBy("source_no").rowsBetween(Window.unboundedPreceding, -1)
    needs = (sources.where(size > 0).withColumns({"_quota": quota, "_blocks": blocks})
             .withColumn("_slots", F.floor(F.col("_quota") / size) * F.col("_blocks")
                         + F.ceil(F.col("_quota") % size / block_words))
             .withColumn("_from", F.coalesce(F.sum("_slots").over(before), F.lit(0))))
    total = needs.agg(F.sum("_slots")).first()[0] or 1
    bits = max(1, int(total - 1).bit_length())
    # Spread the sources' ranges over the tasks before listing their points.
    ranges = (needs.where(F.col("_slots") > 0)
              .withColumn("_at", F.explode(F.sequence(F.lit(0).cast("long"), F.col("_slots") - 1, F.lit(SHARE_ROWS).cast("long"))))
              .repartition("source_no", "_at"))
    slots = (ranges.withColumn("_at", F.explode(F.sequence("_at", F.least(F.col("_at") + SHARE_ROWS, F.col("_slots")) - 1)))
             .withColumn("slot", _turned(F.col("_from") + F.col("_at"), bits))
             .withColumn("_share", F.floor(F.col("slot") / SHARE_ROWS)))
    # A source's blocks come in order as its slots do.
    rank, start = F.col("_rank"), F.col("pass") * size + F.col("block") * block_words
    return (_running(slots, "source_no", ["slot"], F.lit(1), "_rank")
            .withColumns({"pass": F.floor(rank / F.col("_blocks")), "block": rank % F.col("_blocks")})
            .select("slot", "source_no", "pass", "block",
                    F.least(F.lit(block_words), size - F.col("block") * block_words, F.col("_quota") - start)
                    .cast("long").alias("words")))


def mix_sources(docs: DataFrame, keys: list[str], block_words: int = BLOCK_WORDS,
                max_repeats: int = MAX_REPEATS, seed: int = 42) -> DataFrame:
    """What the mix takes: a row for each slot and document in it.

    ``docs`` has ``source``, ``size`` (words) and the columns ``keys``, which name a document. It is read
    several times and should be a stored table. Columns: ``keys``, ``size``, ``source``, ``source_size``,
    ``target``, then ``slot`` and ``pass``, ``from_word`` and ``words`` (the part of the document taken there),
    and ``start`` and ``_place``, which tell equal documents apart.
    A document of which nothing is taken has one row with null ``slot`` and 0 ``words``. Rows may repeat: each
    is a document of its own. A null source is a source. Reruns give the same mix.
    """
    sources = kept_table(source_targets(docs.groupBy("source").agg(F.sum("size").alias("source_size")),
                                        max_repeats), "mix-sources")
    turn = F.xxhash64(F.lit(seed), *keys)
    # One share per SHARE_ROWS rows of the largest source, by the top bits of the hash that shuffles it.
    largest = docs.groupBy("source").count().agg(F.max("count")).first()[0] or 1
    bits = max(1, (largest // SHARE_ROWS).bit_length())
    known = docs.join(sources, docs["source"].eqNullSafe(sources["source"])).select(
        *keys, "size", docs["source"], "source_no", "source_size", "target")
    placed = _running(known.withColumns({"_turn": turn, "_share": F.shiftright(turn, 64 - bits)}),
                      "source_no", ["_turn", *keys], F.col("size"), "_start")
    first, last = F.col("_start"), F.col("_start") + F.col("size")
    parts = placed.withColumn("block", F.explode(F.sequence(
        F.floor(first / block_words), F.greatest(F.floor(first / block_words), F.floor((last - 1) / block_words)))))
    begin = F.greatest(first, F.col("block") * block_words)
    end = F.least(last, F.col("block") * block_words + F.col("words"))
    taken = parts.join(schedule(sources, block_words), ["source_no", "block"], "left").withColumns({
        "from_word": begin - first,
        "words": F.when(F.col("slot").isNull(), 0).otherwise(F.greatest(F.lit(0), end - begin))})
    return taken.select(*keys, "size", "source", "source_size", "target", "slot", "pass", "from_word", "words",
                        first.alias("start"), "_place")


def words_taken(docs: DataFrame, keys: list[str], **options) -> DataFrame:
    """``docs`` with ``source_size``, ``target`` and ``taken``: the words that the mix takes of each document.

    ``docs`` has ``source``, ``text`` and the columns ``keys``; only these are returned, with ``size``.
    """
    sized = kept_table(docs.select(*keys, "source", word_count(F.col("text")).alias("size")), "mix-sizes")
    return (mix_sources(sized, keys, **options)
            .groupBy(*keys, "size", "source", "source_size", "target", "start", "_place")
            .agg(F.sum("words").alias("taken")).drop("start", "_place"))


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """``docs`` as the mix has them: each row as often as the mix takes its words, rounded, up to ``max_repeats``.

    Texts stay whole, so only the document at which a source's target ends is rounded. Rows without a word
    cost the mix nothing and stay once. All columns stay as they are.
    """
    key, copies, copy = (free_name(docs, n) for n in ("text_key", "copies", "copy"))
    keyed = docs.withColumn(key, F.xxhash64("text"))
    taken = words_taken(keyed, ["doc_id", key], **options)
    # Rows that are equal in all of these share what is taken of any of them.
    same = ["doc_id", key, "source"]
    counts = taken.groupBy(*same).agg(F.sum(F.when(F.col("size") == 0, 1).otherwise(
        F.round(F.col("taken") / F.greatest(F.col("size"), F.lit(1))))).cast("int").alias("_copies")).toDF(
        "_id", "_key", "_source", copies)
    numbered = keyed.withColumn(copy, F.row_number().over(Window.partitionBy(*same).orderBy(F.lit(0)))).where(F.col(copy) == 1)
    joined = numbered.join(counts, numbered["doc_id"].eqNullSafe(counts["_id"]) & (numbered[key] == counts["_key"])
                           & numbered["source"].eqNullSafe(counts["_source"]))
    return (joined.where(F.col(copies) > 0)
            .select(*(numbered[c] for c in docs.columns), F.explode(F.sequence(F.lit(1), F.col(copies))).alias(copy)).drop(copy))
