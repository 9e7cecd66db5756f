"""What conversations share from their first turn on: a trie of all their beginnings.

Logged conversations often repeat or branch off from each other. A trie shows how often each beginning occurs, where
it branches, and how much text a training set saves by holding it once. It is built without going down by depth:

1. A beginning is known by its length and the exclusive or of its turns' hashes, each taken with the turn's place.
   Such keys can be summed up in any order, so even one very long conversation is split over tasks.
2. Equal conversations collapse into one weighted sequence each, with the list of those that end there.
3. Sequences that are the beginning of another one are dropped by an anti-join; what is left are the leaves.
4. All beginnings of the sequences, with their weights, are grouped into nodes. Sums over a node's whole subtree
   come from the sequences too: each sequence adds the text from the node on, and takes off the part of it that
   only it counts, which is where it is the smallest conversation of its nodes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewatch.llm.corpus import ArrowSink, arrow_rows, kept_table

#: What identifies a node: its number of turns and two hashes of them.
NODE = ["depth", "x", "y"]

#: So many turns of one conversation, or members of one sequence, are handled together.
BLOCK = 4096


def number_rows(rows: DataFrame, group: str, order: list[str]) -> DataFrame:
    """``rows`` with their ``position`` within ``group``, from 1, in ascending ``order`` (nulls first).

    Rows are cut into even ranges over all groups, so a group may hold any part of the table.
    """
    ranged = kept_table(rows.repartitionByRange(group, *order).withColumn("_range", F.spark_partition_id()), "ranges")
    earlier = Window.partitionBy(group).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    before = (ranged.groupBy(group, "_range").count().withColumn("_before", F.sum("count").over(earlier))
              .where(F.col("_before") > 0).drop("count"))
    place = F.row_number().over(Window.partitionBy(group, "_range").orderBy(*order))
    return (ranged.withColumn("position", place.cast("long")).join(before, [group, "_range"], "left")
            .withColumn("position", F.col("position") + F.coalesce("_before", F.lit(0))).drop("_range", "_before"))


def _block(depth: str) -> Column:
    return F.floor((F.greatest(F.col(depth), F.lit(1)) - 1) / BLOCK)


def _by_block(sequences: DataFrame, *columns: str) -> DataFrame:
    """One row for each block of turns of a sequence, so that joins on both have no frequent key."""
    return sequences.select("conv_id", *columns, F.explode(F.sequence(F.lit(0).cast("long"), _block("length"))).alias("block"))


def _beginnings(turns: DataFrame, sequences: DataFrame) -> DataFrame:
    """Every beginning of every sequence, the empty one included: its node, its parent, and the bytes before its last turn."""
    own = turns.withColumn("block", _block("depth")).join(_by_block(sequences, "length", "weight", "total"), ["conv_id", "block"])
    earlier = Window.partitionBy("conv_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    sums = own.groupBy("conv_id", "block").agg(F.bit_xor("hx").alias("hx"), F.bit_xor("hy").alias("hy"), F.sum("bytes").alias("bytes"))
    before = sums.select("conv_id", "block", F.bit_xor("hx").over(earlier).alias("_x"), F.bit_xor("hy").over(earlier).alias("_y"),
                         F.sum("bytes").over(earlier).alias("_bytes")).where(F.col("block") > 0)
    so_far = Window.partitionBy("conv_id", "block").orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)
    zero = F.lit(0).cast("long")
    inner = (own.withColumns({"x": F.bit_xor("hx").over(so_far), "y": F.bit_xor("hy").over(so_far),
                              "before": F.sum("bytes").over(so_far) - F.col("bytes")})
             .join(before, ["conv_id", "block"], "left")
             .withColumns({"x": F.col("x").bitwiseXOR(F.coalesce("_x", zero)), "y": F.col("y").bitwiseXOR(F.coalesce("_y", zero)),
                           "before": F.col("before") + F.coalesce("_bytes", zero)}))
    columns = ["conv_id", "block", "length", "weight", "total", "depth", "x", "y", "before"]
    root = sequences.select("conv_id", zero.alias("block"), "length", "weight", "total", zero.alias("depth"), zero.alias("x"),
                            zero.alias("y"), zero.alias("before"), *(F.lit(None).cast("long").alias(c) for c in ("px", "py")))
    return root.unionByName(inner.select(*columns, F.col("x").bitwiseXOR(F.col("hx")).alias("px"),
                                         F.col("y").bitwiseXOR(F.col("hy")).alias("py")))


@dataclass
class Trie:
    """``nodes`` has a row for each node. ``ends`` has, per node and in blocks, the ids of those that end there."""

    nodes: DataFrame
    ends: DataFrame


def build_trie(turns: DataFrame, conversations: DataFrame | None = None) -> Trie:
    """The trie of all beginnings of the conversations in ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    Turns are equal if role and text are; null ones count as empty. They are in order of ``turn``, null first, and
    those with equal numbers in a fixed order by content. Rows without ``conv_id`` are left out, other columns too.
    ``conversations`` may name further ids, of conversations without turns: these end at the root. Without any
    conversation there are no nodes.

    ``nodes``: ``depth``, ``x`` and ``y`` identify a node; ``conv_id`` is the smallest conversation that begins so,
    ``parent_conv_id`` that of its parent (null for the root), ``n_convs`` how many begin so, ``n_children`` and
    ``n_leaves`` the nodes right below and those without any below in its subtree. ``saved_bytes`` is what the
    subtree's texts take more if each conversation has its own copy. ``ends``: the node's columns, ``block`` and
    ``conv_ids``, ascending within a block and from block to block.
    """
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    read = turns.where(F.col("conv_id").isNotNull()).select(
        F.col("conv_id").cast("long").alias("conv_id"), "turn", F.octet_length(text).cast("long").alias("bytes"),
        F.sha2(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text), 256).alias("content"))
    turns = kept_table(number_rows(read, "conv_id", ["turn", "content"]).select(
        "conv_id", F.col("position").alias("depth"), "bytes", F.xxhash64("position", "content").alias("hx"),
        F.xxhash64(F.lit(1), "position", "content").alias("hy")), "turns")

    whole = turns.groupBy("conv_id").agg(F.max("depth").alias("depth"), F.bit_xor("hx").alias("x"), F.bit_xor("hy").alias("y"),
                                         F.sum("bytes").alias("total"))
    if conversations is not None:
        ids = conversations.select(F.col("conv_id").cast("long").alias("conv_id")).dropna().distinct()
        zeros = [F.lit(0).cast("long").alias(c) for c in whole.columns[1:]]
        whole = whole.unionByName(ids.join(whole, "conv_id", "left_anti").select("conv_id", *zeros))
    whole = kept_table(whole, "conversations")
    sequences = kept_table(whole.groupBy(*NODE).agg(F.count(F.lit(1)).alias("weight"), F.min("conv_id").alias("conv_id"),
                                                    F.min("total").alias("total")).withColumn("length", F.col("depth")), "sequences")
    beginnings = kept_table(_beginnings(turns, sequences), "beginnings")

    smallest = kept_table(beginnings.groupBy(*NODE).agg(
        F.min("conv_id").alias("conv_id"), F.min("before").alias("before"),
        F.max(F.col("depth") < F.col("length")).alias("goes_on")), "smallest")
    leaves = sequences.join(smallest.where("goes_on"), NODE, "left_anti").select("conv_id", F.lit(1).alias("leaf"))
    counted_from = smallest.groupBy("conv_id").agg(F.min("before").alias("from"))
    parts = sequences.select("conv_id", "length").join(leaves, "conv_id", "left").join(counted_from, "conv_id", "left")
    below = F.col("total") - F.col("before")
    counted_once = F.when(F.col("from").isNotNull(), F.col("total") - F.greatest("before", "from")).otherwise(0)
    nodes = kept_table(beginnings.join(_by_block(parts, "leaf", "from"), ["conv_id", "block"]).groupBy(*NODE).agg(
        F.min("conv_id").alias("conv_id"), F.sum("weight").alias("n_convs"), F.count("leaf").alias("n_leaves"),
        F.sum(F.col("weight") * below - counted_once).alias("saved_bytes"), F.min("px").alias("px"), F.min("py").alias("py")), "nodes")

    above = [(F.col("depth") - 1).alias("depth"), F.col("px").alias("x"), F.col("py").alias("y")]
    children = nodes.where(F.col("depth") > 0).groupBy(*above).agg(F.count(F.lit(1)).alias("n_children"))
    parents = nodes.select((F.col("depth") + 1).alias("depth"), F.col("x").alias("px"), F.col("y").alias("py"),
                           F.col("conv_id").alias("parent_conv_id"))
    nodes = (nodes.join(children, NODE, "left").join(parents, ["depth", "px", "py"], "left")
             .select(*NODE, "conv_id", "parent_conv_id", "n_convs", F.coalesce("n_children", F.lit(0).cast("long")).alias("n_children"),
                     "n_leaves", "saved_bytes"))
    ends = whole.groupBy(*NODE, F.floor(F.col("conv_id") / BLOCK).alias("block")).agg(
        F.sort_array(F.collect_list("conv_id")).alias("conv_ids"))
    return Trie(nodes, ends)


def list_checksums(ends: DataFrame) -> DataFrame:
    """For each node of ``ends``, the SHA-256 digest of all its conversations' ids, ascending and joined by commas.

    A list of any length is read block by block, and only the digest's state is held.
    """
    schema = pa.schema([*((c, pa.int64()) for c in NODE), ("ends_sha256", pa.string())])

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, node, state = ArrowSink(schema), None, None
        for *own, ids in arrow_rows(batches, *NODE, "ids"):
            if own != node:
                if node:
                    out.add(*node, state.hexdigest())
                if out.full():
                    yield out.take()
                node, state = own, hashlib.sha256()
            else:
                state.update(b",")
            state.update(ids.encode())
        if node:
            out.add(*node, state.hexdigest())
        yield out.take()

    return (ends.select(*NODE, "block", F.array_join(F.col("conv_ids").cast("array<string>"), ",").alias("ids"))
            .repartition(*NODE).sortWithinPartitions(*NODE, "block").drop("block")
            .mapInArrow(digest, "depth long, x long, y long, ends_sha256 string"))
