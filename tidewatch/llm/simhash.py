"""Near-duplicate documents by SimHash fingerprints of 64 bits and multi-index hashing.

Two fingerprints that differ in at most ``max_bits`` bits differ in at most half as many in one of their
halves. So each half is looked up by all values at a small distance (its Hamming ball), and what meets under
a value is compared in full.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewatch.llm.components import components
from tidewatch.llm.corpus import ArrowSink, arrow_rows, free_name, kept_table

SHINGLE_WORDS = 4
MAX_BITS = 4
SEED = 42


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The SimHash of a text as a signed 64-bit integer; 0 if it has no word.

    A-Z are lower-cased; words are parted by ASCII white space. A bit is 1 if it is set in over half of
    the XXH64 hashes of all runs of ``shingle_words`` words (of the whole text if it has fewer).
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    last = min(shingle_words, len(words)) - 1
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], SEED) for a, b in zip(starts[:len(words) - last].tolist(), ends[last:].tolist(), strict=True)],
                      ">u8")
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 4096):
        ones += np.unpackbits(hashes[at:at + 4096].view(np.uint8)).reshape(-1, 64).sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes)).view(">i8")[0])


def hex_digits(simhash: Column) -> Column:
    """A fingerprint as 16 lowercase hexadecimal digits."""
    return F.lower(F.lpad(F.hex(simhash), 16, "0"))


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id``, ``text_key`` (a hash) and the fingerprint ``simhash`` of every row's ``text``."""
    schema = pa.schema([("doc_id", pa.int64()), ("text_key", pa.int64()), ("simhash", pa.int64())])

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out = ArrowSink(schema)
        for doc_id, text, key in arrow_rows(batches, "doc_id", "text", "text_key"):
            out.add(doc_id, key, fingerprint(text, shingle_words))
        yield out.take()

    return (docs.select("doc_id", "text", F.xxhash64("text").alias("text_key"))
            .mapInArrow(hashed, "doc_id long, text_key long, simhash long"))


def _distance(a: np.ndarray, b: np.ndarray | np.int64) -> np.ndarray:
    """Differing bits; unsigned, as numpy counts the bits of a negative number's absolute value."""
    return np.bitwise_count((a ^ b).view(np.uint64))


def spanning_links(values: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links between fingerprints at most ``max_bits`` bits apart, just enough to connect all that are connected.

    Whatever is reached leaves the rest that later ones are compared with, so that a dense group takes
    little more than one pass and gives one link a member, not one for each pair.
    """
    left, heads, tails = values, [], []
    while len(left) > 1:
        reached, left = [left[0]], left[1:]
        while reached and len(left):
            value = reached.pop()
            near = _distance(left, value) <= max_bits
            if near.any():
                found = left[near]
                heads.append(np.full(len(found), value))
                tails.append(found)
                reached.extend(found)
                left = left[~near]
    none = [np.empty(0, np.int64)]
    return np.concatenate(heads or none), np.concatenate(tails or none)


def _balls(bits: int, radius: int) -> list[int]:
    """All numbers of ``bits`` bits with at most ``radius`` ones."""
    found = {0}
    for _ in range(radius):
        found |= {x ^ 1 << b for x in found for b in range(bits)}
    return sorted(found)


def links(values: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links that connect the distinct fingerprints ``simhash`` just as all pairs within ``max_bits`` bits would.

    One half of such a pair differs in at most ``max_bits // 2`` bits. Both sides list the values around
    each half at half that distance, so the pair meets under a value in between.
    """
    masks = _balls(32, (max_bits // 2 + 1) // 2)
    halves = [F.shiftrightunsigned("simhash", 32), F.col("simhash").bitwiseAND(0xFFFFFFFF) + (1 << 32)]
    # Either half has its own range of keys; a mask changes only the 32 bits of the half.
    keyed = (values.select("simhash", F.explode(F.array(*halves)).alias("_half"))
             .select("simhash", F.explode(F.array(*map(F.lit, masks))).alias("_mask"), "_half")
             .select(F.col("_half").bitwiseXOR(F.col("_mask").cast("long")).alias("_key"), "simhash"))

    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, found = np.empty(0, np.int64), np.empty(0, np.int64)

        def compare(keys: np.ndarray, found: np.ndarray) -> pa.RecordBatch:
            edges = np.flatnonzero(np.diff(keys)) + 1
            starts, ends = np.concatenate([[0], edges]), np.concatenate([edges, [len(keys)]])
            sizes = ends - starts
            pairs = starts[sizes == 2]
            pairs = pairs[_distance(found[pairs], found[pairs + 1]) <= max_bits]
            heads, tails = [found[pairs]], [found[pairs + 1]]
            for a, b in zip(starts[sizes > 2], ends[sizes > 2], strict=True):
                head, tail = spanning_links(found[a:b], max_bits)
                heads.append(head)
                tails.append(tail)
            both = np.stack([np.concatenate(heads), np.concatenate(tails)], 1)
            both = np.unique(np.sort(both, 1), axis=0)
            return pa.RecordBatch.from_arrays([pa.array(both[:, 0]), pa.array(both[:, 1])], names=["a", "b"])

        for batch in batches:
            keys = np.concatenate([keys, batch.column(0).to_numpy(zero_copy_only=False)])
            found = np.concatenate([found, batch.column(1).to_numpy(zero_copy_only=False)])
            # The last value may go on in the next batch.
            cut = int(np.searchsorted(keys, keys[-1])) if len(keys) else 0
            if cut:
                yield compare(keys[:cut], found[:cut])
                keys, found = keys[cut:], found[cut:]
        if len(keys):
            yield compare(keys, found)

    return keyed.repartition("_key").sortWithinPartitions("_key").mapInArrow(linked, "a long, b long")


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Every row's ``doc_id``, ``simhash`` and ``component_id``, the smallest ``doc_id`` that it is linked to.

    ``text_key`` is a hash of its text, and ``group`` is the same number throughout a group and no other.

    Rows are linked if their fingerprints differ in at most ``max_bits`` bits, and so are all that such
    links connect. Exact copies share a fingerprint, which is looked up once. Rows may repeat. A null
    ``doc_id`` stays and names no group, unless a group has no other. An empty table gives no rows.
    """
    hashed = kept_table(fingerprints(docs, shingle_words), "simhash")
    values = kept_table(hashed.groupBy("simhash").agg(F.min("doc_id").alias("_first")), "simhash-values")
    connected = components(links(values, max_bits))
    rooted = values.join(connected, values["simhash"] == connected["node"], "left").select(
        "simhash", "_first", F.coalesce("root", "simhash").alias("_root"))
    # Only groups of several fingerprints need their smallest id looked up.
    groups = (rooted.join(connected.select(F.col("root").alias("_root")).distinct(), "_root")
              .groupBy("_root").agg(F.min("_first").alias("_least")))
    named = rooted.join(groups, "_root", "left").select(
        "simhash", F.col("_root").alias("group"), F.coalesce("_least", "_first").alias("component_id"))
    return hashed.join(named, "simhash").select("doc_id", "text_key", "simhash", "group", "component_id")


def drop_near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``docs`` with one row of each group of near copies: the one with the smallest ``doc_id``.

    Of rows that share this ``doc_id`` too, one stays. All columns stay as they are.
    """
    first = (near_duplicates(docs, shingle_words, max_bits).groupBy("group")
             .agg(F.min(F.struct("doc_id", "text_key")).alias("_first")).select("_first.*").toDF("_id", "_key"))
    key, copy = free_name(docs, "text_key"), free_name(docs, "copy")
    keyed = docs.withColumn(key, F.xxhash64("text"))
    kept = keyed.join(first, keyed["doc_id"].eqNullSafe(first["_id"]) & keyed[key].eqNullSafe(first["_key"]), "left_semi")
    copies = Window.partitionBy("doc_id", key).orderBy(F.lit(0))
    return kept.withColumn(copy, F.row_number().over(copies)).where(F.col(copy) == 1).select(*docs.columns)
