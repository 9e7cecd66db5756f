"""Best-fit packing of documents into sequences of a fixed number of tokens.

How pieces are combined depends only on how many pieces there are of each length, and there are no
more lengths than tokens in a sequence. So Spark counts the lengths, the combinations are planned
from those few counts, and Spark then deals the pieces out to their places by rank within a length.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewatch.llm.corpus import ArrowSink, arrow_rows, kept_table
from tidewatch.llm.tokens import END, encoder

CAPACITY = 4096
#: Pieces of one length that are ranked in one task.
RANKED_TOGETHER = 100_000

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


def cut_documents(docs: DataFrame, vocabulary: str, capacity: int = CAPACITY,
                  with_ids: bool = False) -> DataFrame:
    """Token pieces of ``docs`` (``doc_id``, ``text``): one per document, more only if it is too long.

    Every document ends with the end id, so a null or empty text gives one piece of one token.
    ``with_ids`` adds the ids themselves, as little-endian 32-bit integers.
    """
    fields = [("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()),
              ("length", pa.int64()), ("ids_crc32", pa.int64())] + [("ids", pa.binary())] * with_ids

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, encode, step = ArrowSink(pa.schema(fields)), encoder(vocabulary).encode, 4 * capacity
        for doc_id, text in arrow_rows(batches, "doc_id", "text"):
            ids = encode(text) + END
            for k, at in enumerate(range(0, len(ids), step)):
                own = ids[at:at + step]
                out.add(doc_id, k, at // 4, len(own) // 4, zlib.crc32(own), *[own] * with_ids,
                        size=100 + len(own) * with_ids)
            if out.full():
                yield out.take()
        yield out.take()

    return docs.select("doc_id", "text").mapInArrow(cut, PIECES + ", ids binary" * with_ids)


class _Stock:
    """How many pieces of each length are left, with look-ups of lengths that fill a gap exactly."""

    def __init__(self, counts: np.ndarray):
        self.left = counts.astype(np.int64)
        self.top = len(counts) - 1

    def largest(self, most: int) -> int:
        """The largest length left of at most ``most``, or 0."""
        while self.top and not self.left[self.top]:
            self.top -= 1
        most = min(most, self.top)
        for low in range(most, 0, -64):  # a few lengths at a time, as one is mostly near
            found = np.flatnonzero(self.left[max(1, low - 63):low + 1])
            if len(found):
                return int(found[-1]) + max(1, low - 63)
        return 0

    def pair(self, total: int) -> tuple[int, ...]:
        """Two lengths left that add up to ``total``, the most even two; small ones stay for later."""
        half = total // 2
        small, large = self.left[1:half + 1], self.left[total - half:total][::-1]
        found = np.flatnonzero((small > 0) & (large > 0)) + 1
        if len(found) and 2 * found[-1] == total and self.left[found[-1]] < 2:
            found = found[:-1]
        return (total - int(found[-1]), int(found[-1])) if len(found) else ()

    def triple(self, total: int) -> tuple[int, ...]:
        """Three lengths left that add up to ``total``, by the sums that two lengths can have."""
        there = (self.left[:total] > 0).astype(np.float64)
        size = 1 << int(2 * total).bit_length()
        sums = np.fft.irfft(np.fft.rfft(there, size) ** 2, size)[:total] > 0.5
        for first in np.flatnonzero((there > 0) & np.concatenate([[False], sums[:0:-1]]))[::-1]:
            self.left[first] -= 1
            rest = self.pair(total - int(first))
            self.left[first] += 1
            if rest:
                return (int(first), *rest)
        return ()

    def exact(self, gap: int) -> tuple[int, ...]:
        return (gap,) if self.left[gap] else self.pair(gap) or self.triple(gap)


def plan_sequences(counts: np.ndarray) -> list[tuple[dict[int, int], int]]:
    """Combinations of lengths and how often each is used; ``counts[n]`` pieces have length ``n``.

    The capacity is ``len(counts) - 1``. Each combination starts with the largest length left. One,
    two or three lengths that fill the gap exactly close it; if there are none, the largest that
    fits goes in and the search goes on. A combination is used as often as the counts allow, which
    uses up one of its lengths, so there are about as many combinations as lengths.
    """
    stock, plan, capacity = _Stock(counts), [], len(counts) - 1
    while first := stock.largest(capacity):
        used, gap = [first], capacity - first
        stock.left[first] -= 1
        while gap:
            if more := stock.exact(gap):
                gap = 0
            elif best := stock.largest(gap):
                more, gap = (best,), gap - best
            else:
                break
            used += more
            for n in more:
                stock.left[n] -= 1
        lengths = Counter(used)
        again = min(int(stock.left[n]) // k for n, k in lengths.items())
        for n, k in lengths.items():
            stock.left[n] -= again * k
        plan.append((lengths, again + 1))
    return plan


def _places(plan: list[tuple[dict[int, int], int]]) -> np.ndarray:
    """Rows (length, first rank, pieces in a sequence, first sequence, offset), by length and rank."""
    rows, ranked, sequence = [], Counter(), 0
    for lengths, times in plan:
        offset = 0
        for n, k in lengths.items():
            rows.append((n, ranked[n], k, sequence, offset))
            ranked[n] += k * times
            offset += n * k
        sequence += times
    places = np.array(rows, np.int64).reshape(-1, 5)
    return places[np.lexsort((places[:, 1], places[:, 0]))]


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces that have a ``length`` from 1 to ``capacity``.

    Sequences are filled without gaps from offset 0. ``pieces`` is read twice and should be a stored
    table. Rows may repeat: each is a piece of its own. Other columns stay as they are.
    """
    columns, keys = pieces.columns, [c for c, kind in pieces.dtypes if kind in ("bigint", "int")]
    lengths = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    counts = np.zeros(capacity + 1, np.int64)
    for n, count in lengths.items():
        counts[n] = count
    places = _places(plan_sequences(counts))
    # A length may have a large part of all pieces: it is ranked in shares, whose sizes give offsets.
    shares = 1 + int(counts.max()) // RANKED_TOGETHER
    dealt = pieces.withColumn("_share", F.pmod(F.xxhash64(*keys), F.lit(shares)).cast("int"))
    before = Window.partitionBy("length").orderBy("_share").rowsBetween(Window.unboundedPreceding, -1)
    starts = (dealt.groupBy("length", "_share").agg(F.count(F.lit(1)).alias("_n"))
              .select("length", "_share", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before")))
    within = Window.partitionBy("length", "_share").orderBy(*keys)
    ranked = (dealt.withColumn("_rank", F.row_number().over(within) - 1).join(starts, ["length", "_share"])
              .select(*columns, (F.col("_rank") + F.col("_before")).alias("_rank")))
    span = np.int64(1) << 44
    at = places[:, 0] * span + places[:, 1]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, rank = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("length", "_rank"))
            own = places[np.searchsorted(at, length * span + rank, side="right") - 1]
            turn = rank - own[:, 1]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in columns), pa.array(own[:, 3] + turn // own[:, 2]),
                 pa.array(own[:, 4] + turn % own[:, 2] * length)],
                names=[*columns, "sequence_id", "offset"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    return ranked.mapInArrow(place, f"{schema}, sequence_id long, offset long")


def pack_documents(docs: DataFrame, vocabulary: str, capacity: int = CAPACITY,
                   with_ids: bool = False) -> DataFrame:
    """Cut ``docs`` into token pieces and pack them into as few sequences as the plan finds.

    One row per piece: ``doc_id``, ``piece``, ``start``, ``length``, ``ids_crc32`` (and ``ids``), then
    ``sequence_id`` and ``offset``. An empty table gives no rows; a null ``doc_id`` is kept as it is.
    """
    return pack(kept_table(cut_documents(docs, vocabulary, capacity, with_ids), "pieces"), capacity)
