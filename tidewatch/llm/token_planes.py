"""Token ids in files of compressed bit planes.

A shard holds whole documents. Their ids follow one another and are cut into blocks of a fixed size.
Of each block, bit 0 of all ids is stored together, then bit 1 and so on: high planes are almost
constant and shrink to nothing. Each plane is compressed with zstandard by itself, and the shard's
index says how long each is, so that a reader can decode single blocks.

Spark writes the shards as rows of a Parquet table, in order of ``doc_id``. So they can lie in any store
that Spark reaches, and its committer keeps them whole if an executor is lost. Columns:

- ``part``, ``shard``: place in the order of all shards; ``n_ids``: ids in the shard;
- ``doc_ids``, ``doc_lengths``: its documents and their numbers of ids, in order;
- ``planes``: bytes of each plane, block by block, ``bits`` planes in each block;
- ``payload``: the compressed planes one after another.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewatch.llm.corpus import ArrowSink, arrow_rows
from tidewatch.llm.tokens import END, ID, encoder

BLOCK_IDS = 65_536
#: A shard is closed at the first document end beyond this many ids.
SHARD_IDS = 1_000_000

SHARDS = ("part int, shard int, n_ids long, doc_ids array<long>, doc_lengths array<long>, bits int, "
          "planes array<int>, payload binary")
_SHARDS = pa.schema([("part", pa.int32()), ("shard", pa.int32()), ("n_ids", pa.int64()),
                     ("doc_ids", pa.list_(pa.int64())), ("doc_lengths", pa.list_(pa.int64())),
                     ("bits", pa.int32()), ("planes", pa.list_(pa.int32())), ("payload", pa.binary())])


def to_planes(ids: np.ndarray, block: int = BLOCK_IDS, level: int = 3) -> tuple[int, list[int], bytes]:
    """Number of bits of the largest id, the length of each compressed plane, and all planes."""
    bits = max(1, int(ids.max(initial=0)).bit_length())
    compress = zstandard.ZstdCompressor(level=level).compress
    planes = [compress(np.packbits((ids[at:at + block] >> bit & 1).astype(np.uint8)).tobytes())
              for at in range(0, len(ids), block) for bit in range(bits)]
    return bits, [len(p) for p in planes], b"".join(planes)


def from_planes(n_ids: int, bits: int, planes: list[int], payload: bytes, block: int = BLOCK_IDS) -> np.ndarray:
    """The ids that :func:`to_planes` was given."""
    ids, at = np.zeros(n_ids, ID), 0
    expand = zstandard.ZstdDecompressor().decompress
    for k, size in enumerate(planes):
        own = ids[k // bits * block:(k // bits + 1) * block]
        plane = np.unpackbits(np.frombuffer(expand(payload[at:at + size]), np.uint8), count=len(own))
        own |= plane.astype(ID) << ID.type(k % bits)
        at += size
    return ids


def write_token_planes(docs: DataFrame, vocabulary: str, path: str, block: int = BLOCK_IDS,
                       shard: int = SHARD_IDS) -> None:
    """Encode ``docs`` (``doc_id``, ``text``) in order of ``doc_id`` and write their shards to ``path``.

    Each document ends with the end id, so null and empty texts have one id. Rows that share a
    ``doc_id`` follow one another in order of their texts; a null ``doc_id`` comes first.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        to_ids, part, number = encoder(vocabulary).encode, TaskContext.get().partitionId(), 0
        names, lengths, held, total = [], [], [], 0

        def closed() -> pa.RecordBatch:
            out = ArrowSink(_SHARDS)
            out.add(part, number, total, names, lengths, *to_planes(np.frombuffer(b"".join(held), ID), block))
            return out.take()

        for doc_id, text in arrow_rows(batches, "doc_id", "text"):
            held.append(to_ids(text) + END)
            names.append(doc_id)
            lengths.append(len(held[-1]) // ID.itemsize)
            total += lengths[-1]
            if total >= shard:
                yield closed()
                number, names, lengths, held, total = number + 1, [], [], [], 0
        if names:
            yield closed()

    (docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
     .mapInArrow(encode, SHARDS)
     # The planes are compressed already.
     .write.option("compression", "none").parquet(path))


def read_token_planes(spark: SparkSession, path: str, block: int = BLOCK_IDS, with_ids: bool = False) -> DataFrame:
    """The documents in the shards at ``path``: ``doc_id``, ``start``, ``n_tokens``, ``ids_crc32``.

    ``start`` counts the ids of all documents before it. ``with_ids`` adds the ids, as little-endian
    32-bit integers.
    """
    shards = spark.read.schema(SHARDS).parquet(path)
    # Parts are as many as the tasks that wrote them; shards are ordered within their part only.
    parts = shards.groupBy("part").agg(F.sum("n_ids").alias("_ids"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("part", F.coalesce(F.sum("_ids").over(before), F.lit(0)).alias("_part_start"))
    before = Window.partitionBy("part").orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    starts = (shards.select("part", "shard", F.coalesce(F.sum("n_ids").over(before), F.lit(0)).alias("_start"))
              .join(parts, "part").select("part", "shard", (F.col("_start") + F.col("_part_start")).alias("_start")))
    fields = [("part", pa.int32()), ("shard", pa.int32()), ("doc_id", pa.int64()), ("_at", pa.int64()),
              ("n_tokens", pa.int64()), ("ids_crc32", pa.int64())] + [("ids", pa.binary())] * with_ids

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, number, n_ids, names, lengths, bits, planes, payload in arrow_rows(
                batches, *_SHARDS.names, rows=1):
            ids, at, out = from_planes(n_ids, bits, planes, payload, block), 0, ArrowSink(pa.schema(fields))
            for doc_id, n in zip(names, lengths, strict=True):
                own = ids[at:at + n].tobytes()
                out.add(part, number, doc_id, at, n, zlib.crc32(own), *[own] * with_ids)
                at += n
            yield out.take()

    documents = shards.mapInArrow(decode, "part int, shard int, doc_id long, _at long, n_tokens long, "
                                          "ids_crc32 long" + ", ids binary" * with_ids)
    return documents.join(starts, ["part", "shard"]).select(
        "doc_id", (F.col("_start") + F.col("_at")).alias("start"), "n_tokens", "ids_crc32", *["ids"] * with_ids)
