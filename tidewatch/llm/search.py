"""Ranked lexical search: the best documents for many queries at once, by dense matrix products.

A score sums, over the distinct terms of a query, the term's weight times its impact in the document. Weights fall
with the number of documents that hold the term, impacts rise with its occurrences and fall with the document's
length. Both are whole numbers, so scores are exact and equal scores are real ties.

1. The terms of all queries make one vocabulary. Documents are read once; what is kept of each is its length and
   its counts of these terms.
2. Queries are cut into tiles with a vocabulary of their own, documents into tiles of some hundred. A tile of
   impacts times a tile of weights is one product of float64 matrices. It is exact, as a tile's vocabulary is so
   small that no sum reaches 2 ** 53; sums over a long query's tiles are added as 64-bit integers.
3. Each task keeps the best documents per query, ties by id. Their few rows are ranked again in two steps.

Queries that are too many for one vocabulary are dealt into groups by a hash, each searched by itself.
"""

from __future__ import annotations

import functools
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewatch.llm.corpus import ArrowSink, arrow_rows, kept_table

#: Terms are runs of ASCII letters and digits and of anything beyond ASCII; A-Z count as a-z.
TERM_BYTES = bytes(ord(chr(b).lower()) if chr(b).isalnum() else 32 for b in range(128)) + bytes(range(128, 256))

#: The largest impact and the slope and length share of its formula.
SCALE, SLOPE, SHARE = 1_000_000_000, 1000, 90

#: Bytes of query text in one group, whose vocabulary all tasks hold; each query counts as QUERY_BYTES more.
GROUP_BYTES, QUERY_BYTES = 4_000_000, 1000
TILE_TERMS, TILE_DOCS = 2048, 256


def terms(text: bytes | None) -> list[bytes]:
    """The terms of a UTF-8 text in order; a null text has none."""
    return text.translate(TERM_BYTES).split() if text else []


@dataclass
class Tile:
    """Some queries, the terms that a part of their words has, and the terms' weights by term and query."""

    queries: np.ndarray
    terms: np.ndarray
    weights: np.ndarray


def query_tiles(queries: list[np.ndarray], weights: np.ndarray, most: int = TILE_TERMS) -> list[Tile]:
    """Cut queries, given as arrays of distinct term numbers, into tiles of at most ``most`` terms.

    A query that has more terms lies in several tiles. Products of a tile are exact: weights are below 2 ** 16 for
    fewer than 10 ** 28 documents and impacts are at most 10 ** 6, so sums of 2048 stay below 2 ** 47.
    """
    tiles, members, held = [], [], set()

    def close() -> None:
        if members:
            found = np.array(sorted(held))
            matrix = np.zeros((len(found), len(members)))
            for column, (_, own) in enumerate(members):
                matrix[np.searchsorted(found, own), column] = weights[own]
            tiles.append(Tile(np.array([q for q, _ in members]), found, matrix))
            members.clear()
            held.clear()

    for number, own in enumerate(queries):
        for at in range(0, len(own), most):
            part = own[at:at + most]
            if len(held | set(part.tolist())) > most:
                close()
            members.append((number, part))
            held.update(part.tolist())
    close()
    return tiles


def count_terms(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, its number of terms ``size``, and which of ``vocabulary`` it has how often."""
    schema = pa.schema([("doc_id", pa.int64()), ("size", pa.int64()), ("term", pa.list_(pa.int32())),
                        ("count", pa.list_(pa.int64()))])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out = ArrowSink(schema)
        for doc_id, text in arrow_rows(batches, "doc_id", "text"):
            found = terms(text)
            own = Counter(filter(vocabulary.__contains__, found))
            out.add(doc_id, len(found), [vocabulary[t] for t in own], list(own.values()), size=100 + 100 * len(own))
            if out.full():
                yield out.take()
        yield out.take()

    return docs.select("doc_id", F.col("text").cast("binary").alias("text")).mapInArrow(
        count, "doc_id long, size long, term array<int>, count array<long>")


class Best:
    """The best documents so far for each query: highest score first, equal ones by ascending id, null ids last."""

    def __init__(self, n_queries: int, k: int):
        self.k = k
        self.scores = np.zeros((n_queries, k), np.int64)
        self.ids = np.full((n_queries, k), np.iinfo(np.int64).max)
        self.no_id = np.ones((n_queries, k), bool)

    def add(self, ids: np.ndarray, no_id: np.ndarray, scores: np.ndarray) -> None:
        """Take in a tile of documents, with a row of ``scores`` for each and a column for each query."""
        # Equal scores may still win by id, so only lower ones are passed over.
        for query in np.flatnonzero((scores >= np.maximum(self.scores[:, -1], 1)).any(0)):
            rows = np.flatnonzero(scores[:, query] >= max(self.scores[query, -1], 1))
            all_scores = np.concatenate([self.scores[query], scores[rows, query]])
            all_ids = np.concatenate([self.ids[query], ids[rows]])
            all_no_id = np.concatenate([self.no_id[query], no_id[rows]])
            order = np.lexsort((all_ids, all_no_id, -all_scores))[:self.k]
            self.scores[query], self.ids[query], self.no_id[query] = all_scores[order], all_ids[order], all_no_id[order]


def tile_scores(tile: Tile, place: np.ndarray, row: np.ndarray, term: np.ndarray, impact: np.ndarray,
                n_docs: int) -> np.ndarray:
    """Scores of ``n_docs`` documents by the terms of one tile, from the documents' impacts by row and term.

    ``place`` has a number for every term, all -1 before and after.
    """
    place[tile.terms] = np.arange(len(tile.terms))
    column = place[term]
    place[tile.terms] = -1
    inside = column >= 0
    impacts = np.zeros((n_docs, len(tile.terms)))
    impacts[row[inside], column[inside]] = impact[inside]
    return (impacts @ tile.weights).astype(np.int64)


def best_per_task(counted: DataFrame, tiles: list[Tile], n_queries: int, n_docs: int, n_terms: int, k: int) -> DataFrame:
    """The ``k`` best documents of each task's rows for every query: ``query``, ``doc_id``, ``score``, ``task``."""
    schema = pa.schema([("query", pa.int32()), ("doc_id", pa.int64()), ("score", pa.int64())])
    n_known = 1 + max(int(t.terms[-1]) for t in tiles)

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best, place = Best(n_queries, k), np.full(n_known, -1)
        for batch in batches:
            for at in range(0, batch.num_rows, TILE_DOCS):
                part = batch.slice(at, TILE_DOCS)
                row = np.repeat(np.arange(part.num_rows), np.diff(part["term"].offsets.to_numpy()))
                term, tf = part["term"].flatten().to_numpy(), part["count"].flatten().to_numpy()
                length = 100 - SHARE + SHARE * part["size"].to_numpy() * n_docs // n_terms
                impact = SCALE * tf // (SLOPE * tf + 8 * length[row])
                scores = np.zeros((part.num_rows, n_queries), np.int64)
                for tile in tiles:
                    scores[:, tile.queries] += tile_scores(tile, place, row, term, impact, part.num_rows)
                ids = part["doc_id"]
                best.add(ids.fill_null(0).to_numpy(), ids.is_null().to_numpy(zero_copy_only=False), scores)
        query, nth = np.nonzero(best.scores)
        yield pa.RecordBatch.from_arrays([pa.array(query, pa.int32()),
                                          pa.array(best.ids[query, nth], mask=best.no_id[query, nth]),
                                          pa.array(best.scores[query, nth])], schema=schema)

    return (counted.mapInArrow(rank, "query int, doc_id long, score long")
            .withColumn("task", F.spark_partition_id()))


def _search_group(queries: DataFrame, docs: DataFrame, k: int) -> DataFrame:
    """:func:`search` for queries whose vocabulary fits a task's memory."""
    by_id: dict = {}
    for item_id, text in queries.select("item_id", F.col("text").cast("binary")).toLocalIterator():
        by_id.setdefault(item_id, set()).update(terms(text))
    kind = dict(queries.dtypes)["item_id"]
    names = queries.sparkSession.createDataFrame(list(enumerate(by_id)), f"query int, item_id {kind}")
    vocabulary = {term: number for number, term in enumerate(sorted(set().union(*by_id.values())))}
    counted = kept_table(count_terms(docs, vocabulary), "term-counts")
    n_docs, n_terms = counted.agg(F.count_if(F.col("size") > 0), F.sum("size")).first()
    if not n_docs or not vocabulary:
        return names.limit(0).select("item_id", F.lit(0).alias("rank"), F.lit(0).cast("long").alias("doc_id"),
                                     F.lit(0).cast("long").alias("score"))
    holding = np.zeros(len(vocabulary), np.int64)
    for term, number in counted.select(F.explode("term").alias("term")).groupBy("term").count().toLocalIterator():
        holding[term] = number
    weights = np.floor(1000 * np.log((2 * n_docs + 2) / (2 * holding + 1)))
    tiles = query_tiles([np.array(sorted(vocabulary[t] for t in own), np.int64) for own in by_id.values()], weights)
    best = best_per_task(counted, tiles, len(by_id), n_docs, n_terms, k)
    order = F.col("score").desc(), F.col("doc_id").asc_nulls_last()
    # First among some of the tasks, then among all: no task gets the rows of all others.
    for keys in (["query", F.col("task") % 64], ["query"]):
        place = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
        best = best.withColumn("rank", place).where(F.col("rank") <= k)
    return best.join(names, "query").select("item_id", "rank", "doc_id", "score")


def search(queries: DataFrame, docs: DataFrame, k: int = 10, group_bytes: int = GROUP_BYTES) -> DataFrame:
    """The ``k`` documents with the highest scores above 0 for each ``item_id`` of ``queries``.

    ``queries`` has ``item_id`` and ``text``, ``docs`` has ``doc_id`` and ``text``; all whole texts count and other
    columns are left out. Returns ``item_id``, ``rank`` from 1, ``doc_id`` and ``score``. Equal scores rank by
    ascending ``doc_id``, null last. Rows of one item are one query, with the terms of all; repeated rows of
    ``docs`` are documents of their own. Null and empty texts have no terms, and items without terms no results.
    ``docs`` is read once for every ``group_bytes`` of query text.
    """
    size = queries.agg(F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + QUERY_BYTES)).first()[0] or 0
    n_groups = 1 + size // group_bytes
    group = F.pmod(F.xxhash64("item_id"), F.lit(n_groups))
    return functools.reduce(DataFrame.unionByName, (
        _search_group(queries.where(group == number) if n_groups > 1 else queries, docs, k) for number in range(n_groups)))
