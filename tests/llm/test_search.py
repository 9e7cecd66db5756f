"""Ranked search against a plain scoring of every document for every query (made-up texts)."""

import math
import random
import re
from collections import Counter

import numpy as np

from tests.helpers import duck, sf_dir
from tidewatch.llm import queries
from tidewatch.llm.search import Best, query_tiles, search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
ITEMS, DOCS = "item_id long, text string, _rank int", "doc_id long, text string, query int, score string"


def _terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def _plain(items, docs, k=10):
    """Every score by its formula, one document after another."""
    counted = [(doc_id, Counter(_terms(text))) for doc_id, text in docs]
    n, total = sum(bool(c) for _, c in counted), sum(c.total() for _, c in counted)
    holding = Counter(t for _, c in counted for t in c)
    rows = []
    for item_id, text in items:
        own, found = set(_terms(text)), []
        for doc_id, c in counted:
            score = 0
            for t in own & c.keys():
                m = 100 - 90 + 90 * c.total() * n // total
                weight = math.floor(1000 * math.log((2 * n + 2) / (2 * holding[t] + 1)))
                score += weight * (1_000_000_000 * c[t] // (1000 * c[t] + 8 * m))
            if score > 0:
                found.append((-score, doc_id))
        rows += [(item_id, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(found)[:k], 1)]
    return sorted(rows)


def _found(df):
    return sorted(map(tuple, df.collect()))


def test_all_benchmark_items(spark):
    con = duck(sf_dir())
    items = con.execute("SELECT item_id, text FROM benchmark").fetchall()
    docs = con.execute("SELECT doc_id, text FROM documents").fetchall()
    assert _found(queries.benchmark_search(spark, sf_dir())) == _plain(items, docs)


def test_ties_copies_and_groups_of_queries(spark):
    rng = random.Random(2)
    words = [f"w{i}" for i in range(30)] + ["Ünï", "ÉÉ", "x"]
    texts = [" ".join(rng.choices(words, k=rng.randint(1, 12))) for _ in range(40)]
    docs = [(i, rng.choice(texts)) for i in rng.sample(range(10_000), 900)]
    items = [(i, " ".join(rng.choices(words, k=4)).upper()) for i in range(25)]
    frames = (spark.createDataFrame([(*i, 7) for i in items], ITEMS),
              spark.createDataFrame([(*d, 1, "x") for d in docs], DOCS).repartition(7))
    want = _plain([(i, t) for i, t in items], docs, k=15)
    assert _found(search(*frames, k=15)) == want
    assert _found(search(*frames, k=15, group_bytes=6000)) == want


def test_odd_rows(spark, odd_documents, no_documents):
    items = spark.createDataFrame([(1, "the CAT", 0), (1, "the cat", 0), (2, None, 0), (3, "", 0), (None, "house", 0), (4, "zzz", 0)], ITEMS)
    found = _found(search(items, odd_documents).fillna(-1))
    one = [r[2] for r in found if r[0] == 1]
    assert sorted(one) == [-1, 1, 5, 5] and one.index(-1) == max(i for i, r in enumerate(one) if r == -1)
    assert {r[0] for r in found} == {-1, 1}
    assert search(items, no_documents).collect() == search(items.limit(0), odd_documents).collect() == []


def test_a_query_with_many_terms_lies_in_several_tiles():
    rng = np.random.default_rng(0)
    own = [np.sort(rng.choice(500, n, replace=False)) for n in (1, 400, 30, 250, 0)]
    weights = rng.integers(0, 20_000, 500).astype(float)
    impacts = rng.integers(0, 1_000_000, (6, 500)).astype(float)
    scores = np.zeros((6, 5))
    for tile in query_tiles(own, weights, most=64):
        assert len(tile.terms) <= 64
        scores[:, tile.queries] += impacts[:, tile.terms] @ tile.weights
    assert (scores == np.stack([impacts[:, o] @ weights[o] for o in own], 1)).all()


def test_best_keeps_the_smallest_ids_among_equal_scores():
    best = Best(1, 3)
    for at in (90, 60, 30, 0):
        best.add(np.arange(at, at + 30)[::-1].copy(), np.zeros(30, bool), np.full((30, 1), 5))
    assert best.ids.tolist() == [[0, 1, 2]]
