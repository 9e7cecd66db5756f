"""The source mix and weighted-sampling fingerprints against brute force (made-up rows)."""

import hashlib
import random
import re
from collections import Counter

import numpy as np

from tidewatch.llm.mixing import mixed_documents, schedule, source_targets, words_taken
from tidewatch.llm.weighted_sampling import compare_with_next


def _targets(sizes):
    weight = [k % 3 + 1 for k in range(len(sizes))]
    full = set()
    while True:
        rest = sum(sizes) - sum(3 * sizes[k] for k in full)
        each = rest / max(1, sum(w for k, w in enumerate(weight) if k not in full))
        over = {k for k in range(len(sizes)) if k not in full and each * weight[k] > 3 * sizes[k]}
        if not over:
            return [3 * s if k in full else each * weight[k] for k, s in enumerate(sizes)]
        full |= over


def test_targets_stop_at_three_times_a_source(spark):
    rng = random.Random(5)
    for n in (1, 2, 7, 12):
        sizes = [rng.choice([0, 3, 50, 1000, 20_000]) + 1 for _ in range(n)]
        frame = spark.createDataFrame([(f"s{k:02}", s) for k, s in enumerate(sizes)], "source string, source_size long")
        got = [r["target"] for r in source_targets(frame).orderBy("source").collect()]
        assert np.allclose(got, _targets(sizes))


def test_schedule_is_even_throughout(spark):
    frame = spark.createDataFrame([("a", 90_000), ("b", 50_000), ("c", 60_000)], "source string, source_size long")
    slots = schedule(source_targets(frame), block_words=100).orderBy("slot").collect()
    share = Counter(s["source_no"] for s in slots)
    for start in range(0, len(slots) - 200, 200):
        part = Counter(s["source_no"] for s in slots[start:start + 200])
        assert all(abs(part[k] / 200 - share[k] / len(slots)) < 0.06 for k in share)


def test_words_taken_reach_the_targets(spark, odd_documents, no_documents):
    rng = random.Random(6)
    rows = [(k, "w " * rng.choice([0, 1, 5, 80, 900]), rng.choice(["a", "a", "a", "b", "c", None])) for k in range(300)]
    frame = spark.createDataFrame(rows + rows[:9], "doc_id long, text string, source string")
    got = words_taken(frame, ["doc_id"], block_words=64).collect()
    assert len(got) == 309 and all(0 <= r["taken"] <= 3 * r["size"] for r in got)
    for source in ("a", "b", "c", None):
        own = [r for r in got if r["source"] == source]
        assert abs(sum(r["taken"] for r in own) - own[0]["target"]) <= 1
        assert own[0]["source_size"] == sum(r["size"] for r in own)
    assert sorted(map(repr, got)) == sorted(map(repr, words_taken(frame.repartition(7), ["doc_id"], block_words=64).collect()))
    assert words_taken(odd_documents, ["doc_id"]).count() == odd_documents.count()
    mixed = mixed_documents(odd_documents)
    assert mixed.columns == odd_documents.columns and mixed.where("text is null").count() == 2
    assert words_taken(no_documents, ["doc_id"]).count() == mixed_documents(no_documents).count() == 0


def test_fingerprints_estimate_the_similarity(spark, odd_documents, no_documents):
    rng = random.Random(7)
    words = ["".join(rng.choice("abcdefgh") for _ in range(5)) for _ in range(60)]
    texts = [" ".join(rng.choice(words) for _ in range(rng.randint(30, 300))) for _ in range(60)] + ["", "x"]
    frame = spark.createDataFrame([(3 * k, t) for k, t in enumerate(texts)], "doc_id long, text string")
    got = compare_with_next(frame, ranges=5, samples=64).orderBy("doc_id").collect()
    errors = []
    for k, (text, row) in enumerate(zip(texts, got, strict=True)):
        after = texts[(k + 1) % len(texts)]
        edited = text[:len(text) - len(text) // 4] + after[:len(text) // 4]
        assert hashlib.sha256(edited.encode()).hexdigest() == row["edited_sha256"]
        for other, near in ((edited, row["near_edited"]), (after, row["near_next"])):
            a, b = (Counter(re.findall(r"\S+", t)) for t in (text, other))
            if a and b:
                errors.append(near - sum((a & b).values()) / sum((a | b).values()))
    assert abs(np.mean(errors)) < 0.02 and np.std(errors) < 0.08
    odd = compare_with_next(odd_documents, ranges=3).collect()
    assert len(odd) == odd_documents.count()
    assert len({r["fingerprint"] for r in odd if r["doc_id"] == 5}) == 1
    assert compare_with_next(no_documents, ranges=3).count() == 0
