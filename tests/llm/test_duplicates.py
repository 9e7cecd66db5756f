"""Near-duplicate groups and repeated passages against brute force and planted cases (made-up texts)."""

import random
import re

import numpy as np
import xxhash
from pyspark.sql import functions as F

from tidewatch.llm.components import components
from tidewatch.llm.simhash import drop_near_duplicates, fingerprint, links, near_duplicates
from tidewatch.llm.spans import remove_repeated_spans


def _prose(seed, sentences):
    rng = random.Random(seed)
    words = ["".join(rng.choice("abcdefghij") for _ in range(rng.randint(2, 8))) for _ in range(400)]
    return " ".join(" ".join(rng.choice(words) for _ in range(rng.randint(6, 11))).capitalize() + "." for _ in range(sentences))


def test_fingerprint_counts_bits():
    text = "One TWO three\vfour five  six\nseven one two three four"
    words = re.findall(r"[^\x20\x09-\x0D]+", text.lower())
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 4]), seed=42) for i in range(len(words) - 3)]
    want = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert fingerprint(text) % 2**64 == want
    assert fingerprint("a b") % 2**64 == xxhash.xxh64_intdigest("a b", seed=42)
    assert fingerprint(None) == fingerprint(" \n") == 0


def test_links_connect_what_all_pairs_connect(spark):
    rng = random.Random(3)
    values = set()
    for _ in range(40):  # chains and clusters around common centres, and lone values
        value = rng.getrandbits(64)
        for _ in range(rng.randint(1, 12)):
            values.add(value)
            for _ in range(rng.randint(1, 6)):
                value ^= 1 << rng.randrange(64)
    values = np.array(sorted(values), np.uint64)
    root = list(range(len(values)))

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for i in range(len(values)):
        for j in np.flatnonzero(np.bitwise_count(values[i + 1:] ^ values[i]) <= 4):
            root[find(i)] = find(int(i + 1 + j))
    want = {frozenset(int(values[i].view(np.int64)) for i in range(len(values)) if find(i) == r) for r in map(find, range(len(values)))}
    frame = spark.createDataFrame([(int(v),) for v in values.view(np.int64)], "simhash long")
    groups = {int(v): {int(v)} for v in values.view(np.int64)}
    for r in components(links(frame)).collect():
        groups[r["root"]].add(r["node"])
        groups.pop(r["node"], None)
    assert {frozenset(g) for g in groups.values()} == want


def test_components_of_a_long_chain(spark):
    chain = spark.range(60).select((F.col("id") * 7 % 61).alias("a"), ((F.col("id") + 1) * 7 % 61).alias("b"))
    found = components(chain.union(chain)).collect()
    assert {r["root"] for r in found} == {0} and len(found) == 60
    assert components(chain.where("a < 0")).count() == 0


def test_near_duplicates_of_odd_rows(odd_documents, no_documents):
    rows = near_duplicates(odd_documents).collect()
    assert len(rows) == odd_documents.count()
    assert {r["component_id"] for r in rows if r["doc_id"] in (2, 3, 4)} == {2}
    kept = drop_near_duplicates(odd_documents)
    assert kept.columns == odd_documents.columns and kept.where("doc_id = 5").count() <= 1
    assert kept.count() == len({r["group"] for r in rows})
    assert near_duplicates(no_documents).count() == drop_near_duplicates(no_documents).count() == 0


def test_repeated_passage_goes_from_all_but_the_first(spark, odd_documents, no_documents):
    passage = _prose(0, 8)
    own = {k: (_prose(2 * k + 1, 6), _prose(2 * k + 2, 6)) for k in range(1, 6)}
    texts = {k: f"{a} {passage} {b}" if k != 3 else f"{a} {b}" for k, (a, b) in own.items()}
    frame = spark.createDataFrame([(k, t, "kept") for k, t in texts.items()], "doc_id long, text string, repeated string")
    got = {r["doc_id"]: r for r in remove_repeated_spans(frame).collect()}
    assert got[1]["text"] == texts[1] and got[3]["text"] == texts[3] and got[1]["removed_words"] == 0
    for k in (2, 4, 5):
        assert passage[:60] not in got[k]["text"] and passage[-60:] not in got[k]["text"]
        assert got[k]["text"] == " ".join(own[k]) and got[k]["removed_words"] == len(passage.split())
    assert got[2]["repeated"] == "kept"
    odd = remove_repeated_spans(odd_documents)
    assert odd.count() == odd_documents.count()
    assert odd.where("text is null").count() == 2
    # Document 9 says the same 5,000 words eight times over.
    assert odd.where("doc_id = 9 and removed_words between 34950 and 35000").count() == 1
    assert remove_repeated_spans(no_documents).count() == 0


def test_short_common_phrases_stay(spark):
    phrase = "All rights reserved. See the notice."
    frame = spark.createDataFrame([(k, f"{_prose(k + 50, 4)} {phrase} {_prose(k + 80, 4)}") for k in range(4)], "doc_id long, text string")
    assert remove_repeated_spans(frame).where("removed_words > 0").count() == 0


def test_long_passages_that_begin_and_end_within_sentences_go(spark):
    rng = random.Random(11)

    def plain(words):
        return " ".join("".join(rng.choice("abcdefghij") for _ in range(6)) for _ in range(words))

    rows, passages = [], {}
    for k in range(40):  # one unbroken stretch, or the ends of two sentences
        passages[100 + k] = passage = plain(51) if k % 2 else f"{plain(26)}. {plain(25)}"
        rows += [(j + k, f"{plain(7)}. {plain(9)} {passage} {plain(8)}. {plain(6)}.") for j in (0, 100)]
    texts = dict(rows)
    got = {r["doc_id"]: r for r in remove_repeated_spans(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    for k, passage in passages.items():
        assert got[k - 100]["text"] == texts[k - 100]
        before, after = texts[k].split(passage)
        assert got[k]["removed_words"] >= 25 and got[k]["text"].startswith(before) and got[k]["text"].endswith(after)


def test_passage_that_one_document_repeats_goes(spark):
    """Made-up words without punctuation: a passage said twice within a document, and one word said 300 times."""
    rng = random.Random(12)

    def plain(words):
        return " ".join("".join(rng.choice("abcdefghij") for _ in range(6)) for _ in range(words))

    passage = plain(80)
    rows = [(1, f"{plain(30)} {passage} {plain(30)} {passage} {plain(30)}"), (2, "again " * 300), (3, plain(300))]
    got = {r["doc_id"]: r for r in remove_repeated_spans(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert 50 <= got[1]["removed_words"] <= 80 and passage in got[1]["text"]
    assert got[2]["removed_words"] >= 280 and got[3]["text"] == rows[2][1]


def test_frequent_runs_are_shared_out(spark, monkeypatch):
    frame = spark.createDataFrame([(k, f"{_prose(k + 20, 3)} {_prose(1, 6)}") for k in range(40)], "doc_id long, text string")
    whole = sorted(remove_repeated_spans(frame).collect())
    monkeypatch.setattr("tidewatch.llm.spans.PLACES_PER_TASK", 7)
    assert sorted(remove_repeated_spans(frame).collect()) == whole
    assert sum(r["removed_words"] > 0 for r in whole) == 39
