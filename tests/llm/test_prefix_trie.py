"""The trie of conversation beginnings against one built turn by turn (made-up chats)."""

import hashlib
import random

from tidewatch.llm import prefix_trie
from tidewatch.llm.prefix_trie import NODE, build_trie, list_checksums, number_rows

TURNS = "conv_id long, turn long, role string, text string, depth string, x int"


def _plain(conversations):
    """Nodes of ``{conv_id: [(role, text), ...]}`` by their definition: one row of plain values each."""
    members = {}
    for c, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(c)
    rows = []
    for node, own in members.items():
        below = [n for n in members if n[:len(node)] == node]
        ends = sorted(c for c in own if len(conversations[c]) == len(node))
        rows.append((min(own), len(node), min(members[node[:-1]]) if node else None, len(own),
                     sum(len(n) == len(node) + 1 for n in below),
                     sum(not any(len(m) == len(n) + 1 and m[:len(n)] == n for m in below) for n in below),
                     sum((len(members[n]) - 1) * len(n[-1][1].encode()) for n in below if n),
                     hashlib.sha256(",".join(map(str, ends)).encode()).hexdigest()))
    return sorted(rows, key=str)


def _found(trie):
    rows = trie.nodes.join(list_checksums(trie.ends), NODE, "left").collect()
    empty = hashlib.sha256().hexdigest()
    return sorted(((r["conv_id"], r["depth"], r["parent_conv_id"], r["n_convs"], r["n_children"], r["n_leaves"],
                    r["saved_bytes"], r["ends_sha256"] or empty) for r in rows), key=str)


def _frame(spark, conversations):
    rows = [(c, n * 3, role, text, "x", 1) for c, turns in conversations.items() for n, (role, text) in enumerate(turns)]
    return spark.createDataFrame(random.Random(1).sample(rows, len(rows)), TURNS).repartition(5)


def _chats(n, seed, longest=7):
    rng = random.Random(seed)
    return {c: [(rng.choice("ua"), rng.choice(["", "é", "yes", "no way"])) for _ in range(rng.randint(1, longest))]
            for c in rng.sample(range(-50, 20_000), n)}


def test_nodes_are_those_of_a_plain_trie(spark):
    chats = _chats(250, 4)
    assert _found(build_trie(_frame(spark, chats))) == _plain(chats)


def test_long_conversations_and_lists_are_cut_into_blocks(spark, monkeypatch):
    monkeypatch.setattr(prefix_trie, "BLOCK", 4)
    chats = _chats(60, 5, 3) | {c: [("u", "a")] * 23 for c in range(100, 130)} | {7: [("u", "a")] * 40}
    assert _found(build_trie(_frame(spark, chats))) == _plain(chats)


def test_conversations_without_turns_end_at_the_root(spark):
    chats = {3: [("u", "a")], 5: [], 1: []}
    ids = spark.createDataFrame([(3,), (5,), (1,), (1,), (None,)], "conv_id int")
    assert _found(build_trie(_frame(spark, chats), ids)) == _plain(chats)
    assert _found(build_trie(_frame(spark, {3: chats[3]}).limit(0), ids.where("conv_id = 5"))) == _plain({5: []})
    assert _found(build_trie(_frame(spark, {3: chats[3]}).limit(0))) == []


def test_odd_turns(spark):
    """Nulls in every column, repeated rows, equal turn numbers and a very long text."""
    long = "word " * 200_000
    rows = [(1, None, "u", "first"), (1, 0, None, None), (1, 0, None, None), (1, 2, "u", long), (None, 1, "u", "lost"),
            (2, 5, "u", "first"), (2, 6, "", None), (3, 1, "a", "b"), (3, 1, "b", "a")]
    trie = build_trie(spark.createDataFrame([(*r, "x", 1) for r in rows], TURNS))
    chats = {1: [("u", "first"), ("", ""), ("", ""), ("u", long)], 2: [("u", "first"), ("", "")], 3: [("a", "b"), ("b", "a")]}
    other = chats | {3: [("b", "a"), ("a", "b")]}
    assert _found(trie) in (_plain(chats), _plain(other))


def test_positions_do_not_depend_on_ranges(spark):
    rng = random.Random(3)
    rows = [(rng.choice([1, 1, 1, 2, 3]), rng.randrange(10_000)) for _ in range(5000)]
    frame = number_rows(spark.createDataFrame(rows, "g int, v int").repartition(6), "g", ["v"])
    want = [(g, v, n) for g in (1, 2, 3) for n, v in enumerate(sorted(v for h, v in rows if h == g), 1)]
    assert sorted(map(tuple, frame.select("g", "v", "position").collect())) == sorted(want)
