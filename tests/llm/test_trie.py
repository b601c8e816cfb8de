from __future__ import annotations

import hashlib
import random

import pytest

from listingkit.llm import trie

# The turns are made up for the tests.
SCHEMA = "conv_id long, turn long, role string, text string, node string, depth int"


def make(spark, convs):
    rows = [(c, i, r, t, "x", 7) for c, turns in convs.items() for i, (r, t) in enumerate(turns)]
    random.Random(1).shuffle(rows)
    return spark.createDataFrame(rows, SCHEMA)


def brute_force(convs):
    members = {}
    for c, turns in convs.items():
        turns = tuple((r or "", t or "") for r, t in turns)
        for d in range(len(turns) + 1):
            members.setdefault(turns[:d], []).append(c)
    out = {}
    for seq, own in members.items():
        below = [s for s in members if s[: len(seq)] == seq]
        kids = lambda s: [k for k in members if len(k) == len(s) + 1 and k[: len(s)] == s]
        parent = min(members[seq[:-1]]) if seq else None
        saved = sum((len(members[s]) - 1) * len(s[-1][1]) for s in below if s)
        out[min(own), len(seq)] = (parent, len(own), len(kids(seq)), sum(not kids(s) for s in below), saved)
    return out


@pytest.mark.parametrize("band,part", [(32, 100_000), (3, 2), (2, 3)])
def test_nodes_match_brute_force(spark, monkeypatch, band, part):
    monkeypatch.setattr(trie, "BAND", band)
    monkeypatch.setattr(trie, "PART_TURNS", part)
    rng = random.Random(band)
    turn = lambda: (rng.choice(["user", "bot", None]), rng.choice(["hi", "é🙂", None, ""]))
    convs = {c: [turn() for _ in range(rng.randint(1, 5))] for c in range(40)}
    convs |= {100 + c: convs[c] for c in range(10)}
    convs[200] = [("user", "hi")] * 20
    convs[201] = convs[200][:17] + [("bot", "bye")] * 3
    built = trie.conversation_trie(make(spark, convs))
    got = {(r["conv_id"], r["depth"]): tuple(r)[2:] for r in built.nodes.collect()}
    assert got == brute_force(convs)
    assert built.nodes.count() == len(got)


def test_conversations_without_turns_and_empty_tables(spark):
    turns = make(spark, {5: [("user", "a")]})
    built = trie.build_trie(trie.place_turns(turns), spark.createDataFrame([(5,), (3,), (None,), (3,)], "conv_id long"))
    assert {(r["conv_id"], r["depth"], r["n_convs"]) for r in built.nodes.collect()} == {(3, 0, 2), (5, 1, 1)}
    assert {tuple(r) for r in built.ends.collect()} == {(3, 0, 3), (5, 1, 5)}
    assert trie.conversation_trie(make(spark, {})).nodes.count() == 0
    nameless = spark.createDataFrame([(None, 1, "user", "a", "", 1)], SCHEMA)
    assert trie.conversation_trie(nameless).nodes.count() == 0


def test_null_turns_come_first_and_repeated_rows_count(spark):
    rows = [(1, 0, "u", "b", "", 0), (1, None, "u", "a", "", 0), (1, 0, "u", "b", "", 0), (2, 0, "u", "a", "", 0)]
    nodes = trie.conversation_trie(spark.createDataFrame(rows, SCHEMA)).nodes.collect()
    assert {(r["conv_id"], r["depth"]): r["n_convs"] for r in nodes} == {(1, 0): 2, (1, 1): 2, (1, 2): 1, (1, 3): 1}


def test_end_digests(spark):
    ends = [(c, 2, c % 3) for c in range(50)]
    got = trie.end_digests(spark.createDataFrame(ends, "conv_id long, depth long, node long")).collect()
    want = {n: hashlib.sha256(",".join(str(c) for c in range(50) if c % 3 == n).encode()).hexdigest() for n in range(3)}
    assert {r["node"]: r["sha256"] for r in got} == want and len(got) == 3
