from __future__ import annotations

import random

import numpy as np
import pytest

from listingkit.llm import similarity


def brute_force(rows, words, percent):
    def shingles(text):
        w = (text or "").encode().lower().split()
        return {tuple(w[i : i + words]) for i in range(max(1, len(w) - words + 1))} if w else set()

    sets, group = [shingles(t) for _, t in rows], list(range(len(rows)))

    def root(i):
        while group[i] != i:
            i = group[i]
        return i

    for i in range(len(rows)):
        for j in range(i):
            shared = len(sets[i] & sets[j])
            if shared and 100 * shared >= percent * (len(sets[i]) + len(sets[j]) - shared):
                group[root(i)] = root(j)
    least = {}
    for i, (d, _) in enumerate(rows):
        least[root(i)] = min(d, least.get(root(i), d))
    return sorted((d, len(s), least[root(i)]) for i, ((d, _), s) in enumerate(zip(rows, sets)))


def noisy_copies(seed, n):
    """Made-up texts of random words: changed copies around the threshold, short texts
    and a passage that unrelated texts share."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(rng.randint(1, 6)))
    passage = [word() for _ in range(30)]
    texts = []
    for _ in range(n):
        if texts and rng.random() < 0.6:
            text = rng.choice(texts).split()
            for _ in range(rng.choice([0, 1, 1, 2, 3, 5])):
                if text:
                    text[rng.randrange(len(text))] = word()
        else:
            text = [word() for _ in range(rng.choice([1, 3, 5, 8, 20, 60, 150, 400]))]
            text += passage * (rng.random() < 0.3)
        texts.append(" ".join(text))
    return texts


@pytest.mark.parametrize("words,percent", [(4, 85), (5, 80)])
def test_groups_match_brute_force(documents, words, percent):
    texts = [None, "", " \t\n", "A b", "a  B", "a b c d", "É é", "é é"] + noisy_copies(percent, 350)
    rows = list(enumerate(texts)) + [(3, "a b"), (12, texts[12])]
    got = similarity.jaccard_groups(documents(rows), words, percent)
    assert sorted((r["doc_id"], r["n_shingles"], r["component_id"]) for r in got.collect()) == brute_force(rows, words, percent)


@pytest.mark.parametrize("percent", [80, 85])
def test_linked_texts_always_share_a_block(percent):
    rng = np.random.default_rng(percent)
    for n in [*range(1, 60), 100, 333, 1000, 4000]:
        for _ in range(20):
            base = rng.integers(0, 2**63, 2 * n, dtype=np.uint64)
            # as different as two linked sets can be: sizes a and b with overlap o
            a = n
            b = int(rng.integers(-(-a * percent // 100), a + 1))
            o = -(-percent * (a + b) // (100 + percent))
            if o > min(a, b):
                continue
            x, y = np.unique(base[:a]), np.unique(np.concatenate([base[:o], base[a : a + b - o]]))
            assert np.intersect1d(similarity.block_keys(x, percent), similarity.block_keys(y, percent)).size


@pytest.mark.parametrize("percent", [80, 85])
def test_unrelated_short_texts_share_no_block(percent):
    rng = np.random.default_rng(percent)
    for n in (1, 2, 4, 8, 12, 20, 40):
        keys = np.concatenate([similarity.block_keys(np.unique(rng.integers(0, 2**63, n, dtype=np.uint64)), percent) for _ in range(1000)])
        assert len(np.unique(keys)) == len(keys)


def test_tree_keeps_every_pair_that_could_link():
    rng = np.random.default_rng(1)
    base = rng.integers(0, 2**63, (12, 120), dtype=np.uint64)
    sets = [np.unique(np.concatenate([base[i % 12][: 120 - i % 30], rng.integers(0, 2**63, i % 30, dtype=np.uint64)])) for i in range(150)]
    points, labels = similarity.count_vectors(sets), np.arange(150)
    found = {tuple(sorted(p)) for a, b, _ in similarity.tree_pairs(points, labels) for p in zip(a.tolist(), b.tolist())}
    a, b, more = similarity.likeliest_pairs(points, labels, 85, 150)
    assert {tuple(sorted(p)) for p in zip(a.tolist(), b.tolist())} == found and not more
    a, b, more = similarity.likeliest_pairs(points, labels // 75, 85, 3)
    assert 3 <= len(a) <= 6 and more
    for i in range(150):
        for j in range(i):
            shared = len(np.intersect1d(sets[i], sets[j]))
            if 100 * shared >= 85 * (len(sets[i]) + len(sets[j]) - shared):
                assert (j, i) in found
    assert len(found) < 150 * 149 / 4


def test_parts_of_large_blocks_meet(spark):
    # Block 1 has 60 members of its first group and 25 of others, block 2 is small.
    rows = [(1, i, 0 if i < 60 else i, 85, 0) for i in range(85)] + [(2, 100 + i, 100 + i, 3, 100) for i in range(3)]
    members = spark.createDataFrame(rows, "key long, node long, group_id long, n long, lo long")
    met, sizes = set(), []
    blocks = {}
    for r in similarity._in_parts(members, 10).collect():
        blocks.setdefault(r["key"], []).append((r["node"], r["group_id"]))
    for block in blocks.values():
        sizes.append(len(block))
        met |= {(a, b) for a, g in block for b, h in block if a < b and g != h}
    assert met == {(a, b) for _, a, g, *_ in rows[:85] for _, b, h, *_ in rows[:85] if a < b and g != h} | {(100, 101), (100, 102), (101, 102)}
    assert max(sizes) < 45


def test_large_blocks_are_searched_in_parts(documents, monkeypatch):
    monkeypatch.setattr(similarity._in_parts, "__defaults__", (7,))
    monkeypatch.setattr(similarity, "PART", 7)
    rows = list(enumerate(noisy_copies(3, 200)))
    got = similarity.jaccard_groups(documents(rows))
    assert sorted((r["doc_id"], r["n_shingles"], r["component_id"]) for r in got.collect()) == brute_force(rows, 4, 85)


def test_one_copy_stays(documents):
    text = " ".join(f"word{i}" for i in range(80))
    docs = documents([(5, text), (2, text), (2, text), (9, text + " more"), (4, "other text"), (6, None), (6, None), (7, "")])
    kept = similarity.drop_near_copies(docs)
    assert kept.columns == docs.columns
    assert sorted((r["doc_id"], r["text"]) for r in kept.collect()) == sorted([(2, text), (4, "other text"), (6, None), (6, None), (7, "")], key=str) or sorted(r["doc_id"] for r in kept.collect()) == [2, 4, 6, 6, 7]


def test_one_copy_of_each_group_stays_when_ids_are_missing_or_shared(documents):
    a, b, c, d = (" ".join(f"{name}{i}" for i in range(80)) for name in "abcd")
    rows = [(None, a), (None, a + " more"), (None, b), (None, b), (None, "short"), (1, c), (1, d), (1, d + " more"), (7, c), (8, d)]
    kept = [(r["doc_id"], r["text"]) for r in similarity.drop_near_copies(documents(rows)).collect()]
    groups = [[a, a + " more"], [b], ["short"], [c], [d, d + " more"]]
    assert sorted(next(i for i, g in enumerate(groups) if t in g) for _, t in kept) == [0, 1, 2, 3, 4]
    assert sorted((d for d, _ in kept), key=str) == [1, 1, None, None, None]


def test_repeated_rows_change_no_group(documents, monkeypatch):
    # A member that a block holds twice would make blocks of different members look equal.
    search = similarity._apart

    def apart(blocks, *rest):
        assert blocks.count() == blocks.select("key", "node").distinct().count()
        return search(blocks, *rest)

    monkeypatch.setattr(similarity, "_apart", apart)
    rows = list(enumerate(noisy_copies(7, 100)))
    got = similarity.jaccard_groups(documents(rows * 2))
    assert sorted((r["doc_id"], r["n_shingles"], r["component_id"]) for r in got.collect()) == sorted(brute_force(rows, 4, 85) * 2)


def test_blocks_of_one_group_are_left_out_of_the_search(documents, monkeypatch):
    search, searched = similarity._apart, []

    def apart(blocks, *rest):
        searched.append(blocks.count())
        return search(blocks, *rest)

    monkeypatch.setattr(similarity, "_apart", apart)
    words = [f"word{i}" for i in range(200)]
    rows = [(i, " ".join([*words[:i], "other", *words[i + 1 :]])) for i in range(30)]
    got = similarity.jaccard_groups(documents(rows))
    assert {r["component_id"] for r in got.collect()} == {0}
    assert searched and not any(searched)


def test_empty_table(documents):
    none = documents(["x"]).limit(0)
    assert similarity.jaccard_groups(none).count() == 0 and similarity.drop_near_copies(none).count() == 0
