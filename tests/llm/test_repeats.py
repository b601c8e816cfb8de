from __future__ import annotations

import random

import pytest

from listingkit.llm import repeats


def brute_force(rows, length):
    """Kept words and number of words of every row, by comparing all windows."""
    words = [(i, (t or "").encode().split()) for i, t in rows]
    homes = {}
    for i, w in words:
        for a in range(len(w) - length + 1):
            key = tuple(w[a : a + length])
            if i is not None:
                homes[key] = min(i, homes.get(key, i))
    out = []
    for i, w in words:
        gone = {a + k for a in range(len(w) - length + 1) for k in range(length) if i is not None and homes[tuple(w[a : a + length])] < i}
        out.append((i, len(w), len(gone), b" ".join(x for k, x in enumerate(w) if k not in gone).decode()))
    return sorted(out, key=str)


@pytest.mark.parametrize("length,shard,task,block", [(50, 20_000, 2_000_000, 5_000), (50, 40, 60, 7), (6, 30, 100, 10), (1, 5, 5, 5)])
def test_kept_words_match_brute_force(spark, documents, monkeypatch, length, shard, task, block):
    for name, value in (("SHARD_WINDOWS", shard), ("TASK_WINDOWS", task), ("BLOCK_WINDOWS", block)):
        monkeypatch.setattr(repeats, name, value)
    rng = random.Random(length)
    text = lambda n: [rng.choice("a b c d é f 🙂 h i j".split()) for _ in range(n)]
    passages = [text(length + rng.randint(-1, 30)) for _ in range(6)] + [["same"] * (length + 20)]
    rows = []
    for i in range(60):
        parts = [text(rng.choice([0, 3, 70])) for _ in range(3)]
        for part in parts[:2]:
            part += rng.choice(passages)
        rows.append((i * 7 % 61, rng.choice([" ", "\n\t", "  "]).join(w for p in parts for w in p)))
    rows += [(100, rows[3][1]), (100, rows[3][1]), (101, rows[3][1] + " end"), (None, rows[3][1]), (5, rows[7][1]), (102, None), (103, ""), (104, "  x\x1cy")]
    got = repeats.remove_repeats(documents(rows), length)
    assert got.columns == ["doc_id", "lang", "node", "key", "n_words", "n_removed", "text"]
    found = sorted(((r["doc_id"], r["n_words"], r["n_removed"], r["text"]) for r in got.collect()), key=str)
    assert found == brute_force(rows, length)


def test_without_documents(documents):
    assert repeats.remove_repeats(documents([])).count() == 0
