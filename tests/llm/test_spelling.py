from __future__ import annotations

import random
import re
from collections import Counter

from listingkit.llm import spelling


def near(a, b):
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    long, short = (a, b) if len(a) > len(b) else (b, a)
    return any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def brute_force(counts, min_length=6, min_count=5, ratio=5):
    words = {w: n for w, n in counts.items() if len(w) >= min_length and n >= min_count}
    out, forms = {}, {}
    for w, n in words.items():
        around = [v for v in words if near(w, v)]
        best = min(around, key=lambda v: (-words[v], v), default=None)
        forms[w] = best if best and words[best] >= ratio * n else None
        out[w] = [forms[w], w, n, len(around), words[forms[w]] if forms[w] else None]
    for w in out:
        while forms[out[w][1]]:
            out[w][1] = forms[out[w][1]]
    return {w: tuple(v) for w, v in out.items()}


def test_forms_match_brute_force(spark):
    rng = random.Random(3)
    counts = {"".join(rng.choice("abé") for _ in range(rng.randint(5, 8))): rng.choice([1, 5, 5, 26, 130, 700, 4000]) for _ in range(900)}
    counts |= {"straße🙂": 5, "strasse🙂": 30, "strasse": 30, "x" * 3000: 9, "x" * 2999 + "y": 50}
    rows = [(w, n, 1) for w, n in counts.items()] + [(None, 9, 1)]
    got = spelling.spelling_forms(spark.createDataFrame(rows, "word string, n long, id int")).collect()
    assert {r["word"]: tuple(r)[1:] for r in got} == brute_force(counts)
    assert len(got) == len({r["word"] for r in got})


def test_words_are_counted_over_whole_texts(documents):
    texts = [None, "", "Étage étage ÉTAGE, a-b a_b 42", "Noodle noodle\nNOODLE", "z" * 5000, "Noodle noodle\nNOODLE"]
    want = Counter(w for t in texts if t for w in re.findall("[A-Za-zÀ-ÿ]+", t.encode().lower().decode()))
    assert {r["word"]: r["n"] for r in spelling.word_counts(documents(texts)).collect()} == want


def test_no_words(spark, documents):
    assert spelling.spelling_forms(spelling.word_counts(documents([]))).count() == 0
    one = spelling.spelling_forms(spark.createDataFrame([("single", 3), ("single", 4)], "word string, n long")).collect()
    assert [tuple(r) for r in one] == [("single", None, "single", 7, 0, None)]
