"""Randomised checks against plain-Python statements of the same rules."""

from __future__ import annotations

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from listingkit.functions import tokens as tk

# Characters that stress the rules: letters with accents, digits, separators,
# SQL wildcards, quotes and spaces.
ALPHABET = st.sampled_from(list("abcAB éÉüß01_%'\",&-."))
TEXT = st.text(ALPHABET, max_size=12)
SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))


def py_tokens(s):
    return re.findall(r"[^\W_]+", s.lower()) if s is not None else None


def py_levenshtein(a, b):
    prev = list(range(len(b) + 1))
    for i, ca in enumerate(a, 1):
        cur = [i]
        for j, cb in enumerate(b, 1):
            cur.append(min(prev[j] + 1, cur[j - 1] + 1, prev[j - 1] + (ca != cb)))
        prev = cur
    return prev[-1]


@SETTINGS
@given(names=st.lists(st.one_of(st.none(), TEXT), min_size=1, max_size=40), word=st.text("abé", min_size=1, max_size=3))
def test_predicates_match_python(spark, names, word):
    df = spark.createDataFrame([(i, n) for i, n in enumerate(names)], "doc_id int, name string")
    got = df.select(
        "doc_id",
        tk.tokens("name").alias("t"),
        tk.has_token("name", word).alias("term"),
        tk.has_prefix_token("name", word).alias("prefix"),
        tk.has_fuzzy_token("name", word, 1).alias("fuzzy"),
        tk.has_phrase("name", [word, word]).alias("phrase"),
        tk.has_near("name", word, "a", 1).alias("near"),
    ).collect()
    for r in got:
        toks = py_tokens(names[r.doc_id])
        assert r.t == toks
        toks = toks or []
        assert r.term == (word in toks)
        assert r.prefix == any(t.startswith(word) for t in toks)
        assert r.fuzzy == any(py_levenshtein(t, word) <= 1 for t in toks)
        assert r.phrase == any(toks[i] == word and toks[i + 1] == word for i in range(len(toks) - 1))
        pa = [i for i, t in enumerate(toks) if t == word]
        pb = [i for i, t in enumerate(toks) if t == "a"]
        assert r.near == any(abs(i - j) <= 1 for i in pa for j in pb)


CITIES = ["Oslo", "Rome"]


def brute_ranked(names, queries):
    """Plain-Python BM25 top pages and hit counts for each (id, words, rows)."""
    import math
    from collections import Counter

    docs = {d: py_tokens(n) or [] for d, n in names}
    with_tokens = {d: t for d, t in docs.items() if t}
    n = len(with_tokens)
    avgdl = sum(len(t) for t in with_tokens.values()) / n if n else 0.0
    df = Counter(t for toks in docs.values() for t in set(toks))
    pages, hits = {}, {}
    for rid, words, rows in queries:
        terms = {t for w in words for t in (py_tokens(w) or [])}
        page = 10 if rows is None else max(rows, 0)
        scores = {}
        for d, toks in docs.items():
            c = Counter(toks)
            present = [t for t in terms if c[t]]
            if present:
                scores[d] = round(
                    sum(
                        math.log(1 + (n - df[t] + 0.5) / (df[t] + 0.5))
                        * c[t] * 2.2 / (c[t] + 1.2 * (0.25 + 0.75 * len(toks) / avgdl))
                        for t in sorted(present)
                    ),
                    6,
                )
        ranked = sorted(scores.items(), key=lambda kv: (-kv[1], kv[0]))[:page]
        pages[rid] = [(i + 1, d, sc) for i, (d, sc) in enumerate(ranked)]
        hits[rid] = (len(scores), min(len(scores), page))
    return pages, hits


WORDS = st.sampled_from(["cafe", "bar", "noodle", "house", "the", "Cafe", "x"])


@SETTINGS
@given(
    names=st.lists(st.lists(WORDS, max_size=5).map(" ".join), min_size=1, max_size=40),
    queries=st.lists(
        st.tuples(st.lists(WORDS, max_size=3), st.one_of(st.none(), st.integers(-1, 4))), min_size=1, max_size=8
    ),
)
def test_pruned_ranking_matches_brute_force(spark, names, queries):
    from listingkit.operators import ranking

    named = [(f"d{i:02d}", n) for i, n in enumerate(names)]
    reqs = [(i, w, r) for i, (w, r) in enumerate(queries)]
    docs = spark.createDataFrame(named, "doc_id string, name string")
    req_df = spark.createDataFrame(reqs, "request_id long, terms array<string>, rows int")
    pages, hits = brute_ranked(named, reqs)
    got = {}
    for r in ranking.ranked_hits(req_df, docs).collect():
        got.setdefault(r.request_id, []).append((r.hit_rank, r.doc_id, round(r.score, 6)))
    for rid, page in pages.items():
        assert sorted(got.get(rid, [])) == [(k, d, round(s, 6)) for k, d, s in page]
    counts = {r.request_id: (r.hits, r.returned) for r in ranking.hit_counts(req_df, docs).collect()}
    assert counts == hits


def _union_find(rows):
    parent = {r[0]: r[0] for r in rows}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    first = {}
    for doc, name, city, url in rows:
        for k in ([("u", url)] if url != "/" else []) + ([("n", name, city)] if name != "nil" else []):
            if k in first:
                a, b = find(doc), find(first[k])
                parent[max(a, b)] = min(a, b)
            else:
                first[k] = doc
    return {d: find(d) for d in parent}


@SETTINGS
@given(
    docs=st.lists(
        st.tuples(st.sampled_from(["A", "B", "C", "nil"]), st.sampled_from(["X", "Y"]), st.sampled_from(["/", "/1", "/2", "/3", "/4"])),
        min_size=1,
        max_size=30,
    )
)
def test_duplicate_groups_match_union_find(spark, docs):
    from listingkit.operators import groups

    rows = [(f"d{i:02d}", n, c, u) for i, (n, c, u) in enumerate(docs)]
    df = spark.createDataFrame(rows, "doc_id string, name string, city string, url string")
    got = {r.doc_id: r.group_id for r in groups.duplicate_groups(df).collect()}
    assert got == _union_find(rows)


@SETTINGS
@given(
    docs=st.lists(
        st.tuples(st.sampled_from(["A", "B"]), st.sampled_from(["1", "2"]), st.integers(0, 3)), min_size=1, max_size=25
    )
)
def test_reload_dedupe_keeps_earliest_copy(spark, docs):
    import datetime as dt

    from listingkit.operators import documents
    from listingkit.sources.tables import HOTEL_DOCS

    base = dt.datetime(2026, 1, 1)
    rows = [(f"x{i:02d}", n, "C", r, "4.0", "1.0", "/", base + dt.timedelta(days=d)) for i, (n, r, d) in enumerate(docs)]
    got = sorted(r.doc_id for r in documents.dedupe_reloaded(spark.createDataFrame(rows, HOTEL_DOCS)).collect())
    best = {}
    for row in rows:
        key = row[1:7]
        if key not in best or (row[7], row[0]) < (best[key][7], best[key][0]):
            best[key] = row
    assert got == sorted(r[0] for r in best.values())
