from __future__ import annotations

import random
import zlib

import numpy as np

from listingkit.llm import language, neighbours, toxicity

WORDS = {"en": "the house and water over there with light", "de": "das haus und wasser über dort mit licht", "fr": "la maison et eau sur là avec lumière"}


def texts(n, seed, extra=()):
    """Made-up texts of three languages; ``extra`` words go into every third one."""
    rng, rows = random.Random(seed), []
    for i in range(n):
        lang = rng.choice(list(WORDS))
        words = [rng.choice(WORDS[lang].split()) for _ in range(rng.randint(8, 60))]
        if extra and i % 3 == 0:
            words.insert(rng.randrange(len(words)), rng.choice(extra))
        rows.append((i, " ".join(words), lang))
    return rows


def test_languages_of_unseen_texts(spark):
    rows = texts(600, 1) + [(600, None, "en"), (601, "12 34 !", "en"), (602, "", None), (None, "the house and the water", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    got = {r["doc_id"]: r for r in language.identify_languages(docs).collect()}
    assert len(got) == len(rows)
    unseen = [r for r in rows[:600] if zlib.crc32(str(r[0]).encode()) % 4 == 2]
    assert all(got[i]["held_out"] for i, *_ in unseen)
    assert np.mean([got[i]["lang_pred"] == lang for i, _, lang in unseen]) > 0.98
    assert all(0 <= r["score"] <= 1 for r in got.values())
    assert [got[i]["lang_pred"] for i in (600, 601, 602)] == ["und"] * 3 and got[None]["lang_pred"] == "en"
    kept = {r["doc_id"] for r in language.drop_unidentified(docs).collect()}
    assert len(kept) > 590 and not kept & {600, 601, 602}


def test_odd_tables_of_languages(spark, documents):
    none = documents(["x"]).limit(0)
    assert language.identify_languages(none).count() == 0 and language.drop_unidentified(none).count() == 0
    # Repeated rows, and columns named like those that the model uses inside.
    rows = [(i, t, lang, 1, "x", None) for i, t, lang in texts(200, 3)] * 2
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, label int, found string, score double")
    assert language.identify_languages(docs).count() == 400
    kept = language.drop_unidentified(docs)
    assert kept.columns == docs.columns and kept.count() == 400


def test_every_language_gets_its_centroids(spark):
    rows = [(i, f"word{chr(97 + i % 26)}{chr(97 + i % 26)} " * 9, f"l{i % 26}") for i in range(520)]
    model = language.fit_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"), centroids=2)
    assert sorted(set(model.languages)) == sorted({r[2] for r in rows}) and len(model.languages) == len(model.centroids) == 52
    assert model.nearest(["wordcc wordcc", "wordzz"])[0] == ["l2", "l25"]


def test_texts_stay_when_no_language_is_labelled(documents):
    docs = documents(["the house", "12 34 !", None, "", "é"], lang=None)
    assert {r["doc_id"] for r in language.drop_unidentified(docs).collect()} == {0, 4}


def test_toxicity_of_unseen_texts(spark):
    rows = texts(900, 2, extra=["idiot", "scum"]) + [(900, None, "en"), (901, "", "en")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(900)] + [(5, None), (None, 1)], "doc_id long, toxic int")
    got = {r["doc_id"]: r for r in toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, labels)).collect()}
    unseen = [i for i in range(900) if got[i]["held_out"]]
    assert len(got) == 902 and np.mean([got[i]["predicted"] == (i % 3 == 0) for i in unseen]) > 0.97
    one = toxicity.fit_toxicity(docs, labels.where("toxic = 0"))
    assert one.score("anything") < 0.01


def test_neighbours_against_brute_force(spark):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(12, 16))
    points = centres[rng.integers(0, 12, 1500)] + 0.4 * rng.normal(size=(1500, 16))
    points[700:760] = points[700]  # equal vectors: ties go to the smaller id
    rows = [(i, [float(x) for x in p], 1) for i, p in enumerate(points)]
    odd = [(2000, None, 1), (2020, [0.0] * 16, 1), (2040, [float("nan")] * 16, 1), (2060, [None] * 16, 1), (None, rows[0][1], 1), rows[3]]
    got = neighbours.search(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, leaf int")).collect()
    found = {}
    for r in sorted(got, key=lambda r: (r["query_id"], r["rank"])):
        found.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
    assert set(found) == set(range(0, 1500, 20))
    hits = 0
    for q, own in found.items():
        scores = (points * points[q]).sum(axis=1)
        best = [i for i in np.lexsort((np.arange(1500), -scores)) if i != q][:20]
        hits += len({v for v, _ in own} & set(best))
        assert len(own) == 20 and own == sorted(own, key=lambda x: (-x[1], x[0])) and all(abs(s - scores[v]) < 1e-12 for v, s in own)
    assert hits / (20 * len(found)) >= 0.9


def test_small_leaves_still_give_all_neighbours(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "LEAF_VECTORS", 8)
    monkeypatch.setattr(neighbours, "calibrate", lambda *_: 1)
    points = np.random.default_rng(4).normal(size=(200, 4))
    got = neighbours.search(spark.createDataFrame([(i, p.tolist()) for i, p in enumerate(points)], "vec_id long, embedding array<double>"))
    assert {r["query_id"]: r["count"] for r in got.groupBy("query_id").count().collect()} == {i: 20 for i in range(0, 200, 20)}
