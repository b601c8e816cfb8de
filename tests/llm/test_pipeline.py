"""The stages of the corpus pipeline, each on what the one before kept. All texts are made up."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline
from listingkit.llm.common import stored

SECRET = "hunter2hunter2"  # invented for this test


def words(seed, n=60):
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("aeioulnrst") for _ in range(rng.randint(3, 8))) for _ in range(n))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    item = words("item", 30)
    texts = {i: words(i) for i in range(40)}
    texts |= {100: texts[3], 101: texts[4] + " end", 102: f"{words(102)} {item} {words(103)}", 103: f"{words(104)} password={SECRET} {words(105)}"}
    texts |= {104: None, 105: "", 106: "12 34 !"}
    rows = [(i, t, "xx", "web", len(t or "")) for i, t in texts.items()]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def test_every_stage_works_on_what_the_one_before_kept(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, before = docs.columns, {r["doc_id"]: r["text"] for r in docs.collect()}
    dropped = [{104, 105, 106}, {100, 101}, {102}, set()]
    for (name, stage), gone in zip(corpus_pipeline.STAGES[:-1], dropped, strict=True):
        docs = stored(stage(spark, docs, folder), "stage_test")
        after = {r["doc_id"]: r["text"] for r in docs.collect()}
        assert docs.columns == columns and docs.count() == len(after)
        assert before.keys() - after.keys() == gone, name
        changed = {i for i in after if after[i] != before[i]}
        assert changed == ({103} if name == "secret redaction" else set())
        before = after
    assert SECRET not in before[103] and before[103].startswith(words(104)) and before[103].endswith(words(105))


def test_the_whole_run_places_the_kept_documents(spark, folder):
    rows = corpus_pipeline.run(spark, folder).collect()
    assert sorted(r["doc_id"] for r in rows) == [*range(40), 103]
    assert len({(r["sequence_id"], r["offset"]) for r in rows}) == len(rows)
