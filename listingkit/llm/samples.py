"""Training rows for the text classifiers: a bounded, repeatable sample per class."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listingkit.llm.common import stored

FOLDS = 4
HELD_OUT_FOLD = 2


def held_out(doc_id: str = "doc_id") -> F.Column:
    """True for the quarter of ids that no classifier learns from; false for null ids."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % FOLDS == HELD_OUT_FOLD, F.lit(False))


def labelled_sample(docs: DataFrame, labels: DataFrame, per_class: int) -> DataFrame:
    """(text, label) of about ``per_class`` documents of each label, whole texts.

    ``labels`` has (doc_id, label). Ids are taken by their hash, so the sample is
    the same on every run; null ids, null labels and held-out ids never enter it.
    """
    ids = labels.where(F.col("doc_id").isNotNull() & F.col("label").isNotNull() & ~held_out()).select("doc_id", "label")
    ids = ids.dropDuplicates()
    shares = ids.groupBy("label").agg(F.least(F.lit(1.0), F.lit(float(per_class)) / F.count("*")).alias("share"))
    drawn = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < F.col("share") * 1_000_000
    chosen = stored(ids.join(F.broadcast(shares), "label").where(drawn).select("doc_id", "label"), "sample_ids")
    rows = docs.select("doc_id", "text").where(F.col("text").isNotNull()).join(F.broadcast(chosen), "doc_id")
    return stored(rows.dropDuplicates(["doc_id", "label"]).select("text", "label"), "sample_texts")
