"""Toxicity score of whole texts by a linear classifier over character n-grams.

A feature is the presence of an n-gram, scaled by its naive Bayes log-count ratio:
how much more often it occurs in toxic than in other texts. A logistic regression
weighs these features. N-grams whose frequency hardly differs between the classes
are left out, which keeps long texts from gathering chance evidence.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listingkit.llm.ngrams import buckets, letters
from listingkit.llm.samples import held_out, labelled_sample

BITS = 18
SIZES = range(3, 7)
# Texts sampled per class to fit the classifier.
PER_CLASS = 5000
MAX_FEATURES = 20_000
# Standard errors by which an n-gram's frequency must differ between the classes.
LEAST_Z = 4.0
THRESHOLD = 0.3
_COUNT_TASKS = 8


@dataclass
class ToxicityModel:
    weights: np.ndarray  # of every bucket; 0 where it is no feature
    bias: float

    def score(self, text: str | None) -> float:
        found = buckets(letters(text), SIZES, BITS)
        found = np.unique(found[self.weights[found] != 0])
        return float(1 / (1 + np.exp(-np.clip(self.weights[found].sum() + self.bias, -30, 30))))


def _class_counts(sample: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Texts per class, and texts per class and bucket."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        texts, found = np.zeros(2, dtype=np.int32), np.zeros((2, 1 << BITS), dtype=np.int32)
        for batch in batches:
            for text, label in zip(batch["text"], batch["label"]):
                texts[label] += 1
                found[label, np.unique(buckets(letters(text), SIZES, BITS))] += 1
        yield pd.DataFrame({"texts": [texts.tobytes()], "found": [found.tobytes()]})

    texts, found = np.zeros(2), np.zeros((2, 1 << BITS))
    for row in sample.repartition(_COUNT_TASKS).mapInPandas(count, "texts binary, found binary").toLocalIterator():
        texts += np.frombuffer(row["texts"], dtype=np.int32)
        found += np.frombuffer(row["found"], dtype=np.int32).reshape(2, -1)
    return texts, found


def _regress(rows: np.ndarray, columns: np.ndarray, values: np.ndarray, labels: np.ndarray, width: int) -> tuple[np.ndarray, float]:
    """Logistic regression with an L2 penalty by full-batch adaptive gradient steps."""
    n, weights, bias = len(labels), np.zeros(width), 0.0
    seen, seen_bias = np.full(width, 1e-12), 1e-12
    for _ in range(200):
        margin = np.bincount(rows, values * weights[columns], minlength=n) + bias
        error = 1 / (1 + np.exp(-np.clip(margin, -30, 30))) - labels
        step = np.bincount(columns, values * error[rows], minlength=width) / n + weights / n
        seen += step**2
        seen_bias += error.mean() ** 2
        weights -= 0.1 * step / np.sqrt(seen)
        bias -= 0.1 * error.mean() / np.sqrt(seen_bias)
    return weights, bias


def fit_toxicity(docs: DataFrame, labels: DataFrame, per_class: int = PER_CLASS) -> ToxicityModel:
    """Learn from ``labels`` (doc_id, toxic 0 or 1) outside the held-out fold.

    With texts of one class only, every text gets that class's near-certain score;
    without any labelled text every score is near 0.
    """
    marks = labels.where(F.col("toxic").isin(0, 1)).select("doc_id", F.col("toxic").cast("int").alias("label"))
    sample = labelled_sample(docs, marks, per_class)
    texts, found = _class_counts(sample)
    if not texts.all():
        return ToxicityModel(np.zeros(1 << BITS, dtype=np.float32), 10.0 if texts[1] else -10.0)
    rates = (found + 0.5) / (texts[:, None] + 1)
    ratios = np.log(rates[1] / rates[0])
    share = (found.sum(axis=0) / texts.sum()).clip(1e-9)
    z = np.abs(found[1] / texts[1] - found[0] / texts[0]) / np.sqrt(share * (1 / texts).sum())
    z[found.sum(axis=0) < 2] = 0
    features = np.argsort(-z, kind="stable")[:MAX_FEATURES]
    features = features[z[features] >= LEAST_Z]
    column = np.full(1 << BITS, -1, dtype=np.int32)
    column[features] = np.arange(len(features))
    shared = docs.sparkSession.sparkContext.broadcast(column)

    def project(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            own = [shared.value[np.unique(buckets(letters(t), SIZES, BITS))] for t in batch["text"]]
            yield pd.DataFrame({"label": batch["label"], "own": [c[c >= 0].tobytes() for c in own]})

    data = sample.mapInPandas(project, "label int, own binary").orderBy("label", "own").toPandas()
    own = [np.frombuffer(o, dtype=np.int32) for o in data["own"]]
    rows, columns = np.repeat(np.arange(len(own)), [len(o) for o in own]), np.concatenate(own)
    fitted, bias = _regress(rows, columns, ratios[features][columns], data["label"].to_numpy(), len(features))
    weights = np.zeros(1 << BITS, dtype=np.float32)
    weights[features] = fitted * ratios[features]
    return ToxicityModel(weights, bias)


def score_toxicity(docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD) -> DataFrame:
    """(doc_id, held_out, score, predicted) for every row of ``docs``.

    A null or empty text has no n-grams and gets the score of the bias alone.
    Repeated rows are scored one by one and other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series([shared.value.score(t) for t in texts], dtype="float64")

    scored = docs.select("doc_id", held_out().alias("held_out"), score("text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
