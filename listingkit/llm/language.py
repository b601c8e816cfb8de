"""Language of a text by the nearest of several centroids per language.

A text becomes a normalised TF-IDF vector over hashed character n-grams. Each
language is described by a few centroids, found by clustering a bounded sample of
its texts, so that different kinds of text in a language need not share one mean.
The nearest centroid by cosine gives the language. A text that lies much further
from every centroid than sample texts of its length do is rejected.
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

UNKNOWN = "und"
BITS = 13
SIZES = range(2, 5)
# Documents sampled per language to fit idf weights and centroids.
PER_LANGUAGE = 400
CENTROIDS = 4
# Rejected below this share of the median similarity of sample texts of its length.
NEAREST_SHARE = 0.4
_LENGTH_CLASSES = 24


@dataclass
class LanguageModel:
    languages: list[str]  # of each centroid
    centroids: np.ndarray
    idf: np.ndarray
    least: np.ndarray  # similarity below which a text is rejected, by length class

    def nearest(self, texts: list[str | None]) -> tuple[list[str], np.ndarray, np.ndarray]:
        """Languages, similarities (0 to 1) and rejections of whole texts."""
        names, scores, far = [], [], []
        for i in range(0, len(texts), 256):
            vectors, lengths = _vectors(texts[i : i + 256])
            found = _unit(vectors * self.idf) @ self.centroids.T
            best = found.argmax(axis=1)
            score = found[np.arange(len(best)), best].clip(0, 1)
            names += [self.languages[k] for k in best]
            scores.append(score)
            far.append(score < self.least[lengths])
        return names, np.concatenate(scores or [np.zeros(0)]), np.concatenate(far or [np.zeros(0, bool)])


def _length_class(data: bytes) -> int:
    return min(len(data).bit_length(), _LENGTH_CLASSES - 1)


def _vectors(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    counts, lengths = np.zeros((len(texts), 1 << BITS), dtype=np.float32), np.zeros(len(texts), dtype=np.int64)
    for i, text in enumerate(texts):
        data = letters(text)
        counts[i] = np.bincount(buckets(data, SIZES, BITS), minlength=1 << BITS)
        lengths[i] = _length_class(data)
    return np.log1p(counts, out=counts), lengths


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-9)


def _cluster(rows: np.ndarray, k: int, rounds: int = 12) -> np.ndarray:
    """Spherical k-means; a cluster that loses all members keeps its place."""
    centres = rows[np.linspace(0, len(rows) - 1, min(k, len(rows))).astype(int)]
    for _ in range(rounds):
        nearest = (rows @ centres.T).argmax(axis=1)
        centres = _unit(np.stack([rows[nearest == c].mean(axis=0) if (nearest == c).any() else centres[c] for c in range(len(centres))]))
    return centres


def fit_languages(docs: DataFrame, per_language: int = PER_LANGUAGE, centroids: int = CENTROIDS) -> LanguageModel | None:
    """Learn from the text and lang of documents outside the held-out fold.

    About ``per_language`` texts of each language are used. Each language is clustered in a
    task of its own; the driver receives weights, centroids and limits, never the texts or
    their vectors. None without labelled texts.
    """
    sample = labelled_sample(docs, docs.select("doc_id", F.col("lang").alias("label")), per_language)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for i in range(0, len(batch), 256):
                vectors = _vectors(list(batch["text"][i : i + 256]))[0]
                # The entry before the first bucket counts the texts.
                yield pd.DataFrame({"bucket": np.arange(-1, 1 << BITS), "n": np.append(len(vectors), np.count_nonzero(vectors, axis=0))})

    holding = sample.mapInPandas(count, "bucket int, n long").groupBy("bucket").agg(F.sum("n").alias("n")).orderBy("bucket").toPandas()
    if holding.empty:
        return None
    n = holding["n"].to_numpy()
    idf = np.log((1 + n[0]) / (1 + n[1:])).astype(np.float32) + np.float32(0.1)

    def cluster(own: pd.DataFrame) -> pd.DataFrame:
        centres = _cluster(_unit(_vectors(sorted(own["text"]))[0] * idf), centroids)
        return pd.DataFrame({"label": own["label"].iloc[0], "place": range(len(centres)), "centre": [c.astype(np.float32).tobytes() for c in centres]})

    found = sample.groupBy("label").applyInPandas(cluster, "label string, place int, centre binary").orderBy("label", "place").toPandas()
    centres = np.frombuffer(b"".join(found["centre"]), dtype=np.float32).reshape(len(found), -1)
    model = LanguageModel(list(found["label"]), centres, idf, np.zeros(_LENGTH_CLASSES, dtype=np.float32))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            scores = shared.value.nearest(list(batch["text"]))[1]
            yield pd.DataFrame({"size": [_length_class(letters(t)) for t in batch["text"]], "score": scores.astype(float)})

    usual = sample.mapInPandas(compare, "size int, score double").groupBy("size").agg(F.median("score").alias("score"), F.count("*").alias("n"))
    usual, known = {r["size"]: r["score"] for r in usual.where("n >= 10").collect()}, 0.0
    least = np.zeros(_LENGTH_CLASSES, dtype=np.float32)
    for size in range(_LENGTH_CLASSES):  # a length without enough sample texts takes the next shorter one's
        known = NEAREST_SHARE * usual[size] if size in usual else known
        least[size] = known
    return LanguageModel(model.languages, centres, idf, least)


def language_of(docs: DataFrame, model: LanguageModel | None, text: str = "text") -> F.Column:
    """Struct (lang, score, rejected) of a text column.

    A text that is null or has no letter is ``und`` with score 0 and rejected, and so
    is every text without a model.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang string, score double, rejected boolean")
    def nearest(texts: pd.Series) -> pd.DataFrame:
        names, scores, far = shared.value.nearest(list(texts))
        return pd.DataFrame({"lang": names, "score": scores.astype(float), "rejected": far})

    none = F.struct(F.lit(UNKNOWN).alias("lang"), F.lit(0.0).alias("score"), F.lit(True).alias("rejected"))
    if model is None:
        return none
    # Python functions run for every row, also inside when(); texts without letters are cheap.
    return F.when(F.col(text).rlike(r"\p{L}"), nearest(F.col(text))).otherwise(none)


def identify_languages(docs: DataFrame, model: LanguageModel | None = None) -> DataFrame:
    """(doc_id, held_out, lang_pred, score, rejected) for every row of ``docs``.

    Without a ``model`` one is fitted on ``docs``. Repeated rows are judged one by
    one, null ids are kept, other columns are ignored, an empty table stays empty.
    """
    model = model or fit_languages(docs)
    found = docs.select("doc_id", held_out().alias("held_out"), language_of(docs, model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.rejected")


def drop_unidentified(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose text is near some language, with all their columns.

    Without labelled texts to learn from, every text that has a letter stays.
    """
    model = fit_languages(docs)
    return docs.where(F.col("text").rlike(r"\p{L}") if model is None else ~language_of(docs, model)["rejected"])
