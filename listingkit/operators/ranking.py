"""Term statistics, the term index and BM25 relevance ranking.

The score of a document for a set of query terms is the sum over the terms it
contains of

    weight * ln(1 + (N - df + 0.5) / (df + 0.5)) * tf * (k1 + 1)
           / (tf + k1 * (1 - b + b * dl / avgdl))

with k1 = 1.2 and b = 0.75 (Robertson and Zaragoza, 2009; the 1 inside the
logarithm keeps weights positive). tf is the term's count in the document, dl
its token count, df the number of documents holding the term, N the number of
documents with at least one token and avgdl their mean dl. Scores are rounded
to 6 decimals before ordering by score descending, then document id.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from listingkit import workspace
from listingkit.functions.tokens import tokens
from listingkit.operators.common import broadcast_if_small

K1 = 1.2
B = 0.75
SCORE_DECIMALS = 6
DEFAULT_PAGE = 10
# Buckets in which the documents of one part of a query are ranked first.
GROUP_BUCKETS = 64


def doc_tokens(docs: DataFrame, key: str = "doc_id", field: str = "name") -> DataFrame:
    return docs.select(F.col(key), tokens(F.col(field)).alias("_toks"))


def term_frequencies(docs: DataFrame, key: str = "doc_id", field: str = "name") -> DataFrame:
    """(key, term, tf): one row per document and distinct token of its field."""
    return (
        doc_tokens(docs, key, field)
        .select(key, F.explode("_toks").alias("term"))
        .groupBy(key, "term")
        .agg(F.count(F.lit(1)).alias("tf"))
    )


def postings(
    docs: DataFrame,
    key: str = "doc_id",
    field: str = "name",
    terms: Sequence[str] | None = None,
    asked: DataFrame | None = None,
) -> DataFrame:
    """(key, term, tf, dl) for every token, or only for ``terms``, or for those in the column
    ``term`` of ``asked``. Filtering the token array before exploding keeps the rows for other
    terms from ever being produced. For every token, documents are shuffled by key before their
    tokens are made, since a document's tokens repeat its key; asked tokens, few in most
    documents, are shuffled by key themselves."""
    docs = docs if terms is not None or asked is not None else docs.select(key, field).repartition(key)
    toks = doc_tokens(docs, key, field).select(key, "_toks", F.size("_toks").alias("dl"))
    arr = F.col("_toks")
    if terms is not None:
        wanted = F.array(*[F.lit(t) for t in terms]) if terms else F.array().cast("array<string>")
        arr = F.filter(arr, lambda t: F.array_contains(wanted, t))
    found = toks.select(key, "dl", F.explode(arr).alias("term"))
    if asked is not None:
        found = found.join(asked, "term", "left_semi").repartition(key)
    return found.groupBy(key, "term", "dl").agg(F.count(F.lit(1)).alias("tf"))


def collection_stats(docs: DataFrame, field: str = "name") -> DataFrame:
    """One row: docs (with at least one token), tokens (in all fields), avgdl."""
    dl = docs.select(F.size(tokens(F.col(field))).alias("dl")).where(F.col("dl") > 0)
    return dl.agg(
        F.count(F.lit(1)).alias("docs"),
        F.coalesce(F.sum("dl"), F.lit(0)).cast("long").alias("tokens"),
    ).select("docs", "tokens", F.when(F.col("docs") > 0, F.col("tokens") / F.col("docs")).alias("avgdl"))


def bm25(tf: Column, df: Column, dl: Column, n_docs: Column, avgdl: Column, weight: Column | float = 1.0) -> Column:
    w = weight if isinstance(weight, Column) else F.lit(float(weight))
    idf = F.log(F.lit(1.0) + (n_docs - df + F.lit(0.5)) / (df + F.lit(0.5)))
    norm = tf + F.lit(K1) * (F.lit(1.0 - B) + F.lit(B) * dl / avgdl)
    return w * idf * tf * F.lit(K1 + 1.0) / norm


def _stats_scalar(docs: DataFrame | None, field: str, stats: DataFrame | None = None) -> tuple[Column, Column]:
    """N and avgdl as one scalar subquery: computed once, used in every row.
    ``stats`` is a precomputed ``collection_stats`` row, if there is one."""
    st = stats if stats is not None else collection_stats(docs, field)
    s = st.select(F.struct("docs", "avgdl").alias("s")).scalar()
    return s["docs"], s["avgdl"]


def search_ranked(
    docs: DataFrame,
    terms: Sequence[str] | Mapping[str, float],
    rows: int = DEFAULT_PAGE,
    key: str = "doc_id",
    field: str = "name",
) -> DataFrame:
    """Top ``rows`` documents by BM25 for literal query terms (optionally a
    weight per term). Only postings of the query terms are materialised; df
    comes from them, N and avgdl from one scalar pass over the collection."""
    weights = dict(terms) if isinstance(terms, Mapping) else {t: 1.0 for t in terms}
    weights = {t.lower(): float(w) for t, w in weights.items()}
    if not weights:
        return docs.sparkSession.createDataFrame([], f"{key} string, score double")
    n_docs, avgdl = _stats_scalar(docs, field)
    p = postings(docs, key, field, list(weights))
    dfs = p.groupBy("term").agg(F.count(F.lit(1)).alias("df"))
    wmap = F.create_map(*[x for t, w in weights.items() for x in (F.lit(t), F.lit(w))])
    scored = (
        p.join(F.broadcast(dfs), "term")  # at most one row per query term
        .select(key, bm25(F.col("tf"), F.col("df"), F.col("dl"), n_docs, avgdl, wmap[F.col("term")]).alias("s"))
        .groupBy(key)
        .agg(F.round(F.sum("s"), SCORE_DECIMALS).alias("score"))
    )
    return scored.orderBy(F.col("score").desc(), F.col(key).asc()).limit(rows)


# Batch search over a request log -------------------------------------------------


def request_queries(requests: DataFrame) -> DataFrame:
    """One row per distinct request_id: ``query`` (sorted distinct tokens of
    all its words) and ``page`` (rows; 10 when null; 0 when rows <= 0)."""
    empty = F.array().cast("array<string>")
    q = F.array_sort(F.array_distinct(F.flatten(F.transform(F.col("terms"), lambda t: F.coalesce(tokens(t), empty)))))
    page = F.when(F.col("rows").isNull(), F.lit(DEFAULT_PAGE)).otherwise(F.greatest(F.col("rows"), F.lit(0)))
    # Copies of a request are equal rows, so distinct on the derived columns
    # removes them. Every later use needs all three columns, so all uses share
    # one aggregate and one shuffle of the log.
    return requests.select(
        "request_id", F.coalesce(q, empty).alias("query"), page.cast("int").alias("page")
    ).distinct()


def _query_terms(queries: DataFrame) -> DataFrame:
    """(query, term, k) for each distinct non-empty query; k is the largest
    page asked with that query. Equal queries share all later work."""
    return (
        queries.where((F.col("page") > 0) & (F.size("query") > 0))
        .groupBy("query")
        .agg(F.max("page").alias("k"))
        .select("query", "k", F.explode("query").alias("term"))
    )


def _alike(asked: DataFrame, key: str) -> DataFrame:
    """(key, alike): each document of ``asked`` postings and the set of its words."""
    return asked.groupBy(key).agg(F.array_sort(F.collect_set("term")).alias("alike"))


def _parts(words: Column) -> Column:
    """The parts of a query whose ``words`` are ordered from the rarest: each word alone, and
    each two words followed by all words after the second."""
    n = F.size(words)
    alone = F.transform(words, lambda w: F.array(w))
    pairs = F.transform(
        words,
        lambda w, i: F.transform(F.slice(words, i + 2, n), lambda _, j: F.concat(F.array(w), F.slice(words, i + j + 2, n))),
    )
    return F.concat(alone, F.flatten(pairs))


def _part_hits(parts: DataFrame, words: DataFrame, key: str) -> DataFrame:
    """(part, k, key, score): the documents holding the first two words of each part (or its
    only one), with their score for all of its words.

    ``words`` has (key, df, term, s): the documents' asked words with their share of a score.
    """
    rarest = F.array_sort(F.collect_list(F.struct("df", "term", "s")))
    docs = words.groupBy(key).agg(rarest.alias("words"))
    one = docs.select(key, F.posexplode("words").alias("i", "w"), "words")
    later = F.slice("words", F.col("i") + 2, F.size("words"))
    alone = one.select(F.col("w.term").alias("part_word"), key, F.round("w.s", SCORE_DECIMALS).alias("score"))
    alone = parts.where(F.size("part") == 1).join(alone, F.col("part")[0] == F.col("part_word"))
    two = one.select(key, "w", F.posexplode(later).alias("j", "v"), later.alias("later"))
    two = two.select(key, F.col("w.term").alias("a"), F.col("v.term").alias("b"), F.col("w.s").alias("s"), F.slice("later", F.col("j") + 1, F.size("later")).alias("later"))
    longer = parts.where(F.size("part") > 1).withColumns({"a": F.col("part")[0], "b": F.col("part")[1]})
    total = F.aggregate(F.filter("later", lambda w: F.array_contains("part", w["term"])), F.col("s"), lambda s, w: s + w["s"])
    both = longer.join(two, ["a", "b"]).select("part", "k", key, F.round(total, SCORE_DECIMALS).alias("score"))
    return alone.select("part", "k", key, "score").unionByName(both)


def ranked_hits(
    requests: DataFrame,
    docs: DataFrame | None,
    key: str = "doc_id",
    field: str = "name",
    index: DataFrame | None = None,
    stats: DataFrame | None = None,
) -> DataFrame:
    """For every distinct request: its first ``page`` hits by score, then key.
    Columns: request_id, hit_rank (1 is best), key, score.

    Queries share their parts (see :func:`_parts`), and only the first documents of a part
    ever meet a query. A document is scored in full by the part that begins with the two
    rarest query words it holds. Documents before it in that part have at least the same
    score for the whole query, so a page of every part holds the page of the query. A common
    word is thus ranked once, however many queries ask for it. A stored ``index``
    (``postings``) and ``stats`` (``collection_stats``) replace the scan of ``docs``.
    """
    queries = request_queries(requests)
    index = index if index is not None else postings(docs, key, field)
    n_docs, avgdl = _stats_scalar(docs, field, stats)
    qterms = _query_terms(queries)
    workspace.ensure_checkpoint_dir(index.sparkSession)
    asked = index.join(qterms.select("term").distinct(), "term", "left_semi")
    # One row for each asked word. Sent to the postings, it leaves them in place.
    dfs = broadcast_if_small(asked.groupBy("term").agg(F.count_distinct(key).alias("df")).checkpoint())
    share = bm25(F.col("tf"), F.col("df"), F.col("dl"), n_docs, avgdl)
    words = asked.join(dfs, "term").select(key, "df", "term", share.alias("s"))
    rarest = F.transform(F.array_sort(F.collect_list(F.struct("df", "term"))), lambda w: w["term"])
    ordered = qterms.join(dfs, "term").groupBy("query", "k").agg(rarest.alias("words"))
    by_part = ordered.select("query", "k", F.explode(_parts(F.col("words"))).alias("part"))
    found = _part_hits(by_part.groupBy("part").agg(F.max("k").alias("k")), words, key)
    max_page = queries.agg(F.max("page")).first()[0] or 0
    best = [F.col("score").desc(), F.col(key).asc()]
    first = lambda df, *by: df.withColumn("r", F.row_number().over(Window.partitionBy(*by).orderBy(*best))).where(F.col("r") <= F.lit(max_page))
    # First within buckets of a part, so that a common word is never ranked by one task
    # however long the asked pages are.
    found = first(found.withColumn("b", F.pmod(F.xxhash64(key), F.lit(GROUP_BUCKETS))), "part", "b")
    firsts = first(found.where("r <= k"), "part").select("part", key, "score", "r")
    scored = by_part.join(firsts, "part").where("r <= k").groupBy("query", key).agg(F.max("score").alias("score"))
    top = first(scored, "query").select("query", key, "score", F.col("r").alias("hit_rank"))
    return (
        queries.where(F.col("page") > 0)
        .join(top, "query")
        .where(F.col("hit_rank") <= F.col("page"))
        .select("request_id", F.col("hit_rank").cast("int"), key, "score")
    )


def hit_counts(
    requests: DataFrame,
    docs: DataFrame,
    key: str = "doc_id",
    field: str = "name",
    index: DataFrame | None = None,
) -> DataFrame:
    """Per distinct request: hits (documents with at least one query term) and
    returned (the smaller of hits and the page size).

    Documents are counted per set of asked words. A document counts for a query by the most
    common of its words that the document holds. So a common word is counted once for all
    queries with the same more common words, however many rare words it is asked with.
    """
    workspace.ensure_checkpoint_dir(requests.sparkSession)
    queries = request_queries(requests).checkpoint()
    terms = queries.where(F.size("query") > 0).select("query").distinct().select(
        "query", F.explode("query").alias("term")
    )
    # Sent to the documents, the asked words leave all other words where they are.
    words = broadcast_if_small(queries.select(F.explode("query").alias("term")).distinct())
    asked = postings(docs, key, field, asked=words) if index is None else index.join(words, "term", "left_semi")
    sets = _alike(asked, key).groupBy("alike").agg(F.count(F.lit(1)).alias("n"))
    holding = sets.select("alike", "n", F.explode("alike").alias("term"))
    dfs = holding.groupBy("term").agg(F.sum("n").alias("df"))
    rarest = F.array_sort(F.collect_list(F.struct("df", "term")))["term"]
    ordered = terms.join(dfs, "term").groupBy("query").agg(rarest.alias("words"))
    later = F.slice("words", F.col("i") + 2, F.size("words")).alias("later")
    parts = ordered.select("query", "words", F.posexplode("words").alias("i", "term")).select("query", "term", later)
    met = parts.select("term", "later").distinct().join(holding, "term").where(~F.arrays_overlap("alike", "later"))
    counted = met.groupBy("term", "later").agg(F.sum("n").alias("n"))
    per_query = parts.join(counted, ["term", "later"]).groupBy("query").agg(F.sum("n").alias("hits"))
    return queries.join(per_query, "query", "left").select(
        "request_id",
        F.coalesce(F.col("hits"), F.lit(0)).cast("long").alias("hits"),
        F.least(F.coalesce(F.col("hits"), F.lit(0)), F.col("page")).cast("long").alias("returned"),
    )


def term_index(docs: DataFrame, key: str = "doc_id", field: str = "name") -> DataFrame:
    """(term, key, tf, df) for every token of every document. df comes from a
    grouped count joined back on term, which adaptive execution can split when
    one term is in a large share of documents."""
    tf = term_frequencies(docs, key, field)
    dfs = tf.groupBy("term").agg(F.count(F.lit(1)).alias("df"))
    return tf.join(dfs, "term").select("term", key, "tf", "df")


def write_term_index(index: DataFrame, path: str, key: str = "doc_id", files: int | None = None) -> None:
    """Store the index range-partitioned and sorted by (term, key): each file
    and row group covers a narrow term range, so a lookup of one term reads only
    the files and row groups whose min/max statistics contain it. Ranges are
    cut on (term, key), so a very common term is spread over several files.
    Without ``files`` the number of ranges follows the data: adaptive execution
    sizes the range shuffle like any other."""
    ranged = index.repartitionByRange(files, "term", key) if files else index.repartitionByRange("term", key)
    ranged.sortWithinPartitions("term", key).write.mode("overwrite").parquet(path)


def lookup_index(docs: DataFrame, key: str = "doc_id", field: str = "name") -> DataFrame:
    """(term, key, field): the documents of every term with their searched text."""
    terms = F.explode(F.array_distinct(tokens(F.col(field))))
    return docs.select(terms.alias("term"), key, field)


def index_lookup(index: DataFrame, term: str) -> DataFrame:
    """Documents holding ``term``, from a stored ``lookup_index`` alone. The equality
    filter reaches the Parquet scan, whose min/max statistics skip every file and row
    group of a term-sorted index that cannot hold the term."""
    return index.where(F.col("term") == F.lit(term.lower())).drop("term")
