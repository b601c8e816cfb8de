"""Search jobs over the listing document collection's names."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listingkit import storage, workspace
from listingkit.operators import query_text, ranking, search
from listingkit.plans.sqltext import tokens
from listingkit.sources.tables import read_table, table_path

log = logging.getLogger(__name__)

T = tokens("name")


def _docs(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "hotel_docs")


def _id_name(df: DataFrame) -> DataFrame:
    return df.select("doc_id", "name")


def search_term(spark: SparkSession, folder: str, term: str = "cafe") -> DataFrame:
    return _id_name(search.search_term(_docs(spark, folder), "name", term))


SEARCH_TERM_SQL = f"SELECT doc_id, name FROM hotel_docs WHERE list_contains({T}, 'cafe')"


def search_boolean(
    spark: SparkSession,
    folder: str,
    all_of: Sequence[str] = (),
    any_of: Sequence[str] = ("cafe", "bistro"),
    none_of: Sequence[str] = ("bar",),
) -> DataFrame:
    """Names with all, any and none of the given words."""
    return _id_name(search.search_boolean(_docs(spark, folder), "name", all_of, any_of, none_of))


SEARCH_BOOLEAN_SQL = f"""SELECT doc_id, name FROM hotel_docs
WHERE (list_contains({T}, 'cafe') OR list_contains({T}, 'bistro')) AND NOT list_contains({T}, 'bar')"""


def search_phrase(spark: SparkSession, folder: str, phrase: str = "noodle house") -> DataFrame:
    return _id_name(search.search_phrase(_docs(spark, folder), "name", phrase))


SEARCH_PHRASE_SQL = f"""SELECT doc_id, name FROM hotel_docs
WHERE contains(' ' || array_to_string({T}, ' ') || ' ', ' noodle house ')"""


def search_near(spark: SparkSession, folder: str, a: str = "the", b: str = "kitchen", distance: int = 2) -> DataFrame:
    return _id_name(search.search_near(_docs(spark, folder), "name", a, b, distance))


SEARCH_NEAR_SQL = f"""
WITH t AS (SELECT doc_id, name, unnest({T}) AS tok, generate_subscripts({T}, 1) AS pos FROM hotel_docs)
SELECT DISTINCT a.doc_id, a.name FROM t a JOIN t b ON a.doc_id = b.doc_id
WHERE a.tok = 'the' AND b.tok = 'kitchen' AND abs(a.pos - b.pos) <= 2
"""


def search_prefix(spark: SparkSession, folder: str, prefix: str = "tratt") -> DataFrame:
    return _id_name(search.search_pattern(_docs(spark, folder), "name", prefix, "prefix"))


SEARCH_PREFIX_SQL = f"SELECT doc_id, name FROM hotel_docs WHERE len(list_filter({T}, lambda x: starts_with(x, 'tratt'))) > 0"


def search_wildcard(spark: SparkSession, folder: str, pattern: str = "b?str*") -> DataFrame:
    return _id_name(search.search_pattern(_docs(spark, folder), "name", pattern, "wildcard"))


SEARCH_WILDCARD_SQL = f"SELECT doc_id, name FROM hotel_docs WHERE len(list_filter({T}, lambda x: x GLOB 'b?str*')) > 0"


def search_regex(spark: SparkSession, folder: str, regex: str = "tra(t)+oria") -> DataFrame:
    return _id_name(search.search_pattern(_docs(spark, folder), "name", regex, "regex"))


SEARCH_REGEX_SQL = f"SELECT doc_id, name FROM hotel_docs WHERE len(list_filter({T}, lambda x: regexp_full_match(x, 'tra(t)+oria'))) > 0"


def search_fuzzy(spark: SparkSession, folder: str, word: str = "bistro", max_edits: int = 1) -> DataFrame:
    return _id_name(search.search_fuzzy(_docs(spark, folder), "name", word, max_edits))


# One edit of 'bistro' in code points: one substitution, or one character
# more or fewer. DuckDB's levenshtein counts bytes, so it is spelled out.
SEARCH_FUZZY_SQL = f"""SELECT doc_id, name FROM hotel_docs WHERE len(list_filter({T}, lambda x:
  (length(x) = 6 AND len(list_filter(range(1, 7), lambda i: substr(x, i, 1) <> substr('bistro', i, 1))) <= 1)
  OR (length(x) = 5 AND len(list_filter(range(1, 7), lambda i: substr('bistro', 1, i - 1) || substr('bistro', i + 1) = x)) > 0)
  OR (length(x) = 7 AND len(list_filter(range(1, 8), lambda i: substr(x, 1, i - 1) || substr(x, i + 1) = 'bistro')) > 0)
)) > 0"""


def search_rating_range(spark: SparkSession, folder: str, lo: float = 4.0, hi: float = 5.0) -> DataFrame:
    return search.search_range(_docs(spark, folder), "rating", lo, hi).select("doc_id", "rating")


SEARCH_RATING_RANGE_SQL = "SELECT doc_id, rating FROM hotel_docs WHERE TRY_CAST(rating AS DOUBLE) BETWEEN 4 AND 5"


def search_term_in_city(spark: SparkSession, folder: str, city: str = "Paris", word: str = "cafe") -> DataFrame:
    """The field query city:<city> combined with a whole-word query on the name."""
    docs = search.search_field(_docs(spark, folder), "city", city)
    return search.search_term(docs, "name", word).select("doc_id", "name", "city")


SEARCH_TERM_IN_CITY_SQL = f"SELECT doc_id, name, city FROM hotel_docs WHERE city = 'Paris' AND list_contains({T}, 'cafe')"


def search_top_rows(
    spark: SparkSession, folder: str, field: str = "city", value: str = "Berlin", rows: int = 10
) -> DataFrame:
    """First ``rows`` documents of the field query ``field:value``, by doc_id,
    with all fields; the number returned is reported once the page is written."""
    docs = _docs(spark, folder)
    page = search.search_top(docs, F.col(field) == F.lit(value), [F.col("doc_id").asc()], rows)
    page, obs = search.observe_hit_count(page)
    path = f"{workspace.job_dir(spark, 'search_top_rows')}/page"
    page.write.parquet(path)
    log.info("search %s:%s returned %d documents", field, value, obs.get["returned"])
    return spark.read.schema(docs.schema).parquet(path)


SEARCH_TOP_ROWS_SQL = "SELECT * FROM hotel_docs WHERE city = 'Berlin' ORDER BY doc_id LIMIT 10"


def term_frequencies(spark: SparkSession, folder: str) -> DataFrame:
    return ranking.term_frequencies(_docs(spark, folder)).select("doc_id", "term", "tf")


TERM_FREQUENCIES_SQL = f"""
SELECT doc_id, term, CAST(count(*) AS BIGINT) AS tf FROM (SELECT doc_id, unnest({T}) AS term FROM hotel_docs)
GROUP BY doc_id, term
"""


def ranking_statistics(spark: SparkSession, folder: str) -> DataFrame:
    return ranking.collection_stats(_docs(spark, folder))


RANKING_STATISTICS_SQL = f"""
SELECT CAST(count(*) AS BIGINT) AS docs, CAST(coalesce(sum(dl), 0) AS BIGINT) AS tokens,
       CASE WHEN count(*) > 0 THEN sum(dl) / count(*) END AS avgdl
FROM (SELECT len({T}) AS dl FROM hotel_docs) WHERE dl > 0
"""


def search_ranked(spark: SparkSession, folder: str, words: Sequence[str] = ("cafe", "kitchen"), rows: int = 10) -> DataFrame:
    """First ``rows`` documents by BM25 for ``words``."""
    return ranking.search_ranked(_docs(spark, folder), words, rows)


def _ranked_sql(weights: dict[str, float]) -> str:
    q = " UNION ALL ".join(f"SELECT '{t}' AS term, {w} AS w" for t, w in weights.items())
    return f"""
WITH d AS (SELECT doc_id, {T} AS toks FROM hotel_docs),
st AS (SELECT count(*) AS n, avg(len(toks)) AS avgdl FROM d WHERE len(toks) > 0),
p AS (SELECT doc_id, len(toks) AS dl, unnest(toks) AS term FROM d),
tf AS (SELECT doc_id, dl, term, count(*) AS tf FROM p GROUP BY ALL),
q AS ({q}),
df AS (SELECT term, count(*) AS df FROM tf WHERE term IN (SELECT term FROM q) GROUP BY term),
s AS (
  SELECT tf.doc_id, round(sum(q.w * ln(1 + (st.n - df.df + 0.5) / (df.df + 0.5)) * tf.tf * 2.2
           / (tf.tf + 1.2 * (0.25 + 0.75 * tf.dl / st.avgdl))), 6) AS score
  FROM tf JOIN q USING (term) JOIN df USING (term), st GROUP BY tf.doc_id)
SELECT doc_id, score FROM s ORDER BY score DESC, doc_id LIMIT 10
"""


SEARCH_RANKED_SQL = _ranked_sql({"cafe": 1.0, "kitchen": 1.0})


def search_ranked_boosted(
    spark: SparkSession,
    folder: str,
    words: Sequence[str] = ("cafe", "kitchen"),
    weights: Sequence[float] = (2.0, 0.5),
    rows: int = 10,
) -> DataFrame:
    """First ``rows`` documents by BM25 with a weight for each word."""
    return ranking.search_ranked(_docs(spark, folder), dict(zip(words, weights, strict=True)), rows)


SEARCH_RANKED_BOOSTED_SQL = _ranked_sql({"cafe": 2.0, "kitchen": 0.5})


def build_term_index(spark: SparkSession, folder: str) -> DataFrame:
    """Inverted index of names, stored clustered and sorted by term."""
    path = f"{workspace.job_dir(spark, 'build_term_index')}/term_index"
    ranking.write_term_index(ranking.term_index(_docs(spark, folder)), path)
    return spark.read.parquet(path)


BUILD_TERM_INDEX_SQL = f"""
WITH tf AS (SELECT doc_id, term, count(*) AS tf FROM (SELECT doc_id, unnest({T}) AS term FROM hotel_docs) GROUP BY ALL)
SELECT term, doc_id, CAST(tf AS BIGINT) AS tf, CAST(count(*) OVER (PARTITION BY term) AS BIGINT) AS df FROM tf
"""


def term_index_table(spark: SparkSession, folder: str) -> str:
    """Path of the stored term index of ``folder``'s hotel_docs, built on first
    use and reused while the documents file is unchanged."""
    source = table_path(folder, "hotel_docs")
    final = workspace.materialized_dir(spark, "term_index", storage.fingerprint(spark, source, salt="term-index-v2"))
    if not storage.exists(spark, final):
        staging = f"{workspace.job_dir(spark, 'term_index')}/index"
        ranking.write_term_index(ranking.lookup_index(_docs(spark, folder)), staging)
        storage.rename(spark, staging, final)
    return final


def search_term_indexed(spark: SparkSession, folder: str, term: str = "cafe") -> DataFrame:
    """The whole-word query of ``search_term`` answered from the stored term
    index: a filtered scan of the index instead of tokenizing every name."""
    index = spark.read.parquet(term_index_table(spark, folder))
    return _id_name(ranking.index_lookup(index, term))


SEARCH_TERM_INDEXED_SQL = SEARCH_TERM_SQL


def batch_ranked_search(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct logged keyword search with its first page of hits."""
    return ranking.ranked_hits(read_table(spark, folder, "search_requests"), _docs(spark, folder))


_REQUESTS = f"""
req AS (SELECT DISTINCT ON (request_id) request_id, terms, rows FROM search_requests),
rq AS (SELECT request_id, CASE WHEN rows IS NULL THEN 10 ELSE greatest(rows, 0) END AS page,
              coalesce(list_distinct(flatten(list_transform(terms, lambda x: coalesce({tokens('x')}, [])))), []) AS q FROM req),
qt AS (SELECT DISTINCT request_id, page, unnest(q) AS term FROM rq),
d AS (SELECT doc_id, {T} AS toks FROM hotel_docs),
tf AS (SELECT doc_id, dl, term, count(*) AS tf FROM (SELECT doc_id, len(toks) AS dl, unnest(toks) AS term FROM d) GROUP BY ALL)
"""

BATCH_RANKED_SEARCH_SQL = f"""
WITH {_REQUESTS},
st AS (SELECT count(*) AS n, avg(len(toks)) AS avgdl FROM d WHERE len(toks) > 0),
df AS (SELECT term, count(*) AS df FROM tf GROUP BY term),
s AS (
  SELECT qt.request_id, qt.page, tf.doc_id,
         round(sum(ln(1 + (st.n - df.df + 0.5) / (df.df + 0.5)) * tf.tf * 2.2
               / (tf.tf + 1.2 * (0.25 + 0.75 * tf.dl / st.avgdl))), 6) AS score
  FROM qt JOIN tf USING (term) JOIN df USING (term), st GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY score DESC, doc_id) AS hit_rank FROM s)
SELECT request_id, CAST(hit_rank AS INTEGER) AS hit_rank, doc_id, score FROM r WHERE hit_rank <= page
"""


def search_hit_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per distinct logged keyword search: documents matched and returned."""
    return ranking.hit_counts(read_table(spark, folder, "search_requests"), _docs(spark, folder))


SEARCH_HIT_COUNTS_SQL = f"""
WITH {_REQUESTS},
h AS (SELECT request_id, count(DISTINCT doc_id) AS hits FROM qt JOIN tf USING (term) GROUP BY request_id)
SELECT rq.request_id, CAST(coalesce(h.hits, 0) AS BIGINT) AS hits,
       CAST(least(coalesce(h.hits, 0), rq.page) AS BIGINT) AS returned
FROM rq LEFT JOIN h USING (request_id)
"""


def raw_query_search(spark: SparkSession, folder: str, malformed_root: str | None = None) -> DataFrame:
    """Every logged query string's page of documents. Requests with a malformed string find
    nothing and are listed in a table at ``malformed_root`` (a new folder by default)."""
    requests = read_table(spark, folder, "query_requests")
    out = malformed_root or f"{workspace.job_dir(spark, 'raw_query_search')}/malformed"
    query_text.malformed_requests(requests).write.parquet(out)
    return query_text.answer_queries(requests, _docs(spark, folder))


def search_query_string(spark: SparkSession, folder: str, query: str = "*:*", rows: int | None = None) -> DataFrame:
    """The page of documents that one query string finds."""
    return query_text.search_query(_docs(spark, folder), query, rows)
