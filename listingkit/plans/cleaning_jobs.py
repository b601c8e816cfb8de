"""Jobs that find and repair dirt in listings before a load, or in what users search for."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listingkit import workspace
from listingkit.functions.tokens import tokens
from listingkit.operators import reviews, typos
from listingkit.plans.sqltext import LISTED
from listingkit.plans.sqltext import tokens as sql_tokens
from listingkit.sources.city_split import keep_listed_cities
from listingkit.sources.tables import read_table


def find_name_typos(spark: SparkSession, folder: str) -> DataFrame:
    """Names in the same city that differ by one typing slip."""
    listings = keep_listed_cities(read_table(spark, folder, "restaurants"), read_table(spark, folder, "split_cities"))
    return typos.name_typos(listings)


# One edit makes two texts equal around one place: the rest after the common prefix, less
# its first character on one side or both, is the same.
FIND_NAME_TYPOS_SQL = f"""
WITH names AS (SELECT city, name, count(DISTINCT id_ta) AS n FROM {LISTED} WHERE name <> '' GROUP BY ALL),
pairs AS (
    SELECT a.city, a.name AS a, b.name AS b, a.n AS na, b.n AS nb,
        list_max(list_transform(range(0, length(a.name) + 1), lambda i: CASE WHEN left(a.name, i) = left(b.name, i) AND i <= length(b.name) THEN i END)) AS p
    FROM names a JOIN names b ON a.city = b.city AND a.name < b.name AND abs(length(a.name) - length(b.name)) <= 1)
SELECT city, a AS name_a, b AS name_b, na AS listings_a, nb AS listings_b FROM pairs
WHERE substr(a, p + 1 + (length(a) >= length(b))::INT) = substr(b, p + 1 + (length(b) >= length(a))::INT)
"""


def suggest_spellings(spark: SparkSession, folder: str) -> DataFrame:
    """A known word for every searched word that no listing document has."""
    requests = read_table(spark, folder, "search_requests").select("request_id", F.explode("terms").alias("term"))
    words = requests.select("request_id", F.explode(tokens("term")).alias("word"))
    asked = words.groupBy("word").agg(F.count_distinct("request_id").alias("requests"))
    names = read_table(spark, folder, "hotel_docs").select(F.explode(F.array_distinct(tokens("name"))).alias("word"))
    known = names.groupBy("word").agg(F.count("*").alias("docs"))
    unknown = asked.join(known, "word", "left_anti")
    return unknown.join(typos.nearest_words(unknown, known), "word", "left").select("word", "requests", "suggestion", "edits")


SUGGEST_SPELLINGS_SQL = f"""
WITH words AS (
    SELECT request_id, unnest({sql_tokens('term')}) AS word FROM (SELECT request_id, unnest(terms) AS term FROM search_requests)),
known AS (SELECT word, count(*) AS docs FROM (SELECT unnest(list_distinct({sql_tokens('name')})) AS word FROM hotel_docs) GROUP BY word),
asked AS (SELECT word, count(DISTINCT request_id) AS requests FROM words WHERE word NOT IN (SELECT word FROM known) GROUP BY word)
SELECT a.word, any_value(requests) AS requests, first(k.word ORDER BY d, docs DESC, k.word) AS suggestion, min(d) AS edits FROM asked a
LEFT JOIN (SELECT a.word AS asked, k.*, levenshtein(a.word, k.word)::INT AS d FROM asked a, known k) k ON k.asked = a.word AND d <= 2
GROUP BY a.word
"""


def extract_listing_reviews(spark: SparkSession, folder: str, out_root: str | None = None) -> DataFrame:
    """One dated review per row, stored as a table in ``reviews`` below ``out_root`` (a new
    folder by default); texts that cannot be read are stored in ``quarantine``."""
    out = out_root or workspace.job_dir(spark, "extract_listing_reviews")
    listings = read_table(spark, folder, "restaurants")
    table = reviews.listing_reviews(listings)
    table.write.parquet(f"{out}/reviews")
    reviews.malformed_reviews(listings).write.parquet(f"{out}/quarantine")
    return spark.read.schema(table.schema).parquet(f"{out}/reviews")


EXTRACT_LISTING_REVIEWS_SQL = """
WITH texts AS (
    SELECT id_ta, regexp_extract_all(reviews, '''([^'']*)''', 1) AS items, len(string_split(split_part(reviews, '], [', 1), '''')) // 2 AS n
    FROM restaurants WHERE regexp_full_match(reviews, '\\[\\[''[^'']*''(, ''[^'']*'')*\\], \\[''[0-9]{2}/[0-9]{2}/[0-9]{4}''(, ''[0-9]{2}/[0-9]{2}/[0-9]{4}'')*\\]\\]', 's')),
halves AS (
    SELECT id_ta, items[: len(items) // 2] AS snippets,
        list_transform(items[len(items) // 2 + 1 :], lambda d: try_strptime(d, '%m/%d/%Y')::DATE) AS dates
    FROM texts WHERE len(items) % 2 = 0 AND regexp_full_match(items[len(items) // 2 + 1], '[0-9/]{10}'))
SELECT DISTINCT id_ta, unnest(snippets) AS snippet, unnest(dates) AS review_date FROM halves WHERE list_count(dates) = len(dates)
"""
