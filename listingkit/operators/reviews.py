"""Reviews held as text: a list of snippets, then a list of their dates.

A text looks like ``[['Nice place', 'Good soup'], ['12/31/2017', '01/02/2018']]``. Items
stand in single quotes and hold none, so cutting the text at its quotes gives the items at
every second place and the punctuation between them at the others. The punctuation of a
well-formed text depends only on the number of items and is compared as a whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NO_REVIEWS = "[[], []]"
DATE_FORM = r"^[0-9]{2}/[0-9]{2}/[0-9]{4}$"


def _date(text: Column) -> Column:
    """The date, or null if the text has another form or no such day exists."""
    return F.when(text.rlike(DATE_FORM), F.try_to_date(text, "MM/dd/yyyy"))


def parse_reviews(text: Column) -> Column:
    """Array of (snippet, review_date) of a reviews text; null if anything in it departs
    from the form, and for a null text."""
    parts = F.split(text, "'")
    odd = lambda wanted: F.filter(parts, lambda _, i: i % 2 == wanted)
    items, between = odd(1), odd(0)
    half = F.floor(F.size(items) / 2).cast("int")
    commas = F.array_repeat(F.lit(", "), half - 1)
    form = F.concat(F.array(F.lit("[[")), commas, F.array(F.lit("], [")), commas, F.array(F.lit("]]")))
    dates = F.transform(F.slice(items, half + 1, half), _date)
    reviews = F.zip_with(F.slice(items, F.lit(1), half), dates, lambda s, d: F.struct(s.alias("snippet"), d.alias("review_date")))
    well_formed = (F.size(items) > 0) & (between == form) & ~F.exists(dates, lambda d: d.isNull())
    return F.when(text == NO_REVIEWS, F.slice(reviews, 1, 0)).when(well_formed, reviews)


def listing_reviews(listings: DataFrame) -> DataFrame:
    """(id_ta, snippet, review_date), each once, from all well-formed reviews texts."""
    rows = listings.select("id_ta", F.explode(parse_reviews(F.col("reviews"))).alias("review"))
    return rows.select("id_ta", "review.*").distinct()


def malformed_reviews(listings: DataFrame) -> DataFrame:
    """(id_ta, reviews), each once: texts that cannot be read."""
    return listings.where(F.col("reviews").isNotNull() & parse_reviews(F.col("reviews")).isNull()).select("id_ta", "reviews").distinct()
