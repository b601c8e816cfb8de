"""Document search: field queries, pages and first hits.

Pages follow a total order (the key ascending unless a score is given) so a
limit always returns the same documents. ``orderBy(...).limit(n)`` plans as a
top-n that keeps only n rows per task before the final merge.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from listingkit.functions.tokens import (
    has_fuzzy_token,
    has_near,
    has_phrase,
    has_prefix_token,
    has_regex_token,
    has_token,
    has_wildcard_token,
    text_tokens,
)


def search_all(docs: DataFrame, key: str, rows: int = 10) -> DataFrame:
    """First page of the match-everything query, by key."""
    return docs.orderBy(F.col(key).asc()).limit(rows)


def search_first(docs: DataFrame, key: str) -> DataFrame:
    """The document with the smallest key; no rows for an empty collection."""
    return search_all(docs, key, 1)


def search_field(docs: DataFrame, field: str, value: str) -> DataFrame:
    """Documents whose ``field`` equals ``value`` exactly; for an array field,
    documents holding the value."""
    dtype = docs.schema[field].dataType.typeName()
    if dtype == "array":
        return docs.where(F.coalesce(F.array_contains(F.col(field), value), F.lit(False)))
    return docs.where(F.col(field) == F.lit(value))


def search_top(
    docs: DataFrame,
    pred: Column,
    order: Iterable[Column],
    rows: int,
    fields: Iterable[str] | str = "*",
) -> DataFrame:
    """The fields of the first ``rows`` matches of ``pred`` in ``order``. A
    null outcome is no match; the bare predicate can reach the scan."""
    hits = docs.where(pred).orderBy(*order).limit(rows)
    return hits.select(fields) if isinstance(fields, str) else hits.select(*fields)


def observe_hit_count(hits: DataFrame) -> tuple[DataFrame, Observation]:
    """Attach a counter that reports how many rows the page returned once an
    action has run on the returned DataFrame."""
    obs = Observation("hits")
    return hits.observe(obs, F.count(F.lit(1)).alias("returned")), obs


def hit_count(hits: DataFrame) -> DataFrame:
    return hits.agg(F.count(F.lit(1)).alias("hits"))


# Decimal or exponent text; a cast alone would also take suffixes and hexadecimal.
NUMBER = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"


def search_range(docs: DataFrame, field: str, lo: float | None = None, hi: float | None = None) -> DataFrame:
    """Documents whose field, read as a number, is within [lo, hi]. Text that
    is not a number never matches. With no bounds: the field exists."""
    if lo is None and hi is None:
        return docs.where(F.col(field).isNotNull())
    text = F.col(field).cast("string")
    value = F.when(text.rlike(NUMBER), text.try_cast("double"))
    cond = value.isNotNull()
    if lo is not None:
        cond = cond & (value >= F.lit(float(lo)))
    if hi is not None:
        cond = cond & (value <= F.lit(float(hi)))
    return docs.where(F.coalesce(cond, F.lit(False)))


def search_boolean(
    docs: DataFrame,
    field: str,
    all_of: Iterable[str] = (),
    any_of: Iterable[str] = (),
    none_of: Iterable[str] = (),
) -> DataFrame:
    """Whole-word AND, OR and NOT; a null field has no words."""
    cond = F.lit(True)
    for t in all_of:
        cond = cond & has_token(field, t)
    any_of = list(any_of)
    if any_of:
        anyc = F.lit(False)
        for t in any_of:
            anyc = anyc | has_token(field, t)
        cond = cond & anyc
    for t in none_of:
        cond = cond & ~has_token(field, t)
    return docs.where(cond)


# Whole-word search on any document DataFrame -------------------------------------


def search_term(docs: DataFrame, field: str, term: str) -> DataFrame:
    """Documents whose ``field`` has ``term`` as a whole word (any case)."""
    return docs.where(has_token(field, term))


def search_phrase(docs: DataFrame, field: str, phrase: str) -> DataFrame:
    """Documents whose ``field`` holds the tokens of ``phrase`` consecutively; a phrase
    without tokens finds nothing."""
    words = text_tokens(phrase)
    return docs.where(has_phrase(field, words) if words else F.lit(False))


def search_near(docs: DataFrame, field: str, a: str, b: str, distance: int) -> DataFrame:
    """Documents whose ``field`` holds words ``a`` and ``b`` at most
    ``distance`` positions apart, in either order."""
    return docs.where(has_near(field, a, b, distance))


def search_pattern(docs: DataFrame, field: str, pattern: str, kind: str = "wildcard") -> DataFrame:
    """Documents with a whole word of ``field`` matching ``pattern``:
    ``kind`` is ``prefix``, ``wildcard`` (``?`` one character, ``*`` any run)
    or ``regex`` (matched in full)."""
    preds = {"prefix": has_prefix_token, "wildcard": has_wildcard_token, "regex": has_regex_token}
    if kind not in preds:
        raise ValueError(f"kind must be one of {sorted(preds)}")
    return docs.where(preds[kind](field, pattern))


def search_fuzzy(docs: DataFrame, field: str, term: str, max_edits: int = 1) -> DataFrame:
    """Documents with a word of ``field`` within ``max_edits`` edits of ``term``."""
    return docs.where(has_fuzzy_token(field, term, max_edits))
