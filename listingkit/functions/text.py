"""Rendering values as document text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Separator between name and city in a name-search result label.
LABEL_SEPARATOR = "--> "


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def to_text(c: Column | str) -> Column:
    """Any value as text. Doubles keep one digit after the point (``12.0``) and
    switch to mantissa and exponent from 10^7 up and below 10^-3 (``1.0E7``),
    the shortest text that reads back as the same double."""
    return _col(c).cast("string")


def text_or_default(c: Column | str, default: str) -> Column:
    """Text of the value, or ``default`` where it is null. The cast comes first so
    that a numeric default is not itself rendered as a double (``0`` not ``0.0``)."""
    return F.coalesce(to_text(c), F.lit(default))


def match_label(name: Column | str, city: Column | str) -> Column:
    """``<name>--> <city>``; the name is not trimmed. Null when either part is null."""
    return F.concat(_col(name), F.lit(LABEL_SEPARATOR), _col(city))
