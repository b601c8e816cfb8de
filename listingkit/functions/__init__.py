"""Column builders: every function returns a ``pyspark.sql.Column`` made of
built-in expressions, so it runs inside whole-stage code generation."""

from listingkit.functions.text import match_label, text_or_default, to_text
from listingkit.functions.tokens import (
    TOKEN_PATTERN,
    has_any_token,
    has_fuzzy_token,
    has_near,
    has_phrase,
    has_prefix_token,
    has_regex_token,
    has_token,
    has_wildcard_token,
    query_terms,
    wildcard_to_regex,
)
from listingkit.functions.tokens import tokens as token_array

__all__ = [
    "has_any_token",
    "has_fuzzy_token",
    "has_near",
    "has_phrase",
    "has_prefix_token",
    "has_regex_token",
    "has_token",
    "has_wildcard_token",
    "match_label",
    "query_terms",
    "text_or_default",
    "to_text",
    "token_array",
    "TOKEN_PATTERN",
    "wildcard_to_regex",
]
