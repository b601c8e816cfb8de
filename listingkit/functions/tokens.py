"""Tokens and whole-word search predicates over a text field.

A token is a maximal run of Unicode letters and digits in the lower-cased text;
every other character separates tokens. ``'Café'`` gives ``café`` and
``'Bar_Code'`` gives ``bar`` and ``code``. All predicates return false, never
null, for a null field, so they can be combined and negated safely.
"""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Runs of Unicode letters (L) and numbers (N).
TOKEN_PATTERN = r"[\p{L}\p{N}]+"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def tokens(field: Column | str) -> Column:
    """Array of the field's tokens in order; null for a null field."""
    return F.regexp_extract_all(F.lower(_col(field)), F.lit(TOKEN_PATTERN), 0)


def text_tokens(text: str) -> list[str]:
    """The tokens of a caller's text in order, repeats kept."""
    return re.findall(r"[^\W_]+", text.lower())


def query_terms(texts: Iterable[str]) -> list[str]:
    """Distinct tokens of caller-supplied words, in first-seen order."""
    out: list[str] = []
    for text in texts:
        for t in text_tokens(text or ""):
            if t not in out:
                out.append(t)
    return out


def _false_if_null(c: Column) -> Column:
    return F.coalesce(c, F.lit(False))


def has_token(field: Column | str, term: str) -> Column:
    """The field has ``term`` as a whole token (case-insensitive)."""
    return _false_if_null(F.array_contains(tokens(field), term.lower()))


def has_any_token(field: Column | str, terms: Iterable[str]) -> Column:
    toks = tokens(field)
    terms = [t.lower() for t in terms]
    if not terms:
        return F.lit(False)
    return _false_if_null(F.arrays_overlap(toks, F.array(*[F.lit(t) for t in terms])))


def has_phrase(field: Column | str, words: Iterable[str]) -> Column:
    """The words occur as consecutive tokens, in order. Tokens never contain a
    space, so a space-joined token list holds the space-joined phrase exactly when
    the tokens are consecutive."""
    phrase = " ".join(w.lower() for w in words)
    joined = F.concat(F.lit(" "), F.array_join(tokens(field), " "), F.lit(" "))
    return _false_if_null(joined.contains(f" {phrase} "))


def has_near(field: Column | str, a: str, b: str, distance: int) -> Column:
    """Some occurrence of token ``a`` and of token ``b`` are at most ``distance``
    positions apart, in either order."""
    toks = tokens(field)

    def positions(word: str) -> Column:
        marked = F.transform(toks, lambda t, i: F.when(t == F.lit(word.lower()), i))
        return F.filter(marked, lambda i: i.isNotNull())

    near = F.exists(positions(a), lambda i: F.exists(positions(b), lambda j: F.abs(i - j) <= distance))
    return _false_if_null(near)


def has_prefix_token(field: Column | str, prefix: str) -> Column:
    p = prefix.lower()
    return _false_if_null(F.exists(tokens(field), lambda t: t.startswith(p)))


def wildcard_to_regex(pattern: str) -> str:
    """``?`` is one character, ``*`` any run of characters, the rest literal."""
    parts = []
    for ch in pattern:
        if ch == "?":
            parts.append(".")
        elif ch == "*":
            parts.append(".*")
        else:
            parts.append(re.escape(ch))
    return "".join(parts)


def has_regex_token(field: Column | str, regex: str) -> Column:
    """Some whole token matches ``regex`` from its first to its last character."""
    anchored = rf"\A(?:{regex})\z"
    return _false_if_null(F.exists(tokens(field), lambda t: t.rlike(anchored)))


def has_wildcard_token(field: Column | str, pattern: str) -> Column:
    return has_regex_token(field, wildcard_to_regex(pattern.lower()))


def has_fuzzy_token(field: Column | str, word: str, max_edits: int = 1) -> Column:
    """Some token is within ``max_edits`` insertions, deletions or substitutions
    of ``word``, counted in code points. The length test skips the distance
    computation for tokens that cannot be close."""
    w = word.lower()
    wl = len(w)
    return _false_if_null(
        F.exists(
            tokens(field),
            lambda t: (F.abs(F.length(t) - wl) <= max_edits)
            & (F.levenshtein(t, F.lit(w)) <= max_edits),
        )
    )
