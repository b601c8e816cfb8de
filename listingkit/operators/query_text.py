"""Search by query strings as callers send them, such as ``name:cafe AND NOT city:Berlin``.

=====================  ==========================================================
``*:*``                every document
``FIELD:WORD``         ``*`` stands for any characters or none, ``?`` for one
``FIELD:"PHRASE"``     literal text
``FIELD:[A TO B]``     numbers from A to B, both included; ``*`` leaves an end open
=====================  ==========================================================

Conditions combine with AND, OR, NOT (capitals) and parentheses; NOT binds tightest, then
AND. On ``name`` a word must fit a whole token and a phrase's tokens must follow each
other, in any case; on other fields the whole text must fit exactly. Anything else is
malformed and finds nothing.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from functools import cache, lru_cache, reduce
from operator import and_, or_
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from listingkit import workspace
from listingkit.functions.tokens import text_tokens, tokens, wildcard_to_regex
from listingkit.operators.search import NUMBER

FIELDS = ("name", "city", "rank", "rating", "reviewCount", "url")
TOKENIZED = "name"
# What conditions read is found once for each document, however many of them look at it: the
# tokens of the name, as a list and between single spaces, and the number in each field.
TOKENS, JOINED, VALUE = "_name_tokens", "_joined_tokens", "_value_of_"
PAGE = 10
# Distinct queries answered in one pass over the documents.
TOGETHER = 100_000
# Most queries fill their page from the first documents, so these are searched first, then
# always WIDER times as many for the queries still open. A first step has at least FIRST.
FIRST, WIDER = 5_000, 16
DOCS_PER_TASK = 30_000

_BOUND = r"\*|[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"
_PART = re.compile(
    rf"""\s*(?:(?P<sign>[()])|(?P<all>\*:\*)(?![^\s()])|(?P<op>AND|OR|NOT)(?![^\s()])
    |(?P<field>{"|".join(FIELDS)}):(?:"(?P<phrase>[^"]*)"|\[(?P<low>{_BOUND})\ TO\ (?P<high>{_BOUND})\]|(?P<word>[^\s"()\[\]:]+))(?![^\s()]))""",
    re.VERBOSE,
)


def _literal(text: str) -> str:
    """``text`` in SQL. It stands as bytes, so nothing that a caller writes is read as SQL."""
    return f"string(X'{text.encode().hex()}')"


def _condition(part: re.Match) -> str:
    if part["all"]:
        return "true"
    field, phrase, word = part["field"], part["phrase"], part["word"]
    if part["low"]:
        value = f"{VALUE}{field}"
        tests = [f"{value} IS NOT NULL"]
        tests += [f"{value} >= double('{part['low']}')"] if part["low"] != "*" else []
        tests += [f"{value} <= double('{part['high']}')"] if part["high"] != "*" else []
        return f"coalesce({' AND '.join(tests)}, false)"
    pattern = word and set(word) & set("*?")
    if field == TOKENIZED:
        if phrase is not None:
            words = text_tokens(phrase)
            found = f"contains({JOINED}, {_literal(' ' + ' '.join(words) + ' ')})" if words else "false"
        elif pattern:
            regex = _literal(rf"\A{wildcard_to_regex(word.lower())}\z")
            found = f"exists({TOKENS}, t -> rlike(t, {regex}))"
        else:
            found = f"array_contains({TOKENS}, {_literal(word.lower())})"
    elif pattern:
        found = f"rlike({field}, {_literal(rf'(?s)\A{wildcard_to_regex(word)}\z')})"
    else:
        found = f"{field} = {_literal(word if phrase is None else phrase)}"
    return f"coalesce({found}, false)"


def searchable(docs: DataFrame) -> DataFrame:
    """``docs`` with the columns that conditions read."""
    number = {f"{VALUE}{f}": F.when(F.col(f).rlike(NUMBER), F.col(f).try_cast("double")) for f in FIELDS}
    listed = docs.withColumns({TOKENS: tokens(TOKENIZED), **number})
    return listed.withColumn(JOINED, F.concat(F.lit(" "), F.array_join(TOKENS, " "), F.lit(" ")))


def query_steps(query: str | None) -> list[re.Match | tuple[str, int]] | None:
    """The conditions and operators of a query string, or None if it is malformed. An operator
    follows the conditions that it combines and comes with their number."""
    parts, steps, at, query = [], [], 0, (query or "").rstrip()
    while at < len(query):
        part = _PART.match(query, at)
        if not part:
            return None
        parts.append(part)
        at = part.end()
    parts.reverse()  # the next part is the last one

    def operator(name: str) -> bool:
        found = bool(parts) and (parts[-1]["op"] or parts[-1]["sign"]) == name
        if found:
            parts.pop()
        return found

    def sides(name: str, side: Callable[[], None]) -> None:
        side()
        n = 1
        while operator(name):
            side()
            n += 1
        if n > 1:
            steps.append((name, n))

    def either() -> None:
        sides("OR", lambda: sides("AND", single))

    def single() -> None:
        if operator("NOT"):
            single()
            steps.append(("NOT", 1))
        elif operator("("):
            either()
            if not operator(")"):
                raise ValueError("open parenthesis")
        elif not parts or parts[-1]["op"] or parts[-1]["sign"]:
            raise ValueError("condition expected")
        else:
            steps.append(parts.pop())

    try:
        either()
    except ValueError:
        return None
    return None if parts else steps


def _combined(steps: list, test: Callable[[re.Match], Any], operators: dict[str, Callable[[list], Any]]) -> Any:
    """The outcome of a query's steps, with ``test`` for its conditions."""
    done = []
    for step in steps:
        if isinstance(step, tuple):
            name, n = step
            done[-n:] = [operators[name](done[-n:])]
        else:
            done.append(test(step))
    return done[0]


_IN_SQL = {"NOT": lambda x: f"(NOT {x[0]})", "AND": lambda x: f"({' AND '.join(x)})", "OR": lambda x: f"({' OR '.join(x)})"}
_IN_MASKS = {"NOT": lambda x: ~x[0], "AND": lambda x: reduce(and_, x), "OR": lambda x: reduce(or_, x)}


def parse_query(query: str | None) -> str | None:
    """The condition that a query string states on :func:`searchable` documents, in SQL, or
    None if it is malformed."""
    steps = query_steps(query)
    return _combined(steps, _condition, _IN_SQL) if steps else None


def search_query(docs: DataFrame, query: str, rows: int | None = None, key: str = "doc_id") -> DataFrame:
    """The first ``rows`` documents (10 if None) by ``key`` that a query string finds."""
    found = searchable(docs).where(parse_query(query) or "false").select(*docs.columns)
    return found.orderBy(key).limit(max(PAGE if rows is None else rows, 0))


@lru_cache(maxsize=10_000)
def _fits(pattern: str) -> Callable[[str], re.Match | None]:
    return re.compile(wildcard_to_regex(pattern), re.DOTALL).fullmatch


def _tester(docs: pa.RecordBatch) -> Callable[[re.Match], np.ndarray]:
    """A test of one condition on all of ``docs``, which are :func:`searchable`, at once."""
    n = docs.num_rows

    @cache
    def holders(field: str) -> dict[str, np.ndarray]:
        """The rows that hold each text of a field, or each token of the name."""
        texts, rows = docs.column(field), np.arange(n)
        if field == TOKENIZED:
            tokens_ = docs.column(TOKENS)
            texts, rows = pc.list_flatten(tokens_), pc.list_parent_indices(tokens_).to_numpy()
        codes = texts.dictionary_encode()
        known = codes.indices.is_valid().to_numpy(zero_copy_only=False)
        rows, codes, texts = rows[known], codes.indices.drop_null().to_numpy(), codes.dictionary.to_pylist()
        order = np.argsort(codes, kind="stable")
        return dict(zip(texts, np.split(rows[order], np.searchsorted(codes[order], np.arange(1, len(texts))))))

    @cache
    def numbers(field: str) -> np.ndarray:
        return docs.column(f"{VALUE}{field}").to_numpy(zero_copy_only=False)  # null is NaN, which no range holds

    @cache
    def joined() -> list[str | None]:
        return docs.column(JOINED).to_pylist()

    def mask(*rows: np.ndarray) -> np.ndarray:
        found = np.zeros(n, bool)
        for some in rows:
            found[some] = True
        return found

    def holding(field: str, text: str) -> np.ndarray:
        return mask(holders(field).get(text, []))

    @cache
    def fitting(field: str, pattern: str) -> np.ndarray:
        return np.flatnonzero(mask(*(rows for text, rows in holders(field).items() if _fits(pattern)(text))))

    def test(part: re.Match) -> np.ndarray:
        if part["all"]:
            return np.ones(n, bool)
        field, phrase, word = part["field"], part["phrase"], part["word"]
        if part["low"]:
            low, high = (float(part[end].replace("*", sign + "inf")) for end, sign in (("low", "-"), ("high", "")))
            return (numbers(field) >= low) & (numbers(field) <= high)
        if word and set(word) & set("*?"):
            return mask(fitting(field, word.lower() if field == TOKENIZED else word))
        if field != TOKENIZED:
            return holding(field, word if phrase is None else phrase)
        if phrase is None:
            return holding(field, word.lower())
        words = text_tokens(phrase)
        if not words:
            return mask()
        rows = np.flatnonzero(reduce(and_, (holding(field, w) for w in words)))
        return mask([i for i in rows if f" {' '.join(words)} " in joined()[i]]) if len(words) > 1 else mask(rows)

    return test


def _search(docs: DataFrame, pages: dict[str, int], key: str) -> DataFrame:
    """(columns of ``docs``, q): hits of each query of ``pages``, which has their number of rows.
    Every task returns its first ones, at most as many as the page has."""
    columns, shared = docs.columns, docs.sparkSession.sparkContext.broadcast(pages)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        left = dict(shared.value)
        steps = {q: s for q in left if (s := query_steps(q))}
        for batch in batches:
            test, rows, queries, n = _tester(batch), [], [], 0
            kept = batch.select(columns)

            def hits() -> pa.RecordBatch:
                found = kept.take(pa.array(np.concatenate(rows)))
                asked = pa.array(queries, pa.string()).take(pa.array(np.repeat(np.arange(len(rows)), [len(r) for r in rows])))
                return pa.RecordBatch.from_arrays([*found.columns, asked], names=[*columns, "q"])

            for q in list(steps):
                found = np.flatnonzero(_combined(steps[q], test, _IN_MASKS))[: left[q]]
                if len(found):
                    rows.append(found)
                    queries.append(q)
                    n += len(found)
                    left[q] -= len(found)
                    if not left[q]:
                        del steps[q]
                if n >= batch.num_rows:
                    yield hits()
                    rows, queries, n = [], [], 0
            if n:
                yield hits()

    schema = docs.withColumn("q", F.lit("")).schema
    return searchable(docs).sortWithinPartitions(key).mapInArrow(search, schema)


def _slices(docs: DataFrame, key: str) -> list[tuple[Column, int, bool]]:
    """(condition, documents, last): parts of ``docs`` by ascending ``key``, each about WIDER
    times as large as all before it. A sample of the keys says where they end."""
    n = docs.count()
    keys = [r[0] for r in docs.select(key).where(F.col(key).isNotNull()).sample(min(1.0, 50_000 / max(n, 1)), 0).orderBy(key).collect()]
    sizes = [n]
    while keys and sizes[0] >= FIRST * WIDER:
        sizes.insert(0, sizes[0] // WIDER)
    ends = [keys[len(keys) * size // n] for size in sizes[:-1]]
    # Documents without a key come first.
    after = [F.lit(True), *(F.col(key) > end for end in ends)]
    until = [*(F.coalesce(F.col(key) <= end, F.lit(True)) for end in ends), F.lit(True)]
    return [(a & u, size, size == n) for a, u, size in zip(after, until, sizes)]


def first_hits(docs: DataFrame, pages: dict[str, int], key: str = "doc_id") -> DataFrame:
    """(q, hit, place): the first documents of each well-formed query by ``key``, at least as
    many as ``pages`` says for it, if it finds so many."""
    spark, found = docs.sparkSession, []
    out = workspace.job_dir(spark, "query_hits")
    for part, size, last in _slices(docs, key):
        path = f"{out}/{len(found)}"
        hits = _search(docs.where(part).repartition(size // DOCS_PER_TASK + 1), pages, key)
        hits.write.parquet(path)
        found.append(spark.read.schema(hits.schema).parquet(path))
        if not last:
            counts = {r["q"]: r["count"] for r in found[-1].groupBy("q").count().collect()}
            pages = {q: rows - counts.get(q, 0) for q, rows in pages.items() if rows > counts.get(q, 0)}
    hits = reduce(DataFrame.unionByName, found)
    place = F.row_number().over(Window.partitionBy("q").orderBy(key))
    return hits.withColumn("place", place).select("q", F.struct(*docs.columns).alias("hit"), "place")


def answer_queries(requests: DataFrame, docs: DataFrame) -> DataFrame:
    """(request_id, columns of ``docs``): every request's page of hits by ascending doc_id.

    ``requests`` has (request_id, q, rows): 10 rows if null, none if 0 or less; repeated
    requests count once. Equal query strings are searched once, and the documents are read
    once for every ``TOGETHER`` different ones.
    """
    asked = requests.dropDuplicates(["request_id"]).select("request_id", "q", F.coalesce("rows", F.lit(PAGE)).alias("rows")).where("rows > 0")
    queries = [tuple(r) for r in asked.where("q IS NOT NULL").groupBy("q").agg(F.max("rows")).orderBy("q").collect()]
    groups = [queries[i : i + TOGETHER] for i in range(0, len(queries), TOGETHER)] or [[]]
    hits = reduce(DataFrame.unionByName, [first_hits(docs, dict(g)) for g in groups])
    return asked.join(hits, "q").where("place <= rows").select("request_id", "hit.*")


def malformed_requests(requests: DataFrame) -> DataFrame:
    """The requests, each once, whose query string is malformed."""
    queries = [r["q"] for r in requests.select("q").distinct().collect()]
    bad = requests.sparkSession.createDataFrame([(q,) for q in queries if parse_query(q) is None], "q string")
    return requests.dropDuplicates(["request_id"]).join(bad, "q", "left_semi")
