"""Secrets in texts: known formats, and strings that look random.

Everything is built from DataFrame functions. Known formats are matched by pattern.
Other candidates are runs of key characters that hold a digit. A window slides over
each run and keeps its Shannon entropy up to date from the counts of the one
character that leaves and the one that enters. A run counts as a secret when some
window's entropy reaches the limit of its character class, unless the allow list
knows it. Positions are code points, the end exclusive.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# (kind, pattern, group whose length counts, its least length), in listing order.
FORMATS = [
    ("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    ("access", r"AKIA[A-Z0-9]+", 0, 20),
    ("hex", r"[0-9a-f]{24,}", 0, 24),
]
WINDOW = 20
# Window starts of a run that are scanned together, and matches that are placed together.
PIECE = 200
CHUNK = 100
_KEY = "A-Za-z0-9+/_="
RANDOM = rf"(?<![{_KEY}])(?=[{_KEY}]{{{WINDOW}}})(?=[A-Za-z+/_=]*[0-9])[{_KEY}]+"
# Least entropy in bits per character of a window, by character class; the first that
# matches counts. A window of 20 random characters has about 3.4 (hexadecimal), 3.8
# (digits and letters of one case) and 4.0 (of both). About 99 of 100 random windows reach
# the limit of their class. Words with a number at the end often do so too and have a
# higher one, as have runs with separators, which may be paths.
CLASSES = [
    (r"^[0-9]+$", 9.0),
    (r"^(?:[0-9a-f]+|[0-9A-F]+)$", 2.9),
    (r"^[A-Za-z]+[0-9]{1,4}$", 3.8),
    (r"^(?:[0-9a-z]+|[0-9A-Z]+)=*$", 3.3),
    (r"^[0-9A-Za-z]+=*$", 3.6),
    (r"", 3.8),
]
# Runs that look random but are known not to be secrets: paths and identifiers made
# of words, alphabets and placeholders.
ALLOWED = [r"^/?(?:[A-Za-z]+[0-9]{0,4}[/_=+]+)+[A-Za-z]*[0-9]{0,4}$", r"(?i)0123456789|abcdefgh|example|placeholder|changeme"]

_SPANS = "array<struct<start:int,rank:int,end:int,kind:string>>"


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a value that is computed once, however often it is named."""
    return F.transform(F.array(value), use)[0]


def _matches(text: Column, kind: str, rank: int, pattern: str, group: int = 0, least: int = 0) -> Column:
    """Spans of the pattern's matches whose ``group`` is long enough.

    The texts between matches and the matches themselves give the positions.
    """
    whole = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    sized = F.regexp_extract_all(text, F.lit(pattern), F.lit(group))
    steps = F.zip_with(
        F.arrays_zip(F.slice(F.split(text, pattern, -1), F.lit(1), F.size(whole)).alias("gap"), whole.alias("hit")),
        sized,
        lambda x, s: F.struct(F.length(x["gap"]).alias("gap"), F.length(x["hit"]).alias("hit"), F.length(s).alias("size"), x["hit"].alias("text")),
    )
    spans = "array<struct<start:int,rank:int,end:int,kind:string,size:int,text:string>>"
    none = F.array().cast(spans)

    def step(done: Column, x: Column) -> Column:
        start = done["at"] + x["gap"]
        end = start + x["hit"]
        span = F.struct(
            start.alias("start"), F.lit(rank).alias("rank"), end.alias("end"), F.lit(kind).alias("kind"), x["size"].alias("size"), x["text"].alias("text")
        )
        return F.struct(end.alias("at"), F.concat(done["spans"], F.array(span)).alias("spans"))

    # Arrays grow by copying, so long ones are made of chunks, each with its own positions.
    numbers = lambda all_: F.sequence(F.lit(0), F.floor((F.size(all_) - 1) / CHUNK).cast("int"))
    one = lambda chunk: F.aggregate(chunk, F.struct(F.lit(0).alias("at"), none.alias("spans")), step)
    placed = _with(steps, lambda all_: F.transform(numbers(all_), lambda k: one(F.slice(all_, k * CHUNK + 1, CHUNK))))
    ends = lambda chunks: F.aggregate(chunks, F.array(F.lit(0)), lambda done, c: F.concat(done, F.array(F.element_at(done, -1) + c["at"])))
    moved = lambda c, at: F.transform(c["spans"], lambda s: s.withField("start", s["start"] + at).withField("end", s["end"] + at))
    found = _with(placed, lambda chunks: F.flatten(F.zip_with(chunks, F.slice(ends(chunks), F.lit(1), F.size(chunks)), moved)))
    return F.when(text.rlike(pattern), F.filter(found, lambda s: s["size"] >= least)).otherwise(none)


def _greatest_entropy(run: Column) -> Column:
    """Greatest entropy of any window of ``run``. A long run is cut into pieces that share
    all but one character of a window, so that no window is lost."""
    last = F.greatest(F.floor((F.length(run) - WINDOW) / PIECE), F.lit(0)).cast("int")
    pieces = F.transform(F.sequence(F.lit(0), last), lambda k: run.substr(k * PIECE + 1, F.lit(PIECE + WINDOW - 1)))
    return F.array_max(F.transform(pieces, _window_entropy))


def _window_entropy(run: Column) -> Column:
    """Greatest Shannon entropy of any WINDOW consecutive characters of ``run``."""
    cost = F.array(*[F.lit(c * math.log2(c) if c else 0.0) for c in range(WINDOW + 2)])
    count = lambda part, char: F.length(part) - F.length(F.replace(part, char, F.lit("")))

    def step(state: Column, i: Column) -> Column:
        full = i > WINDOW
        first = F.greatest(i - WINDOW, F.lit(1))
        window, leaving, entering = run.substr(first, i - first), run.substr(first, F.lit(1)), run.substr(i, F.lit(1))
        gone = count(window, leaving)
        left = F.when(full, cost[gone] - cost[gone - 1]).otherwise(0.0)
        kept = F.when(full, run.substr(first + 1, F.lit(WINDOW - 1))).otherwise(window)
        held = count(kept, entering)
        total = state["sum"] - left + cost[held + 1] - cost[held]
        least = F.when(i >= WINDOW, F.least(state["least"], total)).otherwise(state["least"])
        return F.struct(total.alias("sum"), least.alias("least"))

    start = F.struct(F.lit(0.0).alias("sum"), F.lit(1e9).alias("least"))
    return F.aggregate(F.sequence(F.lit(1), F.length(run)), start, step, lambda s: F.lit(math.log2(WINDOW)) - s["least"] / WINDOW)


def _looks_random(run: Column) -> Column:
    limit = F.lit(None).cast("double")
    for pattern, bits in reversed(CLASSES):
        limit = F.when(run.rlike(pattern), F.lit(bits)).otherwise(limit) if pattern else F.lit(bits)
    known = F.lit(False)
    for pattern in ALLOWED:
        known = known | run.rlike(pattern)
    return ~known & (_greatest_entropy(run) >= limit)


def _plain(spans: Column) -> Column:
    return F.transform(spans, lambda s: F.struct(s["start"], s["rank"], s["end"], s["kind"])).cast(_SPANS)


def with_spans(docs: DataFrame, keep: list[Column], text: str = "text") -> DataFrame:
    """``keep`` columns plus one array of spans per known format and ``added``."""
    body = F.coalesce(F.col(text), F.lit(""))
    known = [_plain(_matches(body, kind, i, p, g, n)).alias(kind) for i, (kind, p, g, n) in enumerate(FORMATS)]
    runs = F.filter(_matches(body, "random", len(FORMATS), RANDOM), lambda s: _looks_random(s["text"]))
    found = docs.select(*keep, *known, _plain(runs).alias("runs"))
    base = F.array_sort(F.concat(*[F.col(kind) for kind, *_ in FORMATS]))
    found = found.withColumn("base", base)
    free = lambda s: ~F.exists("base", lambda b: (b["start"] < s["end"]) & (s["start"] < b["end"]))
    return found.withColumn("added", F.when(F.size("runs") > 0, F.filter("runs", free)).otherwise(F.col("runs")))


def _joined(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def find_secrets(docs: DataFrame) -> DataFrame:
    """(doc_id, n_assign, n_access, n_hex, base_sha256, spans) for every row.

    ``spans`` lists kind:start:end of all secrets; ``base_sha256`` is the digest of
    those of known formats. A null text counts as empty and has none. Repeated rows
    are scanned one by one and other columns are ignored.
    """
    found = with_spans(docs, [F.col("doc_id")])
    return found.select(
        "doc_id",
        *[F.size(kind).cast("long").alias(f"n_{kind}") for kind, *_ in FORMATS],
        F.sha2(_joined(F.col("base")), 256).alias("base_sha256"),
        _joined(F.array_sort(F.concat("base", "added"))).alias("spans"),
    )


def redact_secrets(docs: DataFrame, mark: str = "[secret]") -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``mark``.

    Rows, columns and all other text stay as they are; a null text stays null.
    """
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")
    found = with_spans(docs, [row])
    text, spans = F.col("row.text"), F.array_sort(F.concat("base", "added"))

    def step(done: Column, s: Column) -> Column:
        new = text.substr(done["at"] + 1, s["start"] - done["at"])
        out = F.when(s["start"] >= done["at"], F.concat(done["out"], new, F.lit(mark))).otherwise(done["out"])
        return F.struct(F.greatest(done["at"], s["end"]).alias("at"), out.alias("out"))

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    clean = F.aggregate(spans, start, step, lambda d: F.concat(d["out"], text.substr(d["at"] + 1, F.length(text))))
    found = found.select("row", F.when(F.size(spans) > 0, clean).otherwise(text).alias("clean"))
    return found.select(*[F.col("clean").alias(c) if c == "text" else F.col(f"row.`{c}`") for c in docs.columns])
