"""Conversations with legal turns, by repair at least cost.

A legal conversation starts with at most one system turn; then user and assistant
turns alternate, the user first. Where logged roles break this, dynamic programming
over the automaton of legal turns chooses the cheapest mix of three repairs: merge a
turn into the one before it, relabel it, or insert an empty turn before it.

Turns are sorted across the cluster and cut into segments of bounded length. The cost
of crossing a segment from any state to any other is a small matrix, so a very long
conversation is solved from its segments' matrices, and then every segment on its own.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listingkit.llm.common import stored

START, SYSTEM, USER, ASSISTANT = range(4)
ROLES = ["", "system", "user", "assistant"]
FOLLOWS = {START: (SYSTEM, USER), SYSTEM: (USER,), USER: (ASSISTANT,), ASSISTANT: (USER,)}
MERGE, INSERT, RELABEL, NAME_UNKNOWN = 1.0, 3.0, 2.0, 0.5
# Turns of one sorted partition that are solved together.
SEGMENT_BITS = 10


def _step(role: int) -> tuple[np.ndarray, dict]:
    """Costs from state to state of one turn logged with ``role`` (0: unknown), and the
    action of each: keep, merge, or the role of the turn to insert."""
    cost, action = np.full((4, 4), np.inf), {}
    for before in range(4):
        for new in (SYSTEM, USER, ASSISTANT):
            ways = []
            if new in FOLLOWS[before]:
                ways.append((0.0, "keep"))
            if new == before:
                ways.append((MERGE, "merge"))
            ways += [(INSERT, ROLES[x]) for x in FOLLOWS[before] if new in FOLLOWS[x]]
            if ways:
                least, action[before, new] = min(ways)
                cost[before, new] = least + (0.0 if new == role else RELABEL if role else NAME_UNKNOWN)
    return cost, action


_STEPS = [_step(role) for role in range(4)]


def crossing_costs(roles: str) -> np.ndarray:
    """Least cost to cross the turns ``roles`` (digits) from each state to each other."""
    total = np.where(np.eye(4, dtype=bool), 0.0, np.inf)
    for r in roles:
        total = (total[:, :, None] + _STEPS[int(r)][0][None]).min(axis=1)
    return total


def choose_states(costs: list[np.ndarray]) -> list[tuple[int, int]]:
    """Entry and exit state of each segment of one conversation."""
    best, back = np.array([0.0, np.inf, np.inf, np.inf]), []
    for cost in costs:
        total = best[:, None] + cost
        back.append(total.argmin(axis=0))
        best = total.min(axis=0)
    at, out = int(best.argmin()), []
    for came in reversed(back):
        out.append((int(came[at]), at))
        at = int(came[at])
    return out[::-1]


def repair(roles: str, entry: int, exit_: int) -> list[tuple[str, str]]:
    """(role, action) of each turn on the cheapest way between two states."""
    best, back = np.full(4, np.inf), []
    best[entry] = 0.0
    for r in roles:
        total = best[:, None] + _STEPS[int(r)][0]
        back.append(total.argmin(axis=0))
        best = total.min(axis=0)
    at, out = exit_, []
    for r, came in zip(reversed(roles), reversed(back)):
        before = int(came[at])
        out.append((ROLES[at], _STEPS[int(r)][1][before, at]))
        at = before
    return out[::-1]


def _costs(roles: pd.Series) -> pd.Series:
    return pd.Series([crossing_costs(r).ravel() for r in roles])


def _states(costs: pd.Series) -> pd.Series:
    return pd.Series([[{"entry": a, "exit": b} for a, b in choose_states([np.reshape(c, (4, 4)) for c in own])] for own in costs])


def _repairs(roles: pd.Series, entry: pd.Series, exit_: pd.Series) -> pd.Series:
    return pd.Series([[{"role": r, "action": a} for r, a in repair(*x)] for x in zip(roles, entry, exit_)])


def format_chats(turns: DataFrame) -> DataFrame:
    """(conv_id, turn, logged_role, role, action, rendered) for every row of ``turns``.

    ``action`` is keep, merge, or the role of the empty turn inserted before. The
    ``rendered`` parts of a conversation, in order, are its whole text in the form
    ``<|role|>\\ntext<|end|>\\n``. So that no text can pass for a mark, a backslash is put
    after the ``<`` of every ``<|``, ``<\\|`` and so on inside texts; :func:`unescape` takes
    it away again. Turns follow their number, then role and text; those
    without a number come last. Null and unlisted roles are unknown and take the
    cheapest role; null texts are empty; rows without conv_id are one conversation;
    repeated rows are turns of their own; other columns are ignored.
    """
    known = F.create_map(*[F.lit(x) for i, r in enumerate(ROLES[1:], 1) for x in (r, str(i))])
    rows = turns.select("conv_id", "turn", "role", "text", F.coalesce(known[F.lower(F.trim("role"))], F.lit("0")).alias("code"), F.rand(3).alias("salt"))
    keys = [F.col("conv_id"), F.col("turn").asc_nulls_last(), F.col("code"), F.xxhash64("text"), F.col("salt")]
    ordered = rows.repartitionByRange(*keys).sortWithinPartitions(*keys).drop("salt")
    ordered = stored(ordered.withColumn("place", F.monotonically_increasing_id()), "chat_turns")
    ordered = ordered.withColumn("segment", F.shiftright("place", SEGMENT_BITS))

    parts = ordered.groupBy("conv_id", "segment").agg(F.sort_array(F.collect_list(F.struct("place", "code"))).alias("own"))
    parts = parts.select("conv_id", "segment", F.col("own")[0]["place"].alias("first"), F.array_join("own.code", "").alias("codes"))
    parts = stored(parts.withColumn("costs", F.pandas_udf(_costs, "array<double>")("codes")), "chat_segments")
    states = F.pandas_udf(_states, "array<struct<entry:int,exit:int>>")
    repaired = F.pandas_udf(_repairs, "array<struct<role:string,action:string>>")
    own = F.sort_array(F.collect_list(F.struct("segment", "costs"))).alias("own")
    chains = parts.groupBy("conv_id").agg(own, F.min("segment").alias("opens"), F.max("segment").alias("ends"))
    steps = F.arrays_zip(F.col("own.segment").alias("segment"), states("own.costs").alias("states"))
    chains = chains.select(F.col("conv_id").alias("c"), "opens", "ends", F.explode(steps).alias("s"))
    chains = chains.select("c", "opens", "ends", F.col("s.segment").alias("s"), "s.states.*")
    here = parts["conv_id"].eqNullSafe(F.col("c")) & (F.col("segment") == F.col("s"))
    opens = F.when(F.col("opens") == F.col("segment"), F.col("first"))
    ends = F.when(F.col("ends") == F.col("segment"), F.col("first") + F.length("codes") - 1)
    repairs = repaired("codes", "entry", "exit").alias("repairs")
    solved = parts.join(chains, here).select("c", "s", "first", opens.alias("opens"), ends.alias("ends"), repairs)

    here = ordered["conv_id"].eqNullSafe(F.col("c")) & (F.col("segment") == F.col("s"))
    fix = F.col("repairs")[(F.col("place") - F.col("first")).cast("int")]
    both = ordered.join(solved, here).withColumn("fix", fix)
    return both.select("conv_id", "turn", F.col("role").alias("logged_role"), "fix.role", "fix.action", _rendered().alias("rendered"))


def escape(text: F.Column) -> F.Column:
    """``text`` without ``<|``: one more backslash stands between the two characters."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: F.Column) -> F.Column:
    """The text that :func:`escape` was given."""
    return F.regexp_replace(text, r"<\\(\\*)\|", "<$1|")


def _rendered() -> F.Column:
    """A row's part of the text. A turn is closed by the row that follows it, since
    that one may be merged into it, or else by the conversation's last row."""
    close, action = F.lit("<|end|>\n"), F.col("fix.action")
    head = lambda role: F.concat(F.lit("<|"), role, F.lit("|>\n"))
    before = F.when(F.coalesce(F.col("place") == F.col("opens"), F.lit(False)), F.lit("")).otherwise(close)
    inserted = F.when(action.isin(*ROLES[1:]), F.concat(head(action), close)).otherwise("")
    start = F.when(action == "merge", F.lit("\n\n")).otherwise(F.concat(before, inserted, head(F.col("fix.role"))))
    end = F.when(F.col("place") == F.col("ends"), close).otherwise("")
    return F.concat(start, F.coalesce(escape(F.col("text")), F.lit("")), end)
