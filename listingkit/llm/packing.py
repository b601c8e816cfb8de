"""Best-fit packing of tokenized documents into fixed-length sequences.

Pieces are sorted by length across the cluster and matched with the gaps of open
sequences in supersteps, longest pieces first. In one superstep all pieces of a
length look for the smallest gap that holds them; pieces that want the same gap
are ranked, the first ones get it and the others move on to the next larger gap;
then the gaps shrink. Pieces of equal length are interchangeable and so are equal
gaps, so a superstep moves *counts* of them: the plan has at most ``capacity``
sizes of either kind and stays small for any number of documents. Ranks and the
places of single pieces are computed by Spark.
"""

from __future__ import annotations

import bisect
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listingkit.llm.common import stored
from listingkit.llm.tokens import share_tokenizer, worker_encoder

# monotonically_increasing_id() keeps the row's number in the lower bits.
ROW_BITS = 33


def cut_documents(docs: DataFrame, tokenizer: str, capacity: int, end_id: int) -> DataFrame:
    """(doc_id, piece, start, length, ids_crc32) of every document's pieces."""
    shared = share_tokenizer(docs.sparkSession, tokenizer)
    end, width = end_id.to_bytes(4, "little"), 4 * capacity

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = worker_encoder(shared).encode
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                ids = encode(text) + end
                for i, at in enumerate(range(0, len(ids), width)):
                    piece = ids[at : at + width]
                    rows.append((doc_id, i, at // 4, len(piece) // 4, zlib.crc32(piece)))
            out = pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32"])
            yield out.astype({"doc_id": batch["doc_id"].dtype})

    # Ids travel as text: pandas would turn longs with nulls into inexact doubles.
    kind = docs.schema["doc_id"].dataType.simpleString()
    pieces = docs.select(F.col("doc_id").cast("string").alias("doc_id"), "text").mapInPandas(
        cut, "doc_id string, piece int, start long, length long, ids_crc32 long"
    )
    return pieces.withColumn("doc_id", F.col("doc_id").cast(kind))


def best_fit(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Runs ``(length, first rank, pieces per sequence, first sequence, offset)``.

    The pieces of a run fill consecutive sequences, the given number in each.
    """
    gaps: list[int] = []  # sizes of open gaps, ascending
    open_: dict[int, list[tuple[int, int]]] = {}  # gap -> (first sequence, how many)
    runs, sequences = [], 0

    def put(gap: int, first: int, n: int) -> None:
        if gap and n:
            if gap not in open_:
                open_[gap] = []
                bisect.insort(gaps, gap)
            open_[gap].append((first, n))

    for length in sorted(counts, reverse=True):
        left, rank = counts[length], 0
        while left:
            at = bisect.bisect_left(gaps, length)
            if at < len(gaps):
                gap = gaps[at]
                first, n = open_[gap].pop()
                if not open_[gap]:
                    del open_[gap], gaps[at]
            else:  # nothing fits: open as many new sequences as these pieces fill
                gap, first, n = capacity, sequences, -(-left // (capacity // length))
                sequences += n
            each = min(gap // length, left)
            used = min(n, left // each)
            runs.append((length, rank, each, first, capacity - gap))
            put(gap - each * length, first, used)
            put(gap, first + used, n - used)
            rank += each * used
            left -= each * used
    return runs


def pack(docs: DataFrame, tokenizer: str, capacity: int = 4096, end_id: int = 1) -> DataFrame:
    """Pack every document of ``docs``, followed by ``end_id``, into sequences.

    Returns one row per piece with its sequence and offset. Only documents longer
    than ``capacity`` tokens are cut. A null text is an empty document and still
    takes its end token; repeated rows are packed one by one; other columns are
    ignored; an empty table gives no sequences.
    """
    pieces = stored(cut_documents(docs, tokenizer, capacity, end_id), "pack_pieces")
    # The salt spreads a length that very many pieces share over several partitions.
    ordered = pieces.withColumn("salt", F.rand(7)).repartitionByRange(F.col("length").desc(), "salt")
    ordered = ordered.sortWithinPartitions(F.col("length").desc()).drop("salt")
    ranked = stored(ordered.withColumn("place", F.monotonically_increasing_id()), "pack_ranked")
    part = F.shiftright("place", ROW_BITS)
    in_part = {r["p"]: r["n"] for r in ranked.groupBy(part.alias("p")).agg(F.count("*").alias("n")).collect()}
    counts = {r["length"]: r["count"] for r in ranked.groupBy("length").count().collect()}

    before = np.zeros(max(in_part, default=0) + 2, dtype=np.int64)  # pieces in earlier partitions
    for p, n in in_part.items():
        before[p + 1] = n
    before = before.cumsum()
    first_of, total = np.zeros(capacity + 1, dtype=np.int64), 0  # pieces of greater length
    for length in sorted(counts, reverse=True):
        first_of[length] = total
        total += counts[length]
    runs = np.array(best_fit(counts, capacity) or [(capacity, 0, 1, 0, 0)], dtype=np.int64)
    starts = first_of[runs[:, 0]] + runs[:, 1]
    plan = docs.sparkSession.sparkContext.broadcast((before, runs, starts))

    @F.pandas_udf("sequence_id long, offset long")
    def find(place: pd.Series) -> pd.DataFrame:
        before, runs, starts = plan.value
        at = place.to_numpy()
        rank = before[at >> ROW_BITS] + (at & ((1 << ROW_BITS) - 1))
        run = np.searchsorted(starts, rank, side="right") - 1
        i = rank - starts[run]
        length, _, each, first, offset = runs[run].T
        return pd.DataFrame({"sequence_id": first + i // each, "offset": offset + i % each * length})

    return ranked.withColumn("found", find("place")).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "found.sequence_id", "found.offset"
    )
