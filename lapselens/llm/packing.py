"""Pack token pieces into as few fixed-length sequences as possible.

Only the number of pieces of each length matters for a packing, so the
packing is planned on those counts (at most one per length, however large
the corpus) and the pieces are then dealt to the planned places in parallel:

1. Large pieces (over a third of a sequence; at most two fit together) are
   matched greedily, each with the longest large partner that fits.
2. Smaller pieces, longest first, go where the gap is tightest; when no
   sequence has room, new ones are opened.

Many sequences share one fill, so the plan moves whole runs of them at once.
"""

from __future__ import annotations

from collections import defaultdict
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapselens.llm.common import number_rows


class Run(NamedTuple):
    """Places for the pieces of one length: ``per_sequence`` in each of consecutive sequences."""

    length: int
    first: int  # number of the first piece of this length
    end: int
    per_sequence: int
    sequence: int  # the first sequence
    offset: int  # tokens already in each of them


def plan_packing(counts: dict[int, int], capacity: int) -> list[Run]:
    """Places for ``counts[length]`` pieces of each length."""
    left = {length: n for length, n in counts.items() if n > 0}
    if any(not 0 < length <= capacity for length in left):
        raise ValueError(f"pieces must have 1 to {capacity} tokens")
    used: dict[int, int] = defaultdict(int)
    gaps: dict[int, list[tuple[int, int]]] = defaultdict(list)  # gap: (first sequence, how many)
    runs: list[Run] = []
    opened = 0

    def put(length: int, n: int, per_sequence: int, sequence: int, offset: int) -> None:
        runs.append(Run(length, used[length], used[length] + n, per_sequence, sequence, offset))
        used[length] += n
        left[length] -= n

    large = sorted((x for x in left if 3 * x > capacity), reverse=True)
    for length in large:
        for partner in large:
            if not left[length]:
                break
            if partner > length or length + partner > capacity or not left[partner]:
                continue
            pairs = left[length] // 2 if partner == length else min(left[length], left[partner])
            if pairs and partner == length:
                put(length, 2 * pairs, 2, opened, 0)
            elif pairs:
                put(length, pairs, 1, opened, 0)
                put(partner, pairs, 1, opened, length)
            if pairs:
                gaps[capacity - length - partner].append((opened, pairs))
                opened += pairs
        if alone := left[length]:
            put(length, alone, 1, opened, 0)
            gaps[capacity - length].append((opened, alone))
            opened += alone

    for length in sorted((x for x in left if 3 * x <= capacity), reverse=True):
        gap = length
        while left[length]:
            while gap < capacity and not gaps[gap]:
                gap += 1
            each = gap // length
            if gap < capacity:
                sequence, room = gaps[gap].pop()
            else:  # every started sequence is too full
                sequence, room = opened, -(-left[length] // each)
                opened += room
            full = min(room, left[length] // each)
            if full:
                put(length, full * each, each, sequence, capacity - gap)
                gaps[gap - each * length].append((sequence, full))
            rest = left[length] if full < room else 0
            if rest:
                put(length, rest, rest, sequence + full, capacity - gap)
                gaps[gap - rest * length].append((sequence + full, 1))
            if room > full + bool(rest):
                gaps[gap].append((sequence + full + bool(rest), room - full - bool(rest)))
    return runs


def pack_pieces(pieces: DataFrame, capacity: int, id_col: str = "doc_id") -> DataFrame:
    """Add ``sequence_id`` and ``offset`` (gapless from 0 in each sequence) to ``pieces``.

    ``pieces`` has ``id_col``, ``piece`` and ``length`` and should be a
    written table, as it is read three times.  An empty table gives no rows.
    """
    spark = pieces.sparkSession
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    runs = plan_packing(counts, capacity)
    schema = "length long, first long, end long, per_sequence long, sequence long, place long"
    # One row per run: bounded by the capacity, not by the corpus.
    plan = F.broadcast(spark.createDataFrame([tuple(r) for r in runs], schema))
    nth = F.col("_nth") - F.col("first")
    return (
        number_rows(pieces, "length", [id_col, "piece"], "_nth")
        .join(plan, "length")
        .where((F.col("_nth") >= F.col("first")) & (F.col("_nth") < F.col("end")))
        .withColumn("sequence_id", F.col("sequence") + F.floor(nth / F.col("per_sequence")))
        .withColumn("offset", F.col("place") + nth % F.col("per_sequence") * F.col("length"))
        .drop("_nth", "first", "end", "per_sequence", "sequence", "place")
    )


def packed_sequences(placed: DataFrame) -> DataFrame:
    """The training sequences: ``sequence_id`` and its ``ids`` in order.

    ``placed`` needs the pieces' ``ids``; one group is one sequence, so it
    never holds more than the capacity.
    """
    parts = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    return placed.groupBy("sequence_id").agg(F.flatten(parts["ids"]).alias("ids"))
