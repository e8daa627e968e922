"""Packing token pieces into fixed-length training sequences with little padding.

Shortest-pack-first over the length histogram: only the number of pieces of each length
decides the packing, so it is worked out on a table with one row per length, whatever the
size of the corpus. The result is a list of packing patterns (which lengths lie side by side)
with counts. Pieces, numbered in order of length, then find their place by that number alone.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from heapq import heappop, heappush
from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.ordering import with_global_index


def packing_patterns(histogram: Mapping[int, int], capacity: int) -> list[tuple[int, tuple[int, ...]]]:
    """(count, lengths) patterns that use up the histogram.

    As many packs as the total length fills are open from the start. Lengths are placed longest
    first, each time into the packs that hold least so far; packs are added when even those are
    too full."""
    total = sum(length * n for length, n in histogram.items())
    order = count()
    packs = [(0, next(order), -(-total // capacity), ())]  # fill, order of making, number of packs, lengths
    for length in sorted(histogram, reverse=True):
        left = histogram[length]
        while left:
            if not packs or packs[0][0] + length > capacity:
                heappush(packs, (0, next(order), -(-left // (capacity // length)), ()))
            fill, _, alike, pattern = heappop(packs)
            used = min(alike, left)
            if used < alike:
                heappush(packs, (fill, next(order), alike - used, pattern))
            heappush(packs, (fill + length, next(order), used, (*pattern, length)))
            left -= used
    return [(alike, pattern) for _, _, alike, pattern in sorted(packs) if pattern]


def _runs(histogram: Mapping[int, int], capacity: int) -> np.ndarray:
    """Rows (first piece number, first sequence, offset): pieces numbered from the first on
    go to consecutive sequences at that offset, until the next row starts."""
    lengths = sorted(histogram)
    first = np.cumsum([0, *(histogram[x] for x in lengths)])[:-1]
    free = dict(zip(lengths, first.tolist(), strict=True))
    runs, sequence = [], 0
    for alike, pattern in packing_patterns(histogram, capacity):
        offset = 0
        for length in pattern:
            runs.append((free[length], sequence, offset))
            free[length] += alike
            offset += length
        sequence += alike
    return np.array(sorted(runs), dtype="int64").reshape(-1, 3)


def pack(pieces: DataFrame, capacity: int, order: tuple[str, ...]) -> DataFrame:
    """Adds sequence_id and offset to ``pieces``, whose ``length`` (1 to ``capacity``) says how
    much room each takes. Within a sequence, pieces lie side by side from offset 0.

    ``order`` numbers pieces of one length; rows equal in it may swap places. An empty table
    stays empty. Columns named sequence_id or offset are replaced."""
    numbered = with_global_index(pieces, ("length", *order), "_number")
    # One row per length, at most ``capacity``.
    histogram = {r["length"]: r["count"] for r in numbered.groupBy("length").count().collect()}
    shared = pieces.sparkSession.sparkContext.broadcast(_runs(histogram, capacity))

    def place(numbers: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        first, sequence, offset = shared.value.T
        for n in numbers:
            run = np.searchsorted(first, n.to_numpy(), side="right") - 1
            yield pd.DataFrame({"sequence_id": sequence[run] + n.to_numpy() - first[run], "offset": offset[run]})

    placed = F.pandas_udf(place, "sequence_id long, offset long")
    return (
        numbered.withColumn("_place", placed("_number"))
        .withColumn("sequence_id", F.col("_place.sequence_id"))
        .withColumn("offset", F.col("_place.offset"))
        .drop("_number", "_place")
    )
