"""Vector search in shards: every shard builds its own index, every query asks every shard.

Vectors are spread over shards by a hash of their row; the queries follow them into each
shard's partition in blocks. An index lives only inside the task that builds and asks it, so a
lost executor costs its own shards and nothing is kept on local disks. Each shard returns its
best few per query, and a window picks the best of those.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# An index gets (vectors, ids), both distinct row by row, and is then asked with blocks of
# (vectors, ids); it answers (query's place in the block, id, score) arrays.
Answer = tuple[np.ndarray, np.ndarray, np.ndarray]
Index = Callable[[np.ndarray, np.ndarray], Answer]


def is_finite(vector: str) -> Column:
    """True for a vector with components, none of them null, NaN or infinite."""
    inside = F.forall(vector, lambda x: F.coalesce(F.abs(x) < F.lit(float("inf")), F.lit(False)))
    return F.coalesce((F.size(vector) > 0) & inside, F.lit(False))


def top_matches(
    vectors: DataFrame,
    queries: Column,
    top: int,
    build: Callable[[np.ndarray, np.ndarray], Index],
    score: str,
    rows_per_shard: int,
    least_shards: int,
    key: str = "vec_id",
    vector: str = "embedding",
) -> DataFrame:
    """query_id, rank (from 1), vec_id, score: the ``top`` best-scored vectors of each row that
    fulfils ``queries``, ties to the smaller id. A query never finds its own id.

    Vectors are compared with those of equal length only. A row that repeats id and vector
    counts once. Rows with a null id take no part."""
    rows = vectors.where(F.col(key).isNotNull()).select(F.col(key).cast("long").alias("id"), F.col(vector).alias("vector"), queries.alias("asks"))
    shards = max(least_shards, -(-rows.count() // rows_per_shard))
    width = F.size("vector").alias("width")
    spread = F.pmod(F.xxhash64("id", "vector"), F.lit(shards)).cast("int")
    stored = rows.select(width, spread.alias("shard"), F.lit(False).alias("asks"), "id", "vector")
    asked = rows.where("asks").dropDuplicates(["id", "vector"]).select(width, F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard"), "asks", "id", "vector")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.from_numpy_dtype("int64" if score == "long" else "float64"))])
        place, held, index = None, [], None
        for shard, asks, ids, values in _blocks(batches):
            if shard != place:
                place, held, index = shard, [], None
            if not asks:
                held.append((values, ids))
            elif held:
                if index is None:
                    index = build(np.concatenate([v for v, _ in held]), np.concatenate([i for _, i in held]))
                    held = [(None, None)]
                row, found, scores = index(values, ids)
                yield pa.RecordBatch.from_arrays([pa.array(ids[row]), pa.array(found), pa.array(scores, schema.field(2).type)], schema=schema)

    found = (
        stored.unionAll(asked)
        .repartitionById(shards, F.col("shard"))  # one shard in each task
        .sortWithinPartitions("width", "shard", "asks", "id")
        .mapInArrow(search, f"query_id long, vec_id long, score {score}")
    )
    best = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return (
        found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top).select("query_id", "rank", "vec_id", "score")
    )


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[tuple[int, int], bool, np.ndarray, np.ndarray]]:
    """(width and shard, whether they are queries, ids, vectors) for stretches of rows that agree."""
    for batch in batches:
        width, shard, asks, ids = (batch.column(i).to_numpy(zero_copy_only=False) for i in range(4))
        change = np.flatnonzero((np.diff(width) != 0) | (np.diff(shard) != 0) | (np.diff(asks.astype("i1")) != 0)) + 1
        edges = [0, *change.tolist(), len(ids)]
        for a, b in zip(edges, edges[1:], strict=False):
            if b > a:
                values = batch.column(4).slice(a, b - a).flatten().to_numpy(zero_copy_only=False)
                yield (int(width[a]), int(shard[a])), bool(asks[a]), ids[a:b], values.reshape(b - a, -1)


class Copies:
    """Distinct vectors with the ids that share each, smallest first. Many copies of one vector
    would fill an index with points that can't be told apart."""

    def __init__(self, vectors: np.ndarray, ids: np.ndarray):
        vectors = np.ascontiguousarray(vectors) + 0.0  # -0.0 equals 0.0
        as_bytes = vectors.view([("", f"V{vectors.dtype.itemsize * vectors.shape[1]}")]).ravel()
        _, first, group = np.unique(as_bytes, return_index=True, return_inverse=True)
        order = np.lexsort((ids, group))
        new = np.r_[True, (np.diff(group[order]) != 0) | (np.diff(ids[order]) != 0)]
        self.ids = ids[order][new]
        self.start = np.searchsorted(group[order][new], np.arange(len(first) + 1))
        self.vectors = vectors[first]

    def best(self, scores: np.ndarray, groups: np.ndarray, top: int, own: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``top`` best ids, without ``own``, of distinct vectors ``groups`` with ``scores``."""
        # A copy beyond the first top + 1 ids of its vector can't be among the best.
        parts = [self.ids[self.start[g] : min(self.start[g + 1], self.start[g] + top + 1)] for g in groups]
        ids = np.concatenate(parts) if parts else np.empty(0, "int64")
        scores = np.repeat(scores, [len(p) for p in parts])
        ids, scores = ids[keep := ids != own], scores[keep]
        order = np.lexsort((ids, -scores))[:top]
        return ids[order], scores[order]


def joined(answers: list[tuple[np.ndarray, np.ndarray]]) -> Answer:
    """One answer for a block from the (ids, scores) of each of its queries."""
    return (
        np.repeat(np.arange(len(answers)), [len(ids) for ids, _ in answers]),
        np.concatenate([ids for ids, _ in answers]),
        np.concatenate([scores for _, scores in answers]),
    )
