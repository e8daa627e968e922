"""Order-dependent helpers that stay distributed.

A global row number over a whole table (``row_number()`` over a window without a
partition) would move every row into one task. ``with_global_index`` instead range-
partitions the rows, numbers them inside each partition, and adds each partition's
offset -- a prefix sum over one count per partition, which is the only part that meets in
one place and is bounded by the number of partitions.

``with_running_totals`` adds running sums in a total order the same way: each range
partition sums its own rows in order, and a partition's offset is the sum of the totals of
the partitions before it.

``previous_in_sequence`` gives each row the value of the row before it within a key
without gathering a whole key into one task: rows are cut into chunks by a prefix of the
order, the lag is taken inside each chunk, and a chunk's first row takes the last value
of the key's previous chunk from a one-row-per-chunk summary.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.workspace import checkpointed

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row's position in its low 33 bits


def with_global_index(df: DataFrame, order: Sequence[str], name: str = "idx", partitions: int | None = None) -> DataFrame:
    """Adds a 0-based, gap-free position of each row in ``order`` (which must be a total
    order over the rows)."""
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    # The numbered rows are checkpointed: the partition counts and the rows themselves are
    # then read from the same files, and the input is computed once.
    ranged = (
        df.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn("_mid", F.monotonically_increasing_id())
        .withColumn("_part", F.shiftright(F.col("_mid"), _LOCAL_BITS))
        .withColumn("_local", F.col("_mid").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1)))
    )
    ranged = checkpointed(ranged)
    counts = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition: the offset table is bounded by the partition count.
    offsets = counts.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))).alias("_offset"),
    )
    return (
        ranged.join(F.broadcast(offsets), "_part")
        .withColumn(name, F.coalesce(F.col("_offset"), F.lit(0)) + F.col("_local"))
        .drop("_mid", "_part", "_local", "_offset")
    )


def with_running_totals(
    df: DataFrame, order: Sequence[str], columns: Sequence[str], prefix: str = "running_", partitions: int | None = None
) -> DataFrame:
    """Adds ``prefix + c``: the sum of ``c`` over this row and every row before it in
    ``order`` (a total order), for each of ``columns``. No step sees more than one range
    partition's rows plus one total per partition."""
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Checkpointed so the partition ids (which follow the range order) are fixed.
    ranged = checkpointed(df.repartitionByRange(n, *order).withColumn("_part", F.spark_partition_id()))
    totals = ranged.groupBy("_part").agg(*[F.sum(c).alias(f"_t{i}") for i, c in enumerate(columns)])
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    # One row per partition: the offset table is bounded by the partition count.
    offsets = totals.select(
        "_part", *[F.coalesce(F.sum(f"_t{i}").over(before), F.lit(0)).alias(f"_o{i}") for i in range(len(columns))]
    )
    within = Window.partitionBy("_part").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    return (
        ranged.join(F.broadcast(offsets), "_part")
        .select(
            *df.columns,
            *[(F.col(f"_o{i}") + F.sum(c).over(within)).alias(prefix + c) for i, c in enumerate(columns)],
        )
    )


def previous_in_sequence(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value: str,
    chunk: Sequence[Column],
    name: str = "prev",
) -> DataFrame:
    """Adds ``name``: ``value`` of the previous row of the same key in ``order`` (NULL for
    the first row). ``chunk`` expressions must be monotone in ``order`` within a key;
    each chunk is sorted in one task, and chunks of one key are linked through a summary
    holding one row per chunk."""
    chunk_cols = [c.alias(f"_chunk{i}") for i, c in enumerate(chunk)]
    chunk_names = [f"_chunk{i}" for i in range(len(chunk))]
    staged = df.select("*", *chunk_cols)
    within = Window.partitionBy(*keys, *chunk_names).orderBy(*order)
    staged = staged.withColumn("_prev_in", F.lag(value).over(within)).withColumn(
        "_is_first", F.row_number().over(within) == 1
    )
    summary = staged.groupBy(*keys, *chunk_names).agg(
        F.max_by(F.col(value), F.struct(*order)).alias("_last")
    )
    across = Window.partitionBy(*keys).orderBy(*chunk_names)
    summary = summary.select(*keys, *chunk_names, F.lag("_last").over(across).alias("_prev_chunk_last"))
    return (
        staged.join(summary, [*keys, *chunk_names])
        .withColumn(name, F.when(F.col("_is_first"), F.col("_prev_chunk_last")).otherwise(F.col("_prev_in")))
        .drop("_prev_in", "_is_first", "_prev_chunk_last", *chunk_names)
    )
