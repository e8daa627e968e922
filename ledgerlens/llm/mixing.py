"""Mixing sources to target weights along a training curriculum.

Each source has a weight that changes in a straight line from the start of training to its
end. The integral of that weight is the source's part of the mix. A source's documents, in an
order fixed by a hash, use up its target one after another; the point in training at which the
curriculum has asked for that many words is the document's position. Sorting by position gives
the training order.

Everything is DataFrame operations. Cumulative word counts are made of two sums: the running
sum inside one of ``BUCKETS`` hash buckets of a source, and the total of the buckets before it.
So a source with most of the rows is spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.workspace import checkpointed

WORD = r"[^\x20\x09-\x0D]+"
BUCKETS = 4096
_BUCKET_SHIFT = 64 - 12

Ramp = tuple[float, float]


def n_words(text: str | Column) -> Column:
    """Number of words between ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, ramps: Sequence[Ramp], share: float, most_repeats: int) -> DataFrame:
    """``sizes`` (source, source_size; one row per source) with each source's ramp and target.

    Sources in code point order, null last, take the ``ramps`` in turn. ``share`` times all
    words are split by the ramps' integrals; no target exceeds ``most_repeats`` times its
    source, and what is cut off goes to the others by weight until none is above."""
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    ramp = F.array(*[F.struct(F.lit(float(a)).alias("first"), F.lit(float(b)).alias("last")) for a, b in ramps])
    weighted = (
        sizes.withColumn("_rank", rank)
        .withColumn("ramp", F.get(ramp, F.col("_rank") % len(ramps)))
        .withColumn("_weight", (F.col("ramp.first") + F.col("ramp.last")) / 2)
        .withColumn("_most", F.col("source_size") * float(most_repeats))
        .withColumn("_full_at", F.col("_most") / F.col("_weight"))
    )
    # Raise one level for all sources (words per weight): in the order in which sources reach
    # their limit, the level is right where the rest of the budget lasts for the rest of them.
    everything = Window.partitionBy()
    by_limit = Window.orderBy("_full_at", "_rank").rowsBetween(Window.unboundedPreceding, -1)
    before = lambda c: F.coalesce(F.sum(c).over(by_limit), F.lit(0.0))
    return (
        weighted.withColumn(
            "_level",
            (F.sum("source_size").over(everything) * float(share) - before("_most"))
            / (F.sum("_weight").over(everything) - before("_weight")),
        )
        .withColumn("_level", F.when(F.col("_level") <= F.col("_full_at"), F.col("_level")))
        .withColumn("_level", F.min_by("_level", F.when(F.col("_level").isNotNull(), F.col("_full_at"))).over(everything))
        .withColumn("target", F.least("_most", F.coalesce(F.col("_level") * F.col("_weight"), F.col("_most"))))
        .select(*sizes.columns, "ramp", "target")
    )


def training_time(ramp: Column, used: Column) -> Column:
    """When, from 0 to 1, a source with this ramp has been asked for the part ``used`` of its
    target: the inverse of the ramp's normalised integral."""
    first, last = ramp["first"], ramp["last"]
    whole = used * (first + last)
    root = first + F.sqrt(F.greatest(first * first + (last - first) * whole, F.lit(0.0)))
    return F.least(F.coalesce(F.try_divide(whole, root), F.lit(0.0)), F.lit(1.0))


def plan_mix(
    docs: DataFrame,
    ramps: Sequence[Ramp],
    share: float = 1.5,
    most_repeats: int = 2,
    text: str = "text",
    source: str = "source",
    key: str = "doc_id",
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """One row per document: doc (the input row, or its ``keep`` columns alone), size in words, source_size, target,
    taken (words the mix takes from it, repeats counted) and positions (one per copy taken,
    from 0 to 1).

    A copy is taken whole if more than half of it lies inside its source's target, so a source
    misses its target by at most half a document. Null text has size 0; null is a source of
    its own; an empty table stays empty; repeated rows count as documents of their own. Reruns
    give the same plan."""
    sized = docs.select(
        F.struct(*(keep or ["*"])).alias("doc"),
        # A join key that is never null: null is a source like any other.
        F.coalesce(F.concat(F.lit("="), F.col(source).cast("string")), F.lit("")).alias("_group"),
        F.col(source).cast("string").alias("source"),
        n_words(text).alias("size"),
        F.xxhash64(key, text).alias("_hash"),
    ).withColumn("_bucket", F.shiftright("_hash", _BUCKET_SHIFT))
    # At most BUCKETS rows a source, read by both tables below.
    # toDF gives them columns of their own, so they can be joined with the table they come from.
    buckets = sized.groupBy("_group", "source", "_bucket").agg(F.sum("size").alias("_words"))
    buckets = checkpointed(buckets).toDF(*buckets.columns)
    targets = source_targets(
        buckets.groupBy("_group", "source").agg(F.sum("_words").alias("source_size")), ramps, share, most_repeats
    )
    earlier = Window.partitionBy("_group").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = buckets.withColumn("_before", F.coalesce(F.sum("_words").over(earlier), F.lit(0))).drop("_words")
    starts = starts.drop("source").join(targets.drop("source"), "_group")
    running = Window.partitionBy("_group", "_bucket").orderBy("_hash", "size").rowsBetween(Window.unboundedPreceding, 0)
    middle = F.col("_before") + F.sum("size").over(running) - F.col("size") / 2
    copies = F.floor(F.try_divide(F.col("target") - F.col("_middle"), F.col("source_size"))) + 1
    at = lambda copy: training_time(
        F.col("ramp"), F.try_divide(F.col("_middle") + copy * F.col("source_size"), F.col("target"))
    )
    return (
        sized.drop("source")
        .join(starts, ["_group", "_bucket"])
        .withColumn("_middle", middle)
        .withColumn("_copies", F.coalesce(F.greatest(F.least(copies, F.lit(most_repeats)), F.lit(0)), F.lit(0)).cast("int"))
        .select(
            "doc",
            "size",
            "source_size",
            "target",
            (F.col("size") * F.col("_copies")).alias("taken"),
            F.when(F.col("_copies") > 0, F.transform(F.sequence(F.lit(0), F.col("_copies") - 1), at))
            .otherwise(F.array().cast("array<double>"))
            .alias("positions"),
        )
    )


def in_training_order(plan: DataFrame) -> DataFrame:
    """The documents of a ``plan_mix`` as often as they are taken, sorted by position."""
    return (
        plan.select("doc", F.explode("positions").alias("_position"))
        .repartitionByRange(F.col("_position"))
        .sortWithinPartitions("_position")
        .select("doc.*")
    )
