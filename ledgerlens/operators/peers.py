"""Companies like a given one: nearest neighbours by their ranks among a quarter's reports.

A report's position in a ratio is how many reports of its quarter have a lower value, and the
distance of two reports is the sum of the differences in all ratios. Comparing every watched
company with every other would grow with their product. Instead the positions are cut into
cubes: a company is compared with those in its own and the adjacent cubes, which holds its
nearest ones for certain if they are no further away than a cube is wide. For the companies
where they are, the cubes are doubled, until one holds the whole quarter.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.operators.screens import ASSET_RATIO, CURRENT_RATIO, NET_MARGIN, ratio_column
from ledgerlens.workspace import written_once

RATIOS = {"net_margin": NET_MARGIN, "asset_ratio": ASSET_RATIO, "current_ratio": CURRENT_RATIO}
AXES = [f"p{k}" for k in range(len(RATIOS))]
# Reports that a cube holds on average.
PER_CUBE = 8


def ratio_positions(reports: DataFrame) -> DataFrame:
    """cik, year, quarter, the position in each ratio (p0, p1, p2) and n, the number of reports of
    the quarter that have all ratios; others are left out."""
    rows = reports.select("cik", "year", "quarter", *[ratio_column(r).alias(name) for name, r in RATIOS.items()]).dropna()
    peers = Window.partitionBy("year", "quarter")
    positions = [(F.rank().over(peers.orderBy(name)) - 1).alias(axis) for name, axis in zip(RATIOS, AXES, strict=True)]
    return rows.select("cik", "year", "quarter", *positions, F.count(F.lit(1)).over(peers).alias("n"))


def similar_companies(reports: DataFrame, watched: DataFrame, companies: DataFrame, top: int = 10) -> DataFrame:
    """For every company in ``watched`` (cik, repeats allowed), its latest quarter with all ratios
    and the ``top`` nearest companies of that quarter that are in ``companies`` but not watched:
    rank (from 1), similar_cik, similar_name, distance. Ties go to the lower cik."""
    positions = written_once(ratio_positions(reports))
    watched = watched.select("cik").distinct()
    latest = positions.join(watched, "cik", "left_semi").groupBy("cik").agg(
        F.max(F.struct("year", "quarter", *AXES, "n")).alias("r")
    ).select("cik", "r.*")
    others = positions.join(watched, "cik", "left_anti").join(companies.select("cik", "name"), "cik")
    # Of companies at the very same place only the lowest ciks can be among the nearest.
    same = Window.partitionBy("year", "quarter", *AXES).orderBy("cik")
    others = written_once(others.withColumn("k", F.row_number().over(same)).where(F.col("k") <= top).drop("k"))

    best = Window.partitionBy("cik").orderBy("distance", "similar_cik")
    whole = Window.partitionBy("cik")
    waiting, done, scale = written_once(latest), [], 1
    while not waiting.isEmpty():
        found = written_once(
            _around(waiting, others, scale)
            .withColumn("rank", F.row_number().over(best))
            .where(F.col("rank") <= top)
            .withColumn("certain", (F.count(F.lit(1)).over(whole) == top) & (F.max("distance").over(whole) <= F.col("width")))
            .where(F.col("certain") | (F.col("width") >= F.col("n")))
        )
        done.append(found)
        # A cube as wide as the quarter has been searched in full.
        waiting = written_once(waiting.join(found, "cik", "left_anti").where(_width(scale) < F.col("n")))
        scale *= 2
    columns = ["cik", "rank", "year", "quarter", "similar_cik", "similar_name", "distance"]
    if not done:
        done = [_around(waiting, others, scale).withColumn("rank", F.lit(0))]
    return reduce(DataFrame.unionByName, [d.select(*columns) for d in done])


def _width(scale: int) -> Column:
    """How many positions a cube spans in each ratio."""
    return F.ceil(F.col("n") / F.greatest(F.lit(1), F.cbrt(F.col("n") / PER_CUBE))) * scale


def _around(asking: DataFrame, others: DataFrame, scale: int) -> DataFrame:
    """Each asking company beside all others in its own cube and those around it."""
    width = _width(scale)
    steps = F.array(F.lit(-1), F.lit(0), F.lit(1))
    cubes = asking.withColumn("width", width)
    for axis in AXES:
        cubes = cubes.withColumn("step", F.explode(steps)).withColumn(f"c{axis}", F.floor(F.col(axis) / width) + F.col("step"))
    theirs = others.select(
        "year", "quarter", F.col("cik").alias("similar_cik"), F.col("name").alias("similar_name"),
        *[F.floor(F.col(axis) / width).alias(f"c{axis}") for axis in AXES],
        *[F.col(axis).alias(f"o{axis}") for axis in AXES],
    )
    apart = [F.abs(F.col(axis) - F.col(f"o{axis}")) for axis in AXES]
    pairs = cubes.join(theirs, ["year", "quarter", *[f"c{axis}" for axis in AXES]])
    return pairs.withColumn("distance", sum(apart[1:], apart[0]).cast("bigint"))
