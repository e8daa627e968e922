"""Vector searches against all products computed at once."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerlens.llm.graph_search import GraphIndex, nearest_by_graph
from ledgerlens.llm.metric_tree import largest_products

SCHEMA = "vec_id long, embedding array<float>, score string"
# Vectors that take no part in a search.
ODD = [(100_000, None), (100_100, []), (100_200, [float("nan")] * 8), (100_300, [None] * 8), (100_400, [float("inf")] * 8)]


def made_up_vectors(n):
    values = np.random.default_rng(3).normal(size=(n, 8)).astype("float32")
    values[n // 2 : n // 2 + 40] = values[0]  # copies
    return values


def best(products, own, top):
    order = [i for i in np.lexsort((np.arange(len(products)), -products)) if i != own][:top]
    return [(own, rank, int(i), products[i]) for rank, i in enumerate(order, 1)]


def found(df):
    return sorted(tuple(r)[:4] for r in df.collect())


def table(spark, values):
    rows = [(i, v.tolist(), "x") for i, v in enumerate(values)]
    return spark.createDataFrame(rows + rows[:5] + [(*r, "x") for r in ODD], SCHEMA)


def test_integer_products_are_exact(spark):
    values = made_up_vectors(1500)
    steps = np.floor(256 * values.astype("float64")).astype("int64")
    want = [r for q in range(0, 1500, 50) for r in best(steps @ steps[q], q, 5)]
    assert found(largest_products(table(spark, values), every=50, least_shards=3)) == want


def test_graph_finds_nine_in_ten(spark):
    values = made_up_vectors(3000)
    exact = values.astype("float64")
    want = {r[:3:2] for q in range(0, 3000, 20) for r in best(exact @ exact[q], q, 20)}
    rows = found(nearest_by_graph(table(spark, values), every=20, least_shards=2))
    assert len(rows) == len(want)
    assert len({r[:3:2] for r in rows} & want) >= 0.9 * len(want)
    assert all(abs(score - exact[a] @ exact[b]) < 1e-9 for a, _, b, score in rows)


@pytest.mark.parametrize(("rows", "even"), [(5_000, True), (20_000, True), (3_000, False)])
def test_large_shards_find_nine_in_ten_too(rows, even):
    values = np.random.default_rng(9).normal(size=(rows, 64))
    # Either all of length 1, or drawn out and away from the origin, where graphs fail.
    values = values / np.linalg.norm(values, axis=1, keepdims=True) if even else 0.4 + values * np.linspace(0.3, 1.2, 64)
    values = values.astype("float32")
    index = GraphIndex(values, np.arange(rows), 20)
    assert index.reach or not even
    asked = np.arange(0, rows, rows // 200)
    row, found, _ = index(values[asked], asked)
    exact = values.astype("float64")
    want = {(q, i) for q in asked for _, _, i, _ in best(exact @ exact[q], q, 20)}
    assert len({(asked[r], i) for r, i in zip(row, found, strict=True)} & want) >= 0.9 * len(want)


def test_each_task_searches_one_shard(spark):
    dealt = spark.range(2400).selectExpr("cast(id % 12 as int) as shard").repartitionById(12, F.col("shard"))
    tasks = dealt.groupBy(F.spark_partition_id().alias("task")).agg(F.count_distinct("shard").alias("shards")).collect()
    assert sorted(map(tuple, tasks)) == [(task, 1) for task in range(12)]


def test_few_or_no_vectors(spark):
    two = spark.createDataFrame([(0, [1.0, 2.0], ""), (7, [3.0, 0.5], "")], SCHEMA)
    assert [r[:3] for r in found(nearest_by_graph(two, every=20))] == [(0, 1, 7)]
    assert found(largest_products(two, every=50)) == [(0, 1, 7, 256 * 256 * 4)]
    none = spark.createDataFrame([], SCHEMA)
    assert found(nearest_by_graph(none, every=20)) == found(largest_products(none, every=50)) == []
