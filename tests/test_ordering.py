import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from ledgerlens.functions.ordering import previous_in_sequence, with_global_index, with_running_totals
from ledgerlens.operators import progress


def test_global_index_is_a_row_number(spark):
    random.seed(3)
    rows = [(random.randint(0, 5), i) for i in range(500)]
    df = spark.createDataFrame(rows, "a int, b int").repartition(7)
    got = {(r["a"], r["b"]): r["idx"] for r in with_global_index(df, ["a", "b"]).collect()}
    expected = {k: i for i, k in enumerate(sorted(rows))}
    assert got == expected


def test_previous_in_sequence_equals_lag_across_chunks(spark):
    random.seed(5)
    rows = [(k, i, random.choice("xyz")) for k in (1, 2) for i in range(300)]
    df = spark.createDataFrame(rows, "k int, o int, v string")
    got = previous_in_sequence(df, ["k"], ["o"], "v", [F.floor(F.col("o") / 17)], "prev")
    want = df.withColumn("prev", F.lag("v").over(Window.partitionBy("k").orderBy("o")))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_batch_outcomes_and_running_totals(spark):
    random.seed(11)
    rows = [(i, 2014 + i % 2, 1 + i % 4, i // 3, random.random() < 0.6) for i in range(137)]
    df = spark.createDataFrame(rows, "doc_id bigint, index_year int, index_quarter int, seq bigint, valid boolean")
    ordered = sorted(rows, key=lambda r: (r[1], r[2], r[3], r[0]))
    expected_batches, totals, tv, ti = {}, {}, 0, 0
    for rank, r in enumerate(ordered):
        b = rank // 20
        nv, ni = expected_batches.get(b, (0, 0))
        expected_batches[b] = (nv + r[4], ni + (not r[4]))
        tv, ti = tv + r[4], ti + (not r[4])
        totals[b] = (tv, ti)
    got = {r["batch"]: (r["n_valid"], r["n_invalid"]) for r in progress.parse_outcomes(df).collect()}
    assert got == expected_batches
    got_totals = {r["batch"]: (r["total_valid"], r["total_invalid"]) for r in progress.parse_progress(df).collect()}
    assert got_totals == totals


def test_running_totals_equal_prefix_sums(spark):
    random.seed(5)
    rows = [(k, random.randint(-50, 50), random.randint(0, 3)) for k in random.sample(range(10_000), 500)]
    df = spark.createDataFrame(rows, "k bigint, a bigint, b bigint")
    got = {r["k"]: (r["running_a"], r["running_b"]) for r in with_running_totals(
        df, ["k"], ["a", "b"], partitions=7).collect()}
    expected, ta, tb = {}, 0, 0
    for k, a, b in sorted(rows):
        ta, tb = ta + a, tb + b
        expected[k] = (ta, tb)
    assert got == expected
