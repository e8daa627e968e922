"""Recommended companies against a comparison with every other company."""

import random

import pytest
from test_merge import REPORT
from ledgerlens.operators.peers import similar_companies
from ledgerlens.plans import queries


def by_brute_force(reports, watched, names, top=10):
    quarters = {}
    for r in reports:
        sums = r["total_liabilities"] + r["total_assets"], r["total_liabilities"] + r["current_assets"]
        if r["revenue"] and all(sums):
            ratios = r["net_income"] / r["revenue"], r["total_assets"] / sums[0], r["current_assets"] / sums[1]
            quarters.setdefault((r["year"], r["quarter"]), {})[r["cik"]] = ratios
    for cik in set(watched):
        own = max((q for q, rows in quarters.items() if cik in rows), default=None)
        if own:
            rows = quarters[own]
            columns = [sorted(r[k] for r in rows.values()) for k in range(3)]
            place = {c: [columns[k].index(r[k]) for k in range(3)] for c, r in rows.items()}
            near = sorted((sum(abs(a - b) for a, b in zip(place[cik], p, strict=True)), c) for c, p in place.items() if c in names and c not in watched)
            for rank, (distance, other) in enumerate(near[:top], 1):
                yield cik, rank, *own, other, names[other], distance


def check(spark, reports, watched, names):
    reports_df = spark.createDataFrame(reports, REPORT)
    watched_df = spark.createDataFrame([(c,) for c in watched], "cik bigint")
    companies = spark.createDataFrame(list(names.items()), "cik bigint, name string")
    got = sorted(map(tuple, similar_companies(reports_df, watched_df, companies).collect()))
    assert got == sorted(by_brute_force(reports_df.collect(), watched, names))


@pytest.mark.parametrize(("count", "values"), [(400, 1000), (300, 6), (9, 5)])
def test_random_reports(spark, count, values):
    dice = random.Random(count)
    reports = [
        (c, 2014, q, "made up", *[dice.randint(0 if dice.random() < 0.02 else 1, values) for _ in range(9)], 1)
        for q in (1, 2) for c in range(count) if q == 1 or dice.random() < 0.7
    ]
    names = {c: f"Company {c}" for c in range(count + 5) if c % 9}
    check(spark, reports, [c for c in range(count + 9) if c % 7 == 3] * 2, names)


def test_a_third_of_all_companies_report_the_same(spark):
    reports = [(c, 2014, 1, "made up", *([5] * 9 if c % 3 == 0 else [c % 50 + 1, 3, c % 31 + 1, c, c + 9, 4, c % 17 + 1, 1, 1]), 1) for c in range(1, 500)]
    check(spark, reports, [3, 30, 31, 32], {c: "x" for c in range(500)})


def test_nobody_watched_and_no_reports(spark):
    check(spark, [(1, 2014, 1, "made up", *[1] * 9, 1)], [], {1: "One"})
    check(spark, [], [1], {1: "One"})
