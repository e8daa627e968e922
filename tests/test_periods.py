import datetime as dt

import pytest

from ledgerlens.operators import periods

SELECTED = (
    "doc_id bigint, cik bigint, index_year int, index_quarter int, seq bigint, form_type string, tag string, "
    "pos int, value bigint, value_ok boolean, start_date date, period_date date, variable_period boolean"
)
STORED = "cik bigint, year int, quarter int, tag string, value bigint, seq bigint"
CASH = "NetCashProvidedByUsedInOperatingActivities"


def ytd_rows(values):
    """Year-to-date cash flows of 2014, one 10-Q per quarter (None = no filing)."""
    rows = []
    for q, v in enumerate(values, start=1):
        if v is None:
            continue
        end = dt.date(2014, 3 * q, 28)
        rows.append((q, 7, 2014, q, q, "10-Q", CASH, 0, v, True, dt.date(2014, 1, 1), end, True))
    return rows


@pytest.mark.parametrize(
    "method, values, expected",
    [
        ("chain", [100, 250, 450, 700], [(100, True), (150, True), (200, True), (250, True)]),
        ("repeat", [100, 250, 450, 700], [(100, True), (150, True), (150, True), (250, True)]),
        ("chain", [100, None, 450], [(100, True), (450, False)]),
    ],
)
def test_year_to_date_conversion(spark, method, values, expected):
    sel = spark.createDataFrame(ytd_rows(values), SELECTED)
    out = periods.quarterize(sel, spark.createDataFrame([], STORED), method).orderBy("quarter").collect()
    assert [(r["value"], r["complete"]) for r in out] == expected


def test_stored_quarters_feed_the_conversion(spark):
    # 2014 Q1 filed nothing; the stored (already quarterly) Q1 value is used.
    sel = spark.createDataFrame(ytd_rows([None, 250]), SELECTED)
    stored = spark.createDataFrame([(7, 2014, 1, CASH, 90, 1)], STORED)
    out = periods.quarterize(sel, stored).collect()
    assert [(r["value"], r["complete"]) for r in out] == [(160, True)]


def test_last_document_of_a_quarter_feeds_later_quarters(spark):
    rows = ytd_rows([100, 250])
    # A second Q1 filing later in the index (higher seq) restates the quarter.
    rows.append((99, 7, 2014, 1, 50, "10-Q/A", CASH, 0, 120, True, dt.date(2014, 1, 1), dt.date(2014, 3, 31), True))
    out = {r["doc_id"]: r["value"] for r in periods.quarterize(spark.createDataFrame(rows, SELECTED),
                                                               spark.createDataFrame([], STORED)).collect()}
    assert out == {1: 100, 99: 120, 2: 130}


def test_previous_quarter_rolls_over_the_year(spark):
    stored = spark.createDataFrame(
        [(1, 2013, 4, "A", 5, 1), (1, 2014, 1, "A", 6, 2), (1, 2014, 3, "A", 7, 3)], STORED
    )
    got = {(r["year"], r["quarter"]): (r["prev_year"], r["prev_quarter"], r["prev_value"])
           for r in periods.previous_quarter(stored).collect()}
    assert got == {(2013, 4): (2013, 3, None), (2014, 1): (2013, 4, 5), (2014, 3): (2014, 2, None)}
