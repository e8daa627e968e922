"""Figures by true fiscal quarter, from every period that a company's filings state."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.operators.facts import attached_facts
from ledgerlens.workspace import written_once

SPAN = ["cik", "tag", "start_date", "end_date"]


def _month(day: Column) -> Column:
    return F.year(day) * 12 + F.month(day)


def stated_spans(docs: DataFrame) -> DataFrame:
    """(cik, tag, start_date, end_date, value): the company-wide value of every period that any
    filing states. Later filings correct earlier ones; within a filing the last fact counts."""
    whole_company = F.col("value_ok") & ~F.col("has_segment") & (F.col("start_date") <= F.col("end_date"))
    latest = F.struct("index_year", "index_quarter", "seq", "doc_id", "pos")
    return attached_facts(docs).where(whole_company).groupBy(*SPAN).agg(F.max_by("value", latest).alias("value"))


def fiscal_quarters(spans: DataFrame) -> DataFrame:
    """One row per company, tag and fiscal quarter of ``stated_spans``.

    A quarter is a period that ends in the second month after the one it starts in. Where no filing
    states it, it is the difference of two periods with a common start: a year less its first nine
    months gives the fourth quarter. Of several such pairs the one that starts last counts. A
    difference beyond 64 bits is null.

    The two periods meet on their start and on the month that the longer one must end in, so a
    company's periods aren't all paired with each other."""
    spans = written_once(spans)
    start, end = F.col("start_date"), F.col("end_date")
    none = F.lit(None).cast("date")
    stated = spans.where(_month(end) - _month(start) == 2).select(
        *SPAN, F.struct(F.lit(True).alias("stated"), none.alias("since")).alias("source"), "value"
    )
    shorter = spans.select(
        "cik", "tag", F.col("start_date").alias("since"), F.date_add(end, 1).alias("start_date"), F.col("value").alias("less")
    ).withColumn("month", _month(F.col("start_date")) + 2)
    longer = spans.select("cik", "tag", F.col("start_date").alias("since"), "end_date", "value", _month(end).alias("month"))
    # The longer one ends two months after the shorter one, so never before it.
    derived = shorter.join(longer, ["cik", "tag", "since", "month"]).select(
        *SPAN, F.struct(F.lit(False).alias("stated"), "since").alias("source"), F.try_subtract("value", "less").alias("value")
    )
    best = F.max_by(F.struct("value", "source.stated"), "source").alias("best")
    return stated.unionByName(derived).groupBy(*SPAN).agg(best).select(*SPAN, "best.value", "best.stated")
