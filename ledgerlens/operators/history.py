"""A report table read over time: one company's ratios quarter by quarter, and the
figures that amendments changed after a quarter was first reported."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.catalogue import METRICS
from ledgerlens.operators.metrics import validity
from ledgerlens.operators.screens import ASSET_RATIO, CURRENT_RATIO, NET_MARGIN, ratio_column


def ratio_history(reports: DataFrame, cik: int) -> DataFrame:
    """Net margin, asset ratio and current ratio of one company for every quarter it has a
    report, oldest first. The ratios are those of the screens (a zero denominator gives
    NULL). The CIK filter is pushed to the report scan; at most one row per quarter
    remains, so the sort is small."""
    return (
        reports.filter(F.col("cik") == cik)
        .select(
            "cik",
            "year",
            "quarter",
            "filing_id",
            ratio_column(NET_MARGIN).alias("net_margin"),
            ratio_column(ASSET_RATIO).alias("asset_ratio"),
            ratio_column(CURRENT_RATIO).alias("current_ratio"),
        )
        .orderBy("year", "quarter")
    )


def is_amendment(form_type: Column) -> Column:
    """Amended filings carry a '/A' suffix on their form type (10-Q/A, 10-K/A)."""
    return form_type.endswith("/A")


def restatement_changes(metrics: DataFrame, forms: DataFrame) -> DataFrame:
    """Per company-quarter: each metric an amendment changed, with the value first
    reported and the amended value.

    ``metrics`` is the mapped report per document (``map_metrics``); ``forms`` gives each
    doc_id its form type. Only valid reports count. The first valid filing of a quarter
    in (seq, doc_id) order is the original; every later valid filing with an amended form
    is compared with it, metric by metric, and one row is kept per metric whose value
    differs. The original is found with a partial aggregation (one row per quarter, so a
    company with many filings in one quarter is combined map-side), then joined to the
    amendments on (cik, year, quarter)."""
    valid, _ = validity()
    key = ["cik", "year", "quarter"]
    v = metrics.filter(valid).join(forms.select("doc_id", "form_type"), "doc_id")
    order = F.struct("seq", "doc_id")
    first = v.groupBy(*key).agg(
        F.min_by(F.struct("doc_id", "filing_id", *METRICS), order).alias("o"),
        F.min(order).alias("_first_order"),
    )
    amended = v.filter(is_amendment(F.col("form_type"))).withColumn("_order", order)
    pairs = amended.join(first, key).filter(F.col("_order") > F.col("_first_order"))
    by_metric = F.array(
        *[
            F.struct(F.lit(col).alias("metric"), F.col(f"o.{col}").alias("original"), F.col(col).alias("amended"))
            for col in METRICS
        ]
    )
    return (
        pairs.select(
            *key,
            F.col("o.doc_id").alias("original_doc_id"),
            F.col("o.filing_id").alias("original_filing_id"),
            F.col("doc_id").alias("amended_doc_id"),
            F.col("form_type").alias("amended_form_type"),
            F.explode(by_metric).alias("m"),
        )
        .filter(F.col("m.original") != F.col("m.amended"))
        .select(
            *key,
            "m.metric",
            "original_doc_id",
            "original_filing_id",
            F.col("m.original").alias("original_value"),
            "amended_doc_id",
            "amended_form_type",
            F.col("m.amended").alias("amended_value"),
            F.try_subtract(F.col("m.amended"), F.col("m.original")).alias("change"),
        )
    )
