"""Tags to the nine financial metrics, and report validation."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.catalogue import CATALOGUE_TAGS, METRIC_MAPPING, METRICS, VALIDATION_NAMES
from ledgerlens.functions.keys import document_filing_id


def _magnitude(c: Column) -> Column:
    # Decimal keeps |Long.MIN_VALUE| exact and cannot overflow.
    return F.abs(c.cast("decimal(20,0)"))


def metric_expr(fields: Column, alternatives: Sequence[Sequence[str]]) -> Column:
    """Starting at 0, each alternative's sum replaces the value only when its magnitude is
    strictly greater: signs are kept and earlier alternatives win ties."""
    sums = []
    for tags in alternatives:
        total = F.lit(0).cast("bigint")
        for tag in tags:
            total = F.try_add(total, F.coalesce(F.try_element_at(fields, F.lit(tag)), F.lit(0).cast("bigint")))
        sums.append(F.coalesce(total, F.lit(0).cast("bigint")))
    return F.aggregate(
        F.array(*sums),
        F.lit(0).cast("bigint"),
        lambda acc, x: F.when(_magnitude(x) > _magnitude(acc), x).otherwise(acc),
    )


def document_tag_values(selected: DataFrame, quarterized: DataFrame) -> DataFrame:
    """(doc_id, fields): each document's own selected values as a tag -> value map, with
    year-to-date tags replaced by their single-quarter values.

    ``quarterized`` holds exactly the year-to-date rows of ``selected``, converted, so the
    two halves are stacked instead of joined: one shuffle on doc_id instead of a join
    shuffle on (doc_id, tag) followed by a second one for the grouping."""
    fixed = selected.filter(~F.col("variable_period")).select("doc_id", "tag", "value")
    values = fixed.unionByName(quarterized.select("doc_id", "tag", "value"))
    return values.groupBy("doc_id").agg(
        F.map_from_entries(F.collect_list(F.struct("tag", "value"))).alias("fields")
    )


def map_metrics(
    report_docs: DataFrame, tag_values: DataFrame, mapping: Mapping[str, Sequence[Sequence[str]]] = METRIC_MAPPING
) -> DataFrame:
    """One row per report document with the nine metrics; a missing tag counts as 0.

    ``report_docs``: doc_id, cik, index_year, index_quarter, seq, form_type of the
    documents to report on; ``tag_values``: doc_id, fields (``document_tag_values``)."""
    docs = report_docs.join(tag_values, "doc_id", "left")
    fields = F.coalesce(F.col("fields"), F.create_map().cast("map<string,bigint>"))
    return docs.select(
        "doc_id",
        "cik",
        F.col("index_year").alias("year"),
        F.col("index_quarter").alias("quarter"),
        "seq",
        document_filing_id(F.col("cik"), F.col("index_year"), F.col("index_quarter"), F.col("form_type")).alias(
            "filing_id"
        ),
        *[metric_expr(fields, mapping[m]).alias(m) for m in mapping],
    )


def metrics_from_fields(fields: Column, mapping: Mapping[str, Sequence[Sequence[str]]] = METRIC_MAPPING) -> list[Column]:
    return [metric_expr(fields, mapping[m]).alias(m) for m in mapping]


def compare_catalogues(
    report_docs: DataFrame, tag_values: DataFrame, new: Sequence[str], old: Sequence[str] = CATALOGUE_TAGS
) -> DataFrame:
    """Every metric of every report document that differs between two tag catalogues, with both
    values and whether the document gives a valid report with either.

    ``tag_values`` (``document_tag_values``) holds the tags of both catalogues. A tag's value
    doesn't depend on other tags, so each catalogue's metrics come from its part of them."""

    fields = F.coalesce("fields", F.create_map().cast("map<string,bigint>"))
    of = lambda tags: F.map_filter(fields, lambda tag, _: tag.isin(list(tags)))
    both = report_docs.join(tag_values, "doc_id", "left").select("doc_id", of(old).alias("old"), of(new).alias("new"))
    both = both.select("doc_id", *[F.struct(*metrics_from_fields(F.col(side))).alias(side) for side in ("old", "new")])
    valid = lambda side: F.forall(F.array(*[f"{side}.{m}" for m in METRICS]), lambda value: value != 0)
    values = [F.struct(F.lit(m).alias("metric"), F.col(f"old.{m}").alias("old_value"), F.col(f"new.{m}").alias("new_value")) for m in METRICS]
    changed = F.filter(F.array(*values), lambda v: v["old_value"] != v["new_value"])
    return both.select("doc_id", F.explode(changed).alias("v"), valid("old").alias("was_valid"), valid("new").alias("is_valid")).select(
        "doc_id", "v.*", "was_valid", "is_valid"
    )


def validity(names: Sequence[tuple[str, str]] = VALIDATION_NAMES) -> tuple[Column, Column]:
    """(valid, missing): valid when no metric is 0; missing lists each zero metric's name
    followed by a comma, in message order."""
    valid = F.lit(True)
    for _, col in names:
        valid = valid & (F.col(col) != 0)
    missing = F.concat_ws("", *[F.when(F.col(col) == 0, F.lit(name + ",")) for name, col in names])
    return valid, missing


def validate_reports(metrics: DataFrame) -> DataFrame:
    valid, missing = validity()
    return metrics.select("doc_id", valid.alias("valid"), missing.alias("missing"))


def missing_metric_counts(metrics: DataFrame) -> DataFrame:
    """Per index year and metric name: how many invalid reports lack it, and how many
    invalid reports the year has."""
    valid, _ = validity()
    invalid = metrics.filter(~valid)
    names = F.array(
        *[F.when(F.col(col) == 0, F.lit(name)) for name, col in VALIDATION_NAMES]
    )
    per_metric = (
        invalid.select("year", F.explode(names).alias("metric"))
        .filter(F.col("metric").isNotNull())
        .groupBy("year", "metric")
        .agg(F.count(F.lit(1)).alias("n_missing"))
    )
    per_year = invalid.groupBy("year").agg(F.count(F.lit(1)).alias("n_invalid"))
    # One row per index year: bounded by the time span.
    return per_metric.join(F.broadcast(per_year), "year").select("year", "metric", "n_missing", "n_invalid")


def reports_from_raw_fields(raw_fields: DataFrame) -> DataFrame:
    """Valid reports (cik, year, quarter and the nine metrics) computed from long raw
    fields (cik, year, quarter, tag, value), one per company-quarter."""
    per_quarter = raw_fields.groupBy("cik", "year", "quarter").agg(
        F.map_from_entries(F.collect_list(F.struct("tag", "value"))).alias("fields")
    )
    valid, _ = validity()
    return per_quarter.select("cik", "year", "quarter", *metrics_from_fields(F.col("fields"))).filter(valid)
