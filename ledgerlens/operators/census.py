"""Corpus-wide counts: what filings contain, where tags are lost, repeated deliveries and
company name changes. All are partial aggregations (map-side combine) over the corpus."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.catalogue import CATALOGUE_TAGS, VALIDATION_NAMES
from ledgerlens.functions.ordering import previous_in_sequence
from ledgerlens.operators.facts import fact_value
from ledgerlens.sources.xbrl import STRUCTURAL_ELEMENTS, element_counts

# Index lines per chunk when following one company's names through the index.
NAME_CHUNK_LINES = 1 << 16


def element_census(instance_docs: DataFrame) -> DataFrame:
    """(doc_id, element, n): top-level element counts of every well-formed document;
    repeated deliveries count once."""
    return element_counts(instance_docs).dropDuplicates(["doc_id", "element"])


def unmapped_tag_census(census: DataFrame, catalogue: Sequence[str] = CATALOGUE_TAGS) -> DataFrame:
    """Fact names the catalogue does not map: documents using each and total elements."""
    excluded = list(catalogue) + list(STRUCTURAL_ELEMENTS)
    return (
        census.filter(~F.col("element").isin(excluded))
        .groupBy("element")
        .agg(F.count(F.lit(1)).alias("n_docs"), F.sum("n").cast("bigint").alias("n_elements"))
    )


def tag_conflict_census(conflicts: DataFrame, rejects: DataFrame, docs: DataFrame) -> DataFrame:
    """Per (tag, index quarter): documents losing the tag to mixed period kinds
    (``conflicts`` rows with doc meta) and unresolved-context fact rejects."""
    key = ["tag", "index_year", "index_quarter"]
    c = conflicts.groupBy(*key).agg(F.count(F.lit(1)).alias("n_conflicts"))
    meta = docs.select("doc_id", "index_year", "index_quarter")
    u = (
        rejects.filter(F.col("reason") == "unresolved_context")
        .join(meta, "doc_id")
        .groupBy(*key)
        .agg(F.count(F.lit(1)).alias("n_unresolved"))
    )
    return c.join(u, key, "full").select(
        *key,
        F.coalesce("n_conflicts", F.lit(0)).cast("bigint").alias("n_conflicts"),
        F.coalesce("n_unresolved", F.lit(0)).cast("bigint").alias("n_unresolved"),
    )


def duplicate_deliveries(instance_docs: DataFrame) -> DataFrame:
    """doc_ids delivered more than once, with the number of rows and first/last landing."""
    return (
        instance_docs.groupBy("doc_id")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.min("landed_at").alias("first_landed"),
            F.max("landed_at").alias("last_landed"),
        )
        .filter(F.col("n_rows") > 1)
    )


def company_renames(companies: DataFrame, entries: DataFrame) -> DataFrame:
    """Name change points per CIK: the stored name first, then index entries in
    (index_year, index_quarter, line_no) order; one row per entry whose name differs
    exactly from the one before it."""
    stored = companies.select(
        "cik",
        F.lit(-1).alias("index_year"),
        F.lit(0).alias("index_quarter"),
        F.lit(-1).cast("bigint").alias("line_no"),
        F.col("name"),
    )
    seen = entries.select("cik", "index_year", "index_quarter", "line_no", F.col("company_name").alias("name"))
    names = stored.unionByName(seen)
    order = ["index_year", "index_quarter", "line_no"]
    chunk = [F.col("index_year"), F.col("index_quarter"), F.floor(F.col("line_no") / NAME_CHUNK_LINES)]
    linked = previous_in_sequence(names, ["cik"], order, "name", chunk, "old_name")
    return linked.filter(F.col("old_name").isNotNull() & (F.col("old_name") != F.col("name"))).select(
        "cik", "index_year", "index_quarter", "line_no", "old_name", F.col("name").alias("new_name")
    )


def segment_wins(selected: DataFrame) -> DataFrame:
    """Per tag and index year: documents with a selected value, and how many of those
    values come from a segment context rather than the company as a whole. Selection does
    not look at segments, so a segment figure can win a tie on the period date."""
    return selected.groupBy("tag", F.col("index_year").alias("year")).agg(
        F.count(F.lit(1)).alias("n_docs"),
        F.count_if(F.coalesce(F.col("has_segment"), F.lit(False))).cast("bigint").alias("n_segment_wins"),
    )


def filer_lag(selected: DataFrame, docs: DataFrame) -> DataFrame:
    """Per company and form: how many days after the end of the reported period filings
    land. A document's period end is the latest period date among its selected facts."""
    period_end = selected.groupBy("doc_id").agg(F.max("period_date").alias("period_end"))
    landed = docs.select("doc_id", "cik", "form_type", "landed_at").dropDuplicates(["doc_id"])
    lag = F.datediff(F.to_date("landed_at"), F.col("period_end"))
    return (
        landed.join(period_end, "doc_id")
        .filter(F.col("period_end").isNotNull())
        .groupBy("cik", "form_type")
        .agg(
            F.count(F.lit(1)).alias("n_filings"),
            F.avg(lag).alias("avg_lag_days"),
            F.min(lag).alias("min_lag_days"),
            F.max(lag).alias("max_lag_days"),
        )
    )


def missing_tag_candidates(metrics: DataFrame, values: DataFrame) -> DataFrame:
    """Per metric and unmapped element: how many reports lack the metric and have the element
    (n_lacking), lack nothing else (n_only), or have both (n_present).

    ``metrics``: one row per report (``metrics.map_metrics``); ``values``: the documents' unmapped
    elements (``xbrl.unmapped_values``). A report has an element that holds a non-zero integer.
    A report's missing metrics become one bit mask, so reports are counted once per element and
    mask, of which there are at most 512, and never compared with each other."""
    bits = [F.when(F.col(column) == 0, F.lit(1 << k)).otherwise(0) for k, (_, column) in enumerate(VALIDATION_NAMES)]
    masks = metrics.select("doc_id", sum(bits[1:], bits[0]).alias("mask"))
    whole = F.filter("values", lambda v: F.coalesce(fact_value(v["value_text"]) != 0, F.lit(False)))
    has = values.select("doc_id", F.array_distinct(F.transform(whole, lambda v: v["tag"])).alias("elements"))
    counted = (
        has.dropDuplicates(["doc_id"])
        .join(masks, "doc_id")
        .select("mask", F.explode("elements").alias("element"))
        .groupBy("element", "mask")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    names = F.array(*[F.struct(F.lit(name).alias("metric"), F.lit(1 << k).alias("bit")) for k, (name, _) in enumerate(VALIDATION_NAMES)])
    lacks = F.col("mask").bitwiseAND(F.col("bit")) != 0
    total = lambda condition: F.coalesce(F.sum(F.when(condition, F.col("n"))), F.lit(0)).cast("bigint")
    return (
        counted.select("element", "mask", "n", F.inline(names))
        .groupBy("metric", "element")
        .agg(total(lacks).alias("n_lacking"), total(F.col("mask") == F.col("bit")).alias("n_only"), total(~lacks).alias("n_present"))
        .where("n_lacking > 0")
    )
