"""From parsed documents to one selected value per document and tag.

Input is ``sources.xbrl.documents`` (one row per distinct doc_id, hash-partitioned by
doc_id). Contexts are attached to facts inside each document row with a map lookup, so no
join is needed, and every grouping below is by (doc_id, ...) and reuses the existing
partitioning: after the de-duplication shuffle, selection runs without another exchange.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.catalogue import VARIABLE_PERIOD_TAGS
from ledgerlens.functions.text import parse_long, strict_date, strip_ws
from ledgerlens.sources.xbrl import DOC_META

EARLIEST_DATE = "0001-01-01"


def scan_filings(docs: DataFrame) -> DataFrame:
    """Nested rows of well-formed documents: contexts (raw texts) and catalogue facts in
    document order. A document without any context has an empty facts list."""
    facts = F.transform(
        F.col("facts"),
        lambda f: F.struct(f["tag"].alias("tag"), f["context_ref"].alias("context_ref"), f["value_text"].alias("value_text")),
    )
    return docs.filter("well_formed").select(
        *DOC_META,
        "contexts",
        F.when(F.size("contexts") == 0, F.filter(facts, lambda f: F.lit(False))).otherwise(facts).alias("facts"),
    )


def _latest_contexts(docs: DataFrame) -> DataFrame:
    """Adds ``_ctx``: the document's contexts with a non-empty id, one per id (the later
    in the document wins), dates parsed strictly."""
    indexed = F.transform(
        F.col("contexts"),
        lambda c, i: F.struct(
            c["context_id"].alias("context_id"),
            (-i).alias("rev"),
            c["start_text"].alias("start_text"),
            c["end_text"].alias("end_text"),
            c["instant_text"].alias("instant_text"),
            c["has_segment"].alias("has_segment"),
        ),
    )
    with_ids = F.filter(indexed, lambda e: e["context_id"].isNotNull() & (e["context_id"] != ""))
    staged = docs.withColumn("_ctx_sorted", F.sort_array(with_ids))
    sorted_c = F.col("_ctx_sorted")
    last_per_id = F.filter(
        sorted_c, lambda e, i: (i == 0) | (F.get(sorted_c, i - 1)["context_id"] != e["context_id"])
    )
    parsed = F.transform(
        last_per_id,
        lambda e: F.struct(
            e["context_id"].alias("context_id"),
            strict_date(e["start_text"]).alias("start_date"),
            strict_date(e["end_text"]).alias("end_date"),
            strict_date(e["instant_text"]).alias("instant"),
            e["has_segment"].alias("has_segment"),
        ),
    )
    return staged.withColumn("_ctx", parsed).drop("_ctx_sorted")


def extract_contexts(docs: DataFrame) -> DataFrame:
    """One dated row per (doc_id, context_id); missing or empty ids dropped, the last
    duplicate id winning, bad dates NULL."""
    return (
        _latest_contexts(docs.filter("well_formed"))
        .select("doc_id", F.explode("_ctx").alias("c"))
        .select("doc_id", "c.context_id", "c.start_date", "c.end_date", "c.instant", "c.has_segment")
    )


def fact_value(text: Column) -> Column:
    return parse_long(strip_ws(text))


def attached_facts(
    docs: DataFrame, variable_tags: Sequence[str] = VARIABLE_PERIOD_TAGS
) -> DataFrame:
    """Every catalogue fact of every usable document (well-formed, with a context) with
    its integer value and the period of the context it names in the same document.

    Columns: doc meta, tag, pos, n_tag, context_ref, value, value_ok, start_date, end_date,
    instant, has_segment, resolved, variable_period.
    """
    usable = _latest_contexts(docs.filter(F.col("well_formed") & F.col("has_context")))
    ctx_map = F.map_from_entries(F.transform(F.col("_ctx"), lambda c: F.struct(c["context_id"], c)))
    staged = usable.withColumn("_ctx_map", ctx_map)
    facts = F.transform(
        F.col("facts"),
        lambda f: F.struct(
            f["tag"].alias("tag"),
            f["pos"].alias("pos"),
            f["n_tag"].alias("n_tag"),
            f["context_ref"].alias("context_ref"),
            fact_value(f["value_text"]).alias("parsed"),
            F.when(f["context_ref"].isNotNull(), F.try_element_at(F.col("_ctx_map"), f["context_ref"])).alias("c"),
        ),
    )
    rows = staged.select(*DOC_META, F.explode(facts).alias("f"))
    return rows.select(
        *DOC_META,
        "f.tag",
        "f.pos",
        "f.n_tag",
        "f.context_ref",
        F.coalesce(F.col("f.parsed"), F.lit(0)).cast("bigint").alias("value"),
        F.col("f.parsed").isNotNull().alias("value_ok"),
        F.col("f.c.start_date").alias("start_date"),
        F.col("f.c.end_date").alias("end_date"),
        F.col("f.c.instant").alias("instant"),
        F.col("f.c.has_segment").alias("has_segment"),
        F.col("f.c").isNotNull().alias("resolved"),
        F.col("f.tag").isin(list(variable_tags)).alias("variable_period"),
    )


def extract_facts(docs: DataFrame) -> DataFrame:
    """(doc_id, tag, pos, context_ref, value, value_ok) for facts of usable documents."""
    return attached_facts(docs).select("doc_id", "tag", "pos", "context_ref", "value", "value_ok")


def filter_tags(docs: DataFrame, variable_tags: Sequence[str] = VARIABLE_PERIOD_TAGS) -> DataFrame:
    """Facts of the catalogue the documents were parsed with, flagging year-to-date tags.
    Parse with ``documents(..., catalogue=...)`` to choose another catalogue."""
    return attached_facts(docs, variable_tags).select(
        "doc_id", "tag", "pos", "context_ref", "value", "value_ok", "variable_period"
    )


def attach_contexts(docs: DataFrame) -> DataFrame:
    return attached_facts(docs).select(
        "doc_id", "tag", "pos", "value", "start_date", "end_date", "instant", "has_segment", "resolved"
    )


def filter_by_context(docs: DataFrame, context_id: str) -> DataFrame:
    """Facts whose (trimmed) context reference equals ``context_id`` exactly."""
    return (
        attached_facts(docs)
        .filter(F.col("context_ref") == F.lit(context_id))
        .select("doc_id", "tag", "pos", "value")
    )


def _rejected_fact(f: DataFrame) -> Column:
    """An unresolved reference, unless it is the only fact of a fixed-period tag."""
    lone_fixed = (F.col("n_tag") == 1) & ~F.col("variable_period")
    return ~F.col("resolved") & ~lone_fixed


def parse_rejects(docs: DataFrame) -> DataFrame:
    """Documents the builder cannot use ('malformed_xml', 'no_context') and facts with an
    unresolved context ('unresolved_context')."""
    doc_level = docs.filter(~F.col("well_formed") | ~F.col("has_context")).select(
        "doc_id",
        F.lit(None).cast("string").alias("tag"),
        F.lit(None).cast("int").alias("pos"),
        F.when(~F.col("well_formed"), F.lit("malformed_xml")).otherwise(F.lit("no_context")).alias("reason"),
    )
    f = attached_facts(docs)
    fact_level = f.filter(_rejected_fact(f)).select(
        "doc_id", "tag", "pos", F.lit("unresolved_context").alias("reason")
    )
    return doc_level.unionByName(fact_level)


def _months(start: Column, end: Column, strict: bool) -> Column:
    """Month span of a period. Default: month numbers only, a missing start counting as
    January. Strict: 12 times the year difference is added (missing start: January of
    the end's year)."""
    span = F.month(end) - F.coalesce(F.month(start), F.lit(1))
    if strict:
        span = span + 12 * (F.year(end) - F.coalesce(F.year(start), F.year(end)))
    return span


def is_candidate(strict: bool = False) -> Column:
    quarter = _months(F.col("start_date"), F.col("end_date"), strict) == 2
    test = F.col("variable_period") | F.col("end_date").isNull() | F.coalesce(quarter, F.lit(False))
    if not strict:
        test = (F.col("pos") == 0) | test
    return test


def candidate_facts(docs: DataFrame, strict: bool = False) -> DataFrame:
    """Facts that compete for their tag's value (rejected facts left out)."""
    f = attached_facts(docs)
    return f.filter(~_rejected_fact(f)).filter(is_candidate(strict))


def filter_quarter_facts(docs: DataFrame, strict: bool = False) -> DataFrame:
    return candidate_facts(docs, strict).select(
        "doc_id", "tag", "pos", "value", "start_date", "end_date", "instant"
    )


def _shape() -> Column:
    """Which of start, end and instant a period has, as a small integer."""
    return (
        F.col("start_date").isNotNull().cast("int") * 4
        + F.col("end_date").isNotNull().cast("int") * 2
        + F.col("instant").isNotNull().cast("int")
    )


def _per_tag(docs: DataFrame, strict: bool) -> DataFrame:
    cands = candidate_facts(docs, strict).withColumn("_shape", _shape())
    period_date = F.coalesce(F.col("end_date"), F.col("instant"))
    winner = F.struct(
        "pos", "value", "value_ok", "start_date", period_date.alias("period_date"), "variable_period", "has_segment"
    )
    order = F.struct(F.coalesce(period_date, F.lit(EARLIEST_DATE).cast("date")), F.col("pos"))
    return cands.groupBy(*DOC_META, "tag").agg(
        F.count(F.lit(1)).alias("n_candidates"),
        (F.min("_shape") != F.max("_shape")).alias("conflict"),
        F.max_by(winner, order).alias("w"),
    )


def context_conflicts(docs: DataFrame, strict: bool = False) -> DataFrame:
    """(doc_id, tag) pairs whose candidates mix kinds of period, so the tag has no value."""
    return _per_tag(docs, strict).filter("conflict").select(*DOC_META, "tag", "n_candidates")


def selected_facts(docs: DataFrame, strict: bool = False) -> DataFrame:
    """select_facts with document meta kept for the report job."""
    return (
        _per_tag(docs, strict)
        .filter(~F.col("conflict"))
        .select(
            *DOC_META, "tag", "w.pos", "w.value", "w.value_ok", "w.start_date", "w.period_date", "w.variable_period",
            "w.has_segment",
        )
    )


def select_facts(docs: DataFrame, strict: bool = False) -> DataFrame:
    """One value per (doc_id, tag): the latest-dated candidate, then the latest in the
    document; a missing date counts as earliest."""
    return selected_facts(docs, strict).select(
        "doc_id", "tag", "pos", "value", "value_ok", "start_date", "period_date"
    )


def segment_facts(docs: DataFrame) -> DataFrame:
    """Every fact reported for a segment context, next to the company total of the same
    tag and period in the same document (NULL when the filing gives no total for it).

    A segment figure (one product line, one region) and the company-wide figure share a
    tag and a period and differ only in their context; fact selection does not tell them
    apart, so this table shows how large each segment is against its total. When a
    document repeats the total, the later one in the document counts. Grouping is by
    (doc_id, tag, period), which the doc_id partitioning of ``docs`` already satisfies:
    no shuffle, and a group never holds more than one document's facts of one tag."""
    f = attached_facts(docs).filter("resolved")
    is_segment = F.coalesce(F.col("has_segment"), F.lit(False))
    period = ["start_date", "end_date", "instant"]
    grouped = f.groupBy(*DOC_META, "tag", *period).agg(
        F.max(F.when(~is_segment, F.struct("pos", "value"))).alias("_total"),
        F.collect_list(F.when(is_segment, F.struct("pos", "context_ref", "value"))).alias("_segments"),
    )
    return grouped.select(
        "doc_id", "cik", "index_year", "index_quarter", "tag", *period,
        F.col("_total.value").alias("total_value"),
        F.explode("_segments").alias("s"),
    ).select(
        "doc_id",
        "cik",
        F.col("index_year").alias("year"),
        F.col("index_quarter").alias("quarter"),
        "tag",
        *period,
        F.col("s.pos").alias("pos"),
        F.col("s.context_ref").alias("context_ref"),
        F.col("s.value").alias("segment_value"),
        "total_value",
        F.try_divide(F.col("s.value").cast("double"), F.col("total_value").cast("double")).alias("share"),
    )
