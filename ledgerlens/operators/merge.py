"""Table merges: each is a pure function (current rows, changes) -> merged rows.

Plain Parquet has no MERGE, so a job writes the merged result to a new location and
never over the path it reads. Every merge picks the last row per key by an explicit total
order, with changes beating current rows on a tie, so applying the same changes twice
gives the same table. All of them are a single ``groupBy`` with ``max_by`` -- a partial
aggregation that combines a hot key map-side instead of gathering it in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.catalogue import METRICS
from ledgerlens.functions.keys import is_periodic
from ledgerlens.functions.text import is_integer_text, parse_long
from ledgerlens.operators.filings import archive_path_of
from ledgerlens.sources.index import INDEX_KEY

REPORT_COLUMNS = ["cik", "year", "quarter", "filing_id", *METRICS, "seq"]


def upsert_companies(companies: DataFrame, entries: DataFrame) -> DataFrame:
    """Company names: per CIK the last index entry's name in (year, quarter, line_no)
    order wins; a CIK without entries keeps its current name."""
    current = companies.select(
        "cik", "name", F.struct(F.lit(0).alias("src"), *[F.lit(None).cast("bigint").alias(c) for c in INDEX_KEY]).alias("o")
    )
    changes = entries.select(
        "cik",
        F.col("company_name").alias("name"),
        F.struct(F.lit(1).alias("src"), *[F.col(c).cast("bigint").alias(c) for c in INDEX_KEY]).alias("o"),
    )
    return current.unionByName(changes).groupBy("cik").agg(F.max_by("name", "o").alias("name"))


def edit_companies(companies: DataFrame, edits: DataFrame) -> DataFrame:
    """Companies typed in by users (cik_text, name, submitted_at, edit_id) on top of the
    company table: per CIK the last accepted edit gives the name, exactly as typed; new
    companies are added."""
    typed = edits.select(
        parse_long(F.col("cik_text")).alias("cik"), "name", F.struct(F.lit(1).alias("src"), "submitted_at", "edit_id").alias("o")
    ).where(F.col("cik").isNotNull())
    never, none = F.lit(None).cast("timestamp"), F.lit(None).cast("bigint")
    current = companies.select(
        "cik", "name", F.struct(F.lit(0).alias("src"), never.alias("submitted_at"), none.alias("edit_id")).alias("o")
    )
    return current.unionByName(typed).groupBy("cik").agg(F.max_by("name", "o").alias("name"))


def edit_rejects(edits: DataFrame) -> DataFrame:
    """Typed companies that are refused because their number isn't a 64-bit integer."""
    return edits.where(~is_integer_text(F.col("cik_text"))).select("edit_id", "cik_text", F.lit("bad_cik").alias("reason"))


def register_files(new: DataFrame, extracted: DataFrame) -> DataFrame:
    """Pending-file rows for new filings whose archive was extracted: per filing id the
    entry with the smallest (index_year, index_quarter, line_no) among those with an
    instance wins, and of several archives at its path the one with the smallest id. Only archive metadata is joined and grouped here; ``archive_id`` names
    the archive whose instance bytes belong to the row."""
    ok = extracted.filter(F.col("error").isNull()).select("archive_id", "archive_path", "member_name")
    joined = new.withColumn("archive_path", archive_path_of(F.col("filename"))).join(ok, "archive_path")
    row = F.struct(
        "cik",
        F.col("index_year").alias("year"),
        F.col("index_quarter").alias("quarter"),
        F.col("line_no").alias("seq"),
        "form_type",
        "member_name",
        "archive_id",
    )
    return (
        joined.groupBy("filing_id")
        .agg(F.min_by(row, F.struct(*INDEX_KEY, "archive_id")).alias("r"))
        .select("filing_id", "r.*")
        .withColumn("parsed", F.lit(False))
        .withColumn("parse_error", F.lit(False))
    )


def raw_field_changes(selected: DataFrame, quarterized: DataFrame) -> DataFrame:
    """Selected fields of periodic documents keyed (cik, year, quarter, tag), with
    year-to-date tags converted to single quarters. ``quarterized``
    (``periods.quarterized_facts``) holds exactly the converted year-to-date rows of
    ``selected``, so the two halves are stacked rather than joined."""
    cols = ["cik", "year", "quarter", "tag", "value", "seq", "doc_id"]
    fixed = selected.filter(is_periodic(F.col("form_type")) & ~F.col("variable_period")).select(
        "cik",
        F.col("index_year").alias("year"),
        F.col("index_quarter").alias("quarter"),
        "tag",
        "value",
        "seq",
        "doc_id",
    )
    converted = quarterized.filter(is_periodic(F.col("form_type"))).select(*cols)
    return fixed.unionByName(converted)


def upsert_raw_fields(stored_fields: DataFrame, changes: DataFrame) -> DataFrame:
    """Per (cik, year, quarter, tag) the last row in (seq, changes first, doc_id) order;
    tags a new filing lacks keep their stored value."""
    key = ["cik", "year", "quarter", "tag"]
    current = stored_fields.select(
        *key, "value", "seq", F.struct("seq", F.lit(0).alias("src"), F.lit(None).cast("bigint").alias("doc_id")).alias("o")
    )
    new = changes.select(*key, "value", "seq", F.struct("seq", F.lit(1).alias("src"), "doc_id").alias("o"))
    return (
        current.unionByName(new)
        .groupBy(*key)
        .agg(F.max_by(F.struct("value", "seq"), "o").alias("r"))
        .select(*key, "r.value", "r.seq")
    )


def raw_reports(raw_fields: DataFrame) -> DataFrame:
    """All raw fields of a company-quarter as one tag -> value map (at most one entry per
    distinct tag, so the group is small)."""
    return raw_fields.groupBy("cik", "year", "quarter").agg(
        F.map_from_entries(F.collect_list(F.struct("tag", "value"))).alias("fields")
    )


def upsert_reports(stored_reports: DataFrame, valid_reports: DataFrame) -> DataFrame:
    """Per (cik, year, quarter) the last valid report replaces the whole row, in
    (seq, changes first, doc_id) order. Invalid reports must not be passed in."""
    key = ["cik", "year", "quarter"]
    body = ["filing_id", *METRICS, "seq"]
    current = stored_reports.select(
        *key, F.struct(*body).alias("r"),
        F.struct("seq", F.lit(0).alias("src"), F.lit(None).cast("bigint").alias("doc_id")).alias("o"),
    )
    new = valid_reports.select(
        *key, F.struct(*body).alias("r"), F.struct("seq", F.lit(1).alias("src"), "doc_id").alias("o")
    )
    return (
        current.unionByName(new)
        .groupBy(*key)
        .agg(F.max_by("r", "o").alias("r"))
        .select(*key, "r.*")
        .select(*REPORT_COLUMNS)
    )
