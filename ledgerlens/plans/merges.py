"""Lasting company, raw-field and report tables, kept up to date by merging changes in.

A merge replaces only the partitions that its changes fall in: index quarters for fields and
reports, buckets of companies for names. Fields and reports of one run are committed together,
so readers never see the one without the other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.operators import merge
from ledgerlens.plans.reports import REPORT_SCHEMA, ReportTables
from ledgerlens.sources.partition_store import Change, Merge, PartitionStore, Table, merge_partitions

NAME_BUCKETS = 64
QUARTER = ("year", "quarter")
COMPANIES = Table("companies", "cik bigint, name string, bucket int", ("bucket",))
RAW_FIELDS = Table("raw_fields", "cik bigint, year int, quarter int, tag string, value bigint, seq bigint", QUARTER)
REPORTS = Table("reports", REPORT_SCHEMA, QUARTER)


def _bucketed(rows: DataFrame) -> DataFrame:
    return rows.withColumn("bucket", F.pmod(F.xxhash64("cik"), F.lit(NAME_BUCKETS)).cast("int"))


def start(store: PartitionStore, companies: DataFrame | None, stored_fields: DataFrame | None, stored_reports: DataFrame | None) -> None:
    """Fills an empty store with the tables given."""
    tables = [(COMPANIES, companies if companies is None else _bucketed(companies)), (RAW_FIELDS, stored_fields), (REPORTS, stored_reports)]
    store.commit(*(Change(table, rows) for table, rows in tables if rows is not None))


def merge_companies(store: PartitionStore, entries: DataFrame) -> DataFrame:
    """Merges the names of ``entries`` (``index.scan_index``) and returns the company table."""
    upsert = lambda current, changes: _bucketed(merge.upsert_companies(current, changes))
    merge_partitions(store, Merge(COMPANIES, _bucketed(entries), upsert))
    return store.read(COMPANIES).drop("bucket")


def merge_reports(store: PartitionStore, tables: ReportTables) -> tuple[DataFrame, DataFrame]:
    """Merges a run's fields and valid reports and returns both whole tables."""
    fields = merge.raw_field_changes(tables.selected, tables.quarterized)
    merge_partitions(
        store, Merge(RAW_FIELDS, fields, merge.upsert_raw_fields), Merge(REPORTS, tables.valid, merge.upsert_reports)
    )
    return store.read(RAW_FIELDS), store.read(REPORTS).select(*merge.REPORT_COLUMNS)
