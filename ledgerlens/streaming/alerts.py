"""Alerts on new filings of watched companies, as quarterly indexes arrive.

Index lines land as Parquet files, each quarter whole and in order. A file-source stream with
``trigger(availableNow=True)`` takes what has landed; its checkpoint says where the next run
goes on. Of each watched company's filings only the first entry counts, so a trigger's entries
are reduced to the first per (company, filename) and then held against the alerts of earlier
quarters.

The alert table is partitioned by index quarter and a trigger replaces the partitions of its own
quarters in one commit. A trigger that runs again after a stop therefore writes the same alerts
in the same place: each alert is there once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.sources.index import INDEX_KEY, scan_index
from ledgerlens.sources.partition_store import Change, PartitionStore, Table

LINES_SCHEMA = "index_year int, index_quarter int, line_no bigint, line string"
ALERTS = Table(
    "alerts",
    "cik bigint, filename string, form_type string, date_filed date, index_year int, index_quarter int, line_no bigint",
    ("index_year", "index_quarter"),
)


def first_entries(entries: DataFrame, watched: DataFrame) -> DataFrame:
    """Per watched cik and filename the first of ``entries`` by (year, quarter, line)."""
    own = entries.join(watched.select("cik").distinct(), "cik", "left_semi")
    entry = F.struct(*INDEX_KEY, "form_type", "date_filed")
    return own.groupBy("cik", "filename").agg(F.min(entry).alias("e")).select("cik", "filename", "e.*")


def stream_alerts(spark: SparkSession, landing_dir: str, watched: DataFrame, companies: DataFrame, state_dir: str) -> DataFrame:
    """Adds the alerts of all index quarters that landed since the last run with ``state_dir`` and
    returns all alerts so far, with the companies' current names.

    ``watched`` (cik) may repeat companies. A company watched from now on is alerted for quarters
    that land from now on."""
    state_dir = state_dir.rstrip("/")

    def add(lines: DataFrame, _: int) -> None:
        quarters = {tuple(row) for row in lines.select("index_year", "index_quarter").distinct().collect()}
        if not quarters:
            return
        store = PartitionStore(spark, f"{state_dir}/tables")
        earlier = store.read(ALERTS, lambda quarter: quarter not in quarters)
        new = first_entries(scan_index(lines), watched).join(earlier.select("cik", "filename"), ["cik", "filename"], "left_anti")
        store.commit(Change(ALERTS, new, quarters.__contains__))

    query = (
        spark.readStream.schema(LINES_SCHEMA)
        .parquet(landing_dir)
        .writeStream.foreachBatch(add)
        .option("checkpointLocation", f"{state_dir}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    alerts = PartitionStore(spark, f"{state_dir}/tables").read(ALERTS)
    return alerts.join(companies.select("cik", "name"), "cik").select(
        "cik", "filename", "name", "form_type", "date_filed", *INDEX_KEY
    )
