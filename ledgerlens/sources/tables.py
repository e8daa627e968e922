"""Readers for the engine's landed and stored tables.

Each table is one Parquet dataset ``<folder>/<name>.parquet``. Reads are lazy, so Catalyst
prunes columns and pushes filters into the scan (``content`` is only read by jobs that
parse documents or archives).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = (
    "instance_docs",
    "index_lines",
    "filing_archives",
    "companies",
    "stored_fields",
    "stored_reports",
    "note_submissions",
    "filter_requests",
)


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table of a folder of Parquet tables."""
    return spark.read.parquet(table_path(folder, name))


class Tables:
    """Lazy access to the tables of one folder: ``Tables(spark, folder).instance_docs``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.folder, name)
