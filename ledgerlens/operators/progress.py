"""Processing order of stored documents: the pending queue and batch outcomes.

Documents are processed oldest index entry first, in (index_year, index_quarter, seq,
doc_id) order, in batches of twenty. Positions in that order come from
``with_global_index``, so no step gathers the corpus into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.keys import document_filing_id, is_periodic
from ledgerlens.functions.ordering import with_global_index, with_running_totals

PROCESS_ORDER = ["index_year", "index_quarter", "seq", "doc_id"]

# Documents handled per processing batch.
BATCH_SIZE = 20


def pending_files(stored_docs: DataFrame, n: int = BATCH_SIZE) -> DataFrame:
    """The first n distinct stored documents in processing order, with a 1-based rank."""
    docs = stored_docs.select("doc_id", "cik", "index_year", "index_quarter", "seq", "form_type").dropDuplicates(
        ["doc_id"]
    )
    order = [F.col(c) for c in PROCESS_ORDER]
    top = docs.orderBy(*order).limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "doc_id",
        document_filing_id(F.col("cik"), F.col("index_year"), F.col("index_quarter"), F.col("form_type")).alias(
            "filing_id"
        ),
        "cik",
        F.col("index_year").alias("year"),
        F.col("index_quarter").alias("quarter"),
        "seq",
        "form_type",
    )


def periodic_outcomes(statuses: DataFrame) -> DataFrame:
    """Periodic documents with valid = not parse_error (``update_file_status`` rows)."""
    return statuses.filter(is_periodic(F.col("form_type"))).select(
        "doc_id",
        F.col("year").alias("index_year"),
        F.col("quarter").alias("index_quarter"),
        "seq",
        (~F.col("parse_error")).alias("valid"),
    )


def parse_success_rate(outcomes: DataFrame) -> DataFrame:
    """Per index year: periodic documents, how many gave a valid report, and the share.
    This is the coverage figure that tells how much of a year's filings the parser and
    the metric mapping can use."""
    return (
        outcomes.groupBy(F.col("index_year").alias("year"))
        .agg(
            F.count(F.lit(1)).alias("n_periodic"),
            F.count_if(F.col("valid")).cast("bigint").alias("n_valid"),
        )
        .withColumn("success_rate", F.col("n_valid") / F.col("n_periodic"))
    )


def _batched(outcomes: DataFrame) -> DataFrame:
    return with_global_index(outcomes, PROCESS_ORDER, "rank0").withColumn(
        "batch", F.floor(F.col("rank0") / BATCH_SIZE).cast("bigint")
    )


def parse_outcomes(outcomes: DataFrame) -> DataFrame:
    """Valid and invalid counts per batch of twenty documents."""
    return (
        _batched(outcomes)
        .groupBy("batch")
        .agg(
            F.count_if(F.col("valid")).cast("bigint").alias("n_valid"),
            F.count_if(~F.col("valid")).cast("bigint").alias("n_invalid"),
        )
    )


def parse_progress(outcomes: DataFrame) -> DataFrame:
    """Running valid and invalid totals after each batch: prefix sums of the per-batch
    counts, in batch order. Only the per-batch rows (one per twenty documents) are
    ordered a second time."""
    running = with_running_totals(parse_outcomes(outcomes), ["batch"], ["n_valid", "n_invalid"])
    return running.select(
        "batch",
        F.col("running_n_valid").cast("bigint").alias("total_valid"),
        F.col("running_n_invalid").cast("bigint").alias("total_invalid"),
    )
