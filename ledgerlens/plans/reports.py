"""The report job: stored documents to merged raw fields, valid reports and file statuses.

``report_tables`` declares every table of the job lazily from parsed documents and the two
stored tables; ``build_reports``
runs it: the parsed documents are checkpointed once (so the XML is parsed once however
many tables are written, and the doc_id partitioning survives), then each table is written
to its own folder. Reports are written partitioned by (year, quarter), so a screen of one
quarter reads one folder.
"""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions.catalogue import CATALOGUE_TAGS
from ledgerlens.functions.keys import document_filing_id, is_periodic
from ledgerlens.operators import facts as fx
from ledgerlens.operators.merge import REPORT_COLUMNS, raw_field_changes, upsert_raw_fields, upsert_reports
from ledgerlens.operators.metrics import compare_catalogues as metric_changes
from ledgerlens.operators.metrics import document_tag_values, map_metrics, validate_reports, validity
from ledgerlens.operators.periods import HOT_FACTS, quarterized_facts
from ledgerlens.sources.xbrl import DOC_META, documents
from ledgerlens.workspace import checkpointed, written_once


@dataclass
class ReportTables:
    docs: DataFrame
    selected: DataFrame
    quarterized: DataFrame
    metrics: DataFrame
    valid: DataFrame
    validation: DataFrame
    raw_fields: DataFrame
    reports: DataFrame
    statuses: DataFrame
    rejects: DataFrame


def report_documents(docs: DataFrame) -> DataFrame:
    """Documents that give a report: well-formed, with a context, of a periodic form."""
    return docs.filter(F.col("well_formed") & F.col("has_context") & is_periodic(F.col("form_type"))).select(*DOC_META)


def update_file_status(docs: DataFrame, validation: DataFrame) -> DataFrame:
    """Every document is parsed; a periodic one failed unless it gave a valid report."""
    v = validation.select("doc_id", "valid")
    return docs.select(*DOC_META).join(v, "doc_id", "left").select(
        "doc_id",
        document_filing_id(F.col("cik"), F.col("index_year"), F.col("index_quarter"), F.col("form_type")).alias(
            "filing_id"
        ),
        "cik",
        F.col("index_year").alias("year"),
        F.col("index_quarter").alias("quarter"),
        "seq",
        "form_type",
        F.lit(True).alias("parsed"),
        (is_periodic(F.col("form_type")) & ~F.coalesce(F.col("valid"), F.lit(False))).alias("parse_error"),
    )


def doc_status(docs: DataFrame) -> DataFrame:
    """Document meta with the two flags the report job needs."""
    return docs.select(*DOC_META, "well_formed", "has_context")


@dataclass
class DerivedTables:
    quarterized: DataFrame
    metrics: DataFrame
    valid: DataFrame
    validation: DataFrame
    raw_fields: DataFrame
    reports: DataFrame
    statuses: DataFrame


def derived_tables(
    selected: DataFrame,
    status: DataFrame,
    stored_fields: DataFrame,
    stored_reports: DataFrame,
    method: str = "chain",
    seed: DataFrame | None = None,
    share=None,
) -> DerivedTables:
    """Everything after fact selection. Every table is a function of one company's rows
    (conversion per company and tag, merges per company-quarter, statuses per document),
    so it can be recomputed for a subset of companies -- or, given the converted values
    of the quarters before it as ``seed``, for a company's quarters from one onward."""
    # With ``share`` (e.g. ``written_once``, when several tables are written), ``selected`` is
    # written too, and hot filers can be looked for.
    hot_facts = HOT_FACTS if share else None
    share = share or (lambda df: df)
    quarterized = share(quarterized_facts(selected, stored_fields, method, seed, hot_facts))
    metrics = share(map_metrics(report_documents(status), document_tag_values(selected, quarterized)))
    validation = validate_reports(metrics)
    valid = metrics.filter(validity()[0])
    return DerivedTables(
        quarterized=quarterized,
        metrics=metrics,
        valid=valid,
        validation=validation,
        raw_fields=upsert_raw_fields(stored_fields, raw_field_changes(selected, quarterized)),
        reports=upsert_reports(stored_reports, valid),
        statuses=update_file_status(status, validation),
    )


def report_tables(
    docs: DataFrame,
    stored_fields: DataFrame,
    stored_reports: DataFrame,
    method: str = "chain",
    strict: bool = False,
    share=None,
    share_derived=None,
) -> ReportTables:
    """All tables of the report job, from parsed documents (``sources.xbrl.documents``).

    ``share`` (e.g. ``workspace.checkpointed``) is applied to the selected facts, which
    the conversion, the metrics and the raw fields all read: they are then selected once.
    They are far smaller than the parsed documents, so writing them once costs less than
    selecting again. ``share_derived`` does the same for the converted facts and the
    metrics, worth it when several derived tables are written."""
    selected = (share or (lambda df: df))(fx.selected_facts(docs, strict))
    d = derived_tables(selected, doc_status(docs), stored_fields, stored_reports, method, share=share_derived)
    return ReportTables(
        docs=docs,
        selected=selected,
        quarterized=d.quarterized,
        metrics=d.metrics,
        valid=d.valid,
        validation=d.validation,
        raw_fields=d.raw_fields,
        reports=d.reports,
        statuses=d.statuses,
        rejects=fx.parse_rejects(docs),
    )


def build_reports(
    spark: SparkSession,
    instance_docs: DataFrame,
    stored_fields: DataFrame,
    stored_reports: DataFrame,
    out_dir: str,
    method: str = "chain",
) -> DataFrame:
    """Run the report job into ``out_dir`` and return the written report table.

    Writes ``raw_fields``, ``reports`` (partitioned by year and quarter), ``file_status``
    and ``rejects``. Non-periodic forms are marked parsed without error."""
    docs = checkpointed(documents(instance_docs))
    t = report_tables(docs, stored_fields, stored_reports, method, share=checkpointed, share_derived=written_once)
    t.raw_fields.write.mode("errorifexists").parquet(f"{out_dir}/raw_fields")
    t.reports.write.mode("errorifexists").partitionBy("year", "quarter").parquet(f"{out_dir}/reports")
    t.statuses.write.mode("errorifexists").parquet(f"{out_dir}/file_status")
    t.rejects.write.mode("errorifexists").parquet(f"{out_dir}/rejects")
    return read_reports(spark, f"{out_dir}/reports")


def compare_catalogues(
    instance_docs: DataFrame, stored_fields: DataFrame, catalogue: Collection[str], partitions: int | None = None
) -> DataFrame:
    """What changes in the metrics of ``instance_docs`` if ``catalogue`` takes the place of the
    usual tags (``metrics.compare_catalogues``). The documents are read once, for both."""
    tags = sorted({*CATALOGUE_TAGS, *catalogue})
    docs = checkpointed(documents(instance_docs, tags, partitions))
    selected = checkpointed(fx.selected_facts(docs))
    values = document_tag_values(selected, quarterized_facts(selected, stored_fields, hot_facts=HOT_FACTS))
    return metric_changes(report_documents(docs), values, catalogue)


REPORT_SCHEMA = (
    "cik bigint, year int, quarter int, filing_id string, revenue bigint, operating_expense bigint, "
    "net_income bigint, current_assets bigint, total_assets bigint, current_liabilities bigint, "
    "total_liabilities bigint, operating_cash bigint, capital_expenditures bigint, seq bigint"
)


def read_reports(spark: SparkSession, path: str) -> DataFrame:
    """A report table written by ``build_reports``, in table column order."""
    return spark.read.schema(REPORT_SCHEMA).parquet(path).select(*REPORT_COLUMNS)
