"""Ready-to-run queries: each takes a SparkSession and a folder of the engine's Parquet
tables (``instance_docs``, ``index_lines``, ``filing_archives``, ``companies``,
``stored_fields``, ``stored_reports``, ``note_submissions``, ``filter_requests``) and
returns a DataFrame. Queries with parameters use the defaults below; call the operators
directly for other values.

Queries whose job writes tables (merges, the report and ingest jobs, exports) write into a
fresh folder under the session's checkpoint directory and return what they wrote.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions.catalogue import CATALOGUE_TAGS
from ledgerlens.operators import census, facts, fiscal, history, merge, metrics, peers, periods, progress
from ledgerlens.plans import merges, reports
from ledgerlens.workspace import checkpointed, new_work_dir, written_once
from ledgerlens.sources import  xbrl
from ledgerlens.sources.tables import Tables

# Default parameters of the parameterised queries.
SCREEN_YEAR = 2013
SCREEN_QUARTER = 2
NET_MARGIN_BOUNDS = (0.1, 0.5)
ASSET_RATIO_BOUNDS = (0.5, 0.9)
CURRENT_RATIO_BOUNDS = (0.2, 0.6)
# Custom screen: operating cash flow per unit of revenue.
CASH_MARGIN = ("operating_cash", "revenue")
CASH_MARGIN_BOUNDS = (0.0, 1.0)
LOOKUP_CIK = 9000001
LOOKUP_REPORT_YEAR = 2014
LOOKUP_REPORT_QUARTER = 3
LOOKUP_CONTEXT_ID = "c-1"
NOTES_CIK_FILTER = "9000001"
PENDING_FILES = 20
# Two tags that the metric mapping knows but the usual catalogue leaves out.
TRIED_CATALOGUE = (*CATALOGUE_TAGS, "CostOfGoodsAndServicesSold", "Liabilities")


# Session setting: how many partitions to spread the documents over before parsing. Only a
# table with fewer splits than the cluster has cores needs it.
PARSE_PARTITIONS = "spark.ledgerlens.parsePartitions"


def _parse_partitions(spark: SparkSession) -> int | None:
    return int(spark.conf.get(PARSE_PARTITIONS, "0")) or None


def _docs(spark: SparkSession, folder: str, only: Column | None = None) -> DataFrame:
    """Parsed documents. ``only`` picks deliveries by their columns before any XML is read."""
    rows = Tables(spark, folder).instance_docs
    return xbrl.documents(rows if only is None else rows.where(only), partitions=_parse_partitions(spark))


def _parsed_once(spark: SparkSession, folder: str, only: Column | None = None) -> DataFrame:
    """Parsed documents written once to the checkpoint folder, for queries that read them
    in several branches (each branch prunes columns differently, so Spark could not reuse
    one parse between them)."""
    return checkpointed(_docs(spark, folder, only))


def _until(year: int, quarter: int) -> Column:
    """Deliveries that a report of this quarter can depend on: cash flows build on earlier
    quarters, nothing on later ones."""
    return F.struct("index_year", "index_quarter") <= F.struct(F.lit(year), F.lit(quarter))


# --- index and ingest -------------------------------------------------------------


def duplicate_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    return census.duplicate_deliveries(Tables(spark, folder).instance_docs)


# --- documents and facts ------------------------------------------------------------


def scan_filings(spark: SparkSession, folder: str) -> DataFrame:
    return facts.scan_filings(_docs(spark, folder))


def extract_contexts(spark: SparkSession, folder: str) -> DataFrame:
    return facts.extract_contexts(_docs(spark, folder))


def extract_facts(spark: SparkSession, folder: str) -> DataFrame:
    return facts.extract_facts(_docs(spark, folder))


def filter_tags(spark: SparkSession, folder: str) -> DataFrame:
    return facts.filter_tags(_docs(spark, folder))


def attach_contexts(spark: SparkSession, folder: str) -> DataFrame:
    return facts.attach_contexts(_docs(spark, folder))


def filter_by_context(spark: SparkSession, folder: str) -> DataFrame:
    return facts.filter_by_context(_docs(spark, folder), LOOKUP_CONTEXT_ID)


def parse_rejects(spark: SparkSession, folder: str) -> DataFrame:
    return facts.parse_rejects(_docs(spark, folder))


def filter_quarter_facts(spark: SparkSession, folder: str) -> DataFrame:
    return facts.filter_quarter_facts(_docs(spark, folder))


def context_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    return facts.context_conflicts(_docs(spark, folder)).select("doc_id", "tag", "n_candidates")


def select_facts(spark: SparkSession, folder: str) -> DataFrame:
    return facts.select_facts(_docs(spark, folder))


def select_facts_strict(spark: SparkSession, folder: str) -> DataFrame:
    return facts.select_facts(_docs(spark, folder), strict=True)


def element_census(spark: SparkSession, folder: str) -> DataFrame:
    return census.element_census(Tables(spark, folder).instance_docs)


def unmapped_tag_census(spark: SparkSession, folder: str) -> DataFrame:
    return census.unmapped_tag_census(census.element_census(Tables(spark, folder).instance_docs))


def missing_tag_candidates(spark: SparkSession, folder: str) -> DataFrame:
    values = xbrl.unmapped_values(Tables(spark, folder).instance_docs, partitions=_parse_partitions(spark))
    return census.missing_tag_candidates(_tables(spark, folder).metrics, values)


def tag_conflict_census(spark: SparkSession, folder: str) -> DataFrame:
    docs = _parsed_once(spark, folder)
    return census.tag_conflict_census(facts.context_conflicts(docs), facts.parse_rejects(docs), docs)


def segment_wins(spark: SparkSession, folder: str) -> DataFrame:
    return census.segment_wins(facts.selected_facts(_docs(spark, folder)))


def segment_facts(spark: SparkSession, folder: str) -> DataFrame:
    return facts.segment_facts(_docs(spark, folder))


def filer_lag(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return census.filer_lag(facts.selected_facts(_docs(spark, folder)), t.instance_docs)


# --- periods, metrics and the report job ----------------------------------------------


def previous_quarter(spark: SparkSession, folder: str) -> DataFrame:
    return periods.previous_quarter(Tables(spark, folder).stored_fields)


def _quarterize(spark: SparkSession, folder: str, method: str) -> DataFrame:
    t = Tables(spark, folder)
    return periods.quarterize(facts.selected_facts(_docs(spark, folder)), t.stored_fields, method)


def quarterize(spark: SparkSession, folder: str) -> DataFrame:
    return _quarterize(spark, folder, "chain")


def quarterize_repeat(spark: SparkSession, folder: str) -> DataFrame:
    return _quarterize(spark, folder, "repeat")


def _tables(spark: SparkSession, folder: str, only: Column | None = None) -> reports.ReportTables:
    t = Tables(spark, folder)
    return reports.report_tables(_parsed_once(spark, folder, only), t.stored_fields, t.stored_reports, share=checkpointed)


def map_metrics(spark: SparkSession, folder: str) -> DataFrame:
    return _tables(spark, folder).metrics


def validate_reports(spark: SparkSession, folder: str) -> DataFrame:
    return _tables(spark, folder).validation


def missing_metric_counts(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.missing_metric_counts(_tables(spark, folder).metrics)


def raw_reports(spark: SparkSession, folder: str) -> DataFrame:
    return merge.raw_reports(_tables(spark, folder).raw_fields)


def update_file_status(spark: SparkSession, folder: str) -> DataFrame:
    return _tables(spark, folder).statuses


def parse_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    return progress.parse_outcomes(progress.periodic_outcomes(_tables(spark, folder).statuses))


def parse_progress(spark: SparkSession, folder: str) -> DataFrame:
    return progress.parse_progress(progress.periodic_outcomes(_tables(spark, folder).statuses))


def parse_success_rate(spark: SparkSession, folder: str) -> DataFrame:
    return progress.parse_success_rate(progress.periodic_outcomes(_tables(spark, folder).statuses))


def pending_files(spark: SparkSession, folder: str) -> DataFrame:
    return progress.pending_files(Tables(spark, folder).instance_docs, PENDING_FILES)


def build_reports(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return reports.build_reports(
        spark, t.instance_docs, t.stored_fields, t.stored_reports, new_work_dir(spark, "build_reports")
    )


def compare_catalogues(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return reports.compare_catalogues(t.instance_docs, t.stored_fields, TRIED_CATALOGUE, _parse_partitions(spark))


def fiscal_quarters(spark: SparkSession, folder: str) -> DataFrame:
    return fiscal.fiscal_quarters(fiscal.stated_spans(_docs(spark, folder)))


def ratio_history(spark: SparkSession, folder: str) -> DataFrame:
    return history.ratio_history(_tables(spark, folder, F.col("cik") == LOOKUP_CIK).reports, LOOKUP_CIK)


def restatement_changes(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return history.restatement_changes(t.metrics, t.docs.select("doc_id", "form_type"))


# --- watchlist ---------------------------------------------------------------------------


# --- screens ----------------------------------------------------------------------------


# --- companies, notes and saved filters -------------------------------------------------

