from ledgerlens.functions.catalogue import METRICS
from ledgerlens.operators import merge

STORED = "cik bigint, year int, quarter int, tag string, value bigint, seq bigint"
CHANGES = "cik bigint, year int, quarter int, tag string, value bigint, seq bigint, doc_id bigint"


def test_raw_fields_merge_per_tag_and_is_idempotent(spark):
    stored = spark.createDataFrame([(1, 2014, 1, "A", 1, 5), (1, 2014, 1, "B", 2, 5)], STORED)
    changes = spark.createDataFrame([(1, 2014, 1, "B", 3, 9, 100)], CHANGES)
    once = merge.upsert_raw_fields(stored, changes)
    assert {r["tag"]: r["value"] for r in once.collect()} == {"A": 1, "B": 3}
    twice = merge.upsert_raw_fields(once, changes)
    assert sorted(map(tuple, twice.collect())) == sorted(map(tuple, once.collect()))
    fields = merge.raw_reports(once).first()["fields"]
    assert fields == {"A": 1, "B": 3}


def _report(cik, q, seq, v, doc_id=None):
    row = (cik, 2014, q, f"CIK_{cik}/Y2014Q{q}FT10-Q", *([v] * len(METRICS)), seq)
    return row if doc_id is None else (*row, doc_id)


REPORT = "cik bigint, year int, quarter int, filing_id string, " + ", ".join(f"{m} bigint" for m in METRICS) + ", seq bigint"


def test_reports_replace_whole_rows_and_ignore_nothing_else(spark):
    stored = spark.createDataFrame([_report(1, 1, 5, 10), _report(2, 1, 5, 20)], REPORT)
    changes = spark.createDataFrame([_report(1, 1, 9, 11, 100), _report(1, 1, 7, 12, 101)], REPORT + ", doc_id bigint")
    got = {r["cik"]: (r["revenue"], r["seq"]) for r in merge.upsert_reports(stored, changes).collect()}
    assert got == {1: (11, 9), 2: (20, 5)}


def test_company_names_last_entry_wins(spark):
    companies = spark.createDataFrame([(1, "Old"), (2, "Kept")], "cik bigint, name string")
    entries = spark.createDataFrame(
        [(2014, 1, 10, 1, "New"), (2013, 4, 99, 1, "Older"), (2014, 1, 11, 3, "Third")],
        "index_year int, index_quarter int, line_no bigint, cik bigint, company_name string",
    )
    got = {r["cik"]: r["name"] for r in merge.upsert_companies(companies, entries).collect()}
    assert got == {1: "New", 2: "Kept", 3: "Third"}
    again = {r["cik"]: r["name"] for r in merge.upsert_companies(merge.upsert_companies(companies, entries), entries).collect()}
    assert again == got
