import duckdb
import pytest

import model
from xbrl_docs import doc, duration, fact, instance_docs, instant
from ledgerlens.functions.catalogue import METRICS
from ledgerlens.operators import facts, history
from ledgerlens.plans import reports
from ledgerlens.sources import xbrl


def test_segment_facts_next_to_their_total(spark):
    # Made-up filing: a company total, two segments of it, a segment of another period
    # without a total, and a repeated total (the later one counts).
    body = (
        duration("all", "2014-01-01", "2014-03-31")
        + duration("east", "2014-01-01", "2014-03-31", segment=True)
        + duration("west", "2014-01-01", "2014-03-31", segment=True)
        + duration("old", "2013-01-01", "2013-03-31", segment=True)
        + instant("now", "2014-03-31")
        + fact("Revenues", "all", "100")
        + fact("Revenues", "east", "30")
        + fact("Revenues", "west", "70")
        + fact("Revenues", "old", "5")
        + fact("Revenues", "all", "101")
        + fact("Assets", "now", "9")
    )
    docs = xbrl.documents(instance_docs(spark, [(1, 9, 2014, 2, 1, "10-Q", doc(body))]))
    got = sorted(
        (r["context_ref"], r["pos"], r["segment_value"], r["total_value"], r["share"])
        for r in facts.segment_facts(docs).collect()
    )
    assert got == [
        ("east", 1, 30, 101, pytest.approx(30 / 101)),
        ("old", 3, 5, None, None),
        ("west", 2, 70, 101, pytest.approx(70 / 101)),
    ]


def _landed(folder):
    con = duckdb.connect()
    return con.sql(f"select distinct doc_id, content from read_parquet('{folder}/instance_docs.parquet')").fetchall()


def _model_segment_facts(folder):
    expected = set()
    for doc_id, content in _landed(folder):
        root = model.parse(bytes(content))
        if root is None:
            continue
        ctx = model.dated_contexts(root)
        if not ctx:
            continue
        groups = {}
        for tag, pos, ref, value, _, _ in model.facts(root):
            c = ctx.get(ref) if ref is not None else None
            if c is None:
                continue
            groups.setdefault((tag, c[0], c[1], c[2]), []).append((pos, ref, value, c[3]))
        for (tag, s, e, i), rows in groups.items():
            totals = [(pos, value) for pos, _, value, seg in rows if not seg]
            total = max(totals)[1] if totals else None
            for pos, ref, value, seg in rows:
                if seg:
                    expected.add((doc_id, tag, s, e, i, pos, ref, value, total))
    return expected


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_segment_facts_match_model_on_landed_documents(spark, data_dir, scale):
    folder = f"{data_dir}/{scale}"
    docs = xbrl.documents(spark.read.parquet(f"{folder}/instance_docs.parquet"))
    got = facts.segment_facts(docs).select(
        "doc_id", "tag", "start_date", "end_date", "instant", "pos", "context_ref", "segment_value", "total_value"
    )
    rows = [tuple(r) for r in got.collect()]
    assert len(rows) == len(set(rows))
    assert set(rows) == _model_segment_facts(folder)


METRIC_SCHEMA = "doc_id bigint, cik bigint, year int, quarter int, seq bigint, filing_id string, " + ", ".join(
    f"{m} bigint" for m in METRICS
)


def _metric_row(doc_id, cik, seq, values):
    return (doc_id, cik, 2014, 1, seq, f"F{doc_id}", *values)


def _brute_force_restatements(metrics, forms):
    valid = [m for m in metrics if all(m[c] != 0 for c in METRICS)]
    out = set()
    for key in {(m["cik"], m["year"], m["quarter"]) for m in valid}:
        group = sorted((m for m in valid if (m["cik"], m["year"], m["quarter"]) == key),
                       key=lambda m: (m["seq"], m["doc_id"]))
        first = group[0]
        for later in group[1:]:
            if not forms[later["doc_id"]].endswith("/A"):
                continue
            for c in METRICS:
                if first[c] != later[c]:
                    out.add((*key, c, first["doc_id"], first[c], later["doc_id"], later[c]))
    return out


def test_restatement_changes_small(spark):
    base = [5] * 9
    rows = [
        _metric_row(1, 7, 10, base),                     # original
        _metric_row(2, 7, 11, [6] + base[1:]),           # amendment changing revenue
        _metric_row(3, 7, 12, [0] + base[1:]),           # invalid amendment: ignored
        _metric_row(4, 7, 13, base[:8] + [8]),           # later original form: not an amendment
        _metric_row(5, 8, 1, [9] * 9),                   # an amendment that is the first valid filing
        _metric_row(6, 8, 2, [9] * 9),                   # an amendment without change
    ]
    forms = {1: "10-Q", 2: "10-Q/A", 3: "10-Q/A", 4: "10-Q", 5: "10-Q/A", 6: "10-Q/A"}
    metrics = spark.createDataFrame(rows, METRIC_SCHEMA)
    form_df = spark.createDataFrame(list(forms.items()), "doc_id bigint, form_type string")
    got = {
        (r["cik"], r["year"], r["quarter"], r["metric"], r["original_doc_id"], r["original_value"],
         r["amended_doc_id"], r["amended_value"])
        for r in history.restatement_changes(metrics, form_df).collect()
    }
    assert got == {(7, 2014, 1, "revenue", 1, 5, 2, 6)}
    assert got == _brute_force_restatements([r.asDict() for r in metrics.collect()], forms)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_restatement_changes_match_brute_force(spark, data_dir, scale):
    folder = f"{data_dir}/{scale}"
    docs = xbrl.documents(spark.read.parquet(f"{folder}/instance_docs.parquet"))
    t = reports.report_tables(docs, spark.read.parquet(f"{folder}/stored_fields.parquet"),
                              spark.read.parquet(f"{folder}/stored_reports.parquet"))
    metrics = [r.asDict() for r in t.metrics.collect()]
    forms = {r["doc_id"]: r["form_type"] for r in docs.select("doc_id", "form_type").collect()}
    got = [
        (r["cik"], r["year"], r["quarter"], r["metric"], r["original_doc_id"], r["original_value"],
         r["amended_doc_id"], r["amended_value"])
        for r in history.restatement_changes(t.metrics, docs.select("doc_id", "form_type")).collect()
    ]
    assert len(got) == len(set(got))
    assert set(got) == _brute_force_restatements(metrics, forms)


def test_ratio_history_in_quarter_order_with_zero_denominators(spark):
    cols = ["cik", "year", "quarter", "filing_id", *METRICS, "seq"]
    schema = ", ".join(f"{c} string" if c == "filing_id" else f"{c} int" if c in ("year", "quarter") else f"{c} bigint"
                       for c in cols)
    def report(cik, year, quarter, revenue, net_income, current_assets, total_assets, total_liabilities):
        values = dict(revenue=revenue, operating_expense=1, net_income=net_income, current_assets=current_assets,
                      total_assets=total_assets, current_liabilities=1, total_liabilities=total_liabilities,
                      operating_cash=1, capital_expenditures=1)
        return (cik, year, quarter, "f", *[values[m] for m in METRICS], 1)
    rows = [
        report(3, 2014, 2, 200, 20, 30, 100, 300),
        report(3, 2013, 4, 0, 10, 0, 0, 0),
        report(4, 2014, 1, 10, 1, 1, 1, 1),
    ]
    got = [tuple(r) for r in history.ratio_history(spark.createDataFrame(rows, schema), 3)
           .select("year", "quarter", "net_margin", "asset_ratio", "current_ratio").collect()]
    assert got == [(2013, 4, None, None, None), (2014, 2, 0.1, 0.25, 30 / 330)]
