import datetime as dt
import re

from xbrl_docs import doc, fact, instance_docs, instant
from ledgerlens.operators import facts, periods
from ledgerlens.sources import xbrl
from ledgerlens.workspace import checkpointed, written_once


def _exchanges(df):
    return re.findall(r"Exchange hashpartitioning\([^\n]*", df._jdf.queryExecution().executedPlan().toString())


def test_selection_after_a_checkpoint_reuses_the_doc_id_partitioning(spark):
    body = instant("i", "2014-03-31") + fact("Assets", "i", "1") + fact("Revenues", "i", "2")
    raw = instance_docs(spark, [(d, 1, 2014, 1, d, "10-Q", doc(body)) for d in range(1, 6)])
    docs = checkpointed(xbrl.documents(raw))
    assert spark.conf.get("spark.sql.adaptive.enabled") == "true"
    assert _exchanges(facts.selected_facts(docs)) == []
    assert facts.selected_facts(docs).count() == 10


def test_hot_filers_meet_their_history_by_broadcast(spark):
    """A made-up filer with 300 filings in each of two quarters, beside 40 small ones."""
    schema = "doc_id long, cik long, index_year int, index_quarter int, seq long, form_type string, tag string, value long, start_date date, period_date date, variable_period boolean"
    ends = {1: "2014-03-31", 2: "2014-06-30"}
    days = {q: dt.date.fromisoformat(d) for q, d in ends.items()}
    tag = "NetCashProvidedByUsedInOperatingActivities"
    hot = [(1000 * q + n, 7, 2014, q, n, "10-Q", tag, 10 * n + q, dt.date(2014, 1, 1), days[q], True) for q in (1, 2) for n in range(300)]
    small = [(9000 + 2 * c + q, c, 2014, q, 1, "10-Q", tag, c * q, dt.date(2014, 1, 1), days[q], True) for q in (1, 2) for c in range(100, 140)]
    facts = spark.createDataFrame(hot + small, schema)
    stored = spark.createDataFrame([], "cik long, year int, quarter int, tag string, value long, seq long")
    plain = periods.quarterized_facts(facts, stored)
    split = periods.quarterized_facts(facts, stored, hot_facts=100)
    assert sorted(map(tuple, split.collect())) == sorted(map(tuple, plain.collect()))
    # What is shuffled by company, tag and quarter to meet the history is the small filers' facts.
    key = ["cik", "tag", "t"]
    ytd, windows = periods.ytd_facts(facts), spark.createDataFrame([(7, tag, 8057, 1)], "cik long, tag string, t int, prior int")
    joined = periods._with_prior(ytd, windows, 100)
    assert joined.where("cik = 7").count() == 600 and joined.where("prior = 1").count() == 300
    assert "BroadcastHashJoin" in joined._jdf.queryExecution().executedPlan().toString() and joined.dropDuplicates([*key, "doc_id"]).count() == 680


def test_stages_that_may_be_skewed_are_planned_adaptively(spark, monkeypatch):
    seen = []
    checkpoint = type(spark.range(1)).checkpoint

    def noted(self, eager=True):
        seen.append(self.sparkSession.conf.get("spark.sql.adaptive.enabled"))
        return checkpoint(self, eager)

    monkeypatch.setattr(type(spark.range(1)), "checkpoint", noted)
    written_once(spark.range(3))
    checkpointed(spark.range(3))
    assert seen == ["true", "false"]
