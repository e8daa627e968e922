"""Fiscal quarters against a plain-Python comparison of all periods of a company."""

import datetime as dt

import model
import pytest
from xbrl_docs import doc, duration, fact, instance_docs

from ledgerlens.operators.fiscal import fiscal_quarters, stated_spans
from ledgerlens.sources.tables import Tables
from ledgerlens.sources.xbrl import documents

DAY = dt.timedelta(days=1)


def by_brute_force(rows):
    latest = {}
    for d in rows:
        root = model.parse(bytes(d["content"]))
        contexts = model.dated_contexts(root) if root is not None else {}
        for tag, pos, ref, value, ok, _ in model.facts(root) if contexts else []:
            start, end, _, segment = contexts.get(ref, (None, None, None, True))
            if ok and not segment and start and end and start <= end:
                place = (d["index_year"], d["index_quarter"], d["seq"], d["doc_id"], pos)
                key = d["cik"], tag, start, end
                latest[key] = max(latest.get(key, (place, value)), (place, value))
    spans = {key: value for key, (_, value) in latest.items()}
    is_quarter = lambda a, b: b.year * 12 + b.month - a.year * 12 - a.month == 2
    series = {}
    for (cik, tag, start, end), value in spans.items():
        series.setdefault((cik, tag, start), []).append((end, value))
    derived = {}
    for (cik, tag, since), ends in series.items():
        for short, less in ends:
            for end, value in ends:
                if short < end and is_quarter(short + DAY, end) and (cik, tag, short + DAY, end) not in spans:
                    key, found = (cik, tag, short + DAY, end), (since, value - less)
                    derived[key] = max(derived.get(key, found), found)
    fits = lambda value: value if -(2**63) <= value < 2**63 else None
    stated = [(*key, value, True) for key, value in spans.items() if is_quarter(*key[2:])]
    return sorted(stated + [(*key, fits(value), False) for key, (_, value) in derived.items()], key=lambda r: r[:4])


def computed(docs):
    return sorted(map(tuple, fiscal_quarters(stated_spans(documents(docs))).collect()), key=lambda r: r[:4])


def test_the_fourth_quarter_is_the_year_less_nine_months(spark):
    nine, year = duration("n", "2014-01-01", "2014-09-30"), duration("y", "2014-01-01", "2014-12-31")
    segment = duration("s", "2014-01-01", "2014-12-31", segment=True)
    rows = [
        (1, 7, 2014, 4, 1, "10-Q", doc(nine + fact("Revenues", "n", "450"))),
        (2, 7, 2015, 1, 1, "10-K", doc(year + segment + fact("Revenues", "y", "700") + fact("Revenues", "s", "9"))),
        (3, 7, 2014, 4, 2, "8-K", doc(nine + fact("Assets", "n", str(-(2**63))))),
        (4, 7, 2015, 1, 2, "10-K", doc(year + fact("Assets", "y", "1"))),
        (5, 7, 2015, 1, 3, "10-K", b"not XML"),
    ]
    fourth = dt.date(2014, 10, 1), dt.date(2014, 12, 31)
    assert computed(instance_docs(spark, rows)) == [(7, "Assets", *fourth, None, False), (7, "Revenues", *fourth, 250, False)]


def test_later_filings_correct_earlier_ones(spark):
    quarter = duration("q", "2013-12-29", "2014-02-28")
    rows = [
        (2, 7, 2014, 1, 1, "10-Q", doc(quarter + fact("Revenues", "q", "5") + fact("Revenues", "q", "6"))),
        (1, 7, 2014, 2, 1, "10-Q", doc(quarter + fact("Revenues", "q", "8") + fact("Revenues", "q", "x"))),
    ]
    assert computed(instance_docs(spark, rows + rows[:1])) == [
        (7, "Revenues", dt.date(2013, 12, 29), dt.date(2014, 2, 28), 8, True)
    ]
    assert computed(instance_docs(spark, [])) == []


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_over_the_tables(spark, data_dir, scale):
    docs = Tables(spark, f"{data_dir}/{scale}").instance_docs
    expected = by_brute_force(docs.collect())
    assert {r[-1] for r in expected} == {True, False}
    assert computed(docs) == expected
