"""Seeded random corpora checked against plain-Python models of the rules."""

import datetime as dt
import random

import model
from xbrl_docs import doc, instance_docs
from ledgerlens.functions.catalogue import VARIABLE_PERIOD_TAGS
from ledgerlens.operators import facts, periods
from ledgerlens.sources import xbrl

TAGS = ["Revenues", "Assets", "NetIncomeLoss", "NetCashProvidedByUsedInOperatingActivities"]


def _random_date(rng):
    return dt.date(rng.choice([2013, 2014]), rng.randint(1, 12), rng.randint(1, 28))


def _random_doc(rng):
    """Made-up documents with random periods, duplicate and missing ids, bad dates,
    unknown references and odd values."""
    ids = [f"c{i}" for i in range(rng.randint(0, 5))]
    body = []
    for cid in ids + rng.sample(ids, k=min(len(ids), rng.randint(0, 2))):
        kind = rng.random()
        attr = f' id="{cid}"' if rng.random() > 0.1 else ""
        if kind < 0.4:
            period = f"<xbrli:instant>{_random_date(rng)}</xbrli:instant>"
        else:
            end = _random_date(rng)
            start = end.replace(month=rng.randint(1, 12), day=1)
            s = "" if rng.random() < 0.15 else f"<xbrli:startDate>{start}</xbrli:startDate>"
            e = f"<xbrli:endDate>{end if rng.random() > 0.05 else '2014-13-01'}</xbrli:endDate>"
            period = s + e
        body.append(f"<xbrli:context{attr}><xbrli:entity><xbrli:identifier>1</xbrli:identifier></xbrli:entity>"
                    f"<xbrli:period>{period}</xbrli:period></xbrli:context>\n")
    for _ in range(rng.randint(0, 8)):
        tag = rng.choice(TAGS)
        ref = rng.choice(ids + ["zz"]) if ids else "zz"
        value = rng.choice(["5", "-7", " 12 ", "1.5", "", "+3", str(rng.randint(0, 10**6))])
        body.append(f'<us-gaap:{tag} contextRef=" {ref}">{value}</us-gaap:{tag}>\n')
    rng.shuffle(body)
    return doc("".join(body))


def test_selection_on_random_documents(spark):
    rng = random.Random(20270108)
    rows = [(i, 1, 2014, 1, i, "10-Q", _random_doc(rng)) for i in range(300)]
    docs = xbrl.documents(instance_docs(spark, rows))
    for strict in (False, True):
        expected = set()
        for doc_id, *_, content in rows:
            root = model.parse(content)
            if root is None or not model.dated_contexts(root):
                continue
            for tag, (pos, value, ok, start, period) in model.select(root, strict).items():
                expected.add((doc_id, tag, pos, value, ok, start, period))
        got = {tuple(r) for r in facts.select_facts(docs, strict).collect()}
        assert got == expected


SELECTED = (
    "doc_id bigint, cik bigint, index_year int, index_quarter int, seq bigint, form_type string, tag string, "
    "pos int, value bigint, value_ok boolean, start_date date, period_date date, variable_period boolean"
)
STORED = "cik bigint, year int, quarter int, tag string, value bigint, seq bigint"


def _model_conversion(rows, stored, method):
    """Quarter by quarter: convert every document of the quarter against the converted
    values of earlier quarters, then record the quarter's last document as q[t]."""
    by_key = {}
    for r in rows:
        by_key.setdefault((r[1], r[6]), []).append(r)
    out = {}
    for (cik, tag), docs in by_key.items():
        q = {t: v for (c, t, g), v in stored.items() if c == cik and g == tag}
        quarters = sorted({d[2] * 4 + d[3] - 1 for d in docs})
        for t in quarters:
            in_t = sorted((d for d in docs if d[2] * 4 + d[3] - 1 == t), key=lambda d: (d[4], d[0]))
            for d in in_t:
                span = d[11].month - (d[10].month if d[10] else 1)
                k = span // 3 if span > 2 else 0
                total, complete = 0, True
                if method == "chain":
                    for j in range(1, k + 1):
                        if t - j not in q:
                            complete = False
                            break
                        total += q[t - j]
                elif k > 0:
                    if t - 1 in q:
                        total = k * q[t - 1]
                    else:
                        complete = False
                out[(d[0], tag)] = (d[8] - total, complete)
            q[t] = out[(in_t[-1][0], tag)][0]
    return out


def test_conversion_on_random_series(spark):
    rng = random.Random(7)
    rows, doc_id = [], 0
    for cik in range(1, 6):
        for tag in VARIABLE_PERIOD_TAGS:
            for year in (2013, 2014):
                for quarter in range(1, 5):
                    for _ in range(rng.choice([0, 1, 1, 2, 3])):  # gaps and several filings
                        doc_id += 1
                        end = dt.date(year, 3 * quarter, 28)
                        start = None if rng.random() < 0.1 else dt.date(year, rng.choice([1, 3 * quarter - 2]), 1)
                        rows.append((doc_id, cik, year, quarter, rng.randint(1, 5), "10-Q", tag, 0,
                                     rng.randint(-500, 5000), True, start, end, True))
    stored = {(c, 2012 * 4 + 3, tag): rng.randint(0, 100) for c in range(1, 6) for tag in VARIABLE_PERIOD_TAGS}
    stored_df = spark.createDataFrame(
        [(c, 2012, 4, tag, v, 1) for (c, _, tag), v in stored.items()], STORED
    )
    sel = spark.createDataFrame(rows, SELECTED)
    for method in ("chain", "repeat"):
        got = {(r["doc_id"], r["tag"]): (r["value"], r["complete"])
               for r in periods.quarterize(sel, stored_df, method).collect()}
        assert got == _model_conversion(rows, stored, method)
