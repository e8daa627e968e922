"""Candidates for missing metrics against a count over the documents in plain Python."""

import re
from collections import Counter
from xml.etree import ElementTree

import pytest
from xbrl_docs import doc, fact, instance_docs

from ledgerlens.functions.catalogue import CATALOGUE_TAGS, VALIDATION_NAMES
from ledgerlens.operators.census import missing_tag_candidates
from ledgerlens.plans import queries
from ledgerlens.sources.tables import Tables
from ledgerlens.sources.xbrl import STRUCTURAL_ELEMENTS, unmapped_values


def elements_of(content):
    try:
        root = ElementTree.fromstring(bytes(content).decode("utf-8", "replace").encode(), ElementTree.XMLParser(encoding="utf-8"))
    except ElementTree.ParseError:
        return set()
    found = set()
    for e in root:
        name = e.tag.rpartition("}")[2] if isinstance(e.tag, str) else ""
        text = (e.text or "").strip(" \t\n\r\x0b\f")
        whole = re.fullmatch("[+-]?[0-9]+", text) and -(2**63) <= int(text) < 2**63 and int(text)
        if whole and not len(e) and name not in (*CATALOGUE_TAGS, *STRUCTURAL_ELEMENTS):
            found.add(name)
    return found


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01"])
def test_counts_equal_plain_python(spark, data_dir, folder):
    path = f"{data_dir}/{folder}"
    content = {r["doc_id"]: r["content"] for r in Tables(spark, path).instance_docs.select("doc_id", "content").collect()}
    lacking, only, present = Counter(), Counter(), Counter()
    for report in queries.map_metrics(spark, path).collect():
        missing = [name for name, column in VALIDATION_NAMES if report[column] == 0]
        for element in elements_of(content[report["doc_id"]]):
            for name, _ in VALIDATION_NAMES:
                (lacking if name in missing else present)[name, element] += 1
                only[name, element] += missing == [name]
    expected = sorted((*k, n, only[k], present[k]) for k, n in lacking.items())
    assert sorted(map(tuple, queries.missing_tag_candidates(spark, path).collect())) == expected


def test_only_whole_numbers_without_children_count(spark):
    body = "".join(fact(f"Made{k}", "c", v) for k, v in enumerate(["5", " -5\n", "0", "1.5", "", "+0", "9" * 19, "7<x/>", "<x/>7"]))
    docs = instance_docs(spark, [(1, 1, 2014, 1, 1, "10-Q", doc(body)), (2, 1, 2014, 1, 2, "10-Q", b"<a>"), (3, 1, 2014, 1, 3, "10-Q", doc(body))])
    columns = [c for _, c in VALIDATION_NAMES]
    reports = [(1, *[0] * 2, *[1] * 7), (2, *[0] * 9), (3, *[1] * 9)]
    metrics = spark.createDataFrame(reports, "doc_id bigint, " + ", ".join(f"{c} bigint" for c in columns))
    got = {tuple(r) for r in missing_tag_candidates(metrics, unmapped_values(docs.unionAll(docs))).collect()}
    assert got == {(m, e, 1, 0, 1) for m in ("Revenue", "OperatingExpense") for e in ("Made0", "Made1")}
