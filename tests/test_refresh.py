"""The run from landing to reports, and metrics with a changed catalogue."""

from ledgerlens.functions.catalogue import CATALOGUE_TAGS, METRICS
from ledgerlens.operators.metrics import validate_reports
from ledgerlens.plans import queries, reports
from ledgerlens.sources.tables import Tables
from ledgerlens.sources.xbrl import documents


def test_changed_catalogue_equals_two_runs(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    t = Tables(spark, folder)

    def metrics(tags):
        run = reports.report_tables(documents(t.instance_docs, tags), t.stored_fields, t.stored_reports)
        rows = run.metrics.join(validate_reports(run.metrics), "doc_id")
        return {r["doc_id"]: r for r in rows.collect()}

    def by_two_runs(new):
        a, b = metrics(CATALOGUE_TAGS), metrics(new)
        return sorted(
            (i, m, a[i][m], b[i][m], a[i]["valid"], b[i]["valid"]) for i in a for m in METRICS if a[i][m] != b[i][m]
        )

    changes = sorted(map(tuple, queries.compare_catalogues(spark, folder).collect()))
    assert changes == by_two_runs(queries.TRIED_CATALOGUE)
    assert changes and all(abs(new) > abs(old) and is_valid >= was_valid for _, _, old, new, was_valid, is_valid in changes)
    fewer = [tag for tag in reversed(CATALOGUE_TAGS) if tag != "Revenues"]
    assert sorted(map(tuple, reports.compare_catalogues(t.instance_docs, t.stored_fields, fewer).collect())) == by_two_runs(fewer)
    assert reports.compare_catalogues(t.instance_docs, t.stored_fields, CATALOGUE_TAGS).isEmpty()
