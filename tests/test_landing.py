import datetime as dt
from pathlib import Path

from ledgerlens.operators.merge import edit_companies, edit_rejects


def _put(root, path, content):
    file = Path(root, path)
    file.parent.mkdir(parents=True, exist_ok=True)
    file.write_bytes(content)


def test_typed_companies_overrule_the_table(spark):
    companies = spark.createDataFrame([(1, "One"), (2, "Two")], "cik bigint, name string")
    day = lambda n: dt.datetime(2015, 1, n)
    # Made-up edits, some with numbers that aren't integers.
    edits = spark.createDataFrame(
        [("+01", " Uno ", day(2), 1), ("1", "Early", day(1), 9), ("7", " ", day(1), 2), (" 2", "x", day(3), 3),
         ("", "x", day(3), 4), ("99999999999999999999", "x", day(3), 5), (None, "x", day(3), 6)],
        "cik_text string, name string, submitted_at timestamp, edit_id bigint",
    )
    edited = edit_companies(companies, edits)
    assert sorted(map(tuple, edited.collect())) == [(1, " Uno "), (2, "Two"), (7, " ")]
    assert sorted(map(tuple, edit_companies(edited, edits).collect())) == sorted(map(tuple, edited.collect()))
    assert sorted(r["edit_id"] for r in edit_rejects(edits).collect()) == [3, 4, 5, 6]
