import datetime as dt
import io
import os
import zipfile

from xbrl_docs import doc, duration, fact, instance_docs, instant
from ledgerlens.plans import reports

STORED_FIELDS = "cik bigint, year int, quarter int, tag string, value bigint, seq bigint"
CASH = "NetCashProvidedByUsedInOperatingActivities"


def filing(year: int, q: int, ytd: int, revenue: int) -> bytes:
    end = {1: "03-31", 2: "06-30", 3: "09-30", 4: "12-31"}[q]
    body = (
        duration("q", f"{year}-{3 * q - 2:02d}-01", f"{year}-{end}")
        + duration("y", f"{year}-01-01", f"{year}-{end}")
        + instant("i", f"{year}-{end}")
        + fact("Revenues", "q", str(revenue))
        + fact("CostsAndExpenses", "q", "50")
        + fact("NetIncomeLoss", "q", "20")
        + fact("Assets", "i", "900")
        + fact("AssetsCurrent", "i", "300")
        + fact("LiabilitiesCurrent", "i", "100")
        + fact(CASH, "y", str(ytd))
        + fact("PaymentsToAcquirePropertyPlantAndEquipment", "y", str(ytd // 10))
    )
    return doc(body)


def corpus(spark):
    """Made-up filings of two companies over four quarters, with a repeated delivery, a
    truncated document and an amendment."""
    rows = [
        (1, 11, 2014, 1, 1, "10-Q", filing(2014, 1, 100, 1000)),
        (2, 11, 2014, 2, 1, "10-Q", filing(2014, 2, 250, 1100)),
        (3, 11, 2014, 3, 1, "10-Q", filing(2014, 3, 450, 1200)),
        (4, 11, 2014, 4, 1, "10-K", filing(2014, 4, 700, 1300)),
        (5, 12, 2014, 1, 2, "10-Q", filing(2014, 1, 40, 500)),
        (6, 12, 2014, 2, 2, "10-Q", filing(2014, 2, 90, 600)[:-40]),
        (7, 12, 2014, 2, 3, "10-Q/A", filing(2014, 2, 95, 610)),
        (8, 12, 2014, 2, 4, "8-K", filing(2014, 2, 1, 1)),
    ]
    rows.append(rows[1])
    return instance_docs(spark, rows)


def _zip(name: str, data: bytes) -> bytes:
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as zf:
        zf.writestr("a-20140101.xsd", b"schema")
        zf.writestr(name, data)
    return buf.getvalue()


def test_report_job_rerun_on_its_own_output_changes_nothing(spark, tmp_dir):
    docs = corpus(spark)
    stored = spark.createDataFrame([(11, 2013, 4, CASH, 5, 1)], STORED_FIELDS)
    first = reports.build_reports(spark, docs, stored, spark.createDataFrame([], reports.REPORT_SCHEMA), f"{tmp_dir}/1")
    raw = spark.read.parquet(f"{tmp_dir}/1/raw_fields")
    second = reports.build_reports(spark, docs, raw, first, f"{tmp_dir}/2")
    assert sorted(map(tuple, second.collect())) == sorted(map(tuple, first.collect()))
    raw2 = spark.read.parquet(f"{tmp_dir}/2/raw_fields")
    assert sorted(map(tuple, raw2.collect())) == sorted(map(tuple, raw.collect()))
