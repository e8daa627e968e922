"""Small instance documents written for the tests (invented companies and figures)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

HEAD = (
    '<?xml version="1.0" encoding="{enc}"?>\n'
    '<xbrli:xbrl xmlns:xbrli="http://x/i" xmlns:us-gaap="http://x/g" xmlns:dei="http://x/d">\n'
    '  <link:schemaRef xmlns:link="http://x/l" href="t.xsd"/>\n'
)
TAIL = "</xbrli:xbrl>\n"


def duration(cid: str, start: str | None, end: str, segment: bool = False) -> str:
    seg = "<xbrli:segment><x:m xmlns:x='http://x/x'>S</x:m></xbrli:segment>" if segment else ""
    s = f"<xbrli:startDate>{start}</xbrli:startDate>" if start is not None else ""
    return (
        f'  <xbrli:context id="{cid}"><xbrli:entity><xbrli:identifier>1</xbrli:identifier>{seg}</xbrli:entity>'
        f"<xbrli:period>{s}<xbrli:endDate>{end}</xbrli:endDate></xbrli:period></xbrli:context>\n"
    )


def instant(cid: str, day: str) -> str:
    return (
        f'  <xbrli:context id="{cid}"><xbrli:entity><xbrli:identifier>1</xbrli:identifier></xbrli:entity>'
        f"<xbrli:period><xbrli:instant>{day}</xbrli:instant></xbrli:period></xbrli:context>\n"
    )


def fact(tag: str, ctx: str, value: str) -> str:
    return f'  <us-gaap:{tag} contextRef="{ctx}" unitRef="USD" decimals="0">{value}</us-gaap:{tag}>\n'


def doc(body: str, enc: str = "utf-8") -> bytes:
    return (HEAD.format(enc=enc) + body + TAIL).encode("utf-8")


SCHEMA = (
    "doc_id bigint, cik bigint, index_year int, index_quarter int, seq bigint, form_type string, "
    "member_name string, landed_at timestamp, content binary"
)


def instance_docs(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """rows: (doc_id, cik, year, quarter, seq, form_type, content bytes)."""
    t0 = dt.datetime(2014, 1, 1)
    full = [
        (d, c, y, q, s, f, "t-20140101.xml", t0 + dt.timedelta(days=i), bytearray(b))
        for i, (d, c, y, q, s, f, b) in enumerate(rows)
    ]
    return spark.createDataFrame(full, SCHEMA)
