"""Identity and period expressions shared by the ingest, report and screen jobs."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerlens.functions.catalogue import PERIODIC_FORM_MARKERS


def bucket_of(cik_text: Column) -> Column:
    """Storage bucket of a filer: 'CIK_' followed by the CIK exactly as written."""
    return F.concat(F.lit("CIK_"), cik_text)


def key_of(year: Column, quarter: Column, form_type: Column) -> Column:
    """Storage key of a filing: Y<year>Q<quarter>FT<form>, with every '/' changed to '_'."""
    raw = F.concat(
        F.lit("Y"), year.cast("string"), F.lit("Q"), quarter.cast("string"), F.lit("FT"), form_type
    )
    return F.translate(raw, "/", "_")


def filing_id_of(cik_text: Column, year: Column, quarter: Column, form_type: Column) -> Column:
    """bucket/key: one id per company text, index quarter and form."""
    return F.concat(bucket_of(cik_text), F.lit("/"), key_of(year, quarter, form_type))


def document_filing_id(cik: Column, year: Column, quarter: Column, form_type: Column) -> Column:
    """Filing id of a stored document, whose CIK is a number written in plain decimal."""
    return filing_id_of(cik.cast("string"), year, quarter, form_type)


def quarter_index(year: Column, quarter: Column) -> Column:
    """Consecutive integer per calendar quarter: year * 4 + quarter - 1."""
    return year.cast("int") * 4 + quarter.cast("int") - 1


def year_of_index(t: Column) -> Column:
    return F.floor(t / 4).cast("int")


def quarter_of_index(t: Column) -> Column:
    return (F.pmod(t, F.lit(4)) + 1).cast("int")


def is_periodic(form_type: Column, markers: Iterable[str] = PERIODIC_FORM_MARKERS) -> Column:
    """Case-sensitive substring test: 10-K/A, 10-KT and NT 10-Q are periodic; 8-K is not."""
    test = None
    for m in markers:
        c = form_type.contains(m)
        test = c if test is None else (test | c)
    return F.coalesce(test, F.lit(False))
