"""Scalar column expressions for the raw text found in indexes, filings and forms.

Every parser here returns NULL instead of raising, so one bad value never stops a job
that runs with ANSI mode on.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optionally signed base-10 integer, digits only (no spaces, separators or exponents).
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"

# A calendar date written as four-digit year, two-digit month and two-digit day.
DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def strip_ws(c: Column) -> Column:
    """Remove surrounding white space (spaces, tabs and line breaks); inner text is kept."""
    return F.regexp_replace(c, r"^\s+|\s+\z", "")


def parse_long(c: Column) -> Column:
    """Read a string as a signed 64-bit integer; NULL when it is not one or overflows."""
    return F.when(c.rlike(INTEGER_PATTERN), c.try_cast("bigint"))


def is_integer_text(c: Column) -> Column:
    """True when the text is an optionally signed base-10 integer that fits in 64 bits."""
    return F.coalesce(parse_long(c).isNotNull(), F.lit(False))


def strict_date(c: Column) -> Column:
    """Parse trimmed text as yyyy-MM-dd with two-digit month and day; NULL otherwise."""
    t = strip_ws(c)
    return F.when(t.rlike(DATE_PATTERN), F.try_to_date(t, "yyyy-MM-dd"))


def exact_date(c: Column) -> Column:
    """Parse text as yyyy-MM-dd without trimming; NULL when it is anything else."""
    return F.when(c.rlike(DATE_PATTERN), F.try_to_date(c, "yyyy-MM-dd"))
