"""How companies did under the executives that led them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.keys import quarter_index


def quarters_led(appointments: DataFrame, last_quarter: int) -> DataFrame:
    """(executive_id, cik, t): the quarters on whose last day each executive led a company, up to
    ``last_quarter`` (``quarter_index``).

    An appointment (executive_id, cik, since, appointment_id) ends the day before the executive's
    next one; the last one is open."""
    following = F.lead("since").over(Window.partitionBy("executive_id").orderBy("since", "appointment_id"))
    t = lambda day: quarter_index(F.year(day), F.quarter(day))
    # A quarter in which a term ends is led by whoever comes next.
    first, last = t(F.col("since")), F.least(F.coalesce(t(F.col("until")) - 1, F.lit(last_quarter)), F.lit(last_quarter))
    terms = appointments.withColumn("until", following).select("executive_id", "cik", first.alias("first"), last.alias("last"))
    return terms.where("first <= last").select("executive_id", "cik", F.explode(F.sequence("first", "last")).alias("t"))


def earlier_companies(appointments: DataFrame, reports: DataFrame) -> DataFrame:
    """One row per executive and company that they led in a reported quarter and don't lead now:
    the quarters, the net margin over them, and the same margin at the company they lead now.

    ``reports``: cik, year, quarter, revenue, net_income. A margin without revenue is null."""
    reports = reports.select("cik", quarter_index(F.col("year"), F.col("quarter")).alias("t"), "revenue", "net_income")
    last_quarter = reports.agg(F.max("t")).first()[0] or 0
    exact = lambda name: F.sum(F.col(name).cast("decimal(38,0)")).cast("double")
    led = quarters_led(appointments, last_quarter).join(reports, ["cik", "t"]).groupBy("executive_id", "cik")
    led = led.agg(F.count("*").alias("n_quarters"), F.try_divide(exact("net_income"), exact("revenue")).alias("margin"))
    now = appointments.groupBy("executive_id").agg(F.max_by("cik", F.struct("since", "appointment_id")).alias("current_cik"))
    at_present = led.select("executive_id", F.col("cik").alias("current_cik"), F.col("margin").alias("current_margin"))
    return (
        led.join(now, "executive_id")
        .where("cik <> current_cik")
        .join(at_present, ["executive_id", "current_cik"], "left")
        .select("executive_id", "cik", "n_quarters", "margin", "current_cik", "current_margin")
    )
