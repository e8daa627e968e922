"""Quarter arithmetic over raw fields: previous-quarter lookups and the conversion of
year-to-date cash flows into single quarters.

The conversion is a recurrence: a quarter's converted value depends on the converted
values of the quarters before it. It is computed in two set-based steps, without ever
gathering one company's documents into one task:

1. Per (cik, tag, quarter) only the quarter's *last* document matters for later
   quarters, so the documents are first reduced to one winner per quarter (a partial
   aggregation, so a filer with many documents per quarter is combined map-side), and
   stored already-quarterly values fill quarters without a document.
2. Each (cik, tag) series then has one entry per calendar quarter -- bounded by the time
   span, not by the number of filings -- and is folded in quarter order with
   ``aggregate`` into a quarter -> converted-value map. Every document (winner or not)
   is converted against that history with a join on (cik, tag, quarter).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.catalogue import VARIABLE_PERIOD_TAGS
from ledgerlens.functions.keys import quarter_index, quarter_of_index, year_of_index
from ledgerlens.workspace import written_once

METHODS = ("chain", "repeat")


def previous_quarter(stored_fields: DataFrame) -> DataFrame:
    """Each raw field next to the same company's value of the tag one calendar quarter
    earlier ((y, q-1), or (y-1, 4) for q = 1). A gap is a miss, never an older value."""
    t = quarter_index(F.col("year"), F.col("quarter"))
    cur = stored_fields.select("cik", "year", "quarter", "tag", "value", (t - 1).alias("_prev_t"))
    prev = stored_fields.select(
        "cik", "tag", t.alias("_prev_t"), F.col("value").alias("prev_value")
    )
    return cur.join(prev, ["cik", "tag", "_prev_t"], "left").select(
        "cik",
        "year",
        "quarter",
        "tag",
        "value",
        year_of_index(F.col("_prev_t")).alias("prev_year"),
        quarter_of_index(F.col("_prev_t")).alias("prev_quarter"),
        "prev_value",
    )


def quarters_covered(start_date: Column, period_date: Column) -> Column:
    """k: how many earlier quarters a year-to-date value includes. The month span ignores
    years and days (a missing start counts as January); k = span div 3 when span > 2."""
    span = F.month(period_date) - F.coalesce(F.month(start_date), F.lit(1))
    return F.when(span > 2, F.floor(span / 3)).otherwise(F.lit(0)).cast("int")


def _deduction(history: Column, t: Column, k: Column, method: str) -> Column:
    """struct(total, complete): what to subtract from a value of quarter t covering k
    earlier quarters, given a quarter -> converted value map."""
    zero = F.struct(F.lit(0).cast("bigint").alias("total"), F.lit(True).alias("complete"))
    if method == "chain":
        # Subtract q[t-1], q[t-2], ... q[t-k], stopping at the first missing quarter.
        def step(state: Column, j: Column) -> Column:
            q = F.try_element_at(history, t - j)
            ok = state["complete"] & q.isNotNull()
            return F.struct(
                F.when(ok, F.try_add(state["total"], q)).otherwise(state["total"]).alias("total"),
                ok.alias("complete"),
            )

        return F.when(k > 0, F.aggregate(F.sequence(F.lit(1), k), zero, step)).otherwise(zero)
    if method == "repeat":
        # Subtract the previous quarter k times.
        q1 = F.try_element_at(history, t - 1)
        return F.when(
            k > 0,
            F.struct(
                F.coalesce(F.try_multiply(k.cast("bigint"), q1), F.lit(0).cast("bigint")).alias("total"),
                q1.isNotNull().alias("complete"),
            ),
        ).otherwise(zero)
    raise ValueError(f"method must be one of {METHODS}, not {method!r}")


def _empty_history() -> Column:
    return F.map_from_arrays(F.array().cast("array<int>"), F.array().cast("array<bigint>"))


def converted_history(
    ytd_facts: DataFrame, stored_fields: DataFrame, method: str = "chain",
    variable_tags: Sequence[str] = VARIABLE_PERIOD_TAGS, seed: DataFrame | None = None,
) -> DataFrame:
    """(cik, tag, history): quarter index -> converted value, per company and tag.

    ``ytd_facts`` holds the selected facts of variable-period tags: cik, tag, t, seq,
    doc_id, raw_value, k. A quarter's value comes from its last document in (seq, doc_id)
    order; a quarter without documents takes the stored (already quarterly) value.
    ``seed`` (cik, tag, t, value) adds already converted values of earlier quarters, so a
    history can be continued from a given quarter instead of rebuilt from the start."""
    from_docs = ytd_facts.groupBy("cik", "tag", "t").agg(
        F.max_by(F.struct("raw_value", "k"), F.struct("seq", "doc_id")).alias("e")
    ).select("cik", "tag", "t", F.lit(1).alias("src"), "e.raw_value", "e.k")
    from_store = stored_fields.filter(F.col("tag").isin(list(variable_tags))).select(
        "cik",
        "tag",
        quarter_index(F.col("year"), F.col("quarter")).alias("t"),
        F.lit(0).alias("src"),
        F.col("value").alias("raw_value"),
        F.lit(0).alias("k"),
    )
    if seed is not None:
        from_store = from_store.unionByName(
            seed.select("cik", "tag", "t", F.lit(0).alias("src"), F.col("value").alias("raw_value"), F.lit(0).alias("k"))
        )
    per_quarter = (
        from_docs.unionByName(from_store)
        .groupBy("cik", "tag", "t")
        .agg(F.max_by(F.struct("src", "raw_value", "k"), F.col("src")).alias("e"))
    )
    series = per_quarter.groupBy("cik", "tag").agg(
        F.sort_array(F.collect_list(F.struct("t", "e.src", "e.raw_value", "e.k"))).alias("series")
    )

    def fold(acc: Column, e: Column) -> Column:
        d = _deduction(acc, e["t"], e["k"], method)
        value = F.when(e["src"] == 0, e["raw_value"]).otherwise(F.try_subtract(e["raw_value"], d["total"]))
        return F.map_concat(acc, F.create_map(e["t"], value))

    return series.select("cik", "tag", F.aggregate("series", _empty_history(), fold).alias("history"))


def ytd_facts(selected: DataFrame) -> DataFrame:
    """Selected facts of variable-period tags, with quarter index t and coverage k."""
    return selected.filter("variable_period").select(
        "doc_id",
        "cik",
        F.col("index_year").alias("year"),
        F.col("index_quarter").alias("quarter"),
        quarter_index(F.col("index_year"), F.col("index_quarter")).alias("t"),
        "seq",
        "form_type",
        "tag",
        F.col("value").alias("raw_value"),
        quarters_covered(F.col("start_date"), F.col("period_date")).alias("k"),
    )


# A month span is at most eleven months, so a value covers at most three earlier quarters.
MAX_QUARTERS_BACK = 3


# Facts of one company, tag and quarter from which their history is broadcast to them. A table
# of n facts has at most n / HOT_FACTS such keys: 20,000 small rows for two billion facts.
HOT_FACTS = 100_000


def _with_prior(facts: DataFrame, windows: DataFrame, hot_facts: int | None) -> DataFrame:
    """``facts`` with ``prior`` of their (cik, tag, t), null without one."""
    key = ["cik", "tag", "t"]
    if hot_facts is None:
        return facts.join(windows, key, "left")
    hot = facts.groupBy(*key).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > hot_facts).select(*key)
    hot = written_once(hot)
    rest = facts.join(F.broadcast(hot), key, "left_anti").join(windows, key, "left")
    own = F.broadcast(hot.join(windows, key, "left"))
    return rest.unionByName(facts.join(own, key))


def quarterized_facts(
    selected: DataFrame,
    stored_fields: DataFrame,
    method: str = "chain",
    seed: DataFrame | None = None,
    hot_facts: int | None = None,
) -> DataFrame:
    """``quarterize`` with each document's seq and form_type kept, for the report job.

    With ``hot_facts``, facts that share company, tag and quarter with more than so many others
    don't move to their history; it is broadcast to them. One filer with a large share of all
    documents then takes no longer than the others. This reads ``selected`` several times, so it
    should be written."""
    facts = ytd_facts(selected)
    history = converted_history(facts, stored_fields, method, seed=seed)
    window = history.select("cik", "tag", F.explode(F.map_keys("history")).alias("t"), "history").select(
        "cik",
        "tag",
        "t",
        F.map_filter(
            "history", lambda q, v: (q < F.col("t")) & (q >= F.col("t") - MAX_QUARTERS_BACK)
        ).alias("prior"),
    )
    joined = _with_prior(facts, window, hot_facts)
    hist = F.coalesce(F.col("prior"), _empty_history())
    d = _deduction(hist, F.col("t"), F.col("k"), method)
    return joined.select(
        "doc_id",
        "cik",
        "year",
        "quarter",
        "tag",
        "raw_value",
        F.try_subtract(F.col("raw_value"), d["total"]).alias("value"),
        d["complete"].alias("complete"),
        "seq",
        "form_type",
    )


QUARTERIZED_COLUMNS = ["doc_id", "cik", "year", "quarter", "tag", "raw_value", "value", "complete"]


def quarterize(
    selected: DataFrame, stored_fields: DataFrame, method: str = "chain", seed: DataFrame | None = None
) -> DataFrame:
    """Single-quarter values of every selected year-to-date fact.

    ``selected`` is ``operators.facts.selected_facts`` (document meta kept). value is the
    raw value minus the converted values of the k previous quarters; ``complete`` is false
    when a needed quarter was missing and the partial result was kept.

    Facts meet their history keyed by (cik, tag, quarter): each quarter of a history
    carries the converted values of the quarters just before it, so one filer's facts
    spread over all of its quarters instead of meeting in one join key. ``seed`` is passed
    to ``converted_history``."""
    return quarterized_facts(selected, stored_fields, method, seed).select(*QUARTERIZED_COLUMNS)


def history_rows(history: DataFrame) -> DataFrame:
    """(cik, tag, t, value) rows of ``converted_history`` maps."""
    return history.select("cik", "tag", F.explode("history").alias("t", "value"))
