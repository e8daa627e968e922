"""Companies that executives led before, on invented appointments."""

import datetime as dt

from ledgerlens.operators.leadership import earlier_companies

APPOINTMENTS = "executive_id bigint, cik bigint, since date, appointment_id bigint"
REPORTS = "cik bigint, year int, quarter int, revenue bigint, net_income bigint"


def run(spark, appointments, reports):
    got = earlier_companies(spark.createDataFrame(appointments, APPOINTMENTS), spark.createDataFrame(reports, REPORTS))
    return sorted(map(tuple, got.collect()))


def test_a_term_counts_the_quarters_whose_last_day_it_holds(spark):
    appointments = [
        (1, 10, dt.date(2014, 3, 31), 1),
        (1, 11, dt.date(2014, 9, 30), 2),  # leads the third quarter, of which it has one day
        (1, 12, dt.date(2015, 1, 1), 3),
        (1, 10, dt.date(2015, 1, 1), 4),  # the same day: the later appointment counts
        (2, 12, dt.date(2013, 1, 1), 5),
        (3, 11, dt.date(2013, 1, 1), 6),
        (3, 99, dt.date(2014, 12, 30), 7),
    ]
    reports = [(10, 2014, q, 100, 10 * q) for q in (1, 2, 3, 4)] + [(10, 2015, 1, 50, 5)]
    reports += [(11, 2014, 3, 0, 7), (11, 2014, 4, 0, 1), (12, 2015, 1, 9, 9)]
    assert run(spark, appointments, reports) == [(1, 11, 2, None, 10, (10 + 20 + 5) / 250), (3, 11, 1, None, 99, None)]


def test_empty_tables(spark):
    assert run(spark, [], [(1, 2014, 1, 1, 1)]) == []
    assert run(spark, [(1, 1, dt.date(2014, 1, 1), 1)], []) == []
