"""Resubmitted files compared cell by cell. The report lines are made up for the tests."""

import datetime as dt

from cuadre.operators.deliveries import missed_periods, resubmission_changes

DAY = dt.date(2024, 6, 30)
SCHEMA = ("submission_id string, cutoff_date date, entity_type int, entity_code int, format_code int, unit_code int, "
          "line_code int, seq bigint, received_at timestamp_ntz, col1 string, col2 string")


def line(sub, day, seq, c1, c2, entity=5):
    return (sub, DAY, 1, entity, 311, 1, 1, seq, dt.datetime(2024, 7, day), c1, c2)


def test_three_submissions_in_order_of_arrival(spark):
    rows = [
        line("S9", 1, 1, "10", "a"), line("S9", 1, 2, "20", None), line("S9", 8, 3, "30", "c"), line("S9", 1, 1, "10", "a"),
        line("S1", 5, 1, "10", "A "), line("S1", 5, 2, None, ""), line("S1", 5, 2, None, ""),
        line("S5", 6, 1, "10", "A "), line("S5", 6, 4, None, None),
        line("S1", 1, 1, "1", "x", entity=6),  # delivered once
    ]
    got = {(r["submission_id"], r["previous_id"], r["seq"], r["column_no"]): (r["change"], r["old_value"], r["new_value"])
           for r in resubmission_changes(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {
        ("S1", "S9", 1, 2): ("changed", "a", "A "),
        ("S1", "S9", 2, 1): ("removed", "20", None),
        ("S1", "S9", 2, 2): ("added", None, ""),
        ("S1", "S9", 3, 1): ("removed", "30", None),
        ("S1", "S9", 3, 2): ("removed", "c", None),
        ("S5", "S1", 2, 2): ("removed", "", None),
    }


def test_missed_periods_close_or_stay_open(spark):
    month = lambda m: dt.date(2024, m, 1)
    rows = [(311, 1, 5, month(m)) for m in (1, 2, 2, 5)] + [(311, 1, 6, month(m)) for m in (3, 4, 5, 6, 7)] + [(312, 1, 5, None), (312, 1, 6, month(7))]
    df = spark.createDataFrame(rows, "format_code int, entity_type int, entity_code int, cutoff_date date")
    assert sorted(tuple(r)[2:] for r in missed_periods(df).collect()) == [
        (5, month(2), month(3), month(4), 2, False),
        (5, month(5), month(6), month(7), 2, True),
    ]
    assert missed_periods(df.where("false")).count() == 0
