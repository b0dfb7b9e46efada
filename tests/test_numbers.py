"""Text-to-number rules and packed dates."""

import datetime as dt

from pyspark.sql import functions as F

from cuadre.functions.numbers import decode_packed_date, is_number, to_number, truncate_to_int
from cuadre.operators.cells import route_typed_values


def values(spark, texts, fn):
    df = spark.createDataFrame([(t,) for t in texts], "v string")
    return [r[0] for r in df.select(fn("v")).collect()]


def test_number_rule(spark):
    texts = [" 12.50 ", "-3", "+4e2", "1.0027E+05", "nan", "N/A", "1.234,56", "12 345", "", "  ", "-", "#VALUE!", None, ".5"]
    assert values(spark, texts, is_number) == [True, True, True, True] + [False] * 10
    assert values(spark, ["1e5", " 7 "], to_number) == [100000.0, 7.0]


def test_truncation_and_overflow(spark):
    df = spark.createDataFrame([(3.9,), (-3.9,), (3e9,), (None,)], "x double")
    assert [r[0] for r in df.select(truncate_to_int("x")).collect()] == [3, -3, None, None]


def test_packed_dates(spark):
    texts = ["30092024", "1022023", "1022023.9", "29022024", "0", "29022023", "20240930", "-1022023", "300920241", "abc"]
    got = values(spark, texts, decode_packed_date)
    assert got == [
        dt.date(2024, 9, 30),
        dt.date(2023, 2, 1),
        dt.date(2023, 2, 1),
        dt.date(2024, 2, 29),
        None,
        None,
        None,
        None,
        None,
        None,
    ]


def test_typed_slots_parse_each_value_once(spark):
    text = F.col("id").cast("string")
    cells = spark.range(3).select(text.alias("value"), text.alias("type_name"), text.alias("row_col1"))
    plan = route_typed_values(cells)._jdf.queryExecution().optimizedPlan().toString()
    assert 1 <= plan.upper().count("RLIKE") <= 4  # the value once, and the packed date's own text
