"""Templates, extracts and partition replacement."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from cuadre.sources.extract import read_extract, type_extract
from cuadre.sources.templates import fill_template

SQL = "SELECT * FROM t WHERE r = '{informe}' AND f IN ({formatos}) AND d {operador} DATE '{fecha_corte}'"


def test_template_binds_values():
    text, args = fill_template(SQL, "311, 322", "PORTFOLIO", dt.date(2024, 6, 30), "<=")
    assert text == "SELECT * FROM t WHERE r = :informe AND f IN (:formatos_0, :formatos_1) AND d <= :fecha_corte"
    assert args == {"informe": "PORTFOLIO", "fecha_corte": dt.date(2024, 6, 30), "formatos_0": 311, "formatos_1": 322}


def test_template_rejects_bad_operator_and_leftovers():
    with pytest.raises(ValueError):
        fill_template(SQL, "1", "R", dt.date(2024, 1, 1), "; DROP")
    with pytest.raises(ValueError):
        fill_template(SQL + " AND {otro}", "1", "R", dt.date(2024, 1, 1), "=")


def test_template_values_are_not_spliced(spark):
    spark.createDataFrame([("x' OR '1'='1", 1, dt.date(2024, 1, 1))], "r string, f int, d date").createOrReplaceTempView("t")
    from cuadre.sources.templates import run_template

    assert run_template(spark, SQL, "1", "x' OR '1'='1", dt.date(2024, 1, 1), "=").count() == 1
    assert run_template(spark, SQL, "1", "x", dt.date(2024, 1, 1), "=").count() == 0


def test_type_extract(spark):
    df = spark.createDataFrame([("2024-06-30 00:00:00", "007", " 12.50", "AB  "), ("", None, "x", "")], "d string, n string, a string, p string")
    out = type_extract(df, "d date, n int, a decimal(29,2), p string").collect()
    assert out[0]["d"] == dt.date(2024, 6, 30) and out[0]["n"] == 7 and str(out[0]["a"]) == "12.50" and out[0]["p"] == "AB  "
    assert out[1]["d"] is None and out[1]["n"] is None and out[1]["a"] is None


def test_csv_round_trip_with_newlines_and_quotes(spark, scratch):
    # made-up text for the test: quotes and line breaks inside fields
    rows = [(dt.date(2024, 1, 31), 1, 'say "hi"\nnext line', 2.5), (dt.date(2024, 2, 29), 2, "plain", None)]
    df = spark.createDataFrame(rows, "tie_fecha date, k int, note string, amount double")
    df.write.option("header", True).option("escape", '"').option("ignoreLeadingWhiteSpace", False).option(
        "ignoreTrailingWhiteSpace", False
    ).csv(f"{scratch}/extract")
    back = read_extract(spark, f"{scratch}/extract")
    assert back.columns[0] == "cutoff_date"
    assert dict(back.dtypes)["amount"] == "decimal(29,2)"
    got = {r["k"]: r for r in back.collect()}
    assert got[1]["note"] == 'say "hi"\nnext line' and got[2]["amount"] is None
