"""Status rules of the reconciliation, on small hand-built sides."""

import datetime as dt
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from cuadre.operators.reconcile import align_columns, doubles_to_decimal, reconcile, split_roles
from cuadre.operators.report import backfill_extra, render_report

DAY = dt.date(2024, 9, 30)
SCHEMA = "cutoff_date date, k int, p string, amount decimal(29,2)"
TSCHEMA = "FECHA_CORTE date, k int, p string, amount decimal(29,2)"


def sides(spark):
    src = [
        (DAY, 1, "a", D("100.00")),
        (DAY, 2, "a", D("100.00")),
        (DAY, 3, "a", D("100.00")),
        (DAY, 4, "a", None),
        (DAY, 5, "a", None),
        (DAY, 6, "a", D("50.00")),
        (DAY, 7, "a", D("0.00")),
        (DAY, 9, None, D("10.00")),
        (DAY, 10, "a", D("1.00")),
        (DAY, 10, "a", D("2.00")),
        (DAY, 11, "", D("1.00")),
    ]
    tgt = [
        (DAY, 1, "a", D("100.00")),
        (DAY, 2, "a", D("100.10")),
        (DAY, 3, "a", D("100.11")),
        (DAY, 4, "a", D("0.05")),
        (DAY, 5, "a", D("50.00")),
        (DAY, 6, "a", None),
        (DAY, 8, "a", D("0.00")),
        (DAY, 9, None, D("10.00")),
        (DAY, 10, "a", D("1.00")),
        (DAY, 10, "a", D("2.00")),
        (DAY, 11, "", D("2.00")),
        (DAY, None, None, None),
    ]
    return spark.createDataFrame(src, SCHEMA), spark.createDataFrame(tgt, TSCHEMA)


def statuses(rec):
    rows = rec.frame.select(F.coalesce("k", "k_tgt").alias("key"), "status").collect()
    out = {}
    for r in rows:
        out.setdefault(r["key"], []).append(r["status"])
    return {k: sorted(v) for k, v in out.items()}


def test_status_table(spark):
    src, tgt = sides(spark)
    rec = reconcile(src, tgt, "amount")
    got = statuses(rec)
    assert got[1] == ["match"]
    assert got[2] == ["match"]  # tolerance is inclusive
    assert got[3] == ["mismatch"]
    assert got[4] == ["match"]  # NULL counts as 0
    assert got[5] == ["extra"]  # joined, yet extra
    assert got[6] == ["mismatch"]
    assert got[7] == ["missing"]  # zero does not match absence
    assert got[8] == ["extra"]
    assert got[9] == ["extra", "missing"]  # NULL keys never pair
    assert got[10] == ["match", "match", "mismatch", "mismatch"]  # m x n
    assert got[11] == ["extra"]  # empty source key
    assert got[None] == ["missing"]  # target-only row of NULLs
    assert rec.frame.count() == 16


def test_null_safe_pairs_null_keys(spark):
    src, tgt = sides(spark)
    got = statuses(reconcile(src, tgt, "amount", null_safe=True))
    assert got[9] == ["match"]


def test_presence_rule(spark):
    src, tgt = sides(spark)
    got = statuses(reconcile(src, tgt, "amount", rule="presence"))
    assert got[5] == ["mismatch"]
    assert got[7] == ["missing"]
    assert got[8] == ["extra"]


def test_self_reconciliation_is_all_match(spark):
    rows = [(DAY, i, f"p{i}", D(i)) for i in range(50)]
    df = spark.createDataFrame(rows, SCHEMA)
    rec = reconcile(df, df.withColumnRenamed("cutoff_date", "TIE_FECHA"), "AMOUNT")
    assert {r["status"] for r in rec.frame.select("status").distinct().collect()} == {"match"}


@pytest.mark.parametrize("low,high", [("0", "0.05"), ("0.05", "0.10"), ("0.10", "1")])
def test_raising_tolerance_never_removes_a_match(spark, low, high):
    src, tgt = sides(spark)
    a = reconcile(src, tgt, "amount", tolerance=low).frame.where("status = 'match'").count()
    b = reconcile(src, tgt, "amount", tolerance=high).frame.where("status = 'match'").count()
    assert b >= a


def test_unknown_measure_and_width_raise(spark):
    src, tgt = sides(spark)
    with pytest.raises(ValueError):
        split_roles(src, tgt, "amount, nope")
    with pytest.raises(ValueError):
        split_roles(src, tgt.drop("p"), "amount")


def test_measure_names_are_trimmed_and_case_blind(spark):
    src, tgt = sides(spark)
    assert split_roles(src, tgt, " Amount ").measures == ["amount"]


def test_align_columns_by_role(spark):
    df = spark.createDataFrame([(1, DAY, "x")], "value_1 int, tie_fecha date, q string")
    out = align_columns(df, suffix="_tgt")
    assert out.columns == ["cutoff_date_tgt", "value_1_tgt", "value_2_tgt"]
    assert out.first()["value_1_tgt"] == 1


def test_doubles_round_half_up_from_shortest_text(spark):
    df = spark.createDataFrame([(1.005, 7)], "x double, n int")
    out = doubles_to_decimal(df)
    assert out.schema["x"].dataType.simpleString() == "decimal(29,2)"
    assert out.first()["x"] == D("1.01")
    assert out.schema["n"].dataType.simpleString() == "int"


def test_render_and_backfill(spark):
    src, tgt = sides(spark)
    rendered = backfill_extra(render_report(reconcile(src, tgt, "amount")), ["value_2"])
    row = rendered.where("value_1_tgt = '8'").first()
    assert row["cutoff_date"] == DAY and row["cutoff_date_tgt"] == "2024-09-30"
    assert row["value_1"] == "" and row["value_3_tgt"] == "0.00"
    assert row["status"] == "extra" and row["value_2"] == row["value_2_tgt"] == "a"
    missing = rendered.where("value_1 = '7'").first()
    assert missing["cutoff_date_tgt"] == "" and missing["value_2"] == "a"
