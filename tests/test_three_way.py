"""Two legacy sides and the migrated one compared at once. All balances are made up for the tests."""

import datetime as dt
from decimal import Decimal

from cuadre.operators.three_way import disagreements

DAY = dt.date(2024, 6, 30)
LEGACY = "fecha date, office int, product string, principal double, loans bigint"
MIGRATED = "fecha date, oficina bigint, producto string, saldo double, creditos bigint"


def odd_sides(spark, a, b, migrated):
    row = lambda r: (DAY, *r)
    side = lambda rows, schema: spark.createDataFrame([row(r) for r in rows], schema)
    found = disagreements({"a": side(a, LEGACY), "b": side(b, LEGACY)}, side(migrated, MIGRATED), [" saldo ", "Creditos"])
    return sorted((tuple(r)[1:] for r in found.collect()), key=str)


def test_the_side_that_differs_from_two_equal_ones_is_named(spark):
    a = [(1, "X", 10.0, 1), (2, "X", 10.0, 1), (3, "X", 4.0, 1), (3, "X", 6.0, 1), (4, "X", 1.0, 1)]
    b = [(1, "X", 10.05, 1), (2, "X", 12.0, 1), (3, "X", 10.0, 2), (4, "X", 2.0, 1)]
    migrated = [(1, "X", 9.0, 1), (2, "X", 10.0, 1), (3, "X", 10.0, 2), (4, "X", 3.0, 1), (5, "X", None, 0)]
    d = Decimal
    assert odd_sides(spark, a, b, migrated) == [
        ("1|X", "SALDO", d("10.00"), d("10.05"), d("9.00"), "migrated"),
        ("2|X", "SALDO", d("10.00"), d("12.00"), d("10.00"), "b"),
        ("4|X", "SALDO", d("1.00"), d("2.00"), d("3.00"), "unclear"),
        ("5|X", "CREDITOS", None, None, d("0.00"), "migrated"),
        ("5|X", "SALDO", None, None, d("0.00"), "migrated"),
    ]


def test_close_to_one_side_only_is_unclear(spark):
    found = odd_sides(spark, [(1, "X", 10.00, 1)], [(1, "X", 10.08, 1)], [(1, "X", 10.16, 1)])
    assert [f[-1] for f in found] == ["unclear"]  # both neighbours are within 0.10, the ends are not


def test_rows_with_a_null_key_stand_alone(spark):
    same = [(1, None, 5.0, 1), (1, None, 5.0, 1)]
    found = odd_sides(spark, same, same, same)
    assert len(found) == 12 and {f[-1] for f in found} == {"a", "b", "migrated"}
    assert all(f[0] == "1|" for f in found)
