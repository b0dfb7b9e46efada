"""Predicates that decide a reconciliation status.

All of them are plain Column expressions, so the classification stays inside
one whole-stage-codegen projection after the join.
"""

from __future__ import annotations

from decimal import Decimal
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# Absolute tolerance within which two measures agree.
DEFAULT_TOLERANCE = Decimal("0.10")


def as_decimal_literal(value) -> Column:
    return F.lit(Decimal(str(value)))


def within_tolerance(a: Column, b: Column, tolerance=DEFAULT_TOLERANCE) -> Column:
    """|a - b| <= tolerance, a NULL value counting as 0 on either side.

    Both sides are expected to be decimals, so 1.10 - 1.00 is exactly 0.10.
    """
    zero = F.lit(Decimal("0"))
    return F.abs(F.coalesce(a, zero) - F.coalesce(b, zero)) <= as_decimal_literal(tolerance)


def is_empty(c: Column, is_text: bool) -> Column:
    """NULL, or the empty string for text columns."""
    return (c.isNull() | (c == F.lit(""))) if is_text else c.isNull()


def all_of(conditions) -> Column:
    conditions = list(conditions)
    return reduce(lambda x, y: x & y, conditions) if conditions else F.lit(True)


def any_of(conditions) -> Column:
    conditions = list(conditions)
    return reduce(lambda x, y: x | y, conditions) if conditions else F.lit(False)
