"""Parsing of captured text into numbers and packed dates.

Report cells and legacy extract fields arrive as text.  A value counts as a
number only when, after trimming blanks, it is an optional sign, digits, an
optional fraction and an optional exponent.  Locale forms such as ``1.234,56``,
placeholders such as ``nan`` or ``N/A`` and empty text are not numbers.  The
check runs before any cast so that Spark's permissive string-to-double cast
(which accepts ``NaN``, ``Infinity`` or a ``d`` suffix) never decides it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Decimal number after trimming: sign, digits, optional fraction and exponent.
NUMBER_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$"

INT_MIN = -2147483648
INT_MAX = 2147483647

# Largest packed ddMMyyyy value: eight digits.
PACKED_DATE_MAX = 99999999


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_number(text: Column | str) -> Column:
    """True when the trimmed text is a decimal number; NULL text gives false."""
    return F.coalesce(F.trim(_col(text)).rlike(NUMBER_PATTERN), F.lit(False))


def to_number(text: Column | str) -> Column:
    """The text as a double when it is a decimal number, else NULL."""
    t = F.trim(_col(text))
    return F.when(t.rlike(NUMBER_PATTERN), t.try_cast("double"))


def truncate_to_int(number: Column | str) -> Column:
    """Truncate a double toward zero; NULL outside the int range."""
    n = _col(number)
    whole = F.when(n >= 0, F.floor(n)).otherwise(F.ceil(n))
    return F.when((whole >= INT_MIN) & (whole <= INT_MAX), whole.cast("int"))


def decode_packed_date(text: Column | str) -> Column:
    """Read a ``ddMMyyyy`` number whose leading zero may be lost as a date.

    The text must be a decimal number; it is truncated toward zero.  Zero,
    negative values and values of more than eight digits give NULL, as does a
    day, month or year combination that is not a calendar date.
    """
    # Values below 1 give no date, so rounding down truncates all that count.
    n = to_number(text)
    digits = F.lpad(F.floor(n).cast("string"), 8, "0")
    return F.when((n >= 1) & (n < PACKED_DATE_MAX + 1), F.try_to_date(digits, "ddMMyyyy"))
