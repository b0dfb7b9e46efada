"""Turning a reconciliation into the stored, reviewable result."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cuadre.operators.reconcile import TARGET_SUFFIX, Reconciliation


def as_text(c: Column, dtype: T.DataType) -> Column:
    """Render a typed value as text: dates ``yyyy-MM-dd``, decimals with their scale."""
    if isinstance(dtype, T.StringType):
        return c
    if isinstance(dtype, T.DateType):
        return F.date_format(c, "yyyy-MM-dd")
    return c.cast("string")


def render_report(rec: Reconciliation) -> DataFrame:
    """Interleave source and target values as text, NULL shown as ``''``.

    ``cutoff_date`` is the source date, else the target date; ``cutoff_date_tgt``
    is the target date as text.  The n-th non-date column of each side becomes
    ``value_<n>`` / ``value_<n>_tgt``.  The status is kept.
    """
    types = dict((f.name, f.dataType) for f in rec.frame.schema.fields)
    cols = [
        F.coalesce(F.col("cutoff_date"), F.col("cutoff_date" + TARGET_SUFFIX)).alias("cutoff_date"),
        F.coalesce(F.date_format(F.col("cutoff_date" + TARGET_SUFFIX), "yyyy-MM-dd"), F.lit("")).alias(
            "cutoff_date" + TARGET_SUFFIX
        ),
    ]
    for n, c in enumerate(rec.value_columns, 1):
        t = c + TARGET_SUFFIX
        cols.append(F.coalesce(as_text(F.col(c), types[c]), F.lit("")).alias(f"value_{n}"))
        cols.append(F.coalesce(as_text(F.col(t), types[t]), F.lit("")).alias(f"value_{n}{TARGET_SUFFIX}"))
    cols.append(F.col("status"))
    return rec.frame.select(*cols)


def backfill_extra(result: DataFrame, columns=("value_2",)) -> DataFrame:
    """On ``extra`` rows copy each listed target value into its source column.

    Columns absent from the result are skipped, so narrow checks pass through.
    """
    present = [c for c in columns if c in result.columns and c + TARGET_SUFFIX in result.columns]
    replaced = {
        c: F.when(F.col("status") == F.lit("extra"), F.col(c + TARGET_SUFFIX)).otherwise(F.col(c))
        for c in present
    }
    return result.withColumns(replaced) if replaced else result


def stamp(df: DataFrame, **values) -> DataFrame:
    """Add run constants as typed literal columns, e.g. ``validation_date=date(...)``.

    A value may be a ``(value, type)`` pair to fix its type.
    """
    cols = {}
    for name, v in values.items():
        if isinstance(v, tuple):
            value, dtype = v
            cols[name] = F.lit(value).cast(dtype)
        else:
            cols[name] = F.lit(v)
    return df.withColumns(cols)


def filter_slice(df: DataFrame, **equals) -> DataFrame:
    """Keep rows whose columns equal the given values."""
    for name, v in equals.items():
        df = df.where(F.col(name) == F.lit(v))
    return df


def cutoff_dates(result: DataFrame, column: str = "cutoff_date") -> DataFrame:
    """The distinct non-NULL cut-off dates of a result; raises when there are none.

    The emptiness check reads at most one row.
    """
    dates = result.select(column).where(F.col(column).isNotNull()).distinct()
    if dates.isEmpty():
        raise ValueError("the result holds no cut-off dates")
    return dates
