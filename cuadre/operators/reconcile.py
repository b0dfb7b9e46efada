"""Reconciliation of a source extract with a target query result.

The two sides have the same columns by position but not necessarily by name.
The first source column and the target column named ``TIE_FECHA`` or
``FECHA_CORTE`` (any case) are the cut-off date.  The columns named in the
check's measure list are compared within a tolerance; every other column is a
key.  Rows are paired by a full outer join on the date and all keys, and every
pairing gets one status, the first that holds:

``match``
    keys equal and every measure within the tolerance (NULL counts as 0);
``missing``
    every non-date target value is NULL (or empty text);
``extra``
    some non-date target value is present where the source one is NULL (or
    empty text);
``mismatch``
    anything else.

The pairing is one join that shuffles each side once on the key columns; hot
keys are measured first and split across tasks (see ``skew``).  NULL keys never
pair unless ``null_safe`` is set, and repeated keys pair every source row with
every target row, as the stored checks expect.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cuadre.functions.compare import (
    DEFAULT_TOLERANCE,
    all_of,
    any_of,
    is_empty,
    within_tolerance,
)
from cuadre.operators.skew import full_join

# Names that mark the cut-off date column of a target query, compared upper-cased.
DATE_NAMES = ("TIE_FECHA", "FECHA_CORTE")

DECIMAL = T.DecimalType(29, 2)
TARGET_SUFFIX = "_tgt"

STATUSES = ("match", "missing", "extra", "mismatch")


def doubles_to_decimal(df: DataFrame, precision: int = 29, scale: int = 2) -> DataFrame:
    """Cast every floating-point column to decimal(precision, scale).

    Spark converts a double through its shortest decimal text and rounds half
    up, so 1.005 becomes 1.01.  Other columns keep their type and position.
    """
    target = T.DecimalType(precision, scale)
    return df.select(
        *[
            F.col(f.name).cast(target).alias(f.name)
            if isinstance(f.dataType, (T.DoubleType, T.FloatType))
            else F.col(f.name)
            for f in df.schema.fields
        ]
    )


# Text that is a date, optionally followed by a time.
DATE_TEXT_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?)?$"


def normalize_cutoff(df: DataFrame, column: str | None = None) -> DataFrame:
    """Cast the cut-off column (default: the first) to date and name it ``cutoff_date``.

    Text that is not a whole date gives null; a plain cast would read ``202401`` as a year.
    """
    column = column or df.columns[0]
    rest = [F.col(c) for c in df.columns if c != column]
    date = F.col(column).try_cast("date")
    if isinstance(df.schema[column].dataType, T.StringType):
        date = F.when(F.col(column).rlike(DATE_TEXT_PATTERN), date)
    return df.select(date.alias("cutoff_date"), *rest)


def find_date_column(df: DataFrame, date_names=DATE_NAMES) -> str:
    """The column whose upper-cased name is a date name, else the first column."""
    wanted = {n.upper() for n in date_names}
    for c in df.columns:
        if c.upper() in wanted:
            return c
    return df.columns[0]


def align_columns(
    df: DataFrame,
    suffix: str = "",
    date_names=DATE_NAMES,
    date_column: str | None = None,
) -> DataFrame:
    """Rename by position: the date column by role, every other ``value_<n>``.

    All columns are renamed in one projection, so input names such as
    ``value_1`` cannot collide with the new names.  Values and types stay.
    """
    date_column = date_column or find_date_column(df, date_names)
    cols = [F.col(date_column).alias(f"cutoff_date{suffix}")]
    n = 0
    for c in df.columns:
        if c == date_column:
            continue
        n += 1
        cols.append(F.col(c).alias(f"value_{n}{suffix}"))
    return df.select(*cols)


def clean_measure_names(measures) -> list[str]:
    """Split a comma list (or take a list), trim, upper-case and drop empty names."""
    if isinstance(measures, str):
        measures = measures.split(",")
    return [m.strip().upper() for m in measures if m and m.strip()]


@dataclass
class Roles:
    """How the columns of two sides line up.

    ``pairs`` holds (source column, target column) for every non-date column in
    order; ``measures`` the source names of the pairs compared with tolerance.
    """

    source_date: str
    target_date: str
    pairs: list[tuple[str, str]]
    measures: list[str]
    unknown: list[str] = field(default_factory=list)

    @property
    def keys(self) -> list[str]:
        return [s for s, _ in self.pairs if s not in self.measures]


def split_roles(
    source: DataFrame,
    target: DataFrame,
    measures,
    date_names=DATE_NAMES,
    strict: bool = True,
) -> Roles:
    """Decide which positions are measures, by the target's column names.

    A measure name that is not a target column raises (or is reported in
    ``unknown`` when ``strict`` is false), as do sides of unequal width.
    """
    names = clean_measure_names(measures)
    source_date = source.columns[0]
    target_date = find_date_column(target, date_names)
    src = [c for c in source.columns if c != source_date]
    tgt = [c for c in target.columns if c != target_date]
    if len(src) != len(tgt):
        raise ValueError(
            f"source has {len(src)} non-date columns, target has {len(tgt)}"
        )
    upper = [c.upper() for c in tgt]
    unknown = [m for m in names if m not in upper]
    if unknown and strict:
        raise ValueError(f"measures {unknown} are not columns of the target")
    measures_src = [s for s, t in zip(src, tgt) if t.upper() in names]
    return Roles(source_date, target_date, list(zip(src, tgt)), measures_src, unknown)


def prepare_sides(source: DataFrame, target: DataFrame, roles: Roles):
    """Give both sides their reconciled names and types.

    Measures and all floating-point columns become decimal(29,2) on both sides;
    target columns take the source name plus ``_tgt``.  A text key facing a
    numeric key is compared as text.
    """
    s_types = dict((f.name, f.dataType) for f in source.schema.fields)
    t_types = dict((f.name, f.dataType) for f in target.schema.fields)

    def typed(c: str, dtype, is_measure: bool) -> Column:
        if is_measure or isinstance(dtype, (T.DoubleType, T.FloatType)):
            return F.col(c).cast(DECIMAL)
        return F.col(c)

    s_cols = [F.col(roles.source_date).cast("date").alias("cutoff_date")]
    t_cols = [F.col(roles.target_date).cast("date").alias("cutoff_date" + TARGET_SUFFIX)]
    names = ["cutoff_date"]
    for s, t in roles.pairs:
        m = s in roles.measures
        s_cols.append(typed(s, s_types[s], m).alias(s))
        t_cols.append(typed(t, t_types[t], m).alias(s + TARGET_SUFFIX))
        names.append(s)
    return source.select(*s_cols), target.select(*t_cols), names


def join_sides(source: DataFrame, target: DataFrame, keys: list[str], null_safe: bool = False) -> DataFrame:
    """Full outer equi-join of a source and its ``_tgt``-suffixed target on ``keys``, safe against hot keys."""
    return full_join(source, target, [(k, k + TARGET_SUFFIX) for k in keys], null_safe)


def key_equality(names: list[str], text_columns: set[str], null_safe: bool) -> Column:
    conds = []
    for k in names:
        a, b = F.col(k), F.col(k + TARGET_SUFFIX)
        if k in text_columns:
            a, b = a.cast("string"), b.cast("string")
        conds.append(a.eqNullSafe(b) if null_safe else a == b)
    return all_of(conds)


def measure_flags(measures: list[str], tolerance=DEFAULT_TOLERANCE) -> dict[str, Column]:
    """One ``<measure>_ok`` flag per measure: within tolerance, NULL as 0."""
    return {
        f"{m}_ok": within_tolerance(F.col(m), F.col(m + TARGET_SUFFIX), tolerance)
        for m in measures
    }


def missing_flag(value_columns: list[str], text_columns: set[str]) -> Column:
    """True when every non-date target value is NULL, or empty for text."""
    return all_of(is_empty(F.col(c + TARGET_SUFFIX), c in text_columns) for c in value_columns)


def extra_flag(value_columns: list[str], text_columns: set[str]) -> Column:
    """True when some non-date target value is present and its source value is not."""
    return any_of(
        F.col(c + TARGET_SUFFIX).isNotNull() & is_empty(F.col(c), c in text_columns)
        for c in value_columns
    )


@dataclass
class Reconciliation:
    """A reconciled pairing table and the roles of its columns."""

    frame: DataFrame
    columns: list[str]
    measures: list[str]
    keys: list[str]
    text_columns: set[str]

    @property
    def value_columns(self) -> list[str]:
        return self.columns[1:]

    @property
    def pair_columns(self) -> list[str]:
        return self.columns + [c + TARGET_SUFFIX for c in self.columns]


def pair_sides(
    source: DataFrame,
    target: DataFrame,
    measures,
    null_safe: bool = False,
    roles: Roles | None = None,
    markers: bool = False,
) -> Reconciliation:
    """Type, align and fully outer join two sides; no status yet.

    With ``markers`` each side carries a constant ``_source_row`` /
    ``_target_row`` column, NULL exactly where that side did not join.
    """
    roles = roles or split_roles(source, target, measures)
    s, t, names = prepare_sides(source, target, roles)
    text = {
        f.name
        for f in s.schema.fields
        if isinstance(f.dataType, T.StringType)
    } | {
        f.name[: -len(TARGET_SUFFIX)]
        for f in t.schema.fields
        if isinstance(f.dataType, T.StringType)
    }
    keys = ["cutoff_date"] + roles.keys
    extra_cols = []
    if markers:
        s = s.withColumn("_source_row", F.lit(True))
        t = t.withColumn("_target_row", F.lit(True))
        extra_cols = ["_source_row", "_target_row"]
    joined = join_sides(s, t, keys, null_safe)
    cols = names + [n + TARGET_SUFFIX for n in names] + extra_cols
    return Reconciliation(joined.select(*cols), names, roles.measures, keys, text)


def status_column(
    rec: Reconciliation,
    tolerance=DEFAULT_TOLERANCE,
    null_safe: bool = False,
    rule: str = "values",
) -> Column:
    """The status expression, first rule that holds.

    ``rule="values"`` decides missing and extra from the values, as stored
    checks always have; ``rule="presence"`` decides them from whether a side
    joined at all (the pairing must carry side markers).
    """
    matched = key_equality(rec.keys, rec.text_columns, null_safe) & all_of(
        measure_flags(rec.measures, tolerance).values()
    )
    if rule == "values":
        missing = missing_flag(rec.value_columns, rec.text_columns)
        extra = extra_flag(rec.value_columns, rec.text_columns)
    elif rule == "presence":
        missing = F.col("_target_row").isNull()
        extra = F.col("_source_row").isNull()
    else:
        raise ValueError(f"unknown rule {rule!r}")
    return (
        F.when(matched, F.lit("match"))
        .when(missing, F.lit("missing"))
        .when(extra, F.lit("extra"))
        .otherwise(F.lit("mismatch"))
    )


def reconcile(
    source: DataFrame,
    target: DataFrame,
    measures,
    tolerance=DEFAULT_TOLERANCE,
    null_safe: bool = False,
    rule: str = "values",
) -> Reconciliation:
    """Pair and classify: one row per joined pair with both sides and ``status``."""
    rec = pair_sides(source, target, measures, null_safe, markers=(rule == "presence"))
    status = status_column(rec, tolerance, null_safe, rule)
    frame = rec.frame.select(*rec.pair_columns, status.alias("status"))
    return Reconciliation(frame, rec.columns, rec.measures, rec.keys, rec.text_columns)
