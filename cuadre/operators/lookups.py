"""Dimension lookups, including effective-dated ones.

Dimensions are usually small next to the cells. Every lookup is a plain join, so
Spark broadcasts a dimension where its size allows and shuffles otherwise.

Effective-dated lookups match the version valid on the cut-off date, both
bounds inclusive.  A NULL bound never matches, and overlapping versions
give one row each.  An equality key is always part of the condition, so the
range predicate runs as a residual filter of a hash join, never as a
nested-loop join.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cuadre.functions.compare import all_of
from cuadre.sources.tables import read_table

def valid_on(date: Column, valid_from: Column, valid_to: Column) -> Column:
    """Inclusive validity; a NULL bound gives NULL, which never matches."""
    return (valid_from <= date) & (date <= valid_to)


def lookup_effective(
    df: DataFrame,
    dim: DataFrame,
    on: dict[str, str],
    date_col: str,
    valid_from: str,
    valid_to: str,
    how: str = "left",
) -> DataFrame:
    """Join ``dim`` rows whose ``on`` keys equal and whose validity holds ``date_col``.

    ``on`` maps columns of ``df`` to columns of ``dim``; dimension column
    names must not clash with those of ``df``.
    """
    cond = all_of(df[a] == dim[b] for a, b in on.items()) & valid_on(
        df[date_col], dim[valid_from], dim[valid_to]
    )
    return df.join(dim, cond, how)


def lookup(df: DataFrame, dim: DataFrame, on: dict[str, str], how: str = "left") -> DataFrame:
    """Plain equi-join lookup of a surrogate id or attribute."""
    return df.join(dim, all_of(df[a] == dim[b] for a, b in on.items()), how)


# Surrogate ids that all cells of a wide row share.
ROW_IDS = ("format_id", "entity_id", "unit_id", "line_id")


@dataclass
class Dimensions:
    """The seven dimensions of the report model, renamed so they never clash."""

    formats: DataFrame
    entities: DataFrame
    columns: DataFrame
    units: DataFrame
    lines: DataFrame
    unit_columns: DataFrame
    types: DataFrame

    @classmethod
    def from_frames(
        cls,
        format_versions: DataFrame,
        entities: DataFrame,
        format_columns: DataFrame,
        capture_units: DataFrame,
        unit_lines: DataFrame,
        unit_column_types: DataFrame,
        cell_types: DataFrame,
    ) -> "Dimensions":
        """Dimensions from the model's tables, renamed so that they never clash."""

        def dated(df, cols, prefix):
            return df.select(
                *[F.col(c).alias(a) for c, a in cols.items()],
                F.col("valid_from").alias(f"{prefix}_from"),
                F.col("valid_to").alias(f"{prefix}_to"),
            )

        return cls(
            formats=dated(format_versions, {"format_id": "format_id", "format_code": "f_format_code"}, "f"),
            entities=entities.select(
                "entity_id", F.col("entity_type").alias("e_entity_type"), F.col("entity_code").alias("e_entity_code")
            ),
            columns=dated(
                format_columns, {"column_id": "column_id", "format_id": "c_format_id", "column_no": "c_column_no"}, "c"
            ),
            units=dated(capture_units, {"unit_id": "unit_id", "format_id": "u_format_id", "unit_code": "u_unit_code"}, "u"),
            lines=dated(
                unit_lines,
                {"line_id": "line_id", "format_id": "l_format_id", "unit_id": "l_unit_id", "line_code": "l_line_code"},
                "l",
            ),
            unit_columns=dated(
                unit_column_types, {"unit_id": "t_unit_id", "column_id": "t_column_id", "type_id": "type_id"}, "t"
            ),
            types=cell_types.select(F.col("type_id").alias("ct_type_id"), "type_name"),
        )

    @classmethod
    def read(cls, spark: SparkSession, root: str) -> "Dimensions":
        """The seven dimension tables of a warehouse folder."""
        names = (
            "format_versions",
            "entities",
            "format_columns",
            "capture_units",
            "unit_lines",
            "unit_column_types",
            "cell_types",
        )
        return cls.from_frames(*[read_table(spark, root, n) for n in names])


def resolve_format(cells: DataFrame, dims: Dimensions, how: str = "inner") -> DataFrame:
    """Format version valid on each cell's cut-off date; without one the cell is dropped."""
    return lookup_effective(
        cells, dims.formats, {"format_code": "f_format_code"}, "cutoff_date", "f_from", "f_to", how
    )


def resolve_rows(rows: DataFrame, dims: Dimensions) -> DataFrame:
    """Resolve what all cells of a wide row share: its format, entity, unit and line, valid on its cut-off date.

    Rows without a format version are dropped; overlapping versions give one row each. Every
    other miss gives NULL ids for that step and the ones depending on it.
    """
    d = "cutoff_date"
    x = resolve_format(rows, dims)
    x = lookup(x, dims.entities, {"entity_type": "e_entity_type", "entity_code": "e_entity_code"})
    x = lookup_effective(x, dims.units, {"format_id": "u_format_id", "unit_code": "u_unit_code"}, d, "u_from", "u_to")
    x = lookup_effective(
        x, dims.lines, {"format_id": "l_format_id", "unit_id": "l_unit_id", "line_code": "l_line_code"}, d, "l_from", "l_to"
    )
    return x.select(*rows.columns, *ROW_IDS)


def resolve_columns(cells: DataFrame, dims: Dimensions) -> DataFrame:
    """Resolve the column, declared type and type name of cells whose rows are resolved; a miss gives NULL."""
    d = "cutoff_date"
    x = lookup_effective(cells, dims.columns, {"format_id": "c_format_id", "column_no": "c_column_no"}, d, "c_from", "c_to")
    x = lookup_effective(x, dims.unit_columns, {"unit_id": "t_unit_id", "column_id": "t_column_id"}, d, "t_from", "t_to")
    x = lookup(x, dims.types, {"type_id": "ct_type_id"})
    return x.select(*cells.columns, "column_id", "type_id", "type_name")


def with_sibling(cells: DataFrame, wide: DataFrame, row_key: list[str], column: str, alias: str) -> DataFrame:
    """Attach ``column`` of every wide row sharing ``row_key`` with the cell (m x n on repeats)."""
    right = wide.select(*[F.col(k).alias(f"_w_{k}") for k in row_key], F.col(column).alias(alias))
    cond = all_of(cells[k] == right[f"_w_{k}"] for k in row_key)
    return cells.join(right, cond, "left").drop(*[f"_w_{k}" for k in row_key])
