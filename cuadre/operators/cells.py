"""Wide report rows to typed cells.

A wide report row carries its identifying columns and up to twelve captured
columns ``col1`` … ``col12`` holding text.  Unpivoting turns every non-NULL
captured value into one cell; Spark plans it as a ``Generate`` with no
shuffle.  Each cell then gets its value routed to the slot its declared type
names: an amount, an integer, a packed date or a text.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cuadre.functions.numbers import decode_packed_date, is_number, to_number, truncate_to_int

# Captured columns are named col<n>, any case.
WIDE_COLUMN_PATTERN = r"^col(\d+)$"

# Identifying columns a cell keeps from its wide row.
CELL_ID_COLUMNS = (
    "seq",
    "submission_id",
    "format_code",
    "cutoff_date",
    "entity_type",
    "entity_code",
    "unit_code",
    "line_code",
)

# Cell type names of the type dimension, one per value slot, plus the
# percentage type, which has no slot of its own.
AMOUNT, INTEGER, DATE, TEXT, PERCENT = "VALOR", "NUMERO", "FECHA", "DESCRIPCION", "PORCENTAJE"

# Longest text a text slot keeps, in characters.
TEXT_SLOT_LENGTH = 250


def wide_columns(df: DataFrame, pattern: str = WIDE_COLUMN_PATTERN) -> list[tuple[int, str]]:
    """(column number, column name) of the captured columns, in number order."""
    found = []
    for c in df.columns:
        m = re.match(pattern, c, flags=re.IGNORECASE)
        if m:
            found.append((int(m.group(1)), c))
    return sorted(found)


def cast_wide_columns(df: DataFrame, pattern: str = WIDE_COLUMN_PATTERN) -> DataFrame:
    """Captured columns as doubles (NULL unless a decimal number); others unchanged."""
    captured = {name for _, name in wide_columns(df, pattern)}
    return df.select(
        *[to_number(F.col(c)).alias(c) if c in captured else F.col(c) for c in df.columns]
    )


def unpivot_cells(
    df: DataFrame,
    ids=CELL_ID_COLUMNS,
    pattern: str = WIDE_COLUMN_PATTERN,
    carry: dict[str, str] | None = None,
) -> DataFrame:
    """One cell per non-NULL captured value: the row's ids, ``column_no`` and ``value``.

    Text is kept exactly (blanks, case, empty strings); NULL values are
    dropped and zeros kept.  ``carry`` adds row columns under new names, e.g.
    ``{"row_col1": "col1"}`` so that a cell can read a sibling value of its
    own row without a self-join.
    """
    cols = wide_columns(df, pattern)
    carry = carry or {}
    pairs = ", ".join(f"{n}, `{name}`" for n, name in cols)
    stacked = df.selectExpr(
        *[f"`{c}`" for c in ids],
        *[f"`{src}` AS `{alias}`" for alias, src in carry.items()],
        f"stack({len(cols)}, {pairs}) AS (column_no, value)",
    )
    return stacked.where(F.col("value").isNotNull()).select(
        *ids, F.col("column_no").cast("int").alias("column_no"), "value", *carry.keys()
    )


def keep_cell(value: Column, type_name: Column) -> Column:
    """Whether a cell yields a fact: a decimal number, or any text declared as text."""
    return is_number(value) | F.coalesce(type_name == F.lit(TEXT), F.lit(False))


def typed_slots(value: Column, number: Column, type_name: Column, date_source: Column) -> dict[str, Column]:
    """The four value slots; at most one is set, by the declared type name.

    ``number`` is the value as a number (see ``to_number``).

    Amounts are doubles; integers are truncated toward zero and NULL outside
    the int range; a date cell whose value truncates to 0 has no date, else
    its date is ``date_source`` read as a packed ``ddMMyyyy`` number; text
    keeps its first 250 characters.  Any other type sets no slot.
    """
    return {
        "amount_value": F.when(type_name == F.lit(AMOUNT), number),
        "integer_value": F.when(type_name == F.lit(INTEGER), truncate_to_int(number)),
        # A number truncates to 0 when it lies between -1 and 1.
        "date_value": F.when(
            (type_name == F.lit(DATE)) & (F.abs(number) >= F.lit(1)), decode_packed_date(date_source)
        ),
        "text_value": F.when(type_name == F.lit(TEXT), F.substring(value, 1, TEXT_SLOT_LENGTH)),
    }


def route_typed_values(
    cells: DataFrame,
    type_col: str = "type_name",
    value_col: str = "value",
    date_col: str = "row_col1",
    kept: bool = False,
) -> DataFrame:
    """Add the four typed slots to resolved cells.

    Each value is parsed once, in a column of its own that the slots refer to. With ``kept``, all
    cells have passed ``keep_cell``: they are numbers or declared as text, so their form is not checked again.
    """
    value, declared = F.col(value_col), F.col(type_col)
    number = F.when(~declared.eqNullSafe(F.lit(TEXT)), F.trim(value).try_cast("double")) if kept else to_number(value)
    parsed = cells.withColumn("_number", number)
    slots = typed_slots(value, F.col("_number"), declared, F.col(date_col))
    return parsed.withColumns(slots).drop("_number")
