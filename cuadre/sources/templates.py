"""Stored target queries with placeholders.

A check stores the query that produces its target rows.  The query carries
the placeholders ``{formatos}``, ``{informe}``, ``{fecha_corte}`` and
``{operador}``.  Values are never spliced into the SQL text: each placeholder
becomes a named parameter that Spark binds.  Only the comparison operator is
placed in the text, and only after it is checked against a fixed list.
"""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import DataFrame, SparkSession

# Comparison operators a check may be run with.
ALLOWED_OPERATORS = ("=", "<>", "<", "<=", ">", ">=")

_QUOTED = re.compile(r"(?i)(?:\bDATE\s+)?'\{(\w+)\}'")
_BARE = re.compile(r"\{(\w+)\}")


def _literal(value: str):
    value = value.strip()
    return int(value) if re.fullmatch(r"[+-]?\d+", value) else value


def fill_template(
    sql: str,
    formats: str,
    report: str,
    cutoff_date: dt.date,
    operator: str,
) -> tuple[str, dict]:
    """Turn a stored query into SQL text with named parameters and their values."""
    if operator not in ALLOWED_OPERATORS:
        raise ValueError(f"operator {operator!r} is not one of {ALLOWED_OPERATORS}")
    if not isinstance(cutoff_date, dt.date):
        cutoff_date = dt.date.fromisoformat(str(cutoff_date))
    format_values = [_literal(v) for v in formats.split(",") if v.strip()]
    args: dict = {"informe": report, "fecha_corte": cutoff_date}
    format_names = []
    for i, v in enumerate(format_values):
        args[f"formatos_{i}"] = v
        format_names.append(f":formatos_{i}")

    def quoted(m: re.Match) -> str:
        name = m.group(1)
        if name in ("informe", "fecha_corte"):
            return f":{name}"
        return m.group(0)

    def bare(m: re.Match) -> str:
        name = m.group(1)
        if name == "formatos":
            if not format_names:
                raise ValueError("the check lists no formats")
            return ", ".join(format_names)
        if name == "operador":
            return operator
        if name in ("informe", "fecha_corte"):
            return f":{name}"
        raise ValueError(f"placeholder {{{name}}} has no value")

    text = _BARE.sub(bare, _QUOTED.sub(quoted, sql))
    leftover = _BARE.search(text)
    if leftover:
        raise ValueError(f"placeholder {leftover.group(0)} left unfilled")
    used = {n for n in re.findall(r":(\w+)", text)}
    return text, {k: v for k, v in args.items() if k in used}


def run_template(
    spark: SparkSession,
    sql: str,
    formats: str,
    report: str,
    cutoff_date: dt.date,
    operator: str,
) -> DataFrame:
    """Run a stored query with its values bound as named parameters."""
    text, args = fill_template(sql, formats, report, cutoff_date, operator)
    return spark.sql(text, args=args)
