"""Scan of wide report submissions for chosen slices."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def read_submissions(
    rows: DataFrame,
    format_code: int | None = None,
    cutoff_date: dt.date | None = None,
    entity_type: int | None = None,
    entity_code: int | None = None,
) -> DataFrame:
    """Rows of one format, cut-off date and entity; an omitted filter keeps all.

    The filters are plain equality predicates, so on a table partitioned by
    these columns Spark prunes partitions, and on Parquet files it pushes them
    into the scan.
    """
    conditions = []
    if format_code is not None:
        conditions.append(F.col("format_code") == F.lit(format_code))
    if cutoff_date is not None:
        conditions.append(F.col("cutoff_date") == F.lit(cutoff_date))
    if entity_type is not None:
        conditions.append(F.col("entity_type") == F.lit(entity_type))
    if entity_code is not None:
        conditions.append(F.col("entity_code") == F.lit(entity_code))
    for c in conditions:
        rows = rows.where(c)
    return rows


def busiest_entity(rows: DataFrame) -> tuple[int, int]:
    """The (entity_type, entity_code) with the most rows; ties go to the smaller pair.

    Only one small row reaches the driver: the aggregate is computed on the
    cluster with a partial (map-side) count.
    """
    top = (
        rows.groupBy("entity_type", "entity_code")
        .count()
        .orderBy(F.desc("count"), "entity_type", "entity_code")
        .first()
    )
    if top is None:
        raise ValueError("no report rows")
    return int(top["entity_type"]), int(top["entity_code"])
