"""Exact order statistics per group, computed with window ranks.

An exact median needs the group's sorted values.  Ranking with a window
function lets Spark sort each group externally, spilling when a group is
large, instead of gathering a group's values into one in-memory buffer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def group_median(df: DataFrame, group: list[str], value: str, name: str = "median") -> DataFrame:
    """Exact median of ``value`` per group: the middle value, or the mean of the middle two."""
    by_group = Window.partitionBy(*group)
    ranked = df.select(
        *group,
        F.col(value).alias("_v"),
        F.row_number().over(by_group.orderBy(value)).alias("_rn"),
        F.count(F.lit(1)).over(by_group).alias("_n"),
    )
    lo = F.floor((F.col("_n") + 1) / 2)
    hi = F.ceil((F.col("_n") + 1) / 2)
    middle = ranked.where((F.col("_rn") == lo) | (F.col("_rn") == hi))
    return middle.groupBy(*group).agg(F.avg("_v").alias(name))
