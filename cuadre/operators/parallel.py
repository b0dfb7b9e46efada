"""Spreading small inputs over the cluster.

A small file is one Parquet row group and so one scan task, however many
cores there are.  Work that multiplies rows after the scan (unpivoting, then
parsing every cell) would then run on a single core.  ``spread`` redistributes
such an input round-robin; inputs that already arrive in enough partitions
are left as they are, so a large scan is never shuffled for this.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """``df`` over at least ``min_partitions`` tasks (default: the cluster's parallelism)."""
    target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    # Asking for partitions runs the shuffles before them, so it is asked of a plan without columns.
    if df.select(F.lit(1).alias("one")).rdd.getNumPartitions() >= target:
        return df
    return df.repartition(target)
