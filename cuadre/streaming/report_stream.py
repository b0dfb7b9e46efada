"""Report rows loaded continuously as they arrive.

A stream of wide report rows is processed micro-batch by micro-batch with
``foreachBatch``.  Each batch

1. lands its rows in the arrived-rows table, partitioned by cut-off date and
   batch epoch and written with dynamic overwrite, so a batch that is
   replayed after a restart replaces its own landing instead of adding it
   twice;
2. registers the files it delivers (already registered files keep their id);
3. reloads every slice it touches from all rows that have arrived for that
   slice, so late rows and resubmitted files end in the same facts a single
   load of everything gives, whatever the batch boundaries.

The stream's checkpoint lets a
stopped query restart from the last committed batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cuadre.operators.batches import BatchRegistry, StatusLog, files_of
from cuadre.operators.lookups import Dimensions
from cuadre.plans import load as L
from cuadre.sinks.partitions import replace_partitions

SLICE_KEYS = L.SLICE_KEYS


def land_batch(batch: DataFrame, epoch_id: int, arrived_path: str) -> None:
    """Store one micro-batch's rows under its epoch, replacing a replayed landing."""
    replace_partitions(batch.withColumn("epoch", F.lit(epoch_id).cast("bigint")), arrived_path, ["cutoff_date", "epoch"])


def arrived_rows(spark: SparkSession, arrived_path: str, slices: DataFrame) -> DataFrame:
    """All rows that have arrived for the given slices."""
    arrived = spark.read.parquet(arrived_path).drop("epoch")
    return arrived.join(slices, list(SLICE_KEYS), "left_semi")


def load_batch(
    batch: DataFrame,
    epoch_id: int,
    dims: Dimensions,
    registry: BatchRegistry,
    facts_path: str,
    status: StatusLog,
    arrived_path: str,
) -> None:
    """Land one micro-batch and reload every slice it touches."""
    spark = batch.sparkSession
    if batch.isEmpty():
        return
    land_batch(batch, epoch_id, arrived_path)
    touched = batch.select(*SLICE_KEYS).distinct()
    rows = arrived_rows(spark, arrived_path, touched)
    columns = [c for c in batch.columns]
    L.load_report(spark, rows.select(*columns), dims, registry, facts_path, status)


def start_report_load(
    rows: DataFrame,
    dims: Dimensions,
    registry: BatchRegistry,
    facts_path: str,
    status: StatusLog,
    arrived_path: str,
    checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Start loading a stream of wide report rows into the fact table."""
    writer = rows.writeStream.foreachBatch(
        lambda df, epoch: load_batch(df, epoch, dims, registry, facts_path, status, arrived_path)
    ).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def register_batch(batch: DataFrame, epoch_id: int, registry: BatchRegistry, run_time) -> None:
    """Register the files a micro-batch delivers; files seen before keep their id."""
    if not batch.isEmpty():
        registry.register(files_of(batch), run_time)


def start_registry(
    rows: DataFrame,
    registry: BatchRegistry,
    checkpoint: str,
    run_time=None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start registering files as their rows arrive on a stream."""
    run_time = run_time or L.run_clock()
    writer = rows.writeStream.foreachBatch(
        lambda df, epoch: register_batch(df, epoch, registry, run_time)
    ).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
