"""Batch ids for delivered files, and the run-status log of each batch.

A delivered file is one (cut-off date, entity type, entity code, submission
id); all formats of a file share its batch.  A file already in the registry
under the loader's process keeps its smallest registered id.  New files get
ids after the registry's largest, numbered in key order without gaps.

Numbering runs distributed: new files are range-partitioned by key, numbered
inside each partition, and offset by the sizes of the partitions before
them.  Only one row per partition reaches a single task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from cuadre.sources.tables import is_absent

FILE_KEYS = ("cutoff_date", "entity_type", "entity_code", "submission_id")
SLICE_KEYS = ("format_code", "cutoff_date", "entity_type", "entity_code")

# The loader's registry process: number and exact name.
PROCESS_NO = 8
PROCESS = "VINTAGE_LOAD"

REGISTRY_SCHEMA = (
    "batch_id bigint, process_no int, process string, cutoff_date date, "
    "entity_type int, entity_code int, submission_id string, executed_at timestamp_ntz"
)

STATUS_SCHEMA = (
    "batch_id bigint, process string, status string, sqlstate string, "
    "event_seq bigint, recorded_at timestamp_ntz"
)

# Status precedence when two events of a batch share a sequence number.
STATUS_RANK = {"Running": 1, "Successful": 2, "Failed": 3}

# SQLSTATE recorded for a failure that carries none.
DEFAULT_SQLSTATE = "HY000"


def files_of(rows: DataFrame) -> DataFrame:
    """Distinct delivered files of the wide rows."""
    return rows.select(*FILE_KEYS).distinct()


def submission_ids(rows: DataFrame, slice_cols=SLICE_KEYS) -> DataFrame:
    """Per slice: its smallest submission id and how many distinct ones it holds."""
    return rows.groupBy(*slice_cols).agg(
        F.min("submission_id").alias("submission_id"),
        F.countDistinct("submission_id").alias("submissions"),
    )


def dense_sequence(df: DataFrame, order_cols, start: int, name: str = "seq_no", partitions: int | None = None) -> DataFrame:
    """Number rows ``start``, ``start + 1``, … in ``order_cols`` order, without gaps.

    Rows are range-partitioned on the order columns and numbered within their
    partition; each partition is offset by the row counts of the partitions
    before it.  The offsets table has one row per partition and is broadcast.
    """
    order_cols = list(order_cols)
    if partitions is None:
        partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(partitions, *order_cols).withColumn("_part", F.spark_partition_id())
    # Fix the partition assignment once, so both uses below see the same rows.
    ranged = ranged.checkpoint(eager=True)
    local = ranged.withColumn(
        "_local", F.row_number().over(Window.partitionBy("_part").orderBy(*order_cols))
    )
    sizes = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.withColumn(
        "_offset",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ),
    ).select("_part", "_offset")
    return (
        local.join(F.broadcast(offsets), "_part")
        .withColumn(name, F.lit(start) + F.col("_offset") + F.col("_local") - F.lit(1))
        .drop("_part", "_local", "_offset")
    )


def registered_batches(registry: DataFrame, process_no: int = PROCESS_NO, process: str = PROCESS) -> DataFrame:
    """Smallest registered batch id per file under the exact process name."""
    return (
        registry.where((F.col("process_no") == F.lit(process_no)) & (F.col("process") == F.lit(process)))
        .groupBy(*FILE_KEYS)
        .agg(F.min("batch_id").alias("batch_id"))
    )


def assign_batch_ids(files: DataFrame, registry: DataFrame) -> DataFrame:
    """Get or create a batch id per file: registered files keep theirs, new ones follow the largest.

    Returns the file keys, ``batch_id`` and ``is_new``.  The registry's largest
    id is the only scalar brought to the driver.
    """
    known = registered_batches(registry)
    joined = files.join(known, list(FILE_KEYS), "left")
    old = joined.where(F.col("batch_id").isNotNull()).withColumn("is_new", F.lit(False))
    new = joined.where(F.col("batch_id").isNull()).drop("batch_id")
    top = registry.agg(F.max("batch_id")).first()[0] or 0
    numbered = dense_sequence(new, FILE_KEYS, int(top) + 1, "batch_id").withColumn("is_new", F.lit(True))
    cols = [*FILE_KEYS, "batch_id", "is_new"]
    return old.select(*cols).unionByName(numbered.select(*cols))


def registry_rows(assigned: DataFrame, executed_at: dt.datetime, process_no: int = PROCESS_NO, process: str = PROCESS) -> DataFrame:
    """Registry rows for the new files of an assignment."""
    return assigned.where(F.col("is_new")).select(
        F.col("batch_id").cast("bigint"),
        F.lit(process_no).cast("int").alias("process_no"),
        F.lit(process).alias("process"),
        *FILE_KEYS,
        F.lit(executed_at).cast("timestamp_ntz").alias("executed_at"),
    )


class BatchRegistry:
    """The batch registry: rows already registered plus the rows this store appends.

    ``seed`` names an existing registry table to start from (read-only);
    appended rows go to ``path``.  With no seed, ``path`` is the registry.
    """

    def __init__(self, spark: SparkSession, path: str, seed: str | None = None):
        self.spark, self.path, self.seed = spark, path, seed

    def _appended(self) -> DataFrame | None:
        try:
            return self.spark.read.schema(REGISTRY_SCHEMA).parquet(self.path)
        except AnalysisException as e:
            if not is_absent(e):
                raise
            return None

    def read(self) -> DataFrame:
        parts = []
        if self.seed:
            parts.append(self.spark.read.parquet(self.seed).select(*[c.split()[0] for c in REGISTRY_SCHEMA.split(", ")]))
        extra = self._appended()
        if extra is not None:
            parts.append(extra)
        if not parts:
            return self.spark.createDataFrame([], REGISTRY_SCHEMA)
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    def append(self, rows: DataFrame) -> None:
        rows.write.mode("append").parquet(self.path)

    def register(self, files: DataFrame, executed_at: dt.datetime) -> DataFrame:
        """Assign ids to ``files``, append the new ones, and return the ids as now registered.

        The assignment is written before it is used, then read back from the
        registry, so a recomputed plan can never give a file a second id.
        """
        assigned = assign_batch_ids(files, self.read()).checkpoint(eager=True)
        new = registry_rows(assigned, executed_at)
        if not new.isEmpty():
            self.append(new)
        known = registered_batches(self.read())
        return files.join(known, list(FILE_KEYS), "left").join(
            assigned.select(*FILE_KEYS, "is_new"), list(FILE_KEYS), "left"
        )


class StatusLog:
    """Append-only run-status events per batch."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path

    def record(self, batches: DataFrame, status: str, process: str, sqlstate: str | None = None) -> None:
        now = dt.datetime.now()
        seq = int(now.timestamp() * 1_000_000)
        batches.select("batch_id").distinct().select(
            F.col("batch_id").cast("bigint"),
            F.lit(process).alias("process"),
            F.lit(status).alias("status"),
            F.lit(sqlstate).cast("string").alias("sqlstate"),
            F.lit(seq).cast("bigint").alias("event_seq"),
            F.lit(now).cast("timestamp_ntz").alias("recorded_at"),
        ).write.mode("append").parquet(self.path)

    def read(self) -> DataFrame:
        try:
            return self.spark.read.schema(STATUS_SCHEMA).parquet(self.path)
        except AnalysisException as e:
            if not is_absent(e):
                raise
            return self.spark.createDataFrame([], STATUS_SCHEMA)


def batch_status(events: DataFrame) -> DataFrame:
    """Current status per batch: the event with the greatest sequence wins.

    On a tie Failed beats Successful beats Running.  A Failed status without
    an SQLSTATE reports the default one.
    """
    rank = F.coalesce(
        *[F.when(F.col("status") == F.lit(s), F.lit(r)) for s, r in STATUS_RANK.items()], F.lit(0)
    )
    chosen = events.groupBy("batch_id").agg(
        F.max_by(F.struct("status", "sqlstate"), F.struct(F.col("event_seq"), rank)).alias("c"),
        F.count(F.lit(1)).alias("events"),
    )
    status = F.col("c.status")
    sqlstate = F.when(
        (status == F.lit("Failed")) & F.col("c.sqlstate").isNull(), F.lit(DEFAULT_SQLSTATE)
    ).otherwise(F.col("c.sqlstate"))
    return chosen.select("batch_id", status.alias("status"), sqlstate.alias("sqlstate"), "events")
