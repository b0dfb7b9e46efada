"""Loading wide report submissions into typed cell facts.

One load takes wide report rows, unpivots them into cells, resolves each
cell through seven effective-dated dimensions, routes the value to its typed
slot, attaches the batch id of the slice's file and stores the facts.

A load replaces exactly the slices it is asked for (format code, cut-off
date, entity type, entity code), and writes each fact once.  Facts are only
ever added, under the number of their load; a small table says which load holds
each slice, and it is written last.  Readers see a slice's latest load, so a
reload replaces a slice without touching its neighbours, a slice that now yields
nothing ends empty, and a load that stopped part way leaves the table as it was.

New files are appended to the batch registry before any fact uses their id, and
every batch gets a Running event before the write and a Successful or Failed
event after it.  Rerunning a load that stopped part way ends with the table a
clean load gives.
"""

from __future__ import annotations

import datetime as dt
import logging
import time
from zoneinfo import ZoneInfo

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from cuadre.operators.batches import (
    DEFAULT_SQLSTATE,
    FILE_KEYS,
    BatchRegistry,
    StatusLog,
    submission_ids,
)
from cuadre.operators.cells import keep_cell, route_typed_values, unpivot_cells
from cuadre.operators.lookups import ROW_IDS, Dimensions, resolve_columns, resolve_rows
from cuadre.operators.parallel import spread
from cuadre.settings import new_run_dir
from cuadre.sources.tables import is_absent

log = logging.getLogger(__name__)

SLICE_KEYS = ("format_code", "cutoff_date", "entity_type", "entity_code")

# Default layout of one load's facts: one partition per report period (format and cut-off date).
# A period holds every entity's slice of that report, so partitions stay large. Where slices
# themselves are large, SLICE_KEYS gives one partition per slice.
PERIOD_KEYS = ("format_code", "cutoff_date")

# Columns of the cell fact table, in order.
FACT_SCHEMA = (
    "format_id bigint, entity_id bigint, column_id bigint, unit_id bigint, line_id bigint, "
    "cutoff_date date, amount_value double, integer_value int, date_value date, text_value string, "
    "batch_id bigint, update_batch_id bigint, severity int, "
    "format_code int, entity_type int, entity_code int"
)
FACT_COLUMNS = [c.split()[0] for c in FACT_SCHEMA.split(", ")]
FACT_TYPES = dict(c.split() for c in FACT_SCHEMA.split(", "))

# Which load holds a slice; the largest number counts.
SLICE_LOADS_SCHEMA = "format_code int, cutoff_date date, entity_type int, entity_code int, load_id bigint"

# Batch id of each slice that a load holds.
SLICE_BATCHES_SCHEMA = "format_code int, cutoff_date date, entity_type int, entity_code int, batch_id bigint"

# Name of the loading process in run-status events.
LOAD_PROCESS = "report_load"

# Severity stamped on every loaded fact.
SEVERITY = 1

# Zone whose wall clock stamps registry rows.
DEFAULT_ZONE = "America/Bogota"


def run_clock(zone: str = DEFAULT_ZONE) -> dt.datetime:
    """Now, as wall-clock time in ``zone``."""
    try:
        return dt.datetime.now(ZoneInfo(zone)).replace(tzinfo=None, microsecond=0)
    except Exception:
        return dt.datetime.now().replace(microsecond=0)


def resolved_cells(rows: DataFrame, dims: Dimensions, batches: DataFrame | None = None) -> DataFrame:
    """Every cell resolved through the dimensions, carrying its row's first column for date decoding.

    Cells without a format version are dropped. With ``batches``, one batch id per slice, cells
    also carry their ``batch_id``. All that a row's cells share is looked up before the row
    is unpivoted, so once for a row and not once for each cell.
    """
    rows, carry = spread(rows), {"row_col1": "col1", **{c: c for c in ROW_IDS}}
    if batches is not None:
        rows = rows.join(batches.select(*SLICE_KEYS, F.col("batch_id").alias("_batch")), list(SLICE_KEYS), "left")
        carry["batch_id"] = "_batch"
    return resolve_columns(unpivot_cells(resolve_rows(rows, dims), carry=carry), dims)


def typed_cells(rows: DataFrame, dims: Dimensions, batches: DataFrame | None = None) -> DataFrame:
    """Resolved cells that yield facts, with their four typed slots."""
    resolved = resolved_cells(rows, dims, batches)
    kept = resolved.where(keep_cell(F.col("value"), F.col("type_name")))
    return route_typed_values(kept, kept=True)


def slice_batches(rows: DataFrame, file_batches: DataFrame) -> DataFrame:
    """Batch id per slice: the id of the file holding the slice's smallest submission id."""
    firsts = submission_ids(rows).select(*SLICE_KEYS, "submission_id")
    return firsts.join(file_batches.select(*FILE_KEYS, "batch_id"), list(FILE_KEYS), "left").select(
        *SLICE_KEYS, "batch_id"
    )


def build_facts(rows: DataFrame, dims: Dimensions, batches: DataFrame) -> DataFrame:
    """Cell facts of the wide rows, with the batch id of each slice.

    ``batches`` holds one batch id per slice.
    """
    return typed_cells(rows, dims, batches).select(
        *[F.col(c).cast("bigint").alias(c) for c in ("format_id", "entity_id", "column_id", "unit_id", "line_id")],
        "cutoff_date",
        "amount_value",
        "integer_value",
        "date_value",
        "text_value",
        F.col("batch_id").cast("bigint").alias("batch_id"),
        F.lit(None).cast("bigint").alias("update_batch_id"),
        F.lit(SEVERITY).cast("int").alias("severity"),
        "format_code",
        "entity_type",
        "entity_code",
    )


def _stored(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """A stored table; empty when nothing was stored yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as e:
        if not is_absent(e):
            raise
        return spark.createDataFrame([], schema)


def slice_loads(spark: SparkSession, path: str) -> DataFrame:
    """The load that holds each slice of the fact table at ``path``."""
    return _stored(spark, f"{path}/slices", SLICE_LOADS_SCHEMA).groupBy(*SLICE_KEYS).agg(F.max("load_id").alias("load_id"))


def read_facts(spark: SparkSession, path: str) -> DataFrame:
    """The fact table at ``path`` in its column order; empty when nothing was stored yet."""
    facts = _stored(spark, f"{path}/facts", f"{FACT_SCHEMA}, load_id bigint")
    return facts.join(slice_loads(spark, path), [*SLICE_KEYS, "load_id"], "left_semi").select(*FACT_COLUMNS)


def replace_slices(spark: SparkSession, facts: DataFrame, path: str, requested: DataFrame, partition_by=None) -> int:
    """Make the requested slices of the fact table hold exactly ``facts``; leave all others. Returns the load's number.

    The number follows the clock but always exceeds the stored ones. It is taken anew by every run,
    so files of a run that failed are never seen. One writer per table is assumed.
    """
    partition_by = list(partition_by or PERIOD_KEYS)
    last = _stored(spark, f"{path}/slices", SLICE_LOADS_SCHEMA).agg(F.max("load_id")).first()[0] or 0
    load_id = max(time.time_ns() // 1000, last + 1)
    number = F.lit(load_id).cast("bigint").alias("load_id")
    facts.select(*FACT_COLUMNS, number).hint("rebalance", *partition_by).write.mode("append").partitionBy(
        "load_id", *partition_by).parquet(f"{path}/facts")
    requested.select(*SLICE_KEYS).distinct().select("*", number).write.mode("append").parquet(f"{path}/slices")
    return load_id


def load_report(
    spark: SparkSession,
    rows: DataFrame,
    dims: Dimensions,
    registry: BatchRegistry,
    facts_path: str,
    status: StatusLog,
    run_time: dt.datetime | None = None,
    also_replace: DataFrame | None = None,
    partition_by=None,
    files: DataFrame | None = None,
) -> int:
    """Load wide rows into the fact table, replacing every slice they hold. Returns the load's number.

    ``also_replace`` names further slices to replace; those without facts in
    ``rows`` end up empty.  ``files`` are the files to register, by default every
    file in ``rows``.  ``partition_by`` is the layout of the facts (see ``PERIOD_KEYS``).
    """
    run_time = run_time or run_clock()
    # The rows are read twice: here for their slices and files, and below for their cells.
    delivered = rows.select(*SLICE_KEYS, "submission_id").distinct().checkpoint(eager=True)
    file_batches = registry.register(files if files is not None else delivered.select(*FILE_KEYS).distinct(), run_time)
    # Stored as a table, so that Spark knows its size and need not move the rows to join it where it is small.
    batches_path = new_run_dir(spark, "slice_batches")
    slice_batches(delivered, file_batches).write.parquet(batches_path)
    batches = spark.read.schema(SLICE_BATCHES_SCHEMA).parquet(batches_path)
    status.record(batches, "Running", LOAD_PROCESS)
    try:
        requested = batches.select(*SLICE_KEYS)
        if also_replace is not None:
            requested = requested.unionByName(also_replace.select(*SLICE_KEYS))
        load_id = replace_slices(spark, build_facts(rows, dims, batches), facts_path, requested, partition_by)
    except PySparkException as e:
        state = e.getSqlState() or DEFAULT_SQLSTATE
        status.record(batches, "Failed", LOAD_PROCESS, state)
        raise
    except Exception:
        status.record(batches, "Failed", LOAD_PROCESS, DEFAULT_SQLSTATE)
        raise
    status.record(batches, "Successful", LOAD_PROCESS)
    return load_id


def requested_slices(requests: DataFrame) -> DataFrame:
    """The slices that load requests name, each once, under the substitute entity type where one is given."""
    entity_type = F.coalesce(F.col("substitute_type"), F.col("entity_type")).alias("entity_type")
    return requests.select("format_code", "cutoff_date", entity_type, "entity_code").distinct()


def load_requested(
    spark: SparkSession,
    rows: DataFrame,
    requests: DataFrame,
    dims: Dimensions,
    registry: BatchRegistry,
    facts_path: str,
    status: StatusLog,
) -> int:
    """Load the slices that requests name and replace exactly those; requested slices without rows end empty.

    The entity type is settled before anything is read, so reading, batch ids and
    replacement all use the substitute type, and the type it stands for is left alone.
    """
    slices = requested_slices(requests).checkpoint(eager=True)
    wanted = rows.join(slices, list(SLICE_KEYS), "left_semi").select(*rows.columns)
    return load_report(spark, wanted, dims, registry, facts_path, status, also_replace=slices)
