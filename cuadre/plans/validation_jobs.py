"""Reconciliation over several deliveries, and over successive validation dates.

A check may be delivered as CSV files, or by several warehouses.  While a migration is
being corrected, the same checks are run again on each validation date against the data
as it stood then; the stored runs show whether a correction helped and which differences
remain.  The jobs take the session and the warehouse folder, as in ``reconciliation_jobs``.
"""

from __future__ import annotations

import datetime as dt
import logging
from functools import partial
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cuadre.operators.reconcile import STATUSES, TARGET_SUFFIX, Reconciliation
from cuadre.operators.report import as_text
from cuadre.operators.three_way import disagreements
from cuadre.plans import checks
from cuadre.plans.reconciliation_jobs import CHECK_ID, CUTOFF, OPERATOR, VALIDATION, check_catalog, extract_summaries
from cuadre.settings import new_run_dir
from cuadre.sinks.partitions import replace_partitions
from cuadre.sources.extract import Extract, landed_extract, read_extract_text
from cuadre.sources.tables import read_table

log = logging.getLogger(__name__)


# --- deliveries ---------------------------------------------------------------


def run_check_from_csv(
    spark: SparkSession,
    root: str,
    csv_path: str,
    check_id: int = CHECK_ID,
    cutoff: dt.date = CUTOFF,
    operator: str = OPERATOR,
    validation: dt.date = VALIDATION,
    result_path: str | None = None,
) -> DataFrame:
    """Run one check from the CSV files that deliver its extract; return the rows stored.

    A date or measure that cannot be read fails the run, and nothing is stored.
    """
    result_path = result_path or new_run_dir(spark, "check_results")
    source = read_extract_text(spark, csv_path)
    return checks.run_check(spark, check_catalog(spark, root), check_id, source, result_path, cutoff, operator, validation)


def origin_path(base: str, origin: str) -> str:
    """Result table of one origin. Any text gives a valid folder name, and different texts give different ones."""
    return f"{base}/origin={quote(origin, safe='')}"


def run_origins(
    spark: SparkSession,
    catalog: DataFrame,
    check_id: int,
    delivered: DataFrame,
    result_base: str,
    cutoff: dt.date,
    operator: str,
    validation: dt.date,
) -> tuple[dict[str, DataFrame], dict[str, str]]:
    """Run one check for each origin in ``delivered``; return the rows stored per origin, and why others failed.

    Every origin is reconciled alone against the check's whole target and stored in a table
    of its own, so neither a broken delivery nor a rerun touches the others.
    """
    stored, failures = {}, {}
    rows = delivered.where(F.col("check_id") == F.lit(check_id))
    for origin in sorted(extract_summaries(rows, "origin")):
        extract = Extract(rows.where(F.col("origin") == F.lit(origin)))
        try:
            stored[origin] = checks.run_check(
                spark, catalog, check_id, extract, origin_path(result_base, origin), cutoff, operator, validation)
        except Exception as e:  # one broken delivery must not stop the others
            failures[origin] = f"{type(e).__name__}: {e}"
            log.warning("check %s cannot run for %s: %s", check_id, origin, e)
    return stored, failures


def reconcile_all_origins(spark: SparkSession, root: str, check_id: int = CHECK_ID, result_base: str | None = None) -> DataFrame:
    """One check for every origin that delivered it: the rows of all their result tables, with their origin."""
    result_base = result_base or new_run_dir(spark, "origin_results")
    delivered = read_table(spark, root, "legacy_balances").unionByName(read_table(spark, root, "other_origin_balances"))
    stored, failures = run_origins(
        spark, check_catalog(spark, root), check_id, delivered, result_base, CUTOFF, OPERATOR, VALIDATION)
    if not stored:
        raise checks.CheckError(f"check {check_id} ran for no origin: {failures or 'nothing was delivered'}")
    return checks.union_all([rows.select(F.lit(origin).alias("origin"), "*") for origin, rows in stored.items()])


def three_way_reconcile(spark: SparkSession, root: str, origins: tuple[str, str] = ("dw_a", "dw_b")) -> DataFrame:
    """Where two legacy origins and the migrated balances disagree, and which of the three is the odd one out.

    Covers every check that can run for both origins.
    """
    delivered = read_table(spark, root, "legacy_balances").unionByName(read_table(spark, root, "other_origin_balances"))
    catalog, ready = check_catalog(spark, root), {}
    for origin in origins:
        rows = delivered.where(F.col("origin") == F.lit(origin))
        ready[origin], _ = checks.runnable_checks(
            spark, catalog, partial(landed_extract, rows), extract_summaries(rows), CUTOFF, OPERATOR, combine=lambda *sides: sides)
    first, second = ready.values()
    parts = []
    for cid in sorted(first.keys() & second.keys()):
        source, target, measures, tolerance = first[cid]
        found = disagreements(dict(zip(origins, (source, second[cid][0]), strict=True)), target, measures, tolerance=tolerance)
        parts.append(found.select(F.lit(cid).cast("bigint").alias("check_id"), "*"))
    if not parts:
        raise checks.CheckError(f"no check can run for both {origins[0]} and {origins[1]}")
    return checks.union_all(parts)


# --- successive validation dates ----------------------------------------------


def snapshot_runs(spark: SparkSession, root: str):
    """For each validation date, oldest first: the date and the checks that can run, against the data of that date.

    The stored queries of the checks name the migrated table, so its view stands for one date's rows at a time.
    """
    snapshots = read_table(spark, root, "migrated_snapshots")
    legacy = read_table(spark, root, "legacy_balances")
    catalog, summaries = read_table(spark, root, "check_catalog"), extract_summaries(legacy)
    for (day,) in snapshots.select("validation_date").distinct().orderBy("validation_date").collect():
        snapshots.where(F.col("validation_date") == F.lit(day)).drop("validation_date").createOrReplaceTempView("migrated_balances")
        ready, _ = checks.runnable_checks(spark, catalog, lambda cid: landed_extract(legacy, cid), summaries, CUTOFF, OPERATOR)
        yield day, ready


def status_drift(results: DataFrame) -> DataFrame:
    """Rows per check, validation date and status, with the count of the date before and the change since.

    All four statuses are listed for every stored run, with 0 where a status does not occur.
    """
    run = ("check_id", "validation_date")
    counts = results.groupBy(*run).agg(*[F.count_if(F.col("status") == s).alias(s) for s in STATUSES])
    rows = counts.unpivot(list(run), list(STATUSES), "status", "rows")
    before = F.lag("rows").over(Window.partitionBy("check_id", "status").orderBy("validation_date"))
    return rows.withColumn("previous_rows", before).withColumn("change", F.col("rows") - F.col("previous_rows"))


def check_status_drift(spark: SparkSession, root: str, result_path: str | None = None) -> DataFrame:
    """Run every check on each validation date, store the runs side by side and compare their status counts."""
    result_path = result_path or new_run_dir(spark, "check_results")
    for day, ready in snapshot_runs(spark, root):
        if ready:
            checks.store_results(checks.union_all([checks.check_result(rec, day, cid) for cid, rec in ready.items()]), result_path)
    stored = spark.read.schema("status string, validation_date date, check_id bigint").parquet(result_path)
    return status_drift(stored).select("check_id", "validation_date", "status", "rows", "previous_rows", "change")


def differing_items(rec: Reconciliation, check_id: int, validation_date: dt.date) -> DataFrame:
    """The (date, key) items of a reconciliation with a row that is no match.

    An item is named by its source row, or by its target row where there is no source row;
    every source row has a date, so a missing one tells them apart.
    """
    types = {f.name: f.dataType for f in rec.frame.schema.fields}

    def side(suffix: str):
        keys = [F.coalesce(as_text(F.col(k + suffix), types[k + suffix]), F.lit("")) for k in rec.keys[1:]]
        return F.struct(F.col("cutoff_date" + suffix).alias("cutoff_date"), F.concat_ws("|", *keys).alias("key"))

    item = F.when(F.col("cutoff_date").isNotNull(), side("")).otherwise(side(TARGET_SUFFIX))
    return rec.frame.where(F.col("status") != "match").select(item.alias("i")).select("i.*").distinct().select(
        F.lit(validation_date).alias("validation_date"), F.lit(check_id).cast("bigint").alias("check_id"), "cutoff_date", "key")


def difference_lives(items: DataFrame, latest: dt.date) -> DataFrame:
    """First and last date on which each item differs, on how many dates it does, and whether still on ``latest``."""
    return items.groupBy("check_id", "cutoff_date", "key").agg(
        F.min("validation_date").alias("first_open"), F.max("validation_date").alias("last_open"),
        F.countDistinct("validation_date").alias("open_runs"),
    ).withColumn("still_open", F.col("last_open") == F.lit(latest))


def open_differences(spark: SparkSession, root: str, items_path: str | None = None) -> DataFrame:
    """Each difference through the successive runs: when it opened, when it was last seen, and whether it is still open.

    Every run adds its differing items to a table of its own date, so later runs need not repeat earlier ones.
    """
    items_path = items_path or new_run_dir(spark, "open_items")
    schema, latest = "cutoff_date date, key string, validation_date date, check_id bigint", None
    for latest, ready in snapshot_runs(spark, root):
        if ready:
            items = checks.union_all([differing_items(rec, cid, latest) for cid, rec in ready.items()])
            replace_partitions(items, items_path, ["validation_date", "check_id"])
    items = spark.read.schema(schema).parquet(items_path) if latest else spark.createDataFrame([], schema)
    return difference_lives(items, latest)
