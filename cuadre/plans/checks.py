"""Catalogued reconciliation checks, from extract to stored result.

A check lives in the catalog as a target query template, the formats and
report it is run for and the list of measure columns.  Running it reads the
check's legacy extract, runs the filled template against the migrated tables,
reconciles the two, renders the result as text, stamps the validation date
and check id and stores it partitioned by validation date, cut-off date and
check id.  A rerun replaces exactly the partitions it produces.

Only catalog rows and small counts reach the driver; the reconciliation
itself is one lazy plan executed once, by the write.
"""

from __future__ import annotations

import datetime as dt
import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from cuadre.functions.compare import DEFAULT_TOLERANCE
from cuadre.operators.reconcile import (
    STATUSES,
    Reconciliation,
    clean_measure_names,
    reconcile,
    split_roles,
)
from cuadre.operators.report import backfill_extra, render_report, stamp
from cuadre.sinks.partitions import observed_metrics, replace_partitions
from cuadre.sources.extract import Extract
from cuadre.sources.templates import run_template

log = logging.getLogger(__name__)

# Partition layout of the stored result table.
RESULT_PARTITIONS = ("validation_date", "cutoff_date", "check_id")


def check_definitions(catalog: DataFrame) -> DataFrame:
    """One definition per check id, with a clean measure list.

    ``measures`` is split on commas, trimmed, upper-cased and stripped of
    empty names, in catalog order; ``formats`` loses its blanks.  An id with
    more than one catalog row is ``repeated`` and gets no definition.
    """
    names = F.filter(
        F.transform(F.split(F.col("measures"), ","), lambda m: F.upper(F.trim(m))),
        lambda m: m != F.lit(""),
    )
    grouped = catalog.groupBy("check_id").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.first("target_sql").alias("target_sql"),
        F.first(F.regexp_replace("formats", r"\s+", "")).alias("formats"),
        F.first("report").alias("report"),
        F.first(names).alias("measures"),
    )
    repeated = F.col("_rows") > 1
    return grouped.select(
        "check_id",
        repeated.alias("repeated"),
        *[F.when(~repeated, F.col(c)).alias(c) for c in ("target_sql", "formats", "report", "measures")],
    )


@dataclass
class CheckDefinition:
    check_id: int
    target_sql: str
    formats: str
    report: str
    measures: list[str]


class CheckError(ValueError):
    """A check that cannot run, with the reason."""


def lookup_check(catalog: DataFrame, check_id: int) -> CheckDefinition:
    """Fetch one check; a missing or repeated id raises ``CheckError``."""
    rows = catalog.where(F.col("check_id") == F.lit(check_id)).limit(2).collect()
    if not rows:
        raise CheckError(f"check {check_id} is not in the catalog")
    if len(rows) > 1:
        raise CheckError(f"check {check_id} appears more than once in the catalog")
    r = rows[0]
    return CheckDefinition(
        int(r["check_id"]),
        r["target_sql"],
        "".join(r["formats"].split()),
        r["report"],
        clean_measure_names(r["measures"]),
    )


def check_target(
    spark: SparkSession, definition: CheckDefinition, cutoff_date: dt.date, operator: str
) -> DataFrame:
    """The check's target rows: its stored query with bound values."""
    return run_template(
        spark, definition.target_sql, definition.formats, definition.report, cutoff_date, operator
    )


def required_fields(source: DataFrame, target: DataFrame, definition: CheckDefinition) -> list[str]:
    """The source's measures, which must be readable; a measure unknown to the target raises ``CheckError``."""
    roles = split_roles(source, target, definition.measures, strict=False)
    if roles.unknown:
        raise CheckError(
            f"check {definition.check_id}: measures {roles.unknown} are not columns of its target"
        )
    return roles.measures


def reconcile_check(
    spark: SparkSession,
    definition: CheckDefinition,
    source: DataFrame | Extract,
    cutoff_date: dt.date,
    operator: str,
    tolerance=DEFAULT_TOLERANCE,
) -> Reconciliation:
    """Reconcile a check's extract with its target query.

    An ``Extract`` must be readable: a date or measure that does not parse fails the
    job that uses the result.  A typed table is taken as it is.
    """
    target = check_target(spark, definition, cutoff_date, operator)
    if isinstance(source, Extract):
        measures = required_fields(source.typed(), target, definition)
        source = source.typed(required=[source.text_date, *measures])
    else:
        required_fields(source, target, definition)
    return reconcile(source, target, definition.measures, tolerance)


def check_result(rec: Reconciliation, validation_date: dt.date, check_id: int) -> DataFrame:
    """The stored form of a reconciliation: rendered, back-filled and stamped."""
    rendered = backfill_extra(render_report(rec), ["value_2"])
    return stamp(
        rendered,
        validation_date=(validation_date, "date"),
        check_id=(check_id, "bigint"),
    )


def guard_dates(result: DataFrame) -> DataFrame:
    """Fail the job on a row without a cut-off date, which has no partition."""
    return result.withColumn(
        "cutoff_date",
        F.when(
            F.col("cutoff_date").isNull(),
            F.raise_error(F.lit("a result row has no cut-off date")).cast("date"),
        ).otherwise(F.col("cutoff_date")),
    )


def store_results(result: DataFrame, path: str) -> list[tuple]:
    """Write results by (validation date, cut-off date, check id); return the partitions written.

    One pass: the partition list and the row count are observed while writing,
    so the reconciliation runs once.  An empty result raises.
    """
    obs = Observation("stored")
    observed = guard_dates(result).observe(
        obs,
        F.count(F.lit(1)).alias("rows"),
        F.collect_set(F.struct(*[F.col(c) for c in RESULT_PARTITIONS])).alias("partitions"),
    )
    replace_partitions(observed, path, RESULT_PARTITIONS)
    metrics = observed_metrics(obs, result)
    if not metrics.get("rows"):
        raise ValueError("the check produced no rows; nothing was stored")
    return sorted(tuple(p) for p in metrics["partitions"])


def read_results(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """The stored result table with its partition columns typed and last.

    Checks of different widths share the table, so without ``schema`` the
    file schemas are merged; a reader that knows what it wrote passes it and
    skips that pass over the file footers.
    """
    if schema is not None:
        df = spark.read.schema(schema).parquet(path)
    else:
        df = spark.read.option("mergeSchema", "true").parquet(path)
    value_cols = [c for c in df.columns if c not in RESULT_PARTITIONS and c not in ("cutoff_date",)]
    return df.select(
        F.col("cutoff_date").cast("date").alias("cutoff_date"),
        *value_cols,
        F.col("validation_date").cast("date").alias("validation_date"),
        F.col("check_id").cast("bigint").alias("check_id"),
    )


def written_rows(spark: SparkSession, path: str, partitions: list[tuple], schema=None) -> DataFrame:
    """The stored rows of exactly the given (validation date, cut-off date, check id) partitions.

    The few validation dates and check ids are plain filters, so the scan lists
    and reads only their folders.
    """
    stored = read_results(spark, path, schema)
    wanted = spark.createDataFrame(
        [tuple(p) for p in partitions], "validation_date date, cutoff_date date, check_id bigint"
    )
    stored = stored.where(
        F.col("validation_date").isin(sorted({p[0] for p in partitions})) & F.col("check_id").isin(sorted({p[2] for p in partitions}))
    )
    return stored.join(wanted, list(RESULT_PARTITIONS), "left_semi").select(*stored.columns)


def run_check(
    spark: SparkSession,
    catalog: DataFrame,
    check_id: int,
    source: DataFrame | Extract,
    result_path: str,
    cutoff_date: dt.date,
    operator: str,
    validation_date: dt.date,
    tolerance=DEFAULT_TOLERANCE,
) -> DataFrame:
    """Run one check end to end and return the rows it stored."""
    definition = lookup_check(catalog, check_id)
    rec = reconcile_check(spark, definition, source, cutoff_date, operator, tolerance)
    result = check_result(rec, validation_date, check_id)
    partitions = store_results(result, result_path)
    return written_rows(spark, result_path, partitions, result.schema)


def runnable_checks(
    spark: SparkSession,
    catalog: DataFrame,
    extracts,
    summaries: dict[int, tuple[int, list[str]]],
    cutoff_date: dt.date,
    operator: str,
    tolerance=DEFAULT_TOLERANCE,
    combine=reconcile,
) -> tuple[dict[int, Reconciliation], dict[int, str]]:
    """Every check of the catalog that can run, reconciled (not yet executed), and why the others cannot.

    ``combine`` says what is made of a check's typed extract, target, measures and the tolerance, if not a reconciliation.

    ``extracts`` gives the extract of a check id; ``summaries`` holds its number of rows and its unreadable
    columns.  A check cannot run when its id repeats, a measure is not a target column, its extract is empty,
    or one of its dates or measures cannot be read.
    """
    ready: dict[int, Reconciliation] = {}
    failures: dict[int, str] = {}
    for row in sorted(check_definitions(catalog).collect(), key=lambda r: r["check_id"]):
        cid = int(row["check_id"])
        rows, unreadable = summaries.get(cid, (0, []))
        try:
            if row["repeated"]:
                raise CheckError(f"check {cid} appears more than once in the catalog")
            if not rows:
                raise CheckError(f"check {cid} has no extract rows")
            definition = CheckDefinition(cid, row["target_sql"], row["formats"], row["report"], list(row["measures"]))
            extract = extracts(cid)
            typed = extract.typed()
            target = check_target(spark, definition, cutoff_date, operator)
            broken = {extract.text_date, *required_fields(typed, target, definition)} & set(unreadable)
            if broken:
                raise CheckError(f"check {cid} has unreadable values in {sorted(broken)}")
            ready[cid] = combine(typed, target, definition.measures, tolerance)
        except Exception as e:  # a broken check must not stop the others
            failures[cid] = f"{type(e).__name__}: {e}"
            log.warning("check %s cannot run: %s", cid, e)
    return ready, failures


def union_all(frames: list[DataFrame]) -> DataFrame:
    """Results of several checks as one table; checks of fewer columns leave the rest NULL."""
    combined = frames[0]
    for f in frames[1:]:
        combined = combined.unionByName(f, allowMissingColumns=True)
    return combined


def run_all_checks(
    spark: SparkSession,
    catalog: DataFrame,
    extracts,
    summaries: dict[int, tuple[int, list[str]]],
    result_path: str,
    cutoff_date: dt.date,
    operator: str,
    validation_date: dt.date,
    tolerance=DEFAULT_TOLERANCE,
) -> tuple[DataFrame, dict[int, str]]:
    """Run every catalogued check; return per-check outcome counts and failure reasons.

    A check that cannot run (see ``runnable_checks``) is recorded and the others still run.  All
    runnable checks are unioned and stored by one write, so the cluster runs
    one job for the whole catalog.
    """
    ready, failures = runnable_checks(spark, catalog, extracts, summaries, cutoff_date, operator, tolerance)
    outcomes = ("rows", *STATUSES)
    ids = spark.createDataFrame(
        [(cid, True) for cid in ready] + [(cid, False) for cid in failures], "check_id bigint, ok boolean")
    if not ready:
        return ids.select("*", *[F.lit(0).cast("bigint").alias(c) for c in outcomes]), failures
    combined = union_all([check_result(rec, validation_date, cid) for cid, rec in ready.items()])
    partitions = store_results(combined, result_path)
    counts = written_rows(spark, result_path, partitions, combined.schema).groupBy("check_id").agg(
        F.count(F.lit(1)).alias("rows"), *[F.count_if(F.col("status") == s).alias(s) for s in STATUSES])
    joined = ids.join(counts, "check_id", "left")
    return joined.select("check_id", "ok", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in outcomes]), failures
