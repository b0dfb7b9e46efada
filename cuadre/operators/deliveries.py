"""Deliveries of report files: what a resubmission changed, and which periods are missing.

An entity may send its reports of one cut-off date again.  Each submission is compared
with the one before it.  An entity may also stop sending a format; its gaps are listed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cuadre.operators.cells import wide_columns

ENTITY_DATE = ("cutoff_date", "entity_type", "entity_code")
LINE_KEYS = ("format_code", "unit_code", "line_code", "seq")


def submission_order(rows: DataFrame) -> DataFrame:
    """Submissions of the files delivered more than once, each with the one before and the one after it.

    Submissions follow their first arrival, ties their id.
    """
    arrivals = rows.groupBy(*ENTITY_DATE, "submission_id").agg(F.min("received_at").alias("arrival"))
    order = Window.partitionBy(*ENTITY_DATE).orderBy("arrival", "submission_id")
    linked = arrivals.select(
        *ENTITY_DATE, "submission_id", F.lag("submission_id").over(order).alias("previous_id"),
        F.lead("submission_id").over(order).alias("next_id"))
    return linked.where(F.col("previous_id").isNotNull() | F.col("next_id").isNotNull())


def resubmission_changes(rows: DataFrame) -> DataFrame:
    """Cells that a submission changed, added or removed against the one before it.

    A row takes part as the new version of its own submission and as the old version of the
    next one, so both versions of a line meet in one grouping and the rows are not joined
    with themselves.  Rows equal in submission and row number are copies and count once.
    Only lines that differ are turned into cells.  Texts are compared exactly.
    """
    columns = wide_columns(rows)
    line = F.struct(*[F.col(name).alias(f"c{n}") for n, name in columns])
    joined = rows.join(submission_order(rows), [*ENTITY_DATE, "submission_id"]).select(*ENTITY_DATE, *LINE_KEYS, line.alias("line"), F.explode(F.array(
        F.struct(F.lit(True).alias("is_new"), F.col("submission_id").alias("submission_id"), F.col("previous_id").alias("previous_id")),
        F.struct(F.lit(False).alias("is_new"), F.col("next_id").alias("submission_id"), F.col("submission_id").alias("previous_id")),
    )).alias("v")).where(F.col("v.submission_id").isNotNull() & F.col("v.previous_id").isNotNull())
    keys = [*ENTITY_DATE, "submission_id", "previous_id", *LINE_KEYS]
    versions = joined.select(*ENTITY_DATE, "v.submission_id", "v.previous_id", *LINE_KEYS, "v.is_new", "line").groupBy(*keys).agg(
        F.max(F.when(F.col("is_new"), F.col("line"))).alias("new"), F.max(F.when(~F.col("is_new"), F.col("line"))).alias("old"))
    cells = F.array(*[
        F.struct(F.lit(n).alias("column_no"), F.col(f"old.c{n}").alias("old_value"), F.col(f"new.c{n}").alias("new_value")) for n, _ in columns])
    differing = versions.where(~F.col("new").eqNullSafe(F.col("old"))).select(
        *keys, F.explode(F.filter(cells, lambda c: ~c["old_value"].eqNullSafe(c["new_value"]))).alias("c"))
    change = F.when(F.col("c.old_value").isNull(), "added").when(F.col("c.new_value").isNull(), "removed").otherwise("changed")
    return differing.select(*keys, "c.column_no", change.alias("change"), "c.old_value", "c.new_value")


def missed_periods(rows: DataFrame) -> DataFrame:
    """Runs of periods that a series missed after its first delivery.

    A series is one entity's reports of one format.  The calendar is every date that anyone
    delivered; it has one row a date, however large the table is.  Gaps are read off between
    neighbouring deliveries, so the missing periods themselves are never generated.
    """
    series = ("format_code", "entity_type", "entity_code")
    dated = rows.where(F.col("cutoff_date").isNotNull())
    by_date = Window.orderBy("cutoff_date")
    everything = by_date.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    calendar = dated.select("cutoff_date").distinct().select(
        "cutoff_date", F.row_number().over(by_date).alias("at"),
        F.lag("cutoff_date").over(by_date).alias("before"), F.lead("cutoff_date").over(by_date).alias("after"),
        F.max("cutoff_date").over(everything).alias("last"), F.count(F.lit(1)).over(everything).alias("dates"))
    order = Window.partitionBy(*series).orderBy("cutoff_date")
    delivered = dated.select(*series, "cutoff_date").distinct().join(calendar, "cutoff_date")
    following = F.lead(F.struct("at", "before")).over(order)
    return (
        delivered.withColumn("next", following)
        .withColumn("periods", (F.coalesce(F.col("next.at"), F.col("dates") + 1) - F.col("at") - 1).cast("bigint"))
        .where("periods > 0")
        .select(*series, F.col("cutoff_date").alias("last_delivered"), F.col("after").alias("gap_from"),
                F.coalesce("next.before", "last").alias("gap_to"), "periods", F.col("next").isNull().alias("still_open"))
    )
