"""Report-loading jobs over a warehouse folder.

Each job takes a Spark session and the folder holding ``report_rows``, the
seven dimensions and ``batch_registry`` and returns a DataFrame.  Jobs that
load store their facts, registry additions and status events in a fresh
folder below the session's shared checkpoint folder; the warehouse's own
registry is read as the registry's starting state and never written.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cuadre.functions.numbers import INT_MAX, INT_MIN, decode_packed_date, is_number, to_number
from cuadre.operators import batches as B
from cuadre.operators.cells import unpivot_cells as unpivot
from cuadre.operators.cells import (
    AMOUNT,
    DATE,
    INTEGER,
    PERCENT,
    TEXT,
    TEXT_SLOT_LENGTH,
    cast_wide_columns,
    wide_columns,
)
from cuadre.operators.deliveries import missed_periods
from cuadre.operators.deliveries import resubmission_changes as cell_changes
from cuadre.operators.lookups import (
    Dimensions,
    lookup,
    resolve_format,
    valid_on,
    with_sibling,
)
from cuadre.operators.slices import SLICE_KEYS, delete_slices, match_slice
from cuadre.operators.stats import group_median
from cuadre.plans import load as L
from cuadre.settings import new_run_dir
from cuadre.sources.submissions import busiest_entity, read_submissions
from cuadre.sources.tables import read_table, table_path

# The slice a single scheduled load run replaces in the standard examples.
SLICE_FORMAT = 311
SLICE_DATE = dt.date(2024, 6, 30)

# Days after the cut-off date after which a row counts as late.
LATE_AFTER_DAYS = 45


@dataclass
class LoadStore:
    """Where one load keeps its facts, registry additions and status events."""

    facts: str
    registry: B.BatchRegistry
    status: B.StatusLog

    @classmethod
    def fresh(cls, spark: SparkSession, root: str) -> "LoadStore":
        base = new_run_dir(spark, "report_load")
        return cls(
            f"{base}/facts",
            B.BatchRegistry(spark, f"{base}/registry", seed=table_path(root, "batch_registry")),
            B.StatusLog(spark, f"{base}/status"),
        )


def _rows(spark, root) -> DataFrame:
    return read_table(spark, root, "report_rows")


def lazy_facts(spark: SparkSession, root: str, with_batches: bool = True) -> DataFrame:
    """The facts a clean load of all report rows stores, as one plan (nothing written).

    Reports that do not look at batch ids pass ``with_batches=False`` and skip
    numbering new files; their ``batch_id`` is NULL.
    """
    rows = _rows(spark, root)
    if with_batches:
        registry = read_table(spark, root, "batch_registry")
        batches = L.slice_batches(rows, B.assign_batch_ids(B.files_of(rows), registry))
    else:
        batches = rows.select(*L.SLICE_KEYS).limit(0).withColumn("batch_id", F.lit(None).cast("bigint"))
    return L.build_facts(rows, Dimensions.read(spark, root), batches)


def _hot_slice(rows: DataFrame):
    entity_type, entity_code = busiest_entity(rows)
    return (SLICE_FORMAT, SLICE_DATE, entity_type, entity_code)


# --- scans and cells ----------------------------------------------------------


def submission_scan(spark: SparkSession, root: str) -> DataFrame:
    """Wide rows of one slice: format 311, 2024-06-30 and the busiest entity."""
    rows = _rows(spark, root)
    f, d, t, c = _hot_slice(rows)
    return read_submissions(rows, f, d, t, c)


def cast_wide(spark: SparkSession, root: str) -> DataFrame:
    """Wide rows with captured text turned into numbers."""
    return cast_wide_columns(_rows(spark, root))


def unpivot_cells(spark: SparkSession, root: str) -> DataFrame:
    """One cell per non-NULL captured value."""
    return unpivot(_rows(spark, root))


def route_typed_values(spark: SparkSession, root: str) -> DataFrame:
    """Kept cells with their type name and four typed slots."""
    cells = L.typed_cells(_rows(spark, root), Dimensions.read(spark, root))
    return cells.select(
        "seq", "submission_id", "format_code", "cutoff_date", "entity_type", "entity_code",
        "unit_code", "line_code", "column_no", "value", "type_name",
        "amount_value", "integer_value", "date_value", "text_value",
    )


def decode_packed_dates(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct first-column text read as a packed ddMMyyyy date."""
    values = _rows(spark, root).select(F.col("col1").alias("value")).where(F.col("value").isNotNull()).distinct()
    return values.select("value", decode_packed_date(F.col("value")).alias("date_value"))


def effective_dated_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Format version valid on each (format code, cut-off date) delivered."""
    pairs = _rows(spark, root).select("format_code", "cutoff_date").distinct()
    dims = Dimensions.read(spark, root)
    return resolve_format(pairs, dims, how="left").select("format_code", "cutoff_date", "format_id")


def dimension_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Surrogate entity id of each delivered (entity type, entity code), with its row count."""
    pairs = _rows(spark, root).groupBy("entity_type", "entity_code").agg(F.count(F.lit(1)).alias("rows"))
    dims = Dimensions.read(spark, root)
    out = lookup(pairs, dims.entities, {"entity_type": "e_entity_type", "entity_code": "e_entity_code"})
    return out.select("entity_type", "entity_code", "entity_id", "rows")


def sibling_cell_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Each cell with the first column of every wide row sharing its slice, unit, line and row number.

    The wide rows are joined before they are unpivoted, so a row moves once and not once per cell.
    """
    rows = _rows(spark, root)
    key = ["format_code", "cutoff_date", "entity_type", "entity_code", "unit_code", "line_code", "seq"]
    return unpivot(with_sibling(rows, rows, key, "col1", "sibling_col1"), carry={"sibling_col1": "sibling_col1"})


def resolve_dimensions(spark: SparkSession, root: str) -> DataFrame:
    """Every cell resolved through the seven dimensions valid on its cut-off date."""
    cells = L.resolved_cells(_rows(spark, root), Dimensions.read(spark, root))
    return cells.select(
        "seq", "submission_id", "format_code", "cutoff_date", "entity_type", "entity_code",
        "unit_code", "line_code", "column_no", "value",
        *[F.col(c).cast("bigint").alias(c) for c in ("format_id", "entity_id", "column_id", "unit_id", "line_id", "type_id")],
        "type_name",
    )


def submission_ids(spark: SparkSession, root: str) -> DataFrame:
    """Smallest submission id of each slice and how many it holds."""
    return B.submission_ids(_rows(spark, root))


# --- loads --------------------------------------------------------------------


def load_report(spark: SparkSession, root: str, store: LoadStore | None = None) -> DataFrame:
    """Load every report row and return the whole fact table afterwards."""
    store = store or LoadStore.fresh(spark, root)
    L.load_report(spark, _rows(spark, root), Dimensions.read(spark, root), store.registry, store.facts, store.status)
    return L.read_facts(spark, store.facts)


def load_report_slice(spark: SparkSession, root: str) -> DataFrame:
    """Load one slice (format 311, 2024-06-30, busiest entity) as a scheduled run does.

    Only the file that the slice's batch id comes from is registered, and only the slice's facts are replaced.
    """
    store = LoadStore.fresh(spark, root)
    rows = _rows(spark, root)
    wanted = _hot_slice(rows)
    one = read_submissions(rows, *wanted)
    L.load_report(spark, one, Dimensions.read(spark, root), store.registry, store.facts, store.status,
                  also_replace=named_slices(spark, [wanted]), files=B.submission_ids(one).select(*B.FILE_KEYS))
    return L.read_facts(spark, store.facts)


def named_slices(spark: SparkSession, slices: list[tuple]) -> DataFrame:
    """Slices given as (format code, cut-off date, entity type, entity code)."""
    return spark.createDataFrame(slices, "format_code int, cutoff_date date, entity_type int, entity_code int")


def assign_batch_ids(spark: SparkSession, root: str) -> DataFrame:
    """Get or create a batch id per delivered file, appending new files to the registry."""
    store = LoadStore.fresh(spark, root)
    registered = store.registry.register(B.files_of(_rows(spark, root)), L.run_clock())
    return registered.select(*B.FILE_KEYS, "batch_id", "is_new")


# --- dimension quality --------------------------------------------------------

# Natural key of each dated dimension, and the id naming its rows.
NATURAL_KEYS = {
    "format_versions": ("format_id", ["format_code"]),
    "format_columns": ("column_id", ["format_id", "column_no"]),
    "capture_units": ("unit_id", ["format_id", "unit_code"]),
    "unit_lines": ("line_id", ["format_id", "unit_id", "line_code"]),
}

OPEN_END = dt.date(9999, 12, 31)


def dimension_overlaps(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of versions with equal natural key whose validity intervals share a day."""
    parts = []
    for name, (id_col, keys) in NATURAL_KEYS.items():
        dim = read_table(spark, root, name)
        end = F.coalesce(F.col("valid_to"), F.lit(OPEN_END))
        a = dim.select(*[F.col(k).alias(f"a_{k}") for k in keys], F.col(id_col).alias("a_id"),
                       F.col("valid_from").alias("a_from"), F.col("valid_to").alias("a_to"), end.alias("a_end"))
        b = dim.select(*[F.col(k).alias(f"b_{k}") for k in keys], F.col(id_col).alias("b_id"),
                       F.col("valid_from").alias("b_from"), F.col("valid_to").alias("b_to"), end.alias("b_end"))
        cond = [F.col(f"a_{k}") == F.col(f"b_{k}") for k in keys]
        cond += [F.col("a_id") < F.col("b_id"), F.col("a_from") <= F.col("b_end"), F.col("b_from") <= F.col("a_end")]
        on = cond[0]
        for c in cond[1:]:
            on = on & c
        pairs = a.join(b, on, "inner")
        upper = F.when(F.col("a_to").isNull(), F.col("b_to")).when(F.col("b_to").isNull(), F.col("a_to")).otherwise(
            F.least("a_to", "b_to")
        )
        parts.append(
            pairs.select(
                F.lit(name).alias("dimension"),
                F.concat_ws("|", *[F.col(f"a_{k}").cast("string") for k in keys]).alias("natural_key"),
                F.col("a_id").cast("bigint").alias("first_id"),
                F.col("b_id").cast("bigint").alias("second_id"),
                F.greatest("a_from", "b_from").alias("overlap_from"),
                upper.alias("overlap_to"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def dimension_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Cut-off dates a format cannot be resolved on: gaps between versions and open ends."""
    fv = read_table(spark, root, "format_versions")
    w = Window.partitionBy("format_code").orderBy("valid_from", "format_id")
    nxt = fv.withColumn("next_from", F.lead("valid_from").over(w))
    gaps = nxt.where(F.col("next_from") > F.date_add("valid_to", 1)).select(
        "format_code", F.lit("gap").alias("issue"),
        F.date_add("valid_to", 1).alias("gap_from"), F.date_sub("next_from", 1).alias("gap_to"),
    )
    open_end = fv.where(F.col("valid_to").isNull()).select(
        "format_code", F.lit("null_end").alias("issue"), F.col("valid_from").alias("gap_from"),
        F.lit(None).cast("date").alias("gap_to"),
    )
    return gaps.unionByName(open_end)


# --- cell quality ---------------------------------------------------------------


def invalid_cell_values(spark: SparkSession, root: str) -> DataFrame:
    """Captured cells whose text does not fit their declared type, with the first failing rule."""
    cells = L.resolved_cells(_rows(spark, root), Dimensions.read(spark, root)).where(F.col("type_name").isNotNull())
    v, t = F.col("value"), F.col("type_name")
    n = to_number(v)
    whole = F.when(n >= 0, F.floor(n)).otherwise(F.ceil(n))
    numeric_type = t.isin(AMOUNT, INTEGER, PERCENT)
    reason = (
        F.when(numeric_type & ~is_number(v), F.lit("not_number"))
        .when((t == INTEGER) & (F.abs(n) >= 2**53), F.lit("overflow"))
        .when((t == INTEGER) & (n != whole), F.lit("fraction"))
        .when((t == INTEGER) & ((n < INT_MIN) | (n > INT_MAX)), F.lit("overflow"))
        .when((t == DATE) & ~F.coalesce(whole == 0, F.lit(False)) & decode_packed_date(v).isNull(), F.lit("bad_date"))
        .when((t == TEXT) & (F.length(v) > TEXT_SLOT_LENGTH), F.lit("too_long"))
    )
    return cells.select(
        "seq", "submission_id", "format_code", "cutoff_date", "entity_type", "entity_code",
        "unit_code", "line_code", "column_no", "value", "type_name", reason.alias("reason"),
    ).where(F.col("reason").isNotNull())


def _cell_count(rows: DataFrame) -> F.Column:
    return sum((F.col(name).isNotNull().cast("int") for _, name in wide_columns(rows)), F.lit(0))


def dropped_cells_by_format(spark: SparkSession, root: str) -> DataFrame:
    """Cells no format version can load, per format code and cut-off date.

    Whether a cell loads depends only on its row's format code and date, so
    rows are matched against the valid (code, date) pairs, a small table,
    without unpivoting.
    """
    rows = _rows(spark, root)
    fv = read_table(spark, root, "format_versions")
    pairs = rows.select("format_code", "cutoff_date").distinct()
    valid = pairs.join(
        fv.select(F.col("format_code").alias("v_code"), "valid_from", "valid_to"),
        (F.col("format_code") == F.col("v_code")) & valid_on(F.col("cutoff_date"), F.col("valid_from"), F.col("valid_to")),
        "left_semi",
    )
    dropped = rows.join(valid, ["format_code", "cutoff_date"], "left_anti")
    counted = dropped.select("format_code", "cutoff_date", _cell_count(rows).alias("n")).where(F.col("n") > 0)
    return counted.groupBy("format_code", "cutoff_date").agg(
        F.sum("n").cast("bigint").alias("cells"), F.count(F.lit(1)).alias("rows")
    )


# --- fact reports -------------------------------------------------------------


def unresolved_cells(spark: SparkSession, root: str) -> DataFrame:
    """Per slice: facts whose entity, column, unit, line or type did not resolve."""
    facts = lazy_facts(spark, root, with_batches=False)
    untyped = F.col("amount_value").isNull() & F.col("integer_value").isNull() & F.col("date_value").isNull() & F.col("text_value").isNull()
    return facts.groupBy(*SLICE_KEYS).agg(
        F.count(F.lit(1)).alias("facts"),
        *[F.count(F.when(F.col(c).isNull(), 1)).alias(n) for c, n in
          (("entity_id", "no_entity"), ("column_id", "no_column"), ("unit_id", "no_unit"), ("line_id", "no_line"))],
        F.count(F.when(untyped, 1)).alias("untyped"),
    )


def cell_totals_by_unit(spark: SparkSession, root: str) -> DataFrame:
    """Loaded amounts per slice, capture unit and column."""
    return lazy_facts(spark, root, with_batches=False).groupBy(*SLICE_KEYS, "unit_id", "column_id").agg(
        F.sum("amount_value").alias("amount_total"),
        F.count("amount_value").alias("amount_cells"),
        F.sum(F.col("integer_value").cast("bigint")).alias("integer_total"),
    )


def line_value_history(spark: SparkSession, root: str) -> DataFrame:
    """Each line's amount per cut-off date and its change from the previous reported date."""
    facts = lazy_facts(spark, root, with_batches=False).where(
        F.col("amount_value").isNotNull() & F.col("entity_id").isNotNull() & F.col("line_id").isNotNull() & F.col("column_id").isNotNull()
    )
    series = ["entity_id", "format_code", "line_id", "column_id"]
    totals = facts.groupBy(*series, "cutoff_date").agg(F.sum("amount_value").alias("amount"))
    w = Window.partitionBy(*series).orderBy("cutoff_date")
    return totals.select(
        *series, "cutoff_date", "amount",
        F.lag("cutoff_date").over(w).alias("previous_date"),
        F.lag("amount").over(w).alias("previous_amount"),
    ).withColumn("change", F.col("amount") - F.col("previous_amount"))


# Robust z-score above which an amount is an outlier, and the MAD scale factor.
OUTLIER_SCORE = 5.0
MAD_SCALE = 1.4826
MIN_GROUP = 5


def cell_value_outliers(spark: SparkSession, root: str) -> DataFrame:
    """Amounts far from what other entities report on the same line, column and date.

    Medians are exact and computed with window ranks, so a large group is
    sorted with spilling instead of being held in memory.
    """
    group = ["format_code", "line_id", "column_id", "cutoff_date"]
    facts = lazy_facts(spark, root, with_batches=False).where(
        F.col("amount_value").isNotNull() & F.col("line_id").isNotNull() & F.col("column_id").isNotNull()
    ).select(*group, "entity_id", "entity_type", "entity_code", "amount_value")
    facts = facts.checkpoint(eager=True)
    sizes = facts.groupBy(*group).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= MIN_GROUP)
    big = facts.join(sizes.select(*group), group, "left_semi")
    med = group_median(big, group, "amount_value", "median")
    with_med = big.join(med, group)
    dev = with_med.withColumn("dev", F.abs(F.col("amount_value") - F.col("median")))
    mad = group_median(dev, group, "dev", "mad")
    scored = dev.join(mad, group).where(F.col("mad") > 0).withColumn(
        "score", F.col("dev") / (F.lit(MAD_SCALE) * F.col("mad"))
    )
    return scored.where(F.col("score") > OUTLIER_SCORE).select(
        "format_code", "line_id", "column_id", "cutoff_date", "entity_id", "entity_type", "entity_code",
        "amount_value", "median", "mad", "score",
    )


def load_control_totals(spark: SparkSession, root: str) -> DataFrame:
    """Per slice: cells the wide rows should yield against facts stored, and their amounts."""
    rows = _rows(spark, root)
    dims = Dimensions.read(spark, root)
    expected = (
        L.typed_cells(rows, dims)
        .groupBy(*SLICE_KEYS)
        .agg(
            F.count(F.lit(1)).alias("expected_cells"),
            F.sum(F.when(F.col("type_name") == AMOUNT, to_number(F.col("value")))).alias("wide_amount"),
        )
    )
    pairs = rows.select(*SLICE_KEYS).distinct()
    with_version = pairs.join(
        dims.formats, (F.col("format_code") == F.col("f_format_code")) & valid_on(F.col("cutoff_date"), F.col("f_from"), F.col("f_to")),
        "left_semi",
    )
    stored = load_report(spark, root).groupBy(*SLICE_KEYS).agg(
        F.count(F.lit(1)).alias("facts"), F.sum("amount_value").alias("fact_amount")
    )
    out = with_version.join(expected, list(SLICE_KEYS), "left").join(stored, list(SLICE_KEYS), "left")
    e = F.coalesce(F.col("expected_cells"), F.lit(0)).cast("bigint")
    f = F.coalesce(F.col("facts"), F.lit(0)).cast("bigint")
    w, a = F.col("wide_amount"), F.col("fact_amount")
    amounts_ok = (w.isNull() & a.isNull()) | (
        F.abs(w - a) <= F.lit(1e-6) * F.greatest(F.abs(w), F.abs(a))
    )
    return out.select(
        *SLICE_KEYS, e.alias("expected_cells"), f.alias("facts"), w.alias("wide_amount"), a.alias("fact_amount"),
        ((e == f) & F.coalesce(amounts_ok, F.lit(False))).alias("ok"),
    )


def entity_type_totals(spark: SparkSession, root: str) -> DataFrame:
    """Loaded amounts by entity type, format and cut-off date."""
    return lazy_facts(spark, root, with_batches=False).groupBy("entity_type", "format_code", "cutoff_date").agg(
        F.countDistinct("entity_code").alias("entities"),
        F.count(F.lit(1)).alias("facts"),
        F.sum("amount_value").alias("amount_total"),
    )


def facts_per_batch(spark: SparkSession, root: str) -> DataFrame:
    """Facts, slices and value kinds each batch produced."""
    facts = lazy_facts(spark, root)
    untyped = F.col("amount_value").isNull() & F.col("integer_value").isNull() & F.col("date_value").isNull() & F.col("text_value").isNull()
    return facts.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("facts"),
        F.countDistinct(*SLICE_KEYS).alias("slices"),
        F.count("amount_value").alias("amounts"),
        F.count("integer_value").alias("integers"),
        F.count("date_value").alias("dates"),
        F.count("text_value").alias("texts"),
        F.count(F.when(untyped, 1)).alias("untyped"),
    )


def slice_semi_join(spark: SparkSession, root: str) -> DataFrame:
    """Facts of two slices of the busiest entity, found through the format and entity dimensions."""
    rows = _rows(spark, root)
    entity_type, entity_code = busiest_entity(rows)
    slices = named_slices(
        spark, [(SLICE_FORMAT, SLICE_DATE, entity_type, entity_code), (322, dt.date(2023, 12, 31), entity_type, entity_code)])
    return match_slice(
        lazy_facts(spark, root), read_table(spark, root, "format_versions"), read_table(spark, root, "entities"), slices
    )


def delete_slice(spark: SparkSession, root: str) -> DataFrame:
    """Facts left after removing one slice (format 311, 2024-06-30, busiest entity)."""
    rows = _rows(spark, root)
    return delete_slices(lazy_facts(spark, root), named_slices(spark, [_hot_slice(rows)]))


# --- delivery reports -----------------------------------------------------------


def latest_submission_rows(spark: SparkSession, root: str) -> DataFrame:
    """Distinct rows of each slice's most recently delivered submission."""
    rows = _rows(spark, root)
    arrivals = rows.groupBy(*SLICE_KEYS, "submission_id").agg(F.max("received_at").alias("arrival"))
    latest = arrivals.groupBy(*SLICE_KEYS).agg(
        F.max_by("submission_id", F.struct("arrival", "submission_id")).alias("submission_id")
    )
    kept = rows.join(latest, [*SLICE_KEYS, "submission_id"], "left_semi")
    # Rows equal in submission id and row number are copies, so this keeps one of each.
    return kept.dropDuplicates(["submission_id", "seq"]).select(*rows.columns)


def resubmitted_files(spark: SparkSession, root: str) -> DataFrame:
    """Entities and dates delivered more than once, with their first and last submission."""
    per = _rows(spark, root).groupBy("cutoff_date", "entity_type", "entity_code", "submission_id").agg(
        F.min("received_at").alias("first_at"), F.max("received_at").alias("last_at"), F.count(F.lit(1)).alias("n")
    )
    g = per.groupBy("cutoff_date", "entity_type", "entity_code").agg(
        F.count(F.lit(1)).alias("submissions"),
        F.min_by(F.struct("submission_id", "n", "first_at"), F.struct("first_at", "submission_id")).alias("f"),
        F.max_by(F.struct("submission_id", "n", "last_at"), F.struct("last_at", "submission_id")).alias("l"),
    )
    return g.where(F.col("submissions") > 1).select(
        "cutoff_date", "entity_type", "entity_code", "submissions",
        F.col("f.submission_id").alias("first_submission"), F.col("l.submission_id").alias("last_submission"),
        F.col("f.n").alias("first_rows"), F.col("l.n").alias("last_rows"),
        F.col("f.first_at").alias("first_received"), F.col("l.last_at").alias("last_received"),
    )


def resubmission_changes(spark: SparkSession, root: str) -> DataFrame:
    """Captured cells that each resubmitted file changed, added or removed against the delivery before it."""
    return cell_changes(_rows(spark, root))


def delivery_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Runs of periods for which an entity stopped delivering a format that it had delivered before."""
    return missed_periods(_rows(spark, root))


def duplicate_report_rows(spark: SparkSession, root: str) -> DataFrame:
    """Delivered rows that occur more than once; equal submission id and row number mean equal rows."""
    return (
        _rows(spark, root)
        .groupBy("submission_id", "seq", "format_code", "cutoff_date", "entity_type", "entity_code")
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
    )


def late_rows(spark: SparkSession, root: str, days: int = LATE_AFTER_DAYS) -> DataFrame:
    """Per slice with late rows: late and total rows and the largest delay in days."""
    rows = _rows(spark, root)
    due = F.date_add("cutoff_date", days).cast("timestamp_ntz")
    late = F.col("received_at") > due
    # Both are wall-clock values without a zone, and the cut-off is a midnight: whole days are days between dates.
    delay = F.datediff(F.col("received_at").cast("timestamp_ntz").cast("date"), "cutoff_date")
    return (
        rows.groupBy(*SLICE_KEYS)
        .agg(
            F.count(F.when(late, 1)).alias("late_rows"),
            F.count(F.lit(1)).alias("total_rows"),
            F.max(delay).cast("int").alias("max_delay_days"),
        )
        .where(F.col("late_rows") > 0)
    )


def slice_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Per slice: rows, submissions, units, lines, captured cells and arrival window."""
    rows = _rows(spark, root)
    return rows.groupBy(*SLICE_KEYS).agg(
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct("submission_id").alias("submissions"),
        F.countDistinct("unit_code").alias("units"),
        F.countDistinct("unit_code", "line_code").alias("lines"),
        F.sum(_cell_count(rows)).cast("bigint").alias("cells"),
        F.min("received_at").alias("first_received"),
        F.max("received_at").alias("last_received"),
    )


def registry_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Files registered more than once, which would split one file across batches."""
    reg = read_table(spark, root, "batch_registry")
    return (
        reg.groupBy(
            "process_no", F.upper("process").alias("process"), "cutoff_date", "entity_type", "entity_code", "submission_id"
        )
        .agg(
            F.count(F.lit(1)).alias("registrations"),
            F.countDistinct("batch_id").alias("batch_ids"),
            F.min("batch_id").alias("min_batch_id"),
            F.max("batch_id").alias("max_batch_id"),
            F.countDistinct(reg["process"]).alias("spellings"),
        )
        .where(F.col("registrations") > 1)
    )


def unregistered_files(spark: SparkSession, root: str) -> DataFrame:
    """Delivered files without a batch under the exact process name; flags other spellings."""
    files = _rows(spark, root).groupBy(*B.FILE_KEYS).agg(F.count(F.lit(1)).alias("rows"))
    reg = read_table(spark, root, "batch_registry").where(F.col("process_no") == B.PROCESS_NO)
    exact = reg.where(F.col("process") == B.PROCESS).select(*B.FILE_KEYS).distinct()
    loose = reg.where(F.upper("process") == B.PROCESS.upper()).select(*B.FILE_KEYS).distinct().withColumn("miscased", F.lit(True))
    missing = files.join(exact, list(B.FILE_KEYS), "left_anti")
    return missing.join(loose, list(B.FILE_KEYS), "left").select(
        *B.FILE_KEYS, "rows", F.coalesce(F.col("miscased"), F.lit(False)).alias("miscased")
    )


def approx_amount_quantiles(spark: SparkSession, root: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of captured numbers per format and column."""
    cells = unpivot(_rows(spark, root), ids=("format_code",))
    nums = cells.select("format_code", "column_no", to_number(F.col("value")).alias("x")).where(F.col("x").isNotNull())
    q = F.percentile_approx("x", [0.5, 0.9, 0.99], accuracy)
    return nums.groupBy("format_code", "column_no").agg(F.count(F.lit(1)).alias("values"), q.alias("q")).select(
        "format_code", "column_no", "values",
        F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"),
    )
