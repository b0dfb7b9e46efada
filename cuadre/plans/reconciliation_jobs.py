"""Reconciliation jobs over a warehouse folder.

Each job takes a Spark session and the folder holding ``check_catalog``,
``legacy_balances`` and ``migrated_balances`` and returns a DataFrame.  The
run parameters of a job (check id, cut-off date, comparison operator,
validation date) are keyword arguments with the values of the standard
month-end run.  Jobs that store results write below the session's shared
checkpoint folder, in a fresh folder per run.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window
from pyspark.sql import functions as F

from cuadre.functions.compare import DEFAULT_TOLERANCE, all_of, any_of
from cuadre.functions.numbers import NUMBER_PATTERN
from cuadre.operators.pairing import pair_leftovers
from cuadre.operators.reconcile import (
    DATE_TEXT_PATTERN,
    TARGET_SUFFIX,
    Reconciliation,
    align_columns,
    doubles_to_decimal,
    extra_flag,
    find_date_column,
    measure_flags,
    missing_flag,
    normalize_cutoff,
    pair_sides,
    prepare_sides,
    reconcile,
    split_roles,
    key_equality,
)
from cuadre.operators.report import as_text, backfill_extra, cutoff_dates, filter_slice, render_report
from cuadre.plans import checks
from cuadre.settings import new_run_dir
from cuadre.sinks.partitions import partition_counts as count_partitions
from cuadre.sources.extract import BALANCES_EXTRACT_COLUMNS, balances_extract, landed_extract, summarise_extracts
from cuadre.sources.tables import read_table, register_views

# The standard month-end run.
CHECK_ID = 101
CUTOFF = dt.date(2024, 12, 31)
OPERATOR = "<="
VALIDATION = dt.date(2025, 1, 15)
SUMMARY_CHECKS = (101, 102, 103, 104)


def check_catalog(spark: SparkSession, root: str) -> DataFrame:
    """The catalog, with the migrated balances exposed under the name that its stored queries use."""
    register_views(spark, root, ["migrated_balances"])
    return read_table(spark, root, "check_catalog")


def _source(spark: SparkSession, root: str, check_id: int) -> DataFrame:
    return balances_extract(read_table(spark, root, "legacy_balances"), check_id)


def extract_summaries(text: DataFrame, by: str = "check_id") -> dict:
    """Rows and unreadable columns of each landed extract; one row per extract reaches the driver."""
    return {r[by]: (int(r["rows"]), list(r["unreadable"])) for r in summarise_extracts(text, by).collect()}


def _target(spark, root, check_id, cutoff, operator) -> DataFrame:
    definition = checks.lookup_check(check_catalog(spark, root), check_id)
    return checks.check_target(spark, definition, cutoff, operator)


def reconciled(
    spark: SparkSession,
    root: str,
    check_id: int = CHECK_ID,
    cutoff: dt.date = CUTOFF,
    operator: str = OPERATOR,
    tolerance=DEFAULT_TOLERANCE,
) -> Reconciliation:
    """Reconcile one catalogued check's extract with its target query."""
    definition = checks.lookup_check(check_catalog(spark, root), check_id)
    return checks.reconcile_check(
        spark, definition, _source(spark, root, check_id), cutoff, operator, tolerance
    )


# --- catalog and sides -------------------------------------------------------


def check_definitions(spark: SparkSession, root: str) -> DataFrame:
    """One clean definition per check id; repeated ids are flagged, not defined."""
    return checks.check_definitions(read_table(spark, root, "check_catalog"))


def split_keys_measures(
    spark: SparkSession, root: str, cutoff: dt.date = CUTOFF, operator: str = OPERATOR
) -> DataFrame:
    """Per check, each target column's role; a measure naming no column is an error row.

    Only the analysed schema of each target query is needed, so no data is read.
    """
    catalog = check_catalog(spark, root)
    defs = checks.check_definitions(catalog).where(~F.col("repeated")).collect()
    rows = []
    for d in sorted(defs, key=lambda r: r["check_id"]):
        definition = checks.CheckDefinition(
            int(d["check_id"]), d["target_sql"], d["formats"], d["report"], list(d["measures"])
        )
        target = checks.check_target(spark, definition, cutoff, operator)
        date_col = find_date_column(target)
        names = [c.upper() for c in target.columns if c != date_col]
        unknown = [m for m in definition.measures if m not in names]
        if unknown:
            rows += [(definition.check_id, 0, m, "error") for m in unknown]
            continue
        rows += [
            (definition.check_id, i, n, "measure" if n in definition.measures else "key")
            for i, n in enumerate(names, 1)
        ]
    return spark.createDataFrame(
        rows, "check_id bigint, position int, column_name string, role string"
    )


def templated_query(
    spark: SparkSession,
    root: str,
    check_id: int = CHECK_ID,
    cutoff: dt.date = dt.date(2024, 6, 30),
    operator: str = "=",
) -> DataFrame:
    """A check's target rows: its stored query with formats, report, date and operator bound."""
    return _target(spark, root, check_id, cutoff, operator)


def align_target_columns(
    spark: SparkSession,
    root: str,
    check_id: int = 103,
    cutoff: dt.date = CUTOFF,
    operator: str = OPERATOR,
) -> DataFrame:
    """A check's target renamed by position: the date by role, the rest numbered."""
    return align_columns(_target(spark, root, check_id, cutoff, operator), suffix=TARGET_SUFFIX)


def read_extract(spark: SparkSession, root: str, check_id: int = CHECK_ID) -> DataFrame:
    """One check's landed extract typed as a header CSV reader infers it."""
    return _source(spark, root, check_id)


def normalize_extract_cutoff(spark: SparkSession, root: str, check_id: int = 102) -> DataFrame:
    """One check's extract with its first column as the date ``cutoff_date``; the rest as text."""
    legacy = read_table(spark, root, "legacy_balances")
    rows = legacy.where(F.col("check_id") == F.lit(check_id)).select(*BALANCES_EXTRACT_COLUMNS)
    return normalize_cutoff(rows)


def migrated_as_decimal(spark: SparkSession, root: str) -> DataFrame:
    """The migrated balances with every double as decimal(29,2)."""
    return doubles_to_decimal(read_table(spark, root, "migrated_balances"))


# --- reconciliation and its flags ---------------------------------------------


def reconcile_check(spark: SparkSession, root: str, check_id: int = CHECK_ID) -> DataFrame:
    """Every pairing of a check's extract and target rows, with its status."""
    return reconciled(spark, root, check_id).frame


def classify_status(spark: SparkSession, root: str) -> DataFrame:
    """Check 102, whose measure list makes the loan count a key."""
    return reconciled(spark, root, 102).frame


def outer_key_join(
    spark: SparkSession, root: str, check_id: int = 103, cutoff: dt.date = CUTOFF, operator: str = OPERATOR
) -> DataFrame:
    """Full outer pairing on date and keys, without status."""
    definition = checks.lookup_check(check_catalog(spark, root), check_id)
    target = checks.check_target(spark, definition, cutoff, operator)
    return pair_sides(_source(spark, root, check_id), target, definition.measures).frame


def tolerance_compare(spark: SparkSession, root: str, check_id: int = CHECK_ID) -> DataFrame:
    """Per pairing, one flag per measure: within 0.10 with NULL as 0."""
    rec = reconciled(spark, root, check_id)
    flags = measure_flags(rec.measures)
    return rec.frame.select(*rec.pair_columns, *[c.alias(n) for n, c in flags.items()])


def missing_rows(spark: SparkSession, root: str, check_id: int = CHECK_ID) -> DataFrame:
    """Per pairing, whether the target side is empty in every non-date column."""
    rec = reconciled(spark, root, check_id)
    flag = missing_flag(rec.value_columns, rec.text_columns)
    return rec.frame.select(*rec.pair_columns, flag.alias("is_missing"))


def extra_rows(spark: SparkSession, root: str, check_id: int = CHECK_ID) -> DataFrame:
    """Per pairing, whether the target has a value the source lacks."""
    rec = reconciled(spark, root, check_id)
    flag = extra_flag(rec.value_columns, rec.text_columns)
    return rec.frame.select(*rec.pair_columns, flag.alias("is_extra"))


def side_by_side(spark: SparkSession, root: str, check_id: int = CHECK_ID) -> DataFrame:
    """The reconciliation rendered as interleaved text columns."""
    return render_report(reconciled(spark, root, check_id))


def backfill_extra_rows(spark: SparkSession, root: str, check_id: int = CHECK_ID) -> DataFrame:
    """The rendered reconciliation with the target's second value copied on extra rows."""
    return backfill_extra(render_report(reconciled(spark, root, check_id)), ["value_2"])


def stamp_lineage(
    spark: SparkSession, root: str, check_id: int = CHECK_ID, validation: dt.date = VALIDATION
) -> DataFrame:
    """The back-filled result stamped with validation date and check id."""
    return checks.check_result(reconciled(spark, root, check_id), validation, check_id)


# --- stored results -----------------------------------------------------------


def run_check(
    spark: SparkSession,
    root: str,
    check_id: int = CHECK_ID,
    cutoff: dt.date = CUTOFF,
    operator: str = OPERATOR,
    validation: dt.date = VALIDATION,
    result_path: str | None = None,
) -> DataFrame:
    """Run one check end to end and return the rows stored in the partitions it wrote."""
    result_path = result_path or new_run_dir(spark, "check_results")
    return checks.run_check(
        spark,
        check_catalog(spark, root),
        check_id,
        landed_extract(read_table(spark, root, "legacy_balances"), check_id),
        result_path,
        cutoff,
        operator,
        validation,
    )


def _store_checks(spark, root, check_ids, result_path, cutoff=CUTOFF, operator=OPERATOR, validation=VALIDATION):
    catalog = check_catalog(spark, root)
    results = []
    for cid in check_ids:
        definition = checks.lookup_check(catalog, cid)
        rec = checks.reconcile_check(spark, definition, _source(spark, root, cid), cutoff, operator)
        results.append(checks.check_result(rec, validation, cid))
    return checks.store_results(checks.union_all(results), result_path)


def run_all_checks(
    spark: SparkSession,
    root: str,
    cutoff: dt.date = CUTOFF,
    operator: str = OPERATOR,
    validation: dt.date = VALIDATION,
    result_path: str | None = None,
) -> DataFrame:
    """Run every catalogued check; one row per check with its outcome counts.

    The reasons of failing checks are stored beside the results in ``check_errors``.
    """
    result_path = result_path or new_run_dir(spark, "check_results")
    legacy = read_table(spark, root, "legacy_balances")
    out, failures = checks.run_all_checks(
        spark,
        check_catalog(spark, root),
        lambda cid: landed_extract(legacy, cid),
        extract_summaries(legacy),
        result_path,
        cutoff,
        operator,
        validation,
    )
    spark.createDataFrame(
        [(k, v) for k, v in sorted(failures.items())] or [], "check_id bigint, reason string"
    ).write.mode("overwrite").parquet(result_path.rstrip("/") + "_errors")
    return out


def write_partitioned(spark: SparkSession, root: str, check_id: int = CHECK_ID) -> DataFrame:
    """Create the result table on first use and read all of it back."""
    path = new_run_dir(spark, "check_results")
    run_check(spark, root, check_id, result_path=path)
    return checks.read_results(spark, path)


def append_partition(spark: SparkSession, root: str, check_id: int = CHECK_ID) -> DataFrame:
    """Store a later validation run beside the first; both stay whole."""
    path = new_run_dir(spark, "check_results")
    run_check(spark, root, check_id, validation=VALIDATION, result_path=path)
    run_check(spark, root, check_id, validation=VALIDATION + dt.timedelta(days=1), result_path=path)
    return checks.read_results(spark, path)


def write_multi_date(spark: SparkSession, root: str, check_id: int = CHECK_ID) -> DataFrame:
    """Write a many-date result once; rows stored under each partition afterwards."""
    path = new_run_dir(spark, "check_results")
    run_check(spark, root, check_id, result_path=path)
    return count_partitions(checks.read_results(spark, path), checks.RESULT_PARTITIONS)


def distinct_cutoffs(spark: SparkSession, root: str, check_id: int = CHECK_ID) -> DataFrame:
    """The cut-off dates of a check result before writing; none is an error."""
    return cutoff_dates(checks.check_result(reconciled(spark, root, check_id), VALIDATION, check_id))


def partition_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows stored under each (validation date, cut-off date, check id) after storing four checks."""
    path = new_run_dir(spark, "check_results")
    _store_checks(spark, root, SUMMARY_CHECKS, path)
    return count_partitions(checks.read_results(spark, path), checks.RESULT_PARTITIONS)


def filter_result_slice(
    spark: SparkSession,
    root: str,
    check_id: int = CHECK_ID,
    cutoff_date: dt.date = dt.date(2024, 6, 30),
) -> DataFrame:
    """One cut-off date of one check's stored result, read with partition pruning."""
    path = new_run_dir(spark, "check_results")
    run_check(spark, root, check_id, result_path=path)
    return filter_slice(checks.read_results(spark, path), cutoff_date=cutoff_date, check_id=check_id)


# --- summaries over results ---------------------------------------------------


def check_status_summary(spark: SparkSession, root: str) -> DataFrame:
    """Outcome counts per check, cut-off date and status, with their share of the date."""
    path = new_run_dir(spark, "check_results")
    _store_checks(spark, root, SUMMARY_CHECKS, path)
    counts = (
        checks.read_results(spark, path)
        .groupBy("check_id", "cutoff_date", "status")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    total = F.sum("rows").over(Window.partitionBy("check_id", "cutoff_date"))
    return counts.select("check_id", "cutoff_date", "status", "rows", (F.col("rows") / total).alias("share"))


def mismatch_amounts(spark: SparkSession, root: str, check_ids=(101, 102, 104)) -> DataFrame:
    """Principal differences of mismatched pairings per check, date and entity."""
    parts = []
    for cid in check_ids:
        rec = reconciled(spark, root, cid)
        parts.append(
            rec.frame.where(F.col("status") == "mismatch").select(
                F.lit(cid).cast("bigint").alias("check_id"),
                "cutoff_date",
                "entity_type",
                "entity_code",
                F.col("principal").cast("decimal(29,2)").alias("principal"),
                F.col("principal" + TARGET_SUFFIX).cast("decimal(29,2)").alias("principal_tgt"),
            )
        )
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p)
    zero = F.lit(Decimal("0")).cast("decimal(29,2)")
    diff = F.coalesce(F.col("principal"), zero) - F.coalesce(F.col("principal_tgt"), zero)
    return rows.groupBy("check_id", "cutoff_date", "entity_type", "entity_code").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(F.abs(diff)).cast("decimal(38,2)").alias("abs_diff"),
        F.sum(diff).cast("decimal(38,2)").alias("net_diff"),
    )


def _typed_sides(spark, root, check_id, cutoff=CUTOFF, operator=OPERATOR):
    definition = checks.lookup_check(check_catalog(spark, root), check_id)
    source = _source(spark, root, check_id)
    target = checks.check_target(spark, definition, cutoff, operator)
    roles = split_roles(source, target, definition.measures)
    s, t, names = prepare_sides(source, target, roles)
    keys = ["cutoff_date"] + roles.keys
    return s, t, keys


def _key_text(df: DataFrame, cols: list[str]) -> F.Column:
    types = dict((f.name, f.dataType) for f in df.schema.fields)
    return F.concat_ws("|", *[F.coalesce(as_text(F.col(c), types[c]), F.lit("")) for c in cols])


def duplicate_keys_report(spark: SparkSession, root: str, check_ids=SUMMARY_CHECKS) -> DataFrame:
    """Reconciliation keys that repeat on either side, since repeats multiply pairings."""
    parts = []
    for cid in check_ids:
        s, t, keys = _typed_sides(spark, root, cid)
        for side, df, cols in (
            ("source", s, keys),
            ("target", t, [k + TARGET_SUFFIX for k in keys]),
        ):
            parts.append(
                df.select(
                    F.lit(cid).cast("bigint").alias("check_id"),
                    F.lit(side).alias("side"),
                    _key_text(df, cols).alias("key"),
                )
            )
    keys_df = parts[0]
    for p in parts[1:]:
        keys_df = keys_df.unionByName(p)
    return (
        keys_df.groupBy("check_id", "side", "key")
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
    )


def approx_distinct_keys(spark: SparkSession, root: str, check_ids=SUMMARY_CHECKS, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of distinct (date, keys) tuples per check and side."""
    parts = []
    for cid in check_ids:
        s, t, keys = _typed_sides(spark, root, cid)
        for side, df, cols in (("source", s, keys), ("target", t, [k + TARGET_SUFFIX for k in keys])):
            parts.append(
                df.agg(F.approx_count_distinct(F.struct(*cols), rsd).cast("double").alias("distinct_keys")).select(
                    F.lit(cid).cast("bigint").alias("check_id"), F.lit(side).alias("side"), "distinct_keys"
                )
            )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def sample_reconcile(
    spark: SparkSession, root: str, check_id: int = CHECK_ID, fraction: float = 0.10, seed: int = 17
) -> DataFrame:
    """Status counts estimated from a key-consistent sample, scaled up.

    Both sides keep the rows whose (date, keys) hash falls in the sampled
    fraction, so a key tuple is either sampled on both sides or on neither and
    the sample reconciles exactly as the whole would on those keys.
    """
    definition = checks.lookup_check(check_catalog(spark, root), check_id)
    source = _source(spark, root, check_id)
    target = checks.check_target(spark, definition, CUTOFF, OPERATOR)
    roles = split_roles(source, target, definition.measures)
    buckets = 1_000_000
    keep = int(round(fraction * buckets))

    def sampled(df: DataFrame, date_col: str, key_cols: list[str]) -> DataFrame:
        prepared = df.withColumn("_d", F.col(date_col).cast("date"))
        text = _key_text(prepared, ["_d"] + key_cols)
        h = F.pmod(F.xxhash64(F.lit(seed), text), F.lit(buckets))
        return prepared.where(h < keep).drop("_d")

    src_keys = roles.keys
    tgt_keys = [t for s, t in roles.pairs if s in src_keys]
    s = sampled(source, roles.source_date, src_keys)
    t = sampled(target, roles.target_date, tgt_keys)
    estimates = reconcile(s, t, definition.measures).frame.groupBy("status").agg(
        (F.count(F.lit(1)) / F.lit(fraction)).cast("double").alias("estimated_rows"))
    # A status too rare for the sample is still listed, with 0.
    everything = reconcile(source, target, definition.measures).frame
    estimates = estimates.unionByName(everything.select("status").distinct().withColumn("estimated_rows", F.lit(0.0)))
    return estimates.groupBy("status").agg(F.max("estimated_rows").alias("estimated_rows"))


# Tolerances compared by the sweep, in cents of the measure unit.
SWEEP_TOLERANCES = ("0", "0.01", "0.05", "0.10", "1", "100")


def tolerance_sweep(spark: SparkSession, root: str, check_id: int = CHECK_ID, tolerances=SWEEP_TOLERANCES) -> DataFrame:
    """Matches at each tolerance, from one pass over the pairings.

    Each pairing needs only its largest measure difference: it matches at every
    tolerance at or above it, given equal keys.
    """
    rec = pair_sides(
        _source(spark, root, check_id),
        _target(spark, root, check_id, CUTOFF, OPERATOR),
        checks.lookup_check(check_catalog(spark, root), check_id).measures,
    )
    zero = F.lit(Decimal("0"))
    diffs = [
        F.abs(F.coalesce(F.col(m), zero) - F.coalesce(F.col(m + TARGET_SUFFIX), zero)) for m in rec.measures
    ]
    worst = F.greatest(*diffs) if len(diffs) > 1 else (diffs[0] if diffs else zero)
    keys_equal = F.coalesce(key_equality(rec.keys, rec.text_columns, False), F.lit(False))
    aggs = [F.count(F.lit(1)).alias("rows")] + [
        F.count(F.when(keys_equal & (worst <= F.lit(Decimal(t))), 1)).alias(f"m{i}") for i, t in enumerate(tolerances)
    ]
    totals = rec.frame.agg(*aggs)
    stack = ", ".join(f"cast('{t}' as decimal(29,2)), m{i}" for i, t in enumerate(tolerances))
    return totals.selectExpr(f"stack({len(tolerances)}, {stack}) as (tolerance, matches)", "rows")


def pair_missing_extra(spark: SparkSession, root: str, check_id: int = CHECK_ID) -> DataFrame:
    """Pair leftover missing and target-only rows that differ by text padding or case."""
    rec = reconciled(spark, root, check_id)
    f = rec.frame
    src_cols = rec.columns
    tgt_cols = [c + TARGET_SUFFIX for c in src_cols]
    sources = f.where((F.col("status") == "missing") & any_of(F.col(c).isNotNull() for c in src_cols))
    targets = f.where(all_of(F.col(c).isNull() for c in src_cols))
    block = ["cutoff_date", "entity_type", "entity_code", "office_code", "vintage", "product_key"]
    s = sources.withColumn("product_key", F.upper(F.trim(F.col("product_code")))).withColumn(
        "_key", _key_text(sources, src_cols)
    )
    t = targets.select(
        *[F.col(c + TARGET_SUFFIX).alias(c) for c in ("cutoff_date", "entity_type", "entity_code", "office_code", "vintage")],
        F.upper(F.trim(F.col("product_code" + TARGET_SUFFIX))).alias("product_key"),
        F.col("product_code" + TARGET_SUFFIX),
        F.col("principal" + TARGET_SUFFIX),
        _key_text(targets, tgt_cols).alias("_key"),
    )
    s = s.where(all_of(F.col(c).isNotNull() for c in block))
    t = t.where(all_of(F.col(c).isNotNull() for c in block))
    pairs = pair_leftovers(
        s,
        t,
        block,
        value=("product_code", "product_code" + TARGET_SUFFIX),
        amount=("principal", "principal" + TARGET_SUFFIX),
        key=("_key", "_key"),
    )
    return pairs.select(
        "cutoff_date",
        "entity_type",
        "entity_code",
        "office_code",
        "vintage",
        F.col("s_value").alias("product_code"),
        F.col("t_value").alias("product_code_tgt"),
        F.col("s_amount").alias("principal"),
        F.col("t_amount").alias("principal_tgt"),
        "diff",
    )


# --- loan vintages ---------------------------------------------------------------


def vintage_arrears_curves(spark: SparkSession, root: str) -> DataFrame:
    """Past-due share of each loan vintage as it ages, per report and product, beside its share one age earlier.

    A vintage is written yyyymm; its age is the number of months from that month to the cut-off date.
    """
    months = 12 * F.year("fecha_corte") + F.month("fecha_corte") - 12 * F.floor(F.col("vintage") / 100) - F.col("vintage") % 100
    cohort = ["report", "product_code", "vintage"]
    ages = read_table(spark, root, "migrated_balances").groupBy(*cohort, months.cast("int").alias("months_on_book")).agg(
        F.sum("principal").alias("principal"), F.coalesce(F.sum("past_due"), F.lit(0.0)).alias("past_due"), F.sum("loans").alias("loans"))
    shares = ages.withColumn("past_due_share", F.when(F.col("principal") != 0, F.col("past_due") / F.col("principal")))
    earlier = F.lag("past_due_share").over(Window.partitionBy(*cohort).orderBy("months_on_book"))
    return shares.withColumn("previous_share", earlier)


# --- extract quality ------------------------------------------------------------


def extract_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per check and extract column: rows, nulls, empty, padded and distinct values."""
    legacy = read_table(spark, root, "legacy_balances")
    pairs = ", ".join(f"'{c}', `{c}`" for c in BALANCES_EXTRACT_COLUMNS)
    cells = legacy.selectExpr("check_id", f"stack({len(BALANCES_EXTRACT_COLUMNS)}, {pairs}) as (column, value)")
    v = F.col("value")
    empty = F.trim(v) == F.lit("")
    return cells.groupBy("check_id", "column").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(v.isNull(), 1)).alias("nulls"),
        F.count(F.when(empty, 1)).alias("empties"),
        F.count(F.when(~empty & (v != F.trim(v)), 1)).alias("padded"),
        F.countDistinct(v).alias("distinct_values"),
    )


def validate_extract(spark: SparkSession, root: str) -> DataFrame:
    """Extract rows that cannot be reconciled cleanly, one row per problem.

    Identical rows are grouped first (a partial aggregate before the shuffle),
    so a row repeated many times costs one output row per problem.
    """
    legacy = read_table(spark, root, "legacy_balances")
    fields = ["check_id", *BALANCES_EXTRACT_COLUMNS]
    # A row delivered by two origins is no repeat, so repeats are counted within each origin.
    grouped = legacy.groupBy("origin", *fields).agg(F.count(F.lit(1)).alias("copies"))

    def blank(c):
        return F.col(c).isNull() | (F.trim(F.col(c)) == F.lit(""))

    def present_not_number(c):
        return ~blank(c) & ~F.trim(F.col(c)).rlike(NUMBER_PATTERN)

    d = F.col("tie_fecha")
    bad_date = ~F.coalesce(
        d.rlike(DATE_TEXT_PATTERN) & F.try_to_date(F.substring(d, 1, 10), "yyyy-MM-dd").isNotNull(),
        F.lit(False),
    )
    problems = F.array(
        F.when(bad_date, F.struct(F.lit("bad_date").alias("p"), F.col("copies").alias("n"))),
        F.when(
            any_of(blank(c) for c in ("entity_type", "entity_code", "office_code", "product_code", "vintage")),
            F.struct(F.lit("null_key").alias("p"), F.col("copies").alias("n")),
        ),
        F.when(
            any_of(present_not_number(c) for c in ("principal", "past_due", "loans")),
            F.struct(F.lit("bad_number").alias("p"), F.col("copies").alias("n")),
        ),
        F.when(
            F.col("product_code") != F.trim(F.col("product_code")),
            F.struct(F.lit("padded_text").alias("p"), F.col("copies").alias("n")),
        ),
        F.when(
            F.col("copies") > 1,
            F.struct(F.lit("repeated").alias("p"), (F.col("copies") - 1).alias("n")),
        ),
    )
    exploded = grouped.select(*fields, F.explode(F.filter(problems, lambda x: x.isNotNull())).alias("x"))
    return exploded.groupBy(*fields, F.col("x.p").alias("problem")).agg(F.sum("x.n").cast("bigint").alias("row_count"))
