"""Error paths of the loader, and inputs that once gave wrong results.  All rows are made up for the tests."""

import datetime as dt

import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from cuadre.operators.reconcile import normalize_cutoff
from cuadre.plans import checks
from cuadre.plans import load as L
from cuadre.plans import loading_jobs as loading
from cuadre.plans import reconciliation_jobs as recon

FACT = {"format_code": 1, "entity_type": 1, "entity_code": 1, "format_id": 1, "severity": 1}


def facts(spark):
    row = spark.range(3).select(*[
        F.lit(dt.date(2024, 1, 31)).alias(c) if c == "cutoff_date" else F.lit(FACT.get(c)).cast(L.FACT_TYPES[c]).alias(c) for c in L.FACT_COLUMNS])
    return row


def test_failed_metrics_are_no_empty_result(spark, scratch, monkeypatch):
    def broken(self):
        raise RuntimeError("metrics lost")

    monkeypatch.setattr(type(Observation("x")), "get", property(broken))
    result = facts(spark).select("cutoff_date", F.lit("match").alias("status"), F.lit(dt.date(2025, 1, 15)).alias("validation_date"),
                                 F.lit(101).cast("bigint").alias("check_id"))
    with pytest.raises(RuntimeError, match="metrics lost"):
        checks.store_results(result, f"{scratch}/results")
    assert spark.read.parquet(f"{scratch}/results").count() == 3


def test_a_load_that_stops_leaves_the_table_as_it_was(spark, scratch):
    path = f"{scratch}/facts"
    L.replace_slices(spark, facts(spark), path, facts(spark))
    failing = facts(spark).unionByName(facts(spark).withColumn("severity", F.raise_error(F.lit("executor lost")).cast("int")))
    with pytest.raises(Exception, match="executor lost"):
        L.replace_slices(spark, failing, path, facts(spark))
    # Files without an entry for their slices are those of a run that stopped between its two writes.
    facts(spark).withColumn("load_id", F.lit(2**62)).write.mode("append").partitionBy("load_id", *L.PERIOD_KEYS).parquet(f"{path}/facts")
    assert L.read_facts(spark, path).count() == 3
    L.replace_slices(spark, facts(spark).limit(1), path, facts(spark))
    assert L.read_facts(spark, path).count() == 1


def test_unreadable_fact_table_raises(spark, scratch):
    from pathlib import Path

    Path(scratch, "slices").mkdir()
    Path(scratch, "slices", "part-0.parquet").write_text("not a parquet file")
    with pytest.raises(Exception):
        L.read_facts(spark, scratch).collect()
    assert L.read_facts(spark, f"{scratch}/nothing-here").count() == 0


def test_only_whole_dates_are_cutoffs(spark):
    texts = ["2024-01-31", "2024-01-31 00:00:00", "202401", "2024", "2024-01-31 abc", None]
    got = [r[0] for r in normalize_cutoff(spark.createDataFrame([(t, 1) for t in texts], "d string, x int")).collect()]
    assert got == [dt.date(2024, 1, 31)] * 2 + [None] * 4


def test_late_days_do_not_depend_on_the_zone(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    utc = sorted(map(tuple, loading.late_rows(spark, root).collect()))
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert sorted(map(tuple, loading.late_rows(spark, root).collect())) == utc
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_rows_of_two_origins_are_no_repeats(spark, data_dir, scratch):
    row = spark.read.parquet(f"{data_dir}/sf0.001/legacy_balances.parquet").limit(1).withColumn("tie_fecha", F.lit("bad"))
    row.withColumn("origin", F.lit("dw_a")).union(row.withColumn("origin", F.lit("dw_b"))).write.parquet(f"{scratch}/legacy_balances.parquet")
    got = {r["problem"]: r["row_count"] for r in recon.validate_extract(spark, scratch).collect()}
    assert got["bad_date"] == 2 and "repeated" not in got


def test_sample_lists_every_status(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    exact = {r[0] for r in recon.reconcile_check(spark, root).select("status").distinct().collect()}
    assert {r["status"] for r in recon.sample_reconcile(spark, root).collect()} == exact
