"""Physical plans: broadcast lookups, pushed filters, no Python on the hot paths."""

import datetime as dt

from cuadre.plans import loading_jobs as loading
from cuadre.plans import reconciliation_jobs as recon
from cuadre.sources.submissions import read_submissions

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas")


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_fact_build_uses_hash_joins_only(spark, data_dir):
    p = plan(loading.lazy_facts(spark, f"{data_dir}/sf0.001"))
    assert "BroadcastHashJoin" in p
    assert "NestedLoopJoin" not in p and "CartesianProduct" not in p
    assert not any(n in p for n in PYTHON_NODES)


def test_reconciliation_pushes_filters_and_stays_in_the_jvm(spark, data_dir):
    p = plan(recon.reconcile_check(spark, f"{data_dir}/sf0.001"))
    assert "EqualTo(check_id,101)" in p
    assert "EqualTo(report,PORTFOLIO)" in p
    assert not any(n in p for n in PYTHON_NODES)


def test_submission_scan_prunes_partitions(spark, data_dir, scratch):
    rows = spark.read.parquet(f"{data_dir}/sf0.001/report_rows.parquet")
    rows.write.partitionBy("format_code", "cutoff_date").parquet(f"{scratch}/wide")
    table = spark.read.parquet(f"{scratch}/wide")
    p = plan(read_submissions(table, 311, dt.date(2024, 6, 30), 1, 5))
    assert "PartitionFilters: [isnotnull(format_code" in p and "(format_code#" in p
    assert "PushedFilters: [IsNotNull(entity_type), IsNotNull(entity_code), EqualTo(entity_type,1)" in p
