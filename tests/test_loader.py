"""Loader rules on a tiny hand-built report model."""

import datetime as dt
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from cuadre.operators import batches as B
from cuadre.operators.lookups import Dimensions
from cuadre.operators.parallel import spread
from cuadre.plans import load as L

END = dt.date(9999, 12, 31)
D1 = dt.date(2024, 1, 31)
ROW_SCHEMA = (
    "load_id string, submission_id string, format_code int, cutoff_date date, entity_type int, entity_code int, "
    "unit_code int, line_code int, seq bigint, received_at timestamp_ntz, col1 string, col2 string, col3 string, col4 string"
)


def dims(spark, formats=None):
    formats = formats or [(10, 500, dt.date(2020, 1, 1), END)]
    fv = spark.createDataFrame(formats, "format_id bigint, format_code int, valid_from date, valid_to date")
    ents = spark.createDataFrame([(7, 1, 5)], "entity_id bigint, entity_type int, entity_code int")
    cols = spark.createDataFrame(
        [(f * 10 + n, f, n, a, b) for f, _, a, b in formats for n in (1, 2, 3, 4)],
        "column_id bigint, format_id bigint, column_no int, valid_from date, valid_to date",
    )
    units = spark.createDataFrame(
        [(f * 10 + 1, f, 1, a, b) for f, _, a, b in formats], "unit_id bigint, format_id bigint, unit_code int, valid_from date, valid_to date"
    )
    lines = spark.createDataFrame(
        [(f * 100 + 1, f, f * 10 + 1, 1, a, b) for f, _, a, b in formats],
        "line_id bigint, format_id bigint, unit_id bigint, line_code int, valid_from date, valid_to date",
    )
    # column n declares type n: date, amount, integer, text
    uct = spark.createDataFrame(
        [(f * 10 + 1, f * 10 + n, n, a, b) for f, _, a, b in formats for n in (1, 2, 3, 4)],
        "unit_id bigint, column_id bigint, type_id bigint, valid_from date, valid_to date",
    )
    types = spark.createDataFrame([(1, "FECHA"), (2, "VALOR"), (3, "NUMERO"), (4, "DESCRIPCION")], "type_id bigint, type_name string")
    return Dimensions.from_frames(fv, ents, cols, units, lines, uct, types)


def row(sub="S1", code=5, unit=1, line=1, seq=1, date=D1, c1="15012024", c2="10.5", c3="3.9", c4="hola", fmt=500):
    return ("L", sub, fmt, date, 1, code, unit, line, seq, dt.datetime(2024, 2, 5), c1, c2, c3, c4)


def facts(spark, rows, d=None):
    df = spark.createDataFrame(rows, ROW_SCHEMA)
    batches = df.select(*L.SLICE_KEYS).distinct().withColumn("batch_id", F.lit(1).cast("bigint"))
    return L.build_facts(df, d or dims(spark), batches)


def test_slots_by_type(spark):
    out = {r["column_id"]: r for r in facts(spark, [row()]).collect()}
    assert out[101]["date_value"] == dt.date(2024, 1, 15)
    assert out[102]["amount_value"] == 10.5
    assert out[103]["integer_value"] == 3
    assert out[104]["text_value"] == "hola"
    for r in out.values():
        assert sum(r[c] is not None for c in ("amount_value", "integer_value", "date_value", "text_value")) == 1


@pytest.mark.parametrize("text,expected", [("3.9", 3), ("-3.9", -3), ("3e9", None)])
def test_integer_cells(spark, text, expected):
    out = {r["column_id"]: r for r in facts(spark, [row(c3=text)]).collect()}
    assert out[103]["integer_value"] == expected


def test_zero_date_and_text_rules(spark):
    out = {r["column_id"]: r for r in facts(spark, [row(c1="0", c4="x" * 300, c2="N/A")]).collect()}
    assert out[101]["date_value"] is None
    assert len(out[104]["text_value"]) == 250
    assert 102 not in out  # a non-number amount yields no fact


def test_bounds_and_versions(spark):
    on_bound = [(10, 500, D1, D1)]
    assert facts(spark, [row()], dims(spark, on_bound)).count() == 4
    open_end = [(10, 500, dt.date(2020, 1, 1), None)]
    assert facts(spark, [row()], dims(spark, open_end)).count() == 0  # NULL bound never matches
    overlap = [(10, 500, dt.date(2020, 1, 1), END), (11, 500, dt.date(2023, 1, 1), END)]
    assert facts(spark, [row()], dims(spark, overlap)).count() == 8  # one fact per version


def test_unknown_unit_and_entity(spark):
    out = facts(spark, [row(unit=9, code=6)]).collect()
    assert out and all(r["unit_id"] is None and r["line_id"] is None and r["entity_id"] is None for r in out)
    assert all(r["text_value"] is None and r["date_value"] is None for r in out)


def load_once(spark, scratch, rows, registry=None, also=None):
    registry = registry or B.BatchRegistry(spark, f"{scratch}/registry")
    status = B.StatusLog(spark, f"{scratch}/status")
    df = spark.createDataFrame(rows, ROW_SCHEMA)
    L.load_report(spark, df, dims(spark), registry, f"{scratch}/facts", status, dt.datetime(2025, 1, 1), also_replace=also)
    return L.read_facts(spark, f"{scratch}/facts"), registry, status


def test_reload_replaces_and_empties(spark, scratch):
    first, registry, _ = load_once(spark, scratch, [row(), row(code=6, seq=2)])
    assert first.count() == 8
    # reload entity 5 with a row that yields nothing and entity 6 unchanged
    again, _, status = load_once(spark, scratch, [row(c1=None, c2=None, c3=None, c4=None), row(code=6, seq=2)], registry)
    again = again.collect()
    assert [r for r in again if r["entity_code"] == 5] == []
    assert len([r for r in again if r["entity_code"] == 6]) == 4
    twice, _, _ = load_once(spark, scratch, [row(code=6, seq=2)], registry)
    assert sorted(map(tuple, twice.collect())) == sorted(map(tuple, again))
    final = B.batch_status(status.read()).collect()
    assert {r["status"] for r in final} == {"Successful"}


def test_a_reload_writes_its_own_facts_once(spark, scratch):
    """Neighbours in the same period are not written again, and nothing is staged."""
    _, registry, _ = load_once(spark, scratch, [row(), row(code=6, seq=2)])
    first = set(Path(f"{scratch}/facts").rglob("*.parquet"))
    out, _, _ = load_once(spark, scratch, [row(c2="99.5")], registry)
    added = [str(p) for p in set(Path(f"{scratch}/facts").rglob("*.parquet")) - first]
    assert spark.read.parquet(*[p for p in added if "/slices/" not in p]).count() == 4 and out.count() == 8
    assert sorted(p.name for p in Path(f"{scratch}/facts").iterdir()) == ["facts", "slices"]


REQUEST = "request_id bigint, format_code int, cutoff_date date, entity_type int, entity_code int, substitute_type int"


def test_requests_load_under_the_substitute_type(spark, scratch):
    """Entity 5 is asked for as type 9 but kept under type 1; entity 6 is asked for as type 9 and has nothing there."""
    registry, status = B.BatchRegistry(spark, f"{scratch}/registry"), B.StatusLog(spark, f"{scratch}/status")
    rows = spark.createDataFrame([row(), row(code=6, seq=2), row(code=7, seq=3)], ROW_SCHEMA)
    typed_nine = rows.where("entity_code = 5").withColumn("entity_type", F.lit(9))
    rows = rows.unionByName(typed_nine)
    L.load_report(spark, rows, dims(spark), registry, f"{scratch}/facts", status)
    old = L.read_facts(spark, f"{scratch}/facts").withColumn("severity", F.lit(0))
    L.replace_slices(spark, old, f"{scratch}/facts", L.slice_loads(spark, f"{scratch}/facts"))
    requests = spark.createDataFrame(
        [(1, 500, D1, 9, 5, 1), (2, 500, D1, 9, 5, 1), (3, 500, D1, 9, 6, None), (4, 500, D1, 1, 7, 3)], REQUEST)
    tables = []
    for _ in range(2):
        L.load_requested(spark, rows, requests, dims(spark), registry, f"{scratch}/facts", status)
        tables.append(sorted(map(tuple, L.read_facts(spark, f"{scratch}/facts").collect()), key=repr))
    assert tables[0] == tables[1]
    severity = {(r[-2], r[-1]): r[-4] for r in tables[0]}
    assert severity == {(1, 5): 1, (9, 5): 0, (1, 6): 0, (1, 7): 0} and len(tables[0]) == 16


def test_a_scheduled_slice_registers_only_its_own_file(spark, scratch):
    """The slice was delivered twice; its first submission is its file, and it follows the registry's largest id."""
    registry = B.BatchRegistry(spark, f"{scratch}/registry")
    registry.append(spark.createDataFrame([(70, 8, "OTHER", D1, 1, 5, "S0", dt.datetime(2024, 2, 1))], B.REGISTRY_SCHEMA))
    rows = spark.createDataFrame([row(sub="S2"), row(sub="S1", seq=2)], ROW_SCHEMA)
    L.load_report(spark, rows, dims(spark), registry, f"{scratch}/facts", B.StatusLog(spark, f"{scratch}/status"),
                  files=B.submission_ids(rows).select(*B.FILE_KEYS))
    assert {r["batch_id"] for r in L.read_facts(spark, f"{scratch}/facts").collect()} == {71}
    assert sorted((r["batch_id"], r["submission_id"]) for r in registry.read().collect()) == [(70, "S0"), (71, "S1")]


def test_reload_of_one_slice_keeps_its_period_neighbours(spark, scratch):
    first, registry, _ = load_once(spark, scratch, [row(), row(code=6, seq=2)])
    before = sorted(map(tuple, first.where("entity_code = 6").collect()), key=repr)
    out, _, _ = load_once(spark, scratch, [row(c2="99.5")], registry)
    rows = out.collect()
    assert sorted((tuple(r) for r in rows if r["entity_code"] == 6), key=repr) == before
    assert [r["amount_value"] for r in rows if r["entity_code"] == 5 and r["amount_value"] is not None] == [99.5]


def test_slice_layout_replaces_in_place(spark, scratch):
    registry = B.BatchRegistry(spark, f"{scratch}/registry")
    status = B.StatusLog(spark, f"{scratch}/status")
    for c2 in ("1.5", "2.5"):
        df = spark.createDataFrame([row(c2=c2), row(code=6, seq=2)], ROW_SCHEMA)
        L.load_report(spark, df, dims(spark), registry, f"{scratch}/facts", status, partition_by=L.SLICE_KEYS)
    out = L.read_facts(spark, f"{scratch}/facts").collect()
    assert len(out) == 8 and 2.5 in [r["amount_value"] for r in out]


def test_unknown_entity_reload_has_no_duplicates(spark, scratch):
    load_once(spark, scratch, [row(code=6)])
    out, _, _ = load_once(spark, scratch, [row(code=6)])
    assert out.count() == 4


def test_batch_ids_per_file(spark, scratch):
    rows = [row(fmt=500), row(fmt=501, seq=2), row(sub="S2", date=dt.date(2024, 2, 29), seq=3)]
    df = spark.createDataFrame(rows, ROW_SCHEMA)
    reg = spark.createDataFrame(
        [(40, 8, "VINTAGE_LOAD", D1, 1, 5, "S1", dt.datetime(2024, 2, 1)), (90, 8, "vintage_load", dt.date(2024, 2, 29), 1, 5, "S2", dt.datetime(2024, 3, 1))],
        B.REGISTRY_SCHEMA,
    )
    got = {r["submission_id"]: r for r in B.assign_batch_ids(B.files_of(df), reg).collect()}
    assert got["S1"]["batch_id"] == 40 and not got["S1"]["is_new"]  # two formats, one batch
    assert got["S2"]["batch_id"] == 91 and got["S2"]["is_new"]  # other spelling: new id after the largest


def test_dense_sequence_is_gapless(spark):
    df = spark.range(1000).select((F.col("id") * 7 % 1000).alias("k"))
    out = B.dense_sequence(df, ["k"], 11, "n", partitions=5).collect()
    assert sorted(r["n"] for r in out) == list(range(11, 1011))
    assert all(r["n"] == r["k"] + 11 for r in out)


def test_batch_status_ties_and_default_state(spark):
    ev = spark.createDataFrame(
        [(1, "Running", None, 5), (1, "Failed", None, 5), (2, "Successful", None, 3), (2, "Running", None, 1)],
        "batch_id bigint, status string, sqlstate string, event_seq bigint",
    )
    got = {r["batch_id"]: r for r in B.batch_status(ev).collect()}
    assert got[1]["status"] == "Failed" and got[1]["sqlstate"] == "HY000" and got[1]["events"] == 2
    assert got[2]["status"] == "Successful" and got[2]["sqlstate"] is None


def test_what_cells_share_is_looked_up_once_for_a_row(spark):
    """Entity, unit and line are joined below the step that unpivots rows; only columns and types above it."""
    plan = facts(spark, [row()])._jdf.queryExecution().optimizedPlan().toString()
    above, below = plan.split("Generate stack", 1)
    assert all(c in above for c in ("c_column_no", "ct_type_id"))
    assert all(c not in above and c in below for c in ("e_entity_code", "u_unit_code", "l_line_code"))


def test_spreading_runs_no_job(spark):
    """The rows are numbered by a window, which needs a shuffle; deciding how to spread them must not run it."""
    rows = spark.range(100).selectExpr("id", "row_number() OVER (PARTITION BY id % 3 ORDER BY id) AS seq")
    spark.sparkContext.setJobGroup("spreading", "")
    try:
        spread(rows, 1000)
        assert not spark.sparkContext.statusTracker().getJobIdsForGroup("spreading")
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
