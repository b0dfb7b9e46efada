"""Checks run per delivery and over successive validation dates. All balances are made up for the tests."""

import datetime as dt

import pytest

from cuadre.plans import checks
from cuadre.plans import reconciliation_jobs as recon
from cuadre.plans import validation_jobs as validation
from cuadre.sources.extract import BALANCES_EXTRACT_COLUMNS

DAY = dt.date(2024, 6, 30)
RUNS = [dt.date(2025, 1, 8), dt.date(2025, 1, 10), dt.date(2025, 1, 15)]
QUERY = (
    "SELECT fecha_corte, entity_type, entity_code, office_code, product_code, vintage, principal, past_due, loans "
    "FROM migrated_balances WHERE report = '{informe}' AND format_code IN ({formatos}) AND fecha_corte {operador} DATE '{fecha_corte}'"
)
TEXT = "origin string, check_id bigint, " + ", ".join(f"{c} string" for c in BALANCES_EXTRACT_COLUMNS)
BALANCES = (
    "fecha_corte date, entity_type int, entity_code int, office_code int, product_code string, vintage int, "
    "report string, format_code int, principal double, past_due double, loans bigint"
)


def delivered(office, principal="100.00", origin="dw_a", check_id=101, date="2024-06-30", product="VIVI"):
    return (origin, check_id, date, "1", "007", str(office), product, "202401", principal, None, "3")


def migrated(office, principal=100.0):
    return (DAY, 1, 7, office, "VIVI", 202401, "P", 311, principal, None, 3)


def warehouse(spark, folder, legacy, balances=(), other=(), snapshots=()):
    """A warehouse folder with the given balances and checks 101 and 102."""
    catalog = [(i, QUERY, "311", "P", "principal, past_due, loans") for i in (101, 102)]
    tables = {
        "check_catalog": (catalog, "check_id bigint, target_sql string, formats string, report string, measures string"),
        "legacy_balances": (legacy, TEXT), "other_origin_balances": (list(other), TEXT), "migrated_balances": (list(balances), BALANCES),
        "migrated_snapshots": ([(v, *r) for v, r in snapshots], "validation_date date, " + BALANCES),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")
    return folder


def rows_of(df):
    return sorted(map(tuple, df.collect()), key=repr)


def write_csv(spark, rows, path):
    spark.createDataFrame(rows, TEXT).select(*BALANCES_EXTRACT_COLUMNS).repartition(2).write.option("header", True).option(
        "escape", '"').option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path)


def test_csv_delivery_gives_the_result_of_the_landed_extract(spark, scratch):
    legacy = [delivered(1), delivered(1), delivered(2, "50"), delivered(4, product=' a "b",\r\nc '), delivered(5, product="")]
    root = warehouse(spark, scratch, legacy, [migrated(1), migrated(2), migrated(3)])
    write_csv(spark, legacy, f"{scratch}/csv")
    got = rows_of(validation.run_check_from_csv(spark, root, f"{scratch}/csv", result_path=f"{scratch}/a"))
    assert got == rows_of(recon.run_check(spark, root, result_path=f"{scratch}/b"))
    assert sorted(r[-3] for r in got) == ["extra", "match", "match", "mismatch", "missing", "missing"]


@pytest.mark.parametrize("broken", [{"principal": "12,5"}, {"date": "2024"}, {"date": None}, {"date": "2024-13-01"}])
def test_unreadable_values_store_nothing(spark, scratch, broken):
    legacy = [delivered(1), delivered(2, **broken)]
    root = warehouse(spark, scratch, legacy, [migrated(1)])
    write_csv(spark, legacy, f"{scratch}/csv")
    for run in (lambda p: validation.run_check_from_csv(spark, root, f"{scratch}/csv", result_path=p),
                lambda p: recon.run_check(spark, root, result_path=p)):
        with pytest.raises(Exception, match="cannot be read"):
            run(f"{scratch}/results")
        with pytest.raises(Exception):
            spark.read.parquet(f"{scratch}/results").collect()


def test_csv_with_other_columns_is_refused(spark, scratch):
    root = warehouse(spark, scratch, [delivered(1)], [migrated(1)])
    spark.createDataFrame([(1, 2)], "a int, b int").write.option("header", True).csv(f"{scratch}/csv")
    with pytest.raises(Exception):
        validation.run_check_from_csv(spark, root, f"{scratch}/csv", result_path=f"{scratch}/results")


def test_each_origin_has_its_own_result(spark, scratch):
    root = warehouse(spark, scratch, [delivered(1), delivered(2)], [migrated(1), migrated(2)],
                     other=[delivered(1, origin="../Dw B"), delivered(1, "n/a", origin="broken")])
    base = f"{scratch}/results"
    got = validation.reconcile_all_origins(spark, root, result_base=base)
    counts = {(r["origin"], r["status"]): r["count"] for r in got.groupBy("origin", "status").count().collect()}
    assert counts == {("dw_a", "match"): 2, ("../Dw B", "match"): 1, ("../Dw B", "extra"): 1}
    with pytest.raises(Exception):
        spark.read.parquet(validation.origin_path(base, "broken")).collect()
    # A rerun of one origin leaves the table of the other as it was.
    before = rows_of(checks.read_results(spark, validation.origin_path(base, "dw_a")))
    rerun = spark.createDataFrame([delivered(2, "1", origin="../Dw B")], TEXT)
    validation.run_origins(spark, recon.check_catalog(spark, root), 101, rerun, base, recon.CUTOFF, "<=", recon.VALIDATION)
    assert rows_of(checks.read_results(spark, validation.origin_path(base, "dw_a"))) == before
    assert {r[0] for r in checks.read_results(spark, validation.origin_path(base, "../Dw B")).select("status").collect()} == {"mismatch", "extra"}


def snapshots():
    """Office 1 is wrong, right, wrong again; office 2 is mended by the second run; office 3 is always right."""
    amounts = {1: (5.0, 100.0, 5.0), 2: (5.0, 100.0, 100.0), 3: (100.0, 100.0, 100.0)}
    return [(v, migrated(o, a[i])) for o, a in amounts.items() for i, v in enumerate(RUNS)]


def test_status_counts_across_validation_dates(spark, scratch):
    legacy = [delivered(o) for o in (1, 2, 3)] + [delivered(1, "x", check_id=102)]
    root = warehouse(spark, scratch, legacy, snapshots=snapshots())
    got = {(r["validation_date"], r["status"]): (r["rows"], r["previous_rows"], r["change"])
           for r in validation.check_status_drift(spark, root).where("check_id = 101").collect()}
    assert [got[v, "match"] for v in RUNS] == [(1, None, None), (3, 1, 2), (2, 3, -1)]
    assert [got[v, "mismatch"] for v in RUNS] == [(2, None, None), (0, 2, -2), (1, 0, 1)]
    assert [got[v, "extra"] for v in RUNS] == [(0, None, None), (0, 0, 0), (0, 0, 0)] and len(got) == 12
    assert validation.check_status_drift(spark, root).where("check_id <> 101").count() == 0  # its amount cannot be read


def test_life_of_a_difference_that_reopens(spark, scratch):
    root = warehouse(spark, scratch, [delivered(o) for o in (1, 2, 3)], snapshots=snapshots() + [(RUNS[1], migrated(9))])
    got = {r["key"]: tuple(r)[3:] for r in validation.open_differences(spark, root).collect()}
    assert got == {
        "1|7|1|VIVI|202401": (RUNS[0], RUNS[2], 2, True),
        "1|7|2|VIVI|202401": (RUNS[0], RUNS[0], 1, False),
        "1|7|9|VIVI|202401": (RUNS[1], RUNS[1], 1, False),  # only the migrated side has it
    }
