"""The balanced full outer join against a brute-force pairing, and the shape of its plan."""

from collections import Counter

import pytest

from cuadre.operators.skew import full_join


def brute(source, target, null_safe):
    def same(a, b):
        return all(x == y and (null_safe or x is not None) for x, y in zip(a, b))

    out = [s + t for s in source for t in target if same(s[:2], t[:2])]
    out += [s + (None,) * 3 for s in source if not any(same(s[:2], t[:2]) for t in target)]
    out += [(None,) * 3 + t for t in target if not any(same(s[:2], t[:2]) for s in source)]
    return Counter(out)


@pytest.mark.parametrize("null_safe", [False, True])
@pytest.mark.parametrize("min_rows", [5, 100_000])
def test_hot_keys_keep_every_pairing(spark, null_safe, min_rows):
    source = [(1, "hot", i % 7) for i in range(60)] + [(2, "only here", 0)] * 30 + [(None, "n", i) for i in range(20)]
    source += [(i, "cold", i) for i in range(3, 20)]
    target = [(1, "hot", i) for i in range(25)] + [(9, "only there", 1)] * 40 + [(None, "n", i) for i in range(15)]
    target += [(i, "cold", i) for i in range(10, 30)] + [(3, "cold", 1), (3, "cold", 1)]
    s = spark.createDataFrame(source, "k int, p string, v int").repartition(3)
    t = spark.createDataFrame(target, "k_t bigint, p_t string, v_t int").repartition(2)
    got = full_join(s, t, [("k", "k_t"), ("p", "p_t")], null_safe, min_rows)
    assert got.columns == ["k", "p", "v", "k_t", "p_t", "v_t"]
    assert Counter(tuple(r) for r in got.collect()) == brute(source, target, null_safe)


def test_text_facing_a_number_is_compared_as_text(spark):
    s = spark.createDataFrame([("7", 1), ("07", 2)], "k string, v int")
    t = spark.createDataFrame([(7, 3)], "k_t int, v_t int")
    got = {tuple(r) for r in full_join(s, t, [("k", "k_t")]).collect()}
    assert got == {("7", 1, 7, 3), ("07", 2, None, None)}


def test_one_of_the_sides_is_empty(spark):
    s = spark.createDataFrame([(1, 1)] * 50, "k int, v int")
    t = spark.createDataFrame([], "k_t int, v_t int")
    assert full_join(s, t, [("k", "k_t")], min_rows=5).count() == 50
    assert full_join(t, s, [("k_t", "k")], min_rows=5).count() == 50


@pytest.mark.parametrize("min_rows", [5, 100_000])
def test_each_side_is_scanned_and_shuffled_once(spark, scratch, min_rows):
    spark.createDataFrame([(1 if i % 3 else i, i) for i in range(90)], "k int, v int").write.parquet(f"{scratch}/s")
    spark.createDataFrame([(1 if i % 3 else i, i) for i in range(60)], "k_t int, v_t int").write.parquet(f"{scratch}/t")
    joined = full_join(spark.read.parquet(f"{scratch}/s"), spark.read.parquet(f"{scratch}/t"), [("k", "k_t")], min_rows=min_rows)
    plan = joined._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan") == 2 and plan.count("Exchange hashpartitioning") == 2
    assert joined.count() == 60 * 40 + len({i for i in range(0, 90, 3)} | {i for i in range(0, 60, 3)})
