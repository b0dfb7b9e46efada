"""A full outer join that stays whole and balanced when a few keys hold most rows.

Adaptive execution splits hot keys of inner and one-sided joins, but not of a full
outer join.  Here the frequent keys are measured first and dealt over several cells:
a hot key's rows of one side are spread over the cells, and the rows they may pair
with are copied to each of them.  Every pair then meets in exactly one cell, so m rows
facing n rows still give m x n pairings, and one join over one shuffle of each side
does the work.

Measuring reads the key columns only and moves nothing but small sketches.
"""

from __future__ import annotations

from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cuadre.functions.compare import all_of

# A key is hot when it holds more than this share of a side's rows, so a side has at most
# 1 / HOT_SHARE hot keys however large it is.
HOT_SHARE = 1 / 1000

# Fewer rows than this never burden a task, whatever their share.
MIN_HOT_ROWS = 100_000

# Entries of the frequency sketch; its error is below a quarter of HOT_SHARE.
SKETCH_ITEMS = 16_384


def comparable(source: DataFrame, target: DataFrame, pairs: list[tuple[str, str]]) -> list[tuple[Column, Column]]:
    """Each key pair as two expressions of one type; text facing a number is compared as text."""
    out = []
    for s, t in pairs:
        a, b = source.schema[s].dataType, target.schema[t].dataType
        if a == b:
            out.append((F.col(s), F.col(t)))
        elif isinstance(a, T.StringType) or isinstance(b, T.StringType):
            out.append((F.col(s).cast("string"), F.col(t).cast("string")))
        else:
            common = source.select(F.col(s).alias("k")).limit(0).union(target.select(F.col(t).alias("k")).limit(0)).schema["k"].dataType
            out.append((F.col(s).cast(common), F.col(t).cast(common)))
    return out


def hot_keys(source: DataFrame, target: DataFrame, keys: list[tuple[Column, Column]], null_safe: bool, min_rows: int) -> list[tuple]:
    """The frequent keys of either side with the number of parts each side's rows are dealt into.

    Returns (key values..., source parts, target parts, whether the key pairs), at most
    2 / HOT_SHARE rows. Counts are exact; the sketch only names the candidates.
    """
    names = [f"k{i}" for i in range(len(keys))]
    both = source.select(F.lit(True).alias("is_source"), *[a.alias(n) for n, (a, _) in zip(names, keys)]).union(
        target.select(F.lit(False).alias("is_source"), *[b.alias(n) for n, (_, b) in zip(names, keys)]))
    hashed = both.withColumn("h", F.xxhash64(*names))
    top = hashed.groupBy("is_source").agg(
        F.count(F.lit(1)).alias("n"), F.expr(f"approx_top_k(h, {ceil(2 / HOT_SHARE)}, {SKETCH_ITEMS})").alias("top")).collect()
    limits = {r["is_source"]: max(min_rows, int(r["n"] * HOT_SHARE)) for r in top}
    candidates = {i["item"] for r in top for i in r["top"] if i["count"] > limits[r["is_source"]] / 2}
    if not candidates:
        return []
    counts = hashed.where(F.col("h").isin(sorted(candidates))).groupBy(*names).agg(
        F.count_if("is_source").alias("s"), F.count_if(~F.col("is_source")).alias("t"))
    s_limit, t_limit = limits.get(True, min_rows), limits.get(False, min_rows)
    out = []
    for r in counts.where((F.col("s") > s_limit) | (F.col("t") > t_limit)).collect():
        values = [r[n] for n in names]
        pairs = r["s"] > 0 and r["t"] > 0 and (null_safe or None not in values)
        out.append((*values, max(1, ceil(r["s"] / s_limit)), max(1, ceil(r["t"] / t_limit)), pairs))
    return out


def full_join(
    source: DataFrame, target: DataFrame, pairs: list[tuple[str, str]], null_safe: bool = False, min_rows: int = MIN_HOT_ROWS
) -> DataFrame:
    """Full outer join of two tables without common column names, on ``pairs`` of (source, target) columns.

    NULL keys pair only when ``null_safe`` is set.
    """
    keys = comparable(source, target, pairs)
    same = all_of(a.eqNullSafe(b) if null_safe else a == b for a, b in keys)
    hot = hot_keys(source, target, keys, null_safe, min_rows)
    if not hot:
        return source.join(target, same, "full")
    key_types = source.select(*[a.alias(f"_h{i}") for i, (a, _) in enumerate(keys)]).schema.fields
    schema = T.StructType([T.StructField(f.name, f.dataType) for f in key_types] + [
        T.StructField("_s_parts", T.IntegerType()), T.StructField("_t_parts", T.IntegerType()), T.StructField("_pairs", T.BooleanType())])
    table = F.broadcast(source.sparkSession.createDataFrame(hot, schema))  # at most 2 / HOT_SHARE rows

    def dealt(side: DataFrame, exprs: list[Column], own: str, other: str, mark: str) -> DataFrame:
        """Each row with its own part number and one copy for every part of the rows that it may pair with."""
        numbered = side.withColumn("_n", F.monotonically_increasing_id())
        found = numbered.join(table, all_of(e.eqNullSafe(F.col(f"_h{i}")) for i, e in enumerate(exprs)), "left")
        pairing = F.coalesce(F.col("_pairs"), F.lit(False))
        copies = F.when(pairing, F.col(f"_{other}_parts")).otherwise(F.lit(1))
        return found.select(
            *side.columns, pairing.alias(mark), (F.col("_n") % F.coalesce(F.col(f"_{own}_parts"), F.lit(1))).cast("int").alias(f"_{own}_in_{own}"),
            F.explode(F.sequence(F.lit(0), copies - 1)).alias(f"_{other}_in_{own}"))

    s = dealt(source, [a for a, _ in keys], "s", "t", "_s_hot")
    t = dealt(target, [b for _, b in keys], "t", "s", "_t_hot")
    cell = (F.col("_s_in_s") == F.col("_s_in_t")) & (F.col("_t_in_s") == F.col("_t_in_t"))
    joined = s.join(t, same & cell, "full")
    # A hot key that pairs has a partner in some cell, so a row alone in its cell is only a copy.
    copy_alone = (F.col("_t_hot").isNull() & F.col("_s_hot")) | (F.col("_s_hot").isNull() & F.col("_t_hot"))
    return joined.where(~F.coalesce(copy_alone, F.lit(False))).select(*source.columns, *target.columns)
