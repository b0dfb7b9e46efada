"""Compare two legacy sides and the migrated one at once, to see which of the three is wrong.

A pairwise reconciliation tells that two sides differ, but not whose value is right.  With a
second warehouse as witness, the side that disagrees with two agreeing ones stands out.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cuadre.functions.compare import DEFAULT_TOLERANCE, any_of
from cuadre.operators.reconcile import TARGET_SUFFIX, prepare_sides, split_roles
from cuadre.operators.report import as_text

SUM = "decimal(38,2)"


def _agree(a: Column, b: Column, tolerance) -> Column:
    """Both lack the group (no sum), or their sums are close."""
    return F.coalesce(F.abs(a - b) <= F.lit(tolerance), a.isNull() & b.isNull())


def disagreements(
    sources: dict[str, DataFrame], target: DataFrame, measures, target_name: str = "migrated", tolerance=DEFAULT_TOLERANCE
) -> DataFrame:
    """One row per date, key and measure on which two of three sides disagree.

    ``sources`` names two extracts of the same columns.  Each side's measures are summed by date
    and key, so repeated and split rows do not count as differences.  A row with a null in its
    date or key stands alone.  The result has each side's sum, null where it lacks the group,
    and in ``odd_side`` the side that disagrees with both others while these agree, else ``unclear``.

    All sides are summed in one pass: one shuffle of partial sums, whatever the number of rows of a key.
    """
    first = next(iter(sources.values()))
    roles = split_roles(first, target, measures)
    titles = {s: t.upper() for s, t in roles.pairs if s in roles.measures}
    keys = ["cutoff_date", *roles.keys]
    sides = {}
    for name, source in sources.items():
        typed, typed_target, columns = prepare_sides(source, target, roles)
        sides[name] = typed
    sides[target_name] = typed_target.select(*[F.col(c + TARGET_SUFFIX).alias(c) for c in columns])
    as_words = {k for k in keys if any(isinstance(df.schema[k].dataType, T.StringType) for df in sides.values())}

    def labelled(name: str, df: DataFrame) -> DataFrame:
        cols = [as_text(F.col(k), df.schema[k].dataType).alias(k) if k in as_words else F.col(k) for k in keys]
        return df.select(F.lit(name).alias("side"), *cols, *[F.coalesce(F.col(m), F.lit(0)).cast("decimal(29,2)").alias(m) for m in roles.measures])

    rows = reduce(DataFrame.unionByName, [labelled(*side) for side in sides.items()])
    alone = F.when(any_of(F.col(k).isNull() for k in keys), F.monotonically_increasing_id())
    sums = rows.withColumn("alone", alone).groupBy(*keys, "alone").agg(*[
        F.struct(*[F.sum(F.when(F.col("side") == name, F.col(m))).cast(SUM).alias(name) for name in sides]).alias(f"sum_{m}")
        for m in roles.measures
    ])
    types = {f.name: f.dataType for f in sums.schema.fields}
    key = F.concat_ws("|", *[F.coalesce(as_text(F.col(k), types[k]), F.lit("")) for k in roles.keys])
    each = F.array(*[F.struct(F.lit(title).alias("measure"), F.col(f"sum_{m}").alias("sums")) for m, title in titles.items()])
    compared = sums.select("cutoff_date", key.alias("key"), F.inline(each)).select("cutoff_date", "key", "measure", "sums.*")

    a, b, c = sides
    ab, ac, bc = (_agree(F.col(x), F.col(y), tolerance) for x, y in ((a, b), (a, c), (b, c)))
    odd = F.when(bc & ~ab & ~ac, a).when(ac & ~ab & ~bc, b).when(ab & ~ac & ~bc, c).otherwise("unclear")
    return compared.where(~(ab & ac & bc)).withColumn("odd_side", odd)
