"""One-to-one pairing of leftover missing and extra rows.

After a reconciliation, a source row and a target row that differ only by
text padding or case show up as one ``missing`` and one ``extra`` row.  This
operator pairs such leftovers greedily: among all allowed pairs the one with
the smallest amount difference is taken first (ties by the smaller source,
then target, key text) and both rows leave the pool; it stops when no allowed
pair remains.

Pairs may only form inside a block of equal keys, so blocks are independent
and Spark matches them in parallel, one pandas group per block.  Inside a
block the greedy works on amounts in cents with a heap that holds each
source's best free partner, so a block never materialises all of its
source-target pairs.
"""

from __future__ import annotations

import heapq
from bisect import bisect_left

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PAIR_COLUMNS = ["s_value", "t_value", "s_amount", "t_amount", "diff_cents"]


def pair_leftovers(
    sources: DataFrame,
    targets: DataFrame,
    block: list[str],
    value: tuple[str, str],
    amount: tuple[str, str],
    key: tuple[str, str],
    tolerance_cents: int = 10,
) -> DataFrame:
    """Greedily pair source and target rows of equal ``block`` keys.

    ``value``, ``amount`` and ``key`` name, for the source and the target, the
    text column reported with each pair, the decimal amount compared (NULL as
    0) and the text that breaks ties.  Returns the block keys, both values,
    both amounts and their absolute difference.
    """
    s_value, t_value = value
    s_amount, t_amount = amount
    s_key, t_key = key

    def side(df: DataFrame, tag: str, v: str, a: str, k: str) -> DataFrame:
        cents = (F.coalesce(F.col(a), F.lit(0).cast("decimal(29,2)")) * 100).cast("bigint")
        return df.select(
            *[F.col(c) for c in block],
            F.lit(tag).alias("side"),
            F.col(v).alias("value"),
            F.col(a).cast("string").alias("amount"),
            cents.alias("cents"),
            F.col(k).alias("key"),
        )

    both = side(sources, "s", s_value, s_amount, s_key).unionByName(
        side(targets, "t", t_value, t_amount, t_key)
    )
    # Only blocks holding both sides can pair; the rest never reach Python.
    two_sided = both.groupBy(*block).agg(F.countDistinct("side").alias("_sides")).where(F.col("_sides") == 2)
    both = both.join(two_sided.select(*block), block, "left_semi")
    block_fields = [f for f in both.schema.fields if f.name in block]
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in block_fields)
    schema += ", s_value string, t_value string, s_amount string, t_amount string, diff_cents bigint"

    def greedy(block: pd.DataFrame, tolerance_cents: int) -> list[tuple[int, int, int]]:
        """(source index, target index, difference) for one block, in pick order."""
        src = block[block["side"] == "s"].reset_index(drop=True)
        tgt = block[block["side"] == "t"].reset_index(drop=True)
        if src.empty or tgt.empty:
            return []
        s_cents = src["cents"].astype("int64").tolist()
        s_keys = src["key"].tolist()
        t_cents = tgt["cents"].astype("int64").tolist()
        free: dict[int, list] = {}
        for i, (c, k) in enumerate(zip(t_cents, tgt["key"].tolist())):
            free.setdefault(c, []).append((k, i))
        for lst in free.values():
            lst.sort()

        def best(j: int):
            a = s_cents[j]
            for d in range(tolerance_cents + 1):
                options = [free[v][0] for v in {a - d, a + d} if free.get(v)]
                if options:
                    k, i = min(options)
                    return (d, s_keys[j], k, j, i)
            return None

        heap = [b for b in (best(j) for j in range(len(src))) if b is not None]
        heapq.heapify(heap)
        taken: set[int] = set()
        out = []
        while heap:
            d, _, tk, j, i = heapq.heappop(heap)
            if i in taken:
                b = best(j)
                if b is not None:
                    heapq.heappush(heap, b)
                continue
            taken.add(i)
            lst = free[t_cents[i]]
            del lst[bisect_left(lst, (tk, i))]
            out.append((j, i, d))
        return out

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        picks = greedy(pdf, tolerance_cents)
        src = pdf[pdf["side"] == "s"].reset_index(drop=True)
        tgt = pdf[pdf["side"] == "t"].reset_index(drop=True)
        rows = []
        for j, i, d in picks:
            rows.append(
                [src.at[j, c] for c in block]
                + [src.at[j, "value"], tgt.at[i, "value"], src.at[j, "amount"], tgt.at[i, "amount"], d]
            )
        return pd.DataFrame(rows, columns=block + PAIR_COLUMNS)

    paired = both.groupBy(*block).applyInPandas(run, schema)
    return paired.select(
        *block,
        "s_value",
        "t_value",
        F.col("s_amount").cast("decimal(29,2)").alias("s_amount"),
        F.col("t_amount").cast("decimal(29,2)").alias("t_amount"),
        (F.col("diff_cents").cast("decimal(29,2)") / 100).cast("decimal(29,2)").alias("diff"),
    )
