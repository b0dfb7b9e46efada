"""Drop most rows that have no partner before a join moves them.

A set of keys of any size is noted in a bitmap of fixed size (2**26 bits, at most a million
numbers of 64 bits), which is small enough to be sent to every task. A row whose bit is not set has no partner; a
row whose bit is set may have one, so the exact join still follows where it matters.
With very many keys the bitmap fills up and lets more rows through, never fewer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cuadre.llm.text import free_name

BITS = 2**26


def _position(key: Column) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(BITS))


def maybe_in(df: DataFrame, key: Column, keys: DataFrame, keys_col: str, inside: bool = True) -> DataFrame:
    """The rows of ``df`` whose ``key`` may be among ``keys``; none that is among them is lost.

    With ``inside=False`` the other rows, which are surely not among ``keys``.
    ``key`` and ``keys_col`` must have the same type.
    """
    word, bits, at = (free_name(df, x) for x in ("word", "bits", "at"))
    there = _position(F.col(keys_col))
    bitmap = keys.groupBy(F.bitmap_bucket_number(there).alias("page")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(there)).alias("page_bits"))
    # Pages of 4096 bytes as numbers of 8 bytes: one lookup and one bit test for each row.
    eight = F.conv(F.hex(F.substr("page_bits", F.col("i") * 8 + 1, F.lit(8))), 16, -10).cast("long")
    words = (
        bitmap.select("page", "page_bits", F.explode(F.sequence(F.lit(0), F.lit(511))).alias("i"))
        .select((F.col("page") * 512 + F.col("i")).alias(word), eight.alias(bits)).where(F.col(bits) != 0)
    )
    position = F.bitmap_bit_position(_position(key))
    return (
        df.withColumn(word, F.bitmap_bucket_number(_position(key)) * 512 + F.shiftright(position, 6))
        # The first byte holds the highest bits of its number.
        .withColumn(at, position.bitwiseAND(F.lit(63)).bitwiseXOR(F.lit(56)).cast("int"))
        .join(F.broadcast(words), word, "left")
        .where(F.coalesce(F.getbit(bits, at), F.lit(0)) == int(inside))
        .select(*[F.col(f"`{c}`") for c in df.columns])
    )


def without(df: DataFrame, key_col: str, keys: DataFrame) -> DataFrame:
    """The rows of ``df`` whose key is not in the one column of ``keys``; only rows that may match are moved."""
    name = keys.columns[0]
    rest = maybe_in(df, F.col(key_col), keys, name, inside=False)
    return rest.unionAll(maybe_in(df, F.col(key_col), keys, name).join(keys, F.col(key_col) == F.col(name), "left_anti"))
