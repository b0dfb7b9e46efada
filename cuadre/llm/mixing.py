"""Mix documents of several sources to target weights.

A source's share of the mix is set by its weight, up to ``max_epochs`` times its
own size; what a small source cannot fill goes to the others by weight. Each
document has a fixed random key. A source is taken in whole epochs first, then
in key order up to the key at which its budget is reached. That cut is found
with prefix sums over key ranges, so no task ever holds all rows of a source,
and the texts themselves are never shuffled.

Defined results: a null text has no words; a null source is a source of its
own, last in order; rows that repeat an id share its key and are taken together;
an empty table gives an empty mix. A whole document is taken or not, so a source
misses its budget by at most half of one document (or of one id's repeated rows).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cuadre.llm.tables import stored
from cuadre.llm.text import WORD, free_name, whole

WEIGHTS = (3, 1, 2)
SHARE = 1.5
MAX_EPOCHS = 2
KEY_RANGES = 12  # bits: each source's keys fall into 4096 ranges of nearly equal size


def random_key(id_col: Column, seed: int = 7) -> Column:
    return F.xxhash64(F.lit(seed), id_col)


def n_words(text: Column) -> Column:
    return F.regexp_count(whole(text), F.lit(WORD)).cast("long")


def source_targets(sizes: DataFrame, weights=WEIGHTS, share: float = SHARE, max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """Words to take from each source. ``sizes`` has one row per source: source, source_size.

    A source is full when the words left for it and all sources that fill up later
    would lift it over its limit; sources fill up in order of limit per weight.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    by_limit = Window.orderBy("limit_per_weight", F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.row_number().over(by_name) - 1) % len(weights) + 1)
    w = (
        sizes.withColumn("weight", weight)
        .withColumn("cap", F.col("source_size") * F.lit(float(max_epochs)))
        .withColumn("limit_per_weight", F.col("cap") / F.col("weight"))
        .withColumn("budget", F.sum("source_size").over(everything) * F.lit(float(share)))
        .withColumn("left_words", F.col("budget") - F.coalesce(F.sum("cap").over(by_limit), F.lit(0.0)))
        .withColumn("left_weight", F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(by_limit), F.lit(0.0)))
        .withColumn("full", F.col("left_words") >= F.col("limit_per_weight") * F.col("left_weight"))
    )
    # The first source that stays open sees what is left for all open ones; later rows see less.
    rate = F.max(F.when(~F.col("full"), F.col("left_words") / F.col("left_weight"))).over(everything)
    return (
        w.withColumn("rate", F.coalesce(rate, F.lit(0.0)))
        .withColumn("target", F.when(F.col("full"), F.col("cap")).otherwise(F.least("cap", F.col("rate") * F.col("weight"))))
        .select("source", "source_size", "target")
    )


def source_cuts(sized: DataFrame, weights=WEIGHTS, share: float = SHARE, max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """Per source: source_size, target, whole epochs, and the last key taken once more (null: none).

    ``sized`` has source, key and size of each document.
    """
    ranged = sized.withColumn("key_range", F.shiftright("key", 64 - KEY_RANGES))
    ranges = ranged.groupBy("source", "key_range").agg(F.sum("size").alias("range_size"))
    ranges = stored(ranges, "mix-ranges")
    targets = source_targets(ranges.groupBy("source").agg(F.sum("range_size").alias("source_size")), weights, share, max_epochs)
    targets = (
        targets.withColumn("epochs", F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(F.lit(0)))
        .withColumn("rest", F.col("target") - F.col("epochs") * F.col("source_size"))
    )
    targets = stored(targets, "mix-targets")
    t = targets.select(F.col("source").alias("t_source"), "rest")
    before = F.sum("range_size").over(Window.partitionBy("source").orderBy("key_range")) - F.col("range_size")
    cut_ranges = (
        ranges.withColumn("before", before).join(t, F.col("source").eqNullSafe(F.col("t_source")))
        .where((F.col("before") < F.col("rest")) & (F.col("before") + F.col("range_size") >= F.col("rest")))
        .select(F.col("source").alias("c_source"), F.col("key_range").alias("c_range"), "before", "rest")
    )
    # Only the range that holds a source's cut is looked at row by row.
    keys = (
        ranged.join(cut_ranges, F.col("source").eqNullSafe(F.col("c_source")) & (F.col("key_range") == F.col("c_range")))
        .groupBy("source", "key", "before", "rest").agg(F.sum("size").alias("size"))
    )
    upto = F.sum("size").over(Window.partitionBy("source").orderBy("key"))
    taken = keys.withColumn("upto", upto).where(F.col("before") + F.col("upto") - F.col("size") / 2 <= F.col("rest"))
    # Without a row taken from the range, the cut lies just below it.
    last = taken.groupBy("source").agg(F.max("key").alias("last_key")).select(F.col("source").alias("l_source"), "last_key")
    below = cut_ranges.select("c_source", (F.shiftleft(F.col("c_range"), 64 - KEY_RANGES) - 1).alias("below_key"), (F.col("before") > 0).alias("has_below"))
    return stored(
        targets.join(below, F.col("source").eqNullSafe(F.col("c_source")), "left")
        .join(last, F.col("source").eqNullSafe(F.col("l_source")), "left")
        .select("source", "source_size", "target", "epochs", F.coalesce("last_key", F.when(F.col("has_below"), F.col("below_key"))).alias("last_key")),
        "mix-cuts",
    )


def copies(key: Column, epochs: Column, last_key: Column) -> Column:
    """How often the mix holds a document."""
    return (epochs + F.when(key <= last_key, 1).otherwise(0)).cast("long")


def mix(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", **how) -> DataFrame:
    """One row per document: id, size in words, its source's size and target, and the words the mix takes of it."""
    sized = stored(docs.select(
        F.col(id_col).alias("id"), F.col(source_col).alias("source"),
        n_words(F.col(text_col)).alias("size"), random_key(F.col(id_col)).alias("key"),
    ), "mix-sizes")
    cuts = source_cuts(sized, **how).withColumnRenamed("source", "c_source")
    return sized.join(cuts, F.col("source").eqNullSafe(F.col("c_source"))).select(
        F.col("id").alias(id_col), "size", "source_size", "target",
        (F.col("size") * copies(F.col("key"), F.col("epochs"), F.col("last_key"))).alias("taken"),
    )


def mixed_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", **how) -> DataFrame:
    """The mix itself: the rows of ``docs``, each as often as the mix takes it."""
    sized = docs.select(F.col(source_col).alias("source"), n_words(F.col(text_col)).alias("size"), random_key(F.col(id_col)).alias("key"))
    cut = free_name(docs, "cut")
    cuts = source_cuts(stored(sized, "mix-sizes"), **how).select(F.struct("source", "epochs", "last_key").alias(cut))
    n = copies(random_key(docs[id_col]), F.col(f"{cut}.epochs"), F.col(f"{cut}.last_key"))
    return (
        docs.join(cuts, docs[source_col].eqNullSafe(F.col(f"{cut}.source")))
        .withColumn(cut, F.explode(F.array_repeat(F.lit(1), n.cast("int")))).drop(cut)
    )
