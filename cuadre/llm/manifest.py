"""A Merkle manifest of a dataset: one hash for all rows, and a short proof for each.

Every row is hashed.  Within a group, rows in key order form a tree: each run of ``RUN``
neighbours is hashed to their parent, level by level, until one node is left.  The groups'
hashes form a tree of the same kind, whose top is the hash of the dataset.  A row's proof is the
list of its siblings on the way up, so anyone can check one row against the top hash alone.

On each level, columns at fixed offsets before and after a node supply its siblings, masked by its
place in the run and the run's length, and the first node of a run hashes their parent.
The windows are cut into blocks of whole runs, so a group of any size is spread over all tasks.
A level holds a third of the nodes of the one below it, so all levels together move little more
than the first.

Defined results: null values are hashed as such and sort first; repeated rows take
neighbouring places, so each keeps its own proof; texts are hashed whole; a group of one row is its
own tree and adds no siblings; an empty table gives an empty manifest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cuadre.llm.tables import stored
from cuadre.operators.batches import dense_sequence

RUN = 3

# Nodes of one window: whole runs, few enough to sort in memory.
BLOCK = RUN**7

PATH = "array<struct<before:string,after:string>>"


def digest(*parts: Column) -> Column:
    """Lowercase hex SHA-256 of the concatenated parts."""
    return F.sha2(F.concat(*parts), 256)


def record_digest(*values: Column) -> Column:
    """Hash of a record: each value as its length in bytes, a colon and its text; a dash where it is null."""
    texts = [v.cast("string") for v in values]
    return digest(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts])


def placed(rows: DataFrame, tree: str, order: list[str]) -> DataFrame:
    """``rows`` with ``place``, counted from 0 within each ``tree``, and ``nodes``, the size of the tree.

    Rows are numbered over all trees at once and each tree's first number is taken off, so
    no tree is gathered in one task.
    """
    numbered = stored(dense_sequence(rows, [tree, *order], 0, "place"), "manifest-places")
    trees = numbered.groupBy(tree).agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("nodes"))
    return numbered.join(trees, tree).withColumn("place", F.col("place") - F.col("first")).drop("first")


def with_siblings(nodes: DataFrame) -> DataFrame:
    """Nodes of one level (tree, place, nodes, digest, ...) with the digests ``before`` and ``after`` them in their run, and ``parent`` on the first."""
    # Dealt by block on purpose: windows would also accept rows that an earlier join dealt by tree alone.
    nodes = nodes.withColumn("block", F.floor(F.col("place") / BLOCK)).repartition("tree", "block")
    w = Window.partitionBy("tree", "block").orderBy("place")
    slot = F.col("place") % RUN
    length = F.least(F.lit(RUN), F.col("nodes") - F.col("place") + slot)
    several = F.col("nodes") > 1
    lags = [F.when(slot >= k, F.lag("digest", k).over(w)) for k in range(RUN - 1, 0, -1)]
    leads = [F.when(slot + k < length, F.lead("digest", k).over(w)) for k in range(1, RUN)]
    linked = nodes.withColumns({"before": F.concat_ws("", *lags), "after": F.concat_ws("", *leads)})
    return linked.withColumn("parent", F.when(several & (slot == 0), digest(F.col("digest"), F.col("after")))).drop("block")


def trees(nodes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``nodes`` with the ``path`` of siblings from each up to the top of its tree, and the top digest of each tree."""
    levels, tops = [], []
    level, most = nodes, nodes.agg(F.max("nodes")).first()[0] or 0
    while True:
        level = stored(with_siblings(level), "manifest-level")
        levels.append(level)
        if len(levels) == 1:
            tops.append(level.where(F.col("nodes") == 1).select("tree", F.col("digest").alias("top")))
        parents = level.where(F.col("parent").isNotNull()).select(
            "tree", F.floor(F.col("place") / RUN).alias("place"), F.ceil(F.col("nodes") / RUN).alias("nodes"), F.col("parent").alias("digest"))
        tops.append(parents.where(F.col("nodes") == 1).select("tree", F.col("digest").alias("top")))
        most = -(-most // RUN)
        if most <= 1:
            break
        level = parents.where(F.col("nodes") > 1)
    path = None
    for level in reversed(levels):
        own = F.when(F.col("nodes") > 1, F.array(F.struct("before", "after"))).otherwise(F.array().cast(PATH)).cast(PATH)
        rest = level.drop("before", "after", "parent")
        if path is None:
            path = level.select(*rest.columns, own.alias("path"))
            continue
        above = path.select("tree", F.col("place").alias("run"), F.col("path").alias("above"))
        joined = level.withColumn("run", F.floor(F.col("place") / RUN)).join(above, ["tree", "run"], "left")
        path = joined.select(*rest.columns, F.concat(own, F.coalesce("above", F.array().cast(PATH))).alias("path"))
    top = tops[0]
    for t in tops[1:]:
        top = top.unionAll(t)
    return path, top


def manifest(rows: DataFrame, group: str, order: str, leaf: str) -> DataFrame:
    """The manifest of hashed rows: each whole ``row``, the ``subroot`` of its group, the ``root`` and its ``path``.

    ``group`` names the column of text that parts the rows, ``order`` their key within a group and ``leaf`` their hash.
    """
    # A leading mark tells a null group from an empty one and keeps the order of the texts.
    tree = F.coalesce(F.concat(F.lit("="), F.col(group)), F.lit("")).alias("tree")
    nodes = rows.select(tree, F.col(order).alias("key"), F.col(leaf).alias("digest"), F.struct(*rows.columns).alias("row"))
    leaves, subroots = trees(placed(nodes, "tree", ["key", "digest"]))
    groups = subroots.select(F.lit("").alias("tree"), F.col("tree").alias("member"), F.col("top").alias("digest"))
    members, root = trees(placed(groups, "tree", ["member"]))
    upper = stored(members.join(root, "tree").select(
        F.col("member").alias("tree"), F.col("digest").alias("subroot"), F.col("top").alias("root"), F.col("path").alias("upper")), "manifest-groups")
    return leaves.join(upper, "tree").select("row", "subroot", "root", F.concat("path", "upper").alias("path"))


def siblings(path: Column) -> Column:
    """All sibling digests of a proof, from the bottom up and left to right."""
    return F.array_join(F.transform(path, lambda s: F.concat(s["before"], s["after"])), "")


def folded(leaf: Column, path: Column) -> Column:
    """The top hash that a row's own hash and its proof lead to; a changed row leads elsewhere."""
    return F.aggregate(path, leaf, lambda d, s: digest(s["before"], d, s["after"]))
