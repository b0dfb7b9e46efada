"""Group near-duplicate documents with a forest of sorted MinHash signatures.

A document is the set of its word shingles. Documents with equal sets form one class
right away, so copies never meet again. Each class gets ``TREES`` signatures of
``DEPTH`` MinHash values. Every tree is one sorted order of all classes: documents
that are alike share long signature prefixes and stand side by side. Candidates are
the next ``NEIGHBOURS`` that share at least ``MIN_PREFIX`` values. They are confirmed on
the full sets, and linked documents form components.

Where more documents share a prefix and they are not all in one component yet, the links
between the components are still to be found. Each document is first compared with the
one that most others share prefixes with, which joins edited copies to their original.
What is left is cut into blocks, and every two documents of different components meet in
one of them. A block only returns links that join components, so the number of
links is in proportion to the documents, whatever the size of a group.

So two documents that are similar enough are in one group unless they share a prefix in
none of the trees. For a similarity of 0.85 that has a probability of about
(1 - 0.85 ** MIN_PREFIX) ** TREES, less than 1e-8.

Defined results: null and empty texts have an empty set and link with nothing; a text
of fewer words than a shingle has one shingle, all its words; rows that repeat an id
count as one document; other columns are not read.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b
from math import sqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from xxhash import xxh3_64_intdigest

from cuadre.llm.components import components
from cuadre.llm.membership import maybe_in, without
from cuadre.llm.tables import stored
from cuadre.llm.text import lower_ascii, whole, windows64

TREES = 16
DEPTH = 8
MIN_PREFIX = 2
NEIGHBOURS = 3
BLOCK = 1024

# Odd multipliers, one per MinHash function.
MULTIPLIERS = np.random.default_rng(11).integers(0, 2**63, TREES * DEPTH, np.uint64) * np.uint64(2) + np.uint64(1)


def shingles(text: str, width: int) -> np.ndarray:
    """Sorted hashes of the distinct shingles of a text."""
    words = lower_ascii(text).split()
    if not words:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    return np.unique(windows64(hashes, min(width, len(words))))


def signature(hashes: np.ndarray) -> bytes:
    """16 bits of each MinHash value, tree after tree."""
    least = np.full(len(MULTIPLIERS), np.iinfo(np.uint64).max)
    for i in range(0, len(hashes), 1024):
        least = np.minimum(least, np.multiply.outer(MULTIPLIERS, hashes[i : i + 1024]).min(axis=1))
    return (least >> np.uint64(16)).astype(">u2").tobytes()


def sketch(docs: DataFrame, id_col: str, text_col: str, width: int) -> DataFrame:
    """Per document: id, set size, a digest of the set, and its signatures."""
    kind = T.StructType([T.StructField("n_shingles", T.LongType()), T.StructField("set_key", T.BinaryType()), T.StructField("signature", T.BinaryType())])

    @F.arrow_udf(kind)
    def describe(texts: pa.Array) -> pa.Array:
        n, keys, signs = [], [], []
        for t in texts:
            s = shingles(t.as_py(), width)
            n.append(len(s))
            keys.append(blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None)
            signs.append(signature(s) if len(s) else None)
        return pa.StructArray.from_arrays([pa.array(n, pa.int64()), pa.array(keys, pa.binary()), pa.array(signs, pa.binary())], names=kind.names)

    return docs.select(F.col(id_col).alias("id"), describe(whole(F.col(text_col))).alias("s")).select("id", "s.*")


def neighbours(classes: DataFrame, percent: int) -> DataFrame:
    """Candidate pairs (a, b): close to each other in a tree, and of sizes that allow the similarity."""
    width = 2 * DEPTH
    trees = classes.select("id", "n_shingles", F.posexplode(F.array(*[F.substring("signature", 1 + width * t, width) for t in range(TREES)])).alias("tree", "key"))
    in_order = trees.repartitionByRange("tree", "key", "id").sortWithinPartitions("tree", "key", "id")

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None
        for b in batches:
            if not b.num_rows:
                continue
            t = [b.column("id").to_numpy(), b.column("n_shingles").to_numpy(), b.column("tree").to_numpy(),
                 np.array([k[: 2 * MIN_PREFIX] for k in b.column("key").to_pylist()], f"S{2 * MIN_PREFIX}")]
            if last:
                t = [np.concatenate(x) for x in zip(last, t, strict=True)]
            ids, size, tree, prefix = t
            for k in range(1, NEIGHBOURS + 1):
                near = (tree[k:] == tree[:-k]) & (prefix[k:] == prefix[:-k])
                near &= 100 * np.minimum(size[k:], size[:-k]) >= percent * np.maximum(size[k:], size[:-k])
                a, c = ids[:-k][near], ids[k:][near]
                yield pa.RecordBatch.from_arrays([pa.array(np.minimum(a, c)), pa.array(np.maximum(a, c))], names=["a", "b"])
            last = [x[-NEIGHBOURS:] for x in t]

    return in_order.mapInArrow(pairs, "a bigint, b bigint").where("a != b").distinct()


def confirmed(pairs: DataFrame, docs: DataFrame, id_col: str, text_col: str, width: int, percent: int) -> DataFrame:
    """The pairs whose full shingle sets are similar enough."""

    @F.arrow_udf(T.BooleanType())
    def alike(left: pa.Array, right: pa.Array) -> pa.Array:
        out = []
        for x, y in zip(left, right, strict=True):
            s, t = shingles(x.as_py(), width), shingles(y.as_py(), width)
            both = len(np.intersect1d(s, t, assume_unique=True))
            out.append(100 * both >= percent * (len(s) + len(t) - both))
        return pa.array(out, pa.bool_())

    ends = pairs.select(F.explode(F.array("a", "b")).alias("id"))
    texts = stored(maybe_in(docs.select(F.col(id_col).alias("id"), whole(F.col(text_col)).alias("text")), F.col("id"), ends, "id"), "near-texts")
    return (
        pairs.join(texts.select(F.col("id").alias("a"), F.col("text").alias("left")), "a")
        .join(texts.select(F.col("id").alias("b"), F.col("text").alias("right")), "b")
        .where(alike("left", "right")).select("a", "b")
    )


def least_matches(percent: int) -> float:
    """Equal MinHash values that sets of this similarity have at least, seven standard deviations below the mean."""
    n, p = TREES * DEPTH, percent / 100
    return n * p - 7 * sqrt(n * p * (1 - p))


def with_root(rows: DataFrame, roots: DataFrame) -> DataFrame:
    """``rows`` with the component of each id, which is the id itself where it has no link."""
    return rows.join(roots, F.col("id") == F.col("node"), "left").select(*rows.columns, F.coalesce("root", "id").alias("root"))


def crowded_at_first(classes: DataFrame, roots: DataFrame) -> DataFrame:
    """``crowded`` for the prefixes of all classes. Nearly all of them are not crowded; their members are counted, but not moved."""
    prefixes = F.array(*[F.substring("signature", 1 + 2 * DEPTH * t, 2 * MIN_PREFIX) for t in range(TREES)])
    members = with_root(classes, roots).select("id", "n_shingles", "root", F.posexplode(prefixes).alias("tree", "prefix"))
    key = F.xxhash64("tree", "prefix")
    several = (
        members.groupBy(key.alias("key")).agg(F.count(F.lit(1)).alias("n"), F.min("root").alias("least"), F.max("root").alias("most"))
        .where((F.col("n") > NEIGHBOURS + 1) & (F.col("least") != F.col("most"))).select("key")
    )
    several = stored(several, "near-prefixes")
    return crowded(maybe_in(members.withColumn("key", key), F.col("key"), several, "key").drop("key"))


def crowded(members: DataFrame) -> DataFrame:
    """Members of each prefix that more documents share than have met as neighbours, if they are of several components.

    ``main`` is the component with most members of the prefix, ``n_main`` their number and ``n_other`` that of all others.
    """
    shared = (
        members.groupBy("tree", "prefix", "root").agg(F.count(F.lit(1)).alias("n")).groupBy("tree", "prefix")
        .agg(F.max_by("root", F.struct("n", "root")).alias("main"), F.max("n").alias("n_main"), (F.sum("n") - F.max("n")).alias("n_other"))
        .where((F.col("n_other") > 0) & (F.col("n_main") + F.col("n_other") > NEIGHBOURS + 1))
    )
    return members.join(shared, ["tree", "prefix"])


def central_pairs(members: DataFrame, classes: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) of each member and the one of its prefix that shares prefixes with most documents."""
    score = members.groupBy("id").agg(F.sum(F.col("n_main") + F.col("n_other")).alias("score"))
    centre = members.join(score, "id").groupBy("tree", "prefix").agg(
        F.max_by(F.struct("id", "root", "n_shingles"), F.struct("score", -F.col("id"))).alias("c"))
    fits = 100 * F.least("n_shingles", "c.n_shingles") >= percent * F.greatest("n_shingles", "c.n_shingles")
    pairs = members.join(centre, ["tree", "prefix"]).where((F.col("root") != F.col("c.root")) & fits)
    pairs = pairs.select(F.least("id", "c.id").alias("a"), F.greatest("id", "c.id").alias("b")).distinct()

    @F.arrow_udf(T.BooleanType())
    def promising(left: pa.Array, right: pa.Array) -> pa.Array:
        return pa.array([np.count_nonzero(np.frombuffer(x.as_py(), ">u2") == np.frombuffer(y.as_py(), ">u2")) >= least_matches(percent)
                         for x, y in zip(left, right, strict=True)], pa.bool_())

    return (
        pairs.join(classes.select(F.col("id").alias("a"), F.col("signature").alias("left")), "a")
        .join(classes.select(F.col("id").alias("b"), F.col("signature").alias("right")), "b")
        .where(promising("left", "right")).select("a", "b")
    )


def in_blocks(members: DataFrame) -> DataFrame:
    """Each member in all blocks (tree, prefix, x, y) where it meets members of other components.

    Members outside the main component have parts 0, 1, ..., those of the main one -1, -2, ...
    Block (x, y) compares part x with part y, so the main component never meets itself.
    """
    parts = {k: F.ceil(F.col(k) / BLOCK).cast("int") for k in ("n_main", "n_other")}
    mine = F.col("root") == F.col("main")
    part = F.when(mine, -1 - F.pmod(F.xxhash64("id"), parts["n_main"])).otherwise(F.pmod(F.xxhash64("id"), parts["n_other"])).cast("int")
    others = F.sequence(F.lit(0), parts["n_other"] - 1)
    partners = F.when(mine, others).otherwise(F.concat(others, F.sequence(F.lit(-1), -parts["n_main"])))
    return (
        members.withColumn("part", part).withColumn("partner", F.explode(partners))
        .select("id", "root", "n_shingles", "tree", "prefix", "part", F.least("part", "partner").alias("x"), F.greatest("part", "partner").alias("y"))
    )


class Block:
    """Documents of one block, with the candidates of each among the others."""

    def __init__(self, rows: pa.Table, percent: int):
        self.signs = np.frombuffer(b"".join(rows["signature"].to_pylist()), ">u2").astype(np.uint16).reshape(-1, TREES * DEPTH)
        self.root, self.size, self.part = (rows[c].to_numpy().copy() for c in ("root", "n_shingles", "part"))
        self.tree, self.within = rows["tree"][0].as_py(), rows["x"][0].as_py() == rows["y"][0].as_py()
        self.percent, self.least = percent, least_matches(percent)

    def candidates(self, i: int) -> np.ndarray:
        """Documents of other components that may be similar to document i and share no prefix with it in an earlier tree."""
        fits = (self.root != self.root[i]) & (100 * np.minimum(self.size, self.size[i]) >= self.percent * np.maximum(self.size, self.size[i]))
        if not self.within:
            fits &= self.part != self.part[i]
        at = np.flatnonzero(fits)
        same = self.signs[at] == self.signs[i]
        met = same.reshape(-1, TREES, DEPTH)[:, : self.tree, :MIN_PREFIX].all(axis=2).any(axis=1)
        return at[(same.sum(axis=1) >= self.least) & ~met]


def block_links(members: DataFrame, classes: DataFrame, docs: DataFrame, id_col: str, text_col: str, width: int, percent: int) -> DataFrame:
    """Links (a, b) that join all components with similar documents among the members."""
    block = ["tree", "prefix", "x", "y"]
    rows = in_blocks(members).join(classes.select("id", "signature"), "id")
    kind = T.StructType([*rows.schema.fields, T.StructField("n_candidates", T.LongType())])

    def hopeful(rows: pa.Table) -> pa.Table:
        b = Block(rows, percent)
        n = pa.array([len(b.candidates(i)) for i in range(rows.num_rows)], pa.int64())
        rows = rows.select(kind.names[:-1]).append_column("n_candidates", n)
        return rows.filter(pa.compute.greater(n, 0))

    def join_up(rows: pa.Table) -> pa.Table:
        b, ids, found = Block(rows, percent), rows["id"].to_numpy(), []
        sets = [shingles(t, width) for t in rows["text"].to_pylist()]
        for i in np.argsort(-rows["n_candidates"].to_numpy(), kind="stable"):
            for j in b.candidates(i):
                if b.root[i] != b.root[j]:
                    both = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
                    if 100 * both >= percent * (len(sets[i]) + len(sets[j]) - both):
                        found.append((ids[i], ids[j]))
                        b.root[b.root == b.root[j]] = b.root[i]
        return pa.table({"a": pa.array([min(p) for p in found], pa.int64()), "b": pa.array([max(p) for p in found], pa.int64())})

    rows = stored(rows.groupBy(*block).applyInArrow(hopeful, kind), "near-blocks")
    texts = maybe_in(docs.select(F.col(id_col).alias("id"), whole(F.col(text_col)).alias("text")), F.col("id"), rows.select("id"), "id")
    return rows.join(texts.dropDuplicates(["id"]), "id").groupBy(*block).applyInArrow(join_up, "a bigint, b bigint")


def groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 5, percent: int = 80) -> DataFrame:
    """One row per document: id, n_shingles, and component_id, the smallest id of its near-duplicate group."""
    sketches = stored(sketch(docs, id_col, text_col, width), "near-sketches")
    classes = sketches.where("n_shingles > 0").groupBy("set_key").agg(F.min("id").alias("class_id"))
    members = stored(sketches.select("id", "n_shingles", "set_key").join(classes, "set_key").select("id", "class_id"), "near-members")
    leaders = sketches.join(members.where("id = class_id").select("id").distinct(), "id", "left_semi")
    pairs = stored(neighbours(leaders, percent), "near-pairs")
    links = confirmed(pairs, docs, id_col, text_col, width, percent)
    roots = stored(components(links.unionAll(members.select(F.col("class_id").alias("a"), F.col("id").alias("b")))), "near-roots")
    for central in (True, False):
        # Components only grow, so a prefix that was not crowded before is not crowded now.
        rest = crowded_at_first(leaders, roots) if central else crowded(with_root(rest.select("id", "n_shingles", "tree", "prefix"), roots))
        rest = stored(rest, "near-crowded")
        if rest.isEmpty():
            break
        if central:
            more = confirmed(stored(central_pairs(rest, leaders, percent), "near-pairs"), docs, id_col, text_col, width, percent)
        else:
            more = block_links(rest, leaders, docs, id_col, text_col, width, percent)
        roots = stored(components(more.unionAll(roots.select(F.col("root").alias("a"), F.col("node").alias("b")))), "near-roots")
    return (
        sketches.select("id", "n_shingles").join(roots, F.col("id") == F.col("node"), "left")
        .select(F.col("id").alias(id_col), "n_shingles", F.coalesce("root", "id").alias("component_id"))
    )


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **how) -> DataFrame:
    """``docs`` with one document of each near-duplicate group, the one with the smallest id.

    Rows that are equal in id and text are one document as well.
    """
    found = stored(groups(docs, id_col, text_col, **how), "near-groups")
    gone = found.where(F.col(id_col) != F.col("component_id")).select(F.col(id_col).alias("gone_id"))
    repeated = found.groupBy(id_col).count().where("count > 1").select(F.col(id_col).alias("gone_id"))
    kept = without(docs, id_col, stored(gone.distinct(), "near-dropped"))
    repeated = stored(repeated, "near-repeated")
    again = maybe_in(kept, F.col(id_col), repeated, "gone_id").dropDuplicates([id_col, text_col])
    return maybe_in(kept, F.col(id_col), repeated, "gone_id", inside=False).unionAll(again)
