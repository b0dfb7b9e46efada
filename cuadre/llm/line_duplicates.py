"""Remove lines that repeat an earlier line, exactly or nearly, anywhere in the corpus.

A line is the set of its runs of five words (its tokens); a shorter line is one token.
A line goes when an earlier one, by document id and line number, has a Jaccard
similarity of at least ``PERCENT``. This is an exact set-similarity join:

* all lines order their tokens alike, those of rare words first, by the frequency of
  hash buckets of words in the whole corpus;
* two similar lines then share a token among their first few (prefix filter), at
  positions that leave room for enough more (positional filter), and have similar
  lengths (length filter);
* sketches of 128 bits tell most pairs that differ in too many tokens (sketch filter);
* the similarity of the remaining pairs is verified on the full sets.

Tokens that only one line has in its prefix are dropped before anything is joined. Each
line is first compared with the earliest line of each of its tokens. This settles nearly all
members of large groups of copies, so they never meet each other in pairs; what is left
is compared with every earlier line. Full sets are computed only for lines of pairs that pass
all filters, so what is moved grows with the similar lines, not with the pairs of a common token.

Tokens are computed on Arrow batches (``line_tokens``); Spark does all grouping and joining.
Defined results: null texts have no lines; lines without a word are never removed; lines of
fewer than ``min_words`` words are kept, since short phrases recur by chance; documents
without an id keep their lines; rows that repeat an id count as one document whose equal
line numbers are one line; other columns are not read by ``repeated_lines``.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cuadre.llm.line_tokens import BUCKETS, frequency_classes, line_tokens, word_counts
from cuadre.llm.membership import maybe_in, without
from cuadre.llm.tables import stored
from cuadre.llm.text import free_name, whole

PERCENT = 80
MIN_WORDS = 5
LINES = 2**31  # a line's place in the corpus is its document id times this, plus its number


def document_of(line: str) -> Column:
    """Document id of a line's place."""
    return F.floor(F.col(line) / LINES)


def _rarity(texts: DataFrame) -> np.ndarray:
    """Frequency class of each bucket of word hashes, counted over all texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for b in batches:
            total += word_counts(b.column("text"))
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["bucket", "n"])

    counts = np.zeros(BUCKETS, np.int64)
    for bucket, n in texts.select("text").mapInArrow(count, "bucket bigint, n bigint").groupBy("bucket").agg(F.sum("n")).collect():
        counts[bucket] = n  # at most BUCKETS rows
    return frequency_classes(counts)


def _lines(texts: DataFrame, classes: np.ndarray, min_words: int, percent: int | None = None) -> DataFrame:
    """One row per line: place, hashes k1 and k2 of its characters, number n of distinct tokens, their sketch (s1, s2), and tokens in order."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for text, lines in line_tokens(b.column("text"), classes, min_words, percent):
                yield pa.RecordBatch.from_arrays([b.column("id").take(pa.array(text)), *lines.columns], names=["id", *lines.schema.names])

    kind = T.StructType([texts.schema["id"], *T.StructType.fromDDL("no int, k1 bigint, k2 bigint, n int, s1 bigint, s2 bigint, tokens array<bigint>")])
    place = (F.col("id").cast("decimal(20,0)") * F.lit(LINES) + F.col("no")).cast("decimal(31,0)")
    return texts.mapInArrow(describe, kind).select(place.alias("place"), "k1", "k2", "n", "s1", "s2", "tokens")


def _exact_copies(lines: DataFrame) -> DataFrame:
    """Lines (x) that equal an earlier line, with the first such line (y)."""
    first = lines.groupBy("k1", "k2").agg(F.min("place").alias("y"), F.count(F.lit(1)).alias("c")).where("c > 1").drop("c")
    return stored(lines.select("place", "k1", "k2").join(first, ["k1", "k2"]).where("place > y").select(F.col("place").alias("x"), "y"), "line-copies")


def repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", percent: int = PERCENT, min_words: int = MIN_WORDS) -> DataFrame:
    """One row per line to remove: its document and number, and those of an earlier line like it."""
    id_type = docs.schema[id_col].dataType
    texts = docs.select(F.col(id_col).alias("id"), whole(F.col(text_col)).alias("text")).where("id is not null")
    classes = _rarity(texts)
    every = stored(_lines(texts, classes, min_words, percent), "line-prefixes")
    copies = _exact_copies(every)
    prefixes = without(every.select("place", "n", "s1", "s2", "tokens"), "place", copies.select("x").distinct())
    shared = stored(prefixes.select(F.explode("tokens").alias("token")).groupBy("token").count().where("count > 1").select("token"), "line-tokens")
    prefixes = prefixes.select("place", "n", "s1", "s2", F.posexplode("tokens").alias("at", "token"))
    entries = stored(maybe_in(prefixes, F.col("token"), shared, "token").join(shared, "token", "left_semi")
                     .select("token", "place", "n", "s1", "s2", (F.col("n") - F.col("at")).alias("left")), "line-entries")

    def verified(pairs: DataFrame) -> DataFrame:
        """Of pairs (x, y) those similar enough, reduced to one y for each x."""
        members = pairs.select(F.explode(F.array("x", "y")).alias("place")).distinct()
        members = stored(members.select("place", document_of("place").cast(id_type).alias("id")), "line-members")
        sets = stored(maybe_in(_lines(maybe_in(texts, F.col("id"), members, "id"), classes, min_words), F.col("place"), members, "place")
                      .select("place", "tokens"), "line-sets")
        return (
            pairs.join(sets.select(F.col("place").alias("x"), F.col("tokens").alias("xs")), "x")
            .join(sets.select(F.col("place").alias("y"), F.col("tokens").alias("ys")), "y")
            .where((100 + percent) * F.size(F.array_intersect("xs", "ys")) >= percent * (F.size("xs") + F.size("ys")))
            .groupBy("x").agg(F.min("y").alias("y"))
        )

    def pairs(later: DataFrame, earlier: DataFrame) -> DataFrame:
        """Pairs (x, y) of lines that share a token and pass the length, positional and sketch filters."""
        x = later.select("token", F.col("place").alias("x"), *[F.col(c).alias(f"x{c}") for c in ("left", "n", "s1", "s2")])
        y = earlier.select("token", F.col("place").alias("y"), *[F.col(c).alias(f"y{c}") for c in ("left", "n", "s1", "s2")])
        both = F.col("xn") + F.col("yn")
        apart = sum(F.bit_count(F.col(f"x{s}").bitwiseXOR(F.col(f"y{s}"))) for s in ("s1", "s2"))
        return stored(
            x.join(y, "token")
            .where((F.col("y") < F.col("x")) & (100 * F.least("xn", "yn") >= percent * F.greatest("xn", "yn")))
            .where((100 + percent) * F.least("xleft", "yleft") >= percent * both)
            .where((100 + percent) * (both - apart) >= 2 * percent * both)
            .select("x", "y").distinct(), "line-pairs")

    earliest = entries.groupBy("token").agg(F.min(F.struct("place", "n", "s1", "s2", "left")).alias("e")).select("token", "e.*")
    settled = stored(verified(pairs(entries, earliest)), "line-matches")
    open_ = entries.join(settled.select(F.col("x").alias("place")), "place", "left_anti")
    return copies.unionAll(settled).unionAll(verified(pairs(open_, entries))).select(
        document_of("x").cast(id_type).alias(id_col), (F.col("x") - document_of("x") * LINES).cast("int").alias("line_no"),
        document_of("y").cast(id_type).alias(f"match_{id_col}"), (F.col("y") - document_of("y") * LINES).cast("int").alias("match_line_no"),
    )


def without_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **how) -> DataFrame:
    """``docs`` without the repeated lines. A document of which no word is left goes."""
    gone, no = free_name(docs, "gone"), free_name(docs, "gone_id")
    removed = stored(repeated_lines(docs, id_col, text_col, **how).groupBy(F.col(id_col).alias(no)).agg(F.collect_set("line_no").alias(gone)), "line-removals")
    # Only documents that lose a line are moved to meet their removals.
    touched = removed.select(no)
    hit = maybe_in(docs, F.col(id_col), touched, no).join(removed, F.col(id_col) == F.col(no), "left")
    kept = F.filter(F.split(whole(F.col(text_col)), "\n"), lambda line, i: F.col(gone).isNull() | ~F.array_contains(gone, i))
    text = F.when(F.col(gone).isNull(), F.col(text_col)).otherwise(F.array_join(kept, "\n"))
    hit = hit.withColumn(text_col, text).where(F.col(gone).isNull() | F.col(text_col).rlike(r"[^\x20\x09-\x0D]")).select(*docs.columns)
    return maybe_in(docs, F.col(id_col), touched, no, inside=False).unionAll(hit)
