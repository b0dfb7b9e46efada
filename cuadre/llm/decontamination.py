"""Find documents that hold benchmark passages, by greedy string tiling.

Words are compared in lower case without punctuation. A run of ``SEED`` words that
a document shares with a benchmark item is a seed. For each document and item with
a seed, the longest matches that do not overlap are marked one after the other
(all runs of ``SEED`` words are compared by a rolling hash, in the manner of Karp
and Rabin), and the share of the item's words that lie in a match is its coverage.
A passage whose parts come in another order is so covered as well as a plain copy.

The benchmark is the small side. It is compared in blocks of bounded size, each of
which is sent to all tasks, while the documents stay where they are.

Defined results: null and empty texts hold nothing; items with fewer than ``SEED``
words cannot be told from chance and match nothing; repeated rows each get their
own result; other columns are kept by ``drop_contaminated`` and not read otherwise.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cuadre.llm.text import whole, windows64

SEED = 5
MIN_COVERAGE = 0.5
BLOCK_CHARS = 16_000_000

PUNCTUATION = bytes(c if chr(c).isalnum() or c > 127 else 32 for c in range(256))
HITS = T.ArrayType(T.StructType([
    T.StructField("item_id", T.LongType()),
    T.StructField("item_words", T.LongType()),
    T.StructField("covered_words", T.LongType()),
    T.StructField("longest_match", T.LongType()),
]))


def plain_words(text: str) -> list[bytes]:
    return text.lower().encode("utf-8", "replace").translate(PUNCTUATION).split()


def tile(item: np.ndarray, doc: np.ndarray, seed: int = SEED) -> tuple[int, int]:
    """Words of ``item`` covered by greedy tiles of at least ``seed`` words, and the longest tile.

    Both sides are arrays of word numbers.
    """
    a, b = windows64(item, seed), windows64(doc, seed)
    order = np.argsort(a, kind="stable")
    lo, hi = np.searchsorted(a[order], b, "left"), np.searchsorted(a[order], b, "right")
    n = hi - lo
    at_doc = np.repeat(np.arange(len(b)), n)
    at_item = order[np.repeat(lo - (np.cumsum(n) - n), n) + np.arange(n.sum())]
    free_item, free_doc = np.ones(len(item), bool), np.ones(len(doc), bool)
    covered = longest = 0
    while len(at_item):
        # Neighbouring equal windows on one diagonal are one match.
        rank = np.lexsort((at_item, at_doc - at_item))
        at_item, at_doc = at_item[rank], at_doc[rank]
        new = np.ones(len(at_item), bool)
        new[1:] = (np.diff(at_item) != 1) | (np.diff(at_doc) != 1)
        first = np.flatnonzero(new)
        length = np.diff(np.append(first, len(at_item))) + seed - 1
        best = length.max()
        for k in first[length == best]:
            i, j = at_item[k], at_doc[k]
            if free_item[i : i + best].all() and free_doc[j : j + best].all():
                free_item[i : i + best] = free_doc[j : j + best] = False
                covered += best
                longest = max(longest, best)
        room_item = np.concatenate(([0], np.cumsum(~free_item)))
        room_doc = np.concatenate(([0], np.cumsum(~free_doc)))
        still = (room_item[at_item + seed] == room_item[at_item]) & (room_doc[at_doc + seed] == room_doc[at_doc])
        at_item, at_doc = at_item[still], at_doc[still]
    return int(covered), int(longest)


class Passages:
    """One block of benchmark items, ready to be looked for in texts."""

    def __init__(self, items: list[tuple[int, str]], seed: int = SEED, min_coverage: float = MIN_COVERAGE):
        self.seed, self.min_coverage = seed, min_coverage
        self.number: dict[bytes, int] = {}
        self.ids, self.items = [], []
        for item_id, text in items:
            words = plain_words(text)
            if len(words) >= seed:
                self.ids.append(item_id)
                self.items.append(np.array([self.number.setdefault(w, len(self.number) + 1) for w in words], np.uint64))
        seeds = [windows64(x, seed) for x in self.items]
        keys = np.concatenate(seeds) if seeds else np.empty(0, np.uint64)
        of = np.repeat(np.arange(len(seeds)), [len(x) for x in seeds]) if seeds else np.empty(0, np.int64)
        order = np.argsort(keys, kind="stable")
        self.keys, self.of = keys[order], of[order]

    def find(self, text: str) -> list[dict]:
        words = plain_words(text)
        if len(words) < self.seed or not len(self.keys):
            return []
        doc = np.fromiter(map(self.number.get, words, repeat(0)), np.uint64, len(words))
        known = np.concatenate(([0], np.cumsum(doc != 0)))
        starts = np.flatnonzero(known[self.seed :] - known[: -self.seed] == self.seed)
        if not len(starts):
            return []
        key = windows64(doc, self.seed)[starts]
        lo, hi = np.searchsorted(self.keys, key, "left"), np.searchsorted(self.keys, key, "right")
        found = []
        for k in sorted({int(x) for a, b in zip(lo, hi) if a < b for x in self.of[a:b]}):
            covered, longest = tile(self.items[k], doc, self.seed)
            if covered >= self.min_coverage * len(self.items[k]):
                found.append({"item_id": self.ids[k], "item_words": len(self.items[k]), "covered_words": covered, "longest_match": longest})
        return found


def blocks(benchmark: DataFrame, id_col: str = "item_id", text_col: str = "text", max_chars: int = BLOCK_CHARS) -> Iterator[list[tuple[int, str]]]:
    """The benchmark's items in lists of at most ``max_chars`` characters (or one item)."""
    block, size = [], 0
    for item_id, text in benchmark.select(F.col(id_col).cast("long"), whole(F.col(text_col))).toLocalIterator():
        if block and size + len(text) > max_chars:
            yield block
            block, size = [], 0
        block.append((item_id, text))
        size += len(text)
    if block:
        yield block


def hits(items: list[tuple[int, str]], text: Column, seed: int = SEED, min_coverage: float = MIN_COVERAGE) -> Column:
    """The items of one block that a text holds."""
    ready: list[Passages] = []

    @F.arrow_udf(HITS)
    def find(texts: pa.Array) -> pa.Array:
        if not ready:
            ready.append(Passages(items, seed, min_coverage))
        return pa.array([ready[0].find(t.as_py()) for t in texts], pa.list_(pa.struct([(f.name, pa.int64()) for f in HITS.elementType])))

    return find(whole(text))


def contaminated(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", **how) -> DataFrame:
    """One row per document and benchmark item that it holds, with the item's coverage."""
    out = None
    for items in blocks(benchmark):
        found = docs.select(F.col(id_col), F.explode(hits(items, F.col(text_col), **how)).alias("h")).select(
            id_col, "h.*", (F.col("h.covered_words") / F.col("h.item_words")).alias("coverage"))
        out = found if out is None else out.unionAll(found)
    if out is None:
        none = docs.where(F.lit(False)).select(F.col(id_col), *[F.lit(0).cast("long").alias(f.name) for f in HITS.elementType])
        out = none.withColumn("coverage", F.lit(0.0))
    return out


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", **how) -> DataFrame:
    """The rows of ``docs`` that hold no benchmark item, unchanged."""
    for items in blocks(benchmark):
        docs = docs.where(F.size(hits(items, F.col(text_col), **how)) == 0)
    return docs
