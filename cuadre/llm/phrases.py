"""Phrases whose words occur together far more often than by chance.

The corpus is cut into shards of about half a million words.  Each shard holds its words as numbers and is
indexed by the Burrows-Wheeler transform: positions in the order of the words that follow,
and for each the word before it.  One step extends every phrase of the shard to the left at
once, so phrases are counted length by length without looking any of them up.  Counts are summed
over the shards; the phrases one word longer are a phrase's extensions to the left and right.

Frequent phrases have frequent parts.  So shards first report single words, then pairs of
frequent words, then triples of frequent pairs, and last the phrases made of frequent triples only.  Frequent parts reach the shards as a
bitmap of fixed size: it may let more through, never less, and the sums over all shards
decide.

Defined results: a null text has no words, a null language is ``und``; repeated rows count again;
texts are never cut within a piece, however long; equal scores are ordered by count and phrase; an
empty table has no phrases.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cuadre.llm.tables import stored
from cuadre.llm.text import mix64

# Occurrences that make a phrase a candidate, words of the longest phrase, and phrases reported per language.
MIN_COUNT, LONGEST, REPORTED = 100, 5, 2000

# Characters that end a piece of text. No phrase crosses them.
PIECE_ENDS = b".,;:!?\n\v\f\r"

# Words of a shard, and documents and bytes that are turned into words at a time.
SHARD_WORDS, ROWS, SLICE = 500_000, 500, 1_000_000

# Bits of the bitmap of frequent parts.
BITS = 2**26

# A byte that no UTF-8 text holds stands for the end of a piece; it is word number 0.
END = b"\xff"
_UPPER = bytes(range(ord("A"), ord("Z") + 1))
_TABLE = bytes.maketrans(_UPPER + PIECE_ENDS + b"\t", _UPPER.lower() + END * len(PIECE_ENDS) + b" ")

SHARD = "lang string, words binary, counts array<int>, ids binary"


# --- shards ---------------------------------------------------------------------


class _Shard:
    """The words of one language gathered so far, as numbers in order of first use."""

    def __init__(self):
        self.number = defaultdict()
        self.number.default_factory = self.number.__len__
        self.number[END]
        self.parts: list[np.ndarray] = []
        self.size = 0

    def add(self, text: bytes) -> None:
        tokens = text.replace(END, b" " + END + b" ").split()
        ids = np.fromiter(map(self.number.__getitem__, tokens), np.int32, len(tokens))
        self.parts.append(ids[(ids != 0) | np.concatenate(([True], ids[:-1] != 0))])  # one end is enough
        self.size += len(self.parts[-1])

    def row(self, lang: str) -> pa.RecordBatch:
        ids = np.concatenate(self.parts)
        counts = np.bincount(ids, minlength=len(self.number))[1:].astype(np.int32)
        words = b" ".join(list(self.number)[1:])
        return pa.RecordBatch.from_arrays(
            [pa.array([lang]), pa.array([words], pa.binary()), pa.array([counts], pa.list_(pa.int32())), pa.array([ids.tobytes()], pa.binary())],
            ["lang", "words", "counts", "ids"])


def _shard_maker(shard_words: int) -> Callable:
    """Documents (lang, text) turned into shards of about ``shard_words`` words."""

    def make(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_shards: dict[str, _Shard] = defaultdict(_Shard)
        for batch in (b.slice(i, ROWS) for b in batches for i in range(0, b.num_rows, ROWS)):
            langs = batch.column("lang")
            for lang in pc.unique(langs).to_pylist():
                texts = batch.column("text").filter(pc.equal(langs, lang)).drop_null().cast(pa.binary()).to_pylist()
                joined = END.join([*texts, b""]).translate(_TABLE)
                start = 0
                while start < len(joined):
                    end = joined.find(END, start + SLICE) + 1 or len(joined)
                    open_shards[lang].add(joined[start:end])
                    start = end
                    if sum(s.size for s in open_shards.values()) >= shard_words:
                        yield from (s.row(k) for k, s in open_shards.items())
                        open_shards.clear()
        yield from (s.row(k) for k, s in open_shards.items())

    return make


# --- the index of a shard ---------------------------------------------------------


def left_extensions(ids: np.ndarray, longest: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each length from 2 to ``longest``: the first position and the count of every phrase of that length.

    ``ids`` ends with 0, and no phrase holds a 0.  ``order`` lists positions by the words that
    follow, so a phrase is an interval of it.  Sorting the words before an interval's positions splits
    it into the intervals of all phrases one word longer.
    """
    rows = np.arange(len(ids), dtype=np.int64)
    order, phrase = rows.astype(np.int32), np.zeros(len(ids), np.int32)
    for length in range(1, longest + 1):
        before = order - 1 if length > 1 else order
        # The row breaks ties, which keeps the order of the words that follow.
        step = np.sort((ids[before].astype(np.int64) << 32) | rows)
        at, word = (step & 0xFFFFFFFF).astype(np.int32), (step >> 32).astype(np.int32)
        del step
        order, below = before[at], phrase[at]
        new = np.ones(len(ids), bool)
        new[1:] = (word[1:] != word[:-1]) | (below[1:] != below[:-1])
        inside = (word > 0) & (below >= 0)
        starts = np.flatnonzero(new)
        phrase = np.where(inside, np.cumsum(new, dtype=np.int32), np.int32(-1))
        if length > 1:
            found = inside[starts]
            yield length, order[starts[found]], np.diff(np.append(starts, len(ids)))[found]


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """Shards one by one. Freed memory goes back to the system, as the executor shares it."""
    for batch in batches:
        for i in range(batch.num_rows):
            yield batch.slice(i, 1).to_pylist()[0]
            pa.default_memory_pool().release_unused()


def _has(bitmap: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    at = (hashes & np.uint64(BITS - 1)).astype(np.uint32)
    return (bitmap[at >> 3] >> (at & 7).astype(np.uint8)) & 1 == 1


def _frequent_words(shard: dict, bitmap: np.ndarray) -> tuple[list[bytes], np.ndarray, np.ndarray]:
    """Words of a shard, the hash of each, and its text with the other words replaced by ends of pieces."""
    words, prefix = shard["words"].split(b" ") if shard["words"] else [], shard["lang"].encode() + b" "
    hashes = np.array([0] + [xxhash.xxh64_intdigest(prefix + w, seed=42) for w in words], np.uint64)
    keep = _has(bitmap, hashes)
    keep[0] = False
    ids = np.frombuffer(shard["ids"], np.int32)
    return words, hashes, np.append(np.where(keep[ids], ids, np.int32(0)), np.int32(0))


def _hashes(hashes: np.ndarray, ids: np.ndarray, at: np.ndarray, length: int) -> np.ndarray:
    """One hash for the ``length`` words from each position on."""
    out = hashes[ids[at]]
    for k in range(1, length):
        out = mix64(out * np.uint64(0x9E3779B97F4A7C15) + hashes[ids[at + k]])
    return out


def _cut_rare_pairs(ids: np.ndarray, hashes: np.ndarray, pairs: np.ndarray) -> np.ndarray:
    """The text with an end of a piece between any two words that are no frequent pair."""
    at = np.flatnonzero((ids[:-1] > 0) & (ids[1:] > 0)).astype(np.int32)
    rare = at[~_has(pairs, _hashes(hashes, ids, at, 2))]
    ids = np.insert(ids, rare + 1, np.int32(0))
    return ids[(ids != 0) | np.concatenate(([True], ids[:-1] != 0))]


def _part_counter(words_map, pairs_map=None) -> Callable:
    """Counts by hash: of pairs of frequent words, or of triples of frequent pairs."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        length = 3 if pairs_map else 2
        for shard in _rows(batches):
            _, hashes, ids = _frequent_words(shard, words_map.value)
            if pairs_map:
                ids = _cut_rare_pairs(ids, hashes, pairs_map.value)
            for found, at, n in left_extensions(ids, length):
                if found == length:
                    part = _hashes(hashes, ids, at, length).view(np.int64)
                    yield pa.RecordBatch.from_arrays([pa.array(part), pa.array(n, pa.int64())], ["part", "n"])

    return count


def _phrase_counter(words_map, pairs_map, triples_map) -> Callable:
    """Counts of phrases made of frequent triples only, and of frequent pairs, by their text."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in _rows(batches):
            words, hashes, ids = _frequent_words(shard, words_map.value)
            ids = _cut_rare_pairs(ids, hashes, pairs_map.value)
            text = pa.array([b"", *words], pa.binary())
            for length, at, n in left_extensions(ids, LONGEST):
                for k in range(length - 2):
                    frequent = _has(triples_map.value, _hashes(hashes, ids, at + k, 3))
                    at, n = at[frequent], n[frequent]
                phrase = pc.binary_join_element_wise(*[text.take(pa.array(ids[at + k])) for k in range(length)], b" ")
                yield pa.RecordBatch.from_arrays(
                    [pa.array([shard["lang"]] * len(at), pa.string()), phrase, pa.array(np.full(len(at), length, np.int32)), pa.array(n, pa.int64())],
                    ["lang", "phrase", "width", "n"])

    return count


# --- sums over all shards -----------------------------------------------------------


def _bitmap(spark: SparkSession, hashes: DataFrame):
    """The 64-bit numbers in the one column of ``hashes`` as a bitmap of ``BITS`` bits, sent to every executor."""
    at = F.col(hashes.columns[0]).bitwiseAND(F.lit(BITS - 1)) + 1
    pages = hashes.groupBy(F.bitmap_bucket_number(at).alias("page")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(at)).alias("bits"))
    out = np.zeros(BITS // 8, np.uint8)
    for page, bits in pages.toLocalIterator():  # at most BITS / 8 bytes in all
        part = np.frombuffer(bits, np.uint8)
        out[(page - 1) * len(part) : page * len(part)] = part
    return spark.sparkContext.broadcast(out)


def frequent_phrases(docs: DataFrame, shard_words: int = SHARD_WORDS) -> tuple[DataFrame, DataFrame]:
    """Words with their counts, and phrases of two words and more that occur ``MIN_COUNT`` times or more.

    Both by language: (lang, phrase, a) and (lang, phrase, width, a).
    """
    spark = docs.sparkSession
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    # A row holds megabytes. By default Parquet gathers a hundred rows in a page, which is then unpacked as a whole.
    shards = stored(texts.mapInArrow(_shard_maker(shard_words), SHARD), "phrase-shards", **{"parquet.page.size.row.check.min": 1})
    each = F.explode(F.arrays_zip(F.split(F.col("words").cast("string"), " ").alias("phrase"), F.col("counts").alias("a")))
    words = stored(shards.where(F.size("counts") > 0).select("lang", each.alias("w")).select("lang", "w.phrase", "w.a").groupBy("lang", "phrase").agg(
        F.sum("a").alias("a")), "phrase-words")
    frequent = words.where(F.col("a") >= MIN_COUNT)
    words_map = _bitmap(spark, frequent.select(F.xxhash64(F.concat_ws(" ", "lang", "phrase"))))
    text = shards.select("lang", "words", "ids")

    def frequent_parts(*maps):
        counts = text.mapInArrow(_part_counter(*maps), "part bigint, n bigint").groupBy("part").agg(F.sum("n").alias("n"))
        return _bitmap(spark, counts.where(F.col("n") >= MIN_COUNT).select("part"))

    pairs_map = frequent_parts(words_map)
    triples_map = frequent_parts(words_map, pairs_map)
    counted = text.mapInArrow(_phrase_counter(words_map, pairs_map, triples_map), "lang string, phrase binary, width int, n bigint")
    phrases = counted.groupBy("lang", "phrase", "width").agg(F.sum("n").alias("a")).where(F.col("a") >= MIN_COUNT)
    found = stored(phrases.withColumn("phrase", F.col("phrase").cast("string")), "phrase-candidates")
    for bitmap in (words_map, pairs_map, triples_map):
        bitmap.destroy()  # the result is written; executors need not keep them
    return words, found


def scored(words: DataFrame, phrases: DataFrame) -> DataFrame:
    """Each phrase with its weakest cut: the counts ``l`` and ``r`` of its two parts and how far it exceeds chance."""
    known = words.where(F.col("a") >= MIN_COUNT).select("lang", "phrase", "a").unionAll(phrases.select("lang", "phrase", "a"))
    cuts = phrases.select("*", F.explode(F.expr("sequence(1, width - 1)")).alias("k"))
    cuts = cuts.withColumns({"left": F.expr("substring_index(phrase, ' ', k)"), "right": F.expr("substring_index(phrase, ' ', k - width)")})
    for side, count in (("left", "l"), ("right", "r")):
        cuts = cuts.join(known.select("lang", F.col("phrase").alias(side), F.col("a").alias(count)), ["lang", side])
    cuts = cuts.join(words.groupBy("lang").agg(F.sum("a").alias("n")), "lang")
    # Products of counts may need more than 64 bits.
    score = F.expr("(1000BD * cast(a as decimal(17,0)) * cast(n as decimal(17,0))) div (cast(l as decimal(19,0)) * cast(r as decimal(19,0)))")
    best = F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut")
    return cuts.groupBy("lang", "phrase", "width", "a", "n").agg(best).select("lang", "phrase", "width", "a", "cut.l", "cut.r", "n", "cut.score")


def closed(phrases: DataFrame) -> DataFrame:
    """Phrases that also occur without the words around them: no extension by one word is as frequent."""
    longer = phrases.where(F.col("width") > 2)
    parts = F.array(F.expr("substring_index(phrase, ' ', width - 1)"), F.expr("substring_index(phrase, ' ', 1 - width)"))
    return phrases.join(longer.select("lang", F.explode(parts).alias("phrase"), "a"), ["lang", "phrase", "a"], "left_anti")


def collocations(docs: DataFrame, shard_words: int = SHARD_WORDS) -> DataFrame:
    """The ``REPORTED`` strongest phrases of each language: lang, rank, phrase, a, l, r, n, score."""
    words, phrases = frequent_phrases(docs, shard_words)
    found = closed(scored(words, phrases))
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    # The best of each part of a language first, so that no task sorts a whole language.
    part = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(64))).orderBy(*order)
    best = found.withColumn("rank", F.row_number().over(part)).where(F.col("rank") <= REPORTED)
    ranked = best.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long"))
    return ranked.where(F.col("rank") <= REPORTED).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
