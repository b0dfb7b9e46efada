"""Lines of many texts as sets of hashed word runs, computed on the texts' bytes at once.

A word's hash is a polynomial of its bytes, taken from running sums over a block of text,
so that no word becomes a Python object. A token is a run of ``SHINGLE`` words; a shorter
line is one token. The upper byte of a token tells how frequent its words are in the
corpus, so the plain order of tokens puts the rarest first.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from xxhash import xxh3_128_digest

from cuadre.llm.text import mix64, windows64

SHINGLE = 5
BUCKETS = 2**16
CHUNK = 2**20  # bytes of text that are worked on together; a longer text is still read whole

IS_SPACE = np.isin(np.arange(256), [32, 9, 10, 11, 12, 13])
BYTE_CODES = np.random.default_rng(5).integers(1, 2**64, 256, np.uint64, endpoint=False)
FACTOR = 0x9E3779B97F4A7C15


@lru_cache(maxsize=2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the polynomial's factor and of its inverse, modulo 2**64."""
    def row(x: int) -> np.ndarray:
        steps = np.full(n, x, np.uint64)
        steps[0] = 1
        return np.cumprod(steps, dtype=np.uint64)

    return row(FACTOR), row(pow(FACTOR, -1, 2**64))


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """One 64-bit hash for each word ``data[start:end]``; equal words have equal hashes anywhere."""
    out = np.empty(len(starts), np.uint64)
    i = 0
    while i < len(starts):
        j = max(i + 1, int(np.searchsorted(ends, starts[i] + CHUNK, "right")))
        base, size = starts[i], int(ends[j - 1] - starts[i])
        up, down = _powers(max(CHUNK, 1 << size.bit_length()))
        sums = np.zeros(size + 1, np.uint64)
        np.cumsum(BYTE_CODES[data[base : base + size]] * up[:size], out=sums[1:])
        at = starts[i:j] - base
        out[i:j] = (sums[ends[i:j] - base] - sums[at]) * down[at]
        i = j
    return mix64(out)


def chunks(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Consecutive texts as (number of the first, their bytes, and where each begins, with the end last)."""
    texts = texts.cast(pa.large_string())
    _, offsets, data = texts.buffers()
    if not len(texts) or data is None:
        return
    edges = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8)
    i = 0
    while i < len(texts):
        j = max(i + 1, int(np.searchsorted(edges, edges[i] + CHUNK, "right")) - 1)
        yield i, data[edges[i] : edges[j]], edges[i : j + 1] - edges[i]
        i = j


def words(data: np.ndarray, edges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the words of a chunk start and end. No word crosses from one text into the next."""
    space = IS_SPACE[data]
    cut = np.zeros(len(data) + 1, bool)
    cut[edges] = True
    before, after = cut[:-1].copy(), cut[1:].copy()
    before[1:] |= space[:-1]
    after[:-1] |= space[1:]
    return np.flatnonzero(before & ~space), np.flatnonzero(after & ~space) + 1


def word_counts(texts: pa.Array) -> np.ndarray:
    """How many words fall into each bucket of word hashes."""
    total = np.zeros(BUCKETS, np.int64)
    for _, data, edges in chunks(texts):
        total += np.bincount((word_hashes(data, *words(data, edges)) >> np.uint64(48)).astype(np.int64), minlength=BUCKETS)
    return total


def frequency_classes(counts: np.ndarray) -> np.ndarray:
    """A class from 0 (rare) to 40 for each bucket, by the logarithm of its share of all words."""
    share = counts / max(counts.sum(), 1)
    return np.clip(40 + 2 * np.log2(np.maximum(share, 2.0**-20)), 0, 40).astype(np.uint64)


def line_tokens(texts: pa.Array, classes: np.ndarray, min_words: int, percent: int | None) -> Iterator[tuple[np.ndarray, pa.RecordBatch]]:
    """The lines with at least ``min_words`` words, as batches with the number of each line's text.

    A line has its number in the text, two hashes of its characters, the number of its distinct
    tokens, a sketch of them, and the tokens in order: all of them, or as many as the prefix
    filter for a similarity of ``percent`` needs. Each distinct token flips one of the sketch's
    128 bits, so two lines have at least as many tokens of their own as their sketches differ in bits.
    """
    for first_text, data, edges in chunks(texts):
        starts, ends = words(data, edges)
        breaks = np.flatnonzero(data == 10)
        heads = np.union1d(edges[:-1], breaks + 1)
        heads = heads[heads < len(data)]
        # Lines as ranges of words.
        bounds = np.append(np.searchsorted(starts, heads), len(starts))
        keep = np.diff(bounds) >= max(min_words, 1)
        if not keep.any():
            continue
        lo, hi = bounds[:-1][keep], bounds[1:][keep]
        stops = np.append(heads[1:], len(data))[keep]
        heads = heads[keep]
        stops = stops - (data[stops - 1] == 10)
        text = np.searchsorted(edges, heads, "right") - 1
        number = np.searchsorted(breaks, heads) - np.searchsorted(breaks, edges[text])
        keys = np.frombuffer(b"".join([xxh3_128_digest(data[a:b]) for a, b in zip(heads, stops)]), np.int64).reshape(-1, 2)

        hashes = np.append(word_hashes(data, starts, ends), np.zeros(SHINGLE - 1, np.uint64))
        runs = windows64(hashes, SHINGLE)
        sums = np.concatenate(([np.uint64(0)], np.cumsum(classes[hashes >> np.uint64(48)])))
        for a, b in zip(lo[hi - lo < SHINGLE], hi[hi - lo < SHINGLE]):
            runs[a] = windows64(hashes[a:b], b - a)[0]
        # The number of words of a short line does not matter for its order, as it is a single token.
        runs = ((sums[SHINGLE:] - sums[:-SHINGLE]) << np.uint64(56)) | (runs >> np.uint64(8))
        short = hi - lo < SHINGLE
        runs[lo[short]] &= np.uint64(2**56 - 1)

        size = np.maximum(hi - lo - (SHINGLE - 1), 1)
        end = np.cumsum(size)
        begin = end - size
        tokens = runs[np.repeat(lo - begin, size) + np.arange(end[-1])]
        for a, b in zip(begin, end):
            tokens[a:b].sort()
        new = np.ones(len(tokens), bool)
        new[1:] = tokens[1:] != tokens[:-1]
        new[begin] = True
        seen = np.concatenate(([0], np.cumsum(new)))
        distinct = seen[end] - seen[begin]
        flips = np.where(new, np.uint64(1) << (tokens & np.uint64(63)), np.uint64(0))
        upper = (tokens & np.uint64(64)) != 0
        sketch = [np.bitwise_xor.reduceat(np.where(half, flips, np.uint64(0)), begin).view(np.int64) for half in (~upper, upper)]
        wanted = distinct if percent is None else distinct - (distinct * percent + 99) // 100 + 1
        new &= seen[1:] - np.repeat(seen[begin], size) <= np.repeat(wanted, size)
        offsets = np.concatenate(([0], np.cumsum(wanted))).astype(np.int32)
        yield first_text + text, pa.RecordBatch.from_arrays(
            [pa.array(number.astype(np.int32)), pa.array(keys[:, 0]), pa.array(keys[:, 1]), pa.array(distinct.astype(np.int32)), *map(pa.array, sketch),
             pa.ListArray.from_arrays(pa.array(offsets), pa.array(tokens[new].view(np.int64)))],
            names=["no", "k1", "k2", "n", "s1", "s2", "tokens"])
