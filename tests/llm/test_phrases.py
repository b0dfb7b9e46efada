"""Phrase mining against a plain count of every phrase. All texts are made up for the tests."""

import re
from collections import Counter

import numpy as np
import pytest

from cuadre.llm import phrases

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
SCHEMA = "doc_id bigint, lang string, text string, phrase string"


def counted(rows):
    """Counts of all phrases of up to five words, and all words, by language."""
    counts, words = {}, Counter()
    for _, lang, text, _ in rows:
        lang = "und" if lang is None else lang
        for piece in re.split("[.,;:!?\n\x0b\x0c\r]", (text or "").translate(LOWER)):
            w = re.findall("[^ \t]+", piece)
            words[lang] += len(w)
            counts.setdefault(lang, Counter()).update(tuple(w[i:i + k]) for k in range(1, 6) for i in range(len(w) - k + 1))
    return counts, words


def brute_force(rows, min_count, reported):
    out = []
    counts, words = counted(rows)
    for lang, f in counts.items():
        n, found = words[lang], []
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= min_count}
        inner = {q[i:i + k] for q, b in candidates.items() for k in range(2, len(q)) for i in range(len(q) - k + 1)
                 if b >= candidates[q[i:i + k]]}
        for p, a in candidates.items():
            if p not in inner:
                score, k = min((1000 * a * n // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                found.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out += [(lang, i, p.decode(), -a, l, r, n, -s) for i, (s, a, p, l, r) in enumerate(sorted(found)[:reported], 1)]
    return sorted(out)


def corpus():
    rng = np.random.default_rng(7)
    words = ["der", "Der", "étoile", "a", "b", "c", "New", "York", "x\x00y", "ÀB"]
    texts = [" ".join(rng.choice(words, rng.integers(1, 60))) + rng.choice([".", "", " ; ", "\r\n", "\t,"]) for _ in range(150)]
    texts += ["New York City hall opens"] * 12 + ["na " * 400, "", "...", " \t ", None, "ends here\nNew York", "a\u00a0b a\u2028b"]
    return [(i // 2, [None, "en", "fr", "und", ""][i % 5], t, "clash") for i, t in enumerate(texts)]


@pytest.mark.parametrize("shard_words", [50, 1_000_000])
def test_phrases_equal_a_plain_count(spark, monkeypatch, shard_words):
    monkeypatch.setattr(phrases, "MIN_COUNT", 4)
    monkeypatch.setattr(phrases, "REPORTED", 40)
    rows = corpus()
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    assert sorted(map(tuple, phrases.collocations(docs, shard_words).collect())) == brute_force(rows, 4, 40)


def test_every_phrase_of_a_shard_is_found_once():
    rng = np.random.default_rng(3)
    ids = np.append(rng.integers(0, 6, 3000), 0).astype(np.int32)
    found = {}
    for length, at, n in phrases.left_extensions(ids, 5):
        for i, c in zip(at, n):
            key = tuple(int(x) for x in ids[i:i + length])
            assert key not in found
            found[key] = int(c)
    plain = Counter(tuple(int(x) for x in ids[i:i + k]) for k in range(2, 6) for i in range(len(ids) - k + 1) if (ids[i:i + k] > 0).all())
    assert found == plain


def test_counts_beyond_64_bits(spark):
    words = spark.createDataFrame([("en", "a", 3 * 10**12), ("en", "b", 10**12)], "lang string, phrase string, a bigint")
    pairs = spark.createDataFrame([("en", "a b", 2, 7 * 10**11)], "lang string, phrase string, width int, a bigint")
    row = phrases.scored(words, pairs).first()
    assert row["score"] == 1000 * 7 * 10**11 * 4 * 10**12 // (3 * 10**24)


def test_no_documents(spark):
    assert phrases.collocations(spark.createDataFrame([], SCHEMA)).collect() == []
    assert phrases.collocations(spark.createDataFrame([(1, None, None, "")], SCHEMA)).collect() == []
