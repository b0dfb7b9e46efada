"""Corpus operators against plain versions.  All texts are made up for the tests."""

import random
import re
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from cuadre.llm import (
    decontamination, line_duplicates, mixing, near_duplicates, pages, personal_data, quality, threads, toxicity,
)

SCHEMA = "doc_id bigint, text string, source string, cut string, measures int"  # some names that operators use inside


def words(seed: int, n: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices("abcdefgh", k=5)) for _ in range(n)]


@pytest.fixture(scope="module")
def docs(spark):
    base = words(1, 120)
    near = base[:60] + ["changed"] + base[61:]
    texts = [
        None, "", "   \n\t ", "one", " ".join(base), " ".join(base), " ".join(near),
        " ".join(words(2, 80)) + "\n" + " ".join(base[:50]), " ".join(words(3, 80)) + "\n" + " ".join(base[:50]),
        " ".join(words(4, 30000)), "Mail a.b@c.example.org_x@y.example.com or +1 (555) 010-9999, 10.0.0.256 10.0.0.25 4111 1111 1111 1111.",
    ]
    rows = [(i, t, [None, "a", "b"][i % 3], "x", 1) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows + [rows[5]], SCHEMA)


@pytest.fixture(scope="module")
def empty(docs):
    return docs.where("false")


def test_quality_counts_and_policy(spark, docs, empty):
    rows = {r["doc_id"]: r for r in quality.ledger(docs).collect()}
    assert rows[0]["n_words"] == 0 and rows[0]["fail_bits"] & 1
    assert quality.repeated_words([b"a", b"b"] * 8) == 16 and quality.repeated_words([b"a"] * 8) == 0
    kept = quality.keep_good(docs)
    assert kept.columns == docs.columns and {4, 9} <= {r["doc_id"] for r in kept.collect()}
    assert quality.keep_good(empty).count() == 0
    assert quality.ablation(quality.ledger(docs)).where("rule = 'few_words'").first()["n_failed"] == 5


def test_near_duplicates(docs, empty):
    got = {r["doc_id"]: r["component_id"] for r in near_duplicates.groups(docs, width=3, percent=85).collect()}
    assert got == {i: 4 if i in (4, 5, 6) else i for i in range(11)}
    left = near_duplicates.drop_near_duplicates(docs.where("doc_id != 4"), width=3, percent=85)
    assert sorted(r["doc_id"] for r in left.collect()) == [0, 1, 2, 3, 5, 7, 8, 9, 10]
    assert near_duplicates.groups(empty).count() == 0


@pytest.mark.parametrize("central", [True, False])
def test_edited_copies_join_their_original(spark, monkeypatch, central):
    # Each copy is like the original (0.87), but the copies are less like each other (0.76).
    rng, original = random.Random(5), words(6, 200)
    texts = [" ".join(original)]
    for i in range(1, 400):
        copy = list(original)
        for k in rng.sample(range(200), 14):
            copy[k] = f"new{i}x{k}"
        texts.append(" ".join(copy))
    if not central:  # the blocks alone find the same, also where a group takes several
        monkeypatch.setattr(near_duplicates, "BLOCK", 150)
        monkeypatch.setattr(near_duplicates, "central_pairs", lambda members, *_: members.select(F.col("id").alias("a"), F.col("id").alias("b")).where("false"))
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    assert {r["component_id"] for r in near_duplicates.groups(df, width=1, percent=85).collect()} == {0}


def test_repeated_lines_match_brute_force(docs, empty):
    lines = [(r["doc_id"], n, x.split()) for r in docs.distinct().orderBy("doc_id").collect() for n, x in enumerate((r["text"] or "").split("\n"))]
    sets = [(d, n, {tuple(w[i : i + 5]) for i in range(len(w) - 4)}) for d, n, w in lines if len(w) >= 5]
    expected = {(d, n) for i, (d, n, s) in enumerate(sets) if any(len(s & t) >= 0.8 * len(s | t) for _, _, t in sets[:i])}
    assert {(r["doc_id"], r["line_no"]) for r in line_duplicates.repeated_lines(docs).collect()} == expected
    cleaned = line_duplicates.without_repeated_lines(docs)
    assert cleaned.columns == docs.columns and {r["doc_id"] for r in cleaned.collect()} == set(range(11)) - {5, 6}
    assert line_duplicates.repeated_lines(empty).count() == 0


def test_lines_that_only_share_a_rare_phrase_are_not_compared_in_full(spark, monkeypatch):
    rng, phrase, common = random.Random(3), words(7, 6), words(8, 12)
    texts = [" ".join(rng.choices(common, k=20) + phrase + rng.choices(common, k=20)) for _ in range(200)]
    texts.append(texts[0] + " end")
    moved = {}

    def stored(df, job, **options):
        df = df.localCheckpoint()
        moved[job] = moved.get(job, 0) + df.count()
        return df

    monkeypatch.setattr(line_duplicates, "stored", stored)
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    assert [(r["doc_id"], r["match_doc_id"]) for r in line_duplicates.repeated_lines(df).collect()] == [(200, 0)]
    assert moved["line-entries"] >= 200 and moved["line-sets"] < 20


def test_short_lines_repeat_only_as_exact_copies(spark):
    texts = ["Read more\n" + " ".join(words(1, 30)), "read more\nRead more\n\nRead more", "Read  more here\nRead more", " \n", None]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    found = line_duplicates.repeated_lines(df, min_words=1).collect()
    assert {(r["doc_id"], r["line_no"], r["match_doc_id"], r["match_line_no"]) for r in found} == {(1, 1, 0, 0), (1, 3, 0, 0), (2, 1, 0, 0)}
    assert line_duplicates.repeated_lines(df).count() == 0


def test_benchmark_passages_in_any_order(spark, docs, empty):
    item = words(1, 120)[10:40]
    bench = spark.createDataFrame([(7, " ".join(item[15:] + item[:15])), (8, None), (9, "two words"), (10, " ".join(words(9, 30)))], "item_id bigint, text string")
    found = decontamination.contaminated(docs.distinct(), bench).collect()
    assert {(r["doc_id"], r["item_id"]) for r in found} == {(d, 7) for d in (4, 5, 6, 7, 8)} and all(r["coverage"] == 1 for r in found)
    assert decontamination.drop_contaminated(docs, bench.where("false")).count() == docs.count()
    assert decontamination.contaminated(docs, bench.where("false")).count() == decontamination.contaminated(empty, bench).count() == 0


def test_mix_meets_targets(spark, docs, empty):
    many = spark.range(3000).select(F.col("id").alias("doc_id"), F.repeat(F.lit("w "), (F.col("id") % 50).cast("int")).alias("text"), (F.col("id") % 4).cast("string").alias("source"))
    mix = mixing.mix(many)
    for r in mix.join(many, "doc_id").groupBy("source").agg(F.sum("taken").alias("t"), F.max("target").alias("g"), F.max(F.col("taken") - 2 * F.col("size")).alias("over")).collect():
        assert abs(r["t"] - r["g"]) <= 50 and r["over"] <= 0
    assert sorted(map(tuple, mix.collect())) == sorted(map(tuple, mixing.mix(many.repartition(5)).collect()))
    assert mixing.mixed_documents(docs).columns == docs.columns and mixing.mix(empty).count() == 0


def test_personal_data_matches_plain_patterns(docs, empty):
    text = docs.where("doc_id = 10").first()["text"]
    r = personal_data.find(docs).where("doc_id = 10").first()
    assert [text[s["start"] : s["end"]] for s in r["email"]] == [m.group() for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    assert [text[s["start"] : s["end"]] for s in r["ip"]] == ["10.0.0.25"] and [text[s["start"] : s["end"]] for s in r["phone"]] == ["+1 (555) 010-9999"]
    assert personal_data.find(empty).count() == 0


def plain_spans(text: str) -> dict[str, list[tuple[int, int]]]:
    """Checked matches of each fixed kind, by direct search."""
    def luhn(digits: str) -> bool:
        return sum(int(d) if i % 2 == 0 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0

    digits = lambda m: re.sub("[^0-9]", "", m)
    kinds = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 16 <= len(digits(m)) <= 19 and luhn(digits(m))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 8 <= len(digits(m)) <= 15),
    }
    return {k: [m.span() for m in re.finditer(p, text) if ok(m.group())] for k, (p, ok) in kinds.items()}


def test_personal_data_matches_direct_search(spark):
    # Made-up addresses and numbers, whole and broken, between letters of one to four bytes.
    rng = random.Random(9)
    parts = ["a.b@c.example", "x@y", "@", "10.0.0.1", "256.1.1.1", "1.2.3.4.5", "4111 1111 1111 1111", "4111-1111-1111-1112", "+1 (555) 010-9999", "+44", "é", "😀", "call", " ", " ", "\n", "7", "."]
    texts = ["".join(rng.choices(parts, k=rng.randrange(40))) for _ in range(400)] + [" ".join(f"{i} 10.0.0.{i % 300}" for i in range(5000))]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    for r in personal_data.find(df).collect():
        assert {k: [tuple(s) for s in r[k]] for k in personal_data.KINDS[:-1]} == plain_spans(texts[r["doc_id"]])
        fixed = [s for k in personal_data.KINDS[:-1] for s in r[k]]
        assert len(fixed) > 1000 or not any(a["start"] < b["end"] and b["start"] < a["end"] for a in r["other"] for b in fixed)


def test_toxic_words_are_learned(spark):
    plain = [" ".join(words(i, 60) + ["common", "words"]) for i in range(60)]
    bad = [t + " horrid nastyword" for t in plain[:40]]
    rows = [(i, t, int(i >= 60)) for i, t in enumerate(plain + bad)]
    df = spark.createDataFrame(rows, "doc_id bigint, text string, toxic int")
    model = toxicity.train(df, df.drop("text"))
    new = spark.createDataFrame([(1, "a new nastyword so horrid"), (2, "common new words"), (3, None)], "doc_id bigint, text string")
    s = {r[0]: r[1] for r in new.select("doc_id", toxicity.score(F.col("text"), model)).collect()}
    assert s[1] > 0.7 > 0.5 > s[2] and s[3] == s[2]
    assert 0 <= toxicity.train(df.where("false"), df.drop("text")).scores([""])[0] < 0.1


def test_page_text(spark):
    html = ("<html><body class=with-sidebar><nav><a href=x>Home</a></nav><article><h1>A &amp; B</h1><p>First  part\n of it.<p>Second <i>part</i>."
            "<div class='comments'><p>Reader says</p></div><script>'</p>'</script></article><footer>End</footer></body></html>")
    df = spark.createDataFrame([(1, html), (2, None), (3, "just text"), (4, html)], "page_id bigint, html string")
    model = pages.train(df)
    got = {r[0]: r[1] for r in df.select("page_id", pages.main_text(F.col("html"), model)).collect()}
    assert got == {1: "A & B\n\nFirst part of it.\n\nSecond part.", 2: "", 3: "just text", 4: got[1]}


def test_signs_after_the_last_tag_are_text():
    ends = {"if a < b then c": "if a < b then c", "<p>Price < 5 and > 3": "Price < 5 and > 3", "<p>Cut < off <a href='x": "Cut < off", "1 < 2</": "1 < 2"}
    assert {html: "".join(t for _, t in pages.parse(html)[1]) for html in ends} == ends


def test_article_blocks_stay_whole():
    html = ("<body><article><p class='market-share'>Shares rose by <math><mi>x</mi></math> points<script>1 < 2</script> this year.</p><svg/>"
            "<section class=related-work><p>Earlier work.</p></section><div class='site-footer'>Imprint</div><p>The end.</p></article></body>")
    assert pages.UNTRAINED.text(html) == "Shares rose by x points this year.\n\nEarlier work.\n\nThe end."


@pytest.mark.parametrize("piece", ['<a href="x>y ', "<a b='\"<c> ", "<div>x", "</p>", "<svg><p>x", "<!", "<b>x"])
def test_long_malformed_pages_take_little_time(piece):
    begin = time.process_time()
    pages.parse("<div>" * 50_000 + piece * (1_000_000 // len(piece)))
    assert time.process_time() - begin < 10


def test_replies_form_conversations(spark):
    rows = [("t", 1, "u", "Hello there\nHow are you"), ("t", 2, "a", "Fine\n> how  are you"), ("t", 3, "u", "Good\n> Fine\n>> How are you"),
            ("t", 4, "u", "New topic"), ("t", 5, "a", None), ("s", 6, "a", "> Hello there\nother thread"), ("t", 2, "a", "Fine\n> how  are you")]
    df = spark.createDataFrame(rows, "thread string, id bigint, role string, text string")
    got = {r["id"]: (r["first_message"], r["place"], r["text"]) for r in threads.conversations(df, "id", "thread").collect()}
    assert got == {1: (1, 0, "Hello there\nHow are you"), 2: (1, 1, "Fine"), 3: (1, 2, "Good"), 4: (4, 0, "New topic"), 5: (5, 0, ""), 6: (6, 0, "other thread")}


def test_every_different_message_is_kept(spark):
    rows = [("t", 1, "u", "Hello there"), ("t", 1, "u", "Other text"), ("t", 2, "a", "Fine\n> Other text"),
            (None, 3, "u", "No thread"), (None, 3, "u", "No thread"), ("t", None, "u", "No id")]
    df = spark.createDataFrame(rows, "thread string, id bigint, role string, text string")
    got = threads.conversations(df, "id", "thread").collect()
    assert {(r["thread"], r["id"], r["first_message"], r["place"], r["text"]) for r in got} == {
        ("t", 1, 1, 0, "Hello there"), ("t", 1, 1, 0, "Other text"), ("t", 2, 1, 1, "Fine"), (None, 3, 3, 0, "No thread"), ("t", None, None, 0, "No id")}
    number = {r["text"]: r["conversation"] for r in got}
    assert len(got) == 5 and len(set(number.values())) == 4 and number["Fine"] == number["Other text"]


def test_only_crowded_prefixes_are_kept(spark):
    """Six documents share their first prefix, five of them in one component; all their other prefixes are their own."""
    width = near_duplicates.TREES * near_duplicates.DEPTH
    signs = [[7, 7, *range(1000 * i, 1000 * i + width - 2)] for i in range(1, 7)]
    classes = spark.createDataFrame([(i, 10, b"".join(v.to_bytes(2, "big") for v in s)) for i, s in enumerate(signs, 1)],
                                    "id bigint, n_shingles bigint, signature binary")
    roots = spark.createDataFrame([(i, 1) for i in range(1, 6)], "node bigint, root bigint")
    first = near_duplicates.crowded_at_first(classes, roots)
    assert sorted((r["id"], r["tree"], r["root"], r["main"], r["n_main"], r["n_other"]) for r in first.collect()) == [
        (i, 0, 6 if i == 6 else 1, 1, 5, 1) for i in range(1, 7)]
    joined = spark.createDataFrame([(i, 1) for i in range(1, 7)], "node bigint, root bigint")
    again = near_duplicates.with_root(first.select("id", "n_shingles", "tree", "prefix"), joined)
    assert near_duplicates.crowded(again).isEmpty()
