"""The Merkle manifest against a plain tree, and what its proofs detect. All documents are made up for the tests."""

import hashlib

import pytest
from pyspark.sql import functions as F

from cuadre.llm import manifest as m

SCHEMA = "doc_id bigint, source string, text string, root string"


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def record(*values):
    return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def plain_tree(digests):
    """Top digest of a tree, and each leaf's siblings from the bottom up."""
    paths, nodes = [""] * len(digests), [(d, [i]) for i, d in enumerate(digests)]
    while len(nodes) > 1:
        above = []
        for run in (nodes[i:i + 3] for i in range(0, len(nodes), 3)):
            for j, (_, members) in enumerate(run):
                for leaf in members:
                    paths[leaf] += "".join(d for k, (d, _) in enumerate(run) if k != j)
            above.append((sha("".join(d for d, _ in run)), [leaf for _, members in run for leaf in members]))
        nodes = above
    return nodes[0][0], paths


def documents():
    sizes = {None: 1, "": 2, "a": 31, "web": 2300, "é": 3, "z": 9}
    return [(i, s, [None, "", "two\nlines", "ünï"][i % 4], "clash") for s, n in sizes.items() for i in range(n)]


@pytest.fixture(scope="module")
def proven(spark):
    rows = spark.createDataFrame(documents(), SCHEMA).repartition(4).withColumn("leaf", m.record_digest(F.col("doc_id"), F.col("source"), F.col("text")))
    return m.manifest(rows, "source", "doc_id", "leaf").cache()


def test_hashes_and_proofs_equal_a_plain_tree(proven):
    groups = {}
    for i, source, text, _ in documents():
        groups.setdefault(source, []).append((i, record(i, source, text)))
    tops, expected = [], {}
    for source in sorted(groups, key=lambda s: (s is not None, (s or "").encode())):
        top, paths = plain_tree([d for _, d in sorted(groups[source])])
        tops.append(top)
        expected |= {(source, i): [top, p] for (i, _), p in zip(sorted(groups[source]), paths)}
    root, upper = plain_tree(tops)
    above = dict(zip(tops, upper))
    got = {(r["source"], r["doc_id"]): [r["subroot"], r["s"]] for r in proven.select("row.source", "row.doc_id", "subroot", m.siblings(F.col("path")).alias("s")).collect()}
    assert got == {k: [top, p + above[top]] for k, (top, p) in expected.items()}
    assert [r["root"] for r in proven.select("root").distinct().collect()] == [root]


def test_a_changed_row_does_not_lead_to_the_root(proven):
    found = m.record_digest(F.col("row.doc_id"), F.col("row.source"), F.translate("row.text", "\n", ""))
    ok = proven.select("row.text", (m.folded(found, F.col("path")) == F.col("root")).alias("ok"))
    assert {(r["text"], r["ok"]) for r in ok.distinct().collect()} == {(None, True), ("", True), ("two\nlines", False), ("ünï", True)}


def test_repeated_rows_one_row_and_no_rows(spark):
    def build(rows):
        df = spark.createDataFrame(rows, SCHEMA).withColumn("leaf", m.record_digest(F.col("doc_id"), F.col("text")))
        return m.manifest(df, "source", "doc_id", "leaf").select("row.leaf", "root", "path", m.folded(F.col("row.leaf"), F.col("path")).alias("f")).collect()

    repeated = build([(1, "a", "x", "")] * 5 + [(None, "a", "y", "")])
    assert len(repeated) == 6 and all(r["f"] == r["root"] for r in repeated)
    (one,) = build([(1, "a", "x", "")])
    assert one["root"] == one["leaf"] and one["path"] == []
    assert build([]) == []
