"""The corpus operators applied to the whole tables of a folder.

Each function takes the session and the folder that holds ``documents``, ``pages``,
``benchmark``, ``labels`` and ``conversations`` as Parquet tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cuadre.llm import (
    decontamination, language_model, line_duplicates, manifest, mixing, near_duplicates, pages, personal_data, phrases, quality, toxicity, url_filter,
)
from cuadre.llm.tables import stored
from cuadre.llm.url_filter import Rule
from cuadre.sources.tables import read_table


def quality_ledger(spark: SparkSession, root: str) -> DataFrame:
    """Measurements, failed rules and verdict of every document."""
    entries = quality.ledger(read_table(spark, root, "documents"))
    return entries.withColumn("base_failed", ~quality.passes(1)).withColumn("kept", quality.passes(1) & quality.passes(2))


def repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Lines that repeat an earlier line of the corpus, with that line: exactly, or from five words on also nearly."""
    return line_duplicates.repeated_lines(read_table(spark, root, "documents"), min_words=1)


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents whose three-word shingles agree by 85 percent; the smallest id of a group is kept."""
    groups = near_duplicates.groups(read_table(spark, root, "documents"), width=3, percent=85)
    return groups.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Documents that hold a benchmark item, with the share of the item that they cover."""
    return decontamination.contaminated(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """Words that a mix of all sources by weight takes from each document."""
    return mixing.mix(read_table(spark, root, "documents"))


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document. A third of the ids is held out from training to measure the model."""
    docs, labels = read_table(spark, root, "documents"), read_table(spark, root, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    model = toxicity.train(docs, labels.where(~held_out))
    return docs.select("doc_id", held_out.alias("held_out"), toxicity.score(F.col("text"), model).alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.7).cast("int"))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every page."""
    table = read_table(spark, root, "pages")
    texts = table.select("page_id", "url", pages.main_text(F.col("html"), pages.train(table)).alias("text"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def personal_data_spans(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in every document: counts by kind, and all spans as text."""
    found = personal_data.find(read_table(spark, root, "documents"))

    def spans(kind: str) -> Column:
        return F.transform(kind, lambda s: F.concat_ws(":", F.lit(kind), s["start"], s["end"]))

    def written(kinds: tuple[str, ...]) -> Column:
        return F.array_join(F.concat(*map(spans, kinds)), ",")

    base = personal_data.KINDS[:-1]
    return found.select(
        "doc_id", *[F.size(k).cast("long").alias(f"n_{k}") for k in base],
        F.sha2(written(base), 256).alias("base_sha256"), written(personal_data.KINDS).alias("spans"))


def language_model_scores(spark: SparkSession, root: str) -> DataFrame:
    """Mean log-probability of the words of every document, under a model of the same corpus."""
    return language_model.score(read_table(spark, root, "documents"))


# Sites and paths of the crawl that are settled by hand.
SITE_RULES = [
    Rule("net", "/", url_filter.BLOCK),
    Rule("example.net", "/en/", url_filter.ALLOW),
    Rule("example.com", "/de/", url_filter.BLOCK),
    Rule("org", "/fr/", url_filter.ALLOW),
]


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Whether each page's URL is allowed or blocked, and by which site rule."""
    return url_filter.judge(read_table(spark, root, "pages").select("page_id", "url"), SITE_RULES).select(
        "row.page_id", "host", "path", "rule", "verdict")


def dataset_manifest(spark: SparkSession, root: str) -> DataFrame:
    """The manifest of all documents, and a check that it finds documents whose line breaks were lost.

    Half of the documents, by a checksum of their id, are checked as they would read without line breaks.
    """
    fields = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    damaged = F.when(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 2 == 0, F.translate("text", "\n", "")).otherwise(F.col("text"))
    # Texts are read once; only hashes go on.
    hashed = stored(read_table(spark, root, "documents").select(
        "doc_id", "source", manifest.record_digest(*fields, F.col("text")).alias("leaf"),
        manifest.record_digest(*fields, damaged).alias("found")), "manifest-leaves")
    proven = manifest.manifest(hashed, "source", "doc_id", "leaf")
    return proven.select(
        "row.doc_id", "row.leaf", "subroot", "root", F.sha2(manifest.siblings(F.col("path")), 256).alias("proof_sha256"),
        manifest.folded(F.col("row.found"), F.col("path")).alias("folded_root"),
    ).withColumn("verified", F.col("folded_root") == F.col("root"))


def phrase_collocations(spark: SparkSession, root: str) -> DataFrame:
    """The strongest phrases of two to five words in each language, with the counts behind their scores."""
    return phrases.collocations(read_table(spark, root, "documents"))
