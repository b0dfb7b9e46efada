"""Prepare a document corpus for training: filter, remove repetition, decontaminate, mix.

``STAGES`` lists the stages in order. Each one is a function of the session, the documents
left by the stage before it, and the folder with the other tables. ``run`` writes each
stage's result to the cluster's shared folder, so a lost executor or a restart repeats
one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cuadre.llm import decontamination, line_duplicates, mixing, near_duplicates, quality
from cuadre.llm.tables import stored
from cuadre.sources.tables import read_table


def good_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    return quality.keep_good(docs)


def without_repeated_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    return line_duplicates.without_repeated_lines(docs)


def one_of_each_group(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    return near_duplicates.drop_near_duplicates(docs)


def without_benchmark(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    return decontamination.drop_contaminated(docs, read_table(spark, root, "benchmark"))


def mixed(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    return mixing.mixed_documents(docs)


STAGES = [
    ("quality rules", good_documents),
    ("line duplicates", without_repeated_lines),
    ("near duplicates", one_of_each_group),
    ("benchmark decontamination", without_benchmark),
    ("source mix", mixed),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
