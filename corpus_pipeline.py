"""Turns raw documents into a training mix, stage by stage.

Each stage is a function of (spark, docs, sf_dir) that returns a DataFrame. Its
result is written as Parquet and read again as the next stage's documents, so a
lost executor never costs more than one stage.

Defined results: documents without text go with the source mix, as they have no
words to take; of repeated rows one stays; a missing source is a source of its
own; ties are broken by hashes of id and text, so reruns agree; other columns are
kept, but ``times`` is replaced; empty tables give an empty mix.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brisa.llm import decontaminate, jaccard_join, mixing, quality, secrets
from brisa.llm.tables import RunTables


def keep_good_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the rules learnt from ``labels`` reject."""
    return quality.keep_good(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return jaccard_join.one_of_each_group(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold an item of ``benchmark``."""
    return decontaminate.without_leaks(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets in the texts by their kind."""
    return secrets.without_secrets(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Choose documents by source weight; ``times`` says how often to read each."""
    return mixing.mix_documents(docs)


STAGES = [
    ("quality classifier", keep_good_text),
    ("near copies", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("secret scan", redact_secrets),
    ("source mix", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The training mix of ``sf_dir``'s documents."""
    tables = RunTables(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = tables.keep(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    tables.drop(keep_last=1)
    return docs
