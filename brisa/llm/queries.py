"""The text operators over a folder of tables: functions of (spark, tables_dir)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from brisa.llm import (decontaminate, html_text, jaccard_join, lexical_search, licenses, mixing, passages, quality,
                       repeated_lines, secrets, token_alignment)


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The article of every web page."""
    return html_text.extract_pages(_table(spark, tables_dir, "pages"))


def near_copy_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its group of near copies."""
    return jaccard_join.jaccard_components(_table(spark, tables_dir, "documents"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document a weighted mix of the sources takes."""
    return mixing.mix_report(_table(spark, tables_dir, "documents"))


def stated_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licences that documents state."""
    return licenses.scan_licenses(_table(spark, tables_dir, "documents"))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passages that documents share, and which occurrences to remove."""
    return passages.repeated_passages(_table(spark, tables_dir, "documents"))


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The secrets in every document."""
    return secrets.secret_report(_table(spark, tables_dir, "documents"))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A quality score for every document, learnt from the labelled ones."""
    return quality.quality_scores(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark items found in documents."""
    return decontaminate.benchmark_leaks(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))


def repeated_line_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without the lines that many documents repeat."""
    return repeated_lines.line_report(_table(spark, tables_dir, "documents"))


def token_alignments(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How two tokenizers' tokens match in every document; their files lie in
    ``tokenizer_dir``, by default the folder that TOKENIZER_DIR names."""
    return token_alignment.alignment_report(_table(spark, tables_dir, "documents"),
                                            tokenizer_dir or os.environ["TOKENIZER_DIR"])


def best_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents that match each benchmark item best."""
    return lexical_search.ranked_documents(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))
