"""The corpus pipeline on small tables with odd rows. All texts are made up."""

import random

import pytest

import corpus_pipeline

DOCS = "doc_id long, text string, lang string, source string, n_chars long, times int"


def save(spark, folder, documents, labels, benchmark):
    spark.createDataFrame(documents, DOCS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame(benchmark, "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")


def test_empty_tables_give_an_empty_mix(spark, scratch):
    save(spark, scratch, [], [], [])
    assert corpus_pipeline.run(spark, scratch).count() == 0
