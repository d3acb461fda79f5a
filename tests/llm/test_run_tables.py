"""Intermediate tables whose rows hold megabytes each."""

from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from brisa.llm.tables import RunTables


def test_wide_rows_are_kept_few_at_a_time(spark):
    run = RunTables(spark, "wide-rows")
    wide = spark.range(0, 7, 1, 1).withColumn("values", F.sequence(F.lit(1), F.lit(50)))
    kept = run.keep(wide, "wide", rows_at_once=2)
    (file,) = Path(run.root.removeprefix("file:")).rglob("*.parquet")
    described = pq.ParquetFile(file).metadata
    assert [described.row_group(i).num_rows for i in range(described.num_row_groups)] == [2, 2, 2, 1]
    assert sorted(r.id for r in kept.collect()) == list(range(7))
