"""The landing stream applies later attempts over earlier ones and resumes
without landing anything twice."""

import datetime as dt
import json
import os

from pyspark.sql import functions as F

from brisa.sinks.tables import Warehouse
from brisa.streaming import landing
from brisa.streaming.facts import read_batches

DDL = ("download_id bigint, source string, dataset string, scope string, requested_date string, "
       "downloaded_at timestamp, payload string")


def body(value):
    return json.dumps({"data": {"v": value}, "included": []})


def test_later_valid_attempt_replaces_the_landed_file(spark, scratch):
    # Made-up attempts for one system-day: valid, then a gateway error, then a newer valid one.
    rows = [
        (1, "ree", "balance-electrico", "7", "2024-01-01", dt.datetime(2024, 1, 2, 5), body(1)),
        (2, "ree", "balance-electrico", "7", "2024-01-01", dt.datetime(2024, 1, 3, 5), "<html>Gateway Timeout</html>"),
        (3, "ree", "balance-electrico", "7", "2024-01-01", dt.datetime(2024, 1, 4, 5), body(3)),
    ]
    df = spark.createDataFrame(rows, DDL).withColumn("logged_day", F.to_date("downloaded_at"))
    landing_dir = f"{scratch}/landing"
    # The source takes files in the order of their times.
    for day in ("2024-01-02", "2024-01-03", "2024-01-04"):
        df.where(F.col("logged_day") == day).write.mode("append").partitionBy("logged_day").parquet(landing_dir)
    wh = Warehouse(spark, f"{scratch}/wh")
    schema = df.schema
    out = landing.stream_landing(spark, landing_dir, schema, wh, f"{scratch}/raw", f"{scratch}/ck",
                                 files_per_batch=1)
    (row,) = out.collect()
    assert row.download_id == 3
    with open(os.path.join(scratch, "raw", row.path), encoding="utf-8") as f:
        assert json.load(f)["data"] == {"v": 3}
    quarantined = read_batches(wh, "quarantine_downloads")
    assert [r.download_id for r in quarantined.collect()] == [2]
    manifests = read_batches(wh, "manifest_stream").count()
    # A restart with nothing new lands nothing again.
    again = landing.stream_landing(spark, landing_dir, schema, wh, f"{scratch}/raw", f"{scratch}/ck",
                                   files_per_batch=1)
    assert [r.download_id for r in again.collect()] == [3]
    assert read_batches(wh, "manifest_stream").count() == manifests == 2


def test_balance_stream_equals_batch_fact_and_dimension(spark, data_root, scratch):
    from brisa import api
    from brisa.sources.tables import InputTables
    from brisa.streaming import facts

    small = f"{data_root}/sf0.001"
    docs = InputTables(spark, small).balance_docs()
    landing_dir = f"{scratch}/landing"
    docs.write.partitionBy("file_day").parquet(landing_dir)
    wh = Warehouse(spark, f"{scratch}/wh")
    fact = facts.stream_balance_fact(spark, landing_dir, docs.schema, wh, f"{scratch}/ck", files_per_batch=150)
    batch_fact = api.fact_generation(spark, small)
    streamed = fact.drop("loaded_at").select(*batch_fact.columns)
    assert streamed.exceptAll(batch_fact).count() == 0 and batch_fact.exceptAll(streamed).count() == 0
    dim = facts.technology_dimension(wh)
    batch_dim = api.dim_technology(spark, small)
    assert dim.exceptAll(batch_dim).count() == 0 and batch_dim.exceptAll(dim).count() == 0
