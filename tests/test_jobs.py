"""Invariants of the table jobs: reruns change nothing, incremental loads
equal a full refresh, streams equal batches."""

import datetime as dt

from pyspark.sql import functions as F

from brisa.operators import silver
from brisa.plans import refresh
from brisa.sinks.tables import Warehouse
from brisa.sources.tables import InputTables
from brisa.streaming import facts

T0 = dt.datetime(2026, 1, 1)
T1 = dt.datetime(2026, 1, 2)


def snapshot(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_stream_equals_batch(spark, data_root, scratch):
    records = InputTables(spark, f"{data_root}/sf0.001").weather_records()
    landing = f"{scratch}/landing"
    records.write.partitionBy("file_day").parquet(landing)
    wh = Warehouse(spark, f"{scratch}/wh")
    streamed = facts.stream_weather_fact(spark, landing, wh, f"{scratch}/checkpoint", files_per_batch=200,
                                         daily=True).drop("loaded_at")
    batch = silver.fact_weather(records).drop("loaded_at").select(*streamed.columns)
    assert streamed.exceptAll(batch).count() == 0 and batch.exceptAll(streamed).count() == 0
    # A restart with nothing new changes nothing.
    again = facts.stream_weather_fact(spark, landing, wh, f"{scratch}/checkpoint", files_per_batch=200).drop("loaded_at")
    assert again.count() == batch.count()
