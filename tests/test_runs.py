"""Backfill bookkeeping and catch-up restarts."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from brisa.operators import lake
from brisa.plans import daily
from brisa.sinks.tables import Warehouse
from brisa.sources.tables import InputTables

FEEDS_DDL = ("feed string, source string, dataset string, lag_days int, lookback_days int, bootstrap_date date, "
             "expected_rows_per_file int, active boolean")
GOOD = json.dumps({"data": {"type": "x"}, "included": []})


def feeds(spark):
    return spark.createDataFrame([("ree/balance-electrico", "ree", "balance-electrico", 1, 14, None, 21, True)],
                                 FEEDS_DDL)


def run_backfill(spark, scratch, attempts, present_days, start, end, raise_on_failure=False):
    downloads = spark.createDataFrame(
        [(i, "ree", "balance-electrico", "1", day, dt.datetime(2024, 1, 10, i), body)
         for i, (day, body) in enumerate(attempts)],
        "download_id bigint, source string, dataset string, scope string, requested_date string, "
        "downloaded_at timestamp, payload string")
    objects = spark.createDataFrame(
        [(f"s3://lake/ree/balance-electrico/year=2024/month=01/day={d:02d}/data-1.json", 1, dt.datetime(2024, 1, 1))
         for d in present_days] or [("s3://lake/readme.txt", 1, dt.datetime(2024, 1, 1))],
        "path string, size_bytes bigint, modified_at timestamp")
    inventory = lake.raw_inventory(objects, feeds(spark))
    result = daily.backfill_raw(Warehouse(spark, f"{scratch}/wh"), f"{scratch}/raw", feeds(spark), inventory,
                                lake.validate_payloads(downloads), start, end, raise_on_failure=raise_on_failure)
    (row,) = result.summary.collect()
    return row.loaded, row.skipped, row.failed, row.failed_any


def test_backfill_two_missing_days(spark, scratch):
    got = run_backfill(spark, scratch, [("2024-01-01", GOOD), ("2024-01-02", GOOD)], [],
                       dt.date(2024, 1, 1), dt.date(2024, 1, 2))
    assert got == (2, 0, 0, False)


def test_backfill_day_already_present(spark, scratch):
    got = run_backfill(spark, scratch, [("2024-01-01", GOOD)], [1], dt.date(2024, 1, 1), dt.date(2024, 1, 1))
    assert got == (0, 1, 0, False)


def test_backfill_failed_day_does_not_stop_the_rest(spark, scratch):
    # A gateway error page, made up for the test.
    attempts = [("2024-01-01", "<html>Gateway Timeout</html>"), ("2024-01-02", GOOD)]
    got = run_backfill(spark, scratch, attempts, [], dt.date(2024, 1, 1), dt.date(2024, 1, 2))
    assert got == (1, 0, 1, True)
    with pytest.raises(daily.BackfillFailed):
        run_backfill(spark, f"{scratch}/again", attempts, [], dt.date(2024, 1, 1), dt.date(2024, 1, 2),
                     raise_on_failure=True)


def test_catch_up_resumes_after_the_last_finished_window(spark, data_root, scratch):
    inputs = InputTables(spark, f"{data_root}/sf0.001")
    boot = dt.date(2024, 1, 1)
    feed_rows = inputs.feeds().withColumn("bootstrap_date", F.when(F.col("active"), F.lit(boot)))
    docs = inputs.balance_docs().where(F.col("file_day") < dt.date(2024, 2, 15))
    records = inputs.weather_records().where(F.col("file_day") < dt.date(2024, 2, 15))
    today = dt.date(2024, 2, 15)
    loaded_at = dt.datetime(2026, 1, 1)
    straight = daily.catch_up_incremental(Warehouse(spark, f"{scratch}/a"), feed_rows, docs, records, today, loaded_at)
    straight_rows = sorted(tuple(r) for r in straight.collect())
    # A run stopped after its first window, then resumed.
    wh = Warehouse(spark, f"{scratch}/b")
    daily.catch_up_incremental(wh, feed_rows, docs, records, today, loaded_at, max_windows=1)
    resumed = daily.catch_up_incremental(wh, feed_rows, docs, records, today, loaded_at)
    assert sorted(tuple(r) for r in resumed.collect()) == straight_rows


def test_daily_run_lands_pending_downloads_and_loads_them(spark, data_root, scratch):
    from brisa.plans import refresh

    inputs = InputTables(spark, f"{data_root}/sf0.001")
    validated = lake.validate_payloads(inputs.downloads())
    first_download = validated.where("date_ok").agg(F.min(F.to_date("requested_date"))).first()[0]
    cutoff = first_download + dt.timedelta(days=5)
    # The lake as it was before the download log's later days landed.
    inventory = lake.raw_inventory(inputs.lake_objects(), inputs.feeds()).where(F.col("raw_date") < cutoff)
    docs = inputs.balance_docs().where(F.col("file_day") < cutoff)
    records = inputs.weather_records().where(F.col("file_day") < cutoff)
    run_date = cutoff + dt.timedelta(days=4)
    wh = Warehouse(spark, f"{scratch}/wh")
    refresh.full_refresh_balance(wh, docs.where(F.col("file_day") < cutoff - dt.timedelta(days=20)))
    refresh.full_refresh_weather(wh, records.where(F.col("file_day") < cutoff - dt.timedelta(days=20)))
    summary = {r.source: r for r in daily.daily_incremental_run(
        wh, f"{scratch}/raw", inputs.feeds(), inventory, validated, docs, records, run_date).collect()}
    assert summary["ree"].pending_start == cutoff and summary["ree"].landed_files > 0
    fact = wh.read("fact_generation")
    from_landed = fact.where(F.col("source_file").contains(f"{scratch}/raw/ree/balance-electrico/"))
    assert from_landed.count() > 0
    assert from_landed.agg(F.min("fecha")).first()[0] >= cutoff - dt.timedelta(days=1)


def test_incremental_differences_come_only_from_late_records(spark, data_root):
    from brisa import api

    from brisa.functions.text import iso_date, leading_date

    small = f"{data_root}/sf0.01"
    last_run = dt.date(2024, 9, 20)
    first_run = last_run - dt.timedelta(days=6)
    diffs = api.incremental_matches_full_refresh(spark, small, first_run, last_run).cache()
    weather = diffs.where(F.col("table_name") == "fct_climatologia_diaria").select(
        "fecha", F.col("id").alias("indicativo"))
    records = InputTables(spark, small).weather_records()
    late = (records.withColumn("d", iso_date("fecha")).where(F.col("file_day") > F.col("d"))
            .select(F.col("d").alias("fecha"), "indicativo").distinct())
    assert weather.join(late, ["fecha", "indicativo"], "left_anti").count() == 0
    balance = diffs.where(F.col("table_name") == "fct_generacion_energia_diaria")
    # Balance files restate only the previous day, so its differences are restated days.
    bronze_rows = api.flatten_balance(spark, small).withColumn("d", leading_date("datetime"))
    docs_days = InputTables(spark, small).balance_docs().select("source_file", "file_day")
    restated = (bronze_rows.join(docs_days, "source_file").where(F.col("file_day") > F.col("d"))
                .select(F.col("d").alias("fecha"), F.col("technology_id").alias("id")).distinct())
    assert balance.select("fecha", "id").join(restated, ["fecha", "id"], "left_anti").count() == 0
