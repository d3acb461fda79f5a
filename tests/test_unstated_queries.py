"""Queries whose result SQL cannot state (a load time, an approximation, a
fitted model, written files) checked by round trips, brute force, error
bounds and held-out accuracy."""

import datetime as dt
import json
import math
import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from brisa import api, sqlcheck
from brisa.functions.text import iso_date
from brisa.sources.tables import InputTables
from tests.compare import diff, duck, rows_of_spark, rows_of_sql


@pytest.fixture(scope="module")
def small(data_root):
    return f"{data_root}/sf0.001"


def same_rows(df, sql_name, tables_dir, drop=("loaded_at",)):
    got = df.drop(*drop)
    cols, expected = rows_of_sql(duck(tables_dir), sqlcheck.statement(sql_name))
    assert got.columns == cols
    a, b = diff(rows_of_spark(got), expected)
    assert not a and not b, (a[:3], b[:3])


def test_flatten_weather_round_trips_the_records(spark, small):
    flat = api.flatten_weather(spark, small)
    assert flat.select("loaded_at").distinct().count() == 1
    raw = InputTables(spark, small).table("weather_records")
    back = flat.drop("loaded_at").select(*raw.columns)
    assert back.exceptAll(raw).count() == 0 and raw.exceptAll(back).count() == 0


def test_flatten_balance_equals_brute_force_unnesting(spark, small):
    same_rows(api.flatten_balance(spark, small).where("is_composite = false"), "leaf_technologies", small)


def test_full_refreshes_store_the_stated_facts(spark, small):
    same_rows(api.full_refresh_balance(spark, small), "fact_generation", small)
    same_rows(api.full_refresh_weather(spark, small), "fact_weather", small)


def test_build_gold_stores_the_mart(spark, small):
    same_rows(api.build_gold(spark, small), "daily_mart", small, drop=())


def test_read_raw_window_keeps_only_the_range(spark, small):
    start, end = dt.date(2024, 5, 1), dt.date(2024, 5, 14)
    window = api.read_raw_window(spark, small, start, end)
    records = InputTables(spark, small).weather_records()
    expected = records.where(F.col("file_day").between(start, end)).select(*window.drop("loaded_at").columns)
    got = window.drop("loaded_at")
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0
    with pytest.raises(ValueError):
        api.read_raw_window(spark, small, end, start)


def test_landed_files_hold_the_payloads(spark, small, scratch):
    landed = api.land_downloads(spark, small, f"{scratch}/raw", f"{scratch}/wh").collect()
    downloads = {r.download_id: r.payload for r in InputTables(spark, small).downloads().collect()}
    assert landed
    for row in landed:
        with open(os.path.join(scratch, "raw", row.path), encoding="utf-8") as f:
            on_disk = json.load(f)
        payload = json.loads(downloads[row.download_id])
        assert on_disk == (payload if row.source == "ree" else {"data": payload})


def test_approximate_station_counts_within_bounds(spark, data_root):
    tables = f"{data_root}/sf0.01"
    approx = api.approx_stations_per_province_day(spark, tables)
    records = InputTables(spark, tables).weather_records().withColumn("fecha_day", iso_date("fecha"))
    exact = (records.where(F.col("fecha_day").isNotNull() & F.col("indicativo").isNotNull())
             .groupBy(F.col("fecha_day").alias("fecha"), "provincia")
             .agg(F.count_distinct("indicativo").alias("exact"), F.count(F.lit(1)).alias("exact_records")))
    exact = exact.withColumnRenamed("fecha", "e_fecha").withColumnRenamed("provincia", "e_provincia")
    on = (approx["fecha"] == exact["e_fecha"]) & approx["provincia"].eqNullSafe(exact["e_provincia"])
    rows = approx.join(exact, on, "full_outer").collect()
    assert all(r.records == r.exact_records for r in rows)
    errors = [abs(r.stations - r.exact) / r.exact for r in rows]
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(rows)
    assert max(errors) <= 0.15
    assert all(abs(r.stations - r.exact) <= 2 for r in rows if r.exact < 100)


def test_approximate_quantiles_within_rank_bounds(spark, data_root):
    tables = f"{data_root}/sf0.01"
    approx = {(r.anio, r.mes, r.provincia): r for r in api.approx_temperature_quantiles(spark, tables).collect()}
    m = api.Model(spark, tables)
    rows = m.fact_weather().join(m.dim_station().select("estacion_id", "provincia"), "estacion_id", "left")
    pdf = rows.where("temperatura_media_c IS NOT NULL").select(
        F.year("fecha").alias("anio"), F.month("fecha").alias("mes"), "provincia", "temperatura_media_c").toPandas()
    assert len(approx) == pdf.groupby(["anio", "mes", "provincia"], dropna=False).ngroups
    for key, group in pdf.groupby(["anio", "mes", "provincia"], dropna=False):
        key = tuple(None if isinstance(k, float) and math.isnan(k) else k for k in key)
        values = sorted(group["temperatura_media_c"])
        n = len(values)
        r = approx[key]
        assert r.n == n
        slack = max(1, math.ceil(0.01 * n))
        for q, got in ((0.5, r.p50), (0.9, r.p90)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks and min(abs(rk - target) for rk in ranks) <= slack


def test_forecast_beats_the_mean_on_held_out_days(spark, data_root):
    out = api.renewable_share_forecast(spark, f"{data_root}/sf0.01").toPandas()
    train, test = out[out.split == "train"], out[out.split == "test"]
    assert len(test) > 0 and test.fecha.min() > train.fecha.max()
    baseline = (test.porcentaje_renovable - train.porcentaje_renovable.mean()).abs().mean()
    assert test.abs_error.mean() < baseline


def test_anomalies_flag_a_planted_outlier(spark):
    days = pd.date_range("2024-01-01", periods=40, freq="D").date
    rows = []
    for i, d in enumerate(days):
        for s in range(4):
            t = 10.0 + (i % 5) * 0.1 + s * 0.1
            if s == 0 and i == 20:
                t = 45.0  # made up for the test: a reading no neighbour shares
            rows.append((d, f"S{s}", t, t - 5, t + 5, 0.0, 2.0, 5.0, "10", 60, 40, 80, 6.0, "f", None))
    fact = spark.createDataFrame(rows, "fecha date, estacion_id string, temperatura_media_c double, "
                                       "temperatura_minima_c double, temperatura_maxima_c double, precipitacion_mm double, "
                                       "velocidad_media_viento double, racha_maxima_viento double, direccion_viento string, "
                                       "humedad_media_pct int, humedad_minima_pct int, humedad_maxima_pct int, "
                                       "horas_sol double, source_file string, loaded_at timestamp")
    dim = spark.createDataFrame([(f"S{s}", "n", "P", 100) for s in range(4)],
                                "estacion_id string, estacion_nombre string, provincia string, altitud_metros int")
    from brisa.operators.weather import station_reading_anomalies

    flags = {(r.fecha, r.estacion_id, r.check) for r in station_reading_anomalies(fact, dim).collect()}
    assert (days[20], "S0", "province_neighbours") in flags
    assert (days[20], "S0", "station_history") in flags
    assert all(f[1] == "S0" and f[0] == days[20] for f in flags)


def test_restart_after_stop_matches_an_uninterrupted_run(spark, small):
    rows = api.restart_after_stop(spark, small).collect()
    assert len(rows) == 6
    assert all(r.only_resumed == 0 and r.only_uninterrupted == 0 and r.rows_resumed == r.rows_uninterrupted
               for r in rows)
