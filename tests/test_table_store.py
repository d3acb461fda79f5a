"""Writes that fail leave a table whole, and payloads keep every record."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from brisa.functions.text import iso_date
from brisa.operators import lake
from brisa.operators.weather import station_reading_anomalies
from brisa.sinks.tables import Warehouse, publish_model
from tests.builders import weather_records


def test_failed_overwrite_keeps_the_table(spark, scratch):
    wh = Warehouse(spark, scratch)
    wh.overwrite(spark.range(100).withColumn("v", F.lit(1)), "dim")
    broken = spark.range(50).withColumn("v", F.expr("int(raise_error('stopped'))"))
    with pytest.raises(Exception, match="stopped"):
        wh.overwrite(broken, "dim")
    assert wh.read("dim").count() == 100
    one = spark.range(100, 101).withColumn("v", F.lit(2))
    assert wh.upsert(one, "dim", ["id"]).count() == 101


def test_failed_upsert_keeps_every_period(spark, scratch):
    wh = Warehouse(spark, scratch)
    ddl = "fecha date, v int"
    wh.overwrite(spark.createDataFrame([(dt.date(2024, m, 1), m) for m in (1, 2)] + [(None, 0)], ddl), "fact",
                 period_from=F.col("fecha"))
    batch = spark.createDataFrame([(dt.date(2024, 2, 1), 9)], ddl).withColumn("v", F.expr("int(raise_error('stopped'))"))
    with pytest.raises(Exception, match="stopped"):
        wh.upsert(batch, "fact", ["fecha"], period_from=F.col("fecha"), periods=["2024-02"])
    assert sorted(r.v for r in wh.read("fact").collect()) == [0, 1, 2]


def test_replaced_files_go_once_a_later_version_is_in_place(spark, scratch):
    wh = Warehouse(spark, scratch)
    for n in (1, 2, 3, 4):
        before = wh.read("t")
        wh.overwrite(spark.range(n), "t")
        assert before is None or before.count() == n - 1
    assert len(wh._names(f"{wh.path('t')}/data")) == 2


def test_payload_labels(spark):
    balance, weather = ("ree", "balance-electrico"), lake.WEATHER
    whole = '{"data": {}, "included": []}'
    cases = [(balance, whole, "valid"), (balance, f"{whole} trailing", "not_json"), (balance, whole + whole, "not_json"),
             (balance, '{"data": 1, "included": [], "data": 2}', "valid"), (balance, "", "not_json"),
             (balance, None, "not_json"), (balance, '{"data": 1}', "wrong_shape"), (balance, "1,2", "not_json"),
             (weather, "[]", "valid"), (weather, "[{}] x", "not_json"), (weather, '{"message": "no"}', "wrong_shape"),
             (weather, "<html></html>", "not_json"), (weather, '[{"fecha": "20', "not_json")]
    df = spark.createDataFrame([(i, *feed, "1", "2024-01-01", dt.datetime(2024, 1, 2), p) for i, (feed, p, _) in
                                enumerate(cases)], "download_id long, source string, dataset string, scope string, "
                               "requested_date string, downloaded_at timestamp, payload string")
    found = {r.download_id: r.status for r in lake.validate_payloads(df).collect()}
    assert [found[i] for i in range(len(cases))] == [want for _, _, want in cases]


def test_odd_element_costs_no_other_record(spark):
    document = '{"data": [{"fecha": "2024-01-01", "tmed": 8.50, "nombre": "A \\"1, 2\\" 3"}, 5, {"tmed": 1e3}]}'
    records = spark.createDataFrame([(document,)], "d string").select(
        F.explode(lake.weather_elements(F.col("d"))).alias("r")).select("r.*").collect()
    assert [r.tmed for r in records] == ["8.50", None, "1e3"]
    assert records[0].nombre == 'A "1, 2" 3'


def test_anomalies_carry_the_value_that_breaks_the_rule(spark):
    fact = spark.createDataFrame(
        [(dt.date(2024, 1, 1), "A", 6.0, 5.0, 8.0, 0.0, -2.0, 3.0, 130)],
        "fecha date, estacion_id string, temperatura_media_c double, temperatura_minima_c double, "
        "temperatura_maxima_c double, precipitacion_mm double, velocidad_media_viento double, horas_sol double, "
        "humedad_media_pct int")
    stations = spark.createDataFrame([("A", "Lugo")], "estacion_id string, provincia string")
    found = {r.detail: r.value for r in station_reading_anomalies(fact, stations).collect()}
    assert found == {"humidity_above_100": 130.0, "negative_wind": -2.0}


def test_an_undated_row_rewrites_few_of_the_undated_rows(spark, scratch):
    wh = Warehouse(spark, scratch)
    rows = spark.range(2000).select(F.lit(None).cast("string").alias("fecha"), F.concat(F.lit("S"), "id").alias("indicativo"),
                                    F.lit("a").alias("v"))
    day = iso_date("fecha")
    wh.overwrite(rows, "bronze_weather", period_from=day)
    before = set(wh.read("bronze_weather").inputFiles())
    batch = rows.where("indicativo = 'S7'").withColumn("v", F.lit("b"))
    merged = wh.upsert(batch, "bronze_weather", ["fecha", "indicativo"], period_from=day)
    assert merged.count() == 2000 and [r.indicativo for r in merged.where("v = 'b'").collect()] == ["S7"]
    kept = before & set(merged.inputFiles())
    assert spark.read.parquet(*kept).count() > 1900


def test_sql_finds_a_stored_table_where_it_now_lies(spark, scratch):
    wh = Warehouse(spark, scratch)
    for n in (3, 5, 4):
        publish_model(wh, spark.range(n), "gold", "stored_by_name")
        assert spark.sql("SELECT count(*) FROM stored_by_name").first()[0] == n
    spark.range(1).createOrReplaceTempView("taken_name")
    with pytest.raises(ValueError, match="taken_name"):
        publish_model(wh, spark.range(2), "gold", "taken_name")
    spark.catalog.dropTempView("taken_name")
