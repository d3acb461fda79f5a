"""Silver and gold operators on hand-computed cases."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from brisa.functions.stats import pearson
from brisa.operators import bronze, gold, quality, silver
from tests.builders import balance_doc, balance_docs, day_values, entry, group, weather_path, weather_records

D1 = "2024-03-01"


def test_flatten_balance_drops_empty_branches_and_keeps_subtotals(spark):
    docs = balance_docs(spark, [
        balance_doc(D1, [
            group("Renovable", [entry("w", "Eólica", day_values(D1, 100.0)),
                                entry("r", "Renovable", day_values(D1, 100.0), composite=True),
                                entry("x", "Vacía", [])]),
            group("Demanda", []),
        ]),
        balance_doc("2024-03-02", None),
    ])
    rows = bronze.flatten_balance(docs).collect()
    assert sorted(r.technology_id for r in rows) == ["r", "w"]
    assert {r.group_id for r in rows} == {"Renovable"}
    assert len(bronze.flatten_balance(docs).columns) == 19


def test_leaf_filter_keeps_only_false(spark):
    df = spark.createDataFrame([(True,), (False,), (None,)], "is_composite boolean")
    assert silver.leaf_technologies(df).count() == 1


def test_fact_generation_newest_file_wins_and_date_is_not_shifted(spark):
    docs = balance_docs(spark, [
        balance_doc(D1, [group("Renovable", [entry("w", "Eólica", day_values(D1, 1.0))])]),
        # The next day's file restates the previous day with a new value.
        balance_doc("2024-03-02", [group("Renovable", [entry("w", "Eólica", day_values(D1, 2.0) + day_values("2024-03-02", 3.0))])]),
        # The same file copied under a second bucket prefix.
        balance_doc("2024-03-02", [group("Renovable", [entry("w", "Eólica", day_values(D1, 2.0) + day_values("2024-03-02", 3.0))])],
                    bucket="lake-old"),
    ])
    fact = {(r.fecha, r.tecnologia_id): r for r in silver.fact_generation(bronze.flatten_balance(docs)).collect()}
    assert fact[(dt.date(2024, 3, 1), "w")].generacion_mwh == 2.0
    assert fact[(dt.date(2024, 3, 2), "w")].generacion_mwh == 3.0
    assert fact[(dt.date(2024, 3, 1), "w")].source_file.startswith("s3://lake/")


def test_dim_technology_takes_enclosing_group(spark):
    docs = balance_docs(spark, [balance_doc(D1, [group("Renovable", [entry("w", "Eólica", [], group_id_attr="Otro")])])])
    (row,) = silver.dim_technology_from_docs(docs).collect()
    assert (row.grupo_energia_id, row.es_renovable, row.es_almacenamiento) == ("Renovable", True, False)


def test_fact_weather_rules(spark):
    recs = weather_records(spark, [
        {"source_file": weather_path("2024-03-01"), "fecha": "2024-03-01", "indicativo": "A", "tmed": "8,4", "hrMedia": "87,5"},
        # A revision in a later file wins.
        {"source_file": weather_path("2024-03-03"), "fecha": "2024-03-01", "indicativo": "A", "tmed": "9,0", "hrMedia": "80"},
        {"source_file": weather_path("2024-03-01"), "fecha": "01/03/2024", "indicativo": "B", "tmed": "1,0"},
        {"source_file": weather_path("2024-03-01"), "fecha": "2024-03-01", "indicativo": None, "tmed": "1,0"},
        {"source_file": weather_path("2024-03-01"), "fecha": "2024-03-01", "indicativo": "a ", "prec": "Ip"},
    ])
    fact = {r.estacion_id: r for r in silver.fact_weather(recs).collect()}
    assert set(fact) == {"A", "a "}
    assert fact["A"].temperatura_media_c == 9.0 and fact["A"].humedad_media_pct == 80
    assert fact["a "].precipitacion_mm == 0.0
    reasons = sorted(r.reason for r in silver.quarantine_weather(recs).collect())
    assert reasons == ["bad_date", "no_station"]


def test_dim_station_latest_name_and_altitude(spark):
    recs = weather_records(spark, [
        {"source_file": weather_path("2024-03-01"), "fecha": "2024-03-01", "indicativo": "A", "nombre": "OLD", "altitud": "430"},
        {"source_file": weather_path("2024-03-02"), "fecha": "2024-03-02", "indicativo": "A", "nombre": "NEW", "altitud": "430,0"},
    ])
    (row,) = silver.dim_station(recs).collect()
    assert (row.estacion_nombre, row.altitud_metros) == ("NEW", None)


def _enriched(spark, rows):
    return spark.createDataFrame(rows, "fecha date, tecnologia_id string, generacion_mwh double, tecnologia_nombre string, "
                                       "grupo_energia_id string, grupo_energia_nombre string, es_renovable boolean, "
                                       "es_almacenamiento boolean")


def test_daily_energy_example(spark):
    d = dt.date(2024, 3, 1)
    rows = [(d, "w", 100.0, "Eólica", "Renovable", None, True, False),
            (d, "s", 50.0, "Solar fotovoltaica", "Renovable", None, True, False),
            (d, "n", 150.0, "Nuclear", "No-Renovable", None, False, False),
            (d, "b", -10.0, "Bombeo", "Almacenamiento", None, False, True),
            (d, "e", 20.0, "Saldo", "Demanda", None, False, False),
            (d, "u", 7.0, None, None, None, None, None)]
    (r,) = gold.daily_energy(_enriched(spark, rows)).collect()
    assert (r.generacion_pura_mwh, r.generacion_renovable_mwh, r.generacion_no_renovable_mwh) == (300.0, 150.0, 150.0)
    assert (r.saldo_almacenamiento_mwh, r.saldo_intercambios_mwh) == (-10.0, 20.0)
    assert (r.generacion_eolica_mwh, r.generacion_solar_fotovoltaica_mwh, r.porcentaje_renovable) == (100.0, 50.0, 0.5)


def test_labels_match_exactly(spark):
    d = dt.date(2024, 3, 1)
    # A decomposed accent and a trailing space are other names.
    rows = [(d, "w", 100.0, "Eólica", "Renovable", None, True, False),
            (d, "s", 50.0, "Solar fotovoltaica ", "Renovable", None, True, False)]
    (r,) = gold.daily_energy(_enriched(spark, rows)).collect()
    assert (r.generacion_eolica_mwh, r.generacion_solar_fotovoltaica_mwh) == (0.0, 0.0)


def test_storage_only_day_has_null_share_and_fails_range(spark):
    d = dt.date(2024, 3, 1)
    energy = gold.daily_energy(_enriched(spark, [(d, "b", -10.0, "Bombeo", "Almacenamiento", None, False, True)]))
    (r,) = energy.collect()
    assert r.generacion_pura_mwh == 0.0 and r.porcentaje_renovable is None
    mart = energy.join(spark.createDataFrame([(d,)], "fecha date"), "fecha")
    assert quality.check_share_range(mart).count() == 1


def test_daily_weather_means_and_stations(spark):
    d = dt.date(2024, 3, 1)
    fact = spark.createDataFrame([(d, "a", 10.0), (d, "b", 20.0), (d, "c", None)],
                                 "fecha date, estacion_id string, temperatura_media_c double")
    for c in ["temperatura_minima_c", "temperatura_maxima_c", "precipitacion_mm", "velocidad_media_viento",
              "racha_maxima_viento", "horas_sol"]:
        fact = fact.withColumn(c, F.lit(None).cast("double"))
    (r,) = gold.daily_weather(fact).collect()
    assert (r.temperatura_media_espana_c, r.num_estaciones) == (15.0, 3)


def test_correlation_example_and_constant(spark):
    mart = spark.createDataFrame([(1.0, 2.0), (2.0, 5.0), (4.0, 6.0), (None, 9.0)], "x double, y double")
    (r,) = mart.select(pearson("y", "x").alias("c")).collect()
    assert r.c == pytest.approx(0.891042, abs=1e-6)
    const = spark.createDataFrame([(1.0, 2.0), (1.0, 5.0)], "x double, y double")
    assert const.select(pearson("y", "x")).first()[0] is None


def test_mart_keeps_days_in_both(spark):
    energy = spark.createDataFrame([(dt.date(2024, 1, d),) for d in (1, 2, 3)], "fecha date")
    weather = spark.createDataFrame([(dt.date(2024, 1, d),) for d in (2, 3, 4)], "fecha date")
    assert sorted(r.fecha.day for r in energy.join(weather, "fecha").collect()) == [2, 3]


def test_dim_date_calendar(spark):
    mart = spark.createDataFrame([(dt.date(2024, 1, 7),), (dt.date(2024, 12, 30),)], "fecha date")
    rows = {r.fecha: r for r in gold.dim_date(mart).collect()}
    sunday = rows[dt.date(2024, 1, 7)]
    assert (sunday.fecha_id, sunday.dia_semana_num, sunday.es_fin_de_semana) == (20240107, 1, True)
    monday = rows[dt.date(2024, 12, 30)]
    assert (monday.anio, monday.semana_anio, monday.es_fin_de_semana) == (2024, 1, False)


def test_additive_tolerance(spark):
    mart = spark.createDataFrame(
        [(dt.date(2024, 1, 1), 1.0005, 1.0, 0.0), (dt.date(2024, 1, 2), 1.002, 1.0, 0.0), (dt.date(2024, 1, 3), None, 1.0, 0.0)],
        "fecha date, generacion_pura_mwh double, generacion_renovable_mwh double, generacion_no_renovable_mwh double")
    assert [r.fecha.day for r in quality.check_additive(mart).collect()] == [2]


def test_rolling_window_shrinks_over_missing_days(spark):
    days = [1, 2, 3, 9]
    mart = spark.createDataFrame([(dt.date(2024, 1, d), float(d), None, 1.0, 1.0, 1.0) for d in days],
                                 "fecha date, generacion_renovable_mwh double, porcentaje_renovable double, "
                                 "velocidad_media_viento double, horas_sol_media double, temperatura_media_espana_c double")
    rows = {r.fecha.day: r for r in gold.rolling_mart_averages(mart).collect()}
    assert rows[3].days_in_window == 3 and rows[3].renovable_7d_mwh == 2.0
    assert rows[9].days_in_window == 2 and rows[9].renovable_7d_mwh == 6.0
    assert rows[9].porcentaje_renovable_7d is None
