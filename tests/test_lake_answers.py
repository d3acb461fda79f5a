"""Lake queries on a few rows whose answers are written out here."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from brisa.operators import energy, gold, lake, quality, weather
from tests.builders import weather_path, weather_records


def day(n: int, month: int = 1) -> dt.date:
    return dt.date(2024, month, n)


def rows(df) -> set:
    return {tuple(r) for r in df.collect()}


FACT = ("fecha date, estacion_id string, temperatura_media_c double, temperatura_minima_c double, "
        "temperatura_maxima_c double, precipitacion_mm double, velocidad_media_viento double, horas_sol double")


def fact(spark, *given):
    return spark.createDataFrame([r + (None,) * (8 - len(r)) for r in given], FACT)


def stations(spark, **province):
    return spark.createDataFrame(list(province.items()), "estacion_id string, provincia string")


def record(file_day: int, fecha: str | None, station: str | None, **fields):
    return {"source_file": weather_path(f"2024-01-{file_day:02d}"), "fecha": fecha, "indicativo": station, **fields}


def test_a_revision_ends_with_the_value_that_the_fact_holds(spark):
    from brisa.operators import silver

    records = weather_records(spark, [
        record(1, "2024-01-01", "A", tmed="10,2", sol="1,0"), record(1, "2024-01-01", "A", tmed="9,5", sol="1,0"),
        record(1, "2024-01-01", "B", tmed="3,0"), record(2, "2024-01-01", "B", tmed=None), record(2, "2024-01-01", "B", tmed=None),
        record(1, "2024-01-01", "C", tmed="5,0", hrMax="9"), record(1, "2024-01-01", "C", tmed="5.0", hrMax="80"),
        record(1, "01/01/2024", "A", tmed="1"), record(1, "2024-01-01", None, tmed="1")])
    assert rows(weather.revision_diff(records)) == {
        (day(1), "A", "tmed", "9,5", "10,2", 2), (day(1), "B", "tmed", "3,0", None, 2),
        (day(1), "C", "tmed", "5,0", "5.0", 2), (day(1), "C", "hrMax", "9", "80", 2)}
    held = {r.estacion_id: r.temperatura_media_c for r in silver.fact_weather(records).collect()}
    assert held == {"A": 10.2, "B": None, "C": 5.0}


def test_gaps_lie_between_a_stations_first_and_last_report(spark):
    reports = fact(spark, (day(1), "A"), (day(2), "A"), (day(6), "A"), (day(8), "A"), (day(3), "B"))
    assert rows(weather.station_gap_report(reports)) == {("A", day(3), day(5), 3), ("A", day(7), day(7), 1)}


def test_completeness_counts_days_of_the_active_span(spark):
    reports = fact(spark, (day(1), "A", 1.0), (day(4), "A", None))
    (row,) = weather.station_completeness(reports).collect()
    assert (row.days_reported, row.completeness, row.tmed_ratio, row.prec_ratio) == (2, 0.5, 0.5, 0.0)


def test_late_records_are_counted_by_their_delay(spark):
    records = weather_records(spark, [record(1, "2024-01-01", "A"), record(1, "2024-01-01", "B"), record(5, "2024-01-01", "A"),
                                      record(5, "2024-01-01", "A"), record(5, "bad", "A")])
    assert rows(weather.late_record_audit(records)) == {(day(1), 0, 2, 2), (day(1), 4, 2, 1)}


def test_extremes_go_to_the_smallest_station_id_on_ties(spark):
    reports = fact(spark, (day(1), "B", None, -1.0, 30.0), (day(1), "A", None, 2.0, 30.0), (day(2), "A", None, None, None))
    found = weather.daily_temperature_extremes(reports, stations(spark, A="Lugo", B="Soria"))
    assert rows(found) == {(day(1), "hottest", "A", "Lugo", 30.0), (day(1), "coldest", "B", "Soria", -1.0)}


def test_province_means_leave_out_absent_measures(spark):
    reports = fact(spark, (day(1), "A", 10.0), (day(1), "B", 20.0), (day(1), "C", None), (day(1), "X", 5.0))
    found = weather.province_daily_weather(reports, stations(spark, A="Lugo", B="Lugo", C="Lugo"))
    assert {(r.provincia, r.temperatura_media_c, r.num_estaciones) for r in found.collect()} == {("Lugo", 15.0, 3), (None, 5.0, 1)}


def test_texts_that_do_not_read_as_numbers_are_counted(spark):
    records = weather_records(spark, [record(1, "x", "A", tmed="Ip", prec="Acum", hrMax="99.0"),
                                      record(1, "x", "A", tmed=" 8,4", prec="Acum", hrMax="87"), record(1, "x", "A", prec="1.234,5")])
    found = {r.field: (r.bad_values, r.distinct_bad, r.example) for r in weather.unit_field_anomalies(spark, records).collect()}
    assert found["prec"] == (3, 2, "1.234,5") and found["hrMax"] == (1, 1, "99.0") and found["tmed"] == (0, 0, None)


def test_each_months_shares_rest_on_its_pure_generation(spark):
    enriched = spark.createDataFrame(
        [(day(1), "w", 30.0, "Eólica", "Renovable"), (day(2), "w", 30.0, "Eólica", "Renovable"),
         (day(1), "n", 40.0, "Nuclear", "No-Renovable"), (day(1), "d", -99.0, "Demanda", "Demanda"), (day(1, 2), "w", 5.0, "Eólica", "Renovable")],
        "fecha date, tecnologia_id string, generacion_mwh double, tecnologia_nombre string, grupo_energia_nombre string"
    ).withColumn("grupo_energia_id", F.col("grupo_energia_nombre"))
    found = {(r.mes, r.tecnologia_nombre): r.asDict() for r in energy.technology_mix_monthly(enriched).collect()}
    assert found[1, "Eólica"]["share_of_pure"] == pytest.approx(0.6) and found[1, "Nuclear"]["share_of_pure"] == pytest.approx(0.4)
    assert found[2, "Eólica"]["share_of_pure"] == pytest.approx(1.0)


def mart(spark, *given):
    return spark.createDataFrame(list(given), "fecha date, velocidad_media_viento double, generacion_eolica_mwh double, "
                                              "porcentaje_renovable double")


def test_wind_line_of_a_quarter(spark):
    days = mart(spark, (day(1), 1.0, 12.0, 0.5), (day(2), 2.0, 14.0, 0.5), (day(3), 4.0, 18.0, 0.5), (day(4), None, 7.0, 0.5))
    (row,) = gold.wind_output_regression(days).collect()
    values = [v for v in row if isinstance(v, float)]
    assert sorted(round(v, 9) for v in values) == [1.0, 2.0, 10.0]


def test_wind_bands_split_the_days_by_wind_speed(spark):
    days = mart(spark, *[(day(n), float(n), 10.0 * n, n / 100) for n in range(1, 21)])
    found = gold.renewable_share_by_wind_band(days).collect()
    assert len(found) == 10
    first = min(found, key=lambda r: r[0]).asDict()
    assert pytest.approx(0.015) in [v for v in first.values() if isinstance(v, float)]


def test_freshness_counts_days_behind_the_next_run(spark):
    inventory = spark.createDataFrame([("s", "d", "1", day(5)), ("s", "d", "2", day(7))],
                                      "source string, dataset string, scope string, raw_date date")
    feeds = spark.createDataFrame([("s", "d", 1, True), ("s", "new", 3, True), ("s", "off", 1, False)],
                                  "source string, dataset string, lag_days int, active boolean")
    facts = spark.createDataFrame([("s", "d", day(4))], "source string, dataset string, fecha date")
    assert rows(lake.feed_freshness(inventory, feeds, facts, day(10))) == {
        ("s", "d", day(7), day(4), day(9), 2, 5), ("s", "new", None, None, day(7), None, None)}


def test_orphans_are_dates_that_the_calendar_lacks(spark):
    dates = lambda *ns: spark.createDataFrame([(day(n),) for n in ns], "fecha date")
    assert rows(quality.orphan_keys(dates(1, 2, 2, 3), dates(1, 3, 4), "fecha")) == {(day(2),)}


def test_each_failing_check_of_a_table_is_counted(spark):
    mart_rows = spark.createDataFrame(
        [(day(1), 10.0, 6.0, 4.0, 0.6, 1.0, 5), (day(1), 10.0, 6.0, 3.0, 1.2, None, 5), (None, 1.0, None, 1.0, None, 1.0, 5)],
        "fecha date, generacion_pura_mwh double, generacion_renovable_mwh double, generacion_no_renovable_mwh double, "
        "porcentaje_renovable double, temperatura_media_espana_c double, num_estaciones bigint")
    found = {(r.check_name, r.column_name): r.failures for r in quality.table_checks(quality.MART, mart_rows).collect() if not r.passed}
    assert found == {("not_null", "fecha"): 1, ("not_null", "generacion_renovable_mwh"): 1, ("not_null", "porcentaje_renovable"): 1,
                     ("not_null", "temperatura_media_espana_c"): 1, ("unique", "fecha"): 1,
                     ("share_range", "porcentaje_renovable"): 2, ("additive", "generacion_pura_mwh"): 1}
