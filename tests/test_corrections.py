"""Filled gaps, reconciled subtotals, revised figures and growth adjusted for
the weather, on a few rows whose answers are written out here."""

import datetime as dt

import pytest

from brisa.functions.text import path_day
from brisa.operators import bronze, energy, gold, revisions, silver, weather
from brisa.schemas import MART_COLUMNS
from tests.builders import balance_doc, balance_docs, entry, group, weather_path, weather_records


def day(n: int, month: int = 1, year: int = 2024) -> dt.date:
    return dt.date(year, month, n)


def values(*given):
    return [(f"2024-01-{d:02d}T00:00:00.000+01:00", v, 0.5) for d, v in given]


def test_generation_gaps_lie_on_a_straight_line(spark):
    fact = spark.createDataFrame(
        [(day(1), "w", 100.0), (day(4), "w", 160.0), (day(5), "w", 0.0), (day(6), "w", None), (day(7), "w", 4.0),
         (day(9), "w", None), (day(3), "only", 7.0), (day(3), "never", None)], "fecha date, tecnologia_id string, generacion_mwh double")
    found = {(r.tecnologia_id, r.fecha.day): (r.generacion_mwh, r.gap_days) for r in energy.fill_generation_gaps(fact).collect()}
    assert found == {("w", 1): (100.0, 0), ("w", 2): (120.0, 2), ("w", 3): (140.0, 2), ("w", 4): (160.0, 0), ("w", 5): (0.0, 0),
                     ("w", 6): (2.0, 1), ("w", 7): (4.0, 0), ("only", 3): (7.0, 0)}


def test_temperature_gaps_take_normal_and_departures(spark):
    # A's normal is 10. On the 2nd its province is 1 and 3 above normal; on the 3rd only Z elsewhere measured, 5 below.
    rows = [("A", 1, 9.0), ("A", 4, 11.0), ("B", 1, 0.0), ("B", 2, 1.5), ("B", 4, 0.0), ("C", 1, 4.0), ("C", 2, 8.5), ("C", 4, 4.0),
            ("Z", 1, 22.5), ("Z", 3, 15.0), ("Z", 4, 22.5), ("a ", 5, 10.0)]
    fact = spark.createDataFrame([(day(d), s, t) for s, d, t in rows] + [(day(9), "A", None)],
                                 "fecha date, estacion_id string, temperatura_media_c double")
    dim = spark.createDataFrame([("A", None), ("B", None), ("C", None), ("Z", "Lugo")], "estacion_id string, provincia string")
    found = {(r.estacion_id, r.fecha.day): (r.temperatura_media_c, r.method) for r in weather.fill_weather_gaps(fact, dim).collect()}
    # B's normal is 0.5 and C's 5.5, so they depart by 1 and 3.
    assert found["A", 2] == (pytest.approx(12.0), "province") and found["A", 3] == (pytest.approx(5.0), "national")
    assert found["A", 5] == (10.0, "measured") and ("a ", 5) not in found and ("A", 9) not in found
    assert found["Z", 2] == (pytest.approx(22.0), "national") and len(found) == 5 + 4 + 4 + 4


def test_subtotals_that_miss_energy_are_reported(spark):
    docs = balance_docs(spark, [
        balance_doc("2024-01-01", [
            group("Renovable", [entry("w", "Eólica", values((1, 100.0), (2, 1.0))), entry("s", "Solar", values((1, 150.0))),
                                entry("h", "Hidráulica", values((1, None))), entry("t", "Total", values((1, 300.0), (2, 1.0)), True)]),
            group("No-Renovable", [entry("n", "Nuclear", values((1, 5.0))), entry("t", "Total", values((1, 5.0005)), True)]),
            group("Almacenamiento", [entry("b", "Batería", values((1, 2.0)), None), entry("t", "Total", values((1, 2.0)), True)]),
            group("Demanda", None)]),
        balance_doc("2024-01-02", None)])
    found = {tuple(r)[1:] for r in energy.subtotal_reconciliation(docs).collect()}
    assert found == {("Renovable", day(1), 300.0, 250.0, 1), ("Almacenamiento", day(1), 2.0, None, 1)}


def test_first_figures_rest_on_the_files_of_their_run(spark):
    wind = lambda d, *given, name="Eólica": balance_doc(f"2024-01-{d:02d}", [group("Renovable", [entry("w", name, values(*given))])])
    # The 1st is restated in time for its first run, and once more after it; the technology is renamed later.
    docs = balance_docs(spark, [wind(1, (1, 10.0)), wind(3, (1, 20.0)), wind(4, (1, 30.0), (4, 5.0)), wind(9, (9, 1.0), name="Viento")])
    stations = [{"source_file": weather_path("2024-01-01"), "fecha": "2024-01-01", "indicativo": str(i), "tmed": "8,0"} for i in range(5)]
    late = [{"source_file": weather_path("2024-01-02"), "fecha": d, "indicativo": "9", "tmed": "14,0"} for d in ("2024-01-01",)]
    after = [{"source_file": weather_path("2024-01-05"), "fecha": "2024-01-04", "indicativo": "9", "tmed": "1,0"}]
    records = weather_records(spark, stations + late + after).withColumn("file_day", path_day("source_file"))
    enriched = gold.enrich_generation(silver.fact_generation(bronze.flatten_balance(docs)), silver.dim_technology_from_docs(docs))
    mart = gold.daily_mart(gold.daily_energy(enriched), gold.daily_weather(silver.fact_weather(records)))
    found = {(r.fecha.day, r.column_name): (r.first_value, r.final_value) for r in revisions.mart_revisions(docs, records, mart).collect()}
    assert len(found) == 2 * (len(MART_COLUMNS) - 1)
    assert found[1, "num_estaciones"] == (5.0, 6.0) and found[1, "temperatura_media_espana_c"] == (8.0, 9.0)
    assert found[1, "generacion_renovable_mwh"] == (20.0, 30.0) and found[1, "generacion_eolica_mwh"] == (20.0, 0.0)
    assert found[4, "generacion_renovable_mwh"] == (None, 5.0)


def test_growth_is_split_into_weather_and_the_rest(spark):
    # Output is 2t + 3w + 5s + 7 in the base year and 4 more in the next, when it is 10 degrees warmer.
    weather_of = [(1.0, 2.0, 3.0), (4.0, 1.0, 2.0), (2.0, 6.0, 1.0), (3.0, 3.0, 9.0), (8.0, 5.0, 4.0), (6.0, 2.0, 7.0)]
    rows = []
    for i, (t, w, s) in enumerate(weather_of, 1):
        made = 2 * t + 3 * w + 5 * s + 7
        rows += [(day(i), t, w, s, made, 1.0, None), (day(i, year=2025), t + 10, w, s, made + 20 + 4, 2.0, None)]
    rows.append((day(1, 2, 2025), 1.0, 1.0, 1.0, 1.0, 1.0, 1.0))
    mart = spark.createDataFrame(rows, "fecha date, temperatura_media_espana_c double, velocidad_media_viento double, horas_sol_media double, "
                                       "generacion_eolica_mwh double, generacion_solar_fotovoltaica_mwh double, generacion_renovable_mwh double")
    found = {r.output: r for r in gold.weather_adjusted_growth(mart, 2024, 2025).collect()}
    wind, solar = found["generacion_eolica_mwh"], found["generacion_solar_fotovoltaica_mwh"]
    assert (wind.mes, wind.base_days, wind.days) == (1, 6, 6) and len(found) == 2
    assert (wind.change_mwh, wind.weather_mwh, wind.other_mwh) == pytest.approx((24.0, 20.0, 4.0))
    assert (solar.change_mwh, solar.weather_mwh, solar.other_mwh) == (1.0, None, None)
