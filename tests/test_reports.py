"""Reports and table jobs on small lakes whose answers are worked out by hand."""

import datetime as dt

import pytest

from brisa.operators import bronze, energy, gold, lake, silver, weather
from brisa.plans import gold as gold_plan
from brisa.plans import refresh, retract
from brisa.sinks.tables import SchemaChanged, Warehouse
from tests.builders import (
    balance_doc, balance_docs, balance_path, day_values, entry, group, weather_path, weather_records)


def day(d, month=3):
    return dt.date(2024, month, d)


def test_systems_do_not_displace_each_other(spark):
    def doc(d, system, wind, nuclear):
        return balance_doc(d, [group("Renovable", [entry("w", "Eólica", day_values("2024-03-01", wind))]),
                               group("No-Renovable", [entry("n", "Nuclear", day_values("2024-03-01", nuclear))])], system)

    docs = balance_docs(spark, [doc("2024-03-01", "A", 1.0, 9.0), doc("2024-03-02", "A", 30.0, 10.0),
                                doc("2024-03-01", "B", 5.0, 15.0)])
    generation = energy.system_generation(docs)
    mix = {(r.system, r.tecnologia_id): (r.mwh, r.share_of_pure)
           for r in energy.technology_mix_by_system(generation).collect()}
    assert mix == {("A", "w"): (30.0, 0.75), ("A", "n"): (10.0, 0.25), ("B", "w"): (5.0, 0.25), ("B", "n"): (15.0, 0.75)}
    summary = {r.system: (r.days, r.pure_mwh, r.share_of_totals)
               for r in energy.system_summary(gold.daily_energy(generation, by=["system"])).collect()}
    assert summary == {"A": (1, 40.0, 0.75), "B": (1, 20.0, 0.25)}


def test_feed_freshness_per_scope(spark):
    feeds = spark.createDataFrame([("s", "d", True, 1), ("s", "none", True, 0), ("s", "off", False, 0)],
                                  "source string, dataset string, active boolean, lag_days int")
    inventory = spark.createDataFrame(
        [("s", "d", "A", day(20)), ("s", "d", "A", day(1)), ("s", "d", None, day(25)), ("s", "off", "A", day(1))],
        "source string, dataset string, scope string, raw_date date")
    rows = {(r.dataset, r.scope): (r.expected_date, r.days_behind)
            for r in lake.feed_freshness_by_system(inventory, feeds, day(23)).collect()}
    assert rows == {("d", "A"): (day(22), 2), ("d", None): (day(22), 0), ("none", None): (day(23), None)}


def test_trace_counts_rows_of_listed_and_unlisted_files(spark):
    docs = balance_docs(spark, [
        balance_doc("2024-03-01", [group("Renovable", [entry("w", "Eólica", day_values("2024-03-01", 1.0))])]),
        balance_doc("2024-03-02", [group("Renovable", [entry("w", "Eólica", day_values("2024-03-01", 2.0))])]),
        balance_doc("2024-03-03", None)])
    first, second, empty = (balance_path(f"2024-03-0{d}") for d in (1, 2, 3))
    inventory = spark.createDataFrame([("ree", "b", "00700", day(1), first), ("ree", "b", None, day(9), "alone")],
                                      "source string, dataset string, scope string, raw_date date, path string")
    flat = bronze.flatten_balance(docs)
    rows = {r.path: (r.listed, r.raw_date, r.bronze_rows, r.silver_rows)
            for r in lake.landed_file_trace(inventory, docs, [flat], [silver.fact_generation(flat)]).collect()}
    assert rows == {first: (True, day(1), 1, 0), second: (False, None, 1, 1), empty: (False, None, 0, 0),
                    "alone": (True, day(9), 0, 0)}


def test_station_history_carries_missing_values_and_sees_returning_names(spark):
    names = {1: ("OLD", "10"), 2: (None, "-"), 4: ("NEW", "10"), 5: ("OLD", "10")}
    recs = weather_records(spark, [
        {"source_file": weather_path("2024-03-09"), "fecha": f"2024-03-0{d}", "indicativo": "A", "nombre": n, "altitud": a}
        for d, (n, a) in names.items()])
    rows = sorted(tuple(r) for r in weather.station_history(recs).collect())
    assert rows == [("A", day(1), day(3), False, "OLD", None, 10, 2), ("A", day(4), day(4), False, "NEW", None, 10, 1),
                    ("A", day(5), None, True, "OLD", None, 10, 1)]


def test_split_stations(spark):
    fact = spark.createDataFrame([(day(1), "A1"), (day(2), "A1"), (day(2), "a1 "), (day(3), "a1 "), (day(1), "B")]
                                 + [(day(4), "A1")], "fecha date, estacion_id string")
    assert [tuple(r) for r in weather.split_stations(fact).collect()] == [("a1 ", "A1", 2, 1, 1)]


MART = ("fecha date, porcentaje_renovable double, generacion_pura_mwh double, generacion_renovable_mwh double, "
        "temperatura_media_espana_c double, velocidad_media_viento double, horas_sol_media double")


def test_low_spells_end_at_missing_days(spark):
    shares = {1: 0.2, 2: 0.4, 3: 0.9, 4: 0.3, 6: 0.3, 7: 0.9, 8: None}
    mart = spark.createDataFrame([(day(d), s, 100.0, None if s is None else 100 * s, float(d), None, 1.0)
                                  for d, s in shares.items()], MART)
    rows = {r.first_day.day: r for r in gold.low_renewable_spells(mart).collect()}
    assert {d: (r.last_day.day, r.days) for d, r in rows.items()} == {1: (2, 2), 4: (4, 1), 6: (6, 1)}
    assert rows[1].shortfall_mwh == pytest.approx(40.0)
    assert (rows[1].temperatura_media_c, rows[1].velocidad_media_viento) == (1.5, None)


def test_weather_effects_recover_a_plane_and_refuse_dependent_measures(spark):
    points = [(1.0, 2.0, 1.0), (2.0, 1.0, 4.0), (3.0, 5.0, 2.0), (4.0, 3.0, 7.0), (5.0, 8.0, 3.0), (6.0, 2.0, 2.0)]
    mart = spark.createDataFrame([(day(i + 1), 0.5, 1.0, 2 * t + 3 * w - s + 7, t, w, s)
                                  for i, (t, w, s) in enumerate(points)], MART)
    rows = {r.measure: r for r in gold.renewable_weather_effects(mart).collect()}
    assert [rows[m].coefficient for m in ("temperatura_media_espana_c", "velocidad_media_viento", "horas_sol_media")
            ] == pytest.approx([2.0, 3.0, -1.0])
    assert rows["horas_sol_media"].r2 == pytest.approx(1.0) and rows["horas_sol_media"].r2_lost > 0
    dependent = mart.withColumn("horas_sol_media", mart["velocidad_media_viento"] * 2)
    assert {(r.coefficient, r.r2, r.n) for r in gold.renewable_weather_effects(dependent).collect()} == {(None, None, 6)}


def test_retracting_files_restores_what_they_replaced(spark, scratch):
    recs = weather_records(spark, [
        {"source_file": weather_path(f"2024-03-0{f}"), "fecha": f"2024-03-0{d}", "indicativo": s, "tmed": t, "nombre": t}
        for f, d, s, t in [(1, 1, "A", "1,0"), (3, 1, "A", "9,0"), (3, 3, "B", "2,0"), (5, 5, "C", "3,0")]])
    wh = Warehouse(spark, scratch)
    refresh.full_refresh_weather(wh, recs)
    for _ in range(2):  # the second time there is nothing left to withdraw
        fact = retract.retract_weather_files(wh, day(2), day(3))
        assert {(r.estacion_id, r.temperatura_media_c) for r in fact.collect()} == {("A", 1.0), ("C", 3.0)}
        assert {(r.estacion_id, r.estacion_nombre) for r in wh.read("dim_station").collect()} == {("A", "1,0"), ("C", "3,0")}
        assert wh.read("bronze_weather").count() == 2


def test_schema_changes_only_on_request(spark, scratch):
    wh = Warehouse(spark, scratch)
    wh.overwrite(spark.createDataFrame([(1,)], "old int"), "mart")
    fresh = spark.createDataFrame([(1,), (None,)], "new int")
    with pytest.raises(SchemaChanged):
        wh.overwrite(fresh, "mart", replace_schema=False)
    assert [tuple(r) for r in gold_plan.replace_mart(wh, fresh, False).collect()] == [(False, False, "old", 1)]
    assert [tuple(r) for r in gold_plan.replace_mart(wh, fresh, True).collect()] == [(True, True, "new", 1)]


def test_published_models_are_counted_and_a_bad_mart_fails_the_run(spark, scratch):
    wh = Warehouse(spark, scratch)
    # Storage alone gives a day without a renewable share: two mart checks fail.
    refresh.full_refresh_balance(wh, balance_docs(spark, [
        balance_doc("2024-03-01", [group("Almacenamiento", [entry("b", "Bombeo", day_values("2024-03-01", -1.0))])])]))
    refresh.full_refresh_weather(wh, weather_records(spark, [
        {"source_file": weather_path("2024-03-01"), "fecha": "2024-03-01", "indicativo": s, "tmed": "1,0"} for s in "AB"]))
    rows = {r.model: (r.layer, r.kind, r.row_count, r.failed_checks)
            for r in gold_plan.publish_models(wh, fail_on_violation=False).collect()}
    assert len(rows) == 7
    assert rows["stg_fct_climatologia_diaria"] == ("staging", "view", 2, 0)
    assert rows["int_clima_diario"] == ("intermediate", "view", 1, 0)
    assert rows["mart_energia_clima_diario"] == ("gold", "table", 1, 2)
    with pytest.raises(gold_plan.QualityCheckFailed):
        gold_plan.publish_models(wh)
