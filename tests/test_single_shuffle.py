"""Merges and refreshes move each row between tasks no more than they need to."""

import datetime as dt

from pyspark.sql import functions as F

from brisa.functions.text import path_day
from brisa.operators.bronze import flatten_balance
from brisa.operators.merge import upsert
from brisa.operators.silver import fact_generation, fact_weather
from brisa.plans import daily
from brisa.sinks import tables
from brisa.streaming import facts as streamed
from tests.builders import balance_doc, balance_docs, day_values, entry, group, weather_path, weather_records

DDL = "k string, v int, loaded_at timestamp"


def _shuffles(df) -> int:
    plan = df._jdf.queryExecution().sparkPlan().toString()
    planned = df._jdf.queryExecution().executedPlan().toString()
    return max(plan.count("Exchange "), planned.count("Exchange "))


def test_an_upsert_shuffles_once_and_keeps_the_first_load_time(spark):
    first, later = dt.datetime(2026, 1, 1), dt.datetime(2026, 1, 2)
    target = spark.createDataFrame([("a", 1, later), ("a", 2, first), ("b", 3, first), ("b", 3, first)], DDL)
    source = spark.createDataFrame([("a", 9, later), ("c", 4, later)], DDL)
    merged = upsert(target, source, ["k"], ["loaded_at"])
    assert _shuffles(merged) == 1
    assert sorted(tuple(r) for r in merged.collect()) == [("a", 9, first), ("b", 3, first), ("b", 3, first), ("c", 4, later)]


def test_fact_rows_are_not_sorted_before_they_are_shuffled(spark):
    records = weather_records(spark, [{"source_file": weather_path(f"2024-01-0{d}"), "fecha": "2024-01-01", "indicativo": "A",
                                       "tmed": f"{d},0"} for d in (1, 3, 2)])
    fact = fact_weather(records, F.date_format("fecha", "yyyy-MM"))
    plan = fact._jdf.queryExecution().executedPlan().toString()
    assert _shuffles(fact) == 1 and "Sort" not in plan[plan.index("Exchange "):]
    assert [(r.temperatura_media_c, r.period) for r in fact.collect()] == [(3.0, "2024-01")]


def test_generation_rows_are_not_sorted_before_they_are_shuffled(spark):
    docs = balance_docs(spark, [balance_doc(file_day, [group("Renovable", [entry("t", "Eólica", day_values("2024-01-01", value))])])
                                for file_day, value in (("2024-01-01", 1.0), ("2024-01-03", 3.0), ("2024-01-02", 2.0))])
    fact = fact_generation(flatten_balance(docs))
    plan = fact._jdf.queryExecution().executedPlan().toString()
    assert _shuffles(fact) == 1 and "Sort" not in plan[plan.index("Exchange "):]
    assert [r.generacion_mwh for r in fact.collect()] == [3.0]


def test_tables_are_compared_with_their_repeats(spark):
    a = spark.createDataFrame([("x", None), ("x", None), ("y", 1)], "k string, v int")
    b = spark.createDataFrame([("x", None), ("z", 1)], "k string, v int")
    assert tuple(daily._compare_tables(a, b).first()) == (3, 2, 2, 1)
    assert tuple(daily._compare_tables(a.limit(0), b.limit(0)).first()) == (0, 0, 0, 0)


def test_an_upsert_moves_only_the_days_of_its_batch(spark, scratch, monkeypatch):
    merged = []
    monkeypatch.setattr(tables, "upsert", lambda target, *a, **k: merged.append(target.count()) or upsert(target, *a, **k))
    wh, day = tables.Warehouse(spark, f"{scratch}/warehouse"), F.to_date("fecha")
    rows = lambda *r: spark.createDataFrame(r, "fecha string, k int, v int")
    wh.overwrite(rows(*[(f"2024-01-{d:02d}", 1, 0) for d in range(1, 21)], (None, 1, 0)), "fact", period_from=day)
    assert wh.upsert(rows(("2024-01-03", 1, 5)), "fact", ["fecha", "k"], period_from=day).groupBy().sum("v").first()[0] == 5
    span = (dt.date(2024, 1, 4), dt.date(2024, 1, 5))
    wh.upsert(rows(("2024-01-04", 1, 5)), "fact", ["fecha", "k"], period_from=day, span=span)
    stored = wh.upsert(rows((None, 1, 5)), "fact", ["fecha", "k"], period_from=day)
    assert merged == [1, 2, 1]
    assert stored.count() == 21 and stored.groupBy().sum("v").first()[0] == 15


def test_only_days_that_differ_are_compared_row_by_row(spark):
    ddl = "fecha date, id string, v int, w int, loaded_at int"
    day = [dt.date(2024, 1, d) for d in range(1, 6)]
    a = spark.createDataFrame([(day[0], "x", 1, 1, 1), (day[1], "x", 5, None, 1), (day[2], "x", 1, 1, 1), (day[3], "x", 1, 2, 1),
                               (day[3], "y", 2, 1, 1)], ddl)
    b = spark.createDataFrame([(day[0], "x", 1, 1, 2), (day[1], "x", None, 5, 2), (day[4], "x", 1, 1, 2), (day[3], "x", 2, 1, 2),
                               (day[3], "y", 2, 1, 2)], ddl)
    out = daily.compare_facts(a, b, "t", "id")
    assert sorted((r.fecha.day, r.id, r.side) for r in out.collect()) == [(2, "x", "both"), (3, "x", "only_a"), (4, "x", "both"), (5, "x", "only_b")]
    assert sorted(r.fecha.day for r in daily.differing_days(a.drop("loaded_at"), b.drop("loaded_at")).collect()) == [2, 3, 4, 5]


def test_a_streamed_batch_is_shuffled_once_with_the_stored_rows_of_its_days(spark, scratch, monkeypatch):
    written, write = [], tables.Warehouse._write

    def noted(wh, df, table, partition, arranged=False):
        if table == "fact_weather":
            written.append((_shuffles(df), arranged))
        return write(wh, df, table, partition, arranged)

    monkeypatch.setattr(tables.Warehouse, "_write", noted)
    wh = tables.Warehouse(spark, f"{scratch}/warehouse")
    batches = [[("2024-01-01", "2024-01-01", "1,0"), ("2024-01-02", "2024-01-01", "2,0"), ("2024-01-02", "2024-01-02", "3,0")],
               [("2024-01-04", "2024-01-02", "5,0"), ("2024-01-03", "2024-01-02", "4,0"), (None, "2024-01-01", "9,0")]]
    for n, batch in enumerate(batches):
        records = weather_records(spark, [{"source_file": weather_path(f) if f else "elsewhere", "fecha": d, "indicativo": "A", "tmed": t}
                                          for f, d, t in batch])
        streamed.apply_weather_batch(wh, records.withColumn("file_day", path_day("source_file")), n)
    assert written == [(1, True), (1, True)]
    fact = wh.read("fact_weather")
    assert sorted((str(r.fecha), r.temperatura_media_c) for r in fact.collect()) == [("2024-01-01", 2.0), ("2024-01-02", 5.0)]
