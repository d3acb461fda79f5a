"""Steps whose tasks stay small however large a table is."""

import pytest
from pyspark.sql import functions as F

from brisa import session
from brisa.operators.silver import fact_weather
from brisa.sinks.tables import Warehouse
from tests.builders import weather_path, weather_records

DAYS = [f"2024-0{m}-{d:02d}" for m in (1, 2, 3) for d in range(1, 29)]


@pytest.fixture()
def tables(spark, scratch):
    """Two spellings of one station, with a day only the second has."""
    rows = [{"source_file": weather_path(d), "fecha": d, "indicativo": i, "tmed": "7,5", "provincia": "P"}
            for d in DAYS for i in ("A1", "a1") if i == "A1" and d != DAYS[5] or i == "a1" and d in DAYS[4:6]]
    weather_records(spark, rows).write.parquet(f"{scratch}/weather_records.parquet")
    return scratch


def test_a_larger_table_is_sorted_by_more_tasks(spark, tables, monkeypatch):
    records = spark.read.parquet(f"{tables}/weather_records.parquet")
    expected = sorted(map(tuple, fact_weather(records).collect()))
    assert "REPARTITION_BY_COL" in fact_weather(records)._jdf.queryExecution().executedPlan().toString()
    monkeypatch.setattr(session, "TASK_BYTES", 50)
    fact = fact_weather(records)
    assert fact.rdd.getNumPartitions() > int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert sorted(map(tuple, fact.collect())) == expected


def test_rows_without_a_known_size_are_dealt_as_the_session_says(spark):
    rows = spark.createDataFrame([(1,), (2,)], "k int")
    assert "REPARTITION_BY_COL" in session.dealt(rows, "k")._jdf.queryExecution().executedPlan().toString()


def test_a_table_is_cut_into_periods_without_sorting_it(spark, tables, scratch):
    spark.conf.unset(session.OPEN_FILES)
    wh = Warehouse(spark, f"{scratch}/warehouse")
    records = spark.read.parquet(f"{tables}/weather_records.parquet")
    stored = wh.overwrite(records, "bronze_weather", period_from=F.to_date("fecha"), arranged=True)
    assert stored.count() == records.count() and len(wh._version("bronze_weather")[1]["parts"]) == 3
    assert int(spark.conf.get(session.OPEN_FILES)) > 0
    spark.conf.set(session.OPEN_FILES, "7")
    wh.overwrite(records, "bronze_weather", period_from=F.to_date("fecha"), arranged=True)
    assert spark.conf.get(session.OPEN_FILES) == "7"
    spark.conf.unset(session.OPEN_FILES)
