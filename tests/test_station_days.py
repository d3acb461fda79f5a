"""Analyses that use the weather fact several times derive it once."""

import pytest

from brisa import api
from tests.builders import weather_path, weather_records

DAYS = [f"2024-0{m}-{d:02d}" for m in (1, 2, 3) for d in range(1, 29)]


@pytest.fixture()
def tables(spark, scratch):
    """Two spellings of one station, with a day only the second has."""
    rows = [{"source_file": weather_path(d), "fecha": d, "indicativo": i, "tmed": "7,5", "provincia": "P"}
            for d in DAYS for i in ("A1", "a1") if i == "A1" and d != DAYS[5] or i == "a1" and d in DAYS[4:6]]
    weather_records(spark, rows).write.parquet(f"{scratch}/weather_records.parquet")
    return scratch


def test_split_stations_reads_stored_station_days(spark, tables):
    split = api.split_stations(spark, tables)
    assert [tuple(r) for r in split.collect()] == [("a1", "A1", 2, 1, 1)]
    assert all("/station_days/" in f for f in split.inputFiles())


def test_gaps_are_filled_from_stored_station_days(spark, tables):
    filled = api.fill_weather_gaps(spark, tables)
    assert any("/station_days/" in f for f in filled.inputFiles())
    assert filled.where("method = 'measured'").count() == len(DAYS)
