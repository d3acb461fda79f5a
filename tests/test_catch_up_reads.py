"""A catch-up over a long history reads each file about once."""

import datetime as dt

from brisa.plans import daily
from brisa.schemas import WEATHER
from brisa.sinks.tables import Warehouse
from tests.builders import weather_path, weather_records


def test_a_window_reads_the_files_of_its_own_months(spark, scratch, monkeypatch):
    read = []
    monkeypatch.setattr(daily.incremental, "incremental_weather",
                        lambda wh, records, start, end, loaded_at: read.append((start.month, records.count())))
    feeds = spark.createDataFrame([(*WEATHER, True, dt.date(2024, 1, 1), 0, 31)], "source string, dataset string, "
                                  "active boolean, bootstrap_date date, lag_days int, lookback_days int")
    records = weather_records(spark, [{"source_file": weather_path(f"2024-0{m}-02"), "fecha": f"2024-0{m}-02",
                                       "indicativo": "A"} for m in (1, 2, 3, 4)])
    daily.catch_up_incremental(Warehouse(spark, scratch), feeds, records, records, dt.date(2024, 3, 31))
    assert read == [(1, 1), (2, 2), (3, 1)]
