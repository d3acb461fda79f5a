"""Landing documents in the raw lake and reading them back."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from brisa import api
from brisa.operators import bronze, lake, silver
from brisa.schemas import BALANCE
from brisa.sinks.raw import land_raw
from brisa.sources import raw
from brisa.sources.structure import read_by_sample

BALANCE_BODY = {"data": {"type": "Balance", "id": "b", "attributes": {"title": "Balance", "last-update": "x"}},
                "included": [{"id": "Renovable", "type": "Renovable", "attributes": {"title": "Renovable", "content": [
                    {"id": "w", "type": "Eólica", "groupId": "Renovable", "attributes": {
                        "title": "Eólica", "composite": False, "total": 1.5, "total-percentage": 0.5,
                        "values": [{"datetime": "2024-01-0{d}T00:00:00.000+01:00", "value": 1.5, "percentage": 0.5}]}}]}}]}


def downloads(spark):
    rows = []
    for d in (1, 2, 4):
        body = json.dumps(BALANCE_BODY).replace("{d}", str(d))
        rows.append((d, "ree", "balance-electrico", "00700", f"2024-01-0{d}", dt.datetime(2024, 1, d + 1), body))
        weather = json.dumps([{"fecha": f"2024-01-0{d}", "indicativo": "A", "tmed": "8,4", "extra": "x"}])
        rows.append((10 + d, "aemet", "climatologia-diaria", "00000", f"2024-01-0{d}", dt.datetime(2024, 1, d + 3), weather))
    return spark.createDataFrame(rows, "download_id bigint, source string, dataset string, scope string, "
                                       "requested_date string, downloaded_at timestamp, payload string")


@pytest.fixture()
def landed(spark, scratch):
    root = f"{scratch}/raw"
    selection = lake.landing_selection(lake.validate_payloads(downloads(spark)))
    assert land_raw(selection, root).where("written").count() == 6
    return root


def test_window_read_prunes_days(spark, landed):
    docs = raw.read_raw(spark, landed, BALANCE, dt.date(2024, 1, 2), dt.date(2024, 1, 3))
    assert [r.file_day.day for r in docs.select("file_day").collect()] == [2]
    plan = docs._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [" in plan and "PartitionFilters: []" not in plan
    with pytest.raises(ValueError):
        raw.read_raw(spark, landed, BALANCE, dt.date(2024, 1, 3), dt.date(2024, 1, 2))


def test_day_month_and_history_reads(spark, landed):
    assert raw.read_raw_day(spark, landed, BALANCE, dt.date(2024, 1, 4)).count() == 1
    assert raw.read_raw_month(spark, landed, BALANCE, 2024, 1).count() == 3
    assert raw.read_raw_history(spark, landed, BALANCE).count() == 3
    history = read_by_sample(spark, landed, BALANCE, dt.date(2024, 1, 1))
    rows = bronze.flatten_balance(history).collect()
    assert sorted(r.datetime[:10] for r in rows) == ["2024-01-01", "2024-01-02", "2024-01-04"]


def test_landed_weather_flattens_with_extra_fields(spark, landed):
    records = raw.read_weather_records(spark, landed)
    fact = silver.fact_weather(records).collect()
    assert sorted(r.fecha.day for r in fact) == [1, 2, 4] and {r.temperatura_media_c for r in fact} == {8.4}
    assert all(r.source_file.endswith("/data-00000.json") for r in fact)


def test_land_raw_skips_present_days(spark, scratch, landed):
    selection = lake.landing_selection(lake.validate_payloads(downloads(spark)))
    inventory = spark.createDataFrame([("ree", "balance-electrico", "00700", dt.date(2024, 1, 1))],
                                      "source string, dataset string, scope string, raw_date date")
    assert land_raw(selection, f"{scratch}/other", inventory).where("written").count() == 5


def test_model_plans_stay_in_the_jvm(spark, data_root):
    for name in ("daily_mart", "quality_report", "province_daily_weather", "revision_diff", "validate_payloads"):
        plan = getattr(api, name)(spark, f"{data_root}/sf0.001")._jdf.queryExecution().executedPlan().toString()
        assert "EvalPython" not in plan and "PythonUDF" not in plan, name


def test_partitioned_bronze_read_prunes_months(spark, data_root, scratch):
    from brisa.plans import refresh
    from brisa.sinks.tables import Warehouse

    wh = Warehouse(spark, scratch)
    inputs = api.InputTables(spark, f"{data_root}/sf0.001")
    refresh.full_refresh_weather(wh, inputs.weather_records())
    files = wh.read("fact_weather", ["2024-03"]).inputFiles()
    assert files and all("period=2024-03/" in f for f in files)
