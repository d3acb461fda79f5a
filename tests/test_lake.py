import datetime as dt

import pytest
from pyspark.sql import functions as F

from brisa.operators import lake

FEEDS_DDL = ("feed string, source string, dataset string, lag_days int, lookback_days int, bootstrap_date date, "
             "expected_rows_per_file int, active boolean")


def feeds(spark, bootstrap=None):
    return spark.createDataFrame([
        ("ree/balance-electrico", "ree", "balance-electrico", 1, 14, bootstrap, 21, True),
        ("aemet/climatologia-diaria", "aemet", "climatologia-diaria", 3, 14, bootstrap, None, True),
        ("ree/otro", "ree", "otro", 1, 14, None, None, False),
    ], FEEDS_DDL)


def objects(spark, paths):
    return spark.createDataFrame([(p, 1, dt.datetime(2024, 1, 1)) for p in paths],
                                 "path string, size_bytes bigint, modified_at timestamp")


ROOT = "s3://lake"


def test_validate_payloads(spark):
    downloads = spark.createDataFrame([
        (1, "ree", "balance-electrico", "1", "2025-01-01", '{"data": {"type": "x"}, "included": []}'),
        (2, "ree", "balance-electrico", "1", "2025-02-30", '{"message": "no"}'),
        (3, "aemet", "climatologia-diaria", "0", "2025/12/01", '{"message": "no"}'),
        (4, "aemet", "climatologia-diaria", "0", "2025-01-01", '[{"fecha": "2025-01-01"}]'),
        (5, "aemet", "climatologia-diaria", "0", "2025-01-01", "<html><body>Gateway Timeout</body></html>"),
        (6, "aemet", "climatologia-diaria", "0", "2025-01-01", '[{"fecha": "2025-01'),
        (7, "aemet", "climatologia-diaria", "0", "2025-01-01", None),
    ], "download_id bigint, source string, dataset string, scope string, requested_date string, payload string")
    downloads = downloads.withColumn("downloaded_at", F.current_timestamp())
    got = {r.download_id: (r.status, r.date_ok) for r in lake.validate_payloads(downloads).collect()}
    assert got == {1: ("valid", True), 2: ("wrong_shape", False), 3: ("wrong_shape", False), 4: ("valid", True),
                   5: ("not_json", True), 6: ("not_json", True), 7: ("not_json", True)}


def test_inventory_latest_and_strays(spark):
    paths = [
        f"{ROOT}/ree/balance-electrico/year=2024/month=01/day=02/data.json",
        f"{ROOT}/ree/balance-electrico/year=2024/month=01/day=05/data-00700.json",
        f"{ROOT}/ree/balance-electrico/year=2024/month=01/day=05/data-00700.metadata.json",
        f"{ROOT}/ree/balance-electrico/year=2024/month=01/day=05/readme.txt",
        f"{ROOT}/ree/balance-electrico/year=2024/month=02/day=30/data-00700.json",
        f"{ROOT}/ree/balance-electrico/year=2024/month=1/day=6/data-00700.json",
        f"{ROOT}/aemet/climatologia-diaria/year=2024/month=01/day=07/data-00000.json",
        f"{ROOT}/aemet/climatologia-diaria/year=2024/month=01/day=07/data-00000.json.tmp",
        f"{ROOT}/otro/cosa/year=2024/month=01/day=07/data-1.json",
    ]
    inv = lake.raw_inventory(objects(spark, paths), feeds(spark))
    assert sorted(((r.source, r.scope, r.raw_date.day) for r in inv.collect()), key=repr) == [
        ("aemet", "00000", 7), ("ree", "00700", 5), ("ree", None, 2)]
    latest = {(r.source, r.dataset): r.latest_raw_date for r in lake.latest_raw_date(inv, feeds(spark)).collect()}
    assert latest == {("ree", "balance-electrico"): dt.date(2024, 1, 5),
                      ("aemet", "climatologia-diaria"): dt.date(2024, 1, 7), ("ree", "otro"): None}
    by_path = {r.path: r.reason for r in lake.stray_objects(objects(spark, paths), inv, feeds(spark)).collect()}
    assert by_path == {
        f"{ROOT}/ree/balance-electrico/year=2024/month=01/day=05/readme.txt": "not_data",
        f"{ROOT}/ree/balance-electrico/year=2024/month=02/day=30/data-00700.json": "bad_date",
        f"{ROOT}/ree/balance-electrico/year=2024/month=1/day=6/data-00700.json": "not_data",
        f"{ROOT}/aemet/climatologia-diaria/year=2024/month=01/day=07/data-00000.json.tmp": "not_data",
        f"{ROOT}/otro/cosa/year=2024/month=01/day=07/data-1.json": "other_feed",
    }


def test_date_spine(spark):
    assert lake.date_spine(spark, "2024-01-01", "2024-01-03").count() == 3
    for start, end in [("2024/01/31", "2024-02-01"), ("2024-02-30", "2024-03-01"), ("2024-01-03", "2024-01-01")]:
        with pytest.raises(ValueError):
            lake.date_spine(spark, start, end)


def _latest(spark, balance, weather):
    return spark.createDataFrame([("ree", "balance-electrico", balance), ("aemet", "climatologia-diaria", weather),
                                  ("ree", "otro", None)], "source string, dataset string, latest_raw_date date")


def test_pending_ranges(spark):
    today = dt.date(2026, 7, 23)
    got = {r.source: r for r in lake.pending_ranges(
        feeds(spark), _latest(spark, dt.date(2026, 7, 20), dt.date(2026, 7, 19)), today).collect()}
    assert (got["ree"].start_date, got["ree"].end_date, got["ree"].has_work) == (
        dt.date(2026, 7, 21), dt.date(2026, 7, 22), True)
    assert (got["aemet"].start_date, got["aemet"].end_date) == (dt.date(2026, 7, 20), dt.date(2026, 7, 20))
    done = {r.source: r for r in lake.pending_ranges(
        feeds(spark), _latest(spark, dt.date(2026, 7, 22), dt.date(2026, 7, 20)), today).collect()}
    assert (done["ree"].start_date, done["ree"].end_date, done["ree"].has_work) == (None, None, False)
    boot = {r.source: r for r in lake.pending_ranges(
        feeds(spark, dt.date(2026, 7, 1)), _latest(spark, None, None), today).collect()}
    assert (boot["ree"].start_date, boot["ree"].end_date) == (dt.date(2026, 7, 1), dt.date(2026, 7, 22))
    with pytest.raises(Exception):
        lake.pending_ranges(feeds(spark), _latest(spark, None, None), today).collect()


def test_lookback_window(spark):
    got = {r.source: (r.window_start, r.window_end) for r in lake.lookback_window(feeds(spark), dt.date(2026, 7, 23)).collect()}
    assert got == {"ree": (dt.date(2026, 7, 9), dt.date(2026, 7, 22)),
                   "aemet": (dt.date(2026, 7, 7), dt.date(2026, 7, 20))}


def test_backfill_gaps(spark):
    paths = [f"{ROOT}/ree/balance-electrico/year=2024/month=01/day=0{d}/data-1.json" for d in (1, 3)]
    inv = lake.raw_inventory(objects(spark, paths), feeds(spark))
    gaps = lake.backfill_gaps(inv, feeds(spark), dt.date(2024, 1, 1), dt.date(2024, 1, 4))
    assert sorted(r.day.day for r in gaps.collect()) == [2, 4]
    every = lake.backfill_gaps(inv, feeds(spark), dt.date(2024, 1, 1), dt.date(2024, 1, 4), overwrite=True)
    assert every.count() == 4


def test_landing_and_manifest_count_utf8_bytes(spark, scratch):
    from brisa.sinks.raw import write_documents

    downloads = spark.createDataFrame([
        (1, "aemet", "climatologia-diaria", "0", "2024-01-01", dt.datetime(2024, 1, 4, 6), '[{"nombre": "PEÑA"}]'),
        (2, "aemet", "climatologia-diaria", "0", "2024-01-01", dt.datetime(2024, 1, 4, 7), '<html>'),
    ], "download_id bigint, source string, dataset string, scope string, requested_date string, "
       "downloaded_at timestamp, payload string")
    selection = lake.landing_selection(lake.validate_payloads(downloads))
    (row,) = selection.collect()
    assert row.path == "aemet/climatologia-diaria/year=2024/month=01/day=01/data-0.json"
    (man,) = lake.raw_manifest(selection).collect()
    assert man.content_length == len(row.document.encode("utf-8")) == len(row.document) + 1
    assert man.downloaded_at == "2024-01-04T06:00:00.000000Z"
    assert write_documents(selection, scratch).where("written").count() == 1
    assert write_documents(selection, scratch).where("written").count() == 0
    import json

    with open(f"{scratch}/{row.path}", encoding="utf-8") as f:
        assert json.load(f) == {"data": [{"nombre": "PEÑA"}]}


def test_manifest_time_is_utc_in_any_session_zone(spark):
    downloads = spark.createDataFrame(
        [(1, "ree", "balance-electrico", "1", "2024-01-01", dt.datetime(2024, 1, 2, 5, 30),
          '{"data": {}, "included": []}')],
        "download_id bigint, source string, dataset string, scope string, requested_date string, "
        "downloaded_at timestamp, payload string")
    selection = lake.landing_selection(lake.validate_payloads(downloads))
    expected = lake.raw_manifest(selection).first().downloaded_at
    spark.conf.set("spark.sql.session.timeZone", "Europe/Madrid")
    try:
        assert lake.raw_manifest(selection).first().downloaded_at == expected
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
