"""Structure taken from documents, values beyond a sample day's, and real lake
folders listed in the place of a listing table."""

import datetime as dt
import json
import os

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from brisa import api
from brisa.operators import lake
from brisa.schemas import BALANCE
from brisa.sinks.raw import write_documents
from brisa.sources import raw, structure
from brisa.sources.listing import list_objects, qualified

FIRST = {"data": {"id": "b", "attributes": {"last-update": "x", "ok": True, "none": None}},
         "included": [{"id": "", "values": [{"v": 1.50, "p": 0.5}, {"v": 2, "p": None}]}, {"id": "z", "values": []}]}
LATER = {"data": {"id": 7, "attributes": {"last-update": "y", "unit": "MWh"}},
         "included": [{"id": "a", "values": [{"v": 3, "p": "0.7"}, {"v": 4, "p": 0.1}]}]}


def path(day: int, name: str = "data-1.json", month: str = "07") -> str:
    return f"ree/balance-electrico/year=2025/month={month}/day={day:02d}/{name}"


def land(spark, root, files: dict[str, str]) -> str:
    rows = spark.createDataFrame(list(files.items()), "path string, document string")
    assert write_documents(rows, root).where("written").count() == len(files)
    return root


@pytest.fixture()
def lake_root(spark, scratch):
    return land(spark, f"{scratch}/raw", {
        path(1): json.dumps(FIRST), path(1, "data-2.json"): json.dumps(FIRST), path(1, "data-1.metadata.json"): '{"m": 1}',
        path(2): json.dumps(LATER), path(3): '{"cut off": ', path(1, month="08"): json.dumps({"august": 1})})


def test_leaves_keep_values_as_written():
    found = list(structure.leaves('{"a": [1.50, [true, {"b": ""}], null], "": "7", "c.d": -1e3}'))
    assert found == [("a", "$['a'][0]", "number", "1.50"), ("a", "$['a'][1][0]", "boolean", "true"),
                     ("a.b", "$['a'][1][1]['b']", "text", ""), ("", "$['']", "text", "7"), ("c.d", "$['c.d']", "number", "-1e3")]
    assert list(structure.leaves("[" * 100_000))[0][2] == "unreadable"
    assert list(structure.leaves(None)) == []


def test_fields_of_a_day(spark, lake_root):
    found = {tuple(r) for r in structure.fields_of_day(spark, lake_root, BALANCE, dt.date(2025, 7, 1)).collect()}
    assert found == {("data.id", "text", 2, 2), ("data.attributes.last-update", "text", 2, 2),
                     ("data.attributes.ok", "boolean", 2, 2), ("included.id", "text", 4, 2),
                     ("included.values.v", "number", 4, 2), ("included.values.p", "number", 2, 2)}
    with pytest.raises(ValueError, match="2025-07-09"):
        structure.fields_of_day(spark, lake_root, BALANCE, dt.date(2025, 7, 9))


def test_later_fields_and_types_are_kept_beside_the_sample(spark, lake_root):
    rows = structure.read_by_sample(spark, lake_root, BALANCE, dt.date(2025, 7, 1), dt.date(2025, 7, 1), dt.date(2025, 7, 31))
    assert rows.columns == ["source_file", "file_day", "data", "included", "rescued"]
    by_day = {r.file_day.day: r for r in rows.collect()}
    assert by_day[1].rescued == [] and by_day[1].included[0]["values"][0].v == 1.5
    second = by_day[2]
    assert {(r.place, r.type, r.value) for r in second.rescued} == {
        ("$['data']['id']", "number", "7"), ("$['data']['attributes']['unit']", "text", "MWh"),
        ("$['included'][0]['values'][0]['p']", "text", "0.7")}
    assert second.data.attributes["last-update"] == "y"
    assert [v.v for v in second.included[0]["values"]] == [3.0, 4.0] and second.included[0]["values"][1].p == 0.1
    assert [(r.type, r.value) for r in by_day[3].rescued] == [("unreadable", '{"cut off": ')]


def test_fields_of_a_month_say_what_the_sample_has(spark, lake_root):
    sample = dt.date(2025, 7, 1)
    found = {(r.field, r.type): tuple(r)[2:] for r in structure.fields_by_sample(
        spark, lake_root, BALANCE, sample, sample, dt.date(2025, 7, 31)).collect()}
    assert found["included.values.p", "number"] == (True, 3, 3, sample)
    assert found["included.values.p", "text"] == (False, 1, 1, dt.date(2025, 7, 2))
    assert found["data.attributes.unit", "text"] == (False, 1, 1, dt.date(2025, 7, 2))
    assert found["", "unreadable"] == (False, 1, 1, dt.date(2025, 7, 3))
    assert not any(field == "august" for field, _ in found)


def test_reading_a_day_prunes_the_other_folders(spark, lake_root):
    one = dt.date(2025, 7, 2)
    plan = raw.read_documents(spark, lake_root, BALANCE, one, one)._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [" in plan and "PartitionFilters: []" not in plan


# ---------------------------------------------------------------- real folders


def feeds(spark):
    return spark.createDataFrame([("ree", "balance-electrico", True), ("old", "feed", False)],
                                 "source string, dataset string, active boolean")


def test_a_folder_lists_like_the_listing_table(spark, scratch):
    names = [path(1), path(1, "data-1.metadata.json"), path(2, "data.json"), path(2, "readme.txt"), path(30, month="02"),
             "ree/balance-electrico/year=2025/month=7/day=3/data-1.json", "old/feed/year=2025/month=07/day=01/data-x.json",
             "else/where/year=2025/month=07/day=01/data-1.json"]
    root = land(spark, f"{scratch}/raw", {n: "{}" for n in names})
    top = qualified(spark, root)
    table = spark.createDataFrame([(f"{top}/{n}", 2, dt.datetime(2025, 8, 1)) for n in names],
                                  "path string, size_bytes bigint, modified_at timestamp")
    listed = list_objects(spark, root)
    assert {(r.path, r.size_bytes) for r in listed.collect()} == {(f"{top}/{n}", 2) for n in names}
    inventories = [{tuple(r) for r in lake.raw_inventory(o, feeds(spark)).collect()} for o in (listed, table)]
    assert inventories[0] == inventories[1] and len(inventories[0]) == 3
    strays = lake.stray_objects(listed, lake.raw_inventory(listed, feeds(spark)), feeds(spark), top)
    assert {(r.path.removeprefix(f"{top}/"), r.reason) for r in strays.collect()} == {
        (names[3], "not_data"), (names[4], "bad_date"), (names[5], "not_data"), (names[7], "other_feed")}


def test_rebuilt_manifests_complete_a_folder(spark, scratch, data_root):
    tables = f"{data_root}/sf0.001"
    root = land(spark, f"{scratch}/raw", {path(1): "{}", path(1, "data-1.metadata.json"): "{}", path(2): '{"é": 1}',
                                          path(3, "data.json"): "{}", path(4, "data.json"): "{}", path(4, "metadata.json"): "{}",
                                          path(5, "data.json"): "{}", path(5, "data.metadata.json"): "{}"})
    written = {r.manifest_path.rpartition("/raw/")[2]: r for r in api.rebuild_manifests(spark, tables, root).collect()}
    assert set(written) == {path(2, "data-1.metadata.json"), path(3, "metadata.json")}
    assert written[path(2, "data-1.metadata.json")].content_length == 9
    with open(os.path.join(root.removeprefix("file:"), path(2, "data-1.metadata.json"))) as manifest:
        assert json.load(manifest)["requested_date"] == "2025-07-02"
    assert api.rebuild_manifests(spark, tables, root).count() == 0
    assert api.latest_raw_date(spark, tables, root).agg(F.max("latest_raw_date")).first()[0] == dt.date(2025, 7, 5)


def test_values_beyond_a_sample_are_listed_a_few_documents_at_a_time(monkeypatch):
    sizes = []
    monkeypatch.setattr(structure.F, "arrow_udf", lambda function, kind: function)
    monkeypatch.setattr(structure, "DOCUMENTS_AT_ONCE", 2)
    listed = pa.array
    monkeypatch.setattr(structure.pa, "array", lambda rows, kind: sizes.append(len(rows)) or listed(rows, kind))
    outside = structure._outside({("a", "number")})
    found = outside(listed(['{"a": 1, "b": 2}', None, '{"a": 1}', '{"b": "x"}', "{"]))
    assert [[v["value"] for v in row] for row in found.to_pylist()] == [["2"], [], [], ["x"], ["{"]]
    assert sizes == [2, 2, 1]
    assert len(outside(listed([], pa.string()))) == 0
