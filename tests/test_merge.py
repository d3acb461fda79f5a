import datetime as dt

from brisa.operators.merge import upsert, upsert_dimension
from brisa.sinks.tables import Warehouse

T0 = dt.datetime(2026, 1, 1)
T1 = dt.datetime(2026, 1, 2)
DDL = "k string, v int, loaded_at timestamp"


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_upsert_example_and_rerun(spark):
    target = spark.createDataFrame([("a", 1, T0), ("b", 2, T0)], DDL)
    source = spark.createDataFrame([("b", None, T1), ("c", 3, T1)], DDL)
    once = upsert(target, source, ["k"], ["loaded_at"])
    expected = [("a", 1, T0), ("b", None, T0), ("c", 3, T1)]
    assert rows(once) == expected
    assert rows(upsert(once, source, ["k"], ["loaded_at"])) == expected


def test_upsert_null_keys_match_null_safely(spark):
    target = spark.createDataFrame([(None, 1, T0), ("x", 5, T0), ("x", 5, T0)], DDL)
    source = spark.createDataFrame([(None, 2, T1)], DDL)
    merged = rows(upsert(target, source, ["k"], ["loaded_at"]))
    # The NULL key is updated, not inserted again; unmatched repeats stay.
    assert merged == sorted([(None, 2, T0), ("x", 5, T0), ("x", 5, T0)], key=repr)


def test_upsert_creates_missing_target(spark):
    source = spark.createDataFrame([("c", 3, T1)], DDL)
    assert rows(upsert(None, source, ["k"], ["loaded_at"])) == [("c", 3, T1)]


def test_dimension_replaces_whole_rows(spark):
    target = spark.createDataFrame([("a", "old", 1), ("b", "keep", 2)], "id string, name string, alt int")
    source = spark.createDataFrame([("a", None, None)], "id string, name string, alt int")
    assert rows(upsert_dimension(target, source, "id")) == [("a", None, None), ("b", "keep", 2)]


def test_partitioned_upsert_rewrites_only_touched_months(spark, scratch):
    from pyspark.sql import functions as F

    wh = Warehouse(spark, scratch)
    ddl = "fecha date, k string, v int, loaded_at timestamp"
    target = spark.createDataFrame([(dt.date(2024, 1, 5), "a", 1, T0), (dt.date(2024, 2, 5), "a", 1, T0)], ddl)
    wh.overwrite(target, "fact", period_from=F.col("fecha"))
    source = spark.createDataFrame([(dt.date(2024, 2, 5), "a", 9, T1), (dt.date(2024, 2, 6), "b", 2, T1)], ddl)
    out = rows(wh.upsert(source, "fact", ["fecha", "k"], ["loaded_at"], period_from=F.col("fecha")))
    assert out == [(dt.date(2024, 1, 5), "a", 1, T0), (dt.date(2024, 2, 5), "a", 9, T0),
                         (dt.date(2024, 2, 6), "b", 2, T1)]
    again = wh.upsert(source, "fact", ["fecha", "k"], ["loaded_at"], period_from=F.col("fecha"))
    assert rows(again) == out
