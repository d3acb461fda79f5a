import datetime as dt

import pytest
from pyspark.sql import functions as F

from brisa.functions.text import decimal_comma, file_scope, iso_date, leading_date, path_day, whole_number


def one_column(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_decimal_comma_cases(spark):
    values = ["8,4", "-0,5", "Ip", "ip", "", "1.234,5", None, " 3,0 ", "Acum", "n/d", "12"]
    assert one_column(spark, values, decimal_comma) == [8.4, -0.5, 0.0, None, None, None, None, 3.0, None, None, 12.0]


def test_whole_number_cases(spark):
    values = ["430", "430,0", "-", "", None, "87,5", "99.0", " 87", "-12"]
    assert one_column(spark, values, whole_number) == [430, None, None, None, None, None, None, 87, -12]


def test_iso_date_is_strict(spark):
    values = ["2024-01-05", "05/01/2024", "2024-02-30", "2024-1-5", None, "2024-02-29"]
    assert one_column(spark, values, iso_date) == [
        dt.date(2024, 1, 5), None, None, None, None, dt.date(2024, 2, 29)]


@pytest.mark.parametrize("zone", ["UTC", "Europe/Madrid", "America/New_York"])
def test_leading_date_ignores_offset(spark, zone):
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        got = one_column(spark, ["2024-01-01T00:00:00.000+01:00", "2024-07-11T00:00:00.000+02:00"], leading_date)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == [dt.date(2024, 1, 1), dt.date(2024, 7, 11)]


def test_path_day_and_scope(spark):
    paths = [
        "s3://b/ree/balance-electrico/year=2024/month=01/day=05/data-00700.json",
        "s3://b/ree/balance-electrico/year=2024/month=1/day=5/data-00700.json",
        "s3://b/ree/balance-electrico/year=2024/month=02/day=30/data.json",
    ]
    assert one_column(spark, paths, path_day) == [dt.date(2024, 1, 5), None, None]
    assert one_column(spark, paths, file_scope) == ["00700", "00700", None]
