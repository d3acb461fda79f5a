"""Reader of the raw JSON lake.

Layout: ``<root>/<source>/<dataset>/year=YYYY/month=MM/day=DD/<file>.json``
with one JSON document per file. The day folders are partition columns, so
a date-range filter prunes the listing to the days asked for, and a declared
schema spares the scan a pass of schema inference.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from brisa.functions.text import day_from_parts
from brisa.operators.lake import check_range, weather_elements
from brisa.schemas import BALANCE, BALANCE_DOC, WEATHER, WEATHER_DOC

_PARTS = [StructField("year", IntegerType()), StructField("month", IntegerType()), StructField("day", IntegerType())]


def read_raw(spark: SparkSession, lake_root: str, feed: tuple[str, str], start: dt.date | None = None,
             end: dt.date | None = None, schema: StructType | None = None) -> DataFrame:
    """The feed's documents, one row per file, stamped with ``source_file``
    and the path day as ``file_day``; only days in [start, end] when given.
    Manifests (``*.metadata.json``) are skipped."""
    if schema is None:
        schema = BALANCE_DOC if feed == BALANCE else WEATHER_DOC
    root = f"{lake_root.rstrip('/')}/{feed[0]}/{feed[1]}"
    df = (spark.read.schema(StructType(schema.fields + _PARTS))
          .option("multiLine", True).option("mode", "PERMISSIVE")
          .option("pathGlobFilter", "data*.json").json(root))
    day = day_from_parts("year", "month", "day")
    if start is not None or end is not None:
        start = start or dt.date.min
        end = end or dt.date.max
        check_range(start, end)
        df = df.where(day.between(F.lit(start), F.lit(end)))
    df = df.withColumn("source_file", F.col("_metadata.file_path"))
    df = df.where(~F.col("source_file").endswith(".metadata.json"))
    return df.withColumn("file_day", day)


def read_documents(spark: SparkSession, lake_root: str, feed: tuple[str, str], start: dt.date | None = None,
                   end: dt.date | None = None) -> DataFrame:
    """(source_file, file_day, document) of each landed file, its text as
    written; only days in [start, end] when given. Manifests are skipped."""
    files = (spark.read.schema(StructType([StructField("value", StringType()), *_PARTS])).option("wholetext", True)
             .option("pathGlobFilter", "data*.json").text(f"{lake_root.rstrip('/')}/{feed[0]}/{feed[1]}"))
    day = day_from_parts("year", "month", "day")
    if start is not None or end is not None:
        start, end = start or dt.date.min, end or dt.date.max
        check_range(start, end)
        files = files.where(day.between(F.lit(start), F.lit(end)))
    rows = files.select(F.col("_metadata.file_path").alias("source_file"), day.alias("file_day"),
                        F.col("value").alias("document"))
    return rows.where(~F.col("source_file").endswith(".metadata.json"))


def read_weather_records(spark: SparkSession, lake_root: str, start: dt.date | None = None,
                         end: dt.date | None = None) -> DataFrame:
    """Weather records of the landed files, one row per record, with
    ``source_file`` and ``file_day``."""
    return read_documents(spark, lake_root, WEATHER, start, end).select(
        "source_file", "file_day", F.explode(weather_elements(F.col("document"))).alias("r"),
    ).select("source_file", "r.*", "file_day")


def read_raw_day(spark: SparkSession, lake_root: str, feed: tuple[str, str], day: dt.date,
                 schema: StructType | None = None) -> DataFrame:
    """One day's documents of a feed."""
    return read_raw(spark, lake_root, feed, day, day, schema)


def read_raw_month(spark: SparkSession, lake_root: str, feed: tuple[str, str], year: int, month: int,
                   schema: StructType | None = None) -> DataFrame:
    """All days of one month; the month filter prunes the day folders."""
    df = read_raw(spark, lake_root, feed, schema=schema)
    return df.where((F.col("year") == year) & (F.col("month") == month))


def read_raw_history(spark: SparkSession, lake_root: str, feed: tuple[str, str],
                     schema: StructType | None = None) -> DataFrame:
    """Every day of a feed under one declared schema. Where there is none,
    ``structure.read_by_sample`` reads all days as one sample day is built."""
    return read_raw(spark, lake_root, feed, schema=schema)
