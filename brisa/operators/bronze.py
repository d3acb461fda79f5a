"""Bronze: raw documents flattened into rows, every value kept as written."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brisa.schemas import BRONZE_BALANCE_COLUMNS, BRONZE_WEATHER_COLUMNS, WEATHER_FIELDS


def load_time(loaded_at: dt.datetime | None) -> Column:
    """One timestamp for a whole run: the given one, else the query's start."""
    if loaded_at is None:
        return F.current_timestamp()
    return F.lit(loaded_at).cast("timestamp")


def balance_entries(docs: DataFrame, with_measurements: bool = False) -> DataFrame:
    """One row per technology entry of each balance file (groups and entries
    unnested), with the enclosing group and the file's lineage. The
    measurement arrays are carried only on request, so a reader of entries
    alone does not scan them."""
    groups = docs.select("source_file", "data", F.explode("included").alias("g"))
    return groups.select(
        "source_file",
        "data",
        F.col("g.id").alias("group_id"),
        F.col("g.type").alias("group_type"),
        F.col("g.attributes.title").alias("group_title"),
        F.explode("g.attributes.content").alias("e"),
    ).select(
        "source_file",
        "data",
        "group_id",
        "group_type",
        "group_title",
        F.col("e.id").alias("technology_id"),
        F.col("e.type").alias("technology_type"),
        F.col("e.groupId").alias("technology_group_id"),
        F.col("e.attributes.title").alias("technology_title"),
        F.col("e.attributes.composite").alias("is_composite"),
        F.col("e.attributes.total").alias("total"),
        F.col("e.attributes").getField("total-percentage").alias("total_percentage"),
        *([F.col("e.attributes.values").alias("measurements")] if with_measurements else []),
    )


def flatten_balance(docs: DataFrame, loaded_at: dt.datetime | None = None) -> DataFrame:
    """One bronze row per group, technology and measurement of every file.

    Empty or NULL arrays at any level give no rows for that branch; subtotal
    entries are kept. ``docs`` needs ``source_file``, ``data`` and
    ``included`` as the balance JSON reader yields them.
    """
    rows = balance_entries(docs, with_measurements=True).select("*", F.explode("measurements").alias("m"))
    return rows.select(
        "source_file",
        F.col("data.type").alias("dataset_type"),
        F.col("data.id").alias("dataset_id"),
        F.col("data.attributes.title").alias("dataset_title"),
        F.col("data.attributes").getField("last-update").alias("dataset_last_update"),
        "group_id",
        "group_type",
        "group_title",
        "technology_id",
        "technology_type",
        "technology_group_id",
        "technology_title",
        "is_composite",
        "total",
        "total_percentage",
        F.col("m.datetime").alias("datetime"),
        F.col("m.value").alias("value"),
        F.col("m.percentage").alias("percentage"),
        load_time(loaded_at).alias("loaded_at"),
    ).select(*BRONZE_BALANCE_COLUMNS)


def flatten_weather(records: DataFrame, loaded_at: dt.datetime | None = None,
                    keep_extra: bool = False) -> DataFrame:
    """Weather bronze: one row per record, every field as delivered text.

    ``records`` is either flat records with ``source_file`` or documents
    with a ``data`` array of records. Fields a record lacks become NULL; with
    ``keep_extra`` any undeclared field is kept after the declared ones.
    """
    if "data" in records.columns and "fecha" not in records.columns:
        records = records.select("source_file", F.explode("data").alias("r")).select("source_file", "r.*")
    present = set(records.columns)
    fields = [F.col(f) if f in present else F.lit(None).cast("string").alias(f) for f in WEATHER_FIELDS]
    extra = [c for c in records.columns if c not in set(WEATHER_FIELDS) | {"source_file", "file_day", "loaded_at"}]
    cols = [F.col("source_file"), *fields]
    if keep_extra:
        cols += [F.col(c) for c in extra]
    out = records.select(*cols, load_time(loaded_at).alias("loaded_at"))
    return out if keep_extra else out.select(*BRONZE_WEATHER_COLUMNS)
