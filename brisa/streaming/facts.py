"""Streams that maintain the weather fact, the national daily weather, and
the generation fact and technology dimension."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType, StructField, StructType

from brisa.functions.text import path_day
from brisa.operators import bronze, gold, silver
from brisa.schemas import (
    DIM_TECHNOLOGY_COLUMNS,
    FACT_GENERATION_COLUMNS,
    FACT_WEATHER_COLUMNS,
    PERIOD,
    WEATHER_RECORD,
)
from brisa.session import dealt
from brisa.sinks.tables import DAY, Warehouse

# Rows of a landing folder carry the day of the file they came in.
FILE_DAY = StructField("file_day", DateType())
WEATHER_LANDING = StructType([StructField("source_file", StringType()), *WEATHER_RECORD.fields, FILE_DAY])


def _now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc)


def keep_latest(existing: DataFrame | None, candidates: DataFrame, keys: list[str], order: list[Column],
                first_seen: str = "loaded_at", dealt_by: list[str] | None = None) -> DataFrame:
    """One row per key from the stored and the newly arrived rows: the first
    by ``order``, carrying the earliest ``first_seen`` of the key. Rows are dealt
    to tasks by ``dealt_by``, some of the keys, when given."""
    rows = candidates if existing is None else existing.unionByName(candidates)
    if dealt_by:
        rows = dealt(rows, *dealt_by)
    by_key = Window.partitionBy(*keys).orderBy(*order)
    whole = by_key.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    ranked = rows.withColumns({"_first": F.min(first_seen).over(whole), "_r": F.row_number().over(by_key)})
    return ranked.where(F.col("_r") == 1).withColumn(first_seen, F.col("_first")).drop("_first", "_r")


def merge_latest(wh: Warehouse, table: str, candidates: DataFrame, keys: list[str], order: list[Column],
                 date_column: str = "fecha") -> None:
    """Merge newly arrived rows, any number of a key, into a partitioned table.
    Only the periods they touch are rewritten (a few values per micro-batch), and
    each row is shuffled once, with the stored rows of its day."""
    def combine(stored: DataFrame | None, new: DataFrame) -> DataFrame:
        stored = None if stored is None else stored.select(*new.columns)
        return keep_latest(stored, new, [PERIOD, DAY, *keys], order, dealt_by=[PERIOD, DAY])

    wh.merge(candidates, table, F.col(date_column), combine)


def append_batch(wh: Warehouse, df: DataFrame, table: str, batch_id: int) -> None:
    """Add a batch to a plain Parquet table with a folder per batch. A replayed
    batch replaces its own folder, and a batch costs the same however many
    there have been."""
    (df.withColumn("batch", F.lit(batch_id)).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .option("compression", "zstd").partitionBy("batch").parquet(wh.path(table)))


def read_batches(wh: Warehouse, table: str) -> DataFrame:
    """All rows that batches have added to a table."""
    return wh.spark.read.parquet(wh.path(table)).drop("batch")


def _weather_order() -> list[Column]:
    values = [c for c in FACT_WEATHER_COLUMNS if c not in ("fecha", "estacion_id", "source_file", "loaded_at")]
    return [F.col("file_day").desc_nulls_last(), F.col("source_file").desc_nulls_last()] + [
        F.col(c).desc_nulls_last() for c in values]


def apply_weather_batch(wh: Warehouse, batch: DataFrame, batch_id: int) -> DataFrame:
    """Append a batch to bronze and quarantine, and merge its winners into
    the weather fact. Returns the batch's (fecha) days."""
    loaded_at = _now()
    batch = batch.persist()
    append_batch(wh, bronze.flatten_weather(batch, loaded_at), "bronze_weather_stream", batch_id)
    append_batch(wh, silver.quarantine_weather(batch), "quarantine_weather_stream", batch_id)
    rows = silver.weather_rows(batch).withColumn("loaded_at", F.lit(loaded_at).cast("timestamp"))
    merge_latest(wh, "fact_weather", rows.select(*FACT_WEATHER_COLUMNS, "file_day"), ["fecha", "estacion_id"], _weather_order())
    days = rows.select("fecha").distinct()
    batch.unpersist()
    return days


def _with_file_day_dropped(wh: Warehouse, table: str) -> DataFrame | None:
    df = wh.read(table)
    return None if df is None else df.drop("file_day")


def stream_weather_fact(spark: SparkSession, landing_dir: str, wh: Warehouse, checkpoint: str,
                        files_per_batch: int = 31, daily: bool = False) -> DataFrame:
    """Keep the weather fact (and, with ``daily``, the national daily
    weather) current from weather record files arriving in ``landing_dir``.
    Runs until the files present have been processed; a later call resumes
    from the checkpoint."""

    def apply(batch: DataFrame, batch_id: int) -> None:
        days = apply_weather_batch(wh, batch, batch_id)
        if daily:
            refresh_daily_weather(wh, days)

    source = (spark.readStream.schema(WEATHER_LANDING).option("maxFilesPerTrigger", files_per_batch)
              .parquet(landing_dir))
    query = (source.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return _with_file_day_dropped(wh, "fact_weather").select(*FACT_WEATHER_COLUMNS)


def refresh_daily_weather(wh: Warehouse, days: DataFrame) -> None:
    """Recompute the daily means of the given days from the stored fact, so
    a revision replaces its station's contribution instead of adding to it."""
    fact = wh.read("fact_weather", wh.touched(days, "fact_weather", F.col("fecha")))
    rows = fact.join(days, "fecha", "left_semi").drop("file_day")
    wh.upsert(gold.daily_weather(rows), "daily_weather", ["fecha"], period_from=F.col("fecha"))


def stream_daily_weather(spark: SparkSession, landing_dir: str, wh: Warehouse, checkpoint: str,
                         files_per_batch: int = 31) -> DataFrame:
    """The national daily weather, updated whenever a late or revised record
    for a day arrives."""
    stream_weather_fact(spark, landing_dir, wh, checkpoint, files_per_batch, daily=True)
    return wh.read("daily_weather")


def _generation_order() -> list[Column]:
    return [F.col("file_day").desc_nulls_last(), F.col("source_file").desc_nulls_last(),
            F.col("generacion_mwh").desc_nulls_last(), F.col("porcentaje_grupo").desc_nulls_last()]


def _technology_order() -> list[Column]:
    return [F.col("file_day").desc_nulls_last(), F.col("source_file").desc_nulls_last(),
            F.col("tecnologia_nombre").asc_nulls_last(), F.col("grupo_energia_id").asc_nulls_last(),
            F.col("grupo_energia_nombre").asc_nulls_last()]


def apply_balance_batch(wh: Warehouse, batch: DataFrame, batch_id: int) -> None:
    """Append a batch of balance files to bronze and merge its winners into
    the generation fact and the technology dimension."""
    loaded_at = _now()
    batch = batch.persist()
    flat = bronze.flatten_balance(batch, loaded_at)
    append_batch(wh, flat, "bronze_balance_stream", batch_id)
    facts = (silver.fact_generation(flat).select(*FACT_GENERATION_COLUMNS)
             .withColumn("file_day", path_day("source_file")))
    merge_latest(wh, "fact_generation", facts, ["fecha", "tecnologia_id"], _generation_order())
    # The dimension keeps the lineage of the entry it took its attributes
    # from, so a later file can be told from an earlier one.
    entries = silver.leaf_technologies(bronze.balance_entries(batch).withColumn("file_day", path_day("source_file")))
    dims = silver.latest_per_key(
        entries.where(F.col("technology_id").isNotNull()), ["technology_id"],
        [F.col("file_day").desc_nulls_last(), F.col("source_file").desc_nulls_last(),
         F.col("technology_title").asc_nulls_last(), F.col("group_id").asc_nulls_last(),
         F.col("group_title").asc_nulls_last()])
    dim_rows = dims.select(
        F.col("technology_id").alias("tecnologia_id"), F.col("technology_title").alias("tecnologia_nombre"),
        F.col("group_id").alias("grupo_energia_id"), F.col("group_title").alias("grupo_energia_nombre"),
        (F.col("group_id") == "Renovable").alias("es_renovable"),
        (F.col("group_id") == "Almacenamiento").alias("es_almacenamiento"),
        "source_file", "file_day", F.lit(loaded_at).cast("timestamp").alias("loaded_at"))
    current = wh.read("dim_technology_stream")
    merged = keep_latest(current, dim_rows if current is None else dim_rows.select(*current.columns),
                         ["tecnologia_id"], _technology_order())
    wh.overwrite(merged, "dim_technology_stream")
    batch.unpersist()


def stream_balance_fact(spark: SparkSession, landing_dir: str, landing_schema: StructType, wh: Warehouse,
                        checkpoint: str, files_per_batch: int = 31) -> DataFrame:
    """Keep the generation fact and the technology dimension current from
    balance files arriving in ``landing_dir``."""
    source = (spark.readStream.schema(landing_schema).option("maxFilesPerTrigger", files_per_batch)
              .parquet(landing_dir))
    query = (source.writeStream.foreachBatch(lambda b, i: apply_balance_batch(wh, b, i))
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
    return _with_file_day_dropped(wh, "fact_generation").select(*FACT_GENERATION_COLUMNS)


def technology_dimension(wh: Warehouse) -> DataFrame:
    return wh.read("dim_technology_stream").select(*DIM_TECHNOLOGY_COLUMNS)
