"""How published figures change as late and revised files come in."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from brisa.functions.text import iso_date, leading_date
from brisa.operators import bronze, gold, silver
from brisa.schemas import ENERGY_COLUMNS, WEATHER_DAY_COLUMNS

#: A day is published three days later, when the slower feed, the weather, has
#: it. Of the balance, two more days of files are there by then.
BALANCE_DAYS_AFTER = 2


def technology_versions(docs: DataFrame) -> DataFrame:
    """The technology dimension over time: a row per technology and change of
    its name or group, with the file days [first_day, next_day) it held."""
    names = {"technology_title": "tecnologia_nombre", "group_id": "grupo_energia_id", "group_title": "grupo_energia_nombre"}
    leaf = silver.with_file_day(silver.leaf_technologies(bronze.balance_entries(docs))).where(
        F.col("technology_id").isNotNull() & F.col("file_day").isNotNull())
    daily = silver.latest_per_key(leaf, ["technology_id", "file_day"], [
        F.col("source_file").desc_nulls_last(), *[F.col(c).asc_nulls_last() for c in names]])
    by_day = Window.partitionBy("technology_id").orderBy("file_day")
    now = F.struct(*[F.col(c).alias(n) for c, n in names.items()])
    changes = daily.select("technology_id", "file_day", now.alias("now"), F.lag(now).over(by_day).alias("before")).where(
        ~F.col("now").eqNullSafe(F.col("before")))
    return changes.select(F.col("technology_id").alias("tecnologia_id"), F.col("file_day").alias("first_day"),
                          F.lead("file_day").over(by_day).alias("next_day"), "now.*")


def first_mart(docs: DataFrame, records: DataFrame) -> DataFrame:
    """The daily mart with each day as its first run published it."""
    flat = silver.with_file_day(bronze.flatten_balance(docs))
    last_seen = F.date_add("fecha", BALANCE_DAYS_AFTER)
    fact = silver.fact_generation(flat.where(F.col("file_day") <= F.date_add(leading_date("datetime"), BALANCE_DAYS_AFTER)))
    versions = technology_versions(docs).withColumnRenamed("tecnologia_id", "_id")
    held = (F.col("first_day") <= last_seen) & (F.col("next_day").isNull() | (F.col("next_day") > last_seen))
    enriched = fact.join(versions, (F.col("tecnologia_id") == F.col("_id")) & held, "left")
    seen = silver.with_file_day(records)
    weather = silver.fact_weather(seen.where(F.col("file_day") <= iso_date("fecha")))
    return gold.daily_mart(gold.daily_energy(enriched), gold.daily_weather(weather))


def mart_revisions(docs: DataFrame, records: DataFrame, mart: DataFrame) -> DataFrame:
    """(fecha, column_name, first_value, final_value) for every figure of the
    mart; the first value is NULL where the first run could not give the day."""
    names = [*ENERGY_COLUMNS, *WEATHER_DAY_COLUMNS]
    first = first_mart(docs, records).select("fecha", F.struct(*names).alias("first"))
    values = F.explode(F.array(*[F.struct(
        F.lit(n).alias("column_name"), F.col(f"first.{n}").cast("double").alias("first_value"),
        F.col(n).cast("double").alias("final_value")) for n in names])).alias("v")
    return mart.join(first, "fecha", "left").select("fecha", values).select("fecha", "v.*")
