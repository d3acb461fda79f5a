"""Silver: typed facts and type-1 dimensions derived from bronze.

Where several files deliver the same key, the file with the latest path day
wins, then the greatest ``source_file`` in binary order; remaining ties are
broken on the other columns so that results never depend on input order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from brisa.functions.text import decimal_comma, iso_date, leading_date, path_day, whole_number
from brisa.operators.bronze import balance_entries
from brisa.schemas import (
    DIM_STATION_COLUMNS,
    DIM_TECHNOLOGY_COLUMNS,
    FACT_GENERATION_COLUMNS,
    FACT_WEATHER_COLUMNS,
    HUMIDITY,
    PERIOD,
    WEATHER_MEASURES,
)
from brisa.session import dealt

_RENEWABLE_GROUP = "Renovable"
_STORAGE_GROUP = "Almacenamiento"


def latest_per_key(df: DataFrame, keys: list[str], order: list[Column], dealt_by: list[str] | None = None) -> DataFrame:
    """Keep one whole row per key: the first by ``order``.

    ``row_number() == 1`` lets Spark cut each key's rows to one before the
    shuffle, for which every task sorts all its rows. That pays where keys
    repeat a lot. Where few do, give some of the keys as ``dealt_by``: rows are
    then dealt to tasks by them first, and sorted only there.
    """
    if dealt_by:
        df = dealt(df, *dealt_by)
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")


def with_file_day(df: DataFrame) -> DataFrame:
    if "file_day" in df.columns:
        return df
    return df.withColumn("file_day", path_day("source_file"))


def _newest_file_first() -> list[Column]:
    return [F.col("file_day").desc_nulls_last(), F.col("source_file").desc_nulls_last()]


def leaf_technologies(df: DataFrame) -> DataFrame:
    """Leaf entries only: subtotal rows would double count, and a NULL flag
    is not known to be a leaf."""
    return df.where(F.col("is_composite") == F.lit(False))


# ---------------------------------------------------------------- balance


def dim_technology(entries: DataFrame) -> DataFrame:
    """One row per leaf technology id, attributes from the newest file.

    ``entries`` are technology entries (see ``balance_entries``) or bronze
    rows; the group is the enclosing group, not the entry's ``groupId``.
    """
    leaf = leaf_technologies(with_file_day(entries)).where(F.col("technology_id").isNotNull())
    best = latest_per_key(
        leaf, ["technology_id"],
        _newest_file_first() + [F.col("technology_title").asc_nulls_last(), F.col("group_id").asc_nulls_last(),
                                F.col("group_title").asc_nulls_last()],
    )
    return best.select(
        F.col("technology_id").alias("tecnologia_id"),
        F.col("technology_title").alias("tecnologia_nombre"),
        F.col("group_id").alias("grupo_energia_id"),
        F.col("group_title").alias("grupo_energia_nombre"),
        (F.col("group_id") == F.lit(_RENEWABLE_GROUP)).alias("es_renovable"),
        (F.col("group_id") == F.lit(_STORAGE_GROUP)).alias("es_almacenamiento"),
    ).select(*DIM_TECHNOLOGY_COLUMNS)


def dim_technology_from_docs(docs: DataFrame) -> DataFrame:
    return dim_technology(balance_entries(docs))


def generation_rows(bronze: DataFrame) -> DataFrame:
    """Leaf bronze rows typed for the fact, with the date and file day."""
    return leaf_technologies(with_file_day(bronze)).select(
        leading_date("datetime").alias("fecha"),
        F.col("technology_id").alias("tecnologia_id"),
        F.col("value").cast("double").alias("generacion_mwh"),
        F.col("percentage").cast("double").alias("porcentaje_grupo"),
        "source_file",
        "file_day",
        "loaded_at",
    )


def fact_generation(bronze: DataFrame) -> DataFrame:
    """One row per (fecha, tecnologia_id) of leaf measurements.

    ``fecha`` is the calendar date written in ``datetime``, never shifted by
    its offset. Rows with no readable date or a NULL id are left out (see
    ``quarantine_balance``).
    """
    rows = generation_rows(bronze).where(F.col("fecha").isNotNull() & F.col("tecnologia_id").isNotNull())
    best = latest_per_key(
        rows, ["fecha", "tecnologia_id"],
        _newest_file_first() + [F.col("generacion_mwh").desc_nulls_last(),
                                F.col("porcentaje_grupo").desc_nulls_last()],
        dealt_by=["fecha", "tecnologia_id"],
    )
    return best.drop("file_day")


def quarantine_balance(bronze: DataFrame) -> DataFrame:
    """Leaf measurements that cannot enter the fact, with the reason."""
    rows = leaf_technologies(bronze)
    reason = (F.when(F.col("technology_id").isNull(), F.lit("no_technology"))
              .when(leading_date("datetime").isNull(), F.lit("bad_date")))
    return rows.withColumn("reason", reason).where(F.col("reason").isNotNull())


# ---------------------------------------------------------------- weather


def normalize_weather_measures(records: DataFrame) -> DataFrame:
    """Decimal-comma measures as doubles, table-wide (see ``decimal_comma``)."""
    measures = ["tmed", "tmin", "tmax", "prec", "velmedia", "racha", "sol", "presMax", "presMin"]
    return records.select("source_file", "fecha", "indicativo", *[decimal_comma(m).alias(m) for m in measures])


def weather_values() -> list[Column]:
    """The fact's measures of a raw record, typed. Of two records that one file
    has for a station-day the fact takes the greater, compared in this order."""
    measures = [decimal_comma(raw).alias(name) for raw, name in WEATHER_MEASURES.items()]
    humidity = [whole_number(raw).alias(name) for raw, name in HUMIDITY.items()]
    return [*measures[:6], F.col("dir").alias("direccion_viento"), *humidity, *measures[6:]]


def weather_typed(records: DataFrame) -> DataFrame:
    """Weather records typed for the fact, keeping the file day."""
    recs = with_file_day(records)
    lineage = [c for c in ("source_file", "file_day", "loaded_at") if c in recs.columns]
    return recs.select(iso_date("fecha").alias("fecha"), F.col("indicativo").alias("estacion_id"), *weather_values(), *lineage)


def weather_rows(records: DataFrame) -> DataFrame:
    """Typed weather records that can enter the fact, all of each station-day."""
    return weather_typed(records).where(F.col("fecha").isNotNull() & F.col("estacion_id").isNotNull())


def fact_weather(records: DataFrame, period: Column | None = None) -> DataFrame:
    """One row per (fecha, estacion_id): the record of the newest file.

    ``fecha`` must be written yyyy-MM-dd and ``indicativo`` must be present;
    other records are left out (see ``quarantine_weather``). Exact repeats
    collapse into one.

    ``period`` is what a table store cuts the fact by, derived from ``fecha``. It
    becomes a column, and each task's rows come in its order, so that the store
    need not sort or shuffle them again.
    """
    typed = weather_rows(records)
    value_cols = [c for c in typed.columns if c not in ("fecha", "estacion_id", "source_file", "file_day", "loaded_at")]
    keys = ["fecha", "estacion_id"]
    if period is not None:
        typed, keys = typed.withColumn(PERIOD, period), [PERIOD, *keys]
    best = latest_per_key(typed, keys, _newest_file_first() + [F.col(c).desc_nulls_last() for c in value_cols],
                          dealt_by=["fecha"] if period is not None else ["fecha", "estacion_id"])
    return best.drop("file_day")


def dim_station(records: DataFrame) -> DataFrame:
    """One row per station id (compared exactly), from its newest record."""
    recs = with_file_day(records).where(F.col("indicativo").isNotNull())
    best = latest_per_key(
        recs, ["indicativo"],
        _newest_file_first() + [F.col("fecha").desc_nulls_last(), F.col("nombre").asc_nulls_last(),
                                F.col("provincia").asc_nulls_last(), F.col("altitud").asc_nulls_last()],
    )
    return best.select(
        F.col("indicativo").alias("estacion_id"),
        F.col("nombre").alias("estacion_nombre"),
        "provincia",
        whole_number("altitud").alias("altitud_metros"),
    ).select(*DIM_STATION_COLUMNS)


def quarantine_weather(records: DataFrame) -> DataFrame:
    """Records that cannot enter the fact, with the first rule they fail:
    no station id, no valid yyyy-MM-dd date, or a date after the day of
    the file that delivered it."""
    recs = with_file_day(records)
    day = iso_date("fecha")
    reason = (F.when(F.col("indicativo").isNull(), F.lit("no_station"))
              .when(day.isNull(), F.lit("bad_date"))
              .when(day > F.col("file_day"), F.lit("outside_span")))
    return recs.select("source_file", "fecha", "indicativo", reason.alias("reason")).where(F.col("reason").isNotNull())


# ---------------------------------------------------------------- generic steps


def dedupe_by_key(df: DataFrame, keys: list[str], order: list[Column] | None = None) -> DataFrame:
    """One row per key: the first by ``order``, or any when none is given."""
    return df.dropDuplicates(keys) if order is None else latest_per_key(df, keys, order, dealt_by=keys)


# Column lists the staging views pin each silver table to.
STAGING_COLUMNS = {
    "dim_tecnologia_energia": DIM_TECHNOLOGY_COLUMNS,
    "fct_generacion_energia_diaria": FACT_GENERATION_COLUMNS,
    "dim_estacion_meteorologica": DIM_STATION_COLUMNS,
    "fct_climatologia_diaria": FACT_WEATHER_COLUMNS,
}


def staging_projection(df: DataFrame, table: str) -> DataFrame:
    """Pin a silver table to its staging column list; no renames or casts."""
    return df.select(*STAGING_COLUMNS[table])
