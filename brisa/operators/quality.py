"""Profiles and data checks of silver and the mart.

A check returns its violations as rows; the report gathers all of them in
one table. Every profile computes all its metrics in a single aggregation
so a table is scanned once.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Table names the checks and profiles report.
DIM_TECHNOLOGY = "dim_tecnologia_energia"
FACT_GENERATION = "fct_generacion_energia_diaria"
DIM_STATION = "dim_estacion_meteorologica"
FACT_WEATHER = "fct_climatologia_diaria"
MART = "mart_energia_clima_diario"

# Columns that must never be NULL, per table.
REQUIRED = [
    (DIM_TECHNOLOGY, "tecnologia_id"),
    (FACT_GENERATION, "fecha"),
    (FACT_GENERATION, "tecnologia_id"),
    (DIM_STATION, "estacion_id"),
    (FACT_WEATHER, "fecha"),
    (FACT_WEATHER, "estacion_id"),
    (MART, "fecha"),
    (MART, "generacion_pura_mwh"),
    (MART, "generacion_renovable_mwh"),
    (MART, "generacion_no_renovable_mwh"),
    (MART, "porcentaje_renovable"),
    (MART, "temperatura_media_espana_c"),
    (MART, "num_estaciones"),
]
# Columns whose non-NULL values must be unique.
UNIQUE = [(DIM_TECHNOLOGY, "tecnologia_id"), (DIM_STATION, "estacion_id"), (MART, "fecha")]

ADDITIVE_TOLERANCE = 0.001


def _long(table: str, pairs: list[tuple[str, Column]], value_name: str, agg_df: DataFrame) -> DataFrame:
    """Turn one wide aggregate row into (table_name, column_name, value) rows."""
    stacked = F.explode(F.array(*[
        F.struct(F.lit(name).alias("column_name"), F.col(alias).alias(value_name)) for name, alias in pairs
    ])).alias("x")
    return agg_df.select(F.lit(table).alias("table_name"), stacked).select("table_name", "x.*")


def null_counts(table: str, df: DataFrame, columns: list[str]) -> DataFrame:
    """(table_name, column_name, rows, nulls) for each column, one pass."""
    aggs = [F.count(F.lit(1)).alias("_rows")]
    aggs += [F.count_if(F.col(c).isNull()).alias(f"_n{i}") for i, c in enumerate(columns)]
    wide = df.agg(*aggs)
    stacked = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"_n{i}").alias("nulls")) for i, c in enumerate(columns)
    ])).alias("x")
    return wide.select(F.lit(table).alias("table_name"), F.col("_rows").alias("rows"), stacked).select(
        "table_name", "x.column_name", "rows", "x.nulls")


def null_profile(tables: list[tuple[str, DataFrame]]) -> DataFrame:
    """Rows, NULL count and NULL fraction for every column of each table."""
    parts = [null_counts(name, df, df.columns) for name, df in tables]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("null_ratio", F.try_divide(F.col("nulls").cast("double"), F.col("rows")))


def null_profile_by_month(fact_weather: DataFrame) -> DataFrame:
    """Rows and NULL counts of the main weather measures per month."""
    measures = {
        "tmed_nulls": "temperatura_media_c",
        "prec_nulls": "precipitacion_mm",
        "velmedia_nulls": "velocidad_media_viento",
        "racha_nulls": "racha_maxima_viento",
        "sol_nulls": "horas_sol",
    }
    return fact_weather.groupBy(F.year("fecha").alias("anio"), F.month("fecha").alias("mes")).agg(
        F.count(F.lit(1)).alias("rows"), *[F.count_if(F.col(c).isNull()).alias(n) for n, c in measures.items()])


def check_not_null(tables: dict[str, DataFrame]) -> DataFrame:
    """NULL count of every required column, zero included."""
    parts = []
    for table in dict.fromkeys(t for t, _ in REQUIRED):
        cols = [c for t, c in REQUIRED if t == table]
        parts.append(null_counts(table, tables[table], cols).drop("rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def check_unique_keys(tables: dict[str, DataFrame]) -> DataFrame:
    """Non-NULL key values that appear more than once, with their count."""
    parts = []
    for table, col in UNIQUE:
        df = tables[table]
        key = F.col(col)
        text = F.date_format(key, "yyyy-MM-dd") if dict(df.dtypes)[col] == "date" else key.cast("string")
        parts.append(df.where(key.isNotNull()).groupBy(text.alias("key_value")).count()
                     .where(F.col("count") > 1)
                     .select(F.lit(table).alias("table_name"), "key_value", "count"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _share_fails() -> Column:
    share = F.col("porcentaje_renovable")
    return share.isNull() | (share < 0) | (share > 1)


def _additive_gap() -> Column:
    return F.abs(F.col("generacion_pura_mwh") - F.col("generacion_renovable_mwh") - F.col("generacion_no_renovable_mwh"))


def check_share_range(mart: DataFrame) -> DataFrame:
    """Days whose share is NULL, below 0 or above 1."""
    return mart.where(_share_fails()).select("fecha", "porcentaje_renovable")


def check_additive(mart: DataFrame, tolerance: float = ADDITIVE_TOLERANCE) -> DataFrame:
    """Days where pure generation is not renewable plus non-renewable;
    a NULL on any side passes."""
    return mart.where(_additive_gap() > tolerance).select(
        "fecha", "generacion_pura_mwh", "generacion_renovable_mwh", "generacion_no_renovable_mwh")


def _failure_counts(table: str) -> dict[tuple[str, str], Column]:
    """(check, column) to the aggregate that counts its failures in a table."""
    counts = {("not_null", c): F.count_if(F.col(c).isNull()) for t, c in REQUIRED if t == table}
    counts |= {("unique", c): F.count(c) - F.count_distinct(c) for t, c in UNIQUE if t == table}
    if table == MART:
        counts["share_range", "porcentaje_renovable"] = F.count_if(_share_fails())
        counts["additive", "generacion_pura_mwh"] = F.count_if(_additive_gap() > ADDITIVE_TOLERANCE)
    return counts


def table_checks(table: str, df: DataFrame) -> DataFrame:
    """All checks of one table as (table_name, check_name, column_name,
    failures, passed), counted together in one scan."""
    counts = _failure_counts(table)
    wide = df.agg(*[count.alias(str(i)) for i, count in enumerate(counts.values())])
    checks = F.explode(F.array(*[
        F.struct(F.lit(check).alias("check_name"), F.lit(column).alias("column_name"), F.col(str(i)).alias("failures"))
        for i, (check, column) in enumerate(counts)])).alias("check")
    return wide.select(F.lit(table).alias("table_name"), checks).select(
        "table_name", "check.*", (F.col("check.failures") == 0).alias("passed"))


def quality_report(tables: dict[str, DataFrame]) -> DataFrame:
    """The checks of all given tables; silver and the mart have eighteen."""
    return reduce(DataFrame.unionByName, [table_checks(name, df) for name, df in tables.items()])


def date_coverage(tables: list[tuple[str, DataFrame]]) -> DataFrame:
    """Rows, distinct days, first and last day of each table."""
    parts = [df.agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("fecha").alias("days"),
        F.min("fecha").alias("first_day"), F.max("fecha").alias("last_day"),
    ).select(F.lit(name).alias("table_name"), "rows", "days", "first_day", "last_day") for name, df in tables]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def rows_per_file(bronze_balance: DataFrame) -> DataFrame:
    """Bronze rows per raw file and composite flag."""
    return bronze_balance.groupBy("source_file", "is_composite").agg(F.count(F.lit(1)).alias("rows"))


def file_size_histogram(bronze_balance: DataFrame, fact_weather: DataFrame) -> DataFrame:
    """How many balance files have n bronze rows, and how many weather days
    have n station rows."""
    files = bronze_balance.groupBy("source_file").agg(F.count(F.lit(1)).alias("n"))
    days = fact_weather.groupBy("fecha").agg(F.count(F.lit(1)).alias("n"))
    return (files.groupBy("n").agg(F.count(F.lit(1)).alias("groups"))
            .select(F.lit("balance_rows_per_file").alias("measure"), "n", "groups")
            .unionByName(days.groupBy("n").agg(F.count(F.lit(1)).alias("groups"))
                         .select(F.lit("weather_rows_per_day").alias("measure"), "n", "groups")))


def technology_catalogue(bronze_balance: DataFrame) -> DataFrame:
    """Distinct groups and technologies as written, with files and rows."""
    keys = ["group_id", "group_title", "technology_id", "technology_title", "is_composite"]
    return bronze_balance.groupBy(*keys).agg(
        F.count_distinct("source_file").alias("files"), F.count(F.lit(1)).alias("rows"))


def unexpected_file_sizes(docs: DataFrame, bronze_balance: DataFrame, feeds: DataFrame,
                          feed: tuple[str, str]) -> DataFrame:
    """Files whose bronze row count differs from the feed's expected count;
    files that flatten to nothing count 0 rows."""
    counts = bronze_balance.groupBy("source_file").agg(F.count(F.lit(1)).alias("rows"))
    expected = feeds.where((F.col("source") == feed[0]) & (F.col("dataset") == feed[1])).select(
        "source", "dataset", F.col("expected_rows_per_file").alias("expected"))
    files = docs.select("source_file", F.lit(feed[0]).alias("source"), F.lit(feed[1]).alias("dataset"))
    sized = (files.join(counts, "source_file", "left").join(expected, ["source", "dataset"])
             .select("source_file", F.coalesce("rows", F.lit(0)).alias("rows"), "expected"))
    return sized.where(F.col("rows") != F.col("expected")).select("source_file", "rows")


def orphan_keys(child: DataFrame, parent: DataFrame, key: str) -> DataFrame:
    """Distinct child keys with no parent row."""
    return child.select(key).distinct().join(parent.select(key), key, "left_anti")


# ---------------------------------------------------------------- generic listings and checks


def row_count(df: DataFrame) -> DataFrame:
    """Rows of a table, as a one-row DataFrame."""
    return df.agg(F.count(F.lit(1)).alias("rows"))


def ordered_report(df: DataFrame, columns: list[str], keys: list[str]) -> DataFrame:
    """A listing of ``columns`` in ascending order of ``keys``."""
    return df.select(*columns).orderBy(*keys)
