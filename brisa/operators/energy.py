"""Analyses of the generation fact."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from brisa.functions.text import file_scope, leading_date
from brisa.operators import gold, silver
from brisa.operators.bronze import balance_entries


def system_daily_energy(fact: DataFrame, dim: DataFrame) -> DataFrame:
    """The daily sums and share per electrical system, the system being the
    scope of the file that supplied each fact row."""
    rows = fact.join(dim, "tecnologia_id", "left").withColumn("system", file_scope("source_file"))
    return gold.daily_energy(rows, by=["system"])


def technology_mix_monthly(enriched: DataFrame) -> DataFrame:
    """Monthly energy per (group, technology name) and its share of the
    month's pure generation."""
    month = [F.year("fecha").alias("anio"), F.month("fecha").alias("mes")]
    mix = enriched.groupBy(*month, "grupo_energia_id", "tecnologia_nombre").agg(
        F.coalesce(F.sum("generacion_mwh"), F.lit(0.0)).alias("mwh"))
    pure = gold.daily_energy(enriched).groupBy(*month).agg(F.sum("generacion_pura_mwh").alias("_pure"))
    return mix.join(pure, ["anio", "mes"], "left").select(
        "anio", "mes", "grupo_energia_id", "tecnologia_nombre", "mwh",
        F.when(F.col("_pure") != 0, F.col("mwh") / F.col("_pure")).alias("share_of_pure"))


def system_generation(docs: DataFrame) -> DataFrame:
    """One row per day, electrical system and leaf technology, named as the
    system's newest file names it. Unlike in the fact, which holds one row per
    day and technology, no system takes another's place."""
    keys = ["system", "technology_id"]
    newest = [F.col("file_day").desc_nulls_last(), F.col("source_file").desc_nulls_last()]
    entries = silver.with_file_day(silver.leaf_technologies(balance_entries(docs, with_measurements=True))).where(
        F.col("technology_id").isNotNull()).withColumn("system", file_scope("source_file"))
    names = silver.latest_per_key(
        entries.select(*keys, "file_day", "source_file", "group_id", "technology_title"), keys,
        [*newest, F.col("group_id").desc_nulls_last(), F.col("technology_title").desc_nulls_last()],
    ).select(F.col("system").alias("_system"), F.col("technology_id").alias("_id"),
             F.col("technology_title").alias("tecnologia_nombre"), F.col("group_id").alias("grupo_energia_id"))
    values = entries.select(*keys, "file_day", "source_file", F.explode("measurements").alias("m")).select(
        *keys, "file_day", "source_file", leading_date("m.datetime").alias("fecha"), "m.value")
    one = silver.latest_per_key(values.where(F.col("fecha").isNotNull()), ["fecha", *keys],
                                [*newest, F.col("value").desc_nulls_last()])
    same = F.col("system").eqNullSafe(F.col("_system")) & (F.col("technology_id") == F.col("_id"))
    return one.join(names, same).select(
        "fecha", "system", F.col("technology_id").alias("tecnologia_id"), F.col("value").alias("generacion_mwh"),
        "tecnologia_nombre", "grupo_energia_id")


def technology_mix_by_system(generation: DataFrame) -> DataFrame:
    """Monthly energy per system and technology and its share of the system's
    pure generation that month. ``generation`` is ``system_generation``'s."""
    month = [F.year("fecha").alias("anio"), F.month("fecha").alias("mes")]
    mix = generation.groupBy(*month, "system", "tecnologia_id", "tecnologia_nombre", "grupo_energia_id").agg(
        F.coalesce(F.sum("generacion_mwh"), F.lit(0.0)).alias("mwh"))
    is_pure = F.col("grupo_energia_id").isin(gold.RENEWABLE, gold.NON_RENEWABLE)
    pure = F.sum(F.when(is_pure, F.col("mwh"))).over(Window.partitionBy("anio", "mes", "system"))
    return mix.withColumn("_pure", pure).select(
        "anio", "mes", "system", "tecnologia_id", "tecnologia_nombre", "grupo_energia_id", "mwh",
        gold.share(F.col("mwh"), F.col("_pure")).alias("share_of_pure"))


def system_summary(system_daily: DataFrame) -> DataFrame:
    """Per electrical system: days reported, total pure and renewable
    generation, the share of the totals and the mean of the daily shares."""
    return system_daily.groupBy("system").agg(
        F.count(F.lit(1)).alias("days"),
        F.sum("generacion_pura_mwh").alias("pure_mwh"),
        F.sum("generacion_renovable_mwh").alias("renewable_mwh"),
        F.avg("porcentaje_renovable").alias("mean_daily_share"),
    ).withColumn("share_of_totals", gold.share(F.col("renewable_mwh"), F.col("pure_mwh"))).select(
        "system", "days", "pure_mwh", "renewable_mwh", "share_of_totals", "mean_daily_share")


def subtotal_reconciliation(docs: DataFrame, tolerance: float = 0.001) -> DataFrame:
    """Groups whose published subtotal is not the sum of their technologies, per
    file and day: energy that the fact, which takes the technologies, lacks or
    misreads. ``silent_entries`` counts the entries that add nothing to the sum.

    Each entry is summed by day before it leaves its file's row, so that one
    exchange brings a group's few rows together.
    """
    day = lambda m: leading_date(m["datetime"])
    total = lambda values: F.when(F.size(values) > 0, F.aggregate(values, F.lit(0.0), lambda s, v: s + v))
    # A day without any value still counts as one of the group's days.
    by_day = F.transform(
        F.array_compact(F.array_distinct(F.transform("measurements", day))),
        lambda d: F.struct(d.alias("fecha"), total(F.transform(
            F.filter("measurements", lambda m: (day(m) == d) & m["value"].isNotNull()), lambda m: m["value"])).alias("mwh")))
    group = ["source_file", F.col("group_id").alias("grupo_energia_id")]
    is_total, is_leaf = (F.coalesce(F.col("is_composite") == flag, F.lit(False)) for flag in (True, False))
    entries = balance_entries(docs, with_measurements=True).select(*group, is_total.alias("total"), is_leaf.alias("leaf"), by_day.alias("days"))
    # The entry itself goes on as a row without a day, to be counted in its group.
    rows = entries.select("source_file", "grupo_energia_id", "total", "leaf", F.explode(F.concat(
        F.array(F.struct(F.lit(None).cast("date").alias("fecha"), F.lit(None).cast("double").alias("mwh"))),
        F.coalesce("days", F.array()))).alias("d")).select("*", "d.fecha", "d.mwh")
    per_day = rows.groupBy("source_file", "grupo_energia_id", "fecha").agg(
        F.sum(F.when(F.col("total"), F.col("mwh"))).alias("subtotal_mwh"),
        F.sum(F.when(F.col("leaf"), F.col("mwh"))).alias("technologies_mwh"),
        F.count(F.when(F.col("leaf"), F.col("mwh"))).alias("_adding"), F.count_if(~F.col("total")).alias("_entries"))
    all_entries = F.max(F.when(F.col("fecha").isNull(), F.col("_entries"))).over(Window.partitionBy("source_file", "grupo_energia_id"))
    gap = F.abs(F.col("subtotal_mwh") - F.col("technologies_mwh"))
    one_missing = F.col("subtotal_mwh").isNull() != F.col("technologies_mwh").isNull()
    return per_day.withColumn("silent_entries", all_entries - F.col("_adding")).where(
        F.col("fecha").isNotNull() & (one_missing | (gap > tolerance))).select(
        "source_file", "grupo_energia_id", "fecha", "subtotal_mwh", "technologies_mwh", "silent_entries")


def fill_generation_gaps(fact: DataFrame) -> DataFrame:
    """Each technology's days from its first to its last measured one, those
    without a value on the straight line between the measured days around them."""
    by_day = Window.partitionBy("tecnologia_id").orderBy("fecha")
    measured = fact.where(F.col("generacion_mwh").isNotNull()).select(
        "tecnologia_id", "fecha", "generacion_mwh", F.lead("fecha").over(by_day).alias("_next"),
        F.lead("generacion_mwh").over(by_day).alias("_after"))
    length = F.coalesce(F.datediff("_next", "fecha"), F.lit(1))
    days = measured.withColumn("_days", length).select("*", F.explode(F.sequence(F.lit(0), F.col("_days") - 1)).alias("_i"))
    between = F.col("generacion_mwh") + (F.col("_after") - F.col("generacion_mwh")) * F.col("_i") / F.col("_days")
    return days.select(
        F.date_add("fecha", F.col("_i")).alias("fecha"), "tecnologia_id",
        F.when(F.col("_i") == 0, F.col("generacion_mwh")).otherwise(between).alias("generacion_mwh"),
        F.when(F.col("_i") == 0, F.lit(0)).otherwise(F.col("_days") - 1).cast("int").alias("gap_days"))
