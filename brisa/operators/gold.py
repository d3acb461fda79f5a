"""Gold: the daily energy-and-weather mart and what is read from it.

Both facts are reduced to one row per day before they meet, so the mart
join moves one row per day and side, whatever the size of the facts.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from brisa.functions.stats import pearson
from brisa.schemas import DIM_DATE_COLUMNS, ENERGY_COLUMNS, MART_COLUMNS, WEATHER_DAY_COLUMNS

# Group ids and technology names that the energy sums match, exactly as the
# balance feed writes them (accents and code points included).
RENEWABLE = "Renovable"
NON_RENEWABLE = "No-Renovable"
STORAGE = "Almacenamiento"
EXCHANGES = "Demanda"
WIND = "Eólica"
SOLAR_PV = "Solar fotovoltaica"


def enrich_generation(fact: DataFrame, dim: DataFrame) -> DataFrame:
    """Every fact row with its technology's name, group and flags; facts of
    an unknown technology keep NULL attributes.

    The dimension has one row per technology, so adaptive execution turns
    this into a broadcast join once it has measured the dimension's size.
    """
    return fact.join(dim, "tecnologia_id", "left").select(
        "fecha", "tecnologia_id", "generacion_mwh", "tecnologia_nombre", "grupo_energia_id",
        "grupo_energia_nombre", "es_renovable", "es_almacenamiento",
    )


def _sum_where(cond: Column, value: str = "generacion_mwh") -> Column:
    # 0 for rows that do not match, so the sum is 0 when nothing matches and
    # NULL only when every row matches and is NULL.
    return F.sum(F.when(cond, F.col(value)).otherwise(F.lit(0.0)))


def share(renewable: Column, pure: Column) -> Column:
    """Renewable share of pure generation, a 0-1 ratio; NULL when the divisor is 0 or NULL."""
    return F.when(pure != F.lit(0.0), renewable / pure)


def renewable_share(energy: DataFrame) -> DataFrame:
    """Adds ``porcentaje_renovable`` to daily energy sums."""
    return energy.withColumn("porcentaje_renovable",
                             share(F.col("generacion_renovable_mwh"), F.col("generacion_pura_mwh")))


def energy_sums() -> list[Column]:
    group = F.col("grupo_energia_id")
    name = F.col("tecnologia_nombre")
    return [
        _sum_where(group.isin(RENEWABLE, NON_RENEWABLE)).alias("generacion_pura_mwh"),
        _sum_where(group == F.lit(RENEWABLE)).alias("generacion_renovable_mwh"),
        _sum_where(group == F.lit(NON_RENEWABLE)).alias("generacion_no_renovable_mwh"),
        _sum_where(group == F.lit(STORAGE)).alias("saldo_almacenamiento_mwh"),
        _sum_where(group == F.lit(EXCHANGES)).alias("saldo_intercambios_mwh"),
        _sum_where(name == F.lit(WIND)).alias("generacion_eolica_mwh"),
        _sum_where(name == F.lit(SOLAR_PV)).alias("generacion_solar_fotovoltaica_mwh"),
    ]


def daily_energy(enriched: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Per day (and optional extra keys) the seven energy sums and the share."""
    keys = ["fecha", *(by or [])]
    return renewable_share(enriched.groupBy(*keys).agg(*energy_sums())).select(*keys, *ENERGY_COLUMNS)


def daily_weather(fact: DataFrame) -> DataFrame:
    """Per day the unweighted station means of seven measures (NULLs skipped)
    and the number of stations.

    The fact holds one row per (fecha, estacion_id) with a non-NULL id, so
    counting rows counts distinct stations without a second shuffle.
    """
    return fact.groupBy("fecha").agg(
        F.avg("temperatura_media_c").alias("temperatura_media_espana_c"),
        F.avg("temperatura_minima_c").alias("temperatura_minima_media_espana_c"),
        F.avg("temperatura_maxima_c").alias("temperatura_maxima_media_espana_c"),
        F.avg("precipitacion_mm").alias("precipitacion_media_mm"),
        F.avg("velocidad_media_viento").alias("velocidad_media_viento"),
        F.avg("racha_maxima_viento").alias("racha_maxima_media_viento"),
        F.avg("horas_sol").alias("horas_sol_media"),
        F.count(F.lit(1)).alias("num_estaciones"),
    ).select("fecha", *WEATHER_DAY_COLUMNS)


def daily_mart(energy: DataFrame, weather: DataFrame) -> DataFrame:
    """Each day's energy beside its national weather, for days in both."""
    return energy.join(weather, "fecha", "inner").select(*MART_COLUMNS)


def dim_date(mart: DataFrame) -> DataFrame:
    """Calendar rows for the mart's dates: yyyyMMdd key, parts, ISO week
    (paired with the calendar year), weekday with Sunday = 1, weekend flag."""
    d = F.col("fecha")
    return mart.select("fecha").distinct().select(
        (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int").alias("fecha_id"),
        d,
        F.year(d).alias("anio"),
        F.month(d).alias("mes"),
        F.dayofmonth(d).alias("dia"),
        F.quarter(d).alias("trimestre"),
        F.weekofyear(d).alias("semana_anio"),
        F.dayofweek(d).alias("dia_semana_num"),
        F.dayofweek(d).isin(1, 7).alias("es_fin_de_semana"),
    ).select(*DIM_DATE_COLUMNS)


def correlation_columns() -> list[Column]:
    return [
        pearson("generacion_eolica_mwh", "velocidad_media_viento").alias("corr_eolica_viento"),
        pearson("generacion_solar_fotovoltaica_mwh", "horas_sol_media").alias("corr_solar_sol"),
        pearson("generacion_pura_mwh", "temperatura_media_espana_c").alias("corr_generacion_temperatura"),
    ]


def weather_correlations(mart: DataFrame) -> DataFrame:
    """Wind output vs wind speed, solar vs sunshine, pure generation vs
    temperature, over all mart days."""
    return mart.agg(*correlation_columns())


def monthly_correlations(mart: DataFrame) -> DataFrame:
    """The three correlations within each calendar month of the mart."""
    return mart.groupBy(F.year("fecha").alias("anio"), F.month("fecha").alias("mes")).agg(
        F.count(F.lit(1)).alias("days"), *correlation_columns())


def share_range(mart: DataFrame) -> DataFrame:
    s = F.col("porcentaje_renovable")
    return mart.agg(F.min(s).alias("min_share"), F.max(s).alias("max_share"),
                    F.count_if(s.isNull()).alias("null_days"))


def mart_preview(mart: DataFrame, n: int = 50) -> DataFrame:
    """The first ``n`` mart days in date order, seven-column extract."""
    return mart.select(
        "fecha", "generacion_eolica_mwh", "velocidad_media_viento", "generacion_solar_fotovoltaica_mwh",
        "horas_sol_media", "generacion_pura_mwh", "temperatura_media_espana_c",
    ).orderBy("fecha").limit(n)


def renewable_share_extremes(mart: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` days with the highest and the ``n`` with the lowest share;
    ties go to the earlier day. Each side is a distributed top-k."""
    cols = ["fecha", "porcentaje_renovable", "generacion_eolica_mwh", "generacion_solar_fotovoltaica_mwh",
            "velocidad_media_viento", "horas_sol_media"]
    known = mart.where(F.col("porcentaje_renovable").isNotNull()).select(*cols)
    sides = []
    for side, order in (("high", F.col("porcentaje_renovable").desc()), ("low", F.col("porcentaje_renovable").asc())):
        top = known.orderBy(order, F.col("fecha").asc()).limit(n)
        ranked = top.select(
            F.lit(side).alias("side"),
            F.row_number().over(Window.orderBy(order, F.col("fecha").asc())).cast("int").alias("rank"),
            *cols,
        )
        sides.append(ranked)
    return sides[0].unionByName(sides[1])


def rolling_mart_averages(mart: DataFrame, days: int = 7) -> DataFrame:
    """Trailing calendar-window averages for each mart day.

    Each mart row is sent to the ``days`` window ends it belongs to and the
    windows are aggregated by their end day: a keyed shuffle, rather than a
    window function that would order all days in one task.
    """
    measures = {
        "renovable_7d_mwh": "generacion_renovable_mwh",
        "porcentaje_renovable_7d": "porcentaje_renovable",
        "viento_7d": "velocidad_media_viento",
        "sol_7d": "horas_sol_media",
        "temperatura_7d_c": "temperatura_media_espana_c",
    }
    spread = mart.select(
        F.explode(F.sequence(F.col("fecha"), F.date_add("fecha", days - 1))).alias("window_end"),
        *measures.values(),
    )
    windows = spread.groupBy("window_end").agg(
        F.count(F.lit(1)).cast("int").alias("days_in_window"),
        *[F.avg(src).alias(name) for name, src in measures.items()],
    )
    return mart.select("fecha").join(windows.withColumnRenamed("window_end", "fecha"), "fecha", "inner").select(
        "fecha", "days_in_window", *measures.keys())


def wind_output_regression(mart: DataFrame) -> DataFrame:
    """Least-squares line of wind output on wind speed per calendar quarter
    (years pooled), with R²; NULL when under two days or constant speed."""
    y, x = F.col("generacion_eolica_mwh"), F.col("velocidad_media_viento")
    pairs = mart.where(y.isNotNull() & x.isNotNull())
    sxx, sxy, syy = F.regr_sxx(y, x), F.regr_sxy(y, x), F.regr_syy(y, x)
    slope = F.try_divide(sxy, sxx)
    fit = pairs.groupBy(F.quarter("fecha").alias("trimestre")).agg(
        F.count(F.lit(1)).alias("n"),
        slope.alias("slope"),
        (F.avg(y) - slope * F.avg(x)).alias("intercept"),
        F.when(sxx > 0, F.when(syy > 0, F.try_divide(sxy * sxy, sxx * syy)).otherwise(F.lit(1.0))).alias("r2"),
    )
    return fit.select("trimestre", "n", "slope", "intercept", "r2")


__all__ = [
    "enrich_generation", "daily_energy", "daily_weather", "daily_mart", "dim_date", "weather_correlations",
    "monthly_correlations", "share_range", "mart_preview", "renewable_share_extremes",
    "rolling_mart_averages", "wind_output_regression", "ENERGY_COLUMNS",
]


def renewable_share_by_wind_band(mart: DataFrame, bands: int = 10) -> DataFrame:
    """Mart days grouped by national wind-speed band (deciles by default):
    days, mean wind speed, mean wind output and mean renewable share per
    band. Band edges come from one approximate-quantile aggregate; each day
    finds its band by counting the edges below it, so no window orders all
    days in one task."""
    wind = F.col("velocidad_media_viento")
    edges = mart.agg(F.percentile_approx(wind, [i / bands for i in range(1, bands)], 10000).alias("edges"))
    # The edges are one row, attached to every day by a broadcast join.
    banded = (mart.where(wind.isNotNull()).withColumn("_k", F.lit(1))
              .join(F.broadcast(edges.withColumn("_k", F.lit(1))), "_k")
              .withColumn("band", (F.size(F.filter("edges", lambda e: e < wind)) + 1).cast("int")))
    return banded.groupBy("band").agg(
        F.count(F.lit(1)).alias("days"),
        F.min(wind).alias("min_wind"), F.max(wind).alias("max_wind"), F.avg(wind).alias("mean_wind"),
        F.avg("generacion_eolica_mwh").alias("mean_wind_mwh"),
        F.avg("porcentaje_renovable").alias("mean_share"),
    )


def low_renewable_spells(mart: DataFrame) -> DataFrame:
    """Runs of consecutive days whose renewable share is below the mean of all
    days, with the renewable energy missing to that mean and their weather.

    The mart has one row per calendar day, a few thousand in a decade however
    large the facts are, so ordering its days in one task is safe.
    """
    share_of_day = F.col("porcentaje_renovable")
    days = mart.where(share_of_day.isNotNull()).withColumn("_mean", F.avg(share_of_day).over(Window.partitionBy()))
    low = days.where(share_of_day < F.col("_mean")).withColumn(
        "_run", F.date_sub("fecha", F.row_number().over(Window.orderBy("fecha"))))
    missing = F.col("_mean") * F.col("generacion_pura_mwh") - F.col("generacion_renovable_mwh")
    return low.groupBy("_run").agg(
        F.min("fecha").alias("first_day"), F.max("fecha").alias("last_day"), F.count(F.lit(1)).cast("int").alias("days"),
        F.avg(share_of_day).alias("porcentaje_renovable_medio"), F.sum(missing).alias("shortfall_mwh"),
        F.avg("temperatura_media_espana_c").alias("temperatura_media_c"),
        F.avg("velocidad_media_viento").alias("velocidad_media_viento"),
        F.avg("horas_sol_media").alias("horas_sol_media"),
    ).drop("_run")


def renewable_weather_effects(mart: DataFrame) -> DataFrame:
    """Least-squares effect of temperature, wind and sunshine on renewable
    output, each with the other two held fixed.

    One aggregation gives the variances and covariances; the three equations
    are solved from these. ``r2_lost`` is what the fit loses without a measure.
    """
    output = "generacion_renovable_mwh"
    measures = ["temperatura_media_espana_c", "velocidad_media_viento", "horas_sol_media"]
    names = [*measures, output]
    pairs = [(a, b) for i, a in enumerate(names) for b in names[i:]]
    row = mart.dropna(subset=names).agg(
        F.count(F.lit(1)).alias("n"), *[F.avg(c).alias(c) for c in names],
        *[F.covar_pop(a, b).alias(f"{a}*{b}") for a, b in pairs]).first()
    schema = "measure string, coefficient double, relative_effect double, r2_lost double, r2 double, n bigint"
    nothing = mart.sparkSession.createDataFrame([(m, None, None, None, None, row["n"]) for m in measures], schema)
    if row["n"] <= len(measures):
        return nothing
    deviation = np.sqrt([max(row[f"{c}*{c}"], 0.0) for c in names])
    # Rounding leaves a constant column a deviation of this order.
    if any(deviation <= 1e-12 * np.abs([row[c] for c in names])):
        return nothing
    correlation = np.eye(len(names))
    for a, b in pairs:
        i, j = names.index(a), names.index(b)
        if i != j:
            correlation[i, j] = correlation[j, i] = row[f"{a}*{b}"] / (deviation[i] * deviation[j])
    among, with_output = correlation[:-1, :-1], correlation[:-1, -1]
    if np.linalg.eigvalsh(among)[0] < 1e-10:
        return nothing
    inverse = np.linalg.inv(among)
    effect = inverse @ with_output
    coefficient = effect * deviation[-1] / deviation[:-1]
    lost = effect ** 2 / np.diag(inverse)
    r2 = float(effect @ with_output)
    return mart.sparkSession.createDataFrame(
        [(m, float(coefficient[i]), float(effect[i]), float(lost[i]), r2, row["n"]) for i, m in enumerate(measures)], schema)


GROWTH_OUTPUTS = ["generacion_eolica_mwh", "generacion_solar_fotovoltaica_mwh", "generacion_renovable_mwh"]
GROWTH_MEASURES = ["temperatura_media_espana_c", "velocidad_media_viento", "horas_sol_media"]


def _weather_fit(days: DataFrame) -> dict[str, list[float]]:
    """Per output the least-squares effect of each weather measure, from one
    small row of variances per output. An output that is constant, or whose
    measures do not tell their effects apart, is left out."""
    names = [*GROWTH_MEASURES, "value"]
    pairs = [(a, b) for i, a in enumerate(names) for b in names[i:]]
    rows = days.groupBy("output").agg(*[F.avg(c).alias(c) for c in names],
                                      *[F.covar_pop(a, b).alias(f"{a}*{b}") for a, b in pairs]).collect()
    fits = {}
    for row in rows:
        size = np.sqrt([max(row[f"{c}*{c}"], 0.0) for c in names])
        # Rounding leaves a constant column a deviation of this order.
        if any(size <= 1e-12 * np.abs([row[c] for c in names])):
            continue
        together = np.array([[row[f"{a}*{b}" if (a, b) in pairs else f"{b}*{a}"] for b in names] for a in names])
        together /= np.outer(size, size)
        if np.linalg.eigvalsh(together[:-1, :-1])[0] >= 1e-10:
            fits[row["output"]] = (np.linalg.solve(together[:-1, :-1], together[:-1, -1]) * size[-1] / size[:-1]).tolist()
    return fits


def weather_adjusted_growth(mart: DataFrame, base_year: int, year: int) -> DataFrame:
    """Per output and calendar month the change of its mean daily value between
    two years, and how much of it the weather explains.

    A fit over the base year gives the output that a day's weather lets expect.
    It is linear, so the expected change is that of the month's mean weather.
    ``mart`` is read twice and best given as a stored table.
    """
    long = mart.where(F.year("fecha").isin(base_year, year)).select(
        F.month("fecha").alias("mes"), (F.year("fecha") == year).alias("later"), *GROWTH_MEASURES,
        F.explode(F.array(*[F.struct(F.lit(o).alias("output"), F.col(o).alias("value")) for o in GROWTH_OUTPUTS])).alias("o"),
    ).select("mes", "later", *GROWTH_MEASURES, "o.*").dropna(subset=[*GROWTH_MEASURES, "value"])
    fits = _weather_fit(long.where(~F.col("later")))
    mean = lambda c, later: F.avg(F.when(F.col("later") == later, F.col(c)))
    months = long.groupBy("output", "mes").agg(
        F.count_if(~F.col("later")).alias("base_days"), F.count_if("later").alias("days"),
        mean("value", False).alias("base_mwh"), mean("value", True).alias("actual_mwh"),
        *[(mean(m, True) - mean(m, False)).alias(m) for m in GROWTH_MEASURES]).where("base_days > 0 AND days > 0")
    expected = F.lit(None).cast("double")
    for output, effects in fits.items():
        change = sum((F.col(m) * e for m, e in zip(GROWTH_MEASURES, effects)), F.lit(0.0))
        expected = F.when(F.col("output") == output, change).otherwise(expected)
    change = F.col("actual_mwh") - F.col("base_mwh")
    return months.withColumn("weather_mwh", expected).select(
        "output", "mes", "base_days", "days", "base_mwh", "actual_mwh", change.alias("change_mwh"), "weather_mwh",
        (change - F.col("weather_mwh")).alias("other_mwh"))


def renewable_share_calendar_profile(mart: DataFrame) -> DataFrame:
    """Seasonal profile of the mart: per calendar month and weekday (Sunday
    = 1), the days, mean renewable share, mean wind and solar output and
    mean temperature."""
    return mart.groupBy(F.month("fecha").alias("mes"), F.dayofweek("fecha").alias("dia_semana_num")).agg(
        F.count(F.lit(1)).alias("days"),
        F.avg("porcentaje_renovable").alias("mean_share"),
        F.avg("generacion_eolica_mwh").alias("mean_wind_mwh"),
        F.avg("generacion_solar_fotovoltaica_mwh").alias("mean_solar_mwh"),
        F.avg("temperatura_media_espana_c").alias("mean_temperature_c"),
    )
