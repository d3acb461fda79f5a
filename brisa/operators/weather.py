"""Analyses of the weather fact and the raw weather records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from brisa.functions.text import decimal_comma, iso_date, whole_number
from brisa.operators.silver import latest_per_key, weather_values, with_file_day


def with_province(fact: DataFrame, dim_station: DataFrame) -> DataFrame:
    """Fact rows with their station's province (NULL when unknown)."""
    return fact.join(dim_station.select("estacion_id", "provincia"), "estacion_id", "left")


def province_daily_weather(fact: DataFrame, dim_station: DataFrame) -> DataFrame:
    """Daily means per province; a hot province is combined map-side by the
    partial aggregation, so its rows never meet in one task."""
    return with_province(fact, dim_station).groupBy("fecha", "provincia").agg(
        F.avg("temperatura_media_c").alias("temperatura_media_c"),
        F.avg("precipitacion_mm").alias("precipitacion_media_mm"),
        F.avg("velocidad_media_viento").alias("velocidad_media_viento"),
        F.avg("horas_sol").alias("horas_sol_media"),
        F.count(F.lit(1)).alias("num_estaciones"),
    )


def station_completeness(fact: DataFrame) -> DataFrame:
    """Per station: active span, days reported and measure presence."""
    present = {"tmed_ratio": "temperatura_media_c", "prec_ratio": "precipitacion_mm", "sol_ratio": "horas_sol"}
    agg = fact.groupBy("estacion_id").agg(
        F.min("fecha").alias("first_day"), F.max("fecha").alias("last_day"),
        F.count(F.lit(1)).alias("days_reported"),
        *[F.avg(F.col(c).isNotNull().cast("double")).alias(n) for n, c in present.items()],
    )
    span = (F.datediff("last_day", "first_day") + 1).cast("int")
    return agg.select(
        "estacion_id", "first_day", "last_day", span.alias("span_days"), "days_reported",
        (F.col("days_reported") / span).alias("completeness"), *present.keys())


def day_gaps(days: DataFrame, keys: list[str], day: str) -> DataFrame:
    """Maximal runs of missing days between each key's first and last day.

    ``days`` holds the present (key, day) pairs. Each day is compared with
    the previous present day of its key; a jump of more than one day is a
    gap. A key's days are ordered within its own partition only.
    """
    distinct = days.select(*keys, day).distinct()
    w = Window.partitionBy(*keys).orderBy(day)
    prev = distinct.withColumn("_prev", F.lag(day).over(w))
    gaps = prev.where(F.datediff(F.col(day), F.col("_prev")) > 1)
    return gaps.select(
        *keys,
        F.date_add("_prev", 1).alias("gap_start"),
        F.date_sub(day, 1).alias("gap_end"),
        (F.datediff(F.col(day), F.col("_prev")) - 1).cast("int").alias("days"),
    )


def station_gap_report(fact: DataFrame) -> DataFrame:
    return day_gaps(fact.select("estacion_id", "fecha"), ["estacion_id"], "fecha")


def late_record_audit(records: DataFrame) -> DataFrame:
    """Records per (record date, days until its file's day)."""
    recs = with_file_day(records).withColumn("fecha_day", iso_date("fecha")).where(F.col("fecha_day").isNotNull())
    delay = F.datediff("file_day", "fecha_day").cast("int")
    return recs.groupBy(F.col("fecha_day").alias("fecha"), delay.alias("delay_days")).agg(
        F.count(F.lit(1)).alias("records"), F.count_distinct("indicativo").alias("stations"))


REVISED_FIELDS = ["tmed", "tmin", "tmax", "prec", "velmedia", "racha", "sol", "hrMedia", "hrMin", "hrMax"]


def revision_diff(records: DataFrame) -> DataFrame:
    """First and winning text of each measure that changed between the
    earliest and the latest delivery of a station-day.

    The last version is the one that the weather fact holds. Of versions in one
    file the fact takes the greatest by value, so '9,5' comes before '10,2';
    versions of equal values are ordered by their texts.
    """
    recs = with_file_day(records).withColumn("fecha_day", iso_date("fecha")).where(
        F.col("fecha_day").isNotNull() & F.col("indicativo").isNotNull())
    # Dealt by key first, so that dropping repeats and grouping share the exchange.
    versions = recs.repartition("fecha_day", "indicativo").dropDuplicates()
    order = F.struct("file_day", "source_file", *weather_values(), *REVISED_FIELDS)
    payload = F.struct(*REVISED_FIELDS)
    per_key = versions.groupBy("fecha_day", "indicativo").agg(
        F.count(F.lit(1)).alias("versions"),
        F.min_by(payload, order).alias("first"),
        F.max_by(payload, order).alias("last"),
    ).where(F.col("versions") > 1)
    pairs = F.explode(F.array(*[
        F.struct(F.lit(f).alias("field"), F.col(f"first.{f}").alias("first_value"),
                 F.col(f"last.{f}").alias("last_value")) for f in REVISED_FIELDS
    ])).alias("p")
    return per_key.select(F.col("fecha_day").alias("fecha"), "indicativo", "versions", pairs).select(
        "fecha", "indicativo", "p.field", "p.first_value", "p.last_value", "versions",
    ).where(~F.col("first_value").eqNullSafe(F.col("last_value")))


def daily_temperature_extremes(fact: DataFrame, dim_station: DataFrame) -> DataFrame:
    """The hottest (greatest maximum) and coldest (smallest minimum) station
    of each day; ties go to the smallest station id."""
    kinds = []
    for kind, col, order in (("hottest", "temperatura_maxima_c", F.desc), ("coldest", "temperatura_minima_c", F.asc)):
        w = Window.partitionBy("fecha").orderBy(order(col), F.col("estacion_id").asc())
        best = (fact.where(F.col(col).isNotNull()).select("fecha", "estacion_id", col)
                .withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1))
        kinds.append(best.select("fecha", F.lit(kind).alias("kind"), "estacion_id", F.col(col).alias("temperatura_c")))
    both = kinds[0].unionByName(kinds[1])
    return with_province(both, dim_station).select("fecha", "kind", "estacion_id", "provincia", "temperatura_c")


# Weather fields checked for unreadable text: decimal-comma measures, then
# whole-number fields.
DECIMAL_FIELDS = ["tmed", "tmin", "tmax", "prec", "velmedia", "racha", "sol", "presMax", "presMin"]
WHOLE_FIELDS = ["hrMedia", "hrMin", "hrMax", "altitud"]


def unit_field_anomalies(spark: SparkSession, records: DataFrame) -> DataFrame:
    """Per field, non-NULL texts that do not read as the field's type."""
    checks = [(f, decimal_comma(f)) for f in DECIMAL_FIELDS] + [(f, whole_number(f)) for f in WHOLE_FIELDS]
    bad = F.filter(
        F.array(*[F.struct(F.lit(f).alias("field"), F.col(f).alias("text"),
                           (F.col(f).isNotNull() & parsed.isNull()).alias("bad")) for f, parsed in checks]),
        lambda x: x["bad"],
    )
    texts = records.select(F.explode(bad).alias("b")).groupBy("b.field", "b.text").agg(F.count(F.lit(1)).alias("n"))
    per_field = texts.groupBy("field").agg(
        F.sum("n").alias("bad_values"), F.count(F.lit(1)).alias("distinct_bad"), F.min("text").alias("example"))
    fields = spark.createDataFrame([(f,) for f, _ in checks], "field string")
    return fields.join(per_field, "field", "left").select(
        "field", F.coalesce("bad_values", F.lit(0)).cast("bigint").alias("bad_values"),
        F.coalesce("distinct_bad", F.lit(0)).cast("bigint").alias("distinct_bad"), "example")


def approx_stations_per_province_day(records: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct stations per (day, province) with a HyperLogLog
    sketch per group, merged map-side, plus the exact record count."""
    recs = records.withColumn("fecha_day", iso_date("fecha")).where(
        F.col("fecha_day").isNotNull() & F.col("indicativo").isNotNull())
    return recs.groupBy(F.col("fecha_day").alias("fecha"), "provincia").agg(
        F.approx_count_distinct("indicativo", rsd).alias("stations"), F.count(F.lit(1)).alias("records"))


def approx_temperature_quantiles(fact: DataFrame, dim_station: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of the daily mean temperature
    per (year, month, province), from mergeable quantile sketches."""
    rows = with_province(fact, dim_station).where(F.col("temperatura_media_c").isNotNull())
    q = F.percentile_approx("temperatura_media_c", [0.5, 0.9], accuracy)
    return rows.groupBy(F.year("fecha").alias("anio"), F.month("fecha").alias("mes"), "provincia").agg(
        F.count(F.lit(1)).alias("n"), q.alias("q")).select(
        "anio", "mes", "provincia", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))


def station_history(records: DataFrame) -> DataFrame:
    """The versions of each station's name, province and altitude, with the
    dates they held. An attribute missing on a day keeps its last known value;
    a value that returns after another starts a new version."""
    attributes = ["estacion_nombre", "provincia", "altitud_metros"]
    days = with_file_day(records).withColumn("fecha", iso_date("fecha")).where(
        F.col("fecha").isNotNull() & F.col("indicativo").isNotNull())
    one = latest_per_key(
        days.select("indicativo", "fecha", "file_day", "source_file", "nombre", "provincia", "altitud"),
        ["indicativo", "fecha"],
        [F.col(c).desc_nulls_last() for c in ("file_day", "source_file", "nombre", "provincia", "altitud")])
    by_day = Window.partitionBy("estacion_id").orderBy("fecha")
    known = one.select(F.col("indicativo").alias("estacion_id"), "fecha", F.col("nombre").alias("estacion_nombre"),
                       "provincia", whole_number("altitud").alias("altitud_metros")).withColumns(
        {a: F.last(a, ignorenulls=True).over(by_day) for a in attributes})
    now = F.struct(*attributes)
    marked = known.withColumn("_new", (~now.eqNullSafe(F.lag(now).over(by_day))).cast("int"))
    versions = marked.withColumn("_version", F.sum("_new").over(by_day)).groupBy(
        "estacion_id", "_version", *attributes).agg(F.min("fecha").alias("valid_from"), F.count(F.lit(1)).alias("days_reported"))
    following = F.lead("valid_from").over(Window.partitionBy("estacion_id").orderBy("valid_from"))
    return versions.withColumn("valid_to", F.date_sub(following, 1)).select(
        "estacion_id", "valid_from", "valid_to", F.col("valid_to").isNull().alias("is_current"), *attributes,
        "days_reported")


def main_spellings(fact: DataFrame) -> DataFrame:
    """(estacion_id, main_id, days_reported) of every station id, the main one
    being the most frequent of those that differ only in case or outer spaces."""
    spellings = fact.groupBy("estacion_id").agg(F.count(F.lit(1)).alias("days_reported")).withColumn(
        "_station", F.lower(F.trim("estacion_id")))
    main = spellings.groupBy("_station").agg(F.max(F.struct("days_reported", "estacion_id"))["estacion_id"].alias("main_id"))
    return spellings.join(main, "_station").select("estacion_id", "main_id", "days_reported")


def split_stations(fact: DataFrame) -> DataFrame:
    """Station ids that are another's spelling, with the days on which joining
    the two would fill a gap or clash."""
    others = main_spellings(fact).where(F.col("estacion_id") != F.col("main_id")).select("estacion_id", "main_id")
    # Only stations with a second spelling count, so the others' days stay out of the join.
    main_days = fact.select("fecha", F.col("estacion_id").alias("main_id"), F.lit(1).alias("_both")).join(
        others.select("main_id"), "main_id", "left_semi")
    return fact.select("fecha", "estacion_id").join(others, "estacion_id").join(
        main_days, ["fecha", "main_id"], "left").groupBy("estacion_id", "main_id").agg(
        F.count(F.lit(1)).alias("days_reported"), F.count_if(F.col("_both").isNull()).alias("gap_days"),
        F.count("_both").alias("clash_days"))


def fill_weather_gaps(fact: DataFrame, dim_station: DataFrame) -> DataFrame:
    """Each station's daily mean temperature from its first to its last measured
    day. A missing day takes the station's normal for the month plus that day's
    average departure from normal in its province, or in the country where no
    station of the province measured."""
    t = F.col("temperatura_media_c")
    own = fact.where(t.isNotNull()).select("fecha", "estacion_id", t).join(
        main_spellings(fact).drop("days_reported"), "estacion_id")
    measured = latest_per_key(own, ["main_id", "fecha"], [(F.col("estacion_id") == F.col("main_id")).desc(), t.desc()]).select(
        F.col("main_id").alias("estacion_id"), "fecha", t)
    place = dim_station.select("estacion_id", F.struct("provincia").alias("place"))
    month = Window.partitionBy("estacion_id", F.month("fecha"))
    known = (measured.withColumn("_normal", F.avg(t).over(month)).withColumn("_off", t - F.col("_normal"))
             .join(place, "estacion_id", "left"))
    normals = known.groupBy("estacion_id", F.month("fecha").alias("_month")).agg(F.first("_normal").alias("_normal"))
    # Sums and counts per province give the country's average too.
    local = known.groupBy("fecha", "place").agg(F.avg("_off").alias("_local"), F.sum("_off").alias("_sum"), F.count("_off").alias("_n"))
    national = local.groupBy("fecha").agg((F.sum("_sum") / F.sum("_n")).alias("_national"))

    following = F.lead("fecha").over(Window.partitionBy("estacion_id").orderBy("fecha"))
    gaps = known.select("estacion_id", "place", F.date_add("fecha", 1).alias("_first"), F.date_sub(following, 1).alias("_last")).where(
        F.col("_first") <= F.col("_last")).select("estacion_id", "place", F.explode(F.sequence("_first", "_last")).alias("fecha"))
    filled = (gaps.withColumn("_month", F.month("fecha")).join(normals, ["estacion_id", "_month"], "left")
              .join(local.select("fecha", "place", "_local"), ["fecha", "place"], "left").join(national, "fecha", "left"))
    off = F.coalesce("_local", "_national")
    method = (F.when(F.col("_normal").isNull() | off.isNull(), "none").when(F.col("_local").isNotNull(), "province")
              .otherwise("national"))
    return measured.select("fecha", "estacion_id", t, F.lit("measured").alias("method")).unionByName(
        filled.select("fecha", "estacion_id", (F.col("_normal") + off).alias("temperatura_media_c"), method.alias("method")))


# Thresholds of the reading checks: how many standard deviations from a
# station's own mean, or how far from its province's median that day, make
# a reading suspicious.
STATION_Z = 4.0
PROVINCE_MIN_GAP_C = 8.0
PROVINCE_MAD_FACTOR = 5.0


def station_reading_anomalies(fact: DataFrame, dim_station: DataFrame) -> DataFrame:
    """Station-days whose readings are implausible.

    Three kinds of check, each a distributed aggregate joined back to the
    rows: physically impossible values ('impossible'); a mean temperature
    far from the station's own history ('station_history', z-score over
    all its days); and a mean temperature far from the province's median
    that day ('province_neighbours', robust to the province's own spread
    through the median absolute deviation). Returns one row per flagged
    (fecha, estacion_id, check, detail) with the value and the value expected.
    """
    rows = with_province(fact, dim_station)
    t = F.col("temperatura_media_c")

    # Each broken rule gives a row with the value that breaks it.
    broken = F.array_compact(F.array(*[
        F.when(condition, F.struct(F.lit(detail).alias("detail"), F.col(value).cast("double").alias("value")))
        for detail, value, condition in [
            ("tmin_above_tmax", "temperatura_minima_c", F.col("temperatura_minima_c") > F.col("temperatura_maxima_c")),
            ("humidity_above_100", "humedad_media_pct", F.col("humedad_media_pct") > 100),
            ("humidity_below_0", "humedad_media_pct", F.col("humedad_media_pct") < 0),
            ("negative_precipitation", "precipitacion_mm", F.col("precipitacion_mm") < 0),
            ("negative_wind", "velocidad_media_viento", F.col("velocidad_media_viento") < 0),
            ("sunshine_above_24h", "horas_sol", F.col("horas_sol") > 24)]]))
    impossible = rows.select("fecha", "estacion_id", "provincia", F.explode(broken).alias("b")).select(
        "fecha", "estacion_id", "provincia", F.lit("impossible").alias("check"), "b.detail", "b.value",
        F.lit(None).cast("double").alias("expected"), F.lit(None).cast("double").alias("score"))

    history = rows.where(t.isNotNull()).groupBy("estacion_id").agg(
        F.avg(t).alias("_mean"), F.stddev_samp(t).alias("_std"), F.count(F.lit(1)).alias("_n"))
    z = (t - F.col("_mean")) / F.col("_std")
    own = rows.where(t.isNotNull()).join(history, "estacion_id").where(
        (F.col("_n") >= 30) & (F.col("_std") > 0) & (F.abs(z) > STATION_Z)).select(
        "fecha", "estacion_id", "provincia", F.lit("station_history").alias("check"),
        F.lit("temperatura_media_c").alias("detail"), t.alias("value"), F.col("_mean").alias("expected"),
        z.alias("score"))

    day = rows.where(t.isNotNull() & F.col("provincia").isNotNull())
    medians = day.groupBy("fecha", "provincia").agg(
        F.percentile_approx(t, 0.5, 10000).alias("_median"), F.count(F.lit(1)).alias("_stations"))
    spread = day.join(medians, ["fecha", "provincia"]).groupBy("fecha", "provincia").agg(
        F.percentile_approx(F.abs(t - F.col("_median")), 0.5, 10000).alias("_mad"))
    gap = F.abs(t - F.col("_median"))
    limit = F.greatest(F.lit(PROVINCE_MIN_GAP_C), F.col("_mad") * PROVINCE_MAD_FACTOR)
    neighbours = day.join(medians, ["fecha", "provincia"]).join(spread, ["fecha", "provincia"]).where(
        (F.col("_stations") >= 3) & (gap > limit)).select(
        "fecha", "estacion_id", "provincia", F.lit("province_neighbours").alias("check"),
        F.lit("temperatura_media_c").alias("detail"), t.alias("value"), F.col("_median").alias("expected"),
        (gap / limit).alias("score"))

    return impossible.unionByName(own).unionByName(neighbours)
