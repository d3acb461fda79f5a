"""Scheduled and catch-up runs built from the incremental jobs.

A run takes one ``run_date`` for both the download range and the Spark
windows. Landing and merging are idempotent, so any run can be repeated.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brisa.operators import lake, silver
from brisa.plans import gold as gold_plan
from brisa.plans import incremental, refresh
from brisa.plans.steps import side_by_side
from brisa.schemas import BALANCE, WEATHER
from brisa.sinks import raw as raw_sink
from brisa.sinks.tables import Warehouse
from brisa.sources import raw as raw_source


class BackfillFailed(RuntimeError):
    """Some days of a backfill could not be landed."""


@dataclass
class BackfillResult:
    summary: DataFrame
    days: DataFrame


def backfill_raw(wh: Warehouse, lake_root: str, feeds: DataFrame, inventory: DataFrame, validated: DataFrame,
                 start: dt.date, end: dt.date, feed: tuple[str, str] | None = None, overwrite: bool = False,
                 raise_on_failure: bool = True) -> BackfillResult:
    """Land every missing (scope, day) of [start, end] from the download log.

    A (scope, day) is skipped when its data file exists (unless
    ``overwrite``), loaded when a valid attempt exists (the last one is
    landed), failed otherwise. Failed days do not stop the others; the run
    fails at the end when any day failed.
    """
    lake.check_range(start, end)
    active = feeds.where("active").select("source", "dataset")
    if feed is not None:
        active = active.where((F.col("source") == feed[0]) & (F.col("dataset") == feed[1]))
    scopes = (validated.select("source", "dataset", "scope")
              .unionByName(inventory.select("source", "dataset", "scope"))
              .where(F.col("scope").isNotNull()).distinct()
              .join(active, ["source", "dataset"]))
    days = scopes.select("source", "dataset", "scope",
                         F.explode(F.sequence(F.lit(start), F.lit(end), F.expr("INTERVAL 1 DAY"))).alias("day"))
    present = inventory.select("source", "dataset", "scope", F.col("raw_date").alias("day"), F.lit(True).alias("_present"))
    selection = lake.landing_selection(validated).withColumnRenamed("requested_date", "day")
    status = (days.join(present, ["source", "dataset", "scope", "day"], "left")
              .join(selection, ["source", "dataset", "scope", "day"], "left")
              .withColumn("status", F.when(F.col("_present") & F.lit(not overwrite), F.lit("skipped"))
                          .when(F.col("document").isNotNull(), F.lit("loaded")).otherwise(F.lit("failed"))))
    status = wh.overwrite(status.drop("_present"), "backfill_days")
    to_land = status.where(F.col("status") == "loaded").withColumnRenamed("day", "requested_date")
    raw_sink.write_documents(to_land, lake_root, overwrite=True).count()
    wh.overwrite(lake.raw_manifest(to_land), "manifest")
    summary = status.groupBy("source", "dataset").agg(
        F.count_if(F.col("status") == "loaded").alias("loaded"),
        F.count_if(F.col("status") == "skipped").alias("skipped"),
        F.count_if(F.col("status") == "failed").alias("failed"),
    ).withColumn("failed_any", F.col("failed") > 0)
    summary = active.join(summary, ["source", "dataset"], "left").select(
        "source", "dataset", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                               for c in ("loaded", "skipped", "failed")],
        F.coalesce(F.col("failed_any"), F.lit(False)).alias("failed_any"))
    summary = wh.overwrite(summary, "backfill_summary")
    if raise_on_failure and summary.where("failed_any").limit(1).count():
        raise BackfillFailed("some days could not be landed; see the backfill_days table")
    return BackfillResult(summary, status)


def _windows(first: dt.date, last: dt.date, size: int) -> list[tuple[dt.date, dt.date]]:
    out = []
    start = first
    while start <= last:
        end = min(start + dt.timedelta(days=size - 1), last)
        out.append((start, end))
        start = end + dt.timedelta(days=1)
    return out


def _feed_settings(feeds: DataFrame) -> dict[tuple[str, str], dict]:
    # The feed table holds a handful of rows.
    return {(r["source"], r["dataset"]): r.asDict() for r in feeds.where("active").collect()}


def catch_up_incremental(wh: Warehouse, feeds: DataFrame, docs: DataFrame, records: DataFrame, today: dt.date,
                         loaded_at: dt.datetime | None = None, max_windows: int | None = None) -> DataFrame:
    """Bring silver up to date window after window, from each feed's
    bootstrap date to today minus its lag, in windows of at most its
    lookback days. Each finished window is recorded, so a stopped catch-up
    resumes the day after the last one; ``max_windows`` stops a feed after
    that many windows in this call. The two feeds advance side by side."""
    settings = _feed_settings(feeds)
    done = wh.read("catch_up_progress")
    resume_from: dict[tuple[str, str], dt.date] = {}
    if done is not None:
        # One small row per feed: its last finished window.
        for r in done.groupBy("source", "dataset").agg(F.max("window_end").alias("last")).collect():
            resume_from[(r["source"], r["dataset"])] = r["last"] + dt.timedelta(days=1)
    jobs = {BALANCE: (incremental.incremental_balance, docs), WEATHER: (incremental.incremental_weather, records)}

    def run_feed(feed: tuple[str, str]) -> None:
        cfg = settings.get(feed)
        first = resume_from.get(feed, cfg["bootstrap_date"] if cfg else None)
        if first is None:
            return
        job, data = jobs[feed]
        last = today - dt.timedelta(days=max(cfg["lag_days"], 0))
        windows = _windows(first, last, cfg["lookback_days"])[:max_windows]
        if not windows:
            return
        # The files are read once and kept by day, so a window reads its own only.
        ahead = silver.with_file_day(data).where(F.col("file_day").between(F.lit(first), F.lit(windows[-1][1])))
        kept = f"catch_up_input/{feed[1]}"
        wh.overwrite(ahead, kept, period_from=F.col("file_day"), arranged=True)
        for start, end in windows:
            job(wh, wh.read(kept, wh.periods_between(start, end)), start, end, loaded_at)
            progress = wh.spark.createDataFrame(
                [(feed[0], feed[1], start, end)], "source string, dataset string, window_start date, window_end date")
            # One part per finished window: a repeated window replaces its own.
            wh.put(progress, "catch_up_progress", f"{feed[0]}~{feed[1]}~{start.isoformat()}")

    side_by_side(*[lambda f=f: run_feed(f) for f in jobs if f in settings])
    return wh.read("fact_generation")


def daily_incremental_run(wh: Warehouse, lake_root: str, feeds: DataFrame, inventory: DataFrame,
                          validated: DataFrame, docs: DataFrame, records: DataFrame, run_date: dt.date,
                          loaded_at: dt.datetime | None = None) -> DataFrame:
    """The scheduled run: plan pending ranges, land new downloads, run both
    incremental jobs over their lookback windows, then test silver and publish
    the models, which SQL finds by name afterwards. A failed check fails the
    run. Returns one summary row per feed."""
    spark = wh.spark
    pending = lake.pending_ranges(feeds, lake.latest_raw_date(inventory, feeds), run_date)
    wanted = lake.landing_selection(validated).join(
        pending.where("has_work").select("source", "dataset", "start_date", "end_date"), ["source", "dataset"]
    ).where(F.col("requested_date").between(F.col("start_date"), F.col("end_date"))).drop("start_date", "end_date")
    wanted = wh.overwrite(wanted, "landed_downloads")
    raw_sink.write_documents(wanted, lake_root, overwrite=False).count()
    wh.overwrite(lake.raw_manifest(wanted), "manifest")
    landed = wanted.select("source", "dataset").groupBy("source", "dataset").agg(F.count(F.lit(1)).alias("landed_files"))

    new_docs = raw_source.read_raw(spark, lake_root, BALANCE) if _has_feed(wanted, BALANCE) else None
    new_records = raw_source.read_weather_records(spark, lake_root) if _has_feed(wanted, WEATHER) else None
    all_docs = docs if new_docs is None else docs.unionByName(new_docs.select(*docs.columns))
    all_records = records if new_records is None else records.unionByName(
        new_records.select(*records.columns), allowMissingColumns=True)
    windows = {(r["source"], r["dataset"]): (r["window_start"], r["window_end"])
               for r in lake.lookback_window(feeds, run_date).collect()}
    results = {}
    jobs = {BALANCE: (incremental.incremental_balance, all_docs), WEATHER: (incremental.incremental_weather, all_records)}

    def run(feed):
        job, data = jobs[feed]
        start, end = windows[feed]
        results[feed] = job(wh, data, start, end, loaded_at)

    side_by_side(*[lambda f=f: run(f) for f in jobs if f in windows])
    models = wh.overwrite(gold_plan.publish_models(wh), "published_models")
    summary = spark.createDataFrame([(f[0], f[1], *windows[f]) for f in results],
                                    "source string, dataset string, window_start date, window_end date")
    gaps = None
    for feed, res in results.items():
        g = res.missing_days.select(F.lit(feed[0]).alias("source"), F.lit(feed[1]).alias("dataset"), "day")
        gaps = g if gaps is None else gaps.unionByName(g)
    gap_counts = gaps.groupBy("source", "dataset").agg(F.count(F.lit(1)).alias("missing_days"))
    # One small row per model.
    mart_rows, failed_checks = models.agg(F.max(F.when(F.col("layer") == "gold", F.col("row_count"))),
                                          F.sum("failed_checks")).first()
    return (summary.join(pending.select("source", "dataset", "start_date", "end_date", "has_work"),
                         ["source", "dataset"], "left")
            .join(landed, ["source", "dataset"], "left").join(gap_counts, ["source", "dataset"], "left")
            .select("source", "dataset", F.col("start_date").alias("pending_start"),
                    F.col("end_date").alias("pending_end"),
                    F.coalesce("landed_files", F.lit(0)).cast("bigint").alias("landed_files"),
                    "window_start", "window_end",
                    F.coalesce("missing_days", F.lit(0)).cast("bigint").alias("missing_days"),
                    F.lit(mart_rows).cast("bigint").alias("mart_rows"),
                    F.lit(failed_checks).cast("bigint").alias("failed_checks")))


def _has_feed(selection: DataFrame, feed: tuple[str, str]) -> bool:
    return selection.where((F.col("source") == feed[0]) & (F.col("dataset") == feed[1])).limit(1).count() > 0


def differing_days(a: DataFrame, b: DataFrame) -> DataFrame:
    """The days whose rows are not the same in two tables of the same columns.

    Each side is reduced to a few checksums a day (the sums of two 64-bit hashes
    of every row, and the number of rows), so equal days are not shuffled."""
    # A hash passes over NULLs, so it is also told where they stand.
    values = [*a.columns, *[F.col(c).isNull() for c in a.columns]]
    signed = [df.select("fecha", F.lit(sign).cast("decimal(20,0)").alias("_n"), *[
        (F.xxhash64(F.lit(seed), *values).cast("decimal(20,0)") * sign).cast("decimal(20,0)").alias(f"_h{seed}")
        for seed in (1, 2)]) for df, sign in ((a, 1), (b.select(*a.columns), -1))]
    sums = signed[0].unionByName(signed[1]).groupBy("fecha").agg(*[F.sum(c).alias(c) for c in ("_n", "_h1", "_h2")])
    return sums.where("_n <> 0 OR _h1 <> 0 OR _h2 <> 0").select("fecha")


def compare_facts(a: DataFrame, b: DataFrame, table_name: str, id_col: str,
                  ignore: tuple[str, ...] = ("loaded_at", "source_file")) -> DataFrame:
    """Keys whose rows differ between two versions of a fact (other than in
    ``ignore``), or that exist on one side only. Every row of a fact has a date
    and an id. Only days that differ somewhere are compared row by row."""
    cols = [c for c in a.columns if c not in ignore and c not in ("fecha", id_col)]
    # One row per calendar day at most, however large the facts are.
    days = F.broadcast(differing_days(a.select("fecha", id_col, *cols), b.select("fecha", id_col, *cols)))
    left = a.join(days, "fecha", "left_semi").select("fecha", id_col, F.struct(*cols).alias("_a"))
    right = b.join(days, "fecha", "left_semi").select("fecha", id_col, F.struct(*cols).alias("_b"))
    joined = left.join(right, ["fecha", id_col], "full_outer")
    side = (F.when(F.col("_b").isNull(), F.lit("only_a")).when(F.col("_a").isNull(), F.lit("only_b"))
            .otherwise(F.lit("both")))
    differs = F.col("_a").isNull() | F.col("_b").isNull() | ~F.col("_a").eqNullSafe(F.col("_b"))
    return joined.where(differs).select(F.lit(table_name).alias("table_name"), "fecha",
                                        F.col(id_col).alias("id"), side.alias("side"))


def incremental_matches_full_refresh(wh_a: Warehouse, wh_b: Warehouse, feeds: DataFrame, docs: DataFrame,
                                     records: DataFrame, first_run: dt.date, last_run: dt.date) -> DataFrame:
    """Silver from a series of daily incremental runs (A) against silver from
    one full refresh of the same files (B), as a list of differing keys.

    A starts from a full refresh of the files before the first window."""
    settings = _feed_settings(feeds)
    jobs = {BALANCE: (incremental.incremental_balance, docs, refresh.full_refresh_balance),
            WEATHER: (incremental.incremental_weather, records, refresh.full_refresh_weather)}

    def run_feed(feed):
        job, data, full = jobs[feed]
        cfg = settings[feed]
        first_start, _ = incremental.default_window(first_run, cfg["lag_days"], cfg["lookback_days"])
        _, last_end = incremental.default_window(last_run, cfg["lag_days"], cfg["lookback_days"])
        full(wh_a, data.where(F.col("file_day") < F.lit(first_start)))
        day = first_run
        while day <= last_run:
            start, end = incremental.default_window(day, cfg["lag_days"], cfg["lookback_days"])
            job(wh_a, data, start, end)
            day += dt.timedelta(days=1)
        full(wh_b, data.where(F.col("file_day") <= F.lit(last_end)))

    side_by_side(*[lambda f=f: run_feed(f) for f in jobs if f in settings])
    return compare_facts(wh_a.read("fact_generation"), wh_b.read("fact_generation"),
                         "fct_generacion_energia_diaria", "tecnologia_id").unionByName(
        compare_facts(wh_a.read("fact_weather"), wh_b.read("fact_weather"), "fct_climatologia_diaria", "estacion_id"))


def _compare_tables(resumed: DataFrame, straight: DataFrame) -> DataFrame:
    """How many rows two tables have and how many only one has, repeats counted,
    from one grouping of both."""
    both = resumed.withColumn("_side", F.lit(1)).unionByName(straight.withColumn("_side", F.lit(-1)))
    equal = both.groupBy(*resumed.columns).agg(F.count_if(F.col("_side") > 0).alias("_a"), F.count_if(F.col("_side") < 0).alias("_b"))
    total = lambda n: F.coalesce(F.sum(n), F.lit(0)).cast("bigint")
    return equal.agg(total("_a").alias("rows_resumed"), total("_b").alias("rows_uninterrupted"),
                     total(F.greatest(F.col("_a") - F.col("_b"), F.lit(0))).alias("only_resumed"),
                     total(F.greatest(F.col("_b") - F.col("_a"), F.lit(0))).alias("only_uninterrupted"))


def restart_after_stop(wh_stopped: Warehouse, wh_straight: Warehouse, docs: DataFrame, records: DataFrame,
                       start: dt.date, end: dt.date, loaded_at: dt.datetime) -> DataFrame:
    """Stop an incremental run between its bronze and silver writes, resume
    it, and compare every table with an uninterrupted run of the same
    range (``loaded_at`` included). Both start from a full refresh of the
    files before ``start``. Returns one row per table with the rows only
    on either side; all zeros means the restart lost or doubled nothing."""
    for wh in (wh_stopped, wh_straight):
        refresh.full_refresh_balance(wh, docs.where(F.col("file_day") < F.lit(start)), loaded_at=loaded_at)
        refresh.full_refresh_weather(wh, records.where(F.col("file_day") < F.lit(start)), loaded_at=loaded_at)
    later = loaded_at + dt.timedelta(hours=1)
    incremental.incremental_balance(wh_stopped, docs, start, end, later, stop_after_bronze=True)
    incremental.incremental_weather(wh_stopped, records, start, end, later, stop_after_bronze=True)
    incremental.incremental_balance(wh_stopped, docs, start, end, later)
    incremental.incremental_weather(wh_stopped, records, start, end, later)
    incremental.incremental_balance(wh_straight, docs, start, end, later)
    incremental.incremental_weather(wh_straight, records, start, end, later)
    out = None
    for table in ("bronze_balance", "bronze_weather", "dim_technology", "fact_generation", "dim_station",
                  "fact_weather"):
        row = _compare_tables(wh_stopped.read(table), wh_straight.read(table)).select(F.lit(table).alias("table_name"), "*")
        out = row if out is None else out.unionByName(row)
    return out
