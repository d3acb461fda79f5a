"""Ready-made analyses over a folder of input tables.

Each function takes a Spark session and the folder that holds the lake
snapshot's tables (``feeds``, ``balance_docs``, ``weather_records``,
``downloads``, ``lake_objects`` as Parquet) and returns a lazy DataFrame.
Functions that run a job write their tables under a fresh folder in the
session's shared folder (``spark.checkpoint.dir``) and return what they read
back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brisa.functions.text import iso_date, leading_date, path_day
from brisa.operators import bronze, energy, forecast, gold, lake, merge, quality, revisions, silver, weather
from brisa.plans import gold as gold_plan
from brisa.plans import daily, incremental, refresh, retract
from brisa.plans.steps import side_by_side
from brisa.schemas import (BALANCE, BALANCE_BRONZE_KEY, BRONZE_BALANCE_COLUMNS, FACT_WEATHER_COLUMNS, WEATHER,
                           WEATHER_BRONZE_KEY, WEATHER_FIELDS)
from brisa.session import new_run_dir
from brisa.sinks import raw as raw_sink
from brisa.sinks.tables import Warehouse
from brisa.sources.listing import qualified
from brisa.sources.tables import InputTables


class Model:
    """The silver and gold DataFrames of one lake snapshot, built lazily."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.inputs = InputTables(spark, tables_dir)

    def bronze_balance(self) -> DataFrame:
        return bronze.flatten_balance(self.inputs.balance_docs())

    def bronze_weather(self) -> DataFrame:
        return bronze.flatten_weather(self.inputs.weather_records())

    def dim_technology(self) -> DataFrame:
        return silver.dim_technology_from_docs(self.inputs.balance_docs())

    def fact_generation(self) -> DataFrame:
        docs = self.inputs.balance_docs()
        return silver.fact_generation(bronze.flatten_balance(docs)).drop("loaded_at")

    def dim_station(self) -> DataFrame:
        return silver.dim_station(self.inputs.weather_records())

    def fact_weather(self) -> DataFrame:
        return silver.fact_weather(self.inputs.weather_records()).drop("loaded_at")

    def enriched(self) -> DataFrame:
        return gold.enrich_generation(self.fact_generation(), self.dim_technology())

    def daily_energy(self) -> DataFrame:
        return gold.daily_energy(self.enriched())

    def daily_weather(self) -> DataFrame:
        return gold.daily_weather(self.fact_weather())

    def mart(self) -> DataFrame:
        return gold.daily_mart(self.daily_energy(), self.daily_weather())


# ---------------------------------------------------------------- bronze and silver


def flatten_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze balance: one row per group, technology and measurement."""
    return Model(spark, tables_dir).bronze_balance()


def flatten_weather(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze weather: every record with its fields as delivered text."""
    return Model(spark, tables_dir).bronze_weather()


def normalize_weather_measures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decimal-comma weather measures as numbers, table-wide."""
    return silver.normalize_weather_measures(InputTables(spark, tables_dir).weather_records())


def dim_technology(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Technology dimension from every balance file."""
    return Model(spark, tables_dir).dim_technology()


def fact_generation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily generation fact from every balance file."""
    return Model(spark, tables_dir).fact_generation()


def dim_station(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Station dimension from every weather record."""
    return Model(spark, tables_dir).dim_station()


def fact_weather(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily weather fact from every weather record."""
    return Model(spark, tables_dir).fact_weather()


def quarantine_weather_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weather records that cannot enter the fact, with the first failed rule."""
    return silver.quarantine_weather(InputTables(spark, tables_dir).weather_records())


# ---------------------------------------------------------------- gold


def enrich_generation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every generation fact row with its technology's name, group and flags; unknown technologies keep NULLs."""
    return Model(spark, tables_dir).enriched()


def daily_energy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day: pure, renewable, non-renewable, storage, exchange, wind and solar sums and the renewable share."""
    return Model(spark, tables_dir).daily_energy()


def daily_weather(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day: unweighted station means of seven measures and the number of stations reporting."""
    return Model(spark, tables_dir).daily_weather()


def daily_mart(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The flagship mart: daily energy beside national weather, as stored in the mart table."""
    return _warehouse(spark, "daily-mart").overwrite(Model(spark, tables_dir).mart(), "mart")


def dim_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calendar rows for the mart's dates: yyyyMMdd key, parts, ISO week, weekday (Sunday = 1), weekend flag."""
    return _warehouse(spark, "dim-date").overwrite(gold.dim_date(Model(spark, tables_dir).mart()), "dim_date")


def weather_correlations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pearson correlations over all mart days: wind output and wind speed,
    solar output and sunshine, pure generation and temperature."""
    return gold.weather_correlations(Model(spark, tables_dir).mart())


def monthly_correlations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three weather correlations within each calendar month of the mart."""
    return gold.monthly_correlations(Model(spark, tables_dir).mart())


def share_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Smallest and largest renewable share of the mart, and the days without one."""
    return gold.share_range(Model(spark, tables_dir).mart())


def mart_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first fifty mart days in date order, seven-column extract."""
    return gold.mart_preview(Model(spark, tables_dir).mart())


def renewable_share_extremes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten days with the highest and the ten with the lowest renewable share."""
    return gold.renewable_share_extremes(Model(spark, tables_dir).mart())


def rolling_mart_averages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trailing seven-calendar-day averages of renewable output, share, wind, sunshine and temperature."""
    return gold.rolling_mart_averages(Model(spark, tables_dir).mart())


def wind_output_regression(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Least-squares line of wind output on wind speed per calendar quarter, with R²."""
    return gold.wind_output_regression(Model(spark, tables_dir).mart())


# ---------------------------------------------------------------- quality and profiles


def _silver_gold(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    """The silver tables and the mart, keyed by their table names."""
    m = Model(spark, tables_dir)
    return {
        quality.DIM_TECHNOLOGY: m.dim_technology(),
        quality.FACT_GENERATION: m.fact_generation(),
        quality.DIM_STATION: m.dim_station(),
        quality.FACT_WEATHER: m.fact_weather(),
        quality.MART: m.mart(),
    }


def check_unique_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repeated dimension ids and mart dates, with their count; no rows when the tables are sound."""
    return quality.check_unique_keys(_silver_gold(spark, tables_dir))


def check_not_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NULL count of each of the thirteen required columns of silver and the mart."""
    return quality.check_not_null(_silver_gold(spark, tables_dir))


def check_share_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mart days whose renewable share is NULL, below 0 or above 1."""
    return quality.check_share_range(Model(spark, tables_dir).mart())


def check_additive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mart days where pure generation is not renewable plus non-renewable (tolerance 0.001)."""
    return quality.check_additive(Model(spark, tables_dir).mart())


def quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All eighteen checks of silver and the mart with their failures and pass
    flag. Silver and the mart are stored once and checked as stored; the report
    is a table too, written before a failed check fails the run."""
    wh = _warehouse(spark, "quality-report")
    tables = _silver_gold(spark, tables_dir)
    stored = side_by_side(*[lambda n=n, t=t: wh.overwrite(t, n) for n, t in tables.items() if n != quality.MART])
    checked = dict(zip([n for n in tables if n != quality.MART], stored))
    enriched = gold.enrich_generation(checked[quality.FACT_GENERATION], checked[quality.DIM_TECHNOLOGY])
    mart = gold.daily_mart(gold.daily_energy(enriched), gold.daily_weather(checked[quality.FACT_WEATHER]))
    checked[quality.MART] = wh.overwrite(mart, quality.MART)
    report = wh.overwrite(quality.quality_report(checked), "quality_report")
    gold_plan.fail_on_violations(report)
    return report


def null_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, NULL count and NULL fraction of every column of both silver facts."""
    m = Model(spark, tables_dir)
    return quality.null_profile([(quality.FACT_WEATHER, m.fact_weather()),
                                 (quality.FACT_GENERATION, m.fact_generation())])


def null_profile_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and NULL counts of the main weather measures per month, to see when sensors went silent."""
    return quality.null_profile_by_month(Model(spark, tables_dir).fact_weather())


def date_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, distinct days, first and last day of both facts and the mart."""
    m = Model(spark, tables_dir)
    return quality.date_coverage([(quality.FACT_GENERATION, m.fact_generation()),
                                  (quality.FACT_WEATHER, m.fact_weather()), (quality.MART, m.mart())])


def rows_per_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze balance rows per raw file and composite flag, to spot short or oversized files."""
    return quality.rows_per_file(Model(spark, tables_dir).bronze_balance())


def file_size_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many balance files flatten to n rows, and how many weather days have n station rows."""
    m = Model(spark, tables_dir)
    return quality.file_size_histogram(m.bronze_balance(), m.fact_weather())


def technology_catalogue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups and technologies exactly as written in bronze, with how many files and rows carry each."""
    return quality.technology_catalogue(Model(spark, tables_dir).bronze_balance())


def unexpected_file_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Balance files whose bronze row count is not the feed's expected count."""
    m = Model(spark, tables_dir)
    return quality.unexpected_file_sizes(m.inputs.balance_docs(), m.bronze_balance(), m.inputs.feeds(), BALANCE)


# ---------------------------------------------------------------- weather and energy analyses


def province_daily_weather(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily weather means per province."""
    m = Model(spark, tables_dir)
    return weather.province_daily_weather(m.fact_weather(), m.dim_station())


def station_completeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per station: active span, days reported and share of days with each key measure."""
    return weather.station_completeness(Model(spark, tables_dir).fact_weather())


def station_gap_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs of consecutive days a station did not report, between its first and last report."""
    return weather.station_gap_report(Model(spark, tables_dir).fact_weather())


def late_record_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weather records per record date and days until the file that delivered them."""
    return weather.late_record_audit(InputTables(spark, tables_dir).weather_records())


def revision_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Station-days delivered more than once with different values: first and winning text per changed measure."""
    return weather.revision_diff(InputTables(spark, tables_dir).weather_records())


def daily_temperature_extremes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hottest and coldest station of each day, with its province."""
    m = Model(spark, tables_dir)
    return weather.daily_temperature_extremes(m.fact_weather(), m.dim_station())


def unit_field_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per weather field, the non-NULL texts that do not read as the field's type."""
    return weather.unit_field_anomalies(spark, InputTables(spark, tables_dir).weather_records())


def approx_stations_per_province_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct reporting stations and exact records per province and day."""
    return weather.approx_stations_per_province_day(InputTables(spark, tables_dir).weather_records())


def approx_temperature_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of daily mean temperature per province and month."""
    m = Model(spark, tables_dir)
    return weather.approx_temperature_quantiles(m.fact_weather(), m.dim_station())


def technology_mix_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly energy per group and technology name, with its share of the month's pure generation."""
    return energy.technology_mix_monthly(Model(spark, tables_dir).enriched())


def system_daily_energy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily energy sums and share per electrical system (the scope of the supplying file)."""
    m = Model(spark, tables_dir)
    return energy.system_daily_energy(m.fact_generation(), m.dim_technology())


# ---------------------------------------------------------------- raw lake and downloads


def _validated(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Download attempts labelled with their payload status and date check."""
    return lake.validate_payloads(InputTables(spark, tables_dir).downloads())


def _inventory(spark: SparkSession, tables_dir: str, lake_root: str | None = None) -> DataFrame:
    """Data files of the feeds found in the bucket listing, or in the folder of
    a real lake when ``lake_root`` names one."""
    inputs = InputTables(spark, tables_dir, lake_root)
    return lake.raw_inventory(inputs.lake_objects(), inputs.feeds())


def _day_span(df: DataFrame, column: str) -> tuple[dt.date, dt.date]:
    """First and last day of a column (one small aggregate row)."""
    row = df.agg(F.min(column), F.max(column)).first()
    if row[0] is None:
        raise ValueError(f"no {column} values to take a range from")
    return row[0], row[1]


def validate_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every download attempt labelled valid, not_json or wrong_shape. Attempts
    that are not valid go to the table ``quarantine_downloads`` with their payload."""
    validated = _validated(spark, tables_dir)
    _warehouse(spark, "validate-payloads").overwrite(validated.where("status <> 'valid'"), "quarantine_downloads")
    return _validated(spark, tables_dir).drop("downloaded_at", "payload")


def raw_inventory(spark: SparkSession, tables_dir: str, lake_root: str | None = None) -> DataFrame:
    """Data files present per feed, scope and day, leaving out manifests, leftovers and impossible dates."""
    return _inventory(spark, tables_dir, lake_root)


def latest_raw_date(spark: SparkSession, tables_dir: str, lake_root: str | None = None) -> DataFrame:
    """Latest day with a data file per feed; NULL for a feed with none."""
    return lake.latest_raw_date(_inventory(spark, tables_dir, lake_root), InputTables(spark, tables_dir).feeds())


def next_run_date(spark: SparkSession, tables_dir: str, lake_root: str | None = None) -> dt.date:
    """The morning after the newest raw file: when the next daily run happens."""
    return _day_span(_inventory(spark, tables_dir, lake_root), "raw_date")[1] + dt.timedelta(days=1)


def pending_ranges(spark: SparkSession, tables_dir: str, today: dt.date | None = None,
                   lake_root: str | None = None) -> DataFrame:
    """Next day range to download per active feed, as of the morning after the newest file by default."""
    inputs = InputTables(spark, tables_dir)
    inventory = _inventory(spark, tables_dir, lake_root)
    today = today or next_run_date(spark, tables_dir, lake_root)
    return lake.pending_ranges(inputs.feeds(), lake.latest_raw_date(inventory, inputs.feeds()), today)


def lookback_window(spark: SparkSession, tables_dir: str, run_date: dt.date | None = None) -> DataFrame:
    """The reprocessing window per active feed for a run date (the next run by default)."""
    run_date = run_date or next_run_date(spark, tables_dir)
    return lake.lookback_window(InputTables(spark, tables_dir).feeds(), run_date)


def backfill_gaps(spark: SparkSession, tables_dir: str, start: dt.date | None = None, end: dt.date | None = None,
                  feed: tuple[str, str] | None = None, overwrite: bool = False,
                  lake_root: str | None = None) -> DataFrame:
    """Days still to land per feed scope; the range defaults to the span of
    the lake."""
    inventory = _inventory(spark, tables_dir, lake_root)
    if start is None or end is None:
        start, end = _day_span(inventory, "raw_date")
    return lake.backfill_gaps(inventory, InputTables(spark, tables_dir).feeds(), start, end, feed, overwrite)


def feed_gap_report(spark: SparkSession, tables_dir: str, lake_root: str | None = None) -> DataFrame:
    """Runs of missing days per feed scope between its first and last landed day."""
    return lake.feed_gap_report(_inventory(spark, tables_dir, lake_root))


def stray_objects_report(spark: SparkSession, tables_dir: str, lake_root: str | None = None) -> DataFrame:
    """Bucket objects that are neither a feed data file nor its manifest, with the reason."""
    inputs = InputTables(spark, tables_dir, lake_root)
    return lake.stray_objects(inputs.lake_objects(), _inventory(spark, tables_dir, lake_root), inputs.feeds(),
                              lake_root and qualified(spark, lake_root))


def rebuild_manifests(spark: SparkSession, tables_dir: str, lake_root: str | None = None) -> DataFrame:
    """Write the missing manifest of every landed data file and return what was
    written. Data files come from the folder ``lake_root``, whose manifests then
    stand beside them; without it from the bucket listing, and the manifests go
    to a fresh folder."""
    inputs = InputTables(spark, tables_dir, lake_root)
    run_dir = new_run_dir(spark, "rebuild-manifests")
    # Kept as a table, since a folder with its manifests lists as complete.
    missing = Warehouse(spark, f"{run_dir}/warehouse").overwrite(
        lake.missing_manifests(inputs.lake_objects(), inputs.feeds()), "missing_manifests")
    root = f"{run_dir}/raw" if lake_root is None else qualified(spark, lake_root)
    raw_sink.write_manifests(missing, root).where("written").count()
    return missing


def download_reliability(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per feed and requested day: attempts, valid attempts, scopes and the first valid time."""
    return lake.download_reliability(_validated(spark, tables_dir))


def raw_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One audit row per file the landing would write, with the UTF-8 byte
    length, stored as a table outside the feed folders."""
    rows = lake.raw_manifest(lake.landing_selection(_validated(spark, tables_dir)))
    return _warehouse(spark, "raw-manifest").overwrite(rows, "manifest")


def download_weather_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records of the weather payloads chosen for landing, one row per list element."""
    return lake.download_weather_records(lake.landing_selection(_validated(spark, tables_dir)))


def weather_field_presence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys seen in valid weather payloads, how often, and whether the jobs read them."""
    return lake.weather_field_presence(_validated(spark, tables_dir))


def land_downloads(spark: SparkSession, tables_dir: str, lake_root: str | None = None,
                   manifest_root: str | None = None, overwrite: bool = False) -> DataFrame:
    """Land the last valid payload per feed, scope and day as one JSON file
    each under ``lake_root``, write the manifest table under
    ``manifest_root`` (outside the feed folders; fresh folders by default),
    and return the landed rows."""
    run_dir = new_run_dir(spark, "land-downloads")
    lake_root = lake_root or f"{run_dir}/raw"
    manifest_root = manifest_root or f"{run_dir}/warehouse"
    selection = lake.landing_selection(_validated(spark, tables_dir)).checkpoint()
    raw_sink.write_documents(selection, lake_root, overwrite).where("written").count()
    Warehouse(spark, manifest_root).overwrite(lake.raw_manifest(selection), "manifest")
    return selection.select("source", "dataset", "scope", "requested_date", "path", "document", "download_id")


def read_raw_window(spark: SparkSession, tables_dir: str, start: dt.date | None = None,
                    end: dt.date | None = None) -> DataFrame:
    """Weather records of the files whose path day is in [start, end] (the
    whole span of the table by default), stamped with one load time."""
    records = InputTables(spark, tables_dir).weather_records()
    if start is None or end is None:
        start, end = _day_span(records, "file_day")
    lake.check_range(start, end)
    _warehouse(spark, "read-raw-window").overwrite(
        incremental.missing_days(spark, records, start, end), "days_without_file")
    window = records.where(F.col("file_day").between(F.lit(start), F.lit(end)))
    return window.select(
        "source_file", "fecha", "indicativo", "nombre", "provincia", "altitud", "tmed", "prec", "tmin", "tmax",
        "velmedia", "racha", "sol", "dir", "hrMedia", "hrMax", "hrMin", F.current_timestamp().alias("loaded_at"))


# ---------------------------------------------------------------- table jobs


def _warehouse(spark: SparkSession, purpose: str) -> Warehouse:
    """A fresh table store under the shared folder."""
    return Warehouse(spark, f"{new_run_dir(spark, purpose)}/warehouse")


def full_refresh_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild balance bronze, dimension and fact; returns the stored fact."""
    inputs = InputTables(spark, tables_dir)
    wh = _warehouse(spark, "full-refresh-balance")
    return refresh.full_refresh_balance(wh, inputs.balance_docs(), inputs.feeds()).fact


def full_refresh_weather(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild weather bronze, dimension and fact; returns the stored fact."""
    wh = _warehouse(spark, "full-refresh-weather")
    return refresh.full_refresh_weather(wh, InputTables(spark, tables_dir).weather_records()).fact


def _lag(spark: SparkSession, tables_dir: str, feed: tuple[str, str]) -> tuple[int, int]:
    """The feed's publication lag and lookback length."""
    row = InputTables(spark, tables_dir).feeds().where(
        (F.col("source") == feed[0]) & (F.col("dataset") == feed[1])).select("lag_days", "lookback_days").first()
    return int(row[0]), int(row[1])


def _last_window(spark: SparkSession, tables_dir: str, files: DataFrame, feed: tuple[str, str]):
    """The lookback window of the run that follows the newest file."""
    lag, lookback = _lag(spark, tables_dir, feed)
    run_date = _day_span(files, "file_day")[1] + dt.timedelta(days=lag)
    return incremental.default_window(run_date, lag, lookback)


def incremental_balance(spark: SparkSession, tables_dir: str, start: dt.date | None = None,
                        end: dt.date | None = None) -> DataFrame:
    """Full refresh of the files before ``start``, then the incremental load
    of [start, end] (by default the lookback window of the next run)."""
    docs = InputTables(spark, tables_dir).balance_docs()
    if start is None or end is None:
        start, end = _last_window(spark, tables_dir, docs, BALANCE)
    wh = _warehouse(spark, "incremental-balance")
    refresh.full_refresh_balance(wh, docs.where(F.col("file_day") < F.lit(start)))
    return incremental.incremental_balance(wh, docs, start, end).fact


def incremental_weather(spark: SparkSession, tables_dir: str, start: dt.date | None = None,
                        end: dt.date | None = None) -> DataFrame:
    """Full refresh of the weather files before ``start``, then the
    incremental load of [start, end] (by default the next run's lookback
    window)."""
    records = InputTables(spark, tables_dir).weather_records()
    if start is None or end is None:
        start, end = _last_window(spark, tables_dir, records, WEATHER)
    wh = _warehouse(spark, "incremental-weather")
    refresh.full_refresh_weather(wh, records.where(F.col("file_day") < F.lit(start)))
    return incremental.incremental_weather(wh, records, start, end).fact


def _refresh_both(wh: Warehouse, inputs: InputTables) -> None:
    """Full refreshes of both feeds, side by side (they share no table)."""
    side_by_side(lambda: refresh.full_refresh_balance(wh, inputs.balance_docs(), inputs.feeds()),
                 lambda: refresh.full_refresh_weather(wh, inputs.weather_records()))


def build_gold(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Full refresh of silver, then the gold build; returns the stored mart."""
    inputs = InputTables(spark, tables_dir)
    wh = _warehouse(spark, "build-gold")
    _refresh_both(wh, inputs)
    return gold_plan.build_gold(wh).mart


def orphan_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mart dates missing from the calendar, over the stored gold tables."""
    inputs = InputTables(spark, tables_dir)
    wh = _warehouse(spark, "orphan-dates")
    _refresh_both(wh, inputs)
    gold_plan.build_gold(wh, fail_on_violation=False)
    return gold_plan.orphan_dates(wh)


# ---------------------------------------------------------------- keyed merges

T0 = dt.datetime(2026, 1, 1, 6, 0, 0)
T1 = dt.datetime(2026, 1, 2, 6, 0, 0)


def _split_day(files: DataFrame) -> dt.date:
    """The day that splits a table's files into an earlier and a later half."""
    first, last = _day_span(files, "file_day")
    return first + (last - first) / 2


def upsert_fact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The weather fact of the earlier files, upserted with the fact of the
    later files; ``loaded_at`` of matched rows is kept."""
    records = InputTables(spark, tables_dir).weather_records()
    split = _split_day(records)
    wh = _warehouse(spark, "upsert-fact")
    target = silver.fact_weather(records.where(F.col("file_day") < split)).withColumn("loaded_at", F.lit(T0))
    source = silver.fact_weather(records.where(F.col("file_day") >= split)).withColumn("loaded_at", F.lit(T1))
    wh.overwrite(target.select(*FACT_WEATHER_COLUMNS), "fact_weather", period_from=F.col("fecha"))
    return wh.upsert(source.select(*FACT_WEATHER_COLUMNS), "fact_weather", ["fecha", "estacion_id"], ["loaded_at"],
                     period_from=F.col("fecha"))


def upsert_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The station dimension of the earlier files, type-1 updated with the
    dimension of the later files."""
    records = InputTables(spark, tables_dir).weather_records()
    split = _split_day(records)
    wh = _warehouse(spark, "upsert-dimension")
    wh.overwrite(silver.dim_station(records.where(F.col("file_day") < split)), "dim_station")
    return wh.upsert(silver.dim_station(records.where(F.col("file_day") >= split)), "dim_station", ["estacion_id"])


def merge_bronze_weather(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weather bronze of the earlier files, merged with the later files'
    records (one per station-day, newest file first)."""
    records = InputTables(spark, tables_dir).weather_records()
    split = _split_day(records)
    wh = _warehouse(spark, "merge-bronze-weather")
    target = bronze.flatten_weather(records.where(F.col("file_day") < split), T0)
    wh.overwrite(target, "bronze_weather", period_from=iso_date("fecha"), arranged=True)
    later = records.where(F.col("file_day") >= split)
    batch = merge.dedupe_batch(bronze.flatten_weather(later, T1).withColumn("file_day", path_day("source_file")),
                               WEATHER_BRONZE_KEY,
                               [F.col("file_day").desc_nulls_last(), F.col("source_file").desc_nulls_last()]
                               + [F.col(c).desc_nulls_last() for c in WEATHER_FIELDS]).drop("file_day")
    merged = wh.upsert(batch, "bronze_weather", WEATHER_BRONZE_KEY, ["loaded_at"],
                       period_from=iso_date("fecha"))
    return merged.select("source_file", "fecha", "indicativo", "nombre", "provincia", "altitud", "tmed", "prec",
                         "tmin", "tmax", "velmedia", "racha", "sol", "dir", "hrMedia", "hrMax", "hrMin", "loaded_at")


def merge_bronze_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Balance bronze of the earlier files, merged with the later files'
    rows on (source_file, technology_id, datetime)."""
    docs = InputTables(spark, tables_dir).balance_docs()
    split = _split_day(docs)
    wh = _warehouse(spark, "merge-bronze-balance")
    wh.overwrite(bronze.flatten_balance(docs.where(F.col("file_day") < split), T0), "bronze_balance",
                 period_from=leading_date("datetime"))
    batch = merge.dedupe_batch(
        bronze.flatten_balance(docs.where(F.col("file_day") >= split), T1), BALANCE_BRONZE_KEY,
        [F.col(c).asc_nulls_last() for c in BRONZE_BALANCE_COLUMNS if c not in BALANCE_BRONZE_KEY])
    merged = wh.upsert(batch, "bronze_balance", BALANCE_BRONZE_KEY, ["loaded_at"],
                       period_from=leading_date("datetime"))
    return merged.select("source_file", "technology_id", "datetime", "group_id", "technology_title", "is_composite",
                         "value", "percentage", "loaded_at")


# ---------------------------------------------------------------- scheduled and catch-up runs


def _download_span(validated: DataFrame) -> tuple[dt.date, dt.date]:
    """First and last real day requested in the download log."""
    days = validated.where("date_ok").select(F.to_date("requested_date").alias("day"))
    return _day_span(days, "day")


def backfill_raw(spark: SparkSession, tables_dir: str, start: dt.date | None = None, end: dt.date | None = None,
                 feed: tuple[str, str] | None = None, overwrite: bool = False) -> DataFrame:
    """Land the missing days of every active feed (or ``feed``) over [start,
    end] from the download log (the log's span by default) into a fresh lake
    folder; returns the loaded, skipped and failed counts per feed. Failed
    days are reported in ``failed_any`` rather than raised here."""
    inputs = InputTables(spark, tables_dir)
    validated = lake.validate_payloads(inputs.downloads())
    if start is None or end is None:
        start, end = _download_span(validated)
    run_dir = new_run_dir(spark, "backfill")
    wh = Warehouse(spark, f"{run_dir}/warehouse")
    result = daily.backfill_raw(wh, f"{run_dir}/raw", inputs.feeds(), _inventory(spark, tables_dir), validated,
                                start, end, feed, overwrite, raise_on_failure=False)
    return result.summary


def daily_incremental_run(spark: SparkSession, tables_dir: str, run_date: dt.date | None = None) -> DataFrame:
    """The scheduled run for ``run_date`` (the morning after the newest raw
    file by default), over silver prepared by a full refresh of the files
    before the run's windows. Returns one summary row per feed."""
    inputs = InputTables(spark, tables_dir)
    run_date = run_date or next_run_date(spark, tables_dir)
    run_dir = new_run_dir(spark, "daily-run")
    wh = Warehouse(spark, f"{run_dir}/warehouse")
    docs, records = inputs.balance_docs(), inputs.weather_records()
    windows = {(r["source"], r["dataset"]): r["window_start"]
               for r in lake.lookback_window(inputs.feeds(), run_date).collect()}
    refresh.full_refresh_balance(wh, docs.where(F.col("file_day") < F.lit(windows[BALANCE])))
    refresh.full_refresh_weather(wh, records.where(F.col("file_day") < F.lit(windows[WEATHER])))
    return daily.daily_incremental_run(wh, f"{run_dir}/raw", inputs.feeds(), _inventory(spark, tables_dir),
                                       lake.validate_payloads(inputs.downloads()), docs, records, run_date)


def catch_up_incremental(spark: SparkSession, tables_dir: str, today: dt.date | None = None) -> DataFrame:
    """Silver built from empty by consecutive incremental windows up to
    ``today`` (the morning after the newest raw file by default); returns
    the generation fact."""
    inputs = InputTables(spark, tables_dir)
    today = today or next_run_date(spark, tables_dir)
    wh = _warehouse(spark, "catch-up")
    return daily.catch_up_incremental(wh, inputs.feeds(), inputs.balance_docs(), inputs.weather_records(), today)


def restart_after_stop(spark: SparkSession, tables_dir: str) -> DataFrame:
    """An incremental run stopped after its bronze writes and resumed,
    compared table by table with an uninterrupted run of the same window."""
    inputs = InputTables(spark, tables_dir)
    docs = inputs.balance_docs()
    start, end = _last_window(spark, tables_dir, docs, BALANCE)
    return daily.restart_after_stop(_warehouse(spark, "restart-stopped"), _warehouse(spark, "restart-straight"),
                                    docs, inputs.weather_records(), start, end, T0)


def incremental_matches_full_refresh(spark: SparkSession, tables_dir: str, first_run: dt.date | None = None,
                                     last_run: dt.date | None = None) -> DataFrame:
    """Differences between silver built by a week of daily incremental runs
    (ending at the morning after the newest file by default) and silver from
    one full refresh of the same files."""
    inputs = InputTables(spark, tables_dir)
    last_run = last_run or next_run_date(spark, tables_dir)
    first_run = first_run or last_run - dt.timedelta(days=6)
    return daily.incremental_matches_full_refresh(
        _warehouse(spark, "matches-a"), _warehouse(spark, "matches-b"), inputs.feeds(), inputs.balance_docs(),
        inputs.weather_records(), first_run, last_run)


# ---------------------------------------------------------------- models and anomalies


def renewable_share_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily renewable share predicted from weather and calendar; the last
    fifth of the mart's days is held out."""
    return forecast.renewable_share_forecast(Model(spark, tables_dir).mart())


def station_reading_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Station-days with implausible readings: impossible values, far from
    the station's history, or far from its province that day."""
    m = Model(spark, tables_dir)
    return weather.station_reading_anomalies(m.fact_weather(), m.dim_station())


def renewable_share_by_wind_band(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Renewable share and wind output per national wind-speed decile."""
    return gold.renewable_share_by_wind_band(Model(spark, tables_dir).mart())


def feed_freshness(spark: SparkSession, tables_dir: str, run_date: dt.date | None = None) -> DataFrame:
    """How far each feed's raw files and silver fact lag behind what the next
    run expects."""
    m = Model(spark, tables_dir)
    run_date = run_date or next_run_date(spark, tables_dir)
    fact_days = m.fact_generation().select(F.lit(BALANCE[0]).alias("source"), F.lit(BALANCE[1]).alias("dataset"),
                                           "fecha").unionByName(
        m.fact_weather().select(F.lit(WEATHER[0]).alias("source"), F.lit(WEATHER[1]).alias("dataset"), "fecha"))
    return lake.feed_freshness(_inventory(spark, tables_dir), m.inputs.feeds(), fact_days, run_date)


# ---------------------------------------------------------------- generic operators over whole tables


def date_spine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every calendar day from the lake's first to its last raw file."""
    first, last = _day_span(_inventory(spark, tables_dir), "raw_date")
    return lake.date_spine(spark, first, last)


def leaf_technologies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze balance rows of leaf technologies (subtotals and unknown flags left out)."""
    return silver.leaf_technologies(Model(spark, tables_dir).bronze_balance()).drop("loaded_at")


def dedupe_by_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One weather record per (fecha, indicativo), the newest file's."""
    records = InputTables(spark, tables_dir).weather_records()
    order = [F.col("file_day").desc_nulls_last(), F.col("source_file").desc_nulls_last()] + [
        F.col(c).desc_nulls_last() for c in WEATHER_FIELDS if c not in ("fecha", "indicativo")]
    return silver.dedupe_by_key(records, ["fecha", "indicativo"], order).drop("file_day")


def row_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of each silver and gold table."""
    out = None
    for name, df in _silver_gold(spark, tables_dir).items():
        part = quality.row_count(df).select(F.lit(name).alias("table_name"), "rows")
        out = part if out is None else out.unionByName(part)
    return out


def ordered_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole mart's energy and weather extract in date order."""
    cols = ["fecha", "generacion_eolica_mwh", "velocidad_media_viento", "generacion_solar_fotovoltaica_mwh",
            "horas_sol_media", "generacion_pura_mwh", "temperatura_media_espana_c"]
    return quality.ordered_report(Model(spark, tables_dir).mart(), cols, ["fecha"])


def read_raw_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lands the valid downloads in a fresh raw lake and reads every landed
    weather file back under the declared schema, one row per record."""
    from brisa.sources import raw as raw_source

    run_dir = new_run_dir(spark, "raw-history")
    land_downloads(spark, tables_dir, f"{run_dir}/raw", f"{run_dir}/warehouse")
    docs = raw_source.read_raw_history(spark, f"{run_dir}/raw", WEATHER)
    return docs.select(F.regexp_extract("source_file", r"(aemet/.*)$", 1).alias("path"),
                       F.explode("data").alias("r")).select("path", "r.*")


def renewable_share_calendar_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean renewable share, wind and solar output and temperature per
    calendar month and weekday, to see the seasonal and weekly pattern."""
    return gold.renewable_share_calendar_profile(Model(spark, tables_dir).mart())


def system_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per electrical system: days, total pure and renewable generation, and
    the renewable share of the totals and on an average day."""
    generation = energy.system_generation(InputTables(spark, tables_dir).balance_docs())
    return energy.system_summary(gold.daily_energy(generation, by=["system"]))


def technology_mix_by_system(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly energy per technology within each electrical system, with its share of the system's pure generation."""
    return energy.technology_mix_by_system(energy.system_generation(InputTables(spark, tables_dir).balance_docs()))


def feed_freshness_by_system(spark: SparkSession, tables_dir: str,
                             run_date: dt.date = dt.date(2026, 1, 5)) -> DataFrame:
    """Days each scope of the active feeds lags behind what the run of ``run_date`` expects."""
    return lake.feed_freshness_by_system(_inventory(spark, tables_dir), InputTables(spark, tables_dir).feeds(), run_date)


def landed_file_trace(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze and silver rows of every landed data file, to find files that brought nothing or were superseded."""
    m = Model(spark, tables_dir)
    return lake.landed_file_trace(_inventory(spark, tables_dir), m.inputs.balance_docs(),
                                  [m.bronze_balance(), m.bronze_weather()], [m.fact_generation(), m.fact_weather()])


def station_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each station's successive names, provinces and altitudes with the dates they held."""
    return weather.station_history(InputTables(spark, tables_dir).weather_records())


def split_stations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Station ids that are another's spelling, with the days they hide from it."""
    days = Model(spark, tables_dir).fact_weather().select("fecha", "estacion_id")
    return weather.split_stations(_warehouse(spark, "split-stations").overwrite(days, "station_days"))


def low_renewable_spells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spells of days with a below-average renewable share, their shortfall and weather."""
    return gold.low_renewable_spells(Model(spark, tables_dir).mart())


def renewable_weather_effects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How temperature, wind and sunshine together drive daily renewable output."""
    return gold.renewable_weather_effects(Model(spark, tables_dir).mart())


def weather_adjusted_growth(spark: SparkSession, tables_dir: str, base_year: int = 2024, year: int = 2025) -> DataFrame:
    """How much of the change in wind, solar and renewable output between two years the weather explains."""
    mart = _warehouse(spark, "adjusted-growth").overwrite(Model(spark, tables_dir).mart(), "mart")
    return gold.weather_adjusted_growth(mart, base_year, year)


def mart_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each figure of the mart as first published and as it stands now."""
    m = Model(spark, tables_dir)
    return revisions.mart_revisions(m.inputs.balance_docs(), m.inputs.weather_records(), m.mart())


def fill_weather_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every station's daily mean temperature, missing days estimated from its province."""
    m = Model(spark, tables_dir)
    days = m.fact_weather().select("fecha", "estacion_id", "temperatura_media_c")
    return weather.fill_weather_gaps(_warehouse(spark, "weather-gaps").overwrite(days, "station_days"), m.dim_station())


def fill_generation_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every technology's daily generation, missing days filled from the days around them."""
    return energy.fill_generation_gaps(Model(spark, tables_dir).fact_generation())


def subtotal_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Balance groups whose published subtotal is not the sum of their technologies."""
    return energy.subtotal_reconciliation(InputTables(spark, tables_dir).balance_docs())


def publish_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Full refresh of silver, then its models published and counted. Failed
    mart checks are reported in ``failed_checks`` rather than raised here."""
    wh = _warehouse(spark, "publish-models")
    _refresh_both(wh, InputTables(spark, tables_dir))
    return gold_plan.publish_models(wh, fail_on_violation=False)


def retract_weather_files(spark: SparkSession, tables_dir: str, first_day: dt.date = dt.date(2025, 11, 10),
                          last_day: dt.date = dt.date(2025, 11, 12)) -> DataFrame:
    """Full refresh of the weather tables, then the files of a range of days
    withdrawn; returns the corrected fact."""
    wh = _warehouse(spark, "retract-weather")
    refresh.full_refresh_weather(wh, InputTables(spark, tables_dir).weather_records())
    return retract.retract_weather_files(wh, first_day, last_day).drop("loaded_at")
