"""The raw lake as tables: download log checks, object inventory, feed
high-water marks, gaps, and the selection of payloads to land.

The bucket listing and the download log are scanned as tables, so these
operators scale with the number of objects and attempts rather than with a
loop over feeds and days.
"""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from brisa.functions.text import iso_date
from brisa.operators.weather import day_gaps
from brisa.schemas import WEATHER, WEATHER_DECLARED, WEATHER_RECORD

# Feeds whose payload is a JSON list of records (wrapped under "data" when
# landed); every other feed delivers one object with "data" and "included".
LIST_FEEDS = [WEATHER]

_DATA_PATH = r"/([^/]+)/([^/]+)/year=([0-9]{4})/month=([0-9]{2})/day=([0-9]{2})/([^/]+)$"
_ROOT_FEED = r"^[^:/]+://[^/]+/([^/]+)/([^/]+)/"
_DAY_PARTS = r"/year=([0-9]+)/month=([0-9]{2})/day=([0-9]{2})/"


def _is_list_feed(source: Column, dataset: Column) -> Column:
    cond = F.lit(False)
    for s, d in LIST_FEEDS:
        cond = cond | ((source == F.lit(s)) & (dataset == F.lit(d)))
    return cond


# ---------------------------------------------------------------- downloads


def validate_payloads(downloads: DataFrame) -> DataFrame:
    """Label each attempt 'valid', 'not_json' or 'wrong_shape', and whether
    its requested date is a real yyyy-MM-dd day."""
    p = F.col("payload")
    # Between two other elements, exactly one whole document makes three.
    parsed = F.coalesce(F.json_array_length(F.concat(F.lit("[0,"), p, F.lit(",0]"))) == 3, F.lit(False))
    keys = F.json_object_keys(p)
    object_ok = F.coalesce(F.array_contains(keys, "data") & F.array_contains(keys, "included"), F.lit(False))
    list_ok = F.json_array_length(p).isNotNull()
    shape_ok = F.when(_is_list_feed(F.col("source"), F.col("dataset")), list_ok).otherwise(object_ok)
    status = (F.when(p.isNull() | ~parsed, F.lit("not_json"))
              .when(~shape_ok, F.lit("wrong_shape"))
              .otherwise(F.lit("valid")))
    return downloads.select(
        "download_id", "source", "dataset", "scope", "requested_date",
        status.alias("status"), iso_date("requested_date").isNotNull().alias("date_ok"),
        "downloaded_at", "payload",
    )


def landing_selection(validated: DataFrame) -> DataFrame:
    """The attempt to land per (source, dataset, scope, day): the last valid
    one by download time, then id. Attempts without a scope or a real date
    are not landed. Weather lists are wrapped as {"data": [...]}."""
    ok = validated.where((F.col("status") == "valid") & F.col("date_ok") & F.col("scope").isNotNull())
    w = Window.partitionBy("source", "dataset", "scope", "requested_date").orderBy(
        F.col("downloaded_at").desc(), F.col("download_id").desc())
    last = ok.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1).drop("_r")
    day = F.to_date("requested_date")
    path = F.format_string(
        "%s/%s/year=%s/month=%s/day=%s/data-%s.json", F.col("source"), F.col("dataset"),
        F.date_format(day, "yyyy"), F.date_format(day, "MM"), F.date_format(day, "dd"), F.col("scope"))
    document = F.when(_is_list_feed(F.col("source"), F.col("dataset")),
                      F.concat(F.lit('{"data": '), F.col("payload"), F.lit("}"))).otherwise(F.col("payload"))
    return last.select(
        "source", "dataset", "scope", day.alias("requested_date"), path.alias("path"), document.alias("document"),
        "download_id", "downloaded_at",
    )


def _utc_text(moment: str) -> Column:
    """ISO-8601 text of a timestamp in UTC, whatever the session's time zone."""
    return F.date_format(F.to_utc_timestamp(moment, F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'")


def raw_manifest(selection: DataFrame) -> DataFrame:
    """One audit row per landed file; the length counts UTF-8 bytes."""
    return selection.select(
        "source", "dataset", "scope",
        F.date_format("requested_date", "yyyy-MM-dd").alias("requested_date"),
        _utc_text("downloaded_at").alias("downloaded_at"),
        F.octet_length("document").cast("bigint").alias("content_length"),
    )


def numbers_as_text(document: Column) -> Column:
    """A JSON document with its numbers put in quotes, so that parsing keeps
    them as written. Strings are matched whole, which leaves digits in them alone."""
    marked = F.regexp_replace(document, r'("[^"\\]*+(?:\\.[^"\\]*+)*+")|(-?[0-9][0-9.eE+-]*+)', "$1\u0001$2\u0001")
    return F.replace(F.replace(marked, F.lit("\u0001\u0001"), F.lit("")), F.lit("\u0001"), F.lit('"'))


def weather_elements(document: Column) -> Column:
    """The records of a landed weather document. Each element is parsed alone,
    so an odd one, which gives a record without fields, costs no other."""
    record = "struct<%s>" % ", ".join(f"`{f.name}`: string" for f in WEATHER_RECORD.fields)
    elements = F.from_json(numbers_as_text(document), "struct<data: array<string>>")["data"]
    return F.transform(elements, lambda e: F.from_json(e, record))


def download_weather_records(selection: DataFrame) -> DataFrame:
    """One row per element of each selected weather payload, fields as text."""
    weather = selection.where((F.col("source") == WEATHER[0]) & (F.col("dataset") == WEATHER[1]))
    docs = weather.select(
        "download_id", "scope", F.date_format("requested_date", "yyyy-MM-dd").alias("requested_date"),
        weather_elements(F.col("document")).alias("records"))
    rows = docs.select("download_id", "scope", "requested_date", F.explode("records").alias("r"))
    fields = ["fecha", "indicativo", "nombre", "provincia", "altitud", "tmed", "prec", "tmin", "tmax",
              "velmedia", "racha", "sol", "dir", "hrMedia", "hrMax", "hrMin"]
    return rows.select("download_id", "scope", "requested_date", *[F.col(f"r.{f}").alias(f) for f in fields])


def weather_field_presence(validated: DataFrame) -> DataFrame:
    """Keys seen in valid weather payloads: elements carrying each key, and
    payloads with at least one such element."""
    ok = validated.where((F.col("status") == "valid") & (F.col("source") == WEATHER[0])
                         & (F.col("dataset") == WEATHER[1]))
    elements = ok.select("download_id", F.explode(F.from_json("payload", "array<string>")).alias("e"))
    keys = elements.select("download_id", F.explode(F.json_object_keys("e")).alias("field"))
    return keys.groupBy("field").agg(
        F.count(F.lit(1)).alias("elements"), F.count_distinct("download_id").alias("payloads"),
    ).withColumn("declared", F.col("field").isin(*WEATHER_DECLARED))


def download_reliability(validated: DataFrame) -> DataFrame:
    """Attempts, valid attempts, scopes and first valid time per feed-day."""
    valid = F.col("status") == "valid"
    per_scope = validated.groupBy("source", "dataset", "requested_date", "scope").agg(
        F.count(F.lit(1)).alias("attempts"), F.count_if(valid).alias("valid"),
        F.min(F.when(valid, F.col("downloaded_at"))).alias("first_valid_at"))
    return per_scope.groupBy("source", "dataset", "requested_date").agg(
        F.sum("attempts").alias("attempts"), F.sum("valid").alias("valid"),
        F.count("scope").alias("scopes"),
        F.count_if(F.col("scope").isNotNull() & (F.col("valid") == 0)).alias("scopes_without_valid"),
        F.min("first_valid_at").alias("first_valid_at"))


# ---------------------------------------------------------------- bucket listing


def _data_files(objects: DataFrame, feeds: DataFrame) -> DataFrame:
    """The objects that are a feed's data files, with what their path says."""
    path = F.col("path")
    name = F.regexp_extract(path, _DATA_PATH, 6)
    is_data = path.rlike(_DATA_PATH) & (
        (name == F.lit("data.json"))
        | (name.startswith("data-") & name.endswith(".json") & ~name.endswith(".metadata.json")))
    day = iso_date(F.concat_ws("-", *[F.regexp_extract(path, _DATA_PATH, i) for i in (3, 4, 5)]))
    files = objects.where(is_data).select(
        "*", F.regexp_extract(path, _DATA_PATH, 1).alias("source"),
        F.regexp_extract(path, _DATA_PATH, 2).alias("dataset"),
        F.when(name.startswith("data-"), F.regexp_extract(name, r"^data-(.*)\.json$", 1)).alias("scope"),
        day.alias("raw_date"),
    ).where(F.col("raw_date").isNotNull())
    return files.join(feeds.select("source", "dataset"), ["source", "dataset"])


def raw_inventory(objects: DataFrame, feeds: DataFrame) -> DataFrame:
    """Data files of the feeds, with their day and scope."""
    return _data_files(objects, feeds).select("source", "dataset", "scope", "raw_date", "path")


def latest_raw_date(inventory: DataFrame, feeds: DataFrame) -> DataFrame:
    """Latest day with a data file per feed; NULL for a feed with none."""
    latest = inventory.groupBy("source", "dataset").agg(F.max("raw_date").alias("latest_raw_date"))
    return feeds.select("source", "dataset").join(latest, ["source", "dataset"], "left")


def missing_manifests(objects: DataFrame, feeds: DataFrame) -> DataFrame:
    """Data files without a manifest beside them, with the manifest to write.

    A manifest has its data file's name with .metadata.json for .json; beside a
    data.json, a metadata.json counts too and is the one to write.
    """
    path = F.col("path")
    plain = path.endswith("/data.json")
    stem = F.regexp_replace(path, r"\.json$", "")
    files = (_data_files(objects, feeds)
             .withColumn("manifest_path", F.when(plain, F.regexp_replace(path, r"data\.json$", "metadata.json"))
                         .otherwise(F.concat(stem, F.lit(".metadata.json"))))
             .withColumn("other_path", F.when(plain, F.concat(stem, F.lit(".metadata.json"))).otherwise(F.col("manifest_path"))))
    present = objects.where(path.endswith("metadata.json")).select("path")
    for name in ("manifest_path", "other_path"):
        files = files.join(present.withColumnRenamed("path", name), name, "left_anti")
    return files.select(
        "path", "manifest_path", "source", "dataset", "scope", F.date_format("raw_date", "yyyy-MM-dd").alias("requested_date"),
        _utc_text("modified_at").alias("downloaded_at"), F.col("size_bytes").alias("content_length"))


def stray_objects(objects: DataFrame, inventory: DataFrame, feeds: DataFrame, lake_root: str | None = None) -> DataFrame:
    """Objects that are neither a feed data file nor the manifest beside one,
    with the reason: 'other_feed', 'bad_date' or 'not_data'. Feed folders stand
    at the top of ``lake_root``, by default of their bucket."""
    root_feed = _ROOT_FEED if lake_root is None else f"^{re.escape(lake_root.rstrip('/'))}/([^/]+)/([^/]+)/"
    path = F.col("path")
    kept = inventory.select(F.col("path").alias("_data_path"), F.lit(True).alias("_kept"))
    data_of_manifest = (F.when(path.endswith(".metadata.json"),
                               F.regexp_replace(path, r"\.metadata\.json$", ".json"))
                        .when(path.endswith("/metadata.json"), F.regexp_replace(path, r"/metadata\.json$", "/data.json")))
    candidates = objects.join(inventory.select("path"), "path", "left_anti")
    # Objects that are not manifests join on their own path, which matches
    # no kept data file: a NULL key would send all of them to one reducer.
    with_data = candidates.withColumn("_data_path", F.coalesce(data_of_manifest, path)).join(kept, "_data_path", "left")
    strays = with_data.where(F.col("_kept").isNull())
    active = feeds.where("active").select(F.col("source").alias("_s"), F.col("dataset").alias("_d"),
                                          F.lit(True).alias("_active"))
    strays = strays.withColumn("_s", F.regexp_extract(path, root_feed, 1)).withColumn(
        "_d", F.regexp_extract(path, root_feed, 2)).join(active, ["_s", "_d"], "left")
    bad_day = path.rlike(_DAY_PARTS) & iso_date(F.concat_ws(
        "-", *[F.regexp_extract(path, _DAY_PARTS, i) for i in (1, 2, 3)])).isNull()
    reason = (F.when(F.col("_active").isNull(), F.lit("other_feed"))
              .when(bad_day, F.lit("bad_date"))
              .otherwise(F.lit("not_data")))
    return strays.select("path", "size_bytes", "modified_at", reason.alias("reason"))


def feed_gap_report(inventory: DataFrame) -> DataFrame:
    """Runs of missing days per feed scope between its first and last day."""
    return day_gaps(inventory.select("source", "dataset", "scope", "raw_date"),
                    ["source", "dataset", "scope"], "raw_date")


# ---------------------------------------------------------------- planning


def check_range(start: dt.date, end: dt.date) -> None:
    if start > end:
        raise ValueError(f"start {start} is after end {end}")


def parse_day(text: str | dt.date) -> dt.date:
    """A day from a date or a yyyy-MM-dd text; anything else is an error."""
    if isinstance(text, dt.date):
        return text
    try:
        if len(text) != 10:
            raise ValueError
        return dt.date.fromisoformat(text)
    except ValueError:
        raise ValueError(f"not a yyyy-MM-dd day: {text!r}") from None


def date_spine(spark: SparkSession, start: str | dt.date, end: str | dt.date) -> DataFrame:
    """One row per day of an inclusive range; bad dates or a reversed range
    are errors."""
    s, e = parse_day(start), parse_day(end)
    check_range(s, e)
    return spark.range(1).select(F.explode(F.sequence(F.lit(s), F.lit(e), F.expr("INTERVAL 1 DAY"))).alias("day"))


def pending_ranges(feeds: DataFrame, latest: DataFrame, today: dt.date) -> DataFrame:
    """Next range to download per active feed: from the day after its latest
    file (or its bootstrap date) to today minus its lag. A feed with neither
    a file nor a bootstrap date fails the job."""
    f = feeds.where("active").join(latest, ["source", "dataset"], "left")
    target_end = F.date_sub(F.lit(today), F.greatest(F.col("lag_days"), F.lit(0)))
    start = F.coalesce(F.date_add("latest_raw_date", 1), F.col("bootstrap_date"))
    start = F.when(start.isNull(), F.raise_error(F.concat(
        F.lit("feed has no raw file and no bootstrap date: "), F.col("source"), F.lit("/"), F.col("dataset")
    )).cast("date")).otherwise(start)
    has_work = start <= target_end
    return f.select(
        "source", "dataset", "latest_raw_date", target_end.alias("target_end_date"),
        F.when(has_work, start).alias("start_date"), F.when(has_work, target_end).alias("end_date"),
        has_work.alias("has_work"))


def lookback_window(feeds: DataFrame, run_date: dt.date) -> DataFrame:
    """The reprocessing window per active feed: ``lookback_days`` days ending
    at run date minus the feed's lag."""
    run = F.lit(run_date)
    return feeds.where("active").select(
        "source", "dataset",
        F.date_sub(run, F.col("lag_days") + F.col("lookback_days") - 1).alias("window_start"),
        F.date_sub(run, F.col("lag_days")).alias("window_end"))


def backfill_gaps(inventory: DataFrame, feeds: DataFrame, start: dt.date, end: dt.date,
                  feed: tuple[str, str] | None = None, overwrite: bool = False) -> DataFrame:
    """Days of a range still to land per active feed scope (every day with
    ``overwrite``). Each scope row generates its own days, so no join
    pairs scopes with days."""
    check_range(start, end)
    active = feeds.where("active").select("source", "dataset")
    if feed is not None:
        active = active.where((F.col("source") == feed[0]) & (F.col("dataset") == feed[1]))
    scopes = inventory.select("source", "dataset", "scope").distinct().join(active, ["source", "dataset"])
    days = scopes.select("source", "dataset", "scope",
                         F.explode(F.sequence(F.lit(start), F.lit(end), F.expr("INTERVAL 1 DAY"))).alias("day"))
    if overwrite:
        return days
    present = inventory.select("source", "dataset", "scope", F.col("raw_date").alias("day"))
    cond = [days[c].eqNullSafe(present[c]) for c in ("source", "dataset", "scope", "day")]
    return days.join(present, cond, "left_anti")


def feed_freshness_by_system(inventory: DataFrame, feeds: DataFrame, run_date: dt.date) -> DataFrame:
    """Per scope of each active feed: its newest file day, the day the next run
    expects, and how many days it lags; an active feed without files has one row."""
    latest = inventory.groupBy("source", "dataset", "scope").agg(F.max("raw_date").alias("latest_raw_date"))
    behind = F.datediff("expected_date", "latest_raw_date")
    return (feeds.where("active").withColumn("expected_date", F.date_sub(F.lit(run_date), F.col("lag_days")))
            .join(latest, ["source", "dataset"], "left")
            .select("source", "dataset", "scope", "latest_raw_date", "expected_date",
                    F.when(behind < 0, F.lit(0)).otherwise(behind).alias("days_behind")))


def landed_file_trace(inventory: DataFrame, files: DataFrame, bronze: list[DataFrame],
                      facts: list[DataFrame]) -> DataFrame:
    """Per data file the bronze and silver rows it produced, whether or not the
    listing has it. ``files``, ``bronze`` and ``facts`` carry ``source_file``;
    ``files`` names files that may have given no row at all.

    Everything is counted per file before it meets, so no file's rows gather.
    """
    rows = inventory.groupBy("path").agg(F.first(F.struct("source", "dataset", "scope", "raw_date")).alias("at"))
    rows = rows.select("path", "at", F.lit(0).cast("bigint").alias("bronze_rows"), F.lit(0).cast("bigint").alias("silver_rows"))
    for tables, in_bronze, in_silver in (([files], 0, 0), (bronze, 1, 0), (facts, 0, 1)):
        for table in tables:
            counts = table.groupBy(F.col("source_file").alias("path")).agg(F.count(F.lit(1)).alias("n"))
            rows = rows.unionByName(counts.select("path", (F.col("n") * in_bronze).alias("bronze_rows"),
                                                  (F.col("n") * in_silver).alias("silver_rows")), allowMissingColumns=True)
    return rows.groupBy("path").agg(
        F.first("at", ignorenulls=True).alias("at"), F.sum("bronze_rows").alias("bronze_rows"),
        F.sum("silver_rows").alias("silver_rows"),
    ).select("path", F.col("at").isNotNull().alias("listed"), "at.*", "bronze_rows", "silver_rows")


def feed_freshness(inventory: DataFrame, feeds: DataFrame, fact_days: DataFrame, run_date: dt.date) -> DataFrame:
    """Per active feed: the newest raw file day, the newest day in its
    silver fact, the day the next run expects to have (run date minus lag)
    and how many days each falls behind it. ``fact_days`` has (source,
    dataset, fecha)."""
    raw = inventory.groupBy("source", "dataset").agg(F.max("raw_date").alias("latest_raw_date"))
    silver_days = fact_days.groupBy("source", "dataset").agg(F.max("fecha").alias("latest_fact_date"))
    expected = F.date_sub(F.lit(run_date), F.col("lag_days"))
    return (feeds.where("active").join(raw, ["source", "dataset"], "left")
            .join(silver_days, ["source", "dataset"], "left")
            .select("source", "dataset", "latest_raw_date", "latest_fact_date", expected.alias("expected_date"),
                    F.datediff(expected, F.col("latest_raw_date")).alias("raw_days_behind"),
                    F.datediff(expected, F.col("latest_fact_date")).alias("fact_days_behind")))
