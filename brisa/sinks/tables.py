"""A folder of Parquet tables, named layer/table, whose writes never destroy rows.

Every write puts its files in a folder of its own and then adds a small
version file that lists the folders the table now consists of. Readers take the
newest version file, so they see a write whole or not at all, and a failed
write leaves the table as it was. Recovery is a rerun; merges are idempotent.

Facts and bronze are cut into periods (month or day, the store's grain) derived
from their key, so an upsert reads and rewrites only the periods its batch
touches. Rows without a date are dealt to parts by a hash of their key, so one
such row rewrites a small share of them. Months suit small lakes; with days a run over a lookback window
rewrites only the window's days however large each month has grown. A table has
one writing process at a time.

The files of versions that this store object replaced are deleted once a later
version is in place too. Those that an earlier run left behind are not touched:
any folder under ``data`` that the newest version does not list can go.
"""

from __future__ import annotations

import datetime as dt
import json
import threading
import uuid
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from brisa.operators.merge import upsert
from brisa.schemas import PERIOD, TABLES, UNDATED_KEYS
from brisa.session import keep_files_open

DAY = "_day"
UNDATED_PARTS = 64
_PUBLISH = threading.Lock()
_FORMATS = {"month": "yyyy-MM", "day": "yyyy-MM-dd"}


def period_of(day: Column, grain: str = "month", keys: list[str] | None = None) -> Column:
    """Partition value of a date: yyyy-MM (or yyyy-MM-dd). A NULL gives 'none',
    followed by a part that depends on ``keys`` when they are given."""
    undated = F.lit("none")
    if keys:
        undated = F.format_string("none-%02d", F.pmod(F.xxhash64(*keys), F.lit(UNDATED_PARTS)))
    return F.coalesce(F.date_format(day, _FORMATS[grain]), undated)


def periods_between(start, end, grain: str = "month") -> list[str]:
    """Partition values of the periods an inclusive date range covers."""
    if grain == "day":
        return [(start + dt.timedelta(days=i)).isoformat() for i in range((end - start).days + 1)]
    out, year, month = [], start.year, start.month
    while (year, month) <= (end.year, end.month):
        out.append(f"{year:04d}-{month:02d}")
        year, month = (year + 1, 1) if month == 12 else (year, month + 1)
    return out


class SchemaChanged(ValueError):
    """A write would change a table's columns without being asked to."""


@dataclass(frozen=True)
class Warehouse:
    spark: SparkSession
    root: str
    grain: str = "month"
    _replaced: dict[str, list[str]] = field(default_factory=dict, compare=False, repr=False)
    _made: set[str] = field(default_factory=set, compare=False, repr=False)

    def period_of(self, table: str, day: Column) -> Column:
        return period_of(day, self.grain, UNDATED_KEYS.get(table))

    def periods_between(self, start, end) -> list[str]:
        return periods_between(start, end, self.grain)

    def touched(self, df: DataFrame, table: str, day: Column) -> list[str]:
        """The periods of a table that a batch touches: a few values."""
        return [r[0] for r in df.select(self.period_of(table, day)).distinct().collect()]

    def path(self, table: str) -> str:
        return f"{self.root.rstrip('/')}/{TABLES.get(table, table)}"

    def _fs(self, path: str):
        hpath = self.spark._jvm.org.apache.hadoop.fs.Path(path)
        return hpath.getFileSystem(self.spark._jsc.hadoopConfiguration()), hpath

    def _names(self, path: str) -> list[str]:
        fs, hpath = self._fs(path)
        return sorted(f.getPath().getName() for f in fs.listStatus(hpath)) if fs.exists(hpath) else []

    def _version(self, table: str) -> tuple[int, dict | None]:
        """Number and content of the newest version file."""
        names = [n for n in self._names(f"{self.path(table)}/versions") if n.endswith(".json") and n[0].isdigit()]
        if not names:
            return 0, None
        fs, hpath = self._fs(f"{self.path(table)}/versions/{names[-1]}")
        stream = fs.open(hpath)
        try:
            text = self.spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()
        return int(names[-1].split(".")[0]), json.loads(text)

    def _publish(self, table: str, schema: StructType, parts: dict[str, str], replace: list[str] | None) -> None:
        """Make ``parts`` (name to folder) the table, or with ``replace`` put
        them in the place of the parts of those names."""
        with _PUBLISH:
            number, old = self._version(table)
            before = old["parts"] if old else {}
            fields = {f.name: f for f in schema.fields}
            if replace is not None and old:
                parts = {k: v for k, v in before.items() if k not in replace} | parts
                earlier = StructType.fromJson(old["schema"]).fields
                fields = {f.name: f for f in earlier} | {k: f for k, f in fields.items() if k not in {e.name for e in earlier}}
            content = json.dumps({"schema": StructType(list(fields.values())).jsonValue(), "parts": parts})
            folder = f"{self.path(table)}/versions"
            fs, temporary = self._fs(f"{folder}/.{uuid.uuid4().hex}")
            stream = fs.create(temporary)
            stream.write(bytearray(content.encode()))
            stream.close()
            if not fs.rename(temporary, self._fs(f"{folder}/{number + 1:010d}.json")[1]):
                raise RuntimeError(f"another process is writing {table}")
            # Frames read from the version before this one stay readable.
            for gone in self._replaced.pop(table, []):
                fs.delete(self._fs(gone)[1], True)
                self._made.discard(gone)
            self._replaced[table] = [f for f in before.values() if f not in parts.values() and f in self._made]

    def _write(self, df: DataFrame, table: str, partition: bool, arranged: bool = False) -> dict[str, str]:
        """Write rows to a new folder; returns the parts written."""
        folder = f"{self.path(table)}/data/{uuid.uuid4().hex}"
        if not partition:
            df.write.option("compression", "zstd").parquet(folder)
            parts = {"": folder}
        else:
            # Group each period's rows into few tasks, so a period becomes a few
            # files rather than one per task; adaptive execution splits a period
            # that is too large and merges small ones.
            rows = df if arranged else df.hint("rebalance", PERIOD)
            keep_files_open(self.spark)
            rows.write.option("compression", "zstd").partitionBy(PERIOD).parquet(folder)
            parts = {n.partition("=")[2]: f"{folder}/{n}" for n in self._names(folder) if n.startswith(f"{PERIOD}=")}
        self._made.update(parts.values())
        return parts

    def exists(self, table: str) -> bool:
        return self._version(table)[1] is not None

    def read(self, table: str, periods: list[str] | None = None) -> DataFrame | None:
        """The table, or only some periods of it; None when it was never written."""
        _, version = self._version(table)
        if version is None:
            return None
        schema = StructType.fromJson(version["schema"])
        folders = [f for name, f in sorted(version["parts"].items()) if periods is None or name in periods]
        return self.spark.read.schema(schema).parquet(*folders) if folders else self.spark.createDataFrame([], schema)

    def overwrite(self, df: DataFrame, table: str, period_from: Column | None = None,
                  replace_schema: bool = True, arranged: bool = False) -> DataFrame:
        """Replace a table's rows and schema; cut into periods when
        ``period_from`` gives the date a row's period derives from. ``df`` may
        be computed from the table itself. Without ``replace_schema`` a write
        that changes column names or types is refused.

        Rows are shuffled so that each period becomes a few files. ``arranged``
        says that each task's rows fall into few periods already, as those of
        raw files read in the order of their days do; they are then written
        where they are."""
        stored = None if replace_schema else self.read(table)
        if stored is not None and sorted(stored.dtypes) != sorted(df.dtypes):
            changed = sorted({name for name, _ in set(stored.dtypes) ^ set(df.dtypes)})
            raise SchemaChanged(f"{table} is stored with other columns: {changed}")
        rows = df if period_from is None or PERIOD in df.columns else df.withColumn(PERIOD, self.period_of(table, period_from))
        self._publish(table, df.drop(PERIOD).schema, self._write(rows, table, period_from is not None, arranged), None)
        return self.read(table)

    def put(self, df: DataFrame, table: str, part: str) -> None:
        """Write one named part of a table, in the place of an earlier one of
        that name, so a repeated batch replaces its own rows."""
        written = self._write(df, table, False)
        self._publish(table, df.schema, {part: written[""]}, [part])

    def by_day(self, df: DataFrame, table: str, day: Column) -> DataFrame:
        """Rows with their period and day, for a step that then deals them to
        tasks by these two. What such a step gives is ``arranged``."""
        return df.withColumns({PERIOD: self.period_of(table, day), DAY: day})

    def replace_periods(self, df: DataFrame, table: str, period_from: Column, periods: list[str],
                        arranged: bool = False) -> DataFrame:
        """Replace all rows of some periods (``arranged`` as in ``overwrite``)."""
        rows = df if PERIOD in df.columns else df.withColumn(PERIOD, self.period_of(table, period_from))
        self._publish(table, df.drop(PERIOD).schema, self._write(rows, table, True, arranged), periods)
        return self.read(table)

    def upsert(self, source: DataFrame, table: str, keys: list[str], preserve: list[str] | tuple[str, ...] = (),
               period_from: Column | None = None, periods: list[str] | None = None,
               span: tuple[dt.date, dt.date] | None = None) -> DataFrame:
        """Merge ``source`` into a table (see ``operators.merge.upsert``).

        For a table cut into periods only those the source touches are read and
        rewritten: ``periods`` when the caller knows them (a superset is fine),
        those of ``span`` when it knows the first and last day of the source,
        else the source's own. Stored rows of days that the source does not touch
        are copied where they are, without a shuffle.
        """
        if period_from is None:
            return self.overwrite(upsert(self.read(table), source, keys, preserve), table)
        if not self.exists(table):
            return self.replace_periods(source, table, period_from, [])
        return self.merge(source, table, period_from, lambda stored, new: upsert(
            stored, new, [PERIOD, DAY, *keys], preserve, dealt_by=[PERIOD, DAY]), periods, span)

    def merge(self, source: DataFrame, table: str, period_from: Column,
              combine: Callable[[DataFrame | None, DataFrame], DataFrame], periods: list[str] | None = None,
              span: tuple[dt.date, dt.date] | None = None) -> DataFrame:
        """Put what ``combine`` makes of a batch and the stored rows of its days in
        those rows' place (``periods`` and ``span`` as in ``upsert``).

        Both are given ``by_day``, and ``combine`` deals them to tasks by period
        and day. It gets None in the place of a table not yet written.
        """
        met = F.lit(True)
        if span is not None:
            periods, met = self.periods_between(*span), F.col(DAY).between(*map(F.lit, span))
        elif periods is None:
            # A few values: at most one row per calendar day, and the undated parts.
            found = source.select(self.period_of(table, period_from), period_from).distinct().collect()
            periods, days = sorted({r[0] for r in found}), {r[1] for r in found}
            met = F.when(F.col(DAY).isNull(), F.lit(None in days)).otherwise(F.col(DAY).isin(sorted(days - {None})))
        stored, new = self.read(table, periods), self.by_day(source, table, period_from)
        if stored is None:
            merged = combine(None, new)
        else:
            stored, met = self.by_day(stored, table, period_from), F.coalesce(met, F.lit(False))
            merged = combine(stored.where(met), new).unionByName(stored.where(~met), allowMissingColumns=True)
        return self.replace_periods(merged.drop(DAY), table, period_from, periods, arranged=True)


def register_table(wh: Warehouse, table: str, name: str) -> DataFrame:
    """Make a stored table known to SQL as ``name``, where it now lies.

    The catalog entry only points to the store's files. An entry of that name
    that points elsewhere, or holds data of its own, is not replaced.
    """
    spark = wh.spark
    _, version = wh._version(table)
    if version is None or len(version["parts"]) != 1:
        raise ValueError(f"{table} is not stored as one folder")
    if spark.catalog.tableExists(name):
        about = {r["col_name"]: r["data_type"] for r in spark.sql(f"DESCRIBE TABLE EXTENDED `{name}`").collect()}
        if about.get("Type") != "EXTERNAL" or f"/{TABLES.get(table, table)}/data/" not in about.get("Location", ""):
            raise ValueError(f"the catalog has another table or view named {name}")
        spark.sql(f"DROP TABLE `{name}`")
    (folder,) = version["parts"].values()
    spark.catalog.createTable(name, path=folder, source="parquet", schema=StructType.fromJson(version["schema"]))
    return spark.table(name)


def publish_model(wh: Warehouse, df: DataFrame, layer: str, name: str) -> DataFrame:
    """Publish a model the way its layer is served, so that SQL finds it by
    name: staging and intermediate models as session views (lazy, recomputed on
    read), gold models as stored tables."""
    if layer in ("staging", "intermediate"):
        df.createOrReplaceTempView(name)
        return df
    wh.overwrite(df, f"{layer}/{name}")
    return register_table(wh, f"{layer}/{name}", name)
