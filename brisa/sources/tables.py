"""Input tables of a lake snapshot, one Parquet dataset per name.

``balance_docs`` holds one nested row per landed balance file,
``weather_records`` one row per record of a landed weather file,
``downloads`` the download log, ``lake_objects`` the bucket listing and
``feeds`` the feed settings. Given the folder of a real raw lake, the listing is
taken from there instead.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from brisa.functions.text import day_from_parts, path_day
from brisa.sources.listing import list_objects


@dataclass(frozen=True)
class InputTables:
    spark: SparkSession
    root: str
    lake_root: str | None = None

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.root.rstrip('/')}/{name}.parquet")

    def feeds(self) -> DataFrame:
        return self.table("feeds")

    def balance_docs(self) -> DataFrame:
        """Balance files with their path day as ``file_day``."""
        docs = self.table("balance_docs")
        return docs.withColumn("file_day", day_from_parts("year", "month", "day"))

    def weather_records(self) -> DataFrame:
        """Weather records with their file's path day as ``file_day``."""
        return self.table("weather_records").withColumn("file_day", path_day("source_file"))

    def downloads(self) -> DataFrame:
        return self.table("downloads")

    def lake_objects(self) -> DataFrame:
        return self.table("lake_objects") if self.lake_root is None else list_objects(self.spark, self.lake_root)
