"""Intermediate tables of one run, in the session's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from brisa.session import new_run_dir


class RunTables:
    """Writes intermediate results as Parquet where every executor can read
    them, so a lost executor costs a reread and not a recomputation."""

    def __init__(self, spark: SparkSession, purpose: str):
        self.spark = spark
        self.root = new_run_dir(spark, purpose)
        self._made: list[str] = []

    def keep(self, df: DataFrame, name: str, rows_at_once: int | None = None) -> DataFrame:
        """Write a table and return it as read back. Spark buffers and decodes
        many rows together; where each row holds megabytes, ``rows_at_once``
        keeps those few, however many there are in a file."""
        path = f"{self.root}/{len(self._made)}-{name}"
        options = {"parquet.block.row.count.limit": str(rows_at_once)} if rows_at_once else {}
        df.write.options(**options).parquet(path)
        self._made.append(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def drop(self, keep_last: int = 0) -> None:
        """Delete this run's tables but the last ``keep_last``."""
        jvm, conf = self.spark._jvm, self.spark._jsc.hadoopConfiguration()
        gone = self._made[:len(self._made) - keep_last]
        for path in gone:
            folder = jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(conf).delete(folder, True)
        self._made = self._made[len(gone):]
