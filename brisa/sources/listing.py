"""The files of a real lake folder, as a table like a bucket listing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def qualified(spark: SparkSession, folder: str) -> str:
    """A folder's address as Spark writes it in file paths."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(path).toString()


def list_objects(spark: SparkSession, lake_root: str) -> DataFrame:
    """(path, size_bytes, modified_at) of every file below ``lake_root``.

    The contents are not read: Spark lists the folders in parallel and takes
    the columns from the file status. Names that start with a dot or an
    underscore, such as files still being written, are left out.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(lake_root)
    return files.select("path", F.col("length").alias("size_bytes"), F.col("modificationTime").alias("modified_at"))
