"""Spark session defaults and the shared work folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: UTC calendar arithmetic, adaptive execution
# (coalescing small shuffles, splitting skewed partitions), and no UI server.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", app_name: str = "brisa", shuffle_partitions: int = 8,
                  extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the library's defaults."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(DEFAULT_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


# What one task sorts at most, by Spark's estimate of the rows' size as stored (in
# memory they take some fifty times as much), and from where on that estimate
# only says that the size is unknown.
TASK_BYTES = 10 << 20
UNKNOWN_BYTES = 1 << 50


def dealt(df: DataFrame, *by: str) -> DataFrame:
    """Rows dealt to tasks by some columns, for a step that sorts each task's rows.

    The session's number of shuffle partitions holds until it would give a task
    more than ``TASK_BYTES``. From there on tasks grow in number and not in size,
    so that a sort stays in memory however large the table is. Not for joined rows,
    whose size Spark may take for the product of both sides'.
    """
    size = int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
    tasks = size // TASK_BYTES + 1
    few = size > UNKNOWN_BYTES or tasks <= int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(*by) if few else df.repartition(tasks, *by)


OPEN_FILES = "spark.sql.maxConcurrentOutputFileWriters"


def keep_files_open(spark: SparkSession) -> None:
    """Let a task that writes a table cut into folders keep a file open in each.
    Otherwise it first sorts all its rows by folder, on disk when they are many.
    A session that has its own setting keeps it."""
    if int(spark.conf.get(OPEN_FILES, "0")) == 0:
        spark.conf.set(OPEN_FILES, "100")


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and job outputs.

    It is read from ``spark.checkpoint.dir``. Only a local-mode session may
    lack one; it then gets a fresh folder of its own, because a machine-local
    folder would be invisible to executors on other hosts.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    folder = tempfile.mkdtemp(prefix="brisa-shared-")
    spark.sparkContext.setCheckpointDir(folder)
    return spark.sparkContext.getCheckpointDir()


def new_run_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the shared folder for one run of one job."""
    return f"{shared_dir(spark)}/brisa-runs/{purpose}-{uuid.uuid4().hex[:12]}"
