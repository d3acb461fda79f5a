"""A stream that validates download attempts and lands them as they are
logged, one raw file per feed, scope and day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from brisa.operators import lake
from brisa.sinks import raw as raw_sink
from brisa.sinks.tables import Warehouse
from brisa.operators.silver import latest_per_key
from brisa.streaming.facts import append_batch

LANDED_KEYS = ["source", "dataset", "scope", "requested_date"]


def apply_landing_batch(wh: Warehouse, lake_root: str, batch: DataFrame, batch_id: int) -> None:
    """Quarantine invalid attempts, then land each key's newest valid attempt
    when it is newer than what is already landed."""
    validated = lake.validate_payloads(batch).persist()
    append_batch(wh, validated.where(F.col("status") != "valid").select(
        "download_id", "source", "dataset", "scope", "requested_date", "status"), "quarantine_downloads", batch_id)
    candidates = lake.landing_selection(validated).withColumn("landed_batch", F.lit(batch_id).cast("long"))
    current = wh.read("landed_files")
    cols = [*LANDED_KEYS, "path", "download_id", "downloaded_at", "landed_batch"]
    rows = candidates.select(*cols) if current is None else current.select(*cols).unionByName(candidates.select(*cols))
    # Of equal attempts the one already landed stays, with the batch it came in.
    state = latest_per_key(rows, LANDED_KEYS, [F.col("downloaded_at").desc(), F.col("download_id").desc(),
                                               F.col("landed_batch")])
    state = wh.overwrite(state, "landed_files")
    # A repeated batch finds its own rows here and lands them again, alike.
    new = candidates.join(state.where(F.col("landed_batch") == batch_id).select("download_id"), "download_id", "left_semi")
    raw_sink.write_documents(new, lake_root, overwrite=True).count()
    append_batch(wh, lake.raw_manifest(new), "manifest_stream", batch_id)
    validated.unpersist()


def stream_landing(spark: SparkSession, landing_dir: str, landing_schema: StructType, wh: Warehouse,
                   lake_root: str, checkpoint: str, files_per_batch: int = 7) -> DataFrame:
    """Land download attempts arriving in ``landing_dir`` until all present
    have been processed; returns one row per landed file."""
    source = (spark.readStream.schema(landing_schema).option("maxFilesPerTrigger", files_per_batch)
              .parquet(landing_dir))
    query = (source.writeStream.foreachBatch(lambda b, i: apply_landing_batch(wh, lake_root, b, i))
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
    return wh.read("landed_files").select(*LANDED_KEYS, "path", "download_id")
