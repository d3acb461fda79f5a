"""Writer of the raw JSON lake: one named file per document.

Spark's file writers name their own files, but the lake layout names each
file after its scope, so documents are written by the tasks themselves with
Arrow's filesystem layer: each task writes its rows' files, through a
temporary name that is then moved into place, so a reader never sees half a
file and a retried task simply writes the same content again.
"""

from __future__ import annotations

from collections.abc import Iterator

import re

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def write_documents(docs: DataFrame, lake_root: str, overwrite: bool = False) -> DataFrame:
    """Write ``document`` to ``<lake_root>/<path>`` for every row.

    Existing files are kept unless ``overwrite``. Returns (path, written)
    per row; the work happens when the result is evaluated.
    """
    root = lake_root.rstrip("/")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import uuid

        import pyarrow.fs as pafs

        # Hadoop writes local addresses with one slash, Arrow needs three.
        local = root.removeprefix("file:") if "://" not in root else None
        fs, base = pafs.FileSystem.from_uri(f"file://{local}" if local else root)
        for batch in batches:
            written = []
            # Documents are written from the batch's own memory, not copied.
            for path, document in zip(batch.column("path"), batch.column("document")):
                target = f"{base}/{path.as_py()}"
                if not overwrite and fs.get_file_info(target).type != pafs.FileType.NotFound:
                    written.append(False)
                    continue
                folder, _, name = target.rpartition("/")
                fs.create_dir(folder, recursive=True)
                temporary = f"{folder}/.{name}.{uuid.uuid4().hex}.tmp"
                with fs.open_output_stream(temporary) as out:
                    out.write(document.as_buffer())
                fs.move(temporary, target)
                written.append(True)
            yield pa.RecordBatch.from_arrays([batch.column("path"), pa.array(written, pa.bool_())], ["path", "written"])

    return docs.select("path", "document").mapInArrow(write, "path string, written boolean")


def land_raw(selection: DataFrame, lake_root: str, inventory: DataFrame | None = None,
             overwrite: bool = False) -> DataFrame:
    """Land a selection of documents (see ``operators.lake.landing_selection``)
    in the day-partitioned layout. Days already in ``inventory`` are skipped
    unless ``overwrite``; the anti-join runs before any file is touched."""
    if inventory is not None and not overwrite:
        present = inventory.select("source", "dataset", "scope", inventory["raw_date"].alias("requested_date"))
        selection = selection.join(present, ["source", "dataset", "scope", "requested_date"], "left_anti")
    return write_documents(selection, lake_root, overwrite)


def write_manifests(missing: DataFrame, lake_root: str) -> DataFrame:
    """Write the manifests that ``operators.lake.missing_manifests`` found, one
    JSON file each: beside the data file if it lies under ``lake_root``, else
    in a folder there named after its bucket."""
    inside = f"^(?:{re.escape(lake_root.rstrip('/'))}/|[^:/]+:/+)"
    document = F.to_json(F.struct("source", "dataset", "scope", "requested_date", "downloaded_at", "content_length"))
    return write_documents(missing.select(F.regexp_replace("manifest_path", inside, "").alias("path"),
                                          document.alias("document")), lake_root)
