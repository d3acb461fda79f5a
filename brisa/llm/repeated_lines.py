"""Finds lines that many documents repeat and says which lines each may keep.

A line's key is the line without white space at its ends, A-Z as a-z. Keys that
are long enough and stand in enough documents stay only in the document with
the largest doc_id. Keys are named by 128 bits of hash, range-partitioned, and
read from the newest document to the oldest. The text itself does not travel:
the outcome is a keep bitmap per document, compressed to its runs.

A key of a third of all documents never gathers in one task. Documents are dealt
to slices first, and only the newest few documents of each slice, which settle
who else has to go, meet in the second reading.

Defined results: null and empty texts are one empty line and keep it; rows that
share a doc_id count as one document, each keeping its own lines; a missing
doc_id counts as the lowest; an empty table gives no rows; other columns, and
columns of the same names as those used here, stay as they are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from brisa.llm.tables import RunTables

#: Shortest key, in code points, and fewest documents that make a line repeated.
MIN_CHARS = 40
MIN_DOCUMENTS = 5
#: Parts that the documents of one key are dealt to.
SLICES = 64

_SPACE = " \t\n\x0b\f\r"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _key(line: Column) -> Column:
    bare = F.btrim(line, F.lit(_SPACE))
    # Text of single bytes only has no other capitals than A-Z.
    return F.when(F.octet_length(bare) == F.char_length(bare), F.lower(bare)).otherwise(
        F.translate(bare, _UPPER, _LOWER))


def _places(documents: DataFrame, min_chars: int) -> DataFrame:
    """(key_a, key_b, doc_id, version, line) of every line long enough."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    lines = documents.select("doc_id", F.xxhash64("text").alias("version"),
                             F.posexplode(F.split(text, "\n", -1)).alias("line", "content"))
    keys = lines.where(F.octet_length("content") >= min_chars).withColumn("key", _key(F.col("content")))
    return keys.where(F.char_length("key") >= min_chars).select(
        F.xxhash64("key").alias("key_a"), F.xxhash64(F.lit(1), "key").alias("key_b"), "doc_id", "version", "line")


def _newest_first(places: DataFrame, group: list[str]) -> DataFrame:
    """Each place with ``nth``: whether its document is the newest, second
    newest and so on of those that hold its key."""
    ranged = places.repartitionByRange(*group)
    return ranged.withColumn("nth", F.dense_rank().over(
        Window.partitionBy(*group).orderBy(F.desc_nulls_last("doc_id"))))


def _kept_runs(dropped: Column) -> Column:
    """Runs of lines between the dropped ones, as (start, end); the last run
    has no end, as it reaches to the end of the text."""
    starts = F.concat(F.array(F.lit(0)), F.transform(dropped, lambda i: i + 1))
    ends = F.concat(dropped, F.array(F.lit(None).cast("int")))
    runs = F.zip_with(starts, ends, lambda s, e: F.struct(s.alias("start"), e.alias("end")))
    return F.filter(runs, lambda r: r["end"].isNull() | (r["end"] > r["start"]))


def keep_bitmaps(documents: DataFrame, run: RunTables, min_chars: int = MIN_CHARS,
                 min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """(doc_id, version, keep) of each document that loses lines; version is
    the hash of its text, keep the runs of lines that stay."""
    places = run.keep(_places(documents, min_chars), "lines")
    dealt = places.withColumn("slice", F.pmod(F.xxhash64("doc_id"), F.lit(SLICES)).cast("int"))
    first = run.keep(_newest_first(dealt, ["key_a", "key_b", "slice"]).drop("slice"), "by-slice")
    # Whoever has this many newer documents in one slice alone has to go.
    beyond = F.col("nth") > min_documents
    second = _newest_first(first.where(~beyond).drop("nth"), ["key_a", "key_b"]).withColumn(
        "holders", F.max("nth").over(Window.partitionBy("key_a", "key_b")))
    own = ["doc_id", "version"]
    dropped = first.where(beyond).select(*own, "line").union(
        second.where((F.col("nth") > 1) & (F.col("holders") >= min_documents)).select(*own, "line"))
    return run.keep(dropped.groupBy(*own).agg(_kept_runs(F.array_sort(F.collect_set("line"))).alias("keep")), "keep")


def _kept(lines: Column, keep: Column) -> Column:
    runs = F.transform(keep, lambda r: F.slice(lines, r["start"] + 1, F.coalesce(r["end"], F.size(lines)) - r["start"]))
    return F.when(keep.isNull(), lines).otherwise(F.flatten(runs))


def _with_kept_lines(documents: DataFrame, run: RunTables) -> DataFrame:
    """(row, found) per document: its own columns, and in ``found`` the number
    of its lines and those it keeps."""
    bitmaps = keep_bitmaps(documents, run)
    rows = documents.select(F.struct("*").alias("row"), F.col("doc_id").alias("id"), F.xxhash64("text").alias("hash"))
    met = rows.join(bitmaps, F.col("id").eqNullSafe(F.col("doc_id")) & (F.col("hash") == F.col("version")), "left")
    text = F.coalesce(F.col("row.text").cast("string"), F.lit(""))
    # The lambda names the split text, so that it is split once and not once a run.
    found = F.transform(F.array(F.split(text, "\n", -1)), lambda lines: F.struct(
        F.size(lines).cast("long").alias("n_lines"), _kept(lines, F.col("keep")).alias("kept")))
    return met.select("row", F.element_at(found, 1).alias("found"))


def without_repeated_lines(documents: DataFrame) -> DataFrame:
    """The documents with their own columns, repeated lines taken out of the text."""
    run = RunTables(documents.sparkSession, "repeated-lines")
    rows = _with_kept_lines(documents, run)
    text = F.when(F.col("row.text").isNotNull(), F.array_join("found.kept", "\n"))
    return rows.select(F.col("row").withField("text", text).alias("row")).select("row.*")


def line_report(documents: DataFrame) -> DataFrame:
    """(doc_id, n_lines, n_dropped, kept_sha256) of every document."""
    rows = _with_kept_lines(documents, RunTables(documents.sparkSession, "repeated-lines"))
    return rows.select(
        "row.doc_id", "found.n_lines", (F.col("found.n_lines") - F.size("found.kept")).alias("n_dropped"),
        F.sha2(F.array_join("found.kept", "\n"), 256).alias("kept_sha256"))
