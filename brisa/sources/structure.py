"""The structure of a feed's documents, taken from the documents themselves.

A field is a text, number or boolean somewhere in a JSON document, named by the
keys that lead to it, joined by dots; arrays add nothing to the name. A feed may
add fields or write them as another type from one day to the next, so a field's
type is part of what is found. A document that is not JSON counts as one field
without a name, of the type 'unreadable'.
"""

from __future__ import annotations

import datetime as dt
import json
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brisa.sources.raw import read_documents

_COUNTS = "file_day date, field string, type string, filled long"
_VALUES = "array<struct<field:string,place:string,type:string,value:string>>"
_VALUE_LISTS = pa.list_(pa.struct([(n, pa.string()) for n in ("field", "place", "type", "value")]))
DOCUMENTS_AT_ONCE = 100


class _Number(str):
    """A JSON number, as written."""


def leaves(document: str | None) -> Iterator[tuple[str, str, str, str]]:
    """(field, place, type, value) of every non-null value of a document, in
    its order; the place is a JSON path with the positions in arrays."""
    if document is None:
        return
    try:
        whole = json.loads(document, parse_int=_Number, parse_float=_Number, parse_constant=_Number)
    except (ValueError, RecursionError):
        yield "", "$", "unreadable", document
        return
    ahead = [("", "$", whole)]
    while ahead:
        field, place, value = ahead.pop()
        if isinstance(value, dict):
            ahead += [(f"{field}.{k}" if field else k, f"{place}['{k}']", v) for k, v in reversed(value.items())]
        elif isinstance(value, list):
            ahead += [(field, f"{place}[{i}]", v) for i, v in reversed(list(enumerate(value)))]
        elif isinstance(value, bool):
            yield field, place, "boolean", str(value).lower()
        elif value is not None:
            yield field, place, "number" if isinstance(value, _Number) else "text", str(value)


def _count_fields(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for day, document in zip(batch.column("file_day").to_pylist(), batch.column("document")):
            found = Counter((field, kind) for field, _, kind, _ in leaves(document.as_py()))
            rows += [(day, field, kind, n) for (field, kind), n in found.items()]
        columns = list(zip(*rows)) or [()] * 4
        kinds = (pa.date32(), pa.string(), pa.string(), pa.int64())
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                         ["file_day", "field", "type", "filled"])


def found_fields(documents: DataFrame) -> DataFrame:
    """(field, type, filled, documents, first_day) over (file_day, document).

    Each task counts within a document first, so what is shuffled depends on
    the number of fields and not on the length of the arrays that hold them.
    """
    counts = documents.select("file_day", "document").mapInArrow(_count_fields, _COUNTS)
    return counts.groupBy("field", "type").agg(
        F.sum("filled").alias("filled"), F.count(F.lit(1)).alias("documents"), F.min("file_day").alias("first_day"))


def _some(documents: DataFrame, what: str) -> DataFrame:
    if documents.isEmpty():
        raise ValueError(f"{what} has no documents")
    return documents


def fields_of_day(spark: SparkSession, lake_root: str, feed: tuple[str, str], day: dt.date) -> DataFrame:
    """The fields of one day's documents. A day without any is an error."""
    documents = _some(read_documents(spark, lake_root, feed, day, day), f"{day}")
    return found_fields(documents).drop("first_day")


def _outside(known: set[tuple[str, str]]):
    """Lists a document's values whose field and type are not in ``known``."""
    def found(documents: pa.Array) -> pa.Array:
        return pa.array([[dict(zip(("field", "place", "type", "value"), leaf)) for leaf in leaves(d.as_py())
                          if (leaf[0], leaf[2]) not in known] for d in documents], _VALUE_LISTS)

    def outside(documents: pa.Array) -> pa.Array:
        # Values take many times as much memory in Python as in Arrow, so only
        # those of a few documents are there at once.
        return pa.concat_arrays([found(documents[i:i + DOCUMENTS_AT_ONCE])
                                 for i in range(0, max(len(documents), 1), DOCUMENTS_AT_ONCE)])

    outside.__annotations__ = {"documents": pa.Array, "return": pa.Array}
    return F.arrow_udf(outside, _VALUES)


def read_by_sample(spark: SparkSession, lake_root: str, feed: tuple[str, str], sample_day: dt.date,
                   start: dt.date | None = None, end: dt.date | None = None) -> DataFrame:
    """The feed's documents under the structure of one sample day.

    The columns are ``source_file``, ``file_day`` and the sample's own. What a
    document holds beyond the sample's structure, be it a new field or a known
    one of another type, is NULL there and kept in ``rescued``, each value with
    its field, its place in the document and its type.
    """
    sample = _some(read_documents(spark, lake_root, feed, sample_day, sample_day), f"the sample day {sample_day}")
    # One day has a row per field and type, and a file per scope.
    known = {(r["field"], r["type"]) for r in found_fields(sample).collect()}
    files = [r["source_file"] for r in sample.select("source_file").collect()]
    schema = spark.read.option("multiLine", True).json(files).schema
    rows = read_documents(spark, lake_root, feed, start, end).select(
        "source_file", "file_day", F.from_json("document", schema).alias("parsed"),
        _outside(known)("document").alias("rescued"))
    return rows.select("source_file", "file_day", "parsed.*", "rescued")


def fields_by_sample(spark: SparkSession, lake_root: str, feed: tuple[str, str], sample_day: dt.date,
                     start: dt.date, end: dt.date) -> DataFrame:
    """The fields of a range of days, and whether the sample day has them too."""
    sample = _some(read_documents(spark, lake_root, feed, sample_day, sample_day), f"the sample day {sample_day}")
    documents = _some(read_documents(spark, lake_root, feed, start, end), f"{start} to {end}")
    known = found_fields(sample).select("field", "type", F.lit(True).alias("known"))
    return found_fields(documents).join(known, ["field", "type"], "left").select(
        "field", "type", F.coalesce("known", F.lit(False)).alias("in_sample"), "filled", "documents", "first_day")
