"""Fingerprints documents by closed syncmers over their words.

A run of five words is an anchor if, of the four word pairs inside it, the one
with the lowest hash is the first or the last. That depends on these five words
alone, so a passage keeps its anchors wherever it stands and whatever surrounds
it. A fingerprint lists a text's anchors in order; two texts are alike as far
as they share anchors and as these follow one another in both.

All of it is built from column functions. Defined results: null and empty texts
have an empty fingerprint, alike to each other and to nothing else; shorter
texts have one anchor, the whole of it; case and white space make no difference.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WORDS = 5
HEX = 8
#: Slices of documents in which neighbours are looked for, as a power of two.
SLICE_BITS = 10


def _let(value: Column, then: Callable[[Column], Column]) -> Column:
    """``then`` of a value that is computed once, however often it is used."""
    return F.element_at(F.transform(F.array(value), then), 1)


def _neighbours(items: Column, apart: int, join: Callable[[Column, Column], Column]) -> Column:
    """``join`` of each item with the one ``apart`` places on."""
    def of(x: Column) -> Column:
        count = F.greatest(F.size(x) - apart, F.lit(0))
        return F.zip_with(F.slice(x, F.lit(1), count), F.slice(x, F.lit(1 + apart), count), join)

    return _let(items, of)


def anchors(text: Column) -> Column:
    """The distinct anchors of a text, in order, as array<long>."""
    words = F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[ \t\n\x0B\f\r]+"), lambda w: w != "")
    hashes = F.transform(words, lambda w: F.xxhash64(w))

    def closed(pairs: Column) -> Column:
        lower = lambda a, b: F.least(a, b)
        lowest = _neighbours(_neighbours(pairs, 1, lower), 2, lower)
        name = lambda i: F.xxhash64(F.get(pairs, i), F.get(pairs, i + 2), F.get(pairs, i + 3))
        edge = lambda low, i: F.when((low == F.get(pairs, i)) | (low == F.get(pairs, i + 3)), name(i))
        return F.array_distinct(F.array_compact(F.transform(lowest, edge)))

    def of(h: Column) -> Column:
        short = F.when(F.size(h) > 0, F.array(F.xxhash64(h))).otherwise(F.array().cast("array<bigint>"))
        return F.when(F.size(h) < WORDS, short).otherwise(_let(_neighbours(h, 1, lambda a, b: F.xxhash64(a, b)), closed))

    return F.transform(_let(hashes, of), lambda a: a.bitwiseAND(F.lit((1 << 4 * HEX) - 1)))


def as_text(found: Column) -> Column:
    """Anchors as hexadecimal digits, ``HEX`` for each."""
    return F.array_join(F.transform(found, lambda a: F.lpad(F.lower(F.hex(a)), HEX, "0")), "")


def in_order(found: Column) -> Column:
    """Anchors, each also with the one that follows it: a shared passage shares
    both, a shuffled one only the anchors."""
    return _let(found, lambda a: F.concat(a, _neighbours(a, 1, lambda x, y: F.xxhash64(x, y))))


def likeness(a: Column, b: Column) -> Column:
    """Share of the larger text's anchors and neighbours, as ``in_order`` gives
    them, that the other has too."""
    larger = F.greatest(F.size(a), F.size(b))
    return F.when(larger == 0, 1.0).otherwise(F.size(F.array_intersect(a, b)) / larger)


def fingerprints(documents: DataFrame) -> DataFrame:
    """The documents with ``fingerprint``, hexadecimal text."""
    return documents.withColumn("fingerprint", as_text(anchors(F.col("text"))))


def compare_versions(versions: DataFrame) -> DataFrame:
    """Fingerprints texts beside an edited version and an unrelated text.

    Takes doc_id, text, edited and other; returns each text's length, both
    fingerprints and how alike the text is to its edit and to the other.
    """
    text = F.coalesce("text", F.lit(""))
    found = versions.select(
        "doc_id", F.length(text).cast("long").alias("n_chars"), F.sha2(F.coalesce("edited", F.lit("")), 256).alias("edited_sha256"),
        anchors(text).alias("a"), anchors(F.col("edited")).alias("e"), anchors(F.col("other")).alias("o"))
    found = found.select("*", *(in_order(F.col(name)).alias(f"{name}_order") for name in "aeo"))
    return found.select(
        "doc_id", "n_chars", "edited_sha256", as_text(F.col("a")).alias("fingerprint"),
        as_text(F.col("e")).alias("edited_fingerprint"),
        likeness(F.col("a_order"), F.col("e_order")).alias("near_edited"),
        likeness(F.col("a_order"), F.col("o_order")).alias("near_next"))


def with_next(documents: DataFrame) -> DataFrame:
    """(doc_id, text, next) where next is the text of the document with the
    next lower id; after the lowest comes the highest.

    The ids are cut at their quantiles, so that slices are of like size however
    the ids are spread, and no task orders all documents. A slice's last document
    is followed by the first of the next slice that has any. Rows that share an
    id follow one another by text; rows without one do so apart from the rest,
    the last of them followed by the highest id.
    """
    slices = 1 << SLICE_BITS
    cuts = documents.agg(F.percentile_approx("doc_id", [i / slices for i in range(1, slices)], 10 * slices)).first()[0]
    bounds = F.array(*(F.lit(c).cast("long") for c in cuts or [0] * (slices - 1)))
    # Halving finds how many cuts lie below the id.
    steps = F.array(*(F.lit(1 << b) for b in reversed(range(SLICE_BITS))))
    part = F.aggregate(steps, F.lit(0), lambda at, step: F.when(
        F.get(bounds, at + step - 1) < F.col("doc_id"), at + step).otherwise(at))
    rows = documents.select("doc_id", "text", F.when(F.col("doc_id").isNull(), -1).otherwise(part).alias("part"))
    firsts = rows.groupBy("part").agg(F.max("doc_id").alias("first_id"))
    around = Window.orderBy(F.desc("part"))
    after = firsts.select("part", F.coalesce(
        F.lead("first_id").over(around), F.first("first_id").over(around)).alias("next_id"))
    texts = rows.select(F.col("doc_id").alias("next_id"), "text").join(F.broadcast(after), "next_id")
    heads = texts.groupBy("part").agg(F.struct(F.max("text").alias("text")).alias("head"))
    inside = Window.partitionBy("part").orderBy(F.desc_nulls_last("doc_id"), F.desc_nulls_last("text"))
    found = rows.withColumn("following", F.lead(F.struct("text")).over(inside))
    return found.join(heads, "part", "left").select(
        "doc_id", "text", F.coalesce("following", "head")["text"].alias("next"))
