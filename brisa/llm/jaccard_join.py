"""Links documents whose word shingles overlap: an exact similarity join.

A document is the set of its five-word shingles. The set is kept as a parity
sketch: a long string of bits in which every shingle flips one. The bits in
which two sketches differ never outnumber the shingles in which their sets
differ, and for a Jaccard similarity of 0.8 those are at most a quarter of
the smaller set. Cut both sketches into more blocks than that, and at least
one block must be equal. Documents therefore meet on equal blocks, per band
of sizes, and only those that meet are compared exactly.

Defined results: white space alone, an empty text and null give an empty set,
linked with nothing; fewer than five words are one shingle; repeated rows and
exact copies share a component; columns other than doc_id and text are
ignored; an empty table gives an empty result. Sets are told apart by 64-bit
hashes.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brisa.llm.links import groups, shared_buckets
from brisa.llm.tables import RunTables
from brisa.llm.words import long_lists, longs, mix, shingle_set, texts_of

PERCENT = 80
#: Up to this size each shingle is a block of its own; each further band
#: spans sizes up to four times as large.
SMALLEST_BAND = 256
SKETCH_WORDS = 8
#: Shingles repeated within this many are counted as possibly common.
COUNTED_AT_ONCE = 1 << 21
#: At most so many common shingles are told apart from rare ones, 8 bytes each.
#: They only order the blocks, so the links found do not depend on them.
COMMON_KEPT = 500_000


def set_class(shingles: np.ndarray) -> int:
    """The name that equal sets share."""
    return int(mix(np.array([mix(shingles ^ np.uint64(len(shingles))).sum(dtype=np.uint64)], np.uint64))[0])


def short_sketch(shingles: np.ndarray) -> np.ndarray:
    """A parity sketch of 64 * SKETCH_WORDS bits."""
    flips = np.bincount((shingles % np.uint64(64 * SKETCH_WORDS)).astype(np.int64), minlength=64 * SKETCH_WORDS)
    return np.packbits(flips.astype(np.uint8) & 1).view(np.uint64)


def bands(n: int) -> list[int]:
    """Upper sizes of the bands in which a set of ``n`` meets others: its own,
    and the one below if a set there may be similar."""
    top = SMALLEST_BAND
    while top < n:
        top *= 4
    return [top] if top == SMALLEST_BAND or n > top // 4 * 100 // PERCENT else [top, top // 4]


def block_keys(shingles: np.ndarray, common: np.ndarray) -> np.ndarray:
    """The blocks by which a set meets others. A block's key is the XOR of its
    flipped bits' hashes; it is odd if all its shingles are common.

    Of the blocks that hold anything, two similar sets share all but a quarter
    of the smaller set's size. So if both order theirs by one rule, a quarter
    and one more from the front are enough. The rule puts blocks with rare
    shingles first, then full ones.
    """
    n = len(shingles)
    if not n:
        return shingles
    rare = np.ones(n, bool)
    if len(common):
        at = np.searchsorted(common, shingles)
        rare = common[np.minimum(at, len(common) - 1)] != shingles
    spread = mix(shingles)
    keys = []
    for top in bands(n):
        if top == SMALLEST_BAND:
            key, full, some_rare = spread + np.uint64(top), np.ones(n, np.int64), rare
        else:
            block = spread % np.uint64(top // 2)
            order = np.argsort(block)
            starts = np.flatnonzero(np.diff(block[order], prepend=np.uint64(top)))
            held = np.bitwise_xor.reduceat(mix(spread + np.uint64(top))[order], starts)
            key = mix(held + block[order][starts])
            full = np.diff(starts, append=n)
            some_rare = np.logical_or.reduceat(rare[order], starts)
        # One number per block: rare before common, full before sparse, then by key.
        rank = key >> np.uint64(7) | (63 - np.minimum(full, 63)).astype(np.uint64) << np.uint64(57)
        rank |= (~some_rare).astype(np.uint64) << np.uint64(63)
        wanted = min(n * (100 - PERCENT) // PERCENT + 1, len(rank))
        front = np.argpartition(rank, wanted - 1)[:wanted]
        keys.append(key[front] & ~np.uint64(1) | (~some_rare[front]).astype(np.uint64))
    return np.concatenate(keys)


def _profile(batches):
    """One row per document, and rows of shingles that many of them hold."""
    names = ["doc_id", "text_hash", "n", "class", "sketch", "shingle", "held"]
    kind = pa.list_(pa.int64())

    def often(pool: list[np.ndarray]):
        found, times = np.unique(np.concatenate(pool), return_counts=True)
        found, times = found[times >= 4], times[times >= 4]
        none = pa.nulls(len(found), pa.int64())
        return pa.RecordBatch.from_arrays([none, none, none, none, pa.nulls(len(found), kind), longs(found),
                                           pa.array(times)], names)

    pool, pooled = [], 0
    for batch in batches:
        sets = [shingle_set(t) for t in texts_of(batch.column(2))]
        none = pa.nulls(len(sets), pa.int64())
        yield pa.RecordBatch.from_arrays(
            [*batch.columns[:2], pa.array([len(s) for s in sets], pa.int64()), longs([set_class(s) for s in sets]),
             long_lists([short_sketch(s) for s in sets]), none, none], names)
        for s in sets:
            pool.append(s)
            pooled += len(s)
            if pooled >= COUNTED_AT_ONCE:
                yield often(pool)
                pool, pooled = [], 0
    if pool:
        yield often(pool)


def _blocks(common):
    def run(batches):
        seen = set()  # equal sets give equal rows: once per task is enough
        for batch in batches:
            classes, keys = [], []
            for text in texts_of(batch.column(0)):
                shingles = shingle_set(text)
                name = set_class(shingles)
                if name not in seen and len(shingles):
                    seen.add(name)
                    classes.append(name)
                    keys.append(block_keys(shingles, common.value))
            yield pa.RecordBatch.from_arrays(
                [longs(np.repeat(np.array(classes, np.uint64), [len(k) for k in keys])),
                 longs(np.concatenate(keys) if keys else [])], ["class", "key"])
    return run


def _sets(batches):
    for batch in batches:
        sets = [shingle_set(t) for t in texts_of(batch.column(3))]
        yield pa.RecordBatch.from_arrays([*batch.columns[:3], long_lists(sets)], ["class", "n", "sketch", "set"])


def _linked(documents: DataFrame) -> DataFrame:
    """(doc_id, text_hash, n_shingles, first) per document, where first is the
    smallest (doc_id, text_hash) reachable over links."""
    spark = documents.sparkSession
    run = RunTables(spark, "jaccard-join")
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_hash"),
                             F.col("text").cast("string").alias("text"))
    profile = run.keep(texts.mapInArrow(
        _profile, "doc_id long, text_hash long, n long, class long, sketch array<long>, shingle long, held long"),
        "profile")
    docs = profile.where("n IS NOT NULL").select("doc_id", "text_hash", "n", "class", "sketch")
    common = (profile.where("held IS NOT NULL").groupBy("shingle").agg(F.sum("held").alias("held"))
              .orderBy(F.desc("held"), "shingle").limit(COMMON_KEPT).select("shingle").toPandas()["shingle"])
    sent = spark.sparkContext.broadcast(np.sort(common.to_numpy(np.int64).view(np.uint64)))

    buckets = shared_buckets(texts.select("text").mapInArrow(_blocks(sent), "class long, key long"), run)
    met = buckets.select("class").union(buckets.select("head")).distinct()
    chosen = (docs.where("n > 0 AND doc_id IS NOT NULL").join(met, "class", "left_semi").groupBy("class")
              .agg(F.min_by(F.struct("doc_id", "text_hash", "n", "sketch"), F.struct("doc_id", "text_hash")).alias("d"))
              .select("class", "d.*"))
    sets = run.keep(texts.join(chosen, ["doc_id", "text_hash"]).select("class", "n", "sketch", "text")
                    .mapInArrow(_sets, "class long, n long, sketch array<long>, set array<long>")
                    .dropDuplicates(["class"]), "sets")
    roots = groups(buckets, sets, run, PERCENT)

    own = F.struct("doc_id", "text_hash")
    named = docs.join(roots, F.col("class") == F.col("node"), "left").select(
        "doc_id", "text_hash", "n", F.when(F.col("n") > 0, F.coalesce("root", "class")).alias("group"))
    lowest = named.where("group IS NOT NULL").groupBy("group").agg(F.min(own).alias("first"))
    result = run.keep(named.join(lowest, "group", "left").select(
        "doc_id", "text_hash", F.col("n").alias("n_shingles"), F.coalesce("first", own).alias("first")), "result")
    run.drop(keep_last=1)
    return result


def jaccard_components(documents: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every row of ``documents``.

    component_id is the smallest doc_id reachable over links between documents
    with a shingle similarity of at least 0.8; a row that links with nothing
    has its own. The link graph is complete: no pair in reach is left out.
    """
    return _linked(documents).select("doc_id", "n_shingles", F.col("first.doc_id").alias("component_id"))


def one_of_each_group(documents: DataFrame) -> DataFrame:
    """The documents without near copies: of each group of linked documents the
    one with the smallest doc_id stays, of repeated rows one."""
    key = ["doc_id", "text_hash"]
    linked = _linked(documents).withColumn("stays", F.struct(*key) == F.col("first"))
    rows = documents.select(F.struct("*").alias("row"), F.col("doc_id").cast("long").alias("doc_id"),
                            F.xxhash64("text").alias("text_hash"))
    rest = rows.join(linked.where("NOT stays").select(key).distinct(), key, "left_anti")
    repeated = linked.where("stays").groupBy(key).count().where("count > 1").select(key)
    if not repeated.isEmpty():
        rest = rest.join(repeated, key, "left_anti").unionByName(
            rest.join(repeated, key, "left_semi").dropDuplicates(key))
    return rest.select("row.*")
