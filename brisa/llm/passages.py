"""Finds passages that repeat across documents, exactly or nearly.

Line breaks are no guide to what was copied, so a paragraph here is a run of
25 words that starts where a word sequence has the lowest hash of its
surroundings. Copied text has the same starts wherever it was pasted: any
shared passage of 50 words holds at least one whole common paragraph.

Paragraphs meet where a MinHash value is equal. Parity sketches of 64 bits tell
which have a similar one in their bucket; of those, few in most texts, the exact
word shingles are compared until the clusters are complete. The first paragraph
of a cluster, by document and position, stays; the others are for removal.

With two bands of one value a pair of 0.8 similarity meets with a chance of
96%, one of 0.9 with 99%, an equal pair always. Defined results: null, empty
and short texts have no paragraphs; repeated rows of one doc_id count as one
text at the same places; words are compared as in ``words``.
"""

from __future__ import annotations

from itertools import chain

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from brisa.llm.links import groups, shared_buckets
from brisa.llm.tables import RunTables
from brisa.llm.words import SHINGLE, longs, mix, sequence_hashes, texts_of, word_hashes

LENGTH = 25
PERCENT = 80
BANDS = 2
#: Sets of at most 21 shingles that reach 0.8 differ in at most this many.
APART = 4
#: Larger buckets are split into finer ones before sketches are compared.
MOST = 256


def starts_of(shingles: np.ndarray) -> np.ndarray:
    """Where paragraphs start: the lowest shingle of each ``LENGTH`` in a row,
    the last of equals."""
    room = len(shingles) - (LENGTH - SHINGLE)
    if room <= 0:
        return np.empty(0, np.int64)
    order = mix(shingles[:room])
    if room <= LENGTH:
        return np.array([room - 1 - int(np.argmin(order[::-1]))])
    windows = sliding_window_view(order, LENGTH)[:, ::-1]
    # The lowest of a window never stands before that of the window before it.
    lowest = np.arange(len(windows)) + LENGTH - 1 - windows.argmin(axis=1)
    return lowest[np.diff(lowest, prepend=-1) != 0]


def _paragraph_sets(shingles: np.ndarray, starts: np.ndarray) -> np.ndarray:
    return shingles[starts[:, None] + np.arange(LENGTH - SHINGLE + 1)]


def band_keys(sets: np.ndarray) -> np.ndarray:
    """One row of keys per paragraph, one column per band."""
    factors = mix(np.arange(1, BANDS + 1, dtype=np.uint64)) | np.uint64(1)
    return np.stack([mix((sets * f).min(axis=1) + np.uint64(b)) for b, f in enumerate(factors)], axis=1)


def parity(sets: np.ndarray) -> np.ndarray:
    """64 bits per paragraph; each distinct shingle flips one."""
    ordered = np.sort(sets, axis=1)
    flips = np.uint64(1) << (ordered & np.uint64(63))
    flips[:, 1:][ordered[:, 1:] == ordered[:, :-1]] = 0
    return np.bitwise_xor.reduce(flips, axis=1)


def _classes(sets: np.ndarray) -> np.ndarray:
    """Equal paragraphs, word for word, share a class."""
    places = mix(np.arange(1, sets.shape[1] + 1, dtype=np.uint64)) | np.uint64(1)
    return mix((sets * places).sum(axis=1, dtype=np.uint64))


def _paragraphs(batches):
    for batch in batches:
        found, starts = [], []
        for text in texts_of(batch.column(1)):
            shingles = sequence_hashes(word_hashes(text), SHINGLE)
            starts.append(starts_of(shingles))
            found.append(_classes(_paragraph_sets(shingles, starts[-1])) if len(starts[-1]) else starts[-1].view(np.uint64))
        ids = batch.column(0).take(pa.array(np.repeat(np.arange(len(starts)), [len(x) for x in starts])))
        yield pa.RecordBatch.from_arrays([ids, pa.array(np.concatenate([np.empty(0, np.int64), *starts])),
                                          longs(np.concatenate([np.empty(0, np.uint64), *found]))],
                                         ["doc_id", "start", "class"])


def _bands(batches):
    for batch in batches:
        classes, sketches, keys = [np.empty(0, np.uint64)], [np.empty(0, np.uint64)], [np.empty((0, BANDS), np.uint64)]
        for text in texts_of(batch.column(0)):
            shingles = sequence_hashes(word_hashes(text), SHINGLE)
            starts = starts_of(shingles)
            if len(starts):
                sets = _paragraph_sets(shingles, starts)
                classes.append(_classes(sets))
                sketches.append(parity(sets))
                keys.append(band_keys(sets))
        # Equal paragraphs give equal rows: once per batch is enough.
        found, first = np.unique(np.concatenate(classes), return_index=True)
        yield pa.RecordBatch.from_arrays(
            [longs(np.concatenate(keys)[first].ravel()), longs(np.repeat(found, BANDS)),
             longs(np.repeat(np.concatenate(sketches)[first], BANDS))], _MEMBER)


_MEMBER = ["key", "class", "sketch"]


def near_another(bucket: np.ndarray, sketch: np.ndarray) -> np.ndarray:
    """Which members have one in their bucket with a like sketch. Buckets are
    numbered from 0 and stand one after another."""
    end = np.cumsum(np.bincount(bucket))[bucket]
    near = np.zeros(len(bucket), bool)
    rows, step = np.arange(len(bucket)), 1
    while len(rows := rows[rows + step < end[rows]]):
        like = rows[np.bitwise_count(sketch[rows] ^ sketch[rows + step]) <= APART]
        near[like] = near[like + step] = True
        step += 1
    return near


def _meet(batches):
    """Reads members sorted by key and class as a stream and gives those with a
    like one in their bucket. All members of a bucket of more than ``MOST`` are
    given unseen, with large = true."""
    held, passed = np.empty((3, 0), np.int64), None
    for batch in chain(batches, [None]):
        rows = held
        if batch is not None:
            rows = np.concatenate([held, np.stack([c.to_numpy() for c in batch.columns])], axis=1)
        if not rows.shape[1]:
            continue
        rows = rows[:, np.append(True, (rows[:2, 1:] != rows[:2, :-1]).any(axis=0))]
        bucket = np.cumsum(np.diff(rows[0], prepend=rows[0, :1]) != 0)
        large = np.bincount(bucket)[bucket] > MOST
        if passed is not None:
            large |= rows[0] == passed
        # The last bucket may go on in the next batch.
        wait = (bucket == bucket[-1]) & ~large & (batch is not None)
        passed = rows[0, -1] if large[-1] else None
        held = rows[:, wait]
        given = large.copy()
        small = np.flatnonzero(~large & ~wait)
        if len(small):
            _, number = np.unique(bucket[small], return_inverse=True)
            given[small] = near_another(number, rows[2, small].view(np.uint64))
        yield pa.RecordBatch.from_arrays([*map(pa.array, rows[:, given]), pa.array(large[given])], [*_MEMBER, "large"])


def _shared_keys(members: DataFrame, run: RunTables) -> DataFrame:
    """(key, class) such that similar paragraphs that share a bucket share a
    key. Keys that may have very many members are odd."""
    meet = lambda df: df.repartition("key").sortWithinPartitions("key", "class").mapInArrow(
        _meet, "key long, class long, sketch long, large boolean")
    found = run.keep(meet(members), "met")
    # Sketches that differ in four bits agree on one of five parts.
    part = lambda i: F.shiftrightunsigned("sketch", 13 * i).bitwiseAND(8191)
    finer = F.explode(F.array(*(F.xxhash64("key", F.lit(i), part(i)) for i in range(APART + 1))))
    more = meet(found.where("large").select(finer.alias("key"), "class", "sketch"))
    key = F.col("key").bitwiseAND(-2).bitwiseOR(F.col("large").cast("long"))
    return run.keep(found.where("NOT large").union(more).select(key.alias("key"), "class"), "near")


def _wanted(column: pa.Array, field: str | None = None):
    """The values of each row's list, or of a field of its items."""
    values = column.values if field is None else column.values.field(field)
    ends = column.offsets.to_numpy()
    values = values.to_numpy()
    for first, end in zip(ends[:-1], ends[1:]):
        yield values[first:end]


def _sets(batches):
    """The shingle sets of the paragraphs listed in ``starts``."""
    for batch in batches:
        classes, sketches, sets = [np.empty(0, np.uint64)], [np.empty(0, np.uint64)], [np.empty((0, LENGTH - SHINGLE + 1), np.uint64)]
        for text, starts, named in zip(texts_of(batch.column(0)), _wanted(batch.column(1), "start"), _wanted(batch.column(1), "class")):
            shingles = sequence_hashes(word_hashes(text), SHINGLE)
            inside = starts + LENGTH - SHINGLE < len(shingles)
            found = _paragraph_sets(shingles, starts[inside])
            # Of repeated rows with different texts only one holds the paragraph.
            there = _classes(found) == named[inside].view(np.uint64)
            classes.append(named[inside][there].view(np.uint64))
            sketches.append(parity(found[there]))
            sets.append(found[there])
        ordered = np.sort(np.concatenate(sets), axis=1)
        first = np.ones(ordered.shape, bool)
        first[:, 1:] = ordered[:, 1:] != ordered[:, :-1]
        size = first.sum(axis=1)
        lists = lambda counts, values: pa.ListArray.from_arrays(
            pa.array(np.append(0, np.cumsum(counts)), pa.int32()), longs(values))
        yield pa.RecordBatch.from_arrays(
            [longs(np.concatenate(classes)), pa.array(size), lists(np.ones(len(size), int), np.concatenate(sketches)),
             lists(size, ordered[first])], ["class", "n", "sketch", "set"])


def _surroundings(batches):
    """The words before, nearest first, and after the paragraphs in ``starts``."""
    steps = np.arange(LENGTH - 1)
    for batch in batches:
        sides = {"before": [], "after": []}
        for text, starts in zip(texts_of(batch.column(1)), _wanted(batch.column(2))):
            words = word_hashes(text)
            for side, at in (("before", starts[:, None] - 1 - steps), ("after", starts[:, None] + LENGTH + steps)):
                there = (at >= 0) & (at < len(words))
                sides[side].append((there.sum(axis=1), words[at[there]]))
        starts = batch.column(2)
        columns = {"doc_id": batch.column(0).take(starts.value_parent_indices()), "start": starts.flatten()}
        for side, found in sides.items():
            ends = np.append(0, np.cumsum(np.concatenate([n for n, _ in found])))
            columns[side] = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), longs(np.concatenate([w for _, w in found])))
        yield pa.RecordBatch.from_pydict(columns)


def _extensions(found: DataFrame, texts: DataFrame, run: RunTables) -> DataFrame:
    """(doc_id, first, end, removed): the equal words on both sides of equal
    paragraphs, where no further paragraph covers them. Each occurrence is
    compared with the first of its class, whose words stay."""
    place = F.struct("doc_id", "start")
    near = Window.partitionBy("doc_id", "removed").orderBy("start")
    covered = (F.col("start") - F.lag("start").over(near) <= LENGTH) & (F.lead("start").over(near) - F.col("start") <= LENGTH)
    marked = found.withColumn("open", ~F.coalesce(covered, F.lit(False)))
    first = marked.groupBy("class").agg(F.min(F.struct("doc_id", "start", "open")).alias("one"))
    pairs = run.keep(marked.join(first, "class").where("(open OR one.open) AND (doc_id <> one.doc_id OR start <> one.start)")
                     .select(place.alias("x"), F.struct("one.doc_id", "one.start").alias("y")).distinct(), "pairs")
    wanted = (pairs.select(F.explode(F.array("x", "y")).alias("at")).distinct()
              .groupBy("at.doc_id").agg(F.collect_list("at.start").alias("starts")))
    around = run.keep(texts.join(wanted, "doc_id").select("doc_id", "text", "starts").mapInArrow(
        _surroundings, "doc_id long, start long, before array<long>, after array<long>")
        .dropDuplicates(["doc_id", "start"]), "around")
    side = lambda x: around.select(place.alias(x), F.col("before").alias(f"before_{x}"), F.col("after").alias(f"after_{x}"))
    differs = lambda c: F.array_position(F.zip_with(f"{c}_x", f"{c}_y", lambda a, b: a.eqNullSafe(b)), False)
    # Two occurrences in one text share at most the words between them.
    room = F.when(F.col("x.doc_id") == F.col("y.doc_id"), F.greatest(F.lit(0), F.col("x.start") - F.col("y.start") - LENGTH))
    equal = lambda c: F.least(F.when(differs(c) == 0, F.size(f"{c}_x")).otherwise(differs(c) - 1), room).cast("long")
    sized = pairs.join(side("x"), "x").join(side("y"), "y").select("x", "y", equal("before").alias("l"), equal("after").alias("r"))
    piece = lambda at, first, end, removed: F.struct(
        F.col(f"{at}.doc_id").alias("doc_id"), (F.col(f"{at}.start") + first).alias("first"),
        (F.col(f"{at}.start") + end).alias("end"), F.lit(removed).alias("removed"))
    sides = [piece(at, a, b, at == "x") for at in "xy" for a, b in
             ((-F.col("l"), F.lit(0)), (F.lit(LENGTH), F.col("r") + LENGTH))]
    return sized.select(F.explode(F.array(*sides)).alias("p")).select("p.*").where("first < end").distinct()


def repeated_passages(documents: DataFrame) -> DataFrame:
    """(doc_id, first_word, end_word, removed): spans of words that also stand
    in other documents. Of each cluster one occurrence has removed = false. Overlapping
    paragraphs of one kind are joined into one span; words count from 0, the
    end is exclusive."""
    run = RunTables(documents.sparkSession, "passages")
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    units = run.keep(texts.mapInArrow(_paragraphs, "doc_id long, start long, class long"), "paragraphs")

    near = _shared_keys(texts.select("text").mapInArrow(_bands, "key long, class long, sketch long"), run)
    met = near.select("class").distinct()
    wanted = (units.join(met, "class").groupBy("class").agg(F.min(F.struct("doc_id", "start")).alias("at"))
              .groupBy("at.doc_id").agg(F.collect_list(F.struct("at.start", "class")).alias("starts")))
    one_text = texts.join(wanted, "doc_id").select("text", "starts")
    sets = run.keep(one_text.mapInArrow(_sets, "class long, n long, sketch array<long>, set array<long>")
                    .dropDuplicates(["class"]), "sets")
    roots = groups(shared_buckets(near, run), sets, run, PERCENT)

    named = units.join(roots, F.col("class") == F.col("node"), "left").select(
        "doc_id", "start", "class", F.coalesce("root", "class").alias("cluster"))
    place = F.struct("doc_id", "start")
    clusters = (named.groupBy("cluster").agg(F.min(place).alias("kept"), F.max("doc_id").alias("last"))
                .where("kept.doc_id <> last").drop("last"))
    # Neighbouring paragraphs of one text overlap and may be linked: they are
    # one occurrence.
    other = (F.col("doc_id") != F.col("kept.doc_id")) | (F.col("start") >= F.col("kept.start") + LENGTH)
    found = run.keep(named.join(clusters, "cluster").select("doc_id", "start", "class", other.alias("removed")), "found")
    parts = found.select("doc_id", F.col("start").alias("first"), (F.col("start") + LENGTH).alias("end"), "removed").union(
        _extensions(found, texts, run))
    by_place = Window.partitionBy("doc_id", "removed").orderBy("first", "end")
    reached = F.max("end").over(by_place.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.coalesce(F.col("first") > reached, F.lit(True)).cast("int")
    spans = parts.withColumn("opens", opens).withColumn("span", F.sum("opens").over(
        by_place.rowsBetween(Window.unboundedPreceding, 0)))
    result = run.keep(spans.groupBy("doc_id", "removed", "span").agg(
        F.min("first").alias("first_word"), F.max("end").alias("end_word"))
        .select("doc_id", "first_word", "end_word", "removed"), "result")
    run.drop(keep_last=1)
    return result
