"""Finds every group of similar sets from the buckets the sets fall into.

A set is named by ``class``: equal sets share one. The caller guarantees that
two sets which must be linked meet in a bucket; this module compares sets
within buckets until the groups are complete, without ever forming all pairs
of a bucket whose members already belong together.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from brisa.llm.components import connected
from brisa.llm.tables import RunTables

#: Buckets with an odd key hold only common shingles and may be very large.
#: Their members are dealt to this many parts first, whose heads then meet.
SPREAD = 64
#: Set elements per side of a block of comparisons.
BLOCK = 500_000


def shared_buckets(keys: DataFrame, run: RunTables) -> DataFrame:
    """(key, head, class) for each bucket member that is not its head.

    ``keys`` has (key, class), repeated rows allowed. The head is the bucket's
    smallest class. A bucket with one class gives no row.
    """
    part = F.when(F.col("key").bitwiseAND(1) == 1, F.pmod("class", F.lit(SPREAD))).otherwise(0)
    by_part = Window.partitionBy("key", "part").orderBy("class")
    rows = (keys.withColumn("part", part)
            .withColumn("head", F.first("class").over(by_part))
            .withColumn("before", F.lag("class").over(by_part))
            .where("before IS NULL AND key & 1 = 1 OR before <> class")
            .select("key", "head", "class"))
    found = run.keep(rows, "buckets")
    heads = found.where("key & 1 = 1 AND head = class").select("key", "class")
    of_key = heads.groupBy("key").agg(F.min("class").alias("head"))
    tied = heads.join(of_key, "key").where("head <> class").select("key", "head", "class")
    return found.where("head <> class").unionByName(tied)


def overlap_enough(percent: int) -> Column:
    """Whether set_a and set_b reach ``percent`` Jaccard similarity."""
    both = F.size(F.array_intersect("set_a", "set_b"))
    return 100 * both >= percent * (F.size("set_a") + F.size("set_b") - both)


def similar(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose sets reach ``percent`` Jaccard similarity.

    ``sets`` has (class, n, sketch, set). Sizes and sketches are compared
    before the sets themselves travel: a sketch is a string of bits, each
    flipped once per element that falls on it, so two sketches never differ
    in more bits than their sets do in elements.
    """
    brief = sets.select("class", "n", "sketch")
    side = lambda df, x: df.select([F.col(c).alias(x if c == "class" else f"{c}_{x}") for c in df.columns])
    apart = F.aggregate(F.zip_with("sketch_a", "sketch_b", lambda p, q: F.bit_count(p.bitwiseXOR(q))),
                        F.lit(0), lambda s, d: s + d)
    near = (pairs.join(side(brief, "a"), "a").join(side(brief, "b"), "b")
            .where(100 * F.least("n_a", "n_b") >= percent * F.greatest("n_a", "n_b"))
            .where((100 + percent) * apart <= (100 - percent) * (F.col("n_a") + F.col("n_b")))
            .select("a", "b"))
    whole = sets.select("class", "set")
    return near.join(side(whole, "a"), "a").join(side(whole, "b"), "b").where(overlap_enough(percent)).select("a", "b")


def _open_rows(members: DataFrame, roots: DataFrame) -> DataFrame:
    """(key, class, group, largest) of the buckets that hold several groups."""
    named = (members.join(roots, F.col("class") == F.col("node"), "left")
             .select("key", "class", F.coalesce("root", "class").alias("group")))
    sizes = named.groupBy("key", "group").agg(F.count("*").alias("size"))
    mixed = (sizes.groupBy("key").agg(F.max_by("group", F.struct("size", "group")).alias("largest"),
                                      F.count("*").alias("held")).where("held > 1").select("key", "largest"))
    return named.join(mixed, "key")


def _links_in_blocks(rows: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links between members of different groups that meet around the same
    largest group. Both sides are dealt to blocks of about ``BLOCK`` elements,
    and each block of outsiders meets each block of members."""
    around = (rows.select("largest", "class", "group").distinct().join(sets, "class")
              .withColumn("asks", F.col("group") != F.col("largest")))
    parts = around.groupBy("largest").agg(
        F.floor(F.sum("n") / BLOCK).alias("last_j"),
        F.floor(F.sum(F.when(F.col("asks"), F.col("n")).otherwise(0)) / BLOCK).alias("last_i"))
    dealt = around.join(parts, "largest")
    own = lambda last: F.pmod(F.xxhash64("class"), F.col(last) + 1)
    every = lambda last: F.explode(F.sequence(F.lit(0).cast("long"), F.col(last)))
    columns = ["largest", "asks", "class", "group", "n", "sketch", "set"]
    asking = dealt.where("asks").select(*columns, own("last_i").alias("i"), every("last_j").alias("j"))
    asked = dealt.withColumn("asks", F.lit(False)).select(*columns, own("last_j").alias("j"), every("last_i").alias("i"))
    return (asking.unionByName(asked).groupBy("largest", "i", "j")
            .applyInArrow(_compare_block(percent), "a long, b long"))


def _compare_block(percent: int):
    def compare(block: pa.Table) -> pa.Table:
        asks = block.column("asks").to_numpy()
        column = lambda name: block.column(name).to_numpy()
        classes, group, n = column("class"), column("group"), column("n")
        sketch = np.stack(column("sketch")).astype(np.int64).view(np.uint64)
        sets = column("set")
        held = np.flatnonzero(~asks)
        found = []
        if len(held):
            elements, item = np.unique(np.concatenate(sets[held]), return_inverse=True)
            starts = np.cumsum(n[held]) - n[held]
            for x in np.flatnonzero(asks).tolist():
                apart = np.bitwise_count(sketch[held] ^ sketch[x]).sum(axis=1, dtype=np.int64)
                near = ((group[held] != group[x]) & ((100 + percent) * apart <= (100 - percent) * (n[held] + n[x]))
                        & (100 * np.minimum(n[held], n[x]) >= percent * np.maximum(n[held], n[x])))
                if near.any():
                    both = np.add.reduceat(np.isin(elements, sets[x])[item], starts, dtype=np.int64)
                    linked = held[near & (100 * both >= percent * (n[held] + n[x] - both))]
                    # One link to each group ties all of it.
                    _, first = np.unique(group[linked], return_index=True)
                    found += [(classes[x], classes[y]) for y in linked[first]]
        return pa.table({"a": pa.array([a for a, _ in found], pa.int64()), "b": pa.array([b for _, b in found], pa.int64())})

    compare.__annotations__ = {"block": pa.Table, "return": pa.Table}
    return compare


def groups(buckets: DataFrame, sets: DataFrame, run: RunTables, percent: int) -> DataFrame:
    """(node, root) of each class linked to a smaller one, directly or not.

    Three passes compare more and more. First each class meets the head it
    shares most buckets with. Then, in each bucket that still holds several
    groups, every member outside the largest meets one member of it, another in
    each bucket. Both take no more comparisons than there are bucket members,
    and they join large groups of copies. Last, around each largest group of a
    bucket that is still mixed, the members outside it are compared with all
    that meet there, in blocks. So each pair that meets in a bucket is either
    compared or already in one group, and no list of pairs is ever formed.
    """
    shared = buckets.groupBy("class", "head").agg(F.count("*").alias("times"))
    best = shared.groupBy("class").agg(F.max_by("head", F.struct("times", "head")).alias("a"))
    links = run.keep(similar(best.select("a", F.col("class").alias("b")), sets, percent), "links")
    roots = connected(links, run)
    members = run.keep(buckets.select("key", "class").union(buckets.select("key", F.col("head").alias("class")))
                       .distinct(), "members")

    ordered = lambda x, y: (F.least(x, y).alias("a"), F.greatest(x, y).alias("b"))
    rows = run.keep(_open_rows(members, roots), "open")
    chosen = rows.where("group = largest").groupBy("key").agg(
        F.min_by("class", F.xxhash64("key", "class")).alias("one"))
    pairs = rows.where("group <> largest").join(chosen, "key").select(*ordered("class", "one")).distinct()
    links = run.keep(links.union(similar(pairs, sets, percent)), "links")
    roots = connected(links, run)

    rows = run.keep(_open_rows(rows.select("key", "class"), roots), "open")
    found = run.keep(_links_in_blocks(rows, sets, percent), "links")
    return roots if found.isEmpty() else connected(links.union(found), run)
