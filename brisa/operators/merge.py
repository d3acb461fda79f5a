"""Keyed upserts as pure DataFrame functions.

Keys compare NULL-safely, so a NULL key part matches an earlier NULL one
instead of being inserted again. A merge never deletes a row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from brisa.operators.silver import latest_per_key
from brisa.session import dealt


def upsert(target: DataFrame | None, source: DataFrame, keys: list[str],
           preserve: list[str] | tuple[str, ...] = (), dealt_by: list[str] | None = None) -> DataFrame:
    """Apply ``source`` to ``target`` on ``keys``.

    Keys only in the target keep their rows (repeats included). Keys in the
    source take every source column, NULLs included, except ``preserve``
    columns, which keep the target's value when the key was there (the
    earliest one if the target repeats the key). ``source`` must hold one
    row per key. A missing target is created from the source. Columns
    that only one side has stay: those the source lacks keep the target's
    values, and are NULL for new keys.

    Both sides are shuffled once, together; by ``dealt_by``, some of the keys,
    when given.
    """
    if target is None:
        return source
    only_stored = [c for c in target.columns if c not in source.columns]
    source = source.select("*", *[F.lit(None).cast(target.schema[c].dataType).alias(c) for c in only_stored])
    preserve = [*(c for c in preserve if c in target.columns), *only_stored]
    both = target.withColumn("_new", F.lit(False)).unionByName(source.withColumn("_new", F.lit(True)), allowMissingColumns=True)
    if dealt_by:
        both = dealt(both, *dealt_by)
    of_key = Window.partitionBy(*keys)
    marked = both.withColumns({"_any_new": F.max("_new").over(of_key), "_all_new": F.min("_new").over(of_key)} | {
        "_old_" + c: F.min(F.when(~F.col("_new"), F.col(c))).over(of_key) for c in preserve})
    return marked.where(F.col("_new") | ~F.col("_any_new")).select(*[
        F.when(F.col("_new") & ~F.col("_all_new"), F.col("_old_" + c)).otherwise(F.col(c)).alias(c) if c in preserve
        else F.col(c) for c in both.columns if c != "_new"])


def upsert_dimension(target: DataFrame | None, source: DataFrame, key: str) -> DataFrame:
    """Type-1 update: each id in ``source`` replaces its row whole."""
    return upsert(target, source, [key])


def dedupe_batch(batch: DataFrame, keys: list[str], order: list[Column]) -> DataFrame:
    """One row per key of a batch, the first by ``order``."""
    return latest_per_key(batch, keys, order, dealt_by=keys)
