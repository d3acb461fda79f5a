"""Mixes sources to target weights by weighted fair queueing.

Every source shuffles its documents into a queue, twice over where the mix
asks for more than it has. A document's virtual time is what its source has
sent by then, divided by the source's target. The mix is all documents in
order of virtual time, cut off at the total budget, so at any point each
source has sent its share.

Running totals are taken per slice of the shuffled order and then across
slices, so neither a large source nor the whole mix passes through one task.

Defined results: null and empty texts have size 0 and are never taken; a null
source is a source of its own, last in order; repeated rows share a place in
the queue and are taken or left together; an empty table gives an empty mix.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from brisa.llm.tables import RunTables

WEIGHTS = (5, 2, 1)
#: Words the mix takes, as a share of all, and how often it may take a document.
BUDGET, PASSES = 1.5, 2
#: Slices that running totals are taken in.
SLICES = 1024


def size_in_words(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def place(doc_id: Column, text: Column) -> Column:
    """A document's place in its source's shuffled queue."""
    return F.xxhash64(F.lit("mix"), doc_id, text)


def running_total(rows: DataFrame, within: list[str], part: Column, order: list[str], value: str) -> DataFrame:
    """``rows`` with ``total``, the sum of ``value`` up to each row. ``part``
    must rise with ``order`` and cut it into slices."""
    keys = [*within, "part"]
    rows = rows.withColumn("part", part)
    sums = rows.groupBy(*keys).agg(F.sum(value).alias("here"))
    earlier = Window.partitionBy(*within).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = sums.withColumn("before", F.coalesce(F.sum("here").over(earlier), F.lit(0))).drop("here")
    inside = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    return rows.join(before, keys).withColumn("total", F.col("before") + F.sum(value).over(inside)).drop("part", "before")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS) -> DataFrame:
    """(source, no, source_size, target) from rows with source and size.

    Sources in code point order take the weights in turn. A target stops at
    ``PASSES`` times its source's size; what is left over goes to the others
    by weight. With sources in order of how soon they reach their limit, the
    common rate follows from the first one that never does.
    """
    whole = Window.partitionBy()
    soonest = Window.orderBy("limit_rate", "no").rowsBetween(Window.unboundedPreceding, -1)
    weight = F.element_at(F.array(*map(F.lit, weights)), ((F.col("no") - 1) % len(weights) + 1).cast("int"))
    totals = (sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
              .withColumn("no", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())))
              .withColumn("weight", weight.cast("double"))
              .withColumn("limit", PASSES * F.col("source_size").cast("double"))
              .withColumn("limit_rate", F.col("limit") / F.col("weight")))
    rate = ((BUDGET * F.sum("source_size").over(whole) - F.coalesce(F.sum("limit").over(soonest), F.lit(0.0)))
            / (F.sum("weight").over(whole) - F.coalesce(F.sum("weight").over(soonest), F.lit(0.0))))
    rated = totals.withColumn("rate", rate)
    fair = F.min_by(F.when(F.col("rate") <= F.col("limit_rate"), F.col("rate")),
                    F.when(F.col("rate") <= F.col("limit_rate"), F.struct("limit_rate", "no"))).over(whole)
    return rated.withColumn("fair", fair).select(
        "source", "no", "source_size", F.least("limit", F.coalesce("fair", F.lit(float("inf"))) * F.col("weight")).alias("target"))


def queue_cuts(sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """(no, cuts): per source and pass, the last place in its queue that the
    mix reaches. ``sizes`` has no, place and size."""
    budget = BUDGET * F.sum("size")
    queued = running_total(sizes.where("size > 0"), ["no"], F.shiftright("place", 54), ["place"], "size")
    passes = F.explode(F.sequence(F.lit(0), F.lit(PASSES - 1))).alias("pass")
    # The middle of a document decides, so a source ends within half a
    # document of its target.
    time = (F.col("pass") * F.col("source_size") + F.col("total") - F.col("size") / 2) / F.col("target")
    sent = (queued.join(targets.select("no", "source_size", "target"), "no").where("target > 0")
            .select("no", "place", "size", "source_size", "total", "target", passes)
            .select("no", "pass", "place", "size", time.alias("time")).where("time <= 1.5"))
    order = ["time", "no", "place"]
    mixed = running_total(sent, [], F.floor(F.col("time") * SLICES), order, "size")
    total = sizes.agg(budget.alias("budget"))
    reached = mixed.join(F.broadcast(total), F.col("total") - F.col("size") / 2 <= F.col("budget"))
    return (reached.groupBy("no", "pass").agg(F.max("place").alias("cut"))
            .groupBy("no").agg(F.collect_list("cut").alias("cuts")))


def plan_mix(documents: DataFrame, run: RunTables) -> tuple[DataFrame, DataFrame]:
    """The documents' sizes and places, and per source what the mix takes."""
    sizes = run.keep(documents.select(
        "doc_id", F.col("source").cast("string").alias("source"), size_in_words(F.col("text")).alias("size"),
        place(F.col("doc_id"), F.col("text")).alias("place")), "sizes")
    targets = run.keep(source_targets(sizes), "targets")
    numbered = sizes.join(targets.select("source", "no"), sizes["source"].eqNullSafe(targets["source"])).select(
        "no", "place", "size")
    cuts = run.keep(queue_cuts(numbered, targets), "cuts")
    return sizes, targets.join(cuts, "no", "left")


def times_taken(place_column: Column) -> Column:
    return F.coalesce(F.size(F.filter("cuts", lambda cut: place_column <= cut)), F.lit(0))


def mix_report(documents: DataFrame) -> DataFrame:
    """(doc_id, size, source_size, target, taken) for every document: words it
    has, its source has, the mix wants of that source, and the mix takes of it."""
    sizes, plan = plan_mix(documents, RunTables(documents.sparkSession, "mixing"))
    return sizes.join(plan.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of"))).select(
        "doc_id", "size", "source_size", "target",
        (F.col("size") * F.when(F.col("size") > 0, times_taken(F.col("place"))).otherwise(0)).alias("taken"))


def mix_documents(documents: DataFrame) -> DataFrame:
    """The documents of the mix with their own columns and ``times``, how often
    each is to be read, in the place of a column of that name. Texts are not
    shuffled."""
    _, plan = plan_mix(documents, RunTables(documents.sparkSession, "mixing"))
    rows = documents.select(F.struct("*").alias("row"))
    kept = rows.join(plan.select(F.col("source").alias("of"), "cuts"),
                     F.col("row.source").cast("string").eqNullSafe(F.col("of")))
    return (kept.withColumn("times", times_taken(place(F.col("row.doc_id"), F.col("row.text"))))
            .where((F.col("times") > 0) & (size_in_words(F.col("row.text")) > 0))
            .select(*[F.col("row")[c].alias(c) for c in documents.columns if c.lower() != "times"], "times"))
