"""Connected components of a distributed edge list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brisa.llm.tables import RunTables


def _lowest(edges: DataFrame) -> DataFrame:
    return edges.groupBy("u").agg(F.min("v").alias("m"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Tie each node's larger neighbours to the smallest of its neighbourhood."""
    both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    low = _lowest(both).select("u", F.least("u", "m").alias("m"))
    return both.where("v > u").join(low, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Tie each node and its smaller neighbours to the smallest of them."""
    low = _lowest(edges)
    moved = edges.join(low, "u").where("v > m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.union(low.select("u", F.col("m").alias("v"))).distinct()


def connected(edges: DataFrame, run: RunTables) -> DataFrame:
    """(node, root) for every node of ``edges`` (columns a, b) that is not the
    smallest of its component; root is that smallest node.

    Alternates large-star and small-star steps until the edges stand still,
    which takes a number of passes that grows with the logarithm of the
    component size. Each pass combines before it shuffles, so a node with
    very many neighbours does not gather them in one place.
    """
    now = run.keep(edges.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
                   .distinct(), "edges")
    state = None
    while True:
        now = run.keep(_small_star(_large_star(now)), "stars")
        # The step only moves edges towards smaller nodes, so equal totals
        # mean equal edges.
        total = now.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if total == state:
            return now.select(F.col("u").alias("node"), F.col("v").alias("root"))
        state = total
