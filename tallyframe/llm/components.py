"""Connected components of a large graph with DataFrame operations only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyframe.llm.staging import stored


def _star(edges: DataFrame, large: bool) -> DataFrame:
    """One half step: hang a node's larger (or smaller) neighbours under its smallest neighbour."""
    both = edges.select(F.col("a").alias("n"), F.col("b").alias("m"))
    if large:
        both = both.union(edges.select("b", "a"))
    least = both.groupBy("n").agg(F.min("m").alias("low")).select("n", F.least("n", "low").alias("low"))
    hung = both.join(least, "n")
    if large:
        hung = hung.where("m > n").select(F.col("m").alias("a"), F.col("low").alias("b"))
    else:
        hung = hung.select(F.col("m").alias("a"), F.col("low").alias("b")).union(least.select("n", "low"))
    return hung.where("a <> b").distinct()


def components(edges: DataFrame) -> DataFrame:
    """Return (node, component) for every node of ``edges`` (columns a, b of one orderable type).

    The component is its smallest node. Rows that hold a NULL or link a node to itself add no link, and a node that
    only such rows name has no row in the result. Repeated edges change nothing.

    Alternating large-star and small-star steps shrink every component to a star around its smallest node in a number
    of rounds that grows with the logarithm of the graph. A node's neighbours are aggregated, never gathered.
    """
    edges = stored(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .where("a <> b").distinct(), "links")
    seen = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen or not state[0]:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                edges.select("b", "b").distinct())
        seen = state
        edges = stored(_star(_star(edges, large=True), large=False), "links")
