"""Connected components of a link table, by alternating star contraction.

Each round points every node at the smallest node near it (Kiveris et al.,
"Connected Components in MapReduce and Beyond", 2014).  A round is an
aggregation, combined before its shuffle, and a join, so a node with very many
links needs no task of its own; the number of rounds grows with the logarithm
of the longest chain.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termgrid.llm.shared import hold


def _star(edges: DataFrame, large: bool) -> DataFrame:
    """Link the neighbours of each node, and the node, to their smallest.

    ``large`` moves the neighbours above the node, otherwise those below it.
    Edges are (a, b) with a > b.
    """
    down = edges.select(F.col("a").alias("u"), F.col("b").alias("v"))
    both = down.unionByName(edges.select(F.col("b").alias("u"), F.col("a").alias("v"))) if large else down
    low = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    moved = both.where("v > u") if large else both
    out = moved.join(low, "u").select(F.col("v").alias("a"), F.col("m").alias("b"))
    if not large:
        out = out.unionByName(low.select(F.col("u").alias("a"), F.col("m").alias("b")))
    return out.where("a > b").distinct()


def components(edges: DataFrame) -> DataFrame:
    """(id, component) for every node of ``edges`` (a, b); the component is the
    smallest id that can be reached.  No edges give no rows."""
    edges = hold(
        edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct(), "links"
    )
    state = None
    while True:
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state or now[0] == 0:
            break
        state = now
        edges = hold(_star(_star(edges, large=True), large=False), "links")
    roots = edges.select(F.col("b").alias("id")).distinct()
    return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).unionByName(
        roots.select("id", F.col("id").alias("component"))
    )
