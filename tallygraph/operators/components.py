"""Connected components by star contraction.

Every round links each vertex's larger neighbours to the smallest vertex next
to it, then does the same with its smaller neighbours.  The edge count never
grows, and the graph collapses into one star per component, centred on its
smallest vertex, after a number of rounds that grows with the logarithm of
the graph's size.  Nothing limits the number of rounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallygraph.session import stage_table


def _larger_first(edges: DataFrame) -> DataFrame:
    return edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).where("u != v").distinct()


def _large_star(edges: DataFrame) -> DataFrame:
    """Link the larger neighbours of every vertex to the smallest vertex of its neighbourhood.

    A vertex that is itself the smallest keeps its edges, so the centre of a
    large star takes part in no join.
    """
    lowest = edges.groupBy("u").agg(F.min("v").alias("m"))
    upward = edges.select(F.col("v").alias("u"), F.col("u").alias("w"))
    moved = upward.join(lowest, "u").select(F.col("w").alias("u"), F.col("m").alias("v"))
    centres = upward.join(lowest, "u", "left_anti").select(F.col("w").alias("u"), F.col("u").alias("v"))
    own = lowest.select("u", F.col("m").alias("v"))
    return moved.unionByName(centres).unionByName(own)


def _small_star(edges: DataFrame) -> DataFrame:
    """Link every vertex and its smaller neighbours to the smallest of them."""
    lowest = edges.groupBy("u").agg(F.min("v").alias("m"))
    moved = edges.join(lowest, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.unionByName(lowest.select("u", F.col("m").alias("v")))


def component_stars(edges: DataFrame) -> DataFrame:
    """vertex, component: the smallest vertex reachable, for every vertex that is not itself the smallest.

    ``edges`` has two columns of one orderable type, the ends of undirected
    edges; loops and repeats are ignored.  Each round writes its edges to the
    shared work folder, so Spark plans the next one knowing their size: small
    tables are broadcast, and large ones are joined by a shuffle whose skewed
    partitions it splits.  The driver reads one number per round.
    """
    a, b = edges.columns
    edges = stage_table(_larger_first(edges.select(F.col(a).alias("u"), F.col(b).alias("v"))), "components")
    while True:
        # A star has no vertex that is both an upper and a lower end, and one lower end per upper end.
        uppers = edges.groupBy("u").agg(F.count(F.lit(1)).alias("n"))
        inner = edges.select(F.col("v").alias("u")).distinct().join(uppers.select("u"), "u", "left_semi")
        if uppers.where("n > 1").isEmpty() and inner.isEmpty():
            return edges.select(F.col("u").alias("vertex"), F.col("v").alias("component"))
        edges = stage_table(_larger_first(_small_star(_larger_first(_large_star(edges)))), "components")
