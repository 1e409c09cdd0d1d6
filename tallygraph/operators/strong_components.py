"""Strongly connected components: circles of vertices that all reach one another.

Three steps repeat until no edge is left:

* *Trimming* drops vertices that no edge enters or none leaves; they are in no
  circle.
* *Colouring* passes colours forward along the edges.  Every vertex starts with
  its own and keeps the first in rank of all that reach it; the best connected
  vertex ranks first, so a large circle gets one colour within a few rounds.
* *Looking back* from the vertex that a colour started at, along edges of that
  colour, finds exactly its circle.  All colours are searched at once.  Edges
  between different colours, and those of finished circles, go.

Every round writes its result to the shared work folder, so that plans stay
short and a lost executor costs one round.  The driver only asks whether a
table is empty or how long it is.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallygraph.operators.graph import source_keys, spread_sources, to_salts, vertices
from tallygraph.operators.pairs import HOT_GROUP_ROWS
from tallygraph.session import run_folder, stage_table

#: Trimming repeats as long as it drops more than this share of the edges.
WORTH_TRIMMING = 0.05


def _trimmed(edges: DataFrame) -> DataFrame:
    """Edges that another edge leads to and another follows, as far as trimming pays."""
    n = edges.count()
    while n:
        entered, left = edges.select(F.col("dst").alias("src")).distinct(), edges.select(F.col("src").alias("dst")).distinct()
        edges = stage_table(edges.join(entered, "src", "left_semi").join(left, "dst", "left_semi").select("src", "dst"), "trimmed_edges")
        before, n = n, edges.count()
        if n >= (1 - WORTH_TRIMMING) * before:
            break
    return edges


def _coloured(edges: DataFrame, hot_rows: int) -> DataFrame:
    """v, colour: the first in rank of all vertices that reach ``v``, itself included."""
    ends = edges.select(F.explode(F.array(F.struct(F.col("src").alias("v"), F.lit(1).alias("o")), F.struct(F.col("dst").alias("v"), F.lit(0).alias("o")))).alias("e"))
    degrees = ends.groupBy("e.v").agg(F.sum("e.o").alias("o"), F.count(F.lit(1)).alias("n"))
    rank = -F.col("o") * (F.col("n") - F.col("o"))
    colours = stage_table(degrees.select("v", F.struct(rank.alias("rank"), F.col("v").alias("root")).alias("colour")), "vertex_colours")
    links, hot = spread_sources(edges, hot_rows)
    changed = colours
    while not changed.isEmpty():
        sent = to_salts(changed.select(F.col("v").alias("src"), "colour"), hot)
        got = links.join(sent, source_keys(hot)).groupBy(F.col("dst").alias("v")).agg(F.min("colour").alias("got"))
        better = F.coalesce(F.col("got") < F.col("colour"), F.lit(False))
        colours = stage_table(
            colours.select("v", "colour").join(got, "v", "left")
            .select("v", F.when(better, F.col("got")).otherwise(F.col("colour")).alias("colour"), better.alias("changed")),
            "vertex_colours",
        )
        changed = colours.where("changed")
    return colours.select("v", F.col("colour.root").alias("colour"))


def _leading_to(edges: DataFrame, targets: DataFrame, hot_rows: int) -> DataFrame:
    """v: the vertices from which ``edges`` lead to one of ``targets`` (v), those included."""
    back, hot = spread_sources(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")), hot_rows)
    spark = edges.sparkSession
    folder = run_folder(spark, "circles")
    targets.write.parquet(f"{folder}/level=0")
    for depth in count(1):
        newest = spark.read.schema(targets.schema).parquet(f"{folder}/level={depth - 1}")
        reached = spark.read.schema(targets.schema).parquet(folder).select("v")
        if newest.isEmpty():
            return reached
        sent = to_salts(newest.select(F.col("v").alias("src")), hot)
        found = back.join(sent, source_keys(hot)).select(F.col("dst").alias("v")).distinct()
        found.join(reached, "v", "left_anti").write.parquet(f"{folder}/level={depth}")


def strongly_connected_components(edges: DataFrame, hot_rows: int = HOT_GROUP_ROWS) -> DataFrame:
    """vertex, component: the smallest id of those that the vertex reaches and that reach it.

    ``edges`` has person and friend.  The number of rounds follows the longest
    of the shortest paths; nothing limits it.
    """
    everyone = vertices(edges)
    left = stage_table(edges.select(F.col("person").alias("src"), F.col("friend").alias("dst")).where("src != dst").distinct(), "directed_edges")
    circles = []
    while not (left := _trimmed(left)).isEmpty():
        colours = _coloured(left, hot_rows)
        inside = stage_table(
            left.join(colours.withColumnRenamed("v", "src"), "src").join(colours.select(F.col("v").alias("dst"), F.col("colour").alias("other")), "dst")
            .where("colour = other").select("src", "dst"),
            "coloured_edges",
        )
        done = _leading_to(inside, colours.where("v = colour").select("v"), hot_rows)
        circles.append(colours.join(done, "v", "left_semi"))
        left = stage_table(
            inside.join(done.withColumnRenamed("v", "src"), "src", "left_anti").join(done.withColumnRenamed("v", "dst"), "dst", "left_anti").select("src", "dst"),
            "directed_edges",
        )
    if not circles:
        return everyone.select(F.col("v").alias("vertex"), F.col("v").alias("component"))
    members = circles[0]
    for more in circles[1:]:
        members = members.unionByName(more)
    smallest = members.groupBy("colour").agg(F.min("v").alias("component"))
    found = members.join(smallest, "colour").select("v", "component")
    return everyone.join(found, "v", "left").select(F.col("v").alias("vertex"), F.coalesce("component", "v").alias("component"))
