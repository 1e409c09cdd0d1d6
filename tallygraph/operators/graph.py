"""Graph algorithms over an edge table ``(person, friend)`` of string ids.

Iterative algorithms run one DataFrame step per round and cut the lineage
with reliable ``checkpoint()`` into the shared checkpoint folder, so a lost
executor costs at most the rounds since the last checkpoint.  The driver
only reads one or two numbers per round (a change count or a residual),
never vertex data.
"""

from __future__ import annotations

import logging
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallygraph.operators.components import component_stars
from tallygraph.operators.pairs import (
    HOT_GROUP_ROWS,
    copied_side,
    hot_groups,
    hot_side,
    member_pairs,
    salted_join,
    spread_side,
    tag_salts,
)
from tallygraph.session import run_folder, stage_table, work_dir

log = logging.getLogger(__name__)


def _checkpoint(df: DataFrame) -> DataFrame:
    work_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def undirected(edges: DataFrame) -> DataFrame:
    """Both directions of every edge, once each: src, dst."""
    fwd = edges.select(F.col("person").alias("src"), F.col("friend").alias("dst"))
    back = edges.select(F.col("friend").alias("src"), F.col("person").alias("dst"))
    return fwd.unionByName(back).where(F.col("src") != F.col("dst")).distinct()


def vertices(edges: DataFrame) -> DataFrame:
    """Ids at either end of an edge: v."""
    return (
        edges.select(F.col("person").alias("v"))
        .unionByName(edges.select(F.col("friend").alias("v")))
        .distinct()
    )


def spread_sources(links: DataFrame, hot_rows: int = HOT_GROUP_ROWS) -> tuple[DataFrame, DataFrame | None]:
    """``links`` (src, dst, ...) ready for the per-round join, and the hot-source table.

    Iterative jobs join the edge table with one row per vertex on the source
    every round.  A source with more than ``hot_rows`` edges would put all of
    them in one task each round, so its edges are spread over salts
    (``_salt``) by a hash of the destination, once, before the loop;
    ``to_salts`` copies the vertex rows to match.  The hot-source table is
    written once and broadcast only after its size is checked.  Without hot
    sources the edges are returned as they are and the table is None.
    """
    hot = stage_table(hot_groups(links, ["src"], hot_rows), "hot_sources")
    if hot.limit(1).count() == 0:
        return links, None
    hot = hot_side(hot)
    return spread_side(tag_salts(links, ["src"], hot), "dst"), hot


def to_salts(values: DataFrame, hot: DataFrame | None) -> DataFrame:
    """Rows keyed by ``src`` copied to every salt of a hot source."""
    return values if hot is None else copied_side(tag_salts(values, ["src"], hot))


def source_keys(hot: DataFrame | None) -> list[str]:
    """Join keys of the per-round join: the source, and its salt when sources are spread."""
    return ["src"] if hot is None else ["src", "_salt"]


def connected_components(edges: DataFrame) -> DataFrame:
    """vertex, component: the smallest id reachable ignoring direction."""
    stars = component_stars(edges.select("person", "friend"))
    return vertices(edges).join(stars, F.col("v") == F.col("vertex"), "left").select(
        F.col("v").alias("vertex"), F.coalesce("component", "v").alias("component")
    )


def pagerank_links(edges: DataFrame, verts: DataFrame, hot_rows: int = HOT_GROUP_ROWS) -> tuple[DataFrame, DataFrame | None]:
    """The cached edge table of a PageRank round, and its hot-source table.

    Rows are src, dst, w = 1/out(src), own.  Every vertex also gets a
    self-row of weight 0 (``own``) that carries its own value through the
    round, so a round reads the values once: one join, one aggregation, and
    vertices nobody lists keep their teleport term.  The table is hash
    partitioned by source (and salt), kept in memory and materialized.
    """
    n_parts = int(edges.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    outdeg = edges.groupBy("person").agg(F.count(F.lit(1)).alias("outdeg"))
    links = (
        edges.join(outdeg, "person")
        .select(F.col("person").alias("src"), F.col("friend").alias("dst"),
                (F.lit(1.0) / F.col("outdeg")).alias("w"), F.lit(False).alias("own"))
        .unionByName(verts.select(F.col("v").alias("src"), F.col("v").alias("dst"),
                                  F.lit(0.0).alias("w"), F.lit(True).alias("own")))
    )
    links, hot = spread_sources(links, hot_rows)
    links = links.repartition(n_parts, *source_keys(hot)).persist()
    # Materialized before any round is planned: until then the adaptive
    # planner cannot rely on the cached partitioning and would shuffle the
    # edges again in every round of the first batch.
    links.count()
    return links, hot


def pagerank_round(
    links: DataFrame,
    hot: DataFrame | None,
    x: DataFrame,
    teleport: float,
    damping: float,
    keep_old: bool = False,
) -> DataFrame:
    """One round: v, x = teleport + damping * incoming shares, old (the previous x when ``keep_old``).

    A shuffled hash join built on the values meets the cached edge table
    without moving it, and the shares are combined map-side before the one
    shuffle of the round.  ``x`` is read once, so chained rounds grow the
    plan linearly.
    """
    old = F.when(F.col("own"), F.col("x")) if keep_old else F.lit(None)
    values = to_salts(x.select(F.col("v").alias("src"), "x"), hot).hint("shuffle_hash")
    return (
        links.join(values, source_keys(hot))
        .select(F.col("dst").alias("v"), (F.col("x") * F.col("w")).alias("c"), old.cast("double").alias("old"))
        .groupBy("v").agg(F.sum("c").alias("c"), F.max("old").alias("old"))
        .select("v", (F.lit(teleport) + F.lit(damping) * F.col("c")).alias("x"), "old")
    )


def pagerank(
    edges: DataFrame,
    damping: float = 0.85,
    tol: float = 2e-6,
    rounds_per_check: int = 8,
    hot_rows: int = HOT_GROUP_ROWS,
) -> DataFrame:
    """vertex, rank: the stationary PageRank, dangling mass spread evenly.

    PR(v) = (1-d)/N + d * (sum over u->v of PR(u)/out(u) + S/N), S the rank
    held by vertices without out-edges.  Because the dangling mass is spread
    like the teleport term, PR is exactly x / sum(x) for the solution of
    x = (1-d)/N + d * sum over u->v of x(u)/out(u), which needs no global
    scalar per round.  Rounds are therefore chained in one plan,
    ``rounds_per_check`` at a time, then checkpointed into the shared folder;
    the driver reads one number per batch, the largest change of a value
    relative to the value between the last two rounds.  It stops below
    ``tol``; the remaining error is then about ``tol * d / (1 - d)``.  The
    edge table is hash partitioned by source once and kept, so each round
    shuffles only the values; sources with many edges are spread over salts
    as in ``spread_sources``.
    """
    verts = _checkpoint(vertices(edges))
    n = verts.count()
    if n == 0:
        return verts.select(F.col("v").alias("vertex"), F.lit(0.0).alias("rank"))
    teleport = (1.0 - damping) / n
    links, hot = pagerank_links(edges, verts, hot_rows)
    x = _checkpoint(verts.select("v", F.lit(1.0 / n).alias("x")))
    done = 0
    delta = None
    while True:
        for i in range(rounds_per_check):
            x = pagerank_round(links, hot, x.select("v", "x"), teleport, damping, keep_old=i == rounds_per_check - 1)
        x = _checkpoint(x)
        done += rounds_per_check
        delta = x.agg(F.max(F.abs(F.col("x") - F.col("old")) / F.col("x"))).first()[0]
        if delta is None or delta < tol:
            break
    log.info("pagerank stopped after %d rounds, largest relative change %s", done, delta)
    total = x.agg(F.sum("x")).first()[0]
    links.unpersist()
    return x.select(F.col("v").alias("vertex"), (F.col("x") / F.lit(total)).alias("rank"))


def hops_to(edges: DataFrame, target: str, hot_rows: int = HOT_GROUP_ROWS) -> DataFrame:
    """vertex, hops: fewest edges on a directed path from the vertex to ``target``.

    Breadth-first search backwards from the target; each round follows edges
    into the current frontier and keeps only vertices not reached before.
    The reversed edges are keyed by the vertex they point to, and a vertex
    listed by many people (the target itself, typically) is spread over salts
    as in ``spread_sources``.  A round adds its vertices to the folder of
    reached ones and rewrites nothing.
    """
    rev = edges.select(F.col("friend").alias("src"), F.col("person").alias("dst"))
    present = rev.where((F.col("src") == target) | (F.col("dst") == target)).limit(1).count() > 0
    spark = edges.sparkSession
    reached = spark.createDataFrame([(target, 0)], "vertex string, hops int")
    if not present:
        return reached.limit(0)
    rev, hot = spread_sources(rev, hot_rows)
    rev = rev.persist()
    levels = run_folder(spark, "hops")
    reached.write.parquet(f"{levels}/level=0")
    frontier = reached.select(F.col("vertex").alias("src"))
    for depth in count(1):
        nxt = (
            rev.join(to_salts(frontier, hot), source_keys(hot)).select(F.col("dst").alias("vertex")).distinct()
            .join(spark.read.schema(reached.schema).parquet(levels), "vertex", "left_anti")
        )
        nxt.withColumn("hops", F.lit(depth)).write.parquet(f"{levels}/level={depth}")
        frontier = spark.read.schema(reached.schema).parquet(f"{levels}/level={depth}").select(F.col("vertex").alias("src"))
        if frontier.isEmpty():
            break
    rev.unpersist()
    return spark.read.schema(reached.schema).parquet(levels).select("vertex", "hops")


def label_propagation(edges: DataFrame, rounds: int = 5, hot_rows: int = HOT_GROUP_ROWS) -> DataFrame:
    """vertex, community: synchronous majority-label propagation.

    Every vertex starts with its own id; each round it takes the label most
    common among its neighbours (ignoring direction), ties to the smallest
    label.  The per-(vertex, label) counts are aggregated map-side, and hot
    sources are spread over salts as in ``spread_sources``.
    """
    plain = undirected(edges).persist()
    und, hot = spread_sources(plain, hot_rows)
    und = und.persist()
    labels = _checkpoint(vertices(edges).select("v", F.col("v").alias("label")))
    for _ in range(rounds):
        sent = to_salts(labels.select(F.col("v").alias("src"), "label"), hot)
        votes = (
            und.join(sent, source_keys(hot))
            .groupBy(F.col("dst").alias("v"), "label").agg(F.count(F.lit(1)).alias("n"))
        )
        best = votes.groupBy("v").agg(F.min(F.struct((-F.col("n")).alias("k"), "label")).alias("b"))
        new = labels.join(best, "v", "left").select(
            "v", F.coalesce(F.col("b.label"), F.col("label")).alias("label")
        )
        labels = _checkpoint(new)
    und.unpersist()
    plain.unpersist()
    return labels.select(F.col("v").alias("vertex"), F.col("label").alias("community"))


def triangle_counts(edges: DataFrame, hot_rows: int = HOT_GROUP_ROWS) -> DataFrame:
    """id, triangles: triangles of the undirected simple graph through each id.

    Edges are oriented from the endpoint of lower (degree, id) to the higher
    one, so every vertex has at most about sqrt(2E) oriented out-neighbours.
    Each triangle is found once, at its lowest vertex, from a pair of its
    out-neighbours closed by an oriented edge.  The pairs of out-neighbours
    come from ``member_pairs``, which splits a vertex with many of them over
    a grid of tasks instead of pairing them all in one.
    """
    und = undirected(edges)
    deg = und.groupBy(F.col("src").alias("v")).agg(F.count(F.lit(1)).alias("d"))
    ranked = (
        und.join(deg.select(F.col("v").alias("src"), F.col("d").alias("ds")), "src")
        .join(deg.select(F.col("v").alias("dst"), F.col("d").alias("dd")), "dst")
    )
    lower_first = (F.col("ds") < F.col("dd")) | ((F.col("ds") == F.col("dd")) & (F.col("src") < F.col("dst")))
    oriented = ranked.where(lower_first).select(
        F.col("src").alias("u"), F.col("dst").alias("n"), F.struct("dd", "dst").alias("r")
    )
    pairs = member_pairs(oriented, ["u"], "n", member_extra=["r"], with_repeats=False, hot_rows=hot_rows)
    a_low = F.col("r_a") < F.col("r_b")
    wedges = pairs.select(
        "u",
        F.when(a_low, F.col("person_a")).otherwise(F.col("person_b")).alias("v"),
        F.when(a_low, F.col("person_b")).otherwise(F.col("person_a")).alias("w"),
    )
    closing = oriented.select(F.col("u").alias("v"), F.col("n").alias("w"))
    tri = wedges.join(closing, ["v", "w"])
    per_vertex = (
        tri.select(F.explode(F.array("u", "v", "w")).alias("id"))
        .groupBy("id").agg(F.count(F.lit(1)).alias("triangles"))
    )
    ids = deg.select(F.col("v").alias("id"))
    return ids.join(per_vertex, "id", "left").select(
        "id", F.coalesce("triangles", F.lit(0)).cast("bigint").alias("triangles")
    )


def two_hop_reach(edges: DataFrame, hot_rows: int = 20_000) -> DataFrame:
    """person, n_reach: distinct ids within two directed steps, minus the person.

    The middle vertex of a two-step path can be a popular account listed by
    a large share of all people, so the join on it is salted.
    """
    first = edges.select(F.col("person").alias("p"), F.col("friend").alias("u"))
    second = edges.select(F.col("person").alias("u"), F.col("friend").alias("w"))
    two = salted_join(first, second, ["u"], "p", hot_rows=hot_rows).select("p", F.col("w").alias("r"))
    one = first.select("p", F.col("u").alias("r"))
    # Few pairs repeat within a task of the join, so it keeps none in memory:
    # they are dealt out first, and each part is made distinct on its own.
    n_parts = int(edges.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    reach = one.unionByName(two).where(F.col("r") != F.col("p")).repartition(n_parts, "p", "r").distinct()
    return reach.groupBy(F.col("p").alias("person")).agg(F.count(F.lit(1)).cast("bigint").alias("n_reach"))
