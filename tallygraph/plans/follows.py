"""Jobs that combine the stored friend graph with the follow/unfollow log.

The stored graph is the simple edge set of ``friend_lists`` without empty
ids.  Each (person, friend) with events in ``follow_changes`` takes the state
of its latest event (by ``changed_at``, then ``change_id``), whatever order
the events arrived in.
"""

from __future__ import annotations

import logging

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallygraph.operators.changes import apply_changes
from tallygraph.operators.pairs import member_pairs
from tallygraph.plans.friends import (
    ADJACENCY_CTES,
    candidates,
    common_neighbors_table,
    raw_edges,
    top_candidates,
)
from tallygraph.session import run_folder, stage_table
from tallygraph.sources import versioned
from tallygraph.sources.adjacency import simple_edges
from tallygraph.sources.tables import follow_events

log = logging.getLogger(__name__)


def stored_graph(spark: SparkSession, base: str) -> DataFrame:
    """person, friend edges of the adjacency lists, without empty ids or self-edges."""
    return simple_edges(raw_edges(spark, base), drop_empty_person=True)


def clean_events(spark: SparkSession, base: str) -> DataFrame:
    """Follow events once each, without self-edges or empty ids."""
    ev = follow_events(spark, base)
    return ev.where(
        (F.col("person") != F.col("friend")) & (F.col("person") != "") & (F.col("friend") != "")
    )


def current_graph(spark: SparkSession, base: str) -> DataFrame:
    """person, friend: the stored graph with the change log applied."""
    return apply_changes(stored_graph(spark, base), clean_events(spark, base))


def apply_follow_changes(spark: SparkSession, base: str, table: str | None = None) -> DataFrame:
    """Merge the change log into the stored edge table and return the current edges.

    The edge table at ``table`` is versioned: the first run seeds it from the
    adjacency lists, and every run commits the merged edge set as one new
    version.  Applying the same log again commits an equal table.
    """
    table = table or run_folder(spark, "follow_graph")
    stored = versioned.read_latest(spark, table)
    if stored is None:
        versioned.commit(stored_graph(spark, base), table)
        stored = versioned.read_latest(spark, table)
    merged = apply_changes(stored, clean_events(spark, base))
    versioned.commit(merged, table)
    return versioned.read_latest(spark, table).select("person", "friend")


def follow_periods(events: DataFrame) -> DataFrame:
    """person, friend, valid_from, valid_to: when each person followed each friend.

    An event counts only if it changes the state that the one before it left;
    of events at one moment the one with the largest id decides.  ``valid_to``
    is NULL while a period is open.
    """
    moments = events.groupBy("person", "friend", "changed_at").agg(F.max_by("op", "change_id").alias("op"))
    edge = Window.partitionBy("person", "friend").orderBy("changed_at")
    changes = moments.withColumn("before", F.coalesce(F.lag("op").over(edge), F.lit("remove"))).where("op != before")
    ended = changes.withColumn("valid_to", F.lead("changed_at").over(edge)).where("op = 'add'")
    return ended.select("person", "friend", F.col("changed_at").alias("valid_from"), "valid_to")


def follow_history(spark: SparkSession, base: str) -> DataFrame:
    """The periods of all follows in the change log, from which the graph of any past moment can be read."""
    return follow_periods(follow_events(spark, base))


def common_friend_periods(periods: DataFrame) -> DataFrame:
    """person_a < person_b, valid_from, valid_to, n_common: how many friends two people had in common, and when.

    A friend is common while both people's periods overlap.  Each overlap adds
    one where it begins and takes one away where it ends; what cancels out at
    one moment ends no stretch.
    """
    spans = periods.select("person", "friend", F.struct("valid_from", "valid_to").alias("span"))
    pairs = member_pairs(spans, ["friend"], "person", member_extra=["span"], with_repeats=False)
    begin = F.greatest("span_a.valid_from", "span_b.valid_from")
    end = F.least("span_a.valid_to", "span_b.valid_to")
    shared = pairs.select("person_a", "person_b", begin.alias("begin"), end.alias("end")).where("end is null or begin < end")
    steps = F.array(F.struct(F.col("begin").alias("at"), F.lit(1).alias("d")), F.struct(F.col("end").alias("at"), F.lit(-1).alias("d")))
    moments = (
        shared.select("person_a", "person_b", F.explode(steps).alias("s")).where("s.at is not null")
        .groupBy("person_a", "person_b", F.col("s.at").alias("valid_from")).agg(F.sum("s.d").alias("d")).where("d != 0")
    )
    pair = Window.partitionBy("person_a", "person_b").orderBy("valid_from")
    stretches = moments.select(
        "person_a", "person_b", "valid_from", F.lead("valid_from").over(pair).alias("valid_to"), F.sum("d").over(pair).alias("n_common"))
    return stretches.where("n_common > 0")


def mutual_friend_history(spark: SparkSession, base: str) -> DataFrame:
    """How many friends each two people had in common at any moment of the change log."""
    return common_friend_periods(follow_history(spark, base))


def common_neighbors_current(spark: SparkSession, base: str) -> DataFrame:
    """person_a < person_b, friends: distinct common friends over the current graph."""
    return common_neighbors_table(current_graph(spark, base), distinct=True)


def with_degrees(pairs: DataFrame, graph: DataFrame) -> DataFrame:
    """``pairs`` (person, candidate, n_common, ...) plus jaccard, out_deg and in_deg in ``graph``."""
    out_deg = graph.groupBy("person").agg(F.count(F.lit(1)).alias("out_deg"))
    in_deg = graph.groupBy(F.col("friend").alias("candidate")).agg(F.count(F.lit(1)).alias("in_deg"))
    cand_out = out_deg.select(F.col("person").alias("candidate"), F.col("out_deg").alias("cand_out"))
    return (
        pairs.join(out_deg, "person", "left").join(cand_out, "candidate", "left").join(in_deg, "candidate", "left")
        .fillna(0, ["out_deg", "cand_out", "in_deg"])
        .withColumn("jaccard", F.coalesce(F.try_divide(
            F.col("n_common").cast("double"), F.col("out_deg") + F.col("cand_out") - F.col("n_common")), F.lit(0.0)))
    )


def pair_features(pairs: DataFrame, graph: DataFrame) -> DataFrame:
    """person, candidate plus n_common, jaccard, out_deg, in_deg in ``graph``.

    Common friends are found by looking each of the person's friends up in
    the candidate's friend set, so pairs sharing nobody get n_common = 0.
    """
    shared = (
        pairs.join(graph, "person")
        .join(graph.select(F.col("person").alias("candidate"), "friend"), ["candidate", "friend"], "left_semi")
        .groupBy("person", "candidate").agg(F.count(F.lit(1)).alias("n_common"))
    )
    return with_degrees(pairs.join(shared, ["person", "candidate"], "left").fillna(0, ["n_common"]), graph)


def negative_pairs(positives: DataFrame, graph: DataFrame, seed: int, bucket_rows: int = 100_000) -> DataFrame:
    """As many non-edges as positives: each person paired with another positive's target.

    Positives are shuffled by a hash into buckets of about ``bucket_rows``
    rows; inside a bucket each person takes the target of the next row.
    Pairs that are edges, positives or self-pairs are dropped.
    """
    n = positives.count()
    buckets = max(1, n // bucket_rows)
    keyed = positives.select(
        "person", "candidate",
        F.pmod(F.xxhash64("person", "candidate", F.lit(seed)), F.lit(buckets)).alias("_b"),
        F.xxhash64("candidate", "person", F.lit(seed + 1)).alias("_r"),
    )
    w = Window.partitionBy("_b").orderBy("_r")
    shifted = keyed.select(
        "person",
        F.coalesce(F.lead("candidate", 1).over(w), F.first("candidate").over(w)).alias("candidate"),
    )
    edges = graph.select("person", F.col("friend").alias("candidate"))
    return (
        shifted.where(F.col("person") != F.col("candidate")).distinct()
        .join(edges, ["person", "candidate"], "left_anti")
        .join(positives, ["person", "candidate"], "left_anti")
    )


def binned_auc(scored: DataFrame, bins: int = 10_000) -> float | None:
    """Area under the ROC curve of (score in [0, 1], label) rows, or None without both labels.

    Scores are counted per bin on the executors; only ``bins`` rows of counts
    reach the driver.  Pairs inside one bin count as ties (half), so the
    result is exact up to the bin width.
    """
    counts = (
        scored.select(F.least(F.floor(F.col("score") * bins), F.lit(bins - 1)).cast("int").alias("b"), "label")
        .groupBy("b").agg(
            F.sum(F.when(F.col("label") > 0.5, 1).otherwise(0)).alias("pos"),
            F.sum(F.when(F.col("label") > 0.5, 0).otherwise(1)).alias("neg"),
        )
        .orderBy(F.desc("b"))
        .collect()
    )
    total_pos = sum(r.pos for r in counts)
    total_neg = sum(r.neg for r in counts)
    if not total_pos or not total_neg:
        return None
    area, pos_above = 0.0, 0
    for r in counts:
        area += r.neg * (pos_above + r.pos / 2.0)
        pos_above += r.pos
    return area / (total_pos * total_neg)


def link_prediction_model(spark: SparkSession, base: str, seed: int = 7, per_person: int | None = 100):
    """Fit the follow model; returns (scored candidates, held-out area under ROC).

    Training pairs are the follows the change log adds to the stored graph
    (positives) and as many sampled non-edges (negatives), all described by
    their features in the stored graph.  A logistic regression is fitted on a
    hash split of them and evaluated on the rest.  Scored are, for every
    person, the ``per_person`` people who share the most friends with them in
    the current graph and whom they don't follow there, with their features in
    that graph; None scores everyone who shares a friend with them.
    """
    graph = stage_table(stored_graph(spark, base), "stored_graph")
    current = stage_table(current_graph(spark, base), "current_graph")
    positives = stage_table(
        current.join(graph, ["person", "friend"], "left_anti")
        .select("person", F.col("friend").alias("candidate")),
        "new_follows",
    )
    negatives = negative_pairs(positives, graph, seed)
    features = pair_features(
        positives.withColumn("label", F.lit(1.0)).unionByName(negatives.withColumn("label", F.lit(0.0))),
        graph,
    )
    # Fitting and evaluating read these rows several times.
    training = stage_table(features.withColumn("_fold", F.pmod(F.xxhash64("person", "candidate", F.lit(seed)), F.lit(5))), "training_pairs")
    cols = ["n_common", "jaccard", "out_deg", "in_deg"]
    model = Pipeline(stages=[
        VectorAssembler(inputCols=cols, outputCol="features"),
        LogisticRegression(maxIter=50, regParam=0.01, labelCol="label"),
    ]).fit(training.where(F.col("_fold") != 0))
    held_out = model.transform(training.where(F.col("_fold") == 0))
    auc = binned_auc(held_out.select(vector_to_array("probability")[1].alias("score"), "label"))
    if auc is not None:
        log.info("link_prediction held-out AUC=%.4f", auc)

    chosen = candidates(current) if per_person is None else top_candidates(current, per_person)
    scored = model.transform(with_degrees(chosen, current))
    result = scored.select(
        "person", "candidate", F.col("n_common").cast("bigint"), "jaccard",
        vector_to_array("probability")[1].alias("score"),
    )
    return result, auc


def link_prediction(spark: SparkSession, base: str, seed: int = 7, per_person: int | None = 100) -> DataFrame:
    """person, candidate, n_common, jaccard, score: how likely the person follows the candidate next."""
    return link_prediction_model(spark, base, seed, per_person)[0]


# ------------------------------------------------------------ reference SQL
# DuckDB statements over the tables registered as views, compared with the
# jobs in the tests.

CURRENT_GRAPH_CTES = (
    ADJACENCY_CTES + ", "
    "base_edges AS (SELECT person, friend FROM sets WHERE person <> ''), "
    "ev AS (SELECT DISTINCT change_id, person, friend, op, changed_at FROM follow_changes "
    "WHERE person <> friend AND person <> '' AND friend <> ''), "
    "last AS (SELECT person, friend, op FROM (SELECT *, row_number() OVER (PARTITION BY person, friend "
    "ORDER BY changed_at DESC, change_id DESC) AS rn FROM ev) WHERE rn = 1), "
    "cur AS (SELECT person, friend FROM base_edges b WHERE NOT EXISTS (SELECT 1 FROM last l "
    "WHERE l.person = b.person AND l.friend = b.friend) UNION ALL "
    "SELECT person, friend FROM last WHERE op = 'add')"
)
APPLY_FOLLOW_CHANGES_SQL = "WITH " + CURRENT_GRAPH_CTES + " SELECT person, friend FROM cur"
COMMON_NEIGHBORS_CURRENT_SQL = (
    "WITH " + CURRENT_GRAPH_CTES + " SELECT a.person AS person_a, b.person AS person_b, "
    "list_sort(list(a.friend)) AS friends FROM cur a JOIN cur b ON a.friend = b.friend "
    "AND a.person < b.person GROUP BY 1, 2"
)
_PERIODS_CTES = (
    "WITH m AS (SELECT person, friend, changed_at, arg_max(op, change_id) AS op FROM follow_changes GROUP BY person, friend, changed_at), "
    "c AS (SELECT *, coalesce(lag(op) OVER (PARTITION BY person, friend ORDER BY changed_at), 'remove') AS before FROM m), "
    "t AS (SELECT *, lead(changed_at) OVER (PARTITION BY person, friend ORDER BY changed_at) AS valid_to "
    "FROM c WHERE op <> before)"
)
MUTUAL_FRIEND_HISTORY_SQL = _PERIODS_CTES + (
    ", p AS (SELECT person, friend, changed_at AS t0, coalesce(valid_to, 'infinity') AS t1 FROM t WHERE op = 'add'), "
    "o AS (SELECT a.person AS person_a, b.person AS person_b, greatest(a.t0, b.t0) AS t0, least(a.t1, b.t1) AS t1 "
    "FROM p a JOIN p b ON a.friend = b.friend AND a.person < b.person AND a.t0 < b.t1 AND b.t0 < a.t1), "
    "e AS (SELECT person_a, person_b, t0 AS since, 1 AS d FROM o UNION ALL SELECT person_a, person_b, t1, -1 FROM o WHERE t1 < 'infinity'), "
    "g AS (SELECT person_a, person_b, since, sum(d) AS d FROM e GROUP BY ALL HAVING sum(d) <> 0), "
    "s AS (SELECT person_a, person_b, since, lead(since) OVER w AS until, CAST(sum(d) OVER w AS BIGINT) AS n_common FROM g "
    "WINDOW w AS (PARTITION BY person_a, person_b ORDER BY since)) "
    "SELECT person_a, person_b, since AT TIME ZONE 'UTC' AS valid_from, until AT TIME ZONE 'UTC' AS valid_to, n_common FROM s WHERE n_common > 0"
)
FOLLOW_HISTORY_SQL = _PERIODS_CTES + (
    " SELECT person, friend, changed_at AT TIME ZONE 'UTC' AS valid_from, valid_to AT TIME ZONE 'UTC' AS valid_to FROM t WHERE op = 'add'"
)
