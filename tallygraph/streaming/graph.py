"""Streaming jobs over follow events and newly loaded adjacency lines.

The follow graph is kept as the state of a streaming aggregation: per edge,
the latest event by (changed_at, change_id).  Late or repeated events only
replace that state when they are newer, so the final graph does not depend
on arrival order.  Each micro-batch's changed edges are applied to tables whose
versions carry the batch id, which makes a replayed batch a no-op.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallygraph.operators.counting import top_k_per_group
from tallygraph.operators.pairs import salted_join
from tallygraph.plans.friends import shared_counts_per_person
from tallygraph.session import run_folder, table_path
from tallygraph.sources.adjacency import parse_adjacency
from tallygraph.streaming.buckets import merge_into, read_table, touched_rows, upsert
from tallygraph.streaming.tables import read_parts, run_available, stream_table, write_part

EDGE_SCHEMA = T.StructType([
    T.StructField("person", T.StringType()),
    T.StructField("friend", T.StringType()),
    T.StructField("since", T.TimestampType()),
])


def latest_edge_events(spark: SparkSession, base: str) -> DataFrame:
    """Streaming: person, friend, op, since of each edge's newest event."""
    events = stream_table(spark, table_path(base, "follow_changes"))
    return (
        events.groupBy("person", "friend")
        .agg(F.max_by(F.struct("op", "changed_at"), F.struct("changed_at", "change_id")).alias("last"))
        .select("person", "friend", F.col("last.op").alias("op"), F.col("last.changed_at").alias("since"))
    )


def stream_follow_graph(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """person, friend, since: edges whose latest event is an add.

    Each micro-batch upserts the edges whose latest event changed and deletes
    those now removed.
    """
    root = root or run_folder(spark, "stream_follow_graph")
    table = f"{root}/edges"

    def merge(batch: DataFrame, batch_id: int) -> None:
        upsert(batch, batch_id, table, ["person", "friend"], EDGE_SCHEMA, present=F.col("op") == "add")

    run_available(latest_edge_events(spark, base).writeStream.outputMode("update").foreachBatch(merge),
                  f"{root}/checkpoint")
    return read_table(spark, table, EDGE_SCHEMA)


PAIR_SCHEMA = T.StructType([
    T.StructField("person_a", T.StringType()),
    T.StructField("person_b", T.StringType()),
    T.StructField("n_common", T.LongType()),
])


def pair_count_deltas(changed: DataFrame, unchanged: DataFrame) -> DataFrame:
    """person_a < person_b, d: change of common-friend counts from changed edges.

    ``changed`` holds (person, friend, was, now) with presence before and after
    as 0/1; ``unchanged`` holds present edges that did not change.  For each
    friend, a pair's count changes by ``now_a*now_b - was_a*was_b``; pairs of
    two unchanged people do not change.  Only the changed edges' friends are
    touched, and both joins split popular friends.
    """
    steady = unchanged.select(F.col("person").alias("b"), "friend")
    ch = changed.select(F.col("person").alias("a"), "friend", "was", "now")
    one_side = salted_join(steady, ch, ["friend"], "b").select(
        "a", "b", (F.col("now") - F.col("was")).alias("d"))
    other = ch.select(F.col("a").alias("b"), "friend", F.col("was").alias("was_b"), F.col("now").alias("now_b"))
    both = salted_join(ch, other, ["friend"], "a").where(F.col("a") < F.col("b")).select(
        "a", "b", (F.col("now") * F.col("now_b") - F.col("was") * F.col("was_b")).alias("d"))
    deltas = one_side.where(F.col("a") != F.col("b")).unionByName(both)
    return deltas.select(
        F.least("a", "b").alias("person_a"), F.greatest("a", "b").alias("person_b"), "d"
    ).groupBy("person_a", "person_b").agg(F.sum("d").alias("d"))


LINK_SCHEMA = T.StructType([T.StructField("person", T.StringType()), T.StructField("friend", T.StringType())])


def changed_edges(batch: DataFrame, batch_id: int, edges: str) -> tuple[DataFrame, DataFrame]:
    """The batch's edges that appear or vanish (person, friend, was, now), and the present edges to their friends.

    The table ``edges`` is split by friend, so only those friends' buckets are
    read.  The changes are persisted; the caller lets go of them.
    """
    now = batch.select("person", "friend", (F.col("op") == "add").cast("int").alias("now")).persist()
    before = touched_rows(now, batch_id, edges, ["friend"], LINK_SCHEMA)
    changed = (
        now.join(before.withColumn("was", F.lit(1)), ["person", "friend"], "left")
        .select("person", "friend", F.coalesce("was", F.lit(0)).alias("was"), "now")
        .where(F.col("was") != F.col("now")).persist()
    )
    changed.count()
    now.unpersist()
    return changed, before


def keep_edges(changed: DataFrame, batch_id: int, edges: str) -> None:
    """Add the edges that appeared to the table ``edges`` and take out those that vanished."""
    def replace(old: DataFrame, new: DataFrame) -> DataFrame:
        return old.join(new, ["person", "friend"], "left_anti").unionByName(new.where("now = 1").select("person", "friend"))

    merge_into(changed, batch_id, edges, ["friend"], LINK_SCHEMA, replace)


def stream_mutual_friend_counts(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """person_a < person_b, n_common over the current follow graph, updated per micro-batch.

    Counts are maintained incrementally: each batch's changed edges produce
    count deltas that are added to the stored pair counts; pairs reaching zero
    are removed.
    """
    root = root or run_folder(spark, "stream_mutual_friend_counts")
    edges, pairs = f"{root}/edges", f"{root}/pairs"

    def add(old: DataFrame, new: DataFrame) -> DataFrame:
        total = F.coalesce("n_common", F.lit(0)) + F.coalesce("d", F.lit(0))
        return old.join(new, ["person_a", "person_b"], "full_outer").select("person_a", "person_b", total.alias("n_common")).where("n_common > 0")

    def update(batch: DataFrame, batch_id: int) -> None:
        changed, before = changed_edges(batch, batch_id, edges)
        deltas = pair_count_deltas(changed, before.join(changed, ["person", "friend"], "left_anti")).where("d != 0").persist()
        merge_into(deltas, batch_id, pairs, ["person_a", "person_b"], PAIR_SCHEMA, add)
        keep_edges(changed, batch_id, edges)
        deltas.unpersist()
        changed.unpersist()

    run_available(latest_edge_events(spark, base).writeStream.outputMode("update").foreachBatch(update),
                  f"{root}/checkpoint")
    return read_table(spark, pairs, PAIR_SCHEMA)


TIE_SCHEMA = T.StructType([
    T.StructField("person", T.StringType()),
    T.StructField("other", T.StringType()),
    T.StructField("n_common", T.LongType()),
    T.StructField("follows", T.BooleanType()),
])
RECOMMENDATION_SCHEMA = T.StructType([
    T.StructField("person", T.StringType()),
    T.StructField("rank", T.IntegerType()),
    T.StructField("candidate", T.StringType()),
    T.StructField("n_common", T.LongType()),
])


def tie_changes(changed: DataFrame, before: DataFrame) -> DataFrame:
    """person, other, d, follows: how the batch changes what ties a person to others.

    ``d`` is the change of their number of common friends, ``follows`` whether
    the person now follows the other, null where that stays as it is.
    """
    deltas = pair_count_deltas(changed, before.join(changed, ["person", "friend"], "left_anti")).where("d != 0")
    counts = shared_counts_per_person(deltas.withColumnRenamed("d", "n_common"), "other").select(
        "person", "other", F.col("n_common").alias("d"), F.lit(None).cast("boolean").alias("follows"))
    own = changed.select("person", F.col("friend").alias("other"), F.lit(0).cast("long").alias("d"), (F.col("now") == 1).alias("follows"))
    return counts.unionByName(own).groupBy("person", "other").agg(F.sum("d").alias("d"), F.max("follows").alias("follows"))


def stream_friend_recommendations(spark: SparkSession, base: str, root: str | None = None, k: int = 10) -> DataFrame:
    """person, rank, candidate, n_common: the ``k`` people not yet followed who share most friends with each person.

    A table of ties holds, for every person, the others they have friends in
    common with or follow.  A batch changes some ties and ranks the people they
    belong to again; their old recommendations are replaced, so one that is no
    longer valid goes in the same step.  Everyone else's stay as they are.
    """
    root = root or run_folder(spark, "stream_friend_recommendations")
    edges, ties, best = f"{root}/edges", f"{root}/ties", f"{root}/recommendations"

    def add(old: DataFrame, new: DataFrame) -> DataFrame:
        both = old.join(new.withColumnRenamed("follows", "follows_now"), ["person", "other"], "full_outer")
        total = F.coalesce("n_common", F.lit(0)) + F.coalesce("d", F.lit(0))
        return both.select(
            "person", "other", total.alias("n_common"), F.coalesce("follows_now", "follows", F.lit(False)).alias("follows")
        ).where("n_common > 0 or follows")

    def update(batch: DataFrame, batch_id: int) -> None:
        changed, before = changed_edges(batch, batch_id, edges)
        changes = tie_changes(changed, before).persist()
        merge_into(changes, batch_id, ties, ["person"], TIE_SCHEMA, add)

        people = changes.select("person").distinct().persist()
        known = touched_rows(people, batch_id + 1, ties, ["person"], TIE_SCHEMA).join(people, "person", "left_semi")
        candidates = known.where("n_common > 0 and not follows and person != other").withColumnRenamed("other", "candidate")
        ranked = top_k_per_group(candidates, ["person"], [F.desc("n_common"), F.asc("candidate")], k)

        def replace(old: DataFrame, new: DataFrame) -> DataFrame:
            return old.join(new, "person", "left_anti").unionByName(ranked.select(*RECOMMENDATION_SCHEMA.fieldNames()))

        merge_into(people, batch_id, best, ["person"], RECOMMENDATION_SCHEMA, replace)
        keep_edges(changed, batch_id, edges)
        for table in (people, changes, changed):
            table.unpersist()

    run_available(latest_edge_events(spark, base).writeStream.outputMode("update").foreachBatch(update),
                  f"{root}/checkpoint")
    return read_table(spark, best, RECOMMENDATION_SCHEMA)


LIST_SCHEMA = T.StructType([
    T.StructField("list_id", T.LongType()),
    T.StructField("person", T.StringType()),
    T.StructField("friends", T.ArrayType(T.StringType())),
])
QUARANTINE_SCHEMA = T.StructType([
    T.StructField("list_id", T.LongType()),
    T.StructField("source", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])


def stream_ingest_friend_lists(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """list_id, person, friends of newly loaded lines; malformed lines go to quarantine.

    Reloaded copies of a line are dropped by a de-duplication on ``list_id``.
    """
    root = root or run_folder(spark, "stream_ingest_friend_lists")
    parsed_root, quarantine_root = f"{root}/lists", f"{root}/quarantine"
    lines = stream_table(spark, table_path(base, "friend_lists")).dropDuplicates(["list_id"])
    parsed = parse_adjacency(lines.select("list_id", "source", "line_no", "line"))

    def split(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        write_part(batch.where("well_formed").select(*LIST_SCHEMA.fieldNames()), parsed_root, batch_id)
        write_part(batch.where(~F.col("well_formed")).select(*QUARANTINE_SCHEMA.fieldNames()),
                   quarantine_root, batch_id)
        batch.unpersist()

    run_available(parsed.writeStream.outputMode("append").foreachBatch(split), f"{root}/checkpoint")
    return read_parts(spark, parsed_root, LIST_SCHEMA)


# ------------------------------------------------------------ reference SQL
# What the streams hold once every event has been consumed, as DuckDB
# statements over ``follow_changes`` registered as a view.

STREAM_FRIEND_RECOMMENDATIONS_SQL = (
    "WITH ev AS (SELECT DISTINCT change_id, person, friend, op, changed_at FROM follow_changes), "
    "cur AS (SELECT person, friend FROM (SELECT *, row_number() OVER (PARTITION BY person, friend "
    "ORDER BY changed_at DESC, change_id DESC) AS rn FROM ev) WHERE rn = 1 AND op = 'add'), "
    "counts AS (SELECT a.person, b.person AS candidate, count(*) AS n_common FROM cur a JOIN cur b "
    "ON a.friend = b.friend AND a.person <> b.person GROUP BY 1, 2), "
    "r AS (SELECT person, CAST(row_number() OVER (PARTITION BY person ORDER BY n_common DESC, candidate) AS INTEGER) "
    "AS rank, candidate, n_common FROM counts c WHERE NOT EXISTS (SELECT 1 FROM cur WHERE cur.person = c.person "
    "AND cur.friend = c.candidate)) SELECT * FROM r WHERE rank <= 10"
)
STREAM_MUTUAL_FRIEND_COUNTS_SQL = (
    "WITH ev AS (SELECT DISTINCT change_id, person, friend, op, changed_at FROM follow_changes), "
    "last AS (SELECT person, friend, op FROM (SELECT *, row_number() OVER (PARTITION BY person, friend "
    "ORDER BY changed_at DESC, change_id DESC) AS rn FROM ev) WHERE rn = 1), "
    "cur AS (SELECT person, friend FROM last WHERE op = 'add') "
    "SELECT a.person AS person_a, b.person AS person_b, count(*) AS n_common FROM cur a JOIN cur b "
    "ON a.friend = b.friend AND a.person < b.person GROUP BY 1, 2"
)
