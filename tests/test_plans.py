"""Physical plans: no Python in the hot path, no Cartesian products, pruned scans."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from tallygraph.operators import graph
from tallygraph.operators.counting import top_k_per_group
from tallygraph.plans import corpus, documents, follows, friends
from tallygraph.sources.files import latest_uploads


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


JOBS = [
    corpus.word_count_table,
    corpus.word_count_space_split_table,
    corpus.line_word_totals,
    corpus.per_file_word_counts,
    corpus.document_frequency,
    corpus.top_words_per_collection,
    corpus.bigram_count,
    documents.document_word_count,
    friends.common_neighbors_distinct,
    friends.mutual_friend_counts,
    friends.friend_jaccard,
    friends.friend_recommendations,
    friends.triangle_count,
    follows.common_neighbors_current,
]


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_no_python_or_cartesian(spark, small, job):
    text = plan(job(spark, small))
    for node in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert node not in text


def test_scan_reads_only_needed_columns(spark, small):
    text = plan(corpus.word_count_table(spark, small))
    assert "ReadSchema: struct<line_id:bigint,line:string>" in text


def test_filter_reaches_scan(spark, small):
    text = plan(latest_uploads(spark, small, "upload/"))
    assert "StringStartsWith(path,upload/)" in text


def test_word_count_combines_before_shuffle(spark, small):
    text = plan(corpus.word_count_table(spark, small))
    assert text.count("HashAggregate") >= 2
    assert "partial_count" in text


def _scored_rows(spark):
    # One group holds most rows, with tied scores, next to small groups.
    rows = [("hot", i % 37, f"item{i:04d}") for i in range(3000)]
    rows += [(f"g{j}", j * i % 5, f"x{i}") for j in range(6) for i in range(j + 1)]
    return rows, spark.createDataFrame(rows, "g string, score int, item string")


@pytest.mark.parametrize("threshold", ["1000", "-1"])
def test_top_k_per_group_matches_brute_force(spark, threshold):
    rows, df = _scored_rows(spark)
    key = "spark.sql.optimizer.windowGroupLimitThreshold"
    before = spark.conf.get(key)
    spark.conf.set(key, threshold)
    try:
        got = top_k_per_group(df, ["g"], [F.desc("score"), F.asc("item")], 10, spread=F.col("item")).collect()
    finally:
        spark.conf.set(key, before)
    want = []
    for g in {r[0] for r in rows}:
        ranked = sorted((r for r in rows if r[0] == g), key=lambda r: (-r[1], r[2]))[:10]
        want += [(g, s, item, i + 1) for i, (_, s, item) in enumerate(ranked)]
    assert sorted(tuple(r) for r in got) == sorted(want)


def test_top_k_limits_each_group_before_the_shuffle(spark):
    _, df = _scored_rows(spark)
    text = plan(top_k_per_group(df, ["g"], [F.desc("score"), F.asc("item")], 10, spread=F.col("item")))
    assert "WindowGroupLimit" in text and "Partial" in text


@pytest.mark.parametrize("hot_rows", [5_000, 1])
def test_pagerank_round_plan(spark, hot_rows):
    edges = spark.createDataFrame([("a", "b"), ("b", "c"), ("c", "a"), ("c", "d")], "person string, friend string")
    verts = graph.vertices(edges)
    links, hot = graph.pagerank_links(edges, verts, hot_rows)
    start = verts.select("v", F.lit(0.25).alias("x"))

    def chained(rounds):
        x = start
        for _ in range(rounds):
            x = graph.pagerank_round(links, hot, x.select("v", "x"), 0.0375, 0.85)
        return plan(x)

    one, four, eight = chained(1), chained(4), chained(8)
    links.unpersist()
    nodes = {k: len(text.splitlines()) for k, text in ((1, one), (4, four), (8, eight))}
    assert "ShuffledHashJoin" in one
    if hot is None:
        # The cached edges keep their partitioning: nothing shuffles them again.
        assert not [line for line in one.splitlines()
                    if "hashpartitioning(src" in line and "ENSURE_REQUIREMENTS" in line]
    # Each round reads the values once, so the plan (one line per node) grows
    # linearly with the rounds chained between checkpoints, not exponentially.
    assert nodes[8] - nodes[4] < 2 * (nodes[4] - nodes[1])


@pytest.mark.parametrize("job, keys", [
    (friends.common_neighbors_table, ("person_a", "person_b")),
    (graph.two_hop_reach, ("p", "r")),
])
def test_pairs_are_dealt_out_before_they_are_grouped(spark, job, keys):
    edges = spark.createDataFrame([("a", "b"), ("b", "c"), ("c", "b"), ("a", "c")], "person string, friend string")
    nodes = plan(job(edges)).splitlines()
    by_pair = r"hashpartitioning\(" + ", ".join(rf"{key}#\d+" for key in keys) + ", "
    dealt = [n for n, line in enumerate(nodes) if re.search(by_pair, line)]
    assert dealt
    assert not any("Aggregate" in nodes[n + 1] for n in dealt)
