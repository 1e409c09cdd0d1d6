"""Streaming jobs: several micro-batches, restarts, and equality with batch jobs.

Each test lands a shared table as several files in arrival order, so every
file is one micro-batch, and runs the stream in two sittings over the same
checkpoint: the second run must resume without losing or recounting rows.
"""

from __future__ import annotations

import os

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tallygraph.operators.changes import latest_events
from tallygraph.plans import corpus, friends, uploads
from tallygraph.sources.tables import corpus_lines
from tallygraph.streaming import corpus as corpus_streams
from tallygraph.streaming import files as file_streams
from tallygraph.streaming import graph as graph_streams
from tallygraph.streaming import tables as stream_tables

from compared_rows import rows


@pytest.fixture(autouse=True)
def one_file_per_batch(monkeypatch):
    monkeypatch.setattr(stream_tables, "FILES_PER_BATCH", 1)


def land(src_base, name, dest_base, order_col, parts, upto):
    """Write parts ``0 .. upto-1`` of ``name`` (split in ``parts`` by ``order_col``)."""
    table = pq.read_table(f"{src_base}/{name}.parquet")
    table = table.take(pc.sort_indices(table, sort_keys=[(order_col, "ascending")]))
    folder = f"{dest_base}/{name}.parquet"
    os.makedirs(folder, exist_ok=True)
    step = -(-table.num_rows // parts)
    for i in range(upto):
        path = f"{folder}/part-{i:03d}.parquet"
        if not os.path.exists(path):
            pq.write_table(table.slice(i * step, step), path)
    return dest_base


def two_sittings(spark, job, src, scratch, name, order_col, parts=3):
    base, root = f"{scratch}/tables", f"{scratch}/job"
    land(src, name, base, order_col, parts, 1)
    job(spark, base, root=root).collect()
    land(src, name, base, order_col, parts, parts)
    return job(spark, base, root=root)


@pytest.fixture(params=["small", "odd"])
def src(request):
    return request.getfixturevalue(request.param)


def test_word_count_stream_equals_batch(spark, src, scratch):
    got = two_sittings(spark, corpus_streams.stream_word_count, src, scratch, "doc_lines", "arrived_at")
    assert rows(got) == rows(corpus.word_count_table(spark, src))


def test_collection_totals_stream(spark, src, scratch):
    got = two_sittings(spark, corpus_streams.stream_collection_totals, src, scratch, "doc_lines", "arrived_at")
    lines = corpus_lines(spark, src, ("line", "collection")).where(F.col("line").isNotNull())
    want = lines.groupBy("collection").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.sum(F.size(F.filter(F.split("line", r"[ \t\n\r\f]+"), lambda w: w != ""))).alias("n_words"),
    )
    assert rows(got) == rows(want)


def test_new_words_stream(spark, src, scratch):
    got = two_sittings(spark, corpus_streams.stream_new_words, src, scratch, "doc_lines", "arrived_at")
    lines = corpus_lines(spark, src, ("line", "written_at"))
    words = lines.select("written_at", "line_id", F.explode(
        F.filter(F.split("line", r"[ \t\n\r\f]+"), lambda w: w != "")).alias("word"))
    want = words.groupBy("word").agg(F.min(F.struct("written_at", "line_id")).alias("f")).select(
        "word", "f.written_at", "f.line_id")
    assert rows(got) == rows(want)


def hourly_batch(spark, base):
    lines = corpus_lines(spark, base, ("line", "written_at", "arrived_at"))
    on_time = lines.where((F.unix_micros("arrived_at") - F.unix_micros("written_at")) <= 48 * 3600 * 10**6)
    tokens = on_time.select(
        F.window("written_at", "1 hour").start.alias("window_start"),
        F.explode(F.transform(F.filter(F.split("line", r'[ ,.":\t\n]+'), lambda w: w != ""), F.lower)).alias("word"),
    )
    return tokens.groupBy("window_start", "word").agg(F.count(F.lit(1)).alias("cnt"))


def test_windowed_counts_stream(spark, src, scratch):
    got = two_sittings(spark, corpus_streams.stream_windowed_word_count, src, scratch, "doc_lines", "arrived_at")
    assert rows(got) == rows(hourly_batch(spark, src))


def test_trending_words_stream(spark, src, scratch):
    got = two_sittings(spark, corpus_streams.stream_trending_words, src, scratch, "doc_lines", "arrived_at")
    hourly = hourly_batch(spark, src)
    w = Window.partitionBy("window_start").orderBy(F.desc("cnt"), "word")
    want = hourly.withColumn("rank", F.row_number().over(w)).where("rank <= 3").select(
        "window_start", "rank", "word", "cnt")
    assert rows(got) == rows(want)


@pytest.mark.parametrize("job", [corpus_streams.stream_windowed_word_count, corpus_streams.stream_trending_words])
def test_restart_without_new_data_repeats_no_hour(spark, small, scratch, job):
    first = rows(job(spark, small, root=f"{scratch}/job"))
    assert rows(job(spark, small, root=f"{scratch}/job")) == first


def test_late_lines_stream(spark, src, scratch):
    got = two_sittings(spark, corpus_streams.stream_late_lines, src, scratch, "doc_lines", "arrived_at")
    lines = corpus_lines(spark, src, ("path", "written_at", "arrived_at"))
    delay = F.unix_micros("arrived_at") - F.unix_micros("written_at")
    want = lines.where(delay > 48 * 3600 * 10**6).select(
        "line_id", "path", F.floor(delay / 10**6).cast("bigint"))
    assert rows(got) == rows(want)


def test_follow_graph_stream(spark, src, scratch):
    got = two_sittings(spark, graph_streams.stream_follow_graph, src, scratch, "follow_changes", "arrived_at")
    events = spark.read.parquet(f"{src}/follow_changes.parquet")
    last = latest_events(events, ["person", "friend"])
    want = last.where(F.col("op") == "add").select("person", "friend", "changed_at")
    assert rows(got) == rows(want)


def test_mutual_counts_stream_is_incremental(spark, src, scratch):
    got = two_sittings(spark, graph_streams.stream_mutual_friend_counts, src, scratch,
                       "follow_changes", "arrived_at", parts=4)
    events = spark.read.parquet(f"{src}/follow_changes.parquet")
    edges = latest_events(events, ["person", "friend"]).where(F.col("op") == "add").select("person", "friend")
    assert rows(got) == rows(friends.mutual_counts_table(edges))


@pytest.mark.parametrize("parts", [2, 5])
def test_recommendations_stream_equals_batch(spark, src, scratch, parts):
    got = two_sittings(spark, graph_streams.stream_friend_recommendations, src, scratch,
                       "follow_changes", "arrived_at", parts=parts)
    events = spark.read.parquet(f"{src}/follow_changes.parquet")
    edges = latest_events(events, ["person", "friend"]).where(F.col("op") == "add").select("person", "friend")
    assert rows(got) == rows(friends.top_candidates(edges, 10))


def test_ingest_friend_lists_stream(spark, src, scratch):
    got = two_sittings(spark, graph_streams.stream_ingest_friend_lists, src, scratch, "friend_lists", "loaded_at")
    assert rows(got) == rows(friends.read_adjacency(spark, src))
    quarantine = spark.read.parquet(f"{scratch}/job/quarantine")
    assert rows(quarantine.select("list_id")) == rows(friends.validate_friend_lists(spark, src).select("list_id"))


def test_ingest_raw_files_stream(spark, src, scratch):
    got = two_sittings(spark, file_streams.stream_ingest_raw_files, src, scratch, "raw_files", "file_id")
    assert rows(got) == rows(uploads.read_lines(spark, src))
