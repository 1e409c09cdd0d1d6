"""Approximate jobs stay within their stated error bounds of the exact answers."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from tallygraph.functions.text import delimiter_words, fold_case, whitespace_words
from tallygraph.operators import pairs, sketches
from tallygraph.operators.sketches import heavy_hitters
from tallygraph.plans import corpus
from tallygraph.sources.tables import corpus_lines


@pytest.fixture(params=["small", "odd"])
def base(request):
    return request.getfixturevalue(request.param)


def test_approx_distinct_within_five_percent(spark, base):
    got = {r.collection: r.approx_distinct for r in corpus.approx_distinct_words(spark, base).collect()}
    lines = corpus_lines(spark, base, ("line", "collection"))
    exact = lines.select("collection", F.explode(whitespace_words("line")).alias("w")).groupBy("collection").agg(
        F.countDistinct("w").alias("n"))
    want = {r.collection: r.n for r in exact.collect()}
    assert got.keys() == want.keys()
    for k, n in want.items():
        assert abs(got[k] - n) <= 0.05 * n


def test_approx_top_words_bounds(spark, base):
    got = {r.word: r.est_cnt for r in corpus.approx_top_words(spark, base).collect()}
    lines = corpus_lines(spark, base)
    tokens = lines.select(F.explode(F.transform(delimiter_words("line"), fold_case)).alias("word"))
    exact = {r.word: r.cnt for r in tokens.groupBy("word").agg(F.count(F.lit(1)).alias("cnt")).collect()}
    n = sum(exact.values())
    counts = sorted(exact.values(), reverse=True)
    c100 = counts[min(99, len(counts) - 1)]
    assert len(got) == min(100, len(exact))
    for w, est in got.items():
        assert abs(est - exact[w]) <= 0.001 * n
        assert exact[w] >= c100 - 0.002 * n
    for w, c in exact.items():
        if c > c100 + 0.002 * n:
            assert w in got


def test_heavy_hitters_bound_when_counters_overflow(spark):
    # Made-up skewed stream: word i appears 1000 // (i + 1) times.
    words = [(f"w{i}",) for i in range(300) for _ in range(1000 // (i + 1))]
    df = spark.createDataFrame(words, "word string").repartition(4)
    capacity = 100
    got = {r.word: r.est_cnt for r in heavy_hitters(df, 5, capacity).collect()}
    bound = 3.5 * len(words) / capacity
    assert {"w0", "w1"} <= set(got)
    for w, est in got.items():
        assert abs(est - 1000 // (int(w[1:]) + 1)) <= bound


def test_line_length_quantiles_rank_error(spark, base):
    got = {r.collection: r for r in corpus.approx_line_length_quantiles(spark, base).collect()}
    lines = corpus_lines(spark, base, ("line", "collection")).where(F.col("line").isNotNull())
    lengths = lines.select("collection", F.size(whitespace_words("line")).alias("n")).collect()
    by = {}
    for r in lengths:
        by.setdefault(r.collection, []).append(r.n)
    for coll, values in by.items():
        values.sort()
        size = len(values)
        for q, name in ((0.5, "q50"), (0.9, "q90"), (0.99, "q99")):
            v = getattr(got[coll], name)
            target = math.ceil(q * size)
            lo = sum(1 for x in values if x < v) + 1
            hi = sum(1 for x in values if x <= v)
            assert lo - 0.01 * size <= target <= hi + 0.01 * size


def test_only_shared_buckets_are_paired(spark, monkeypatch):
    paired = []
    monkeypatch.setattr(sketches, "member_pairs", lambda keys, *a, **k: paired.append(keys) or pairs.member_pairs(keys, *a, **k))
    rows = [(p, str(f)) for p, first in (("a", 0), ("b", 0), ("c", 1), ("d", 100), ("e", 200)) for f in range(first, first + 20)]
    found = sketches.minhash_similar_pairs(spark.createDataFrame(rows, "person string, friend string"))
    assert {(r.person_a, r.person_b, round(r.est_jaccard, 6)) for r in found.collect()} == {
        ("a", "b", 1.0), ("a", "c", round(19 / 21, 6)), ("b", "c", round(19 / 21, 6))}
    assert {r.person for r in paired[0].select("person").distinct().collect()} == {"a", "b", "c"}
