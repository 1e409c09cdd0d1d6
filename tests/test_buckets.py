"""Bucketed result tables: what a batch writes, replays, growth and old versions."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from compared_rows import rows
from tallygraph.streaming import buckets

SCHEMA = T.StructType([T.StructField("word", T.StringType()), T.StructField("cnt", T.LongType())])


def written(root: str) -> dict[str, int]:
    """Bytes of the data files of each version."""
    return {v: sum(os.path.getsize(os.path.join(d, f)) for d, _, names in os.walk(f"{root}/data/{v}") for f in names) for v in os.listdir(f"{root}/data")}


def words(spark, first, last, cnt):
    return spark.range(first, last).select(F.concat(F.lit("w"), "id").alias("word"), F.lit(cnt).cast("long").alias("cnt"))


def test_small_batch_writes_little(spark, scratch):
    buckets.upsert(words(spark, 0, 50_000, 1), 0, scratch, ["word"], SCHEMA)
    buckets.upsert(words(spark, 7, 8, 5), 1, scratch, ["word"], SCHEMA)
    sizes = written(scratch)
    assert sizes["v=000000000002"] < sizes["v=000000000001"] / 8
    got = buckets.read_table(spark, scratch, SCHEMA)
    assert got.count() == 50_000 and got.agg(F.sum("cnt")).first()[0] == 50_004
    assert buckets.read_table(spark, scratch, SCHEMA, before=2).agg(F.sum("cnt")).first()[0] == 50_000


def test_replayed_batch_changes_nothing(spark, scratch):
    buckets.upsert(words(spark, 0, 10, 1), 0, scratch, ["word"], SCHEMA)
    before = rows(buckets.read_table(spark, scratch, SCHEMA))
    buckets.upsert(words(spark, 0, 10, 9), 0, scratch, ["word"], SCHEMA)
    assert rows(buckets.read_table(spark, scratch, SCHEMA)) == before


def test_deleted_and_null_keys(spark, scratch):
    batch = spark.createDataFrame([("a", 1), (None, 2)], SCHEMA)
    buckets.upsert(batch, 0, scratch, ["word"], SCHEMA)
    buckets.upsert(spark.createDataFrame([("a", 0), (None, 3)], SCHEMA), 1, scratch, ["word"], SCHEMA, present=F.col("cnt") > 0)
    assert rows(buckets.read_table(spark, scratch, SCHEMA)) == [(None, 3)]
    buckets.upsert(spark.createDataFrame([(None, 0)], SCHEMA), 2, scratch, ["word"], SCHEMA, present=F.col("cnt") > 0)
    assert rows(buckets.read_table(spark, scratch, SCHEMA)) == []


@pytest.mark.parametrize("limit", [200, 1 << 30])
def test_buckets_double_and_old_versions_go(spark, scratch, monkeypatch, limit):
    monkeypatch.setattr(buckets, "BUCKET_BYTES", limit)
    for batch in range(5):
        buckets.upsert(words(spark, 100 * batch, 100 * batch + 150, batch), batch, scratch, ["word"], SCHEMA)
    got = {r.word: r.cnt for r in buckets.read_table(spark, scratch, SCHEMA).collect()}
    assert got == {f"w{k}": min(4, k // 100) for k in range(550)}
    named = buckets._read_index(spark, scratch, 5)
    assert (named["buckets"] > buckets.FIRST_BUCKETS) == (limit == 200)
    left = {f"{v}/{b}" for v in os.listdir(f"{scratch}/data") for b in os.listdir(f"{scratch}/data/{v}") if b.startswith("_bucket")}
    wanted = [i["held_by"] for i in (named, buckets._read_index(spark, scratch, 4))]
    assert left == {f"v={v:012d}/_bucket={b}" for held in wanted for b, v in held.items()}
