"""Result tables of streams, split into buckets so that a micro-batch rewrites only what it touches.

A row belongs to the bucket that the hash of its key says.  A batch reads the
buckets of its own keys, merges, and writes them under ``data/v=<n>``; all other
buckets stay where they are.  ``index/v=<n>`` lists, for each bucket, the
version that holds it.  It is written last and in one piece, so a batch either
counts as a whole or not at all, and a replayed batch finds its own version
and does nothing.

Buckets start out few and are doubled when they have grown past a size, so the
bytes that a key costs stay bounded while the table grows.  Doubling rewrites
the whole table, but comes only after it has doubled in size.  Versions that
the newest two lists no longer name are removed if this process wrote them.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

FIRST_BUCKETS = 16
#: Bytes of an average bucket above which the number of buckets doubles.
BUCKET_BYTES = 64 << 20

_written: set[str] = set()


def _file_system(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    folder = jvm.org.apache.hadoop.fs.Path(path)
    return folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), folder


def _names(spark: SparkSession, path: str) -> list[str]:
    fs, folder = _file_system(spark, path)
    return sorted(s.getPath().getName() for s in fs.listStatus(folder)) if fs.exists(folder) else []


def table_versions(spark: SparkSession, root: str) -> list[int]:
    """Numbers of the finished versions, ascending."""
    return [int(n[2:]) for n in _names(spark, f"{root}/index") if n.startswith("v=")]


def _read_index(spark: SparkSession, root: str, version: int) -> dict:
    fs, path = _file_system(spark, f"{root}/index/v={version:012d}")
    stream = fs.open(path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


def _write_index(spark: SparkSession, root: str, version: int, index: dict) -> None:
    """The list appears under its name only once it is complete."""
    fs, path = _file_system(spark, f"{root}/index/v={version:012d}")
    _, partial = _file_system(spark, f"{root}/unfinished-{version:012d}")
    stream = fs.create(partial, True)
    try:
        stream.write(bytearray(json.dumps(index).encode()))
    finally:
        stream.close()
    fs.mkdirs(path.getParent())
    if not fs.rename(partial, path):
        raise RuntimeError(f"version {version} of {root} was written twice at the same time")


def bucket_of(keys: Sequence[str], buckets: int) -> Column:
    return F.pmod(F.xxhash64(*keys), F.lit(buckets)).cast("int")


def _read_buckets(spark: SparkSession, root: str, index: dict, schema: StructType, buckets: Sequence[int] | None = None) -> DataFrame:
    wanted = [f"{root}/data/v={v:012d}/_bucket={b}" for b, v in index["held_by"].items() if buckets is None or int(b) in buckets]
    return spark.read.schema(schema).parquet(*wanted) if wanted else spark.createDataFrame([], schema)


def read_table(spark: SparkSession, root: str, schema: StructType, before: int | None = None) -> DataFrame:
    """The newest version of the table, or the newest older than ``before``; empty without one.

    Its files stay until two further batches have replaced them.
    """
    versions = [v for v in table_versions(spark, root) if before is None or v < before]
    return _read_buckets(spark, root, _read_index(spark, root, versions[-1]), schema) if versions else spark.createDataFrame([], schema)


def touched_rows(changes: DataFrame, batch_id: int, root: str, keys: Sequence[str], schema: StructType) -> DataFrame:
    """Rows that the buckets of the changed keys held before the batch."""
    spark, root = changes.sparkSession, root.rstrip("/")
    older = [v for v in table_versions(spark, root) if v <= batch_id]
    if not older:
        return spark.createDataFrame([], schema)
    index = _read_index(spark, root, older[-1])
    return _read_buckets(spark, root, index, schema, _touched(changes, keys, index["buckets"]))


def _touched(changes: DataFrame, keys: Sequence[str], buckets: int) -> set[int]:
    return {r[0] for r in changes.select(bucket_of(keys, buckets)).distinct().collect()}


def _remove_outdated(spark: SparkSession, root: str, indexes: Sequence[dict]) -> None:
    named = {f"{root}/data/v={v:012d}/_bucket={b}" for index in indexes for b, v in index["held_by"].items()}
    for path in [p for p in _written if p.startswith(f"{root}/") and p not in named]:
        fs, folder = _file_system(spark, path)
        fs.delete(folder, True)
        _written.discard(path)


def merge_into(
    changes: DataFrame,
    batch_id: int,
    root: str,
    keys: Sequence[str],
    schema: StructType,
    merge: Callable[[DataFrame, DataFrame], DataFrame],
) -> None:
    """Write the version after ``batch_id``: the rows ``merge(old rows, changes)`` for the buckets of the changed keys.

    ``keys`` are columns of both ``changes`` and the table.  ``merge`` gets all
    rows of the touched buckets and returns those to keep there, in the columns
    of ``schema``.  Null is a key like any other.
    """
    spark, root, version = changes.sparkSession, root.rstrip("/"), batch_id + 1
    versions = table_versions(spark, root)
    if version in versions:
        return
    older = [v for v in versions if v < version]
    index = _read_index(spark, root, older[-1]) if older else {"buckets": FIRST_BUCKETS, "bytes": {}, "held_by": {}}
    buckets = index["buckets"]
    while sum(index["bytes"].values()) > buckets * BUCKET_BYTES:
        buckets *= 2
    touched = _touched(changes, keys, buckets) if buckets == index["buckets"] else set(range(buckets))
    rows = merge(_read_buckets(spark, root, index, schema, touched), changes).select(*schema.fieldNames())
    data = f"{root}/data/v={version:012d}"
    # Spark joins small buckets in a task and splits large ones.
    rows.withColumn("_bucket", bucket_of(keys, buckets)).hint("rebalance", "_bucket").write.mode("overwrite").partitionBy("_bucket").parquet(data)
    fs, folder = _file_system(spark, data)
    sizes = {int(n.removeprefix("_bucket=")): fs.getContentSummary(_file_system(spark, f"{data}/{n}")[1]).getLength() for n in _names(spark, data) if n.startswith("_bucket=")}
    _written.update(f"{data}/_bucket={b}" for b in sizes)
    kept = {b: v for b, v in index["held_by"].items() if int(b) not in touched}
    new = {
        "buckets": buckets,
        "bytes": {b: index["bytes"][b] for b in kept} | {str(b): n for b, n in sizes.items()},
        "held_by": kept | {str(b): version for b in sizes},
    }
    _write_index(spark, root, version, new)
    _remove_outdated(spark, root, [new, index])


def upsert(
    batch: DataFrame,
    batch_id: int,
    root: str,
    keys: Sequence[str],
    schema: StructType,
    present: Column | None = None,
) -> None:
    """Replace the rows of the batch's keys; rows where ``present`` is false delete theirs."""
    columns = schema.fieldNames()
    present = F.lit(True) if present is None else present
    # Kept for its three uses, so that the streaming state is read and written once.
    incoming = batch.select(*columns, present.alias("_present")).persist()

    def replace(old: DataFrame, new: DataFrame) -> DataFrame:
        same = F.lit(True)
        for k in keys:
            same = same & F.col(f"old.{k}").eqNullSafe(F.col(f"new.{k}"))
        kept = old.alias("old").join(new.alias("new"), same, "left_anti")
        return kept.unionByName(new.where("_present").select(*columns))

    merge_into(incoming, batch_id, root, keys, schema, replace)
    incoming.unpersist()
