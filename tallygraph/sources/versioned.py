"""Tables replaced as a whole, one committed version at a time.

A version is a Parquet folder ``<root>/v=<n>``.  Spark's output committer
writes ``_SUCCESS`` only after every task's files are in place, so a version
without the marker is an interrupted write and is ignored.  Readers take the
newest committed version; writers add version ``n + 1`` and fail rather than
overwrite if another writer got there first.  Nothing is deleted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def committed_versions(spark: SparkSession, root: str) -> list[int]:
    """Committed version numbers under ``root``, ascending."""
    fs, jroot = _fs(spark, root)
    if not fs.exists(jroot):
        return []
    out = []
    for status in fs.listStatus(jroot):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("v="):
            marker = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")
            if fs.exists(marker):
                out.append(int(name[2:]))
    return sorted(out)


def read_latest(spark: SparkSession, root: str) -> DataFrame | None:
    """The newest committed version, or None when there is none."""
    versions = committed_versions(spark, root)
    if not versions:
        return None
    return spark.read.parquet(f"{root.rstrip('/')}/v={versions[-1]:08d}")


def commit(df: DataFrame, root: str) -> int:
    """Write ``df`` as the next version of the table and return its number."""
    versions = committed_versions(df.sparkSession, root)
    n = (versions[-1] + 1) if versions else 1
    df.write.mode("errorifexists").parquet(f"{root.rstrip('/')}/v={n:08d}")
    return n
