"""Stream sources and exactly-once sinks for micro-batch jobs.

Sinks written from ``foreachBatch`` are keyed by the micro-batch id, so a
batch replayed after a restart rewrites the same output instead of adding it
twice:

``write_part`` appends a batch's rows as the folder ``batch=<id>``.  Tables of
current rows per key are in ``tallygraph.streaming.buckets``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

#: Files that one micro-batch takes; the rest waits for the next.
FILES_PER_BATCH = 10_000


def stream_table(spark: SparkSession, path: str) -> DataFrame:
    """A Parquet table, one file or a folder of files, read as a stream.

    New files landing in the folder become new micro-batches.  A single file
    is matched through a one-file glob, since the stream source lists folders.
    """
    schema = spark.read.parquet(path).schema
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    source = path
    if not fs.getFileStatus(jpath).isDirectory():
        source = f"{path[:-1]}[{path[-1]}]"
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", FILES_PER_BATCH)
        .parquet(source)
    )


STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
DEFAULT_STATE_STORE = "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"
ROCKSDB_STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def prefer_rocksdb_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB (off-heap, spills to disk) unless a provider was chosen.

    De-duplication state grows with every id ever seen, which the default
    in-memory provider would hold on the heap.
    """
    current = spark.conf.get(STATE_STORE, DEFAULT_STATE_STORE)
    if current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(STATE_STORE, ROCKSDB_STATE_STORE)


def run_available(writer, checkpoint: str) -> StreamingQuery:
    """Process everything available now, then stop; resumes from ``checkpoint``."""
    prefer_rocksdb_state(SparkSession.getActiveSession())
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    return query


def write_part(df: DataFrame, root: str, batch_id: int) -> None:
    """Write one micro-batch's rows as ``<root>/batch=<id>`` (replacing a replay)."""
    df.write.mode("overwrite").parquet(f"{root.rstrip('/')}/batch={batch_id:012d}")


def read_parts(spark: SparkSession, root: str, schema: StructType) -> DataFrame:
    """All rows written by ``write_part``, or an empty table of ``schema``."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(root)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(jpath):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(root).select(*schema.fieldNames())
