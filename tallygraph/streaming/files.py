"""Streaming ingest of uploaded files into a table of numbered lines.

Every upload is decoded once, in the micro-batch that brings it.  A path
uploaded again replaces its lines only when the new upload is newer (by
``modified_at``, then ``file_id``), whatever order uploads arrive in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallygraph.session import run_folder, table_path
from tallygraph.sources.files import upload_lines
from tallygraph.streaming.buckets import merge_into, read_table, touched_rows, upsert
from tallygraph.streaming.tables import run_available, stream_table

LINE_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])
UPLOAD_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("modified_at", T.TimestampType()),
    T.StructField("file_id", T.LongType()),
])


def _hidden(path) -> F.Column:
    name = F.element_at(F.split(path, "/"), -1)
    return name.startswith("_") | name.startswith(".")


def stream_ingest_raw_files(
    spark: SparkSession, base: str, root: str | None = None, prefix: str = "upload/"
) -> DataFrame:
    """path, line_no, line of each path's latest upload, kept current per micro-batch."""
    root = root or run_folder(spark, "stream_ingest_raw_files")
    lines_root, uploads_root = f"{root}/lines", f"{root}/uploads"
    uploads = stream_table(spark, table_path(base, "raw_files")).where(
        F.col("path").startswith(prefix) & ~_hidden(F.col("path"))
    )

    def ingest(batch: DataFrame, batch_id: int) -> None:
        newest = batch.groupBy("path").agg(
            F.max_by(F.struct("modified_at", "file_id", "content"), F.struct("modified_at", "file_id")).alias("u")
        ).select("path", "u.modified_at", "u.file_id", "u.content").persist()
        stored = touched_rows(newest, batch_id, uploads_root, ["path"], UPLOAD_SCHEMA)
        old = stored.select("path", F.struct("modified_at", "file_id").alias("old_key"))
        winners = newest.join(old, "path", "left").where(
            F.col("old_key").isNull() | (F.struct("modified_at", "file_id") > F.col("old_key"))
        ).drop("old_key").persist()

        def replace(old: DataFrame, new: DataFrame) -> DataFrame:
            return old.join(new, "path", "left_anti").unionByName(upload_lines(new.select("path", "content")))

        merge_into(winners, batch_id, lines_root, ["path"], LINE_SCHEMA, replace)
        upsert(winners, batch_id, uploads_root, ["path"], UPLOAD_SCHEMA)
        winners.unpersist()
        newest.unpersist()

    run_available(uploads.writeStream.outputMode("append").foreachBatch(ingest), f"{root}/checkpoint")
    return read_table(spark, lines_root, LINE_SCHEMA)
