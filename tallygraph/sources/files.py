"""Line files, uploaded file bytes, key/value files and binary count files.

Text files on a file system are read with Spark's own text source.  Uploads
stored as bytes in a table are decoded by a vectorized pandas function (gzip
and UTF-8 with replacement have no Spark SQL equivalent); the line splitting
and everything after it run on the JVM.
"""

from __future__ import annotations

import gzip
import zlib

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallygraph.functions.text import split_fields, text_lines
from tallygraph.session import table_path

_BOM = "﻿"


def read_text_files(spark: SparkSession, *paths: str) -> DataFrame:
    """Lines of text files, directories or globs as ``line``.

    LF, CR and CRLF end a line, files whose names start with ``_`` or ``.``
    are skipped, ``.gz`` files are decompressed, and invalid UTF-8 becomes
    U+FFFD.
    """
    df = spark.read.text(list(paths))
    return df.select(F.make_valid_utf8(F.col("value")).alias("line"))


def _decode(content: bytes | None, path: str | None) -> str | None:
    if content is None:
        return None
    data = bytes(content)
    if path is not None and path.endswith(".gz") and data:
        try:
            data = gzip.decompress(data)
        except (OSError, EOFError, zlib.error) as exc:
            raise ValueError(f"cannot decompress {path}: {exc}") from exc
    text = data.decode("utf-8", errors="replace")
    if text.startswith(_BOM):
        text = text[1:]
    return text


@F.pandas_udf(T.StringType())
def decode_upload(content: pd.Series, path: pd.Series) -> pd.Series:
    """Gunzip ``.gz`` uploads, decode UTF-8 (bad bytes to U+FFFD), drop a BOM."""
    return pd.Series([_decode(c, p) for c, p in zip(content, path)], dtype=object)


def _name_is_hidden(path: Column) -> Column:
    name = F.element_at(F.split(path, "/"), -1)
    return name.startswith("_") | name.startswith(".")


def latest_uploads(spark: SparkSession, base: str, prefix: str) -> DataFrame:
    """The latest upload of each path under ``prefix``: path, content.

    Only (path, modified_at, file_id) is shuffled to find the winner; the file
    bytes move once, in the join that keeps the winning uploads.
    """
    files = spark.read.parquet(table_path(base, "raw_files")).where(
        F.col("path").startswith(prefix)
    )
    winners = files.groupBy("path").agg(
        F.max_by("file_id", F.struct("modified_at", "file_id")).alias("file_id")
    )
    return (
        files.select("file_id", "path", "content")
        .join(winners.select("file_id"), "file_id", "left_semi")
        .where(~_name_is_hidden(F.col("path")))
        .select("path", "content")
    )


def upload_lines(uploads: DataFrame) -> DataFrame:
    """Numbered lines of decoded uploads: path, line_no (1-based), line."""
    decoded = uploads.select("path", decode_upload("content", "path").alias("text"))
    return decoded.select(
        "path", F.posexplode(text_lines("text")).alias("pos", "line")
    ).select("path", (F.col("pos") + 1).cast("bigint").alias("line_no"), "line")


def parse_key_values(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Split ``key<TAB>v1,v2,`` lines into ``key`` and ``values``.

    The key is the text before the first tab; the rest splits at commas with
    trailing empty values dropped.  A line without a tab fails the job with
    the offending line in the message.
    """
    line = F.col(line_col)
    tab = F.instr(line, "\t")
    bad = F.raise_error(F.concat(F.lit("key/value line without a tab: "), line))
    key = F.when(tab > 0, F.substring_index(line, "\t", 1)).otherwise(bad.cast("string"))
    rest = F.substring(line, tab + 1, F.greatest(F.length(line) - tab, F.lit(0)))
    return lines.withColumn("key", key).withColumn("values", split_fields(rest, ","))


def key_value_files(spark: SparkSession, base: str, prefix: str = "index/") -> DataFrame:
    """Key/value records of the latest uploads under ``prefix``."""
    lines = upload_lines(latest_uploads(spark, base, prefix))
    return parse_key_values(lines).select("path", "line_no", "key", "values")


INT_MAX = 2**31 - 1


def write_int_tally_file(df: DataFrame, path: str, key: str = "word", value: str = "cnt") -> None:
    """Write (text key, 32-bit integer value) records as a SequenceFile.

    A value outside the signed 32-bit range fails the write instead of
    wrapping.  SequenceFiles have no DataFrame source, so this goes through the
    RDD API; the records stay distributed, and Python only passes them on.
    """
    fits = F.col(value).between(-INT_MAX - 1, INT_MAX)
    message = F.concat(F.lit("count "), F.coalesce(F.col(value).cast("string"), F.lit("null")), F.lit(" of "), F.col(key),
                       F.lit(" does not fit a 32-bit integer record"))
    number = F.when(fits, F.col(value).cast("int")).otherwise(F.raise_error(message).cast("int"))
    # The classes are named, since an empty file has no record to infer them from.
    df.select(key, number.alias(value)).rdd.map(tuple).saveAsNewAPIHadoopFile(
        path, "org.apache.hadoop.mapreduce.lib.output.SequenceFileOutputFormat",
        keyClass="org.apache.hadoop.io.Text", valueClass="org.apache.hadoop.io.IntWritable",
    )


def read_int_tally_file(spark: SparkSession, path: str) -> DataFrame:
    """Read (text key, integer value) SequenceFile records as ``word``, ``cnt``."""
    rdd = spark.sparkContext.sequenceFile(
        path, "org.apache.hadoop.io.Text", "org.apache.hadoop.io.IntWritable"
    )
    schema = T.StructType(
        [T.StructField("word", T.StringType()), T.StructField("cnt", T.LongType())]
    )
    return spark.createDataFrame(rdd, schema)


def read_key_value_files(spark: SparkSession, *paths: str) -> DataFrame:
    """``key<TAB>v1,v2,`` records of text files as ``key``, ``values``."""
    return parse_key_values(read_text_files(spark, *paths)).select("key", "values")


def read_pattern_files(spark: SparkSession, *paths: str) -> DataFrame:
    """Distinct patterns of pattern files, one Java regular expression per line, untrimmed."""
    return read_text_files(spark, *paths).select(F.col("line").alias("pattern")).distinct()
