"""Jobs over uploaded files stored as bytes in ``raw_files``.

Only the latest upload of a path counts.  Marker and checksum files (names
starting with ``_`` or ``.``) are skipped, ``.gz`` files are decompressed, and
bytes are decoded as UTF-8 with invalid sequences replaced.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallygraph.functions.text import whitespace_words
from tallygraph.operators.counting import count_tokens
from tallygraph.operators.pairs import collect_repeated, member_pairs
from tallygraph.plans.friends import common_neighbor_records
from tallygraph.session import run_folder
from tallygraph.sources import sinks
from tallygraph.sources.files import key_value_files, latest_uploads, upload_lines

UPLOAD_PREFIX = "upload/"
INDEX_PREFIX = "index/"


def read_lines(spark: SparkSession, base: str, prefix: str = UPLOAD_PREFIX) -> DataFrame:
    """path, line_no, line of every uploaded text file under ``prefix``."""
    return upload_lines(latest_uploads(spark, base, prefix))


def word_count_raw_files(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Whitespace word count over the upload folder, written as ``word<TAB>count`` lines."""
    counts = count_tokens(read_lines(spark, base), whitespace_words)
    out = out or run_folder(spark, "word_count_raw_files")
    sinks.write_key_value(counts, out, sinks.OVERWRITE)
    return sinks.split_last_tab(sinks.read_records(spark, out), "word", "cnt")


def read_key_value(spark: SparkSession, base: str, prefix: str = INDEX_PREFIX) -> DataFrame:
    """path, line_no, key, values of stored ``key<TAB>v1,v2,`` files."""
    return key_value_files(spark, base, prefix)


def pairs_from_index(index: DataFrame) -> DataFrame:
    """person_a, person_b, friends from inverted-index records.

    Each record pairs the sorted members of its own list, position pairs
    ``i < j``; records repeating a friend add up.
    """
    members = index.select("path", "line_no", "key", F.explode("values").alias("person"))
    pairs = member_pairs(members, ["path", "line_no"], "person", carry=["key"], with_repeats=True)
    return pairs.groupBy("person_a", "person_b").agg(collect_repeated("key", "k").alias("friends"))


def common_neighbors_from_index(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Second common-friends stage over stored index files, written as ``a-b<TAB>f1 f2 `` lines."""
    out = out or run_folder(spark, "common_neighbors_from_index")
    result = pairs_from_index(read_key_value(spark, base))
    result.write.mode("overwrite").parquet(f"{out}/table")
    result = spark.read.parquet(f"{out}/table")
    sinks.write_records(common_neighbor_records(result).withColumnRenamed("record", "value"),
                        f"{out}/text", sinks.OVERWRITE)
    return result
