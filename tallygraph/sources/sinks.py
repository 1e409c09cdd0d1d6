"""Plain-text writers for key/value records and totally ordered rankings.

Records are written with Spark's text sink, never CSV: the CSV writer quotes
empty strings, escapes quotes and trims spaces, which would change words.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallygraph.session import work_dir

OVERWRITE = "overwrite"
FAIL_IF_EXISTS = "errorifexists"
#: The capability of file systems that join files without copying them.
JOINS_FILES = "fs.capability.paths.concat"


def _normalize(path: str) -> str:
    p = path.rstrip("/")
    if p.startswith("file:"):
        p = p[len("file:"):]
        while p.startswith("//"):
            p = p[1:]
    return p


def refuse_overlap(out_path: str, input_paths: Sequence[str]) -> None:
    """Fail when ``out_path`` is, or contains, one of the inputs.

    Overwriting such a folder would delete the input before it is read.
    """
    out = _normalize(out_path)
    for p in input_paths:
        q = _normalize(p)
        if q == out or q.startswith(out + "/") or out.startswith(q + "/"):
            raise ValueError(f"output folder {out_path} overlaps the input {p}")


def key_value_record(*cols: str | Column) -> Column:
    """``key<TAB>value`` text of a row, or the key alone when there is no value."""
    return F.concat_ws("\t", *[F.col(c).cast("string") if isinstance(c, str) else c for c in cols])


def write_records(records: DataFrame, path: str, mode: str = OVERWRITE) -> None:
    """Write a one-column string DataFrame as UTF-8 text, one LF-ended line per row."""
    records.write.mode(mode).option("lineSep", "\n").text(path)


def write_key_value(
    df: DataFrame,
    path: str,
    mode: str = OVERWRITE,
    input_paths: Sequence[str] = (),
) -> None:
    """Write every row as tab-separated text, e.g. ``word<TAB>count``."""
    refuse_overlap(path, input_paths)
    write_records(df.select(key_value_record(*df.columns).alias("value")), path, mode)


def write_sorted_file(
    df: DataFrame,
    path: str,
    order: Sequence[Column | str],
    mode: str = OVERWRITE,
    input_paths: Sequence[str] = (),
) -> None:
    """Write the rows as one totally ordered text file.

    The rows are sorted in parallel.  Where the file system can join files, as
    HDFS can, every task writes its part and the parts are joined there, so no
    data moves again.  Elsewhere the parts go to the checkpoint folder first,
    and one task copies them in order into the file.
    """
    refuse_overlap(path, input_paths)
    spark = df.sparkSession
    records = df.orderBy(*order).select(key_value_record(*df.columns).alias("value"))
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.hasPathCapability(folder, JOINS_FILES):
        write_records(records, path, mode)
        sizes = {s.getPath().getName(): s.getLen() for s in fs.listStatus(folder)}
        parts = parts_in_order(sizes)
        if len(parts) > 1:
            paths = spark.sparkContext._gateway.new_array(spark.sparkContext._jvm.org.apache.hadoop.fs.Path, len(parts) - 1)
            for k, name in enumerate(parts[1:]):
                paths[k] = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder, name)
            fs.concat(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder, parts[0]), paths)
    else:
        work_dir(spark)
        write_records(records.checkpoint().coalesce(1), path, mode)


def parts_in_order(sizes: dict[str, int]) -> list[str]:
    """Names of the part files that hold data, in the order of the tasks that wrote them."""
    parts = [name for name, size in sizes.items() if name.startswith("part-") and size]
    return sorted(parts, key=lambda name: (int(name.split("-")[1].split(".")[0]), name))


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Read text records written by this module back, split only at LF."""
    return spark.read.option("lineSep", "\n").text(path)


def numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of one written text file with their 1-based position: line_no, value.

    Rows of one split are contiguous in one task and keep file order, so a
    line's position is the number of lines in earlier splits (one small row
    per split) plus its index inside its own split.  No task sees more than
    its own split.
    """
    rows = read_records(spark, path).select(
        "value",
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.file_block_start").alias("_blk"),
        F.monotonically_increasing_id().alias("_mid"),
    )
    blocks = rows.groupBy("_file", "_blk").agg(
        F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_m0")
    )
    order = Window.orderBy("_file", "_blk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = blocks.withColumn("_off", F.coalesce(F.sum("_n").over(order), F.lit(0)))
    return rows.join(offsets, ["_file", "_blk"]).select(
        (F.col("_off") + F.col("_mid") - F.col("_m0") + 1).cast("bigint").alias("line_no"),
        "value",
    )


def split_last_tab(records: DataFrame, key: str, value: str, value_type: str = "bigint") -> DataFrame:
    """Parse ``key<TAB>value`` records, splitting at the last tab."""
    v = F.col("value")
    return records.select(
        F.regexp_extract(v, r"^([\s\S]*)\t([^\t]*)$", 1).alias(key),
        F.regexp_extract(v, r"^([\s\S]*)\t([^\t]*)$", 2).cast(value_type).alias(value),
    )


def split_first_tab(records: DataFrame, first: str, second: str, first_type: str = "bigint") -> DataFrame:
    """Parse ``first<TAB>second`` records, splitting at the first tab."""
    v = F.col("value")
    return records.select(
        F.substring_index(v, "\t", 1).cast(first_type).alias(first),
        F.regexp_extract(v, r"^[^\t]*\t([\s\S]*)$", 1).alias(second),
    )


def write_counters(spark: SparkSession, folder: str, counters: dict) -> str:
    """Write job counters as ``name<TAB>value`` lines to ``<folder>/_COUNTERS``.

    The leading underscore keeps Spark's readers from taking the file as data.
    """
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(f"{folder.rstrip('/')}/_COUNTERS")
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    text = "".join(f"{k}\t{v}\n" for k, v in sorted(counters.items()))
    stream = fs.create(path, True)
    try:
        stream.write(bytearray(text.encode("utf-8")))
    finally:
        stream.close()
    return f"{folder.rstrip('/')}/_COUNTERS"
