"""Rebuilding source text files from their delivered lines."""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import partial
from itertools import groupby

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallygraph.session import run_folder, table_path
from tallygraph.sources import sinks
from tallygraph.sources.tables import corpus_lines

#: The CRC-32 polynomial, lowest power first.
_POLYNOMIAL = 0xEDB88320
#: Characters that Spark escapes in the names of partition folders.
_ESCAPED = frozenset([*map(chr, range(1, 32)), *"\"#%'*/:=?\\\x7f{[]^"])
MANIFEST = "path string, n_lines long, n_bytes long, crc32 long"


def _times(a: int, b: int) -> int:
    """Product of two polynomials modulo that of CRC-32; the highest bit stands for the power zero."""
    product = 0
    for power in range(31, -1, -1):
        if a >> power & 1:
            product ^= b
        b = b >> 1 ^ (_POLYNOMIAL if b & 1 else 0)
    return product


def joined_crc32(first: int, second: int, second_bytes: int) -> int:
    """The CRC-32 of two pieces of data in a row, from those of the pieces and the length of the second."""
    if not first:
        return second
    shift, step = 1 << 31, 1 << 23
    while second_bytes:
        if second_bytes & 1:
            shift = _times(shift, step)
        step, second_bytes = _times(step, step), second_bytes >> 1
    return _times(shift, first) ^ second


def folder_name(path: str) -> str:
    """The name of the folder that holds the text of ``path``, as Spark names partitions."""
    escaped = "".join(f"%{ord(c):02X}" if c in _ESCAPED else c for c in path)
    return f"path={escaped or '__HIVE_DEFAULT_PARTITION__'}"


class _PartFile:
    """A part of one file in a local or mounted folder; it gets its name when it is whole."""

    def __init__(self, files: str, path: str) -> None:
        task = TaskContext.get()
        folder = f"{files}/{folder_name(path)}"
        self.name = f"{folder}/part-{task.partitionId():05d}.txt"
        self.unfinished = f"{folder}/.part-{task.partitionId():05d}-{task.taskAttemptId()}"
        os.makedirs(folder, exist_ok=True)
        self.file = open(self.unfinished, "wb")

    def close(self) -> None:
        self.file.close()
        os.replace(self.unfinished, self.name)


def _stretches(batches: Iterator[pa.RecordBatch], files: str | None = None) -> Iterator[pa.RecordBatch]:
    """Lines, bytes and checksum of every stretch of lines of one file, which come in order.

    With ``files`` every stretch is also written to a part file in that folder.
    """
    path, begin, n_lines, n_bytes, crc, part = None, None, 0, 0, 0, None
    for batch in batches:
        done = []
        paths, lines = batch.column("path").to_pylist(), batch.column("line").to_pylist()
        first = 0
        for at, same in groupby(paths):
            last = first + sum(1 for _ in same)
            if at != path:
                if n_lines:
                    done.append((path, *begin, n_lines, n_bytes, crc))
                if part:
                    part.close()
                path, begin, n_lines, n_bytes, crc = at, (batch.column("line_no")[first].as_py(), batch.column("line_id")[first].as_py()), 0, 0, 0
                part = _PartFile(files, at) if files else None
            data = "\n".join([*lines[first:last], ""]).encode()
            if part:
                part.file.write(data)
            n_lines, n_bytes, crc, first = n_lines + last - first, n_bytes + len(data), zlib.crc32(data, crc), last
        yield _stretch_rows(done)
    if part:
        part.close()
    if n_lines:
        yield _stretch_rows([(path, *begin, n_lines, n_bytes, crc)])


def _stretch_rows(rows: list[tuple]) -> pa.RecordBatch:
    names = ["path", "line_no", "line_id", "n_lines", "n_bytes", "crc"]
    columns = list(zip(*rows)) or [()] * len(names)
    return pa.RecordBatch.from_arrays([pa.array(c, pa.string() if k == 0 else pa.int64()) for k, c in enumerate(columns)], names=names)


def _whole_crc32(stretches) -> int:
    crc = 0
    for s in stretches:
        crc = joined_crc32(crc, s["crc"], s["n_bytes"])
    return crc


def local_folder(spark: SparkSession, folder: str) -> str | None:
    """``folder`` as a path of the local file system, or None if it is in another one."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.makeQualified(path).toUri().getPath() if fs.getUri().getScheme() == "file" else None


def write_files(lines: DataFrame, out: str, local: bool = True) -> DataFrame:
    """Write the lines of every path, in order and each ended by a newline, under ``out``; returns the manifest.

    ``lines`` has path, line_no, line_id and line.  A path's text is in
    ``<out>/files/path=<path>``, in part files whose names are in order; most
    paths have one.  Lines are dealt out by path and number, so a very long file
    is written by several tasks.  Their checksums are joined to that of the
    whole file without reading it again.  The manifest (path, n_lines, n_bytes,
    crc32) is written to ``<out>/manifest``.

    In a local or mounted folder the tasks write the files themselves unless
    ``local`` is false: Hadoop starts processes there to set the permissions of
    each file, which takes longer than all the rest.  Other stores are written by
    Spark's text writer.
    """
    spark = lines.sparkSession
    keys = ["path", "line_no", "line_id"]
    in_order = lines.where("line is not null").select(*keys, "line").repartitionByRange(*keys).sortWithinPartitions(*keys)
    files = local_folder(spark, f"{out}/files") if local else None
    # Where the tasks write, this only makes the folder, or fails if there is one.
    by_spark = in_order.where(F.lit(files is None)).select("path", "line")
    by_spark.write.mode(sinks.FAIL_IF_EXISTS).partitionBy("path").option("lineSep", "\n").text(f"{out}/files")
    stretches = in_order.mapInArrow(partial(_stretches, files=files), "path string, line_no long, line_id long, n_lines long, n_bytes long, crc long")
    whole = F.udf(_whole_crc32, "long", useArrow=True)
    manifest = stretches.groupBy("path").agg(
        F.sum("n_lines").alias("n_lines"), F.sum("n_bytes").alias("n_bytes"),
        F.array_sort(F.collect_list(F.struct("line_no", "line_id", "n_bytes", "crc"))).alias("stretches"),
    )
    manifest.select("path", "n_lines", "n_bytes", whole("stretches").alias("crc32")).write.mode(sinks.FAIL_IF_EXISTS).parquet(f"{out}/manifest")
    return spark.read.schema(MANIFEST).parquet(f"{out}/manifest")


def restore_text_files(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """path, n_lines, n_bytes, crc32 of every source text file, rebuilt from its delivered lines."""
    out = out or run_folder(spark, "restore_text_files")
    sinks.refuse_overlap(out, [table_path(base, "doc_lines")])
    return write_files(corpus_lines(spark, base, ("path", "line_no", "line")), out)
