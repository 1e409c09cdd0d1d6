"""Rebuilt text files have the content, size and checksum of their lines in order."""

from __future__ import annotations

import random
import zlib
from pathlib import Path
from urllib.parse import unquote

import pytest
from pyspark.errors import AnalysisException

from tallygraph.plans.restore import joined_crc32, restore_text_files, write_files

#: Spark joins small partitions, which would give a short test file to one task.
JOINED_PARTITIONS = "spark.sql.adaptive.coalescePartitions.enabled"


def contents(rows) -> dict[str, bytes]:
    out: dict[str, bytes] = {}
    for path, _, _, line in sorted({tuple(r) for r in rows if r[3] is not None}):
        out[path] = out.get(path, b"") + line.encode() + b"\n"
    return out


def restored(out: str) -> dict[str, bytes]:
    folders = Path(out, "files").glob("path=*")
    return {unquote(f.name.removeprefix("path=")): b"".join(p.read_bytes() for p in sorted(f.glob("part-*"))) for f in folders}


def manifest(df) -> dict[str, tuple]:
    return {r.path: (r.n_lines, r.n_bytes, r.crc32) for r in df.collect()}


def test_checksum_of_two_pieces():
    rng = random.Random(1)
    for n, m in ((0, 0), (5, 0), (0, 7), (300, 1), (11, 70_000)):
        a, b = rng.randbytes(n), rng.randbytes(m)
        assert joined_crc32(zlib.crc32(a), zlib.crc32(b), m) == zlib.crc32(a + b)


def test_long_file_is_written_by_several_tasks(spark, scratch):
    # Made-up lines: one long file, one with line breaks of its own, one that has only null lines.
    rows = [("a/long.txt", k * 7 % 6001, k, f"line {k} é") for k in range(6000)]
    rows += [("b c.txt", 9, 2, "x\r\ny"), ("b c.txt", 9, 1, ""), ("b c.txt", 1, 3, " \t"), ("none", 1, 4, None)]
    lines = spark.createDataFrame(rows, "path string, line_no long, line_id long, line string").repartition(5)
    spark.conf.set(JOINED_PARTITIONS, "false")
    try:
        got, want = manifest(write_files(lines, scratch)), contents(rows)
    finally:
        spark.conf.unset(JOINED_PARTITIONS)
    assert restored(scratch) == want
    assert got == {p: (n, len(c), zlib.crc32(c)) for p, c in want.items() for n in [sum(r[0] == p for r in rows)]}
    assert len(list(Path(scratch, "files", "path=a%2Flong.txt").glob("part-*"))) > 1


def test_tasks_write_what_the_text_writer_writes(spark, scratch):
    # Made-up paths with characters that folder names can't have or that Spark escapes.
    paths = ["", " ", "a/b:c=d.txt", "50%25 'x' \"y\"", "[1]{2}^*?#\\", "tab\tend\x7f", "é\u4e00", "..", "a|b<c>~}"]
    rows = [(p, n, 10 * k + n, f"{p} {n}") for k, p in enumerate(paths) for n in range(3)]
    lines = spark.createDataFrame(rows, "path string, line_no long, line_id long, line string")
    by_tasks = manifest(write_files(lines, f"{scratch}/tasks"))
    assert by_tasks == manifest(write_files(lines, f"{scratch}/spark", local=False))
    assert len(by_tasks) == len(paths)
    assert restored(f"{scratch}/tasks") == restored(f"{scratch}/spark")
    with pytest.raises(AnalysisException):
        write_files(lines, f"{scratch}/tasks")


@pytest.mark.parametrize("name", ["small", "odd"])
def test_restore_text_files(spark, request, scratch, name):
    base = request.getfixturevalue(name)
    rows = spark.read.parquet(f"{base}/doc_lines.parquet").select("path", "line_no", "line_id", "line").collect()
    want = contents(rows)
    got = manifest(restore_text_files(spark, base, f"{scratch}/out"))
    assert restored(f"{scratch}/out") == want
    assert {p: v[1:] for p, v in got.items()} == {p: (len(c), zlib.crc32(c)) for p, c in want.items()}
