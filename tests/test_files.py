"""Readers and writers: decoding uploads, key/value files, text sinks, binary counts."""

from __future__ import annotations

import gzip
import os

import pytest
from pyspark.sql import functions as F

from tallygraph.plans.corpus import line_word_totals, word_count_normalized
from tallygraph.sources import sinks
from tallygraph.sources.adjacency import read_adjacency_files
from tallygraph.sources.files import (
    parse_key_values,
    read_int_tally_file,
    read_key_value_files,
    read_pattern_files,
    read_text_files,
    upload_lines,
    write_int_tally_file,
)


def decode(spark, path, content):
    df = spark.createDataFrame([(path, bytearray(content))], "path string, content binary")
    return [r.line for r in upload_lines(df).orderBy("line_no").collect()]


@pytest.mark.parametrize(
    "content, lines",
    [
        (b"a\r\nb\rc\n\nd\n", ["a", "b", "c", "", "d"]),
        (b"\xef\xbb\xbfa\nb", ["a", "b"]),
        (b"a\xff\n", ["a�"]),
        (b"\xe2\x82x\n", ["�x"]),
        (b"", []),
    ],
)
def test_upload_decoding(spark, content, lines):
    assert decode(spark, "upload/x.txt", content) == lines


def test_gzip_upload(spark):
    assert decode(spark, "upload/x.txt.gz", gzip.compress(b"p q\nr\n")) == ["p q", "r"]


def test_text_folder_skips_marker_files(spark, scratch):
    for name, data in [("x.txt", b"a\nb\n"), ("z.gz", gzip.compress(b"c\n")), ("_h", b"no\n"), (".h", b"no\n")]:
        with open(os.path.join(scratch, name), "wb") as fh:
            fh.write(data)
    assert sorted(r.line for r in read_text_files(spark, scratch).collect()) == ["a", "b", "c"]


def test_key_value_lines(spark):
    df = spark.createDataFrame([("x\tp,q,",), ("y\t,p",), ("z\t",)], "line string")
    got = {r.key: r["values"] for r in parse_key_values(df).collect()}
    assert got == {"x": ["p", "q"], "y": ["", "p"], "z": [""]}


def test_key_value_line_without_tab_fails(spark):
    df = spark.createDataFrame([("no tab here",)], "line string")
    with pytest.raises(Exception, match="without a tab"):
        parse_key_values(df).collect()


def part_bytes(folder):
    parts = sorted(f for f in os.listdir(folder) if f.startswith("part-"))
    return b"".join(open(os.path.join(folder, f), "rb").read() for f in parts)


def test_key_value_bytes(spark, scratch):
    df = spark.createDataFrame([("", 3), ('a"b', 2)], "word string, cnt long")
    sinks.write_key_value(df.coalesce(1), f"{scratch}/kv")
    assert sorted(part_bytes(f"{scratch}/kv").splitlines(keepends=True)) == [b"\t3\n", b'a"b\t2\n']
    keys = spark.createDataFrame([("fox",)], "word string")
    sinks.write_key_value(keys, f"{scratch}/k")
    assert part_bytes(f"{scratch}/k") == b"fox\n"


def test_sorted_file_is_one_ordered_part(spark, scratch):
    df = spark.createDataFrame([(1, "redder!"), (3, "red"), (4, "fox"), (2, "hen")], "cnt long, word string")
    sinks.write_sorted_file(df.repartition(3), f"{scratch}/rank", [F.desc("cnt"), F.asc("word")])
    parts = [f for f in os.listdir(f"{scratch}/rank") if f.startswith("part-")]
    assert len(parts) == 1
    assert part_bytes(f"{scratch}/rank") == b"4\tfox\n3\tred\n2\then\n1\tredder!\n"
    numbered = sinks.numbered_lines(spark, f"{scratch}/rank").orderBy("line_no").collect()
    assert [(r.line_no, r.value) for r in numbered] == [(1, "4\tfox"), (2, "3\tred"), (3, "2\then"), (4, "1\tredder!")]


def test_save_modes_and_overlap(spark, scratch):
    df = spark.createDataFrame([("a", 1)], "word string, cnt long")
    out = f"{scratch}/out"
    sinks.write_key_value(df, out, sinks.FAIL_IF_EXISTS)
    with pytest.raises(Exception):
        sinks.write_key_value(df, out, sinks.FAIL_IF_EXISTS)
    sinks.write_key_value(df, out, sinks.OVERWRITE)
    with pytest.raises(ValueError, match="overlaps"):
        sinks.write_key_value(df, scratch, sinks.OVERWRITE, input_paths=[f"{scratch}/input.parquet"])
    assert os.path.isdir(out)


def test_round_trip_and_split_at_last_tab(spark, scratch):
    df = spark.createDataFrame([("a\tb", 2), (" ", 7)], "word string, cnt long")
    sinks.write_key_value(df, f"{scratch}/kv")
    back = sinks.split_last_tab(sinks.read_records(spark, f"{scratch}/kv"), "word", "cnt")
    assert sorted(tuple(r) for r in back.collect()) == [(" ", 7), ("a\tb", 2)]


def test_int_tally_file(spark, scratch):
    df = spark.createDataFrame([("fox", 4), ("hen", 2)], "word string, cnt long")
    write_int_tally_file(df, f"{scratch}/seq")
    assert sorted(tuple(r) for r in read_int_tally_file(spark, f"{scratch}/seq").collect()) == [("fox", 4), ("hen", 2)]
    big = spark.createDataFrame([("big", 2**31)], "word string, cnt long")
    with pytest.raises(Exception, match="32-bit"):
        write_int_tally_file(big, f"{scratch}/seq2")


def write_text(path, data: bytes):
    with open(path, "wb") as fh:
        fh.write(data)
    return path


def test_adjacency_files(spark, scratch):
    good = write_text(f"{scratch}/good.txt", b"p:x,y,q\nq:y,x\nr:y,p\ns:z\n")
    got = sorted((r.person, tuple(r.friends)) for r in read_adjacency_files(spark, good).collect())
    assert got == [("p", ("x", "y", "q")), ("q", ("y", "x")), ("r", ("y", "p")), ("s", ("z",))]
    bad = write_text(f"{scratch}/bad.txt", b"p:x\nbroken\n")
    with pytest.raises(Exception, match="malformed adjacency line"):
        read_adjacency_files(spark, bad).collect()
    assert [r.person for r in read_adjacency_files(spark, bad, malformed="skip").collect()] == ["p"]


def test_key_value_and_pattern_files(spark, scratch):
    kv = write_text(f"{scratch}/kv.txt", b"x\tp,q,\n")
    assert [(r.key, r["values"]) for r in read_key_value_files(spark, kv).collect()] == [("x", ["p", "q"])]
    pats = write_text(f"{scratch}/pats.txt", b"ab\nab \nab\n\n")
    assert sorted(r.pattern for r in read_pattern_files(spark, pats).collect()) == ["", "ab", "ab "]


def test_normalized_count_reports_counter(spark, small, scratch):
    out = f"{scratch}/normalized"
    counts = word_count_normalized(spark, small, out=out)
    total = sum(r.cnt for r in counts.collect())
    with open(f"{out}/_COUNTERS") as fh:
        assert fh.read() == f"input_words\t{total}\n"


def test_tally_file_without_records(spark, scratch):
    none = spark.createDataFrame([], "word string, cnt long")
    write_int_tally_file(none, f"{scratch}/empty")
    assert read_int_tally_file(spark, f"{scratch}/empty").count() == 0


def test_line_word_totals_reports_counters(spark, small, scratch):
    totals = line_word_totals(spark, small, out=f"{scratch}/totals").first()
    with open(f"{scratch}/totals/_COUNTERS") as f:
        assert f.read() == f"n_lines\t{totals.n_lines}\nn_words\t{totals.n_words}\n"


def test_parts_are_joined_in_task_order():
    sizes = {"part-99999-x-c000.txt": 3, "part-100000-x-c000.txt": 2, "_SUCCESS": 0, "part-00002-x-c001.txt": 1, "part-00002-x-c000.txt": 1, "part-00001-x-c000.txt": 0}
    assert sinks.parts_in_order(sizes) == ["part-00002-x-c000.txt", "part-00002-x-c001.txt", "part-99999-x-c000.txt", "part-100000-x-c000.txt"]
