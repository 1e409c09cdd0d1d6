"""From text files to sorted text output, on small made-up files."""

from __future__ import annotations

import gzip
from pathlib import Path

import pytest

from tallygraph.plans.text_folders import common_friends_text_folder, count_text_folder, sorted_common_friends


def written(out: str) -> list[str]:
    return [line for part in sorted(Path(out).glob("part-*")) for line in part.read_text().split("\n")[:-1]]


def test_count_text_folder(spark, scratch):
    folder = Path(scratch, "in")
    folder.mkdir()
    # Made up for the test: a byte order mark, an invalid byte, all kinds of line ends.
    (folder / "a.txt").write_bytes(b"\xef\xbb\xbfThe <b>cat\rsat\r\nthe\xff end")
    (folder / "b.gz").write_bytes(gzip.compress(b"cat <<i>b>The\n"))
    (folder / "_skipped").write_text("hidden")
    patterns = Path(scratch, "patterns.txt")
    patterns.write_text("<i>\n<b>\n<i>\n")
    result = count_text_folder(spark, str(folder), f"{scratch}/out", str(patterns))
    expected = ["The\t2", "cat\t2", "end\t1", "sat\t1", "the�\t1"]
    assert written(f"{scratch}/out") == expected
    assert sorted(f"{r.word}\t{r.cnt}" for r in result.collect()) == expected
    assert Path(scratch, "out", "_COUNTERS").read_text() == "input_words\t7\n"
    with pytest.raises(Exception, match="(?i)exists"):
        count_text_folder(spark, str(folder), f"{scratch}/out")


def test_common_friends_text_folder(spark, scratch):
    folder = Path(scratch, "in")
    folder.mkdir()
    (folder / "one").write_text("a:x,y,x\nbroken\nb:x,,z\n")
    (folder / "two").write_text("c:y\na!:x:ignored\n")
    for _ in range(2):  # an existing output is replaced
        common_friends_text_folder(spark, str(folder), f"{scratch}/out")
        assert written(f"{scratch}/out") == ["a!-b\tx ", "a-a\tx ", "a-a!\tx x ", "a-b\tx x ", "a-c\ty "]
        assert written(f"{scratch}/out/_malformed") == ["broken"]


def test_pairs_are_shuffled_once_for_their_order(spark):
    edges = spark.createDataFrame([("a", "x"), ("b", "x"), ("b", "y"), ("c", "y")], "person string, friend string")
    in_order = sorted_common_friends(edges)
    plan = in_order._jdf.queryExecution().executedPlan().toString()
    assert plan.count("rangepartitioning") == 1 and "hashpartitioning(person_a" not in plan and "hashpartitioning(pair" not in plan
    assert [tuple(r) for r in in_order.collect()] == [("a", "b", ["x"]), ("b", "c", ["y"])]
