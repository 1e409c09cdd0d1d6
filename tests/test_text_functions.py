"""Tokenizers, pattern removal and line splitting on small hand-made inputs."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from tallygraph.functions.text import (
    delimiter_words,
    fold_case,
    format_list,
    space_fields,
    strip_patterns,
    text_lines,
    whitespace_words,
)
from tallygraph.operators.counting import count_tokens, line_and_field_totals
from tallygraph.plans.corpus import (
    input_words,
    multi_input_frequency,
    normalized_word_counts,
    word_frequency_table,
)

# Lines that tell the three tokenizers apart: doubled and trailing spaces,
# an empty and a blank line, a leading space with a tab, glued punctuation.
LINES = ["Red fox, red hen.", "red  fox ", "", "   ", " hen\tfox", '"Fox":redder!']


@pytest.fixture()
def lines(spark):
    return spark.createDataFrame([(s,) for s in LINES], "line string")


def as_dict(df, key="word", value="cnt"):
    return {r[key]: r[value] for r in df.collect()}


def one(spark, expr, value):
    return spark.createDataFrame([(value,)], "s string").select(expr(F.col("s")).alias("o")).first()["o"]


@pytest.mark.parametrize(
    "line, ws, sp, dl",
    [
        ("red  fox ", ["red", "fox"], ["red", "", "fox"], ["red", "fox"]),
        ("", [], [""], []),
        ("   ", [], [], []),
        (" hen\tfox", ["hen", "fox"], ["", "hen\tfox"], ["hen", "fox"]),
        ('"Fox":redder!', ['"Fox":redder!'], ['"Fox":redder!'], ["Fox", "redder!"]),
        ("a\x0bb", ["a\x0bb"], ["a\x0bb"], ["a\x0bb"]),
        ("a\rb\fc", ["a", "b", "c"], ["a\rb\fc"], ["a\rb\fc"]),
    ],
)
def test_three_tokenizers(spark, line, ws, sp, dl):
    assert one(spark, whitespace_words, line) == ws
    assert one(spark, space_fields, line) == sp
    assert one(spark, delimiter_words, line) == dl


def test_whitespace_count(lines):
    got = as_dict(count_tokens(lines, whitespace_words))
    assert got == {'"Fox":redder!': 1, "Red": 1, "fox": 2, "fox,": 1, "hen": 1, "hen.": 1, "red": 2}


def test_space_field_count(lines):
    got = as_dict(count_tokens(lines, space_fields))
    assert got == {"": 3, '"Fox":redder!': 1, "Red": 1, "fox": 1, "fox,": 1, "hen\tfox": 1, "hen.": 1, "red": 2}


def test_frequency_ranking_and_ties(spark, lines):
    ranked = word_frequency_table(lines).orderBy(F.desc("cnt"), "word").collect()
    assert [(r.cnt, r.word) for r in ranked] == [(4, "fox"), (3, "red"), (2, "hen"), (1, "redder!")]
    tie = spark.createDataFrame([("b a",)], "line string")
    assert [(r.cnt, r.word) for r in word_frequency_table(tie).orderBy(F.desc("cnt"), "word").collect()] == [
        (1, "a"), (1, "b")]


def test_multi_input_doubles(lines):
    got = multi_input_frequency(lines, lines).orderBy(F.desc("cnt"), "word").collect()
    assert [(r.cnt, r.word) for r in got] == [(8, "fox"), (6, "red"), (4, "hen"), (2, "redder!")]


def test_totals(spark, lines):
    r = line_and_field_totals(lines, space_fields("line")).first()
    assert (r.n_lines, r.n_words) == (6, 11)
    empty = spark.createDataFrame([], "line string")
    r = line_and_field_totals(empty, space_fields("line")).first()
    assert (r.n_lines, r.n_words) == (0, 0)


@pytest.mark.parametrize(
    "case_sensitive, patterns, expected, total",
    [
        (True, [], {'"Fox":redder!': 1, "Red": 1, "fox": 2, "fox,": 1, "hen": 1, "hen.": 1, "red": 2}, 9),
        (False, [], {'"fox":redder!': 1, "fox": 2, "fox,": 1, "hen": 1, "hen.": 1, "red": 3}, 9),
        (False, ["Red"], {'"fox":redder!': 1, "fox": 2, "fox,": 1, "hen": 1, "hen.": 1, "red": 3}, 9),
        (True, ['[.,!":]', "red"], {"Foxder": 1, "Red": 1, "fox": 3, "hen": 2}, 7),
        (False, ['[.,!":]', "red"], {"fox": 3, "foxder": 1, "hen": 2}, 6),
    ],
)
def test_normalized_counts_and_counter(lines, case_sensitive, patterns, expected, total):
    counts = normalized_word_counts(lines, patterns, case_sensitive)
    assert as_dict(counts) == expected
    assert input_words(counts) == total
    assert sum(expected.values()) == total


@pytest.mark.parametrize(
    "line, patterns, result",
    [
        ("abc", ["ab", "bc"], "c"),
        ("abc", ["bc", "ab"], "a"),
        ("a.b", [r"\.", "ab"], ""),
        ("tomato to", ["to"], "ma "),
        ("abc", [""], "abc"),
    ],
)
def test_strip_patterns_in_order(spark, line, patterns, result):
    assert one(spark, lambda c: strip_patterns(c, patterns), line) == result


def test_invalid_pattern_fails(spark):
    with pytest.raises(Exception):
        one(spark, lambda c: strip_patterns(c, ["("]), "a")


def test_full_lower_casing(spark):
    # Capital sigma ends a word as final sigma; capital dotted I keeps its dot.
    assert one(spark, fold_case, "ΟΔΟΣ ΣΑΣ") == "οδος σας"
    assert one(spark, fold_case, "İx") == "i̇x"


def test_text_lines(spark):
    assert one(spark, text_lines, "a\r\nb\rc\n\nd\n") == ["a", "b", "c", "", "d"]
    assert one(spark, text_lines, "") == []
    assert one(spark, text_lines, "x") == ["x"]


def test_format_list_trailing_separator(spark):
    df = spark.createDataFrame([(["p", "q"],)], "a array<string>")
    assert df.select(format_list("a", ",")).first()[0] == "p,q,"


def test_laws_between_jobs(lines):
    fields = count_tokens(lines, space_fields)
    assert sum(r.cnt for r in fields.collect()) == line_and_field_totals(lines, space_fields("line")).first().n_words
    assert Counter(as_dict(normalized_word_counts(lines, [], True))) == Counter(
        as_dict(count_tokens(lines, whitespace_words)))
