"""Readers for the stored tables the jobs start from.

Each reader selects only the columns the caller asks for, so the Parquet scan
prunes the rest, and removes redelivered copies.  Copies of a record share
their id and are equal in every column, so ``distinct`` over the selected
columns (id included) keeps exactly one of them.  That is a hash aggregate on
the id with map-side combining: one shuffle of the selected columns, which at
scale is the price of exact de-duplication.  A store bucketed by the id would
make it shuffle-free.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallygraph.operators.counting import deal_out
from tallygraph.session import table_path

#: Files are counted in stretches of so many lines, and tasks get about this many lines.
STRETCH_LINES = 5_000
LINES_PER_TASK = 25_000


def _distinct_by_id(df: DataFrame, id_col: str, columns: Sequence[str]) -> DataFrame:
    cols = [id_col] + [c for c in columns if c != id_col]
    return df.select(*cols).distinct()


def corpus_lines(spark: SparkSession, base: str, columns: Sequence[str] = ("line",)) -> DataFrame:
    """One row per distinct ``line_id`` of ``doc_lines``, with the asked columns."""
    df = spark.read.parquet(table_path(base, "doc_lines"))
    return _distinct_by_id(df, "line_id", columns)


def lines_in_stretches(spark: SparkSession, base: str) -> DataFrame:
    """path, stretch and line of every distinct ``line_id``, the lines of one stretch of a file in one task.

    Copies are equal in every column, so they meet there too.  The number of
    tasks follows that of the lines, which Parquet knows without reading them.
    """
    df = spark.read.parquet(table_path(base, "doc_lines"))
    stretch = F.floor(F.col("line_no") / STRETCH_LINES).alias("stretch")
    dealt = deal_out(df.select("line_id", "path", stretch, "line"), df.count(), "path", "stretch", rows_per_task=LINES_PER_TASK)
    return dealt.distinct()


def friend_list_lines(spark: SparkSession, base: str, columns: Sequence[str] = ("line",)) -> DataFrame:
    """One row per distinct ``list_id`` of ``friend_lists``."""
    df = spark.read.parquet(table_path(base, "friend_lists"))
    return _distinct_by_id(df, "list_id", columns)


def follow_events(spark: SparkSession, base: str) -> DataFrame:
    """One row per distinct ``change_id`` of ``follow_changes``."""
    df = spark.read.parquet(table_path(base, "follow_changes"))
    return _distinct_by_id(df, "change_id", ("person", "friend", "op", "changed_at"))


def word_tallies(spark: SparkSession, base: str) -> DataFrame:
    """Stored per-word counts of earlier runs, one row per output record."""
    return spark.read.parquet(table_path(base, "word_tallies")).select(
        "tally_id", "run_name", "word", "cnt", "computed_at"
    )


def skip_pattern_rows(spark: SparkSession, base: str) -> DataFrame:
    """Rows of the pattern files: pattern_id, set_name, line_no, pattern."""
    return spark.read.parquet(table_path(base, "skip_patterns")).select(
        "pattern_id", "set_name", "line_no", "pattern"
    )
