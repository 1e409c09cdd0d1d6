"""Adjacency-list lines ``person:friend,friend,...`` parsed into edges.

Both splits keep leading and inner empty fields and drop trailing ones;
nothing is trimmed and text after a second colon is ignored.  A line with
fewer than two fields after the colon split (empty, no colon, nothing after
the colon) is malformed: it is set aside instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallygraph.functions.text import split_fields
from tallygraph.sources.files import read_text_files


def parse_adjacency(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Add ``well_formed``, ``person`` and ``friends`` columns to adjacency lines."""
    fields = split_fields(F.col(line_col), ":")
    return (
        lines.withColumn("_fields", fields)
        .withColumn("well_formed", F.size("_fields") >= 2)
        .withColumn("person", F.when(F.col("well_formed"), F.col("_fields")[0]))
        .withColumn(
            "friends",
            F.when(F.col("well_formed"), split_fields(F.col("_fields")[1], ",")),
        )
        .drop("_fields")
    )


def well_formed_lists(lines: DataFrame) -> DataFrame:
    """list_id, person, friends for each parsable line, entries in line order."""
    return parse_adjacency(lines).where("well_formed").select("list_id", "person", "friends")


def malformed_lines(lines: DataFrame) -> DataFrame:
    """Lines that cannot be parsed, with their identity, for quarantine."""
    return parse_adjacency(lines).where(~F.col("well_formed")).drop(
        "well_formed", "person", "friends"
    )


def list_edges(lists: DataFrame) -> DataFrame:
    """One directed edge (person, friend) per listed entry, repeats kept."""
    return lists.select("person", F.explode("friends").alias("friend"))


def simple_edges(edges: DataFrame, drop_empty_person: bool = False) -> DataFrame:
    """Distinct edges without empty entries or self-edges: the friend sets out(p)."""
    cond = (F.col("friend") != F.lit("")) & (F.col("person") != F.col("friend"))
    if drop_empty_person:
        cond = cond & (F.col("person") != F.lit(""))
    return edges.where(cond).distinct()


def read_adjacency_files(spark: SparkSession, *paths: str, malformed: str = "fail") -> DataFrame:
    """person, friends of adjacency text files.

    ``malformed="fail"`` stops the job at the first line that cannot be
    parsed, naming it; ``"skip"`` leaves such lines out (see
    ``malformed_lines`` for quarantining them instead).
    """
    parsed = parse_adjacency(read_text_files(spark, *paths))
    if malformed == "fail":
        bad = F.raise_error(F.concat(F.lit("malformed adjacency line: "), F.col("line")))
        parsed = parsed.where(F.when(F.col("well_formed"), F.lit(True)).otherwise(bad.cast("boolean")))
    elif malformed != "skip":
        raise ValueError("malformed must be 'fail' or 'skip'")
    return parsed.where("well_formed").select("person", "friends")
