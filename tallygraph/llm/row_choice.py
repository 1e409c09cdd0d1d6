"""Choosing rows of a document table."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallygraph.session import stage_table


def fold(id_col: str, folds: int) -> Column:
    """A stable fold of a row: the CRC-32 of its id, written as text, modulo ``folds``; 0 without an id."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % folds, F.lit(0))


def without_copies(docs: DataFrame, find: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The rows of ``docs`` that ``find`` keeps, one by one.

    ``find`` gets doc_id and text and returns doc_id and kept.  Every row has a
    doc_id of its own there, made of its id and a number, so neither repeated
    nor missing ids let a row go or stay with another.  Ids come first in order
    and rows without one last.
    """
    rows = stage_table(docs.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("doc")), "numbered_documents")
    own = F.struct(F.col("doc.doc_id").isNull().alias("unnamed"), F.col("doc.doc_id").alias("id"), "row")
    dropped = find(rows.select(own.alias("doc_id"), "doc.text")).where("not kept").select("doc_id.row")
    return rows.join(dropped, "row", "left_anti").select(*[F.col("doc")[c].alias(c) for c in docs.columns])
