"""Removing passages that repeat across documents, by overlapping windows of three lines.

Every three consecutive lines are hashed.  A window that occurs more than once
in the corpus stays where it occurs first; later occurrences mark their three
lines, and all marked lines go.  Overlapping windows thus merge into one
removed passage of any length.

Many texts have whole paragraphs without a line break.  A line of over 300
characters counts as such a paragraph and is read one sentence to a line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallygraph.session import stage_table, table_path

WINDOW_LINES = 3
PARAGRAPH_CHARS = 300

_SPACES = " \t\n\x0b\f\r"
#: Where a line begins: after a newline and before the first text that follows.
_LINE_START = r"(?<=\n)(?=[ \t\x0B\f\r]*[^ \t\n\x0B\f\r])"
_SENTENCE_START = r"(?<=[.!?][ \t])(?=[^ \t\n\x0B\f\r])"


def laid_out_lines(text: Column) -> Column:
    """The lines of a text, each with the white space after it; together they are the text."""
    lines = F.split(F.coalesce(text, F.lit("")), _LINE_START)
    sentences = lambda line: F.when(F.length(line) > PARAGRAPH_CHARS, F.split(line, _SENTENCE_START)).otherwise(F.array(line))
    return F.flatten(F.transform(lines, sentences))


def _windows(lines: Column) -> Column:
    """The hash of every window of lines, in order; none for fewer than three lines."""
    hashes = F.transform(lines, lambda line: F.xxhash64(F.btrim(line, F.lit(_SPACES))))
    # The array of hashes is bound to a name, so that it is computed once for all windows.
    return F.transform(
        F.array(hashes),
        lambda h: F.when(
            F.size(h) >= WINDOW_LINES,
            F.transform(F.sequence(F.lit(0), F.size(h) - WINDOW_LINES), lambda i: F.xxhash64(*[F.get(h, i + k) for k in range(WINDOW_LINES)])),
        ),
    )[0]


def remove_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: the id, the text without repeated passages, and n_removed, its removed lines.

    The first occurrence is the one in the document with the smallest id, and
    the earliest there.  Rows equal in id and text are treated as one, so all
    keep the same lines.  Documents of fewer than three lines, null texts and
    empty ones stay as they are.  Other columns are ignored.
    """
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    own = F.xxhash64("id", "text")
    hashed = stage_table(docs.select("id", own.alias("row"), _windows(laid_out_lines(F.col("text"))).alias("windows")), "line_windows")
    counted = hashed.select(F.explode("windows").alias("window")).groupBy("window").count()
    repeated = stage_table(counted.where("count > 1").select("window"), "repeated_windows")
    seen = hashed.select("id", "row", F.posexplode("windows").alias("line", "window"))
    found = stage_table(seen.join(repeated, "window", "left_semi"), "window_places")
    place = F.struct(F.col("id").isNull().alias("unnamed"), "id", "row", "line")
    firsts = stage_table(found.groupBy("window").agg(F.min(place).alias("first")), "first_places")
    later = found.join(firsts, "window").where(place != F.col("first"))
    marked = stage_table(later.groupBy("row").agg(F.collect_set("line").alias("windows")), "repeated_lines")
    removed = F.array_distinct(F.flatten(F.transform("windows", lambda w: F.sequence(w, w + WINDOW_LINES - 1))))
    # The lines are bound to a name, so that they are laid out once.
    kept = F.transform(
        F.array(laid_out_lines(F.col("text"))),
        lambda lines: F.array_join(
            F.transform(F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), removed), lambda i: F.get(lines, i)), ""
        ),
    )[0]
    return docs.withColumn("row", own).join(marked, "row", "left").select(
        F.col("id").alias(id_col), F.when(F.col("windows").isNull(), F.col("text")).otherwise(kept).alias(text_col),
        F.when(F.col("windows").isNull(), 0).otherwise(F.size(removed)).alias("n_removed"),
    )


def documents_without_repeats(spark: SparkSession, base: str) -> DataFrame:
    """The ``documents`` table without passages that stand in an earlier document."""
    return remove_repeated_lines(spark.read.parquet(table_path(base, "documents")))
