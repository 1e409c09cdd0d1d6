"""Jobs over stored per-word counts (``word_tallies``) of earlier runs.

A run may have written the same word in several output files, so records of
one (run, word) add up.  Words are taken exactly as stored.  Counts are 64-bit
and never wrap.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallygraph.functions.text import whitespace_words
from tallygraph.operators.counting import count_tokens
from tallygraph.plans.corpus import rank_order
from tallygraph.session import run_folder, table_path
from tallygraph.sources import sinks, versioned
from tallygraph.sources.tables import corpus_lines, word_tallies


def consolidate_word_tallies(spark: SparkSession, base: str) -> DataFrame:
    """run_name, word, cnt, computed_at: one count per run and word."""
    return word_tallies(spark, base).groupBy("run_name", "word").agg(
        F.sum("cnt").cast("bigint").alias("cnt"), F.max("computed_at").alias("computed_at")
    )


def stored_totals(spark: SparkSession, base: str) -> DataFrame:
    """word, cnt summed over every stored record."""
    return word_tallies(spark, base).groupBy("word").agg(F.sum("cnt").cast("bigint").alias("cnt"))


def word_frequency_from_tallies(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """cnt, word ranking of stored totals, written as one ordered file."""
    out = out or run_folder(spark, "word_frequency_from_tallies")
    sinks.write_sorted_file(stored_totals(spark, base).select("cnt", "word"), out, rank_order(),
                            sinks.OVERWRITE, input_paths=[table_path(base, "word_tallies")])
    return sinks.split_first_tab(sinks.read_records(spark, out), "cnt", "word")


def merge_new_lines(spark: SparkSession, base: str, table: str) -> int:
    """Add word counts of lines that arrived after the table's high-water mark.

    The totals table at ``table`` is versioned; each version stores, next to
    every (word, cnt), the arrival time up to which lines are included
    (``as_of``).  The first run seeds it from the stored tallies with the
    latest ``computed_at`` as mark.  A rerun finds no line after the new mark
    and commits an equal table, so no line is counted twice.  Returns the
    committed version.
    """
    current = versioned.read_latest(spark, table)
    if current is None:
        tallies = word_tallies(spark, base)
        cutoff = tallies.agg(F.max("computed_at")).first()[0]
        seed = stored_totals(spark, base).withColumn("as_of", F.lit(cutoff).cast("timestamp"))
        versioned.commit(seed, table)
        current = versioned.read_latest(spark, table)
    mark = current.agg(F.max("as_of")).first()[0]
    lines = corpus_lines(spark, base, ("line", "arrived_at"))
    if mark is not None:
        lines = lines.where(F.col("arrived_at") > F.lit(mark))
    lines = lines.where(F.col("line").isNotNull())
    new_mark = lines.agg(F.max("arrived_at")).first()[0] or mark
    fresh = count_tokens(lines, whitespace_words).withColumnRenamed("cnt", "new_cnt")
    merged = current.select("word", "cnt").join(fresh, "word", "full_outer").select(
        "word",
        (F.coalesce("cnt", F.lit(0)) + F.coalesce("new_cnt", F.lit(0))).cast("bigint").alias("cnt"),
        F.lit(new_mark).cast("timestamp").alias("as_of"),
    )
    return versioned.commit(merged, table)


def merge_word_tallies(spark: SparkSession, base: str, table: str | None = None) -> DataFrame:
    """word, cnt: stored running totals with the newly arrived lines merged in."""
    table = table or run_folder(spark, "word_totals")
    merge_new_lines(spark, base, table)
    return versioned.read_latest(spark, table).select("word", "cnt")


# ------------------------------------------------------------ reference SQL
# DuckDB statements over the tables registered as views, compared with the
# jobs in the tests.

WORD_FREQUENCY_FROM_TALLIES_SQL = (
    "SELECT CAST(sum(cnt) AS BIGINT) AS cnt, word FROM word_tallies GROUP BY word ORDER BY cnt DESC, word"
)
MERGE_WORD_TALLIES_SQL = (
    "WITH stored AS (SELECT word, CAST(sum(cnt) AS BIGINT) AS cnt FROM word_tallies GROUP BY word), "
    "cutoff AS (SELECT max(computed_at) AS c FROM word_tallies), "
    "fresh_lines AS (SELECT DISTINCT line_id, line FROM doc_lines WHERE line IS NOT NULL "
    "AND arrived_at > (SELECT c FROM cutoff)), "
    "fresh AS (SELECT word, count(*) AS cnt FROM (SELECT unnest(regexp_extract_all(line, '[^ \\t\\n\\r\\f]+')) "
    "AS word FROM fresh_lines) GROUP BY word) "
    "SELECT coalesce(s.word, f.word) AS word, CAST(coalesce(s.cnt, 0) + coalesce(f.cnt, 0) AS BIGINT) AS cnt "
    "FROM stored s FULL OUTER JOIN fresh f ON s.word = f.word"
)
CONSOLIDATE_WORD_TALLIES_SQL = (
    "SELECT run_name, word, CAST(sum(cnt) AS BIGINT) AS cnt, timezone('UTC', max(computed_at)) AS computed_at "
    "FROM word_tallies GROUP BY run_name, word"
)
