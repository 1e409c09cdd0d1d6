"""Jobs over the shared ``documents`` corpus, split into lines first.

Every document row counts, even when two texts are equal.  Texts split into
lines at LF, CR or CRLF.  A table stored in very few row groups would leave one
task tokenizing everything, so such an input is spread over the cluster's
default parallelism first; a large, well-split table is read as it is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallygraph.functions.text import (
    delimiter_words,
    fold_case,
    space_fields,
    text_lines,
    whitespace_words,
)
from tallygraph.operators.counting import count_tokens, line_and_field_totals
from tallygraph.plans.corpus import sql_lower
from tallygraph.session import table_path


def _spread(spark: SparkSession, base: str, columns: tuple[str, ...]) -> DataFrame:
    docs = spark.read.parquet(table_path(base, "documents")).select("doc_id", "text", *columns)
    parallelism = spark.sparkContext.defaultParallelism
    if docs.rdd.getNumPartitions() < parallelism:
        docs = docs.repartition(parallelism)
    return docs


def _lines(spark: SparkSession, base: str, columns: tuple[str, ...] = ()) -> DataFrame:
    docs = _spread(spark, base, columns)
    return docs.select(*columns, F.explode(text_lines("text")).alias("line"))


def _lowered_tokens(line):
    return F.transform(delimiter_words(line), fold_case)


def document_word_count(spark: SparkSession, base: str) -> DataFrame:
    """word, cnt of whitespace words over all document lines."""
    return count_tokens(_lines(spark, base), whitespace_words)


def document_word_frequency_by_lang(spark: SparkSession, base: str) -> DataFrame:
    """lang, word, cnt of lower-cased tokens, ranked within each language."""
    counts = count_tokens(_lines(spark, base, ("lang",)), _lowered_tokens, keep=["lang"])
    return counts.orderBy(F.asc_nulls_first("lang"), F.desc("cnt"), F.asc("word"))


def document_line_word_totals(spark: SparkSession, base: str) -> DataFrame:
    """n_lines, n_words (single-space fields) over all document lines."""
    return line_and_field_totals(_lines(spark, base), space_fields("line"))



# ------------------------------------------------------------ reference SQL
# DuckDB statements over ``documents`` registered as a view, compared with the
# jobs in the tests.

DOCUMENT_CTES = (
    "raw AS (SELECT doc_id, lang, string_split_regex(text, '\\r\\n|\\r|\\n') AS a FROM documents "
    "WHERE text IS NOT NULL), "
    "dlines AS (SELECT doc_id, lang, unnest(CASE WHEN a[-1] = '' THEN a[1:len(a) - 1] ELSE a END) AS line FROM raw)"
)
DOCUMENT_WORD_COUNT_SQL = (
    "WITH " + DOCUMENT_CTES + " SELECT word, count(*) AS cnt FROM "
    "(SELECT unnest(regexp_extract_all(line, '[^ \\t\\n\\r\\f]+')) AS word FROM dlines) GROUP BY word"
)
DOCUMENT_LINE_WORD_TOTALS_SQL = (
    "WITH " + DOCUMENT_CTES + ", sp AS (SELECT unnest(CASE WHEN line <> '' AND rtrim(line, ' ') = '' "
    "THEN []::VARCHAR[] ELSE string_split(rtrim(line, ' '), ' ') END) AS word FROM dlines) "
    "SELECT (SELECT count(*) FROM dlines) AS n_lines, (SELECT count(*) FROM sp) AS n_words"
)
DOCUMENT_WORD_FREQUENCY_BY_LANG_SQL = (
    "WITH " + DOCUMENT_CTES + " SELECT lang, word, count(*) AS cnt FROM (SELECT lang, " + sql_lower("t")
    + " AS word FROM (SELECT lang, unnest(regexp_extract_all(line, '[^ ,.\":\\t\\n]+')) AS t FROM dlines)) "
    "GROUP BY lang, word ORDER BY lang NULLS FIRST, cnt DESC, word"
)
