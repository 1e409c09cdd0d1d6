"""Jobs over the corpus line table ``doc_lines``.

Every job reads ``<base>/doc_lines.parquet`` (only the columns it needs),
counts each redelivered line once, and treats a NULL line as no line.  Jobs
whose output is a text file write it to ``out`` (a fresh folder under the
shared work folder by default) and return what was written, read back.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallygraph.functions.text import (
    delimiter_words,
    fold_case,
    space_fields,
    strip_patterns,
    utc_day,
    whitespace_words,
)
from tallygraph.operators.counting import (
    column_total,
    count_tokens,
    deal_out,
    explode_words,
    line_and_field_totals,
    sum_by_key,
    top_k_per_group,
    union_inputs,
)
from tallygraph.operators.pairs import member_pairs
from tallygraph.operators.sketches import heavy_hitters
from tallygraph.sources import sinks
from tallygraph.sources.files import read_int_tally_file, write_int_tally_file
from tallygraph.sources.patterns import load_pattern_set
from tallygraph.sources.tables import corpus_lines, lines_in_stretches, skip_pattern_rows
from tallygraph.session import run_folder, stage_table, table_path

log = logging.getLogger(__name__)

#: Counts of words in files that one task compares, about.
COUNTS_PER_TASK = 250_000


def _ranking_tokens(line):
    """Ranking tokens, lower-cased one by one (final sigma applies per token)."""
    return F.transform(delimiter_words(line), fold_case)


def _present(lines: DataFrame) -> DataFrame:
    return lines.where(F.col("line").isNotNull())


# ---------------------------------------------------------------- word counts

def word_count_table(spark: SparkSession, base: str) -> DataFrame:
    """word, cnt: whitespace words over all distinct lines, case and punctuation kept."""
    return count_tokens(corpus_lines(spark, base), whitespace_words)


def word_count(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Whitespace word count written as ``word<TAB>count`` lines (output replaced).

    Refuses an output folder that holds the input.
    """
    out = out or run_folder(spark, "word_count")
    sinks.write_key_value(
        word_count_table(spark, base), out, sinks.OVERWRITE,
        input_paths=[table_path(base, "doc_lines")],
    )
    return sinks.split_last_tab(sinks.read_records(spark, out), "word", "cnt")


def word_count_space_split_table(spark: SparkSession, base: str) -> DataFrame:
    """word, cnt: single-space fields, the empty field included."""
    return count_tokens(corpus_lines(spark, base), space_fields)


def word_count_space_split(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Single-space field count written as text; fails if the output exists."""
    out = out or run_folder(spark, "word_count_space_split")
    sinks.write_key_value(
        word_count_space_split_table(spark, base), out, sinks.FAIL_IF_EXISTS,
        input_paths=[table_path(base, "doc_lines")],
    )
    return sinks.split_last_tab(sinks.read_records(spark, out), "word", "cnt")


def normalized_word_counts(lines: DataFrame, patterns: list[str], case_sensitive: bool = True) -> DataFrame:
    """word, cnt after optional lower-casing and deletion of each pattern's matches."""
    text = F.col("line") if case_sensitive else fold_case("line")
    text = strip_patterns(text, patterns)
    return sum_by_key(explode_words(lines, whitespace_words(text)), "word")


def input_words(counts: DataFrame) -> int:
    """The ``input_words`` counter: the number of words counted, i.e. the sum of ``cnt``."""
    return column_total(counts, "cnt")


def word_count_normalized(
    spark: SparkSession,
    base: str,
    out: str | None = None,
    pattern_set: str = "punct",
    case_sensitive: bool = False,
) -> DataFrame:
    """Word count after lower-casing and deleting a pattern set's matches.

    Writes ``word<TAB>count`` lines (failing if the output exists) and reports
    the ``input_words`` counter in ``<out>/_COUNTERS`` and the log.
    """
    patterns = load_pattern_set(skip_pattern_rows(spark, base), pattern_set)
    counts = normalized_word_counts(corpus_lines(spark, base), patterns, case_sensitive)
    out = out or run_folder(spark, "word_count_normalized")
    sinks.write_key_value(counts, out, sinks.FAIL_IF_EXISTS, input_paths=[table_path(base, "doc_lines")])
    written = sinks.split_last_tab(sinks.read_records(spark, out), "word", "cnt")
    counters = {"input_words": input_words(written)}
    sinks.write_counters(spark, out, counters)
    log.info("word_count_normalized input_words=%s", counters["input_words"])
    return written


# ------------------------------------------------------------ frequency rank

def rank_order():
    """Count descending, then word ascending by code point."""
    return [F.desc("cnt"), F.asc("word")]


def word_frequency_table(lines: DataFrame) -> DataFrame:
    """cnt, word: lower-cased ranking tokens, not yet ordered."""
    counts = count_tokens(lines, _ranking_tokens)
    return counts.select("cnt", "word")


def _write_ranking(spark: SparkSession, counts: DataFrame, out: str, mode: str, inputs: list[str]) -> DataFrame:
    sinks.write_sorted_file(counts, out, rank_order(), mode, input_paths=inputs)
    return sinks.split_first_tab(sinks.read_records(spark, out), "cnt", "word")


def word_frequency(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Frequency ranking written as one ordered ``count<TAB>word`` file (replaced)."""
    out = out or run_folder(spark, "word_frequency")
    counts = word_frequency_table(corpus_lines(spark, base))
    return _write_ranking(spark, counts, out, sinks.OVERWRITE, [table_path(base, "doc_lines")])


def multi_input_frequency(*inputs: DataFrame) -> DataFrame:
    """cnt, word over several line inputs taken together, each counted in full."""
    return word_frequency_table(union_inputs(*[i.select("line") for i in inputs]))


def word_frequency_multi_input(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """One ranking over the forum lines plus the forum-and-news lines.

    A forum line belongs to both inputs and so counts twice.  The ranking is
    written as one ordered file; the job fails if the output exists.
    """
    lines = corpus_lines(spark, base, ("line", "collection"))
    forum = lines.where(F.col("collection") == "forum")
    forum_news = lines.where(F.col("collection").isin("forum", "news"))
    out = out or run_folder(spark, "word_frequency_multi_input")
    counts = multi_input_frequency(forum, forum_news)
    return _write_ranking(spark, counts, out, sinks.FAIL_IF_EXISTS, [table_path(base, "doc_lines")])


# ------------------------------------------------------ vocabulary and totals

def distinct_words(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Case-sensitive single-space vocabulary, one word per written line (replaced)."""
    words = explode_words(corpus_lines(spark, base), space_fields("line")).distinct()
    out = out or run_folder(spark, "distinct_words")
    sinks.write_key_value(words, out, sinks.OVERWRITE, input_paths=[table_path(base, "doc_lines")])
    return sinks.read_records(spark, out).select(F.col("value").alias("word"))


def line_word_totals(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """n_lines, n_words: one row of totals, also reported as counters in ``<out>/_COUNTERS`` and the log."""
    totals = stage_table(line_and_field_totals(_present(corpus_lines(spark, base)), space_fields("line")), "line_word_totals")
    counters = totals.first().asDict()
    sinks.write_counters(spark, out or run_folder(spark, "line_word_counters"), counters)
    log.info("line_word_totals %s", counters)
    return totals


def file_line_word_totals(spark: SparkSession, base: str) -> DataFrame:
    """path, n_lines, n_words per source file."""
    lines = _present(corpus_lines(spark, base, ("line", "path")))
    return line_and_field_totals(lines, space_fields("line"), keys=["path"])


# ------------------------------------------------------------- per-file jobs

def per_file_word_counts(spark: SparkSession, base: str) -> DataFrame:
    """path, word, cnt: whitespace words per source file.

    The key is (path, word), so a file holding a tenth of all lines still
    spreads over many reducers, and map-side combining shrinks it first.
    """
    return count_tokens(corpus_lines(spark, base, ("line", "path")), whitespace_words, keep=["path"])


def _path_tokens(spark: SparkSession, base: str) -> DataFrame:
    lines = corpus_lines(spark, base, ("line", "path"))
    return explode_words(lines, _ranking_tokens(F.col("line")), keep=["path"])


def document_frequency(spark: SparkSession, base: str) -> DataFrame:
    """word, n_files: distinct source files containing each lower-cased token."""
    pairs = _path_tokens(spark, base).distinct()
    return sum_by_key(pairs, "word", name="n_files")


def word_inverted_index(spark: SparkSession, base: str) -> DataFrame:
    """word, paths: sorted distinct files containing each lower-cased token."""
    pairs = _path_tokens(spark, base).distinct()
    return pairs.groupBy("word").agg(F.array_sort(F.collect_list("path")).alias("paths"))


def stretch_word_counts(spark: SparkSession, base: str) -> DataFrame:
    """path, stretch, word, cnt: lower-cased tokens of every stretch of a file, counted where its lines are."""
    words = explode_words(lines_in_stretches(spark, base), _ranking_tokens(F.col("line")), keep=["path", "stretch"])
    return sum_by_key(words, ["path", "stretch", "word"])


def tf_idf_table(counts: DataFrame, rows_per_task: int = COUNTS_PER_TASK) -> DataFrame:
    """path, word, tf_idf of stored ``counts`` (path, stretch, word, cnt).

    The counts meet the totals of their files by stretch, so that a very long
    file is no single task's, and are then added up and compared word by word.
    """
    rows = counts.count()
    sizes = counts.groupBy("path", "stretch").agg(F.sum("cnt").alias("size"))
    totals = stage_table(sizes.select("path", "stretch", F.sum("size").over(Window.partitionBy("path")).alias("total")), "file_totals")
    n_files = totals.select("path").distinct().count()
    parts = deal_out(counts, rows, "path", "stretch", rows_per_task=rows_per_task).join(totals, ["path", "stretch"])
    merged = deal_out(parts, rows, "word", rows_per_task=rows_per_task).groupBy("word", "path", "total").agg(F.sum("cnt").alias("cnt"))
    df = F.count(F.lit(1)).over(Window.partitionBy("word"))
    return merged.select("path", "word", ((F.col("cnt") / F.col("total")) * F.log(F.lit(float(n_files)) / df)).alias("tf_idf"))


def tf_idf_per_file(spark: SparkSession, base: str) -> DataFrame:
    """path, word, tf_idf = tf * ln(N / df) over lower-cased tokens."""
    # Staged once, the corpus isn't tokenized again for the totals.
    return tf_idf_table(stage_table(stretch_word_counts(spark, base), "tf_idf_counts"))


# ------------------------------------------------------- collections and time

def top_words_per_collection(spark: SparkSession, base: str, k: int = 20) -> DataFrame:
    """collection, rank, word, cnt: the ``k`` most frequent tokens of each collection."""
    lines = corpus_lines(spark, base, ("line", "collection")).where(F.col("collection").isNotNull())
    counts = count_tokens(lines, _ranking_tokens, keep=["collection"])
    top = top_k_per_group(counts, ["collection"], rank_order(), k, spread=F.col("word"))
    return top.select("collection", F.col("rank").cast("int"), "word", "cnt")


def daily_word_counts(spark: SparkSession, base: str) -> DataFrame:
    """day ('YYYY-MM-DD', UTC), word, cnt of lower-cased tokens."""
    lines = corpus_lines(spark, base, ("line", "written_at")).withColumn("day", utc_day("written_at"))
    return count_tokens(lines, _ranking_tokens, keep=["day"])


def bigram_count(spark: SparkSession, base: str) -> DataFrame:
    """first, second, cnt: adjacent whitespace words within a line."""
    lines = corpus_lines(spark, base).withColumn("w", whitespace_words("line"))
    n = F.size("w")
    pairs = F.when(n >= 2, F.arrays_zip(F.slice("w", 1, n - 1), F.slice("w", 2, n - 1)))
    bigrams = lines.select(F.explode(pairs).alias("p")).select(
        F.col("p")["0"].alias("first"), F.col("p")["1"].alias("second")
    )
    return sum_by_key(bigrams, ["first", "second"])


def shared_vocabulary(spark: SparkSession, base: str) -> DataFrame:
    """collection_a, collection_b, n_shared: size of the common vocabulary."""
    lines = corpus_lines(spark, base, ("line", "collection")).where(F.col("collection").isNotNull())
    vocab = explode_words(lines, whitespace_words("line"), keep=["collection"]).distinct()
    pairs = member_pairs(vocab, ["word"], "collection", with_repeats=False)
    return pairs.groupBy(
        F.col("person_a").alias("collection_a"), F.col("person_b").alias("collection_b")
    ).agg(F.count(F.lit(1)).alias("n_shared"))


def word_collocations(spark: SparkSession, base: str, min_count: int = 3) -> DataFrame:
    """first, second, cnt, pmi: adjacent lower-cased words scored by pointwise mutual information.

    pmi = ln(P(first, second) / (P(first) * P(second))), with P of a pair its
    share of all adjacent pairs and P of a word its share of all tokens.
    Pairs seen fewer than ``min_count`` times are left out, since their
    estimate is noise.  Rows come ranked by descending pmi, then count.

    Words and pairs are counted in one aggregation (a word is a pair with a
    NULL second part), so the corpus is scanned and shuffled once; the counts
    are staged because the totals and both joins read them.
    """
    lines = _present(corpus_lines(spark, base)).select(_ranking_tokens(F.col("line")).alias("w"))
    n = F.size("w")
    unigrams = F.transform("w", lambda x: F.struct(x.alias("first"), F.lit(None).cast("string").alias("second")))
    bigrams = F.when(
        n >= 2,
        F.transform(F.slice("w", 1, n - 1), lambda x, i: F.struct(x.alias("first"), F.col("w")[i + 1].alias("second"))),
    ).otherwise(F.array().cast("array<struct<first:string,second:string>>"))
    grams = lines.select(F.explode(F.concat(unigrams, bigrams)).alias("g")).select("g.first", "g.second")
    counts = stage_table(sum_by_key(grams, ["first", "second"]), "collocation_counts")
    totals = counts.agg(
        F.sum(F.when(F.col("second").isNull(), F.col("cnt"))).alias("n_words"),
        F.sum(F.when(F.col("second").isNotNull(), F.col("cnt"))).alias("n_pairs"),
    ).first()
    words = counts.where(F.col("second").isNull()).select(F.col("first").alias("word"), F.col("cnt").alias("c"))
    pairs = counts.where(F.col("second").isNotNull() & (F.col("cnt") >= F.lit(min_count)))
    if not totals["n_pairs"]:
        return pairs.select("first", "second", "cnt", F.lit(None).cast("double").alias("pmi"))
    n_words, n_pairs = float(totals["n_words"]), float(totals["n_pairs"])
    scored = (
        pairs.join(words.select(F.col("word").alias("first"), F.col("c").alias("c1")), "first")
        .join(words.select(F.col("word").alias("second"), F.col("c").alias("c2")), "second")
        .select("first", "second", "cnt",
                F.log((F.col("cnt") / F.lit(n_pairs))
                      / ((F.col("c1") / F.lit(n_words)) * (F.col("c2") / F.lit(n_words)))).alias("pmi"))
    )
    return scored.orderBy(F.desc("pmi"), F.desc("cnt"), "first", "second")


def collection_vocabulary_growth(spark: SparkSession, base: str) -> DataFrame:
    """collection, day, new_words, vocabulary: vocabulary growth of each collection.

    A lower-cased word is new on the UTC day of the earliest line of the
    collection that contains it; ``vocabulary`` is the running number of
    distinct words up to and including that day.  The first-seen time is a
    map-side combined minimum per (collection, word); the running sum runs
    over one row per collection and day.
    """
    lines = corpus_lines(spark, base, ("line", "collection", "written_at")).where(F.col("collection").isNotNull())
    words = explode_words(lines, _ranking_tokens(F.col("line")), keep=["collection", "written_at"])
    first_seen = words.groupBy("collection", "word").agg(F.min("written_at").alias("first_at"))
    per_day = first_seen.groupBy("collection", utc_day("first_at").alias("day")).agg(
        F.count(F.lit(1)).cast("bigint").alias("new_words")
    )
    running = Window.partitionBy("collection").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return per_day.select("collection", "day", "new_words", F.sum("new_words").over(running).cast("bigint").alias("vocabulary"))


# ------------------------------------------------------------- sketch jobs

def approx_distinct_words(spark: SparkSession, base: str, rsd: float = 0.01) -> DataFrame:
    """collection, approx_distinct: HyperLogLog++ vocabulary size per collection."""
    lines = corpus_lines(spark, base, ("line", "collection"))
    words = explode_words(lines, whitespace_words("line"), keep=["collection"])
    return words.groupBy("collection").agg(
        F.approx_count_distinct("word", rsd).cast("double").alias("approx_distinct")
    )


def approx_line_length_quantiles(spark: SparkSession, base: str, accuracy: int = 10_000) -> DataFrame:
    """collection, q50, q90, q99 of words per line (rank error about 1/accuracy)."""
    lines = _present(corpus_lines(spark, base, ("line", "collection")))
    q = F.percentile_approx(F.size(whitespace_words("line")), [0.5, 0.9, 0.99], accuracy)
    return lines.groupBy("collection").agg(q.alias("q")).select(
        "collection", *[F.col("q")[i].cast("double").alias(n) for i, n in enumerate(("q50", "q90", "q99"))]
    )


def approx_top_words(spark: SparkSession, base: str, k: int = 100, capacity: int = 4096) -> DataFrame:
    """word, est_cnt: heavy hitters among lower-cased tokens from bounded counters."""
    words = explode_words(corpus_lines(spark, base), _ranking_tokens(F.col("line")))
    return heavy_hitters(words, k, capacity)


# ------------------------------------------------------ pattern stripping

def strip_patterns_lines(spark: SparkSession, base: str, pattern_set: str = "order_sensitive") -> DataFrame:
    """line_id, stripped: each line with a pattern set's matches deleted in file order."""
    patterns = load_pattern_set(skip_pattern_rows(spark, base), pattern_set)
    return corpus_lines(spark, base).select("line_id", strip_patterns("line", patterns).alias("stripped"))


# ------------------------------------------------------------- file formats

def write_key_value(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """record: word count records ``word<TAB>cnt`` written as UTF-8 text and read back."""
    out = out or run_folder(spark, "write_key_value")
    sinks.write_key_value(word_count_table(spark, base), out, sinks.OVERWRITE,
                          input_paths=[table_path(base, "doc_lines")])
    return sinks.read_records(spark, out).select(F.col("value").alias("record"))


def write_sorted_ranking(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """line_no, record: the frequency ranking as one ordered file, numbered by position."""
    out = out or run_folder(spark, "write_sorted_ranking")
    counts = word_frequency_table(corpus_lines(spark, base))
    sinks.write_sorted_file(counts, out, rank_order(), sinks.OVERWRITE, input_paths=[table_path(base, "doc_lines")])
    return sinks.numbered_lines(spark, out).select("line_no", F.col("value").alias("record"))


def tally_file_round_trip(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """word, cnt: word counts stored as (text, 32-bit int) records and read back."""
    out = out or run_folder(spark, "tally_file_round_trip")
    write_int_tally_file(word_count_table(spark, base), out)
    return read_int_tally_file(spark, out)



# ------------------------------------------------------------ reference SQL
# DuckDB statements over the tables registered as views under their names.
# They restate each result independently of Spark and are compared with the
# jobs in the tests.  DuckDB lower-cases with simple case mappings, so the
# two full mappings the jobs rely on are spelled out: capital dotted I becomes
# 'i' plus a combining dot, and a capital sigma ending a word becomes 'ς'.

def sql_lower(x: str) -> str:
    """DuckDB expression lower-casing ``x`` like Java's locale-free full mapping."""
    return (
        "lower(regexp_replace(replace(" + x + ", 'İ', 'i' || chr(775)), "
        "'(\\pL)Σ(\\PL|$)', '\\1ς\\2', 'g'))"
    )


CORPUS_CTES = (
    "lines AS (SELECT DISTINCT line_id, path, line, collection, written_at, arrived_at "
    "FROM doc_lines WHERE line IS NOT NULL), "
    "ws AS (SELECT line_id, path, collection, "
    "unnest(regexp_extract_all(line, '[^ \\t\\n\\r\\f]+')) AS word FROM lines), "
    "sp AS (SELECT line_id, path, unnest(CASE WHEN line <> '' AND rtrim(line, ' ') = '' "
    "THEN []::VARCHAR[] ELSE string_split(rtrim(line, ' '), ' ') END) AS word FROM lines), "
    "dl AS (SELECT line_id, path, collection, written_at, " + sql_lower("t") + " AS word FROM "
    "(SELECT line_id, path, collection, written_at, "
    "unnest(regexp_extract_all(line, '[^ ,.\":\\t\\n]+')) AS t FROM lines))"
)

WORD_COUNT_SQL = "WITH " + CORPUS_CTES + " SELECT word, count(*) AS cnt FROM ws GROUP BY word"
WORD_COUNT_SPACE_SPLIT_SQL = "WITH " + CORPUS_CTES + " SELECT word, count(*) AS cnt FROM sp GROUP BY word"
DISTINCT_WORDS_SQL = "WITH " + CORPUS_CTES + " SELECT DISTINCT word FROM sp"
LINE_WORD_TOTALS_SQL = (
    "WITH " + CORPUS_CTES + " SELECT (SELECT count(*) FROM lines) AS n_lines, "
    "(SELECT count(*) FROM sp) AS n_words"
)
FILE_LINE_WORD_TOTALS_SQL = (
    "WITH " + CORPUS_CTES + ", nl AS (SELECT path, count(*) AS n_lines FROM lines GROUP BY path), "
    "nw AS (SELECT path, count(*) AS n_words FROM sp GROUP BY path) "
    "SELECT nl.path, nl.n_lines, coalesce(nw.n_words, 0) AS n_words FROM nl LEFT JOIN nw USING (path)"
)
PER_FILE_WORD_COUNTS_SQL = (
    "WITH " + CORPUS_CTES + " SELECT path, word, count(*) AS cnt FROM ws GROUP BY path, word"
)
WORD_FREQUENCY_SQL = (
    "WITH " + CORPUS_CTES + " SELECT count(*) AS cnt, word FROM dl GROUP BY word ORDER BY cnt DESC, word"
)
WORD_FREQUENCY_MULTI_INPUT_SQL = (
    "WITH " + CORPUS_CTES + " SELECT count(*) AS cnt, word FROM ("
    "SELECT word FROM dl WHERE collection = 'forum' UNION ALL "
    "SELECT word FROM dl WHERE collection IN ('forum', 'news')) GROUP BY word ORDER BY cnt DESC, word"
)
DOCUMENT_FREQUENCY_SQL = (
    "WITH " + CORPUS_CTES + " SELECT word, count(DISTINCT path) AS n_files FROM dl GROUP BY word"
)
WORD_INVERTED_INDEX_SQL = (
    "WITH " + CORPUS_CTES + " SELECT word, list_sort(list(DISTINCT path)) AS paths FROM dl GROUP BY word"
)
TOP_WORDS_PER_COLLECTION_SQL = (
    "WITH " + CORPUS_CTES + ", c AS (SELECT collection, word, count(*) AS cnt FROM dl "
    "WHERE collection IS NOT NULL GROUP BY collection, word), "
    "r AS (SELECT collection, CAST(row_number() OVER (PARTITION BY collection ORDER BY cnt DESC, word) AS INTEGER) "
    "AS rank, word, cnt FROM c) SELECT collection, rank, word, cnt FROM r WHERE rank <= 20"
)
DAILY_WORD_COUNTS_SQL = (
    "WITH " + CORPUS_CTES + " SELECT strftime(timezone('UTC', written_at), '%Y-%m-%d') AS day, word, "
    "count(*) AS cnt FROM dl GROUP BY day, word"
)
BIGRAM_COUNT_SQL = (
    "WITH " + CORPUS_CTES + ", w AS (SELECT regexp_extract_all(line, '[^ \\t\\n\\r\\f]+') AS w FROM lines), "
    "p AS (SELECT unnest(list_zip(w[:len(w) - 1], w[2:])) AS p FROM w WHERE len(w) >= 2) "
    "SELECT p[1] AS first, p[2] AS second, count(*) AS cnt FROM p GROUP BY 1, 2"
)
SHARED_VOCABULARY_SQL = (
    "WITH " + CORPUS_CTES + ", v AS (SELECT DISTINCT collection, word FROM ws WHERE collection IS NOT NULL) "
    "SELECT a.collection AS collection_a, b.collection AS collection_b, count(*) AS n_shared "
    "FROM v a JOIN v b ON a.word = b.word AND a.collection < b.collection GROUP BY 1, 2"
)
WRITE_KEY_VALUE_SQL = (
    "WITH " + CORPUS_CTES + " SELECT word || chr(9) || CAST(count(*) AS VARCHAR) AS record FROM ws GROUP BY word"
)
WRITE_SORTED_RANKING_SQL = (
    "WITH " + CORPUS_CTES + ", c AS (SELECT count(*) AS cnt, word FROM dl GROUP BY word) "
    "SELECT CAST(row_number() OVER (ORDER BY cnt DESC, word) AS BIGINT) AS line_no, "
    "CAST(cnt AS VARCHAR) || chr(9) || word AS record FROM c"
)
TALLY_FILE_ROUND_TRIP_SQL = WORD_COUNT_SQL
TF_IDF_PER_FILE_SQL = (
    "WITH " + CORPUS_CTES + ", c AS (SELECT path, word, count(*) AS cnt FROM dl GROUP BY path, word), "
    "t AS (SELECT path, sum(cnt) AS total FROM c GROUP BY path), "
    "f AS (SELECT word, count(*) AS df FROM c GROUP BY word), "
    "n AS (SELECT count(*) AS n FROM t) "
    "SELECT c.path, c.word, (c.cnt / t.total) * ln((SELECT n FROM n) / f.df) AS tf_idf "
    "FROM c JOIN t ON c.path = t.path JOIN f ON c.word = f.word"
)
WORD_COLLOCATIONS_SQL = (
    "WITH " + CORPUS_CTES + ", "
    "t AS (SELECT list_transform(regexp_extract_all(line, '[^ ,.\":\\t\\n]+'), lambda x: " + sql_lower("x") + ") AS w "
    "FROM lines), "
    "uni AS (SELECT word, count(*) AS c FROM dl GROUP BY word), "
    "bi AS (SELECT p[1] AS a, p[2] AS b, count(*) AS c FROM "
    "(SELECT unnest(list_zip(w[:len(w) - 1], w[2:])) AS p FROM t WHERE len(w) >= 2) GROUP BY 1, 2) "
    "SELECT bi.a AS first, bi.b AS second, bi.c AS cnt, "
    "ln((bi.c / (SELECT sum(c) FROM bi)) / ((ua.c / (SELECT sum(c) FROM uni)) * (ub.c / (SELECT sum(c) FROM uni)))) AS pmi "
    "FROM bi JOIN uni ua ON ua.word = bi.a JOIN uni ub ON ub.word = bi.b WHERE bi.c >= 3"
)
COLLECTION_VOCABULARY_GROWTH_SQL = (
    "WITH " + CORPUS_CTES + ", "
    "f AS (SELECT collection, word, min(written_at) AS first_at FROM dl WHERE collection IS NOT NULL GROUP BY 1, 2), "
    "d AS (SELECT collection, strftime(timezone('UTC', first_at), '%Y-%m-%d') AS day, count(*) AS new_words "
    "FROM f GROUP BY 1, 2) "
    "SELECT collection, day, new_words, CAST(sum(new_words) OVER (PARTITION BY collection ORDER BY day "
    "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS vocabulary FROM d"
)
