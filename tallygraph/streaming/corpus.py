"""Streaming jobs over corpus lines arriving in ``doc_lines``.

Each job reads the table as a stream (new files are new micro-batches), keeps
its progress in a checkpoint folder and writes its result table with an
exactly-once sink, so a stop and restart neither loses nor double-counts a
line.  Redelivered lines are dropped by a streaming de-duplication on
``line_id``; since a copy may come back arbitrarily late, that state keeps
every id seen (the RocksDB state store holds it off-heap).

A line is late when it arrives more than 48 hours after it was written.  The
hourly jobs leave late lines out and use a 48-hour watermark on the writing
time.  Lines arrive in arrival order, so a line that is not late is never
behind the watermark, and an hour is emitted only once no line that is not
late can still fall into it.
"""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallygraph.functions.text import delimiter_words, fold_case, whitespace_words
from tallygraph.operators.counting import top_k_per_group
from tallygraph.session import run_folder, table_path
from tallygraph.sources.tables import corpus_lines
from tallygraph.streaming.buckets import read_table, upsert
from tallygraph.streaming.tables import read_parts, run_available, stream_table, write_part

LATENESS = "48 hours"
LATENESS_MICROS = 48 * 3600 * 1_000_000


def _lines(spark: SparkSession, base: str) -> DataFrame:
    return stream_table(spark, table_path(base, "doc_lines")).dropDuplicates(["line_id"])


def _is_late() -> F.Column:
    return (F.unix_micros("arrived_at") - F.unix_micros("written_at")) > F.lit(LATENESS_MICROS)


def _ranking_tokens(line):
    return F.transform(delimiter_words(line), fold_case)


def _folders(spark: SparkSession, job: str, root: str | None) -> tuple[str, str]:
    root = root or run_folder(spark, job)
    return f"{root}/checkpoint", f"{root}/table"


# ------------------------------------------------------------ running counts

WORD_COUNT_SCHEMA = T.StructType([T.StructField("word", T.StringType()), T.StructField("cnt", T.LongType())])


def stream_word_count(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """word, cnt over all distinct lines, updated in the table after every micro-batch."""
    ckpt, table = _folders(spark, "stream_word_count", root)
    counts = (
        _lines(spark, base)
        .select(F.explode(whitespace_words("line")).alias("word"))
        .groupBy("word").agg(F.count(F.lit(1)).alias("cnt"))
    )

    def merge(batch: DataFrame, batch_id: int) -> None:
        upsert(batch, batch_id, table, ["word"], WORD_COUNT_SCHEMA)

    run_available(counts.writeStream.outputMode("update").foreachBatch(merge), ckpt)
    return read_table(spark, table, WORD_COUNT_SCHEMA)


TOTALS_SCHEMA = T.StructType([
    T.StructField("collection", T.StringType()),
    T.StructField("n_lines", T.LongType()),
    T.StructField("n_words", T.LongType()),
])


def stream_collection_totals(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """collection, n_lines, n_words of distinct lines, kept current per micro-batch."""
    ckpt, table = _folders(spark, "stream_collection_totals", root)
    totals = (
        _lines(spark, base).where(F.col("line").isNotNull())
        .groupBy("collection")
        .agg(F.count(F.lit(1)).alias("n_lines"), F.sum(F.size(whitespace_words("line"))).alias("n_words"))
    )

    def merge(batch: DataFrame, batch_id: int) -> None:
        upsert(batch, batch_id, table, ["collection"], TOTALS_SCHEMA)

    run_available(totals.writeStream.outputMode("update").foreachBatch(merge), ckpt)
    return read_table(spark, table, TOTALS_SCHEMA)


NEW_WORDS_SCHEMA = T.StructType([
    T.StructField("word", T.StringType()),
    T.StructField("first_seen", T.TimestampType()),
    T.StructField("first_line_id", T.LongType()),
])


def stream_new_words(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """word, first_seen, first_line_id: the earliest writing of each word.

    The minimum of (written_at, line_id) is unchanged by repeated lines, so no
    de-duplication state is needed; a late line can still move a word earlier.
    """
    ckpt, table = _folders(spark, "stream_new_words", root)
    lines = stream_table(spark, table_path(base, "doc_lines"))
    first = (
        lines.select("written_at", "line_id", F.explode(F.array_distinct(whitespace_words("line"))).alias("word"))
        .groupBy("word").agg(F.min(F.struct("written_at", "line_id")).alias("f"))
        .select("word", F.col("f.written_at").alias("first_seen"), F.col("f.line_id").alias("first_line_id"))
    )

    def merge(batch: DataFrame, batch_id: int) -> None:
        upsert(batch, batch_id, table, ["word"], NEW_WORDS_SCHEMA)

    run_available(first.writeStream.outputMode("update").foreachBatch(merge), ckpt)
    return read_table(spark, table, NEW_WORDS_SCHEMA)


# -------------------------------------------------------------- late lines

LATE_SCHEMA = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("path", T.StringType()),
    T.StructField("delay_seconds", T.LongType()),
])


def stream_late_lines(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """line_id, path, delay_seconds of distinct lines arriving over 48 hours late."""
    ckpt, table = _folders(spark, "stream_late_lines", root)
    late = _lines(spark, base).where(_is_late()).select(
        "line_id", "path",
        F.floor((F.unix_micros("arrived_at") - F.unix_micros("written_at")) / F.lit(1_000_000)).cast("bigint").alias("delay_seconds"),
    )

    def append(batch: DataFrame, batch_id: int) -> None:
        write_part(batch, table, batch_id)

    run_available(late.writeStream.outputMode("append").foreachBatch(append), ckpt)
    return read_parts(spark, table, LATE_SCHEMA)


# ------------------------------------------------------------ hourly windows

WINDOW_SCHEMA = T.StructType([
    T.StructField("window_start", T.TimestampType()),
    T.StructField("word", T.StringType()),
    T.StructField("cnt", T.LongType()),
])


def _on_time_tokens(spark: SparkSession, base: str) -> DataFrame:
    return (
        _lines(spark, base).where(~_is_late())
        .withWatermark("written_at", LATENESS)
        .select("written_at", F.explode(_ranking_tokens(F.col("line"))).alias("word"))
    )


def _hourly_counts(tokens: DataFrame) -> DataFrame:
    return (
        tokens.groupBy(F.window("written_at", "1 hour"), "word")
        .agg(F.count(F.lit(1)).alias("cnt"))
        .select(F.col("window.start").alias("window_start"), "word", "cnt")
    )


def _open_hours(spark: SparkSession, base: str, closed: DataFrame) -> DataFrame:
    """Hours the stream has not emitted yet, counted once the input has ended.

    Append mode emits an hour when the watermark passes its end, earlier hours
    first; at the end of the input the hours after the last one in ``closed``
    are complete and are computed from the same rows with the same rules.
    The table itself says where to go on, so a restart without new data adds
    nothing twice.
    """
    lines = corpus_lines(spark, base, ("line", "written_at", "arrived_at")).where(~_is_late())
    hour = F.lit(3_600_000_000)
    start = F.floor(F.unix_micros("written_at") / hour) * hour
    last = closed.agg(F.max(F.unix_micros("window_start"))).first()[0]
    if last is not None:
        # A bound on written_at, so that it reaches the scan.
        lines = lines.where(F.col("written_at") >= F.timestamp_micros(F.lit(last + 3_600_000_000)))
    tokens = lines.select("written_at", F.explode(_ranking_tokens(F.col("line"))).alias("word"))
    return (
        tokens.withColumn("window_start", F.timestamp_micros(start))
        .groupBy("window_start", "word").agg(F.count(F.lit(1)).alias("cnt"))
    )


def stream_windowed_word_count(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """window_start, word, cnt per UTC hour of writing, late lines left out.

    Hours are appended once final; the hours still open when the input ends
    are added from the same rows.
    """
    ckpt, table = _folders(spark, "stream_windowed_word_count", root)
    hourly = _hourly_counts(_on_time_tokens(spark, base))

    def append(batch: DataFrame, batch_id: int) -> None:
        write_part(batch, table, batch_id)

    run_available(hourly.writeStream.outputMode("append").foreachBatch(append), ckpt)
    closed = read_parts(spark, table, WINDOW_SCHEMA)
    return closed.unionByName(_open_hours(spark, base, closed))


TRENDING_SCHEMA = T.StructType([
    T.StructField("window_start", T.TimestampType()),
    T.StructField("rank", T.IntegerType()),
    T.StructField("word", T.StringType()),
    T.StructField("cnt", T.LongType()),
])


def _top3(counts: DataFrame) -> DataFrame:
    top = top_k_per_group(counts, ["window_start"], [F.desc("cnt"), F.asc("word")], 3)
    return top.select("window_start", F.col("rank").cast("int"), "word", "cnt")


def stream_trending_words(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """window_start, rank, word, cnt: the three most frequent tokens of every hour.

    Each micro-batch ranks the hours that became final in it; hours still open
    when the input ends are ranked from the same rows.
    """
    ckpt, table = _folders(spark, "stream_trending_words", root)
    hourly = _hourly_counts(_on_time_tokens(spark, base))

    def append(batch: DataFrame, batch_id: int) -> None:
        write_part(_top3(batch), table, batch_id)

    run_available(hourly.writeStream.outputMode("append").foreachBatch(append), ckpt)
    closed = read_parts(spark, table, TRENDING_SCHEMA)
    return closed.unionByName(_top3(_open_hours(spark, base, closed)))


# ------------------------------------------------------------ reference SQL
# What the streams hold once the whole table has been consumed, as DuckDB
# statements over ``doc_lines`` registered as a view.

STREAM_COLLECTION_TOTALS_SQL = (
    "WITH lines AS (SELECT DISTINCT line_id, line, collection FROM doc_lines WHERE line IS NOT NULL) "
    "SELECT collection, count(*) AS n_lines, "
    "CAST(sum(len(regexp_extract_all(line, '[^ \\t\\n\\r\\f]+'))) AS BIGINT) AS n_words "
    "FROM lines GROUP BY collection"
)
STREAM_LATE_LINES_SQL = (
    "SELECT DISTINCT line_id, path, CAST(floor((epoch_us(arrived_at) - epoch_us(written_at)) / 1000000) AS BIGINT) "
    "AS delay_seconds FROM doc_lines WHERE epoch_us(arrived_at) - epoch_us(written_at) > 172800000000"
)
