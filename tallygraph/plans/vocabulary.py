"""What the words of a corpus say about it: typical words of a collection, and likely misspellings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallygraph.functions.text import delimiter_words, fold_case
from tallygraph.operators.counting import column_total, count_tokens, sum_by_key
from tallygraph.plans.corpus import daily_word_counts, normalized_word_counts
from tallygraph.session import stage_table
from tallygraph.sources.patterns import load_pattern_set
from tallygraph.sources.tables import corpus_lines, skip_pattern_rows

# The likelihood ratio that chance exceeds once in a thousand times.
LEAST_KEYNESS = 10.83


def keywords(counts: DataFrame, least: float = LEAST_KEYNESS) -> DataFrame:
    """collection, word, cnt, keyness from collection, word, cnt: words more frequent in a collection than elsewhere.

    ``keyness`` is the log-likelihood ratio of the two frequencies.
    """
    counts = stage_table(counts, "collection_word_counts")
    every = float(column_total(counts, "cnt") or 0)
    a, both, n = F.col("cnt").cast("double"), F.col("in_all").cast("double"), F.col("size").cast("double")
    b, m = both - a, F.lit(every) - n
    elsewhere = F.when(b > 0, b * F.ln(F.try_divide(b * F.lit(every), m * both))).otherwise(0.0)
    keyness = 2 * (a * F.ln(F.try_divide(a * F.lit(every), n * both)) + elsewhere)
    return (
        counts.join(sum_by_key(counts, "word", "cnt", "in_all"), "word")
        .join(sum_by_key(counts, "collection", "cnt", "size"), "collection")
        .where(F.try_divide(a, n) > F.try_divide(b, m))
        .select("collection", "word", "cnt", keyness.alias("keyness"))
        .where(F.col("keyness") >= least)
    )


def collection_keywords(spark: SparkSession, base: str) -> DataFrame:
    """The words typical of each collection, lower-cased."""
    lines = corpus_lines(spark, base, ("line", "collection")).where("line is not null and collection is not null")
    return keywords(count_tokens(lines, lambda line: F.transform(delimiter_words(line), fold_case), keep=["collection"]))


def surges(counts: DataFrame, days_before: int = 7, least: float = LEAST_KEYNESS) -> DataFrame:
    """day, word, cnt, cnt_before, surge from day, word, cnt: words more frequent on a day than in the week before.

    ``surge`` is the log-likelihood ratio of the two frequencies.
    """
    number = F.datediff(F.col("day").cast("date"), F.lit("1970-01-01"))
    counts = stage_table(counts.withColumn("number", number), "daily_words")
    before = lambda window: F.coalesce(F.sum("cnt").over(window.rangeBetween(-days_before, -1)), F.lit(0))
    days = sum_by_key(counts, "number", "cnt")  # one row a day
    sizes = days.select("number", F.col("cnt").alias("size"), before(Window.orderBy("number")).alias("size_before"))
    seen = counts.withColumn("cnt_before", before(Window.partitionBy("word").orderBy("number"))).join(F.broadcast(sizes), "number")
    a, b, n, m = (F.col(c).cast("double") for c in ("cnt", "cnt_before", "size", "size_before"))
    share = F.try_divide(a + b, n + m)
    surge = 2 * (a * F.ln(a / (n * share)) + F.when(b > 0, b * F.ln(F.try_divide(b, m * share))).otherwise(0.0))
    return seen.where((m > 0) & (a / n > F.try_divide(b, m))).select("day", "word", "cnt", "cnt_before", surge.alias("surge")).where(F.col("surge") >= least)


def surging_words(spark: SparkSession, base: str) -> DataFrame:
    """The lower-cased words that became frequent from one week to the next day."""
    return surges(daily_word_counts(spark, base))


def _meeting(kind: str, place: Column, text: Column, asks: bool, offers: bool) -> Column:
    return F.struct(
        F.lit(kind).alias("kind"), place.alias("place"), F.unhex(F.md5(text)).alias("key"),
        F.lit(asks).alias("asks"), F.lit(offers).alias("offers"),
    )


def corrections(counts: DataFrame) -> DataFrame:
    """word, cnt, suggestion, suggestion_cnt: the most frequent word one slip away, if it is more frequent.

    A slip inserts, deletes or replaces one character or swaps two neighbours.
    Words one slip apart meet under a common key, such as what is left of both
    without their third character.  Only the most frequent word under a key
    can be a suggestion, so keys are reduced to that word and no pairs are
    formed.  A word has about four keys for each of its characters.
    """
    word, i, n = F.col("word"), F.col("i"), F.length("word")
    before, after = F.substring(word, F.lit(1), i - 1), F.substring(word, i + 1, n)
    here, following = F.substring(word, i, F.lit(1)), F.substring(word, i + 1, F.lit(1))
    cut = F.concat(before, after)
    swapped = F.concat(before, F.least(here, following), F.greatest(here, following), F.substring(word, i + 2, n))
    nowhere = F.lit(0)
    whole = F.array(_meeting("longer", nowhere, word, True, False), _meeting("shorter", nowhere, word, False, True))
    changed = F.array(
        _meeting("replaced", i, cut, True, True), _meeting("swapped", i, swapped, True, True),
        _meeting("longer", nowhere, cut, False, True), _meeting("shorter", nowhere, cut, True, False),
    )
    keys = ["kind", "place", "key"]
    places = counts.select("word", "cnt", F.explode(F.sequence(F.lit(0), n)).alias("i"))
    met = stage_table(places.select("word", "cnt", F.explode(F.when(i == 0, whole).otherwise(changed)).alias("m")).select("word", "cnt", "m.*"), "word_slips")
    best = met.where("offers").groupBy(*keys).agg(F.min(F.struct((-F.col("cnt")).alias("rank"), "word")).alias("best"))
    found = met.where("asks").join(best, keys).where(-F.col("best.rank") > F.col("cnt"))
    return found.groupBy("word", "cnt").agg(F.min("best").alias("best")).select(
        "word", "cnt", F.col("best.word").alias("suggestion"), (-F.col("best.rank")).alias("suggestion_cnt")
    )


def spelling_corrections(spark: SparkSession, base: str, pattern_set: str = "punct") -> DataFrame:
    """Likely misspellings among the lower-cased words of the corpus, after deleting a pattern set's matches."""
    patterns = load_pattern_set(skip_pattern_rows(spark, base), pattern_set)
    return corrections(normalized_word_counts(corpus_lines(spark, base), patterns, case_sensitive=False))


# Reference SQL for DuckDB, over the tables registered as views.
COLLECTION_KEYWORDS_SQL = r"""
WITH l AS (SELECT DISTINCT line_id, line, collection FROM doc_lines WHERE line IS NOT NULL AND collection IS NOT NULL),
t AS (SELECT collection, lower(unnest(regexp_extract_all(line, '[^ ,.":\t\n]+'))) AS word FROM l),
c AS (SELECT collection, word, count(*) AS a FROM t GROUP BY ALL),
s AS (SELECT *, sum(a) OVER (PARTITION BY word) - a AS b, sum(a) OVER (PARTITION BY collection) AS n,
      sum(a) OVER () - sum(a) OVER (PARTITION BY collection) AS m FROM c),
k AS (SELECT collection, word, a AS cnt, 2 * (a * ln(a / (n * (a + b) / (n + m)))
      + CASE WHEN b > 0 THEN b * ln(b / (m * (a + b) / (n + m))) ELSE 0 END) AS keyness
      FROM s WHERE m > 0 AND a / n > b / m)
SELECT * FROM k WHERE keyness >= 10.83
"""
SURGING_WORDS_SQL = r"""
WITH l AS (SELECT DISTINCT line_id, line, CAST(written_at AS DATE) AS day FROM doc_lines WHERE line IS NOT NULL),
t AS (SELECT day, lower(unnest(regexp_extract_all(line, '[^ ,.":\t\n]+'))) AS word FROM l),
c AS (SELECT day, word, count(*) AS a FROM t GROUP BY ALL),
s AS (SELECT day, sum(a) AS n FROM c GROUP BY day),
k AS (SELECT day, word, a, n, coalesce(sum(a) OVER (PARTITION BY word ORDER BY day RANGE BETWEEN INTERVAL 7 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING), 0) AS b,
      (SELECT sum(n) FROM s p WHERE p.day BETWEEN c.day - 7 AND c.day - 1) AS m FROM c JOIN s USING (day)),
g AS (SELECT strftime(day, '%Y-%m-%d') AS day, word, a AS cnt, CAST(b AS BIGINT) AS cnt_before, 2 * (a * ln(a / (n * (a + b) / (n + m)))
      + CASE WHEN b > 0 THEN b * ln(b / (m * (a + b) / (n + m))) ELSE 0 END) AS surge FROM k WHERE m > 0 AND a / n > b / m)
SELECT * FROM g WHERE surge >= 10.83
"""
