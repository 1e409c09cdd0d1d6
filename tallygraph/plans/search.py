"""Answering many text searches over the source files at once."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallygraph.functions.text import delimiter_words, fold_case
from tallygraph.operators.counting import column_total, count_tokens, deal_out, sum_by_key, top_k_per_group
from tallygraph.operators.pairs import hot_side, spread_side, tag_salts
from tallygraph.session import stage_table
from tallygraph.sources.tables import LINES_PER_TASK, corpus_lines

#: How fast repeats of a word stop counting, and how much a file's length matters (BM25's k1 and b).
SATURATION, LENGTH_SHARE = 1.2, 0.75
MOST_WORDS = 3
#: About how many paths are scored together in one task.
PART_PATHS = 4096


def _tokens(line):
    return F.transform(delimiter_words(line), fold_case)


def words_of_files(lines: DataFrame, sizes: DataFrame, lines_per_task: int = LINES_PER_TASK) -> DataFrame:
    """path, word, cnt of ``lines`` (line_id, path, line), counted where the lines of a file are.

    ``sizes`` has path and cnt, the number of its lines.  Lines take less room
    than their counts, so the lines are dealt out, in tasks of about
    ``lines_per_task``.  Only files longer than that are split, and the counts
    of their pieces added up.
    """
    pieces = F.ceil(F.col("cnt") / lines_per_task).cast("int")
    long_files = hot_side(sizes.where(F.col("cnt") > lines_per_task).select("path", pieces.alias("_n_salt")))
    tagged = tag_salts(lines, ["path"], long_files).withColumn("split", F.col("_n_salt") > 1)
    dealt = deal_out(spread_side(tagged, "line_id"), column_total(sizes, "cnt"), "path", "_salt", rows_per_task=lines_per_task)
    counts = stage_table(count_tokens(dealt, _tokens, keep=["path", "split", "_salt"]), "searched_words")
    parts = counts.where("split")
    added = sum_by_key(deal_out(parts, parts.count(), "path", "word"), ["path", "word"], "cnt")
    return counts.where("not split").select("path", "word", "cnt").unionByName(stage_table(added, "words_of_long_files"))


def _best_in_part(k: int):
    """For one part of the paths: the ``k`` best of them for every search."""
    def best(paths: pd.DataFrame, searches: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(paths) and len(searches):
            paths = paths.sort_values("path_no", ignore_index=True)
            words, weights = np.concatenate(paths["words"]), np.concatenate(paths["weights"])
            holders = np.repeat(np.arange(len(paths)), paths["words"].map(len))
            order = np.argsort(words, kind="stable")
            words, weights, holders = words[order], weights[order], holders[order]
            known, starts = np.unique(words, return_index=True)
            held = {word: slice(*ends) for word, *ends in zip(known, starts, [*starts[1:], len(words)])}
            for search_no, asked in zip(searches["search_no"], searches["asked"]):
                scores = np.zeros(len(paths))
                for word in asked:
                    if at := held.get(word):
                        scores[holders[at]] += weights[at]
                least = np.partition(scores, -k)[-k] if len(scores) > k else 0.0
                # Scores that are equal once rounded are ranked by path, so all of them are compared.
                near = np.flatnonzero((scores > 0) & (scores >= least - 2e-6))
                rounded = np.round(scores[near], 6)
                top = np.argsort(-rounded, kind="stable")[:k]
                found.append((np.full(len(top), search_no), near[top], rounded[top]))
        numbers, at, scores = map(np.concatenate, zip(*found)) if found else ([], [], [])
        return pd.DataFrame({"search_no": numbers, "path_no": paths["path_no"].to_numpy()[at] if found else [], "score": scores})
    return best


def search(counts: DataFrame, searches: DataFrame, k: int = 10) -> DataFrame:
    """search, rank, path, score: the ``k`` paths that match each search best.

    ``counts`` has path, word and cnt and is read several times, so it should be
    a stored table.  ``searches`` has search and words.  A
    path's score adds up, for each distinct word of the search that it holds,
    how rare the word is among paths times how much of the path it makes up.
    Searches for the same words are answered once.  Paths are dealt into parts;
    each part scores its paths for every search and passes on the best ``k``
    only, so scores of common words, which most paths hold, are never shuffled.
    """
    lengths = counts.groupBy("path").agg(F.sum("cnt").alias("length"))
    paths, mean_length = lengths.agg(F.count(F.lit(1)), F.avg("length")).first()
    if not paths:
        return searches.select("search", F.lit(1).alias("rank"), F.lit("").alias("path"), F.lit(0.0).alias("score")).limit(0)
    number = F.monotonically_increasing_id()
    asked = stage_table(searches.select("search", F.array_sort(F.array_distinct("words")).alias("words")), "searches")
    wanted = stage_table(asked.select("words").distinct().withColumn("search_no", number), "wanted_words")
    # Numbers rise with the path, so they rank equal scores as paths do.
    numbered = stage_table(lengths.orderBy("path").withColumn("path_no", number), "numbered_paths")
    held = counts.join(wanted.select(F.explode("words").alias("word")).distinct(), "word", "left_semi")
    rarity = stage_table(held.groupBy("word").agg(F.count(F.lit(1)).alias("n")).select(
        "word", number.alias("word_no"), F.ln(1 + (paths - F.col("n") + 0.5) / (F.col("n") + 0.5)).alias("rarity")), "word_rarity")
    f = F.col("cnt").cast("double")
    norm = SATURATION * (1 - LENGTH_SHARE) + SATURATION * LENGTH_SHARE / mean_length * F.col("length")
    weighed = counts.join(rarity, "word").join(numbered, "path").select(
        "path_no", "word_no", (F.col("rarity") * (SATURATION + 1) * f / (f + norm)).alias("weight"))
    parts = -(-paths // PART_PATHS)
    by_path = weighed.groupBy("path_no").agg(F.collect_list(F.struct("word_no", "weight")).alias("held")).select(
        F.pmod(F.xxhash64("path_no"), F.lit(parts)).alias("part"), "path_no", F.col("held.word_no").alias("words"), F.col("held.weight").alias("weights"))
    word_numbers = wanted.select("search_no", F.explode("words").alias("word")).join(rarity, "word")
    everywhere = word_numbers.groupBy("search_no").agg(F.array_sort(F.collect_list("word_no")).alias("asked")).select(
        F.explode(F.sequence(F.lit(0).cast("long"), F.lit(parts - 1).cast("long"))).alias("part"), "search_no", "asked")
    scores = by_path.groupBy("part").cogroup(everywhere.groupBy("part")).applyInPandas(
        _best_in_part(k), "search_no long, path_no long, score double")
    best = top_k_per_group(scores, ["search_no"], [F.desc("score"), F.asc("path_no")], k)
    named = best.join(numbered.select("path_no", "path"), "path_no").join(wanted, "search_no")
    return asked.join(named, "words").select("search", F.col("rank").cast("int"), "path", "score")


def search_files(spark: SparkSession, base: str, collection: str = "subtitles") -> DataFrame:
    """The ten source files that match each short line of ``collection`` best."""
    sizes = stage_table(sum_by_key(corpus_lines(spark, base, ("path",)), "path"), "lines_of_files")
    counts = words_of_files(corpus_lines(spark, base, ("line", "path")), sizes)
    lines = corpus_lines(spark, base, ("line", "collection")).where(F.col("collection") == collection)
    searches = lines.select(F.col("line").alias("search"), _tokens(F.col("line")).alias("words")).distinct()
    return search(counts, searches.where(F.size("words").between(1, MOST_WORDS)))


# Reference SQL for DuckDB, over the tables registered as views.
SEARCH_FILES_SQL = r"""
WITH l AS (SELECT DISTINCT line_id, line, path, collection FROM doc_lines WHERE line IS NOT NULL),
t AS (SELECT path, lower(unnest(regexp_extract_all(line, '[^ ,.":\t\n]+'))) AS word FROM l),
c AS (SELECT path, word, count(*) AS f FROM t GROUP BY ALL),
len AS (SELECT path, sum(f) AS len FROM c GROUP BY path),
total AS (SELECT count(*) AS n, avg(len) AS mean FROM len),
w AS (SELECT word, path, ln(1 + (n - df + 0.5) / (df + 0.5)) * 2.2 * f / (f + 0.3 + 0.9 * len / mean) AS weight
      FROM (SELECT *, count(*) OVER (PARTITION BY word) AS df FROM c) JOIN len USING (path), total),
s AS (SELECT DISTINCT line AS search, regexp_extract_all(line, '[^ ,.":\t\n]+') AS words FROM l WHERE collection = 'subtitles'),
q AS (SELECT DISTINCT search, lower(unnest(words)) AS word FROM s WHERE len(words) BETWEEN 1 AND 3),
r AS (SELECT search, path, round(sum(weight), 6) AS score FROM q JOIN w USING (word) GROUP BY ALL),
o AS (SELECT search, CAST(row_number() OVER (PARTITION BY search ORDER BY score DESC, path) AS INTEGER) AS rank, path, score FROM r)
SELECT * FROM o WHERE rank <= 10
"""
