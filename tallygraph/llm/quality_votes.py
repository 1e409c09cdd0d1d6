"""Quality filtering by weak supervision.

Simple rules look at a text and vote for it, against it or not at all.  None is
trusted as such: expectation-maximisation estimates from all documents how
often each rule votes which way on good and on bad texts, and a document stays
if it is probably good given all its votes.  The estimate needs only how often
each combination of votes occurs, a table whose size depends on the number of
rules and not on the corpus.
"""

from __future__ import annotations

from itertools import product

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallygraph.session import stage_table, table_path

_SPACE = r" \t\n\x0B\f\r"
LEAST_WORDS = 50
MOST_REPEATED_PERCENT = 50
MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def _bind(value: Column, body) -> Column:
    """``body`` of a value that is computed once, however often the body names it."""
    return F.transform(F.array(value), body)[0]


def _covered(repeated: Column) -> Column:
    """Words covered by windows of three that begin at the sorted positions ``repeated``."""
    steps = F.transform(repeated, lambda p, i: F.least(F.lit(3), F.coalesce(F.get(repeated, i + 1) - p, F.lit(3))))
    return F.aggregate(steps, F.lit(0), lambda a, b: a + b)


def repeated_words(words: Column) -> Column:
    """Words in runs of three that occur at least twice in the text, the first time included."""

    def count(hashes: Column) -> Column:
        ordered = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def twins(s: Column) -> Column:
            same = lambda x, k: F.coalesce(F.get(s, k)["h"] == x["h"], F.lit(False))
            return F.sort_array(F.transform(F.filter(s, lambda x, i: same(x, i - 1) | same(x, i + 1)), lambda x: x["i"]))

        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), F.lit(0)).otherwise(
            _bind(_bind(ordered, twins), _covered)
        )

    windows = lambda w: F.transform(
        F.sequence(F.lit(0), F.size(w) - 3), lambda i: F.xxhash64(F.get(w, i), F.get(w, i + 1), F.get(w, i + 2))
    )
    return _bind(words, lambda w: F.when(F.size(w) > 3, _bind(windows(w), count)).otherwise(F.lit(0)))


def measured(docs: DataFrame) -> DataFrame:
    """doc_id, n_lines and the measures that the rules use, one row per document."""
    text = F.coalesce("text", F.lit(""))
    words = F.filter(F.split(text, f"[{_SPACE}]+"), lambda w: w != "")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(f"[^{_SPACE}]"))
    return docs.select(
        "doc_id",
        F.regexp_count(text, F.lit(f"[^{_SPACE}]++")).cast("long").alias("n_words"),
        (F.length(text) - F.regexp_count(text, F.lit(f"[{_SPACE}]"))).cast("long").alias("word_chars"),
        F.regexp_count(text, F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"),
        _bind(lines, lambda x: F.struct(F.size(x).cast("long").alias("n"), (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("dup"))).alias("lines"),
        repeated_words(words).cast("long").alias("n_repeat_words"),
    ).select("doc_id", "n_words", "word_chars", "n_symbols", F.col("lines.dup").alias("n_dup_lines"), "n_repeat_words", F.col("lines.n").alias("n_lines"))


def votes() -> list[Column]:
    """Each rule's vote on a measured document: 1 for it, -1 against it, 0 for neither."""

    def vote(good: Column, bad: Column) -> Column:
        return F.when(bad, -1).when(good, 1).otherwise(0)

    words, word_length = F.col("n_words"), F.col("word_chars") / F.greatest("n_words", F.lit(1))
    repeated, same_lines = F.col("n_repeat_words") / F.greatest("n_words", F.lit(1)), F.col("n_dup_lines") / F.greatest("n_lines", F.lit(1))
    symbols = F.col("n_symbols") / F.greatest("n_words", F.lit(1))
    return [
        vote(words >= 100, words < LEAST_WORDS),
        vote(word_length.between(3.5, 9), ~word_length.between(3, 12)),
        vote(repeated <= 0.1, repeated > 0.3),
        vote(same_lines == 0, same_lines > 0.3),
        vote(symbols <= 0.01, symbols > 0.1),
    ]


def estimate_accuracies(patterns: np.ndarray, counts: np.ndarray, tolerance: float = 1e-9) -> tuple[float, np.ndarray]:
    """The share of good documents, and how often each rule votes -1, 0 and 1 on bad and on good ones.

    ``patterns`` has a row for each combination of votes that occurs and
    ``counts`` its number of documents.  The search starts from rules that are
    mostly right, which decides which of the two classes is the good one.
    """
    share, rules = 0.8, patterns.shape[1]
    table = np.tile([[0.6, 0.3, 0.1], [0.05, 0.25, 0.7]], (rules, 1, 1))
    chosen = np.stack([patterns == v for v in (-1, 0, 1)], axis=2).astype(float)
    before = -np.inf
    while True:
        log = np.einsum("prv,rcv->pc", chosen, np.log(table)) + np.log([1 - share, share])
        total = np.logaddexp(log[:, 0], log[:, 1])
        good = np.exp(log[:, 1] - total)
        likelihood = float(counts @ total) / max(counts.sum(), 1)
        if likelihood - before < tolerance:
            return share, table
        before = likelihood
        weight = np.stack((counts * (1 - good), counts * good), axis=1)
        share = float((weight[:, 1].sum() + 1) / (counts.sum() + 2))
        seen = np.einsum("pc,prv->rcv", weight, chosen) + 1.0
        table = seen / seen.sum(axis=2, keepdims=True)


def quality_verdicts(docs: DataFrame) -> DataFrame:
    """doc_id, the measures, base_failed, p_good and kept, one row per document (doc_id, text).

    Texts under 50 words, or with more than half of their words in repeated
    runs, fail outright.  The others are kept if they are probably good.  Null
    texts have no words and fail.  Repeated rows are treated one by one.
    """
    rules = votes()
    names = [f"vote_{k}" for k in range(len(rules))]
    voted = stage_table(measured(docs).withColumns(dict(zip(names, rules))), "quality_votes")
    combined = voted.groupBy(*names).agg(F.count(F.lit(1)).alias("n")).toPandas()
    share, table = estimate_accuracies(combined[names].to_numpy().reshape(-1, len(names)), combined["n"].to_numpy(dtype=float))
    odds = np.log(table[:, 1] / table[:, 0])
    evidence = F.lit(float(np.log(share / (1 - share))))
    for (rule, name), v in product(enumerate(names), (-1, 0, 1)):
        evidence = evidence + F.when(F.col(name) == v, float(odds[rule, v + 1])).otherwise(0.0)
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"))
    p_good = 1 / (1 + F.exp(-evidence))
    return voted.select("doc_id", *MEASURES, failed.alias("base_failed"), (~failed & (p_good >= 0.5)).alias("kept"), p_good.alias("p_good"))


def document_quality(spark: SparkSession, base: str) -> DataFrame:
    """Quality verdicts on the ``documents`` table."""
    return quality_verdicts(spark.read.parquet(table_path(base, "documents")))
