"""Spelling variants: words that differ in one inserted, deleted or replaced character.

Two words differ in a single edit exactly if their common prefix and common
suffix together reach the length of the longer word minus one.  Both lengths
are measured for many pairs at once: the words of a block are laid out as a
padded matrix of code points, once from the left and once from the right, and
every two blocks of a group are compared column by column.

Words meet in groups, so that few pairs are compared.  The edit leaves the
first half of the word or the last half unchanged, so each word goes to a group
of words with the same first half and to one with the same last half, for its
own length and for that of a word one character longer.  A group that is still
large is divided by the rest of its words in the same way; once a single
character is left to differ, its size is bounded by the alphabet.  A pair meets
in one group only.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallygraph.llm.row_groups import whole_groups
from tallygraph.session import stage_table

LEAST_LENGTH = 7
LEAST_COUNT = 2
#: A word is a variant of another that is at least this many times as frequent.
FORM_RATIO = 10
#: Groups with more words are divided further, as long as they can be.
GROUP_WORDS = 1000
#: Words of a block, and the most code points of its matrix.
BLOCK_WORDS = 128
BLOCK_POINTS = 1 << 22

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
GROUP = ["length", "head", "tail", "below", "same"]


def letter_runs(text: Column) -> Column:
    """Runs of the letters A-Z, a-z and U+00C0 to U+00FF, with A-Z lower-cased; none for null."""
    return F.regexp_extract_all(F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER), F.lit("[a-zÀ-ÿ]+"), 0)


def frequent_words(words: DataFrame, least_length: int = LEAST_LENGTH, least_count: int = LEAST_COUNT) -> DataFrame:
    """word, n: how often each word of the column ``word`` occurs; short, rare and null ones go."""
    counts = words.where(F.length("word") >= least_length).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    return counts.where(F.col("n") >= least_count)


def _matrix(words: list[str]) -> np.ndarray:
    """Code points of the words, one word a row, padded with zeros."""
    longest = max(map(len, words))
    return np.array(words, dtype=f"<U{longest}").view(np.uint32).reshape(len(words), longest)


def _shared(a: np.ndarray, b: np.ndarray, together: np.ndarray) -> np.ndarray:
    """Number of leading columns in which each row of ``a`` equals each row of ``b``, where ``together`` is set."""
    length, alike = np.zeros(together.shape, np.int32), together.copy()
    for k in range(min(a.shape[1], b.shape[1])):
        alike &= (a[:, k, None] == b[None, :, k]) & (a[:, k, None] != 0)
        if not alike.any():
            break
        length += alike
    return length


def single_edits(words: list[str], groups: np.ndarray, lengths: np.ndarray, below: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places of any two words of one group that differ in a single edit.

    Words are sorted by group.  ``lengths`` is the length that the longer word
    of a pair must have, and ``below`` exceeds the length of their common
    prefix; both are fixed in a group.
    """
    size = np.array([len(w) for w in words])
    step = int(max(1, min(BLOCK_WORDS, BLOCK_POINTS // size.max())))
    blocks = [slice(k, min(len(words), k + step)) for k in range(0, len(words), step)]
    forward = [_matrix(words[b]) for b in blocks]
    backward = [_matrix([w[::-1] for w in words[b]]) for b in blocks]
    for i, a in enumerate(blocks):
        for j in range(i, len(blocks)):
            b = blocks[j]
            if j > i and groups[b.start] != groups[a.stop - 1]:
                break
            together = (groups[a, None] == groups[None, b]) & (np.maximum(size[a, None], size[None, b]) == lengths[a, None])
            if i == j:
                together = np.triu(together, 1)
            prefix = _shared(forward[i], forward[j], together)
            suffix = _shared(backward[i], backward[j], together)
            one_edit = together & (prefix + suffix >= lengths[a, None] - 1) & (prefix < below[a, None])
            at_a, at_b = np.nonzero(one_edit)
            yield at_a + a.start, at_b + b.start


def _near_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for table in whole_groups(batches, GROUP):
        new = np.zeros(table.num_rows, bool)
        for key in GROUP:
            column = table[key].to_numpy()
            new[1:] |= column[1:] != column[:-1]
        word, n = table["word"].combine_chunks(), table["n"].combine_chunks()
        found = single_edits(word.to_pylist(), np.cumsum(new), table["length"].to_numpy(), table["below"].to_numpy())
        for a, b in found:
            one, other = pa.array(np.concatenate((a, b))), pa.array(np.concatenate((b, a)))
            yield pa.RecordBatch.from_arrays([word.take(one), word.take(other), n.take(other)], names=["word", "other", "other_n"])


def _word_groups(words: DataFrame, group_words: int) -> DataFrame:
    """Every word in groups of which none is large: the columns of ``GROUP``, word, n.

    ``same`` has the first ``head`` and the last ``tail`` characters, which
    the words of a group share; ``length`` is that of the longer word of a pair.
    """
    ready = None
    length = F.explode(F.array(F.length("word"), F.length("word") + 1))
    rows = words.select("word", "n", length.alias("length")).selectExpr("*", "0 as head", "0 as tail", "length as below")
    while True:
        half = F.floor((F.col("length") - F.col("head") - F.col("tail")) / 2).cast("int")
        first = F.struct((F.col("head") + half).alias("head"), F.col("tail"), F.col("below"))
        last = F.struct(F.col("head"), (F.col("tail") + half).alias("tail"), (F.col("head") + half).alias("below"))
        rows = rows.select("word", "n", "length", F.explode(F.array(first, last)).alias("part")).select("word", "n", "length", "part.*")
        same = F.concat(F.expr("left(word, head)"), F.expr("right(word, tail)"))
        rows = stage_table(rows.withColumn("same", same), "word_groups")
        divisible = (F.col("count") > group_words) & (F.col("length") - F.col("head") - F.col("tail") > 1)
        overfull = stage_table(rows.groupBy(*GROUP).count().where(divisible).drop("count"), "overfull_groups")
        small = rows.join(overfull, GROUP, "left_anti")
        ready = small if ready is None else ready.unionByName(small)
        if overfull.isEmpty():
            return ready
        rows = rows.join(overfull, GROUP, "left_semi")


def _roots(forms: DataFrame) -> DataFrame:
    """word, root: the last form that leads on from each word of ``forms`` (word, form)."""
    roots = stage_table(forms.select("word", F.col("form").alias("root")), "word_roots")
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if roots.join(further, "root", "left_semi").isEmpty():
            return roots
        roots = stage_table(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "word_roots")


def spelling_variants(words: DataFrame, group_words: int = GROUP_WORDS) -> DataFrame:
    """word, form, root, n, n_near, form_n for every word of ``words`` (word, n; each word once).

    ``n_near`` counts the words a single edit away.  ``form`` is the most
    frequent of them (of equals the smallest by code point) if it is at least
    ten times as frequent as the word, otherwise null; ``form_n`` is its count.
    ``root`` is where forms lead from the word in the end, itself without one.
    Null words and those with U+0000 are not allowed; other columns are ignored.
    """
    words = stage_table(words.select("word", F.col("n").cast("long").alias("n")), "words")
    groups = _word_groups(words, group_words).repartition(*GROUP).sortWithinPartitions(*GROUP)
    near = groups.select(*GROUP, "word", "n").mapInArrow(_near_words, "word string, other string, other_n long")
    best = F.min(F.struct((-F.col("other_n")).alias("less"), F.col("other").alias("form")))
    best = near.groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), best.alias("best"))
    found = words.join(best, "word", "left")
    has_form = -F.col("best.less") >= FORM_RATIO * F.col("n")
    found = stage_table(
        found.select("word", F.when(has_form, F.col("best.form")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
                     F.when(has_form, -F.col("best.less")).alias("form_n")),
        "word_forms",
    )
    roots = _roots(found.where("form is not null"))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
