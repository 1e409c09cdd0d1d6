"""Language identification of code-switched text by a linear-chain conditional random field.

Every word has a label.  Its own evidence comes from its beginning and end, the
byte trigrams within it and the word as a whole (the lexicon); learned
transitions say how readily a text changes its language from one word to the
next.  Forward-backward gives each word's probability of each language, and a
text has the language with the largest share.

Features are hashed into one weight table, so no dictionary is sent to the
tasks, and all texts of a batch take each step of the chain together.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallygraph.llm.row_choice import fold
from tallygraph.llm.word_hashes import runs, span_hashes, utf8_parts, word_spans
from tallygraph.session import stage_table, table_path

#: The model is fitted on at most this many labelled documents.
TRAINING_ROWS = 800
FEATURES = 1 << 17
#: Words that take the steps of the chain together.
BATCH_WORDS = 1_500_000
UNKNOWN = "und"
SEED = 5

_ENDS = (2, 3, 4)
_IS_LETTER = np.zeros(256, dtype=bool)
_IS_LETTER[[*range(ord("a"), ord("z") + 1), *range(ord("A"), ord("Z") + 1), *range(0x80, 0x100)]] = True


def word_features(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """For runs of texts: the first word of each text, the word features, all trigrams, and where each word's begin.

    Features are rows of the weight table; row ``FEATURES`` stands for none.
    Words without a letter have none.
    """
    all_raw, all_at = utf8_parts(texts)
    for first, last in runs(all_at):
        at = all_at[first : last + 1] - all_at[first]
        raw = all_raw[all_at[first] : all_at[last]]
        letter = _IS_LETTER[raw]
        # Punctuation and digits end a word here, like white space.
        plain = np.where(letter, raw, np.uint8(0x20))
        starts, ends, words_at = word_spans(plain, at)
        lengths = ends - starts
        columns = [span_hashes(plain, starts, ends, fold_case=True)]
        kinds = [np.ones(len(starts), dtype=bool)]
        for n in _ENDS:
            long = lengths >= n
            columns += [span_hashes(plain, starts, np.where(long, starts + n, ends), True) + np.uint64(n)]
            columns += [span_hashes(plain, np.where(long, ends - n, starts), ends, True) + np.uint64(16 * n)]
            kinds += [long, long]
        hashed = (np.column_stack(columns) >> np.uint64(40)) % np.uint64(FEATURES) if len(starts) else np.zeros((0, len(columns)))
        features = np.where(np.column_stack(kinds), hashed, FEATURES).astype(np.int64)
        codes = (plain | np.where(plain < 0x80, 0x20, 0).astype(np.uint8)).astype(np.uint32)
        trigrams = np.full(len(raw), FEATURES, dtype=np.int64)
        if len(raw) > 2:
            joined = (codes[:-2] << 16 | codes[1:-1] << 8 | codes[2:]) * np.uint32(2654435761)
            trigrams[:-2] = np.where(letter[:-2] & letter[1:-1] & letter[2:], joined >> np.uint32(15), FEATURES)
        yield words_at, features, trigrams, starts


def _evidence(weights: np.ndarray, features: np.ndarray, trigrams: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The summed weights of every word for each label."""
    if not len(starts):
        return np.zeros((0, weights.shape[1]), dtype=np.float32)
    return weights[features].sum(axis=1) + np.add.reduceat(weights[trigrams], starts, axis=0)


def forward_backward(evidence: np.ndarray, at: np.ndarray, moves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The probability of each label for every word, and how often each label follows each other one.

    Text ``i`` has the words ``at[i]:at[i + 1]``.  The texts go through the
    chain together, the longest first, so those that still have words at a
    step are the first ones.
    """
    own = np.exp(evidence - evidence.max(axis=1, keepdims=True)) if len(evidence) else evidence
    lengths = np.diff(at)
    order = np.argsort(-lengths, kind="stable")
    first, lengths = at[:-1][order], lengths[order]
    longest = int(lengths[0]) if len(lengths) else 0
    active = np.searchsorted(-lengths, -np.arange(longest), side="left")
    step, back = np.exp(moves).astype(own.dtype), np.exp(moves.T).astype(own.dtype)
    ahead = np.empty_like(own)
    state = np.ones((len(first), own.shape[1]), dtype=own.dtype)
    for t in range(longest):
        rows = first[: active[t]] + t
        state = (state[: active[t]] @ step if t else state[: active[t]]) * own[rows]
        state /= state.sum(axis=1, keepdims=True)
        ahead[rows] = state
    found, pairs = np.empty_like(own), np.zeros_like(step)
    behind = np.ones((len(first), own.shape[1]), dtype=own.dtype)
    for t in range(longest - 1, -1, -1):
        rows, going_on = first[: active[t]] + t, active[t + 1] if t + 1 < longest else 0
        if going_on:
            later = behind[:going_on] * own[rows[:going_on] + 1]
            joint = ahead[rows[:going_on]].T @ (later / np.einsum("ik,kl,il->i", ahead[rows[:going_on]], step, later)[:, None])
            pairs += joint * step
            behind[:going_on] = later @ back
            behind[:going_on] /= behind[:going_on].sum(axis=1, keepdims=True)
        both = ahead[rows] * behind[: active[t]]
        found[rows] = both / both.sum(axis=1, keepdims=True)
    return found, pairs


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    weights: np.ndarray
    moves: np.ndarray

    def shares(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """The share of each language among the words of every text; zeros for a text without letters."""
        held: list[np.ndarray] = []
        at = [0]

        def finish() -> Iterator[np.ndarray]:
            found, _ = forward_backward(np.concatenate(held), np.array(at), self.moves)
            sums = np.concatenate((np.zeros((1, found.shape[1])), np.cumsum(found, axis=0, dtype=np.float64)))
            words = np.maximum(np.diff(at), 1)[:, None]
            yield from (sums[at[1:]] - sums[at[:-1]]) / words

        for words_at, *features in word_features(texts):
            held.append(_evidence(self.weights, *features))
            at.extend((words_at[1:] + at[-1]).tolist())
            if at[-1] > BATCH_WORDS:
                yield from finish()
                held, at = [], [0]
        if held:
            yield from finish()


def _switched(labels: np.ndarray, random: np.random.Generator, piece: int = 8, pieces: int = 8) -> np.ndarray:
    """An order of the words that makes sequences of pieces, a tenth of which come from other texts."""
    order = np.arange(len(labels) // (piece * pieces) * piece * pieces).reshape(-1, piece)
    moved = np.flatnonzero(random.random(len(order)) < 0.1)
    order[moved] = order[random.permutation(moved)]
    return order.ravel()


def learn_languages(docs: DataFrame, rows: int = TRAINING_ROWS, rounds: int = 30) -> LanguageModel:
    """Fit the field to at most ``rows`` of ``docs`` (doc_id, text, lang).

    Every word bears its document's language.  Some pieces of the training
    sequences come from other documents, so the transitions are learned from
    text that does switch.
    """
    known = docs.where("lang is not null and text is not null").select("doc_id", "lang").orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    chosen = stage_table(known.dropDuplicates(["doc_id"]), "language_labels")
    # Broadcast: at most ``rows`` ids.
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "lang").toPandas()
    languages = sorted(sample["lang"].unique()) or [UNKNOWN]
    label = sample["lang"].map({x: k for k, x in enumerate(languages)}).to_numpy()
    features, grams, gram_words, labels, done, words = [], [], [], [], 0, 0
    for words_at, own, trigrams, starts in word_features(pa.array(sample["text"], pa.string())):
        labels.append(np.repeat(label[done : done + len(words_at) - 1], np.diff(words_at)))
        used = np.flatnonzero(trigrams < FEATURES)
        features.append(own)
        grams.append(trigrams[used])
        gram_words.append(np.searchsorted(starts, used, side="right") - 1 + words)
        done, words = done + len(words_at) - 1, words + len(starts)
    n = len(languages)
    weights, moves = np.zeros((FEATURES + 1, n), dtype=np.float32), np.zeros((n, n), dtype=np.float32)
    if not words or n == 1:
        return LanguageModel(languages, weights, moves)
    random = np.random.default_rng(SEED)
    truth, own = np.concatenate(labels), np.concatenate(features)
    gram, gram_word = np.concatenate(grams), np.concatenate(gram_words)
    order = _switched(truth, random) if words >= 64 else np.arange(words)
    at = np.arange(0, len(order) + 1, 64) if words >= 64 else np.array([0, words])
    wanted = np.eye(n, dtype=np.float32)[truth]
    inner = np.ones(len(order), dtype=bool)
    inner[at[:-1]] = False
    followed = np.zeros((n, n))
    np.add.at(followed, (truth[order][:-1][inner[1:]], truth[order][1:][inner[1:]]), 1)
    seen, seen_moves = np.full_like(weights, 1e-6), np.full_like(moves, 1e-6)
    for _ in range(rounds):
        evidence = weights[own].sum(axis=1)
        for k in range(n):
            evidence[:, k] += np.bincount(gram_word, weights[gram, k], words)
        found, pairs = forward_backward(evidence[order], at, moves)
        error = np.zeros_like(wanted)
        error[order] = wanted[order] - found
        slope = np.empty_like(weights)
        for k in range(n):
            slope[:, k] = np.bincount(own.ravel(), np.repeat(error[:, k], own.shape[1]), FEATURES + 1)
            slope[:, k] += np.bincount(gram, error[gram_word, k], FEATURES + 1)
        slope = slope / words - 1e-7 * weights
        slope[FEATURES] = 0
        seen += slope**2
        weights += 0.3 * slope / np.sqrt(seen)
        slope_moves = (followed - pairs) / words
        seen_moves += slope_moves**2
        moves += (0.3 * slope_moves / np.sqrt(seen_moves)).astype(np.float32)
    return LanguageModel(languages, weights, moves)


def predicted_language(text: Column, model: LanguageModel) -> Column:
    """lang and score of every text: its main language and that language's share of the words.

    Null texts and texts without a letter are ``und`` with score 0.
    """

    @F.pandas_udf("lang string, score double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            shares = np.array(list(model.shares(pa.array(texts, pa.string())))).reshape(-1, len(model.languages))
            score = shares.max(axis=1)
            names = np.array(model.languages, dtype=object)[shares.argmax(axis=1)]
            yield pd.DataFrame({"lang": np.where(score > 0, names, UNKNOWN), "score": np.clip(score, 0, 1)})

    return F.when(text.rlike(r"\p{L}"), predict(text)).otherwise(F.struct(F.lit(UNKNOWN).alias("lang"), F.lit(0.0).alias("score")))


def document_languages(spark: SparkSession, base: str) -> DataFrame:
    """doc_id, held_out, lang_pred and score for all ``documents``; a quarter of them is held out of the fit."""
    docs = spark.read.parquet(table_path(base, "documents"))
    held_out = fold("doc_id", 4) == 2
    model = learn_languages(docs.where(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), predicted_language(F.col("text"), model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))
