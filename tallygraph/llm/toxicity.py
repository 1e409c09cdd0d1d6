"""Toxicity scores from a weighted finite-state grammar over clauses.

An automaton finds the cues of a text: insults, which are learned from
labelled documents as words or beginnings of words, and threats.  A clause
that holds a cue is tagged word by word.  Its tags pass through one transducer,
composed of three: they turn an insult or threat into a denied one after a
negation, into a quoted one in reported speech, and into an aimed one when the
clause addresses the reader.  Every cue carries its own weight through, and each
kind of match has a learned one, so what counts is how a clause uses a word, not
the word alone.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallygraph.llm.row_choice import fold
from tallygraph.llm.word_hashes import shingle_sets
from tallygraph.session import stage_table, table_path

#: The classifier is fitted on at most this many labelled documents.
TRAINING_ROWS = 20_000
#: A cue stands in at least this many toxic documents, which are at least this share of all documents that have it,
#: and its likelihood ratio statistic is at least the last number.
LEAST_DOCUMENTS, LEAST_TOXIC_SHARE, LEAST_RATIO = 3, 0.8, 18.0
STEM_LENGTHS = (4, 5, 6, 7, 8)
THREAT_WEIGHT = 3.0
REACH_OF_NEGATION = 3

# Words that set the tone of a clause, in English, German, French and Spanish.
NEGATIONS = frozenset("not never no don't doesn't isn't aren't nicht kein keine nie pas jamais nunca jamás".split())
REPORTING = frozenset("said says wrote called quoted sagte schrieb nannte dit écrit appelé dijo escribió llamó".split())
TARGETS = frozenset("you your you're du dich dein ihr euch tu toi vous ton tú usted ustedes".split())
THREATS = frozenset("kill hurt destroy strangle töten umbringen verletzen tuer frapper détruire matar golpear destruir".split())

CLAUSE_ENDS = ".!?;\n"
QUOTATION_MARKS = '"“”«»„'
_CLAUSE_END = re.compile(f"[{CLAUSE_ENDS}]")
_WORDS = re.compile(rf"[^\W\d_]+(?:['’][^\W\d_]+)*|[{QUOTATION_MARKS}]")
KINDS = ("insult", "threat", "aimed", "denied", "quoted")
#: Weights of the kinds before any label is seen; the fit moves away from them as far as the labels ask for.
_PRIOR = np.array([1.0, 1.0, 1.3, 0.4, 0.4])
_PRIOR_STRENGTH = 0.5

#: Odd factors that permute the shingle hashes.
_MINIMA = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], dtype=np.uint64)

CUES = ("insult", "threat")
#: What the transducers read.  A clause begins with one of the first four, which say whether it lies within quotation
#: marks and whether it addresses the reader.
TAGS = ("clause", "clause to you", "quoted clause", "quoted clause to you", *CUES, "negation", "reporting", "mark", "other", "denied", "quoted")

State = object
#: The next state and the tag written, for each state and tag read.
Transducer = dict[tuple[State, str], tuple[State, str]]


def transducer(start: State, step: Callable[[State, str], tuple[State, str]]) -> Transducer:
    """The table of ``step`` over all states that can be reached from ``start``."""
    table: Transducer = {}
    waiting = [start]
    while waiting:
        state = waiting.pop()
        if (state, TAGS[0]) not in table:
            table |= {(state, tag): step(state, tag) for tag in TAGS}
            waiting += [table[state, tag][0] for tag in TAGS]
    return table


def composed(first: Transducer, second: Transducer, start: tuple[State, State]) -> Transducer:
    """The transducer that gives what ``first`` writes to ``second``."""

    def step(state: tuple[State, State], tag: str) -> tuple[tuple[State, State], str]:
        left, between = first[state[0], tag]
        right, written = second[state[1], between]
        return (left, right), written

    return transducer(start, step)


def _deny(reach: int, tag: str) -> tuple[int, str]:
    """Cues within reach of a negation are denied."""
    left = 0 if tag in TAGS[:4] else REACH_OF_NEGATION if tag == "negation" else max(0, reach - 1)
    return left, "denied" if reach and tag in CUES else tag


def _quote(state: tuple[bool, bool], tag: str) -> tuple[tuple[bool, bool], str]:
    """Cues between quotation marks, or after a verb of speech in their clause, are quoted."""
    inside, reported = state
    if tag in TAGS[:4]:
        return (tag.startswith("quoted"), False), tag
    return (inside ^ (tag == "mark"), reported or tag == "reporting"), "quoted" if (inside or reported) and tag in CUES else tag


def _aim(to_you: bool, tag: str) -> tuple[bool, str]:
    """Cues in a clause that addresses the reader are aimed."""
    if tag in TAGS[:4]:
        return tag.endswith("to you"), tag
    return to_you, "aimed" if to_you and tag in CUES else tag


_QUOTED_DENIALS = composed(transducer(0, _deny), transducer((False, False), _quote), (0, (False, False)))
START = ((0, (False, False)), False)
CLAUSE_GRAMMAR = composed(_QUOTED_DENIALS, transducer(False, _aim), START)


class Grammar:
    """Finds cues in texts and weighs the clauses that hold them.

    ``cues`` maps a word, or the beginning of one when it ends in ``*``, to
    its weight.
    """

    def __init__(self, cues: dict[str, float]) -> None:
        self.cues = cues
        self.automaton = ahocorasick.Automaton()
        for cue in {c.rstrip("*") for c in cues} | THREATS:
            self.automaton.add_word(cue, len(cue))
        self.automaton.make_automaton()

    def _tag(self, word: str) -> tuple[str, float]:
        weights = [self.cues.get(word, 0.0), *(self.cues.get(word[:n] + "*", 0.0) for n in STEM_LENGTHS if len(word) >= n)]
        if max(weights) > 0:
            return "insult", max(weights)
        for kind, known in (("threat", THREATS), ("negation", NEGATIONS), ("reporting", REPORTING), ("target", TARGETS)):
            if word in known:
                return kind, THREAT_WEIGHT
        return ("mark" if not word[0].isalpha() else "other"), 0.0

    def matches(self, text: str | None) -> np.ndarray:
        """The summed weight of each kind of match, on a logarithmic scale."""
        found = np.zeros(len(KINDS))
        text = (text or "").lower()
        done, inside = 0, False
        for last, length in self.automaton.iter(text):
            first = last - length + 1
            if first < done or (first and text[first - 1].isalpha()):
                continue
            begin = max(done, *(text.rfind(mark, done, first) + 1 for mark in CLAUSE_ENDS))
            # A quotation goes on over the ends of clauses, but not of lines.
            line = text.rfind("\n", done, begin) + 1
            inside = (inside and not line) ^ (sum(text.count(mark, max(line, done), begin) for mark in QUOTATION_MARKS) % 2 == 1)
            end = _CLAUSE_END.search(text, last)
            done = end.end() if end else len(text)
            words = [self._tag(w) for w in _WORDS.findall(text, begin, done)]
            to_you = any(tag == "target" for tag, _ in words)
            state, _ = CLAUSE_GRAMMAR[START, TAGS[2 * inside + to_you]]
            for tag, weight in words:
                state, match = CLAUSE_GRAMMAR[state, "other" if tag == "target" else tag]
                if match in KINDS:
                    found[KINDS.index(match)] += weight
                inside ^= tag == "mark"
            inside &= not text.endswith("\n", begin, done)
        return np.log1p(found)


@dataclass(frozen=True)
class ToxicityModel:
    cues: dict[str, float]
    weights: np.ndarray
    threshold: float

    def scorer(self) -> Callable[[pd.Series], pd.Series]:
        grammar = Grammar(self.cues)

        def score(texts: pd.Series) -> pd.Series:
            found = np.array([grammar.matches(t) for t in texts]).reshape(-1, len(KINDS))
            return pd.Series(1.0 / (1.0 + np.exp(self.threshold - found @ self.weights)))

        return score


def _stems(text: Column) -> Column:
    """The distinct words of a text, and the beginnings of its words marked with ``*``."""
    words = F.array_distinct(F.regexp_extract_all(F.lower(text), F.lit(r"(\p{L}+)")))

    def starts(n: int) -> Column:
        return F.transform(F.filter(words, lambda w: F.length(w) >= n), lambda w: F.concat(F.substring(w, 1, n), F.lit("*")))

    return F.array_distinct(F.concat(F.filter(words, lambda w: F.length(w) >= STEM_LENGTHS[0]), *map(starts, STEM_LENGTHS)))


def _without_copies(docs: DataFrame) -> DataFrame:
    """One document for each of three shingle minima in turn.

    Copies and near copies share minima.  Counted one by one, the copies of a
    toxic document would make cues of its harmless words.
    """

    def with_minima(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            low = [[int((s * k).min().view(np.int64)) if len(s) else 0 for k in _MINIMA] for s in shingle_sets(batch.column("text"))]
            columns = [pa.array([row[k] for row in low], pa.int64()) for k in range(len(_MINIMA))]
            yield pa.RecordBatch.from_arrays([*batch.columns, *columns], names=[*batch.schema.names, "low_0", "low_1", "low_2"])

    docs = docs.select("text", F.col("toxic").cast("int").alias("toxic"))
    found = docs.mapInArrow(with_minima, "text string, toxic int, low_0 long, low_1 long, low_2 long")
    for k in range(len(_MINIMA)):
        found = found.dropDuplicates([f"low_{k}", "toxic"])
    return found.select("text", "toxic")


def _log_odds(toxic: pd.Series, clean: pd.Series, n_toxic: int, n_clean: int) -> pd.Series:
    ratio = np.log((toxic + 0.5) / (n_toxic + 1.0)) - np.log((clean + 0.5) / (n_clean + 1.0))
    return (ratio * toxic / (toxic + 1.0)).clip(lower=0.0)


def _fit_weights(found: np.ndarray, toxic: np.ndarray) -> tuple[np.ndarray, float]:
    """Logistic regression by Newton's method, held near the prior weights."""
    x = np.column_stack((found, -np.ones(len(found))))
    prior, strength = np.append(_PRIOR, 2.0), np.append(np.full(len(KINDS), _PRIOR_STRENGTH), 0.01)
    w = prior.copy()
    for _ in range(50):
        p = 1.0 / (1.0 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve(x.T @ (x * (p * (1 - p))[:, None]) + np.diag(strength), x.T @ (toxic - p) - strength * (w - prior))
        w = w + np.clip(step, -2, 2)
        if np.abs(step).max() < 1e-6:
            break
    return w[:-1], float(w[-1])


def learn_toxicity(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> ToxicityModel:
    """Fit the grammar to ``labels`` (doc_id, toxic) on at most ``rows`` of the labelled ``docs`` (doc_id, text).

    A cue's weight is its log odds in toxic documents.  While the kinds of
    matches are weighed, every document is scored with cues that don't count
    that document itself, so chance cues of one text earn no trust.
    """
    chosen = (
        labels.where("toxic is not null and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    )
    # Broadcast: at most ``rows`` pairs of numbers.
    labelled = docs.select("doc_id", "text").join(F.broadcast(stage_table(chosen, "toxicity_labels")), "doc_id")
    sample = stage_table(_without_copies(labelled), "toxicity_sample")
    size = {r.toxic: r.n for r in sample.groupBy("toxic").agg(F.count(F.lit(1)).alias("n")).collect()}
    n_toxic, n_clean = size.get(1, 0), size.get(0, 0)
    share = max(n_toxic, 1) / max(n_toxic + n_clean, 1)
    expected = (F.col("in_toxic") + F.col("in_clean")) * share
    ratio = 2 * (
        F.col("in_toxic") * F.log(F.col("in_toxic") / expected)
        + F.when(F.col("in_clean") > 0, F.col("in_clean") * F.log(F.col("in_clean") * share / expected / max(1 - share, 1e-9))).otherwise(0.0)
    )
    counted = (
        sample.select("toxic", F.explode(_stems(F.col("text"))).alias("cue"))
        .groupBy("cue").agg(F.sum("toxic").alias("in_toxic"), F.sum(1 - F.col("toxic")).alias("in_clean"))
        .where((F.col("in_toxic") >= LEAST_DOCUMENTS) & (F.col("in_toxic") >= LEAST_TOXIC_SHARE * (F.col("in_toxic") + F.col("in_clean"))) & (ratio >= LEAST_RATIO))
    ).toPandas()
    toxic, clean = counted["in_toxic"].astype(float), counted["in_clean"].astype(float)

    def weighted(a: pd.Series, c: pd.Series, n_a: int, n_c: int) -> dict[str, float]:
        return dict(zip(counted["cue"], _log_odds(a, c, n_a, n_c)))

    without_one = {1: weighted(toxic - 1, clean, n_toxic - 1, n_clean), 0: weighted(toxic, (clean - 1).clip(lower=0), n_toxic, n_clean - 1)}

    def match(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        grammars = {label: Grammar(cues) for label, cues in without_one.items()}
        for batch in batches:
            found = [grammars[int(y > 0)].matches(t) for t, y in zip(batch["text"], batch["toxic"])]
            yield pd.DataFrame({"toxic": batch["toxic"], "found": found})

    seen = sample.select("text", "toxic").mapInPandas(match, "toxic int, found array<double>").toPandas()
    found = np.array(seen["found"].tolist()).reshape(-1, len(KINDS))
    weights, threshold = _fit_weights(found, seen["toxic"].to_numpy(dtype=float))
    return ToxicityModel(weighted(toxic, clean, n_toxic, n_clean), weights, threshold)


def toxicity_score(text: Column, model: ToxicityModel) -> Column:
    """0 to 1, higher for texts likelier to be toxic.  Null and empty texts have no match and score lowest."""

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        scorer = model.scorer()
        for texts in batches:
            yield scorer(texts)

    return score(text)


def document_toxicity(spark: SparkSession, base: str) -> DataFrame:
    """doc_id, held_out, score, predicted for all ``documents``; a fifth of the labels is held out of the fit."""
    docs = spark.read.parquet(table_path(base, "documents"))
    labels = spark.read.parquet(table_path(base, "labels"))
    model = learn_toxicity(docs, labels.where(fold("doc_id", 5) != 0))
    scored = docs.select("doc_id", (fold("doc_id", 5) == 0).alias("held_out"), toxicity_score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def drop_toxic_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without those likelier toxic than not, by a grammar fitted to ``labels``.

    Every row is judged by its own text, whether its id is missing or repeated.
    Null and empty texts stay.
    """
    return docs.where(toxicity_score(F.col("text"), learn_toxicity(docs, labels)) < 0.5)
