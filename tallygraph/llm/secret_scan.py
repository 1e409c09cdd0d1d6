"""Finding secrets in texts with a trigram index.

From the regular expression of each rule a Boolean query over trigrams is
derived: which runs of three characters a match can't do without.  The index
has a posting for every document and trigram that some rule asks for.  Only
documents whose postings satisfy a rule's query are searched with its
expression; a rule without mandatory trigrams searches all texts.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from itertools import product
from re import _parser as syntax

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallygraph.session import stage_table, table_path


@dataclass(frozen=True)
class Rule:
    """A kind of secret: matches of ``pattern`` count if ``group`` has at least ``least`` characters."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1


#: The kinds whose number and places are reported apart.
BASE_RULES = (
    Rule("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 18),
    Rule("hex", r"[0-9a-f]{16,}"),
)
MORE_RULES = (
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("hosting_token", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("chat_token", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("signed_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}"),
)
RULES = BASE_RULES + MORE_RULES
#: Alternatives of a literal that are followed up before the derivation settles for what it has.
MOST_LITERALS = 64

#: A query is met if every clause is; a clause is met if all trigrams of one of its sets occur.
Query = list[list[frozenset[str]]]


def _literals(parsed) -> list[list[str]]:
    """The runs of literal text in a parsed expression, in order, each as the list of its possible spellings.

    A single run means that the expression matches these spellings and nothing else.
    """
    runs, now = [], [""]
    for kind, detail in parsed:
        spelled = None
        if kind is syntax.LITERAL:
            spelled = [chr(detail)]
        elif kind is syntax.SUBPATTERN:
            inner = _literals(detail[-1])
            spelled = inner[0] if len(inner) == 1 else None
            if spelled is None:
                runs += [now, *inner[:-1]]
                now = inner[-1]
                continue
        elif kind is syntax.BRANCH:
            options = [_literals(option) for option in detail[1]]
            if all(len(option) == 1 for option in options):
                spelled = [s for option in options for s in option[0]]
            else:
                # Of every alternative the run that asks for most; one of them has to be met.
                runs.append([s for option in options for s in max(option, key=lambda run: min(map(len, run)))])
        elif kind in (syntax.MAX_REPEAT, syntax.MIN_REPEAT, syntax.POSSESSIVE_REPEAT):
            inner = _literals(detail[-1])
            if detail[:2] == (0, 1) and len(inner) == 1:
                spelled = ["", *inner[0]]
            elif detail[0]:
                runs += inner
        if spelled is not None and len(now) * len(spelled) <= MOST_LITERALS:
            now = [a + b for a, b in product(now, spelled)]
        else:
            runs.append(now)
            now = [""] if spelled is None or len(spelled) > MOST_LITERALS else spelled
    return [*runs, now]


def trigram_query(pattern: str) -> Query:
    """The trigrams, in lower case, that every match of ``pattern`` must have.

    It is empty if there are none, and also for expressions that Python's
    parser doesn't know; their rules search every text.
    """
    try:
        runs = _literals(syntax.parse(pattern))
    except re.error:
        return []
    query = []
    for spellings in runs:
        sets = [frozenset(s.lower()[k : k + 3] for k in range(len(s) - 2)) for s in spellings]
        if all(sets):
            query.append(list(dict.fromkeys(sets)))
    return query


def _met(query: Query, has) -> Column:
    met = F.lit(True)
    for clause in query:
        any_set = F.lit(False)
        for trigrams in clause:
            all_of = F.lit(True)
            for t in sorted(trigrams):
                all_of = all_of & has(t)
            any_set = any_set | all_of
        met = met & any_set
    return met


def trigram_index(docs: DataFrame, trigrams: list[str]) -> DataFrame:
    """trigram, id: a posting for each of ``trigrams`` in each document (id, text), case ignored."""
    held = F.transform(
        F.array(F.lower("text")), lambda low: F.array_compact(F.array(*[F.when(F.contains(low, F.lit(t)), F.lit(t)) for t in trigrams]))
    )[0]
    return docs.select(F.explode(held).alias("trigram"), "id")


def candidates(index: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """id, rules: the kinds whose trigram query a document's postings satisfy."""
    queries = {r.kind: trigram_query(r.pattern) for r in rules}
    asked = sorted({t for q in queries.values() for clause in q for s in clause for t in s})
    number = {t: k for k, t in enumerate(asked)}
    posted = index.groupBy("id").agg(*[F.max(F.col("trigram") == t).alias(f"t{k}") for t, k in number.items()])
    kinds = [F.when(_met(q, lambda t: F.col(f"t{number[t]}")), F.lit(kind)) for kind, q in queries.items() if q]
    return posted.select("id", F.array_compact(F.array(*kinds)).alias("rules")).where(F.size("rules") > 0)


def rule_spans(text: Column, rule: Rule, order: int) -> Column:
    """start, order, kind and end of the matches of one rule, leftmost first, in characters.

    Splitting a text at its matches gives what lies between them, and the
    lengths of both add up to the places.
    """
    pattern = F.lit(rule.pattern)
    found = F.arrays_zip(
        F.split(text, rule.pattern).alias("between"), F.regexp_extract_all(text, pattern, F.lit(0)).alias("match"),
        F.regexp_extract_all(text, pattern, F.lit(rule.group)).alias("counted"),
    )
    spans = F.array().cast("array<struct<start:int,order:int,kind:string,end:int>>")

    def add(done: Column, x: Column) -> Column:
        start = done["at"] + F.length(x["between"])
        end = start + F.length(F.coalesce(x["match"], F.lit("")))
        span = F.struct(start.alias("start"), F.lit(order).alias("order"), F.lit(rule.kind).alias("kind"), end.alias("end"))
        longer = F.length(x["counted"]) >= rule.least
        return F.struct(end.alias("at"), F.when(longer, F.concat(done["spans"], F.array(span))).otherwise(done["spans"]).alias("spans"))

    begin = F.struct(F.lit(0).alias("at"), spans.alias("spans"))
    located = F.aggregate(found, begin, add, lambda done: done["spans"])
    return F.when(text.rlike(rule.pattern), located).otherwise(spans)


def secret_spans(docs: DataFrame, rules: tuple[Rule, ...] = RULES, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: the id and ``spans``, an array of start, order, kind and end.

    Spans are ordered by start, then by the order of ``rules``; places are
    counted in characters, ends are exclusive.  Null texts count as empty and
    have none.  If an id stands on several rows, each is searched for the rules
    that any of them asks for, so nothing is missed.  Other columns are ignored.
    """
    docs = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    asked = sorted({t for r in rules for clause in trigram_query(r.pattern) for s in clause for t in s})
    searched = docs
    if asked:
        index = stage_table(trigram_index(docs, asked), "trigram_index")
        chosen = stage_table(candidates(index, rules).withColumnRenamed("id", "found_id"), "secret_candidates")
        searched = docs.join(chosen, F.col("id").eqNullSafe(F.col("found_id")), "left")
    spans = []
    for order, rule in enumerate(rules):
        found = rule_spans(F.col("text"), rule, order)
        if trigram_query(rule.pattern):
            found = F.when(F.array_contains("rules", rule.kind), found)
        spans.append(F.coalesce(found, F.array().cast("array<struct<start:int,order:int,kind:string,end:int>>")))
    return searched.select(F.col("id").alias(id_col), F.sort_array(F.concat(*spans)).alias("spans"))


def _written(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, base: str) -> DataFrame:
    """Number and places of secrets in every text of the ``documents`` table."""
    found = secret_spans(spark.read.parquet(table_path(base, "documents")))
    of_kind = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    base_spans = F.filter("spans", lambda s: s["order"] < len(BASE_RULES))
    return found.select(
        "doc_id", *[of_kind(r.kind) for r in BASE_RULES], F.sha2(_written(base_spans), 256).alias("base_sha256"),
        _written(F.col("spans")).alias("spans"),
    )
