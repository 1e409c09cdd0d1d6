"""Single edits and the forms they lead to, against brute force."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tallygraph.llm.spelling_variants import frequent_words, letter_runs, spelling_variants


def one_edit(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(a) + 1 == len(b) and any(b[:k] + b[k + 1 :] == a for k in range(len(b)))


def expected(counts: dict) -> set:
    near = {w: [v for v in counts if one_edit(w, v)] for w in counts}
    forms = {}
    for w, others in near.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        forms[w] = best if best and counts[best] >= 10 * counts[w] else None
    def root(w):
        return root(forms[w]) if forms[w] else w
    return {(w, forms[w], root(w), counts[w], len(near[w]), counts.get(forms[w])) for w in counts}


def word_counts(seed: int, n: int) -> dict:
    """Made-up words, many of them one or two edits away from others, and one very long pair."""
    rng = random.Random(seed)
    words = {"".join(rng.choices("abé", k=rng.randint(7, 10))) for _ in range(n // 4)}
    words |= {"station" + c for c in "abcdefgh"} | {"aaaaaaa", "aaaaaaaa", "x" * 5000, "x" * 4999 + "y"}
    while len(words) < n:
        w = rng.choice(sorted(words)[:200])
        k = rng.randrange(len(w))
        words.add(w[:k] + rng.choice(["", w[k] + "b", "c"]) + w[k + 1 :])
    return {w: rng.choice([2, 3, 20, 30, 200, 5000]) for w in words if len(w) >= 7}


@pytest.mark.parametrize("group_words", [1000, 12])
def test_variants_equal_brute_force(spark, group_words):
    counts = word_counts(group_words, 500)
    table = spark.createDataFrame([(w, n, "x", 1) for w, n in counts.items()], "word string, n long, same string, length int")
    got = [tuple(r) for r in spelling_variants(table, group_words).collect()]
    assert len(got) == len(counts) and set(got) == expected(counts)
    assert any(r[1] != r[2] and r[1] for r in got)


def test_forms_lead_on_to_the_root(spark):
    chain = {"station": 20000, "stations": 1500, "stationss": 100, "stationsss": 7, "stattion": 3, "nothing": 9}
    got = {r.word: r.root for r in spelling_variants(spark.createDataFrame(list(chain.items()), "word string, n long")).collect()}
    assert got == {w: "nothing" if w == "nothing" else "station" for w in chain}


def test_words_of_texts(made_up):
    texts = [r.text or "" for r in made_up.collect()] + ["ÀÉ×zZİStraße'sIS", None]
    table = made_up.sparkSession.createDataFrame([(t,) for t in texts], "text string").select(F.explode(letter_runs(F.col("text"))).alias("word"))
    runs = [r.translate({c: c + 32 for c in range(65, 91)}) for t in texts for r in re.findall("[A-Za-zÀ-ÿ]+", t or "")]
    assert Counter(r.word for r in table.collect()) == Counter(runs)
    assert dict(map(tuple, frequent_words(table).collect())) == {w: n for w, n in Counter(runs).items() if n > 1 and len(w) > 6}


def test_empty_table(spark):
    assert spelling_variants(spark.createDataFrame([], "word string, n long")).count() == 0
