"""Spelling suggestions against a comparison of all word pairs, and follow periods by hand."""

from __future__ import annotations

import datetime as dt
import itertools
import random

from compared_rows import rows

from tallygraph.plans.follows import follow_periods
from tallygraph.plans.vocabulary import corrections


def one_slip(a: str, b: str) -> bool:
    if len(a) == len(b):
        at = [i for i in range(len(a)) if a[i] != b[i]]
        return len(at) == 1 or (len(at) == 2 and at[1] == at[0] + 1 and a[at[0]] == b[at[1]] and a[at[1]] == b[at[0]])
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def test_corrections_equal_all_pairs(spark):
    rng = random.Random(3)
    words = ["".join(w) for n in (1, 2, 3, 4) for w in itertools.product("aé𝒳", repeat=n)] + ["x" * 300, "x" * 299]
    counts = {w: rng.randint(1, 6) for w in rng.sample(words, 70)} | {"x" * 300: 1, "x" * 299: 2}
    expected = []
    for w, c in counts.items():
        better = [(-d, v) for v, d in counts.items() if d > c and one_slip(w, v)]
        if better:
            rank, v = min(better)
            expected.append((w, c, v, -rank))
    got = corrections(spark.createDataFrame(list(counts.items()), "word string, cnt long"))
    assert rows(got) == sorted(expected, key=repr)


def test_follow_periods(spark):
    at = [dt.datetime(2024, 1, day) for day in range(1, 7)]
    events = [
        (1, "a", "b", "remove", at[0]), (2, "a", "b", "add", at[1]), (3, "a", "b", "add", at[2]),
        (5, "a", "b", "remove", at[3]), (4, "a", "b", "add", at[3]), (6, "a", "b", "add", at[5]), (7, "c", "c", "add", at[0]),
    ]
    got = follow_periods(spark.createDataFrame(events, "change_id long, person string, friend string, op string, changed_at timestamp"))
    assert rows(got) == sorted([("a", "b", at[1], at[3]), ("a", "b", at[5], None), ("c", "c", at[0], None)], key=repr)
