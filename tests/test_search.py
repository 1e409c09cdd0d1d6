"""Searches over files scored in several parts equal a plain ranking of all files."""

from __future__ import annotations

import math
import random
from collections import Counter

from tallygraph.operators.counting import sum_by_key
from tallygraph.plans import search


def ranked(counts: dict[tuple[str, str], int], words: list[str], k: int) -> list[tuple[str, float]]:
    lengths: dict[str, int] = {}
    for (path, _), n in counts.items():
        lengths[path] = lengths.get(path, 0) + n
    mean, scores = sum(lengths.values()) / len(lengths), {}
    for word in set(words):
        holders = [path for path, other in counts if other == word]
        rarity = math.log(1 + (len(lengths) - len(holders) + 0.5) / (len(holders) + 0.5))
        for path in holders:
            f = counts[path, word]
            scores[path] = scores.get(path, 0) + rarity * 2.2 * f / (f + 0.3 + 0.9 * lengths[path] / mean)
    return sorted(((path, round(s, 6)) for path, s in scores.items()), key=lambda r: (-r[1], r[0]))[:k]


def test_parts_pass_on_their_best_paths_only(spark, monkeypatch):
    monkeypatch.setattr(search, "PART_PATHS", 25)
    passed = []
    chosen = search.top_k_per_group
    monkeypatch.setattr(search, "top_k_per_group", lambda scores, *a, **k: passed.append(scores) or chosen(scores, *a, **k))
    rng = random.Random(3)
    # "all" is equally frequent in every file, so its files tie and rank by path.
    counts = {(f"p{n}", "all"): 2 for n in range(120)}
    counts |= {(f"p{n}", f"w{rng.randrange(6)}"): rng.randrange(1, 4) for n in range(120)}
    searches = {"All": ["all"], "all w1": ["all", "w1"], "w2 W2 w5": ["w2", "w2", "w5"], "none": ["none"]}
    table = spark.createDataFrame([(*key, n) for key, n in counts.items()], "path string, word string, cnt long")
    found = search.search(table, spark.createDataFrame(list(searches.items()), "search string, words array<string>"), 3)
    got = {(r.search, r["rank"]): (r.path, r.score) for r in found.collect()}
    want = {(text, n): row for text, words in searches.items() for n, row in enumerate(ranked(counts, words, 3), start=1)}
    assert got.keys() == want.keys()
    assert all(got[key][0] == path and abs(got[key][1] - score) < 2e-6 for key, (path, score) in want.items())
    assert passed[0].count() <= 3 * 5 * 3  # three searches with matches, five parts, three paths each


def test_words_are_counted_where_the_lines_of_a_file_are(spark, monkeypatch):
    staged = {}
    stage = search.stage_table
    monkeypatch.setattr(search, "stage_table", lambda df, job: staged.setdefault(job, df) and stage(df, job))
    texts = [("long", f"All w{n % 3}, all") for n in range(10)] + [("short", "all w1"), ("short", None), ("empty", ""), (None, "w1 w1")]
    lines = spark.createDataFrame([(n, *row) for n, row in enumerate(texts)], "line_id long, path string, line string")
    found = search.words_of_files(lines, sum_by_key(lines, "path"), lines_per_task=4).collect()
    words = Counter((path, word) for path, line in texts for word in (line or "").lower().replace(",", "").split())
    assert len(found) == len(words) and {(r.path, r.word): r.cnt for r in found} == words
    # Only lines are shuffled before the words are taken from them, to as many tasks as their number asks for.
    counts = staged["searched_words"]
    counted, _, dealt = counts._jdf.queryExecution().executedPlan().toString().partition("Generate explode")
    assert "Exchange" not in counted and "Exchange hashpartitioning(path" in dealt
    assert counts.rdd.getNumPartitions() == len(texts) // 4 + 1
