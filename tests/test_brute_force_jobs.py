"""Jobs checked against plain-Python versions of their rules on the small and odd tables.

The Python side reads the Parquet files directly and applies each rule step by
step (latest upload per path, hidden names, gzip, UTF-8 with replacement,
line terminators, tokenizing, position pairs), so it shares no code with the
Spark jobs.
"""

from __future__ import annotations

import datetime as dt
import gzip
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest

from tallygraph.plans import corpus, friends, uploads

WHITESPACE_WORD = re.compile(r"[^ \t\n\r\f]+")


@pytest.fixture(scope="module", params=["small", "odd"])
def base(request):
    return request.getfixturevalue(request.param)


def latest_files(base: str, prefix: str) -> dict[str, bytes]:
    """path -> bytes of the latest upload (largest modified_at, then file_id), hidden names skipped."""
    best: dict[str, tuple] = {}
    for r in pq.read_table(f"{base}/raw_files.parquet").to_pylist():
        if not r["path"].startswith(prefix):
            continue
        key = (r["modified_at"], r["file_id"])
        if r["path"] not in best or key > best[r["path"]][0]:
            best[r["path"]] = (key, r["content"])
    return {
        p: c for p, (_, c) in best.items()
        if not p.rsplit("/", 1)[-1].startswith(("_", "."))
    }


def decoded_lines(path: str, content: bytes) -> list[str]:
    data = gzip.decompress(content) if path.endswith(".gz") else content
    text = data.decode("utf-8", errors="replace")
    if text.startswith("﻿"):
        text = text[1:]
    parts = re.split(r"\r\n|\r|\n", text)
    if parts and parts[-1] == "":
        parts.pop()
    return parts


def split_keep_inner(s: str, sep: str) -> list[str]:
    """Split at ``sep`` keeping leading and inner empty fields, dropping trailing ones."""
    parts = s.split(sep)
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def test_word_count_raw_files(spark, base):
    expected = Counter()
    for path, content in latest_files(base, "upload/").items():
        for line in decoded_lines(path, content):
            expected.update(WHITESPACE_WORD.findall(line))
    got = {r.word: r.cnt for r in uploads.word_count_raw_files(spark, base).collect()}
    assert got == dict(expected)


def test_read_lines_numbering(spark, base):
    expected = {
        (path, i + 1, line)
        for path, content in latest_files(base, "upload/").items()
        for i, line in enumerate(decoded_lines(path, content))
    }
    got = {(r.path, r.line_no, r.line) for r in uploads.read_lines(spark, base).collect()}
    assert got == expected


def test_common_neighbors_from_index(spark, base):
    expected = defaultdict(list)
    for path, content in latest_files(base, "index/").items():
        for line in decoded_lines(path, content):
            friend, _, rest = line.partition("\t")
            persons = sorted(split_keep_inner(rest, ","))
            for i in range(len(persons)):
                for j in range(i + 1, len(persons)):
                    expected[(persons[i], persons[j])].append(friend)
    expected = {k: sorted(v) for k, v in expected.items()}
    got = {
        (r.person_a, r.person_b): list(r.friends)
        for r in uploads.common_neighbors_from_index(spark, base).collect()
    }
    assert got == expected


# Java regular expressions: which compile with default flags and which do not.
VALID = ["", "a+", r"\d{2,3}", "(?i)red", "[^ ,.]+", r"\bto\b", "x|y", r"\Qa.b\E"]
INVALID = ["(", "[a-", "*a", "a{2,1}", r"\k<none>", "(?<name>a", "+"]


# ------------------------------------------------- graph jobs on the tables

def java_split(s: str, sep: str) -> list[str]:
    """Split like Java's String.split with a one-character separator: an empty input gives ['']."""
    return [""] if s == "" else split_keep_inner(s, sep)


def friend_sets_of(base: str) -> set[tuple[str, str]]:
    """Distinct (person, entry) edges without empty entries or self-edges, one line per list_id."""
    lines = {r["list_id"]: r["line"] for r in pq.read_table(f"{base}/friend_lists.parquet").to_pylist()}
    edges = set()
    for line in lines.values():
        fields = java_split(line, ":")
        if len(fields) < 2:
            continue
        for entry in java_split(fields[1], ","):
            if entry != "" and entry != fields[0]:
                edges.add((fields[0], entry))
    return edges


def test_hops_to_popular(spark, base):
    rev = defaultdict(set)
    for p, f in friend_sets_of(base):
        rev[f].add(p)
    want = {}
    if any("1" in e for e in friend_sets_of(base)):
        want, frontier, depth = {"1": 0}, ["1"], 0
        while frontier:
            depth += 1
            nxt = sorted({u for v in frontier for u in rev[v] if u not in want})
            for u in nxt:
                want[u] = depth
            frontier = nxt
    got = {r.vertex: r.hops for r in friends.hops_to_popular(spark, base).collect()}
    assert got == want


def test_connected_components_table(spark, base):
    parent: dict[str, str] = {}

    def find(v):
        while parent.setdefault(v, v) != v:
            parent[v] = parent[parent[v]]
            v = parent[v]
        return v

    for p, f in friend_sets_of(base):
        a, b = find(p), find(f)
        if a != b:
            parent[max(a, b)] = min(a, b)
    want = {v: find(v) for v in list(parent)}
    got = {r.vertex: r.component for r in friends.connected_components(spark, base).collect()}
    assert got == want


def test_pagerank_table(spark, base):
    edges = friend_sets_of(base)
    ids = sorted({v for e in edges for v in e})
    idx = {v: i for i, v in enumerate(ids)}
    n, d = len(ids), 0.85
    out = defaultdict(list)
    for p, f in edges:
        out[idx[p]].append(idx[f])
    dangling = np.array([i not in out for i in range(n)])
    src = np.array([p for p, fs in out.items() for _ in fs], dtype=int)
    dst = np.array([f for fs in out.values() for f in fs], dtype=int)
    w = np.array([1.0 / len(fs) for fs in out.values() for _ in fs])
    pr = np.full(n, 1.0 / n)
    for _ in range(500):
        nxt = np.full(n, (1 - d) / n + d * pr[dangling].sum() / n)
        np.add.at(nxt, dst, d * pr[src] * w)
        pr = nxt
    got = {r.vertex: r.rank for r in friends.pagerank(spark, base).collect()}
    assert set(got) == set(ids)
    for v, i in idx.items():
        assert abs(got[v] - pr[i]) <= 1e-4 * pr[i]


def _corpus_with_lines(spark, small, folder, lines):
    """A doc_lines table with the given line texts, each on its own line_id (made up for the test)."""
    template = spark.read.parquet(f"{small}/doc_lines.parquet").dropDuplicates(["line_id"]).limit(len(lines)).collect()
    assert len(template) == len(lines)
    rows = [r.asDict() | {"line": text} for r, text in zip(template, lines)]
    schema = spark.read.parquet(f"{small}/doc_lines.parquet").schema
    spark.createDataFrame(rows, schema).write.parquet(f"{folder}/doc_lines.parquet")
    return folder


def test_word_collocations_by_hand(spark, small, tmp_path):
    base = _corpus_with_lines(spark, small, str(tmp_path / "pairs"), ["A b", "a B.", "a, b", "c"])
    got = corpus.word_collocations(spark, base).collect()
    # 7 words (a x3, b x3, c), 3 adjacent pairs, all (a, b): ln((3/3) / ((3/7) * (3/7))).
    assert [(r.first, r.second, r.cnt) for r in got] == [("a", "b", 3)]
    assert abs(got[0].pmi - np.log(49 / 9)) < 1e-12

    none = corpus.word_collocations(spark, _corpus_with_lines(spark, small, str(tmp_path / "solo"), ["solo", "", None]))
    assert none.columns == ["first", "second", "cnt", "pmi"] and none.count() == 0


def test_collection_vocabulary_growth_by_hand(spark, small, tmp_path):
    day1 = dt.datetime(2026, 3, 1, 23, 30)
    day2 = dt.datetime(2026, 3, 2, 0, 30)
    # Made-up lines: (collection, written_at, text); a line without collection is left out.
    made_up = [("x", day1, "Red fox"), ("x", day2, "fox hen"), ("y", day2, "red"), ("x", day2, "RED"), (None, day1, "owl")]
    template = spark.read.parquet(f"{small}/doc_lines.parquet").dropDuplicates(["line_id"]).limit(len(made_up)).collect()
    schema = spark.read.parquet(f"{small}/doc_lines.parquet").schema
    rows = [r.asDict() | {"collection": c, "written_at": w, "line": t} for r, (c, w, t) in zip(template, made_up)]
    base = str(tmp_path / "growth")
    spark.createDataFrame(rows, schema).write.parquet(f"{base}/doc_lines.parquet")
    got = sorted(tuple(r) for r in corpus.collection_vocabulary_growth(spark, base).collect())
    assert got == [("x", "2026-03-01", 2, 2), ("x", "2026-03-02", 1, 3), ("y", "2026-03-02", 1, 1)]
