"""Adjacency parsing, common friends and graph algorithms against brute force."""

from __future__ import annotations

import itertools
from collections import Counter, defaultdict, deque

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallygraph.operators import graph
from tallygraph.operators.pairs import member_pairs, salted_join
from tallygraph.operators.sketches import minhash_similar_pairs
from tallygraph.plans.friends import common_neighbors_table, invert_adjacency_table, mutual_counts_table
from tallygraph.sources.adjacency import list_edges, parse_adjacency, simple_edges, well_formed_lists

from compared_rows import rows


def adjacency(spark, lines):
    df = spark.createDataFrame([(i, s) for i, s in enumerate(lines)], "list_id long, line string")
    return well_formed_lists(df)


def edges_of(spark, lines):
    return list_edges(adjacency(spark, lines))


@pytest.mark.parametrize(
    "line, edges",
    [
        ("p:,", []),
        ("p:x:y", [("p", "x")]),
        ("p::y", [("p", "")]),
        (":x", [("", "x")]),
        ("p:,x", [("p", ""), ("p", "x")]),
        ("p:x,,y,", [("p", "x"), ("p", ""), ("p", "y")]),
        ("p: x", [("p", " x")]),
    ],
)
def test_adjacency_parsing(spark, line, edges):
    assert [tuple(r) for r in edges_of(spark, [line]).collect()] == edges


@pytest.mark.parametrize("line", ["", "p", "p:", "p::"])
def test_malformed_lines(spark, line):
    df = spark.createDataFrame([(1, line)], "list_id long, line string")
    assert parse_adjacency(df).first().well_formed is False


def common(spark, lines, distinct=False):
    got = common_neighbors_table(edges_of(spark, lines), distinct=distinct)
    return sorted((r.person_a, r.person_b, " ".join(r.friends)) for r in got.collect())


def test_common_neighbors_small_graphs(spark):
    basic = ["p:x,y,q", "q:y,x", "r:y,p", "s:z"]
    assert common(spark, basic) == [("p", "q", "x y"), ("p", "r", "y"), ("q", "r", "y")]
    inv = {r.friend: ",".join(r.persons) for r in invert_adjacency_table(edges_of(spark, basic)).collect()}
    assert inv == {"p": "r", "q": "p", "x": "p,q", "y": "p,q,r", "z": "s"}
    dup = ["p:x,x", "q:x"]
    assert common(spark, dup) == [("p", "p", "x"), ("p", "q", "x x")]
    assert common(spark, dup, distinct=True) == [("p", "q", "x")]
    assert common(spark, ["9:x", "10:x"]) == [("10", "9", "x")]


def brute_common(lines):
    out = defaultdict(list)
    for line in lines:
        person, friends = line.split(":")
        for f in friends.split(","):
            out[person].append(f)
    result = {}
    for a, b in itertools.combinations_with_replacement(sorted(out), 2):
        ca, cb = Counter(out[a]), Counter(out[b])
        shared = []
        for f in set(ca) & set(cb):
            k = ca[f] * (ca[f] - 1) // 2 if a == b else ca[f] * cb[f]
            shared += [f] * k
        if shared:
            result[(a, b)] = " ".join(sorted(shared))
    return result


def test_common_neighbors_of_a_made_up_graph(spark):
    lines = [f"n{p}:" + ",".join(f"n{(p * p + 3 * k) % 17}" for k in range(2 + p % 5)) for p in range(17)]
    assert {(a, b): f for a, b, f in common(spark, lines)} == brute_common(lines)


def test_hot_friends_are_split_without_changing_results(spark):
    # Made-up graph: everyone lists the popular account '1', some twice.
    lines = [f"{p}:1,{p % 7},{'1' if p % 5 == 0 else p % 3}" for p in range(60)]
    edges = edges_of(spark, lines)
    plain = member_pairs(edges, ["friend"], "person", hot_rows=10_000_000)
    salted = member_pairs(edges, ["friend"], "person", hot_rows=5)
    assert rows(plain) == rows(salted)
    # More hot groups than may be broadcast: the hot-group table is shuffled instead.
    shuffled = member_pairs(edges, ["friend"], "person", hot_rows=2, max_hot_groups=1)
    assert rows(plain) == rows(shuffled)
    got = {(r.person_a, r.person_b): " ".join(r.friends)
           for r in common_neighbors_table(edges).collect()}
    assert got == brute_common(lines)


def test_salted_join_equals_join(spark):
    left = spark.createDataFrame([(i % 3, f"l{i}") for i in range(200)], "k int, a string")
    right = spark.createDataFrame([(i % 4, f"r{i}") for i in range(30)], "k int, b string")
    want = rows(left.join(right, "k"))
    assert rows(salted_join(left, right, ["k"], "a", hot_rows=7)) == want
    assert rows(salted_join(left, right, ["k"], "a", hot_rows=7, max_hot_groups=1)) == want


def random_sets(seed=3, n=40):
    rng = np.random.default_rng(seed)
    out = []
    for p in range(n):
        k = int(rng.integers(1, 12))
        for f in rng.choice(30, size=k, replace=False):
            out.append((f"p{p:02d}", f"f{int(f)}"))
    return out


def test_mutual_counts_brute_force(spark):
    pairs = random_sets()
    sets = spark.createDataFrame(pairs, "person string, friend string")
    got = {(r.person_a, r.person_b): r.n_common for r in mutual_counts_table(sets).collect()}
    by = defaultdict(set)
    for p, f in pairs:
        by[p].add(f)
    want = {(a, b): len(by[a] & by[b]) for a, b in itertools.combinations(sorted(by), 2) if by[a] & by[b]}
    assert got == want


def test_minhash_finds_similar_pairs(spark):
    pairs = random_sets(seed=5)
    # Made-up near copies: each of p00..p04 gets a twin sharing all but one friend.
    by = defaultdict(set)
    for p, f in pairs:
        by[p].add(f)
    for i in range(5):
        src = sorted(by[f"p{i:02d}"])
        for f in src[:-1] + ["fx"]:
            pairs.append((f"q{i:02d}", f))
            by[f"q{i:02d}"].add(f)
    sets = spark.createDataFrame(pairs, "person string, friend string")
    got = {(r.person_a, r.person_b): r.est_jaccard for r in minhash_similar_pairs(sets).collect()}
    for a, b in itertools.combinations(sorted(by), 2):
        j = len(by[a] & by[b]) / len(by[a] | by[b])
        if j >= 0.6:
            assert (a, b) in got
        if (a, b) in got:
            assert j >= 0.4 and abs(got[(a, b)] - j) <= 0.1


def simple_graph(spark, pairs):
    return simple_edges(spark.createDataFrame(pairs, "person string, friend string"))


GRAPH = [("a", "b"), ("b", "c"), ("c", "a"), ("c", "d"), ("d", "e"), ("x", "y"), ("y", "x"),
         ("e", "c"), ("f", "e"), ("a", "d")]


def test_connected_components(spark):
    got = {r.vertex: r.component for r in graph.connected_components(simple_graph(spark, GRAPH)).collect()}
    assert got == {v: ("a" if v in "abcdef" else "x") for v in "abcdefxy"}


def test_long_chain_has_complete_components_and_hops(spark):
    chain = simple_graph(spark, [(f"v{i:03}", f"v{i + 1:03}") for i in range(40)])
    assert {r.component for r in graph.connected_components(chain).collect()} == {"v000"}
    assert {r.vertex: r.hops for r in graph.hops_to(chain, "v040").collect()} == {f"v{i:03}": 40 - i for i in range(41)}


# hot_rows=1 spreads every source's edges over salts in the iterative jobs.
@pytest.mark.parametrize("hot_rows", [5_000, 1])
def test_hops_bfs(spark, hot_rows):
    got = {r.vertex: r.hops for r in graph.hops_to(simple_graph(spark, GRAPH), "c", hot_rows=hot_rows).collect()}
    rev = defaultdict(set)
    for p, f in GRAPH:
        rev[f].add(p)
    want, queue = {"c": 0}, deque(["c"])
    while queue:
        v = queue.popleft()
        for u in rev[v]:
            if u not in want:
                want[u] = want[v] + 1
                queue.append(u)
    assert got == want


@pytest.mark.parametrize("hot_rows", [5_000, 1])
def test_pagerank_power_iteration(spark, hot_rows):
    got = {r.vertex: r.rank for r in graph.pagerank(simple_graph(spark, GRAPH), hot_rows=hot_rows).collect()}
    ids = sorted({v for e in GRAPH for v in e})
    idx = {v: i for i, v in enumerate(ids)}
    n, d = len(ids), 0.85
    out = defaultdict(list)
    for p, f in GRAPH:
        out[p].append(f)
    pr = np.full(n, 1.0 / n)
    for _ in range(1000):
        nxt = np.full(n, (1 - d) / n)
        dangling = sum(pr[idx[v]] for v in ids if not out[v])
        nxt += d * dangling / n
        for p, fs in out.items():
            for f in fs:
                nxt[idx[f]] += d * pr[idx[p]] / len(fs)
        pr = nxt
    for v in ids:
        assert abs(got[v] - pr[idx[v]]) <= 1e-6 * pr[idx[v]]
    assert abs(sum(got.values()) - 1.0) < 1e-9


@pytest.mark.parametrize("hot_rows", [5_000, 1])
def test_triangles_brute_force(spark, hot_rows):
    # hot_rows=1 splits every vertex's out-neighbour pairs over a grid.
    got = {r.id: r.triangles for r in graph.triangle_counts(simple_graph(spark, GRAPH), hot_rows=hot_rows).collect()}
    und = defaultdict(set)
    for p, f in GRAPH:
        und[p].add(f)
        und[f].add(p)
    want = {v: 0 for v in und}
    for a, b, c in itertools.combinations(sorted(und), 3):
        if b in und[a] and c in und[a] and c in und[b]:
            for v in (a, b, c):
                want[v] += 1
    assert got == want


def test_two_hop_reach_brute_force(spark):
    got = {r.person: r.n_reach for r in graph.two_hop_reach(simple_graph(spark, GRAPH), hot_rows=1).collect()}
    out = defaultdict(set)
    for p, f in GRAPH:
        out[p].add(f)
    want = {}
    for p in list(out):
        reach = set(out[p])
        for u in out[p]:
            reach |= out.get(u, set())
        reach.discard(p)
        want[p] = len(reach)
    assert got == want


@pytest.mark.parametrize("hot_rows", [5_000, 1])
def test_label_propagation_brute_force(spark, hot_rows):
    got = {r.vertex: r.community
           for r in graph.label_propagation(simple_graph(spark, GRAPH), rounds=3, hot_rows=hot_rows).collect()}
    und = defaultdict(set)
    for p, f in GRAPH:
        if p != f:
            und[p].add(f)
            und[f].add(p)
    labels = {v: v for e in GRAPH for v in e}
    for _ in range(3):
        nxt = {}
        for v, own in labels.items():
            votes = Counter(labels[u] for u in und[v])
            nxt[v] = min(votes, key=lambda lab: (-votes[lab], lab)) if votes else own
        labels = nxt
    assert got == labels
