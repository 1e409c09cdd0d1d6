"""Strongly connected components against reachability between all vertices."""

from __future__ import annotations

import random

import pytest

from tallygraph.operators.strong_components import strongly_connected_components
from tallygraph.plans import friends


def expected(edges):
    """(vertex, component) from the reachable sets of all vertices."""
    follows = {}
    for a, b in edges:
        follows.setdefault(a, set()).add(b)
        follows.setdefault(b, set())
    reach = {}
    for v in follows:
        seen, todo = {v}, [v]
        while todo:
            for w in follows[todo.pop()] - seen:
                seen.add(w)
                todo.append(w)
        reach[v] = seen
    return {(v, min(w for w in reach[v] if v in reach[w])) for v in follows}


def found(spark, edges, **options):
    table = spark.createDataFrame(edges, "person string, friend string")
    return {tuple(r) for r in strongly_connected_components(table, **options).collect()}


@pytest.mark.parametrize("seed", range(4))
def test_random_graphs(spark, seed):
    rng = random.Random(seed)
    n = 60
    edges = [(str(rng.randrange(n)), str(rng.randrange(n))) for _ in range([50, 70, 90, 140][seed])]
    assert found(spark, edges) == expected(edges)


def test_circles_in_a_row_and_a_hot_vertex(spark):
    # Five circles of three, each leading to the next; everybody follows 'x', who follows one of them.
    edges = [(f"{c}{k}", f"{c}{(k + 1) % 3}") for c in "abcde" for k in range(3)]
    edges += [(f"{a}0", f"{b}1") for a, b in zip("abcd", "bcde")] + [(f"{c}2", "x") for c in "cde"] + [("x", "c0"), ("tail", "a0"), ("e1", "end")]
    want = expected(edges)
    assert found(spark, edges, hot_rows=2) == want
    assert ("x", "c0") in want and ("a1", "a0") in want and ("tail", "tail") in want


def test_no_circle_and_no_edge(spark):
    assert found(spark, [("a", "b"), ("b", "c"), ("a", "c"), ("d", "d")]) == {(v, v) for v in "abcd"}
    assert found(spark, []) == set()


def test_friend_graph(spark, small):
    edges = [tuple(r) for r in friends.friend_sets(spark, small).collect()]
    got = {tuple(r) for r in friends.strongly_connected_components(spark, small).collect()}
    assert got == expected(edges)
    undirected = {r.vertex: r.component for r in friends.connected_components(spark, small).collect()}
    assert all(undirected[v] == undirected[c] for v, c in got)
