"""Accounts that together reach the most people, and pairs within some steps, against brute force."""

from __future__ import annotations

import random

import pytest
from tallygraph.plans import friends


def one_at_a_time(edges: set[tuple[str, str]], k: int) -> list[tuple[str, int]]:
    listers: dict[str, set] = {}
    for person, friend in edges:
        listers.setdefault(friend, set()).add(person)
    chosen = []
    while len(chosen) < k and listers:
        new, account = min((-len(people), account) for account, people in listers.items())
        if not new:
            break
        chosen.append((account, -new))
        reached = listers[account]
        listers = {a: people - reached for a, people in listers.items()}
    return chosen


@pytest.mark.parametrize("name", ["small", "odd"])
def test_announcement_accounts(spark, request, name):
    base = request.getfixturevalue(name)
    edges = {tuple(r) for r in friends.friend_sets(spark, base).collect()}
    want = one_at_a_time(edges, 100)
    got = friends.announcement_accounts(spark, base).orderBy("rank").collect()
    assert [(r.account, r.n_new) for r in got] == want
    assert [r.n_reached for r in got] == [sum(n for _, n in want[: k + 1]) for k in range(len(want))]
    assert got[0].account == friends.most_listed_friends(spark, base).where("rank = 1").first().friend


def exact_pairs(edges: set[tuple[str, str]]) -> list[int]:
    """Ordered pairs connected within 1, 2, ... steps, until there are no more."""
    follows: dict[str, set] = {}
    for a, b in edges:
        follows.setdefault(a, set()).add(b)
        follows.setdefault(b, set())
    reached = {v: {v} for v in follows}
    totals = [0]
    while True:
        reached = {v: seen.union(*(reached[w] for w in follows[v])) for v, seen in reached.items()}
        total = sum(map(len, reached.values())) - len(reached)
        if total == totals[-1]:
            return totals[1:]
        totals.append(total)


@pytest.mark.parametrize("name", ["small", "odd"])
def test_degrees_of_separation(spark, request, name):
    base = request.getfixturevalue(name)
    want = exact_pairs({tuple(r) for r in friends.friend_sets(spark, base).collect()})
    got = [(r.steps, r.approx_pairs) for r in friends.degrees_of_separation(spark, base).orderBy("steps").collect()]
    assert [steps for steps, _ in got] == list(range(1, len(got) + 1))
    assert want[len(got) - 1 :][0] >= 0.99 * want[-1]
    assert all(abs(pairs - exact) <= 0.1 * exact for (_, pairs), exact in zip(got, want))
