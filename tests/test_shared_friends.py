"""The people who share the most friends, where some accounts are listed by very many."""

from __future__ import annotations

import random

import pytest

from tallygraph.operators import shared_friends
from tallygraph.operators.pairs import member_pairs


def brute_force(edges: set[tuple[str, str]], k: int, leave_out_listed: bool) -> set[tuple]:
    lists: dict[str, set] = {}
    for person, friend in edges:
        lists.setdefault(person, set()).add(friend)
    rows = set()
    for p, mine in lists.items():
        skip = {p} | (mine if leave_out_listed else set())
        ranked = sorted((-len(mine & theirs), q) for q, theirs in lists.items() if q not in skip and mine & theirs)
        rows |= {(p, q, -n, rank) for rank, (n, q) in enumerate(ranked[:k], start=1)}
    return rows


@pytest.mark.parametrize("leave_out_listed", [False, True])
@pytest.mark.parametrize("popular", [0, 2, 8])
def test_most_shared_equals_brute_force(spark, popular, leave_out_listed):
    rng = random.Random(popular)
    edges = {(str(rng.randrange(150)), str(int(rng.paretovariate(0.5)) % 150)) for _ in range(900)}
    table = spark.createDataFrame(sorted(edges), "person string, friend string")
    got = shared_friends.most_shared(table, 4, leave_out_listed, popular, listers=10)
    assert {tuple(r) for r in got.select("person", "other", "n_common", "rank").collect()} == brute_force(edges, 4, leave_out_listed)


def test_people_who_list_a_popular_account_are_not_all_paired(spark, monkeypatch):
    paired = []
    monkeypatch.setattr(shared_friends, "member_pairs", lambda *a, **k: paired.append(member_pairs(*a, **k)) or paired[-1])
    edges = {(f"p{n}", f) for n in range(600) for f in ("star", f"f{n // 2}")}
    table = spark.createDataFrame(sorted(edges), "person string, friend string")
    assert shared_friends.most_shared(table, 3).count() == 1800
    assert paired[0].count() == 300


@pytest.mark.parametrize(("popular", "leave_out_listed"), [(0, False), (2, False), (2, True)])
def test_shared_accounts_come_with_the_pairs(spark, popular, leave_out_listed):
    rng = random.Random(5)
    edges = {(str(rng.randrange(90)), str(int(rng.paretovariate(0.5)) % 90)) for _ in range(600)}
    lists = {p: {friend for person, friend in edges if person == p} for p, _ in edges}
    table = spark.createDataFrame([*sorted(edges), (None, "1"), ("1", None)], "person string, friend string")
    top = shared_friends.most_shared(table, 4, leave_out_listed, popular, listers=10, with_friends=True)
    got = top.select("person", "other", "n_common", "rank", "friends").collect()
    assert {tuple(r)[:4] for r in got} == brute_force(edges, 4, leave_out_listed)
    assert all(r.friends == sorted(lists[r.person] & lists[r.other]) for r in got)
    # Once paired, people are shuffled a single time, for the ranks and the shared accounts alike.
    ranked, _, _ = top._jdf.queryExecution().optimizedPlan().toString().partition("Join")
    assert ranked.count("Repartition") == 1 and ranked.count("Aggregate") == 1
