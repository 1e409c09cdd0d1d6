"""Link prediction: held-out accuracy on a graph whose follows close shared-friend gaps."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.ml import Pipeline

from tallygraph.plans.follows import current_graph, link_prediction_model


def made_up_tables(spark, folder):
    # Made-up graph: 80 people in 8 circles; everyone lists most of their own
    # circle and a few strangers.  Later follows go to circle members not yet
    # listed, who share many friends with the follower.
    rng = random.Random(11)
    people = [f"{i:03d}" for i in range(80)]
    circle = {p: int(p) // 10 for p in people}
    lists, events = [], []
    t0 = dt.datetime(2026, 1, 1)
    for n, p in enumerate(people):
        mates = [q for q in people if circle[q] == circle[p] and q != p]
        listed = rng.sample(mates, 6) + rng.sample([q for q in people if circle[q] != circle[p]], 3)
        lists.append((n, "made-up.txt", n + 1, f"{p}:{','.join(listed)}", t0))
        for q in mates:
            if q not in listed and rng.random() < 0.7:
                events.append((p, q))
    change_rows = [
        (i, p, q, "add", t0 + dt.timedelta(hours=i), t0 + dt.timedelta(hours=i, minutes=5))
        for i, (p, q) in enumerate(events)
    ]
    spark.createDataFrame(
        lists, "list_id long, source string, line_no long, line string, loaded_at timestamp"
    ).write.parquet(f"{folder}/friend_lists.parquet")
    spark.createDataFrame(
        change_rows,
        "change_id long, person string, friend string, op string, changed_at timestamp, arrived_at timestamp",
    ).write.parquet(f"{folder}/follow_changes.parquet")
    return folder


def test_held_out_auc(spark, scratch):
    base = made_up_tables(spark, scratch)
    scored, auc = link_prediction_model(spark, base)
    assert auc is not None and auc > 0.8
    rows = scored.collect()
    assert rows and all(0.0 <= r.score <= 1.0 for r in rows)
    assert all(r.n_common >= 1 for r in rows)


def test_scores_only_pairs_that_do_not_follow_each_other_yet(spark, scratch):
    base = made_up_tables(spark, scratch)
    following = {(r.person, r.friend) for r in current_graph(spark, base).collect()}
    friends = {}
    for person, friend in following:
        friends.setdefault(person, set()).add(friend)
    rows = link_prediction_model(spark, base, per_person=5)[0].collect()
    assert {r.person for r in rows} == set(friends)
    for person in friends:
        mine = {r.candidate: r.n_common for r in rows if r.person == person}
        shared = {c: len(friends[person] & friends[c]) for c in friends if c != person and c not in friends[person]}
        best = sorted((c for c in shared if shared[c]), key=lambda c: (-shared[c], c))[:5]
        assert mine == {c: shared[c] for c in best}


def test_features_are_not_computed_again_in_each_pass_of_the_fit(spark, scratch, monkeypatch):
    fitted = []
    fit = Pipeline.fit
    monkeypatch.setattr(Pipeline, "fit", lambda self, rows: fitted.append(rows) or fit(self, rows))
    link_prediction_model(spark, made_up_tables(spark, scratch))
    plan = fitted[0]._jdf.queryExecution().executedPlan().toString()
    assert "Scan parquet" in plan and "Join" not in plan and "Exchange" not in plan
