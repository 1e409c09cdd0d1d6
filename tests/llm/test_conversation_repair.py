"""Conversation repair against a search of all edits."""

from __future__ import annotations

import hashlib
import heapq
import random
import re

import pytest

from tallygraph.llm.conversation_repair import BEGIN, SEGMENT_MESSAGES, cheapest_edits, joined_routes, repair_conversations

PATTERN = re.compile(r"(s?(ua)+)?")
SPACE = " \t\n\x0b\f\r"


def plain_repair(messages: list[tuple[str, str]]) -> tuple[int, str, list[str]]:
    """The cheapest and alphabetically first edits by uniform-cost search over whole outcomes."""
    seen, faults = set(), []
    for m in messages:
        last = m[1].strip(SPACE)[-1:]
        faults.append("-" if not last or m in seen else "" if last in ".!?" else "t")
        seen.add(m)
    queue, done = [(0, "", 0, ())], set()
    while True:
        cost, audit, at, out = heapq.heappop(queue)
        roles = "".join(line[:1] for line in out)
        if at == len(messages) and PATTERN.fullmatch(roles):
            return cost, audit, list(out)
        # Outcomes so far that end alike can go on alike.
        key = (at, roles[-1:], roles in ("", "s"))
        if not PATTERN.fullmatch(roles) and not PATTERN.fullmatch(roles + "a") and roles != "s" or key in done:
            continue
        done.add(key)
        for role in ("user", "assistant"):
            heapq.heappush(queue, (cost + 3, audit + "I", at, (*out, f"{role}:")))
        if at < len(messages):
            role, text = messages[at]
            heapq.heappush(queue, (cost + 4, audit + "D", at + 1, out))
            if faults[at] != "-":
                more = 3 if faults[at] else 0
                heapq.heappush(queue, (cost + more, audit + "K", at + 1, (*out, f"{role}:{text}")))
                for new in ("user", "assistant"):
                    heapq.heappush(queue, (cost + more + 3, audit + "R", at + 1, (*out, f"{new}:{text}")))


def made_up_messages(rng: random.Random, n: int) -> list[tuple[str, str]]:
    """Made-up turns, some of them out of order, blank, repeated or cut off."""
    rows = [(["user", "assistant"][k % 2], f"Turn {k}.") for k in range(n)]
    for k in range(n):
        match rng.randrange(12):
            case 0: rows[k] = (rng.choice(["user", "assistant", "system", "tool", ""]), rows[k][1])
            case 1: rows[k] = (rows[k][0], rng.choice(["", " \n", "Cut off", "Ends!  "]))
            case 2: rows[k] = rows[rng.randrange(n)]
    return rows


def test_repairs_equal_a_search_of_all_edits(spark):
    rng = random.Random(5)
    conversations = {c: made_up_messages(rng, rng.choice([1, 2, 5, 8, 8, 12, 40, 75])) for c in range(150)}
    conversations[150] = [("system", "Be kind."), ("user", "Hi."), ("assistant", "Hello.")]
    rows = [(c, t, role, text, "x", 1) for c, messages in conversations.items() for t, (role, text) in enumerate(messages)]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, code string, place int").repartition(5)
    got = {r.conv_id: r for r in repair_conversations(table).collect()}
    assert len(got) == len(conversations)
    for c, messages in conversations.items():
        cost, audit, lines = plain_repair(messages)
        assert (got[c].cost, got[c].audit) == (cost, audit)
        assert got[c].repaired_sha256 == hashlib.sha256("\n".join(lines).encode()).hexdigest()
    assert got[150].audit == "KKK" and got[150].cost == 0


def test_segments_join_to_the_whole_search():
    rng = random.Random(8)
    for _ in range(200):
        codes = "".join(rng.choices("uauauauauasUA!?-", k=rng.randint(2, 14)))
        whole = min(cheapest_edits(codes, BEGIN, True).values())
        cuts = sorted({0, len(codes), rng.randint(1, len(codes)), rng.randint(1, len(codes))})
        parts = [codes[a:b] for a, b in zip(cuts, cuts[1:])]
        routes = [
            [(b, end, *way) for b in ([BEGIN] if k == 0 else range(4)) for end, way in cheapest_edits(part, b, k == len(parts) - 1).items()]
            for k, part in enumerate(parts)
        ]
        assert joined_routes(routes) == whole


def test_one_conversation_with_most_messages(spark):
    n = 40 * SEGMENT_MESSAGES
    rows = [(7, t, "user" if t % 2 == 0 else "assistant", f"Turn {t}.") for t in range(n) if t % 100 != 51] + [(8, 0, "assistant", "Yes.")]
    got = {r.conv_id: r for r in repair_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()}
    assert got[7].gaps == got[7].illegal == got[7].audit.count("I") == 13 and got[7].cost == 39
    assert got[8].audit == "IK"


def test_faults_and_odd_rows(spark):
    # Made-up turns: nulls, a copy in the same turn, a conversation without a number, one without messages.
    rows = [
        (1, None, "user", "First."), (1, 0, "assistant", "Yes."), (1, 0, "assistant", "Yes."), (1, 4, None, None), (1, 9, "user", "Cut"),
        (None, None, None, "Hm."), (None, 3, "user", " "),
    ]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    ids = spark.createDataFrame([(1,), (1,), (2,), (None,)], "conv_id long")
    got = {r.conv_id: tuple(r)[1:-1] for r in repair_conversations(table, ids).collect()}
    assert got == {1: (7, 1, 1, 1, 3, 4 + 4 + 4, "KKDDD"), 2: (0, 0, 0, 0, 0, 0, ""), None: (0, 1, 0, 0, 1, 8, "DD")}


@pytest.mark.parametrize("ids", [None, [(3,)]])
def test_no_messages(spark, ids):
    empty = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    got = repair_conversations(empty, ids and spark.createDataFrame(ids, "conv_id long")).collect()
    assert [(r.conv_id, r.audit, r.repaired_sha256) for r in got] == [(3, "", hashlib.sha256(b"").hexdigest())] * bool(ids)
