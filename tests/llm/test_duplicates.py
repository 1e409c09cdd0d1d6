"""Exact copies, near duplicates and repeated lines against brute force."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tallygraph.llm.exact_copies import bucket_directory, copy_index, drop_exact_copies, exact_copies
from tallygraph.llm.line_repeats import laid_out_lines, remove_repeated_lines
from tallygraph.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups


def smallest(ids):
    return min((i for i in ids if i is not None), default=None)


def test_exact_copies(made_up):
    rows = made_up.select("doc_id", "text").collect()
    texts = [re.sub(r"[\x20\x09-\x0D]+", " ", r.text or "") for r in rows]
    groups = defaultdict(list)
    for row, text in zip(rows, texts):
        groups[text].append(row.doc_id)
    want = Counter((r.doc_id, smallest(groups[t]), len(groups[t]), hashlib.sha256(t.encode()).hexdigest()) for r, t in zip(rows, texts))
    got = exact_copies(made_up).collect()
    assert Counter((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in got) == want
    assert Counter(r.text_sha256 for r in got if r.kept) == Counter(hashlib.sha256(t.encode()).hexdigest() for t in groups)
    kept = drop_exact_copies(made_up)
    assert kept.columns == made_up.columns
    assert Counter(re.sub(r"[\x20\x09-\x0D]+", " ", r.text or "") for r in kept.collect()) == Counter(list(groups))


def test_overfull_buckets_split(spark):
    entries = spark.range(3000).selectExpr("xxhash64(id) as address").persist()
    directory, bits = bucket_directory(entries, bucket_entries=40)
    cells = {r.cell: r.bucket for r in directory.collect()}
    held = Counter(cells[(r.address % 2**64) >> (64 - bits)] for r in entries.collect())
    assert sum(held.values()) == 3000 and max(held.values()) <= 40


def test_texts_with_one_address_are_chained(spark):
    # Made-up addresses: three texts share one.
    texts = [(7, "a"), (7, "b"), (7, "a"), (9, "c"), (7, "d"), (9, "c")]
    rows = [(address, hashlib.sha256(t.encode()).digest(), t) for address, t in texts]
    table = spark.createDataFrame(rows, "address long, digest binary, text string").repartition(3)
    index = copy_index(table, table.select("address").distinct(), bucket_entries=1).collect()
    assert sorted((r.address, r.place) for r in index) == [(7, 0), (7, 1), (7, 2), (9, 0)]
    assert {bytes(r.digest) for r in index} == {d for _, d, _ in rows}


def test_near_duplicates(made_up):
    rows = made_up.select("doc_id", "text").collect()
    sets = []
    for row in rows:
        words = (row.text or "").encode().lower().split()
        sets.append({tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set())
    group = list(range(len(rows)))
    for a in range(len(rows)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                old, new = group[a], group[b]
                group = [new if g == old else g for g in group]
    members = defaultdict(list)
    for row, g in zip(rows, group):
        members[g].append(row.doc_id)
    want = Counter((r.doc_id, len(s), smallest(members[g]), r.doc_id == smallest(members[g])) for r, s, g in zip(rows, sets, group))
    assert Counter(map(tuple, near_duplicate_groups(made_up).collect())) == want
    kept = drop_near_duplicates(made_up)
    assert kept.columns == made_up.columns
    apart = sum(1 for s in sets if not s) + len({g for s, g in zip(sets, group) if s})
    assert kept.count() == apart


@pytest.mark.parametrize("drop", [drop_exact_copies, drop_near_duplicates])
def test_rows_are_dropped_one_by_one(spark, drop):
    # Made-up texts; an id stands on two rows, of which one is a copy, and copies come without an id.
    same, own, other = ("one two three four five six seven", "this text stands nowhere else at all", "yet another text for the missing ids")
    docs = [(1, same), (2, own), (2, same), (None, same), (None, other), (None, other), (None, None)]
    kept = drop(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    assert sorted(map(tuple, kept), key=repr) == sorted([(1, same), (2, own), (None, other), (None, None)], key=repr)


def test_short_texts_at_the_threshold_are_linked(spark):
    # Made-up words; k more of them after 3k shingles leave exactly 75% in common.
    docs = []
    for pair in range(900):
        k = 1 + pair % 3
        words = [f"w{pair}x{n}" for n in range(4 * k + 4)]
        docs += [(2 * pair, " ".join(words[: 3 * k + 4])), (2 * pair + 1, " ".join(words))]
    groups = near_duplicate_groups(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    assert [r.doc_id for r in groups if r.component_id != r.doc_id // 2 * 2] == []


def plain_lines(text: str | None) -> list[str]:
    """Lines with the white space after them; one of over 300 characters falls into sentences."""
    lines: list[str] = []
    for line in re.findall(r"[^\n]*\n|[^\n]+", text or ""):
        if lines and not line.strip(" \t\n\x0b\f\r"):
            lines[-1] += line
        else:
            lines.append(line)
    return [part for line in lines for part in (re.split(r"(?<=[.!?][ \t])(?=[^ \t\n\x0b\f\r])", line) if len(line) > 300 else [line])]


def without_repeats(docs: list[tuple[int, str | None]]) -> dict:
    seen, out = set(), {}
    for doc_id, text in sorted(docs):
        lines = plain_lines(text)
        marked = set()
        for k in range(len(lines) - 2):
            window = tuple(line.strip(" \t\n\x0b\f\r") for line in lines[k : k + 3])
            if window in seen:
                marked |= {k, k + 1, k + 2}
            seen.add(window)
        out[doc_id] = (text if not marked else "".join(line for k, line in enumerate(lines) if k not in marked), len(marked))
    return out


def test_repeated_lines_equal_brute_force(spark):
    rng = random.Random(11)
    line = lambda: f"Line {rng.randrange(12)} of them." + rng.choice(["", " ", "  It has two parts. " * rng.choice([0, 9])])
    docs = [(k, "".join(line() + rng.choice(["\n", "\n\n", " \n"]) for _ in range(rng.randrange(12)))) for k in range(150)]
    docs += [(150, None), (151, ""), (152, "\n"), (153, "Yes. No. See you."), (154, "Well. Yes. No. See you. " + docs[3][1])]
    got = {r.doc_id: (r.text, r.n_removed) for r in remove_repeated_lines(spark.createDataFrame(docs, "doc_id long, text string").repartition(4)).collect()}
    assert got == without_repeats(docs)
    assert sum(n > 0 for _, n in got.values()) > 20 and got[153][1] == 0


def test_lines_of_a_text_join_to_the_text(made_up):
    for r in made_up.select("text", laid_out_lines(F.col("text")).alias("lines")).collect():
        assert "".join(r.lines) == (r.text or "")


@pytest.mark.parametrize("operator", [exact_copies, near_duplicate_groups, remove_repeated_lines, drop_exact_copies, drop_near_duplicates])
def test_empty_table(no_documents, operator):
    assert operator(no_documents).count() == 0
