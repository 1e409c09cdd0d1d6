"""SimHash fingerprints and their links against brute force."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from tallygraph.llm import fingerprints
from tallygraph.llm.fingerprints import close_codes, divided, fingerprint, fingerprint_groups, gray_rank


def plain_fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    hashes = [xxh64_intdigest(b" ".join(words[k : k + 3]), 42) for k in range(max(1, len(words) - 2))] if words else []
    return sum(1 << k for k in range(64) if 2 * sum(h >> k & 1 for h in hashes) > len(hashes))


def components(codes: list[int]) -> list[int]:
    group = list(range(len(codes)))
    for a in range(len(codes)):
        for b in range(a):
            if group[a] != group[b] and (codes[a] ^ codes[b]).bit_count() <= 2:
                old, new = group[a], group[b]
                group = [new if g == old else g for g in group]
    return group


def expected(rows):
    codes = [plain_fingerprint(r.text) for r in rows]
    group = components(codes)
    least = {}
    for r, g in zip(rows, group):
        if r.doc_id is not None:
            least[g] = min(r.doc_id, least.get(g, r.doc_id))
    return Counter((r.doc_id, f"{c:016x}", least.get(g)) for r, c, g in zip(rows, codes, group))


def test_documents_equal_brute_force(made_up):
    rows = made_up.select("doc_id", "text").collect()
    assert Counter(map(tuple, fingerprint_groups(made_up).collect())) == expected(rows)


def test_text_in_blocks(monkeypatch):
    texts = ["", " \n", "One", "one\ttwo", "a b c", " ".join(random.Random(4).choices(["Ab", "é", "c" * 9, "d"], k=300))]
    whole = [fingerprint(t) for t in texts]
    monkeypatch.setattr(fingerprints, "TEXT_BLOCK", 5)
    assert [fingerprint(t) for t in texts] == whole == [plain_fingerprint(t) for t in texts]


def family(n: int, seed: int) -> np.ndarray:
    """Different codes that are made from a few others by changing some of their bits."""
    rng = random.Random(seed)
    codes = {rng.getrandbits(64) for _ in range(4)}
    while len(codes) < n:
        codes.add(rng.choice(sorted(codes)[:50]) ^ sum({1 << rng.randrange(64) for _ in range(rng.randint(1, 4))}))
    return np.array(sorted(codes), np.uint64)


def test_index_finds_all_close_codes():
    codes = family(900, 1)
    codes = codes[np.argsort(gray_rank(codes))]
    starts = np.repeat([0, 1, 300], [1, 299, 600])
    got = {(int(a), int(b)) for block in close_codes(codes, starts) for a, b in zip(*block)}
    ints = codes.tolist()
    want = {(a, b) for b in range(900) for a in range(b) if starts[a] == starts[b] and (ints[a] ^ ints[b]).bit_count() <= 2}
    assert got == want and len(want) > 300


def test_gray_neighbours_differ_in_one_bit():
    codes = np.arange(64, dtype=np.uint64)
    ordered = codes[np.argsort(gray_rank(codes))]
    assert set(np.bitwise_count(ordered[1:] ^ ordered[:-1]).tolist()) == {1}


def test_overfull_groups_are_divided_without_losing_links(spark):
    codes = family(700, 2)
    table = spark.createDataFrame([(int(c),) for c in codes.view(np.int64)], "code long")
    groups = fingerprints._field_groups(table, group_members=60)
    assert groups.groupBy("field", "value").count().agg({"count": "max"}).first()[0] <= 60
    together = groups.repartition("field", "value").sortWithinPartitions("field", "value").mapInArrow(fingerprints._links, "a long, b long")
    got = {frozenset(map(int, r)) for r in together.collect()}
    ints = codes.view(np.int64).tolist()
    assert got == {frozenset((a, b)) for a in ints for b in ints if a < b and ((a ^ b) % 2**64).bit_count() <= 2}


def test_fields_share_out_all_bits():
    for field in (0, *divided(0)):
        parts = [p % 2**64 & ~(field % 2**64) for p in divided(field)]
        assert sum(parts) == ~field % 2**64 and max(p.bit_count() for p in parts) <= 22


def test_empty_table(no_documents):
    assert fingerprint_groups(no_documents).count() == 0


@pytest.mark.parametrize("text", [None, "", "\t"])
def test_texts_without_words_are_linked(spark, text):
    docs = spark.createDataFrame([(4, text), (9, None)], "doc_id long, text string")
    assert sorted(map(tuple, fingerprint_groups(docs).collect())) == [(4, "0" * 16, 4), (9, "0" * 16, 4)]
