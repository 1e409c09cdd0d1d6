"""Small document tables made up for the tests."""

from __future__ import annotations

import random

import pytest

#: Columns that the operators use as names of their own.
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, row string, size int, node string, words int"


def made_up_rows(n: int = 120, seed: int = 3) -> list[tuple]:
    """Documents with copies, near copies, nulls, blank texts, repeated rows, a long text and an id that stands twice."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice(["ta", "lo", "mi", "re", "su", "né"]) for _ in range(rng.randint(1, 4)))
    texts = [" ".join(word() for _ in range(rng.randint(1, 90))) for _ in range(n)]
    for k in range(0, n - 10, 6):
        words = texts[k].split()
        words[rng.randrange(len(words))] = "changed"
        texts[k + 1], texts[k + 2] = " ".join(words), "  \n".join(texts[k].split(" "))
    texts += [None, "", " \t\n", "one", "Two  words", " ".join(texts[:40]) + "\n<|endoftext|>   　x"]
    rows = [(i, t, "xx" if i % 2 else None, [None, "a", "b", "ß"][i % 4], len(t or ""), "r", 1, "n", 2) for i, t in enumerate(texts)]
    return [*rows, rows[0], rows[0], (5, "another text under an id that stands twice", None, "a", 1, "r", 1, "n", 2), (None, texts[3], None, "a", 1, "r", 1, "n", 2)]


@pytest.fixture(scope="session")
def made_up(spark):
    return spark.createDataFrame(made_up_rows(), SCHEMA).repartition(3).persist()


@pytest.fixture(scope="session")
def no_documents(spark):
    return spark.createDataFrame([], SCHEMA)
