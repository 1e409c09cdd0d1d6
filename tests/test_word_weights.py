"""Weights and counts of words per file, whatever the number of tasks."""

from __future__ import annotations

import math
import re

import pytest

from tallygraph.plans import corpus
from tallygraph.sources import tables


@pytest.mark.parametrize("name", ["small", "odd"])
def test_weights_of_files_counted_in_several_stretches(spark, request, monkeypatch, name):
    monkeypatch.setattr(tables, "STRETCH_LINES", 7)
    base = request.getfixturevalue(name)
    counts: dict[str, dict[str, int]] = {}
    for _, path, line in {tuple(r) for r in spark.read.parquet(f"{base}/doc_lines.parquet").select("line_id", "path", "line").collect()}:
        for word in re.findall(r'[^ ,.":\t\n]+', line or ""):
            own = counts.setdefault(path, {})
            own[word.lower()] = own.get(word.lower(), 0) + 1
    files: dict[str, int] = {}
    for own in counts.values():
        for word in own:
            files[word] = files.get(word, 0) + 1
    want = {(p, w): n / sum(own.values()) * math.log(len(counts) / files[w]) for p, own in counts.items() for w, n in own.items()}
    got = {(r.path, r.word): r.tf_idf for r in corpus.tf_idf_per_file(spark, base).collect()}
    assert got.keys() == want.keys()
    assert all(math.isclose(got[k], want[k], abs_tol=1e-12) for k in want)


def test_tasks_grow_in_number_not_in_size(spark, small):
    counts = corpus.stretch_word_counts(spark, small).persist()
    tasks = corpus.tf_idf_table(counts, rows_per_task=counts.count() // 20).rdd.getNumPartitions()
    counts.unpersist()
    assert tasks >= 20
