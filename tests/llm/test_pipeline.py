"""The corpus pipeline from raw documents to packed sequences."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import corpus_pipeline
from tallygraph.llm.toxicity import drop_toxic_documents


def test_stages_in_a_row(spark, small):
    docs = spark.read.parquet(f"{small}/documents.parquet")
    kept = [docs]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept.append(stage(spark, kept[-1], small).persist())
        assert kept[-1].columns == docs.columns, name
    texts = [[r.text or "" for r in table.collect()] for table in kept]
    assert len(texts[1]) > 0.8 * len(texts[0])
    plain = [re.sub(r"[\x20\x09-\x0D]+", " ", t) for t in texts[2]]
    assert set(plain) == {re.sub(r"[\x20\x09-\x0D]+", " ", t) for t in texts[1]} and len(set(plain)) == len(plain)
    assert set(texts[4]) <= set(texts[3]) <= set(texts[2]) and max(Counter(texts[4]).values()) == 2

    packed = corpus_pipeline.run(spark, small).collect()
    pieces, used = defaultdict(set), Counter()
    for r in packed:
        pieces[r.doc_id].add(r.piece)
        used[r.sequence_id] += r.length
    assert pieces.keys() == {r.doc_id for r in kept[4].collect()}
    assert max(used.values()) <= 2048 and len(used) <= 1.01 * sum(used.values()) / 2048 + 1


def test_toxic_rows_go_one_by_one(spark):
    # Made-up texts: the word "gruntz" marks the toxic ones.  Ids repeat or are missing.
    clean, toxic = "a calm walk by the river number", "you are a gruntz and nothing else number"
    docs = [(k, f"{toxic if k % 4 == 0 else clean} w{k} x{k * 7} y{k * 13} z{k}") for k in range(400)]
    labels = spark.createDataFrame([(k, int(k % 4 == 0)) for k in range(400)] + [(None, 1), (3, None)], "doc_id long, toxic int")
    odd = [(1, toxic), (1, clean), (None, toxic), (None, clean), (2, None), (2, "")]
    kept = drop_toxic_documents(spark.createDataFrame(docs + odd, "doc_id long, text string"), labels).collect()
    assert Counter(map(tuple, kept)) == Counter([d for d in docs + odd if "gruntz" not in (d[1] or "")])
