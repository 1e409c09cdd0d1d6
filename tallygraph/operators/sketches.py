"""Bounded-memory summaries: heavy hitters and similarity sketches.

Distinct counts, quantiles and heavy hitters use Spark's built-in aggregates.
This module gives the last a plain interface and adds a summary that Spark does
not ship:

* ``minhash_similar_pairs``: banded MinHash locality-sensitive hashing to find
  pairs of sets with high Jaccard similarity without forming all pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallygraph.operators.pairs import member_pairs
from tallygraph.session import stage_table


def heavy_hitters(words: DataFrame, k: int, capacity: int = 8192) -> DataFrame:
    """The ``k`` words with the largest estimated counts: word, est_cnt.

    Spark's frequent-items sketch keeps at most ``capacity`` words per task and
    merges them; an estimate is off by at most about ``3.5 / capacity`` of all
    words.
    """
    top = words.agg(F.expr(f"approx_top_k(word, {int(k)}, {int(capacity)})").alias("top"))
    return top.select(F.explode("top").alias("t")).select(F.col("t.item").alias("word"), F.col("t.count").alias("est_cnt"))


def minhash_similar_pairs(
    sets: DataFrame,
    bands: int = 80,
    rows_per_band: int = 3,
    min_similarity: float = 0.5,
) -> DataFrame:
    """Pairs (person_a < person_b) of similar sets: person_a, person_b, est_jaccard.

    ``sets`` holds one row per (person, friend) element.  Each person gets
    ``bands * rows_per_band`` MinHash values; two people become candidates when
    all values of one band agree.  Candidates are then scored by their exact
    Jaccard similarity (the sketch only prunes the pair space), and those at
    or above ``min_similarity`` are kept.  A pair with similarity ``s`` is a
    candidate with probability ``1 - (1 - s**r)**b``; with the defaults it is
    missed at ``s = 0.6`` once in 300 million.
    """
    elems = stage_table(sets.select("person", "friend").distinct(), "set_elements")
    # With a person's elements in one task, the minima need no shuffle of their own.
    signatures = elems.repartition("person").groupBy("person").agg(
        *[F.min(F.xxhash64("friend", F.lit(h))).alias(f"h{h}") for h in range(bands * rows_per_band)]
    )
    buckets = F.array(*[
        F.xxhash64(F.lit(band), *[f"h{band * rows_per_band + row}" for row in range(rows_per_band)]) for band in range(bands)
    ])
    # Most buckets hold one person; only the others go on to be paired.
    band_keys = (
        signatures.select("person", F.explode(buckets).alias("bucket"))
        .withColumn("held", F.count(F.lit(1)).over(Window.partitionBy("bucket")))
        .where("held > 1").select("bucket", "person")
    )
    candidates = (
        member_pairs(band_keys, ["bucket"], "person", with_repeats=False)
        .select("person_a", "person_b").distinct()
    )
    sizes = elems.groupBy("person").agg(F.count(F.lit(1)).alias("n"))
    # Intersections of candidate pairs only: each friend of a is looked up in b's set.
    common = (
        candidates.join(elems.select(F.col("person").alias("person_a"), "friend"), "person_a")
        .join(elems.select(F.col("person").alias("person_b"), "friend"), ["person_b", "friend"], "left_semi")
        .groupBy("person_a", "person_b").agg(F.count(F.lit(1)).alias("inter"))
    )
    scored = (
        common.join(sizes.select(F.col("person").alias("person_a"), F.col("n").alias("na")), "person_a")
        .join(sizes.select(F.col("person").alias("person_b"), F.col("n").alias("nb")), "person_b")
        .select("person_a", "person_b",
                (F.col("inter") / (F.col("na") + F.col("nb") - F.col("inter"))).alias("est_jaccard"))
    )
    return scored.where(F.col("est_jaccard") >= F.lit(min_similarity))
