"""Near-duplicate documents by b-bit MinHash.

A document is the set of its distinct five-word shingles.  1024 minima of that
set are taken.  Groups of four full minima form 32 bands, and documents that
share a band are candidates: a pair at similarity 0.75 shares none with a
chance of 5 in a million.  Of every minimum only two bits of
its hash are kept; packed in 32 64-bit words, they give an estimate of the
similarity by XOR and bit counts, corrected for bits that agree by accident.  Candidates
whose estimate is far below the threshold go, the others are compared on
their full shingle sets.

Groups of similar documents can be large, so pairs within a group are never
listed.  Documents with equal sets become one node first.  In every band the
members are compared with the band's first member; the confirmed links form
components.  Then only members that a band's first member doesn't reach are
compared with members of other components.  A link between two members of
one component changes nothing, so no link that matters is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallygraph.llm.row_choice import without_copies
from tallygraph.llm.word_hashes import mix, shingle_sets
from tallygraph.operators.components import component_stars
from tallygraph.session import stage_table, table_path

BANDS, BAND_ROWS = 32, 4
MINIMA = 1024
KEPT_BITS = 2
SIMILAR_PERCENT = 75
#: Candidates estimated below this are not compared: four standard errors under the threshold.
LEAST_ESTIMATE = 0.685

_seeded = np.random.default_rng(7)
_FACTORS = _seeded.integers(0, 1 << 31, MINIMA, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_BAND_FACTORS = _seeded.integers(0, 1 << 63, (BANDS, BAND_ROWS), dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BIT_PLACES = np.uint64(KEPT_BITS) * np.arange(64 // KEPT_BITS, dtype=np.uint64)
SIGNATURE_WORDS = MINIMA * KEPT_BITS // 64


def minima(shingles: np.ndarray) -> np.ndarray:
    """The smallest value of the set under each of 1024 permutations of 32-bit numbers."""
    low = np.full(MINIMA, 0xFFFFFFFF, dtype=np.uint32)
    values = (shingles >> np.uint64(32)).astype(np.uint32)
    for at in range(0, len(values), 128):
        np.minimum(low, (_FACTORS[:, None] * values[None, at : at + 128]).min(axis=1), out=low)
    return low


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        n, high, low, bands, bits = [], [], [], [], []
        for shingles in shingle_sets(batch.column("text")):
            n.append(len(shingles))
            high.append(int(shingles.sum(dtype=np.uint64).view(np.int64)))
            low.append(int(mix(shingles ^ np.uint64(0xA5A5A5A5)).sum(dtype=np.uint64).view(np.int64)))
            if not len(shingles):
                bands.append(None)
                bits.append(None)
                continue
            least = minima(shingles).astype(np.uint64)
            bands.append(mix((least[: BANDS * BAND_ROWS].reshape(BANDS, BAND_ROWS) * _BAND_FACTORS).sum(axis=1)).view(np.int64))
            # The lowest bits of the minima themselves would agree for all odd factors or for none.
            kept = (mix(least) & np.uint64((1 << KEPT_BITS) - 1)).reshape(SIGNATURE_WORDS, -1)
            bits.append((kept << _BIT_PLACES).sum(axis=1, dtype=np.uint64).view(np.int64))
        yield pa.RecordBatch.from_arrays(
            [batch.column("id"), pa.array(n, pa.int64()), pa.array(high, pa.int64()), pa.array(low, pa.int64()),
             pa.array(bands, pa.list_(pa.int64())), pa.array(bits, pa.list_(pa.int64()))],
            names=["id", "n_shingles", "high", "low", "bands", "bits"],
        )


def estimated_similarity(a: Column, b: Column) -> Column:
    """Similarity estimated from two packed signatures.

    Minima that differ still agree in their kept bits with chance
    ``2**-KEPT_BITS``; the estimate takes those agreements out.
    """
    differing = F.lit(0)
    for k in range(SIGNATURE_WORDS):
        x = a[k].bitwiseXOR(b[k])
        either = x.bitwiseOR(F.shiftrightunsigned(x, 1)).bitwiseAND(F.lit(0x5555555555555555))
        differing = differing + F.bit_count(either)
    by_accident = 2.0**-KEPT_BITS
    return (F.lit(1.0) - differing / F.lit(float(MINIMA)) - by_accident) / (1.0 - by_accident)


def _node_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keep the rows whose text has the node's shingle set; an id may stand on rows with different texts."""
    for batch in batches:
        high = np.array([int(s.sum(dtype=np.uint64).view(np.int64)) for s in shingle_sets(batch.column("text"))], dtype=np.int64)
        same = high == batch.column("high").to_numpy(zero_copy_only=False)
        yield batch.select(["node", "text"]).filter(pa.array(same))


def _confirmed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        similar = []
        for a, b in zip(shingle_sets(batch.column("text_a")), shingle_sets(batch.column("text_b"))):
            shared = len(a) + len(b) - len(np.union1d(a, b))
            similar.append(100 * shared >= SIMILAR_PERCENT * (len(a) + len(b) - shared))
        yield batch.select(["a", "b"]).filter(pa.array(similar, pa.bool_()))


def _confirm(pairs: DataFrame, nodes: DataFrame, docs: DataFrame) -> DataFrame:
    """The pairs (a, b) of nodes whose full shingle sets are similar enough."""
    named = stage_table(pairs.select("a", "b").distinct(), "similar_pairs")
    asked = named.select(F.col("a").alias("node")).distinct().union(named.select("b").distinct()).distinct()
    wanted = nodes.join(asked, "node", "left_semi").select("node", "high", F.col("id").alias("node_id"))
    texts = stage_table(
        docs.join(wanted, F.col("id").eqNullSafe(F.col("node_id")))
        .select("node", "high", "text")
        .mapInArrow(_node_texts, "node long, text string")
        .dropDuplicates(["node"]),
        "similar_texts",
    )
    both = named.join(texts.select(F.col("node").alias("a"), F.col("text").alias("text_a")), "a").join(
        texts.select(F.col("node").alias("b"), F.col("text").alias("text_b")), "b"
    )
    return stage_table(both.select("a", "b", "text_a", "text_b").mapInArrow(_confirmed, "a long, b long"), "similar_links")


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id, kept.

    ``component_id`` is the smallest id reachable over links of at least 75%
    shared shingles, the document itself included; ``kept`` marks the
    documents that bear their component's id.  A null or blank text has no
    shingles and links with nothing.  Rows without an id take part like
    others; a component of such rows alone has no id.  Rows that repeat an id
    are treated one by one, and columns other than the two named are ignored.
    """
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    id_type = docs.schema["id"].dataType.simpleString()
    sketches = stage_table(
        docs.mapInArrow(
            _sketches, f"id {id_type}, n_shingles long, high long, low long, bands array<long>, bits array<long>"
        ),
        "sketches",
    )
    same_set = ["n_shingles", "high", "low"]
    nodes = stage_table(
        sketches.where("n_shingles > 0").groupBy(*same_set)
        .agg(F.min("id").alias("id"), F.first("bands").alias("bands"), F.first("bits").alias("bits"))
        .withColumn("node", F.monotonically_increasing_id()),
        "shingle_sets",
    )
    members = nodes.select("node", F.explode("bands").alias("band"))
    firsts = stage_table(
        members.groupBy("band").agg(F.min("node").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n"),
        "shared_bands",
    )
    bits = nodes.select("node", "bits")
    grouped = stage_table(members.join(firsts, "band"), "band_members")
    close = estimated_similarity(F.col("bits_a"), F.col("bits_b")) >= LEAST_ESTIMATE
    to_first = (
        grouped.where("node != first").select(F.col("first").alias("a"), F.col("node").alias("b")).distinct()
        .join(bits.select(F.col("node").alias("a"), F.col("bits").alias("bits_a")), "a")
        .join(bits.select(F.col("node").alias("b"), F.col("bits").alias("bits_b")), "b")
        .where(close)
    )
    links = _confirm(to_first, nodes, docs)
    stars = component_stars(links)

    component = stars.select(F.col("vertex").alias("node"), "component")
    of_first = stars.select(F.col("vertex").alias("first"), F.col("component").alias("first_component"))
    placed = (
        grouped.join(component, "node", "left").join(of_first, "first", "left")
        .select("band", "node", F.coalesce("component", "node").alias("component"),
                F.coalesce("first_component", "first").alias("first_component"))
    )
    sketched = nodes.select("node", "bits", "bands")
    apart = stage_table(placed.where("component != first_component").join(sketched, "node"), "unreached_members")
    if not apart.isEmpty():
        others = placed.join(apart.select("band").distinct(), "band", "left_semi").join(sketched, "node")
        left = apart.select("band", *[F.col(c).alias(f"{c}_a") for c in ("node", "component", "bits", "bands")])
        right = others.select("band", *[F.col(c).alias(f"{c}_b") for c in ("node", "component", "bits", "bands")])
        # Of all bands that two members share, the first brings them together.
        shared = F.filter(F.arrays_zip("bands_a", "bands_b"), lambda z: z["bands_a"] == z["bands_b"])
        met = (F.col("component_a") != F.col("component_b")) & close & (shared[0]["bands_a"] == F.col("band"))
        across = left.join(right, "band").where(met).select(F.col("node_a").alias("a"), F.col("node_b").alias("b"))
        across = across.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
        links = links.unionByName(_confirm(across.distinct().join(links, ["a", "b"], "left_anti"), nodes, docs))
        stars = component_stars(links)

    placed = nodes.select("node", "id", *same_set).join(stars.withColumnRenamed("vertex", "node"), "node", "left").select(
        "id", *same_set, F.coalesce("component", "node").alias("component")
    )
    smallest = placed.groupBy("component").agg(F.min("id").alias("component_id"))
    groups = stage_table(placed.join(smallest, "component").select(*same_set, "component_id"), "near_duplicate_groups")
    found = sketches.select("id", *same_set).join(groups, same_set, "left")
    component_id = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("id"))
    return found.select(
        F.col("id").alias("doc_id"), "n_shingles", component_id.alias("component_id"),
        F.col("id").eqNullSafe(component_id).alias("kept"),
    )


def near_duplicate_documents(spark: SparkSession, base: str) -> DataFrame:
    """Near-duplicate groups of the ``documents`` table."""
    return near_duplicate_groups(spark.read.parquet(table_path(base, "documents")))


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each near-duplicate group, the one with the smallest id.

    Of rows that share an id, and of those without one, each is judged by its own text.
    """
    return without_copies(docs, near_duplicate_groups)
