"""Mixing sources to target weights with a multivariate-hypergeometric splitting tree.

Each source's documents are permuted by a hash and dealt into blocks of about
equal size.  Its target fixes how many blocks the mix takes, whole passes over
the source first.  A binary tree divides these quotas among the output shards:
at every node a multivariate-hypergeometric draw decides how many blocks of
each source go to the left half, so all blocks are given out, each once, as if
one had shuffled them all.  A shard follows the tree from the root to its own
leaf, which tells it which blocks of each source it has.  Its documents are
then shuffled within the shard.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallygraph.session import stage_table, table_path

#: Weights of the sources in code point order, repeated as often as needed.
WEIGHTS = (5.0, 2.0, 1.0)
#: Words of the mix as a share of all words, and of any source at most.
MIX_SHARE = 1.5
MOST_PASSES = 2.0
BLOCK_WORDS = 1 << 16
SHARD_BLOCKS = 256
SEED = 20_260_101

_SPACE = r" \t\n\x0B\f\r"


def word_count(text: Column) -> Column:
    """Runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(f"[^{_SPACE}]++")), F.lit(0)).cast("long")


def source_targets(
    sizes: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = MIX_SHARE, most: float = MOST_PASSES
) -> DataFrame:
    """``sizes`` (source, source_size) with each source's number and its target in words.

    The targets divide ``share`` of all words by weight.  None is above
    ``most`` times its source's size; what that leaves over is divided among
    the other sources by weight.  Sources are ordered by the point at which
    they reach their limit, so one running sum finds the level at which the
    others stand.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    by_limit = Window.orderBy("full_at", "number")
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    levels = (
        sizes.withColumn("number", F.row_number().over(by_name) - 1)
        .withColumn("weight", F.get(cycle, F.col("number") % len(weights)))
        .withColumn("limit", F.col("source_size") * most)
        .withColumn("full_at", F.col("limit") / F.col("weight"))
        .withColumn("wanted", F.sum("source_size").over(everything) * share)
        .withColumn("spent", F.sum("limit").over(by_limit) - F.col("limit"))
        .withColumn("open_weight", F.sum("weight").over(everything) - F.sum("weight").over(by_limit) + F.col("weight"))
        .withColumn("level", (F.col("wanted") - F.col("spent")) / F.col("open_weight"))
    )
    level = F.min(F.when(F.col("full_at") >= F.col("level"), F.struct("full_at", "number", "level"))).over(everything)
    target = F.least("limit", F.coalesce(level["level"] * F.col("weight"), F.col("limit")))
    return levels.select("source", "number", "source_size", target.alias("target"))


def shard_draw(quotas: np.ndarray, shards: int, shard: int, seed: int = SEED) -> tuple[np.ndarray, np.ndarray]:
    """The first block and the number of blocks that ``shard`` gets of each source.

    Every node draws with a generator seeded by its place in the tree, so all
    shards see the same draws on their way down.
    """
    low, high = 0, shards
    left, first = np.asarray(quotas, dtype=np.int64), np.zeros(len(quotas), dtype=np.int64)
    while high - low > 1:
        middle = (low + high) // 2
        taken = int(left.sum()) * (middle - low) // (high - low)
        draw = np.random.default_rng([seed, low, high]).multivariate_hypergeometric(left, taken, method="marginals")
        if shard < middle:
            high, left = middle, draw
        else:
            low, first, left = middle, first + draw, left - draw
    return first, left


def _dealt_blocks(spark: SparkSession, quotas: list[tuple[int, int]], shard_blocks: int) -> DataFrame:
    """number, slot, shard: the shard of every block that the mix takes.  ``quotas`` has one entry per source."""
    numbers, counts = np.array(quotas, dtype=np.int64).reshape(-1, 2).T
    shards = max(1, -(-int(counts.sum()) // shard_blocks))

    def draw(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for shard in batch["id"]:
                first, n = shard_draw(counts, shards, int(shard))
                yield pd.DataFrame({"number": numbers, "first": first, "n": n, "shard": int(shard)})

    ranges = spark.range(shards).mapInPandas(draw, "number int, first long, n long, shard long").where("n > 0")
    return ranges.select("number", F.explode(F.expr("sequence(first, first + n - 1)")).alias("slot"), "shard")


def drawn_documents(
    docs: DataFrame, block_words: int = BLOCK_WORDS, shard_blocks: int = SHARD_BLOCKS, **targets: object
) -> DataFrame:
    """doc, size, source_size, target, taken and shards, one row per document; ``doc`` holds the columns of ``docs``.

    ``taken`` is the number of words that the mix takes of a document, with
    repeats, and ``shards`` names the shard of each copy.  Documents are taken
    whole.  Where a source's target ends within a document, that is taken if
    this brings the source nearer to its target.  Null texts have no words.  Null is a source like any
    other.  Identical rows are treated one by one.
    """
    spark = docs.sparkSession
    own = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc")
    order = F.xxhash64(F.lit(SEED), F.col("doc_id"), F.col("text")).alias("order")
    sized = docs.select(own, F.col("source").alias("from"), word_count(F.col("text")).alias("words"), order)
    sizes = sized.groupBy(F.col("from").alias("source")).agg(F.sum("words").alias("source_size"))
    sources = stage_table(
        source_targets(sizes, **targets).withColumn("blocks", F.ceil(F.greatest(F.col("source_size"), F.lit(1)) / block_words)),
        "mixed_sources",
    )
    dealt = sized.join(sources, F.col("from").eqNullSafe(F.col("source"))).withColumn("block", F.pmod("order", "blocks"))

    in_order = Window.partitionBy("number").orderBy("block")
    filled = dealt.groupBy("number", "block", "source_size", "target").agg(F.sum("words").alias("held"))
    passes = F.when(F.col("source_size") > 0, F.floor(F.round("target") / F.col("source_size"))).otherwise(F.lit(1))
    blocks = stage_table(
        filled.withColumn("passes", passes)
        .withColumn("rest", (F.round("target") - F.col("passes") * F.col("source_size")).cast("long"))
        .withColumn("place", F.row_number().over(in_order) - 1)
        .withColumn("before", F.sum("held").over(in_order) - F.col("held"))
        .withColumn("in_rest", (F.col("before") < F.col("rest")).cast("long")),
        "source_blocks",
    )
    per_source = blocks.groupBy("number").agg(F.count(F.lit(1)).alias("n"), (F.first("passes") * F.count(F.lit(1)) + F.sum("in_rest")).alias("quota"))
    counted = [(r.number, r.n, r.quota) for r in per_source.orderBy("number").collect()]
    shards = _dealt_blocks(spark, [(number, quota) for number, _, quota in counted], shard_blocks)
    copies = (
        blocks.join(per_source.select("number", "n"), "number")
        .where("passes + in_rest > 0")
        .select("number", "block", "rest", "before", "held", "passes", "n", "place",
                F.explode(F.expr("sequence(0L, passes + in_rest - 1)")).alias("pass"))
        .withColumn("slot", F.col("pass") * F.col("n") + F.col("place"))
        .join(shards, ["number", "slot"])
    )
    last = F.when((F.col("pass") == F.col("passes")) & (F.col("before") + F.col("held") > F.col("rest")), F.col("rest") - F.col("before"))
    plan = stage_table(
        copies.groupBy("number", "block").agg(
            F.transform(F.sort_array(F.collect_list(F.struct("pass", "shard"))), lambda c: c["shard"]).alias("shards"),
            F.max(last).alias("cut_after"),
        ),
        "drawn_blocks",
    )
    drawn = dealt.join(plan, ["number", "block"], "left").withColumn("shards", F.coalesce("shards", F.array().cast("array<long>")))
    whole = drawn.where("cut_after is null")
    within = Window.partitionBy("number", "block").orderBy("order").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    middle = F.sum("words").over(within) - F.col("words") / 2
    last = drawn.where("cut_after is not null").withColumn("in_last", middle < F.col("cut_after")).withColumn(
        "shards", F.when(F.col("in_last"), F.col("shards")).otherwise(F.slice("shards", F.lit(1), F.size("shards") - 1))
    )
    taken = (F.col("words") * F.size("shards")).alias("taken")
    return whole.unionByName(last.drop("in_last")).select("doc", F.col("words").alias("size"), "source_size", "target", taken, "shards")


def mix_documents(docs: DataFrame) -> DataFrame:
    """The mixed corpus in the columns of ``docs``: every copy a row, shuffled within its shard."""
    copies = drawn_documents(docs).select("doc", F.posexplode("shards").alias("copy", "shard"))
    shown = copies.select("shard", F.xxhash64(F.lit(SEED), "copy", "doc.doc_id", "doc.text").alias("turn"), "doc")
    shuffled = shown.repartitionByRange("shard", "turn").sortWithinPartitions("shard", "turn")
    return shuffled.select(*[F.col("doc")[c].alias(c) for c in docs.columns])


def mixed_document_amounts(spark: SparkSession, base: str) -> DataFrame:
    """How much of every row of the ``documents`` table the mix takes."""
    docs = spark.read.parquet(table_path(base, "documents"))
    return drawn_documents(docs).select("doc.doc_id", "size", "source_size", "target", "taken")
