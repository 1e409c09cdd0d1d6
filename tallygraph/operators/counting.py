"""Counting, totals, rankings and top-k over DataFrames.

Counts are 64-bit and aggregated partially on the map side before the
shuffle, so a hot word costs one partial row per task, not one row per
occurrence.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Rows are dealt out to so many tasks that each gets about this many, whatever the size of the input.
ROWS_PER_TASK = 1_000_000


def deal_out(df: DataFrame, rows: int, *keys: str, rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """``df``, which has about ``rows`` rows, in partitions by ``keys`` that fit a task's memory."""
    return df.repartition(rows // rows_per_task + 1, *keys)


def explode_words(df: DataFrame, tokens: Column, keep: Sequence[str] = (), name: str = "word") -> DataFrame:
    """One row per token, keeping the ``keep`` columns."""
    return df.select(*keep, F.explode(tokens).alias(name))


def sum_by_key(df: DataFrame, keys: Sequence[str] | str, value: str | None = None, name: str = "cnt") -> DataFrame:
    """Rows per key (or the sum of ``value``) as a 64-bit count."""
    keys = [keys] if isinstance(keys, str) else list(keys)
    agg = F.count(F.lit(1)) if value is None else F.sum(value)
    return df.groupBy(*keys).agg(agg.cast("bigint").alias(name))


def count_tokens(
    lines: DataFrame,
    tokenizer: Callable[[Column], Column],
    line_col: str = "line",
    keep: Sequence[str] = (),
) -> DataFrame:
    """Occurrences of each token (per ``keep`` group): keep..., word, cnt."""
    words = explode_words(lines, tokenizer(F.col(line_col)), keep)
    return sum_by_key(words, [*keep, "word"])


def line_and_field_totals(lines: DataFrame, fields: Column, keys: Sequence[str] = ()) -> DataFrame:
    """Number of lines and of fields (``n_lines``, ``n_words``), without exploding.

    With no keys the result is exactly one row, (0, 0) on empty input.
    """
    aggs = [
        F.count(F.lit(1)).cast("bigint").alias("n_lines"),
        F.coalesce(F.sum(F.size(fields)), F.lit(0)).cast("bigint").alias("n_words"),
    ]
    if keys:
        return lines.groupBy(*keys).agg(*aggs)
    return lines.agg(*aggs)


def column_total(df: DataFrame, column: str) -> int:
    """Sum of one column as a job counter: one partial sum per task, one number to the driver.

    Counters are computed as one-row aggregates rather than Spark observations:
    in Spark 4.1 a session that has run an observed query can no longer
    serialize ML model transforms.
    """
    return int(df.agg(F.coalesce(F.sum(column), F.lit(0))).first()[0])


def top_k_per_group(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[Column],
    k: int,
    rank_name: str = "rank",
    spread: Column | None = None,
    buckets: int = 16,
) -> DataFrame:
    """The first ``k`` rows of each group by ``order``, numbered 1..k.

    For ``k`` up to ``spark.sql.optimizer.windowGroupLimitThreshold`` Spark
    plans a partial window group limit: every map task keeps at most ``k``
    rows per group before the shuffle, so a hot group sends at most ``k`` rows
    per task.  Above that threshold (or with the limit switched off) a large
    group is first cut to ``k`` rows inside ``buckets`` sub-groups (by a hash
    of ``spread``), so no task sorts a whole hot group.
    """
    group = list(group)
    threshold = int(df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold", "1000"))
    if spread is not None and buckets > 1 and not 0 <= k <= threshold:
        sub = F.pmod(F.xxhash64(spread), F.lit(buckets))
        pre = df.withColumn("_bucket", sub)
        w_pre = Window.partitionBy(*group, "_bucket").orderBy(*order)
        df = pre.withColumn("_r", F.row_number().over(w_pre)).where(F.col("_r") <= k).drop("_r", "_bucket")
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_name, F.row_number().over(w)).where(F.col(rank_name) <= k)


def union_inputs(*dfs: DataFrame) -> DataFrame:
    """UNION ALL of inputs with the same columns."""
    out = dfs[0]
    for d in dfs[1:]:
        out = out.unionByName(d)
    return out


def sort_by_key(df: DataFrame, key: str) -> DataFrame:
    """Rows ordered by the key's code points, the order a sorted shuffle produces."""
    return df.orderBy(F.asc(key))
