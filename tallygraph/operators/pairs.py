"""Pairs of members that share a group, with hot groups split across tasks.

The common-friends family joins the edge list with itself on the friend:
every two people listing the same friend form a pair.  A friend listed by
``d`` people yields about ``d*d/2`` pair rows, so one popular account can
put a quadratic amount of work into a single task even though its input is
small.  Adaptive skew handling looks at input bytes only, so it cannot see
this.  ``salted_join`` therefore measures group sizes first and splits each
hot group: the left side of a hot group is spread over ``n`` salts by a hash
of one column, and the right side is copied to each of the ``n`` salts.  No
row is dropped and no group is capped; only the work is spread.

For a self-join of a group with ``d`` members (``member_pairs``) the split
is a square grid: each member goes to one row of an ``s x s`` grid on the
left and one column on the right and is copied ``s`` times per side, so every
pair meets in exactly one cell and each cell holds about ``(d/s)**2`` pairs.

The hot-group table is broadcast only after its row count is checked against
``max_hot_groups``; a larger table is joined by a shuffle instead, so every
hot group is split whatever their number.  When no group is hot the pairs
come from a plain self-join on the group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallygraph.session import stage_table

# Rows of one side per task above which a group is split.
HOT_GROUP_ROWS = 5_000
# Largest hot-group table that is broadcast; a larger one is shuffled.
MAX_HOT_GROUPS = 10_000


def hot_groups(
    df: DataFrame,
    keys: Sequence[str],
    hot_rows: int = HOT_GROUP_ROWS,
) -> DataFrame:
    """Groups of ``df`` with more than ``hot_rows`` rows and the pieces to split each into.

    The row count per group is aggregated map-side first.
    """
    sizes = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows"))
    pieces = F.ceil(F.col("_rows") / F.lit(hot_rows)).cast("int")
    return sizes.where(F.col("_rows") > F.lit(hot_rows)).select(*keys, pieces.alias("_n_salt"))


def hot_side(hot: DataFrame, max_hot_groups: int = MAX_HOT_GROUPS) -> DataFrame:
    """The hot-group table marked for broadcast when it has at most ``max_hot_groups`` rows.

    A larger table is left to a shuffle join, so no hot group goes unsplit.
    """
    small = hot.limit(max_hot_groups + 1).count() <= max_hot_groups
    return F.broadcast(hot) if small else hot


def tag_salts(df: DataFrame, keys: Sequence[str], hot: DataFrame) -> DataFrame:
    """``df`` with ``_n_salt``: the pieces its key is split into (1 unless hot)."""
    return df.join(hot, list(keys), "left").withColumn(
        "_n_salt", F.coalesce(F.col("_n_salt"), F.lit(1))
    )


def spread_side(tagged: DataFrame, spread: str) -> DataFrame:
    """Each row of a hot key goes to one salt, chosen by a hash of ``spread``."""
    return tagged.withColumn(
        "_salt", F.pmod(F.xxhash64(F.col(spread)), F.col("_n_salt").cast("bigint")).cast("int")
    ).drop("_n_salt")


def copied_side(tagged: DataFrame) -> DataFrame:
    """Each row of a hot key is copied to every salt of its key."""
    return tagged.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.col("_n_salt") - 1))).drop("_n_salt")


def salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    spread: str,
    hot_rows: int = HOT_GROUP_ROWS,
    max_hot_groups: int = MAX_HOT_GROUPS,
) -> DataFrame:
    """Inner equi-join on ``keys`` that splits hot keys of ``left``.

    Left rows of a hot key go to one of ``n`` salts by a hash of ``spread``;
    right rows of that key are copied to all ``n`` salts.  The result equals
    ``left.join(right, keys)``.
    """
    keys = list(keys)
    hot = hot_side(hot_groups(left, keys, hot_rows), max_hot_groups)
    lt = spread_side(tag_salts(left, keys, hot), spread)
    rt = copied_side(tag_salts(right, keys, hot))
    return lt.join(rt, [*keys, "_salt"]).drop("_salt")


def member_pairs(
    members: DataFrame,
    group: Sequence[str],
    member: str,
    carry: Sequence[str] = (),
    member_extra: Sequence[str] = (),
    with_repeats: bool = True,
    hot_rows: int = HOT_GROUP_ROWS,
    max_hot_groups: int = MAX_HOT_GROUPS,
) -> DataFrame:
    """Every two members of a group: group..., carry..., person_a, person_b, k.

    ``person_a <= person_b`` by code point.  With ``with_repeats``, a member
    appearing ``m`` times and another appearing ``n`` times give their pair
    weight ``k = m*n``, and a member appearing ``m > 1`` times pairs with
    itself with weight ``m*(m-1)/2``; that is exactly the number of position
    pairs ``i < j`` in the group's sorted member list.  Without it, members are
    taken once each and only ``person_a < person_b`` pairs appear, with
    ``k = 1``.  ``member_extra`` columns (fixed per member) come out suffixed
    ``_a`` and ``_b``.
    """
    group = list(group)
    cols = [*group, member, *carry, *member_extra]
    if with_repeats:
        weighted = members.groupBy(*cols).agg(F.count(F.lit(1)).alias("_m"))
    else:
        weighted = members.select(*cols).distinct().withColumn("_m", F.lit(1).cast("bigint"))

    # The aggregated members feed the group sizes and both join sides.  They
    # are written once to the shared work folder, so the input is read,
    # parsed and shuffled once instead of once per use.
    weighted = stage_table(weighted, "pair_members")
    hot = hot_groups(weighted, group, hot_rows)
    if hot.limit(1).count() == 0:
        # No group is hot: a plain self-join on the group.
        a = weighted.select(*group, *carry, F.col(member).alias("person_a"), F.col("_m").alias("_ma"),
                            *[F.col(c).alias(f"{c}_a") for c in member_extra])
        b = weighted.select(*group, F.col(member).alias("person_b"), F.col("_m").alias("_mb"),
                            *[F.col(c).alias(f"{c}_b") for c in member_extra])
        joined = a.join(b, group)
    else:
        tagged = tag_salts(weighted, group, hot_side(hot, max_hot_groups))
        # Grid cell of a pair: the row of its left member, the column of its right one.
        n = F.col("_n_salt")
        every = F.explode(F.sequence(F.lit(0), n - 1))
        a = tagged.select(
            *group, *carry, F.col(member).alias("person_a"), F.col("_m").alias("_ma"),
            *[F.col(c).alias(f"{c}_a") for c in member_extra],
            F.pmod(F.xxhash64(F.col(member), F.lit(1)), n.cast("bigint")).cast("int").alias("_i"),
            every.alias("_j"),
        )
        b = tagged.select(
            *group, F.col(member).alias("person_b"), F.col("_m").alias("_mb"),
            *[F.col(c).alias(f"{c}_b") for c in member_extra],
            every.alias("_i"),
            F.pmod(F.xxhash64(F.col(member), F.lit(2)), n.cast("bigint")).cast("int").alias("_j"),
        )
        joined = a.join(b, [*group, "_i", "_j"]).drop("_i", "_j")
    same = F.col("person_a") == F.col("person_b")
    keep = F.col("person_a") < F.col("person_b")
    if with_repeats:
        keep = keep | (same & (F.col("_ma") > 1))
    weight = F.when(same, F.col("_ma") * (F.col("_ma") - 1) / 2).otherwise(
        F.col("_ma") * F.col("_mb")
    ).cast("bigint")
    return joined.where(keep).withColumn("k", weight).drop("_ma", "_mb")


def collect_repeated(label: Column | str, k: Column | str) -> Column:
    """Aggregate: every label repeated ``k`` times, sorted ascending."""
    lab = F.col(label) if isinstance(label, str) else label
    kk = F.col(k) if isinstance(k, str) else k
    return F.array_sort(F.flatten(F.collect_list(F.array_repeat(lab, kk.cast("int")))))
