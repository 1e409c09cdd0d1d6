"""Change logs: the latest event per key decides the current state.

Events may arrive late, twice or out of order; the decision depends only on
event time (``changed_at``) with ties broken by the larger event id, so the
result is the same for any arrival order and applying a log twice changes
nothing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_events(events: DataFrame, keys: Sequence[str], time_col: str = "changed_at", id_col: str = "change_id") -> DataFrame:
    """keys..., op, changed_at of the deciding event of each key.

    ``max_by`` over (time, id) keeps one small struct per key in the
    aggregation buffer and combines map-side.
    """
    order = F.struct(F.col(time_col), F.col(id_col))
    return events.groupBy(*keys).agg(
        F.max_by(F.struct("op", time_col), order).alias("_last")
    ).select(*keys, F.col("_last.op").alias("op"), F.col(f"_last.{time_col}").alias(time_col))


def apply_changes(base: DataFrame, events: DataFrame, keys: Sequence[str] = ("person", "friend")) -> DataFrame:
    """Present edges after the log: base edges without events stay, the rest follow their last event.

    A full outer join on the key keeps both sides distributed; no side is
    assumed small.
    """
    keys = list(keys)
    last = latest_events(events, keys)
    merged = base.select(*keys).distinct().withColumn("_base", F.lit(True)).join(last, keys, "full_outer")
    present = F.when(F.col("op").isNull(), F.col("_base")).otherwise(F.col("op") == F.lit("add"))
    return merged.where(present).select(*keys)
