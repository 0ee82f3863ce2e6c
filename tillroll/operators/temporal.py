"""Joins on time: as-of (nearest event before or after an anchor) and
interval joins.

Spark has no native as-of join. Here it is an equi-join on the entity key
with the time inequality as a residual predicate, followed by a grouped
``min``/``max`` of a struct, which aggregates partially on every task. The
caller is expected to pre-aggregate the event side (for example to distinct
``(key, day, item)`` rows) so a hot key reaches the join already compact;
adaptive execution splits any join partition that is still skewed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def asof_join(anchors: DataFrame, events: DataFrame, key: str, anchor_time: str, event_time: str,
              tie: str, direction: str = "forward", strict: bool = True,
              carry: Sequence[str] = ()) -> DataFrame:
    """For each anchor row, the nearest event of the same ``key`` strictly
    after (``forward``) or before (``backward``) its ``anchor_time``.

    Among events at the same nearest time the one with the smallest numeric
    ``tie`` wins; ``carry`` columns come from that event. Anchors without a
    qualifying event are absent. ``anchors`` must hold one row per ``key``.
    Returns ``key, event_time, tie, *carry``.
    """
    a = anchors.select(key, anchor_time)
    if direction == "forward":
        cond = F.col(event_time) > F.col(anchor_time) if strict else F.col(event_time) >= F.col(anchor_time)
    elif direction == "backward":
        cond = F.col(event_time) < F.col(anchor_time) if strict else F.col(event_time) <= F.col(anchor_time)
    else:
        raise ValueError(f"direction must be 'forward' or 'backward', not {direction!r}")
    joined = events.join(a, key, "inner").where(cond)
    if direction == "forward":
        packed = F.min(F.struct(F.col(event_time).alias("t"), F.col(tie).alias("k"),
                                *[F.col(c) for c in carry]))
        tie_out = F.col("_best.k")
    else:
        # Latest time first, then the smallest tie: negate the tie so one
        # struct maximum expresses both directions.
        packed = F.max(F.struct(F.col(event_time).alias("t"), (-F.col(tie)).alias("k"),
                                *[F.col(c) for c in carry]))
        tie_out = -F.col("_best.k")
    best = joined.groupBy(key).agg(packed.alias("_best"))
    return best.select(key, F.col("_best.t").alias(event_time), tie_out.alias(tie),
                       *[F.col(f"_best.{c}").alias(c) for c in carry])


def interval_join(events: DataFrame, intervals: DataFrame, key: str, event_time: str,
                  start: Column, end: Column, how: str = "inner") -> DataFrame:
    """Events joined to the interval row of the same ``key`` with
    ``start <= event_time <= end`` (both ends inclusive); an equi-join with a
    range residual, never a nested loop."""
    cond = (events[key] == intervals[key]) & F.col(event_time).between(start, end)
    return events.join(intervals, cond, how).drop(intervals[key])
