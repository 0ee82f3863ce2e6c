"""Ranking building blocks with an explicit tie policy.

They are written so that no step gathers a whole fact table, or one hot key
of it, into a single task: "best row per key" is a partial aggregate of a
struct (combined map-side before the shuffle), and "all rows tied for the
top" compares against an aggregated maximum instead of ranking every row
through an unpartitioned window.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def best_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str], carry: Sequence[str] = (),
                 largest: bool = False, alias: str = "_best") -> DataFrame:
    """One row per ``keys``: the row with the smallest (or ``largest``)
    ``order`` tuple, with ``carry`` columns taken from that same row.

    Ties on ``order`` are broken by the ``carry`` columns in the given order;
    NULLs compare lowest, so filter them first when they must not win.
    This is a grouped ``min``/``max`` of a struct, so Spark aggregates
    partially on each map task and a hot key costs one row per task.
    """
    fields = list(order) + [c for c in carry if c not in order]
    packed = F.struct(*[F.col(c) for c in fields])
    agg = F.max(packed) if largest else F.min(packed)
    out = df.groupBy(*keys).agg(agg.alias(alias))
    return out.select(*keys, *[F.col(f"{alias}.{c}").alias(c) for c in fields])


def top_with_ties(df: DataFrame, measure: str, partition: Sequence[str] = ()) -> DataFrame:
    """Rows whose ``measure`` equals the largest ``measure`` of their
    partition (of the whole frame when ``partition`` is empty); ties are all
    kept.

    With no partition the maximum is a one-row global aggregate joined back by
    value, so the rows never funnel through a single window task.
    """
    if partition:
        w = Window.partitionBy(*partition)
        return (df.withColumn("_top", F.max(measure).over(w))
                .where(F.col(measure) == F.col("_top")).drop("_top"))
    top = df.agg(F.max(measure).alias("_top"))
    return df.join(top, F.col(measure) == F.col("_top"), "inner").drop("_top")


def top_k(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """The first ``k`` rows of an ordering; planned as a per-partition top-k
    followed by one small merge (``TakeOrderedAndProject``)."""
    return df.orderBy(*order).limit(k)


def dense_rank_within(df: DataFrame, partition: Sequence[str], order: Sequence[Column],
                      name: str = "rank") -> DataFrame:
    """Add the dense rank of each row within its partition."""
    w = Window.partitionBy(*partition).orderBy(*order)
    return df.withColumn(name, F.dense_rank().over(w))
