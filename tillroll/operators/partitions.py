"""Dividing rows for steps that hold a whole partition in memory."""

from __future__ import annotations

from math import ceil

from pyspark.sql import DataFrame

#: Rows of a partition, of which an aggregate or sort needs some ten megabytes.
_ROWS = 200_000


def small_partitions(rows: DataFrame) -> int:
    """The number of partitions that hold ``rows`` in small parts, however many rows
    there are. Counts them, which for Parquet reads only the files' footers.

    Never fewer than the session's own shuffles have: Spark would divide the rows again
    for a join.
    """
    conf = rows.sparkSession.conf
    usual = conf.get("spark.sql.shuffle.partitions")
    first = conf.get("spark.sql.adaptive.coalescePartitions.initialPartitionNum", None)
    return max(int(usual), int(first or 0), ceil(rows.count() / _ROWS))


def divide_by(rows: DataFrame, *keys: str) -> DataFrame:
    """``rows`` hash-partitioned by ``keys`` into ``small_partitions``.

    As their number is given, adaptive execution doesn't merge them. Merged, they
    grow up to 64 MB of compressed rows, for which an aggregate or sort takes more than
    ten times the memory.
    """
    return rows.repartition(small_partitions(rows), *keys)
