"""Running the streaming reports over a landing folder of Parquet files.

Files land in arrival order; the file source picks them up oldest first,
``files_per_batch`` at a time, and each run processes whatever has landed
since the last run (``availableNow``), resuming from the query's checkpoint.
Results are returned as the written tables read back. ``state_partitions``
sets the shuffle partitions of a stream when it first starts, and so those of
its state store; size it to the stream's data, as for any shuffle.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tillroll.session import stream_checkpoint
from tillroll.sources.schemas import CUSTOMER_ORDERS, PURCHASES, RATING_FEED, RUNNER_ORDERS
from tillroll.sources.tables import TableStore
from tillroll.streaming import reports


@contextmanager
def _stream_partitions(spark: SparkSession, partitions: int | None) -> Iterator[None]:
    """Start a stream with ``partitions`` shuffle partitions. A streaming
    query runs on a copy of the session taken at start, and its state
    partitioning is then fixed in its checkpoint, so the setting is applied
    only while the query starts and the caller's session is restored."""
    if partitions is None:
        yield
        return
    key = "spark.sql.shuffle.partitions"
    old = spark.conf.get(key)
    spark.conf.set(key, str(partitions))
    try:
        yield
    finally:
        spark.conf.set(key, old)


def _landing(spark: SparkSession, folder: str, schema, files_per_batch: int) -> DataFrame:
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch)
            .parquet(folder))


def _checkpoint(spark: SparkSession, store: TableStore, name: str) -> str:
    """A stream's progress belongs to the tables that it writes, so it is named after their whole path."""
    tag = hashlib.sha1(store.root.encode()).hexdigest()[:10]
    return stream_checkpoint(spark, f"{store.root.split('/')[-1]}-{tag}/{name}")


def run_undispatched_orders(spark: SparkSession, lines: str, dispatches: str, store: TableStore,
                            files_per_batch: int = 1, state_partitions: int | None = None) -> DataFrame:
    """Follows two landing folders, one of order lines and one of dispatches."""
    with _stream_partitions(spark, state_partitions):
        q = reports.undispatched_orders_stream(
            _landing(spark, lines, CUSTOMER_ORDERS, files_per_batch), _landing(spark, dispatches, RUNNER_ORDERS, files_per_batch),
            store, _checkpoint(spark, store, "undispatched_orders_stream"))
    q.awaitTermination()
    return reports.undispatched_orders(store)


def run_order_archive(spark: SparkSession, landing: str, store: TableStore, files_per_batch: int = 1,
                      state_partitions: int | None = None) -> DataFrame:
    """Archives what has landed, merges the last files and describes the archive."""
    with _stream_partitions(spark, state_partitions):
        q = reports.order_archive_stream(_landing(spark, landing, CUSTOMER_ORDERS, files_per_batch), store,
                                         _checkpoint(spark, store, "order_archive_stream"))
    q.awaitTermination()
    archive = reports.order_archive(store)
    archive.compact()
    return reports.order_archive_months(archive)


def run_order_volume(spark: SparkSession, landing: str, store: TableStore, files_per_batch: int = 1,
                     state_partitions: int | None = None) -> DataFrame:
    with _stream_partitions(spark, state_partitions):
        q = reports.order_volume_stream(_landing(spark, landing, CUSTOMER_ORDERS, files_per_batch), store,
                                        _checkpoint(spark, store, "order_volume_stream"))
    q.awaitTermination()
    return reports.order_volume_result(store)


def run_delivery_status(spark: SparkSession, landing: str, store: TableStore,
                        files_per_batch: int = 1, state_partitions: int | None = None) -> DataFrame:
    with _stream_partitions(spark, state_partitions):
        q = reports.delivery_status_stream(_landing(spark, landing, RUNNER_ORDERS, files_per_batch), store,
                                           _checkpoint(spark, store, "delivery_status_counts"))
    q.awaitTermination()
    return reports.delivery_status_result(store)


def run_rating_latest(spark: SparkSession, landing: str, store: TableStore,
                      files_per_batch: int = 1, state_partitions: int | None = None) -> DataFrame:
    with _stream_partitions(spark, state_partitions):
        q = reports.rating_latest_stream(_landing(spark, landing, RATING_FEED, files_per_batch), store,
                                         _checkpoint(spark, store, "rating_latest_stream"))
    q.awaitTermination()
    return reports.current_ratings_with_versions(store)


def run_points(spark: SparkSession, landing: str, menu: DataFrame, store: TableStore,
               files_per_batch: int = 1, state_partitions: int | None = None) -> DataFrame:
    with _stream_partitions(spark, state_partitions):
        q = reports.points_stream(_landing(spark, landing, PURCHASES, files_per_batch), menu, store,
                                  _checkpoint(spark, store, "points_stream"))
    q.awaitTermination()
    return reports.points_result(store)
