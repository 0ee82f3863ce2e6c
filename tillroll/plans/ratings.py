"""Customer ratings of couriers: the current rating of each order, rating
reports, the delivery report and the ratings tables.

An order's *current* rating is its latest valid rating (an integer 1 to 5)
by ``rating_time``, ties taking the higher value. It is a grouped struct
maximum, combined map-side, so an order rated many times costs one partial
row per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tillroll.functions.time import elapsed_minutes, wall_clock_text
from tillroll.operators.ranking import best_per_key
from tillroll.plans.cleaning import delivered, distinct_deliveries, order_headers, rounded_speed, speed_kmh
from tillroll.sources.schemas import RATINGS_TABLE
from tillroll.sources.tables import TableStore, conform
from tillroll.streaming.sinks import id_range, upsert_by_key

MIN_RATING = 1
MAX_RATING = 5


def valid_rating(rating: Column) -> Column:
    """True for an integer rating from 1 to 5; never NULL."""
    return F.coalesce(rating.between(MIN_RATING, MAX_RATING), F.lit(False))


def current_ratings(rating_feed: DataFrame) -> DataFrame:
    """One row per order with a valid rating: the valid row with the latest
    ``rating_time``, ties taking the higher rating (then the higher customer
    and courier ids, so exact repeats are one row)."""
    valid = rating_feed.where(valid_rating(F.col("rating")))
    best = best_per_key(valid, ["order_id"], ["rating_time", "rating", "customer_id", "runner_id"],
                        largest=True)
    return best.select("order_id", "customer_id", "runner_id", "rating", "rating_time")


def courier_rating_summary(rating_feed: DataFrame, runner_orders: DataFrame) -> DataFrame:
    """Distribution of current ratings per courier, the order credited to the
    courier on its delivery row."""
    cur = current_ratings(rating_feed).select("order_id", "rating")
    d = distinct_deliveries(runner_orders).select("order_id", "runner_id")
    rated = cur.join(d, "order_id", "inner")
    stars = [F.count_if(F.col("rating") == s).alias(f"stars_{s}") for s in range(1, 6)]
    return rated.groupBy("runner_id").agg(
        F.count(F.lit(1)).alias("rated_orders"),
        F.avg(F.col("rating").cast("double")).alias("mean_rating"),
        *stars,
    )


def speed_band(speed: Column) -> Column:
    """``'<20'``, ``'20-30'``, ``'30-40'`` or ``'40+'`` km/h."""
    return (F.when(speed < 20, F.lit("<20")).when(speed < 30, F.lit("20-30"))
            .when(speed < 40, F.lit("30-40")).otherwise(F.lit("40+")))


def rating_by_speed_band(runner_orders: DataFrame, rating_feed: DataFrame) -> DataFrame:
    """Rated delivered orders and their mean current rating per speed band;
    deliveries of zero minutes are left out."""
    d = delivered(runner_orders).where(F.col("minutes") > 0)
    d = d.select("order_id", speed_kmh(F.col("km"), F.col("minutes")).alias("speed"))
    rated = d.join(current_ratings(rating_feed).select("order_id", "rating"), "order_id", "inner")
    return rated.groupBy(speed_band(F.col("speed")).alias("band")).agg(
        F.count(F.lit(1)).alias("rated_orders"),
        F.avg(F.col("rating").cast("double")).alias("mean_rating"),
    )


def delivery_report(lines: DataFrame, runner_orders: DataFrame, rating_feed: DataFrame) -> DataFrame:
    """One row per rated, delivered order and distinct rating value: customer,
    courier (from the delivery), times, wait, duration, speed and pizzas.

    Lines are counted per order before the ratings join, so repeated ratings
    never inflate the pizza count; all three inputs meet already reduced to
    ``order_id`` grain.
    """
    orders = order_headers(lines).withColumnRenamed("pizzas", "number_of_pizzas")
    ratings = rating_feed.select("order_id", "rating").distinct()
    rows = (delivered(runner_orders).join(orders, "order_id", "inner")
            .join(ratings, "order_id", "inner"))
    return rows.select(
        "customer_id", "order_id", "runner_id", "rating",
        wall_clock_text("order_time").alias("order_time"),
        "pickup_time",
        elapsed_minutes("order_time", "pickup_at").alias("time_between_order_and_pickup"),
        F.col("minutes").alias("delivery_time_in_minutes"),
        rounded_speed(F.col("km"), F.col("minutes")).alias("average_speed"),
        "number_of_pizzas",
    )


def with_ordered_ids(rating_feed: DataFrame) -> DataFrame:
    """Give every feed row a unique, non-NULL id that increases with
    ``order_id`` then ``rating_time``.

    A global sort range-partitions the rows; within each partition the rows
    are in order, so ``monotonically_increasing_id`` (partition index in the
    high bits, position in the low bits) increases with the sort key. No
    task ever holds more than one range of the table.
    """
    ordered = rating_feed.orderBy("order_id", "rating_time")
    return ordered.withColumn("id", F.monotonically_increasing_id())


def load_ratings_table(rating_feed: DataFrame, store: TableStore, table: str = "runner_rating") -> DataFrame:
    """Drop and recreate the courier ratings table with its declared types and
    load every feed row (repeats and out-of-range ratings kept) with a
    generated id; returns the table read back. A rerun replaces the table,
    so it never holds two copies of the feed."""
    rows = conform(with_ordered_ids(rating_feed), RATINGS_TABLE)
    return store.replace(table, rows)


#: The ratings table with the name of the load that each row came in.
_LOADED_RATINGS = StructType([*RATINGS_TABLE.fields, StructField("load", StringType())])


def create_ratings_table(store: TableStore, table: str = "appended_ratings") -> None:
    """Create an empty ratings table with declared types for ``append_ratings``."""
    store.replace(table, store.spark.createDataFrame([], _LOADED_RATINGS), partition_by=["load"])


def append_ratings(feed: DataFrame, store: TableStore, load: str, table: str = "appended_ratings") -> None:
    """Append feed rows with ids greater than any in the table.

    ``load`` names the batch. A load that is repeated replaces its own rows, so one
    that broke off can run again; rows of other loads are never rewritten. Ids
    leave gaps, as every task counts on from a start of its own.
    """
    others = store.read(table, _LOADED_RATINGS).where(F.col("load") != load)
    last = others.agg(F.max("id")).first()[0]
    rows = feed.withColumn("id", F.monotonically_increasing_id() + F.lit(0 if last is None else last + 1))
    store.replace_partitions(table, conform(rows, RATINGS_TABLE).withColumn("load", F.lit(load)), ["load"], gather=False)


def appended_ratings(store: TableStore, table: str = "appended_ratings") -> DataFrame:
    """The ratings of all loads with their ids."""
    return store.read(table, _LOADED_RATINGS).drop("load")


def merge_ratings(feed: DataFrame, store: TableStore, table: str = "current_ratings",
                  quarantine: str = "rating_quarantine") -> DataFrame:
    """Upsert a batch of feed rows into the current-ratings table keyed by
    ``order_id``; rows with a NULL or out-of-range rating go to the
    quarantine table instead. Returns the merged table.

    Both tables are partitioned by ranges of ``order_id``; a batch reads, merges
    and overwrites only the ranges it touches, which for new ratings are the
    recent ones. The merge keeps the greatest
    ``(rating_time, rating, customer_id, runner_id)`` per order, which is
    associative and idempotent: rerunning a batch, or merging the feed in
    any split into batches, gives the same table. The quarantine holds each
    distinct invalid row once.
    """
    cols = ["order_id", "customer_id", "runner_id", "rating", "rating_time"]
    batch = feed.select(*cols)
    invalid = batch.where(~valid_rating(F.col("rating"))).distinct()
    upsert_by_key(store, quarantine, invalid, cols, partition=id_range("order_id"))

    upsert_by_key(store, table, current_ratings(batch), ["order_id"], partition=id_range("order_id"),
                  combine=current_ratings)
    return store.read(table).select(*cols)


def merge_rating_history(feed: DataFrame, store: TableStore, table: str = "rating_history", moments: str = "rating_moments") -> DataFrame:
    """Take feed rows into the history of each order's rating and return it.

    One row for each unbroken period in which the same rating counts: from
    ``valid_from`` to ``valid_to``, null if it still does. Rows may come late and in any
    split: the table ``moments`` keeps the rating of every order and time, and the
    periods of the orders in the touched ranges are worked out from it anew.
    """
    best = lambda rows: rows.groupBy("order_id", "rating_time").agg(F.max("rating").alias("rating"))
    rated = best(feed.where(valid_rating(F.col("rating"))))
    touched = upsert_by_key(store, moments, rated, ["order_id", "rating_time"], partition=id_range("order_id"), combine=best)
    if touched is not None:
        order = Window.partitionBy("order_id").orderBy("rating_time")
        changed = touched.withColumn("before", F.lag("rating").over(order)).where("before is null or before <> rating")
        periods = changed.select("order_id", "rating", F.col("rating_time").alias("valid_from"), F.lead("rating_time").over(order).alias("valid_to"))
        name, ids = id_range("order_id")
        periods = periods.withColumn(name, ids)
        if store.exists(table):
            store.replace_partitions(table, periods, [name])
        else:
            store.replace(table, periods, partition_by=[name])
    periods = "order_id bigint, rating int, valid_from timestamp_ntz, valid_to timestamp_ntz"
    return store.read(table).select("order_id", "rating", "valid_from", "valid_to") if store.exists(table) else store.spark.createDataFrame([], periods)
