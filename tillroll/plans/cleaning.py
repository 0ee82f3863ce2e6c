"""Cleaning the raw delivery tables into typed rows.

Every delivery report starts from the same two shapes:

* **lines** - one row per pizza ordered (``customer_orders``), exact repeats
  kept because they are real second pizzas, with the exclusion and extra
  texts parsed into id arrays;
* **deliveries** - one row per ``order_id`` of ``runner_orders`` (repeated
  dispatch rows collapse), classified ``delivered`` / ``failed`` /
  ``unknown``, with pickup time, distance and duration parsed.

Collapsing deliveries is one aggregation keyed on ``order_id``; its output is
already hash-partitioned on that key, so the join with lines that follows in
most reports shuffles only the lines side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.text import (
    delivery_status,
    is_delivered,
    leading_decimal,
    leading_int,
    parse_id_list,
    parse_timestamp,
)
from tillroll.operators.partitions import divide_by

#: Columns of the cleaned lines table.
LINE_COLUMNS = ("order_id", "customer_id", "pizza_id", "order_time", "exclusions_raw", "extras_raw",
                "exclusion_ids", "extra_ids")
#: Columns of the cleaned deliveries table.
DELIVERY_COLUMNS = ("order_id", "runner_id", "status", "pickup_at", "distance_km", "duration_min",
                    "pickup_time_raw", "distance_raw", "duration_raw")


def clean_lines(customer_orders: DataFrame) -> DataFrame:
    """One row per input line: ids copied, raw texts kept and parsed into
    ``array<bigint>`` (digit-only tokens in written order, repeats kept,
    sentinels and blanks giving ``[]``)."""
    return customer_orders.select(
        "order_id", "customer_id", "pizza_id", "order_time",
        F.col("exclusions").alias("exclusions_raw"),
        F.col("extras").alias("extras_raw"),
        parse_id_list("exclusions").alias("exclusion_ids"),
        parse_id_list("extras").alias("extra_ids"),
    )


def distinct_deliveries(runner_orders: DataFrame) -> DataFrame:
    """One raw row per delivery: repeated dispatch rows of an order are
    copies and collapse into one.

    The rows are hash-partitioned by ``order_id`` and then deduplicated
    (a hash aggregate on the whole row); the result stays partitioned by
    ``order_id``, so the join with order lines that follows in most reports
    shuffles only the lines. The partitions stay small, as the aggregate and the
    join keep them in memory.
    """
    cols = ["order_id", "runner_id", "pickup_time", "distance", "duration"]
    return divide_by(runner_orders.select(*cols), "order_id").distinct()


def clean_deliveries(runner_orders: DataFrame) -> DataFrame:
    """One typed row per delivery (distinct ``order_id``)."""
    d = distinct_deliveries(runner_orders)
    return d.select(
        "order_id", "runner_id",
        delivery_status("pickup_time", "distance", "duration").alias("status"),
        parse_timestamp("pickup_time").alias("pickup_at"),
        leading_decimal("distance").alias("distance_km"),
        leading_int("duration").alias("duration_min"),
        F.col("pickup_time").alias("pickup_time_raw"),
        F.col("distance").alias("distance_raw"),
        F.col("duration").alias("duration_raw"),
    )


def delivered(runner_orders: DataFrame) -> DataFrame:
    """Delivered deliveries: none of pickup time, distance and duration is SQL
    NULL or ``'null'``. Columns: ``order_id, runner_id, pickup_at, km,
    minutes, pickup_time`` (raw text)."""
    d = distinct_deliveries(runner_orders)
    return d.where(is_delivered("pickup_time", "distance", "duration")).select(
        "order_id", "runner_id",
        parse_timestamp("pickup_time").alias("pickup_at"),
        leading_decimal("distance").alias("km"),
        leading_int("duration").alias("minutes"),
        "pickup_time",
    )


def delivered_lines(customer_orders: DataFrame, runner_orders: DataFrame) -> DataFrame:
    """Lines of delivered orders, repeats kept, with the delivery's columns
    (``runner_id, pickup_at, km, minutes``) attached."""
    return customer_orders.join(delivered(runner_orders).drop("pickup_time"), "order_id", "inner")


def order_headers(lines: DataFrame, **more: Column) -> DataFrame:
    """One row per order: ``order_id``, ``customer_id`` and ``order_time`` of its
    earliest line (ties take the lower customer, NULL comes last), and ``pizzas``,
    the number of its lines. Reports that need one customer or time per order
    take them from here, so both always come from the same line. ``more`` names
    further aggregates over an order's lines."""
    first = F.min(F.struct(F.col("order_time").isNull().alias("a"), "order_time", F.col("customer_id").isNull().alias("b"), "customer_id"))
    return lines.groupBy("order_id").agg(first.alias("x"), F.count(F.lit(1)).alias("pizzas"), *(c.alias(n) for n, c in more.items())).select(
        "order_id", "x.customer_id", "x.order_time", "pizzas", *more)


def half_up_div(num: Column, den: Column) -> Column:
    """``round(num / den)`` half away from zero for non-negative integers;
    NULL when ``den`` is 0."""
    return F.when(den > 0, F.floor((num * 2 + den) / (den * 2)).cast("bigint"))


def rounded_speed(km: Column, minutes: Column) -> Column:
    """``km * 60 / minutes`` rounded half away from zero to a whole number,
    exactly: ``km`` has three decimals, so the quotient is a fraction of
    integers. NULL when minutes is 0 or either value is NULL."""
    milli_km_per_hour = (km * F.lit(60000)).cast("bigint")
    den = minutes.cast("bigint") * F.lit(1000)
    return F.when(minutes > 0, half_up_div(milli_km_per_hour, den))


def speed_kmh(km: Column, minutes: Column) -> Column:
    """``km * 60 / minutes`` as an exact decimal; NULL when minutes is 0 or
    either value is NULL."""
    return F.try_divide(km * F.lit(60), F.nullif(minutes, F.lit(0)).cast("decimal(10,0)"))
