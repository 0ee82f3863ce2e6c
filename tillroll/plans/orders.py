"""Order volume reports over pizza order lines and deliveries.

Lines have no key; exact repeats are real second pizzas and always count.
Distinct counts are written as two-level aggregates (group by the finer key,
then count rows) so every stage can combine map-side, and reports that join
lines to deliveries reuse the ``order_id`` partitioning that collapsing the
deliveries already produced.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.text import is_missing, marks_change
from tillroll.functions.time import iso_weekday, month_start, weekday_name
from tillroll.operators.ranking import dense_rank_within
from tillroll.plans.cleaning import clean_deliveries, delivered_lines, distinct_deliveries
from tillroll.plans.loyalty import DISTINCT_SKETCH_LG_K, approx_distinct
from tillroll.plans.pricing import line_revenue


def items_ordered(lines: DataFrame) -> DataFrame:
    """Every line, repeats, undelivered orders and unknown pizzas included."""
    return lines.agg(F.count(F.lit(1)).alias("number_of_pizza_ordered"))


def unique_orders(lines: DataFrame) -> DataFrame:
    """Distinct order ids among the lines."""
    ids = lines.select("order_id").distinct()
    return ids.agg(F.count("order_id").alias("unique_order_count"))


def deliveries_per_courier(runner_orders: DataFrame) -> DataFrame:
    """Delivered orders per courier; couriers with none are absent."""
    d = clean_deliveries(runner_orders).where(F.col("status") == "delivered")
    return d.groupBy("runner_id").agg(F.count(F.lit(1)).alias("successful_orders"))


def delivered_by_item(lines: DataFrame, runner_orders: DataFrame, pizza_names: DataFrame) -> DataFrame:
    """Delivered lines per pizza name, names as stored."""
    dl = delivered_lines(lines, runner_orders).join(pizza_names, "pizza_id", "inner")
    return dl.groupBy("pizza_name").agg(F.count(F.lit(1)).alias("delivered_pizza_count"))


def customer_item_mix(lines: DataFrame, pizza_names: DataFrame) -> DataFrame:
    """Lines ordered per customer and pizza name, delivered or not (the output
    column keeps the name of the source report)."""
    named = lines.join(pizza_names, "pizza_id", "inner")
    return (named.groupBy("customer_id", "pizza_name")
            .agg(F.count(F.lit(1)).alias("number_of_pizzas_delivered")))


def largest_delivered_order(lines: DataFrame, runner_orders: DataFrame) -> DataFrame:
    """Most lines in one order whose delivery has a recorded distance; only
    the distance text is tested."""
    with_distance = (distinct_deliveries(runner_orders)
                     .where(~is_missing("distance")).select("order_id"))
    sizes = (lines.join(with_distance, "order_id", "left_semi")
             .groupBy("order_id").agg(F.count(F.lit(1)).alias("n")))
    return sizes.agg(F.max("n").alias("pizza_count"))


def changed_vs_unchanged(lines: DataFrame, runner_orders: DataFrame) -> DataFrame:
    """Delivered lines per customer with at least one change versus none."""
    dl = delivered_lines(lines, runner_orders)
    label = (F.when(marks_change("exclusions") | marks_change("extras"), F.lit("Have changes"))
             .otherwise(F.lit("No changes")))
    return (dl.groupBy("customer_id", label.alias("changes"))
            .agg(F.count(F.lit(1)).alias("number_of_pizzas")))


def exclusions_and_extras(lines: DataFrame, runner_orders: DataFrame) -> DataFrame:
    """Delivered lines with both exclusions and extras, per distinct pair of
    raw texts (compared exactly)."""
    dl = delivered_lines(lines, runner_orders).where(marks_change("exclusions") & marks_change("extras"))
    return (dl.groupBy("exclusions", "extras")
            .agg(F.count(F.lit(1)).alias("number_of_pizzas"))
            .select("exclusions", "extras", F.lit("Have exclusions and extras").alias("exclusions_and_extras"),
                    "number_of_pizzas"))


def volume_by_hour(lines: DataFrame) -> DataFrame:
    """Lines per wall-clock hour of order time."""
    return (lines.groupBy(F.hour("order_time").alias("hours"))
            .agg(F.count(F.lit(1)).alias("pizzas_ordered")))


def volume_by_weekday(lines: DataFrame) -> DataFrame:
    """Lines (not orders) per weekday name."""
    return (lines.groupBy(weekday_name("order_time").alias("day_of_week"))
            .agg(F.count(F.lit(1)).alias("pizzas_ordered")))


def weekday_hour_volume(lines: DataFrame) -> DataFrame:
    """Lines and distinct orders per ISO weekday and hour."""
    per_order = (lines.groupBy(iso_weekday("order_time").alias("iso_weekday"),
                               F.hour("order_time").alias("hour"), "order_id")
                 .agg(F.count(F.lit(1)).alias("n")))
    return per_order.groupBy("iso_weekday", "hour").agg(
        F.sum("n").alias("pizzas"), F.count(F.lit(1)).alias("orders"))


def item_popularity_by_month(lines: DataFrame, pizza_names: DataFrame) -> DataFrame:
    """Lines per month and pizza name with the dense rank within the month
    (1 for the most ordered); the window sees only the month's few items."""
    counts = (lines.join(pizza_names, "pizza_id", "inner")
              .groupBy(month_start("order_time").alias("month"), "pizza_name")
              .agg(F.count(F.lit(1)).alias("pizzas")))
    return dense_rank_within(counts, ["month"], [F.col("pizzas").desc()])


def order_size_histogram(lines: DataFrame) -> DataFrame:
    """Orders and pizzas per order size (lines per order)."""
    sizes = lines.groupBy("order_id").agg(F.count(F.lit(1)).alias("items_in_order"))
    return sizes.groupBy("items_in_order").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("items_in_order").alias("pizzas"),
    )


def customer_order_summary(lines: DataFrame, runner_orders: DataFrame, pizza_names: DataFrame) -> DataFrame:
    """Per customer: orders, pizzas, delivered pizzas, delivered revenue
    (extras included) and first and last order times."""
    status = clean_deliveries(runner_orders).select(
        "order_id", (F.col("status") == "delivered").alias("is_delivered"))
    rows = (lines.join(status, "order_id", "left")
            .join(pizza_names, "pizza_id", "left"))
    delivered_flag = F.coalesce(F.col("is_delivered"), F.lit(False))
    revenue = F.when(delivered_flag & F.col("pizza_name").isNotNull(),
                     line_revenue(F.col("pizza_name"), F.col("extras")))
    per_order = rows.groupBy("customer_id", "order_id").agg(
        F.count(F.lit(1)).alias("pizzas"),
        F.count_if(delivered_flag).alias("delivered_pizzas"),
        F.sum(revenue).alias("revenue"),
        F.min("order_time").alias("first_order"),
        F.max("order_time").alias("last_order"),
    )
    return per_order.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("pizzas").alias("pizzas"),
        F.sum("delivered_pizzas").alias("delivered_pizzas"),
        F.coalesce(F.sum("revenue"), F.lit(0)).cast("bigint").alias("revenue"),
        F.min("first_order").alias("first_order"),
        F.max("last_order").alias("last_order"),
    )


def customer_cohort_retention(lines: DataFrame) -> DataFrame:
    """Customers per first-order month (cohort) still ordering N months
    later."""
    active = lines.select("customer_id", month_start("order_time").alias("month")).distinct()
    w = Window.partitionBy("customer_id")
    with_cohort = active.withColumn("cohort", F.min("month").over(w))
    months_since = ((F.year("month") - F.year("cohort")) * 12
                    + (F.month("month") - F.month("cohort"))).cast("int")
    counts = (with_cohort.groupBy("cohort", months_since.alias("months_since"))
              .agg(F.count(F.lit(1)).alias("customers")))
    sizes = (counts.where(F.col("months_since") == 0)
             .select("cohort", F.col("customers").alias("cohort_size")))
    return counts.join(sizes, "cohort", "inner")


def order_status_funnel(lines: DataFrame, runner_orders: DataFrame, rating_feed: DataFrame) -> DataFrame:
    """Orders placed, dispatched, delivered, failed and rated per month of
    order time. Each side is reduced to one row per ``order_id`` first, so
    the joins are co-partitioned on that key."""
    orders = lines.groupBy("order_id").agg(F.min("order_time").alias("order_time"))
    status = clean_deliveries(runner_orders).select("order_id", "status")
    rated = rating_feed.select("order_id").distinct().withColumn("rated", F.lit(True))
    rows = orders.join(status, "order_id", "left").join(rated, "order_id", "left")
    return rows.groupBy(month_start("order_time").alias("month")).agg(
        F.count(F.lit(1)).alias("placed"),
        F.count("status").alias("dispatched"),
        F.count_if(F.col("status") == "delivered").alias("delivered"),
        F.count_if(F.col("status") == "failed").alias("failed"),
        F.count("rated").alias("rated"),
    )


def approx_daily_active_customers(lines: DataFrame, lg_config_k: int = DISTINCT_SKETCH_LG_K) -> DataFrame:
    """Approximate distinct customers per order day (merged HyperLogLog
    sketches), exact line count."""
    return lines.groupBy(F.to_date("order_time").alias("day")).agg(
        approx_distinct("customer_id", lg_config_k).alias("customers"),
        F.count(F.lit(1)).alias("pizzas"),
    )


def daily_customer_sketches(lines: DataFrame, lg_config_k: int = DISTINCT_SKETCH_LG_K) -> DataFrame:
    """One row per order day: a mergeable HyperLogLog sketch of the day's
    customers, its estimate and the exact line count. Stored as a table, the
    sketches answer distinct-customer questions for any range of days with
    ``customers_between`` without rescanning the lines."""
    return lines.groupBy(F.to_date("order_time").alias("day")).agg(
        F.hll_sketch_agg("customer_id", lg_config_k).alias("customers_sketch"),
        F.count(F.lit(1)).alias("pizzas"),
    ).select("day", "customers_sketch",
             F.hll_sketch_estimate("customers_sketch").cast("double").alias("customers"), "pizzas")


def customers_between(sketches: DataFrame, first_day, last_day) -> DataFrame:
    """Estimated distinct customers over ``first_day``..``last_day`` (both
    included), by merging the stored daily sketches."""
    days = sketches.where(F.col("day").between(F.lit(first_day), F.lit(last_day)))
    return days.agg(F.hll_sketch_estimate(F.hll_union_agg("customers_sketch")).cast("double").alias("customers"),
                    F.sum("pizzas").alias("pizzas"))
