"""Revenue reports for delivered pizzas.

A delivered line earns the special price for the house pizza (matched by its
exact name), the base price for any other known pizza, plus a fee for each
digit-only token of its extras text (repeats and ids missing from the
catalogue still charge). The prices are keyword parameters.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.text import digit_tokens
from tillroll.functions.time import elapsed_minutes, week_start
from tillroll.operators.partitions import divide_by
from tillroll.operators.ranking import top_k
from tillroll.plans.cleaning import clean_deliveries, delivered, delivered_lines, order_headers
from tillroll.plans.ratings import valid_rating

SPECIAL_PIZZA = "Butcher Block"
SPECIAL_PRICE = 12
BASE_PRICE = 10
EXTRA_FEE = 1
COST_PER_KM = "0.30"


def pizza_price(pizza_name: Column, special_name: str = SPECIAL_PIZZA, special_price: int = SPECIAL_PRICE,
                base_price: int = BASE_PRICE) -> Column:
    """Price of one pizza by its exact name."""
    return (F.when(pizza_name == F.lit(special_name), F.lit(special_price))
            .otherwise(F.lit(base_price)).cast("bigint"))


def extras_charged(extras: Column) -> Column:
    """Number of charged extras: digit-only tokens of the raw extras text."""
    return F.size(digit_tokens(extras)).cast("bigint")


def line_revenue(pizza_name: Column, extras: Column, extra_fee: int = EXTRA_FEE, **prices) -> Column:
    """Revenue of one line: pizza price plus the extras fee."""
    return pizza_price(pizza_name, **prices) + extras_charged(extras) * F.lit(extra_fee)


def _priced_lines(lines: DataFrame, runner_orders: DataFrame, pizza_names: DataFrame) -> DataFrame:
    return delivered_lines(lines, runner_orders).join(pizza_names, "pizza_id", "inner")


def gross_revenue(lines: DataFrame, runner_orders: DataFrame, pizza_names: DataFrame, **prices) -> DataFrame:
    """Total price of delivered lines with a known pizza; one row, 0 when
    nothing is delivered. (The column name is kept from the source report
    although the value is revenue.)"""
    pl = _priced_lines(lines, runner_orders, pizza_names)
    return pl.agg(F.coalesce(F.sum(pizza_price(F.col("pizza_name"), **prices)), F.lit(0))
                  .cast("bigint").alias("profit_in_dollars"))


def revenue_with_extras(lines: DataFrame, runner_orders: DataFrame, pizza_names: DataFrame,
                        extra_fee: int = EXTRA_FEE, **prices) -> DataFrame:
    """Gross revenue plus the fee for every listed extra, in one pass."""
    pl = _priced_lines(lines, runner_orders, pizza_names)
    rev = line_revenue(F.col("pizza_name"), F.col("extras"), extra_fee, **prices)
    return pl.agg(F.coalesce(F.sum(rev), F.lit(0)).cast("bigint").alias("profit_in_dollars"))


def net_revenue(lines: DataFrame, runner_orders: DataFrame, pizza_names: DataFrame,
                cost_per_km: str = COST_PER_KM, **prices) -> DataFrame:
    """Gross revenue minus ``cost_per_km`` per delivered km, charged once per
    delivery (orders without lines included), exact to the cent.

    Revenue rows and distance rows are stacked and summed in one global
    aggregate rather than joining two totals.
    """
    rev = _priced_lines(lines, runner_orders, pizza_names).select(
        pizza_price(F.col("pizza_name"), **prices).cast("decimal(18,3)").alias("revenue"),
        F.lit(None).cast("decimal(12,3)").alias("km"))
    km = delivered(runner_orders).select(F.lit(None).cast("decimal(18,3)").alias("revenue"), "km")
    totals = rev.unionByName(km).agg(
        F.coalesce(F.sum("revenue"), F.lit(0)).alias("revenue"),
        F.coalesce(F.sum("km"), F.lit(0)).alias("km"))
    net = F.col("revenue") - F.col("km") * F.lit(cost_per_km).cast("decimal(6,2)")
    return totals.select(F.round(net, 2).cast("decimal(18,2)").alias("net_profit_in_dollars"))


def daily_revenue(lines: DataFrame, runner_orders: DataFrame, pizza_names: DataFrame, **prices) -> DataFrame:
    """Delivered pizzas and revenue (extras included) per order day and pizza."""
    pl = _priced_lines(lines, runner_orders, pizza_names)
    return pl.groupBy(F.to_date("order_time").alias("order_date"), "pizza_name").agg(
        F.count(F.lit(1)).alias("pizzas"),
        F.sum(line_revenue(F.col("pizza_name"), F.col("extras"), **prices)).alias("revenue"),
    )


def weekly_revenue_change(lines: DataFrame, runner_orders: DataFrame, pizza_names: DataFrame,
                          **prices) -> DataFrame:
    """Delivered revenue per Monday-based week and its change against the week
    starting seven days earlier (NULL when that week has no delivery)."""
    pl = _priced_lines(lines, runner_orders, pizza_names)
    weekly = pl.groupBy(week_start("order_time").alias("week_start")).agg(
        F.sum(line_revenue(F.col("pizza_name"), F.col("extras"), **prices)).alias("revenue"))
    # Every week hands its revenue to the next one, so the lines are read once.
    none = F.lit(None).cast("bigint")
    handed = F.when(F.col("week_start").isNotNull(), F.col("revenue"))
    both = weekly.select(F.inline(F.array(
        F.struct("week_start", "revenue", none.alias("prev_revenue")),
        F.struct(F.date_add("week_start", 7).alias("week_start"), none.alias("revenue"), handed.alias("prev_revenue")))))
    out = both.groupBy("week_start").agg(
        F.max("revenue").alias("revenue"), F.max("prev_revenue").alias("prev_revenue")).where("revenue is not null")
    return out.select("week_start", "revenue", "prev_revenue",
                      (F.col("revenue") - F.col("prev_revenue")).alias("change"))


def top_customers_by_revenue(lines: DataFrame, runner_orders: DataFrame, pizza_names: DataFrame,
                             k: int = 10, **prices) -> DataFrame:
    """The ``k`` customers with the most delivered revenue (ties to the lower
    customer id), with their delivered order count and position."""
    pl = _priced_lines(lines, runner_orders, pizza_names)
    per_order = pl.groupBy("customer_id", "order_id").agg(
        F.sum(line_revenue(F.col("pizza_name"), F.col("extras"), **prices)).alias("revenue"))
    per_customer = per_order.groupBy("customer_id").agg(
        F.sum("revenue").alias("revenue"), F.count(F.lit(1)).alias("orders"))
    order = [F.col("revenue").desc(), F.col("customer_id").asc()]
    best = top_k(per_customer, order, k)
    # The window sees only the k rows left after the top-k.
    position = F.row_number().over(Window.orderBy(*order)).cast("int")
    return best.select(position.alias("position"), "customer_id", "revenue", "orders")


def order_facts(lines: DataFrame, runner_orders: DataFrame, rating_feed: DataFrame, pizza_names: DataFrame,
                cost_per_km: str = COST_PER_KM, deliveries: DataFrame | None = None, **prices) -> DataFrame:
    """One wide row for every order that any of the tables knows, for other
    reports to read: its customer and time (of the earliest line), pizzas,
    courier, status, wait, revenue, courier cost and current rating.

    Revenue and cost are 0 unless the order was delivered; what is missing or
    unreadable is NULL. Each table is read once and reduced to one row per order
    before the joins, which all share its key. A caller that has written the cleaned
    ``deliveries`` of ``runner_orders`` can pass them, to save cleaning them again.
    """
    known = pizza_names.select("pizza_id", "pizza_name", F.lit(True).alias("known"))
    earned = F.sum(F.when(F.col("known"), line_revenue(F.col("pizza_name"), F.col("extras"), **prices)))
    orders = order_headers(lines.join(known, "pizza_id", "left"), earned=earned)
    columns = ["order_id", "runner_id", "status", "pickup_at", F.col("distance_km").alias("km")]
    trips = clean_deliveries(runner_orders).select(columns) if deliveries is None else divide_by(deliveries.select(columns), "order_id")
    valid = F.when(valid_rating(F.col("rating")), F.struct("rating_time", "rating"))
    rated = rating_feed.groupBy("order_id").agg(F.max(valid).alias("x")).select("order_id", "x.rating")
    # Rows of a full join are shuffled again for the next one, so the wide orders come last.
    orders = trips.join(rated, "order_id", "full").join(orders, "order_id", "full")
    done = F.coalesce(F.col("status") == "delivered", F.lit(False))
    cost = (F.col("km") * F.lit(cost_per_km).cast("decimal(6,2)")).cast("decimal(18,4)")
    return orders.select(
        "order_id", "customer_id", "order_time", F.coalesce("pizzas", F.lit(0)).cast("bigint").alias("pizzas"), "runner_id", "status",
        F.when(done, elapsed_minutes("order_time", "pickup_at")).alias("wait_minutes"),
        F.when(done, F.coalesce("earned", F.lit(0))).otherwise(0).cast("bigint").alias("revenue"),
        F.when(done, cost).otherwise(F.lit(0)).cast("decimal(18,4)").alias("courier_cost"), "rating")


def extras_price_sensitivity(lines: DataFrame, pizza_names: DataFrame,
                             change_date: dt.date = dt.date(2025, 1, 1)) -> DataFrame:
    """Lines and the share of them with charged extras, by pizza and Monday-based
    week, before and from ``change_date``, the first day of a new extra fee. A
    week that the change cuts in two has a row for each part."""
    period = F.when(F.to_date("order_time") < F.lit(change_date), "before").otherwise("after")
    counts = lines.groupBy("pizza_id", week_start("order_time").alias("week_start"), period.alias("period")).agg(
        F.count(F.lit(1)).alias("lines"), F.count_if(extras_charged(F.col("extras")) > 0).alias("lines_with_extras"))
    return counts.join(pizza_names, "pizza_id").select(
        "pizza_id", "week_start", "period", "pizza_name", "lines", "lines_with_extras",
        (F.col("lines_with_extras") / F.col("lines")).alias("share"))
