"""Jobs for the order volume and revenue reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.plans import orders as plan
from tillroll.plans import models, pricing
from tillroll.sources.tables import Tables, TableStore


def items_ordered(spark: SparkSession, data_dir: str) -> DataFrame:
    return plan.items_ordered(Tables(spark, data_dir).customer_orders)


def unique_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return plan.unique_orders(Tables(spark, data_dir).customer_orders)


def deliveries_per_courier(spark: SparkSession, data_dir: str) -> DataFrame:
    return plan.deliveries_per_courier(Tables(spark, data_dir).runner_orders)


def delivered_by_item(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return plan.delivered_by_item(t.customer_orders, t.runner_orders, t.pizza_names)


def customer_item_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return plan.customer_item_mix(t.customer_orders, t.pizza_names)


def largest_delivered_order(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return plan.largest_delivered_order(t.customer_orders, t.runner_orders)


def changed_vs_unchanged(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return plan.changed_vs_unchanged(t.customer_orders, t.runner_orders)


def exclusions_and_extras(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return plan.exclusions_and_extras(t.customer_orders, t.runner_orders)


def volume_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return plan.volume_by_hour(Tables(spark, data_dir).customer_orders)


def volume_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    return plan.volume_by_weekday(Tables(spark, data_dir).customer_orders)


def weekday_hour_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    return plan.weekday_hour_volume(Tables(spark, data_dir).customer_orders)


def item_popularity_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return plan.item_popularity_by_month(t.customer_orders, t.pizza_names)


def order_size_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return plan.order_size_histogram(Tables(spark, data_dir).customer_orders)


def customer_order_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return plan.customer_order_summary(t.customer_orders, t.runner_orders, t.pizza_names)


def customer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    return plan.customer_cohort_retention(Tables(spark, data_dir).customer_orders)


def order_status_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return plan.order_status_funnel(t.customer_orders, t.runner_orders, t.rating_feed)


def approx_daily_active_customers(spark: SparkSession, data_dir: str, **parameters) -> DataFrame:
    return plan.approx_daily_active_customers(Tables(spark, data_dir).customer_orders, **parameters)


def daily_customer_sketches(spark: SparkSession, data_dir: str, **parameters) -> DataFrame:
    return plan.daily_customer_sketches(Tables(spark, data_dir).customer_orders, **parameters)


def gross_revenue(spark: SparkSession, data_dir: str, **parameters) -> DataFrame:
    t = Tables(spark, data_dir)
    return pricing.gross_revenue(t.customer_orders, t.runner_orders, t.pizza_names, **parameters)


def revenue_with_extras(spark: SparkSession, data_dir: str, **parameters) -> DataFrame:
    t = Tables(spark, data_dir)
    return pricing.revenue_with_extras(t.customer_orders, t.runner_orders, t.pizza_names, **parameters)


def net_revenue(spark: SparkSession, data_dir: str, **parameters) -> DataFrame:
    t = Tables(spark, data_dir)
    return pricing.net_revenue(t.customer_orders, t.runner_orders, t.pizza_names, **parameters)


def daily_revenue(spark: SparkSession, data_dir: str, **parameters) -> DataFrame:
    t = Tables(spark, data_dir)
    return pricing.daily_revenue(t.customer_orders, t.runner_orders, t.pizza_names, **parameters)


def weekly_revenue_change(spark: SparkSession, data_dir: str, **parameters) -> DataFrame:
    t = Tables(spark, data_dir)
    return pricing.weekly_revenue_change(t.customer_orders, t.runner_orders, t.pizza_names, **parameters)


def top_customers_by_revenue(spark: SparkSession, data_dir: str, **parameters) -> DataFrame:
    t = Tables(spark, data_dir)
    return pricing.top_customers_by_revenue(t.customer_orders, t.runner_orders, t.pizza_names, **parameters)


def order_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the table ``order_facts`` and returns it."""
    t = Tables(spark, data_dir)
    facts = pricing.order_facts(t.customer_orders, t.runner_orders, t.rating_feed, t.pizza_names)
    return TableStore.for_dataset(spark, data_dir).replace("order_facts", facts)


def extras_price_sensitivity(spark: SparkSession, data_dir: str, **parameters) -> DataFrame:
    t = Tables(spark, data_dir)
    return pricing.extras_price_sensitivity(t.customer_orders, t.pizza_names, **parameters)


def pizza_demand_forecast(spark: SparkSession, data_dir: str, **parameters) -> DataFrame:
    t = Tables(spark, data_dir)
    return models.pizza_demand_forecast(t.customer_orders, t.pizza_names, **parameters)
