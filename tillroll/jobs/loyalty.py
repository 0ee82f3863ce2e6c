"""Jobs for the restaurant loyalty reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.plans import loyalty as plan
from tillroll.plans import models
from tillroll.sources.schemas import MEMBERS
from tillroll.sources.tables import Tables, TableStore, conform


def customer_total_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return plan.customer_total_spend(t.purchases, t.menu)


def customer_visit_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return plan.customer_visit_days(Tables(spark, data_dir).purchases)


def customer_first_items(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return plan.customer_first_items(t.purchases, t.menu)


def best_selling_item(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return plan.best_selling_item(t.purchases, t.menu)


def customer_favourite_items(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return plan.customer_favourite_items(t.purchases, t.menu)


def first_item_after_joining(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return plan.first_item_after_joining(t.purchases, t.members, t.menu)


def last_item_before_joining(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return plan.last_item_before_joining(t.purchases, t.members, t.menu)


def pre_membership_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return plan.pre_membership_spend(t.purchases, t.members, t.menu)


def loyalty_points(spark: SparkSession, data_dir: str, **parameters) -> DataFrame:
    t = Tables(spark, data_dir)
    return plan.loyalty_points(t.purchases, t.menu, **parameters)


def loyalty_points_promo(spark: SparkSession, data_dir: str, **parameters) -> DataFrame:
    t = Tables(spark, data_dir)
    return plan.loyalty_points_promo(t.purchases, t.members, t.menu, **parameters)


def member_first_week(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return plan.member_first_week(t.purchases, t.members, t.menu)


def member_spend_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return plan.member_spend_comparison(t.purchases, t.members, t.menu)


def monthly_points_statement(spark: SparkSession, data_dir: str, **parameters) -> DataFrame:
    t = Tables(spark, data_dir)
    return plan.monthly_points_statement(t.purchases, t.members, t.menu, **parameters)


def customer_visit_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return plan.customer_visit_gaps(Tables(spark, data_dir).purchases)


def customer_cumulative_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return plan.customer_cumulative_spend(t.purchases, t.menu)


def approx_monthly_diners(spark: SparkSession, data_dir: str, **parameters) -> DataFrame:
    return plan.approx_monthly_diners(Tables(spark, data_dir).purchases, **parameters)


def member_conversion_funnel(spark: SparkSession, data_dir: str, **parameters) -> DataFrame:
    t = Tables(spark, data_dir)
    return plan.member_conversion_funnel(t.purchases, t.members, t.menu, **parameters)


def customer_segments(spark: SparkSession, data_dir: str, **parameters) -> DataFrame:
    t = Tables(spark, data_dir)
    return models.customer_segments(t.purchases, t.menu, **parameters)


def customer_loyalty_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the diner profile table for the loyalty team and return it."""
    t = Tables(spark, data_dir)
    store = TableStore.for_dataset(spark, data_dir)
    return store.replace("customer_loyalty_summary",
                         plan.customer_loyalty_summary(t.purchases, t.members, t.menu))


def load_loyalty_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write enriched purchases, quarantined purchases and collapsed members;
    return the enriched purchases read back."""
    t = Tables(spark, data_dir)
    store = TableStore.for_dataset(spark, data_dir)
    clean, quarantined = plan.enrich_purchases(t.purchases, t.menu)
    store.replace("purchases_quarantine", quarantined)
    store.replace("loyalty_members", conform(plan.distinct_members(t.members), MEMBERS))
    return store.replace("loyalty_purchases", clean)


def promotion_comparison(spark: SparkSession, data_dir: str, **parameters) -> DataFrame:
    t = Tables(spark, data_dir)
    return plan.promotion_comparison(t.purchases, t.members, t.menu, **parameters)


def dish_recommendations(spark: SparkSession, data_dir: str, **parameters) -> DataFrame:
    t = Tables(spark, data_dir)
    return plan.dish_recommendations(t.purchases, t.menu, **parameters)


def diner_return_forecast(spark: SparkSession, data_dir: str, **parameters) -> DataFrame:
    return models.diner_return_forecast(Tables(spark, data_dir).purchases, **parameters)
