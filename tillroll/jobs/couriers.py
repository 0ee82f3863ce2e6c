"""Jobs for the courier performance and rating reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.plans import couriers as plan
from tillroll.plans import models, ratings
from tillroll.sources.tables import Tables, TableStore


def weekly_signups(spark: SparkSession, data_dir: str) -> DataFrame:
    return plan.weekly_signups(Tables(spark, data_dir).runners)


def weekly_signups_anchored(spark: SparkSession, data_dir: str, **parameters) -> DataFrame:
    return plan.weekly_signups_anchored(Tables(spark, data_dir).runners, **parameters)


def courier_pickup_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return plan.courier_pickup_minutes(t.customer_orders, t.runner_orders)


def pickup_minute_field_legacy(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return plan.pickup_minute_field_legacy(t.customer_orders, t.runner_orders)


def prep_time_by_order_size(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return plan.prep_time_by_order_size(t.customer_orders, t.runner_orders)


def customer_avg_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return plan.customer_avg_distance(t.customer_orders, t.runner_orders)


def delivery_duration_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    return plan.delivery_duration_spread(Tables(spark, data_dir).runner_orders)


def delivery_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    return plan.delivery_speed(Tables(spark, data_dir).runner_orders)


def courier_success_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return plan.courier_success_rate(Tables(spark, data_dir).runner_orders)


def courier_daily_workload(spark: SparkSession, data_dir: str) -> DataFrame:
    return plan.courier_daily_workload(Tables(spark, data_dir).runner_orders)


def courier_idle_time(spark: SparkSession, data_dir: str) -> DataFrame:
    return plan.courier_idle_time(Tables(spark, data_dir).runner_orders)


def distance_band_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    return plan.distance_band_speed(Tables(spark, data_dir).runner_orders)


def approx_duration_quantiles(spark: SparkSession, data_dir: str, **parameters) -> DataFrame:
    return plan.approx_duration_quantiles(Tables(spark, data_dir).runner_orders, **parameters)


def approx_wait_quantiles_by_hour(spark: SparkSession, data_dir: str, **parameters) -> DataFrame:
    t = Tables(spark, data_dir)
    return plan.approx_wait_quantiles_by_hour(t.customer_orders, t.runner_orders, **parameters)


def courier_rating_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return ratings.courier_rating_summary(t.rating_feed, t.runner_orders)


def rating_by_speed_band(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return ratings.rating_by_speed_band(t.runner_orders, t.rating_feed)


def delivery_duration_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.delivery_duration_model(Tables(spark, data_dir).runner_orders)


def rating_prediction_model(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return models.rating_prediction_model(t.rating_feed, t.runner_orders, t.customer_orders)


def delivery_anomaly_scores(spark: SparkSession, data_dir: str, **parameters) -> DataFrame:
    return models.delivery_anomaly_scores(Tables(spark, data_dir).runner_orders, **parameters)


def courier_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the courier scorecard table and return it."""
    t = Tables(spark, data_dir)
    store = TableStore.for_dataset(spark, data_dir)
    card = plan.courier_scorecard(t.runners, t.runner_orders, t.customer_orders, t.rating_feed)
    return store.replace("courier_scorecard", card)


def delivery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the delivery report table and return it."""
    t = Tables(spark, data_dir)
    store = TableStore.for_dataset(spark, data_dir)
    report = ratings.delivery_report(t.customer_orders, t.runner_orders, t.rating_feed)
    return store.replace("delivery_report", report)


def courier_weekly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return plan.courier_weekly_trend(t.runner_orders, t.customer_orders, t.rating_feed)


def deliveries_on_road(spark: SparkSession, data_dir: str) -> DataFrame:
    return plan.deliveries_on_road(Tables(spark, data_dir).runner_orders)


def courier_shifts(spark: SparkSession, data_dir: str, **parameters) -> DataFrame:
    return plan.courier_shifts(Tables(spark, data_dir).runner_orders, **parameters)
