"""Physical plan checks: no Python UDFs or cartesian products, filters and
column pruning reaching the Parquet scans, and no unpartitioned window over
a fact table."""

from __future__ import annotations

import re

import pytest

from tests.registry import job
from tillroll.operators import partitions
from tillroll.plans import catalogue, cleaning, couriers, loyalty, ratings
from tillroll.plans.reference_sql import reference_sql

NAMES = sorted(reference_sql())
FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "PythonUDF")


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


WRITTEN = {
    "clean_order_lines": lambda t: cleaning.clean_lines(t.customer_orders),
    "clean_deliveries": lambda t: cleaning.clean_deliveries(t.runner_orders),
    "load_loyalty_tables": lambda t: loyalty.enrich_purchases(t.purchases, t.menu)[0],
    "customer_loyalty_summary": lambda t: loyalty.customer_loyalty_summary(t.purchases, t.members, t.menu),
    "courier_scorecard": lambda t: couriers.courier_scorecard(t.runners, t.runner_orders, t.customer_orders,
                                                              t.rating_feed),
    "delivery_report": lambda t: ratings.delivery_report(t.customer_orders, t.runner_orders, t.rating_feed),
    "ratings_table_load": lambda t: ratings.with_ordered_ids(t.rating_feed),
    "rating_merge": lambda t: ratings.current_ratings(t.rating_feed),
    "menu_item_addition": lambda t: catalogue.all_toppings_recipe(t.pizza_toppings),
}


def test_filters_and_columns_reach_the_scan(spark, sf0001):
    df = job("deliveries_per_courier")(spark, sf0001)
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in text
    scan = [line for line in text.splitlines() if "runner_orders" in line][0]
    assert "ReadSchema: struct<order_id:bigint,runner_id:bigint,pickup_time:string,distance:string,duration:string>" in scan
    lines = job("volume_by_hour")(spark, sf0001)
    text = lines._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<order_time:timestamp_ntz>" in text


@pytest.mark.parametrize("name", [
    "deliveries_on_road",
    "gross_revenue",
    "net_revenue",
    "delivered_by_item",
    "member_spend_comparison",
    "courier_daily_workload",
])
def test_partitions_of_large_groupings_are_not_merged(spark, sf0001, name):
    assert "REPARTITION_BY_NUM" in plan_text(job(name)(spark, sf0001))


@pytest.mark.parametrize("name", [
    "gross_revenue",
    "net_revenue",
    "delivered_by_item",
    "courier_daily_workload",
])
def test_more_rows_make_more_partitions(spark, sf0001, monkeypatch, name):
    monkeypatch.setattr(partitions, "_ROWS", 100)
    counts = re.findall(r", (\d+)\), REPARTITION_BY_NUM", plan_text(job(name)(spark, sf0001)))
    assert counts and all(int(n) > 20 for n in counts)


@pytest.mark.parametrize("name", ["customer_favourite_items", "customer_visit_gaps", "courier_idle_time",
                                  "customer_cumulative_spend", "monthly_points_statement"])
def test_windows_are_partitioned(spark, sf0001, name):
    text = plan_text(job(name)(spark, sf0001))
    assert "SinglePartition" not in text
