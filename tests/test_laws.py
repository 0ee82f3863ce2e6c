"""Relations that must hold between reports over the real tables."""

from __future__ import annotations

import pytest

from tillroll.plans import couriers, loyalty, orders, pricing, ratings
from tillroll.sources.tables import Tables


@pytest.fixture(scope="module")
def t(spark, sf001):
    return Tables(spark, sf001)


def total(df, col):
    return df.agg({col: "sum"}).collect()[0][0]


def scalar(df):
    return df.collect()[0][0]


def test_volumes_sum_to_items_ordered(t):
    lines = t.customer_orders
    n = scalar(orders.items_ordered(lines))
    assert n == lines.count()
    assert total(orders.volume_by_hour(lines), "pizzas_ordered") == n
    assert total(orders.volume_by_weekday(lines), "pizzas_ordered") == n
    assert total(orders.weekday_hour_volume(lines), "pizzas") == n
    hist = orders.order_size_histogram(lines)
    assert total(hist, "pizzas") == n
    assert total(hist, "orders") == scalar(orders.unique_orders(lines))


def test_changes_split_delivered_lines(t):
    lines, d, names = t.customer_orders, t.runner_orders, t.pizza_names
    changed = total(orders.changed_vs_unchanged(lines, d), "number_of_pizzas")
    known = total(orders.delivered_by_item(lines, d, names), "delivered_pizza_count")
    unknown = (lines.join(names, "pizza_id", "left_anti")
               .join(d.where("pickup_time <> 'null' and distance <> 'null' and duration <> 'null'")
                     .select("order_id").distinct(), "order_id", "left_semi").count())
    assert changed == known + unknown


def test_revenue_laws(t):
    lines, d, names = t.customer_orders, t.runner_orders, t.pizza_names
    gross = scalar(pricing.gross_revenue(lines, d, names))
    with_extras = scalar(pricing.revenue_with_extras(lines, d, names))
    assert total(pricing.daily_revenue(lines, d, names), "revenue") == with_extras
    assert total(pricing.weekly_revenue_change(lines, d, names), "revenue") == with_extras
    assert total(orders.customer_order_summary(lines, d, names), "revenue") == with_extras
    assert with_extras >= gross


def test_loyalty_laws(t):
    p, m, menu = t.purchases, t.members, t.menu
    spend = {r[0]: r[1] for r in loyalty.customer_total_spend(p, menu).collect()}
    cumulative = loyalty.customer_cumulative_spend(p, menu)
    last = cumulative.groupBy("customer_id").agg({"running_sales": "max"}).collect()
    assert {r[0]: r[1] for r in last} == spend
    assert total(loyalty.member_spend_comparison(p, m, menu), "sales") == sum(spend.values())
    summary = {r.customer_id: r for r in loyalty.customer_loyalty_summary(p, m, menu).collect()}
    points = {r[0]: r[1] for r in loyalty.loyalty_points(p, menu).collect()}
    visits = {r[0]: r[1] for r in loyalty.customer_visit_days(p).collect()}
    pre = {r[0]: r[2] for r in loyalty.pre_membership_spend(p, m, menu).collect()}
    for cid, row in summary.items():
        assert row.total_sales == spend.get(cid, 0)
        assert row.total_points == points.get(cid, 0)
        assert row.visit_count == visits[cid]
        if row.is_member:
            assert row.pre_join_sales == pre.get(cid, 0)


def test_funnel_is_monotone(t):
    for r in orders.order_status_funnel(t.customer_orders, t.runner_orders, t.rating_feed).collect():
        assert r.placed >= r.dispatched >= r.delivered + r.failed


def test_rating_summary_stars_sum(t):
    for r in ratings.courier_rating_summary(t.rating_feed, t.runner_orders).collect():
        assert sum(r[f"stars_{i}"] for i in range(1, 6)) == r.rated_orders


def test_deliveries_agree(t):
    d = t.runner_orders
    per_courier = {r[0]: r[1] for r in orders.deliveries_per_courier(d).collect()}
    scorecard = couriers.courier_scorecard(t.runners, d, t.customer_orders, t.rating_feed).collect()
    for r in scorecard:
        assert r.delivered_orders == per_courier.get(r.runner_id, 0)


def test_result_ignores_input_partitioning(t):
    lines = t.customer_orders
    a = sorted(orders.weekday_hour_volume(lines).collect())
    b = sorted(orders.weekday_hour_volume(lines.repartition(37, "customer_id")).collect())
    assert a == b


def _shuffled(df, n, seed):
    """The same rows in another partitioning and order."""
    from pyspark.sql import functions as F
    return df.withColumn("_r", F.rand(seed)).repartition(n, "_r").sortWithinPartitions("_r").drop("_r")


@pytest.mark.parametrize("report", [
    lambda t: loyalty.customer_first_items(t.purchases, t.menu),
    lambda t: loyalty.first_item_after_joining(t.purchases, t.members, t.menu),
    lambda t: loyalty.last_item_before_joining(t.purchases, t.members, t.menu),
    lambda t: loyalty.customer_visit_gaps(t.purchases),
    lambda t: orders.customer_order_summary(t.customer_orders, t.runner_orders, t.pizza_names),
    lambda t: couriers.courier_idle_time(t.runner_orders),
    lambda t: ratings.courier_rating_summary(t.rating_feed, t.runner_orders),
])
def test_reports_ignore_partitioning_and_row_order(spark, sf001, report):
    t = Tables(spark, sf001)
    moved = Tables(spark, sf001)
    for name in ("purchases", "members", "customer_orders", "runner_orders", "rating_feed"):
        setattr(moved, name, _shuffled(getattr(t, name), 11, 3))
    def key(r):
        return [(v is not None, v) for v in r]
    a = sorted((tuple(r) for r in report(t).collect()), key=key)
    b = sorted((tuple(r) for r in report(moved).collect()), key=key)
    assert a == b
