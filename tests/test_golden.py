"""Reports on the hand-built fixture, checked against answers worked out by
hand from each report's definition (row order is checked where the report
defines one)."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from decimal import Decimal

import pytest

from tests import fixture
from tillroll.plans import couriers, loyalty, orders, pricing, ratings
from tillroll.sources import schemas

D = dt.date


@pytest.fixture(scope="module")
def t(spark):
    return fixture.frames(spark)


class Bag(list):
    """Rows compared as a multiset, whatever their order."""

    def __eq__(self, other):
        return Counter(self) == Counter(other)

    __hash__ = None


def bag(df) -> Bag:
    return Bag(tuple(r) for r in df.collect())


def test_customer_total_spend(t):
    assert bag(loyalty.customer_total_spend(t["purchases"], t["menu"])) == [("m1", 51), ("m2", 13), ("n1", 8)]


def test_customer_visit_days_counts_unmatched_products(t):
    assert bag(loyalty.customer_visit_days(t["purchases"])) == [("m1", 4), ("m2", 2), ("n1", 2)]


def test_customer_first_items(t):
    assert bag(loyalty.customer_first_items(t["purchases"], t["menu"])) == [
        ("m1", "gyoza"), ("m1", "udon"), ("m2", "gyoza"), ("n1", "sushi")]


def test_best_selling_item_tie_goes_to_lowest_name(t):
    assert bag(loyalty.best_selling_item(t["purchases"], t["menu"])) == [("gyoza", 3)]


def test_customer_favourite_items_keeps_ties(t):
    assert bag(loyalty.customer_favourite_items(t["purchases"], t["menu"])) == [
        ("m1", "udon", 3), ("m2", "gyoza", 1), ("m2", "sushi", 1), ("n1", "sushi", 1)]


def test_first_and_last_item_around_joining(t):
    args = (t["purchases"], t["members"], t["menu"])
    assert bag(loyalty.first_item_after_joining(*args)) == [("m1", "udon"), ("m2", "gyoza")]
    assert bag(loyalty.last_item_before_joining(*args)) == [("m1", "udon")]


def test_pre_membership_spend(t):
    assert bag(loyalty.pre_membership_spend(t["purchases"], t["members"], t["menu"])) == [("m1", 3, 21)]


def test_loyalty_points(t):
    assert bag(loyalty.loyalty_points(t["purchases"], t["menu"])) == [("m1", 590), ("m2", 210), ("n1", 160)]


def test_loyalty_points_promo(t):
    out = loyalty.loyalty_points_promo(t["purchases"], t["members"], t["menu"], bonus_name="sushi",
                                       as_of=D(2021, 1, 15))
    assert bag(out) == [("m1", 490), ("m2", 100)]


def test_member_first_week_includes_members_without_purchases(t):
    out = loyalty.member_first_week(t["purchases"], t["members"], t["menu"])
    assert bag(out) == [("m1", D(2021, 1, 10), 2, 19, 380), ("m2", D(2021, 1, 28), 2, 13, 260),
                        ("m3", D(2021, 1, 5), 0, 0, 0)]


def test_customer_loyalty_summary(t):
    out = loyalty.customer_loyalty_summary(t["purchases"], t["members"], t["menu"])
    assert bag(out) == [("m1", 51, 4, 590, True, D(2021, 1, 10), 21),
                        ("m2", 13, 2, 210, True, D(2021, 1, 28), 0),
                        ("n1", 8, 2, 160, False, None, None)]


def test_enrich_purchases_quarantines_unknown_and_null_products(t):
    clean, quarantined = loyalty.enrich_purchases(t["purchases"], t["menu"])
    assert clean.count() == 9
    assert bag(quarantined.select("product_id")) == [(None,), (999,)]


def test_order_counts(t):
    lines, d, names = t["customer_orders"], t["runner_orders"], t["pizza_names"]
    assert bag(orders.items_ordered(lines)) == [(6,)]
    assert bag(orders.unique_orders(lines)) == [(4,)]
    assert bag(orders.deliveries_per_courier(d)) == [(1, 2), (2, 1)]
    assert bag(orders.delivered_by_item(lines, d, names)) == [("Meatlovers", 3), ("Vegetarian", 2)]
    assert bag(orders.customer_item_mix(lines, names)) == [
        (11, "Meatlovers", 3), (12, "Vegetarian", 2), (13, "Meatlovers", 1)]
    assert bag(orders.largest_delivered_order(lines, d)) == [(2,)]


def test_changes(t):
    lines, d = t["customer_orders"], t["runner_orders"]
    assert bag(orders.changed_vs_unchanged(lines, d)) == [
        (11, "Have changes", 1), (11, "No changes", 2), (12, "Have changes", 2)]
    assert bag(orders.exclusions_and_extras(lines, d)) == [
        ("1", "1", "Have exclusions and extras", 1), ("2", "4, 5", "Have exclusions and extras", 1)]


def test_volume_by_hour_and_weekday(t):
    lines = t["customer_orders"]
    assert bag(orders.volume_by_hour(lines)) == [(12, 2), (18, 3), (23, 1)]
    assert bag(orders.volume_by_weekday(lines)) == [("Sunday", 3), ("Thursday", 1), ("Wednesday", 2)]


def test_weekly_signups(t):
    assert bag(couriers.weekly_signups(t["runners"])) == [
        (D(2020, 12, 28), "Week 1", 1), (D(2021, 1, 4), "Week 2", 1), (D(2021, 1, 18), "Week 3", 1)]
    assert bag(couriers.weekly_signups_anchored(t["runners"], anchor=D(2021, 1, 1))) == [
        (1, "Week 1", 2), (3, "Week 3", 1)]


def test_pickup_waits_count_hours_in_full(t):
    lines, d = t["customer_orders"], t["runner_orders"]
    assert bag(couriers.courier_pickup_minutes(lines, d)) == [(1, 10), (2, 75)]
    assert bag(couriers.pickup_minute_field_legacy(lines, d)) == [(1, 10), (2, 15)]
    assert bag(couriers.prep_time_by_order_size(lines, d)) == [(1, 2, 5, 2), (2, 1, 20, 20), (3, 2, 75, 38)]


def test_distances_speeds_and_rates(t):
    lines, d = t["customer_orders"], t["runner_orders"]
    assert bag(couriers.customer_avg_distance(lines, d)) == [(11, Decimal("19.2")), (12, Decimal("30.0"))]
    assert bag(couriers.delivery_duration_spread(d)) == [(105,)]
    assert bag(couriers.delivery_speed(d)) == [(1, 1, 38), (2, 1, 30), (3, 2, 15)]
    assert bag(couriers.courier_success_rate(d)) == [(1, 100), (2, 50), (3, None)]


def test_revenue(t):
    args = (t["customer_orders"], t["runner_orders"], t["pizza_names"])
    prices = {"special_name": "Meatlovers"}
    assert bag(pricing.gross_revenue(*args, **prices)) == [(56,)]
    assert bag(pricing.revenue_with_extras(*args, **prices)) == [(61,)]
    assert bag(pricing.net_revenue(*args, **prices)) == [(Decimal("37.25"),)]


def test_revenue_is_one_zero_row_without_deliveries(t, spark):
    none = t["runner_orders"].limit(0)
    args = (t["customer_orders"], none, t["pizza_names"])
    assert bag(pricing.gross_revenue(*args)) == [(0,)]
    assert bag(pricing.revenue_with_extras(*args)) == [(0,)]
    assert bag(pricing.net_revenue(*args)) == [(Decimal("0.00"),)]


def test_delivery_report(t):
    out = ratings.delivery_report(t["customer_orders"], t["runner_orders"], t["rating_feed"])
    assert bag(out) == [
        (11, 1, 1, 5, "2021-02-03 18:00:00", "2021-02-03 18:05:30", 5, 40, 38, 2),
        (11, 2, 1, 3, "2021-02-04 23:50:00", "2021-02-05 00:10:00", 20, 15, 30, 1),
        (12, 3, 2, 4, "2021-02-07 12:00:00", "2021-02-07 13:15:00", 75, 120, 15, 2)]


@pytest.fixture(scope="module")
def later(t, spark):
    """The fixture with made-up later orders: a week without any, two equal
    customers, an unknown pizza and a courier's busy day."""
    more = lambda name, rows: t[name].union(spark.createDataFrame(rows, schemas.TABLES[name]))
    at = dt.datetime
    return t | {
        "customer_orders": more("customer_orders", [
            (6, 14, 1, None, None, at(2021, 2, 10, 11, 50)), (7, 10, 1, None, None, at(2021, 2, 24, 11, 50)),
            (10, 13, 1, None, "5,4,99,4", at(2021, 3, 1)), (10, 13, 2, None, "1, 4,5", at(2021, 3, 1)), (10, 13, 99, None, "x", at(2021, 3, 1))]),
        "runner_orders": more("runner_orders", [
            (6, 1, "2021-02-10 12:00:00", "5km", "30 minutes"), (8, 1, "2021-02-10 12:45:30", "5km", "20"),
            (9, 1, "2021-02-10 13:00:00", "5km", "5"), (7, 2, "2021-02-24 12:00:00", "5km", "30")]),
    }


def test_monthly_points_statement(t):
    out = loyalty.monthly_points_statement(t["purchases"], t["members"], t["menu"], bonus_name="sushi")
    assert bag(out) == [("m1", D(2021, 1, 1), 490, 490), ("m2", D(2021, 1, 1), 100, 100), ("m2", D(2021, 2, 1), 160, 260)]


def test_customer_visit_gaps(t):
    assert bag(loyalty.customer_visit_gaps(t["purchases"])) == [("m1", 4, 13 / 3, 6), ("m2", 2, 1.0, 1), ("n1", 2, 1.0, 1)]


def test_monthly_popularity_ranks_ties_alike(later):
    assert bag(orders.item_popularity_by_month(later["customer_orders"], later["pizza_names"])) == [
        (D(2021, 2, 1), "Meatlovers", 6, 1), (D(2021, 2, 1), "Vegetarian", 2, 2),
        (D(2021, 3, 1), "Meatlovers", 1, 1), (D(2021, 3, 1), "Vegetarian", 1, 1)]


def test_cohort_retention(later):
    assert bag(orders.customer_cohort_retention(later["customer_orders"]).select(
        "cohort", "months_since", "customers", "cohort_size")) == [(D(2021, 2, 1), 0, 5, 5), (D(2021, 2, 1), 1, 1, 5)]


def test_weekly_revenue_after_a_week_without_deliveries(later):
    out = pricing.weekly_revenue_change(later["customer_orders"], later["runner_orders"], later["pizza_names"], special_name="Meatlovers")
    assert bag(out) == [(D(2021, 2, 1), 61, None, None), (D(2021, 2, 8), 12, 61, -49), (D(2021, 2, 22), 12, None, None)]


def test_top_customers_with_a_tie(later):
    out = pricing.top_customers_by_revenue(later["customer_orders"], later["runner_orders"], later["pizza_names"], k=3, special_name="Meatlovers")
    assert bag(out) == [(1, 11, 38, 2), (2, 12, 23, 1), (3, 10, 12, 1)]


def test_courier_idle_time_truncates_toward_zero(later):
    assert bag(couriers.courier_idle_time(later["runner_orders"])) == [(1, 2, 5.0, 15)]


def test_courier_daily_workload(later):
    at = dt.datetime
    assert bag(couriers.courier_daily_workload(later["runner_orders"])) == [
        (1, D(2021, 2, 3), 1, Decimal(25), 40, at(2021, 2, 3, 18, 5, 30), at(2021, 2, 3, 18, 5, 30)),
        (1, D(2021, 2, 5), 1, Decimal("7.5"), 15, at(2021, 2, 5, 0, 10), at(2021, 2, 5, 0, 10)),
        (2, D(2021, 2, 7), 1, Decimal(30), 120, at(2021, 2, 7, 13, 15), at(2021, 2, 7, 13, 15)),
        (1, D(2021, 2, 10), 3, Decimal(15), 55, at(2021, 2, 10, 12), at(2021, 2, 10, 13)),
        (2, D(2021, 2, 24), 1, Decimal(5), 30, at(2021, 2, 24, 12), at(2021, 2, 24, 12))]


def test_speed_and_ratings_by_band(t):
    assert bag(couriers.distance_band_speed(t["runner_orders"])) == [("5-10", 1, 15.0, 30.0), ("20+", 2, 80.0, 26.25)]
    assert bag(ratings.rating_by_speed_band(t["runner_orders"], t["rating_feed"])) == [("<20", 1, 4.0), ("30-40", 2, 4.0)]


def test_courier_weekly_trend(later):
    """Two of the three orders of courier 1's second week have no lines, so no wait."""
    assert bag(couriers.courier_weekly_trend(later["runner_orders"], later["customer_orders"], later["rating_feed"])) == [
        (1, D(2021, 2, 1), 2, 12.5, 4.0, None, None), (1, D(2021, 2, 8), 3, 10.0, None, 2, 1),
        (2, D(2021, 2, 1), 1, 75.0, 4.0, None, None), (2, D(2021, 2, 22), 1, 10.0, None, None, None)]


def test_member_conversion_funnel_leaves_out_members_from_before_their_first_purchase(t):
    assert bag(loyalty.member_conversion_funnel(t["purchases"], t["members"], t["menu"])) == [(D(2021, 1, 1), 3, 1, 1)]
