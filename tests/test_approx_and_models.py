"""Approximate reports within their stated error, and the models checked
against brute-force computations or held-out accuracy."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from tillroll.functions.time import month_start
from tillroll.plans import cleaning, couriers, loyalty, orders
from tillroll.sources import schemas
from tillroll.sources.tables import Tables


@pytest.fixture(scope="module")
def t(spark, sf001):
    return Tables(spark, sf001)


def test_approx_distinct_counts_within_two_percent(t):
    approx = {r.month: r.diners for r in loyalty.approx_monthly_diners(t.purchases).collect()}
    exact = (t.purchases.groupBy(month_start("order_date").alias("m"))
             .agg(F.count_distinct("customer_id").alias("n"), F.count(F.lit(1)).alias("p")).collect())
    assert len(approx) == len(exact)
    for r in exact:
        assert abs(approx[r.m] - r.n) <= 0.02 * r.n
    daily = {r.day: (r.customers, r.pizzas) for r in orders.approx_daily_active_customers(t.customer_orders).collect()}
    exact = (t.customer_orders.groupBy(F.to_date("order_time").alias("d"))
             .agg(F.count_distinct("customer_id").alias("n"), F.count(F.lit(1)).alias("p")).collect())
    for r in exact:
        est, pizzas = daily[r.d]
        assert pizzas == r.p
        assert abs(est - r.n) <= 0.02 * r.n


def test_daily_sketches_merge_into_ranges(t):
    import datetime as dt
    sketches = orders.daily_customer_sketches(t.customer_orders).cache()
    first, last = dt.date(2024, 3, 1), dt.date(2024, 5, 31)
    got = orders.customers_between(sketches, first, last).collect()[0]
    in_range = t.customer_orders.where(F.to_date("order_time").between(F.lit(first), F.lit(last)))
    exact = in_range.select("customer_id").distinct().count()
    assert got.pizzas == in_range.count()
    assert abs(got.customers - exact) <= 0.02 * exact
    daily = {r.day: r.customers for r in sketches.collect()}
    approx = {r.day: r.customers for r in orders.approx_daily_active_customers(t.customer_orders).collect()}
    assert daily == approx
    sketches.unpersist()


def _rank_ok(values, q, got):
    values = sorted(values)
    n = len(values)
    lo, hi = q * n - (0.01 * n + 1), q * n + (0.01 * n + 1)
    return any(v == got and lo <= i + 1 <= hi for i, v in enumerate(values))


def test_approx_quantiles_within_rank_error(t):
    d = cleaning.delivered(t.runner_orders).toPandas()
    for r in couriers.approx_duration_quantiles(t.runner_orders).collect():
        mins = d.loc[d.runner_id == r.runner_id, "minutes"].dropna().tolist()
        assert r.n == len(mins)
        assert _rank_ok(mins, 0.5, r.p50_minutes) and _rank_ok(mins, 0.9, r.p90_minutes)
    waits = couriers.order_waits(t.customer_orders, t.runner_orders).select(
        F.hour("order_time").alias("h"), "wait").toPandas()
    for r in couriers.approx_wait_quantiles_by_hour(t.customer_orders, t.runner_orders).collect():
        w = waits.loc[waits.h == r.hour, "wait"].dropna().tolist()
        assert r.n == len(w)
        assert _rank_ok(w, 0.5, r.p50_wait) and _rank_ok(w, 0.9, r.p90_wait)


def test_order_header_comes_from_one_line(spark):
    """A made-up order whose lines disagree."""
    t = [dt.datetime(2024, 1, 1, h) for h in (9, 10)]
    lines = spark.createDataFrame([(1, 5, 1, "", "", t[1]), (1, 8, 1, "", "", t[0]), (1, 9, 1, "", "", t[0]), (1, 2, 1, "", "", None)], schemas.CUSTOMER_ORDERS)
    assert [tuple(r) for r in cleaning.order_headers(lines).collect()] == [(1, 8, t[0], 4)]
