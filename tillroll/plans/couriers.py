"""Courier performance reports: sign-ups, pickup waits, distances, speeds,
success rates, daily workload and idle time.

Rounding follows each report's stated rule: waits averaged as doubles round
half to even (``bround``); distances, speeds and percentages round half away
from zero, computed in exact integer arithmetic so no intermediate decimal
rounding can tip a value that sits on a half.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.text import is_missing, is_null_text
from tillroll.functions.time import anchored_period, elapsed_minutes, hour_start, minute_field, week_start
from tillroll.plans.cleaning import (
    clean_deliveries,
    delivered,
    delivered_lines,
    distinct_deliveries,
    half_up_div,
    order_headers,
    rounded_speed,
    speed_kmh,
)
from tillroll.plans.ratings import current_ratings

DEFAULT_SIGNUP_ANCHOR = dt.date(2024, 1, 1)


def weekly_signups(runners: DataFrame) -> DataFrame:
    """Registrations per Monday-based week, labelled ``Week n`` by position
    among weeks that have registrations (the window sees one row per week)."""
    weeks = (runners.groupBy(week_start("registration_date").alias("week_start"))
             .agg(F.count(F.lit(1)).alias("number_of_registrations")))
    position = F.row_number().over(Window.orderBy("week_start"))
    return weeks.select("week_start",
                        F.concat(F.lit("Week "), position.cast("string")).alias("number_of_week"),
                        "number_of_registrations")


def weekly_signups_anchored(runners: DataFrame, anchor: dt.date = DEFAULT_SIGNUP_ANCHOR) -> DataFrame:
    """Registrations per seven-day period counted from ``anchor`` (period 1
    starts on the anchor)."""
    period = anchored_period("registration_date", F.lit(anchor))
    counts = runners.groupBy(period.alias("period")).agg(
        F.count(F.lit(1)).alias("number_of_registrations"))
    return counts.select("period", F.concat(F.lit("Week "), F.col("period").cast("string"))
                         .alias("number_of_week"), "number_of_registrations")


def _pickup_wait_by_line(lines: DataFrame, runner_orders: DataFrame, measure) -> DataFrame:
    dl = delivered_lines(lines, runner_orders)
    wait = measure(F.col("order_time"), F.col("pickup_at"))
    return (dl.groupBy("runner_id")
            .agg(F.bround(F.avg(wait), 0).cast("bigint").alias("average_pickup_time_in_minutes")))


def courier_pickup_minutes(lines: DataFrame, runner_orders: DataFrame) -> DataFrame:
    """Mean whole minutes from order to pickup per courier, over delivered
    lines (large orders weigh more), rounded half to even."""
    return _pickup_wait_by_line(lines, runner_orders, elapsed_minutes)


def pickup_minute_field_legacy(lines: DataFrame, runner_orders: DataFrame) -> DataFrame:
    """The earlier pickup report, which reads only the minute field of each
    wait (75 minutes reads as 15), kept for comparison with old figures."""
    return _pickup_wait_by_line(lines, runner_orders, minute_field)


def prep_time_by_order_size(lines: DataFrame, runner_orders: DataFrame) -> DataFrame:
    """Per delivered order: lines, whole-minute wait to pickup and the wait
    per pizza (rounded half to even)."""
    orders = order_headers(lines).join(delivered(runner_orders), "order_id")
    per_order = orders.select(
        "order_id", F.col("pizzas").alias("items_in_order"),
        elapsed_minutes("order_time", "pickup_at").alias("average_pickup_time_in_minutes"))
    per_pizza = F.bround(F.col("average_pickup_time_in_minutes").cast("double")
                         / F.col("items_in_order").cast("double"), 0).cast("bigint")
    return per_order.select("order_id", "items_in_order", "average_pickup_time_in_minutes",
                            per_pizza.alias("average_time_per_pizza_in_minutes"))


def customer_avg_distance(lines: DataFrame, runner_orders: DataFrame) -> DataFrame:
    """Mean delivery distance per customer over delivered lines, exact, then
    rounded half away from zero to one decimal."""
    dl = delivered_lines(lines, runner_orders).where(F.col("km").isNotNull())
    agg = dl.groupBy("customer_id").agg(
        F.sum((F.col("km") * 1000).cast("bigint")).alias("milli_km"),
        F.count(F.lit(1)).alias("n"))
    tenths = half_up_div(F.col("milli_km"), F.col("n") * 100)
    return agg.select("customer_id",
                      (tenths.cast("decimal(16,0)") / F.lit(10)).cast("decimal(16,1)")
                      .alias("average_distance_km"))


def delivery_duration_spread(runner_orders: DataFrame) -> DataFrame:
    """Longest minus shortest delivered duration in minutes; NULL if none."""
    d = delivered(runner_orders)
    return d.agg((F.max("minutes") - F.min("minutes")).cast("int")
                 .alias("delivery_time_difference_in_minutes"))


def delivery_speed(runner_orders: DataFrame) -> DataFrame:
    """Rounded km per hour of each delivered order."""
    d = delivered(runner_orders)
    return d.select("order_id", "runner_id",
                    rounded_speed(F.col("km"), F.col("minutes")).alias("runner_average_speed"))


def _success_percent(pickup_time: str) -> Column:
    ok = F.count_if(~is_missing(pickup_time))
    failed = F.count_if(F.coalesce(is_null_text(pickup_time), F.lit(False)))
    return half_up_div(ok * 100, ok + failed)


def courier_success_rate(runner_orders: DataFrame) -> DataFrame:
    """Percentage of a courier's orders with a pickup time among those with a
    pickup time or the ``'null'`` failure marker (SQL NULL counts as
    neither); NULL when both counts are 0."""
    return distinct_deliveries(runner_orders).groupBy("runner_id").agg(
        _success_percent("pickup_time").alias("successful_delivery_percent"))


def courier_daily_workload(runner_orders: DataFrame) -> DataFrame:
    """Deliveries, kilometres, minutes and first and last pickup per courier
    and pickup day."""
    d = delivered(runner_orders)
    return d.groupBy("runner_id", F.to_date("pickup_at").alias("day")).agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.sum("km").cast("decimal(22,3)").alias("km"),
        F.sum("minutes").cast("bigint").alias("minutes"),
        F.min("pickup_at").alias("first_pickup"),
        F.max("pickup_at").alias("last_pickup"),
    )


def courier_idle_time(runner_orders: DataFrame) -> DataFrame:
    """Minutes a courier waits between the end of one delivery and the next
    pickup on the same day (negative when trips overlap).

    Only same-day pairs count, so the window is partitioned by courier and
    day: no partition grows beyond one courier's day.
    """
    d = delivered(runner_orders).where(F.col("pickup_at").isNotNull()).withColumn(
        "day", F.to_date("pickup_at"))
    w = Window.partitionBy("runner_id", "day").orderBy("pickup_at", "order_id")
    finished = F.timestamp_add("MINUTE", F.col("minutes"), F.col("pickup_at"))
    idle = elapsed_minutes(finished, F.lead("pickup_at").over(w))
    gaps = d.select("runner_id", idle.alias("idle")).where(F.col("idle").isNotNull())
    return gaps.groupBy("runner_id").agg(
        F.count(F.lit(1)).alias("gaps"),
        F.avg("idle").alias("mean_idle_minutes"),
        F.max("idle").cast("bigint").alias("max_idle_minutes"),
    )


def distance_band(km: Column) -> Column:
    """``'0-5'``, ``'5-10'``, ``'10-20'`` or ``'20+'`` km."""
    return (F.when(km < 5, F.lit("0-5")).when(km < 10, F.lit("5-10"))
            .when(km < 20, F.lit("10-20")).otherwise(F.lit("20+")))


def distance_band_speed(runner_orders: DataFrame) -> DataFrame:
    """Delivered orders, mean minutes and mean km/h per distance band."""
    d = delivered(runner_orders)
    speed = speed_kmh(F.col("km"), F.col("minutes")).cast("double")
    return d.groupBy(distance_band(F.col("km")).alias("band")).agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.avg(F.col("minutes").cast("double")).alias("mean_minutes"),
        F.avg(speed).alias("mean_speed_kmh"),
    )


def approx_duration_quantiles(runner_orders: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of delivered minutes per
    courier (Greenwald-Khanna sketches merged across tasks)."""
    d = delivered(runner_orders).where(F.col("minutes").isNotNull())
    q = F.percentile_approx("minutes", [0.5, 0.9], accuracy)
    return d.groupBy("runner_id").agg(F.count(F.lit(1)).alias("n"), q.alias("q")).select(
        "runner_id", "n", F.col("q")[0].cast("int").alias("p50_minutes"),
        F.col("q")[1].cast("int").alias("p90_minutes"))


def order_waits(lines: DataFrame, runner_orders: DataFrame) -> DataFrame:
    """One row per delivered order with at least one line: courier, order
    time, pickup time and whole-minute wait."""
    orders = order_headers(lines).select("order_id", "order_time")
    d = delivered(runner_orders)
    return orders.join(d, "order_id", "inner").withColumn(
        "wait", elapsed_minutes("order_time", "pickup_at"))


def approx_wait_quantiles_by_hour(lines: DataFrame, runner_orders: DataFrame,
                                  accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of the per-order pickup wait by
    hour of order time."""
    w = order_waits(lines, runner_orders).where(F.col("wait").isNotNull())
    q = F.percentile_approx("wait", [0.5, 0.9], accuracy)
    return (w.groupBy(F.hour("order_time").alias("hour"))
            .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
            .select("hour", "n", F.col("q")[0].cast("bigint").alias("p50_wait"),
                    F.col("q")[1].cast("bigint").alias("p90_wait")))


def courier_scorecard(runners: DataFrame, runner_orders: DataFrame, lines: DataFrame,
                      rating_feed: DataFrame) -> DataFrame:
    """One row per registered courier: delivered orders, success rate, mean
    pickup wait per order, mean speed and mean current customer rating.

    Every input is first reduced to one row per ``order_id`` and joined on
    that key, then aggregated per courier; the courier tables are small.
    """
    orders = order_headers(lines).select("order_id", "order_time")
    rated = current_ratings(rating_feed).select("order_id", "rating")
    trips = clean_deliveries(runner_orders).join(orders, "order_id", "left").join(rated, "order_id", "left")
    done = F.col("status") == "delivered"
    mean = lambda x: F.avg(F.when(done, x.cast("double")))
    per_runner = trips.groupBy("runner_id").agg(
        F.count_if(done).alias("delivered_orders"),
        _success_percent("pickup_time_raw").alias("success_percent"),
        mean(elapsed_minutes("order_time", "pickup_at")).alias("avg_wait_minutes"),
        mean(speed_kmh(F.col("distance_km"), F.col("duration_min"))).alias("avg_speed_kmh"),
        mean(F.col("rating")).alias("avg_rating"),
    )
    out = runners.select("runner_id", "registration_date").join(per_runner, "runner_id", "left")
    return out.select("runner_id", "registration_date",
                      F.coalesce(F.col("delivered_orders"), F.lit(0)).cast("bigint").alias("delivered_orders"),
                      "success_percent", "avg_wait_minutes", "avg_speed_kmh", "avg_rating")


def courier_weekly_trend(runner_orders: DataFrame, lines: DataFrame, rating_feed: DataFrame) -> DataFrame:
    """Per courier and Monday-based week of pickup: delivered orders, mean
    whole-minute wait of those with lines, mean current rating of those
    rated, and the change in deliveries against the courier's week seven
    days earlier (NULL when that week has none).

    Every input is reduced to one row per order before the joins on
    ``order_id``; the week-over-week step is a join of the small weekly
    table with itself shifted by seven days, not a window.
    """
    d = delivered(runner_orders).where(F.col("pickup_at").isNotNull())
    orders = order_headers(lines).select("order_id", "order_time")
    rated = current_ratings(rating_feed).select("order_id", "rating")
    per_order = (d.join(orders, "order_id", "left").join(rated, "order_id", "left")
                 .select("runner_id", week_start("pickup_at").alias("week_start"),
                         elapsed_minutes("order_time", "pickup_at").cast("double").alias("wait"),
                         F.col("rating").cast("double").alias("rating")))
    weekly = per_order.groupBy("runner_id", "week_start").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.avg("wait").alias("mean_wait_minutes"),
        F.avg("rating").alias("mean_rating"))
    prev = weekly.select("runner_id", F.date_add("week_start", 7).alias("week_start"),
                         F.col("deliveries").alias("prev_deliveries"))
    out = weekly.join(prev, ["runner_id", "week_start"], "left")
    return out.select("runner_id", "week_start", "deliveries", "mean_wait_minutes", "mean_rating",
                      "prev_deliveries", (F.col("deliveries") - F.col("prev_deliveries")).alias("change"))


def _trips(runner_orders: DataFrame) -> DataFrame:
    """Delivered deliveries with a readable pickup and duration, as ``start`` and ``end``."""
    d = delivered(runner_orders).where("pickup_at is not null and minutes is not null")
    return d.select("runner_id", F.col("pickup_at").alias("start"), (F.col("pickup_at") + F.make_dt_interval(mins=F.col("minutes"))).alias("end"))


def deliveries_on_road(runner_orders: DataFrame) -> DataFrame:
    """Deliveries on the road in each hour, and the most at one same moment.

    Every delivery starts, and may end, in each hour that it touches, so hours
    don't depend on each other. Starts and ends are summed for each moment before they
    are put in order: however many deliveries there are, an hour has 3,600 seconds.
    """
    trips = _trips(runner_orders).where(F.col("end") > F.col("start"))
    last = hour_start(F.col("end") - F.expr("INTERVAL '0.000001' SECOND"))
    hour = F.expr("INTERVAL '1' HOUR")
    rows = trips.select("start", "end", F.explode(F.sequence(hour_start("start"), last, hour)).alias("hour_start"))
    change = lambda at, n: F.struct(at.alias("at"), F.lit(n).cast("bigint").alias("change"))
    changes = F.array(change(F.greatest("start", "hour_start"), 1), F.when(F.col("end") < F.col("hour_start") + hour, change(F.col("end"), -1)))
    moments = rows.select("hour_start", F.explode(F.array_compact(changes)).alias("x")).groupBy("hour_start", "x.at").agg(
        F.sum("x.change").alias("change"), F.count_if(F.col("x.change") > 0).alias("started"))
    present = F.sum("change").over(Window.partitionBy("hour_start").orderBy("at"))
    return moments.withColumn("present", present).groupBy("hour_start").agg(
        F.sum("started").alias("deliveries"), F.max("present").alias("peak"))


def courier_shifts(runner_orders: DataFrame, break_minutes: int = 120) -> DataFrame:
    """Each courier's shifts, with their deliveries and the minutes on the road.

    A shift ends when more than ``break_minutes`` pass without a delivery on the
    road; it may cross midnight. Deliveries that overlap count their common time once.
    """
    earlier = Window.partitionBy("runner_id").orderBy("start", "end")
    before = F.max("end").over(earlier.rowsBetween(Window.unboundedPreceding, -1))
    rows = _trips(runner_orders).withColumn("before", before)
    starts = F.col("before").isNull() | (F.col("start") > F.col("before") + F.make_dt_interval(mins=F.lit(break_minutes)))
    rows = rows.withColumn("shift", F.sum(starts.cast("int")).over(earlier.rowsBetween(Window.unboundedPreceding, 0)))
    fresh = F.greatest(F.col("start"), F.coalesce("before", "start"))
    seconds = F.when(F.col("end") > fresh, (F.col("end") - fresh).cast("interval second").cast("bigint")).otherwise(0)
    return rows.groupBy("runner_id", "shift").agg(
        F.min("start").alias("shift_start"), F.max("end").alias("shift_end"), F.count(F.lit(1)).alias("deliveries"),
        F.floor(F.sum(seconds) / 60).alias("busy_minutes")).drop("shift")
