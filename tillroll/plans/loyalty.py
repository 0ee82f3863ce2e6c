"""Restaurant loyalty reports over ``purchases``, ``menu`` and ``members``.

``purchases`` has no key and one diner may hold a large share of all rows, so
the reports that join purchases to members first pre-aggregate them to one
row per ``(customer_id, order_date, product_id)`` with a count ``n``: the
partial aggregate runs map-side and the hot diner reaches the member join as
at most one row per day and dish. ``menu`` is a fixed catalogue; Spark
broadcasts it from its measured size.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.time import month_start
from tillroll.operators.partitions import small_partitions
from tillroll.operators.ranking import top_k, top_with_ties
from tillroll.operators.temporal import asof_join, interval_join

#: Points per currency unit, and the multiplier for bonus purchases.
POINTS_PER_UNIT = 10
BONUS_MULTIPLIER = 2
#: Days of membership, join day included, in which every purchase earns the bonus.
BONUS_DAYS = 7
DEFAULT_BONUS_PRODUCT_ID = 1
DEFAULT_BONUS_NAME = "salmon nigiri set"
DEFAULT_PROMO_AS_OF = dt.date(2025, 1, 31)
#: Size (log2 of buckets) of the distinct-count sketches.
DISTINCT_SKETCH_LG_K = 16


def approx_distinct(column: str, lg_config_k: int = DISTINCT_SKETCH_LG_K) -> Column:
    """Estimated distinct count of ``column`` from a mergeable HyperLogLog
    sketch with ``2 ** lg_config_k`` buckets (relative standard error about
    ``1.04 / sqrt(2 ** lg_config_k)``, 0.4% at the default; small groups are
    counted exactly). ``hll_sketch_agg`` keeps the sketches themselves when
    they are to be stored and merged later with ``hll_union_agg``."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(column, lg_config_k)).cast("double")


def matched_purchases(purchases: DataFrame, menu: DataFrame) -> DataFrame:
    """Purchases whose ``product_id`` is in ``menu``, with name and price;
    repeats kept. NULL and unknown product ids drop out of the inner join."""
    return purchases.join(menu.select("product_id", "product_name", "price"), "product_id", "inner")


def daily_item_counts(purchases: DataFrame, menu: DataFrame) -> DataFrame:
    """Matched purchases pre-aggregated to one row per
    ``(customer_id, order_date, product_id)`` with ``n`` purchases, plus the
    dish's ``product_name`` and ``price``.

    Few purchases share all three, so they are divided before they are counted: a
    count of each task's input would hold nearly all of it in memory. The result is
    partitioned by diner, for the join with members that follows."""
    parts = small_partitions(purchases)
    keys = ["customer_id", "order_date", "product_id"]
    bought = purchases.select(*keys).where(F.col("product_id").isNotNull())
    counts = bought.repartition(parts, *keys).groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
    return counts.repartition(parts, "customer_id").join(menu.select("product_id", "product_name", "price"), "product_id", "inner")


def distinct_members(members: DataFrame) -> DataFrame:
    """One row per member. Repeated rows are copies; the earliest join date is
    kept should they ever differ."""
    return members.groupBy("customer_id").agg(F.min("join_date").alias("join_date"))


def _points(price: Column, doubled: Column, per_unit: int = POINTS_PER_UNIT,
            multiplier: int = BONUS_MULTIPLIER) -> Column:
    rate = F.when(doubled, F.lit(per_unit * multiplier)).otherwise(F.lit(per_unit))
    return price.cast("bigint") * rate


def customer_total_spend(purchases: DataFrame, menu: DataFrame) -> DataFrame:
    """Total menu price of every matched purchase, per diner."""
    return (matched_purchases(purchases, menu).groupBy("customer_id")
            .agg(F.sum(F.col("price").cast("bigint")).alias("total_sales")))


def customer_visit_days(purchases: DataFrame) -> DataFrame:
    """Distinct purchase dates per diner, whatever the product."""
    days = purchases.select("customer_id", "order_date").distinct()
    return days.groupBy("customer_id").agg(F.count("order_date").alias("visit_count"))


def customer_first_items(purchases: DataFrame, menu: DataFrame) -> DataFrame:
    """Every distinct dish name each diner bought on their first matched
    purchase date.

    Purchases are read once and reduced to the first date of each diner and
    name, so a diner has no more rows than the menu has names; those of the
    diner's very first date are kept. Purchases without a diner are left out.
    """
    matched = matched_purchases(purchases, menu).where("customer_id is not null")
    first = matched.groupBy("customer_id", "product_name").agg(F.min("order_date").alias("since"))
    start = F.min("since").over(Window.partitionBy("customer_id"))
    return first.withColumn("start", start).where("since = start").select("customer_id", "product_name")


def best_selling_item(purchases: DataFrame, menu: DataFrame) -> DataFrame:
    """The single most purchased dish name; ties go to the lowest name in
    binary order."""
    counts = (matched_purchases(purchases, menu).groupBy("product_name")
              .agg(F.count(F.lit(1)).alias("most_purchased_item")))
    return top_k(counts, [F.col("most_purchased_item").desc(), F.col("product_name").asc()], 1)


def customer_favourite_items(purchases: DataFrame, menu: DataFrame) -> DataFrame:
    """Each diner's most purchased dish names, all ties kept."""
    counts = (matched_purchases(purchases, menu).groupBy("customer_id", "product_name")
              .agg(F.count(F.lit(1)).alias("order_count")))
    return top_with_ties(counts, "order_count", partition=["customer_id"])


def first_item_after_joining(purchases: DataFrame, members: DataFrame, menu: DataFrame) -> DataFrame:
    """Per member, the dish of the earliest purchase strictly after joining
    (lowest ``product_id`` on that day)."""
    best = asof_join(distinct_members(members), daily_item_counts(purchases, menu), "customer_id",
                     "join_date", "order_date", tie="product_id", direction="forward",
                     carry=["product_name"])
    return best.select("customer_id", "product_name")


def last_item_before_joining(purchases: DataFrame, members: DataFrame, menu: DataFrame) -> DataFrame:
    """Per member, the dish of the latest purchase strictly before joining
    (lowest ``product_id`` on that day)."""
    best = asof_join(distinct_members(members), daily_item_counts(purchases, menu), "customer_id",
                     "join_date", "order_date", tie="product_id", direction="backward",
                     carry=["product_name"])
    return best.select("customer_id", "product_name")


def pre_membership_spend(purchases: DataFrame, members: DataFrame, menu: DataFrame) -> DataFrame:
    """Items and amount each member bought strictly before joining."""
    before = (daily_item_counts(purchases, menu)
              .join(distinct_members(members), "customer_id", "inner")
              .where(F.col("order_date") < F.col("join_date")))
    return before.groupBy("customer_id").agg(
        F.sum("n").alias("total_items"),
        F.sum(F.col("n") * F.col("price")).alias("total_sales"),
    )


def loyalty_points(purchases: DataFrame, menu: DataFrame,
                   bonus_product_id: int = DEFAULT_BONUS_PRODUCT_ID) -> DataFrame:
    """Points of every diner: 10 per currency unit, 20 for the bonus product;
    members and non-members alike, no date limit."""
    m = matched_purchases(purchases, menu)
    pts = _points(F.col("price"), F.col("product_id") == F.lit(bonus_product_id))
    return m.groupBy("customer_id").agg(F.sum(pts).alias("total_points"))


def promo_points(n: Column, price: Column, product_name: Column, order_date: Column, join_date: Column,
                 bonus_name: str) -> Column:
    """Points of ``n`` purchases under the membership promotion: doubled for
    the bonus dish or within the first week (join day included); the two
    bonuses do not stack."""
    first_week = order_date <= F.date_add(join_date, BONUS_DAYS - 1)
    return n * _points(price, (product_name == F.lit(bonus_name)) | first_week)


def loyalty_points_promo(purchases: DataFrame, members: DataFrame, menu: DataFrame,
                         bonus_name: str = DEFAULT_BONUS_NAME,
                         as_of: dt.date = DEFAULT_PROMO_AS_OF) -> DataFrame:
    """Members' promotion points from joining to the last day of ``as_of``'s
    month, both ends inclusive."""
    cutoff = F.last_day(F.lit(as_of))
    inside = interval_join(daily_item_counts(purchases, menu), distinct_members(members), "customer_id",
                           "order_date", F.col("join_date"), cutoff)
    pts = promo_points(F.col("n"), F.col("price"), F.col("product_name"), F.col("order_date"),
                       F.col("join_date"), bonus_name)
    return inside.groupBy("customer_id").agg(F.sum(pts).alias("points"))


def member_first_week(purchases: DataFrame, members: DataFrame, menu: DataFrame) -> DataFrame:
    """Per member, purchases, sales and points in the first seven days of
    membership (join day included); members without any get zeros."""
    m = distinct_members(members)
    counts = daily_item_counts(purchases, menu)
    cond = ((m["customer_id"] == counts["customer_id"])
            & counts["order_date"].between(m["join_date"], F.date_add(m["join_date"], BONUS_DAYS - 1)))
    week = m.join(counts, cond, "left").select(m["customer_id"], m["join_date"], counts["n"],
                                              counts["price"])
    return week.groupBy("customer_id", "join_date").agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("items"),
        F.coalesce(F.sum(F.col("n") * F.col("price")), F.lit(0)).cast("bigint").alias("sales"),
        F.coalesce(F.sum(F.col("n") * _points(F.col("price"), F.lit(True))), F.lit(0))
        .cast("bigint").alias("points"),
    )


def member_spend_comparison(purchases: DataFrame, members: DataFrame, menu: DataFrame) -> DataFrame:
    """Monthly purchases, diners and sales split into ``member`` (on or after
    joining), ``pre_member`` and ``non_member``.

    Diners are counted distinct by first aggregating per diner and then
    counting rows, a two-level aggregate instead of a distinct count.
    """
    rows = daily_item_counts(purchases, menu).join(distinct_members(members), "customer_id", "left")
    segment = (F.when(F.col("join_date").isNull(), F.lit("non_member"))
               .when(F.col("order_date") >= F.col("join_date"), F.lit("member"))
               .otherwise(F.lit("pre_member")))
    per_diner = (rows.select(month_start("order_date").alias("month"), segment.alias("segment"),
                             "customer_id", "n", (F.col("n") * F.col("price")).alias("amount"))
                 .groupBy("month", "segment", "customer_id")
                 .agg(F.sum("n").alias("n"), F.sum("amount").alias("amount")))
    return per_diner.groupBy("month", "segment").agg(
        F.sum("n").alias("purchases"),
        F.count(F.lit(1)).alias("diners"),
        F.sum("amount").alias("sales"),
    )


def monthly_points_statement(purchases: DataFrame, members: DataFrame, menu: DataFrame,
                             bonus_name: str = DEFAULT_BONUS_NAME) -> DataFrame:
    """Promotion points per member and calendar month from joining on, with
    a running balance (a window over one member's months only)."""
    rows = (daily_item_counts(purchases, menu)
            .join(distinct_members(members), "customer_id", "inner")
            .where(F.col("order_date") >= F.col("join_date")))
    pts = promo_points(F.col("n"), F.col("price"), F.col("product_name"), F.col("order_date"),
                       F.col("join_date"), bonus_name)
    monthly = (rows.groupBy("customer_id", month_start("order_date").alias("month"))
               .agg(F.sum(pts).alias("points")))
    w = Window.partitionBy("customer_id").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    return monthly.withColumn("balance", F.sum("points").over(w))


def customer_visit_gaps(purchases: DataFrame) -> DataFrame:
    """Mean and longest day gap between consecutive visit days of each diner
    with at least two visits.

    The window runs over distinct visit days, so one diner's partition is at
    most the number of calendar days, whatever their purchase volume.
    """
    days = purchases.select("customer_id", "order_date").distinct()
    w = Window.partitionBy("customer_id").orderBy("order_date")
    gaps = days.withColumn("gap", F.datediff("order_date", F.lag("order_date").over(w)))
    out = gaps.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("visits"),
        F.min("order_date").alias("first"),
        F.max("order_date").alias("last"),
        F.max("gap").alias("max_gap_days"),
    ).where(F.col("visits") >= 2)
    mean = F.datediff("last", "first").cast("double") / (F.col("visits") - 1).cast("double")
    return out.select("customer_id", "visits", mean.alias("mean_gap_days"),
                      F.col("max_gap_days").cast("int").alias("max_gap_days"))


def customer_cumulative_spend(purchases: DataFrame, menu: DataFrame) -> DataFrame:
    """Spend per diner and visit day with a running total to that day."""
    daily = (matched_purchases(purchases, menu).groupBy("customer_id", "order_date")
             .agg(F.count(F.lit(1)).alias("items"),
                  F.sum(F.col("price").cast("bigint")).alias("day_sales")))
    w = Window.partitionBy("customer_id").orderBy("order_date").rowsBetween(Window.unboundedPreceding, 0)
    return daily.withColumn("running_sales", F.sum("day_sales").over(w))


def customer_loyalty_summary(purchases: DataFrame, members: DataFrame, menu: DataFrame,
                             bonus_product_id: int = DEFAULT_BONUS_PRODUCT_ID) -> DataFrame:
    """One profile row per diner in ``purchases``: spend, visit days, points,
    membership and spend before joining.

    Purchases are first reduced to one row per diner and day (visit days are
    then a plain row count), and only those compact rows meet the members
    table.
    """
    priced = purchases.join(menu.select("product_id", "price"), "product_id", "left")
    pts = F.when(F.col("price").isNotNull(),
                 _points(F.col("price"), F.col("product_id") == F.lit(bonus_product_id)))
    per_day = priced.groupBy("customer_id", "order_date").agg(
        F.sum(F.col("price").cast("bigint")).alias("sales"),
        F.sum(pts).alias("points"),
    )
    with_member = per_day.join(distinct_members(members), "customer_id", "left")
    agg = with_member.groupBy("customer_id").agg(
        F.coalesce(F.sum("sales"), F.lit(0)).cast("bigint").alias("total_sales"),
        F.count(F.lit(1)).alias("visit_count"),
        F.coalesce(F.sum("points"), F.lit(0)).cast("bigint").alias("total_points"),
        F.max("join_date").alias("join_date"),
        F.sum(F.when(F.col("order_date") < F.col("join_date"), F.col("sales"))).alias("_pre"),
    )
    return agg.select(
        "customer_id", "total_sales", "visit_count", "total_points",
        F.col("join_date").isNotNull().alias("is_member"),
        "join_date",
        F.when(F.col("join_date").isNotNull(), F.coalesce(F.col("_pre"), F.lit(0)))
        .cast("bigint").alias("pre_join_sales"),
    )


def enrich_purchases(purchases: DataFrame, menu: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split purchases into enriched rows (name and price from ``menu``) and
    quarantined rows whose ``product_id`` is NULL or not in ``menu``; together
    they hold every input row."""
    clean = matched_purchases(purchases, menu).select(
        "customer_id", "order_date", "product_id", "product_name", "price")
    quarantined = purchases.join(menu.select("product_id"), "product_id", "left_anti").select(
        *purchases.columns)
    return clean, quarantined


def approx_monthly_diners(purchases: DataFrame, lg_config_k: int = DISTINCT_SKETCH_LG_K) -> DataFrame:
    """Approximate distinct diners per month and the exact purchase count.

    Each task builds a HyperLogLog sketch per month and only the sketches are
    shuffled and merged, so the cost does not grow with the number of
    distinct diners.
    """
    return purchases.groupBy(month_start("order_date").alias("month")).agg(
        approx_distinct("customer_id", lg_config_k).alias("diners"),
        F.count(F.lit(1)).alias("purchases"),
    )


def member_conversion_funnel(purchases: DataFrame, members: DataFrame, menu: DataFrame,
                             window_days: int = 30) -> DataFrame:
    """Per month of a diner's first matched purchase: new diners, those who
    joined the programme within ``window_days`` days after (or on) that
    first purchase, and those of them who bought again after joining.

    Purchases are reduced to one row per ``(diner, day)`` before anything
    meets the members table, and the funnel is one row per diner before the
    monthly count.
    """
    days = matched_purchases(purchases, menu).select("customer_id", "order_date").distinct()
    per_diner = days.groupBy("customer_id").agg(
        F.min("order_date").alias("first_day"), F.max("order_date").alias("last_day"))
    with_member = per_diner.join(distinct_members(members), "customer_id", "left")
    joined = (F.col("join_date").isNotNull()
              & F.col("join_date").between(F.col("first_day"), F.date_add("first_day", window_days)))
    after = joined & (F.col("last_day") > F.col("join_date"))
    return with_member.groupBy(month_start("first_day").alias("month")).agg(
        F.count(F.lit(1)).alias("new_diners"),
        F.count_if(joined).alias("joined_within_window"),
        F.count_if(after).alias("bought_after_joining"))


#: Planned promotions: name, bonus dish, days of membership with a bonus, last day.
PROMOTIONS = (
    ("current", "salmon nigiri set", 7, dt.date(2025, 1, 31)),
    ("two weeks", "salmon nigiri set", 14, dt.date(2025, 1, 31)),
    ("curry", "katsu curry", 7, dt.date(2025, 1, 31)),
    ("half year", "salmon nigiri set", 7, dt.date(2025, 6, 30)),
)


def promotion_comparison(purchases: DataFrame, members: DataFrame, menu: DataFrame,
                         promotions: Sequence[tuple[str, str, int, dt.date | str]] = PROMOTIONS) -> DataFrame:
    """Members and points of several planned promotions, and the points that
    they add to the usual ones.

    Purchases from joining to a promotion's last day earn points, twice as many for
    its bonus dish and within its first days of membership. Every promotion is
    worked out in the same pass over the purchases.
    """
    spark = purchases.sparkSession
    plans = [(name, dish, int(days), dt.date.fromisoformat(end) if isinstance(end, str) else end) for name, dish, days, end in promotions]
    listed = F.array(*(F.struct(F.lit(n).alias("promotion"), F.lit(d).alias("dish"), F.lit(k).alias("days"), F.lit(e).alias("cutoff")) for n, d, k, e in plans))
    latest = max((end for *_, end in plans), default=None)
    inside = interval_join(daily_item_counts(purchases, menu), distinct_members(members), "customer_id", "order_date", F.col("join_date"), F.lit(latest))
    rows = inside.select("*", F.inline(listed)).where(F.col("order_date") <= F.col("cutoff"))
    bonus = (F.col("product_name") == F.col("dish")) | (F.col("order_date") < F.date_add("join_date", F.col("days")))
    usual = F.col("n") * F.col("price") * POINTS_PER_UNIT
    each = rows.groupBy("promotion", "customer_id").agg(F.sum(usual).alias("usual"), F.sum(F.when(bonus, usual).otherwise(0)).alias("extra"))
    sums = each.groupBy("promotion").agg(F.count(F.lit(1)).alias("members"), F.sum(F.col("usual") + F.col("extra")).alias("points"), F.sum("extra").alias("extra_points"))
    names = spark.createDataFrame([(n,) for n, *_ in plans], "promotion string")
    return names.join(sums, "promotion", "left").na.fill(0, ["members", "points", "extra_points"])


def dish_recommendations(purchases: DataFrame, menu: DataFrame, k: int = 3) -> DataFrame:
    """Up to ``k`` dishes for each diner that they never bought.

    A dish scores, for each dish that the diner did buy, the share of its buyers who
    also bought this one. Dishes are names without regard to case and outer white
    space, and it only counts whether someone ever bought them. Diners who bought
    the same dishes get the same list, so it is worked out once for each such set.
    """
    name = F.lower(F.trim("product_name", F.lit(" \t\n\r\v\f")))
    bought = purchases.join(menu.select("product_id", name.alias("dish")), "product_id").select("customer_id", "dish").distinct()
    diners = bought.groupBy("customer_id").agg(F.array_sort(F.collect_set("dish")).alias("dishes"))
    sets = diners.groupBy("dishes").agg(F.count(F.lit(1)).alias("diners"))
    pairs = sets.select("diners", "dishes", F.explode("dishes").alias("had")).select("diners", "had", F.explode("dishes").alias("dish"))
    both = pairs.groupBy("had", "dish").agg(F.sum("diners").alias("both"))
    # One row for each dish, with the share of its buyers who bought each other dish.
    shares = both.groupBy("had").agg(
        F.max(F.when(F.col("had") == F.col("dish"), F.col("both"))).alias("buyers"),
        F.map_from_entries(F.collect_list(F.struct("dish", "both"))).alias("both"))
    every = sets.select(F.explode("dishes").alias("dish")).agg(F.array_sort(F.collect_set("dish")).alias("every"))
    others = sets.join(F.broadcast(every)).select("dishes", F.explode(F.array_except("every", "dishes")).alias("dish"))
    scored = others.select("dishes", "dish", F.explode("dishes").alias("had")).join(shares, "had").groupBy("dishes", "dish").agg(
        F.sum(F.coalesce(F.col("both")[F.col("dish")], F.lit(0)) / F.col("buyers")).alias("score"))
    place = F.row_number().over(Window.partitionBy("dishes").orderBy(F.round("score", 9).desc(), "dish"))
    best = scored.withColumn("position", place).where(F.col("position") <= k)
    lists = best.groupBy("dishes").agg(F.collect_list(F.struct("position", "dish", "score")).alias("best"))
    return diners.join(lists, "dishes").select("customer_id", F.inline("best"))
