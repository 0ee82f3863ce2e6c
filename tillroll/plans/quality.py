"""Data-quality reports over the raw delivery tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.text import LIST_SENTINELS, is_delivered, parse_timestamp
from tillroll.plans.cleaning import distinct_deliveries

_BLANK = r"\A\s*\z"
_LIST_OK = r"\A\s*[0-9]+\s*(,\s*[0-9]+\s*)*\z"
_DISTANCE_OK = r"\A\s*[0-9]+(\.[0-9]+)?\s*(km)?\s*\z"
_DURATION_OK = r"\A\s*[0-9]+\s*(minutes|minute|mins|min)?\s*\z"

CLASSES = ("sql_null", "sentinel", "blank", "bad", "ok")


def value_class(c: Column, parses: Column) -> Column:
    """``sql_null``, ``sentinel`` (``'null'`` or ``'NaN'``), ``blank`` (empty
    or white space), ``bad`` (does not parse) or ``ok``; first match wins."""
    return (F.when(c.isNull(), F.lit("sql_null"))
            .when(c.isin(*LIST_SENTINELS), F.lit("sentinel"))
            .when(c.rlike(_BLANK), F.lit("blank"))
            .when(parses, F.lit("ok"))
            .otherwise(F.lit("bad")))


def _class_counts(df: DataFrame, table: str, columns: dict[str, Column]) -> DataFrame:
    """One row per column of ``table``: row count and count per class, from a
    single aggregate over one scan."""
    aggs = [F.count(F.lit(1)).alias("rows")]
    for name, parses in columns.items():
        cls = value_class(F.col(name), parses)
        aggs += [F.count_if(cls == F.lit(k)).alias(f"{name}__{k}") for k in CLASSES]
    wide = df.agg(*aggs)
    rows = [F.struct(F.lit(table).alias("table_name"), F.lit(name).alias("column_name"),
                     F.col("rows").alias("rows"),
                     *[F.col(f"{name}__{k}").alias(k) for k in CLASSES]) for name in columns]
    return wide.select(F.inline(F.array(*rows)))


def delivery_data_quality(lines: DataFrame, runner_orders: DataFrame) -> DataFrame:
    """Counts of SQL NULL, sentinel, blank, unreadable and readable values in
    each raw text column of the order lines and dispatch rows (every row,
    repeats included)."""
    list_ok = {c: F.col(c).rlike(_LIST_OK) for c in ("exclusions", "extras")}
    delivery_ok = {
        "pickup_time": parse_timestamp("pickup_time").isNotNull(),
        "distance": F.col("distance").rlike(_DISTANCE_OK),
        "duration": F.col("duration").rlike(_DURATION_OK),
    }
    return _class_counts(lines, "customer_orders", list_ok).unionByName(
        _class_counts(runner_orders, "runner_orders", delivery_ok))


def orphan_records(lines: DataFrame, runner_orders: DataFrame, rating_feed: DataFrame,
                   pizza_names: DataFrame, runners: DataFrame) -> DataFrame:
    """Counts of records lacking their counterpart, one row per kind, every
    kind present even when 0.

    Lines and deliveries meet once, order by order, and ratings meet the
    deliveries once; all counts come from these two joins.
    """
    def known(catalogue: DataFrame, key: str) -> DataFrame:
        return catalogue.select(key).distinct().withColumn("known", F.lit(True))

    def counted(df: DataFrame, counts: dict[str, Column]) -> DataFrame:
        totals = df.agg(*[F.coalesce(c, F.lit(0)).cast("bigint").alias(kind) for kind, c in counts.items()])
        return totals.select(F.inline(F.array(
            *[F.struct(F.lit(kind).alias("kind"), F.col(kind).alias("records")) for kind in counts])))

    orders = lines.join(known(pizza_names, "pizza_id"), "pizza_id", "left").groupBy("order_id").agg(
        F.count(F.lit(1)).alias("lines"), F.count_if(F.col("known").isNull()).alias("unknown_pizzas"))
    deliveries = distinct_deliveries(runner_orders).select(
        "order_id", "runner_id", is_delivered("pickup_time", "distance", "duration").alias("delivered"),
        F.lit(True).alias("dispatched"))
    by_order = orders.join(deliveries.join(known(runners, "runner_id"), "runner_id", "left"), "order_id", "full")
    by_rating = rating_feed.select("order_id", F.col("runner_id").alias("rated_runner")).join(deliveries, "order_id", "left")
    dispatched = F.col("dispatched").isNotNull()
    return counted(by_order, {
        "order_without_delivery": F.count_if(~dispatched),
        "delivery_without_lines": F.count_if(F.col("lines").isNull()),
        "line_unknown_pizza": F.sum("unknown_pizzas"),
        "delivery_unknown_courier": F.count_if(dispatched & F.col("known").isNull()),
    }).unionByName(counted(by_rating, {
        "rating_without_delivery": F.count_if(~F.coalesce("delivered", F.lit(False))),
        "rating_courier_mismatch": F.count_if(dispatched & ~F.col("rated_runner").eqNullSafe(F.col("runner_id"))),
    }))
