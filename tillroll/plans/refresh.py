"""Publishing the delivery tables as one set whose totals agree with the inputs."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.text import is_delivered
from tillroll.plans.pricing import revenue_with_extras
from tillroll.plans.ratings import valid_rating
from tillroll.sources.tables import TableStore

#: The published set of delivery tables.
RELEASE = "delivery_tables"


def _totals(*tables: tuple[DataFrame, Mapping[str, Column]]) -> dict[str, int]:
    """One number for each measure; those of a table come from one pass over it."""
    rows = [df.agg(*[F.coalesce(total, F.lit(0)).cast("bigint").alias(name) for name, total in measures.items()])
            .unpivot([], [*measures], "measure", "total") for df, measures in tables]
    return dict(reduce(DataFrame.union, rows).collect())


def source_totals(lines: DataFrame, runner_orders: DataFrame, rating_feed: DataFrame, pizza_names: DataFrame) -> dict[str, int]:
    """What the published tables must add up to, counted on the inputs."""
    no = F.lit(False)
    seen = [
        lines.select("order_id", F.lit(1).alias("lines"), no.alias("delivered"), no.alias("rated")),
        runner_orders.select("order_id", F.lit(0), is_delivered("pickup_time", "distance", "duration"), no),
        rating_feed.select("order_id", F.lit(0), no, valid_rating(F.col("rating")))]
    orders = reduce(DataFrame.union, seen).groupBy("order_id").agg(
        F.sum("lines").alias("lines"), F.max("delivered").alias("delivered"), F.max("rated").alias("rated"))
    return _totals(
        (orders, {"lines": F.sum("lines"), "orders": F.count(F.lit(1)), "delivered": F.count_if("delivered"), "rated": F.count_if("rated")}),
        (revenue_with_extras(lines, runner_orders, pizza_names), {"revenue": F.sum("profit_in_dollars")}))


def published_totals(store: TableStore) -> dict[str, int]:
    """The same numbers, counted on the tables of a set."""
    count = F.count(F.lit(1))
    return _totals(
        (store.read("order_lines"), {"lines": count}), (store.read("order_facts"), {"orders": count, "revenue": F.sum("revenue")}),
        (store.read("deliveries"), {"delivered": F.count_if(F.col("status") == "delivered")}), (store.read("current_ratings"), {"rated": count}))


def refresh_delivery_tables(store: TableStore, tables: Mapping[str, DataFrame | Callable[[TableStore], DataFrame]],
                            expected: Mapping[str, int]) -> DataFrame:
    """Write all tables, compare their totals with ``expected``, and only then let
    reports see them, all at once.

    If totals differ, an error names them and the last complete set stays. Returns
    ``measure, source_total, published_total``, read back after publishing.
    """

    def check(staged: TableStore) -> None:
        found = published_totals(staged)
        if wrong := {k: (v, found[k]) for k, v in expected.items() if found[k] != v}:
            raise ValueError(f"nothing published, totals differ from the inputs: {wrong}")

    store.release(RELEASE, tables, check)
    found = published_totals(store.released(RELEASE))
    return store.spark.createDataFrame([(k, v, found[k]) for k, v in expected.items()], "measure string, source_total bigint, published_total bigint")
