"""Jobs that write cleaned or maintained tables and return them read back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.plans import catalogue, cleaning, pricing, ratings, refresh
from tillroll.sources import catalog
from tillroll.sources.schemas import PIZZA_NAMES, PIZZA_RECIPES
from tillroll.sources.tables import Tables, TableStore, read_table


def clean_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the exclusion and extra texts of every line and write the
    cleaned lines table, replacing any earlier version."""
    store = TableStore.for_dataset(spark, data_dir)
    return store.replace("clean_order_lines", cleaning.clean_lines(Tables(spark, data_dir).customer_orders))


def clean_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collapse repeated dispatch rows, classify and parse each delivery and
    write the cleaned deliveries table, replacing any earlier version."""
    store = TableStore.for_dataset(spark, data_dir)
    return store.replace("clean_deliveries", cleaning.clean_deliveries(Tables(spark, data_dir).runner_orders))


def ratings_table_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recreate the courier ratings table and load the whole feed with ids."""
    store = TableStore.for_dataset(spark, data_dir)
    return ratings.load_ratings_table(Tables(spark, data_dir).rating_feed, store)


def rating_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the rating feed into the current-ratings table."""
    store = TableStore.for_dataset(spark, data_dir)
    return ratings.merge_ratings(Tables(spark, data_dir).rating_feed, store)


def menu_item_addition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the pizza catalogue tables from the source, append the new
    all-toppings pizza to them and return the catalogue with recipes."""
    t = Tables(spark, data_dir)
    store = TableStore.for_dataset(spark, data_dir)
    store.replace("pizza_names", t.pizza_names)
    store.replace("pizza_recipes", t.pizza_recipes)
    catalogue.add_menu_item(store, t.pizza_toppings)
    return catalogue.catalogue_view(store.read("pizza_names", PIZZA_NAMES),
                                    store.read("pizza_recipes", PIZZA_RECIPES))


def named_tables_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all tables by name in the namespaces ``loyalty`` and ``delivery``, and
    list their columns as read from there."""
    store = TableStore.for_dataset(spark, data_dir)
    for namespace, names in catalog.NAMESPACES.items():
        catalog.publish(store, namespace, {name: read_table(spark, data_dir, name) for name in names})
    columns = [catalog.describe_columns(spark, namespace, names) for namespace, names in catalog.NAMESPACES.items()]
    return columns[0].union(columns[1])


def ratings_table_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the ratings table anew and append the feed year by year, as it would
    arrive; ids continue from one year to the next."""
    store, feed = TableStore.for_dataset(spark, data_dir), Tables(spark, data_dir).rating_feed
    ratings.create_ratings_table(store)
    year = F.year("rating_time")
    for row in feed.select(year.alias("year")).distinct().orderBy("year").collect():
        ratings.append_ratings(feed.where(year.eqNullSafe(F.lit(row.year))), store, load=str(row.year))
    return ratings.appended_ratings(store)


def rating_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Take the rating feed into the history of each order's rating."""
    store = TableStore.for_dataset(spark, data_dir)
    return ratings.merge_rating_history(Tables(spark, data_dir).rating_feed, store)


def nightly_delivery_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the four delivery tables and publish them together if their
    totals agree with the inputs'."""
    t, store = Tables(spark, data_dir), TableStore.for_dataset(spark, data_dir)
    lines, trips, feed, names = t.customer_orders, t.runner_orders, t.rating_feed, t.pizza_names
    tables = {
        "order_lines": cleaning.clean_lines(lines), "deliveries": cleaning.clean_deliveries(trips),
        "current_ratings": ratings.current_ratings(feed),
        "order_facts": lambda staged: pricing.order_facts(lines, trips, feed, names, deliveries=staged.read("deliveries")),
    }
    return refresh.refresh_delivery_tables(store, tables, refresh.source_totals(lines, trips, feed, names))
