"""Maintaining the pizza catalogue tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.sources.schemas import PIZZA_NAMES, PIZZA_RECIPES
from tillroll.sources.tables import TableStore, conform

DEFAULT_NEW_ID = 13
DEFAULT_NEW_NAME = "Full House"


def all_toppings_recipe(pizza_toppings: DataFrame) -> DataFrame:
    """One row: every topping id once, ascending, joined by ``', '``."""
    ids = F.sort_array(F.collect_set("topping_id"))
    return pizza_toppings.agg(F.array_join(F.transform(ids, lambda i: i.cast("string")), ", ")
                              .alias("toppings"))


def add_menu_item(store: TableStore, pizza_toppings: DataFrame, new_id: int = DEFAULT_NEW_ID,
                  new_name: str = DEFAULT_NEW_NAME, names_table: str = "pizza_names",
                  recipes_table: str = "pizza_recipes") -> None:
    """Append a pizza and its recipe of every catalogue topping to the names
    and recipes tables. There is no duplicate check: running it twice
    appends the rows twice."""
    spark = pizza_toppings.sparkSession
    item = spark.createDataFrame([(new_id, new_name)], PIZZA_NAMES)
    recipe = all_toppings_recipe(pizza_toppings).select(F.lit(new_id).cast("bigint").alias("pizza_id"),
                                                        "toppings")
    store.append(names_table, conform(item, PIZZA_NAMES))
    store.append(recipes_table, conform(recipe, PIZZA_RECIPES))


def catalogue_view(pizza_names: DataFrame, pizza_recipes: DataFrame) -> DataFrame:
    """Every pizza of the names table with its recipe text (NULL when it has
    none)."""
    return pizza_names.join(pizza_recipes, "pizza_id", "left").select("pizza_id", "pizza_name", "toppings")
