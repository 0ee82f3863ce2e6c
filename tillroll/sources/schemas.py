"""Declared schemas of the operational tables.

Tables are always read with these schemas, never by inference, so that a
malformed file fails at read time instead of producing a silently different
type further down a plan.
"""

from __future__ import annotations

from pyspark.sql import types as T

_L = T.LongType()
_I = T.IntegerType()
_S = T.StringType()
_D = T.DateType()
_TS = T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


MENU = _schema(("product_id", _L), ("product_name", _S), ("price", _I))
PURCHASES = _schema(("customer_id", _S), ("order_date", _D), ("product_id", _L))
MEMBERS = _schema(("customer_id", _S), ("join_date", _D))

CUSTOMER_ORDERS = _schema(
    ("order_id", _L), ("customer_id", _L), ("pizza_id", _L),
    ("exclusions", _S), ("extras", _S), ("order_time", _TS),
)
RUNNER_ORDERS = _schema(
    ("order_id", _L), ("runner_id", _L), ("pickup_time", _S), ("distance", _S), ("duration", _S),
)
RUNNERS = _schema(("runner_id", _L), ("registration_date", _D))
RATING_FEED = _schema(
    ("order_id", _L), ("customer_id", _L), ("runner_id", _L), ("rating", _I), ("rating_time", _TS),
)
PIZZA_NAMES = _schema(("pizza_id", _L), ("pizza_name", _S))
PIZZA_RECIPES = _schema(("pizza_id", _L), ("toppings", _S))
PIZZA_TOPPINGS = _schema(("topping_id", _L), ("topping_name", _S))

#: The courier ratings table with its generated id.
RATINGS_TABLE = _schema(
    ("id", _L), ("order_id", _L), ("customer_id", _L), ("runner_id", _L), ("rating", _I),
    ("rating_time", _TS),
)

TABLES: dict[str, T.StructType] = {
    "menu": MENU,
    "purchases": PURCHASES,
    "members": MEMBERS,
    "customer_orders": CUSTOMER_ORDERS,
    "runner_orders": RUNNER_ORDERS,
    "runners": RUNNERS,
    "rating_feed": RATING_FEED,
    "pizza_names": PIZZA_NAMES,
    "pizza_recipes": PIZZA_RECIPES,
    "pizza_toppings": PIZZA_TOPPINGS,
}
