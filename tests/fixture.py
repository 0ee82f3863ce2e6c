"""A small hand-built set of operational tables with known answers.

All rows are made up for the tests. They include the awkward cases: exact
repeat rows, ties, purchases on the join date, list texts with sentinels,
repeated and unknown ids, a delivery crossing midnight, a 75-minute wait, a
three-digit duration and failed and unknown deliveries.
"""

from __future__ import annotations

import datetime as dt

from tillroll.sources import schemas

D = dt.date
T = dt.datetime

MENU = [(1, "sushi", 8), (2, "udon", 11), (3, "gyoza", 5)]
MEMBERS = [("m1", D(2021, 1, 10)), ("m2", D(2021, 1, 28)), ("m3", D(2021, 1, 5)), ("m1", D(2021, 1, 10))]
PURCHASES = [
    ("m1", D(2021, 1, 4), 2),
    ("m1", D(2021, 1, 4), 3),
    ("m1", D(2021, 1, 4), 3),
    ("m1", D(2021, 1, 10), 1),
    ("m1", D(2021, 1, 16), 2),
    ("m1", D(2021, 1, 17), 2),
    ("m2", D(2021, 1, 31), 3),
    ("m2", D(2021, 2, 1), 1),
    ("n1", D(2021, 1, 2), 1),
    ("n1", D(2021, 1, 3), None),
    ("n1", D(2021, 1, 3), 999),
]
TOPPINGS = [(1, "Basil"), (2, "Feta"), (3, "Ham"), (4, "Olive"), (5, "Truffle")]
NAMES = [(1, "Meatlovers"), (2, "Vegetarian")]
RECIPES = [(1, "2, 3, 4"), (2, "1, 2")]
RUNNERS = [(1, D(2021, 1, 1)), (2, D(2021, 1, 4)), (3, D(2021, 1, 19))]
LINES = [
    (1, 11, 1, "", "", T(2021, 2, 3, 18, 0, 0)),
    (1, 11, 1, "", "", T(2021, 2, 3, 18, 0, 0)),
    (2, 11, 1, "2", "4, 5", T(2021, 2, 4, 23, 50, 0)),
    (3, 12, 2, "null", "3, 3", T(2021, 2, 7, 12, 0, 0)),
    (3, 12, 2, "1", "1", T(2021, 2, 7, 12, 0, 0)),
    (4, 13, 1, "2, 3", None, T(2021, 2, 7, 18, 30, 0)),
]
DISPATCHES = [
    (1, 1, "2021-02-03 18:05:30", "25km", "40 minutes"),
    (2, 1, "2021-02-05 00:10:00", "7.5 km", "15mins"),
    (3, 2, "2021-02-07 13:15:00", "30", "120 minute"),
    (4, 2, "null", "null", "null"),
    (5, 3, None, None, None),
    (1, 1, "2021-02-03 18:05:30", "25km", "40 minutes"),
]
RATINGS = [
    (1, 11, 1, 5, T(2021, 2, 3, 20, 0, 0)),
    (2, 11, 1, 3, T(2021, 2, 5, 9, 0, 0)),
    (3, 12, 2, 4, T(2021, 2, 7, 16, 0, 0)),
]

ROWS = {
    "menu": MENU, "members": MEMBERS, "purchases": PURCHASES, "pizza_toppings": TOPPINGS,
    "pizza_names": NAMES, "pizza_recipes": RECIPES, "runners": RUNNERS, "customer_orders": LINES,
    "runner_orders": DISPATCHES, "rating_feed": RATINGS,
}


def frames(spark) -> dict:
    """The fixture tables as DataFrames with their declared schemas."""
    return {name: spark.createDataFrame(rows, schemas.TABLES[name]) for name, rows in ROWS.items()}


def write_tables(spark, folder: str) -> str:
    """Write the fixture as ``<folder>/<table>.parquet`` and return ``folder``."""
    for name, df in frames(spark).items():
        df.coalesce(1).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
    return folder
