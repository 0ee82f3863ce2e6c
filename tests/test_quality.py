"""Data-quality classes on awkward raw values (all made up for the tests)."""

from __future__ import annotations

from tests import fixture
from tillroll.plans import quality
from tillroll.sources import schemas


def counts(df):
    return {(r.table_name, r.column_name): (r.rows, r.sql_null, r.sentinel, r.blank, r.bad, r.ok)
            for r in df.collect()}


def test_value_classes(spark):
    lines = spark.createDataFrame([
        (1, 1, 1, None, "3, 3", None),
        (1, 1, 1, "null", " 4 , 5", None),
        (1, 1, 1, "NaN", "4, x", None),
        (1, 1, 1, "", "1,,2", None),
        (1, 1, 1, "  ", "12", None),
    ], schemas.CUSTOMER_ORDERS)
    dispatches = spark.createDataFrame([
        (1, 1, "2021-02-03 18:05:30", "12.2km", "30 minutes"),
        (2, 1, "2021-02-30 10:00:00", "2.5 km ", "16mins"),
        (3, 1, "null", "7", "17 minute"),
        (4, 1, None, "km", "10min"),
        (5, 1, "2021-02-03", "NaN", "soon"),
        (5, 1, " ", "4 miles", "120"),
    ], schemas.RUNNER_ORDERS)
    got = counts(quality.delivery_data_quality(lines, dispatches))
    assert got[("customer_orders", "exclusions")] == (5, 1, 2, 2, 0, 0)
    assert got[("customer_orders", "extras")] == (5, 0, 0, 0, 2, 3)
    assert got[("runner_orders", "pickup_time")] == (6, 1, 1, 1, 2, 1)
    assert got[("runner_orders", "distance")] == (6, 0, 1, 0, 2, 3)
    assert got[("runner_orders", "duration")] == (6, 0, 0, 0, 1, 5)
    for key, (rows, *classes) in got.items():
        assert sum(classes) == rows, key


def test_orphans_on_fixture(spark):
    t = fixture.frames(spark)
    got = {r.kind: r.records for r in quality.orphan_records(
        t["customer_orders"], t["runner_orders"], t["rating_feed"], t["pizza_names"], t["runners"]).collect()}
    assert got == {"order_without_delivery": 0, "delivery_without_lines": 1, "rating_without_delivery": 0,
                   "rating_courier_mismatch": 0, "line_unknown_pizza": 0, "delivery_unknown_courier": 0}


def test_every_kind_of_orphan_is_counted(spark):
    # Made-up additions to the fixture, some for each kind.
    t = fixture.frames(spark)
    more = lambda name, rows: t[name].union(spark.createDataFrame(rows, schemas.TABLES[name]))
    got = {r.kind: r.records for r in quality.orphan_records(
        more("customer_orders", [(20, 1, 99, None, None, None), (20, 1, None, None, None, None)]),
        more("runner_orders", [(21, 77, "2021-02-10 12:00:00", "5km", "30")]),
        more("rating_feed", [(4, 13, 2, 5, None), (30, 13, 2, 5, None), (2, 11, 3, 5, None)]),
        t["pizza_names"], t["runners"]).collect()}
    assert got == {"order_without_delivery": 1, "delivery_without_lines": 2, "rating_without_delivery": 2,
                   "rating_courier_mismatch": 1, "line_unknown_pizza": 2, "delivery_unknown_courier": 1}
