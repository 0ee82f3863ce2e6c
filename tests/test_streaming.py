"""Streaming reports: files landed in several runs, with a stop between
runs, give the same result as the grouping on the table at rest, and a run
with nothing new changes nothing. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from tests import fixture
from tillroll.sources import schemas
from tillroll.sources.tables import TableStore
from tillroll.streaming import jobs
from tillroll.streaming.sinks import BatchTable

T = dt.datetime


@pytest.fixture()
def area(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    return root, TableStore(spark, f"{root}/tables")


def land(spark, folder, table, rows):
    spark.createDataFrame(rows, schemas.TABLES[table]).coalesce(1).write.mode("append").parquet(folder)


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: [(v is not None, v) for v in r])


def test_order_volume_counts_late_lines_and_resumes(spark, area):
    root, store = area
    landing = f"{root}/landing"
    first = [(1, 7, 1, "", "", T(2024, 1, 5, 10, 15)), (1, 7, 1, "", "", T(2024, 1, 5, 10, 15)),
             (2, 8, 2, None, "1", T(2024, 1, 5, 10, 59)), (3, 9, 1, "", "", T(2024, 1, 6, 9, 0))]
    late = [(4, 9, 1, "", "", T(2024, 1, 4, 23, 30)),   # two days behind the latest order time
            (2, 8, 2, None, "1", T(2024, 1, 5, 10, 59))]  # second line of an order already counted
    land(spark, landing, "customer_orders", first)
    got = rows(jobs.run_order_volume(spark, landing, store))
    assert got == [(T(2024, 1, 5, 10), 3, 2), (T(2024, 1, 6, 9), 1, 1)]
    land(spark, landing, "customer_orders", late)
    got = rows(jobs.run_order_volume(spark, landing, store))
    assert got == [(T(2024, 1, 4, 23), 1, 1), (T(2024, 1, 5, 10), 4, 2), (T(2024, 1, 6, 9), 1, 1)]
    assert rows(jobs.run_order_volume(spark, landing, store)) == got


def test_delivery_status_counts_each_order_once(spark, area):
    root, store = area
    landing = f"{root}/landing"
    d = fixture.DISPATCHES
    land(spark, landing, "runner_orders", d[:3])
    land(spark, landing, "runner_orders", d[3:] + d[:1])  # order 1 again, much later
    got = rows(jobs.run_delivery_status(spark, landing, store))
    assert got == [(1, 2, 0, 0), (2, 1, 1, 0), (3, 0, 0, 1)]
    land(spark, landing, "runner_orders", d[1:2])
    assert rows(jobs.run_delivery_status(spark, landing, store)) == got


def test_delivery_status_batches_write_only_their_own_counts(spark, area):
    root, store = area
    for runner in (1, 2, 3):
        land(spark, f"{root}/landing", "runner_orders", [(runner, runner, "2024-01-05 10:15:00", "2km", "9")])
    jobs.run_delivery_status(spark, f"{root}/landing", store)
    counts = spark.read.option("recursiveFileLookup", True).parquet(f"{store.root}/delivery_status_counts")
    assert rows(counts.select("runner_id", "delivered")) == [(1, 1), (2, 1), (3, 1)]


def test_rating_latest_keeps_latest_valid_rating(spark, area):
    root, store = area
    landing = f"{root}/landing"
    land(spark, landing, "rating_feed", [(1, 11, 1, 5, T(2021, 2, 3, 20)), (2, 11, 1, 3, T(2021, 2, 5, 9)),
                                         (3, 12, 2, 0, T(2021, 2, 7, 16))])
    land(spark, landing, "rating_feed", [(1, 11, 1, 2, T(2021, 2, 9, 8)), (2, 11, 1, None, T(2021, 2, 9, 9)),
                                         (2, 11, 1, 3, T(2021, 2, 5, 9)), (3, 12, 2, 4, T(2021, 2, 8, 1))])
    got = rows(jobs.run_rating_latest(spark, landing, store))
    assert got == [(1, 11, 1, 2, T(2021, 2, 9, 8), 2), (2, 11, 1, 3, T(2021, 2, 5, 9), 1),
                   (3, 12, 2, 4, T(2021, 2, 8, 1), 1)]
    assert store.read("rating_quarantine").count() == 2
    assert rows(jobs.run_rating_latest(spark, landing, store)) == got


def test_points_stream_matches_batch_points(spark, area):
    root, store = area
    landing = f"{root}/landing"
    p = fixture.PURCHASES
    land(spark, landing, "purchases", p[:5])
    land(spark, landing, "purchases", p[5:])
    menu = spark.createDataFrame(fixture.MENU, schemas.MENU)
    got = rows(jobs.run_points(spark, landing, menu, store))
    assert got == [("m1", 590, 6), ("m2", 210, 2), ("n1", 160, 1)]
    assert rows(jobs.run_points(spark, landing, menu, store)) == got


def test_replayed_batch_counts_once(spark, area):
    _, store = area
    table = BatchTable(store, "counts", "k string, n bigint")
    for batch_id, data in ((0, [("a", 2), ("b", 1)]), (1, [("a", 3)]), (1, [("a", 3)]), (2, [("b", 4)])):
        table.add(spark.createDataFrame(data, "k string, n bigint"), batch_id)
    assert rows(table.read().groupBy("k").sum("n")) == [("a", 5), ("b", 5)]


def test_merged_batches_are_few_and_count_once(spark, area):
    _, store = area
    make = lambda: BatchTable(store, "counts", "k bigint, n bigint", lambda rows, whole: rows.groupBy("k").agg(F.sum("n").alias("n")), fan_in=3)
    table = make()
    for batch_id in range(31):
        if batch_id in (9, 20):  # a run that broke off: another one repeats its last batch
            table.add(spark.range(1).selectExpr("id k", f"{batch_id}L n"), batch_id)
            table = make()
        table.add(spark.range(1).selectExpr("id k", f"{batch_id}L n"), batch_id)
        assert rows(table.read()) == [(0, sum(range(batch_id + 1)))]
    assert [x[:2] for x in table.segments()] == [(0, 26), (27, 29), (30, 30)]
    table.compact()
    assert [x[:2] for x in table.segments()] == [(0, 30)] and rows(make().read()) == [(0, 465)]


def test_undispatched_orders_in_any_arrival_order(spark, area):
    root, _ = area
    line = lambda order, minute: (order, 7, 1, "", "", T(2024, 1, 5, 10, minute))
    trip = lambda order: (order, 1, None, None, None)
    lines = [line(1, 5), line(2, 6), line(3, 7), line(1, 4), line(2, 9), line(4, 1), line(3, 9)]
    trips = [trip(2), trip(9), trip(3), trip(3)]
    for cut in (1, 2, 7):
        folder, store = f"{root}/{cut}", TableStore(spark, f"{root}/{cut}/tables")
        for half in (0, 1):  # a stop after the first half
            for table, data in (("customer_orders", lines), ("runner_orders", trips)):
                part = data[half * len(data) // 2 : (half + 1) * len(data) // 2]
                for i in range(0, len(part), cut):
                    land(spark, f"{folder}/{table}", table, part[i : i + cut])
            got = rows(jobs.run_undispatched_orders(spark, f"{folder}/customer_orders", f"{folder}/runner_orders", store))
            if not half:
                assert got == [(1, T(2024, 1, 5, 10, 5), 1), (3, T(2024, 1, 5, 10, 7), 1)]
        assert got == [(1, T(2024, 1, 5, 10, 4), 2), (4, T(2024, 1, 5, 10, 1), 1)]
