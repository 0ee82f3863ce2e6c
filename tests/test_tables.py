"""Written tables: reruns, generated ids, merges in batches, appends and
quarantines, each in a fresh table folder."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tests import fixture
from tillroll.jobs import loyalty as loyalty_jobs
from tillroll.jobs import tables as table_jobs
from tillroll.plans import catalogue, ratings
from tillroll.sources import catalog, schemas
from tillroll.sources.tables import Tables, TableStore
from tillroll.streaming import jobs


@pytest.fixture()
def store(spark):
    return TableStore(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))


@pytest.fixture(scope="module")
def small_dir(spark):
    return fixture.write_tables(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))


def rows(df):
    """Rows in a canonical order (NULLs sort first)."""
    return sorted((tuple(r) for r in df.collect()), key=lambda r: [(v is not None, v) for v in r])


def test_ratings_table_load_ids(spark, sf001, store):
    feed = Tables(spark, sf001).rating_feed
    first = ratings.load_ratings_table(feed, store)
    first_count, first_types = first.count(), dict(first.dtypes)
    again = ratings.load_ratings_table(feed, store)
    assert first_count == feed.count() == again.count()
    got = again.collect()
    assert all(r.id is not None for r in got)
    assert len({r.id for r in got}) == len(got)
    ordered = sorted(got, key=lambda r: r.id)
    keys = [(r.order_id, r.rating_time) for r in ordered]
    assert keys == sorted(keys, key=lambda k: [(v is not None, v) for v in k])
    assert first_types == {"id": "bigint", "order_id": "bigint", "customer_id": "bigint",
                                  "runner_id": "bigint", "rating": "int", "rating_time": "timestamp_ntz"}
    assert rows(again.drop("id")) == rows(feed)


def test_rating_merge_in_batches_equals_one_merge(spark, sf001):
    feed = Tables(spark, sf001).rating_feed
    one = TableStore(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    whole = rows(ratings.merge_ratings(feed, one))
    split = TableStore(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    cut1, cut2 = "2024-09-01", "2025-05-01"
    for part in (feed.where(F.col("rating_time") < cut1),
                 feed.where((F.col("rating_time") >= cut1) & (F.col("rating_time") < cut2)),
                 feed.where(F.col("rating_time") >= cut2)):
        ratings.merge_ratings(part, split)
    assert rows(split.read("current_ratings").drop("bucket")) == whole
    again = rows(ratings.merge_ratings(feed, split))
    assert again == whole
    bad = split.read("rating_quarantine")
    assert bad.where("rating between 1 and 5").count() == 0
    assert bad.count() == feed.where("rating is null or rating < 1 or rating > 5").distinct().count()
    feed_rows = set(rows(feed))
    assert set(whole) <= feed_rows


def test_rating_merge_ignores_the_shuffle_partitions(spark, sf001):
    feed = Tables(spark, sf001).rating_feed
    store = TableStore(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    key, found = "spark.sql.shuffle.partitions", []
    before = spark.conf.get(key)
    try:
        for partitions in (16, 4):
            spark.conf.set(key, str(partitions))
            found.append(rows(ratings.merge_ratings(feed, store)))
            found.append(rows(store.read("rating_quarantine")))
    finally:
        spark.conf.set(key, before)
    assert found[:2] == found[2:]
    assert len({r[0] for r in found[0]}) == len(found[0])


def test_rating_stream_continues_a_merged_table(spark, sf001, tmp_path):
    feed = Tables(spark, sf001).rating_feed
    store = TableStore(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    merged = rows(ratings.merge_ratings(feed, store))
    feed.repartition(3).write.parquet(str(tmp_path / "landing"))
    latest = jobs.run_rating_latest(spark, str(tmp_path / "landing"), store, files_per_batch=2, state_partitions=2)
    assert rows(latest.drop("versions")) == merged


def test_clean_tables_rerun_the_same(spark, small_dir):
    a = rows(table_jobs.clean_order_lines(spark, small_dir))
    b = rows(table_jobs.clean_order_lines(spark, small_dir))
    assert a == b and len(a) == len(fixture.LINES)
    d1 = table_jobs.clean_deliveries(spark, small_dir)
    assert d1.count() == 5
    status = {r.order_id: r.status for r in d1.collect()}
    assert status == {1: "delivered", 2: "delivered", 3: "delivered", 4: "failed", 5: "unknown"}
    for r in d1.where("status = 'delivered'").collect():
        assert r.pickup_at is not None and r.distance_km is not None and r.duration_min is not None


def test_load_loyalty_tables(spark, small_dir):
    clean = rows(loyalty_jobs.load_loyalty_tables(spark, small_dir))
    store = TableStore.for_dataset(spark, small_dir)
    quarantined = store.read("purchases_quarantine")
    assert len(clean) + quarantined.count() == len(fixture.PURCHASES)
    assert store.read("loyalty_members").count() == 3
    assert rows(loyalty_jobs.load_loyalty_tables(spark, small_dir)) == clean


def test_add_menu_item_appends_every_run(spark, small_dir, store):
    t = Tables(spark, small_dir)
    store.replace("pizza_names", t.pizza_names)
    store.replace("pizza_recipes", t.pizza_recipes)
    catalogue.add_menu_item(store, t.pizza_toppings, new_id=3, new_name="Supreme")
    view = catalogue.catalogue_view(store.read("pizza_names"), store.read("pizza_recipes"))
    assert rows(view) == [(1, "Meatlovers", "2, 3, 4"), (2, "Vegetarian", "1, 2"), (3, "Supreme", "1, 2, 3, 4, 5")]
    catalogue.add_menu_item(store, t.pizza_toppings, new_id=3, new_name="Supreme")
    assert store.read("pizza_names").count() == 4


def test_menu_item_addition_job_has_one_more_row(spark, small_dir):
    first = table_jobs.menu_item_addition(spark, small_dir).count()
    again = table_jobs.menu_item_addition(spark, small_dir).count()
    assert first == again == len(fixture.NAMES) + 1
    assert os.path.isdir(TableStore.for_dataset(spark, small_dir).path("pizza_names"))


def test_dataset_namespaces_keep_uris_and_differ_by_input(spark):
    a = TableStore.for_dataset(spark, "hdfs://namenode/data/ops/sf1")
    b = TableStore.for_dataset(spark, "hdfs://namenode/data/ops/sf1/")
    c = TableStore.for_dataset(spark, "s3a://bucket/ops/sf1")
    assert a.root == b.root
    assert a.root != c.root
    assert a.root.split("/")[-1].startswith("sf1-")


def test_stream_partitions_apply_only_while_starting(spark):
    from tillroll.streaming.jobs import _stream_partitions
    before = spark.conf.get("spark.sql.shuffle.partitions")
    with _stream_partitions(spark, 3):
        assert spark.conf.get("spark.sql.shuffle.partitions") == "3"
    assert spark.conf.get("spark.sql.shuffle.partitions") == before


def test_ids_continue_from_load_to_load(spark, store):
    feed = spark.createDataFrame(fixture.RATINGS, schemas.RATING_FEED)
    ratings.create_ratings_table(store)
    assert ratings.appended_ratings(store).count() == 0
    ratings.append_ratings(feed.repartition(2), store, "first")
    first = rows(ratings.appended_ratings(store))
    for _ in range(2):  # the second load runs twice
        ratings.append_ratings(feed.union(feed).repartition(3), store, "second")
        both = rows(ratings.appended_ratings(store))
        assert both[:3] == first and len(both) == 9 and len({r[0] for r in both}) == 9
    assert ratings.appended_ratings(store).dtypes == [(f.name, f.dataType.simpleString()) for f in schemas.RATINGS_TABLE]


def test_yearly_loads_have_rising_ids(spark, sf0001):
    found = table_jobs.ratings_table_append(spark, sf0001)
    years = found.groupBy(F.year("rating_time").alias("year")).agg(F.min("id"), F.max("id")).orderBy("year").collect()
    assert len(years) > 1 and all(a[2] < b[1] for a, b in zip(years, years[1:], strict=False))
    assert rows(found.drop("id")) == rows(Tables(spark, sf0001).rating_feed)


def test_tables_are_read_by_name(spark, small_dir, sf0001):
    first = rows(table_jobs.named_tables_publish(spark, small_dir))
    assert ("delivery", "runner_orders", 3, "pickup_time", "string", 6, 5) in first
    assert first == rows(table_jobs.named_tables_publish(spark, small_dir))
    assert len(first) == sum(len(s) for s in schemas.TABLES.values())
    assert rows(spark.table("loyalty.menu")) == sorted(fixture.MENU)
    with catalog.default_namespace(spark, "delivery"):
        assert rows(spark.table("pizza_names")) == rows(Tables(spark, "catalog:").pizza_names) == fixture.NAMES
    assert spark.catalog.currentDatabase() == "default"
    spend = rows(loyalty_jobs.customer_total_spend(spark, "catalog:loyalty"))
    assert spend == rows(loyalty_jobs.customer_total_spend(spark, small_dir))
    table_jobs.named_tables_publish(spark, sf0001)
    assert spark.table("loyalty.menu").count() == Tables(spark, sf0001).menu.count()


def test_a_write_that_fails_leaves_the_last_version(spark, store):
    store.replace("t", spark.range(5))
    before = store.read("t")
    with pytest.raises(Exception, match="broken"):
        store.replace("t", spark.range(9).select(F.when(F.col("id") == 8, F.raise_error(F.lit("broken"))).otherwise(F.col("id")).alias("id")))
    assert store.read("t").count() == before.count() == 5
    store.replace("t", store.read("t").union(store.read("t")))  # a table computed from itself
    assert store.read("t").count() == 10 and before.count() == 5


def test_a_set_of_tables_changes_at_once(spark, store):
    store.release("set", {"a": spark.range(1), "b": spark.range(1)}, lambda staged: None)

    def refuse(staged):
        assert staged.read("a").count() == 2
        raise ValueError("totals differ")

    with pytest.raises(ValueError, match="totals differ"):
        store.release("set", {"a": spark.range(2), "b": spark.range(2)}, refuse)
    assert [store.released("set").read(t).count() for t in "ab"] == [1, 1]
