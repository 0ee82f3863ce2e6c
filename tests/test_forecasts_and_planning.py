"""Forecasts against simple rules on held-out days, and planning reports
against plain Python on made-up rows."""

from __future__ import annotations

import datetime as dt
import random
import tempfile
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tillroll.jobs import loyalty, orders, tables
from tillroll.plans import cleaning, couriers, pricing, refresh
from tillroll.plans import loyalty as loyalty_plans
from tillroll.plans.ratings import merge_rating_history
from tillroll.sources import schemas
from tillroll.sources.tables import Tables, TableStore

T, D = dt.datetime, dt.date


def trips():
    """Invented deliveries, among them some that touch or cross an hour or a day."""
    rng, start = random.Random(1), T(2024, 3, 1, 22)
    rows = [(1, 1, "2024-03-01 22:00:00", "1km", "60 minutes"), (2, 1, "2024-03-01 23:00:00", "1km", "1"), (3, 2, "2024-03-01 22:59:59", "1km", "200mins")]
    rows += [(4, 1, "2024-03-01 22:10:00", "1km", "0"), (5, 1, "soon", "1km", "5"), (6, 1, "null", "1km", "5"), (7, 1, "2024-03-01 22:10:00", None, "5")]
    for i in range(10, 150):
        at = start + dt.timedelta(seconds=rng.randrange(30 * 3600))
        rows.append((i, rng.randrange(3), str(at), "2 km", f"{rng.choice([0, 1, 10, 30, 60, 170])} min"))
    return rows + rows[:20]


def on_road():
    """Courier, start and end of the deliveries that have both."""
    for _, runner, at, km, minutes in sorted(set(trips()), key=repr):
        if km and at not in ("soon", "null"):
            at = T.fromisoformat(at)
            yield runner, at, at + dt.timedelta(minutes=int("".join(c for c in minutes if c.isdigit())))


def test_deliveries_on_road(spark):
    spans = [(s, e) for _, s, e in on_road() if e > s]
    wanted, hour = [], T(2024, 3, 1)
    while hour < T(2024, 3, 5):
        end = hour + dt.timedelta(hours=1)
        inside = [(s, e) for s, e in spans if s < end and e > hour]
        if inside:
            wanted.append((hour, len(inside), max(sum(s <= max(t, hour) < e for s, e in inside) for t, _ in inside)))
        hour = end
    found = couriers.deliveries_on_road(spark.createDataFrame(trips(), schemas.RUNNER_ORDERS).repartition(3))
    assert sorted(map(tuple, found.collect())) == wanted


def test_courier_shifts(spark):
    wanted, of = [], defaultdict(list)
    for runner, s, e in on_road():
        of[runner].append((s, e))
    for runner, spans in of.items():
        groups = []
        for s, e in sorted(spans):
            if groups and s <= max(x[1] for x in groups[-1]) + dt.timedelta(minutes=45):
                groups[-1].append((s, e))
            else:
                groups.append([(s, e)])
        for g in groups:
            seconds = {int((s - T(2024, 1, 1)).total_seconds()) + k for s, e in g for k in range(int((e - s).total_seconds()))}
            wanted.append((runner, g[0][0], max(e for _, e in g), len(g), len(seconds) // 60))
    found = couriers.courier_shifts(spark.createDataFrame(trips(), schemas.RUNNER_ORDERS), break_minutes=45)
    assert sorted(map(tuple, found.collect())) == sorted(wanted) and len(wanted) > 5


def test_recommendations_ignore_repeats(spark):
    rng = random.Random(2)
    menu = [(i, name, 5) for i, name in enumerate(["Udon ", "udon", "Gyoza", "gyōza", "Ramen", "Tofu", "Miso"])]
    bought = [(f"d{rng.randrange(30)}", D(2024, 1, 1), rng.choice([*range(7), 99, None])) for _ in range(90)]
    names = {i: n.strip().lower() for i, n, _ in menu}
    has = defaultdict(set)
    for diner, _, product in bought:
        if product in names:
            has[diner].add(names[product])
    buyers = Counter(d for dishes in has.values() for d in dishes)
    wanted = []
    for diner, dishes in has.items():
        scores = {d: sum(sum({d, e} <= x for x in has.values()) / buyers[e] for e in dishes) for d in buyers if d not in dishes}
        best = sorted(scores, key=lambda d: (-round(scores[d], 9), d.encode()))[:3]
        wanted += [(diner, i + 1, d, round(scores[d], 9)) for i, d in enumerate(best)]
    for rows in (bought, bought * 2):
        found = loyalty_plans.dish_recommendations(spark.createDataFrame(rows, schemas.PURCHASES), spark.createDataFrame(menu, schemas.MENU))
        assert sorted((r[0], r[1], r[2], round(r[3], 9)) for r in found.collect()) == sorted(wanted)


def test_promotions_agree_with_the_running_one(spark, sf0001):
    found = {r.promotion: r for r in loyalty.promotion_comparison(spark, sf0001).collect()}
    assert found["current"].points == loyalty.loyalty_points_promo(spark, sf0001).agg(F.sum("points")).first()[0]
    nothing = loyalty.promotion_comparison(spark, sf0001, promotions=[["too early", "x", 7, "2001-01-01"]]).collect()
    assert [tuple(r) for r in nothing] == [("too early", 0, 0, 0)]


def test_return_forecast_beats_one_fixed_chance(spark, sf001):
    rows = loyalty.diner_return_forecast(spark, sf001).collect()
    assert len({(r.customer_id, r.period) for r in rows}) == len(rows) and all(0 <= r.probability <= 1 for r in rows)
    days = defaultdict(set)
    for r in Tables(spark, sf001).purchases.select("customer_id", "order_date").distinct().collect():
        days[r.customer_id].add(r.order_date)
    last = max(map(max, days.values()))
    back = lambda x, start: any(start < d <= start + dt.timedelta(30) for d in x)
    test, before = last - dt.timedelta(30), last - dt.timedelta(60)
    tested = {r.customer_id: r for r in rows if r.period == "test"}
    assert {k: r.returned for k, r in tested.items()} == {k: back(x, test) for k, x in days.items() if min(x) <= test}
    known = [back(x, before) for x in days.values() if min(x) <= before]
    fixed = sum(known) / len(known)
    error = lambda chance: sum((chance(r) - r.returned) ** 2 for r in tested.values()) / len(tested)
    assert error(lambda r: r.probability) <= 0.95 * error(lambda r: fixed)
    assert {r.customer_id for r in rows if r.period == "next"} == set(days)


def test_rating_history_in_any_split(spark):
    at = lambda h: T(2024, 1, 1, h)
    feed = [(1, 1, 1, 4, at(1)), (1, 1, 1, 4, at(3)), (1, 1, 1, 2, at(2)), (1, 1, 1, 9, at(4)), (1, 1, 1, 3, at(5)), (1, 1, 1, 5, at(5)), (2, 1, 1, None, at(1)), (3, 1, 1, 1, at(1)), (3, 1, 1, 1, at(9))]
    wanted = [(1, 4, at(1), at(2)), (1, 2, at(2), at(3)), (1, 4, at(3), at(5)), (1, 5, at(5), None), (3, 1, at(1), None)]
    for cuts in ([9], [1, 9], [5, 2, 9]):
        store, left = TableStore(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp")), feed[::-1]
        assert merge_rating_history(spark.createDataFrame([], schemas.RATING_FEED), store).count() == 0
        for cut in cuts:
            part, left = left[:cut], left[cut:]
            found = merge_rating_history(spark.createDataFrame(part, schemas.RATING_FEED), store) if part else found
        assert sorted(map(tuple, found.collect()), key=lambda r: (r[0], r[2])) == wanted


def test_delivery_tables_are_published_together(spark, sf0001):
    first = tables.nightly_delivery_refresh(spark, sf0001).collect()
    assert len(first) == 5 and all(r.source_total == r.published_total > 0 for r in first)
    store = TableStore.for_dataset(spark, sf0001)
    now = store.released(refresh.RELEASE).root
    published = {t: store.released(refresh.RELEASE).read(t) for t in ("order_lines", "deliveries", "current_ratings", "order_facts")}
    with pytest.raises(ValueError, match="'lines': \\(7"):
        refresh.refresh_delivery_tables(store, published, {r.measure: 7 if r.measure == "lines" else r.source_total for r in first})
    assert store.released(refresh.RELEASE).root == now
    assert tables.nightly_delivery_refresh(spark, sf0001).collect() == first


#: Made-up rows with orders that only one table knows, repeats, a changed copy of a dispatch and missing ids.
ODD_LINES = [(i, 7, p, "", e, T(2024, 1, 5, 10, m)) for i, p, e, m in ((1, 1, "1, 2", 5), (1, 1, "1, 2", 5), (2, 2, None, 6), (3, 9, "4", 7), (None, 1, "", 8), (None, 2, "", 9))]
ODD_TRIPS = [(i, 1, at, km, "9") for i, at, km in ((1, "2024-01-05 10:20:00", "2km"), (1, "2024-01-05 10:20:00", "2km"), (2, "null", "1"), (3, "soon", "1"), (3, "soon", None), (4, "", ""), (None, "", "5"))]
ODD_RATINGS = [(i, 7, 1, r, T(2024, 1, 6, h)) for i, r, h in ((1, 4, 1), (1, 2, 2), (2, 9, 1), (5, None, 1), (6, 5, 1), (None, 3, 1), (None, 4, 1))]


def test_totals_of_the_inputs_take_one_pass(spark):
    reads = {}

    def table(name, rows):
        """Counts how often its rows are read."""
        reads[name] = seen = spark.sparkContext.accumulator(0)
        return spark.createDataFrame(spark.sparkContext.parallelize(rows, 1).map(lambda r: (seen.add(1), r)[1]), schemas.TABLES[name])

    names = spark.createDataFrame([(1, "Butcher Block"), (2, "Plain")], schemas.PIZZA_NAMES)
    found = refresh.source_totals(table("customer_orders", ODD_LINES), table("runner_orders", ODD_TRIPS), table("rating_feed", ODD_RATINGS), names)
    assert list(found.items()) == [("lines", 6), ("orders", 7), ("delivered", 4), ("rated", 3), ("revenue", 28)]
    assert reads["rating_feed"].value == len(ODD_RATINGS)
    assert reads["customer_orders"].value == 2 * len(ODD_LINES)  # once more for the revenue


def test_order_facts_from_written_deliveries(spark):
    names = spark.createDataFrame([(1, "Butcher Block"), (2, "Plain")], schemas.PIZZA_NAMES)
    lines, trips, feed = (spark.createDataFrame(rows, schemas.TABLES[name]) for name, rows in (("customer_orders", ODD_LINES), ("runner_orders", ODD_TRIPS), ("rating_feed", ODD_RATINGS)))
    facts = Counter(map(tuple, pricing.order_facts(lines, trips, feed, names).collect()))
    assert sorted((r[0] or 0, r[3], r[5] or "", r[7], r[9] or 0) for r in facts.elements()) == [
        (0, 0, "", 0, 4), (0, 0, "delivered", 0, 0), (0, 2, "", 0, 0), (1, 2, "delivered", 28, 2), (2, 1, "failed", 0, 0),
        (3, 1, "delivered", 0, 0), (3, 1, "unknown", 0, 0), (4, 0, "delivered", 0, 0), (5, 0, "", 0, 0), (6, 0, "", 0, 5)]
    store = TableStore(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    written = store.release("set", {
        "deliveries": cleaning.clean_deliveries(trips),
        "facts": lambda staged: pricing.order_facts(lines, trips.limit(0), feed, names, deliveries=staged.read("deliveries")),
    }, lambda staged: None)
    assert Counter(map(tuple, written.read("facts").collect())) == facts
