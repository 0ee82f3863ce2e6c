"""Relational operators against brute-force Python on small made-up rows."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from tillroll.operators.ranking import best_per_key, top_k, top_with_ties
from tillroll.operators.temporal import asof_join, interval_join

D = dt.date


def test_asof_join_matches_brute_force(spark):
    rng = random.Random(7)
    anchors = [(f"c{i}", D(2024, 1, 1) + dt.timedelta(days=rng.randint(0, 20))) for i in range(20)]
    events = [(f"c{rng.randint(0, 24)}", D(2024, 1, 1) + dt.timedelta(days=rng.randint(0, 30)), rng.randint(1, 5))
              for _ in range(400)]
    a = spark.createDataFrame(anchors, "k string, t date")
    e = spark.createDataFrame(events, "k string, et date, item bigint")
    for direction in ("forward", "backward"):
        got = {r.k: (r.et, r.item) for r in asof_join(a, e, "k", "t", "et", tie="item", direction=direction).collect()}
        want = {}
        for k, t in anchors:
            cands = [(et, item) for kk, et, item in events if kk == k and (et > t if direction == "forward" else et < t)]
            if cands:
                best_t = min(c[0] for c in cands) if direction == "forward" else max(c[0] for c in cands)
                want[k] = (best_t, min(item for et, item in cands if et == best_t))
        assert got == want, direction


def test_interval_join_is_inclusive(spark):
    ev = spark.createDataFrame([("a", D(2024, 1, 1)), ("a", D(2024, 1, 8)), ("a", D(2024, 1, 9)), ("b", D(2024, 1, 3))],
                               "k string, d date")
    iv = spark.createDataFrame([("a", D(2024, 1, 1), D(2024, 1, 8))], "k string, lo date, hi date")
    got = sorted(tuple(r) for r in interval_join(ev, iv, "k", "d", F.col("lo"), F.col("hi")).select("k", "d").collect())
    assert got == [("a", D(2024, 1, 1)), ("a", D(2024, 1, 8))]


def test_best_per_key_and_ties(spark):
    rows = [("x", 1, "b"), ("x", 3, "a"), ("x", 3, "c"), ("y", 2, "z"), ("y", None, "q")]
    df = spark.createDataFrame(rows, "k string, v int, s string")
    assert sorted(tuple(r) for r in best_per_key(df, ["k"], ["v"], ["s"], largest=True).collect()) == [
        ("x", 3, "c"), ("y", 2, "z")]
    assert sorted(tuple(r) for r in best_per_key(df, ["k"], ["v"], ["s"]).collect()) == [
        ("x", 1, "b"), ("y", None, "q")]
    assert sorted(tuple(r) for r in top_with_ties(df, "v", ["k"]).collect()) == [("x", 3, "a"), ("x", 3, "c"),
                                                                                ("y", 2, "z")]
    assert sorted(tuple(r) for r in top_with_ties(df, "v").collect()) == [("x", 3, "a"), ("x", 3, "c")]
    assert [tuple(r) for r in top_k(df, [F.col("v").desc_nulls_last(), F.col("s")], 2).collect()] == [
        ("x", 3, "a"), ("x", 3, "c")]
