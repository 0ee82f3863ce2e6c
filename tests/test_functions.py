"""Column functions on awkward raw texts (all values made up for the tests)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from tillroll.functions import text, time


def one_col(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_parse_id_list(spark):
    values = [None, "null", "NaN", "", " ", "3, 3", "2,3", " 4 , 5", "4, x", "7,, 8", "12", "x"]
    assert one_col(spark, values, text.parse_id_list) == [
        [], [], [], [], [], [3, 3], [2, 3], [4, 5], [4], [7, 8], [12], []]


def test_marks_change(spark):
    values = [None, "null", "NaN", "", " ", "3, 3", "4, x", "2,3", "1\n"]
    assert one_col(spark, values, text.marks_change) == [
        False, False, False, False, True, True, False, True, False]


def test_leading_numbers(spark):
    dist = ["12.2km", "2.5 km", "7", "1.4km ", " 9.0 km", "km", None, "null"]
    assert one_col(spark, dist, text.leading_decimal) == [
        Decimal("12.200"), Decimal("2.500"), Decimal("7.000"), Decimal("1.400"), Decimal("9.000"),
        None, None, None]
    dur = ["30 minutes", "16mins", "17 minute", "38", "10min", "120 minute", "0", "null", None]
    assert one_col(spark, dur, text.leading_int) == [30, 16, 17, 38, 10, 120, 0, None, None]


def test_parse_timestamp_is_strict(spark):
    values = ["2021-02-03 18:05:30", "2021-02-30 10:00:00", "2021-02-03", "2021-02-03T18:05:30", "null", None]
    assert one_col(spark, values, text.parse_timestamp) == [
        dt.datetime(2021, 2, 3, 18, 5, 30), None, None, None, None, None]


def test_delivery_status(spark):
    rows = [("t", "1km", "2"), ("null", "null", "null"), (None, None, None), ("t", "1km", "null"),
            (None, "null", None), ("t", None, "2")]
    df = spark.createDataFrame(rows, "p string, d string, m string")
    got = [r[0] for r in df.select(text.delivery_status("p", "d", "m")).collect()]
    assert got == ["delivered", "failed", "unknown", "failed", "failed", "unknown"]


def test_elapsed_minutes_and_minute_field(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2021, 1, 1, 10, 0, 50), dt.datetime(2021, 1, 1, 11, 15, 10)),
         (dt.datetime(2021, 1, 1, 10, 0, 50), dt.datetime(2021, 1, 1, 10, 1, 10))],
        "a timestamp_ntz, b timestamp_ntz")
    got = df.select(time.elapsed_minutes("a", "b"), time.minute_field("a", "b")).collect()
    assert [tuple(r) for r in got] == [(74, 14), (0, 0)]
    back = df.select(time.elapsed_minutes("b", "a")).collect()
    assert [r[0] for r in back] == [-74, 0]


def test_calendar_helpers(spark):
    df = spark.createDataFrame([(dt.date(2021, 1, 3),), (dt.date(2021, 1, 4),)], "d date")
    got = df.select(time.week_start("d"), time.iso_weekday("d"), time.weekday_name("d"),
                    time.anchored_period("d", F.lit(dt.date(2021, 1, 1))),
                    time.anchored_period("d", F.lit(dt.date(2021, 1, 10)))).collect()
    assert [tuple(r) for r in got] == [(dt.date(2020, 12, 28), 7, "Sunday", 1, 0),
                                       (dt.date(2021, 1, 4), 1, "Monday", 1, 0)]


def test_wall_clock_arithmetic_ignores_session_zone(spark):
    # 02:30 on 2024-03-31 does not exist in Berlin (clocks jump to 03:00).
    df = spark.createDataFrame([(dt.datetime(2024, 3, 31, 1, 50, 0), dt.datetime(2024, 3, 31, 2, 30, 0))],
                               "a timestamp_ntz, t timestamp_ntz")
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Europe/Berlin")
        minutes, hour, text_, day = df.select(
            time.elapsed_minutes("a", "t"), time.hour_start("t"), time.wall_clock_text("t"),
            time.weekday_name("t")).collect()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert minutes == 40
    assert hour == dt.datetime(2024, 3, 31, 2, 0, 0)
    assert text_ == "2024-03-31 02:30:00"
    assert day == "Sunday"
