"""Clock parsing, local time, minutes and exact rounding."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from kitchenlens.functions import (
    duration_minutes,
    kitchen_time_outcome,
    mean_of_hundredths,
    parse_kitchen_utc,
    percent_2dp,
    previous_business_date,
    report_name,
    utc_to_local,
)

CASES = [
    ("2025-09-03 08:05:00", dt.datetime(2025, 9, 3, 8, 5, 0), "ok"),
    ("2025-9-3 8:5:0", dt.datetime(2025, 9, 3, 8, 5, 0), "ok"),
    ("2025-09-03   08:05:59", dt.datetime(2025, 9, 3, 8, 5, 59), "ok"),
    ("2024-02-29 23:59:59", dt.datetime(2024, 2, 29, 23, 59, 59), "ok"),
    ("2025-02-30 10:00:00", None, "bad"),
    ("2025-09-03 08:05:60", None, "bad"),
    ("2025-09-03 24:00:00", None, "bad"),
    (" 2025-09-03 08:05:00", None, "bad"),
    ("2025-09-03 08:05:00 ", None, "bad"),
    ("2025-09-03T08:05:00", None, "bad"),
    ("2025-09-03 08:05:00.123", None, "bad"),
    ("2025-09-03 08:05:00Z", None, "bad"),
    ("not-a-time", None, "bad"),
    ("0", None, "bad"),
    ("", None, "missing"),
    (None, None, "missing"),
]


def test_parse_kitchen_time(spark):
    df = spark.createDataFrame([(t,) for t, _, _ in CASES], "t string")
    got = df.select("t", parse_kitchen_utc("t").alias("u"), kitchen_time_outcome("t").alias("o")).collect()
    for row, (text, utc, outcome) in zip(got, CASES):
        assert row.u == utc, text
        assert row.o == outcome, text


def test_local_time_and_minutes_ignore_session_zone(spark):
    # 2025-03-09 02:30 does not exist in America/New_York (the test session zone).
    df = spark.createDataFrame([("2025-03-09 01:30:00", "2025-03-09 03:30:00")], "a string, b string")
    a, b = parse_kitchen_utc("a"), parse_kitchen_utc("b")
    row = df.select(utc_to_local(a).alias("la"), duration_minutes(a, b).alias("m")).first()
    assert row.la == dt.datetime(2025, 3, 9, 4, 30, 0)
    assert row.m == 120.0


def test_minutes_rounding_and_threshold(spark):
    base = dt.datetime(2024, 1, 15, 9, 0, 0)
    secs = [900, 901, 100, -120, 0, 1530]
    df = spark.createDataFrame([(base, base + dt.timedelta(seconds=s)) for s in secs],
                               "a timestamp_ntz, b timestamp_ntz")
    got = [r.m for r in df.select(duration_minutes("a", "b").alias("m")).collect()]
    assert got == [15.0, 15.02, 1.67, -2.0, 0.0, 25.5]


def test_exact_half_even_rounding(spark):
    df = spark.createDataFrame([(1, 32), (1, 3), (0, 0), (2, 3), (1, 8)], "d long, v long")
    got = [r.p for r in df.select(percent_2dp(F.col("d"), F.col("v")).alias("p")).collect()]
    assert got == [3.12, 33.33, 0.0, 66.67, 12.5]
    means = spark.createDataFrame([(4504, 4), (2350, 3), (1, 8), (3, 8), (0, 0)], "h long, n long")
    got = [r.m for r in means.select(mean_of_hundredths(F.col("h"), F.col("n")).alias("m")).collect()]
    assert got == [11.26, 7.83, 0.0, 0.0, None]


def test_report_labels(spark):
    df = spark.createDataFrame([(dt.date(2024, 3, 1),)], "as_of date")
    row = df.select(previous_business_date("as_of").alias("d"),
                    report_name(previous_business_date("as_of")).alias("n")).first()
    assert row.d == dt.date(2024, 2, 29)
    assert row.n == "kitchen_performance_report_2024-02-29"


def test_wall_clock_of_an_instant(spark):
    from kitchenlens.functions import wall_clock

    # The session zone of the tests is America/New_York; the result must not depend on it.
    df = spark.sql("SELECT TIMESTAMP'2024-01-15 20:55:00 UTC' AS t")
    assert df.select(wall_clock("t").alias("w")).first().w == dt.datetime(2024, 1, 15, 23, 55, 0)


def test_zero_fill_and_listing_order(spark):
    from kitchenlens.functions import zero_fill_count
    from kitchenlens.operators.versions import combine_batches, newest_first

    a = spark.createDataFrame([(1, dt.datetime(2024, 1, 1, 9)), (3, dt.datetime(2024, 1, 1, 10))],
                              "reference long, created_at timestamp_ntz")
    b = spark.createDataFrame([(2, dt.datetime(2024, 1, 1, 10)), (1, dt.datetime(2024, 1, 1, 9))],
                              "reference long, created_at timestamp_ntz")
    assert [r.reference for r in newest_first(combine_batches(a, b)).collect()] == [3, 2, 1, 1]
    assert spark.createDataFrame([(None,)], "c long").select(zero_fill_count(F.col("c"))).first()[0] == 0


def test_hours_after_ignores_daylight_saving(spark):
    from kitchenlens.operators.versions import hours_after

    # Across the end of daylight saving in the session zone (America/New_York).
    df = spark.createDataFrame([(dt.datetime(2025, 11, 2, 1, 0, 0), dt.datetime(2025, 11, 3, 1, 30, 0, 500000))],
                               "a timestamp_ntz, b timestamp_ntz")
    assert abs(df.select(hours_after(F.col("b"), F.col("a"))).first()[0] - 24.500138889) < 1e-6
