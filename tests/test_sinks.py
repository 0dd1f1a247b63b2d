"""Writing report tables replaces exactly the dates in scope."""

from __future__ import annotations

import datetime as dt
import os

from kitchenlens.plans.sinks import read_dataset, write_dates

D1, D2 = dt.date(2024, 1, 15), dt.date(2024, 1, 16)


def test_replace_only_written_dates(spark, out_dir):
    path = os.path.join(out_dir, "summary")
    first = spark.createDataFrame([(D1, "B1", 1.0), (D1, "B2", 2.0), (D2, "B1", 3.0)],
                                  "business_date date, branch_code string, pct_delayed_orders double")
    write_dates(first, path, [D1, D2], ["branch_code"])
    second = spark.createDataFrame([(D1, "B3", 9.0)], first.schema)
    write_dates(second, path, [D1], ["branch_code"])
    got = sorted((r.business_date, r.branch_code) for r in read_dataset(spark, path).collect())
    assert got == [(D1, "B3"), (D2, "B1")]
    empty = spark.createDataFrame([], first.schema)
    write_dates(empty, path, [D2], ["branch_code"])
    got = sorted((r.business_date, r.branch_code) for r in read_dataset(spark, path).collect())
    assert got == [(D1, "B3")]


def test_csv_keeps_report_header(spark, out_dir):
    path = os.path.join(out_dir, "csv")
    df = spark.createDataFrame([(D1, "B1", 12.5)],
                               "business_date date, branch_code string, pct_delayed_orders double")
    write_dates(df, path, [D1], ["branch_code"], fmt="csv")
    files = [f for f in os.listdir(os.path.join(path, f"business_date={D1}")) if f.endswith(".csv")]
    with open(os.path.join(path, f"business_date={D1}", files[0]), encoding="utf-8") as fh:
        assert fh.readline().strip() == "branch_code,% of delayed orders"
    back = read_dataset(spark, path, "csv").first()
    assert back.pct_delayed_orders in ("12.5", 12.5)
