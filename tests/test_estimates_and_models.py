"""Approximate and learned answers meet their stated accuracy on held-out data."""

from __future__ import annotations

import datetime as dt
import os
from pyspark.sql import functions as F
from kitchenlens.plans import typed
from kitchenlens.sources.tables import read_table


def test_distinct_orders_estimate_within_five_percent(spark, mid_dir):
    exact = {r.business_date: r.n for r in read_table(spark, mid_dir, "pos_orders").groupBy("business_date")
             .agg(F.countDistinct("reference").alias("n")).collect()}
    for r in typed.approx_distinct_orders_daily(spark, mid_dir).collect():
        assert r.distinct_orders <= r.rows
        assert abs(r.distinct_orders - exact[r.business_date]) <= 0.05 * exact[r.business_date]


def test_busiest_branches_are_the_top_counts(spark, mid_dir):
    counts = {r.branch_key: r["count"] for r in read_table(spark, mid_dir, "pos_orders")
              .where("branch_key is not null").groupBy("branch_key").count().collect()}
    got = typed.approx_busiest_branches(spark, mid_dir).orderBy("rank").collect()
    n = sum(counts.values())
    tenth = sorted(counts.values(), reverse=True)[9]
    assert [r.rank for r in got] == list(range(1, 11))
    assert all(abs(r.approx_rows - counts[r.branch_key]) <= 0.001 * n for r in got)
    assert {k for k, c in counts.items() if c > tenth + 0.002 * n} <= {r.branch_key for r in got}
