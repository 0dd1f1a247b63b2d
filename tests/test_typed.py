"""Typed point-of-sale facts, the upsert store and analytics against brute force."""

from __future__ import annotations

import datetime as dt
import os

import pandas as pd
from pyspark.sql import functions as F

from kitchenlens.operators import analytics
from kitchenlens.plans import typed


def test_merge_equals_full_rebuild(spark, small_dir):
    merged = typed.merge_order_updates(spark, small_dir)
    full = typed.facts(spark, small_dir)
    from kitchenlens.operators.typed_facts import table_order_facts
    from kitchenlens.sources.tables import read_table
    full = table_order_facts(read_table(spark, small_dir, "pos_orders"),
                             read_table(spark, small_dir, "branches"), with_updated_at=True)
    assert merged.exceptAll(full).count() == 0
    assert full.exceptAll(merged).count() == 0


def test_merge_reads_the_batch_once(spark, small_dir, out_dir):
    from kitchenlens.sources.tables import read_table
    orders, branches = read_table(spark, small_dir, "pos_orders"), read_table(spark, small_dir, "branches")
    store, batch = os.path.join(out_dir, "facts"), orders.where("business_date >= '2025-11-01'")
    typed.build_facts(orders.where("business_date < '2025-11-03'"), branches, with_updated_at=True).write.partitionBy(
        "business_date").parquet(store)
    read = spark.sparkContext.accumulator(0)

    @F.udf("double")
    def seen(price):
        read.add(1)
        return price

    assert typed.merge_into_fact_store(spark, store, batch.withColumn("subtotal_price", seen("subtotal_price")), branches)
    assert read.value == batch.count()


def test_orders_after_reference_laws(spark, small_dir):
    day = typed.orders_after_reference(spark, small_dir, cursor=0)
    refs = sorted(r.order_ref for r in day.collect())
    assert refs, "the sample day has orders"
    mid = refs[len(refs) // 2]
    upper = {r.order_ref for r in typed.orders_after_reference(spark, small_dir, cursor=mid).collect()}
    assert upper == {r for r in refs if r > mid}


def test_facts_one_row_per_reference(spark, small_dir):
    f = typed.facts(spark, small_dir)
    assert f.count() == f.select("order_ref").distinct().count()


def _hand_facts(spark):
    t = dt.datetime(2024, 1, 15, 12, 0, 0)
    m = dt.timedelta(minutes=1)
    rows = [  # made-up tickets: (ref, branch, received, done)
        (1, "A", t, t + 10 * m), (2, "A", t + 2 * m, t + 5 * m), (3, "A", t + 5 * m, t + 6 * m),
        (4, "A", t + 5 * m, t + 5 * m), (5, "A", t + 10 * m, t + 12 * m), (6, "B", t, t),
        (7, "A", t + 3 * m, t + 4 * m), (8, "B", t + m, t),
    ]
    data = [(r, b, "n", 1.0, dt.date(2024, 1, 15), rec, done,
             round((done - rec).total_seconds() / 60, 2)) for r, b, rec, done in rows]
    return spark.createDataFrame(
        data, "order_ref long, branch_id string, branch_name string, exc_vat_price double, "
              "business_date date, kitchen_received timestamp_ntz, kitchen_done timestamp_ntz, "
              "period_minutes double")


def test_concurrency_peak_matches_brute_force(spark):
    facts = _hand_facts(spark)
    got = {r.branch_id: (r.peak_open, r.peak_at) for r in analytics.kitchen_concurrency_peak(facts).collect()}
    pdf = facts.toPandas()
    for branch, grp in pdf[pdf.period_minutes >= 0].groupby("branch_id"):
        best, at = 0, None
        for instant in sorted(grp.kitchen_received):
            n = int(((grp.kitchen_received <= instant) & (grp.kitchen_done > instant)).sum())
            if n > best:
                best, at = n, instant
        assert got[branch][0] == best
        assert (got[branch][1] is None and at is None) or pd.Timestamp(got[branch][1]) == at


def test_sample_laws(spark, small_dir):
    facts = typed.facts(spark, small_dir)
    a = analytics.sample_per_branch(facts, 5, seed=7)
    b = analytics.sample_per_branch(facts, 5, seed=7)
    assert sorted(r.order_ref for r in a.collect()) == sorted(r.order_ref for r in b.collect())
    sizes = {r.branch_id: r["count"] for r in a.groupBy("branch_id").count().collect()}
    avail = {r.branch_id: r["count"] for r in analytics.timed(facts).groupBy("branch_id").count().collect()}
    assert sizes == {k: min(5, n) for k, n in avail.items()}


def test_percentiles_are_real_values_within_rank_error(spark, small_dir):
    facts = analytics.timed(typed.facts(spark, small_dir))
    got = analytics.duration_percentiles(facts).collect()
    values = facts.groupBy("branch_id").agg(F.sort_array(F.collect_list("period_minutes")).alias("v"))
    vals = {r.branch_id: r.v for r in values.collect()}
    for r in got:
        v = vals[r.branch_id]
        n = len(v)
        assert r.p50 <= r.p90 <= r.p95
        for q, x in ((0.5, r.p50), (0.9, r.p90), (0.95, r.p95)):
            ranks = [i + 1 for i, y in enumerate(v) if y == x]
            target = -(-q * n // 1)
            assert ranks and min(abs(k - target) for k in ranks) <= max(1, 0.01 * n)
