"""The written reports: reruns, the fetch-completeness gate and days without timed orders."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from kitchenlens.operators.page_orders import with_listing_position
from kitchenlens.plans import daily, page_feed, typed
from kitchenlens.plans.sinks import read_dataset
from tests.compare import normalise
from tests.golden import ACCOUNT, DAY, RUN_ID, order, page_body, pages_frame, runs_frame


def test_rerun_leaves_exactly_the_backfill(spark, small_dir):
    assert normalise(page_feed.rerun_report_day(spark, small_dir).collect()) == normalise(
        page_feed.backfill_branch_reports(spark, small_dir).collect())


def test_backfill_details_match_the_daily_listings(spark, small_dir, out_dir):
    runs, pages = daily.page_inputs(spark, small_dir)
    dates = page_feed.run_backfill(spark, runs, pages, out_dir)
    valid = read_dataset(spark, os.path.join(out_dir, daily.VALID_TABLE))
    day = max(dates)
    written = valid.where(f"business_date = '{day}'").drop("business_date").withColumnRenamed(
        "order_business_date", "business_date")
    planned = daily.build_daily_report(spark, small_dir, day + dt.timedelta(days=1)).valid_orders
    assert normalise(written.select(*planned.columns).collect()) == normalise(planned.collect())


def test_listing_positions_send_nothing_through_the_driver(spark, capsys):
    orders = spark.sql("select * from values (7, 2, 0), (7, 1, 1), (7, 1, 0), (3, 1, 0) as t(account_id, page, pos)")
    listed = with_listing_position(orders.withColumn("run_date", F.lit(DAY)), ["run_date"])
    assert [(r.account_id, r.page, r.pos) for r in listed.orderBy("position").collect()] == [
        (3, 1, 0), (7, 1, 0), (7, 1, 1), (7, 2, 0)]
    capsys.readouterr()
    listed.explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def _one_day(spark, tmp, orders, last_page=1, landed_pages=1):
    start = dt.datetime(2024, 1, 16, 1, 0, 0)
    runs = runs_frame(spark, [(RUN_ID, ACCOUNT, DAY, start, start, last_page, None)])
    pages = pages_frame(spark, [(RUN_ID, ACCOUNT, DAY, p, 200, 1, page_body(orders, p, last_page))
                                for p in range(1, landed_pages + 1)])
    runs.write.parquet(os.path.join(tmp, "fetch_runs.parquet"))
    pages.write.parquet(os.path.join(tmp, "order_pages.parquet"))
    return tmp


def test_incomplete_fetch_stops_the_report(spark, out_dir):
    tables = _one_day(spark, os.path.join(out_dir, "in"), [order(1)], last_page=2, landed_pages=1)
    with pytest.raises(daily.IncompleteFetchError):
        daily.run_daily_report(spark, tables, os.path.join(out_dir, "out"), dt.date(2024, 1, 16))
    report = daily.run_daily_report(spark, tables, os.path.join(out_dir, "out"), dt.date(2024, 1, 16),
                                    allow_partial=True)
    assert report is not None and report.name == "kitchen_performance_report_2024-01-15"


def test_day_without_timed_orders_writes_nothing(spark, out_dir):
    tables = _one_day(spark, os.path.join(out_dir, "in"), [order(1, done=None), order(2, rec="")])
    out = os.path.join(out_dir, "out")
    assert daily.run_daily_report(spark, tables, out, dt.date(2024, 1, 16)) is None
    assert not os.path.exists(out)


def _lower_median(xs):
    xs = sorted(xs)
    return xs[(len(xs) - 1) // 2]


def test_prep_time_anomalies_match_brute_force(spark, mid_dir):
    f = typed.facts(spark, mid_dir).where("period_minutes is not null and branch_id is not null")
    pdf = f.select("branch_id", "business_date", "period_minutes").toPandas()
    want = []
    for branch, g in pdf.groupby("branch_id"):
        days = {d: _lower_median(list(x.period_minutes)) for d, x in g.groupby("business_date") if len(x) >= 10}
        if not days:
            continue
        c = _lower_median(list(days.values()))
        mad = _lower_median([abs(v - c) for v in days.values()])
        want += [(branch, d, v, c, mad, v > c if mad == 0 else v > c + 3 * mad) for d, v in days.items()]
    assert normalise(typed.prep_time_anomalies(spark, mid_dir).collect()) == normalise(want)


def test_fact_stores_written_by_date(spark, small_dir, out_dir):
    from kitchenlens.plans.page_feed import ORDER_FACTS_TABLE, extract_page_orders, run_page_extraction
    from kitchenlens.plans.typed import FACT_STORE, facts, run_typed_facts

    run_page_extraction(spark, small_dir, os.path.join(out_dir, "pages"))
    written = spark.read.parquet(os.path.join(out_dir, "pages", ORDER_FACTS_TABLE))
    want = extract_page_orders(spark, small_dir)
    assert normalise(written.select(*want.columns).collect()) == normalise(want.collect())
    run_typed_facts(spark, small_dir, os.path.join(out_dir, "typed"))
    stored = spark.read.parquet(os.path.join(out_dir, "typed", FACT_STORE))
    want = facts(spark, small_dir)
    assert normalise(stored.select(*want.columns).collect()) == normalise(want.collect())


def test_csv_backfill_reads_back_like_parquet(spark, small_dir):
    assert normalise(page_feed.backfill_branch_reports(spark, small_dir, fmt="csv").collect()) == normalise(
        page_feed.backfill_branch_reports(spark, small_dir).collect())
