"""Jobs over landed pages on a small made-up feed with written-out results, and on a sample against plain Python."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter, defaultdict

import pytest

from kitchenlens.plans import daily, page_feed, typed
from kitchenlens.plans.sinks import read_date
from kitchenlens.sources.tables import read_table
from tests.compare import normalise
from tests.golden import order, page_body, pages_frame, runs_frame
from tests.page_oracle import outcomes

D1, D2, D3 = (dt.date(2024, 1, d) for d in (15, 16, 17))
T = dt.datetime(2024, 1, 16, 1)


def _save(spark, path, runs, pages):
    runs_frame(spark, runs).write.parquet(os.path.join(path, "fetch_runs.parquet"))
    pages_frame(spark, pages).write.parquet(os.path.join(path, "order_pages.parquet"))
    return path


@pytest.fixture(scope="module")
def feed(spark, tmp_path_factory):
    """Made-up: D1 is fetched twice in full; D2 has invalid orders alone; on D3 a page fails and no run has them all."""
    hour = dt.timedelta(hours=1)
    runs = [(1, 7, str(D1), T, T, 2, None), (2, 7, str(D1), T + hour, T + hour, 2, None), (3, 7, str(D2), T, T, 1, None),
            (4, 7, str(D3), T, None, 3, "crashed"), (5, 7, str(D3), T + hour, T + hour, 3, None)]
    one, two = [order(1), order(2, done="09:30:00"), order(3, "B02", "East")], [order(3, "B02", "East"), order(4, "B02", None)]
    bad = order(5, done="soon")
    pages = [(1, 7, str(D1), 1, 200, 1, page_body(one, 1, 2)), (1, 7, str(D1), 2, 200, 1, page_body(two, 2, 2)),
             (2, 7, str(D1), 1, 200, 1, page_body([order(9, "B01", "New name"), *one], 1, 2)),
             (2, 7, str(D1), 2, 200, 1, page_body([*two, bad], 2, 2)), (2, 7, str(D1), 2, 200, 1, page_body([*two, bad], 2, 2)),
             (3, 7, str(D2), 1, 200, 1, page_body([order(10, done=None), order(11, done=None)], 1, 1)),
             (4, 7, str(D3), 1, 200, 1, page_body([order(20)], 1, 3)), (4, 7, str(D3), 2, 504, 1, "<html>"),
             (5, 7, str(D3), 1, 200, 1, page_body([order(20)], 1, 3)), (5, 7, str(D3), 2, 200, 1, page_body([order(21)], 2, 3)),
             (5, 7, str(D3), 3, 200, 1, '{"data": [')]
    return _save(spark, str(tmp_path_factory.mktemp("feed")), runs, pages)


def _rows(df, *columns):
    return sorted(tuple(r) for r in df.select(*(columns or df.columns)).collect())


def test_counts_of_each_date(spark, feed):
    assert _rows(page_feed.report_run_counts(spark, feed)) == [(D1, 7, 1, 6, 6, 0, 1, 0), (D2, 2, 0, 2, 0, 2, 0, 0), (D3, 2, 0, 2, 2, 0, 0, 1)]
    assert _rows(page_feed.page_reject_summary(spark, feed)) == [(D1, "bad_timestamp", 1, 1 / 7), (D3, "unparseable_page", 1, 0.5)]
    assert _rows(page_feed.reportable_days(spark, feed)) == [(D1, True, True), (D2, True, False), (D3, True, True)]


def test_counts_scan_the_bodies_once(spark, feed):
    plan = page_feed.report_run_counts(spark, feed)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("try_parse_json") + plan.count("parse_json") <= 2 and plan.count("body") > 0


def test_repeats_names_and_reruns(spark, feed):
    assert _rows(page_feed.repeated_page_orders(spark, feed)) == [(D1, 3, 2, 2)]
    assert _rows(page_feed.unreported_branch_orders(spark, feed)) == [(D1, 1, 1, 0)]
    assert _rows(page_feed.branch_name_history(spark, feed)) == [
        ("B01", "New name", D1, D1, 1, 1), ("B01", "North", D1, D3, 3, 6), ("B02", "East", D1, D1, 1, 2)]
    assert _rows(page_feed.rerun_changes(spark, feed)) == [(7, D1, "B01", "New name", 0, 1), (7, D3, "B01", "North", 1, 2)]
    assert page_feed.v1_v2_consistency(spark, feed).isEmpty()


def test_name_conflicts_count_master_names(spark, feed, tmp_path):
    master = [(1, "B01", "North"), (2, "B02", "Far east"), (3, "B03", "South")]
    for table in ("fetch_runs", "order_pages"):
        read_table(spark, feed, table).write.parquet(f"{tmp_path}/{table}.parquet")
    spark.createDataFrame(master, "branch_key long, reference string, name_localized string").write.parquet(f"{tmp_path}/branches.parquet")
    assert _rows(page_feed.branch_code_name_conflicts(spark, str(tmp_path))) == [
        ("B01", 2, ["New name", "North"], 7), ("B02", 2, ["East", "Far east"], 2)]


def test_a_page_that_fails_first_and_succeeds_later_completes_the_day(spark, feed, out_dir):
    runs, pages = read_table(spark, feed, "fetch_runs"), read_table(spark, feed, "order_pages")
    sets = page_feed.run_completed_days(runs, pages, out_dir)
    assert sorted((r.business_date, r.page, r.source_run_id or 0, r.orders or 0, r.complete) for r in sets.collect()) == [
        (D1, 1, 1, 3, True), (D1, 2, 1, 2, True), (D2, 1, 3, 2, True), (D3, 1, 4, 1, False), (D3, 2, 5, 1, False), (D3, 3, 0, 0, False)]
    assert _rows(spark.read.parquet(f"{out_dir}/{page_feed.INCOMPLETE_TABLE}")) == [(7, D3, [3])]
    summary = page_feed.read_summary(spark, out_dir)
    assert _rows(summary, "business_date", "branch_code", "total_orders") == [(D1, "B01", 2), (D1, "B02", 2)]
    mended = pages.where("run_id = 5 and page = 2").selectExpr(
        "6L run_id", "account_id", "business_date", "3 page", "http_status", "attempts", "fetched_at", "body")
    late = runs.unionByName(runs_frame(spark, [(6, 7, str(D3), T + dt.timedelta(hours=5), None, None, "crashed")]))
    page_feed.run_completed_days(late, pages.unionByName(mended), out_dir)
    summary = page_feed.read_summary(spark, out_dir)
    assert (D3, "B01", 3) in _rows(summary, "business_date", "branch_code", "total_orders")


def test_a_date_without_valid_orders_has_no_report(spark, feed, out_dir):
    """The same for the daily job, a backfill and a rerun after the date's only valid order lost its time."""
    assert daily.invalid_order_details(spark, feed, D2 + dt.timedelta(days=1)).isEmpty()
    runs, pages = read_table(spark, feed, "fetch_runs"), read_table(spark, feed, "order_pages")
    tables = (daily.SUMMARY_TABLE, daily.VALID_TABLE, daily.INVALID_TABLE)
    before = pages_frame(spark, [(3, 7, str(D2), 1, 200, 1, page_body([order(10), order(11, done=None)], 1, 1))])
    for rerun in ("backfill", "daily"):
        page_feed.run_backfill(spark, runs, before, out_dir)
        assert [read_date(spark, f"{out_dir}/{t}", D2).count() for t in tables] == [1, 1, 1]
        if rerun == "backfill":
            page_feed.run_backfill(spark, runs, pages, out_dir)
        else:
            assert daily.run_daily_report(spark, feed, out_dir, D2 + dt.timedelta(days=1)) is None
        assert [spark.read.parquet(f"{out_dir}/{t}/business_date={D2}").count() for t in tables] == [0, 0, 0]


def test_shifts_add_up_to_the_daily_report(spark, small_dir):
    shifts = page_feed.branch_shift_report(spark, small_dir).collect()
    daily_rows = page_feed.branch_reports_all_dates(*page_feed._inputs(spark, small_dir)).collect()
    total = defaultdict(lambda: [0] * 4)
    for r in shifts:
        own = total[r.business_date, r.branch_code, r.branch_name]
        total[r.business_date, r.branch_code, r.branch_name] = [a + b for a, b in zip(own, r[4:8])]
    assert dict(total) == {(r.business_date, r.branch_code, r.branch_name): list(r[3:7]) for r in daily_rows}


def test_shift_borders(spark, out_dir):
    """Made-up creation times in UTC, three hours behind."""
    times = {"20:59:59": "evening", "21:00:00": "night", "02:59:59": "night", "03:00:00": "morning", "09:00:00": "afternoon",
             "15:00:00": "evening"}
    orders = [order(i, f"B{i}", created_at=f"{D1} {t}") for i, t in enumerate(times)] + [order(9, "B9", created_at="today")]
    _save(spark, out_dir, [(1, 7, str(D1), T, T, 1, None)], [(1, 7, str(D1), 1, 200, 1, page_body(orders, 1, 1))])
    got = {r.branch_code: r.shift for r in page_feed.branch_shift_report(spark, out_dir).collect()}
    assert got == {f"B{i}": s for i, s in enumerate(times.values())} | {"B9": "unknown"}


def test_till_and_pages_are_compared_as_counts(spark, small_dir):
    listed = {(f["run_date"], f["branch_id"], f["order_ref"]) for f in outcomes(small_dir)[0] if None not in (f["branch_id"], f["order_ref"])}
    pages = Counter(key[:2] for key in listed)
    till = Counter((r.business_date, r.branch_id) for r in typed.facts(spark, small_dir).collect() if r.branch_id is not None)
    want = [(*k, till[k], pages[k], till[k] - pages[k]) for k in {*till, *pages}]
    assert normalise([tuple(r) for r in typed.reconcile_till_with_pages(spark, small_dir).collect()]) == normalise(want)


def test_an_incremental_pull_adds_up_to_the_day(spark, small_dir):
    whole = {r.order_ref for r in typed.facts(spark, small_dir).where(f"business_date = date'{typed.DEFAULT_DAY}'").collect()}
    middle = sorted(whole)[len(whole) // 2]
    upper = {r.order_ref for r in typed.orders_after_reference(spark, small_dir, cursor=middle).collect()}
    assert upper == {r for r in whole if r > middle}
    assert {r.order_ref for r in typed.orders_after_reference(spark, small_dir).collect()} == whole


def test_extraction_counts_are_observed_while_writing(spark, feed, out_dir):
    counts = page_feed.run_page_extraction(spark, feed, out_dir)
    assert counts == {"elements": 11, "rejected": 1, "accepted": 10, "valid": 8, "invalid": 2, "delayed": 1, "unparseable_pages": 1}
