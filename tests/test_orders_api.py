"""The orders-API source against scripted replies (made-up responses, no server)."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest

from kitchenlens.operators.runs import audit_fetched_pages
from kitchenlens.plans.fetching import fetch_day
from kitchenlens.sources.orders_api import fetch_page
from tests.golden import order, page_body, runs_frame

DAY = dt.date(2024, 1, 15)


REPLIES = {"transport": "recorded_replies:RecordedReplies", "delay_s": 0, "backoff_s": 0}


@pytest.fixture(scope="module", autouse=True)
def replies(spark):
    spark.sparkContext.addPyFile(os.path.join(os.path.dirname(__file__), "recorded_replies.py"))


def _script(root: str, replies: dict[int, list[tuple[int, str]]]) -> str:
    os.makedirs(root, exist_ok=True)
    for page, seq in replies.items():
        with open(os.path.join(root, f"{DAY}-{page}.json"), "w", encoding="utf-8") as file:
            json.dump(seq, file)
    return root


def _ok(page: int) -> str:
    return page_body([order(page)], page, 3)


def _fetch(spark, out_dir, replies):
    url = _script(os.path.join(out_dir, "replies"), replies)
    landing = os.path.join(out_dir, "landed")
    fetch_day(spark, url, DAY, landing, run_id=1, account_id=5, **REPLIES, parallelism=2)
    rows = spark.read.parquet(landing).collect()
    return {r.page: (r.http_status, r.attempts) for r in rows}, spark.read.parquet(landing)


def test_all_ok_and_a_recovered_rate_limit(spark, out_dir):
    got, _ = _fetch(spark, out_dir, {1: [(200, _ok(1))], 2: [(429, "{}"), (200, _ok(2))], 3: [(200, _ok(3))]})
    assert got == {1: (200, 1), 2: (200, 2), 3: (200, 1)}


def test_given_up_and_failed_pages_are_landed_for_the_audit(spark, out_dir):
    replies = {1: [(200, _ok(1))], 2: [(429, "{}")] * 3, 3: [(504, "<html>gateway timeout</html>")]}
    got, landed = _fetch(spark, out_dir, replies)
    assert got == {1: (200, 1), 2: (429, 3), 3: (504, 1)}
    t = dt.datetime(2024, 1, 16, 1, 0, 0)
    runs = runs_frame(spark, [(1, 5, str(DAY), t, t, 3, None)])
    labels = {r.page: r.page_status for r in audit_fetched_pages(runs, landed).collect()}
    assert labels == {1: "ok", 2: "failed", 3: "failed"}


def test_broken_json_is_unparseable(spark, out_dir):
    # Made-up truncated body for page 2.
    got, landed = _fetch(spark, out_dir, {1: [(200, _ok(1))], 2: [(200, _ok(2)[:-3])], 3: [(200, _ok(3))]})
    t = dt.datetime(2024, 1, 16, 1, 0, 0)
    runs = runs_frame(spark, [(1, 5, str(DAY), t, t, 3, None)])
    labels = {r.page: r.page_status for r in audit_fetched_pages(runs, landed).collect()}
    assert labels[2] == "unparseable"


def test_page_one_always_rate_limited_fails_the_fetch(spark, out_dir):
    with pytest.raises(Exception, match="page 1"):
        _fetch(spark, out_dir, {1: [(429, "{}")]})


def test_restart_fetches_only_the_listed_pages(spark, out_dir):
    url = _script(os.path.join(out_dir, "replies"), {1: [(200, _ok(1))], 2: [(200, _ok(2))], 3: [(200, _ok(3))]})
    landing = os.path.join(out_dir, "landed")
    fetch_day(spark, url, DAY, landing, run_id=2, account_id=5, **REPLIES, only_pages=[3])
    assert [(r.page, r.http_status) for r in spark.read.parquet(landing).collect()] == [(3, 200)]


def test_many_account_days_in_one_read(spark, out_dir):
    from kitchenlens.plans.fetching import fetch_days

    a = _script(os.path.join(out_dir, "a"), {1: [(200, _ok(1))], 2: [(429, "{}"), (200, _ok(2))], 3: [(200, _ok(3))]})
    b = _script(os.path.join(out_dir, "b"), {1: [(504, "<html>gateway timeout</html>")]})
    landing = os.path.join(out_dir, "landed")
    fetch_days(spark, [{"base_url": a, "business_date": str(DAY), "run_id": 1, "account_id": 5},
                       {"base_url": b, "business_date": str(DAY), "run_id": 2, "account_id": 6}],
               landing, **REPLIES)
    got = sorted((r.run_id, r.account_id, r.page, r.http_status, r.attempts)
                 for r in spark.read.parquet(landing).collect())
    assert got == [(1, 5, 1, 200, 1), (1, 5, 2, 200, 2), (1, 5, 3, 200, 1), (2, 6, 1, 504, 1)]


def test_a_resumed_day_gives_the_full_report(spark, out_dir):
    from kitchenlens.plans.daily import IncompleteFetchError, run_daily_report
    from kitchenlens.plans.fetching import resume_fetches

    tables, reports = os.path.join(out_dir, "tables"), os.path.join(out_dir, "reports")
    landing, runs = os.path.join(tables, "order_pages.parquet"), os.path.join(tables, "fetch_runs.parquet")
    broken = _script(os.path.join(out_dir, "a"), {1: [(200, _ok(1))], 2: [(504, "<html>")], 3: [(200, _ok(3))]})
    fetch_day(spark, broken, DAY, landing, run_id=1, account_id=5, **REPLIES, runs_dir=runs)
    with pytest.raises(IncompleteFetchError):
        run_daily_report(spark, tables, reports, DAY + dt.timedelta(days=1))
    mended = _script(os.path.join(out_dir, "b"), {2: [(200, _ok(2))]})
    assert resume_fetches(spark, tables, lambda account: mended, landing, next_run_id=2, runs_dir=runs,
                          **REPLIES) == 3
    report = run_daily_report(spark, tables, reports, DAY + dt.timedelta(days=1))
    assert [int(r.order_ref) for r in report.valid_orders.orderBy("position").collect()] == [1, 2, 3]


def test_waits_double_after_each_rate_limit():
    class Limited:
        def get(self, business_date, status, page):
            return 429, "{}"

    waits = []
    assert fetch_page(Limited(), str(DAY), 4, 1, 3, 4.0, waits.append) == (429, 3, "{}")
    assert waits == [4, 8, 16]


def test_resume_fetches_only_missing_pages_and_queue(spark, out_dir):
    from kitchenlens.plans.fetching import queue_unfetched_days, resume_fetches

    # Made-up run of DAY: page 1 landed ok, page 2 of 2 never landed.
    tables = os.path.join(out_dir, "tables")
    t = dt.datetime(2024, 1, 16, 1, 0, 0)
    runs_frame(spark, [(1, 5, str(DAY), t, None, 2, "crashed")]).write.parquet(
        os.path.join(tables, "fetch_runs.parquet"))
    from tests.golden import pages_frame
    pages_frame(spark, [(1, 5, str(DAY), 1, 200, 1, page_body([order(1)], 1, 2))]).write.parquet(
        os.path.join(tables, "order_pages.parquet"))
    url = _script(os.path.join(out_dir, "replies"), {1: [(200, _ok(1))], 2: [(200, _ok(2))]})
    landing = os.path.join(out_dir, "landed")
    nxt = resume_fetches(spark, tables, lambda account: url, landing, next_run_id=10, **REPLIES)
    assert nxt == 11
    got = [(r.run_id, r.account_id, r.page, r.http_status) for r in spark.read.parquet(landing).collect()]
    assert sorted(got) == [(10, 5, 1, 200), (10, 5, 2, 200)]  # page 1 is kept, page 2 fetched
    queue = queue_unfetched_days(spark, tables, os.path.join(out_dir, "queue"))
    assert queue.count() == 0


def _orders(report):
    return [int(r.order_ref) for r in report.valid_orders.orderBy("position").collect()]


def test_a_fetch_that_dies_after_page_two_leaves_a_run_to_resume(spark, out_dir):
    from kitchenlens.plans.daily import run_daily_report
    from kitchenlens.plans.fetching import resume_fetches
    from kitchenlens.sources.tables import read_table

    tables = os.path.join(out_dir, "tables")
    landing, runs = os.path.join(tables, "order_pages.parquet"), os.path.join(tables, "fetch_runs.parquet")
    broken = _script(os.path.join(out_dir, "a"), {1: [(200, _ok(1))], 2: [(200, _ok(2))], 3: [(0, "")]})
    with pytest.raises(Exception, match="connection lost"):
        fetch_day(spark, broken, DAY, landing, run_id=1, account_id=5, runs_dir=runs, portion=1, **REPLIES)
    assert [(r.run_id, r.last_page, r.ended_at) for r in read_table(spark, tables, "fetch_runs").collect()] == [(1, 3, None)]
    mended = _script(os.path.join(out_dir, "b"), {3: [(200, _ok(3))]})
    assert resume_fetches(spark, tables, lambda account: mended, landing, 2, runs_dir=runs, **REPLIES) == 3
    assert _orders(run_daily_report(spark, tables, os.path.join(out_dir, "reports"), DAY + dt.timedelta(days=1))) == [1, 2, 3]


def test_fetch_and_report_in_one_job(spark, out_dir):
    from kitchenlens.plans.daily import IncompleteFetchError
    from kitchenlens.plans.fetching import fetch_day_report

    tables, reports = os.path.join(out_dir, "tables"), os.path.join(out_dir, "reports")
    url = _script(os.path.join(out_dir, "a"), {1: [(200, _ok(1))], 2: [(504, "<html>")], 3: [(200, _ok(3))]})
    with pytest.raises(IncompleteFetchError):
        fetch_day_report(spark, tables, reports, url, DAY, 5, resumes=1, **REPLIES)
    _script(url, {2: [(200, _ok(2))]})
    assert _orders(fetch_day_report(spark, tables, reports, url, DAY, 5, **REPLIES)) == [1, 2, 3]
    assert spark.read.parquet(os.path.join(tables, "fetch_runs.parquet")).agg({"run_id": "max"}).first()[0] == 3
