"""Run selection, page audit and follow-up work on hand-built runs (made-up rows)."""

from __future__ import annotations

import datetime as dt

from kitchenlens.operators import runs as ops
from tests.golden import page_body, pages_frame, runs_frame, order

D1, D2 = "2024-01-15", "2024-01-17"


def _fixture(spark):
    t = dt.datetime(2024, 1, 16, 1, 0, 0)
    runs = runs_frame(spark, [
        (1, 7, D1, t, t, 3, None),                         # complete
        (2, 7, D1, t + dt.timedelta(hours=5), None, None, "crashed"),  # newest, nothing landed
        (3, 8, D1, t, t, 2, None),                         # page 2 failed
        (4, 8, D2, t, t, 1, None),                         # only a 429 landed
    ])
    ok = page_body([order(1)], 1, 3)
    pages = pages_frame(spark, [
        (1, 7, D1, 1, 200, 1, ok), (1, 7, D1, 2, 200, 1, ok), (1, 7, D1, 3, 200, 2, ok),
        (1, 7, D1, 3, 200, 2, ok),
        (3, 8, D1, 1, 200, 1, ok), (3, 8, D1, 2, 504, 1, "<html>gateway</html>"),
        (4, 8, D2, 1, 429, 3, '{"message":"slow down"}'),
    ])
    return runs, pages


def test_latest_runs_pick_newest_eligible(spark):
    runs, pages = _fixture(spark)
    got = {(r.account_id, str(r.business_date)): (r.run_id, r.runs_fetched)
           for r in ops.latest_runs(runs, pages).collect()}
    assert got == {(7, D1): (1, 2), (8, D1): (3, 1)}


def test_audit_and_completeness(spark):
    runs, pages = _fixture(spark)
    audit = {(r.run_id, r.page): r.page_status for r in ops.audit_fetched_pages(runs, pages).collect()}
    assert audit == {(1, 1): "ok", (1, 2): "ok", (1, 3): "ok", (2, 1): "missing",
                     (3, 1): "ok", (3, 2): "failed", (4, 1): "failed"}
    comp = {r.run_id: r for r in ops.run_completeness(runs, pages).collect()}
    assert comp[1].complete and comp[1].pages_ok == 3
    assert not comp[2].complete and comp[2].pages_missing == 1
    assert not comp[3].complete and comp[3].pages_failed == 1
    for r in comp.values():
        assert r.pages_ok + r.pages_failed + r.pages_unparseable + r.pages_missing == r.expected_pages


def test_resume_and_unfetched_days(spark):
    runs, pages = _fixture(spark)
    resume = sorted((r.account_id, r.page, r.from_run_id, r.page_status)
                    for r in ops.resume_order_fetch(runs, pages).collect())
    assert resume == [(7, 1, 2, "missing"), (8, 1, 4, "failed"), (8, 2, 3, "failed")]
    days = sorted((r.account_id, str(r.business_date), r.runs)
                  for r in ops.unfetched_account_days(runs, pages).collect())
    assert days == [(8, "2024-01-16", 0), (8, D2, 1)]


def test_duplicate_pages_are_identical_copies(spark):
    _, pages = _fixture(spark)
    dup = [(r.run_id, r.page, r.copies, r.identical) for r in ops.duplicate_landed_pages(pages).collect()]
    assert dup == [(1, 3, 2, True)]
