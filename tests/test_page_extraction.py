"""Extraction of API pages: outcomes per element, the summaries and the listings."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from kitchenlens.operators.page_orders import (
    accepted_orders,
    order_outcomes,
    quarantine,
    with_listing_position,
)
from kitchenlens.operators.summary import legacy_code_merge, summary_v1, summary_v2
from tests.golden import (
    ACCOUNT,
    DAY,
    EXPECTED_OUTCOME,
    EXPECTED_V2,
    RUN_ID,
    golden_inputs,
    golden_orders,
    order,
    page_body,
    pages_frame,
    runs_frame,
)


def _outcomes(spark):
    runs, pages = golden_inputs(spark)
    return runs, pages, order_outcomes(runs, pages)


def test_every_golden_order_gets_its_outcome(spark):
    _, _, out = _outcomes(spark)
    rows = out.select("pos", "page", "reject_reason", "order_ref", "period_minutes", "raw").collect()
    assert len(rows) == 19
    by_pos = {}
    for r in rows:
        ref = golden_orders()[(r.page - 1) * 10 + r.pos]["reference"]
        by_pos[ref] = r
    for ref, (expected, minutes) in EXPECTED_OUTCOME.items():
        r = by_pos[ref]
        if expected in ("valid", "invalid"):
            assert r.reject_reason is None, ref
            assert r.order_ref == ref
            assert r.period_minutes == minutes, ref
            assert (r.period_minutes is None) == (expected == "invalid"), ref
        else:
            assert r.reject_reason == expected, ref
            assert r.raw is not None


def test_local_times_and_null_price(spark):
    _, _, out = _outcomes(spark)
    facts = {r.order_ref: r for r in accepted_orders(out).collect()}
    assert facts[6].kitchen_done == dt.datetime(2024, 1, 16, 0, 20, 30)
    assert facts[6].business_date == dt.date(2024, 1, 15)
    assert facts[5].exc_vat_price is None
    assert facts[11].branch_name is None


def test_v2_summary_matches_golden(spark):
    _, _, out = _outcomes(spark)
    got = {(r.branch_code, r.branch_name): (r.total_orders, r.invalid_orders, r.valid_orders,
                                            r.delayed_orders, r.pct_delayed_orders,
                                            r.average_duration_orders)
           for r in summary_v2(accepted_orders(out)).collect()}
    assert got == EXPECTED_V2


def test_v1_is_v2_restricted_to_timed_orders(spark):
    _, _, out = _outcomes(spark)
    v1 = {(r.branch_code, r.branch_name): (r.total_orders, r.delayed_orders, r.pct_delayed_orders,
                                           r.average_duration_orders)
          for r in summary_v1(accepted_orders(out)).collect()}
    expected = {k: (v[2], v[3], v[4], v[5]) for k, v in EXPECTED_V2.items() if v[2] > 0}
    assert v1 == expected


def test_quarantine_counts_and_law(spark):
    runs, pages, out = _outcomes(spark)
    q = quarantine(runs, pages, outcomes=out)
    reasons = {r.reject_reason: r["count"] for r in q.groupBy("reject_reason").count().collect()}
    assert reasons == {"bad_meta": 3, "bad_timestamp": 1, "missing_key": 3}
    assert accepted_orders(out).count() + q.count() == 19


def test_listing_position_follows_pages(spark):
    _, _, out = _outcomes(spark)
    timed = accepted_orders(out).where(F.col("period_minutes").isNotNull())
    rows = with_listing_position(timed).orderBy("position").select("position", "order_ref").collect()
    assert [r.order_ref for r in rows] == [1, 2, 3, 5, 6, 7, 8, 11, 12]
    assert [r.position for r in rows] == list(range(1, 10))


def test_copies_once_repeats_twice_and_latest_run(spark):
    start = dt.datetime(2024, 1, 16, 1, 0, 0)
    later = dt.datetime(2024, 1, 17, 1, 0, 0)
    body = page_body([order(1), order(2)], 1, 1)
    shifted = page_body([order(2), order(3)], 2, 2)
    runs = runs_frame(spark, [
        (RUN_ID, ACCOUNT, DAY, start, start, 1, None),
        (RUN_ID + 1, ACCOUNT, DAY, later, later, 2, None),
    ])
    pages = pages_frame(spark, [
        (RUN_ID, ACCOUNT, DAY, 1, 200, 1, body),
        (RUN_ID + 1, ACCOUNT, DAY, 1, 200, 1, body),
        (RUN_ID + 1, ACCOUNT, DAY, 1, 200, 1, body),
        (RUN_ID + 1, ACCOUNT, DAY, 2, 200, 1, shifted),
    ])
    facts = accepted_orders(order_outcomes(runs, pages))
    refs = sorted(r.order_ref for r in facts.collect())
    assert refs == [1, 2, 2, 3]
    assert {r.run_id for r in facts.collect()} == {RUN_ID + 1}


def test_unparseable_pages_are_quarantined(spark):
    start = dt.datetime(2024, 1, 16, 1, 0, 0)
    runs = runs_frame(spark, [(RUN_ID, ACCOUNT, DAY, start, start, 3, None)])
    good = page_body([order(1)], 1, 3)
    # Made-up broken bodies: truncated JSON and a repeated key.
    pages = pages_frame(spark, [
        (RUN_ID, ACCOUNT, DAY, 1, 200, 1, good),
        (RUN_ID, ACCOUNT, DAY, 2, 200, 1, good[:-5]),
        (RUN_ID, ACCOUNT, DAY, 3, 200, 1, '{"data":[], "meta":{"a":1}, "meta":{"a":2}}'),
    ])
    q = quarantine(runs, pages).collect()
    assert sorted((r.page, r.pos, r.reject_reason) for r in q) == [
        (2, None, "unparseable_page"), (3, None, "unparseable_page")
    ]


def test_legacy_merge_multiplies_rows_of_renamed_codes(spark):
    rows = [("B09", "Old", 10.0), ("B09", "Old", 20.0), ("B09", "New", 30.0), ("B10", "X", 5.0)]
    facts = spark.createDataFrame(rows, "branch_id string, branch_name string, period_minutes double")
    legacy = legacy_code_merge(facts).collect()
    b09 = [r for r in legacy if r.branch_code == "B09"]
    assert len(b09) == 8
    assert len(summary_v2(facts).where("branch_code = 'B09'").collect()) == 2
    assert [r.total_orders for r in legacy if r.branch_code == "B10"] == [1]


def test_listing_position_across_accounts_and_blocks(spark):
    from kitchenlens.operators import page_orders

    # Made-up listing: two accounts, pages spanning several position blocks.
    rows = [(a, p, i) for a in (7, 3) for p in (1, 2, 1500, 3000) for i in range(2)]
    df = spark.createDataFrame(rows, "account_id long, page int, pos int")
    old = page_orders.POSITION_BLOCK
    page_orders.POSITION_BLOCK = 1000
    try:
        got = [(r.account_id, r.page, r.pos) for r in
               page_orders.with_listing_position(df).orderBy("position").collect()]
    finally:
        page_orders.POSITION_BLOCK = old
    assert got == sorted(rows)
