"""The tills' log against reported orders: plain loops over a sample, and made-up rows for each issue."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import pandas as pd

from kitchenlens.operators import till_orders
from kitchenlens.operators.page_orders import order_outcomes
from kitchenlens.plans import till
from kitchenlens.sources.tables import SCHEMAS
from tests.compare import normalise
from tests.golden import order, page_body, pages_frame, runs_frame
from tests.page_oracle import LOCAL, outcomes

D1, D2, D3 = (dt.date(2024, 1, d) for d in (15, 16, 17))


def _sides(data_dir):
    """Entries and facts by (account, order number)."""
    entries = defaultdict(list)
    for e in pd.read_parquet(f"{data_dir}/till_entries.parquet").astype(object).to_dict("records"):
        if pd.notna(e["reference"]):
            entries[e["account_id"], int(e["reference"])].append({k: None if pd.isna(v) else v for k, v in e.items()})
    facts = defaultdict(list)
    for f in sorted(outcomes(data_dir)[0], key=lambda f: (f["run_date"], f["page"], f["pos"])):
        if f["order_ref"] is not None:
            facts[f["account_id"], f["order_ref"]].append(f)
    return entries, facts


def test_matching_equals_a_plain_loop(spark, small_dir):
    entries, facts = _sides(small_dir)
    want = []
    for key in {*entries, *facts}:
        e = max(entries[key], key=lambda e: e["entry_id"]) if entries.get(key) else None
        f = facts[key][0] if facts.get(key) else None
        day = e["business_date"] if e else f["run_date"]
        if not f or not e or e["subtotal_price"] != f["exc_vat_price"]:
            issue = "not_reported" if not f else "not_at_till" if not e else "price_differs"
            want.append((*key, day, issue, e and e["subtotal_price"], f and f["exc_vat_price"]))
    got = [tuple(r) for r in till.match_till_orders(spark, small_dir).collect()]
    assert want and normalise(got) == normalise(want)


def test_ticket_gaps_and_waits_equal_a_plain_loop(spark, small_dir):
    entries, facts = _sides(small_dir)
    gaps, waits = [], defaultdict(list)
    for key in {*entries} & {*facts}:
        e = min(entries[key], key=lambda e: (e["created_at"], e["entry_id"]))
        created = e["created_at"].to_pydatetime() + LOCAL
        received = [f["kitchen_received"] for f in facts[key] if f["kitchen_received"]]
        if received and min(received) - created > dt.timedelta(minutes=15):
            gap = (min(received) - created) / dt.timedelta(minutes=1)
            gaps.append((*key, e["business_date"], e["till"], e["branch_code"], created, min(received), gap))
        valid = [f for f in facts[key] if f["period_minutes"] is not None]
        if valid and valid[0]["branch_id"] is not None and valid[0]["branch_name"] is not None:
            f = valid[0]
            wait = round((f["kitchen_done"] - created) / dt.timedelta(minutes=1), 2)
            waits[f["run_date"], f["branch_id"], f["branch_name"]].append((wait, f["period_minutes"]))
    got = [tuple(r) for r in till.ticket_gap_orders(spark, small_dir).collect()]
    assert gaps and normalise(got) == normalise(gaps)
    got = {tuple(r[:3]): r for r in till.customer_wait_report(spark, small_dir).collect()}
    assert got.keys() == waits.keys()
    for key, own in waits.items():
        late = [x for x in own if x[0] > 15]
        assert got[key][3:6] == (len(own), len(late), sum(x[1] <= 15 for x in late))
        for mean, exact in zip(got[key][6:], map(sum, zip(*own))):
            assert abs(mean - exact / len(own)) <= 0.00501


def _entry(entry_id, ref, at="08:00:00", price=10.5, day=D1, account=7, till_no=1):
    created = None if at is None else dt.datetime.fromisoformat(f"{day} {at}")
    return entry_id, account, ref, day, till_no, "B01", price, created


def test_issues_of_made_up_orders(spark):
    """Made-up: order 1 is sent twice and listed on two pages, 2 differs in price, 3 is at the till alone, 4 isn't there."""
    t = dt.datetime(2024, 1, 16, 1)
    runs = runs_frame(spark, [(1, 7, str(D1), t, t, 2, None)])
    pages = pages_frame(spark, [
        (1, 7, str(D1), 1, 200, 1, page_body([order(1), order(2, rec="08:15:00", done="08:20:00")], 1, 2)),
        (1, 7, str(D1), 2, 200, 1, page_body([order(1), order(4), order(5, rec="08:15:01", done=None)], 2, 2))])
    entries = spark.createDataFrame([_entry(1, 1), _entry(2, 1), _entry(3, 2, price=None), _entry(4, 3), _entry(5, None),
                                     _entry(6, 5), _entry(7, 5, "08:30:00")], SCHEMAS["till_entries"])
    accepted = order_outcomes(runs, pages).where("reject_reason is null")
    issues = till_orders.match_till_orders(entries, accepted)
    assert sorted((r.order_ref, r.issue, r.till_price, r.reported_price) for r in issues.collect()) == [
        (2, "price_differs", None, 10.5), (3, "not_reported", 10.5, None), (4, "not_at_till", None, 10.5)]
    gaps = till_orders.ticket_gap_orders(entries, accepted).collect()
    assert {r.order_ref: round(r.gap_minutes * 60) for r in gaps} == {1: 3600, 5: 901}  # exactly 900 s isn't late


def test_every_reason_for_a_missing_order(spark):
    """Made-up: one order for each reason; orders 1 and 7 are reported."""
    t = dt.datetime(2024, 1, 18, 1)
    runs = runs_frame(spark, [(1, 7, str(D1), t, t, 1, None), (2, 7, str(D2), t, t, 2, None), (3, 8, str(D3), t, t, 1, None)])
    nameless = {"reference": "B01", "name_localized": None}
    pages = pages_frame(spark, [
        (1, 7, str(D1), 1, 200, 1, page_body([order(1), order(2, branch=nameless), order(3, done="not a time")], 1, 1)),
        (2, 7, str(D2), 1, 200, 1, page_body([order(7)], 1, 2)), (2, 7, str(D2), 2, 504, 1, "<html>"),
        (3, 8, str(D3), 1, 200, 1, page_body([order(8, done=None)], 1, 1))])
    entries = spark.createDataFrame(
        [_entry(1, 1), _entry(2, 2), _entry(3, 3), _entry(4, 4), _entry(5, 5, day=D2), _entry(6, 6, day=D3), _entry(7, 7, day=D2),
         _entry(8, 8, day=D3, account=8), _entry(9, 4)], SCHEMAS["till_entries"])
    got = till_orders.explain_missing_orders(entries, order_outcomes(runs, pages), runs, pages).collect()
    assert {r.order_ref: (r.reason, r.reject_reason) for r in got} == {
        2: ("no_branch", None), 3: ("rejected", "bad_timestamp"), 4: ("not_listed", None), 5: ("incomplete_fetch", None),
        6: ("not_fetched", None), 8: ("no_report", None)}
    assert len(got) == 6
