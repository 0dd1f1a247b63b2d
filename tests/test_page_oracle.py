"""Spark page jobs against the plain-Python reading of the rules on the sf0.01 sample."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest

from kitchenlens.operators.summary import summary_v2
from kitchenlens.operators.page_orders import accepted_orders, order_outcomes
from kitchenlens.plans import page_feed
from kitchenlens.sources.tables import read_table
from tests import page_oracle
from tests.compare import normalise

FACTS = ["order_ref", "branch_id", "branch_name", "exc_vat_price", "business_date",
         "kitchen_received", "kitchen_done", "period_minutes"]


@pytest.fixture(scope="module")
def expected(mid_dir):
    return page_oracle.outcomes(mid_dir)


def test_extracted_facts(spark, mid_dir, expected):
    facts, _ = expected
    got = page_feed.extract_page_orders(spark, mid_dir).collect()
    assert normalise(got) == normalise([tuple(f[c] for c in FACTS) for f in facts])


def test_quarantine(spark, mid_dir, expected):
    _, rejects = expected
    got = page_feed.quarantine_page_rejects(spark, mid_dir).select("run_id", "page", "pos", "reject_reason")
    assert Counter(tuple(r) for r in got.collect()) == Counter(rejects)


def test_v2_report_of_a_day(spark, mid_dir, expected):
    facts, _ = expected
    day = dt.date(2025, 11, 20)
    rows = [f for f in facts if f["run_date"] == day]
    groups: dict = {}
    for f in rows:
        if f["branch_id"] is None or f["branch_name"] is None:
            continue
        g = groups.setdefault((f["branch_id"], f["branch_name"]), [])
        g.append(f["period_minutes"])
    want = []
    for (code, name), pms in groups.items():
        timed = [p for p in pms if p is not None]
        delayed = sum(p > 15 for p in timed)
        pct = 0.0 if not timed else round(100 * delayed / len(timed) + 0.0, 2)
        avg = None if not timed else round(sum(timed) / len(timed), 2)
        want.append((code, name, len(pms), len(pms) - len(timed), len(timed), delayed, pct, avg))
    runs = read_table(spark, mid_dir, "fetch_runs").where(f"business_date = '{day}'")
    pages = read_table(spark, mid_dir, "order_pages").where(f"business_date = '{day}'")
    got = summary_v2(accepted_orders(order_outcomes(runs, pages))).collect()
    assert normalise(got) == normalise(want)
