"""Causes of delays on made-up tickets, against plain loops."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

import pytest

from kitchenlens.operators import delay_causes

SCHEMA = ("order_ref long, branch_id string, business_date date, kitchen_received timestamp_ntz, "
          "kitchen_done timestamp_ntz, period_minutes double")


def tickets(n=300, seed=3):
    """Made-up tickets over four weeks: equal seconds, tickets of no length, untimed ones, some open for days."""
    rng, rows = random.Random(seed), []
    for ref in range(n):
        received = dt.datetime(2024, 1, 1, 22) + dt.timedelta(days=rng.choice([0, 1, 7, 8, 21]), minutes=rng.randrange(0, 240, 3))
        minutes = rng.choice([0, 3, 12, 15, 16, 40, 3000, -2, None])
        done = None if minutes is None else received + dt.timedelta(minutes=minutes)
        day = (received - dt.timedelta(hours=5)).date()
        rows.append((ref, rng.choice(["A", "A", "B", None]), day, received, done, None if minutes is None else float(minutes)))
    rows.append((n, "C", dt.date(2024, 1, 9), dt.datetime(2024, 1, 9, 12), dt.datetime(2024, 1, 9, 12, 20), 20.0))
    return rows


def test_open_tickets_match_a_loop_over_all_pairs(spark):
    rows = tickets()
    used = [r for r in rows if r[1] and r[5] is not None and r[5] >= 0]
    expected = Counter((a[1], sum(b[1] == a[1] and b[3] < a[3] < b[4] for b in used)) for a in used)
    late = Counter((a[1], sum(b[1] == a[1] and b[3] < a[3] < b[4] for b in used)) for a in used if a[5] > 15)
    got = delay_causes.delay_by_kitchen_load(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {(r.branch_id, r.open_tickets): r.orders for r in got} == expected
    assert {(r.branch_id, r.open_tickets): r.delayed_orders for r in got if r.delayed_orders} == late


def test_expected_delays_add_up_to_the_delays(spark):
    got = delay_causes.peak_adjusted_delays(spark.createDataFrame(tickets(), SCHEMA)).collect()
    assert sum(r.expected_delayed for r in got) == pytest.approx(sum(r.delayed_orders for r in got))
    alone = [r for r in tickets() if r[1] == "B"]
    assert [r.delay_ratio for r in delay_causes.peak_adjusted_delays(spark.createDataFrame(alone, SCHEMA)).collect()] == [1.0]


def test_effects_add_up_to_the_change_of_the_chain(spark):
    rows = [r for r in tickets() if r[1] and r[5] is not None]
    got = delay_causes.delay_change_drivers(spark.createDataFrame(rows, SCHEMA)).collect()
    weeks = {}
    for r in rows:
        weeks.setdefault(r[2] - dt.timedelta(days=r[2].weekday()), []).append(r[5] > 15)
    changes = {w: 100 * (sum(late) / len(late) - sum(before) / len(before)) for w, late in weeks.items()
               if (before := weeks.get(w - dt.timedelta(days=7)))}
    assert len(weeks) > len(changes) + 1, "one week has no predecessor in the feed"
    assert {r.week_start for r in got} == set(changes)
    for week, change in changes.items():
        assert sum(r.rate_effect + r.mix_effect for r in got if r.week_start == week) == pytest.approx(change)
    assert [r.previous_orders for r in got if r.branch_id == "C"] == [0]
    assert [r.rate_effect for r in got if r.branch_id == "C"] == [0.0]


def test_no_tickets_give_no_rows(spark):
    none = spark.createDataFrame([], SCHEMA)
    for job in (delay_causes.delay_by_kitchen_load, delay_causes.peak_adjusted_delays, delay_causes.delay_change_drivers):
        assert job(none).isEmpty()
