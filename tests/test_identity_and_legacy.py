"""Branch identities on a hand-built graph, legacy-merge edge values and typed rejects (made-up rows)."""

from __future__ import annotations

import datetime as dt

from kitchenlens.operators.identity import branch_identities
from kitchenlens.operators.summary import legacy_code_merge
from kitchenlens.operators.typed_facts import table_order_facts, table_order_rejects
from kitchenlens.sources.tables import SCHEMAS


def test_codes_sharing_names_form_one_entity(spark):
    pairs = spark.createDataFrame(
        [("B2", "North"), ("B1", "North "), ("B3", "North "), ("B3", "East"), ("B4", "East"), ("B9", "Solo")],
        "code string, name string")
    codes = pairs.select("code").union(spark.createDataFrame([("B7",)], "code string"))
    got = {r.branch_code: (r.entity_code, r.codes_in_entity, r.names_in_entity)
           for r in branch_identities(pairs, codes).collect()}
    assert got["B1"] == ("B1", 3, 2) and got["B3"] == ("B1", 3, 2) and got["B4"] == ("B1", 3, 2)
    assert got["B2"] == ("B2", 1, 1)
    assert got["B9"] == ("B9", 1, 1)
    assert got["B7"] == ("B7", 1, 0)


def test_legacy_merge_infinite_and_negative_shares(spark):
    rows = [("C1", "A", None), ("C1", "A", None), ("C1", "B", 20.0), ("C1", "B", 5.0)]
    facts = spark.createDataFrame(rows, "branch_id string, branch_name string, period_minutes double")
    got = sorted((r.branch_name, r.total_orders, r.invalid_orders, r.valid_orders, r.delayed_orders,
                  r.pct_delayed_orders) for r in legacy_code_merge(facts).collect())
    # Name A: total 2, invalid 2 (from A), delayed 1 (from B): valid 0 -> +Infinity.
    # Name B: total 2, invalid 2 (joined from A on the code), valid 0 -> +Infinity as well.
    assert got == [("A", 2, 2, 0, 1, float("inf")), ("B", 2, 2, 0, 1, float("inf"))]
    more = spark.createDataFrame([("C2", "A", None), ("C2", "A", None), ("C2", "B", 16.0)],
                                 "branch_id string, branch_name string, period_minutes double")
    b = [r for r in legacy_code_merge(more).collect() if r.branch_name == "B"][0]
    assert (b.total_orders, b.invalid_orders, b.valid_orders, b.pct_delayed_orders) == (1, 2, -1, -100.0)


def test_typed_rejects_unknown_branch_and_bad_text(spark):
    t = dt.datetime(2025, 10, 1, 12, 0, 0)
    day = dt.date(2025, 10, 1)

    def meta(rec, done):
        return {"pos": {"kitchen_received_at": rec, "kitchen_done_at": done}}

    orders = spark.createDataFrame([
        (1, day, 10.0, 1, 4, t, t, meta("2025-10-01 09:00:00", "2025-10-01 09:16:00")),
        (2, day, 10.0, 99, 4, t, t, meta("2025-10-01 09:00:00", "2025-10-01 09:10:00")),
        (3, day, 10.0, None, 4, t, t, None),
        (4, day, 10.0, 1, 4, t, t, meta("2025-10-01T09:00:00", "")),
        (5, day, 10.0, 1, 4, t, t, {"pos": None}),
        (6, day, 10.0, 1, 4, t, t, meta("2025-10-01 09:00:00", None)),
        (6, day, 10.0, 1, 5, t, t + dt.timedelta(hours=1), meta("2025-10-01 09:00:00", None)),
    ], SCHEMAS["pos_orders"])
    branches = spark.createDataFrame([(1, "B01", "North", None, None, None, True)], SCHEMAS["branches"])
    facts = {r.order_ref: r.period_minutes for r in table_order_facts(orders, branches).collect()}
    assert facts == {1: 16.0, 5: None}
    rejects = {r.order_ref: r.reject_reason for r in table_order_rejects(orders, branches).collect()}
    assert rejects == {2: "missing_branch", 3: "missing_branch", 4: "bad_timestamp"}
