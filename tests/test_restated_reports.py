"""Restated figures and kitchen outages against plain loops over all versions of a sample."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict
from itertools import groupby

import pandas as pd
import pytest

from kitchenlens.operators.outages import kitchen_outages
from kitchenlens.plans import typed
from kitchenlens.sources.tables import SCHEMAS
from tests.compare import normalise
from tests.page_oracle import LOCAL, clock


def _versions(data_dir):
    """Distinct versions of each order as (updated_at, row), oldest first, and the branch master."""
    orders = pd.read_parquet(f"{data_dir}/pos_orders.parquet")
    branches = pd.read_parquet(f"{data_dir}/branches.parquet").set_index("branch_key")
    by_ref = defaultdict(dict)
    for row in orders.itertuples():
        by_ref[row.reference][row.updated_at] = row
    return {ref: sorted(v.items()) for ref, v in by_ref.items()}, branches


def _fact(row, branches):
    """(branch code, name, minutes) of a version, or None if it is not reported."""
    if row.status != 4 or pd.isna(row.branch_key) or row.branch_key not in branches.index:
        return None
    pos = (row.meta or {}).get("pos") or {}
    times = [clock(pos.get(k)) for k in ("kitchen_received_at", "kitchen_done_at")]
    if any(bad for _, bad in times):
        return None
    (received, _), (done, _) = times
    branch = branches.loc[row.branch_key]
    return branch.reference, branch.name_localized, round((done - received).total_seconds() / 60, 2) if received and done else None


def _report(rows, branches):
    """Total, delayed and mean per date and branch of the versions in ``rows``."""
    found = defaultdict(list)
    for row in rows:
        if fact := _fact(row, branches):
            found[row.business_date, fact[0], fact[1]].append(fact[2])
    valid_days = {key[0] for key, minutes in found.items() if any(m is not None for m in minutes)}
    out = {}
    for key, minutes in found.items():
        timed = [m for m in minutes if m is not None]
        if key[0] in valid_days and None not in key[1:]:
            out[key] = len(minutes), sum(m > 15 for m in timed), round(sum(timed) / len(timed), 6) if timed else None
    return out


@pytest.fixture(scope="module")
def moved_order_dir(spark, small_dir, tmp_path_factory):
    """The sample with a made-up order that changes its business date after the first date was reported."""
    path = str(tmp_path_factory.mktemp("moved"))
    orders = spark.read.schema(SCHEMAS["pos_orders"]).parquet(f"{small_dir}/pos_orders.parquet")
    first = orders.where("status = 4 and branch_key = 1007 and meta.pos.kitchen_done_at like '2025-1_-__ __:__:__'").first().asDict(True)
    day = first["business_date"]
    cutoff = dt.datetime.combine(day + dt.timedelta(days=1), dt.time(1))
    moved = [first | {"reference": 1, "updated_at": cutoff - dt.timedelta(hours=1)},
             first | {"reference": 1, "updated_at": cutoff + dt.timedelta(hours=1), "business_date": day + dt.timedelta(days=1)}]
    orders.unionByName(spark.createDataFrame(moved, SCHEMAS["pos_orders"])).coalesce(1).write.parquet(f"{path}/pos_orders.parquet")
    spark.read.parquet(f"{small_dir}/branches.parquet").write.parquet(f"{path}/branches.parquet")
    return path


def test_restated_figures_equal_a_report_for_each_date(spark, moved_order_dir):
    versions, branches = _versions(moved_order_dir)
    now = _report([v[-1][1] for v in versions.values()], branches)
    published = {}
    for day in {row.business_date for v in versions.values() for _, row in v}:
        cutoff = pd.Timestamp(day) + pd.Timedelta(hours=25)
        known = [[row for at, row in v if at <= cutoff] for v in versions.values()]
        published |= {k: x for k, x in _report([v[-1] for v in known if v], branches).items() if k[0] == day}
    want = {k: (published.get(k), now.get(k)) for k in {*published, *now} if published.get(k) != now.get(k)}
    got = {}
    for r in typed.restated_branch_reports(spark, moved_order_dir).collect():
        sides = [(r[f"{s}_total_orders"], r[f"{s}_delayed_orders"], r[f"{s}_average_duration_orders"]) for s in ("published", "current")]
        got[r.business_date, r.branch_code, r.branch_name] = tuple(None if s[0] is None else s for s in sides)
    # The share follows from the counts, and means that round alike aren't restated.
    rounded = {k: tuple(s and (*s[:2], None if s[2] is None else round(s[2], 2)) for s in v) for k, v in want.items()}
    assert got.keys() <= want.keys() and all(rounded[k][0] == rounded[k][1] for k in want.keys() - got.keys())
    for key, sides in got.items():
        for mine, other in zip(sides, want[key]):
            assert (mine and mine[:2]) == (other and other[:2])
            assert mine is None or (mine[2] is None) == (other[2] is None) and abs((mine[2] or 0) - (other[2] or 0)) <= 0.00501
    assert any(a is None for a, _ in got.values())


def test_outages_equal_a_plain_loop(spark, mid_dir):
    versions, branches = _versions(mid_dir)
    by_branch = defaultdict(list)
    for ref, v in versions.items():
        row = v[-1][1]
        fact = _fact(row, branches)
        if fact and fact[0] is not None:
            by_branch[fact[0]].append((row.created_at.to_pydatetime(), ref, fact[2] is None))
    want = []
    for code, orders in by_branch.items():
        for untimed, run in groupby(sorted(orders), key=lambda o: o[2]):
            run = list(run)
            if untimed and len(run) >= 3:
                want.append((code, run[0][1], run[-1][1], run[0][0] + LOCAL, run[-1][0] + LOCAL, len(run)))
    got = [tuple(r) for r in typed.kitchen_outages(spark, mid_dir).collect()]
    assert want and normalise(got) == normalise(want)


def test_outage_across_midnight_and_ties(spark):
    """Made-up: two untimed orders before midnight and two after form one stretch; equal times go by number."""
    late, early = dt.datetime(2024, 1, 15, 23, 59), dt.datetime(2024, 1, 16, 0, 1)
    rows = [("B1", 1, late, 5.0), ("B1", 2, late, None), ("B1", 3, late, None), ("B1", 4, early, None), ("B1", 5, early, None),
            ("B1", 6, early, 1.0), ("B1", 7, early, None), (None, 8, late, None), (None, 9, late, None), (None, 10, late, None)]
    orders = spark.createDataFrame(rows, "branch_id string, order_ref long, created_at timestamp_ntz, period_minutes double")
    got = kitchen_outages(orders).collect()
    assert [(r.first_order_ref, r.last_order_ref, r.orders) for r in got] == [(2, 5, 4)]
    assert kitchen_outages(orders.limit(0)).isEmpty()
