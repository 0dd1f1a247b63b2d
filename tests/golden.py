"""Hand-written API pages covering every extraction outcome (all values made up for tests).

Times are UTC on 2024-01-15. Page 1 holds orders 1-10 and page 2 the rest.
"""

from __future__ import annotations

import copy
import datetime as dt
import json

from pyspark.sql import DataFrame, SparkSession

from kitchenlens.sources.tables import SCHEMAS

DAY = "2024-01-15"
RUN_ID = 1
ACCOUNT = 10

_ABSENT = object()


def order(ref, code="B01", name="North", rec="09:00:00", done="09:10:00", **changes):
    """One order element; ``changes`` replace or (with _ABSENT) remove top-level keys."""
    def stamp(t):
        if t is None or t == "" or not isinstance(t, str) or "-" in t:
            return t
        return f"{DAY} {t}"

    o = {
        "id": f"o-{ref}",
        "reference": ref,
        "business_date": DAY,
        "status": 4,
        "created_at": f"{DAY} 08:00:00",
        "subtotal_price": 10.5,
        "branch": {"id": f"br-{code}", "reference": code, "name_localized": name},
        "meta": {"pos": {"kitchen_received_at": stamp(rec), "kitchen_done_at": stamp(done)}},
    }
    for k, v in changes.items():
        if v is _ABSENT:
            o.pop(k, None)
        else:
            o[k] = v
    return o


def golden_orders() -> list[dict]:
    east = "شرق"
    return [
        order(1),
        order(2, done="09:15:00"),
        order(3, done="09:15:01"),
        order(4, done=None),
        order(5, done="09:05:01", subtotal_price=None),
        order(6, "B02", east, "20:55:00", "21:20:30"),
        order(7, "B02", east, "10:00:00", "09:58:00"),
        order(8, "B02", east, "10:00:00", "10:00:00"),
        order(9, "B03", "South", meta=_ABSENT),
        order(10, "B03", "South", rec="", done="10:00:00"),
        order(11, "B04", None, "09:00:00", "09:20:00"),
        order(12, "B05", "West", "2024-1-15 9:0:0", "09:01:40"),
        order(13, meta=None),
        order(14, meta=[]),
        order(15, meta={"pos": None}),
        order(16, rec="2024-01-15T09:00:00", done=None),
        order(17, branch=_ABSENT),
        order(18, branch=None),
        order(19, subtotal_price=_ABSENT),
    ]


EXPECTED_OUTCOME = {
    1: ("valid", 10.0), 2: ("valid", 15.0), 3: ("valid", 15.02), 4: ("invalid", None),
    5: ("valid", 5.02), 6: ("valid", 25.5), 7: ("valid", -2.0), 8: ("valid", 0.0),
    9: ("invalid", None), 10: ("invalid", None), 11: ("valid", 20.0), 12: ("valid", 1.67),
    13: ("bad_meta", None), 14: ("bad_meta", None), 15: ("bad_meta", None),
    16: ("bad_timestamp", None), 17: ("missing_key", None), 18: ("missing_key", None),
    19: ("missing_key", None),
}

EXPECTED_V2 = {
    ("B01", "North"): (5, 1, 4, 1, 25.0, 11.26),
    ("B02", "شرق"): (3, 0, 3, 1, 33.33, 7.83),
    ("B03", "South"): (2, 2, 0, 0, 0.0, None),
    ("B05", "West"): (1, 0, 1, 0, 0.0, 1.67),
}


def page_body(orders: list[dict], page: int, last_page: int) -> str:
    return json.dumps({"data": orders, "links": {}, "meta": {"current_page": page, "last_page": last_page}})


def pages_frame(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """order_pages rows from (run_id, account_id, business_date, page, status, attempts, body)."""
    fetched = dt.datetime(2024, 1, 16, 1, 0, 0)
    data = [(r, a, dt.date.fromisoformat(d), p, s, n, fetched, b) for r, a, d, p, s, n, b in rows]
    return spark.createDataFrame(data, SCHEMAS["order_pages"])


def runs_frame(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """fetch_runs rows from (run_id, account_id, business_date, started_at, ended_at, last_page, stop)."""
    data = [
        (r, a, dt.date.fromisoformat(d), dt.date.fromisoformat(d) + dt.timedelta(days=1), 4, 0, "v2",
         s, e, lp, stop)
        for r, a, d, s, e, lp, stop in rows
    ]
    return spark.createDataFrame(data, SCHEMAS["fetch_runs"])


def golden_inputs(spark: SparkSession) -> tuple[DataFrame, DataFrame]:
    orders = golden_orders()
    start = dt.datetime(2024, 1, 16, 1, 0, 0)
    runs = runs_frame(spark, [(RUN_ID, ACCOUNT, DAY, start, start + dt.timedelta(minutes=1), 2, None)])
    pages = pages_frame(spark, [
        (RUN_ID, ACCOUNT, DAY, 1, 200, 1, page_body(copy.deepcopy(orders[:10]), 1, 2)),
        (RUN_ID, ACCOUNT, DAY, 2, 200, 1, page_body(copy.deepcopy(orders[10:]), 2, 2)),
    ])
    return runs, pages
