"""A plain-Python reading of the page rules, used to check the Spark jobs row by row.

It runs on the driver over small sample tables only, with the standard json
module (duplicate keys detected) and Python truthiness for "not given" values.
"""

from __future__ import annotations

import datetime as dt
import json
import re

import pandas as pd

READABLE = re.compile(r"\d{4}-\d{1,2}-\d{1,2}\s+\d{1,2}:\d{1,2}:\d{1,2}", re.ASCII)
LOCAL = dt.timedelta(hours=3)


class DuplicateKey(ValueError):
    pass


def _no_duplicates(pairs):
    keys = [k for k, _ in pairs]
    if len(keys) != len(set(keys)):
        raise DuplicateKey("repeated key")
    return dict(pairs)


def parse_page(body: str):
    try:
        doc = json.loads(body, object_pairs_hook=_no_duplicates)
    except ValueError:
        return None
    if not isinstance(doc, dict) or not isinstance(doc.get("data"), list):
        return None
    return doc["data"]


def clock(v):
    """(utc datetime or None, bad flag) of one kitchen value."""
    if not v:
        return None, False
    if not isinstance(v, str) or not READABLE.fullmatch(v):
        return None, True
    y, mo, d, h, mi, s = (int(x) for x in re.findall(r"\d+", v))
    try:
        return dt.datetime(y, mo, d, h, mi, s), False
    except ValueError:
        return None, True


def classify(e):
    """(reason or None, fact dict or None) for one element."""
    if not isinstance(e, dict):
        return "missing_key", None
    b = e.get("branch")
    if (any(k not in e for k in ("reference", "business_date", "subtotal_price", "branch"))
            or not isinstance(b, dict) or "reference" not in b or "name_localized" not in b):
        return "missing_key", None
    meta = e.get("meta", {})
    if "meta" in e and not isinstance(meta, dict):
        return "bad_meta", None
    pos = meta.get("pos", {})
    if "pos" in meta and not isinstance(pos, dict):
        return "bad_meta", None
    rec, bad_r = clock(pos.get("kitchen_received_at"))
    done, bad_d = clock(pos.get("kitchen_done_at"))
    if bad_r or bad_d:
        return "bad_timestamp", None
    minutes = None
    if rec is not None and done is not None:
        minutes = round((done - rec).total_seconds() / 60, 2)
    price = e["subtotal_price"]
    return None, {
        "order_ref": e["reference"],
        "branch_id": b["reference"],
        "branch_name": b["name_localized"],
        "exc_vat_price": None if price is None else float(price),
        "business_date": None if e["business_date"] is None else dt.date.fromisoformat(e["business_date"]),
        "kitchen_received": None if rec is None else rec + LOCAL,
        "kitchen_done": None if done is None else done + LOCAL,
        "period_minutes": minutes,
    }


def used_pages(data_dir: str) -> pd.DataFrame:
    runs = pd.read_parquet(f"{data_dir}/fetch_runs.parquet")
    pages = pd.read_parquet(f"{data_dir}/order_pages.parquet")
    eligible = set(pages.loc[pages.http_status == 200, "run_id"])
    r = runs[runs.run_id.isin(eligible)].sort_values(["started_at", "run_id"])
    latest = r.groupby(["account_id", "business_date"]).tail(1)
    used = pages[pages.run_id.isin(set(latest.run_id))].drop_duplicates(["run_id", "page"])
    return used[used.http_status == 200]


def outcomes(data_dir: str):
    """(accepted facts with run_date, rejects as (run_id, page, pos, reason))."""
    facts, rejects = [], []
    for row in used_pages(data_dir).itertuples():
        data = parse_page(row.body)
        if data is None:
            rejects.append((row.run_id, row.page, None, "unparseable_page"))
            continue
        for pos, e in enumerate(data):
            reason, fact = classify(e)
            if reason:
                rejects.append((row.run_id, row.page, pos, reason))
            else:
                facts.append({**fact, "run_date": row.business_date, "account_id": row.account_id,
                              "page": row.page, "pos": pos})
    return facts, rejects
