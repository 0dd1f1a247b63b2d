"""Archiving replaced pages on a made-up feed: nothing is lost and reports stay the same."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from kitchenlens.operators.runs import latest_runs
from kitchenlens.plans import archive
from kitchenlens.plans.page_feed import branch_reports_all_dates
from tests.golden import order, page_body, pages_frame, runs_frame

D = "2024-01-15"


def feed(spark):
    t = dt.datetime(2024, 1, 16, 1)
    later = t + dt.timedelta(hours=3)
    runs = runs_frame(spark, [
        (1, 7, D, t, t, 2, None), (2, 7, D, later, later, 1, None),      # a complete run replaces run 1
        (3, 8, D, t, t, 1, None), (4, 8, D, later, later, 2, None),      # run 4 lacks page 2, so run 3 stays
        (5, 9, D, later, later, 1, None), (6, 9, D, later, later, 1, None),  # equal times: the larger id is used
        (7, 7, D, later + dt.timedelta(hours=1), None, None, "crashed"),
    ])
    body = page_body([order(1), order(2, done="09:40:00")], 1, 1)
    pages = pages_frame(spark, [
        (1, 7, D, 1, 200, 1, page_body([order(1)], 1, 2)), (1, 7, D, 2, 200, 1, "é"), (1, 7, D, 2, 200, 1, "é"),
        (2, 7, D, 1, 200, 1, body), (2, 7, D, 1, 200, 1, body), (2, 7, D, 1, 429, 3, "slow down"),
        (3, 8, D, 1, 200, 1, body), (4, 8, D, 1, 200, 1, body), (5, 9, D, 1, 200, 1, body), (6, 9, D, 1, 200, 1, body),
        (7, 7, D, 1, 504, 1, None), (99, 7, D, 1, 200, 1, body),
    ])
    return runs, pages


def test_replaced_runs_are_archived_and_reports_stay(spark, out_dir):
    runs, pages = feed(spark)
    target = os.path.join(out_dir, "first")
    report = {r.run_id: (r.placement, r.pages, r.copies_dropped) for r in archive.split_pages(runs, pages, target).collect()}
    assert report == {1: ("archive", 2, 1), 2: ("live", 1, 2), 3: ("live", 1, 0), 4: ("live", 1, 0), 5: ("archive", 1, 0),
                      6: ("live", 1, 0), 7: ("live", 1, 0), 99: ("live", 1, 0)}
    live = spark.read.schema(pages.schema).parquet(archive.page_folder(target, archive.LIVE))
    assert live.where("run_id = 2").select("http_status").collect() == [(200,)]
    for job in (latest_runs, branch_reports_all_dates):
        assert sorted(map(str, job(runs, live).collect())) == sorted(map(str, job(runs, pages).collect()))
    again = archive.split_pages(runs, live, os.path.join(out_dir, "again"))
    assert again.where("placement = 'archive' or copies_dropped > 0").isEmpty()
    assert again.count() == 6


def test_body_bytes_count_each_page_once(spark, out_dir):
    runs, pages = feed(spark)
    report = archive.split_pages(runs, pages, os.path.join(out_dir, "bytes"))
    first = len(page_body([order(1)], 1, 2).encode())
    assert report.where("run_id = 1").first().body_bytes == first + len("é".encode())
    assert report.where("run_id = 7").first().body_bytes == 0


def test_a_lost_page_is_noticed(spark, out_dir, monkeypatch):
    runs, pages = feed(spark)
    wrong = pages.withColumn("body", F.lit("other"))
    monkeypatch.setattr(archive, "page_folder", lambda out, placement: os.path.join(out_dir, "wrong"))
    wrong.write.parquet(os.path.join(out_dir, "wrong"))
    with pytest.raises(archive.PagesLost):
        archive.split_pages(runs, pages, os.path.join(out_dir, "right"))


def test_no_pages(spark, out_dir):
    runs, pages = feed(spark)
    assert archive.split_pages(runs, pages.limit(0), os.path.join(out_dir, "none")).isEmpty()
