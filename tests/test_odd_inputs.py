"""Inputs that the sample tables lack: odd texts in pages, late files and late versions."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from kitchenlens.functions.timeparse import kitchen_time_outcome
from kitchenlens.operators.components import connected_components
from kitchenlens.operators.extract import classify_elements
from kitchenlens.operators.runs import duplicate_landed_pages
from kitchenlens.plans import typed
from kitchenlens.sources.orders_api import _last_page
from kitchenlens.sources.pages import label_pages
from kitchenlens.sources.tables import read_table
from kitchenlens.streaming import orders, pages
from tests.compare import normalise


def test_a_clock_text_with_a_line_feed_is_bad(spark):
    texts = spark.createDataFrame([("2025-09-03 08:05:00",), ("2025-09-03 08:05:00\n",)], "t string")
    assert [r[0] for r in texts.select(kitchen_time_outcome("t")).collect()] == ["ok", "bad"]


@pytest.mark.parametrize("value,reason", [({"a": 1}, "bad_timestamp"), ([1], "bad_timestamp"), ({}, None), ([], None), (0, None)])
def test_kitchen_times_that_are_objects_or_arrays(spark, value, reason):
    order = {"reference": 1, "business_date": "2025-09-03", "subtotal_price": 2.0,
             "branch": {"reference": "B1", "name_localized": "x"}, "meta": {"pos": {"kitchen_received_at": value}}}
    element = spark.createDataFrame([(0, json.dumps(order))], "pos int, t string").select("pos", F.parse_json("t").alias("e"))
    assert classify_elements(element, []).first().reject_reason == reason


def test_text_after_the_object_makes_a_page_unparseable(spark):
    bodies = ['{"data":[1]}', ' {"data":[1]} \n', '{"data":[1]}<html>', '{"data":[1]}{"data":[2]}', '{"data":[1]},2', "", "[1]", None]
    got = label_pages(spark.createDataFrame([(i, 200, b) for i, b in enumerate(bodies)], "i int, http_status int, body string"))
    assert [r.page_status for r in got.orderBy("i").collect()] == ["ok", "ok"] + ["unparseable"] * 6


def test_page_copies_half_a_millisecond_apart_differ(spark):
    at = dt.datetime(2025, 9, 3)
    rows = [(1, 1, at), (1, 1, at + dt.timedelta(microseconds=500)), (1, 2, at), (1, 2, at)]
    got = duplicate_landed_pages(spark.createDataFrame(rows, "run_id long, page int, fetched_at timestamp_ntz"))
    assert {r.page: r.identical for r in got.collect()} == {1: False, 2: True}


def test_a_first_page_without_page_count_is_an_error():
    with pytest.raises(RuntimeError):
        _last_page('{"data": []}')


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(1, 60)] + [(100, i) for i in range(101, 120)] + [(200, 200), (None, 1)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**dict.fromkeys(range(1, 61), 1), **dict.fromkeys(range(100, 120), 100), 200: 200}


def test_an_older_version_does_not_bring_a_removed_order_back(spark, small_dir, out_dir):
    orders_table, branches = read_table(spark, small_dir, "pos_orders"), read_table(spark, small_dir, "branches")
    facts = typed.build_facts(orders_table, branches, with_updated_at=True)
    store = os.path.join(out_dir, "facts")
    facts.write.partitionBy("business_date").parquet(store)
    order = facts.select("order_ref").first()
    version = orders_table.where(F.col("reference") == order.order_ref).orderBy(F.desc("updated_at")).limit(1)
    void = version.withColumns({"status": F.lit(5), "updated_at": F.expr("updated_at + interval 2 hours")})
    older = version.withColumn("updated_at", F.expr("updated_at + interval 1 hour"))
    for batch in (void, older):
        typed.merge_into_fact_store(spark, store, batch, branches)
        assert spark.read.parquet(store).where(F.col("order_ref") == order.order_ref).isEmpty()


def test_streams_keep_every_row_when_files_land_out_of_order(spark, small_dir, tmp_path):
    """Four files of each table land in the order 0, 3, 1, 2, with a restart after each."""
    results, whole = {}, {"late": orders.stream_late_order_alerts, "first": orders.stream_order_dedupe,
                          "pages": pages.stream_page_extraction}
    names = {"pos_orders": "updated_at", "order_pages": "fetched_at"}
    for name in ("branches", "fetch_runs"):
        read_table(spark, small_dir, name).write.parquet(str(tmp_path / f"{name}.parquet"))
    for part in (0, 3, 1, 2):
        for name, at in names.items():
            table = read_table(spark, small_dir, name)
            quarter = F.ntile(4).over(typed_window(at))
            table.withColumn("q", quarter).where(F.col("q") == part + 1).drop("q").coalesce(1).write.mode("append").parquet(
                str(tmp_path / f"{name}.parquet"))
        results = {key: run(spark, str(tmp_path), str(tmp_path / f"out-{key}")) for key, run in whole.items()}
    for key, run in whole.items():
        assert normalise(results[key].collect()) == normalise(run(spark, small_dir).collect()), key


def typed_window(at: str):
    from pyspark.sql import Window

    return Window.orderBy(at)
