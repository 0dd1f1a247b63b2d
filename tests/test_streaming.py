"""Streams reach the same final result as the batch jobs, and restarts neither lose nor repeat rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from kitchenlens.operators import versions
from kitchenlens.operators.extract import FACT_COLUMNS
from kitchenlens.operators.typed_facts import branch_lookup, order_outcomes
from kitchenlens.plans import fetching, page_feed
from kitchenlens.sources.tables import read_table
from kitchenlens.streaming import orders as so
from kitchenlens.streaming import pages as sp
from tests.compare import normalise


def _same(a, b):
    assert normalise(a.collect()) == normalise(b.select(*a.columns).collect())


def test_branch_report_stream_equals_backfill(spark, small_dir):
    _same(sp.stream_branch_report(spark, small_dir), page_feed.backfill_branch_reports(spark, small_dir))


def test_extraction_stream_restarts_without_loss_or_repeats(spark, small_dir, out_dir):
    first = sp.stream_page_extraction(spark, small_dir, out_dir)
    n = first.count()
    again = sp.stream_page_extraction(spark, small_dir, out_dir)
    assert again.count() == n
    used = fetching.latest_runs(spark, small_dir).select("run_id")
    _same(again.join(used, "run_id", "left_semi").select(*FACT_COLUMNS),
          page_feed.extract_page_orders(spark, small_dir))


def test_page_that_succeeds_after_a_failure_counts(spark, small_dir, out_dir):
    pages = read_table(spark, small_dir, "order_pages")
    run_id = sp.stream_page_extraction(spark, small_dir).first().run_id
    good = pages.where((F.col("run_id") == run_id) & (F.col("http_status") == 200)).dropDuplicates(["run_id", "page"])
    failed = good.withColumns({"http_status": F.lit(429).cast("int"), "body": F.lit(None).cast("string"),
                               "fetched_at": F.col("fetched_at") - F.expr("INTERVAL 1 HOUR")}).select(good.columns)
    read_table(spark, small_dir, "fetch_runs").write.parquet(f"{out_dir}/in/fetch_runs.parquet")
    jobs = {"facts": sp.stream_page_extraction, "report": sp.stream_branch_report, "progress": sp.stream_fetch_progress}
    failed.write.parquet(f"{out_dir}/in/order_pages.parquet")
    sp.run_until_caught_up(sp.start_page_extraction(spark, f"{out_dir}/in", f"{out_dir}/facts"))
    sp.run_until_caught_up(sp.start_branch_report(spark, f"{out_dir}/in", f"{out_dir}/report"))
    assert jobs["progress"](spark, f"{out_dir}/in", f"{out_dir}/progress").first().pages_ok == 0
    good.write.mode("append").parquet(f"{out_dir}/in/order_pages.parquet")
    got = {name: job(spark, f"{out_dir}/in", f"{out_dir}/{name}") for name, job in jobs.items()}
    want = page_feed.extract_page_orders(spark, f"{out_dir}/in")
    assert want.count() > 0
    _same(got["facts"].select(*FACT_COLUMNS), want)
    _same(got["report"], page_feed.backfill_branch_reports(spark, f"{out_dir}/in"))
    progress = got["progress"].first()
    assert (progress.pages_landed, progress.pages_ok) == (good.count(), good.count())


def test_order_streams_equal_batch(spark, small_dir):
    o = read_table(spark, small_dir, "pos_orders")
    rest = [c for c in versions.POS_COLUMNS if c not in ("reference", "updated_at")]
    first = o.groupBy("reference").agg(F.min(F.struct("updated_at", *rest)).alias("v")).select(
        "reference", *[F.col(f"v.{c}").alias(c) for c in versions.POS_COLUMNS if c != "reference"])
    _same(so.stream_order_dedupe(spark, small_dir), first)
    cut = versions.sync_cutoff(F.col("business_date"))
    late = o.where(F.col("updated_at") > cut).dropDuplicates(["reference", "updated_at"]).select(
        "reference", "updated_at", "business_date", "status",
        versions.hours_after(F.col("updated_at"), cut).alias("late_hours"))
    _same(so.stream_late_order_alerts(spark, small_dir), late)
    judged = order_outcomes(o.where("status = 4"), branch_lookup(read_table(spark, small_dir, "branches")))
    q = judged.where("reject_reason is null and period_minutes > 15")
    alerts = q.groupBy("order_ref").agg(
        F.min(F.struct("updated_at", "branch_id", "business_date", "period_minutes")).alias("v")
    ).select(F.col("order_ref").alias("reference"), "v.branch_id", "v.business_date", "v.period_minutes",
             F.col("v.updated_at").alias("alerted_version_at"))
    _same(so.stream_delayed_order_alerts(spark, small_dir), alerts)


def test_a_reference_is_passed_on_again_only_for_an_older_version(spark, small_dir, out_dir):
    """Made-up later files: repeats and newer versions of every order, then an older one of a single order."""
    orders = read_table(spark, small_dir, "pos_orders")
    landed = f"{out_dir}/in/pos_orders.parquet"

    def passed_on():
        so.stream_order_dedupe(spark, f"{out_dir}/in", f"{out_dir}/out")
        return spark.read.parquet(f"{out_dir}/out/first_versions").count()

    orders.write.parquet(landed)
    references = orders.select("reference").distinct().count()
    assert passed_on() == references
    orders.unionByName(orders.withColumn("updated_at", F.expr("updated_at + INTERVAL 9 DAYS"))).write.mode("append").parquet(landed)
    assert passed_on() == references
    orders.limit(1).withColumn("updated_at", F.expr("updated_at - INTERVAL 999 DAYS")).write.mode("append").parquet(landed)
    assert passed_on() == references + 1


def test_rate_limit_monitor_counts_every_minute(spark, small_dir):
    a = read_table(spark, small_dir, "fetch_attempts")
    want = a.groupBy(F.window("requested_at", "1 minute").start.alias("window_start")).agg(
        F.count(F.lit(1)).alias("requests"), F.count_if(F.col("http_status") == 429).alias("rate_limited"),
        F.count_if(~F.col("http_status").isin(200, 429)).alias("errors"))
    _same(so.stream_rate_limit_monitor(spark, small_dir), want)
