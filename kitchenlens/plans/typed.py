"""Jobs over the typed point-of-sale order table and the branch master.

Each public function takes the session and the folder holding the tables and
returns a lazy DataFrame. ``run_typed_facts`` and ``merge_order_updates`` also
write: the order-fact store partitioned by business date, and its incremental
upsert.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kitchenlens.functions.timeparse import DEFAULT_ZONE, kitchen_fields, utc_from_fields
from kitchenlens.operators import analytics, delay_causes, outages, versions
from kitchenlens.operators.extract import FACT_COLUMNS
from kitchenlens.operators.summary import DEFAULT_THRESHOLD, V2_COLUMNS, summary_v2
from kitchenlens.operators.typed_facts import (
    branch_lookup,
    classify_current,
    order_outcomes,
    table_order_rejects,
)
from kitchenlens.operators.typed_facts import table_order_facts as build_facts
from kitchenlens.plans.sinks import write_dates
from kitchenlens.session import by_date_for_writing, cut_lineage, new_output_dir
from kitchenlens.sources.tables import read_table
from kitchenlens.streaming.common import read_store

DEFAULT_DAY = dt.date(2025, 10, 15)
DEFAULT_MERGE_CUTOFF = dt.datetime(2025, 10, 15, 0, 0, 0)

FACT_STORE = "order_facts"
# Beside the store: references that a later version removed, with the time of that version.
REMOVED = "_removed"
FACT_REJECTS = "order_fact_rejects"


def _orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "pos_orders")


def _branches(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "branches")


def facts(spark: SparkSession, data_dir: str, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Order facts of the typed table (current reportable version per reference)."""
    return build_facts(_orders(spark, data_dir), _branches(spark, data_dir), zone)


def table_order_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """One fact per reference: current status-4 version, branch attached, local kitchen times, minutes."""
    return facts(spark, data_dir)


def run_typed_facts(spark: SparkSession, data_dir: str, out_dir: str, zone: str = DEFAULT_ZONE) -> None:
    """Write the typed order facts partitioned by business date, and the orders set aside."""
    orders, branches = _orders(spark, data_dir), _branches(spark, data_dir)
    (by_date_for_writing(build_facts(orders, branches, zone, with_updated_at=True), "order_ref")
     .write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("business_date")
     .parquet(os.path.join(out_dir, FACT_STORE)))
    (by_date_for_writing(table_order_rejects(orders, branches, zone), "order_ref").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("business_date")
     .parquet(os.path.join(out_dir, FACT_REJECTS)))


def typed_report(spark: SparkSession, data_dir: str, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """The v2 summary of every business date of the typed facts, with ``business_date``."""
    return summary_v2(facts(spark, data_dir), ["business_date"], threshold).select(
        "business_date", *V2_COLUMNS
    )


def typed_branch_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per business date and branch, the daily kitchen summary from the typed table."""
    return typed_report(spark, data_dir)


RESTATED_FIGURES = ["total_orders", "delayed_orders", "pct_delayed_orders", "average_duration_orders"]


def restated_branch_reports(spark: SparkSession, data_dir: str, threshold: float = DEFAULT_THRESHOLD,
                            zone: str = DEFAULT_ZONE) -> DataFrame:
    """Branch figures that changed since their date was reported: as published and as they stand now.

    Both sides come from one pass over the versions: each is classified once and counted on the side or
    sides that it belongs to.
    """
    used = versions.published_and_current(_orders(spark, data_dir)).where(F.col("status") == versions.REPORTABLE_STATUS)
    judged = order_outcomes(used, branch_lookup(_branches(spark, data_dir)), zone, ["side"]).where(F.col("reject_reason").isNull())
    sides = summary_v2(judged, ["side", "business_date"], threshold)
    figures = F.struct(*RESTATED_FIGURES)
    both = sides.groupBy("business_date", "branch_code", "branch_name").agg(
        *[F.max(F.when(F.col("side") == side, figures)).alias(side) for side in (versions.PUBLISHED, versions.CURRENT)])
    return both.where(~F.col(versions.PUBLISHED).eqNullSafe(F.col(versions.CURRENT))).select(
        "business_date", "branch_code", "branch_name",
        *[F.col(f"{side}.{c}").alias(f"{side}_{c}") for c in RESTATED_FIGURES for side in (versions.PUBLISHED, versions.CURRENT)])


def kitchen_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stretches of three or more orders in a row that a branch's kitchen didn't time."""
    judged = classify_current(_orders(spark, data_dir), _branches(spark, data_dir), keep=["created_at"])
    return outages.kitchen_outages(judged.where(F.col("reject_reason").isNull()))


def orders_after_reference(spark: SparkSession, data_dir: str, day: dt.date = DEFAULT_DAY,
                           cursor: int = 0) -> DataFrame:
    """Incremental pull: facts of one business date with a reference above the cursor.

    A first pass finds the references with any version of that date; the condition on the
    cursor and the date reaches the Parquet scan. Only versions of these references are then collapsed.
    """
    orders = _orders(spark, data_dir).where(F.col("reference") > cursor)
    of_day = orders.where(F.col("business_date") == F.lit(day)).select("reference").distinct()
    orders = orders.join(of_day, "reference", "left_semi")
    return build_facts(orders, _branches(spark, data_dir)).where(F.col("business_date") == F.lit(day))


def latest_order_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current version of every order with its number of versions and first sighting."""
    return versions.latest_order_versions(_orders(spark, data_dir))


def kitchen_time_parsing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct kitchen time text with its count, outcome and UTC and local readings.

    Local time is three hours ahead for all dates, also for misread ones before that was so.
    """
    orders = _orders(spark, data_dir)
    texts = orders.select(
        F.explode(F.array(F.col("meta.pos.kitchen_received_at"), F.col("meta.pos.kitchen_done_at"))).alias("text")
    ).where(F.col("text").isNotNull())
    counted = texts.groupBy("text").agg(F.count(F.lit(1)).alias("occurrences"))
    fields = counted.select("text", "occurrences", kitchen_fields(F.col("text")).alias("_f"))
    parsed = fields.select("text", "occurrences", utc_from_fields(F.col("_f")).alias("utc"))
    outcome = (
        F.when(F.col("text") == "", F.lit("missing"))
        .when(F.col("utc").isNotNull(), F.lit("ok"))
        .otherwise(F.lit("bad"))
    )
    return parsed.select("text", "occurrences", outcome.alias("outcome"), "utc",
                         (F.col("utc") + F.expr("INTERVAL 3 HOURS")).alias("local"))


def orphan_branch_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current status-4 orders whose branch key is null or unknown to the branch master."""
    current = versions.current_versions(
        _orders(spark, data_dir), ["reference", "branch_key", "business_date", "status", "updated_at"]
    ).where(F.col("status") == versions.REPORTABLE_STATUS)
    known = branch_lookup(_branches(spark, data_dir)).select("branch_key")
    return current.join(known, "branch_key", "left_anti").select(
        "reference", "branch_key", "business_date", "updated_at"
    )


def voided_after_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders first sent as reportable whose current version has another status."""
    return versions.voided_after_report(_orders(spark, data_dir))


def status_mix_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """How current orders of each business date split across status codes."""
    return versions.status_mix_daily(_orders(spark, data_dir))


def late_synced_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per business date, order versions that arrived after the daily fetch had run.

    The dates whose reports must be rerun are written as the table ``dates_to_rerun``.
    """
    late = cut_lineage(versions.late_synced_orders(_orders(spark, data_dir)))
    (late.where(F.col("late_versions") > 0).select("business_date").coalesce(1)
     .write.parquet(os.path.join(new_output_dir(spark, "late-sync"), "dates_to_rerun")))
    return late


def negative_duration_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders whose kitchen finished before it received the ticket."""
    return facts(spark, data_dir).where(F.col("period_minutes") < 0).select(
        "order_ref", "branch_id", "business_date", "kitchen_received", "kitchen_done", "period_minutes"
    )


def open_ticket_orders(spark: SparkSession, data_dir: str, minutes: float = 120.0) -> DataFrame:
    """Orders whose ticket stayed open over two hours."""
    return facts(spark, data_dir).where(F.col("period_minutes") > minutes).select(
        "order_ref", "branch_id", "business_date", "period_minutes"
    )


def kitchen_local_date_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per business date, timed orders whose local finish falls on another calendar day."""
    done_day = F.to_date("kitchen_done")
    return facts(spark, data_dir).where(F.col("period_minutes").isNotNull()).groupBy("business_date").agg(
        F.count(F.lit(1)).alias("valid"),
        F.count_if(done_day > F.col("business_date")).alias("done_after_date"),
        F.count_if(done_day < F.col("business_date")).alias("done_before_date"),
    )


def hourly_kitchen_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per branch and local hour: timed orders, late ones and mean minutes."""
    return analytics.hourly_kitchen_load(facts(spark, data_dir))


def duration_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per branch, the distribution of preparation minutes in five-minute bins."""
    return analytics.duration_histogram(facts(spark, data_dir))


def slowest_orders_top10(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each branch and business date, the ten slowest timed orders."""
    return analytics.slowest_orders(facts(spark, data_dir), 10)


def worst_branches_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per business date, the five branches with the highest delayed share (20+ timed orders)."""
    return analytics.worst_branches(typed_report(spark, data_dir), 5, 20)


def weekly_branch_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ISO week and branch, the kitchen summary over the week's orders."""
    return analytics.weekly_branch_rollup(facts(spark, data_dir))


def monthly_chain_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per calendar month, the chain-wide kitchen summary."""
    return analytics.monthly_chain_summary(facts(spark, data_dir))


def rolling_7day_branch_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per branch and day, the delayed share over the trailing seven calendar days."""
    return analytics.rolling_delay(typed_report(spark, data_dir), 7)


def day_over_day_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per branch, how its delayed share and average minutes moved from the previous day."""
    return analytics.day_over_day(typed_report(spark, data_dir))


def price_band_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delayed share of timed orders by band of price before tax."""
    return analytics.price_band_delay(facts(spark, data_dir))


def kitchen_concurrency_peak(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per branch and business date, the largest number of tickets open at once and when."""
    return analytics.kitchen_concurrency_peak(facts(spark, data_dir))


def delay_by_kitchen_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per branch, how the delayed share grows with the tickets already open in the kitchen."""
    return delay_causes.delay_by_kitchen_load(facts(spark, data_dir))


def peak_adjusted_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month and branch, delayed orders against those the chain's rates predict for its hours."""
    return delay_causes.peak_adjusted_delays(facts(spark, data_dir))


def delay_change_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each branch added to each week's change in the chain's delayed share."""
    return delay_causes.delay_change_drivers(facts(spark, data_dir))


def approx_duration_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per branch, approximate median, 90th and 95th percentile of preparation minutes."""
    return analytics.duration_percentiles(facts(spark, data_dir))


def sampled_order_review(spark: SparkSession, data_dir: str, k: int = 20, seed: int = 42) -> DataFrame:
    """A seeded random sample of up to k timed orders per branch for manual review."""
    return analytics.sample_per_branch(facts(spark, data_dir), k, seed).select(*FACT_COLUMNS)


def prep_time_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Branch-days whose median minutes are far above the branch's usual days."""
    return analytics.prep_time_anomalies(facts(spark, data_dir))


def approx_distinct_orders_daily(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Per business date: exact rows and a HyperLogLog estimate of distinct orders."""
    m = _orders(spark, data_dir).groupBy("business_date").agg(
        F.count(F.lit(1)).alias("rows"), F.approx_count_distinct("reference", rsd).alias("_est")
    )
    return m.select("business_date", "rows", F.least("_est", "rows").cast("long").alias("distinct_orders"))


def approx_busiest_branches(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k branch keys with the most order rows.

    The count is a hash aggregation whose state is one counter per branch key in each
    task, combined before the shuffle; the key space is the branch master, so the
    memory stays small and the counts are exact (zero error, inside any error bound).
    """
    from pyspark.sql import Window

    counts = _orders(spark, data_dir).where(F.col("branch_key").isNotNull()).groupBy("branch_key").agg(
        F.count(F.lit(1)).alias("approx_rows")
    )
    w = Window.orderBy(F.desc("approx_rows"), "branch_key")
    return counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k).select(
        F.col("rank").cast("int").alias("rank"), "branch_key", "approx_rows"
    )


# ---------------------------------------------------------------------------
# Incremental upsert of the order-fact store


def merge_into_fact_store(spark: SparkSession, store_dir: str, batch: DataFrame, branches: DataFrame,
                          zone: str = DEFAULT_ZONE) -> list[dt.date]:
    """Upsert a batch of order versions into the fact store at ``store_dir``.

    Per reference the version with the greatest updated_at seen so far wins. A winning
    version that is not reportable (another status, unknown branch, unreadable kitchen
    text) removes the reference from the store, and its time is kept beside the store so that an
    older version can't bring the order back. Only business dates that gain, lose or
    change a row are rewritten; the new content of those dates is checkpointed before
    the write because it is computed from the files being replaced. Returns the
    rewritten dates.
    """
    store = spark.read.parquet(store_dir)
    known = store.select(F.col("order_ref").alias("reference"), F.col("updated_at").alias("_old_at"))
    if (removed := read_store(spark, store_dir + REMOVED)) is not None:
        known = known.union(removed.select("order_ref", "updated_at")).groupBy("reference").agg(
            F.max("_old_at").alias("_old_at"))
    winners = versions.current_versions(batch).join(known, "reference", "left").where(
        F.col("_old_at").isNull() | (F.col("updated_at") > F.col("_old_at"))).drop("_old_at")
    # Judged once and kept, since four steps below read them.
    stays = F.col("reject_reason").isNull() & F.col("status").eqNullSafe(versions.REPORTABLE_STATUS)
    judged = cut_lineage(order_outcomes(winners, branch_lookup(branches), zone, ["status"])
                         .select(*FACT_COLUMNS, "updated_at", stays.alias("_stays")))
    new_rows = judged.where("_stays").drop("_stays")
    replaced_dates = store.join(judged, "order_ref", "left_semi").select("business_date")
    touched = replaced_dates.unionByName(new_rows.select("business_date")).distinct()
    dates = [r[0] for r in touched.collect()]
    if dates:
        kept = store.where(F.col("business_date").isin(dates)).join(judged, "order_ref", "left_anti")
        rewritten = cut_lineage(kept.unionByName(new_rows.select(*store.columns)))
        write_dates(rewritten, store_dir, dates, ["order_ref"], range_sorted=True)
    # Last: a merge that fails before can run again.
    judged.where("not _stays").select("order_ref", "updated_at").write.mode("append").parquet(store_dir + REMOVED)
    return dates


def merge_order_updates(spark: SparkSession, data_dir: str,
                        cutoff: dt.datetime = DEFAULT_MERGE_CUTOFF, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Build the store from versions before ``cutoff``, merge the later versions twice,
    and return the store: one row per reference with the winning updated_at."""
    orders, branches = _orders(spark, data_dir), _branches(spark, data_dir)
    store_dir = os.path.join(new_output_dir(spark, "fact-store"), FACT_STORE)
    initial = build_facts(orders.where(F.col("updated_at") < F.lit(cutoff)), branches, zone,
                          with_updated_at=True)
    (by_date_for_writing(initial, "order_ref").write.mode("overwrite").partitionBy("business_date")
     .parquet(store_dir))
    before = versions.current_versions(orders.where(F.col("updated_at") < F.lit(cutoff)), ["reference", "updated_at"])
    (before.withColumnRenamed("reference", "order_ref").join(spark.read.parquet(store_dir), "order_ref", "left_anti")
     .write.parquet(store_dir + REMOVED))
    batch = orders.where(F.col("updated_at") >= F.lit(cutoff))
    merge_into_fact_store(spark, store_dir, batch, branches, zone)
    merge_into_fact_store(spark, store_dir, batch, branches, zone)
    return spark.read.parquet(store_dir).select(*FACT_COLUMNS, "updated_at")


def reconcile_till_with_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per business date and branch code: orders in the till's facts against the API pages.

    The two feeds number orders differently, so they are compared as counts: the
    till's current reportable orders and the accepted orders of the used API pages
    (an order listed on two pages counted once), with their difference. One row per
    date and code seen in either feed.
    """
    from kitchenlens.operators.page_orders import accepted_orders
    from kitchenlens.operators.page_orders import order_outcomes as page_outcomes

    till = facts(spark, data_dir).where(F.col("branch_id").isNotNull()).groupBy(
        "business_date", F.col("branch_id").alias("branch_code")
    ).agg(F.count(F.lit(1)).alias("till_orders"))
    runs, pages = read_table(spark, data_dir, "fetch_runs"), read_table(spark, data_dir, "order_pages")
    listed = (
        accepted_orders(page_outcomes(runs, pages))
        .where(F.col("branch_id").isNotNull() & F.col("order_ref").isNotNull())
        .select(F.col("run_date").alias("business_date"), F.col("branch_id").alias("branch_code"), "order_ref")
        .distinct()
        .groupBy("business_date", "branch_code").agg(F.count(F.lit(1)).alias("page_orders"))
    )
    both = till.join(listed, ["business_date", "branch_code"], "full")
    t = F.coalesce("till_orders", F.lit(0)).cast("long")
    p = F.coalesce("page_orders", F.lit(0)).cast("long")
    return both.select("business_date", "branch_code", t.alias("till_orders"), p.alias("page_orders"),
                       (t - p).alias("difference"))
