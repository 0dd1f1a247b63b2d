"""The tills' own log of orders against the orders that the API reports.

A till logs an order under an ``entry_id`` and may send it again. The API lists the order on a page,
sometimes on two. Each side is first reduced to one row for each account and order number by an
aggregation, so neither repeats nor a busy account weigh on the join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kitchenlens.functions.rounding import hundredths, mean_of_hundredths, round_ratio_half_even
from kitchenlens.functions.timeparse import DEFAULT_ZONE, epoch_micros, utc_to_local
from kitchenlens.operators.runs import audit_fetched_pages, latest_runs
from kitchenlens.operators.summary import DEFAULT_THRESHOLD
from kitchenlens.sources.pages import PAGE_OK

KEYS = ["account_id", "order_ref"]
MINUTE = 60_000_000  # microseconds


def _one_entry(entries: DataFrame, pick, *order: str) -> DataFrame:
    """Per account and order number, the entry that ``pick`` (F.min or F.max) finds first or last by ``order``."""
    columns = [c for c in ("business_date", "till", "branch_code", "subtotal_price", "created_at", "entry_id") if c not in order]
    known = entries.where(F.col("reference").isNotNull())
    return known.groupBy("account_id", F.col("reference").alias("order_ref")).agg(
        pick(F.struct(*order, *columns)).alias("e")).select(*KEYS, "e.*")


def last_entries(entries: DataFrame) -> DataFrame:
    """The entry with the greatest entry_id of every account and order number."""
    return _one_entry(entries, F.max, "entry_id")


def first_entries(entries: DataFrame) -> DataFrame:
    """The entry created first of every account and order number, of equal ones that with the smaller entry_id."""
    return _one_entry(entries, F.min, "created_at", "entry_id")


def _first_listed(orders: DataFrame, *columns: str) -> DataFrame:
    """Of each account's order number, the row listed first by date of the run, page and place."""
    return orders.where(F.col("order_ref").isNotNull()).groupBy(*KEYS).agg(
        F.min(F.struct("run_date", "page", "pos", *columns)).alias("o")).select(*KEYS, "o.run_date", *[f"o.{c}" for c in columns])


def match_till_orders(entries: DataFrame, accepted: DataFrame) -> DataFrame:
    """Orders that only one side knows, or whose prices differ. A null price equals only a null price."""
    till = last_entries(entries).select(*KEYS, "business_date", F.col("subtotal_price").alias("till_price"), F.lit(True).alias("at_till"))
    listed = _first_listed(accepted, "exc_vat_price").withColumnRenamed("exc_vat_price", "reported_price").withColumn("listed", F.lit(True))
    issue = (F.when(F.col("listed").isNull(), "not_reported").when(F.col("at_till").isNull(), "not_at_till")
             .when(~F.col("till_price").eqNullSafe(F.col("reported_price")), "price_differs"))
    return till.join(listed, KEYS, "full").withColumn("issue", issue).where(F.col("issue").isNotNull()).select(
        *KEYS, F.when(F.col("at_till"), F.col("business_date")).otherwise(F.col("run_date")).alias("business_date"),
        "issue", "till_price", "reported_price")


def ticket_gap_orders(entries: DataFrame, accepted: DataFrame, minutes: float = 15.0, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Orders whose kitchen got the ticket more than ``minutes`` after the till created the order."""
    received = accepted.where(F.col("order_ref").isNotNull() & F.col("kitchen_received").isNotNull()).groupBy(*KEYS).agg(
        F.min("kitchen_received").alias("kitchen_received"))
    created = first_entries(entries).withColumn("created_local", utc_to_local("created_at", zone))
    gap = epoch_micros("kitchen_received") - epoch_micros("created_local")
    return created.join(received, KEYS).where(gap > minutes * MINUTE).select(
        *KEYS, "business_date", "till", "branch_code", "created_local", "kitchen_received", (gap / MINUTE).alias("gap_minutes"))


def customer_wait_report(entries: DataFrame, accepted: DataFrame, threshold: float = DEFAULT_THRESHOLD,
                         zone: str = DEFAULT_ZONE) -> DataFrame:
    """Per date and branch: waits from the till to the finished order, and late ones that kitchen times hide."""
    valid = _first_listed(accepted.where(F.col("period_minutes").isNotNull()),
                          "branch_id", "branch_name", "kitchen_done", "period_minutes")
    wait = epoch_micros("kitchen_done") - epoch_micros(utc_to_local("created_at", zone))
    matched = (first_entries(entries).join(valid, KEYS).where(F.col("branch_id").isNotNull() & F.col("branch_name").isNotNull())
               .withColumn("wait", _whole(wait * 100, MINUTE)))
    late = F.col("wait") > threshold * 100
    n = F.col("matched_orders")
    return matched.groupBy(F.col("run_date").alias("business_date"), F.col("branch_id").alias("branch_code"), "branch_name").agg(
        F.count(F.lit(1)).alias("matched_orders"), F.count_if(late).alias("late_orders"),
        F.count_if(late & (F.col("period_minutes") <= threshold)).alias("hidden_late_orders"),
        F.sum("wait").alias("_wait"), F.sum(hundredths(F.col("period_minutes"))).alias("_kitchen"),
    ).select("business_date", "branch_code", "branch_name", n, "late_orders", "hidden_late_orders",
             mean_of_hundredths(F.col("_wait"), n).alias("average_wait"), mean_of_hundredths(F.col("_kitchen"), n).alias("average_kitchen"))


def _whole(part: Column, unit: int) -> Column:
    """``part`` in whole units, halves to even."""
    return round_ratio_half_even(part, F.lit(unit))


def explain_missing_orders(entries: DataFrame, outcomes: DataFrame, runs: DataFrame, pages: DataFrame) -> DataFrame:
    """Every till order that the daily branch reports leave out, with the first reason that applies."""
    accepted = F.col("reject_reason").isNull()
    unnamed = F.col("branch_id").isNull() | F.col("branch_name").isNull()
    reportable = outcomes.where(F.col("period_minutes").isNotNull()).select("run_date").distinct().withColumn("reported", F.lit(True))
    reference = F.when(accepted, F.col("order_ref")).otherwise(F.get_json_object("raw", "$.reference").try_cast("bigint"))
    elements = outcomes.where(F.col("pos").isNotNull()).withColumn("order_ref", reference).where(F.col("order_ref").isNotNull())
    listed = elements.join(F.broadcast(reportable), "run_date", "left").groupBy(*KEYS).agg(
        F.bool_or(accepted & ~unnamed & F.col("reported").isNotNull()).alias("counted"),
        F.bool_or(accepted & unnamed).alias("no_branch"), F.bool_or(accepted).alias("accepted"),
        F.min(F.struct("run_date", "page", "pos", "reject_reason")).alias("first"))
    used = latest_runs(runs, pages).select("run_id", "account_id", "business_date")
    gaps = audit_fetched_pages(runs.join(used, "run_id", "left_semi"), pages).groupBy("run_id").agg(
        F.bool_or(F.col("page_status") != PAGE_OK).alias("incomplete"))
    fetched = used.join(gaps, "run_id", "left").select("account_id", "business_date", F.coalesce("incomplete", F.lit(False)).alias("incomplete"))
    missing = (last_entries(entries).join(listed, KEYS, "left").where(~F.coalesce("counted", F.lit(False)))
               .join(fetched, ["account_id", "business_date"], "left"))
    reason = (F.when(F.col("no_branch"), "no_branch").when(F.col("accepted"), "no_report").when(F.col("first").isNotNull(), "rejected")
              .when(F.col("incomplete").isNull(), "not_fetched").when(F.col("incomplete"), "incomplete_fetch").otherwise("not_listed"))
    return missing.withColumn("reason", reason).select(
        *KEYS, "business_date", "branch_code", F.col("subtotal_price").alias("till_price"), "reason",
        F.when(F.col("reason") == "rejected", F.col("first.reject_reason")).alias("reject_reason"))
