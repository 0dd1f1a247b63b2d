"""Jobs over the orders inside landed API pages, across all business dates.

Every job here starts from the same plan: parse the status-200 pages where they
are scanned, classify each order element, drop exact page copies and keep the run
each account used for each date. Reports are dated by the run's business date
(``run_date``), which is the day the fetch asked the API for.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from kitchenlens.functions.timeparse import DEFAULT_ZONE, previous_business_date, report_name
from kitchenlens.operators.extract import FACT_COLUMNS
from kitchenlens.operators.page_orders import (
    accepted_orders,
    all_order_outcomes,
    order_outcomes,
    quarantine,
    with_listing_position,
)
from kitchenlens.operators.runs import complete_page_sets, eligible_run_ids, latest_runs
from kitchenlens.operators.summary import DEFAULT_THRESHOLD, V2_COLUMNS, summary_v1, summary_v2
from kitchenlens.plans.daily import INVALID_TABLE, QUARANTINE_TABLE, SUMMARY_TABLE, VALID_TABLE
from kitchenlens.plans.sinks import CSV_OPTIONS, read_dataset, write_dates
from kitchenlens.session import by_date_for_writing, cut_lineage, new_output_dir
from kitchenlens.sources.tables import read_table

ORDER_FACTS_TABLE = "order_facts"


def _inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "fetch_runs"), read_table(spark, data_dir, "order_pages")


def _dated_summary(accepted: DataFrame, threshold: float) -> DataFrame:
    return summary_v2(accepted, ["run_date"], threshold).withColumnRenamed("run_date", "business_date")


def extract_page_orders(spark: SparkSession, data_dir: str, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Typed order facts of every accepted element of the used pages (repeats kept)."""
    return accepted_orders(order_outcomes(*_inputs(spark, data_dir), zone)).select(*FACT_COLUMNS)


def quarantine_page_rejects(spark: SparkSession, data_dir: str, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Rejected order elements and unparseable pages of used runs, with the reason."""
    return quarantine(*_inputs(spark, data_dir), zone).select("run_id", "page", "pos", "reject_reason", "raw")


def run_page_extraction(spark: SparkSession, data_dir: str, out_dir: str,
                        zone: str = DEFAULT_ZONE) -> dict[str, int]:
    """Write the order facts of used pages and their quarantine, partitioned by business date.

    Facts are partitioned by the order's own business date; the quarantine by the
    date its run fetched. Returns the OUTCOME_COUNTS of all dates, observed while the facts are written.
    """
    runs, pages = _inputs(spark, data_dir)
    counts = Observation()
    outcomes = order_outcomes(runs, pages, zone).observe(counts, *outcome_counts()).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        facts = accepted_orders(outcomes).select("run_id", "page", "pos", *FACT_COLUMNS)
        (by_date_for_writing(facts, "run_id", "page", "pos").write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("business_date")
         .parquet(os.path.join(out_dir, ORDER_FACTS_TABLE)))
        rejects = quarantine(runs, pages, zone, outcomes).withColumnRenamed("run_date", "business_date")
        (by_date_for_writing(rejects.select("business_date", "run_id", "page", "pos", "reject_reason", "raw"),
                             "run_id", "page")
         .write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("business_date")
         .parquet(os.path.join(out_dir, QUARANTINE_TABLE)))
    finally:
        outcomes.unpersist()
    return counts.get


def page_reject_summary(spark: SparkSession, data_dir: str, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Quarantined elements and pages per business date and reason, with their share of elements."""
    runs, pages = _inputs(spark, data_dir)
    counts = order_outcomes(runs, pages, zone).groupBy("run_date", "reject_reason").agg(
        F.count(F.lit(1)).alias("rejects"), F.count("pos").alias("_of_elements")
    )
    elements = F.sum("_of_elements").over(Window.partitionBy("run_date"))
    share = F.when(F.col("_elements") > 0, F.col("rejects") / F.col("_elements"))
    return counts.withColumn("_elements", elements).where(F.col("reject_reason").isNotNull()).select(
        F.col("run_date").alias("business_date"), "reject_reason", "rejects", share.alias("share_of_elements")
    )


def report_run_counts(spark: SparkSession, data_dir: str, threshold: float = DEFAULT_THRESHOLD,
                      zone: str = DEFAULT_ZONE) -> DataFrame:
    """The run log of the daily report: elements received, rejected, accepted, valid, invalid, delayed.

    One aggregation over the outcomes, in which an unparseable page is a row without ``pos``.
    """
    runs, pages = _inputs(spark, data_dir)
    counts = order_outcomes(runs, pages, zone).groupBy("run_date").agg(*outcome_counts(threshold))
    dates = latest_runs(runs, pages).select(F.col("business_date").alias("run_date")).distinct()
    return dates.join(counts, "run_date", "left").select(
        F.col("run_date").alias("business_date"),
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in OUTCOME_COUNTS],
    )


OUTCOME_COUNTS = ["elements", "rejected", "accepted", "valid", "invalid", "delayed", "unparseable_pages"]


def outcome_counts(threshold: float = DEFAULT_THRESHOLD) -> list[Column]:
    """The OUTCOME_COUNTS of outcome rows, as aggregates."""
    ok, pm, element = F.col("reject_reason").isNull(), F.col("period_minutes"), F.col("pos").isNotNull()
    conditions = [element, element & ~ok, ok, ok & pm.isNotNull(), ok & pm.isNull(), ok & (pm > threshold), ~element]
    return [F.count_if(c).alias(name) for name, c in zip(OUTCOME_COUNTS, conditions, strict=True)]


def reportable_days(spark: SparkSession, data_dir: str, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Per business date of any run: whether it has accepted orders and whether a report would be made."""
    runs, pages = _inputs(spark, data_dir)
    accepted = accepted_orders(order_outcomes(runs, pages, zone))
    flags = accepted.groupBy("run_date").agg(
        F.lit(True).alias("has_orders"),
        (F.count("period_minutes") > 0).alias("reportable"),
    )
    dates = runs.select(F.col("business_date").alias("run_date")).distinct()
    return dates.join(flags, "run_date", "left").select(
        F.col("run_date").alias("business_date"),
        F.coalesce("has_orders", F.lit(False)).alias("has_orders"),
        F.coalesce("reportable", F.lit(False)).alias("reportable"),
    )


def report_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each run date: the business date it reports and the report's name."""
    as_of = read_table(spark, data_dir, "fetch_runs").select("as_of").distinct()
    day = previous_business_date(F.col("as_of"))
    return as_of.select("as_of", day.alias("business_date"), report_name(day).alias("report_name"))


def repeated_page_orders(spark: SparkSession, data_dir: str, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Orders the API listed more than once within a day's used pages, with how often and on how many pages."""
    accepted = accepted_orders(order_outcomes(*_inputs(spark, data_dir), zone)).where(
        F.col("order_ref").isNotNull()
    )
    per_page = accepted.groupBy("run_date", "order_ref", "account_id", "page").agg(
        F.count(F.lit(1)).alias("_n")
    )
    per_order = per_page.groupBy("run_date", "order_ref").agg(
        F.sum("_n").alias("appearances"), F.count(F.lit(1)).alias("pages")
    )
    return per_order.where(F.col("appearances") > 1).select(
        F.col("run_date").alias("business_date"), "order_ref", "appearances", "pages"
    )


def branch_code_name_conflicts(spark: SparkSession, data_dir: str, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Branch codes seen under more than one exact name, in orders or in the branch master."""
    accepted = accepted_orders(order_outcomes(*_inputs(spark, data_dir), zone))
    from_orders = (
        accepted.where(F.col("branch_id").isNotNull() & F.col("branch_name").isNotNull())
        .groupBy("branch_id", "branch_name").agg(F.count(F.lit(1)).alias("orders"))
    )
    from_master = (
        read_table(spark, data_dir, "branches")
        .where(F.col("reference").isNotNull() & F.col("name_localized").isNotNull())
        .select(F.col("reference").alias("branch_id"), F.col("name_localized").alias("branch_name"),
                F.lit(0).cast("long").alias("orders"))
    )
    pairs = from_orders.unionByName(from_master).groupBy("branch_id", "branch_name").agg(
        F.sum("orders").alias("orders")
    )
    per_code = pairs.groupBy("branch_id").agg(
        F.count(F.lit(1)).alias("name_count"),
        F.array_sort(F.collect_list("branch_name")).alias("names"),
        F.sum("orders").cast("long").alias("orders"),
    )
    return per_code.where(F.col("name_count") >= 2).select(
        F.col("branch_id").alias("branch_code"), "name_count", "names", "orders"
    )


def unreported_branch_orders(spark: SparkSession, data_dir: str, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Accepted orders left out of the branch summary because their code or name is null."""
    accepted = accepted_orders(order_outcomes(*_inputs(spark, data_dir), zone))
    unnamed = accepted.where(F.col("branch_id").isNull() | F.col("branch_name").isNull())
    return unnamed.groupBy("run_date").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count("period_minutes").alias("valid"),
        F.count_if(F.col("branch_id").isNull()).alias("null_code"),
    ).withColumnRenamed("run_date", "business_date")


def branch_name_history(spark: SparkSession, data_dir: str, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Every name each branch code was reported under, with the dates it was seen."""
    accepted = accepted_orders(order_outcomes(*_inputs(spark, data_dir), zone)).where(
        F.col("branch_id").isNotNull() & F.col("branch_name").isNotNull()
    )
    per_day = accepted.groupBy("branch_id", "branch_name", "run_date").agg(F.count(F.lit(1)).alias("_n"))
    return per_day.groupBy("branch_id", "branch_name").agg(
        F.min("run_date").alias("first_date"),
        F.max("run_date").alias("last_date"),
        F.count(F.lit(1)).alias("days"),
        F.sum("_n").alias("orders"),
    ).withColumnRenamed("branch_id", "branch_code")


def rerun_changes(spark: SparkSession, data_dir: str, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Per account, day and branch: accepted orders in the previous versus the newest usable run."""
    runs, pages = _inputs(spark, data_dir)
    eligible = runs.join(eligible_run_ids(pages), "run_id", "left_semi")
    newest_first = Window.partitionBy("account_id", "business_date").orderBy(
        F.desc("started_at"), F.desc("run_id")
    )
    ranked = eligible.select("run_id", "account_id", "business_date",
                             F.row_number().over(newest_first).alias("_rank"))
    pair = ranked.where(F.col("_rank") <= 2)
    pair = pair.withColumn(
        "_runs", F.count(F.lit(1)).over(Window.partitionBy("account_id", "business_date"))
    ).where(F.col("_runs") == 2).select("run_id", "account_id", "business_date", "_rank")
    accepted = accepted_orders(all_order_outcomes(pages, zone, pair.select("run_id"))).where(
        F.col("branch_id").isNotNull() & F.col("branch_name").isNotNull()
    )
    per_run = accepted.groupBy("run_id", "branch_id", "branch_name").agg(F.count(F.lit(1)).alias("_n"))
    joined = per_run.join(pair, "run_id")
    compared = joined.groupBy("account_id", "business_date", "branch_id", "branch_name").agg(
        F.sum(F.when(F.col("_rank") == 2, F.col("_n")).otherwise(0)).cast("long").alias("orders_before"),
        F.sum(F.when(F.col("_rank") == 1, F.col("_n")).otherwise(0)).cast("long").alias("orders_after"),
    )
    return compared.where(F.col("orders_before") != F.col("orders_after")).select(
        "account_id", "business_date", F.col("branch_id").alias("branch_code"), "branch_name",
        "orders_before", "orders_after",
    )


def branch_reports_all_dates(runs: DataFrame, pages: DataFrame, threshold: float = DEFAULT_THRESHOLD,
                             zone: str = DEFAULT_ZONE) -> DataFrame:
    """The daily v2 summary of every business date of a used run, with ``business_date``."""
    accepted = accepted_orders(order_outcomes(runs, pages, zone))
    return _dated_summary(accepted, threshold).select("business_date", *V2_COLUMNS)


def run_backfill(spark: SparkSession, runs: DataFrame, pages: DataFrame, out_dir: str,
                 fmt: str = "parquet", threshold: float = DEFAULT_THRESHOLD,
                 zone: str = DEFAULT_ZONE) -> list[dt.date]:
    """Write the summary and both order listings for every business date of a used run.

    Each date in scope is replaced as a whole: dates that now have no rows for a table
    are cleared, so nothing from an earlier run survives. Other dates are untouched.
    Returns the dates written.
    """
    outcomes = order_outcomes(runs, pages, zone).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        dates = [r[0] for r in latest_runs(runs, pages).select("business_date").distinct().collect()]
        accepted = accepted_orders(outcomes)
        # Kept before writing, which reads its rows several times.
        summary = cut_lineage(_dated_summary(accepted, threshold).select("business_date", *V2_COLUMNS))
        write_dates(summary, os.path.join(out_dir, SUMMARY_TABLE), dates,
                    ["branch_code", "branch_name"], fmt)
        timed = F.col("period_minutes").isNotNull()
        # A date without a valid order has no report, so its invalid orders aren't listed either.
        reported = accepted.where(timed).select("run_date").distinct()
        accepted = accepted.join(F.broadcast(reported), "run_date", "left_semi")
        for table, cond in ((VALID_TABLE, timed), (INVALID_TABLE, ~timed)):
            detail = with_listing_position(
                accepted.where(cond), ["run_date"]
            ).select(
                F.col("run_date").alias("business_date"), "position",
                *[F.col(c).alias("order_business_date" if c == "business_date" else c)
                  for c in FACT_COLUMNS],
            )
            write_dates(cut_lineage(detail), os.path.join(out_dir, table), dates, ["position"], fmt, True)
        rejects = quarantine(runs, pages, zone, outcomes).withColumnRenamed("run_date", "business_date")
        write_dates(rejects.select("business_date", "run_id", "page", "pos", "reject_reason", "raw"),
                    os.path.join(out_dir, QUARANTINE_TABLE), dates, ["run_id", "page", "pos"], fmt, True)
    finally:
        outcomes.unpersist()
    return dates


INCOMPLETE_TABLE = "incomplete_days"


def run_completed_days(runs: DataFrame, pages: DataFrame, out_dir: str, threshold: float = DEFAULT_THRESHOLD,
                       zone: str = DEFAULT_ZONE) -> DataFrame:
    """Report the dates whose pages are all there when the runs of each account are put together.

    Writes their branch summary, replacing these dates alone, and the table ``incomplete_days``: accounts
    and dates that still lack pages, with the pages. Returns the page sets.
    """
    sets = cut_lineage(complete_page_sets(runs, pages))
    missing = sets.where(~F.col("complete")).groupBy("account_id", "business_date").agg(
        F.sort_array(F.collect_list(F.when(F.col("source_run_id").isNull(), F.col("page")))).alias("missing_pages"))
    missing.coalesce(1).write.mode("overwrite").parquet(os.path.join(out_dir, INCOMPLETE_TABLE))
    ready = sets.groupBy("business_date").agg(F.every("complete").alias("ready")).where("ready").select("business_date")
    used = sets.join(ready, "business_date", "left_semi").select(F.col("source_run_id").alias("run_id"), "page")
    summary = cut_lineage(_dated_summary(accepted_orders(all_order_outcomes(pages, zone, used)), threshold))
    write_dates(summary.select("business_date", *V2_COLUMNS), os.path.join(out_dir, SUMMARY_TABLE),
                [row.business_date for row in ready.collect()], ["branch_code", "branch_name"])
    return sets


def complete_interrupted_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which run each page of every account and date comes from when interrupted fetches are put together."""
    return run_completed_days(*_inputs(spark, data_dir), new_output_dir(spark, "completed-days"))


SHIFTS = {"night": 0, "morning": 6, "afternoon": 12, "evening": 18}  # each begins at this local hour


def branch_shift_report(spark: SparkSession, data_dir: str, threshold: float = DEFAULT_THRESHOLD,
                        zone: str = DEFAULT_ZONE) -> DataFrame:
    """The daily branch report split by the local shift in which orders were created."""
    accepted = accepted_orders(order_outcomes(*_inputs(spark, data_dir), zone, with_created_at=True))
    hour, shift = F.hour("created_at"), F.lit(None)
    for name, start in SHIFTS.items():
        shift = F.when(hour >= start, F.lit(name)).otherwise(shift)
    reported = accepted.withColumn("shift", F.coalesce(shift, F.lit("unknown")))
    return summary_v2(reported, ["run_date"], threshold, ["shift"]).select(
        F.col("run_date").alias("business_date"), "branch_code", "branch_name", "shift",
        *[c for c in V2_COLUMNS if c not in ("branch_code", "branch_name")])


SUMMARY_SCHEMA = (
    "branch_code string, branch_name string, total_orders bigint, invalid_orders bigint, "
    "valid_orders bigint, delayed_orders bigint, `% of delayed orders` double, "
    "average_duration_orders double, business_date date"
)


def read_summary(spark: SparkSession, out_dir: str, fmt: str = "parquet") -> DataFrame:
    """The written per-date summary; CSV files are read with the summary's declared schema."""
    path = os.path.join(out_dir, SUMMARY_TABLE)
    if fmt == "csv":
        raw = spark.read.schema(SUMMARY_SCHEMA).options(**CSV_OPTIONS).csv(path)
        df = raw.withColumnRenamed("% of delayed orders", "pct_delayed_orders")
    else:
        df = read_dataset(spark, path, fmt)
    return df.select("business_date", *V2_COLUMNS)


def backfill_branch_reports(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> DataFrame:
    """Rebuild the daily branch report of every business date in one job; returns the summary as written."""
    runs, pages = _inputs(spark, data_dir)
    out = new_output_dir(spark, "backfill")
    run_backfill(spark, runs, pages, out, fmt)
    return read_summary(spark, out, fmt)


def rerun_report_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every date from the runs started by noon (UTC) of the next day, then rerun every
    date with all runs; returns the summary dataset as read back after both rounds."""
    runs, pages = _inputs(spark, data_dir)
    out = new_output_dir(spark, "rerun")
    cutoff = F.to_timestamp_ntz(F.concat(F.date_add("business_date", 1).cast("string"), F.lit(" 12:00:00")))
    early = runs.where(F.col("started_at") < cutoff)
    run_backfill(spark, early, pages, out)
    run_backfill(spark, runs, pages, out)
    return read_summary(spark, out)


def v1_v2_consistency(spark: SparkSession, data_dir: str, threshold: float = DEFAULT_THRESHOLD,
                      zone: str = DEFAULT_ZONE) -> DataFrame:
    """Branch rows where the older and newer summaries disagree, across all dates (none expected)."""
    accepted = accepted_orders(order_outcomes(*_inputs(spark, data_dir), zone))
    keys = ["business_date", "branch_code", "branch_name"]
    v1 = summary_v1(accepted, ["run_date"], threshold).withColumnRenamed("run_date", "business_date")
    v2 = _dated_summary(accepted, threshold).where(F.col("valid_orders") > 0)
    a = v1.select(*keys, F.lit(True).alias("_in1"), F.col("total_orders").alias("t1"),
                  F.col("delayed_orders").alias("d1"), F.col("pct_delayed_orders").alias("p1"),
                  F.col("average_duration_orders").alias("m1"))
    b = v2.select(*keys, F.lit(True).alias("_in2"), F.col("valid_orders").alias("t2"),
                  F.col("delayed_orders").alias("d2"), F.col("pct_delayed_orders").alias("p2"),
                  F.col("average_duration_orders").alias("m2"))
    both = a.join(b, keys, "full")
    same = (
        F.col("t1").eqNullSafe(F.col("t2")) & F.col("d1").eqNullSafe(F.col("d2"))
        & F.col("p1").eqNullSafe(F.col("p2")) & F.col("m1").eqNullSafe(F.col("m2"))
    )
    issue = (
        F.when(F.col("_in2").isNull(), F.lit("only_v1"))
        .when(F.col("_in1").isNull(), F.lit("only_v2"))
        .when(~same, F.lit("values"))
    )
    return both.withColumn("issue", issue).where(F.col("issue").isNotNull()).select(*keys, "issue")
