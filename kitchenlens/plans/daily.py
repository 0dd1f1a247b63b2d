"""The daily kitchen performance report, from landed API pages.

For a run date ``as_of`` the report covers business day D = as_of - 1. It reads the
pages of the run each account used for D, sets malformed orders aside, and
produces the per-branch summary plus the valid- and invalid-order listings behind
it. ``run_daily_report`` is the production job: it refuses to report on an
incomplete fetch unless told otherwise, writes nothing for a day without any timed
order, and replaces only D in the written tables.
"""

from __future__ import annotations

import datetime as dt
import os
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kitchenlens.functions.timeparse import DEFAULT_ZONE, REPORT_NAME_PREFIX
from kitchenlens.operators.extract import FACT_COLUMNS
from kitchenlens.operators.page_orders import (
    accepted_orders,
    order_outcomes,
    quarantine,
    used_run_ids,
    with_listing_position,
)
from kitchenlens.operators.runs import audit_fetched_pages
from kitchenlens.operators.summary import (
    DEFAULT_THRESHOLD,
    V1_COLUMNS,
    V2_COLUMNS,
    legacy_code_merge,
    summary_v1,
    summary_v2,
)
from kitchenlens.plans.sinks import CSV_OPTIONS, partition_path, read_date, write_dates
from kitchenlens.session import new_output_dir
from kitchenlens.sources.pages import PAGE_OK
from kitchenlens.sources.tables import read_table
from kitchenlens.streaming.common import is_dir

DEFAULT_AS_OF = dt.date(2025, 11, 21)

# Names of the written tables, after the sheets of the original workbook.
SUMMARY_TABLE = "kitchen_performance_report"
VALID_TABLE = "valid_orders"
INVALID_TABLE = "invalid_orders"
DETAIL_TABLE_V1 = "detailed_orders"
QUARANTINE_TABLE = "quarantine"
REPORT_INDEX_TABLE = "reports"


class IncompleteFetchError(RuntimeError):
    """The pages of the day's used runs are not all landed and parseable."""


def report_day(as_of: dt.date) -> dt.date:
    """The business day a run on ``as_of`` reports: the calendar day before."""
    return as_of - dt.timedelta(days=1)


def report_title(day: dt.date) -> str:
    """The report's name for business day ``day``."""
    return f"{REPORT_NAME_PREFIX}{day.isoformat()}"


def page_inputs(spark: SparkSession, data_dir: str,
                days: list[dt.date] | None = None) -> tuple[DataFrame, DataFrame]:
    """(fetch_runs, order_pages), restricted to runs of ``days`` when given.

    The date filter reaches the Parquet scans, so a daily run reads one day of pages.
    """
    runs = read_table(spark, data_dir, "fetch_runs")
    pages = read_table(spark, data_dir, "order_pages")
    if days is not None:
        runs = runs.where(F.col("business_date").isin(days))
        pages = pages.where(F.col("business_date").isin(days))
    return runs, pages


@dataclass
class DailyReport:
    """The tables of one day's report, as lazy DataFrames."""

    business_date: dt.date
    name: str
    layout: str
    summary: DataFrame
    valid_orders: DataFrame
    invalid_orders: DataFrame
    rejects: DataFrame
    audit: DataFrame
    accepted: DataFrame
    outcomes: DataFrame


def build_daily_report(
    spark: SparkSession,
    data_dir: str,
    as_of: dt.date = DEFAULT_AS_OF,
    layout: str = "v2",
    threshold: float = DEFAULT_THRESHOLD,
    zone: str = DEFAULT_ZONE,
) -> DailyReport:
    """Plan every table of the report for ``as_of`` without running anything."""
    day = report_day(as_of)
    runs, pages = page_inputs(spark, data_dir, [day])
    outcomes = order_outcomes(runs, pages, zone)
    accepted = accepted_orders(outcomes)
    if layout == "v2":
        summary = summary_v2(accepted, threshold=threshold).select(*V2_COLUMNS)
    elif layout == "v1":
        summary = summary_v1(accepted, threshold=threshold).select(*V1_COLUMNS)
    elif layout == "legacy":
        summary = legacy_code_merge(accepted, threshold=threshold)
    else:
        raise ValueError(f"unknown report layout {layout!r}")
    timed = F.col("period_minutes").isNotNull()
    valid = with_listing_position(accepted.where(timed)).select("position", *FACT_COLUMNS)
    invalid = with_listing_position(accepted.where(~timed)).select("position", *FACT_COLUMNS)
    used_runs = runs.join(used_run_ids(runs, pages), "run_id", "left_semi")
    return DailyReport(
        business_date=day,
        name=report_title(day),
        layout=layout,
        summary=summary,
        valid_orders=valid,
        invalid_orders=invalid,
        rejects=quarantine(runs, pages, zone, outcomes),
        audit=audit_fetched_pages(used_runs, pages),
        accepted=accepted,
        outcomes=outcomes,
    )


def check_fetch_complete(report: DailyReport, allow_partial: bool = False) -> None:
    """Fail when a used run of the day has a page that is not ok, unless partial reports are allowed."""
    if allow_partial:
        return
    gaps = report.audit.where(F.col("page_status") != PAGE_OK).limit(1).count()
    if gaps:
        raise IncompleteFetchError(
            f"{report.name}: the fetched pages for {report.business_date} are incomplete"
        )


def has_reportable_orders(accepted: DataFrame) -> bool:
    """A report is produced only when the day has at least one timed order."""
    return accepted.where(F.col("period_minutes").isNotNull()).limit(1).count() > 0


def _with_partition(df: DataFrame, day: dt.date) -> DataFrame:
    """Tag rows with the report day as partition column ``business_date``.

    Detail rows already carry the order's own business_date, which is kept as
    ``order_business_date`` on disk and restored when read back.
    """
    if "business_date" in df.columns:
        df = df.withColumnRenamed("business_date", "order_business_date")
    return df.withColumn("business_date", F.lit(day))


def _restore_detail(df: DataFrame) -> DataFrame:
    if "order_business_date" in df.columns:
        df = df.withColumnRenamed("order_business_date", "business_date")
    return df


def run_counts(report: DailyReport) -> dict:
    """Elements received, rejected, valid and invalid for the day: one aggregation."""
    ok = F.col("reject_reason").isNull()
    timed = F.col("period_minutes").isNotNull()
    element = F.col("pos").isNotNull()
    row = report.outcomes.agg(
        F.count_if(element).alias("elements"),
        F.count_if(element & ~ok).alias("rejected"),
        F.count_if(ok & timed).alias("valid"),
        F.count_if(ok & ~timed).alias("invalid"),
    ).first()
    return row.asDict()


def _report_index(spark: SparkSession, report: DailyReport, counts: dict) -> DataFrame:
    """One row naming the day's report, with the run's element counts (the report's run log)."""
    return spark.createDataFrame(
        [(report.business_date, report.name, report.layout, counts["elements"], counts["rejected"],
          counts["valid"], counts["invalid"])],
        "business_date date, report_name string, layout string, elements long, rejected long, "
        "valid long, invalid long",
    )


def run_daily_report(
    spark: SparkSession,
    data_dir: str,
    out_dir: str,
    as_of: dt.date = DEFAULT_AS_OF,
    layout: str = "v2",
    allow_partial: bool = False,
    threshold: float = DEFAULT_THRESHOLD,
    zone: str = DEFAULT_ZONE,
    fmt: str = "parquet",
    report: DailyReport | None = None,
) -> DailyReport | None:
    """Produce and write the report for ``as_of``; None when the day has no timed order.

    Writes the summary, the order listings, the quarantine and a one-row index
    naming the report (kitchen_performance_report_<D>) under ``out_dir``, replacing
    only D. The day's element outcomes are persisted once so the checks and
    the four writes share one extraction. ``report`` passes an already planned report.
    """
    if report is None:
        report = build_daily_report(spark, data_dir, as_of, layout, threshold, zone)
    check_fetch_complete(report, allow_partial)
    report.outcomes.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        counts = run_counts(report)
        day = report.business_date
        if counts["valid"] == 0:
            _clear_day(spark, out_dir, day, fmt)
            return None
        write_dates(_with_partition(report.summary, day), os.path.join(out_dir, SUMMARY_TABLE),
                    [day], ["branch_code", "branch_name"], fmt)
        if layout == "v1":
            write_dates(_with_partition(report.valid_orders, day),
                        os.path.join(out_dir, DETAIL_TABLE_V1), [day], ["position"], fmt, True)
        else:
            write_dates(_with_partition(report.valid_orders, day),
                        os.path.join(out_dir, VALID_TABLE), [day], ["position"], fmt, True)
            write_dates(_with_partition(report.invalid_orders, day),
                        os.path.join(out_dir, INVALID_TABLE), [day], ["position"], fmt, True)
        write_dates(_with_partition(report.rejects, day), os.path.join(out_dir, QUARANTINE_TABLE),
                    [day], ["run_id", "page", "pos"], fmt, True)
        write_dates(_report_index(spark, report, counts), os.path.join(out_dir, REPORT_INDEX_TABLE), [day],
                    ["report_name"], fmt)
    finally:
        report.outcomes.unpersist()
    return report


def _clear_day(spark: SparkSession, out_dir: str, day: dt.date, fmt: str) -> None:
    """Empty ``day`` in the report tables that have it, so that an earlier report doesn't outlive its orders."""
    for table in (SUMMARY_TABLE, VALID_TABLE, INVALID_TABLE, DETAIL_TABLE_V1, QUARANTINE_TABLE, REPORT_INDEX_TABLE):
        path = partition_path(os.path.join(out_dir, table), day)
        if is_dir(spark, path):
            old = spark.read.format(fmt).options(**(CSV_OPTIONS if fmt == "csv" else {})).load(path)
            spark.createDataFrame([], old.schema).write.mode("overwrite").format(fmt).save(path)


def read_written(spark: SparkSession, out_dir: str, table: str, day: dt.date,
                 fmt: str = "parquet") -> DataFrame:
    """One day of a written report table, with the report's column names."""
    return _restore_detail(read_date(spark, os.path.join(out_dir, table), day, fmt))


def _written_or_plan(spark: SparkSession, data_dir: str, as_of: dt.date, layout: str,
                     table: str, pick) -> DataFrame:
    """Run the job and read ``table`` back; a day without timed orders has no report and so no rows."""
    planned = build_daily_report(spark, data_dir, as_of, layout)
    out = new_output_dir(spark, f"daily-{layout}")
    report = run_daily_report(spark, data_dir, out, as_of, layout, allow_partial=True, report=planned)
    plan = pick(planned)
    if report is None:
        return plan.limit(0)
    return read_written(spark, out, table, report.business_date).select(*plan.columns)


def daily_kitchen_report_v2(spark: SparkSession, data_dir: str,
                            as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Yesterday's per-branch summary: total, invalid, valid and delayed counts, share and mean.

    Runs the whole job (partial fetches allowed) and returns the summary as written.
    """
    return _written_or_plan(spark, data_dir, as_of, "v2", SUMMARY_TABLE, lambda r: r.summary)


def daily_kitchen_report_v1(spark: SparkSession, data_dir: str,
                            as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """The older summary over timed orders only, as written by the v1 layout."""
    return _written_or_plan(spark, data_dir, as_of, "v1", SUMMARY_TABLE, lambda r: r.summary)


def valid_order_details(spark: SparkSession, data_dir: str,
                        as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """The day's timed orders in API listing order, as written to the valid-orders table."""
    return _written_or_plan(spark, data_dir, as_of, "v2", VALID_TABLE, lambda r: r.valid_orders)


def invalid_order_details(spark: SparkSession, data_dir: str,
                          as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """The day's accepted orders lacking a kitchen time, as written to the invalid-orders table."""
    return _written_or_plan(spark, data_dir, as_of, "v2", INVALID_TABLE, lambda r: r.invalid_orders)


def legacy_code_merge_report(spark: SparkSession, data_dir: str,
                             as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """The older summary that merges metrics on the branch code alone (rows multiply on renames)."""
    return build_daily_report(spark, data_dir, as_of, "legacy").summary
