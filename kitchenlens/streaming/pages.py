"""Streaming jobs over API pages as the fetcher lands them.

* ``stream_page_extraction`` turns every landed page into order facts and
  quarantine rows as it arrives.
* ``stream_branch_report`` keeps the per-date branch summary current: each
  micro-batch recomputes only the business dates it touched, from page stores
  partitioned by date, and replaces those dates in the written summary.
* ``stream_fetch_progress`` keeps per-run progress counters current, reading back
  only the stored pages of the business dates a micro-batch touched.

Exact copies of a landed page are dropped by a streaming de-duplication keyed on
(run_id, page, fetched_at, http_status), so a page that failed and was fetched again under the
same run counts. There is no watermark, since a file may land late; the state holds one key
per fetch of a page.
"""

from __future__ import annotations

import os

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kitchenlens.functions.timeparse import DEFAULT_ZONE
from kitchenlens.operators.extract import FACT_COLUMNS, UNPARSEABLE_PAGE, classify_elements
from kitchenlens.operators.page_orders import ORIGIN
from kitchenlens.operators.runs import latest_runs
from kitchenlens.operators.summary import DEFAULT_THRESHOLD, V2_COLUMNS, summary_v2
from kitchenlens.plans.sinks import read_dataset, write_dates
from kitchenlens.session import new_output_dir, spread
from kitchenlens.sources.pages import PAGE_OK, PAGE_UNPARSEABLE, label_pages, page_elements
from kitchenlens.sources.tables import read_table
from kitchenlens.streaming.common import (
    BATCH_COL,
    checkpoint_path,
    read_store,
    run_until_caught_up,
    stream_table,
    write_batch,
)


def landed_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The order_pages stream with exact page copies dropped, in whatever order the files land."""
    return stream_table(spark, data_dir, "order_pages").dropDuplicates(
        ["run_id", "page", "fetched_at", "http_status"])


def _batch_outcomes(batch: DataFrame, zone: str) -> tuple[DataFrame, DataFrame]:
    """(labelled pages, element outcomes) of one micro-batch."""
    labelled = label_pages(spread(batch, "run_id", "page").withColumnRenamed("business_date", "run_date"))
    outcomes = classify_elements(page_elements(labelled, ORIGIN), ORIGIN, zone)
    return labelled, outcomes


def start_page_extraction(spark: SparkSession, data_dir: str, out_dir: str, zone: str = DEFAULT_ZONE):
    """Start the extraction stream; facts and quarantine land under ``out_dir``."""
    facts_path = os.path.join(out_dir, "order_facts")
    quarantine_path = os.path.join(out_dir, "quarantine")

    def process(batch: DataFrame, batch_id: int) -> None:
        labelled, outcomes = _batch_outcomes(batch, zone)
        outcomes = outcomes.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            accepted = outcomes.where(F.col("reject_reason").isNull()).select(
                "run_id", "page", "pos", *FACT_COLUMNS
            )
            write_batch(accepted, facts_path, batch_id)
            rejected = outcomes.where(F.col("reject_reason").isNotNull()).select(
                "run_id", "page", "pos", "reject_reason", "raw", F.col("run_date").alias("business_date")
            )
            bad_pages = labelled.where(F.col("page_status") == PAGE_UNPARSEABLE).select(
                "run_id", "page", F.lit(None).cast("int").alias("pos"),
                F.lit(UNPARSEABLE_PAGE).alias("reject_reason"), F.col("body").alias("raw"),
                F.col("run_date").alias("business_date"),
            )
            write_batch(rejected.unionByName(bad_pages), quarantine_path, batch_id, ["business_date"])
        finally:
            outcomes.unpersist()

    return (landed_pages(spark, data_dir).writeStream.foreachBatch(process)
            .option("checkpointLocation", checkpoint_path(out_dir))
            .trigger(availableNow=True).start())


def stream_page_extraction(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run the extraction stream over everything landed and return the facts written so far."""
    out_dir = out_dir or new_output_dir(spark, "stream-extraction")
    run_until_caught_up(start_page_extraction(spark, data_dir, out_dir))
    facts = read_store(spark, os.path.join(out_dir, "order_facts"))
    return facts.select("run_id", "page", "pos", *FACT_COLUMNS).dropDuplicates(["run_id", "page", "pos"])


def start_branch_report(spark: SparkSession, data_dir: str, out_dir: str,
                        threshold: float = DEFAULT_THRESHOLD, zone: str = DEFAULT_ZONE):
    """Start the stream that keeps the per-date branch summary under ``out_dir`` current."""
    landed_path = os.path.join(out_dir, "landed_pages")
    elements_path = os.path.join(out_dir, "accepted_orders")
    summary_path = os.path.join(out_dir, "kitchen_performance_report")
    runs = read_table(spark, data_dir, "fetch_runs")

    def process(batch: DataFrame, batch_id: int) -> None:
        labelled, outcomes = _batch_outcomes(batch, zone)
        write_batch(labelled.select("run_id", "account_id", "run_date", "page", "http_status"),
                    landed_path, batch_id, ["run_date"])
        write_batch(outcomes.where(F.col("reject_reason").isNull()).select(*ORIGIN, "pos", *FACT_COLUMNS),
                    elements_path, batch_id, ["run_date"])
        dates = [r[0] for r in batch.select("business_date").distinct().collect()]
        if not dates:
            return
        landed = spark.read.parquet(landed_path).where(F.col("run_date").isin(dates))
        day_runs = runs.where(F.col("business_date").isin(dates))
        used = latest_runs(day_runs, landed).select("run_id")
        stored = read_store(spark, elements_path)
        accepted = (
            stored.where(F.col("run_date").isin(dates))
            .join(used, "run_id", "left_semi")
            .dropDuplicates(["run_id", "page", "pos"])
        ) if stored is not None else None
        if accepted is None:
            return
        summary = summary_v2(accepted, ["run_date"], threshold).withColumnRenamed("run_date", "business_date")
        write_dates(summary.select("business_date", *V2_COLUMNS), summary_path, dates,
                    ["branch_code", "branch_name"])

    return (landed_pages(spark, data_dir).writeStream.foreachBatch(process)
            .option("checkpointLocation", checkpoint_path(out_dir))
            .trigger(availableNow=True).start())


def stream_branch_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run the summary stream over everything landed and return the stored summary."""
    out_dir = out_dir or new_output_dir(spark, "stream-report")
    run_until_caught_up(start_branch_report(spark, data_dir, out_dir))
    return read_dataset(spark, os.path.join(out_dir, "kitchen_performance_report")).select(
        "business_date", *V2_COLUMNS
    )


def start_fetch_progress(spark: SparkSession, data_dir: str, out_dir: str):
    """Start the stream that keeps per-run progress under ``out_dir`` current."""
    pages_path = os.path.join(out_dir, "pages")
    progress_path = os.path.join(out_dir, "progress")

    def process(batch: DataFrame, batch_id: int) -> None:
        labelled = label_pages(spread(batch, "run_id", "page"))
        ok = F.col("page_status") == PAGE_OK
        page_rows = labelled.select(
            "run_id", "business_date", "page", ok.alias("ok"),
            F.when(ok, F.array_size("data")).otherwise(0).cast("long").alias("elements"), "fetched_at",
        )
        write_batch(page_rows, pages_path, batch_id, ["business_date"])
        touched = batch.select("run_id", "business_date").distinct()
        dates = [r[0] for r in touched.select("business_date").distinct().collect()]
        pages = (
            spark.read.parquet(pages_path).where(F.col("business_date").isin(dates))
            .join(touched.select("run_id"), "run_id", "left_semi")
            # Of several fetches of a page the last one that succeeded counts.
            .groupBy("run_id", "page").agg(
                F.bool_or("ok").alias("ok"),
                F.max_by("elements", F.struct("ok", "fetched_at")).alias("elements"),
                F.max("fetched_at").alias("fetched_at"),
            )
        )
        progress = pages.groupBy("run_id").agg(
            F.count(F.lit(1)).alias("pages_landed"),
            F.count_if("ok").alias("pages_ok"),
            F.max("page").alias("max_page"),
            F.sum("elements").cast("long").alias("elements"),
            F.max("fetched_at").alias("last_fetched_at"),
        )
        write_batch(progress, progress_path, batch_id)

    return (landed_pages(spark, data_dir).writeStream.foreachBatch(process)
            .option("checkpointLocation", checkpoint_path(out_dir))
            .trigger(availableNow=True).start())


def stream_fetch_progress(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run the progress stream and return each run's latest progress row."""
    out_dir = out_dir or new_output_dir(spark, "stream-progress")
    run_until_caught_up(start_fetch_progress(spark, data_dir, out_dir))
    progress = read_store(spark, os.path.join(out_dir, "progress"))
    cols = ["pages_landed", "pages_ok", "max_page", "elements", "last_fetched_at"]
    latest = progress.groupBy("run_id").agg(F.max_by(F.struct(*cols), BATCH_COL).alias("_p"))
    return latest.select("run_id", *[F.col(f"_p.{c}").alias(c) for c in cols])
