"""Streaming jobs over point-of-sale order versions and the fetcher's request log.

* ``stream_late_order_alerts``: one alert per late version, de-duplicated in
  streaming state keyed by (reference, updated_at).
* ``stream_order_dedupe`` and ``stream_delayed_order_alerts``: pass each reference
  on once, as its earliest (qualifying) version, which streaming state remembers. If an older
  version lands later it is passed on as well; of what is stored the earliest counts.
* ``stream_rate_limit_monitor``: requests and 429s per one-minute window.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kitchenlens.functions.timeparse import DEFAULT_ZONE
from kitchenlens.operators.summary import DEFAULT_THRESHOLD
from kitchenlens.operators.typed_facts import branch_lookup, order_outcomes
from kitchenlens.operators.versions import POS_COLUMNS, REPORTABLE_STATUS, hours_after, sync_cutoff
from kitchenlens.session import new_output_dir
from kitchenlens.sources.tables import read_table
from kitchenlens.streaming.common import (
    checkpoint_path,
    rocksdb_state,
    run_until_caught_up,
    stream_table,
    write_batch,
)


def start_late_order_alerts(spark: SparkSession, data_dir: str, out_dir: str):
    """Start the alert stream: a row per version sent after its date's daily fetch.

    Files may land in any order, so there is no watermark; the state holds one key per late version.
    """
    orders = stream_table(spark, data_dir, "pos_orders")
    cutoff = sync_cutoff(F.col("business_date"))
    late = (
        orders.where(F.col("updated_at") > cutoff)
        .dropDuplicates(["reference", "updated_at"])
        .select("reference", "updated_at", "business_date", "status",
                hours_after(F.col("updated_at"), cutoff).alias("late_hours"))
    )
    return (late.writeStream.format("parquet").option("path", os.path.join(out_dir, "alerts"))
            .option("checkpointLocation", checkpoint_path(out_dir))
            .trigger(availableNow=True).start())


def stream_late_order_alerts(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run the late-version alert stream over everything landed and return the alerts."""
    out_dir = out_dir or new_output_dir(spark, "stream-late")
    run_until_caught_up(start_late_order_alerts(spark, data_dir, out_dir))
    return spark.read.parquet(os.path.join(out_dir, "alerts")).select(
        "reference", "updated_at", "business_date", "status", "late_hours"
    )


def _earliest(rows: DataFrame, columns: list[str], version: str = "updated_at") -> DataFrame:
    """Per reference, the row with the least ``version`` (equal versions mean equal rows)."""
    rest = [c for c in columns if c not in ("reference", version)]
    first = rows.groupBy("reference").agg(F.min(F.struct(version, *rest)).alias("_v"))
    return first.select("reference", *[F.col(f"_v.{c}").alias(c) for c in columns if c != "reference"])


def _start_earliest(rows: DataFrame, columns: list[str], path: str, out_dir: str):
    """Start a stream that writes the earliest version of each reference to ``path``, as soon as it is known.

    The state is a streaming aggregation with the earliest version of every reference, so a batch reads
    nothing of what was written before. A batch passes on only the references whose earliest version it brought: the
    first one seen, or one that lands late and is older. State is kept in RocksDB, outside the heap.
    """
    rest = [c for c in columns if c not in ("reference", "updated_at")]
    seen = rows.withColumn("seen_at", F.current_timestamp())  # the same within a batch, also when it runs again
    earliest = seen.groupBy("reference").agg(
        F.min(F.struct("updated_at", "seen_at", *rest)).alias("v"), F.max("seen_at").alias("last_seen_at"))

    def process(batch: DataFrame, batch_id: int) -> None:
        brought = batch.where(F.col("v.seen_at") == F.col("last_seen_at"))
        write_batch(brought.select("reference", *[F.col(f"v.{c}").alias(c) for c in columns if c != "reference"]), path, batch_id)

    with rocksdb_state(rows.sparkSession):
        return (earliest.writeStream.outputMode("update").foreachBatch(process)
                .option("checkpointLocation", checkpoint_path(out_dir)).trigger(availableNow=True).start())


def start_order_dedupe(spark: SparkSession, data_dir: str, out_dir: str):
    """Start the stream that passes each reference on once, as its earliest version."""
    return _start_earliest(stream_table(spark, data_dir, "pos_orders"), POS_COLUMNS, os.path.join(out_dir, "first_versions"), out_dir)


def stream_order_dedupe(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run the once-per-reference stream and return the versions it passed on."""
    out_dir = out_dir or new_output_dir(spark, "stream-dedupe")
    run_until_caught_up(start_order_dedupe(spark, data_dir, out_dir))
    return _earliest(spark.read.parquet(os.path.join(out_dir, "first_versions")), POS_COLUMNS)


ALERT_COLUMNS = ["reference", "branch_id", "business_date", "period_minutes", "updated_at"]


def start_delayed_order_alerts(spark: SparkSession, data_dir: str, out_dir: str,
                               threshold: float = DEFAULT_THRESHOLD, zone: str = DEFAULT_ZONE):
    """Start the stream that alerts once per order whose status-4 version runs over the threshold."""
    versions = stream_table(spark, data_dir, "pos_orders").where(F.col("status") == REPORTABLE_STATUS)
    judged = order_outcomes(versions, branch_lookup(read_table(spark, data_dir, "branches")), zone)
    late = judged.where(F.col("reject_reason").isNull() & (F.col("period_minutes") > threshold))
    return _start_earliest(late.withColumnRenamed("order_ref", "reference"), ALERT_COLUMNS, os.path.join(out_dir, "alerts"), out_dir)


def stream_delayed_order_alerts(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run the delayed-order alert stream and return one alert per order."""
    out_dir = out_dir or new_output_dir(spark, "stream-delayed")
    run_until_caught_up(start_delayed_order_alerts(spark, data_dir, out_dir))
    alerts = _earliest(spark.read.parquet(os.path.join(out_dir, "alerts")), ALERT_COLUMNS)
    return alerts.withColumnRenamed("updated_at", "alerted_version_at")


def start_rate_limit_monitor(spark: SparkSession, data_dir: str, out_dir: str):
    """Start the per-minute request monitor.

    The window counts are a streaming aggregation; its state is one row per minute
    of fetching, so the complete result is rewritten each batch and late requests
    of any age still land in their minute.
    """
    path = os.path.join(out_dir, "windows")
    attempts = stream_table(spark, data_dir, "fetch_attempts")
    per_minute = attempts.groupBy(F.window("requested_at", "1 minute")).agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(F.col("http_status") == 429).alias("rate_limited"),
        F.count_if(~F.col("http_status").isin(200, 429)).alias("errors"),
    )

    def process(batch: DataFrame, batch_id: int) -> None:
        (batch.select(F.col("window.start").alias("window_start"), "requests", "rate_limited", "errors")
         .write.mode("overwrite").parquet(path))

    return (per_minute.writeStream.outputMode("complete").foreachBatch(process)
            .option("checkpointLocation", checkpoint_path(out_dir))
            .trigger(availableNow=True).start())


def stream_rate_limit_monitor(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run the per-minute request monitor and return its windows."""
    out_dir = out_dir or new_output_dir(spark, "stream-rate")
    run_until_caught_up(start_rate_limit_monitor(spark, data_dir, out_dir))
    return spark.read.parquet(os.path.join(out_dir, "windows"))
