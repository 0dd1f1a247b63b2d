"""Readers for the Parquet tables the jobs run on.

Every table is read with a declared schema, so no job depends on schema
inference and a drifted file fails loudly instead of changing types. The scans
stay lazy: Catalyst prunes columns and pushes filters into the Parquet reader.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

KITCHEN_META = T.StructType(
    [
        T.StructField(
            "pos",
            T.StructType(
                [
                    T.StructField("kitchen_received_at", T.StringType()),
                    T.StructField("kitchen_done_at", T.StringType()),
                ]
            ),
        )
    ]
)

SCHEMAS: dict[str, T.StructType] = {
    "branches": T.StructType(
        [
            T.StructField("branch_key", T.LongType()),
            T.StructField("reference", T.StringType()),
            T.StructField("name_localized", T.StringType()),
            T.StructField("name", T.StringType()),
            T.StructField("city", T.StringType()),
            T.StructField("opened_on", T.DateType()),
            T.StructField("is_active", T.BooleanType()),
        ]
    ),
    "pos_orders": T.StructType(
        [
            T.StructField("reference", T.LongType()),
            T.StructField("business_date", T.DateType()),
            T.StructField("subtotal_price", T.DoubleType()),
            T.StructField("branch_key", T.LongType()),
            T.StructField("status", T.IntegerType()),
            T.StructField("created_at", T.TimestampNTZType()),
            T.StructField("updated_at", T.TimestampNTZType()),
            T.StructField("meta", KITCHEN_META),
        ]
    ),
    "order_pages": T.StructType(
        [
            T.StructField("run_id", T.LongType()),
            T.StructField("account_id", T.LongType()),
            T.StructField("business_date", T.DateType()),
            T.StructField("page", T.IntegerType()),
            T.StructField("http_status", T.IntegerType()),
            T.StructField("attempts", T.IntegerType()),
            T.StructField("fetched_at", T.TimestampNTZType()),
            T.StructField("body", T.StringType()),
        ]
    ),
    "fetch_attempts": T.StructType(
        [
            T.StructField("attempt_id", T.LongType()),
            T.StructField("run_id", T.LongType()),
            T.StructField("page", T.IntegerType()),
            T.StructField("attempt", T.IntegerType()),
            T.StructField("requested_at", T.TimestampNTZType()),
            T.StructField("http_status", T.IntegerType()),
            T.StructField("elapsed_ms", T.IntegerType()),
            T.StructField("wait_s", T.DoubleType()),
            T.StructField("response_bytes", T.LongType()),
        ]
    ),
    "fetch_runs": T.StructType(
        [
            T.StructField("run_id", T.LongType()),
            T.StructField("account_id", T.LongType()),
            T.StructField("business_date", T.DateType()),
            T.StructField("as_of", T.DateType()),
            T.StructField("status_filter", T.IntegerType()),
            T.StructField("after_reference", T.LongType()),
            T.StructField("report_layout", T.StringType()),
            T.StructField("started_at", T.TimestampNTZType()),
            T.StructField("ended_at", T.TimestampNTZType()),
            T.StructField("last_page", T.IntegerType()),
            T.StructField("stop_reason", T.StringType()),
        ]
    ),
    "till_entries": T.StructType(
        [
            T.StructField("entry_id", T.LongType()),
            T.StructField("account_id", T.LongType()),
            T.StructField("reference", T.LongType()),
            T.StructField("business_date", T.DateType()),
            T.StructField("till", T.IntegerType()),
            T.StructField("branch_code", T.StringType()),
            T.StructField("subtotal_price", T.DoubleType()),
            T.StructField("created_at", T.TimestampNTZType()),
        ]
    ),
    "events": T.StructType(
        [
            T.StructField("event_id", T.LongType()),
            T.StructField("ts", T.TimestampNTZType()),
            T.StructField("user_id", T.LongType()),
            T.StructField("event_type", T.StringType()),
            T.StructField("value", T.DoubleType()),
            T.StructField("props", T.StringType()),
        ]
    ),
    "nation": T.StructType(
        [
            T.StructField("n_nationkey", T.IntegerType()),
            T.StructField("n_name", T.StringType()),
            T.StructField("n_regionkey", T.IntegerType()),
        ]
    ),
}


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` under ``data_dir`` (a file or a folder of files)."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Lazy scan of one table with its declared schema; of fetch_runs, one row for each run."""
    table = spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
    return run_states(table) if name == "fetch_runs" else table


def run_states(rows: DataFrame) -> DataFrame:
    """The latest state of each run.

    A run's row is written when it starts, again when the API has said how many pages there are, and when it
    ends. A run that died is left with a null ``ended_at``.
    """
    keys = ["run_id", "account_id", "business_date"]
    rest = [c for c in rows.columns if c not in keys]
    progress = F.struct(F.col("ended_at").isNotNull(), F.col("last_page").isNotNull(), "ended_at")
    latest = rows.groupBy(*keys).agg(F.max_by(F.struct(*rest), progress).alias("state"))
    return latest.select(*[c if c in keys else F.col(f"state.{c}").alias(c) for c in rows.columns])
