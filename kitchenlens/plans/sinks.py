"""Writing report tables one business date at a time.

Each report table is a dataset partitioned by ``business_date``. Writing a set of
dates replaces exactly those dates: dates that have rows go through Spark's dynamic
partition overwrite, and dates in scope that now have no rows are overwritten
with an empty table, so stale rows from an earlier run cannot survive. Other
dates are never touched.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kitchenlens.operators.summary import PCT_HEADER

DATE_COL = "business_date"

# CSV options that keep text exactly as it is (Spark trims outer spaces by default).
CSV_OPTIONS = {"header": "true", "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def _to_disk_names(df: DataFrame) -> DataFrame:
    if "pct_delayed_orders" in df.columns:
        df = df.withColumnRenamed("pct_delayed_orders", PCT_HEADER)
    return df


def _from_disk_names(df: DataFrame) -> DataFrame:
    if PCT_HEADER in df.columns:
        df = df.withColumnRenamed(PCT_HEADER, "pct_delayed_orders")
    return df


def _writer(df: DataFrame, fmt: str):
    w = df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    if fmt == "csv":
        w = w.options(**CSV_OPTIONS)
    return w.format(fmt)


def partition_path(path: str, day: dt.date) -> str:
    """Folder of one business date inside a dataset partitioned by date."""
    return os.path.join(path, f"{DATE_COL}={day.isoformat()}")


def write_dates(
    df: DataFrame,
    path: str,
    dates: list[dt.date],
    sort_by: list[str],
    fmt: str = "parquet",
    range_sorted: bool = False,
) -> None:
    """Replace the ``dates`` partitions of the dataset at ``path`` with the rows of ``df``.

    ``sort_by`` orders rows inside each date. Small tables (summaries) are written as
    one sorted file per date. Large ones (order details, ``range_sorted``) keep many
    writing tasks: across several dates they are range-partitioned on (date, sort
    keys); for one date each task writes its rows sorted, and the ``position``
    column carries the listing order. Callers pass persisted or checkpointed
    frames, so listing the dates present before the write is cheap.
    """
    df = _to_disk_names(df)
    sort_by = [PCT_HEADER if c == "pct_delayed_orders" else c for c in sort_by]
    options = CSV_OPTIONS if fmt == "csv" else {}
    if len(dates) == 1:
        # One date: overwrite its partition folder, which also clears it when there are no rows.
        day = dates[0]
        rows = df.where(F.col(DATE_COL) == F.lit(day)).drop(DATE_COL)
        laid_out = rows if range_sorted else rows.coalesce(1)
        (laid_out.sortWithinPartitions(*sort_by).write.mode("overwrite").format(fmt)
         .options(**options).save(partition_path(path, day)))
        return
    present = {r[0] for r in df.select(DATE_COL).distinct().collect()}
    if range_sorted:
        laid_out = df.repartitionByRange(DATE_COL, *sort_by).sortWithinPartitions(DATE_COL, *sort_by)
    else:
        laid_out = df.repartition(DATE_COL).sortWithinPartitions(DATE_COL, *sort_by)
    _writer(laid_out, fmt).partitionBy(DATE_COL).save(path)
    empty = df.sparkSession.createDataFrame([], df.drop(DATE_COL).schema)
    for day in sorted(set(dates) - present):
        empty.write.mode("overwrite").format(fmt).options(**options).save(partition_path(path, day))


def read_dataset(spark: SparkSession, path: str, fmt: str = "parquet",
                 schema_from: DataFrame | None = None) -> DataFrame:
    """Read a written report table back, with the report's column names."""
    reader = spark.read.format(fmt)
    if fmt == "csv":
        reader = reader.options(**CSV_OPTIONS)
        if schema_from is not None:
            disk = _to_disk_names(schema_from)
            reader = reader.schema(disk.schema)
    return _from_disk_names(reader.load(path))


def read_date(spark: SparkSession, path: str, day: dt.date, fmt: str = "parquet") -> DataFrame:
    """One date of a written report table, without the partition column."""
    return read_dataset(spark, path, fmt).where(F.col(DATE_COL) == F.lit(day)).drop(DATE_COL)
