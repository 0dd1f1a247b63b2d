"""Moves landed pages that a newer complete fetch has replaced out of the table that reports read.

Bodies are read where they are scanned and written where they are read: only pages that landed more
than once cross a shuffle. The check before the old table may go compares a checksum of every page.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kitchenlens.operators.page_orders import SELECTED_RUNS
from kitchenlens.operators.runs import superseded_runs
from kitchenlens.session import broadcast_if_small, cut_lineage, new_output_dir
from kitchenlens.sources.tables import read_table

LIVE, ARCHIVE = "live", "archive"
PAGE = ["run_id", "page"]


class PagesLost(RuntimeError):
    """The written pages differ from the landed ones, so the old table must stay."""


def _checksum(pages: DataFrame) -> DataFrame:
    """``pages`` with a checksum of each row's columns."""
    return pages.withColumn("checksum", F.xxhash64(*pages.columns))


def _best() -> F.Column:
    """Orders the copies of a page: one that landed well comes before one that failed, a later one before an earlier."""
    return F.struct(F.col("http_status") == 200, "fetched_at", "checksum")


def page_folder(out_dir: str, placement: str) -> str:
    """Where ``split_pages`` puts the live or archived pages, in the form of the landed table."""
    return os.path.join(out_dir, f"placement={placement}")


def split_pages(runs: DataFrame, pages: DataFrame, out_dir: str) -> DataFrame:
    """Write every landed page once, live or archived, and tell per run where its pages went.

    A run is archived if the run that reports use for its account and date is complete and later. All
    else stays live, so reports over the live pages are the same. Nothing is removed: once this returns,
    the live folder can take the old table's place. Raises ``PagesLost`` if a page is missing or changed.
    """
    landed = cut_lineage(_checksum(pages).groupBy(*PAGE).agg(
        F.count(F.lit(1)).alias("copies"),
        F.max_by(F.struct("checksum", F.coalesce(F.octet_length("body"), F.lit(0)).alias("bytes")), _best()).alias("kept")))
    archived = broadcast_if_small(cut_lineage(superseded_runs(runs, pages).select("run_id").distinct()), SELECTED_RUNS)
    placement = F.when(F.col("superseded"), F.lit(ARCHIVE)).otherwise(F.lit(LIVE)).alias("placement")
    archived = archived.withColumn("superseded", F.lit(True))

    repeated = broadcast_if_small(landed.where(F.col("copies") > 1).select(*PAGE), SELECTED_RUNS)
    rest = [c for c in pages.columns if c not in PAGE]
    one_copy = _checksum(pages.join(repeated, PAGE, "left_semi")).groupBy(*PAGE).agg(
        F.max_by(F.struct(*rest), _best()).alias("kept")).select(*PAGE, "kept.*").select(*pages.columns)
    once = pages.join(repeated, PAGE, "left_anti").unionByName(one_copy).join(archived, "run_id", "left")
    once.select(*pages.columns, placement).write.partitionBy("placement").parquet(out_dir)

    spark = pages.sparkSession
    written = [_checksum(spark.read.schema(pages.schema).parquet(page_folder(out_dir, p))).select(*PAGE, "checksum")
               for p in (LIVE, ARCHIVE) if not landed.join(archived, "run_id", "left").where(placement == p).isEmpty()]
    expected = landed.select(*PAGE, "kept.checksum", F.lit(1).alias("n"))
    for part in written:
        expected = expected.unionByName(part.withColumn("n", F.lit(-1)))
    wrong = expected.groupBy(*PAGE, "checksum").agg(F.sum("n").alias("n")).where(F.col("n") != 0)
    if not wrong.isEmpty():
        raise PagesLost(f"pages written to {out_dir} differ from the landed ones, for example {wrong.first()}")
    return landed.join(archived, "run_id", "left").groupBy("run_id", placement).agg(
        F.count(F.lit(1)).alias("pages"), F.sum(F.col("copies") - 1).alias("copies_dropped"),
        F.sum(F.col("kept.bytes").cast("long")).alias("body_bytes"))


def archive_superseded_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the landed pages into live and archived ones; per run, where its pages went and their size."""
    runs, pages = read_table(spark, data_dir, "fetch_runs"), read_table(spark, data_dir, "order_pages")
    return split_pages(runs, pages, new_output_dir(spark, "page-archive"))
