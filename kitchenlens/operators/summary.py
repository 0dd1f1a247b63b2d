"""Per-branch kitchen summaries.

Both report layouts come from one grouped aggregation with conditional counts, so
Spark combines partial results map-side: a branch that holds a large share of all
orders costs one small partial row per task, not a hot shuffle partition. The
mean is kept exact by summing integer hundredths of a minute.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kitchenlens.functions.rounding import (
    hundredths,
    mean_of_hundredths,
    percent_2dp,
    round_ratio_half_even,
    zero_fill_count,
)

DEFAULT_THRESHOLD = 15.0

V2_COLUMNS = [
    "branch_code",
    "branch_name",
    "total_orders",
    "invalid_orders",
    "valid_orders",
    "delayed_orders",
    "pct_delayed_orders",
    "average_duration_orders",
]
V1_COLUMNS = [
    "branch_code",
    "branch_name",
    "total_orders",
    "delayed_orders",
    "pct_delayed_orders",
    "average_duration_orders",
]

# Header the written workbook-style tables use for the delayed share.
PCT_HEADER = "% of delayed orders"


def _metrics(threshold: float) -> list[Column]:
    pm = F.col("period_minutes")
    return [
        F.count(F.lit(1)).alias("total_orders"),
        F.count_if(pm.isNull()).alias("invalid_orders"),
        F.count(pm).alias("valid_orders"),
        F.count_if(pm > threshold).alias("delayed_orders"),
        F.sum(hundredths(pm)).alias("_h"),
    ]


def branch_metrics(orders: DataFrame, dims: list[str], threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Counts and the hundredths sum per ``dims`` + (branch_id, branch_name), null keys kept."""
    return orders.groupBy(*dims, "branch_id", "branch_name").agg(*_metrics(threshold))


def _drop_days_without_valid(metrics: DataFrame, dims: list[str]) -> DataFrame:
    """Keep only groups whose dims (e.g. a business date) have at least one valid order.

    The test counts orders of every branch, unnamed ones included. The window runs
    over already aggregated rows, one per branch.
    """
    if dims:
        has_valid = F.max(F.col("valid_orders")).over(Window.partitionBy(*dims)) > 0
    else:
        has_valid = F.max(F.col("valid_orders")).over(Window.partitionBy(F.lit(1))) > 0
    return metrics.withColumn("_day_has_valid", has_valid).where("_day_has_valid").drop(
        "_day_has_valid"
    )


def summary_v2(orders: DataFrame, dims: list[str] | None = None,
               threshold: float = DEFAULT_THRESHOLD, parts: list[str] | None = None) -> DataFrame:
    """The newer summary: every accepted order counted, invalid ones included.

    One row per ``dims`` + (branch_code, branch_name) with both names non-null; a
    ``dims`` group with no valid order at all gives no rows. ``parts`` divide the rows further.
    """
    dims, parts = dims or [], parts or []
    m = _drop_days_without_valid(branch_metrics(orders, dims + parts, threshold), dims)
    dims = dims + parts
    m = m.where(F.col("branch_id").isNotNull() & F.col("branch_name").isNotNull())
    return m.select(
        *dims,
        F.col("branch_id").alias("branch_code"),
        "branch_name",
        "total_orders",
        "invalid_orders",
        "valid_orders",
        "delayed_orders",
        percent_2dp(F.col("delayed_orders"), F.col("valid_orders")).alias("pct_delayed_orders"),
        mean_of_hundredths(F.col("_h"), F.col("valid_orders")).alias("average_duration_orders"),
    )


def summary_v1(orders: DataFrame, dims: list[str] | None = None,
               threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """The older summary: only orders with a preparation time, which are its total."""
    dims = dims or []
    valid = orders.where(F.col("period_minutes").isNotNull())
    m = branch_metrics(valid, dims, threshold).where(
        F.col("branch_id").isNotNull() & F.col("branch_name").isNotNull()
    )
    return m.select(
        *dims,
        F.col("branch_id").alias("branch_code"),
        "branch_name",
        "total_orders",
        "delayed_orders",
        percent_2dp(F.col("delayed_orders"), F.col("total_orders")).alias("pct_delayed_orders"),
        mean_of_hundredths(F.col("_h"), F.col("total_orders")).alias("average_duration_orders"),
    )


def attach_metric(base: DataFrame, metric: DataFrame, on: list[str]) -> DataFrame:
    """Left-join per-branch metric columns onto a summary on ``on`` only.

    Joining on the branch code alone pairs each summary row with every metric row of
    that code, which is how the older workbook multiplied rows for renamed branches.
    """
    return base.join(metric, on, "left")


def legacy_code_merge(orders: DataFrame, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """The older merge: four per-(code, name) tables joined on the code alone.

    A code with several names multiplies rows and mixes their metrics. Valid is total
    minus invalid per row; a zero valid count with delayed orders gives +Infinity and
    a negative one a negative share.
    """
    m = _drop_days_without_valid(branch_metrics(orders, [], threshold), [])
    m = m.where(F.col("branch_id").isNotNull() & F.col("branch_name").isNotNull()).select(
        F.col("branch_id").alias("branch_code"), "branch_name", "total_orders", "invalid_orders",
        "valid_orders", "delayed_orders", "_h",
    )
    total = m.select("branch_code", "branch_name", "total_orders")
    invalid = m.where(F.col("invalid_orders") > 0).select("branch_code", "invalid_orders")
    delayed = m.where(F.col("delayed_orders") > 0).select("branch_code", "delayed_orders")
    mean = m.where(F.col("valid_orders") > 0).select(
        "branch_code", F.col("_h").alias("_mh"), F.col("valid_orders").alias("_mn")
    )
    out = attach_metric(attach_metric(attach_metric(total, invalid, ["branch_code"]), delayed,
                                      ["branch_code"]), mean, ["branch_code"])
    inv = zero_fill_count(F.col("invalid_orders"))
    dl = zero_fill_count(F.col("delayed_orders"))
    valid = F.col("total_orders") - inv
    sign = F.when(valid < 0, F.lit(-1)).otherwise(F.lit(1))
    pct = (
        F.when((valid == 0) & (dl > 0), F.lit(float("inf")))
        .when(valid == 0, F.lit(0.0))
        .otherwise(round_ratio_half_even(dl * 10000 * sign, valid * sign) / 100)
    )
    return out.select(
        "branch_code",
        "branch_name",
        "total_orders",
        inv.alias("invalid_orders"),
        valid.alias("valid_orders"),
        dl.alias("delayed_orders"),
        pct.alias("pct_delayed_orders"),
        mean_of_hundredths(F.col("_mh"), F.col("_mn")).alias("average_duration_orders"),
    )


def by_branch(summary: DataFrame) -> DataFrame:
    """A summary ordered by branch code, then name, as the report lists it."""
    return summary.orderBy("branch_code", "branch_name")
