"""Stretches of orders that a branch's kitchen didn't time, a sign that its screen was off.

Orders of a branch stand in the order they were created. Two untimed orders belong to one stretch
if no timed order lies between them, so the number of timed orders before an order names its
stretch. That number is counted within a day and added to the branch's sum of earlier days: no task
sorts a branch's whole history, and stretches that cross midnight need no extra step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kitchenlens.functions.timeparse import DEFAULT_ZONE, utc_to_local


def kitchen_outages(orders: DataFrame, least_orders: int = 3, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Unbroken stretches of at least ``least_orders`` untimed orders, as long as possible.

    ``orders`` has branch_id, order_ref, created_at (UTC) and period_minutes (null for untimed orders).
    Orders without a branch are ignored. Ties in created_at go by order_ref.
    """
    timed = F.col("period_minutes").isNotNull().cast("long")
    placed = orders.where(F.col("branch_id").isNotNull()).select(
        "branch_id", "order_ref", "created_at", F.to_date("created_at").alias("day"), timed.alias("timed"))
    before = (Window.unboundedPreceding, -1)
    days = placed.groupBy("branch_id", "day").agg(F.sum("timed").alias("timed_that_day"))
    days = days.select("branch_id", "day", F.coalesce(F.sum("timed_that_day").over(
        Window.partitionBy("branch_id").orderBy("day").rowsBetween(*before)), F.lit(0)).alias("timed_earlier"))
    in_day = Window.partitionBy("branch_id", "day").orderBy("created_at", "order_ref").rowsBetween(*before)
    untimed = (placed.withColumn("timed_before", F.coalesce(F.sum("timed").over(in_day), F.lit(0)))
               .where(F.col("timed") == 0).join(days, ["branch_id", "day"]))
    order = F.struct("created_at", "order_ref")
    stretches = untimed.groupBy("branch_id", (F.col("timed_earlier") + F.col("timed_before")).alias("stretch")).agg(
        F.min(order).alias("first"), F.max(order).alias("last"), F.count(F.lit(1)).alias("orders"))
    return stretches.where(F.col("orders") >= least_orders).select(
        "branch_id", F.col("first.order_ref").alias("first_order_ref"), F.col("last.order_ref").alias("last_order_ref"),
        utc_to_local("first.created_at", zone).alias("started_local"), utc_to_local("last.created_at", zone).alias("ended_local"),
        "orders")
