"""Versions of orders in the point-of-sale table.

The till re-sends an order whenever it changes (a void, a finished ticket, a new
price), so the table holds several versions per reference plus exact repeats. The
current version is the one with the greatest ``updated_at``. Every operator here
is an aggregation keyed by reference whose partial (map-side) step collapses
repeats, so a reference repeated many times never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kitchenlens.functions.timeparse import epoch_micros

POS_COLUMNS = [
    "reference",
    "business_date",
    "subtotal_price",
    "branch_key",
    "status",
    "created_at",
    "updated_at",
    "meta",
]

REPORTABLE_STATUS = 4

# Sides of a restated report: as it was published, and as it stands now.
PUBLISHED, CURRENT = "published", "current"


def _latest_struct(cols: list[str]) -> Column:
    """Struct led by updated_at, so its maximum is the newest version."""
    rest = [c for c in cols if c != "updated_at"]
    return F.struct(F.col("updated_at"), *[F.col(c) for c in rest])


def current_versions(orders: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """One row per reference: the version with the greatest updated_at.

    Versions of one reference with equal updated_at are identical, so the maximum
    of a struct led by updated_at is well defined.
    """
    cols = cols or POS_COLUMNS
    latest = orders.groupBy("reference").agg(F.max(_latest_struct(cols)).alias("_v"))
    return latest.select(*[F.col(f"_v.{c}").alias(c) if c != "reference" else F.col("reference")
                           for c in cols])


def latest_order_versions(orders: DataFrame) -> DataFrame:
    """Current version of every reference, with its number of versions and first sighting.

    Exact repeats collapse in a first aggregation on (reference, updated_at); the
    second one, per reference, sees one row per real version.
    """
    versions = orders.groupBy("reference", "updated_at").agg(
        F.first(_latest_struct(POS_COLUMNS)).alias("_v")
    )
    per_ref = versions.groupBy("reference").agg(
        F.max("_v").alias("_v"),
        F.count(F.lit(1)).alias("versions"),
        F.min("updated_at").alias("first_seen_at"),
    )
    return per_ref.select(
        "reference",
        *[F.col(f"_v.{c}").alias(c) for c in POS_COLUMNS if c != "reference"],
        "versions",
        "first_seen_at",
    )


def voided_after_report(orders: DataFrame) -> DataFrame:
    """References first sent as reportable (status 4) whose current version has another status."""
    per_ref = orders.groupBy("reference").agg(
        F.min(F.struct("updated_at", "status")).alias("_first"),
        F.max(F.struct("updated_at", "status", "business_date", "branch_key")).alias("_last"),
    )
    return per_ref.where(
        (F.col("_first.status") == REPORTABLE_STATUS) & (F.col("_last.status") != REPORTABLE_STATUS)
    ).select(
        "reference",
        F.col("_last.business_date").alias("business_date"),
        F.col("_last.branch_key").alias("branch_key"),
        F.col("_first.status").alias("first_status"),
        F.col("_last.status").alias("last_status"),
        F.col("_first.updated_at").alias("first_updated_at"),
        F.col("_last.updated_at").alias("last_updated_at"),
    )


def status_mix_daily(orders: DataFrame) -> DataFrame:
    """How current orders of each business date split across status codes."""
    current = current_versions(orders, ["reference", "business_date", "status", "updated_at"])
    counts = current.groupBy("business_date", "status").agg(F.count(F.lit(1)).alias("orders"))
    day_total = F.sum("orders").over(Window.partitionBy("business_date"))
    return counts.select("business_date", "status", "orders", (F.col("orders") / day_total).alias("share"))


def sync_cutoff(business_date: Column) -> Column:
    """When a business date's daily fetch runs: 01:00 UTC (04:00 local) the next day."""
    return F.to_timestamp_ntz(F.concat(F.date_add(business_date, 1).cast("string"), F.lit(" 01:00:00")))


def hours_after(later: Column, earlier: Column) -> Column:
    """Hours from one TIMESTAMP_NTZ reading to another, without any session time zone."""
    return (epoch_micros(later) - epoch_micros(earlier)) / 3_600_000_000


def published_and_current(orders: DataFrame) -> DataFrame:
    """Versions that a published report used, and those that hold now, told apart by ``side``.

    A version was published if it was the newest of its order when the fetch of its own business date ran.
    Whether it was follows from the time of the next version, so no date needs a pass of its own. A version
    that was published and still holds has two rows.
    """
    rest = [c for c in POS_COLUMNS if c not in ("reference", "updated_at")]
    versions = orders.groupBy("reference", "updated_at").agg(*[F.first(c).alias(c) for c in rest])
    later = F.lead("updated_at").over(Window.partitionBy("reference").orderBy("updated_at"))
    cutoff = sync_cutoff(F.col("business_date"))
    published = (F.col("updated_at") <= cutoff) & (F.col("_later").isNull() | (F.col("_later") > cutoff))
    sides = F.array_compact(F.array(F.when(published, F.lit(PUBLISHED)), F.when(F.col("_later").isNull(), F.lit(CURRENT))))
    return versions.withColumn("_later", later).select(*POS_COLUMNS, F.explode(sides).alias("side"))


def late_synced_orders(orders: DataFrame) -> DataFrame:
    """Per business date: versions, versions that arrived after the daily fetch, and how late."""
    versions = orders.groupBy("reference", "updated_at").agg(F.first("business_date").alias("business_date"))
    late = F.col("updated_at") > sync_cutoff(F.col("business_date"))
    lateness = F.when(late, hours_after(F.col("updated_at"), sync_cutoff(F.col("business_date"))))
    per_ref = versions.groupBy("business_date", "reference").agg(
        F.count(F.lit(1)).alias("_versions"),
        F.count_if(late).alias("_late"),
        F.max(lateness).alias("_hours"),
    )
    return per_ref.groupBy("business_date").agg(
        F.sum("_versions").cast("long").alias("versions"),
        F.sum("_late").cast("long").alias("late_versions"),
        F.count_if(F.col("_late") > 0).alias("late_orders"),
        F.max("_hours").alias("max_late_hours"),
    )


def newest_first(orders: DataFrame) -> DataFrame:
    """Orders in the API's listing order: newest created first, ties by larger reference."""
    return orders.orderBy(F.desc("created_at"), F.desc("reference"))


def combine_batches(*batches: DataFrame) -> DataFrame:
    """All rows of several landed batches with the same columns, repeats kept."""
    out = batches[0]
    for b in batches[1:]:
        out = out.unionByName(b)
    return out
