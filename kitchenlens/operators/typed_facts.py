"""Order facts from the typed point-of-sale table.

The current version of each reference is kept when it is reportable (status 4),
its branch is attached from the branch master, and its kitchen texts are read as
UTC clock times. Orders with an unknown branch or an unreadable kitchen text are
set aside with a reason instead of being reported.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kitchenlens.functions.timeparse import (
    DEFAULT_ZONE,
    duration_minutes,
    kitchen_fields,
    utc_from_fields,
    utc_to_local,
)
from kitchenlens.operators.extract import FACT_COLUMNS
from kitchenlens.operators.versions import REPORTABLE_STATUS, current_versions
from kitchenlens.session import spread

MISSING_BRANCH = "missing_branch"
BAD_TIMESTAMP = "bad_timestamp"

# The branch master is a fixed list of a few hundred rows; it is broadcast only
# while it stays under this bound.
BRANCH_BROADCAST_ROWS = 100_000

# Where the typed table keeps the kitchen clock texts.
KITCHEN_TEXTS = {
    "received": "meta.pos.kitchen_received_at",
    "done": "meta.pos.kitchen_done_at",
}


def branch_lookup(branches: DataFrame) -> DataFrame:
    """(branch_key, branch_id, branch_name) of the branch master, broadcast after a size check."""
    from kitchenlens.session import broadcast_if_small

    lookup = branches.select(
        "branch_key",
        F.col("reference").alias("branch_id"),
        F.col("name_localized").alias("branch_name"),
    )
    return broadcast_if_small(lookup, BRANCH_BROADCAST_ROWS)


def _empty_text(text):
    return text.isNull() | (text == "")


def order_outcomes(current: DataFrame, lookup: DataFrame, zone: str = DEFAULT_ZONE,
                   keep: list[str] | None = None) -> DataFrame:
    """Classify current reportable versions: facts for accepted ones, a reason for the rest.

    Output: the ``keep`` columns, the eight fact columns, ``updated_at``, ``branch_key`` and
    ``reject_reason`` (null when accepted). Texts are split once and parsed once in staged selects; the
    result row leaves through ``inline`` so later filters do not re-run the parsing.
    """
    joined = current.join(lookup.withColumn("_known", F.lit(True)), "branch_key", "left")
    texts = joined.select(
        "*",
        F.col(KITCHEN_TEXTS["received"]).alias("_t_kr"),
        F.col(KITCHEN_TEXTS["done"]).alias("_t_kd"),
    )
    fields = texts.select("*", *[kitchen_fields(F.col(f"_t_{n}")).alias(f"_f_{n}") for n in ("kr", "kd")])
    readings = fields.select("*", *[utc_from_fields(F.col(f"_f_{n}")).alias(f"_u_{n}") for n in ("kr", "kd")])
    bad_time = (~_empty_text(F.col("_t_kr")) & F.col("_u_kr").isNull()) | (
        ~_empty_text(F.col("_t_kd")) & F.col("_u_kd").isNull()
    )
    reason = (
        F.when(F.col("_known").isNull(), F.lit(MISSING_BRANCH))
        .when(bad_time, F.lit(BAD_TIMESTAMP))
    )
    rec_utc, done_utc = F.col("_u_kr"), F.col("_u_kd")
    row = F.struct(
        F.col("reference").alias("order_ref"),
        F.col("branch_id").alias("branch_id"),
        F.col("branch_name").alias("branch_name"),
        F.col("subtotal_price").alias("exc_vat_price"),
        F.col("business_date").alias("business_date"),
        utc_to_local(rec_utc, zone).alias("kitchen_received"),
        utc_to_local(done_utc, zone).alias("kitchen_done"),
        duration_minutes(rec_utc, done_utc).alias("period_minutes"),
        F.col("updated_at").alias("updated_at"),
        F.col("branch_key").alias("branch_key"),
        reason.alias("reject_reason"),
    )
    return readings.select(*(keep or []), F.inline(F.array(row)))


def classify_current(orders: DataFrame, branches: DataFrame, zone: str = DEFAULT_ZONE,
                     keep: list[str] | None = None) -> DataFrame:
    """Current reportable versions of ``orders`` with facts and reject reasons."""
    current = current_versions(spread(orders, "reference")).where(F.col("status") == REPORTABLE_STATUS)
    return order_outcomes(current, branch_lookup(branches), zone, keep)


def table_order_facts(orders: DataFrame, branches: DataFrame, zone: str = DEFAULT_ZONE,
                      with_updated_at: bool = False) -> DataFrame:
    """One fact per reference whose current version is reportable and readable."""
    out = classify_current(orders, branches, zone).where(F.col("reject_reason").isNull())
    cols = FACT_COLUMNS + (["updated_at"] if with_updated_at else [])
    return out.select(*cols)


def table_order_rejects(orders: DataFrame, branches: DataFrame, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Current reportable versions set aside: unknown branch or unreadable kitchen text."""
    out = classify_current(orders, branches, zone).where(F.col("reject_reason").isNotNull())
    return out.select("order_ref", "branch_key", "business_date", "updated_at", "reject_reason")
