"""Orders of the pages a report uses, accepted or set aside.

``order_outcomes`` parses every status-200 page where it is scanned, classifies
each order element and only then removes exact page copies and restricts to the
runs the reports use. That order matters at scale: the shuffles carry compact
typed rows, never raw page bodies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kitchenlens.functions.timeparse import DEFAULT_ZONE
from kitchenlens.operators.extract import FACT_COLUMNS, UNPARSEABLE_PAGE, classify_elements
from kitchenlens.operators.runs import latest_runs
from kitchenlens.session import spread
from kitchenlens.sources.pages import PAGE_OK, PAGE_UNPARSEABLE, label_pages

# Columns that tag each element with where it came from. ``run_date`` is the
# business date the run requested, which dates the element in every report.
ORIGIN = ["run_id", "account_id", "run_date", "page"]


def _origin(pages: DataFrame) -> DataFrame:
    return pages.withColumnRenamed("business_date", "run_date")


# Up to this many runs, pages of other runs are left out before their bodies are parsed.
SELECTED_RUNS = 2_000_000


def all_order_outcomes(pages: DataFrame, zone: str = DEFAULT_ZONE, only: DataFrame | None = None,
                       with_created_at: bool = False) -> DataFrame:
    """Every element of every status-200 page of any run, exact page copies once.

    ``only`` limits the pages to those whose columns of its names (``run_id``, or ``run_id`` and
    ``page``) match one of its rows. A set of bounded size is applied where pages are scanned, so no other body
    is parsed; a larger one after parsing, so that no body is shuffled.

    Columns: ORIGIN, ``pos``, ``reject_reason``, ``raw`` and the eight fact columns.
    An unparseable page yields one row with a null ``pos``, reason
    ``unparseable_page`` and the body as ``raw``, so a single pass over the pages
    feeds the facts, the quarantine and the run counts. The body travels only with
    unparseable pages.
    """
    small = only is not None and only.count() <= SELECTED_RUNS
    chosen = pages.join(F.broadcast(only), only.columns, "left_semi") if small else pages
    labelled = label_pages(_origin(spread(chosen, "run_id", "page", scan=pages)))
    status = F.col("page_status")
    usable = labelled.where(status.isin(PAGE_OK, PAGE_UNPARSEABLE)).select(
        *ORIGIN, "page_status", F.when(status == PAGE_UNPARSEABLE, F.col("body")).alias("_bad_body"), "data"
    )
    elements = usable.select(
        *ORIGIN, "page_status", "_bad_body", F.posexplode_outer("data").alias("pos", "e")
    ).where((status == PAGE_UNPARSEABLE) | F.col("pos").isNotNull())
    classified = classify_elements(elements, [*ORIGIN, "page_status", "_bad_body"], zone, with_created_at)
    bad_page = F.col("page_status") == PAGE_UNPARSEABLE
    outcomes = classified.select(
        *ORIGIN,
        "pos",
        F.when(bad_page, F.lit(UNPARSEABLE_PAGE)).otherwise(F.col("reject_reason")).alias("reject_reason"),
        F.when(bad_page, F.col("_bad_body")).otherwise(F.col("raw")).alias("raw"),
        *FACT_COLUMNS,
        *(["created_at"] if with_created_at else []),
    ).dropDuplicates(["run_id", "page", "pos"])
    return outcomes if only is None or small else outcomes.join(only, only.columns, "left_semi")


def used_run_ids(runs: DataFrame, pages: DataFrame) -> DataFrame:
    """The run_id of the run each account uses for each business date."""
    return latest_runs(runs, pages).select("run_id")


def order_outcomes(runs: DataFrame, pages: DataFrame, zone: str = DEFAULT_ZONE,
                   with_created_at: bool = False) -> DataFrame:
    """Element outcomes restricted to the used run of each account and date."""
    return all_order_outcomes(pages, zone, used_run_ids(runs, pages), with_created_at)


def accepted_orders(outcomes: DataFrame) -> DataFrame:
    """Accepted elements: ORIGIN, ``pos``, the eight fact columns and ``created_at`` where it was read."""
    extra = [c for c in outcomes.columns if c == "created_at"]
    return outcomes.where(F.col("reject_reason").isNull()).select(*ORIGIN, "pos", *FACT_COLUMNS, *extra)


def quarantine(runs: DataFrame, pages: DataFrame, zone: str = DEFAULT_ZONE,
               outcomes: DataFrame | None = None) -> DataFrame:
    """Everything set aside from used pages: rejected elements and unparseable pages."""
    if outcomes is None:
        outcomes = order_outcomes(runs, pages, zone)
    return outcomes.where(F.col("reject_reason").isNotNull()).select(*ORIGIN, "pos", "reject_reason", "raw")


# Pages per block in the listing-position prefix sums; bounds every window partition.
POSITION_BLOCK = 1024


def with_listing_position(orders: DataFrame, dims: list[str] | None = None) -> DataFrame:
    """Add ``position``: 1-based rank in API listing order (account_id, page, pos) per ``dims``.

    Computed as a three-level prefix sum instead of one global sort: rows per page,
    then the offset of each page inside its block of ``POSITION_BLOCK`` pages, of each
    block inside its account, and of each account inside ``dims``. Every window
    partition holds at most one block of pages, one account's blocks or one day's
    accounts, whatever the volume; the element's rank within its page is added last.
    All joins are merges: a broadcast would send a side that grows with the pages through the driver.
    """
    dims = dims or []
    before = (Window.unboundedPreceding, -1)
    per_page = orders.groupBy(*dims, "account_id", "page").agg(F.count(F.lit(1)).alias("_n")).withColumn(
        "_blk", F.floor((F.col("page") - 1) / POSITION_BLOCK)
    )
    in_block = Window.partitionBy(*dims, "account_id", "_blk").orderBy("page").rowsBetween(*before)
    pages = per_page.withColumn("_page_off", F.coalesce(F.sum("_n").over(in_block), F.lit(0)))
    blocks = per_page.groupBy(*dims, "account_id", "_blk").agg(F.sum("_n").alias("_bn"))
    in_account = Window.partitionBy(*dims, "account_id").orderBy("_blk").rowsBetween(*before)
    blocks = blocks.withColumn("_blk_off", F.coalesce(F.sum("_bn").over(in_account), F.lit(0)))
    accounts = blocks.groupBy(*dims, "account_id").agg(F.sum("_bn").alias("_an"))
    in_dims = Window.partitionBy(*dims).orderBy("account_id").rowsBetween(*before)
    accounts = accounts.withColumn("_acct_off", F.coalesce(F.sum("_an").over(in_dims), F.lit(0)))
    offsets = (
        pages.join(blocks.hint("merge"), [*dims, "account_id", "_blk"])
        .join(accounts.hint("merge"), [*dims, "account_id"])
        .select(*dims, "account_id", "page",
                (F.col("_acct_off") + F.col("_blk_off") + F.col("_page_off")).alias("_offset"))
    )
    within = F.row_number().over(Window.partitionBy(*dims, "account_id", "page").orderBy("pos"))
    return (
        orders.join(offsets.hint("merge"), [*dims, "account_id", "page"])
        .withColumn("position", (F.col("_offset") + within).cast("long"))
        .drop("_offset")
    )
