"""Fetch-run bookkeeping: which run a report uses, and whether its pages are complete.

A run is one execution of the daily fetch for one account and business date. The
reports read the pages of one run per account and date, so these operators pick
that run, label every page it should have landed and derive the follow-up work
(pages to refetch, days never fetched). All of them aggregate compact key columns;
page bodies are parsed where they are scanned and never shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kitchenlens.sources.pages import PAGE_MISSING, PAGE_OK, label_pages


def eligible_run_ids(pages: DataFrame) -> DataFrame:
    """Runs that landed at least one status-200 page."""
    return pages.where(F.col("http_status") == 200).select("run_id").distinct()


def latest_runs(runs: DataFrame, pages: DataFrame) -> DataFrame:
    """Per (account_id, business_date), the eligible run with the latest started_at.

    Ties go to the larger run_id. ``runs_fetched`` counts every run of that account
    and date, eligible or not. One aggregation: the latest run is the maximum of a
    (started_at, run_id, ...) struct, which Spark combines map-side.
    """
    flagged = runs.join(
        eligible_run_ids(pages).withColumn("eligible", F.lit(True)), "run_id", "left"
    )
    pick = F.struct("started_at", "run_id", "last_page", "stop_reason")
    agg = flagged.groupBy("account_id", "business_date").agg(
        F.count(F.lit(1)).alias("runs_fetched"),
        F.max(F.when(F.col("eligible"), pick)).alias("pick"),
    )
    return agg.where(F.col("pick").isNotNull()).select(
        "account_id",
        "business_date",
        F.col("pick.run_id").alias("run_id"),
        F.col("pick.started_at").alias("started_at"),
        F.col("pick.last_page").alias("last_page"),
        F.col("pick.stop_reason").alias("stop_reason"),
        "runs_fetched",
    )


def newest_runs(runs: DataFrame) -> DataFrame:
    """Per (account_id, business_date), the newest run whether or not it landed anything."""
    pick = F.max(F.struct("started_at", "run_id")).alias("pick")
    return runs.groupBy("account_id", "business_date").agg(pick).select(
        "account_id", "business_date", F.col("pick.run_id").alias("run_id")
    )


def landed_page_labels(pages: DataFrame) -> DataFrame:
    """One row per landed (run_id, page): http_status, attempts and page_status.

    Exact copies of a page collapse here. The label is computed on the scan side, so
    only a few small columns reach the shuffle.
    """
    labelled = label_pages(pages).select("run_id", "page", "http_status", "attempts", "page_status")
    return labelled.groupBy("run_id", "page").agg(
        F.first("http_status").alias("http_status"),
        F.first("attempts").alias("attempts"),
        F.first("page_status").alias("page_status"),
    )


def audit_fetched_pages(runs: DataFrame, pages: DataFrame, with_run_info: bool = False) -> DataFrame:
    """Label every expected page of every run as ok, failed, unparseable or missing.

    Expected pages are 1..last_page, or page 1 alone when the API never reported a
    last page. Landed pages beyond last_page are not reported.
    """
    expected = runs.select(
        "run_id",
        "account_id",
        "business_date",
        "last_page",
        "ended_at",
        F.explode(F.sequence(F.lit(1), F.coalesce(F.col("last_page"), F.lit(1)))).alias("page"),
    )
    audited = expected.join(landed_page_labels(pages), ["run_id", "page"], "left").withColumn(
        "page_status", F.coalesce(F.col("page_status"), F.lit(PAGE_MISSING))
    )
    cols = ["run_id", "account_id", "business_date", "page", "page_status", "http_status", "attempts"]
    if with_run_info:
        cols += ["last_page", "ended_at"]
    return audited.select(*cols)


def run_completeness(runs: DataFrame, pages: DataFrame) -> DataFrame:
    """Per run: pages expected, ok, failed, unparseable and missing, and whether it is complete."""
    audit = audit_fetched_pages(runs, pages, with_run_info=True)

    def n(label: str) -> F.Column:
        return F.count_if(F.col("page_status") == label).cast("long")

    per_run = audit.groupBy("run_id", "account_id", "business_date", "last_page", "ended_at").agg(
        F.count(F.lit(1)).cast("int").alias("expected_pages"),
        n("ok").alias("pages_ok"),
        n("failed").alias("pages_failed"),
        n("unparseable").alias("pages_unparseable"),
        n("missing").alias("pages_missing"),
    )
    complete = (
        F.col("last_page").isNotNull()
        & (F.col("pages_ok") == F.col("last_page"))
        & F.col("ended_at").isNotNull()
    )
    return per_run.select(
        "run_id",
        "account_id",
        "business_date",
        "expected_pages",
        "pages_ok",
        "pages_failed",
        "pages_unparseable",
        "pages_missing",
        complete.alias("complete"),
    )


def superseded_runs(runs: DataFrame, pages: DataFrame) -> DataFrame:
    """Runs that the used run of their account and date replaced: it is complete and started later.

    Only the pages of used runs are read to tell whether they are complete.
    """
    used = latest_runs(runs, pages).select("run_id", "account_id", "business_date", "started_at")
    of_used = [table.join(used.select("run_id"), "run_id", "left_semi") for table in (runs, pages)]
    complete = run_completeness(*of_used).where("complete").select("run_id")
    newer = used.join(complete, "run_id", "left_semi").withColumnsRenamed({"run_id": "used_run_id", "started_at": "used_at"})
    earlier = (F.col("started_at") < F.col("used_at")) | (
        (F.col("started_at") == F.col("used_at")) & (F.col("run_id") < F.col("used_run_id")))
    return runs.join(newer, ["account_id", "business_date"]).where(earlier).select(
        "run_id", "account_id", "business_date", "used_run_id")


def complete_page_sets(runs: DataFrame, pages: DataFrame) -> DataFrame:
    """One page set for each account and date, put together from all its runs.

    Expected are the pages that the newest run with a known last page names, or page 1 alone. Each
    comes from the earliest run that landed it well, so later runs only fill gaps. ``orders`` counts the
    elements of that copy; ``complete`` tells whether the account and date lack no page.
    """
    run_order = F.struct("started_at", "run_id")
    named = F.max(F.when(F.col("last_page").isNotNull(), F.struct("started_at", "run_id", "last_page")))
    last_page = F.coalesce(F.col("newest.last_page"), F.lit(1))
    expected = runs.groupBy("account_id", "business_date").agg(named.alias("newest")).select(
        "account_id", "business_date", F.explode(F.sequence(F.lit(1), last_page)).alias("page"))
    good = label_pages(pages).where(F.col("page_status") == PAGE_OK).select(
        "run_id", "page", F.size("data").cast("long").alias("orders"))
    sources = (
        good.join(runs.select("run_id", "account_id", "business_date", "started_at"), "run_id")
        .groupBy("account_id", "business_date", "page").agg(F.min(F.struct(run_order, "orders")).alias("first"))
    )
    day = Window.partitionBy("account_id", "business_date")
    return expected.join(sources, ["account_id", "business_date", "page"], "left").select(
        "account_id", "business_date", "page", F.col("first.col1.run_id").alias("source_run_id"),
        F.col("first.orders").alias("orders"), F.every(F.col("first").isNotNull()).over(day).alias("complete"))


def resume_order_fetch(runs: DataFrame, pages: DataFrame) -> DataFrame:
    """Pages a restarted fetch must request: every page of each day's newest run not labelled ok."""
    newest = newest_runs(runs).select("run_id")
    audit = audit_fetched_pages(runs.join(newest, "run_id", "left_semi"), pages)
    return audit.where(F.col("page_status") != PAGE_OK).select(
        "account_id",
        "business_date",
        "page",
        F.col("run_id").alias("from_run_id"),
        "page_status",
    )


def unfetched_account_days(runs: DataFrame, pages: DataFrame) -> DataFrame:
    """Account-days inside each account's span of run dates that have no eligible run.

    ``runs`` counts the fetch_runs rows of that account and day (0 if none).
    """
    span = runs.groupBy("account_id").agg(
        F.min("business_date").alias("first_date"), F.max("business_date").alias("last_date")
    )
    days = span.select(
        "account_id",
        F.explode(F.sequence("first_date", "last_date", F.expr("INTERVAL 1 DAY"))).alias(
            "business_date"
        ),
    )
    eligible = runs.join(eligible_run_ids(pages), "run_id", "left_semi").select(
        "account_id", "business_date"
    )
    counts = runs.groupBy("account_id", "business_date").agg(F.count(F.lit(1)).alias("runs"))
    return (
        days.join(eligible, ["account_id", "business_date"], "left_anti")
        .join(counts, ["account_id", "business_date"], "left")
        .select("account_id", "business_date", F.coalesce("runs", F.lit(0)).cast("long").alias("runs"))
    )


def fetch_retry_stats(attempts: DataFrame, runs: DataFrame) -> DataFrame:
    """Per run: requests, 429 responses, pages given up, time waited and the request window.

    Attempts are first combined per (run_id, page), where the final status is the one
    of the highest attempt, then per run. A run without attempts gets zeros and null times.
    """
    per_page = attempts.groupBy("run_id", "page").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(F.col("http_status") == 429).alias("rate_limited"),
        F.max_by("http_status", "attempt").alias("final_status"),
        F.sum("wait_s").alias("wait_s"),
        F.sum(F.col("elapsed_ms").cast("long")).alias("elapsed_ms"),
        F.min("requested_at").alias("first_at"),
        F.max("requested_at").alias("last_at"),
    )
    per_run = per_page.groupBy("run_id").agg(
        F.sum("requests").alias("requests"),
        F.sum("rate_limited").alias("rate_limited"),
        F.count_if(F.col("final_status") != 200).alias("pages_given_up"),
        F.sum("wait_s").alias("total_wait_s"),
        F.sum("elapsed_ms").alias("total_elapsed_ms"),
        F.min("first_at").alias("first_request_at"),
        F.max("last_at").alias("last_request_at"),
    )
    return runs.select("run_id", "account_id").join(per_run, "run_id", "left").select(
        "run_id",
        "account_id",
        F.coalesce("requests", F.lit(0)).cast("long").alias("requests"),
        F.coalesce("rate_limited", F.lit(0)).cast("long").alias("rate_limited"),
        F.coalesce("pages_given_up", F.lit(0)).cast("long").alias("pages_given_up"),
        F.coalesce("total_wait_s", F.lit(0.0)).alias("total_wait_s"),
        F.coalesce("total_elapsed_ms", F.lit(0)).cast("long").alias("total_elapsed_ms"),
        "first_request_at",
        "last_request_at",
    )


def attempt_log_reconciliation(pages: DataFrame, attempts: DataFrame) -> DataFrame:
    """(run_id, page) pairs where landed pages and the request log disagree, with the issue."""
    landed = pages.groupBy("run_id", "page").agg(
        F.first("attempts").alias("landed_attempts"), F.first("http_status").alias("landed_status")
    )
    logged = attempts.groupBy("run_id", "page").agg(
        F.count(F.lit(1)).alias("logged_attempts"),
        F.max_by("http_status", "attempt").alias("logged_status"),
    )
    both = landed.withColumn("_l", F.lit(True)).join(
        logged.withColumn("_g", F.lit(True)), ["run_id", "page"], "full"
    )
    issue = (
        F.when(F.col("_g").isNull(), F.lit("not_logged"))
        .when(F.col("_l").isNull(), F.lit("not_landed"))
        .when(F.col("landed_attempts") != F.col("logged_attempts"), F.lit("count_mismatch"))
        .when(
            ~F.col("landed_status").eqNullSafe(F.col("logged_status")), F.lit("status_mismatch")
        )
    )
    return (
        both.withColumn("issue", issue)
        .where(F.col("issue").isNotNull())
        .select(
            "run_id",
            "page",
            "issue",
            "landed_attempts",
            "logged_attempts",
            "landed_status",
            "logged_status",
        )
    )


def duplicate_landed_pages(pages: DataFrame) -> DataFrame:
    """(run_id, page) pairs landed more than once, and whether all copies are identical.

    Each row is reduced to a SHA-256 digest of all its columns, times to the microsecond, so
    the comparison shuffles 32 bytes per row instead of the page body.
    """
    digest = F.sha2(F.to_json(F.struct(*[F.col(c).cast("string").alias(c) for c in pages.columns])), 256)
    grouped = pages.select("run_id", "page", digest.alias("d")).groupBy("run_id", "page").agg(
        F.count(F.lit(1)).alias("copies"), F.min("d").alias("lo"), F.max("d").alias("hi")
    )
    return grouped.where(F.col("copies") > 1).select(
        "run_id", "page", "copies", (F.col("lo") == F.col("hi")).alias("identical")
    )
