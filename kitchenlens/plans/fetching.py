"""Jobs over the fetcher's own records: runs, landed pages and the request log.

Each function takes the session and the folder holding the tables and returns a
lazy DataFrame; see ``kitchenlens.operators.runs`` for the operators.
"""

from __future__ import annotations

import datetime as dt
import logging
import time
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kitchenlens.operators import runs as ops
from kitchenlens.plans.daily import DailyReport, run_daily_report
from kitchenlens.sources.pages import PAGE_OK, label_pages
from kitchenlens.sources.tables import SCHEMAS, read_table, table_path
from kitchenlens.streaming.common import is_dir

log = logging.getLogger(__name__)


def _runs_pages(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "fetch_runs"), read_table(spark, data_dir, "order_pages")


def latest_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The run whose pages the reports use, per account and business date."""
    return ops.latest_runs(*_runs_pages(spark, data_dir))


def audit_fetched_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every expected page of every run labelled ok, failed, unparseable or missing."""
    return ops.audit_fetched_pages(*_runs_pages(spark, data_dir))


def run_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run: page counts by label and whether the run is complete."""
    return ops.run_completeness(*_runs_pages(spark, data_dir))


def resume_order_fetch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pages a restarted fetch must request for each account and day."""
    return ops.resume_order_fetch(*_runs_pages(spark, data_dir))


def unfetched_account_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Account-days in each account's span without a usable fetch, to queue for fetching."""
    return ops.unfetched_account_days(*_runs_pages(spark, data_dir))


def fetch_retry_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run: requests, rate-limit responses, pages given up and time waited."""
    return ops.fetch_retry_stats(
        read_table(spark, data_dir, "fetch_attempts"), read_table(spark, data_dir, "fetch_runs")
    )


def attempt_log_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """(run, page) pairs where landed pages and the request log disagree."""
    return ops.attempt_log_reconciliation(
        read_table(spark, data_dir, "order_pages"), read_table(spark, data_dir, "fetch_attempts")
    )


def duplicate_landed_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pages landed more than once within one run."""
    return ops.duplicate_landed_pages(read_table(spark, data_dir, "order_pages"))


def fetch_day(spark: SparkSession, base_url: str, day: dt.date, landing_dir: str, run_id: int,
              account_id: int, status: int = 4, delay_s: float = 2.0, max_attempts: int = 3,
              backoff_s: float = 4.0, parallelism: int = 1, token_env: str = "ORDERS_API_TOKEN",
              only_pages: list[int] | None = None, after_reference: int | None = None,
              runs_dir: str | None = None, portion: int = 200, transport: str = "") -> None:
    """Fetch one business day from the orders API and append every response to ``landing_dir``.

    Pages land in portions of ``portion``, so a fetch that dies keeps what came before. The run's row is
    appended to the fetch_runs table at ``runs_dir`` before the first request, and again when the
    number of pages is known and when the run ends: a run that died shows there and can be resumed. The reports use
    only pages of runs with such a row, so without ``runs_dir`` the caller has to write it. ``only_pages`` are
    fetched as they are, without asking page 1 how many there are. A failed page 1 lands and then raises.
    """
    from kitchenlens.sources.orders_api import register

    register(spark)
    run = RunRecord(spark, runs_dir, [(run_id, account_id, day)], status, after_reference)

    def land(pages: list[int]) -> None:
        # Each read of the source calls the API again, so it is read once and landed.
        (spark.read.format("kitchen_orders_api")
         .option("base_url", base_url).option("business_date", day.isoformat())
         .option("run_id", str(run_id)).option("account_id", str(account_id))
         .option("status", str(status)).option("delay_s", str(delay_s))
         .option("max_attempts", str(max_attempts)).option("backoff_s", str(backoff_s))
         .option("parallelism", str(parallelism)).option("token_env", token_env)
         .option("only_pages", ",".join(map(str, pages))).option("transport", transport)
         .option("after_reference", "" if after_reference is None else str(after_reference))
         .load().write.mode("append").parquet(landing_dir))

    run.write()
    if only_pages:
        land(only_pages)
    else:
        land([1])
        last_page = run.last_pages(landing_dir).first()
        if last_page is None:
            run.write(landing_dir, ended=True)
            raise RuntimeError(f"page 1 of {day} failed or doesn't say how many pages there are; nothing else fetched")
        run.write(landing_dir)
        rest = range(2, last_page.last_page + 1)
        for start in range(0, len(rest), portion):
            time.sleep(delay_s)
            land(list(rest[start:start + portion]))
    run.write(landing_dir, ended=True)


def _utc_now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


@dataclass
class RunRecord:
    """Writes the states of runs (run_id, account_id, business_date) that start together to fetch_runs."""

    spark: SparkSession
    runs_dir: str | None
    runs: list[tuple[int, int, dt.date]]
    status: int
    after_reference: int | None = None
    started_at: dt.datetime = field(default_factory=_utc_now)

    def last_pages(self, landing_dir: str) -> DataFrame:
        """The last page that each run's own good pages state; runs without one are absent."""
        days = [day for *_, day in self.runs]
        runs = self.spark.createDataFrame([(run_id,) for run_id, *_ in self.runs], "run_id bigint")
        return (
            self.spark.read.schema(SCHEMAS["order_pages"]).parquet(landing_dir)
            .where((F.col("http_status") == 200) & F.col("business_date").between(min(days), max(days)))
            .join(runs, "run_id", "left_semi").groupBy("run_id")
            .agg(F.max(F.get_json_object("body", "$.meta.last_page").try_cast("int")).alias("last_page"))
            .where(F.col("last_page").isNotNull())
        )

    def write(self, landing_dir: str | None = None, ended: bool = False) -> None:
        """Append the state of every run; with ``landing_dir``, including its last page."""
        if not self.runs_dir:
            return
        runs = self.spark.createDataFrame(self.runs, "run_id bigint, account_id bigint, business_date date")
        known = runs.withColumn("last_page", F.lit(None)) if landing_dir is None else runs.join(self.last_pages(landing_dir), "run_id", "left")
        rows = known.withColumns({
            "as_of": F.date_add("business_date", 1),
            "status_filter": F.lit(self.status),
            "after_reference": F.lit(self.after_reference),
            "report_layout": F.lit(None),
            "started_at": F.lit(self.started_at.isoformat()),
            "ended_at": F.lit(_utc_now().isoformat() if ended else None),
            "stop_reason": F.when(F.col("last_page").isNull(), "http_error") if ended else F.lit(None),
        })
        layout = SCHEMAS["fetch_runs"]
        (rows.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in layout]).coalesce(1)
         .write.mode("append").parquet(self.runs_dir))


def fetch_days(spark: SparkSession, targets: list[dict], landing_dir: str, status: int = 4,
               delay_s: float = 2.0, max_attempts: int = 3, backoff_s: float = 4.0,
               token_env: str = "ORDERS_API_TOKEN", runs_dir: str | None = None, transport: str = "") -> None:
    """Fetch many account-days in one job and append every response to ``landing_dir``.

    ``targets``: dicts with base_url, business_date (yyyy-MM-dd), run_id and account_id, and
    pages where only some are wanted. Each account-day is one task; accounts run in parallel,
    pages of one account are paced as the API asks. ``runs_dir`` is as for ``fetch_day``.
    """
    import json

    from kitchenlens.sources.orders_api import register

    register(spark)
    run = RunRecord(spark, runs_dir, [(t["run_id"], t["account_id"], dt.date.fromisoformat(t["business_date"])) for t in targets], status)
    run.write()
    (spark.read.format("kitchen_orders_api")
     .option("targets", json.dumps(targets)).option("status", str(status))
     .option("delay_s", str(delay_s)).option("max_attempts", str(max_attempts))
     .option("backoff_s", str(backoff_s)).option("token_env", token_env).option("transport", transport)
     .load().write.mode("append").parquet(landing_dir))
    run.write(landing_dir, ended=True)


def queue_unfetched_days(spark: SparkSession, data_dir: str, queue_dir: str) -> DataFrame:
    """Append the account-days that have no usable fetch to the fetch queue at ``queue_dir``."""
    days = unfetched_account_days(spark, data_dir).withColumn("queued_at", F.localtimestamp())
    days.write.mode("append").parquet(queue_dir)
    return spark.read.parquet(queue_dir)


def resume_fetches(spark: SparkSession, data_dir: str, base_url_of, landing_dir: str,
                   next_run_id: int, days: list[dt.date] | None = None, accounts: list[int] | None = None,
                   **fetch_options) -> int:
    """Refetch only the pages each account-day's newest run lacks; pages already ok are kept.

    Every such account-day becomes a new run that is whole by itself: the pages already ok are
    landed again under its id, beside the refetched ones, so a page that first failed and then
    succeeded counts as ok. Where no page told how many there are, the whole day is fetched.
    ``base_url_of(account_id)`` gives the API address (and credentials live in the executor
    environment); ``days`` and ``accounts`` limit what is resumed; ``fetch_options`` are those of
    ``fetch_days``. Returns the next free run id.
    """
    runs, pages = _runs_pages(spark, data_dir)
    for column, wanted in (("business_date", days), ("account_id", accounts)):
        if wanted is not None:
            runs, pages = runs.where(F.col(column).isin(wanted)), pages.where(F.col(column).isin(wanted))
    last_pages = runs.groupBy(F.col("run_id").alias("from_run_id")).agg(F.max("last_page").alias("last_page"))
    todo = (
        ops.resume_order_fetch(runs, pages).groupBy("account_id", "business_date", "from_run_id")
        .agg(F.sort_array(F.collect_set("page")).alias("pages")).join(last_pages, "from_run_id")
        .orderBy("account_id", "business_date").collect()
    )
    if not todo:
        return next_run_id
    numbered = list(enumerate(todo, start=next_run_id))
    resumed = spark.createDataFrame([(row.from_run_id, run_id) for run_id, row in numbered if row.last_page],
                                    "run_id bigint, new_run_id bigint")
    kept = label_pages(pages.join(resumed, "run_id")).where(F.col("page_status") == PAGE_OK)
    (kept.withColumn("run_id", F.col("new_run_id")).select(*pages.columns)
     .write.mode("append").parquet(landing_dir))
    fetch_days(spark, [{"base_url": base_url_of(row.account_id), "business_date": row.business_date.isoformat(),
                        "run_id": run_id, "account_id": row.account_id,
                        "pages": list(row.pages) if row.last_page else None} for run_id, row in numbered],
               landing_dir, **fetch_options)
    return next_run_id + len(todo)


def fetch_day_report(spark: SparkSession, data_dir: str, out_dir: str, base_url: str, day: dt.date, account_id: int,
                     resumes: int = 2, **fetch_options) -> DailyReport | None:
    """Fetch an account's business day into the tables at ``data_dir`` and write that day's branch report.

    A fetch that stops, or leaves pages out, is resumed up to ``resumes`` times, each time for the missing pages
    alone. If some are still missing, the report isn't written and IncompleteFetchError tells so.
    ``fetch_options`` are those that ``fetch_day`` and ``fetch_days`` share.
    """
    landing, runs_dir = table_path(data_dir, "order_pages"), table_path(data_dir, "fetch_runs")
    options = {"runs_dir": runs_dir, **fetch_options}
    known = read_table(spark, data_dir, "fetch_runs") if is_dir(spark, runs_dir) else None
    run_id = 1 + ((known.agg(F.max("run_id")).first()[0] or 0) if known is not None else 0)
    try:
        fetch_day(spark, base_url, day, landing, run_id, account_id, **options)
    except Exception as stopped:  # whatever stopped it, the run's row and pages tell what is left to do
        if not resumes:
            raise
        log.warning("the fetch of %s stopped and will be resumed: %s", day, stopped)
    for _ in range(resumes):
        following = resume_fetches(spark, data_dir, lambda _: base_url, landing, run_id + 1, [day], [account_id], **options)
        if following == run_id + 1:
            break
        run_id = following - 1
    return run_daily_report(spark, data_dir, out_dir, day + dt.timedelta(days=1))
