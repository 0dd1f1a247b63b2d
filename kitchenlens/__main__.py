"""Command line: ``python -m kitchenlens <job> ...`` or ``spark-submit kitchenlens/__main__.py <job> ...``.

Jobs:
  daily     write yesterday's report for --as-of (fails on an incomplete fetch unless --allow-partial)
  backfill  write the report of every business date found in the landed pages
  facts     write the typed order facts and the orders set aside
  fetch     fetch one business day from the orders API into a landing folder
  resume    fetch the pages that earlier fetches of an account left out
  report    fetch one business day, resuming if it stops, and write its report
"""

from __future__ import annotations

import argparse
import datetime as dt
import sys

from pyspark.sql import SparkSession


def main(argv: list[str] | None = None) -> int:
    """Parse the command line, run one job and return the exit status."""
    parser = argparse.ArgumentParser(prog="kitchenlens")
    sub = parser.add_subparsers(dest="job", required=True)
    daily_p = sub.add_parser("daily")
    daily_p.add_argument("--tables", required=True)
    daily_p.add_argument("--out", required=True)
    daily_p.add_argument("--as-of", type=dt.date.fromisoformat, default=dt.date.today())
    daily_p.add_argument("--layout", choices=["v1", "v2"], default="v2")
    daily_p.add_argument("--format", choices=["parquet", "csv"], default="parquet")
    daily_p.add_argument("--allow-partial", action="store_true")
    back_p = sub.add_parser("backfill")
    back_p.add_argument("--tables", required=True)
    back_p.add_argument("--out", required=True)
    back_p.add_argument("--format", choices=["parquet", "csv"], default="parquet")
    facts_p = sub.add_parser("facts")
    facts_p.add_argument("--tables", required=True)
    facts_p.add_argument("--out", required=True)
    fetch_p = sub.add_parser("fetch")
    fetch_p.add_argument("--base-url", required=True)
    fetch_p.add_argument("--day", type=dt.date.fromisoformat, required=True)
    fetch_p.add_argument("--landing", required=True)
    fetch_p.add_argument("--run-id", type=int, required=True)
    fetch_p.add_argument("--account-id", type=int, required=True)
    fetch_p.add_argument("--runs", required=True, help="the fetch_runs table, which gets the run's row")
    fetch_p.add_argument("--after-reference", type=int, help="only orders with a larger reference")
    fetch_p.add_argument("--parallelism", type=int, default=1)
    for job in ("resume", "report"):
        job_p = sub.add_parser(job)
        job_p.add_argument("--base-url", required=True)
        job_p.add_argument("--tables", required=True, help="folder of order_pages and fetch_runs")
        job_p.add_argument("--account-id", type=int, required=True)
        job_p.add_argument("--day", type=dt.date.fromisoformat, required=job == "report", help="business date; by default all")
        if job == "resume":
            job_p.add_argument("--next-run-id", type=int, required=True)
        else:
            job_p.add_argument("--out", required=True)
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"kitchenlens-{args.job}").getOrCreate()
    if args.job == "daily":
        from kitchenlens.plans.daily import run_daily_report

        report = run_daily_report(spark, args.tables, args.out, args.as_of, args.layout,
                                  allow_partial=args.allow_partial, fmt=args.format)
        print(report.name if report else f"no timed orders on {args.as_of - dt.timedelta(days=1)}; nothing written")
    elif args.job == "backfill":
        from kitchenlens.plans.daily import page_inputs
        from kitchenlens.plans.page_feed import run_backfill

        runs, pages = page_inputs(spark, args.tables)
        print(f"wrote {len(run_backfill(spark, runs, pages, args.out, args.format))} business dates")
    elif args.job == "facts":
        from kitchenlens.plans.typed import run_typed_facts

        run_typed_facts(spark, args.tables, args.out)
    elif args.job == "fetch":
        from kitchenlens.plans.fetching import fetch_day

        fetch_day(spark, args.base_url, args.day, args.landing, args.run_id, args.account_id,
                  parallelism=args.parallelism, after_reference=args.after_reference, runs_dir=args.runs)
    elif args.job == "resume":
        from kitchenlens.plans.fetching import resume_fetches
        from kitchenlens.sources.tables import table_path

        following = resume_fetches(spark, args.tables, lambda _: args.base_url, table_path(args.tables, "order_pages"),
                                   args.next_run_id, [args.day] if args.day else None, [args.account_id],
                                   runs_dir=table_path(args.tables, "fetch_runs"))
        print(f"resumed {following - args.next_run_id} account-days")
    elif args.job == "report":
        from kitchenlens.plans.fetching import fetch_day_report

        report = fetch_day_report(spark, args.tables, args.out, args.base_url, args.day, args.account_id)
        print(report.name if report else f"no timed orders on {args.day}; nothing written")
    return 0


if __name__ == "__main__":
    sys.exit(main())
