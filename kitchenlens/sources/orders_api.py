"""Reading the paged orders API as a Spark data source.

``spark.read.format("kitchen_orders_api")`` fetches one business day of orders, one
row per page: business_date, page, http_status, attempts, fetched_at and the raw
body. Page 1 is fetched while planning, to learn ``last_page`` (planning fails if
it cannot be fetched); the remaining pages are split into ``parallelism`` ranges
that executors fetch. Each task paces its requests and retries rate-limited
pages with growing waits, then lands the page with its final status, so failed
pages are visible to the page audit instead of silently missing.

Options: ``base_url``, ``business_date`` (yyyy-MM-dd), ``status`` (default 4),
``delay_s`` (pause between pages, default 2), ``max_attempts`` (default 3),
``backoff_s`` (first wait after a 429, doubling, default 4), ``parallelism``
(default 1), ``timeout_s`` (default 60), ``token_env`` (name of the environment
variable holding the bearer token on executors, default ORDERS_API_TOKEN),
``after_reference`` (order cursor: only orders with a larger reference, as the older
job requested), ``only_pages`` (comma
list: fetch exactly these pages, as a restarted fetch does, without re-reading page 1).

``targets`` (JSON list of ``{"base_url", "business_date", "run_id", "account_id"}``)
fetches many account-days in one read: each becomes a task that fetches page 1,
learns ``last_page`` and walks the remaining pages with the same pacing, so
accounts are fetched in parallel while each account's request rate stays paced.
A target with ``pages`` (list of numbers) fetches these pages alone.
Rows carry ``run_id`` and ``account_id`` (from ``run_id``/``account_id`` options in
single-day mode), matching the landed order_pages layout.

``transport`` (``module:class``) replaces the HTTP client where an API needs another one. The class
takes the options and has ``get(business_date, status, page)``, which returns status and body.
"""

from __future__ import annotations

import datetime as dt
import importlib
import json
import os
import time
import urllib.error
import urllib.parse
import urllib.request
from dataclasses import dataclass

from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition
from pyspark.sql.types import StructType

PAGE_SCHEMA = (
    "run_id bigint, account_id bigint, business_date date, page int, http_status int, attempts int, "
    "fetched_at timestamp_ntz, body string"
)
RATE_LIMITED = 429


class HttpTransport:
    """GET a page of ``/orders`` with the report's filters and a bearer token."""

    def __init__(self, base_url: str, token: str | None, timeout_s: float, after_reference: str | None = None):
        self.base_url = base_url.rstrip("/")
        self.token = token
        self.timeout_s = timeout_s
        self.after_reference = after_reference

    def get(self, business_date: str, status: int, page: int) -> tuple[int, str]:
        params = {
            "page": page,
            "filter[business_date]": business_date,
            "filter[status]": str(status),
            "include": "branch",
            "sort": "-created_at",
        }
        if self.after_reference not in (None, ""):
            params["filter[reference_after]"] = self.after_reference
        query = urllib.parse.urlencode(params)
        req = urllib.request.Request(f"{self.base_url}/orders?{query}")
        if self.token:
            req.add_header("Authorization", f"Bearer {self.token}")
        try:
            with urllib.request.urlopen(req, timeout=self.timeout_s) as resp:
                return resp.status, resp.read().decode("utf-8", errors="replace")
        except urllib.error.HTTPError as err:
            return err.code, err.read().decode("utf-8", errors="replace")


def make_transport(options: dict):
    """What sends the requests: HTTP, or the class that the option ``transport`` names."""
    if named := options.get("transport"):
        module, name = named.split(":")
        return getattr(importlib.import_module(module), name)(options)
    token = os.environ.get(options.get("token_env", "ORDERS_API_TOKEN"))
    return HttpTransport(options["base_url"], token, float(options.get("timeout_s", 60)), options.get("after_reference"))


@dataclass
class PageRange(InputPartition):
    """Pages of one business day fetched by one task (page 1 already fetched while planning)."""

    pages: list[int]
    first: tuple[int, int, str, str] | None = None


@dataclass
class AccountDay(InputPartition):
    """One account-day fetched from page 1 to its last page by one task."""

    base_url: str
    business_date: str
    run_id: int | None
    account_id: int | None
    pages: list[int] | None = None  # these pages alone, as when a fetch is resumed


def fetch_page(transport, business_date: str, status: int, page: int, max_attempts: int,
               backoff_s: float, sleep=time.sleep) -> tuple[int, int, str]:
    """(final status, attempts, body) of one page; 429s are retried with doubling waits."""
    attempt = 0
    while True:
        attempt += 1
        code, body = transport.get(business_date, status, page)
        if code != RATE_LIMITED or attempt >= max_attempts:
            if code == RATE_LIMITED:
                sleep(backoff_s * 2 ** (attempt - 1))
            return code, attempt, body
        sleep(backoff_s * 2 ** (attempt - 1))


def _now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


def _last_page(body: str) -> int:
    """The last page that page 1 states; without it the rest of the day would go missing."""
    try:
        return int(json.loads(body)["meta"]["last_page"])
    except (ValueError, KeyError, TypeError) as error:
        raise RuntimeError("page 1 doesn't say how many pages there are") from error


class OrdersApiReader(DataSourceReader):
    """Plans page ranges or account-days and fetches them on executors."""

    def __init__(self, options: dict):
        self.options = options
        self.day = options.get("business_date", "")
        self.status = int(options.get("status", 4))
        self.delay_s = float(options.get("delay_s", 2))
        self.max_attempts = int(options.get("max_attempts", 3))
        self.backoff_s = float(options.get("backoff_s", 4))
        self.parallelism = max(1, int(options.get("parallelism", 1)))

    def _ids(self) -> tuple[int | None, int | None]:
        run, account = self.options.get("run_id"), self.options.get("account_id")
        return (int(run) if run else None), (int(account) if account else None)

    def partitions(self):
        targets = self.options.get("targets")
        if targets:
            return [AccountDay(t["base_url"], t["business_date"], t.get("run_id"), t.get("account_id"), t.get("pages"))
                    for t in json.loads(targets)]
        only = self.options.get("only_pages")
        if only:
            listed = sorted({int(p) for p in only.split(",") if p.strip()})
            n = min(self.parallelism, len(listed))
            return [PageRange(listed[i::n]) for i in range(n)]
        transport = make_transport(self.options)
        code, attempts, body = fetch_page(transport, self.day, self.status, 1, self.max_attempts,
                                          self.backoff_s)
        if code != 200:
            raise RuntimeError(f"page 1 of {self.day} failed with HTTP {code}; nothing fetched")
        first = (code, attempts, body, dt.datetime.now(dt.timezone.utc).replace(tzinfo=None).isoformat())
        last = _last_page(body)
        rest = list(range(2, last + 1))
        n = min(self.parallelism, max(1, len(rest)))
        ranges = [rest[i::n] for i in range(n)]
        return [PageRange([1] + ranges[0], first)] + [PageRange(r) for r in ranges[1:] if r]

    def read(self, partition):
        if isinstance(partition, AccountDay):
            yield from self._read_account_day(partition)
            return
        transport = make_transport(self.options)
        day = dt.date.fromisoformat(self.day)
        run, account = self._ids()
        pause = self.delay_s * self.parallelism
        for i, page in enumerate(partition.pages):
            if page == 1 and partition.first is not None:
                code, attempts, body, at = partition.first
                yield (run, account, day, 1, code, attempts, dt.datetime.fromisoformat(at), body)
                continue
            if i:
                time.sleep(pause)
            code, attempts, body = fetch_page(transport, self.day, self.status, page,
                                              self.max_attempts, self.backoff_s)
            yield (run, account, day, page, code, attempts, _now(), body)

    def _read_account_day(self, target: AccountDay):
        """Fetch one account-day from page 1 to its last page, or its listed pages, pacing between pages.

        A failed page 1 is landed with its status and ends a whole account-day; other
        failed pages are landed and the walk goes on, so the audit sees every gap.
        """
        transport = make_transport({**self.options, "base_url": target.base_url})
        day = dt.date.fromisoformat(target.business_date)
        pages = list(target.pages or [1])
        for i, page in enumerate(pages):
            if i:
                time.sleep(self.delay_s)
            code, attempts, body = fetch_page(transport, target.business_date, self.status, page,
                                              self.max_attempts, self.backoff_s)
            yield (target.run_id, target.account_id, day, page, code, attempts, _now(), body)
            if page == 1 and code == 200 and not target.pages:
                pages.extend(range(2, _last_page(body) + 1))


class OrdersApiDataSource(DataSource):
    """``spark.read.format("kitchen_orders_api")``: one business day of API pages."""

    @classmethod
    def name(cls) -> str:
        return "kitchen_orders_api"

    def schema(self) -> StructType | str:
        return PAGE_SCHEMA

    def reader(self, schema: StructType) -> DataSourceReader:
        return OrdersApiReader(dict(self.options))


def register(spark) -> None:
    """Make the ``kitchen_orders_api`` format available in ``spark``."""
    from kitchenlens.session import ship_package

    ship_package(spark)
    spark.dataSource.register(OrdersApiDataSource)
