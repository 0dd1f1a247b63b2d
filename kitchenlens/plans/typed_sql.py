"""Reference SQL (DuckDB dialect) for the typed-table and fetch-log jobs.

Each constant states, over the raw tables registered as views under their own
names, what one job of ``kitchenlens.plans.typed`` or ``kitchenlens.plans.fetching``
returns. The test suite runs them with DuckDB and compares the Spark results.
Rounding to two decimals, halves to even, is done on exact integers here too.
"""

from __future__ import annotations


def half_even(num: str, den: str) -> str:
    """SQL for the integer nearest to num / den (den > 0), halves to even; null otherwise."""
    mod = f"(((({num}) % ({den})) + ({den})) % ({den}))"
    quo = f"((({num}) - {mod}) // ({den}))"
    return (
        f"CASE WHEN ({den}) > 0 THEN {quo} + CASE WHEN 2 * {mod} > ({den}) THEN 1 "
        f"WHEN 2 * {mod} = ({den}) AND abs({quo}) % 2 = 1 THEN 1 ELSE 0 END END"
    )


def pct_2dp(part: str, whole: str) -> str:
    """SQL for 100 * part / whole to 2 decimals, halves to even; 0 when whole is 0."""
    return f"CASE WHEN ({whole}) = 0 THEN 0.0 ELSE ({half_even(f'10000 * ({part})', whole)}) / 100.0 END"


def mean_2dp(hundredths_sum: str, count: str) -> str:
    """SQL for the exact mean of values given as a sum of hundredths, to 2 decimals."""
    return f"({half_even(hundredths_sum, count)}) / 100.0"


_READABLE = r"'[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\s+[0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}'"


def _utc(text: str) -> str:
    p = f"regexp_split_to_array({text}, '[^0-9]+')"
    fields = ", ".join(f"CAST({p}[{i}] AS INTEGER)" for i in range(1, 7))
    return (
        f"CASE WHEN regexp_full_match({text}, {_READABLE}) AND CAST({p}[6] AS INTEGER) < 60 "
        f"THEN try_strptime(printf('%04d-%02d-%02d %02d:%02d:%02d', {fields}), '%Y-%m-%d %H:%M:%S') END"
    )


# Current status-4 version of each reference with branch and parsed kitchen times,
# accepted ones only: the typed order facts.
TYPED_FACTS_CTE = f"""
WITH cur AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY reference ORDER BY updated_at DESC) AS _rn
    FROM pos_orders) WHERE _rn = 1
), txt AS (
  SELECT c.reference, c.business_date, c.subtotal_price, c.updated_at,
         c.meta.pos.kitchen_received_at AS tr, c.meta.pos.kitchen_done_at AS td,
         b.reference AS branch_id, b.name_localized AS branch_name, b.branch_key IS NOT NULL AS known
  FROM cur c LEFT JOIN branches b ON c.branch_key = b.branch_key
  WHERE c.status = 4
), parsed AS (
  SELECT *, {_utc('tr')} AS ur, {_utc('td')} AS ud FROM txt
), facts AS (
  SELECT reference AS order_ref, branch_id, branch_name, subtotal_price AS exc_vat_price,
         business_date,
         ur + INTERVAL 3 HOUR AS kitchen_received,
         ud + INTERVAL 3 HOUR AS kitchen_done,
         round_even((epoch(ud) - epoch(ur)) * 5.0 / 3.0, 0) / 100.0 AS period_minutes,
         updated_at
  FROM parsed
  WHERE known
    AND NOT (tr IS NOT NULL AND tr <> '' AND ur IS NULL)
    AND NOT (td IS NOT NULL AND td <> '' AND ud IS NULL)
)
"""

FACT_SELECT = """order_ref, branch_id, branch_name, exc_vat_price, business_date,
  kitchen_received, kitchen_done, period_minutes"""

TABLE_ORDER_FACTS_SQL = TYPED_FACTS_CTE + f"SELECT {FACT_SELECT} FROM facts"

_H = "CAST(round(period_minutes * 100) AS BIGINT)"

TYPED_REPORT_CTE = TYPED_FACTS_CTE + f""",
report AS (
  SELECT business_date, branch_id AS branch_code, branch_name,
    CAST(count(*) AS BIGINT) AS total_orders,
    CAST(count(*) - count(period_minutes) AS BIGINT) AS invalid_orders,
    CAST(count(period_minutes) AS BIGINT) AS valid_orders,
    CAST(count(*) FILTER (WHERE period_minutes > 15) AS BIGINT) AS delayed_orders,
    CAST(sum({_H}) AS BIGINT) AS _h
  FROM facts
  WHERE branch_id IS NOT NULL AND branch_name IS NOT NULL
    AND business_date IN (SELECT business_date FROM facts WHERE period_minutes IS NOT NULL)
  GROUP BY 1, 2, 3
), typed_report AS (
  SELECT business_date, branch_code, branch_name, total_orders, invalid_orders, valid_orders,
    delayed_orders, {pct_2dp('delayed_orders', 'valid_orders')} AS pct_delayed_orders,
    {mean_2dp('_h', 'valid_orders')} AS average_duration_orders
  FROM report
)
"""

TYPED_BRANCH_REPORT_SQL = TYPED_REPORT_CTE + "SELECT * FROM typed_report"

WORST_BRANCHES_DAILY_SQL = TYPED_REPORT_CTE + """
SELECT business_date, CAST(rank AS INTEGER) AS rank, branch_code, branch_name, valid_orders,
  delayed_orders, pct_delayed_orders FROM (
  SELECT *, row_number() OVER (PARTITION BY business_date ORDER BY pct_delayed_orders DESC,
    valid_orders DESC, branch_code, branch_name) AS rank
  FROM typed_report WHERE valid_orders >= 20) WHERE rank <= 5
"""

DAY_OVER_DAY_CHANGE_SQL = TYPED_REPORT_CTE + """
SELECT t.business_date, t.branch_code, t.branch_name,
  t.pct_delayed_orders - y.pct_delayed_orders AS delta_delayed_pct,
  t.average_duration_orders - y.average_duration_orders AS delta_average
FROM typed_report t JOIN typed_report y
  ON t.branch_code = y.branch_code AND t.branch_name = y.branch_name
 AND y.business_date = t.business_date - INTERVAL 1 DAY
"""

ROLLING_7DAY_BRANCH_DELAY_SQL = TYPED_REPORT_CTE + f"""
SELECT t.business_date, t.branch_code, t.branch_name,
  CAST(sum(w.valid_orders) AS BIGINT) AS valid_7d, CAST(sum(w.delayed_orders) AS BIGINT) AS delayed_7d,
  {pct_2dp('sum(w.delayed_orders)', 'sum(w.valid_orders)')} AS delayed_share_7d,
  CAST(count(*) AS INTEGER) AS days_7d
FROM typed_report t JOIN typed_report w
  ON t.branch_code = w.branch_code AND t.branch_name = w.branch_name
 AND w.business_date BETWEEN t.business_date - INTERVAL 6 DAY AND t.business_date
GROUP BY 1, 2, 3
"""

NEGATIVE_DURATION_ORDERS_SQL = TYPED_FACTS_CTE + """
SELECT order_ref, branch_id, business_date, kitchen_received, kitchen_done, period_minutes
FROM facts WHERE period_minutes < 0
"""

OPEN_TICKET_ORDERS_SQL = TYPED_FACTS_CTE + """
SELECT order_ref, branch_id, business_date, period_minutes FROM facts WHERE period_minutes > 120
"""

KITCHEN_LOCAL_DATE_MISMATCH_SQL = TYPED_FACTS_CTE + """
SELECT business_date, CAST(count(*) AS BIGINT) AS valid,
  CAST(count(*) FILTER (WHERE CAST(kitchen_done AS DATE) > business_date) AS BIGINT) AS done_after_date,
  CAST(count(*) FILTER (WHERE CAST(kitchen_done AS DATE) < business_date) AS BIGINT) AS done_before_date
FROM facts WHERE period_minutes IS NOT NULL GROUP BY 1
"""

HOURLY_KITCHEN_LOAD_SQL = TYPED_FACTS_CTE + """
SELECT branch_id, CAST(hour(kitchen_received) AS INTEGER) AS hour, CAST(count(*) AS BIGINT) AS valid_orders,
  CAST(count(*) FILTER (WHERE period_minutes > 15) AS BIGINT) AS delayed_orders,
  avg(period_minutes) AS mean_minutes
FROM facts WHERE period_minutes IS NOT NULL AND branch_id IS NOT NULL GROUP BY 1, 2
"""

DURATION_HISTOGRAM_SQL = TYPED_FACTS_CTE + """
SELECT branch_id, bin_start, CAST(orders AS BIGINT) AS orders,
  orders / sum(orders) OVER (PARTITION BY branch_id) AS share FROM (
  SELECT branch_id, CAST(CASE WHEN period_minutes < 0 THEN -5 WHEN period_minutes >= 120 THEN 120
    ELSE 5 * floor(period_minutes / 5) END AS INTEGER) AS bin_start, count(*) AS orders
  FROM facts WHERE period_minutes IS NOT NULL AND branch_id IS NOT NULL GROUP BY 1, 2)
"""

SLOWEST_ORDERS_TOP10_SQL = TYPED_FACTS_CTE + """
SELECT business_date, branch_id, CAST(rank AS INTEGER) AS rank, order_ref, period_minutes FROM (
  SELECT *, row_number() OVER (PARTITION BY business_date, branch_id
    ORDER BY period_minutes DESC, order_ref) AS rank
  FROM facts WHERE period_minutes IS NOT NULL AND branch_id IS NOT NULL) WHERE rank <= 10
"""

WEEKLY_BRANCH_ROLLUP_SQL = TYPED_FACTS_CTE + f"""
SELECT week_start, branch_code, branch_name, total_orders, invalid_orders, valid_orders, delayed_orders,
  {pct_2dp('delayed_orders', 'valid_orders')} AS pct_delayed_orders,
  {mean_2dp('_h', 'valid_orders')} AS average_duration_orders FROM (
  SELECT CAST(date_trunc('week', business_date) AS DATE) AS week_start, branch_id AS branch_code, branch_name,
    CAST(count(*) AS BIGINT) AS total_orders,
    CAST(count(*) - count(period_minutes) AS BIGINT) AS invalid_orders,
    CAST(count(period_minutes) AS BIGINT) AS valid_orders,
    CAST(count(*) FILTER (WHERE period_minutes > 15) AS BIGINT) AS delayed_orders,
    CAST(sum({_H}) AS BIGINT) AS _h
  FROM facts WHERE branch_id IS NOT NULL AND branch_name IS NOT NULL GROUP BY 1, 2, 3)
"""

MONTHLY_CHAIN_SUMMARY_SQL = TYPED_FACTS_CTE + f"""
SELECT month, total_orders, valid_orders, delayed_orders,
  {pct_2dp('delayed_orders', 'valid_orders')} AS pct_delayed_orders,
  {mean_2dp('_h', 'valid_orders')} AS average_duration_orders, branches FROM (
  SELECT CAST(date_trunc('month', business_date) AS DATE) AS month,
    CAST(count(*) AS BIGINT) AS total_orders, CAST(count(period_minutes) AS BIGINT) AS valid_orders,
    CAST(count(*) FILTER (WHERE period_minutes > 15) AS BIGINT) AS delayed_orders,
    CAST(sum({_H}) AS BIGINT) AS _h, CAST(count(DISTINCT branch_id) AS BIGINT) AS branches
  FROM facts GROUP BY 1)
"""

PRICE_BAND_DELAY_SQL = TYPED_FACTS_CTE + f"""
SELECT band, valid_orders, delayed_orders, {pct_2dp('delayed_orders', 'valid_orders')} AS delayed_pct,
  mean_minutes FROM (
  SELECT CASE WHEN exc_vat_price IS NULL THEN 'unknown' WHEN exc_vat_price < 25 THEN 'under_25'
    WHEN exc_vat_price < 50 THEN '25_50' WHEN exc_vat_price < 100 THEN '50_100'
    WHEN exc_vat_price < 200 THEN '100_200' ELSE '200_plus' END AS band,
    CAST(count(*) AS BIGINT) AS valid_orders,
    CAST(count(*) FILTER (WHERE period_minutes > 15) AS BIGINT) AS delayed_orders,
    avg(period_minutes) AS mean_minutes
  FROM facts WHERE period_minutes IS NOT NULL GROUP BY 1)
"""

DELAY_BY_KITCHEN_LOAD_SQL = TYPED_FACTS_CTE + f""",
t AS (SELECT * FROM facts WHERE period_minutes >= 0 AND branch_id IS NOT NULL),
loads AS (
  SELECT a.order_ref, a.branch_id, a.period_minutes, count(b.order_ref) AS open_tickets
  FROM t a LEFT JOIN t b ON a.branch_id = b.branch_id
   AND b.kitchen_received < a.kitchen_received AND b.kitchen_done > a.kitchen_received
  GROUP BY 1, 2, 3),
g AS (
  SELECT branch_id, CAST(open_tickets AS BIGINT) AS open_tickets, CAST(count(*) AS BIGINT) AS orders,
    CAST(count(*) FILTER (WHERE period_minutes > 15) AS BIGINT) AS delayed_orders, CAST(sum({_H}) AS BIGINT) AS _h
  FROM loads GROUP BY 1, 2)
SELECT branch_id, open_tickets, orders, delayed_orders, {pct_2dp('delayed_orders', 'orders')} AS pct_delayed_orders,
  {mean_2dp('_h', 'orders')} AS average_duration_orders
FROM g
"""

PEAK_ADJUSTED_DELAYS_SQL = TYPED_FACTS_CTE + """,
t AS (
  SELECT CAST(date_trunc('month', business_date) AS DATE) AS month, branch_id,
    dayofweek(kitchen_received) AS weekday, hour(kitchen_received) AS hour, CAST(period_minutes > 15 AS INTEGER) AS late
  FROM facts WHERE period_minutes IS NOT NULL AND branch_id IS NOT NULL),
chain AS (SELECT month, weekday, hour, avg(late) AS rate FROM t GROUP BY 1, 2, 3),
g AS (
  SELECT month, branch_id, CAST(count(*) AS BIGINT) AS valid_orders, CAST(sum(late) AS BIGINT) AS delayed_orders,
    sum(rate) AS expected_delayed
  FROM t JOIN chain USING (month, weekday, hour) GROUP BY 1, 2)
SELECT *, CASE WHEN expected_delayed > 0 THEN delayed_orders / expected_delayed END AS delay_ratio FROM g
"""

DELAY_CHANGE_DRIVERS_SQL = TYPED_FACTS_CTE + """,
w AS (
  SELECT CAST(date_trunc('week', business_date) AS DATE) AS week, branch_id, count(*) AS n,
    count(*) FILTER (WHERE period_minutes > 15) AS d
  FROM facts WHERE period_minutes IS NOT NULL AND branch_id IS NOT NULL GROUP BY 1, 2),
c AS (SELECT week, sum(n) AS n, sum(d) AS d FROM w GROUP BY 1),
weeks AS (
  SELECT b.week AS week, a.week AS earlier, a.n AS n0, b.n AS n1, a.d / a.n AS r0, b.d / b.n AS r1
  FROM c a JOIN c b ON b.week = a.week + INTERVAL 7 DAY),
branch AS (
  SELECT DISTINCT weeks.*, w.branch_id FROM weeks JOIN w ON w.week IN (weeks.week, weeks.earlier)),
s AS (
  SELECT b.week, b.branch_id, coalesce(p.n, 0) AS previous_orders, coalesce(q.n, 0) AS orders,
    coalesce(p.n, 0) / b.n0 AS s0, coalesce(q.n, 0) / b.n1 AS s1,
    coalesce(p.d / p.n, q.d / q.n) AS r0, coalesce(q.d / q.n, p.d / p.n) AS r1, b.r0 + b.r1 AS chain
  FROM branch b LEFT JOIN w p ON p.week = b.earlier AND p.branch_id = b.branch_id
  LEFT JOIN w q ON q.week = b.week AND q.branch_id = b.branch_id)
SELECT week AS week_start, branch_id, CAST(previous_orders AS BIGINT) AS previous_orders, CAST(orders AS BIGINT) AS orders,
  100 * (s0 + s1) / 2 * (r1 - r0) AS rate_effect, 100 * (s1 - s0) * (r0 + r1 - chain) / 2 AS mix_effect
FROM s
"""

ORDERS_AFTER_REFERENCE_SQL = TYPED_FACTS_CTE + f"""
SELECT {FACT_SELECT} FROM facts WHERE business_date = DATE '2025-10-15' AND order_ref > 0
"""

LATEST_ORDER_VERSIONS_SQL = """
SELECT reference, business_date, subtotal_price, branch_key, status, created_at, updated_at, meta,
  versions, first_seen_at FROM (
  SELECT *, row_number() OVER (PARTITION BY reference ORDER BY updated_at DESC) AS _rn,
    CAST(count(DISTINCT updated_at) OVER (PARTITION BY reference) AS BIGINT) AS versions,
    min(updated_at) OVER (PARTITION BY reference) AS first_seen_at
  FROM pos_orders) WHERE _rn = 1
"""

VOIDED_AFTER_REPORT_SQL = """
WITH v AS (
  SELECT reference, arg_min(status, updated_at) AS first_status, arg_max(status, updated_at) AS last_status,
    arg_max(business_date, updated_at) AS business_date, arg_max(branch_key, updated_at) AS branch_key,
    min(updated_at) AS first_updated_at, max(updated_at) AS last_updated_at
  FROM pos_orders GROUP BY reference)
SELECT reference, business_date, branch_key, first_status, last_status, first_updated_at, last_updated_at
FROM v WHERE first_status = 4 AND last_status <> 4
"""

STATUS_MIX_DAILY_SQL = """
WITH cur AS (SELECT reference, arg_max(business_date, updated_at) AS business_date,
                    arg_max(status, updated_at) AS status FROM pos_orders GROUP BY reference)
SELECT business_date, status, CAST(count(*) AS BIGINT) AS orders,
  count(*) / sum(count(*)) OVER (PARTITION BY business_date) AS share
FROM cur GROUP BY 1, 2
"""

ORPHAN_BRANCH_ORDERS_SQL = """
WITH cur AS (SELECT reference, arg_max(branch_key, updated_at) AS branch_key,
                    arg_max(business_date, updated_at) AS business_date,
                    arg_max(status, updated_at) AS status, max(updated_at) AS updated_at
             FROM pos_orders GROUP BY reference)
SELECT reference, branch_key, business_date, updated_at FROM cur
WHERE status = 4 AND (branch_key IS NULL OR branch_key NOT IN (SELECT branch_key FROM branches))
"""

LATE_SYNCED_ORDERS_SQL = """
WITH v AS (SELECT DISTINCT reference, updated_at, business_date FROM pos_orders),
c AS (SELECT *, CAST(business_date + INTERVAL 1 DAY AS TIMESTAMP) + INTERVAL 1 HOUR AS cutoff FROM v)
SELECT business_date, CAST(count(*) AS BIGINT) AS versions,
  CAST(count(*) FILTER (WHERE updated_at > cutoff) AS BIGINT) AS late_versions,
  CAST(count(DISTINCT reference) FILTER (WHERE updated_at > cutoff) AS BIGINT) AS late_orders,
  max(CASE WHEN updated_at > cutoff THEN epoch_us(updated_at - cutoff) / 3600000000.0 END) AS max_late_hours
FROM c GROUP BY 1
"""

KITCHEN_TIME_PARSING_SQL = f"""
WITH t AS (
  SELECT meta.pos.kitchen_received_at AS text FROM pos_orders
  UNION ALL SELECT meta.pos.kitchen_done_at FROM pos_orders),
c AS (SELECT text, CAST(count(*) AS BIGINT) AS occurrences FROM t WHERE text IS NOT NULL GROUP BY text),
p AS (SELECT *, {_utc('text')} AS utc FROM c)
SELECT text, occurrences,
  CASE WHEN text = '' THEN 'missing' WHEN utc IS NOT NULL THEN 'ok' ELSE 'bad' END AS outcome,
  utc, utc + INTERVAL 3 HOUR AS local
FROM p
"""

APPROX_BUSIEST_BRANCHES_SQL = """
SELECT CAST(rank AS INTEGER) AS rank, branch_key, approx_rows FROM (
  SELECT branch_key, CAST(count(*) AS BIGINT) AS approx_rows,
    row_number() OVER (ORDER BY count(*) DESC, branch_key) AS rank
  FROM pos_orders WHERE branch_key IS NOT NULL GROUP BY branch_key) WHERE rank <= 10
"""

FETCH_RETRY_STATS_SQL = """
WITH p AS (
  SELECT run_id, page, count(*) AS requests, count(*) FILTER (WHERE http_status = 429) AS rate_limited,
    arg_max(http_status, attempt) AS final_status, sum(wait_s) AS wait_s, sum(elapsed_ms) AS elapsed_ms,
    min(requested_at) AS first_at, max(requested_at) AS last_at
  FROM fetch_attempts GROUP BY run_id, page),
r AS (
  SELECT run_id, sum(requests) AS requests, sum(rate_limited) AS rate_limited,
    count(*) FILTER (WHERE final_status <> 200) AS pages_given_up, sum(wait_s) AS total_wait_s,
    sum(elapsed_ms) AS total_elapsed_ms, min(first_at) AS first_request_at, max(last_at) AS last_request_at
  FROM p GROUP BY run_id)
SELECT f.run_id, f.account_id, CAST(coalesce(r.requests, 0) AS BIGINT) AS requests,
  CAST(coalesce(r.rate_limited, 0) AS BIGINT) AS rate_limited,
  CAST(coalesce(r.pages_given_up, 0) AS BIGINT) AS pages_given_up,
  coalesce(r.total_wait_s, 0.0) AS total_wait_s,
  CAST(coalesce(r.total_elapsed_ms, 0) AS BIGINT) AS total_elapsed_ms,
  r.first_request_at, r.last_request_at
FROM fetch_runs f LEFT JOIN r USING (run_id)
"""

LATEST_RUNS_SQL = """
WITH e AS (SELECT DISTINCT run_id FROM order_pages WHERE http_status = 200),
ranked AS (
  SELECT f.*, row_number() OVER (PARTITION BY account_id, business_date
    ORDER BY started_at DESC, run_id DESC) AS _rn
  FROM fetch_runs f WHERE run_id IN (SELECT run_id FROM e)),
n AS (SELECT account_id, business_date, CAST(count(*) AS BIGINT) AS runs_fetched
      FROM fetch_runs GROUP BY 1, 2)
SELECT r.account_id, r.business_date, r.run_id, r.started_at, r.last_page, r.stop_reason, n.runs_fetched
FROM ranked r JOIN n USING (account_id, business_date) WHERE r._rn = 1
"""

UNFETCHED_ACCOUNT_DAYS_SQL = """
WITH span AS (SELECT account_id, min(business_date) AS lo, max(business_date) AS hi
              FROM fetch_runs GROUP BY account_id),
days AS (SELECT account_id, CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS business_date
         FROM span),
ok AS (SELECT DISTINCT account_id, business_date FROM fetch_runs
       WHERE run_id IN (SELECT run_id FROM order_pages WHERE http_status = 200)),
n AS (SELECT account_id, business_date, count(*) AS runs FROM fetch_runs GROUP BY 1, 2)
SELECT d.account_id, d.business_date, CAST(coalesce(n.runs, 0) AS BIGINT) AS runs
FROM days d LEFT JOIN n USING (account_id, business_date)
WHERE NOT EXISTS (SELECT 1 FROM ok WHERE ok.account_id = d.account_id AND ok.business_date = d.business_date)
"""

REPORT_LABELS_SQL = """
SELECT DISTINCT as_of, CAST(as_of - INTERVAL 1 DAY AS DATE) AS business_date,
  'kitchen_performance_report_' || strftime(as_of - INTERVAL 1 DAY, '%Y-%m-%d') AS report_name
FROM fetch_runs
"""

ATTEMPT_LOG_RECONCILIATION_SQL = """
WITH l AS (SELECT run_id, page, any_value(attempts) AS landed_attempts, any_value(http_status) AS landed_status
           FROM order_pages GROUP BY 1, 2),
g AS (SELECT run_id, page, CAST(count(*) AS BIGINT) AS logged_attempts,
             arg_max(http_status, attempt) AS logged_status FROM fetch_attempts GROUP BY 1, 2),
b AS (SELECT coalesce(l.run_id, g.run_id) AS run_id, coalesce(l.page, g.page) AS page, l.landed_attempts,
             g.logged_attempts, l.landed_status, g.logged_status, l.run_id IS NOT NULL AS in_l,
             g.run_id IS NOT NULL AS in_g
      FROM l FULL JOIN g ON l.run_id = g.run_id AND l.page = g.page),
i AS (SELECT *, CASE WHEN NOT in_g THEN 'not_logged' WHEN NOT in_l THEN 'not_landed'
                     WHEN landed_attempts <> logged_attempts THEN 'count_mismatch'
                     WHEN landed_status IS DISTINCT FROM logged_status THEN 'status_mismatch' END AS issue
      FROM b)
SELECT run_id, page, issue, landed_attempts, logged_attempts, landed_status, logged_status
FROM i WHERE issue IS NOT NULL
"""

DUPLICATE_LANDED_PAGES_SQL = """
SELECT run_id, page, CAST(count(*) AS BIGINT) AS copies,
  count(DISTINCT (run_id, account_id, business_date, page, http_status, attempts, fetched_at, body)) = 1
    AS identical
FROM order_pages GROUP BY run_id, page HAVING count(*) > 1
"""

# Query name -> reference SQL.
REFERENCE_SQL = {
    "table_order_facts": TABLE_ORDER_FACTS_SQL,
    "typed_branch_report": TYPED_BRANCH_REPORT_SQL,
    "worst_branches_daily": WORST_BRANCHES_DAILY_SQL,
    "day_over_day_change": DAY_OVER_DAY_CHANGE_SQL,
    "rolling_7day_branch_delay": ROLLING_7DAY_BRANCH_DELAY_SQL,
    "negative_duration_orders": NEGATIVE_DURATION_ORDERS_SQL,
    "open_ticket_orders": OPEN_TICKET_ORDERS_SQL,
    "kitchen_local_date_mismatch": KITCHEN_LOCAL_DATE_MISMATCH_SQL,
    "hourly_kitchen_load": HOURLY_KITCHEN_LOAD_SQL,
    "duration_histogram": DURATION_HISTOGRAM_SQL,
    "slowest_orders_top10": SLOWEST_ORDERS_TOP10_SQL,
    "weekly_branch_rollup": WEEKLY_BRANCH_ROLLUP_SQL,
    "monthly_chain_summary": MONTHLY_CHAIN_SUMMARY_SQL,
    "price_band_delay": PRICE_BAND_DELAY_SQL,
    "delay_by_kitchen_load": DELAY_BY_KITCHEN_LOAD_SQL,
    "peak_adjusted_delays": PEAK_ADJUSTED_DELAYS_SQL,
    "delay_change_drivers": DELAY_CHANGE_DRIVERS_SQL,
    "orders_after_reference": ORDERS_AFTER_REFERENCE_SQL,
    "latest_order_versions": LATEST_ORDER_VERSIONS_SQL,
    "voided_after_report": VOIDED_AFTER_REPORT_SQL,
    "status_mix_daily": STATUS_MIX_DAILY_SQL,
    "orphan_branch_orders": ORPHAN_BRANCH_ORDERS_SQL,
    "late_synced_orders": LATE_SYNCED_ORDERS_SQL,
    "kitchen_time_parsing": KITCHEN_TIME_PARSING_SQL,
    "approx_busiest_branches": APPROX_BUSIEST_BRANCHES_SQL,
    "fetch_retry_stats": FETCH_RETRY_STATS_SQL,
    "latest_runs": LATEST_RUNS_SQL,
    "unfetched_account_days": UNFETCHED_ACCOUNT_DAYS_SQL,
    "report_labels": REPORT_LABELS_SQL,
    "attempt_log_reconciliation": ATTEMPT_LOG_RECONCILIATION_SQL,
    "duplicate_landed_pages": DUPLICATE_LANDED_PAGES_SQL,
}
