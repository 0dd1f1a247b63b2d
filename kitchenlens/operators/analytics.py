"""Kitchen analytics over order facts.

Every operator takes order facts (the eight-column fact table) and returns a
small result. Where a group can be large (a busy branch, a busy day) the work is
arranged so no group travels whole to one task:

* counts, sums and quantile sketches combine partially before the shuffle;
* top-k and per-branch samples use ``row_number() <= k``, which Spark plans with a
  partial per-task group limit before the exchange;
* the concurrency peak first sums ticket openings and closings per second, so a
  group is at most the number of distinct seconds in a day, whatever the volume.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kitchenlens.functions.rounding import hundredths, mean_of_hundredths, percent_2dp
from kitchenlens.operators.summary import DEFAULT_THRESHOLD

def _pm() -> Column:
    return F.col("period_minutes")


def timed(facts: DataFrame, need_branch: bool = True) -> DataFrame:
    """Facts with a preparation time (and a branch code when ``need_branch``)."""
    cond = _pm().isNotNull()
    if need_branch:
        cond = cond & F.col("branch_id").isNotNull()
    return facts.where(cond)


def hourly_kitchen_load(facts: DataFrame, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Per branch and local hour of ticket receipt: timed orders, late ones and mean minutes."""
    return timed(facts).groupBy("branch_id", F.hour("kitchen_received").alias("hour")).agg(
        F.count(F.lit(1)).alias("valid_orders"),
        F.count_if(_pm() > threshold).alias("delayed_orders"),
        F.avg(_pm()).alias("mean_minutes"),
    )


def duration_bin(m: Column, width: int = 5, cap: int = 120) -> Column:
    """Five-minute bin start; -5 collects negative durations and ``cap`` the long tail."""
    return (
        F.when(m < 0, F.lit(-width))
        .when(m >= cap, F.lit(cap))
        .otherwise((F.floor(m / width) * width).cast("int"))
        .cast("int")
    )


def duration_histogram(facts: DataFrame) -> DataFrame:
    """Per branch, orders per five-minute bin of preparation time and each bin's share."""
    counts = timed(facts).groupBy("branch_id", duration_bin(_pm()).alias("bin_start")).agg(
        F.count(F.lit(1)).alias("orders")
    )
    branch_total = F.sum("orders").over(Window.partitionBy("branch_id"))
    return counts.select("branch_id", "bin_start", "orders", (F.col("orders") / branch_total).alias("share"))


def slowest_orders(facts: DataFrame, k: int = 10) -> DataFrame:
    """Per business date and branch, the k slowest timed orders (ties by order_ref)."""
    w = Window.partitionBy("business_date", "branch_id").orderBy(F.desc("period_minutes"), "order_ref")
    ranked = timed(facts).select(
        "business_date", "branch_id", "order_ref", "period_minutes", F.row_number().over(w).alias("rank")
    )
    return ranked.where(F.col("rank") <= k).select(
        "business_date", "branch_id", "rank", "order_ref", "period_minutes"
    )


def worst_branches(report: DataFrame, k: int = 5, min_valid: int = 20) -> DataFrame:
    """Per business date, the k branches with the highest delayed share among those with enough timed orders."""
    w = Window.partitionBy("business_date").orderBy(
        F.desc("pct_delayed_orders"), F.desc("valid_orders"), "branch_code", "branch_name"
    )
    ranked = report.where(F.col("valid_orders") >= min_valid).withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= k).select(
        "business_date", "rank", "branch_code", "branch_name", "valid_orders", "delayed_orders",
        "pct_delayed_orders",
    )


def period_summary(facts: DataFrame, period: Column, name: str,
                   threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Branch summary over any period (week, month...): the daily report's columns, every named branch."""
    named = facts.where(F.col("branch_id").isNotNull() & F.col("branch_name").isNotNull())
    m = named.groupBy(period.alias(name), "branch_id", "branch_name").agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.count_if(_pm().isNull()).alias("invalid_orders"),
        F.count(_pm()).alias("valid_orders"),
        F.count_if(_pm() > threshold).alias("delayed_orders"),
        F.sum(hundredths(_pm())).alias("_h"),
    )
    return m.select(
        name,
        F.col("branch_id").alias("branch_code"),
        "branch_name",
        "total_orders",
        "invalid_orders",
        "valid_orders",
        "delayed_orders",
        percent_2dp(F.col("delayed_orders"), F.col("valid_orders")).alias("pct_delayed_orders"),
        mean_of_hundredths(F.col("_h"), F.col("valid_orders")).alias("average_duration_orders"),
    )


def week_start(day: Column) -> Column:
    """Monday on or before ``day``."""
    return F.date_trunc("week", day).cast("date")


def weekly_branch_rollup(facts: DataFrame, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Per ISO week (starting Monday) and branch, the daily report's columns over the week."""
    return period_summary(facts, week_start(F.col("business_date")), "week_start", threshold)


def monthly_chain_summary(facts: DataFrame, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Per calendar month, chain-wide totals, delayed share, mean minutes and active branches.

    Distinct branches are counted in two steps (month and branch, then month) so
    the count stays a plain partial aggregation.
    """
    month = F.trunc("business_date", "month").alias("month")
    per_branch = facts.groupBy(month, "branch_id").agg(
        F.count(F.lit(1)).alias("_t"),
        F.count(_pm()).alias("_v"),
        F.count_if(_pm() > threshold).alias("_d"),
        F.sum(hundredths(_pm())).alias("_h"),
    )
    m = per_branch.groupBy("month").agg(
        F.sum("_t").cast("long").alias("total_orders"),
        F.sum("_v").cast("long").alias("valid_orders"),
        F.sum("_d").cast("long").alias("delayed_orders"),
        F.sum("_h").alias("_h"),
        F.count("branch_id").alias("branches"),
    )
    return m.select(
        "month", "total_orders", "valid_orders", "delayed_orders",
        percent_2dp(F.col("delayed_orders"), F.col("valid_orders")).alias("pct_delayed_orders"),
        mean_of_hundredths(F.col("_h"), F.col("valid_orders")).alias("average_duration_orders"),
        "branches",
    )


def rolling_delay(report: DataFrame, days: int = 7) -> DataFrame:
    """Per report row, the branch's delayed share over the trailing ``days`` calendar days."""
    w = (
        Window.partitionBy("branch_code", "branch_name")
        .orderBy(F.unix_date("business_date"))
        .rangeBetween(-(days - 1), 0)
    )
    valid = F.sum("valid_orders").over(w)
    delayed = F.sum("delayed_orders").over(w)
    out = report.select(
        "business_date", "branch_code", "branch_name",
        valid.cast("long").alias("valid_7d"), delayed.cast("long").alias("delayed_7d"),
        F.count(F.lit(1)).over(w).cast("int").alias("days_7d"),
    )
    return out.select(
        "business_date", "branch_code", "branch_name", "valid_7d", "delayed_7d",
        percent_2dp(F.col("delayed_7d"), F.col("valid_7d")).alias("delayed_share_7d"), "days_7d",
    )


def day_over_day(report: DataFrame) -> DataFrame:
    """Per report row with a row for the same branch the day before: change of share and mean."""
    keys = ["branch_code", "branch_name"]
    today = report.select("business_date", *keys, "pct_delayed_orders", "average_duration_orders")
    yesterday = report.select(
        F.date_add("business_date", 1).alias("business_date"), *keys,
        F.col("pct_delayed_orders").alias("_p"), F.col("average_duration_orders").alias("_a"),
    )
    return today.join(yesterday, ["business_date", *keys]).select(
        "business_date", *keys,
        (F.col("pct_delayed_orders") - F.col("_p")).alias("delta_delayed_pct"),
        (F.col("average_duration_orders") - F.col("_a")).alias("delta_average"),
    )


# Price bands before tax, as (label, upper bound exclusive); the last band is open.
PRICE_BANDS = [("under_25", 25), ("25_50", 50), ("50_100", 100), ("100_200", 200)]
TOP_PRICE_BAND = "200_plus"


def price_band(p: Column) -> Column:
    """Band label of a price before tax; null prices are 'unknown'."""
    band = F.when(p.isNull(), F.lit("unknown"))
    for label, upper in PRICE_BANDS:
        band = band.when(p < upper, F.lit(label))
    return band.otherwise(F.lit(TOP_PRICE_BAND))


def price_band_delay(facts: DataFrame, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Delayed share and mean minutes of timed orders per band of price before tax."""
    m = timed(facts, need_branch=False).groupBy(price_band(F.col("exc_vat_price")).alias("band")).agg(
        F.count(F.lit(1)).alias("valid_orders"),
        F.count_if(_pm() > threshold).alias("delayed_orders"),
        F.avg(_pm()).alias("mean_minutes"),
    )
    return m.select(
        "band", "valid_orders", "delayed_orders",
        percent_2dp(F.col("delayed_orders"), F.col("valid_orders")).alias("delayed_pct"), "mean_minutes",
    )


def kitchen_concurrency_peak(facts: DataFrame) -> DataFrame:
    """Per branch and business date, the most tickets open at once and when that first happened.

    A ticket is open over [received, done). Openings (+1) and closings (-1) are summed
    per instant first, so equal instants close before they open and the running
    total at an instant is exactly the number of open tickets there.
    """
    t = facts.where(F.col("branch_id").isNotNull() & _pm().isNotNull() & (_pm() >= 0))
    keys = ["branch_id", "business_date"]
    events = t.select(
        *keys,
        F.inline(F.array(
            F.struct(F.col("kitchen_received").alias("at"), F.lit(1).alias("d")),
            F.struct(F.col("kitchen_done").alias("at"), F.lit(-1).alias("d")),
        )),
    )
    net = events.groupBy(*keys, "at").agg(F.sum("d").alias("d"))
    running = F.sum("d").over(
        Window.partitionBy(*keys).orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    )
    levels = net.select(*keys, "at", running.alias("open"))
    best = levels.groupBy(*keys).agg(
        F.max("open").alias("peak_open"),
        F.min_by("at", F.struct(-F.col("open"), F.col("at"))).alias("_at"),
    )
    return best.select(
        *keys,
        F.col("peak_open").cast("long").alias("peak_open"),
        F.when(F.col("peak_open") > 0, F.col("_at")).alias("peak_at"),
    )


def duration_percentiles(facts: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per branch: timed orders and approximate 50th, 90th and 95th percentile minutes.

    ``percentile_approx`` merges mergeable quantile sketches, with rank error at most
    n / accuracy, so a busy branch never gathers its values in one place.
    """
    q = F.percentile_approx(_pm(), [0.5, 0.9, 0.95], accuracy)
    m = timed(facts).groupBy("branch_id").agg(F.count(F.lit(1)).alias("valid_orders"), q.alias("_q"))
    return m.select(
        "branch_id", "valid_orders",
        F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p95"),
    )


def sample_per_branch(facts: DataFrame, k: int = 20, seed: int = 42) -> DataFrame:
    """Uniform sample without replacement of min(k, n) timed orders per branch.

    Each order gets a seeded hash as its random key and the k smallest keys per branch
    are kept, the classic bottom-k sample; the same seed gives the same rows.
    """
    key = F.xxhash64(F.lit(seed), F.col("order_ref"))
    w = Window.partitionBy("branch_id").orderBy(key, "order_ref")
    picked = timed(facts).withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= k)
    return picked.drop("_r")


def prep_time_anomalies(facts: DataFrame, min_orders: int = 10, k: float = 3.0) -> DataFrame:
    """Branch-days whose median minutes sit far above that branch's usual days (median + k * MAD)."""
    days = timed(facts).groupBy("branch_id", "business_date").agg(
        F.count(F.lit(1)).alias("_n"),
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY period_minutes)").alias("day_median"),
    ).where(F.col("_n") >= min_orders)
    center = days.groupBy("branch_id").agg(
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY day_median)").alias("center")
    )
    with_center = days.join(center, "branch_id")
    mad = with_center.groupBy("branch_id").agg(
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY abs(day_median - center))").alias("mad")
    )
    out = with_center.join(mad, "branch_id")
    anomalous = F.when(F.col("mad") == 0, F.col("day_median") > F.col("center")).otherwise(
        F.col("day_median") > F.col("center") + k * F.col("mad")
    )
    return out.select("branch_id", "business_date", "day_median", "center", "mad", anomalous.alias("anomalous"))
