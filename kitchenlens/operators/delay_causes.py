"""Why orders are late: the kitchen's load, the time of the week, and which branches moved the chain.

Every operator takes order facts and first reduces them to counts per branch and a small key (a second,
an hour of the week, a week), combined in each task before the shuffle. Windows then see these counts
alone, so a branch with a third of all orders needs no special care.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kitchenlens.functions.rounding import hundredths, mean_of_hundredths, percent_2dp
from kitchenlens.operators.analytics import timed, week_start
from kitchenlens.operators.summary import DEFAULT_THRESHOLD
from kitchenlens.session import cut_lineage

EARLIER = (Window.unboundedPreceding, -1)


def delay_by_kitchen_load(facts: DataFrame, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Per branch and number of tickets open when an order reaches the kitchen: orders, delayed share, mean minutes.

    A ticket counts as open for orders received strictly after it and strictly before it is done. Tickets
    are summed per second, running sums stay within a day, and each day starts from the tickets that
    earlier days left open, so no task sorts a branch's whole history.
    """
    received, done, minutes = F.col("kitchen_received"), F.col("kitchen_done"), F.col("period_minutes")
    lasting = (done > received).cast("long")  # a ticket done in its own second is never open for others
    none = F.lit(0).cast("long")
    events = timed(facts).where(minutes >= 0).select("branch_id", F.inline(F.array(
        F.struct(received.alias("at"), lasting.alias("opened"), none.alias("closed"), minutes.alias("period_minutes")),
        F.struct(done.alias("at"), none.alias("opened"), lasting.alias("closed"), F.lit(None).cast("double").alias("period_minutes")))))
    # Written once: the days and the seconds both read it.
    seconds = cut_lineage(events.groupBy("branch_id", "at").agg(
        (F.sum("opened") - F.sum("closed")).alias("change"), F.sum("closed").alias("closed"),
        F.count(minutes).alias("orders"), F.count_if(minutes > threshold).alias("delayed"),
        F.sum(hundredths(minutes)).alias("hundredths"),
    ).withColumn("day", F.to_date("at")))
    days = seconds.groupBy("branch_id", "day").agg(F.sum("change").alias("change"))
    by_day = Window.partitionBy("branch_id").orderBy("day").rowsBetween(*EARLIER)
    days = days.select("branch_id", "day", F.coalesce(F.sum("change").over(by_day), none).alias("left_open"))
    in_day = Window.partitionBy("branch_id", "day").orderBy("at").rowsBetween(*EARLIER)
    open_before = F.coalesce(F.sum("change").over(in_day), none) - F.col("closed")
    loads = (seconds.withColumn("open_before", open_before).where(F.col("orders") > 0).join(days, ["branch_id", "day"])
             .groupBy("branch_id", (F.col("left_open") + F.col("open_before")).alias("open_tickets"))
             .agg(*[F.sum(c).alias(c) for c in ("orders", "delayed", "hundredths")]))
    return loads.select(
        "branch_id", "open_tickets", "orders", F.col("delayed").alias("delayed_orders"),
        percent_2dp(F.col("delayed"), F.col("orders")).alias("pct_delayed_orders"),
        mean_of_hundredths(F.col("hundredths"), F.col("orders")).alias("average_duration_orders"))


def peak_adjusted_delays(facts: DataFrame, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Per month and branch: delayed orders against those that the chain's rates predict for its hours.

    The chain's rate is taken for each month, weekday and local hour of receipt, over all branches. A
    ratio above 1 means more delays than the branch's busy hours explain; it is null where none are expected.
    """
    slot = ["month", "weekday", "hour"]
    counts = timed(facts).groupBy(
        F.trunc("business_date", "month").alias("month"), F.weekday("kitchen_received").alias("weekday"),
        F.hour("kitchen_received").alias("hour"), "branch_id",
    ).agg(F.count(F.lit(1)).alias("orders"), F.count_if(F.col("period_minutes") > threshold).alias("delayed"))
    chain = Window.partitionBy(*slot)
    expected = F.col("orders") * F.sum("delayed").over(chain) / F.sum("orders").over(chain)
    return counts.withColumn("expected", expected).groupBy("month", "branch_id").agg(
        F.sum("orders").alias("valid_orders"), F.sum("delayed").alias("delayed_orders"),
        F.sum("expected").alias("expected_delayed"),
    ).withColumn("delay_ratio", F.try_divide(F.col("delayed_orders").cast("double"), F.col("expected_delayed")))


def delay_change_drivers(facts: DataFrame, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """What each branch added to the change of the chain's delayed share from one week to the next.

    In percentage points: ``rate_effect`` by being late more or less often, ``mix_effect`` by taking a larger
    or smaller part of the orders. Over a week's branches both add up to the chain's change. A
    branch without orders in one of the weeks is taken at its rate in the other. Weeks start on
    Monday; a week without orders, and the one after it, are left out.
    """
    weekly = timed(facts).groupBy(week_start(F.col("business_date")).alias("week_start"), "branch_id").agg(
        F.count(F.lit(1)).alias("orders"), F.count_if(F.col("period_minutes") > threshold).alias("delayed"))
    none = F.lit(0).cast("long")

    def as_part_of(week, *counts):
        names = ("previous_orders", "previous_delayed", "orders", "delayed")
        return F.struct(week.alias("week_start"), *[c.alias(n) for n, c in zip(names, counts, strict=True)])

    # Each week's counts stand once for that week and once as the week before the next.
    pairs = weekly.select("branch_id", F.inline(F.array(
        as_part_of(F.col("week_start"), none, none, F.col("orders"), F.col("delayed")),
        as_part_of(F.date_add("week_start", 7), F.col("orders"), F.col("delayed"), none, none))))
    counts = ["previous_orders", "previous_delayed", "orders", "delayed"]
    branches = pairs.groupBy("week_start", "branch_id").agg(*[F.sum(c).alias(c) for c in counts])
    chain = Window.partitionBy("week_start")
    both = branches.select("*", *[F.sum(c).over(chain).alias(f"chain_{c}") for c in counts]).where(
        "chain_previous_orders > 0 and chain_orders > 0")
    before, now = F.try_divide("previous_delayed", "previous_orders"), F.try_divide("delayed", "orders")
    rate0, rate1 = F.coalesce(before, now), F.coalesce(now, before)
    part0, part1 = F.col("previous_orders") / F.col("chain_previous_orders"), F.col("orders") / F.col("chain_orders")
    chain_rates = F.col("chain_previous_delayed") / F.col("chain_previous_orders") + F.col("chain_delayed") / F.col("chain_orders")
    return both.select(
        "week_start", "branch_id", "previous_orders", "orders",
        (50 * (part0 + part1) * (rate1 - rate0)).alias("rate_effect"),
        (50 * (part1 - part0) * (rate0 + rate1 - chain_rates)).alias("mix_effect"))
