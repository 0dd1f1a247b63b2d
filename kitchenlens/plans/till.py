"""Jobs that compare the tills' own order log with the orders of the API pages.

Each function takes the session and the folder holding the tables and returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kitchenlens.operators import till_orders
from kitchenlens.operators.page_orders import accepted_orders, order_outcomes
from kitchenlens.plans.daily import page_inputs
from kitchenlens.sources.tables import read_table


def _entries_and_accepted(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "till_entries"), accepted_orders(order_outcomes(*page_inputs(spark, data_dir)))


def match_till_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales missing from the reports, reported orders no till knows, and orders with two prices."""
    return till_orders.match_till_orders(*_entries_and_accepted(spark, data_dir))


def ticket_gap_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders that reached the kitchen over 15 minutes after the till created them."""
    return till_orders.ticket_gap_orders(*_entries_and_accepted(spark, data_dir))


def customer_wait_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily branch report of the whole wait, from the till to the finished order."""
    return till_orders.customer_wait_report(*_entries_and_accepted(spark, data_dir))


def explain_missing_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Why each till order that the branch reports leave out is missing from them."""
    runs, pages = page_inputs(spark, data_dir)
    return till_orders.explain_missing_orders(read_table(spark, data_dir, "till_entries"), order_outcomes(runs, pages), runs, pages)
