"""Landed responses of the paged orders API.

The fetcher lands every HTTP response as one row of ``order_pages``: the run,
the page number, the final status and the raw body. This module turns those
rows into page labels and order elements with native JSON (VARIANT) functions,
so a body is parsed once, on the executor that scans it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PAGE_OK = "ok"
PAGE_FAILED = "failed"
PAGE_UNPARSEABLE = "unparseable"
PAGE_MISSING = "missing"


# Stands after the body while it is parsed, so that text after its JSON value shows.
BODY_END = "end of body"


def data_array(body: Column) -> Column:
    """The ``data`` member as ARRAY<VARIANT>; null unless the whole body is one JSON object with a data array.

    The parser stops after the first value, so the body is parsed as the first of exactly two
    elements. A body that repeats a key is not valid.
    """
    both = F.try_variant_get(F.try_parse_json(F.concat(F.lit("["), body, F.lit(f',"{BODY_END}"]'))), "$", "array<variant>")
    data = F.transform(F.array(both), lambda x: F.when(
        (F.size(x) == 2) & (F.try_variant_get(F.get(x, F.lit(1)), "$", "string") == BODY_END),
        F.try_variant_get(F.get(x, F.lit(0)), "$.data", "array<variant>")))
    return F.get(data, F.lit(0))


def page_status(http_status: Column, data: Column) -> Column:
    """'failed' for a non-200 response, 'unparseable' for a 200 without a usable data array, else 'ok'."""
    return (
        F.when(http_status != 200, F.lit(PAGE_FAILED))
        .when(data.isNull(), F.lit(PAGE_UNPARSEABLE))
        .otherwise(F.lit(PAGE_OK))
    )


def label_pages(pages: DataFrame) -> DataFrame:
    """Add ``data`` (the order array or null) and ``page_status`` to landed page rows.

    Parsing is a narrow, per-row step: no shuffle, and the body is only parsed for
    status-200 rows. The parsed array leaves through ``inline``, so filters on it or
    on the label (the page-status filter, the non-empty check Spark adds before an
    explode) stay above the parse instead of being pushed down with a copy of it.
    """
    data = F.when(F.col("http_status") == 200, data_array(F.col("body")))
    parsed = pages.select("*", F.inline(F.array(F.struct(data.alias("data")))))
    return parsed.withColumn("page_status", page_status(F.col("http_status"), F.col("data")))


def page_elements(labelled: DataFrame, keep: list[str]) -> DataFrame:
    """One row per element of ``data`` of ok pages: ``keep`` columns, ``pos`` (0-based) and ``e``."""
    return labelled.where(F.col("page_status") == PAGE_OK).select(
        *keep, F.posexplode("data").alias("pos", "e")
    )
