"""Order elements of API pages: accept or reject each, and build the typed order fact.

An order element is a JSON object inside a page's ``data`` array. It is classified
on its VARIANT value, which keeps the difference between an absent key and a key
holding null:

* ``missing_key``: reference, business_date, subtotal_price or branch is absent;
  branch is null or not an object; or branch lacks reference or name_localized.
* ``bad_meta``: meta is present but null or not an object, or meta.pos is present
  but null or not an object.
* ``bad_timestamp``: a kitchen time that is not empty-like (null, '', 0, false, [],
  {}) and is not a readable UTC clock text.

The first reason that applies wins. Accepted elements become the eight-column
order fact with kitchen times on the local wall clock. Everything is a column
expression, so extraction is one narrow stage fused with the page scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kitchenlens.functions.timeparse import (
    DEFAULT_ZONE,
    duration_minutes,
    kitchen_fields,
    utc_from_fields,
    utc_to_local,
)

FACT_COLUMNS = [
    "order_ref",
    "branch_id",
    "branch_name",
    "exc_vat_price",
    "business_date",
    "kitchen_received",
    "kitchen_done",
    "period_minutes",
]

MISSING_KEY = "missing_key"
BAD_META = "bad_meta"
BAD_TIMESTAMP = "bad_timestamp"
UNPARSEABLE_PAGE = "unparseable_page"

# Where each kitchen clock reading sits inside an order element.
KITCHEN_PATHS = {
    "received": "$.meta.pos.kitchen_received_at",
    "done": "$.meta.pos.kitchen_done_at",
}


# Members of an order element that classification and the fact read.
MEMBER_PATHS = {
    "ref": "$.reference",
    "bd": "$.business_date",
    "price": "$.subtotal_price",
    "branch": "$.branch",
    "bref": "$.branch.reference",
    "bname": "$.branch.name_localized",
    "meta": "$.meta",
    "pos": "$.meta.pos",
    "kr": KITCHEN_PATHS["received"],
    "kd": KITCHEN_PATHS["done"],
}


def _m(name: str) -> Column:
    return F.col(f"_m_{name}")


def _k(name: str) -> Column:
    return F.col(f"_k_{name}")


def _empty_like(v: Column, kind: Column, text: Column) -> Column:
    """True for values a kitchen time treats as not given: absent, null, '', 0, false, [] or {}."""
    return F.coalesce(
        v.isNull()
        | (kind == "VOID")
        | ((kind == "STRING") & (text == ""))
        | ((kind != "STRING") & (F.try_variant_get(v, "$", "double") == 0))
        | (kind.startswith("ARRAY<") & (F.array_size(F.try_variant_get(v, "$", "array<variant>")) == 0))
        | (kind == "OBJECT<>"),
        F.lit(False),
    )


def classify_elements(elements: DataFrame, keep: list[str], zone: str = DEFAULT_ZONE,
                      with_created_at: bool = False) -> DataFrame:
    """Turn element rows (``keep`` columns plus ``pos`` and VARIANT ``e``) into outcome rows.

    Output: ``keep``, ``pos``, ``reject_reason`` (null when accepted), ``raw`` (the
    element as JSON text, only for rejects) and the eight fact columns (null for rejects).
    ``with_created_at`` adds the local ``created_at``, null where it is missing or unreadable.

    The work is staged so each JSON member is looked up once and each derived value
    computed once: every stage reads the columns of the one before. The last stage
    emits its row through ``inline``, which keeps the optimizer from copying the
    classification into later filters.
    """
    e = F.col("e")
    base = [*keep, "pos"]
    members = elements.select(
        *base, "e", *[F.variant_get(e, path, "variant").alias(f"_m_{n}") for n, path in MEMBER_PATHS.items()]
    )
    kinds = members.select(
        "*", *[F.schema_of_variant(_m(n)).alias(f"_k_{n}") for n in ("branch", "meta", "pos", "kr", "kd")]
    )
    texts = kinds.select(
        "*",
        *[F.when(_k(n) == "STRING", F.try_variant_get(_m(n), "$", "string")).alias(f"_t_{n}")
          for n in ("kr", "kd")],
    )
    fields = texts.select(
        "*",
        *[_empty_like(_m(n), _k(n), F.col(f"_t_{n}")).alias(f"_e_{n}") for n in ("kr", "kd")],
        *[kitchen_fields(F.col(f"_t_{n}")).alias(f"_f_{n}") for n in ("kr", "kd")],
    )
    readings = fields.select(
        "*", *[utc_from_fields(F.col(f"_f_{n}")).alias(f"_u_{n}") for n in ("kr", "kd")]
    )
    missing = (
        _m("ref").isNull() | _m("bd").isNull() | _m("price").isNull()
        | ~F.coalesce(_k("branch").startswith("OBJECT<"), F.lit(False))
        | _m("bref").isNull() | _m("bname").isNull()
    )
    meta_obj = F.coalesce(_k("meta").startswith("OBJECT<"), F.lit(False))
    pos_obj = F.coalesce(_k("pos").startswith("OBJECT<"), F.lit(False))
    bad_meta = (_m("meta").isNotNull() & ~meta_obj) | (meta_obj & _m("pos").isNotNull() & ~pos_obj)
    bad_time = (~F.col("_e_kr") & F.col("_u_kr").isNull()) | (~F.col("_e_kd") & F.col("_u_kd").isNull())
    reason = (
        F.when(missing, F.lit(MISSING_KEY))
        .when(bad_meta, F.lit(BAD_META))
        .when(bad_time, F.lit(BAD_TIMESTAMP))
    )
    reasoned = readings.select("*", reason.alias("reject_reason"))
    ok = F.col("reject_reason").isNull()
    received = F.when(~F.col("_e_kr"), F.col("_u_kr"))
    done = F.when(~F.col("_e_kd"), F.col("_u_kd"))
    facts = {
        "order_ref": F.try_variant_get(_m("ref"), "$", "bigint"),
        "branch_id": F.try_variant_get(_m("bref"), "$", "string"),
        "branch_name": F.try_variant_get(_m("bname"), "$", "string"),
        "exc_vat_price": F.try_variant_get(_m("price"), "$", "double"),
        "business_date": F.try_variant_get(_m("bd"), "$", "date"),
        "kitchen_received": utc_to_local(received, zone),
        "kitchen_done": utc_to_local(done, zone),
        "period_minutes": duration_minutes(received, done),
    }
    if with_created_at:
        text = F.try_variant_get(e, "$.created_at", "string")
        facts["created_at"] = utc_to_local(utc_from_fields(kitchen_fields(text)), zone)
    row = F.struct(
        F.col("reject_reason").alias("reject_reason"),
        F.when(~ok, F.to_json(e)).alias("raw"),
        *[F.when(ok, c).alias(name) for name, c in facts.items()],
    )
    return reasoned.select(*base, F.inline(F.array(row)))


def outcome_label(reject_reason: Column, period_minutes: Column) -> Column:
    """'rejected', 'valid' (has a preparation time) or 'invalid' (accepted without one)."""
    return (
        F.when(reject_reason.isNotNull(), F.lit("rejected"))
        .when(period_minutes.isNotNull(), F.lit("valid"))
        .otherwise(F.lit("invalid"))
    )


def classify_documents(docs: DataFrame, json_col: str, keep: list[str],
                       zone: str = DEFAULT_ZONE) -> DataFrame:
    """Classify order documents given as JSON text (one order per row).

    Same rules as for page elements; ``pos`` is null. Adds ``outcome``.
    """
    elements = docs.select(*keep, F.lit(None).cast("int").alias("pos"),
                           F.try_parse_json(F.col(json_col)).alias("e"))
    out = classify_elements(elements, keep, zone)
    return out.withColumn("outcome", outcome_label(F.col("reject_reason"), F.col("period_minutes")))
