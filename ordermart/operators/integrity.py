"""Integrity and cleanliness reports over the raw tables.

These size the clean-up work before staging: orphans between tables, contradictory
order timelines, payments that do not match items, misspelt place names, exact
repeats, and rows that break staging rules.
"""

from __future__ import annotations

import sys

import unicodedata

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

from ordermart.functions import exact_sum
from ordermart.operators.enrich import ORDER_STATUSES
from ordermart.sources.raw import NATURAL_KEYS, RAW_COLUMNS

# Functions of this module run inside Python tasks; ship them by value so executors
# need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _long(row: DataFrame, pairs: list[tuple[str, str]], name_col: str, value_col: str) -> DataFrame:
    """One row per (label, column of a one-row aggregate)."""
    return row.select(
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(label).alias(name_col), F.col(c).cast("bigint").alias(value_col))
                    for label, c in pairs
                ]
            )
        )
    )


def orphans(child: DataFrame, child_key: str, parent: DataFrame, parent_key: str,
            relation: str) -> DataFrame:
    """Child rows whose non-NULL key has no parent, and the distinct such keys."""
    parents = parent.select(F.col(parent_key).alias("_k")).where(F.col("_k").isNotNull())
    missing = child.select(F.col(child_key).alias("_k")).where(F.col("_k").isNotNull()).join(
        parents.distinct(), "_k", "left_anti"
    )
    return missing.agg(
        F.count(F.lit(1)).alias("orphan_rows"), F.count_distinct("_k").alias("orphan_keys")
    ).select(F.lit(relation).alias("relation"), "orphan_rows", "orphan_keys")


def referential_integrity_report(raw: dict[str, DataFrame]) -> DataFrame:
    """Orphan rows and keys for each relation between the raw tables."""
    o, i, p, r = (raw[n] for n in ("raw_orders", "raw_order_items", "raw_order_payments",
                                   "raw_order_reviews"))
    c, s, pr, t = (raw[n] for n in ("raw_customers", "raw_sellers", "raw_products",
                                    "raw_product_category_translation"))
    parts = [
        orphans(i, "order_id", o, "order_id", "items_to_orders"),
        orphans(p, "order_id", o, "order_id", "payments_to_orders"),
        orphans(r, "order_id", o, "order_id", "reviews_to_orders"),
        orphans(o, "customer_id", c, "customer_id", "orders_to_customers"),
        orphans(i, "product_id", pr, "product_id", "items_to_products"),
        orphans(i, "seller_id", s, "seller_id", "items_to_sellers"),
        orphans(pr, "product_category_name", t, "product_category_name",
                "products_to_categories"),
        orphans(o, "order_id", i, "order_id", "orders_without_items"),
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def timeline_rules() -> list[tuple[str, Column]]:
    """Rules whose breach marks a contradictory order; a NULL side never fires."""
    purchase = F.col("order_purchase_timestamp")
    approved = F.col("order_approved_at")
    carrier = F.col("order_delivered_carrier_date")
    delivered = F.col("order_delivered_customer_date")
    estimate = F.col("order_estimated_delivery_date")
    status = F.col("order_status")
    is_delivered = F.coalesce(status == "delivered", F.lit(False))
    return [
        ("approved_before_purchase", approved < purchase),
        ("carrier_before_approval", carrier < approved),
        ("delivered_before_carrier", delivered < carrier),
        ("delivered_before_purchase", delivered < purchase),
        ("estimate_before_purchase", estimate < purchase),
        ("delivered_without_date", is_delivered & delivered.isNull()),
        ("not_delivered_with_date", ~is_delivered & delivered.isNotNull()),
        ("status_not_canonical", status.isNull() | ~status.isin(*ORDER_STATUSES)),
    ]


def order_timeline_anomalies(raw_orders: DataFrame) -> DataFrame:
    """Distinct orders breaking each timeline rule; every rule appears."""
    rules = timeline_rules()
    row = raw_orders.where(F.col("order_id").isNotNull()).agg(
        *[
            F.count_distinct(F.when(F.coalesce(cond, F.lit(False)), F.col("order_id"))).alias(f"r{j}")
            for j, (_, cond) in enumerate(rules)
        ]
    )
    return _long(row, [(name, f"r{j}") for j, (name, _) in enumerate(rules)], "rule", "orders")


def payment_reconciliation(raw_items: DataFrame, raw_payments: DataFrame,
                           tolerance: float = 0.01) -> DataFrame:
    """Orders whose payments differ from item price plus freight by more than a cent."""
    zero = F.lit(0.0)
    items = raw_items.where(F.col("order_id").isNotNull()).distinct().groupBy("order_id").agg(
        exact_sum(F.coalesce("price", zero) + F.coalesce("freight_value", zero)).alias("_items")
    )
    paid = raw_payments.where(F.col("order_id").isNotNull()).distinct().groupBy("order_id").agg(
        exact_sum(F.coalesce("payment_value", zero)).alias("_paid")
    )
    diff = F.col("_paid") - F.col("_items")
    return (
        items.join(paid, "order_id", "inner")
        .where(F.abs(diff) > F.lit(tolerance))
        .select(
            "order_id",
            F.col("_items").cast("double").alias("item_total"),
            F.col("_paid").cast("double").alias("paid"),
            diff.cast("double").alias("difference"),
        )
    )


@pandas_udf(StringType())
def normal_city(city: pd.Series) -> pd.Series:
    """Accents removed (canonical decomposition, combining marks dropped), lower-cased,
    trimmed, inner white space collapsed to one space."""

    def one(s):
        if s is None:
            return None
        plain = "".join(
            ch for ch in unicodedata.normalize("NFD", s) if not unicodedata.combining(ch)
        )
        return " ".join(plain.lower().split())

    return city.map(one)


def city_spelling_variants(raw_customers: DataFrame, raw_sellers: DataFrame) -> DataFrame:
    """Cities whose normal form is spelt in several raw ways, per state.

    Rows are first counted per raw (state, city) string, so the Python normaliser runs
    once per distinct spelling, not once per row.
    """
    places = raw_customers.select(
        F.col("customer_state").alias("_state"), F.col("customer_city").alias("_city")
    ).unionByName(
        raw_sellers.select(F.col("seller_state").alias("_state"),
                           F.col("seller_city").alias("_city"))
    ).where(F.col("_state").isNotNull() & F.col("_city").isNotNull())
    spellings = places.groupBy(F.upper(F.trim("_state")).alias("state"), "_city").agg(
        F.count(F.lit(1)).alias("_rows")
    )
    return (
        spellings.withColumn("normal_city", normal_city("_city"))
        .groupBy("state", "normal_city")
        .agg(F.count(F.lit(1)).alias("spellings"), F.sum("_rows").alias("rows"))
        .where(F.col("spellings") >= 2)
    )


def duplicate_profile(df: DataFrame, table: str, key: tuple[str, ...]) -> DataFrame:
    """Rows, distinct rows (NULL equal to NULL), exact repeats and repeated keys."""
    complete = F.lit(True)
    for k in key:
        complete = complete & F.col(k).isNotNull()
    row = df.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_distinct(F.struct(*df.columns)).alias("distinct_rows"),
        F.count_if(complete).alias("_complete"),
        F.count_distinct(*[F.col(k) for k in key]).alias("_keys"),
    )
    return row.select(
        F.lit(table).alias("table_name"),
        "total_rows",
        "distinct_rows",
        (F.col("total_rows") - F.col("distinct_rows")).alias("repeated_rows"),
        (F.col("_complete") - F.col("_keys")).alias("key_repeats"),
    )


def raw_duplicate_report(raw: dict[str, DataFrame]) -> DataFrame:
    """Per raw table: rows, distinct rows, exact repeats and repeated keys."""
    parts = [duplicate_profile(raw[t], t, NATURAL_KEYS[t]) for t in RAW_COLUMNS]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


# Columns that staging requires to be filled, per raw table.
REQUIRED_COLUMNS = {
    "raw_orders": ("order_id", "customer_id", "order_status", "order_purchase_timestamp"),
    "raw_order_items": ("order_id", "product_id", "seller_id", "price"),
    "raw_order_payments": ("order_id", "payment_type", "payment_value"),
    "raw_order_reviews": ("review_id", "order_id", "review_score"),
    "raw_customers": ("customer_id", "customer_unique_id", "customer_state"),
    "raw_sellers": ("seller_id", "seller_state"),
    "raw_products": ("product_id",),
    "raw_product_category_translation": (
        "product_category_name", "product_category_name_english",
    ),
}
# Accepted values per raw table and column; NULL passes.
ACCEPTED_VALUES = {
    "raw_orders": {"order_status": ORDER_STATUSES},
    "raw_order_payments": {
        "payment_type": ("credit_card", "boleto", "voucher", "debit_card", "not_defined")
    },
    "raw_order_reviews": {"review_score": (1, 2, 3, 4, 5)},
}


def staging_rules(table: str) -> list[tuple[str, Column]]:
    """(rule name, breach condition) pairs of one raw table."""
    rules = [(f"not_null:{c}", F.col(c).isNull()) for c in REQUIRED_COLUMNS[table]]
    for c, values in ACCEPTED_VALUES.get(table, {}).items():
        rules.append((f"accepted_values:{c}", F.col(c).isNotNull() & ~F.col(c).isin(*values)))
    return rules


def tag_rule_breaches(df: DataFrame, table: str) -> DataFrame:
    """Adds ``reasons``: the names of every staging rule the row breaks."""
    reasons = F.filter(
        F.array(*[F.when(cond, F.lit(name)) for name, cond in staging_rules(table)]),
        lambda x: x.isNotNull(),
    )
    return df.withColumn("reasons", reasons)


def rule_breach_counts(tagged: DataFrame, table: str) -> DataFrame:
    """Rows breaking each rule (a row may break several) and clean rows; every rule
    of the table appears, with 0 when none breaks it."""
    names = [name for name, _ in staging_rules(table)]
    row = tagged.agg(
        *[F.count_if(F.array_contains("reasons", n)).alias(f"r{j}") for j, n in enumerate(names)],
        F.count_if(F.size("reasons") == 0).alias("clean"),
    )
    pairs = [(n, f"r{j}") for j, n in enumerate(names)] + [("clean", "clean")]
    return _long(row, pairs, "rule", "rows").select(F.lit(table).alias("table_name"), "rule", "rows")
