"""Enrichment: per-order rollups, denormalised order and item rows, delivery measures.

Rollups (review scores, payment totals, order revenue) are aggregated before they are
joined, so a join never fans out the fact rows. Dimension joins are left joins: an order
without a customer, or an item of an unknown seller, keeps its row with NULL attributes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermart.functions import (
    day_diff,
    mean_rounded,
    exact_sum,
    month_start,
    pct,
    round_half_up,
)

# Order statuses, as the source system spells them.
ORDER_STATUSES = (
    "created", "approved", "invoiced", "processing",
    "shipped", "delivered", "unavailable", "canceled",
)
# Delivery status labels of the order mart.
DELIVERY_STATUSES = ("On Time", "Late", "Cancelled", "In Progress", "Unknown")
_IN_PROGRESS = ("shipped", "processing", "invoiced", "approved", "created")
_CANCELLED = ("canceled", "unavailable")


def order_review_scores(reviews: DataFrame) -> DataFrame:
    """Per order: mean review score, exact, rounded half away from zero to 2 places."""
    return reviews.groupBy("order_id").agg(
        mean_rounded("review_score", 2, scale=0).alias("avg_review_score")
    )


def delivery_kpis(orders: DataFrame) -> DataFrame:
    """Adds day counts, the on-time flag and days late to staged orders.

    Day counts are calendar-date differences; ``is_on_time`` compares full timestamps,
    so a delivery at 09:00 on a midnight estimate is late with ``days_late`` 0.
    """
    return orders.withColumns(
        {
            "actual_delivery_days": day_diff("delivered_customer_at", "order_purchase_at"),
            "estimated_delivery_days": day_diff("estimated_delivery_at", "order_purchase_at"),
            "is_on_time": F.col("delivered_customer_at") <= F.col("estimated_delivery_at"),
            "days_late": day_diff("delivered_customer_at", "estimated_delivery_at"),
        }
    )


ENRICHED_COLUMNS = (
    "order_id", "customer_id", "customer_unique_id", "customer_state", "customer_city",
    "order_status", "order_purchase_at", "order_approved_at", "delivered_carrier_at",
    "delivered_customer_at", "estimated_delivery_at", "avg_review_score",
    "actual_delivery_days", "estimated_delivery_days", "is_on_time", "days_late",
)


def orders_enriched(
    orders: DataFrame, customers: DataFrame, review_scores: DataFrame
) -> DataFrame:
    """One row per staged order (times matching customer rows), with the person,
    place, mean review score and delivery measures."""
    cust = customers.select(
        "customer_id", "customer_unique_id", "customer_state", "customer_city"
    )
    joined = orders.join(cust, "customer_id", "left").join(
        review_scores, "order_id", "left"
    )
    return delivery_kpis(joined).select(*ENRICHED_COLUMNS)


def order_payment_totals(payments: DataFrame) -> DataFrame:
    """Per order: total paid (exact cents), largest instalment count, distinct types."""
    return payments.groupBy("order_id").agg(
        round_half_up(exact_sum("payment_value"), 2).alias("total_payment_value"),
        F.max("payment_installments").alias("max_installments"),
        F.count_distinct("payment_type").alias("payment_types_count"),
    )


def translate_categories(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Adds ``product_category_english``: the translation, else the original name.

    The translation table is a short list of category names; the planner broadcasts
    it after checking its size, and falls back to a shuffled join if it ever grows.
    """
    names = categories.select(
        "product_category_name",
        F.col("product_category_name_english").alias("_english"),
    )
    return (
        products.join(names, "product_category_name", "left")
        .withColumn(
            "product_category_english",
            F.coalesce("_english", "product_category_name"),
        )
        .select(*products.columns, "product_category_english")
    )


FINANCIAL_COLUMNS = (
    "order_id", "order_item_id", "product_id", "seller_id", "seller_state",
    "seller_city", "product_category_name", "product_category_english", "price",
    "freight_value", "total_item_value", "total_payment_value", "max_installments",
    "payment_types_count",
)


def item_financials(
    items: DataFrame,
    products: DataFrame,
    categories: DataFrame,
    sellers: DataFrame,
    payment_totals: DataFrame,
) -> DataFrame:
    """One row per staged item with seller place, category names and the order's
    payment totals. Payment totals repeat on every item: never sum them over items."""
    prod = translate_categories(products, categories).select(
        "product_id", "product_category_name", "product_category_english"
    )
    sell = sellers.select("seller_id", "seller_state", "seller_city")
    return (
        items.join(prod, "product_id", "left")
        .join(sell, "seller_id", "left")
        .join(payment_totals, "order_id", "left")
        .select(*FINANCIAL_COLUMNS)
    )


def order_revenue_exact(items: DataFrame) -> DataFrame:
    """Per order: the sum of item prices as an exact DECIMAL (``order_revenue``)."""
    return items.groupBy("order_id").agg(exact_sum("price").alias("order_revenue"))


def order_revenue(items: DataFrame) -> DataFrame:
    """Per order: the unrounded sum of item prices, without freight."""
    return order_revenue_exact(items).select(
        "order_id", F.col("order_revenue").cast("double").alias("order_revenue")
    )


SELLER_KEYS = ("seller_id", "seller_state", "seller_city")


def seller_orders(financials: DataFrame, enriched: DataFrame) -> DataFrame:
    """Per seller and order: the seller's revenue, freight and item count in it, with
    the order's review score and on-time flag (largest value when repeated)."""
    outcome = enriched.select("order_id", "avg_review_score", "is_on_time")
    return (
        financials.join(outcome, "order_id", "left")
        .groupBy(*SELLER_KEYS, "order_id")
        .agg(
            exact_sum("price").cast("double").alias("order_revenue"),
            exact_sum("freight_value").cast("double").alias("order_freight"),
            F.count("order_item_id").alias("items_in_order"),
            F.max("avg_review_score").alias("avg_review_score"),
            F.max("is_on_time").alias("is_on_time"),
        )
    )


def on_time_pct(flag: Column | str = "is_on_time") -> Column:
    """Aggregate: 100 x on-time rows / rows with a known outcome, 2 places."""
    return pct(flag, 2)


def on_time_rate(enriched: DataFrame, by: Sequence[str] | None = None) -> DataFrame:
    """On-time percentage per group; by default per purchase month."""
    rows = enriched.where(F.col("order_purchase_at").isNotNull())
    if by is None:
        rows = rows.withColumn("order_month", month_start("order_purchase_at"))
        by = ["order_month"]
    return rows.groupBy(*by).agg(on_time_pct().alias("on_time_pct"))


def delivery_status_col() -> Column:
    """First match wins; matching is exact, case-sensitive and untrimmed."""
    status = F.col("order_status")
    return (
        F.when((status == "delivered") & F.col("is_on_time"), "On Time")
        .when((status == "delivered") & ~F.col("is_on_time"), "Late")
        .when(status.isin(*_CANCELLED), "Cancelled")
        .when(status.isin(*_IN_PROGRESS), "In Progress")
        .otherwise("Unknown")
    )


def delivery_status(enriched: DataFrame) -> DataFrame:
    """Each enriched order with its delivery status label."""
    return enriched.select(
        "order_id",
        "order_status",
        "is_on_time",
        delivery_status_col().alias("delivery_status"),
    )
