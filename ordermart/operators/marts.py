"""The five dashboard marts.

Money is summed in exact cents and every mean is an exact quotient, rounded half away
from zero at the end. Grains follow the business questions: months, orders, sellers
(each order counted once per seller), categories and payment buckets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from ordermart.functions import (
    exact_sum,
    mean_rounded,
    month_start,
    ratio_pct,
    round_half_up,
    round_quotient,
)
from ordermart.operators.enrich import (
    SELLER_KEYS,
    delivery_status_col,
    on_time_pct,
    order_revenue_exact,
)


def monthly_revenue(enriched: DataFrame, items: DataFrame) -> DataFrame:
    """One row per purchase month with revenue, orders, customers, order value,
    delivery days, review score and on-time rate.

    Revenue is the sum of item prices of the month's orders, for every status. Months
    whose rounded revenue is not above 0 are dropped, gaps are not filled, and the rows
    are delivered sorted by month.
    """
    revenue = order_revenue_exact(items)
    rows = (
        enriched.where(F.col("order_purchase_at").isNotNull())
        .select(
            "order_id",
            "customer_unique_id",
            "actual_delivery_days",
            "avg_review_score",
            "is_on_time",
            month_start("order_purchase_at").alias("order_month"),
        )
        .join(revenue, "order_id", "left")
    )
    revenue_sum = F.sum("order_revenue")
    return (
        rows.groupBy("order_month")
        .agg(
            F.count_distinct("order_id").alias("total_orders"),
            F.count_distinct("customer_unique_id").alias("unique_customers"),
            round_half_up(F.coalesce(revenue_sum, F.lit(0).cast(DecimalType(38, 2))), 2)
            .alias("total_revenue"),
            round_quotient(
                revenue_sum * F.lit(100).cast(DecimalType(3, 0)),
                F.count("order_revenue") * F.lit(100),
                2,
            ).alias("avg_order_value"),
            mean_rounded("actual_delivery_days", 1, scale=0)
            .alias("avg_delivery_days"),
            mean_rounded("avg_review_score", 2, scale=2)
            .alias("avg_review_score"),
            on_time_pct().alias("on_time_pct"),
        )
        .where(F.col("total_revenue") > 0)
        .orderBy("order_month")
    )


ORDER_PERFORMANCE_COLUMNS = (
    "order_id", "customer_unique_id", "customer_state", "order_status",
    "order_purchase_at", "order_month", "actual_delivery_days",
    "estimated_delivery_days", "is_on_time", "days_late", "avg_review_score",
    "delivery_status",
)


def order_performance(enriched: DataFrame) -> DataFrame:
    """One row per enriched order with its month and delivery status; no filter."""
    return enriched.withColumns(
        {
            "order_month": month_start("order_purchase_at"),
            "delivery_status": delivery_status_col(),
        }
    ).select(*ORDER_PERFORMANCE_COLUMNS)


def seller_performance(seller_order_rows: DataFrame) -> DataFrame:
    """Seller scorecard over seller-order rows, so each order counts once per seller
    however many items it has. Unknown sellers keep NULL state and city."""
    return seller_order_rows.groupBy(*SELLER_KEYS).agg(
        F.count_distinct("order_id").alias("total_orders"),
        F.sum("items_in_order").alias("total_items_sold"),
        round_half_up(exact_sum("order_revenue"), 2).alias("total_revenue"),
        mean_rounded("order_revenue", 2).alias("avg_order_revenue"),
        round_half_up(exact_sum("order_freight"), 2).alias("total_freight"),
        mean_rounded("avg_review_score", 2, scale=2).alias("avg_review_score"),
        on_time_pct().alias("on_time_delivery_pct"),
    )


def category_performance(financials: DataFrame) -> DataFrame:
    """Category scorecard per named category, sorted by revenue descending.

    Untranslated categories appear under their original name; items of uncategorised
    or unknown products are left out.
    """
    price_sum = exact_sum("price")
    freight_sum = exact_sum("freight_value")
    return (
        financials.where(F.col("product_category_english").isNotNull())
        .groupBy(F.col("product_category_english").alias("category"))
        .agg(
            F.count_distinct("order_id").alias("total_orders"),
            F.count_distinct("product_id").alias("unique_products"),
            F.count("order_item_id").alias("total_items_sold"),
            round_half_up(price_sum, 2).alias("total_revenue"),
            mean_rounded("price", 2).alias("avg_item_price"),
            round_half_up(freight_sum, 2).alias("total_freight"),
            mean_rounded("freight_value", 2).alias("avg_freight"),
            ratio_pct(freight_sum, F.nullif(price_sum, F.lit(0)), 2)
            .alias("freight_to_revenue_pct"),
        )
        .orderBy(F.desc("total_revenue"), F.asc("category"))
    )


def payment_analysis(payments: DataFrame) -> DataFrame:
    """Orders, total and mean value per payment type and instalment count.

    The mean is per payment row, not per order. Sorted by type, then instalments,
    NULLs last.
    """
    return (
        payments.groupBy("payment_type", "payment_installments")
        .agg(
            F.count_distinct("order_id").alias("order_count"),
            round_half_up(exact_sum("payment_value"), 2).alias("total_value"),
            mean_rounded("payment_value", 2).alias("avg_value"),
        )
        .orderBy(
            F.asc_nulls_last("payment_type"), F.asc_nulls_last("payment_installments")
        )
    )
