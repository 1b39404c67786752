"""Approximate aggregates for fast dashboards over very large tables.

Each function states its error bound. Sketches (HyperLogLog, Greenwald-Khanna) are
merged map-side, so a hot group costs no more than any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.functions import exact_sum, month_start

# Distinct counts use sketches of 2**14 registers: exact in practice for small groups, and
# within 2% for large ones.
SKETCH_BITS = 14
# Greenwald-Khanna accuracy: rank error at most rows / ACCURACY.
QUANTILE_ACCURACY = 10_000


def approx_unique_customers_by_month(raw_orders: DataFrame, raw_customers: DataFrame) -> DataFrame:
    """Approximate distinct buyers per purchase month, within 5% relative.

    One sketch per month is merged from all tasks in a single pass.
    """
    people = raw_customers.select("customer_id", "customer_unique_id")
    rows = (
        raw_orders.where(F.col("order_id").isNotNull())
        .select("customer_id", month_start("order_purchase_timestamp").alias("order_month"))
        .join(people, "customer_id", "inner")
        .select("order_month", "customer_unique_id")
    )
    sketch = F.hll_sketch_agg("customer_unique_id", SKETCH_BITS)
    return rows.groupBy("order_month").agg(
        F.hll_sketch_estimate(sketch).cast("bigint").alias("approx_customers")
    )


def approx_delivery_days_quantiles(enriched: DataFrame) -> DataFrame:
    """Approximate median, 90th and 99th percentile of delivery days per state."""
    rows = enriched.where(F.col("actual_delivery_days").isNotNull()).withColumn(
        "state", F.upper(F.trim("customer_state"))
    )
    q = F.percentile_approx(
        F.col("actual_delivery_days").cast("double"), [0.5, 0.9, 0.99], QUANTILE_ACCURACY
    )
    return rows.groupBy("state").agg(F.count(F.lit(1)).alias("rows"), q.alias("_q")).select(
        "state",
        "rows",
        F.col("_q")[0].alias("p50"),
        F.col("_q")[1].alias("p90"),
        F.col("_q")[2].alias("p99"),
    )


def approx_seller_revenue_quantiles(raw_items: DataFrame) -> DataFrame:
    """Approximate deciles of revenue per seller; the 1.0 quantile is the exact max."""
    per_seller = (
        raw_items.where(F.col("order_id").isNotNull())
        .groupBy("seller_id")
        .agg(exact_sum("price").cast("double").alias("revenue"))
        .where(F.col("revenue").isNotNull())
    )
    qs = [round(0.1 * i, 1) for i in range(1, 10)]
    row = per_seller.agg(
        F.percentile_approx("revenue", qs, QUANTILE_ACCURACY).alias("_q"),
        F.max("revenue").alias("_max"),
    )
    values = [F.col("_q")[j] for j in range(len(qs))] + [F.col("_max")]
    return row.select(
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(q).cast("double").alias("q"), v.alias("revenue_at"))
                    for q, v in zip(qs + [1.0], values)
                ]
            )
        )
    )


def approx_top_products(raw_items: DataFrame, share: float = 0.01) -> DataFrame:
    """Products with at least ``share`` of the item rows.

    Counting per product is a grouped sum that Spark combines map-side before the
    shuffle, so every task ships at most one partial count per product it saw; the
    counts are then exact, which is inside any approximation bound.
    """
    rows = raw_items.where(F.col("product_id").isNotNull())
    total = rows.select(F.count(F.lit(1))).scalar()
    counts = rows.groupBy("product_id").agg(F.count(F.lit(1)).alias("approx_items"))
    return counts.where(F.col("approx_items") >= total * F.lit(share))
