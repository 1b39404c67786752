"""Dashboard reports over the marts.

Reports read aggregated marts, which are small (one row per month, status, category,
seller or payment bucket), so ranking windows here run over those rows, never over
fact rows. Top-k lists cut with a distributed ``orderBy().limit()`` before numbering.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from ordermart.functions import exact_sum, mean_rounded, ratio_pct, round_half_up


def run_summary(
    order_perf: DataFrame,
    monthly: DataFrame,
    seller_perf: DataFrame,
    category_perf: DataFrame,
) -> DataFrame:
    """One row: orders (order mart rows), GMV (sum of monthly revenue, 0 when there
    are no months), sellers and categories (rows of their marts)."""
    zero = F.lit(0).cast(DecimalType(38, 2))
    null_long = F.lit(None).cast("bigint")
    null_dec = F.lit(None).cast(DecimalType(38, 2))

    def part(df, orders=null_long, gmv=null_dec, sellers=null_long, categories=null_long):
        return df.agg(
            orders.alias("orders"), gmv.alias("gmv"),
            sellers.alias("sellers"), categories.alias("categories"),
        )

    parts = (
        part(order_perf, orders=F.count(F.lit(1)))
        .unionByName(part(monthly, gmv=F.coalesce(exact_sum("total_revenue"), zero)))
        .unionByName(part(seller_perf, sellers=F.count(F.lit(1))))
        .unionByName(part(category_perf, categories=F.count(F.lit(1))))
    )
    return parts.agg(
        F.max("orders").alias("orders"),
        round_half_up(F.max("gmv"), 2).alias("gmv"),
        F.max("sellers").alias("sellers"),
        F.max("categories").alias("categories"),
    )


def kpi_tiles(monthly: DataFrame) -> DataFrame:
    """Five tiles: total revenue and orders, and unweighted monthly means of order
    value, on-time rate and review score."""
    return monthly.agg(
        round_half_up(exact_sum("total_revenue"), 2).alias("total_revenue"),
        F.sum("total_orders").alias("total_orders"),
        mean_rounded("avg_order_value", 2).alias("avg_order_value"),
        mean_rounded("on_time_pct", 2).alias("on_time_pct"),
        mean_rounded("avg_review_score", 2).alias("avg_review_score"),
    )


def monthly_trend(monthly: DataFrame, measure: str) -> DataFrame:
    """One measure of the monthly mart by month, sorted by month."""
    return monthly.select("order_month", measure).orderBy("order_month")


def revenue_trend(monthly: DataFrame) -> DataFrame:
    """Revenue by month, for the trend chart."""
    return monthly_trend(monthly, "total_revenue")


def on_time_trend(monthly: DataFrame) -> DataFrame:
    """On-time percentage by month."""
    return monthly_trend(monthly, "on_time_pct")


def delivery_days_trend(monthly: DataFrame) -> DataFrame:
    """Mean delivery days by month."""
    return monthly_trend(monthly, "avg_delivery_days")


def order_volume_trend(monthly: DataFrame) -> DataFrame:
    """Distinct orders by month."""
    return monthly_trend(monthly, "total_orders")


def delivery_status_mix(order_perf: DataFrame) -> DataFrame:
    """Orders and percentage share per delivery status present."""
    counts = order_perf.groupBy("delivery_status").agg(F.count(F.lit(1)).alias("orders"))
    total = F.sum("orders").over(Window.partitionBy())
    return counts.select(
        "delivery_status", "orders", ratio_pct(F.col("orders"), total, 2).alias("share_pct")
    )


def _ranked_top(df: DataFrame, order_cols: list, n: int, columns: list[str]) -> DataFrame:
    """The first ``n`` rows in a total order, numbered 1..n."""
    top = df.orderBy(*order_cols).limit(n)
    rank = F.row_number().over(Window.orderBy(*order_cols)).cast("int")
    return top.select(rank.alias("rank"), *columns)


def top_categories(category_perf: DataFrame, by: str = "revenue", n: int = 20) -> DataFrame:
    """Top ``n`` categories by revenue or by order count; ties by name (byte order)."""
    measure = {"revenue": "total_revenue", "orders": "total_orders"}[by]
    return _ranked_top(
        category_perf,
        [F.desc(measure), F.asc("category")],
        n,
        ["category", "total_orders", "total_revenue"],
    )


def top_sellers(seller_perf: DataFrame, n: int = 20) -> DataFrame:
    """Top ``n`` sellers by revenue; ties by seller id."""
    return _ranked_top(
        seller_perf,
        [F.desc("total_revenue"), F.asc("seller_id")],
        n,
        ["seller_id", "seller_state", "total_revenue", "total_orders",
         "on_time_delivery_pct"],
    )


def payment_mix(payment_mart: DataFrame) -> DataFrame:
    """Per payment type: summed order count, summed value and share of all value."""
    per_type = payment_mart.groupBy("payment_type").agg(
        F.sum("order_count").alias("order_count"),
        exact_sum("total_value").alias("_value"),
    )
    total = F.sum("_value").over(Window.partitionBy())
    return per_type.select(
        "payment_type",
        "order_count",
        round_half_up(F.col("_value"), 2).alias("total_value"),
        ratio_pct(F.col("_value"), F.nullif(total, F.lit(0)), 2).alias("value_share_pct"),
    )


def days_late_distribution(order_perf: DataFrame) -> DataFrame:
    """Orders per non-NULL days-late value, sorted by days late."""
    return (
        order_perf.where(F.col("days_late").isNotNull())
        .groupBy("days_late")
        .agg(F.count(F.lit(1)).alias("orders"))
        .orderBy("days_late")
    )


def monthly_revenue_growth(monthly: DataFrame) -> DataFrame:
    """Month-over-month growth and running total over the monthly mart.

    The monthly mart has one row per month, so the ordered window runs over a few
    dozen rows per year of data.
    """
    w = Window.orderBy("order_month")
    prev = F.lag("total_revenue").over(w)
    running = F.sum(F.col("total_revenue").cast(DecimalType(18, 2))).over(
        w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        monthly.select("order_month", "total_revenue")
        .withColumn("prev_revenue", prev)
        .select(
            "order_month",
            "total_revenue",
            "prev_revenue",
            ratio_pct(
                F.col("total_revenue").cast(DecimalType(18, 2))
                - F.col("prev_revenue").cast(DecimalType(18, 2)),
                F.nullif(F.col("prev_revenue").cast(DecimalType(18, 2)), F.lit(0)),
                2,
            ).alias("growth_pct"),
            round_half_up(running, 2).alias("cumulative_revenue"),
        )
        .orderBy("order_month")
    )
