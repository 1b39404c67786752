"""Staging: select, rename and type the raw columns; drop rows without a key.

Nothing is trimmed, re-cased or deduplicated here: a status such as ' canceled' passes
unchanged, repeated rows stay, and text keeps its spaces and line breaks. Each function
accepts columns that are already typed (Parquet) or still text (a CSV landing).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.functions import ntz


def _int(name: str):
    """Whole number, also from text or decimals such as '40.0'; garbage raises."""
    return F.round(F.col(name).cast("double")).cast("int")


def stage_orders(raw: DataFrame) -> DataFrame:
    return raw.where(F.col("order_id").isNotNull()).select(
        F.col("order_id").cast("string").alias("order_id"),
        F.col("customer_id").cast("string").alias("customer_id"),
        F.col("order_status").cast("string").alias("order_status"),
        ntz("order_purchase_timestamp").alias("order_purchase_at"),
        ntz("order_approved_at").alias("order_approved_at"),
        ntz("order_delivered_carrier_date").alias("delivered_carrier_at"),
        ntz("order_delivered_customer_date").alias("delivered_customer_at"),
        ntz("order_estimated_delivery_date").alias("estimated_delivery_at"),
    )


def stage_order_items(raw: DataFrame) -> DataFrame:
    price = F.col("price").cast("double")
    freight = F.col("freight_value").cast("double")
    return raw.where(F.col("order_id").isNotNull()).select(
        F.col("order_id").cast("string").alias("order_id"),
        _int("order_item_id").alias("order_item_id"),
        F.col("product_id").cast("string").alias("product_id"),
        F.col("seller_id").cast("string").alias("seller_id"),
        ntz("shipping_limit_date").alias("shipping_limit_at"),
        price.alias("price"),
        freight.alias("freight_value"),
        (price + freight).alias("total_item_value"),
    )


def stage_payments(raw: DataFrame) -> DataFrame:
    return raw.where(F.col("order_id").isNotNull()).select(
        F.col("order_id").cast("string").alias("order_id"),
        _int("payment_sequential").alias("payment_sequential"),
        F.col("payment_type").cast("string").alias("payment_type"),
        _int("payment_installments").alias("payment_installments"),
        F.col("payment_value").cast("double").alias("payment_value"),
    )


def stage_reviews(raw: DataFrame) -> DataFrame:
    return raw.where(
        F.col("review_id").isNotNull() & F.col("order_id").isNotNull()
    ).select(
        F.col("review_id").cast("string").alias("review_id"),
        F.col("order_id").cast("string").alias("order_id"),
        _int("review_score").alias("review_score"),
        F.col("review_comment_title").cast("string").alias("review_comment_title"),
        F.col("review_comment_message").cast("string").alias("review_comment_message"),
        ntz("review_creation_date").alias("review_created_at"),
        ntz("review_answer_timestamp").alias("review_answered_at"),
    )


def stage_customers(raw: DataFrame) -> DataFrame:
    return raw.where(F.col("customer_id").isNotNull()).select(
        *(
            F.col(c).cast("string").alias(c)
            for c in (
                "customer_id",
                "customer_unique_id",
                "customer_zip_code_prefix",
                "customer_city",
                "customer_state",
            )
        )
    )


def stage_sellers(raw: DataFrame) -> DataFrame:
    return raw.where(F.col("seller_id").isNotNull()).select(
        *(
            F.col(c).cast("string").alias(c)
            for c in ("seller_id", "seller_zip_code_prefix", "seller_city", "seller_state")
        )
    )


def stage_products(raw: DataFrame) -> DataFrame:
    return raw.where(F.col("product_id").isNotNull()).select(
        F.col("product_id").cast("string").alias("product_id"),
        F.col("product_category_name").cast("string").alias("product_category_name"),
        _int("product_name_lenght").alias("product_name_length"),
        _int("product_description_lenght").alias("product_description_length"),
        _int("product_photos_qty").alias("product_photos_qty"),
        F.col("product_weight_g").cast("double").alias("product_weight_g"),
        F.col("product_length_cm").cast("double").alias("product_length_cm"),
        F.col("product_height_cm").cast("double").alias("product_height_cm"),
        F.col("product_width_cm").cast("double").alias("product_width_cm"),
    )


def stage_categories(raw: DataFrame) -> DataFrame:
    return raw.where(
        F.col("product_category_name").isNotNull()
        & F.col("product_category_name_english").isNotNull()
    ).select(
        F.col("product_category_name").cast("string").alias("product_category_name"),
        F.col("product_category_name_english")
        .cast("string")
        .alias("product_category_name_english"),
    )
