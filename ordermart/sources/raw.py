"""The eight raw tables of one marketplace drop.

A raw folder holds one Parquet dataset per table, named ``<table>.parquet``. Readers
are lazy: Catalyst prunes columns and pushes filters into each scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# The eight raw table names, in load order.
RAW_TABLES = (
    "raw_orders",
    "raw_order_items",
    "raw_order_payments",
    "raw_order_reviews",
    "raw_customers",
    "raw_sellers",
    "raw_products",
    "raw_product_category_translation",
)

# Columns of each raw table, as the file drop delivers them.
RAW_COLUMNS = {
    "raw_orders": (
        "order_id", "customer_id", "order_status", "order_purchase_timestamp",
        "order_approved_at", "order_delivered_carrier_date",
        "order_delivered_customer_date", "order_estimated_delivery_date",
    ),
    "raw_order_items": (
        "order_id", "order_item_id", "product_id", "seller_id",
        "shipping_limit_date", "price", "freight_value",
    ),
    "raw_order_payments": (
        "order_id", "payment_sequential", "payment_type", "payment_installments",
        "payment_value",
    ),
    "raw_order_reviews": (
        "review_id", "order_id", "review_score", "review_comment_title",
        "review_comment_message", "review_creation_date", "review_answer_timestamp",
    ),
    "raw_customers": (
        "customer_id", "customer_unique_id", "customer_zip_code_prefix",
        "customer_city", "customer_state",
    ),
    "raw_sellers": ("seller_id", "seller_zip_code_prefix", "seller_city", "seller_state"),
    "raw_products": (
        "product_id", "product_category_name", "product_name_lenght",
        "product_description_lenght", "product_photos_qty", "product_weight_g",
        "product_length_cm", "product_height_cm", "product_width_cm",
    ),
    "raw_product_category_translation": (
        "product_category_name", "product_category_name_english",
    ),
}

# Key column(s) of each raw table: the first column, or the natural composite key.
FIRST_COLUMN = {name: cols[0] for name, cols in RAW_COLUMNS.items()}
NATURAL_KEYS = {
    "raw_orders": ("order_id",),
    "raw_order_items": ("order_id", "order_item_id"),
    "raw_order_payments": ("order_id", "payment_sequential"),
    "raw_order_reviews": ("review_id", "order_id"),
    "raw_customers": ("customer_id",),
    "raw_sellers": ("seller_id",),
    "raw_products": ("product_id",),
    "raw_product_category_translation": ("product_category_name",),
}


def raw_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_raw(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One raw table from a folder of Parquet datasets."""
    if name not in RAW_COLUMNS:
        raise ValueError(f"unknown raw table {name!r}")
    return spark.read.parquet(raw_path(folder, name))


def read_raw_tables(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """All eight raw tables, keyed by table name."""
    return {name: read_raw(spark, folder, name) for name in RAW_TABLES}
