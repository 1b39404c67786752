"""The warehouse as one lazily built object graph.

``Warehouse`` wires staging, enrichment and marts together over one set of raw
DataFrames. Each layer is built once per object and reused by later layers, so every
mart shares the same staged inputs and Catalyst sees one plan per action.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from ordermart.operators import enrich, marts, staging
from ordermart.sources.raw import read_raw_tables


class Warehouse:
    """Staged, intermediate and mart DataFrames over the eight raw tables."""

    def __init__(self, raw: dict[str, DataFrame]):
        self.raw = raw

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str) -> "Warehouse":
        return cls(read_raw_tables(spark, folder))

    def with_layers(self, **layers: DataFrame) -> "Warehouse":
        """A warehouse over the same raw tables whose named layers (for example
        ``enriched`` or ``financials``) are replaced, such as by stored tables; later
        layers are built on the replacements."""
        other = Warehouse(self.raw)
        for name, df in layers.items():
            other.__dict__[name] = df
        return other

    # staging
    @cached_property
    def orders(self) -> DataFrame:
        return staging.stage_orders(self.raw["raw_orders"])

    @cached_property
    def items(self) -> DataFrame:
        return staging.stage_order_items(self.raw["raw_order_items"])

    @cached_property
    def payments(self) -> DataFrame:
        return staging.stage_payments(self.raw["raw_order_payments"])

    @cached_property
    def reviews(self) -> DataFrame:
        return staging.stage_reviews(self.raw["raw_order_reviews"])

    @cached_property
    def customers(self) -> DataFrame:
        return staging.stage_customers(self.raw["raw_customers"])

    @cached_property
    def sellers(self) -> DataFrame:
        return staging.stage_sellers(self.raw["raw_sellers"])

    @cached_property
    def products(self) -> DataFrame:
        return staging.stage_products(self.raw["raw_products"])

    @cached_property
    def categories(self) -> DataFrame:
        return staging.stage_categories(self.raw["raw_product_category_translation"])

    # intermediate
    @cached_property
    def review_scores(self) -> DataFrame:
        return enrich.order_review_scores(self.reviews)

    @cached_property
    def enriched(self) -> DataFrame:
        return enrich.orders_enriched(self.orders, self.customers, self.review_scores)

    @cached_property
    def payment_totals(self) -> DataFrame:
        return enrich.order_payment_totals(self.payments)

    @cached_property
    def translated_products(self) -> DataFrame:
        return enrich.translate_categories(self.products, self.categories)

    @cached_property
    def financials(self) -> DataFrame:
        return enrich.item_financials(
            self.items, self.products, self.categories, self.sellers, self.payment_totals
        )

    @cached_property
    def seller_orders(self) -> DataFrame:
        return enrich.seller_orders(self.financials, self.enriched)

    # marts
    @cached_property
    def monthly_revenue(self) -> DataFrame:
        return marts.monthly_revenue(self.enriched, self.items)

    @cached_property
    def order_performance(self) -> DataFrame:
        return marts.order_performance(self.enriched)

    @cached_property
    def seller_performance(self) -> DataFrame:
        return marts.seller_performance(self.seller_orders)

    @cached_property
    def category_performance(self) -> DataFrame:
        return marts.category_performance(self.financials)

    @cached_property
    def payment_analysis(self) -> DataFrame:
        return marts.payment_analysis(self.payments)

    def staged_views(self) -> dict[str, DataFrame]:
        """The eight staging and two intermediate results under their view names."""
        return {
            "stg_orders": self.orders,
            "stg_order_items": self.items,
            "stg_order_payments": self.payments,
            "stg_order_reviews": self.reviews,
            "stg_customers": self.customers,
            "stg_sellers": self.sellers,
            "stg_products": self.products,
            "stg_product_categories": self.categories,
            "int_orders_enriched": self.enriched,
            "int_order_financials": self.financials,
        }

    def results(self) -> dict[str, DataFrame]:
        """Staged, intermediate and mart results under their result names."""
        return {
            "stage_orders": self.orders,
            "stage_order_items": self.items,
            "stage_payments": self.payments,
            "stage_reviews": self.reviews,
            "stage_customers": self.customers,
            "stage_sellers": self.sellers,
            "stage_products": self.products,
            "stage_categories": self.categories,
            "orders_enriched": self.enriched,
            "item_financials": self.financials,
            "monthly_revenue": self.monthly_revenue,
            "order_performance": self.order_performance,
            "seller_performance": self.seller_performance,
            "category_performance": self.category_performance,
            "payment_analysis": self.payment_analysis,
        }

    def marts(self) -> dict[str, DataFrame]:
        """The five marts under their stored table names."""
        return {
            "mart_monthly_revenue": self.monthly_revenue,
            "mart_order_performance": self.order_performance,
            "mart_seller_performance": self.seller_performance,
            "mart_product_performance": self.category_performance,
            "mart_payment_analysis": self.payment_analysis,
        }
