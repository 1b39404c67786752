"""The warehouse's check suite: 54 declared checks on models and 22 test checks.

Checks name the results they read: the raw tables (``raw_*``), the staged tables
(``stage_*``), ``orders_enriched``, ``item_financials`` and the five marts by their
result names (``monthly_revenue`` ... ``payment_analysis``).
Declared checks guard the staging, intermediate and mart models. Test checks guard the
raw load and the marts; their row floors suit a full production drop and are
parameters.
"""

from __future__ import annotations

from ordermart.operators.enrich import DELIVERY_STATUSES, ORDER_STATUSES
from ordermart.operators.quality import Check
from ordermart.sources.raw import RAW_TABLES

# Accepted payment types and review scores.
PAYMENT_TYPES = ("credit_card", "boleto", "voucher", "debit_card", "not_defined")
REVIEW_SCORES = (1, 2, 3, 4, 5)
# Payment types the payment mart must hold.
REQUIRED_PAYMENT_TYPES = ("credit_card", "boleto", "voucher", "debit_card")

# Row floors of the raw tables: (minimum, inclusive).
RAW_ROW_FLOORS = {
    "raw_orders": (90000, False),
    "raw_order_items": (100000, False),
    "raw_order_payments": (95000, False),
    "raw_order_reviews": (90000, False),
    "raw_customers": (90000, False),
    "raw_sellers": (2500, False),
    "raw_products": (30000, False),
    "raw_product_category_translation": (60, True),
}
# Row floors of the marts: (minimum, inclusive).
MART_ROW_FLOORS = {
    "order_performance": (90000, False),
    "seller_performance": (2500, False),
    "category_performance": (60, True),
    "monthly_revenue": (20, True),
}


def _nn(table, *cols):
    return [Check(table, c, "not_null") for c in cols]


def declared_checks() -> list[Check]:
    """The 54 checks declared on the models."""
    return [
        *_nn("stage_orders", "order_id", "customer_id", "order_status", "order_purchase_at"),
        Check("stage_orders", "order_id", "unique"),
        Check("stage_orders", "order_status", "accepted_values", ORDER_STATUSES),
        *_nn("stage_order_items", "order_id", "product_id", "seller_id", "price"),
        *_nn("stage_payments", "order_id", "payment_type", "payment_value"),
        Check("stage_payments", "payment_type", "accepted_values", PAYMENT_TYPES),
        *_nn("stage_reviews", "review_id", "order_id", "review_score"),
        Check("stage_reviews", "review_score", "accepted_values", REVIEW_SCORES),
        *_nn("stage_customers", "customer_id", "customer_unique_id", "customer_state"),
        Check("stage_customers", "customer_id", "unique"),
        *_nn("stage_sellers", "seller_id", "seller_state"),
        Check("stage_sellers", "seller_id", "unique"),
        *_nn("stage_products", "product_id"),
        Check("stage_products", "product_id", "unique"),
        *_nn("stage_categories", "product_category_name", "product_category_name_english"),
        Check("stage_categories", "product_category_name", "unique"),
        *_nn("orders_enriched", "order_id", "customer_unique_id", "order_status"),
        Check("orders_enriched", "order_id", "unique"),
        *_nn("item_financials", "order_id", "order_item_id", "seller_id", "price"),
        *_nn("monthly_revenue", "order_month", "total_revenue"),
        Check("monthly_revenue", "order_month", "unique"),
        *_nn("order_performance", "order_id", "order_status", "delivery_status"),
        Check("order_performance", "order_id", "unique"),
        Check("order_performance", "delivery_status", "accepted_values", DELIVERY_STATUSES),
        *_nn("seller_performance", "seller_id", "total_revenue", "total_orders"),
        Check("seller_performance", "seller_id", "unique"),
        *_nn("category_performance", "category", "total_revenue"),
        Check("category_performance", "category", "unique"),
        *_nn("payment_analysis", "payment_type"),
    ]


def test_checks(
    raw_floors: dict | None = None, mart_floors: dict | None = None, raw_schema: str = "raw"
) -> list[Check]:
    """The 22 checks on the loaded raw tables and the built marts."""
    raw_floors = {**RAW_ROW_FLOORS, **(raw_floors or {})}
    mart_floors = {**MART_ROW_FLOORS, **(mart_floors or {})}
    checks = [Check(raw_schema, None, "tables_exist", expected=RAW_TABLES, suite="test")]
    for table, (minimum, inclusive) in {**raw_floors, **mart_floors}.items():
        checks.append(Check(table, None, "row_count", minimum=minimum, inclusive=inclusive,
                            suite="test"))
    checks += [
        Check("raw_orders", "order_id", "not_null", suite="test"),
        Check("seller_performance", "total_revenue", "not_null", suite="test"),
        Check("raw_order_items", "price", "positive", suite="test"),
        Check("seller_performance", "total_revenue", "positive", suite="test"),
        Check("monthly_revenue", "total_revenue", "positive", suite="test"),
        Check("order_performance", "delivery_status", "accepted_values",
              DELIVERY_STATUSES, suite="test"),
        Check("category_performance", "category", "no_duplicates", suite="test"),
        Check("monthly_revenue", "order_month", "sorted", suite="test"),
        Check("payment_analysis", "payment_type", "required_values",
              REQUIRED_PAYMENT_TYPES, suite="test"),
    ]
    return [
        Check(c.table, c.column, c.kind, c.values, c.minimum, c.inclusive, "test", c.expected)
        for c in checks
    ]


def full_suite(raw_schema: str = "raw", **floors) -> list[Check]:
    """All 76 checks; the table-existence check looks in ``raw_schema``."""
    return declared_checks() + test_checks(raw_schema=raw_schema, **floors)

# Accepted-value checks on the raw tables: (table, column, values).
ACCEPTED_VALUES_CHECKS = (
    ("raw_orders", "order_status", ORDER_STATUSES),
    ("raw_order_payments", "payment_type", PAYMENT_TYPES),
    ("raw_order_reviews", "review_score", REVIEW_SCORES),
)
