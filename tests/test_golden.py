"""A small hand-worked marketplace: every value below was computed by hand from the
business rules. All ids, people and amounts are made up for the test."""

import datetime as dt

import pytest

from ordermart.operators import reports
from ordermart.plans.warehouse import Warehouse

T = dt.datetime


def ts(month, day, hour=0):
    return T(2018, month, day, hour)


@pytest.fixture(scope="module")
def wh(spark):
    orders = spark.createDataFrame(
        [
            ("o1", "c1", "delivered", ts(1, 1, 23), None, None, ts(1, 3, 1), ts(1, 10)),
            ("o2", "c2", "delivered", ts(1, 5, 10), None, None, ts(1, 10, 9), ts(1, 10)),
            ("o3", "c3", "delivered", ts(1, 20, 12), None, None, None, ts(1, 30)),
            ("o4", "c4", "canceled", ts(1, 25, 8), None, None, ts(2, 1), ts(2, 1)),
            ("o5", "c5", "shipped", ts(2, 2, 9), None, None, None, ts(2, 20)),
            (None, "c1", "delivered", ts(1, 2), None, None, None, None),
        ],
        "order_id string, customer_id string, order_status string, "
        "order_purchase_timestamp timestamp_ntz, order_approved_at timestamp_ntz, "
        "order_delivered_carrier_date timestamp_ntz, order_delivered_customer_date timestamp_ntz, "
        "order_estimated_delivery_date timestamp_ntz",
    )
    customers = spark.createDataFrame(
        [("c1", "u1", "01037", "santos", "SP"), ("c2", "u1", "01037", "santos", "SP"),
         ("c3", "u2", "20000", "rio", "RJ"), ("c4", "u3", "30000", "bh", "MG"),
         ("c5", "u4", "40000", "salvador", "BA")],
        "customer_id string, customer_unique_id string, customer_zip_code_prefix string, "
        "customer_city string, customer_state string",
    )
    items = spark.createDataFrame(
        [("o1", 1, "p1", "s1", ts(1, 2), 10.0, 1.0), ("o1", 2, "p1", "s1", ts(1, 2), 10.0, 1.0),
         ("o1", 3, "p2", "s2", ts(1, 2), 30.0, 3.0), ("o2", 1, "p1", "s1", ts(1, 6), 40.0, 2.0),
         ("o3", 1, "p3", "s2", ts(1, 21), 20.0, 5.0)],
        "order_id string, order_item_id int, product_id string, seller_id string, "
        "shipping_limit_date timestamp_ntz, price double, freight_value double",
    )
    products = spark.createDataFrame(
        [("p1", "livros", 10, 100, 1, 100.0, 10.0, 10.0, 10.0),
         ("p2", "jogos", 10, 100, 1, 100.0, 10.0, 10.0, 10.0),
         ("p3", None, None, None, None, 100.0, 10.0, 10.0, 10.0)],
        "product_id string, product_category_name string, product_name_lenght int, "
        "product_description_lenght int, product_photos_qty int, product_weight_g double, "
        "product_length_cm double, product_height_cm double, product_width_cm double",
    )
    categories = spark.createDataFrame(
        [("livros", "books")], "product_category_name string, product_category_name_english string"
    )
    sellers = spark.createDataFrame(
        [("s1", "11000", "santos", "SP")],
        "seller_id string, seller_zip_code_prefix string, seller_city string, seller_state string",
    )
    reviews = spark.createDataFrame(
        [("r1", "o1", 5, None, None, ts(1, 5), ts(1, 6)),
         ("r2", "o1", 4, None, None, ts(1, 5), ts(1, 6)),
         ("r2", "o2", 1, None, None, ts(1, 12), ts(1, 13))],
        "review_id string, order_id string, review_score int, review_comment_title string, "
        "review_comment_message string, review_creation_date timestamp_ntz, "
        "review_answer_timestamp timestamp_ntz",
    )
    payments = spark.createDataFrame(
        [("o1", 1, "credit_card", 3, 45.0), ("o1", 2, "voucher", 1, 4.0),
         ("o1", 3, "voucher", 1, 6.0), ("o2", 1, "boleto", 1, 42.0)],
        "order_id string, payment_sequential int, payment_type string, "
        "payment_installments int, payment_value double",
    )
    return Warehouse({
        "raw_orders": orders, "raw_order_items": items, "raw_order_payments": payments,
        "raw_order_reviews": reviews, "raw_customers": customers, "raw_sellers": sellers,
        "raw_products": products, "raw_product_category_translation": categories,
    })


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_review_scores_keep_shared_review_ids(wh):
    assert sorted(rows(wh.review_scores)) == [("o1", 4.5), ("o2", 1.0)]


def test_payment_totals_count_types_distinctly(wh):
    assert sorted(rows(wh.payment_totals)) == [("o1", 55.0, 3, 2), ("o2", 42.0, 1, 1)]


def test_delivery_measures_and_status(wh):
    got = {
        r["order_id"]: (r["actual_delivery_days"], r["estimated_delivery_days"],
                        r["is_on_time"], r["days_late"], r["delivery_status"])
        for r in wh.order_performance.collect()
    }
    assert got == {
        "o1": (2, 9, True, -7, "On Time"),
        "o2": (5, 5, False, 0, "Late"),
        "o3": (None, 10, None, None, "Unknown"),
        "o4": (7, 7, True, 0, "Cancelled"),
        "o5": (None, 18, None, None, "In Progress"),
    }


def test_monthly_revenue_drops_months_without_revenue(wh):
    assert rows(wh.monthly_revenue) == [
        (dt.date(2018, 1, 1), 4, 3, 110.0, 36.67, 4.7, 2.75, 66.67)
    ]


def test_seller_scorecard_counts_each_order_once(wh):
    assert sorted(rows(wh.seller_performance), key=lambda r: r[0]) == [
        ("s1", "SP", "santos", 2, 3, 60.0, 30.0, 4.0, 2.75, 50.0),
        ("s2", None, None, 2, 2, 50.0, 25.0, 8.0, 4.5, 100.0),
    ]


def test_category_scorecard_falls_back_to_original_name(wh):
    assert rows(wh.category_performance) == [
        ("books", 2, 1, 3, 60.0, 20.0, 4.0, 1.33, 6.67),
        ("jogos", 1, 1, 1, 30.0, 30.0, 3.0, 3.0, 10.0),
    ]


def test_payment_mix_means_are_per_payment(wh):
    assert rows(wh.payment_analysis) == [
        ("boleto", 1, 1, 42.0, 42.0),
        ("credit_card", 3, 1, 45.0, 45.0),
        ("voucher", 1, 1, 10.0, 5.0),
    ]


def test_run_summary(wh):
    summary = reports.run_summary(
        wh.order_performance, wh.monthly_revenue, wh.seller_performance, wh.category_performance
    )
    assert rows(summary) == [(5, 110.0, 2, 2)]


def test_session_time_zone_changes_nothing(spark, wh):
    before = rows(wh.order_performance.orderBy("order_id"))
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
        after = rows(wh.order_performance.orderBy("order_id"))
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert before == after
