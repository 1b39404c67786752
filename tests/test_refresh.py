"""The full refresh end to end on a small made-up drop: stores marts, checks them,
returns the summary, and gives the same stored marts when run again."""

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from ordermart.plans import refresh
from ordermart.plans.warehouse import Warehouse
from ordermart.sources.raw import RAW_TABLES

LOW_FLOORS = {
    "raw_floors": {t: (1, True) for t in (
        "raw_orders", "raw_order_items", "raw_order_payments", "raw_order_reviews",
        "raw_customers", "raw_sellers", "raw_products", "raw_product_category_translation")},
    "mart_floors": {t: (1, True) for t in (
        "order_performance", "seller_performance", "category_performance", "monthly_revenue")},
}


def ts(m, d, h=0):
    return dt.datetime(2018, m, d, h)


def _drop(spark, folder, repeat_order=False):
    orders = [
        ("o1", "c1", "delivered", ts(1, 1, 23), ts(1, 2), ts(1, 2), ts(1, 3, 1), ts(1, 10)),
        ("o2", "c2", "delivered", ts(1, 5, 10), ts(1, 5, 11), ts(1, 6), ts(1, 10, 9), ts(1, 10)),
        ("o3", "c3", "shipped", ts(2, 2, 9), ts(2, 2, 10), ts(2, 3), None, ts(2, 20)),
    ]
    if repeat_order:
        orders.append(orders[0])
    tables = {
        "raw_orders": (orders,
                       "order_id string, customer_id string, order_status string, "
                       "order_purchase_timestamp timestamp_ntz, order_approved_at timestamp_ntz, "
                       "order_delivered_carrier_date timestamp_ntz, "
                       "order_delivered_customer_date timestamp_ntz, "
                       "order_estimated_delivery_date timestamp_ntz"),
        "raw_order_items": ([("o1", 1, "p1", "s1", ts(1, 2), 10.0, 1.0),
                             ("o2", 1, "p2", "s2", ts(1, 6), 40.0, 2.0),
                             ("o3", 1, "p1", "s1", ts(2, 3), 5.0, 1.0)],
                            "order_id string, order_item_id int, product_id string, seller_id string, "
                            "shipping_limit_date timestamp_ntz, price double, freight_value double"),
        "raw_order_payments": ([("o1", 1, "credit_card", 2, 11.0), ("o2", 1, "boleto", 1, 30.0),
                                ("o2", 2, "voucher", 1, 12.0), ("o3", 1, "debit_card", 1, 6.0)],
                               "order_id string, payment_sequential int, payment_type string, "
                               "payment_installments int, payment_value double"),
        "raw_order_reviews": ([("r1", "o1", 5, None, "bom", ts(1, 5), ts(1, 6)),
                               ("r2", "o2", 2, None, None, ts(1, 12), ts(1, 13))],
                              "review_id string, order_id string, review_score int, "
                              "review_comment_title string, review_comment_message string, "
                              "review_creation_date timestamp_ntz, review_answer_timestamp timestamp_ntz"),
        "raw_customers": ([("c1", "u1", "01037", "santos", "SP"), ("c2", "u2", "02000", "rio", "RJ"),
                           ("c3", "u1", "01037", "santos", "SP")],
                          "customer_id string, customer_unique_id string, "
                          "customer_zip_code_prefix string, customer_city string, customer_state string"),
        "raw_sellers": ([("s1", "11000", "santos", "SP"), ("s2", "20000", "rio", "RJ")],
                        "seller_id string, seller_zip_code_prefix string, seller_city string, "
                        "seller_state string"),
        "raw_products": ([("p1", "livros", 10, 100, 1, 100.0, 10.0, 10.0, 10.0),
                          ("p2", "jogos", 12, 80, 2, 300.0, 20.0, 5.0, 5.0)],
                         "product_id string, product_category_name string, product_name_lenght int, "
                         "product_description_lenght int, product_photos_qty int, "
                         "product_weight_g double, product_length_cm double, "
                         "product_height_cm double, product_width_cm double"),
        "raw_product_category_translation": ([("livros", "books"), ("jogos", "games")],
                                             "product_category_name string, "
                                             "product_category_name_english string"),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")
    return folder


def _stored(spark):
    return {t: sorted(tuple(r) for r in spark.table(f"marts_refresh.{t}").collect())
            for t in refresh.STORED_MARTS.values()}


def test_refresh_stores_checks_and_summarises(spark):
    folder = _drop(spark, tempfile.mkdtemp(prefix="drop-"))
    summary = refresh.full_refresh(spark, folder, marts_schema="marts_refresh",
                                   raw_schema="raw_refresh", **LOW_FLOORS)
    assert [tuple(r) for r in summary.collect()] == [(3, 55.0, 2, 2)]
    first = _stored(spark)
    again = refresh.full_refresh(spark, folder, marts_schema="marts_refresh",
                                 raw_schema="raw_refresh", **LOW_FLOORS)
    assert [tuple(r) for r in again.collect()] == [(3, 55.0, 2, 2)]
    assert _stored(spark) == first
    direct = Warehouse.from_folder(spark, folder)
    assert first["mart_monthly_revenue"] == sorted(tuple(r) for r in direct.monthly_revenue.collect())


def test_refresh_fails_after_storing_on_a_repeated_order(spark):
    folder = _drop(spark, tempfile.mkdtemp(prefix="drop-"), repeat_order=True)
    with pytest.raises(refresh.ChecksFailed) as err:
        refresh.full_refresh(spark, folder, marts_schema="marts_refresh_bad",
                             raw_schema="raw_refresh_bad", **LOW_FLOORS)
    names = {(f["table_name"], f["check_name"]) for f in err.value.failures}
    assert ("stage_orders", "unique") in names
    assert spark.table("marts_refresh_bad.mart_order_performance").count() == 4


def test_invariants(spark, sf01):
    wh = Warehouse.from_folder(spark, sf01)
    assert wh.financials.count() == wh.items.count()
    moved = Warehouse({k: v.repartition(7) for k, v in wh.raw.items()})
    assert sorted(map(tuple, moved.monthly_revenue.collect())) == sorted(
        map(tuple, wh.monthly_revenue.collect()))
    seller_total = wh.seller_orders.agg(F.sum("order_revenue")).first()[0]
    per_item = (wh.financials.join(wh.enriched.groupBy("order_id").count(), "order_id", "left")
                .agg(F.sum(F.col("price") * F.coalesce("count", F.lit(1)))).first()[0])
    assert abs(seller_total - per_item) < 0.005


def test_refresh_from_a_csv_drop(spark):
    folder, drop = _drop(spark, tempfile.mkdtemp(prefix="drop-")), tempfile.mkdtemp(prefix="csv-")
    manifest = {f"{name}.csv": name for name in RAW_TABLES}
    for file, name in manifest.items():
        rows = spark.read.parquet(f"{folder}/{name}.parquet")
        rows.select([F.date_format(c, "yyyy-MM-dd HH:mm:ss").alias(c) if t == "timestamp_ntz" else c
                     for c, t in rows.dtypes]).write.option("header", True).csv(f"{drop}/{file}")
    summary = refresh.full_refresh(spark, drop, marts_schema="marts_csv", raw_schema="raw_csv",
                                   manifest=manifest, **LOW_FLOORS)
    assert [tuple(r) for r in summary.collect()] == [(3, 55.0, 2, 2)]


def test_refresh_computes_the_months_once(spark, monkeypatch):
    folder = _drop(spark, tempfile.mkdtemp(prefix="drop-"))
    seen = []

    def suite(spark, wh, marts, raw_schema, **floors):
        seen.append(marts["monthly_revenue"]._jdf.queryExecution().executedPlan().toString())
        return run_suite(spark, wh, marts, raw_schema, **floors)

    run_suite = refresh.run_suite
    monkeypatch.setattr(refresh, "run_suite", suite)
    refresh.full_refresh(spark, folder, marts_schema="marts_once", raw_schema="raw_once", **LOW_FLOORS)
    assert "InMemoryTableScan" in seen[0]
    files = spark.table("marts_once.mart_order_performance").inputFiles()
    assert files and all(".zstd." in f for f in files)
