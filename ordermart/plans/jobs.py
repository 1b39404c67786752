"""Warehouse jobs: each reads the raw tables of a folder and returns one result.

Every function takes ``(spark, raw_dir)`` where ``raw_dir`` holds the eight raw
tables as ``<table>.parquet``. Query jobs return a lazy DataFrame; storing jobs
(``write_marts``, ``partitioned_order_mart_write``, ``validate_and_quarantine_raw``,
``full_refresh``) store first and return what they stored.
"""

from __future__ import annotations

import hashlib
from concurrent.futures import ThreadPoolExecutor
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from ordermart.operators import (
    analytics,
    approx,
    enrich,
    graph,
    integrity,
    models,
    quality,
    reports,
    timelines,
)
from ordermart.operators.quality import Check
from ordermart.plans import refresh
from ordermart.plans.checks import (
    ACCEPTED_VALUES_CHECKS,
    RAW_ROW_FLOORS,
    REQUIRED_PAYMENT_TYPES,
)
from ordermart.plans.warehouse import Warehouse
from ordermart.session import work_dir
from ordermart.sources import catalog
from ordermart.sources.raw import FIRST_COLUMN, RAW_COLUMNS, RAW_TABLES, read_raw


def _wh(spark: SparkSession, raw_dir: str) -> Warehouse:
    return Warehouse.from_folder(spark, raw_dir)


# staging
def stage_orders_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _wh(spark, raw_dir).orders


def stage_order_items_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _wh(spark, raw_dir).items


def stage_payments_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _wh(spark, raw_dir).payments


def stage_reviews_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _wh(spark, raw_dir).reviews


def stage_customers_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _wh(spark, raw_dir).customers


def stage_sellers_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _wh(spark, raw_dir).sellers


def stage_products_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _wh(spark, raw_dir).products


def stage_categories_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _wh(spark, raw_dir).categories


# enrichment
def order_review_scores_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _wh(spark, raw_dir).review_scores


def delivery_kpis_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    return enrich.delivery_kpis(_wh(spark, raw_dir).orders)


def orders_enriched_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _wh(spark, raw_dir).enriched


def order_payment_totals_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _wh(spark, raw_dir).payment_totals


def translate_categories_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _wh(spark, raw_dir).translated_products


def item_financials_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _wh(spark, raw_dir).financials


def order_revenue_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    return enrich.order_revenue(_wh(spark, raw_dir).items)


def seller_orders_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _wh(spark, raw_dir).seller_orders


def on_time_rate_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    return enrich.on_time_rate(_wh(spark, raw_dir).enriched)


def delivery_status_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    return enrich.delivery_status(_wh(spark, raw_dir).enriched)


# marts
def monthly_revenue_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _wh(spark, raw_dir).monthly_revenue


def order_performance_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _wh(spark, raw_dir).order_performance


def seller_performance_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _wh(spark, raw_dir).seller_performance


def category_performance_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _wh(spark, raw_dir).category_performance


def payment_analysis_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _wh(spark, raw_dir).payment_analysis


# reports
def run_summary_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    wh = _wh(spark, raw_dir)
    return reports.run_summary(
        wh.order_performance, wh.monthly_revenue, wh.seller_performance,
        wh.category_performance,
    )


def kpi_tiles_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.kpi_tiles(_wh(spark, raw_dir).monthly_revenue)


def revenue_trend_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.revenue_trend(_wh(spark, raw_dir).monthly_revenue)


def on_time_trend_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.on_time_trend(_wh(spark, raw_dir).monthly_revenue)


def delivery_days_trend_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.delivery_days_trend(_wh(spark, raw_dir).monthly_revenue)


def order_volume_trend_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.order_volume_trend(_wh(spark, raw_dir).monthly_revenue)


def delivery_status_mix_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.delivery_status_mix(_wh(spark, raw_dir).order_performance)


def top_categories_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.top_categories(_wh(spark, raw_dir).category_performance)


def payment_mix_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.payment_mix(_wh(spark, raw_dir).payment_analysis)


def top_sellers_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.top_sellers(_wh(spark, raw_dir).seller_performance)


def days_late_distribution_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.days_late_distribution(_wh(spark, raw_dir).order_performance)


def monthly_revenue_growth_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.monthly_revenue_growth(_wh(spark, raw_dir).monthly_revenue)



# analytics
def customer_rfm_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    wh = _wh(spark, raw_dir)
    return analytics.customer_rfm(
        wh.raw["raw_orders"], wh.raw["raw_customers"], wh.raw["raw_order_items"]
    )


def cohort_retention_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    wh = _wh(spark, raw_dir)
    return analytics.cohort_retention(wh.raw["raw_orders"], wh.raw["raw_customers"])


def new_vs_returning_customers_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    wh = _wh(spark, raw_dir)
    return analytics.new_vs_returning_customers(wh.raw["raw_orders"], wh.raw["raw_customers"])


def seller_monthly_revenue_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    wh = _wh(spark, raw_dir)
    return analytics.seller_monthly_revenue(wh.raw["raw_order_items"], wh.raw["raw_orders"])


def category_monthly_revenue_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    wh = _wh(spark, raw_dir)
    return analytics.category_monthly_revenue(
        wh.raw["raw_order_items"], wh.raw["raw_orders"], wh.raw["raw_products"],
        wh.raw["raw_product_category_translation"],
    )


def state_delivery_performance_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    return analytics.state_delivery_performance(_wh(spark, raw_dir).enriched)


def seller_customer_state_flows_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    wh = _wh(spark, raw_dir)
    return analytics.seller_customer_state_flows(wh.financials, wh.enriched)


def seller_rank_by_state_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    return analytics.seller_rank_by_state(_wh(spark, raw_dir).seller_performance)


def top_products_per_category_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    return analytics.top_products_per_category(_wh(spark, raw_dir).financials)


def review_score_by_delay_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    return analytics.review_score_by_delay(_wh(spark, raw_dir).order_performance)


def shipping_limit_compliance_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    wh = _wh(spark, raw_dir)
    return analytics.shipping_limit_compliance(wh.raw["raw_order_items"], wh.raw["raw_orders"])


def order_weekday_hour_counts_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    return analytics.order_weekday_hour_counts(read_raw(spark, raw_dir, "raw_orders"))


def basket_size_distribution_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    return analytics.basket_size_distribution(read_raw(spark, raw_dir, "raw_order_items"))


def product_pair_cooccurrence_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    return analytics.product_pair_cooccurrence(read_raw(spark, raw_dir, "raw_order_items"))


def approval_lag_by_payment_type_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    wh = _wh(spark, raw_dir)
    return analytics.approval_lag_by_payment_type(
        wh.raw["raw_orders"], wh.raw["raw_order_payments"]
    )


def review_response_time_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    return analytics.review_response_time(read_raw(spark, raw_dir, "raw_order_reviews"))


def freight_by_weight_band_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    wh = _wh(spark, raw_dir)
    return analytics.freight_by_weight_band(wh.raw["raw_order_items"], wh.raw["raw_products"])


def review_comment_terms_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    return analytics.review_comment_terms(read_raw(spark, raw_dir, "raw_order_reviews"))


def review_linked_order_groups_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    work_dir(spark)
    return graph.review_linked_order_groups(_wh(spark, raw_dir).reviews)


# approximate aggregates
def approx_unique_customers_by_month_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    wh = _wh(spark, raw_dir)
    return approx.approx_unique_customers_by_month(wh.raw["raw_orders"], wh.raw["raw_customers"])


def approx_delivery_days_quantiles_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    return approx.approx_delivery_days_quantiles(_wh(spark, raw_dir).enriched)


def approx_top_products_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    return approx.approx_top_products(read_raw(spark, raw_dir, "raw_order_items"))


def approx_seller_revenue_quantiles_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    return approx.approx_seller_revenue_quantiles(read_raw(spark, raw_dir, "raw_order_items"))


# models
def _item_features(wh: Warehouse) -> DataFrame:
    return models.order_item_features(wh.items, wh.products, wh.sellers)


def late_delivery_model_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    wh = _wh(spark, raw_dir)
    return models.late_delivery_model(wh.order_performance, _item_features(wh))


def low_review_model_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    wh = _wh(spark, raw_dir)
    return models.low_review_model(wh.order_performance, _item_features(wh))


def seller_segments_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    wh = _wh(spark, raw_dir)
    profiles = models.seller_profiles(
        wh.items, enrich.delivery_kpis(wh.orders), wh.review_scores, wh.sellers
    )
    return models.seller_segments(profiles)


# integrity
def referential_integrity_report_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    return integrity.referential_integrity_report(_wh(spark, raw_dir).raw)


def order_timeline_anomalies_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    return integrity.order_timeline_anomalies(read_raw(spark, raw_dir, "raw_orders"))


def payment_reconciliation_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    wh = _wh(spark, raw_dir)
    return integrity.payment_reconciliation(wh.raw["raw_order_items"], wh.raw["raw_order_payments"])


def city_spelling_variants_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    wh = _wh(spark, raw_dir)
    return integrity.city_spelling_variants(wh.raw["raw_customers"], wh.raw["raw_sellers"])


def raw_duplicate_report_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    return integrity.raw_duplicate_report(_wh(spark, raw_dir).raw)


def _job_dir(spark: SparkSession, job: str, source: str) -> str:
    """A folder on shared storage for one job over one source folder."""
    tag = hashlib.sha1(source.encode()).hexdigest()[:12]
    return f"{work_dir(spark)}/jobs/{job}/{tag}"


def validate_and_quarantine_raw_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    return catalog.quarantine_raw(
        spark, _wh(spark, raw_dir).raw, _job_dir(spark, "quarantine", raw_dir)
    )


# quality checks on the raw tables and marts
def _raw_checks(spark: SparkSession, raw_dir: str, kind: str, columns) -> DataFrame:
    wh = _wh(spark, raw_dir)
    parts = []
    for table in RAW_TABLES:
        checks = [Check(table, c, kind) for c in columns(table)]
        if kind == "unique":
            parts += [quality.unique_check(wh.raw[table], ch) for ch in checks]
        else:
            parts.append(quality.row_level_checks(wh.raw[table], checks))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def check_not_null_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _raw_checks(spark, raw_dir, "not_null", lambda t: RAW_COLUMNS[t])


def check_unique_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _raw_checks(spark, raw_dir, "unique", lambda t: [FIRST_COLUMN[t]])


def check_no_duplicates_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _raw_checks(spark, raw_dir, "no_duplicates", lambda t: [FIRST_COLUMN[t]])


def check_accepted_values_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    wh = _wh(spark, raw_dir)
    parts = [
        quality.row_level_checks(wh.raw[table], [Check(table, col, "accepted_values", values)])
        for table, col, values in ACCEPTED_VALUES_CHECKS
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def check_row_count_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    return quality.row_count_report(_wh(spark, raw_dir).raw, RAW_ROW_FLOORS)


def check_positive_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    wh = _wh(spark, raw_dir)
    return (
        quality.row_level_checks(
            wh.raw["raw_order_items"], [Check("raw_order_items", "price", "positive")]
        )
        .unionByName(
            quality.row_level_checks(
                wh.seller_performance,
                [Check("seller_performance", "total_revenue", "positive")],
            )
        )
        .unionByName(
            quality.row_level_checks(
                wh.monthly_revenue, [Check("monthly_revenue", "total_revenue", "positive")]
            )
        )
    )


def check_required_values_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    return quality.required_values_present(
        _wh(spark, raw_dir).payment_analysis, "payment_type", REQUIRED_PAYMENT_TYPES
    )


def check_sorted_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    return quality.sorted_check(
        _wh(spark, raw_dir).monthly_revenue, Check("monthly_revenue", "order_month", "sorted")
    )


def check_tables_exist_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Which raw tables the catalog schema ``raw`` has, as loading or registering left it."""
    return quality.tables_present(spark, "raw", RAW_TABLES)


def run_checks_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    """All 76 checks over freshly computed layers.

    Each layer with joins is computed once and stored for the run, since several groups of
    checks and later layers read it. The raw tables get catalog entries, which the
    table-existence check reads."""
    catalog.register_raw_tables(spark, raw_dir, "raw")
    wh = _wh(spark, raw_dir)
    folder = f"{work_dir(spark)}/layers-{uuid4().hex}"

    def store(layer: str) -> DataFrame:
        getattr(wh, layer).write.parquet(f"{folder}/{layer}")
        return spark.read.parquet(f"{folder}/{layer}")

    layers = ("enriched", "financials")
    with ThreadPoolExecutor(max_workers=len(layers)) as pool:
        wh = wh.with_layers(**dict(zip(layers, pool.map(store, layers))))
    return refresh.run_suite(spark, wh)


# catalog and storage
def raw_row_counts_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    return catalog.row_counts(_wh(spark, raw_dir).raw)


def publish_views_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    return catalog.publish_views(spark, _wh(spark, raw_dir).staged_views())


def write_marts_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    return catalog.write_tables(spark, _wh(spark, raw_dir).marts(), "marts")


def partitioned_order_mart_write_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    return catalog.write_partitioned(
        spark, _wh(spark, raw_dir).order_performance, "marts", "mart_order_performance",
        "order_month", within="order_id",
    )


def full_refresh_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    return refresh.full_refresh(spark, raw_dir)


def delivery_promise_accuracy_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    return analytics.delivery_promise_accuracy(_wh(spark, raw_dir).enriched)


def seller_handover_time_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    wh = _wh(spark, raw_dir)
    return analytics.seller_handover_time(wh.raw["raw_order_items"], wh.raw["raw_orders"])


def repeat_purchase_interval_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    wh = _wh(spark, raw_dir)
    return analytics.repeat_purchase_interval(wh.raw["raw_orders"], wh.raw["raw_customers"])


def category_cross_sell_lift_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    wh = _wh(spark, raw_dir)
    return analytics.category_cross_sell_lift(
        wh.raw["raw_order_items"].select("order_id", "product_id"),
        wh.translated_products.select("product_id", "product_category_english"),
    )


def daily_open_orders_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    return analytics.daily_open_orders(_wh(spark, raw_dir).raw["raw_orders"])


def customer_place_history_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    wh = _wh(spark, raw_dir)
    return analytics.customer_place_history(wh.raw["raw_orders"], wh.raw["raw_customers"])


# moments and periods
def sale_time_seller_rating_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    raw = _wh(spark, raw_dir).raw
    return timelines.sale_time_seller_rating(raw["raw_order_items"], raw["raw_orders"], raw["raw_order_reviews"])


def seller_transit_peaks_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    raw = _wh(spark, raw_dir).raw
    return timelines.seller_transit_peaks(raw["raw_order_items"], raw["raw_orders"])


def second_purchase_curve_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    raw = _wh(spark, raw_dir).raw
    return timelines.second_purchase_curve(raw["raw_orders"], raw["raw_customers"])


def _categorised_items(raw: dict[str, DataFrame]) -> DataFrame:
    return timelines.categorised_items(
        raw["raw_order_items"], raw["raw_orders"], raw["raw_products"], raw["raw_product_category_translation"]
    )


def revenue_cube_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    raw = _wh(spark, raw_dir).raw
    return timelines.revenue_cube(_categorised_items(raw), raw["raw_customers"])


def category_demand_forecast_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    return timelines.category_demand_forecast(_categorised_items(_wh(spark, raw_dir).raw))


def seller_revenue_breaks_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    raw = _wh(spark, raw_dir).raw
    return timelines.seller_revenue_breaks(raw["raw_order_items"], raw["raw_orders"])
