"""Jobs compared with independently written DuckDB SQL over the same raw tables."""

import pytest

from ordermart.plans import jobs
from ordermart.plans import oracle_sql as sql
from ordermart.streaming import jobs as streams
from tests.helpers import duck, rows_of, same_rows, sql_rows

CASES = [
    ("monthly_revenue", jobs.monthly_revenue_job, sql.MONTHLY_REVENUE_SQL, True),
    ("order_performance", jobs.order_performance_job, sql.ORDER_PERFORMANCE_SQL, False),
    ("seller_performance", jobs.seller_performance_job, sql.SELLER_PERFORMANCE_SQL, False),
    ("category_performance", jobs.category_performance_job, sql.CATEGORY_PERFORMANCE_SQL, True),
    ("payment_analysis", jobs.payment_analysis_job, sql.PAYMENT_ANALYSIS_SQL, True),
    ("order_payment_totals", jobs.order_payment_totals_job, sql.ORDER_PAYMENT_TOTALS_SQL, False),
    ("customer_rfm", jobs.customer_rfm_job, sql.CUSTOMER_RFM_SQL, False),
    ("cohort_retention", jobs.cohort_retention_job, sql.COHORT_RETENTION_SQL, False),
    ("referential_integrity_report", jobs.referential_integrity_report_job,
     sql.REFERENTIAL_INTEGRITY_SQL, False),
    ("seller_monthly_revenue", jobs.seller_monthly_revenue_job, sql.SELLER_MONTHLY_REVENUE_SQL, False),
    ("category_monthly_revenue", jobs.category_monthly_revenue_job,
     sql.CATEGORY_MONTHLY_REVENUE_SQL, False),
    ("state_delivery_performance", jobs.state_delivery_performance_job,
     sql.STATE_DELIVERY_PERFORMANCE_SQL, False),
    ("shipping_limit_compliance", jobs.shipping_limit_compliance_job,
     sql.SHIPPING_LIMIT_COMPLIANCE_SQL, False),
    ("freight_by_weight_band", jobs.freight_by_weight_band_job, sql.FREIGHT_BY_WEIGHT_BAND_SQL, False),
    ("review_response_time", jobs.review_response_time_job, sql.REVIEW_RESPONSE_TIME_SQL, False),
    ("order_weekday_hour_counts", jobs.order_weekday_hour_counts_job,
     sql.ORDER_WEEKDAY_HOUR_COUNTS_SQL, False),
    ("days_late_distribution", jobs.days_late_distribution_job, sql.DAYS_LATE_DISTRIBUTION_SQL, True),
    ("raw_row_counts", jobs.raw_row_counts_job, sql.RAW_ROW_COUNTS_SQL, False),
    ("order_review_scores", jobs.order_review_scores_job, sql.ORDER_REVIEW_SCORES_SQL, False),
    ("order_revenue", jobs.order_revenue_job, sql.ORDER_REVENUE_SQL, False),
    ("kpi_tiles", jobs.kpi_tiles_job, sql.KPI_TILES_SQL, False),
    ("payment_mix", jobs.payment_mix_job, sql.PAYMENT_MIX_SQL, False),
    ("top_categories", jobs.top_categories_job, sql.TOP_CATEGORIES_SQL, True),
    ("top_sellers", jobs.top_sellers_job, sql.TOP_SELLERS_SQL, True),
    ("delivery_status_mix", jobs.delivery_status_mix_job, sql.DELIVERY_STATUS_MIX_SQL, False),
    ("monthly_revenue_growth", jobs.monthly_revenue_growth_job,
     sql.MONTHLY_REVENUE_GROWTH_SQL, True),
    ("order_timeline_anomalies", jobs.order_timeline_anomalies_job,
     sql.ORDER_TIMELINE_ANOMALIES_SQL, False),
    ("review_score_by_delay", jobs.review_score_by_delay_job, sql.REVIEW_SCORE_BY_DELAY_SQL, False),
    ("stage_orders", jobs.stage_orders_job, sql.STAGE_ORDERS_SQL, False),
    ("stage_order_items", jobs.stage_order_items_job, sql.STAGE_ORDER_ITEMS_SQL, False),
    ("stage_payments", jobs.stage_payments_job, sql.STAGE_PAYMENTS_SQL, False),
    ("stage_reviews", jobs.stage_reviews_job, sql.STAGE_REVIEWS_SQL, False),
    ("stage_customers", jobs.stage_customers_job, sql.STAGE_CUSTOMERS_SQL, False),
    ("stage_sellers", jobs.stage_sellers_job, sql.STAGE_SELLERS_SQL, False),
    ("stage_products", jobs.stage_products_job, sql.STAGE_PRODUCTS_SQL, False),
    ("stage_categories", jobs.stage_categories_job, sql.STAGE_CATEGORIES_SQL, False),
    ("translate_categories", jobs.translate_categories_job, sql.TRANSLATE_CATEGORIES_SQL, False),
    ("item_financials", jobs.item_financials_job, sql.ITEM_FINANCIALS_SQL, False),
    ("seller_orders", jobs.seller_orders_job, sql.SELLER_ORDERS_SQL, False),
    ("on_time_rate", jobs.on_time_rate_job, sql.ON_TIME_RATE_SQL, False),
    ("approval_lag_by_payment_type", jobs.approval_lag_by_payment_type_job,
     sql.APPROVAL_LAG_SQL, False),
    ("seller_customer_state_flows", jobs.seller_customer_state_flows_job,
     sql.SELLER_CUSTOMER_STATE_FLOWS_SQL, False),
    ("seller_rank_by_state", jobs.seller_rank_by_state_job, sql.SELLER_RANK_BY_STATE_SQL, False),
    ("top_products_per_category", jobs.top_products_per_category_job,
     sql.TOP_PRODUCTS_PER_CATEGORY_SQL, False),
    ("basket_size_distribution", jobs.basket_size_distribution_job,
     sql.BASKET_SIZE_DISTRIBUTION_SQL, False),
    ("payment_reconciliation", jobs.payment_reconciliation_job, sql.PAYMENT_RECONCILIATION_SQL, False),
    ("new_vs_returning_customers", jobs.new_vs_returning_customers_job,
     sql.NEW_VS_RETURNING_SQL, False),
    ("product_pair_cooccurrence", jobs.product_pair_cooccurrence_job,
     sql.PRODUCT_PAIR_COOCCURRENCE_SQL, False),
    ("delivery_kpis", jobs.delivery_kpis_job, sql.DELIVERY_KPIS_SQL, False),
    ("orders_enriched", jobs.orders_enriched_job, sql.ORDERS_ENRICHED_SQL, False),
    ("delivery_status", jobs.delivery_status_job, sql.DELIVERY_STATUS_SQL, False),
    ("raw_duplicate_report", jobs.raw_duplicate_report_job, sql.RAW_DUPLICATE_REPORT_SQL, False),
    ("delivery_promise_accuracy", jobs.delivery_promise_accuracy_job,
     sql.DELIVERY_PROMISE_ACCURACY_SQL, False),
    ("repeat_purchase_interval", jobs.repeat_purchase_interval_job,
     sql.REPEAT_PURCHASE_INTERVAL_SQL, False),
    ("stream_daily_order_intake", streams.stream_daily_order_intake_job,
     sql.STREAM_DAILY_ORDER_INTAKE_SQL, False),
    ("stream_dedupe_orders", streams.stream_dedupe_orders_job, sql.STREAM_DEDUPE_ORDERS_SQL, False),
    ("stream_seller_revenue", streams.stream_seller_revenue_job,
     sql.STREAM_SELLER_REVENUE_SQL, False),
    ("stream_review_alerts", streams.stream_review_alerts_job, sql.STREAM_REVIEW_ALERTS_SQL, False),
    ("stream_hourly_revenue", streams.stream_hourly_revenue_job,
     sql.STREAM_HOURLY_REVENUE_SQL, False),
    ("check_unique", jobs.check_unique_job, sql.CHECK_UNIQUE_SQL, False),
    ("check_no_duplicates", jobs.check_no_duplicates_job, sql.CHECK_NO_DUPLICATES_SQL, False),
    ("check_accepted_values", jobs.check_accepted_values_job, sql.CHECK_ACCEPTED_VALUES_SQL, False),
    ("check_row_count", jobs.check_row_count_job, sql.CHECK_ROW_COUNT_SQL, False),
    ("check_required_values", jobs.check_required_values_job, sql.CHECK_REQUIRED_VALUES_SQL, False),
    ("review_comment_terms", jobs.review_comment_terms_job, sql.REVIEW_COMMENT_TERMS_SQL, False),
    ("check_not_null", jobs.check_not_null_job, sql.CHECK_NOT_NULL_SQL, False),
    ("check_positive", jobs.check_positive_job, sql.CHECK_POSITIVE_SQL, False),
    ("validate_and_quarantine_raw", jobs.validate_and_quarantine_raw_job,
     sql.VALIDATE_AND_QUARANTINE_RAW_SQL, False),
    ("publish_views", jobs.publish_views_job, sql.PUBLISH_VIEWS_SQL, False),
    ("write_marts", jobs.write_marts_job, sql.WRITE_MARTS_SQL, False),
    ("partitioned_order_mart_write", jobs.partitioned_order_mart_write_job,
     sql.PARTITIONED_ORDER_MART_WRITE_SQL, False),
    ("run_summary", jobs.run_summary_job, sql.RUN_SUMMARY_SQL, False),
    ("review_linked_order_groups", jobs.review_linked_order_groups_job,
     sql.REVIEW_LINKED_ORDER_GROUPS_SQL, False),
    ("revenue_trend", jobs.revenue_trend_job, sql.REVENUE_TREND_SQL, True),
    ("on_time_trend", jobs.on_time_trend_job, sql.ON_TIME_TREND_SQL, True),
    ("delivery_days_trend", jobs.delivery_days_trend_job, sql.DELIVERY_DAYS_TREND_SQL, True),
    ("order_volume_trend", jobs.order_volume_trend_job, sql.ORDER_VOLUME_TREND_SQL, True),
    ("check_sorted", jobs.check_sorted_job, sql.CHECK_SORTED_SQL, False),
    ("category_cross_sell_lift", jobs.category_cross_sell_lift_job, sql.CATEGORY_CROSS_SELL_LIFT_SQL, False),
    ("daily_open_orders", jobs.daily_open_orders_job, sql.DAILY_OPEN_ORDERS_SQL, False),
    ("customer_place_history", jobs.customer_place_history_job, sql.CUSTOMER_PLACE_HISTORY_SQL, False),
]


@pytest.mark.parametrize("name,job,statement,ordered", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf01", "odd_dir"])
def test_job_matches_sql(spark, request, folder, name, job, statement, ordered):
    raw_dir = request.getfixturevalue(folder)
    got = rows_of(job(spark, raw_dir))
    want = sql_rows(duck(raw_dir), statement)
    assert len(got) == len(want)
    if ordered:
        assert got == want
    else:
        assert same_rows(got, want)
