"""Every job returns exactly its published columns, in order and with their types."""

import pytest

from ordermart.__main__ import available_jobs

# Result columns of each job: name and Spark type, in order.
EXPECTED = {
    "approval_lag_by_payment_type": "payment_type string, orders bigint, avg_approval_hours double, max_approval_hours double",
    "approx_delivery_days_quantiles": "state string, rows bigint, p50 double, p90 double, p99 double",
    "approx_seller_revenue_quantiles": "q double, revenue_at double",
    "approx_top_products": "product_id string, approx_items bigint",
    "approx_unique_customers_by_month": "order_month date, approx_customers bigint",
    "basket_size_distribution": "basket_size bigint, orders bigint, revenue double, revenue_share_pct double",
    "category_cross_sell_lift": "category_a string, category_b string, orders_a bigint, orders_b bigint, orders_both bigint, lift double",
    "category_demand_forecast": "category string, week_start date, forecast_items double",
    "revenue_cube": "grouped_by string, state string, category string, order_month date, items bigint, revenue double, buyers bigint",
    "sale_time_seller_rating": "order_id string, seller_id string, sold_at timestamp_ntz, reviews_before bigint, rating_before double",
    "second_purchase_curve": "days int, at_risk bigint, returned bigint, returned_share double",
    "seller_revenue_breaks": "seller_id string, break_week date, level_before double, level_after double",
    "seller_transit_peaks": "seller_id string, trips bigint, peak bigint, peak_at timestamp_ntz, overlapping_pairs bigint",
    "category_monthly_revenue": "category string, order_month date, orders bigint, items bigint, revenue double",
    "category_performance": "category string, total_orders bigint, unique_products bigint, total_items_sold bigint, total_revenue double, avg_item_price double, total_freight double, avg_freight double, freight_to_revenue_pct double",
    "check_accepted_values": "table_name string, column_name string, check_name string, failures bigint, passed boolean",
    "check_no_duplicates": "table_name string, column_name string, check_name string, failures bigint, passed boolean",
    "check_not_null": "table_name string, column_name string, check_name string, failures bigint, passed boolean",
    "check_positive": "table_name string, column_name string, check_name string, failures bigint, passed boolean",
    "check_required_values": "value string, present boolean",
    "check_row_count": "table_name string, row_count bigint, minimum bigint, inclusive boolean, failures bigint, passed boolean",
    "check_sorted": "table_name string, column_name string, check_name string, failures bigint, passed boolean",
    "check_tables_exist": "table_name string, present boolean",
    "check_unique": "table_name string, column_name string, check_name string, failures bigint, passed boolean",
    "city_spelling_variants": "state string, normal_city string, spellings bigint, rows bigint",
    "cohort_retention": "cohort_month date, months_since int, cohort_size bigint, active_customers bigint, retention_pct double",
    "customer_place_history": "customer_unique_id string, period int, zip_code_prefix string, state string, valid_from timestamp_ntz, valid_to timestamp_ntz, orders bigint",
    "customer_rfm": "customer_unique_id string, last_purchase_at timestamp_ntz, recency_days int, frequency bigint, monetary double",
    "daily_open_orders": "day date, awaiting_handover bigint, in_transit bigint",
    "days_late_distribution": "days_late bigint, orders bigint",
    "delivery_days_trend": "order_month date, avg_delivery_days double",
    "delivery_kpis": "order_id string, customer_id string, order_status string, order_purchase_at timestamp_ntz, order_approved_at timestamp_ntz, delivered_carrier_at timestamp_ntz, delivered_customer_at timestamp_ntz, estimated_delivery_at timestamp_ntz, actual_delivery_days bigint, estimated_delivery_days bigint, is_on_time boolean, days_late bigint",
    "delivery_status": "order_id string, order_status string, is_on_time boolean, delivery_status string",
    "delivery_status_mix": "delivery_status string, orders bigint, share_pct double",
    "freight_by_weight_band": "band string, items bigint, avg_freight double, freight_to_price_pct double",
    "item_financials": "order_id string, order_item_id int, product_id string, seller_id string, seller_state string, seller_city string, product_category_name string, product_category_english string, price double, freight_value double, total_item_value double, total_payment_value double, max_installments int, payment_types_count bigint",
    "kpi_tiles": "total_revenue double, total_orders bigint, avg_order_value double, on_time_pct double, avg_review_score double",
    "late_delivery_model": "order_id string, late_probability double",
    "low_review_model": "order_id string, low_probability double",
    "monthly_revenue": "order_month date, total_orders bigint, unique_customers bigint, total_revenue double, avg_order_value double, avg_delivery_days double, avg_review_score double, on_time_pct double",
    "monthly_revenue_growth": "order_month date, total_revenue double, prev_revenue double, growth_pct double, cumulative_revenue double",
    "new_vs_returning_customers": "order_month date, new_customers bigint, returning_customers bigint, new_orders bigint, returning_orders bigint",
    "on_time_rate": "order_month date, on_time_pct double",
    "on_time_trend": "order_month date, on_time_pct double",
    "order_payment_totals": "order_id string, total_payment_value double, max_installments int, payment_types_count bigint",
    "order_performance": "order_id string, customer_unique_id string, customer_state string, order_status string, order_purchase_at timestamp_ntz, order_month date, actual_delivery_days bigint, estimated_delivery_days bigint, is_on_time boolean, days_late bigint, avg_review_score double, delivery_status string",
    "order_revenue": "order_id string, order_revenue double",
    "order_review_scores": "order_id string, avg_review_score double",
    "order_timeline_anomalies": "rule string, orders bigint",
    "order_volume_trend": "order_month date, total_orders bigint",
    "order_weekday_hour_counts": "weekday int, hour int, orders bigint",
    "orders_enriched": "order_id string, customer_id string, customer_unique_id string, customer_state string, customer_city string, order_status string, order_purchase_at timestamp_ntz, order_approved_at timestamp_ntz, delivered_carrier_at timestamp_ntz, delivered_customer_at timestamp_ntz, estimated_delivery_at timestamp_ntz, avg_review_score double, actual_delivery_days bigint, estimated_delivery_days bigint, is_on_time boolean, days_late bigint",
    "partitioned_order_mart_write": "order_month date, row_count bigint",
    "payment_analysis": "payment_type string, payment_installments int, order_count bigint, total_value double, avg_value double",
    "payment_mix": "payment_type string, order_count bigint, total_value double, value_share_pct double",
    "payment_reconciliation": "order_id string, item_total double, paid double, difference double",
    "product_pair_cooccurrence": "product_a string, product_b string, orders bigint",
    "publish_views": "view_name string, row_count bigint",
    "raw_duplicate_report": "table_name string, total_rows bigint, distinct_rows bigint, repeated_rows bigint, key_repeats bigint",
    "raw_row_counts": "table_name string, row_count bigint",
    "referential_integrity_report": "relation string, orphan_rows bigint, orphan_keys bigint",
    "revenue_trend": "order_month date, total_revenue double",
    "review_comment_terms": "score_group string, term string, occurrences bigint, reviews bigint",
    "review_linked_order_groups": "order_id string, group_id string, group_size bigint",
    "review_response_time": "review_score int, reviews bigint, avg_response_hours double, answered_within_24h_pct double",
    "review_score_by_delay": "bucket int, orders bigint, avg_review_score double, low_review_pct double",
    "run_checks": "suite string, table_name string, column_name string, check_name string, failures bigint, passed boolean",
    "run_summary": "orders bigint, gmv double, sellers bigint, categories bigint",
    "seller_customer_state_flows": "seller_state string, customer_state string, orders bigint, items bigint, avg_freight double, avg_delivery_days double, on_time_pct double",
    "seller_monthly_revenue": "seller_id string, order_month date, orders bigint, items bigint, revenue double, freight double",
    "seller_orders": "seller_id string, seller_state string, seller_city string, order_id string, order_revenue double, order_freight double, items_in_order bigint, avg_review_score double, is_on_time boolean",
    "seller_performance": "seller_id string, seller_state string, seller_city string, total_orders bigint, total_items_sold bigint, total_revenue double, avg_order_revenue double, total_freight double, avg_review_score double, on_time_delivery_pct double",
    "seller_rank_by_state": "seller_state string, seller_id string, total_revenue double, state_rank int, state_share_pct double",
    "shipping_limit_compliance": "seller_id string, items bigint, late_handover_items bigint, late_handover_pct double",
    "stage_categories": "product_category_name string, product_category_name_english string",
    "stage_customers": "customer_id string, customer_unique_id string, customer_zip_code_prefix string, customer_city string, customer_state string",
    "stage_order_items": "order_id string, order_item_id int, product_id string, seller_id string, shipping_limit_at timestamp_ntz, price double, freight_value double, total_item_value double",
    "stage_orders": "order_id string, customer_id string, order_status string, order_purchase_at timestamp_ntz, order_approved_at timestamp_ntz, delivered_carrier_at timestamp_ntz, delivered_customer_at timestamp_ntz, estimated_delivery_at timestamp_ntz",
    "stage_payments": "order_id string, payment_sequential int, payment_type string, payment_installments int, payment_value double",
    "stage_products": "product_id string, product_category_name string, product_name_length int, product_description_length int, product_photos_qty int, product_weight_g double, product_length_cm double, product_height_cm double, product_width_cm double",
    "stage_reviews": "review_id string, order_id string, review_score int, review_comment_title string, review_comment_message string, review_created_at timestamp_ntz, review_answered_at timestamp_ntz",
    "stage_sellers": "seller_id string, seller_zip_code_prefix string, seller_city string, seller_state string",
    "state_delivery_performance": "state string, orders bigint, delivered_orders bigint, avg_delivery_days double, avg_days_late double, on_time_pct double, avg_review_score double",
    "stream_daily_order_intake": "purchase_date date, order_status string, orders bigint",
    "stream_dedupe_orders": "order_id string, customer_id string, order_status string, order_purchase_timestamp timestamp_ntz, order_approved_at timestamp_ntz, order_delivered_carrier_date timestamp_ntz, order_delivered_customer_date timestamp_ntz, order_estimated_delivery_date timestamp_ntz",
    "stream_handover_alerts": "customer_id string, order_id string, handed_over_at timestamp_ntz",
    "stream_hourly_revenue": "purchase_hour timestamp_ntz, orders bigint, revenue double",
    "stream_review_alerts": "review_id string, order_id string, review_score int, review_creation_date timestamp_ntz, order_status string",
    "stream_seller_revenue": "seller_id string, items bigint, orders bigint, revenue double",
    "top_categories": "rank int, category string, total_orders bigint, total_revenue double",
    "top_products_per_category": "category string, rank int, product_id string, revenue double, items bigint",
    "top_sellers": "rank int, seller_id string, seller_state string, total_revenue double, total_orders bigint, on_time_delivery_pct double",
    "translate_categories": "product_id string, product_category_name string, product_name_length int, product_description_length int, product_photos_qty int, product_weight_g double, product_length_cm double, product_height_cm double, product_width_cm double, product_category_english string",
    "validate_and_quarantine_raw": "table_name string, rule string, rows bigint",
    "write_marts": "table_name string, row_count bigint",
}


@pytest.mark.parametrize("name", sorted(EXPECTED))
def test_job_schema(spark, data_root, name):
    df = available_jobs()[name](spark, f"{data_root}/sf0.001")
    got = ", ".join(f"{c} {t}" for c, t in df.dtypes)
    assert got == EXPECTED[name]

