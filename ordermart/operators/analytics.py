"""Customer, seller, product and delivery analytics over raw or enriched rows.

Jobs that read raw tables count an exactly repeated row once (``distinct``) unless
stated otherwise; jobs over the enriched model inherit its grain. Per-person and
per-order rollups are aggregated before joins so no join fans out fact rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from ordermart.functions import (
    mean_rounded,
    exact_sum,
    month_start,
    pct,
    ratio_pct,
    round_half_up,
    round_quotient,
)
from ordermart.operators.enrich import on_time_pct
from ordermart.operators.ranking import previous_within, rank_within, top_k_within


def _state(c: str) -> F.Column:
    """A place code trimmed and upper-cased; NULL stays NULL."""
    return F.upper(F.trim(F.col(c)))


def distinct_orders(raw_orders: DataFrame) -> DataFrame:
    """Distinct raw order rows that carry an order id."""
    return raw_orders.where(F.col("order_id").isNotNull()).distinct()


def distinct_items(raw_items: DataFrame) -> DataFrame:
    """Distinct raw item rows that carry an order id."""
    return raw_items.where(F.col("order_id").isNotNull()).distinct()


def purchases(raw_orders: DataFrame, raw_customers: DataFrame) -> DataFrame:
    """Orders with their person: distinct orders inner-joined to distinct customer
    rows; orders without a customer row are left out."""
    people = raw_customers.select("customer_id", "customer_unique_id").distinct()
    return (
        distinct_orders(raw_orders)
        .select("order_id", "customer_id", "order_purchase_timestamp")
        .join(people, "customer_id", "inner")
        .withColumn("order_month", month_start("order_purchase_timestamp"))
    )


def customer_rfm(
    raw_orders: DataFrame, raw_customers: DataFrame, raw_items: DataFrame
) -> DataFrame:
    """Recency, frequency and monetary value per person.

    Recency counts days from the person's last purchase to the latest purchase in
    the whole orders table.
    """
    revenue = distinct_items(raw_items).groupBy("order_id").agg(
        exact_sum("price").alias("_rev")
    )
    latest = raw_orders.select(F.max("order_purchase_timestamp")).scalar()
    per_order = purchases(raw_orders, raw_customers).join(revenue, "order_id", "left")
    return per_order.groupBy("customer_unique_id").agg(
        F.max("order_purchase_timestamp").alias("last_purchase_at"),
        F.count_distinct("order_id").alias("frequency"),
        F.coalesce(F.sum("_rev"), F.lit(0).cast(DecimalType(38, 2)))
        .cast("double")
        .alias("monetary"),
    ).select(
        "customer_unique_id",
        "last_purchase_at",
        F.datediff(F.to_date(latest), F.to_date("last_purchase_at"))
        .cast("int")
        .alias("recency_days"),
        "frequency",
        "monetary",
    )


def _first_months(p: DataFrame) -> DataFrame:
    return p.groupBy("customer_unique_id").agg(F.min("order_month").alias("cohort_month"))


def cohort_retention(raw_orders: DataFrame, raw_customers: DataFrame) -> DataFrame:
    """Share of each first-purchase cohort buying again n months later."""
    p = purchases(raw_orders, raw_customers)
    first = _first_months(p)
    sizes = first.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    active = (
        p.select("customer_unique_id", "order_month")
        .distinct()
        .join(first, "customer_unique_id")
        .withColumn(
            "months_since",
            F.months_between("order_month", "cohort_month").cast("int"),
        )
        .groupBy("cohort_month", "months_since")
        .agg(F.count(F.lit(1)).alias("active_customers"))
    )
    return active.join(sizes, "cohort_month").select(
        "cohort_month",
        "months_since",
        "cohort_size",
        "active_customers",
        ratio_pct(F.col("active_customers"), F.col("cohort_size"), 2).alias("retention_pct"),
    )


def new_vs_returning_customers(raw_orders: DataFrame, raw_customers: DataFrame) -> DataFrame:
    """Per month: new and returning buyers and their orders."""
    p = purchases(raw_orders, raw_customers)
    tagged = p.join(_first_months(p), "customer_unique_id").withColumn(
        "_new", F.col("order_month") == F.col("cohort_month")
    )
    person, order = F.col("customer_unique_id"), F.col("order_id")
    return tagged.groupBy("order_month").agg(
        F.count_distinct(F.when(F.col("_new"), person)).alias("new_customers"),
        F.count_distinct(F.when(~F.col("_new"), person)).alias("returning_customers"),
        F.count_distinct(F.when(F.col("_new"), order)).alias("new_orders"),
        F.count_distinct(F.when(~F.col("_new"), order)).alias("returning_orders"),
    )


def _items_with_month(raw_items: DataFrame, raw_orders: DataFrame) -> DataFrame:
    """Distinct items inner-joined to distinct orders for the purchase month."""
    months = distinct_orders(raw_orders).select(
        "order_id", month_start("order_purchase_timestamp").alias("order_month")
    )
    return distinct_items(raw_items).join(months, "order_id", "inner")


def seller_monthly_revenue(raw_items: DataFrame, raw_orders: DataFrame) -> DataFrame:
    """Revenue, freight, orders and items per seller and purchase month."""
    return _items_with_month(raw_items, raw_orders).groupBy("seller_id", "order_month").agg(
        F.count_distinct("order_id").alias("orders"),
        F.count(F.lit(1)).alias("items"),
        round_half_up(exact_sum("price"), 2).alias("revenue"),
        round_half_up(exact_sum("freight_value"), 2).alias("freight"),
    )


def category_monthly_revenue(
    raw_items: DataFrame,
    raw_orders: DataFrame,
    raw_products: DataFrame,
    raw_categories: DataFrame,
) -> DataFrame:
    """Revenue, orders and items per category (English name, else original) and month."""
    names = raw_categories.select(
        "product_category_name", F.col("product_category_name_english").alias("_en")
    )
    products = raw_products.select("product_id", "product_category_name").join(
        names, "product_category_name", "left"
    ).select(
        "product_id", F.coalesce("_en", "product_category_name").alias("category")
    )
    return (
        _items_with_month(raw_items, raw_orders)
        .join(products, "product_id", "left")
        .groupBy("category", "order_month")
        .agg(
            F.count_distinct("order_id").alias("orders"),
            F.count(F.lit(1)).alias("items"),
            round_half_up(exact_sum("price"), 2).alias("revenue"),
        )
    )


def state_delivery_performance(enriched: DataFrame) -> DataFrame:
    """Delivery speed, lateness, on-time rate and review score per customer state."""
    return (
        enriched.withColumn("state", _state("customer_state"))
        .groupBy("state")
        .agg(
            F.count_distinct("order_id").alias("orders"),
            F.count_distinct(
                F.when(F.col("order_status") == "delivered", F.col("order_id"))
            ).alias("delivered_orders"),
            mean_rounded("actual_delivery_days", 1, scale=0)
            .alias("avg_delivery_days"),
            mean_rounded("days_late", 2, scale=0).alias("avg_days_late"),
            on_time_pct().alias("on_time_pct"),
            mean_rounded("avg_review_score", 2, scale=2).alias("avg_review_score"),
        )
    )


def seller_customer_state_flows(financials: DataFrame, enriched: DataFrame) -> DataFrame:
    """Orders, items, freight and delivery performance per seller-state to
    customer-state route. Delivery measures count each order of a route once."""
    outcome = enriched.select(
        "order_id",
        _state("customer_state").alias("customer_state"),
        "actual_delivery_days",
        "is_on_time",
    )
    joined = financials.select(
        "order_id", _state("seller_state").alias("seller_state"), "freight_value"
    ).join(outcome, "order_id", "inner")
    route = ["seller_state", "customer_state"]
    per_order = joined.groupBy(*route, "order_id").agg(
        F.count(F.lit(1)).alias("_items"),
        exact_sum("freight_value").alias("_freight"),
        F.count("freight_value").alias("_freight_n"),
        F.max("actual_delivery_days").alias("_days"),
        F.max("is_on_time").alias("_on_time"),
    )
    return per_order.groupBy(*route).agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("_items").alias("items"),
        round_quotient(
            F.sum("_freight") * F.lit(100).cast(DecimalType(3, 0)), F.sum("_freight_n") * 100, 2
        ).alias("avg_freight"),
        mean_rounded("_days", 1, scale=0).alias("avg_delivery_days"),
        pct("_on_time").alias("on_time_pct"),
    )


def seller_rank_by_state(seller_perf: DataFrame) -> DataFrame:
    """Sellers ranked by revenue within their state, with their share of it."""
    keyed = seller_perf.select("seller_state", "seller_id", "total_revenue")
    state_totals = keyed.groupBy("seller_state").agg(
        exact_sum("total_revenue").alias("_state_total")
    )
    ranked = rank_within(
        keyed, ["seller_state"], [F.desc("total_revenue"), F.asc("seller_id")], "state_rank"
    )
    cond = ranked["seller_state"].eqNullSafe(state_totals["seller_state"])
    return ranked.join(state_totals, cond, "left").select(
        ranked["seller_state"],
        "seller_id",
        "total_revenue",
        "state_rank",
        ratio_pct(
            F.col("total_revenue").cast(DecimalType(18, 2)),
            F.nullif(F.col("_state_total"), F.lit(0)),
            2,
        ).alias("state_share_pct"),
    )


def top_products_per_category(financials: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` products with the most revenue in each category."""
    per_product = (
        financials.where(
            F.col("product_id").isNotNull() & F.col("product_category_english").isNotNull()
        )
        .groupBy(F.col("product_category_english").alias("category"), "product_id")
        .agg(exact_sum("price").alias("_rev"), F.count(F.lit(1)).alias("items"))
    )
    top = top_k_within(
        per_product,
        ["category"],
        [F.desc_nulls_last("_rev"), F.asc("product_id")],
        k,
        salt_col="product_id",
    )
    return top.select(
        "category", "rank", "product_id", round_half_up("_rev", 2).alias("revenue"), "items"
    )


def review_score_by_delay(order_perf: DataFrame, limit: int = 20) -> DataFrame:
    """Mean review score and low-score share per days-late value of delivered orders,
    with days late clamped to [-limit, limit]."""
    rows = order_perf.where(
        (F.col("order_status") == "delivered") & F.col("days_late").isNotNull()
    ).withColumn("bucket", F.greatest(F.lit(-limit), F.least(F.lit(limit), "days_late")).cast("int"))
    return rows.groupBy("bucket").agg(
        F.count(F.lit(1)).alias("orders"),
        mean_rounded("avg_review_score", 2, scale=2).alias("avg_review_score"),
        pct(F.col("avg_review_score") <= 2).alias("low_review_pct"),
    )


def shipping_limit_compliance(raw_items: DataFrame, raw_orders: DataFrame) -> DataFrame:
    """Per seller, the share of items handed to the carrier after the shipping limit."""
    handed = distinct_orders(raw_orders).where(
        F.col("order_delivered_carrier_date").isNotNull()
    ).select("order_id", "order_delivered_carrier_date")
    rows = distinct_items(raw_items).join(handed, "order_id", "inner")
    late = F.col("order_delivered_carrier_date") > F.col("shipping_limit_date")
    return rows.groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("items"),
        F.count_if(late).alias("late_handover_items"),
    ).withColumn(
        "late_handover_pct", ratio_pct(F.col("late_handover_items"), F.col("items"), 2)
    )


def order_weekday_hour_counts(raw_orders: DataFrame) -> DataFrame:
    """Orders by weekday (1 = Monday) and hour of purchase, wall-clock."""
    ts = F.col("order_purchase_timestamp")
    return (
        raw_orders.where(F.col("order_id").isNotNull() & ts.isNotNull())
        .groupBy(
            (F.weekday(ts) + 1).cast("int").alias("weekday"),
            F.hour(ts).cast("int").alias("hour"),
        )
        .agg(F.count_distinct("order_id").alias("orders"))
    )


def basket_size_distribution(raw_items: DataFrame) -> DataFrame:
    """Orders and revenue share per number of distinct items in the order."""
    per_order = distinct_items(raw_items).groupBy("order_id").agg(
        F.count_distinct("order_item_id").alias("basket_size"),
        exact_sum("price").alias("_rev"),
    )
    sizes = per_order.groupBy("basket_size").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("_rev").alias("_rev")
    )
    total = F.sum("_rev").over(Window.partitionBy())
    return sizes.select(
        "basket_size",
        "orders",
        round_half_up("_rev", 2).alias("revenue"),
        ratio_pct(F.col("_rev"), F.nullif(total, F.lit(0)), 2).alias("revenue_share_pct"),
    )


def product_pair_cooccurrence(raw_items: DataFrame, min_orders: int = 2) -> DataFrame:
    """Pairs of different products found together in at least ``min_orders`` orders.

    A product in fewer than ``min_orders`` orders cannot be part of such a pair, so
    those products are pruned before the self-join (a-priori pruning). The self-join
    on order id then pairs the remaining products of each basket; a basket holds a
    bounded number of items, so the pairs per order stay bounded.
    """
    baskets = (
        raw_items.where(F.col("order_id").isNotNull() & F.col("product_id").isNotNull())
        .select("order_id", "product_id")
        .distinct()
    )
    frequent = (
        baskets.groupBy("product_id")
        .agg(F.count(F.lit(1)).alias("_n"))
        .where(F.col("_n") >= min_orders)
        .select("product_id")
    )
    kept = baskets.join(frequent, "product_id", "left_semi")
    a = kept.select("order_id", F.col("product_id").alias("product_a"))
    b = kept.select("order_id", F.col("product_id").alias("product_b"))
    return (
        a.join(b, "order_id")
        .where(F.col("product_a") < F.col("product_b"))
        .groupBy("product_a", "product_b")
        .agg(F.count(F.lit(1)).alias("orders"))
        .where(F.col("orders") >= min_orders)
    )


_HOUR_MICROS = 3_600_000_000


def _hours_mean(micros: str, places: int = 2) -> F.Column:
    """Mean of a microsecond lag in hours, rounded exactly half away from zero."""
    return round_quotient(
        F.sum(F.col(micros).cast(DecimalType(20, 0))),
        F.count(micros).cast(DecimalType(20, 0)) * F.lit(_HOUR_MICROS).cast(DecimalType(11, 0)),
        places,
    )


def approval_lag_by_payment_type(raw_orders: DataFrame, raw_payments: DataFrame) -> DataFrame:
    """Hours from purchase to approval, by the order's first payment type."""
    first_type = raw_payments.groupBy("order_id").agg(
        F.min(F.struct("payment_sequential", "payment_type")).alias("_first")
    ).select("order_id", F.col("_first.payment_type").alias("payment_type"))
    orders = distinct_orders(raw_orders).where(F.col("order_approved_at").isNotNull())
    lag = F.timestamp_diff("MICROSECOND", "order_purchase_timestamp", "order_approved_at")
    rows = orders.select("order_id", lag.alias("_lag")).join(first_type, "order_id", "inner")
    return rows.groupBy("payment_type").agg(
        F.count_distinct("order_id").alias("orders"),
        _hours_mean("_lag").alias("avg_approval_hours"),
        round_quotient(F.max("_lag"), F.lit(_HOUR_MICROS), 2).alias("max_approval_hours"),
    )


def review_response_time(raw_reviews: DataFrame) -> DataFrame:
    """Mean answer time and share answered within a day, by review score."""
    rows = raw_reviews.where(
        F.col("review_id").isNotNull()
        & F.col("order_id").isNotNull()
        & F.col("review_score").isNotNull()
    ).distinct()
    lag = F.timestamp_diff("MICROSECOND", "review_creation_date", "review_answer_timestamp")
    return (
        rows.select("review_score", lag.alias("_lag"))
        .groupBy("review_score")
        .agg(
            F.count(F.lit(1)).alias("reviews"),
            _hours_mean("_lag").alias("avg_response_hours"),
            ratio_pct(
                F.count_if(F.col("_lag") <= 24 * _HOUR_MICROS), F.count(F.lit(1)), 2
            ).alias("answered_within_24h_pct"),
        )
    )


# Upper bounds (grams, inclusive) of the weight bands, in order.
WEIGHT_BANDS = ((250, "0-250"), (1000, "250-1000"), (5000, "1000-5000"), (20000, "5000-20000"))


def weight_band(weight: F.Column) -> F.Column:
    band = F.when(weight.isNull(), "unknown")
    for upper, label in WEIGHT_BANDS:
        band = band.when(weight <= upper, label)
    return band.otherwise("20000+")


def freight_by_weight_band(raw_items: DataFrame, raw_products: DataFrame) -> DataFrame:
    """Mean freight and freight-to-price ratio per product weight band."""
    weights = raw_products.select("product_id", "product_weight_g")
    rows = distinct_items(raw_items).join(weights, "product_id", "left")
    return (
        rows.withColumn("band", weight_band(F.col("product_weight_g")))
        .groupBy("band")
        .agg(
            F.count(F.lit(1)).alias("items"),
            mean_rounded("freight_value", 2).alias("avg_freight"),
            ratio_pct(
                exact_sum("freight_value"), F.nullif(exact_sum("price"), F.lit(0)), 2
            ).alias("freight_to_price_pct"),
        )
    )


def review_comment_terms(raw_reviews: DataFrame) -> DataFrame:
    """Term counts in review messages, for low (1-2) and high (4-5) scores.

    Terms are maximal runs of Unicode letters, lower-cased; accents are kept.
    """
    score = F.col("review_score")
    rows = (
        raw_reviews.where(
            F.col("review_id").isNotNull()
            & F.col("order_id").isNotNull()
            & score.isNotNull()
            & F.col("review_comment_message").isNotNull()
        )
        .distinct()
        .withColumn(
            "score_group",
            F.when(score.isin(1, 2), "low").when(score.isin(4, 5), "high"),
        )
        .where(F.col("score_group").isNotNull())
    )
    terms = rows.select(
        "review_id",
        "order_id",
        "score_group",
        F.explode(
            F.transform(
                F.regexp_extract_all("review_comment_message", F.lit(r"(\p{L}+)"), 1),
                F.lower,
            )
        ).alias("term"),
    )
    per_review = terms.groupBy("score_group", "term", "review_id", "order_id").agg(
        F.count(F.lit(1)).alias("_n")
    )
    return per_review.groupBy("score_group", "term").agg(
        F.sum("_n").alias("occurrences"), F.count(F.lit(1)).alias("reviews")
    )


def delivery_promise_accuracy(enriched: DataFrame) -> DataFrame:
    """How well delivery promises hold, per customer state and purchase month.

    Over delivered orders with both a delivery and an estimate: promised and actual
    days, the mean margin (promised minus actual, negative when the promise was
    missed) and the late share. Each order counts once however many enriched rows it
    has; states are trimmed and upper-cased.
    """
    delivered = (
        enriched.where(
            (F.col("order_status") == "delivered")
            & F.col("actual_delivery_days").isNotNull()
            & F.col("estimated_delivery_days").isNotNull()
            & F.col("is_on_time").isNotNull()
        )
        .select(
            _state("customer_state").alias("state"),
            month_start("order_purchase_at").alias("order_month"),
            "order_id",
            "estimated_delivery_days",
            "actual_delivery_days",
            "is_on_time",
        )
        .distinct()
    )
    margin = F.col("estimated_delivery_days") - F.col("actual_delivery_days")
    return delivered.groupBy("state", "order_month").agg(
        F.count_distinct("order_id").alias("delivered_orders"),
        mean_rounded("estimated_delivery_days", 1, scale=0).alias("avg_promised_days"),
        mean_rounded("actual_delivery_days", 1, scale=0).alias("avg_actual_days"),
        mean_rounded(margin, 1, scale=0).alias("avg_margin_days"),
        pct(~F.col("is_on_time")).alias("late_pct"),
    )


def seller_handover_time(
    raw_items: DataFrame, raw_orders: DataFrame, target_hours: int = 48
) -> DataFrame:
    """Per seller: hours from payment approval to carrier hand-over of its orders.

    Distinct orders with both times, joined to the sellers of their distinct items;
    each seller-order pair counts once. The 90th percentile is approximate
    (Greenwald-Khanna, rank error under 0.01% of the seller's orders); the share over
    ``target_hours`` is exact.
    """
    lag = F.timestamp_diff("MICROSECOND", "order_approved_at", "order_delivered_carrier_date")
    handed = (
        distinct_orders(raw_orders)
        .where(
            F.col("order_approved_at").isNotNull()
            & F.col("order_delivered_carrier_date").isNotNull()
        )
        .select("order_id", lag.alias("_lag"))
    )
    pairs = distinct_items(raw_items).select("seller_id", "order_id").distinct()
    rows = pairs.join(handed, "order_id", "inner").dropDuplicates(["seller_id", "order_id"])
    hours = F.col("_lag") / F.lit(_HOUR_MICROS)
    return rows.groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("orders"),
        _hours_mean("_lag").alias("avg_handover_hours"),
        F.round(F.percentile_approx(hours, 0.9, 10_000), 2).alias("p90_handover_hours"),
        ratio_pct(
            F.count_if(F.col("_lag") > target_hours * _HOUR_MICROS), F.count(F.lit(1)), 2
        ).alias("over_target_pct"),
    )


def repeat_purchase_interval(raw_orders: DataFrame, raw_customers: DataFrame) -> DataFrame:
    """Days between a person's consecutive purchases: per gap length, how many gaps
    and how many persons show it, to time win-back offers.

    Purchases are ordered by time (then order id) within each person; the previous
    purchase is found without gathering a person's orders in one task.
    """
    p = purchases(raw_orders, raw_customers).select(
        "customer_unique_id", "order_purchase_timestamp", "order_id"
    )
    ordered = previous_within(
        p, ["customer_unique_id"], ["order_purchase_timestamp", "order_id"],
        "order_purchase_timestamp", "_prev",
    )
    gaps = ordered.where(F.col("_prev").isNotNull()).withColumn(
        "interval_days",
        F.datediff(F.to_date("order_purchase_timestamp"), F.to_date("_prev")).cast("int"),
    )
    return gaps.groupBy("interval_days").agg(
        F.count(F.lit(1)).alias("gaps"),
        F.count_distinct("customer_unique_id").alias("customers"),
    )


def category_cross_sell_lift(raw_items: DataFrame, products: DataFrame) -> DataFrame:
    """How much likelier an order holds one category given another, per pair of categories
    that some order holds together.

    ``products`` carry ``product_category_english``. Each order becomes one sorted set of
    categories, so pairs are bounded by the number of categories and repeated items add
    nothing. A category paired with itself counts its orders, an empty pair counts all
    orders; the windows only see the counted pairs, never orders.
    """
    category = F.col("product_category_english")
    baskets = (
        raw_items.where(F.col("order_id").isNotNull())
        .join(products.where(category.isNotNull()), "product_id")
        .groupBy("order_id")
        .agg(F.array_sort(F.collect_set(category)).alias("held"))
    )
    pairs = F.flatten(F.transform(
        "held",
        lambda a: F.transform(
            F.filter("held", lambda b: b >= a),
            lambda b: F.struct(a.alias("category_a"), b.alias("category_b")),
        ),
    ))
    everything = F.array(F.struct(F.lit(None).cast("string").alias("category_a"),
                                  F.lit(None).cast("string").alias("category_b")))
    counts = (
        baskets.select(F.explode(F.concat(pairs, everything)).alias("pair"))
        .groupBy("pair.category_a", "pair.category_b")
        .agg(F.count(F.lit(1)).alias("orders_both"))
    )
    own = F.when(F.col("category_a") == F.col("category_b"), F.col("orders_both"))
    total = F.when(F.col("category_a").isNull(), F.col("orders_both"))
    return (
        counts.withColumn("orders_a", F.max(own).over(Window.partitionBy("category_a")))
        .withColumn("orders_b", F.max(own).over(Window.partitionBy("category_b")))
        .withColumn("_all", F.max(total).over(Window.partitionBy()))
        .where(F.col("category_a") < F.col("category_b"))
        .select(
            "category_a", "category_b", "orders_a", "orders_b", "orders_both",
            (F.col("orders_both").cast("double") * F.col("_all")
             / (F.col("orders_a").cast("double") * F.col("orders_b"))).alias("lift"),
        )
    )


def daily_open_orders(raw_orders: DataFrame) -> DataFrame:
    """Orders still open at the end of each day: waiting for hand-over, or in transit.

    Canceled and unavailable orders are left out, and delivered ones without a delivery
    time. Each order adds to the day it opens and takes away from the day it closes; only
    these daily changes are summed up in order, one row for each calendar day.
    """
    status = F.coalesce(F.lower(F.trim("order_status")), F.lit(""))
    bought = F.to_date("order_purchase_timestamp")
    shipped = F.to_date("order_delivered_carrier_date")
    arrived = F.to_date("order_delivered_customer_date")
    leaves = F.when(shipped.isNotNull(), F.greatest(bought, shipped))

    def change(day, opened: int, moving: int, purchases: int):
        return F.struct(day.alias("day"), F.lit(opened).alias("opened"),
                        F.lit(moving).alias("moving"), F.lit(purchases).alias("purchases"))

    def open_until_arrival(start):
        return start.isNotNull() & (arrived.isNull() | (arrived > start))

    changes = (
        raw_orders.distinct()
        .where(bought.isNotNull() & ~status.isin("canceled", "unavailable"))
        .where((status != "delivered") | arrived.isNotNull())
        .select(F.explode(F.array_compact(F.array(
            change(bought, 0, 0, 1),
            F.when(open_until_arrival(bought), change(bought, 1, 0, 0)),
            F.when(open_until_arrival(bought), change(arrived, -1, 0, 0)),
            F.when(open_until_arrival(leaves), change(leaves, 0, 1, 0)),
            F.when(open_until_arrival(leaves), change(arrived, 0, -1, 0)),
        ))).alias("change"))
        .groupBy("change.day")
        .agg(*[F.sum(f"change.{c}").alias(c) for c in ("opened", "moving", "purchases")])
    )
    days = (
        changes.where("purchases > 0")
        .agg(F.min("day").alias("first"), F.max("day").alias("last"))
        .where(F.col("first").isNotNull())
        .select(F.explode(F.sequence("first", "last")).alias("day"))
    )
    so_far = Window.orderBy("day")
    return (
        days.join(changes, "day", "left")
        .select("day", F.coalesce(F.sum("opened").over(so_far), F.lit(0)).alias("_open"),
                F.coalesce(F.sum("moving").over(so_far), F.lit(0)).alias("in_transit"))
        .select("day", (F.col("_open") - F.col("in_transit")).alias("awaiting_handover"), "in_transit")
    )


def customer_place_history(raw_orders: DataFrame, raw_customers: DataFrame) -> DataFrame:
    """Each person's delivery places in time, with the period in which each was in use.

    A period starts where the place differs from that of the person's purchase before, so a
    return to an earlier place is a new period. Spelling of the city plays no part.
    """
    in_order = Window.partitionBy("customer_unique_id").orderBy("_at", "customer_id")
    place = F.struct("zip_code_prefix", "state")
    starts = F.when(
        (F.row_number().over(in_order) == 1) | ~place.eqNullSafe(F.lag(place).over(in_order)), 1
    ).otherwise(0)
    periods = (
        raw_orders.distinct()
        .select("customer_id", F.col("order_purchase_timestamp").alias("_at"))
        .join(raw_customers.distinct(), "customer_id")
        .select("customer_unique_id", "customer_id", "_at",
                F.col("customer_zip_code_prefix").alias("zip_code_prefix"),
                F.upper("customer_state").alias("state"))
        .withColumn("_starts", starts)
        .withColumn("period", F.sum("_starts").over(in_order).cast("int"))
        .groupBy("customer_unique_id", "period", "zip_code_prefix", "state")
        .agg(F.min(F.struct("_at", "customer_id"))["_at"].alias("valid_from"),
             F.count(F.lit(1)).alias("orders"))
    )
    by_period = Window.partitionBy("customer_unique_id").orderBy("period")
    return periods.select("customer_unique_id", "period", "zip_code_prefix", "state", "valid_from",
                          F.lead("valid_from").over(by_period).alias("valid_to"), "orders")
