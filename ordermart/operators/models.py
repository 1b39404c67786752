"""Predictive models and seller segmentation with Spark ML.

Training and scoring run as distributed Spark ML stages (logistic-regression gradients
and k-means statistics are aggregated across partitions); features are built with
DataFrame operations.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.functions import mean_rounded, pct, round_half_up
from ordermart.session import work_dir

# Orders purchased before this day train the models; later orders are scored.
DEFAULT_CUTOFF = dt.datetime(2024, 7, 1)


def order_item_features(items: DataFrame, products: DataFrame, sellers: DataFrame) -> DataFrame:
    """Per order: item count, price, freight, weight, volume, categories and sellers,
    plus the state of the order's largest seller by price."""
    prod = products.select(
        "product_id",
        "product_category_name",
        "product_weight_g",
        (F.col("product_length_cm") * F.col("product_height_cm") * F.col("product_width_cm"))
        .alias("_volume"),
    )
    sell = sellers.select("seller_id", F.upper(F.trim("seller_state")).alias("_seller_state"))
    rows = items.join(prod, "product_id", "left").join(sell, "seller_id", "left")
    return rows.groupBy("order_id").agg(
        F.count(F.lit(1)).cast("double").alias("n_items"),
        F.coalesce(F.sum("price"), F.lit(0.0)).alias("items_price"),
        F.coalesce(F.sum("freight_value"), F.lit(0.0)).alias("items_freight"),
        F.coalesce(F.sum("product_weight_g"), F.lit(0.0)).alias("items_weight"),
        F.coalesce(F.sum("_volume"), F.lit(0.0)).alias("items_volume"),
        F.count_distinct("product_category_name").cast("double").alias("n_categories"),
        F.count_distinct("seller_id").cast("double").alias("n_sellers"),
        F.max_by("_seller_state", "price").alias("seller_state"),
        F.max_by("product_category_name", "price").alias("main_category"),
    )


def _classifier(label: str, numeric: list[str], categorical: list[str], seed: int,
                reg: float = 0.01) -> Pipeline:
    indexers = [
        StringIndexer(inputCol=c, outputCol=f"{c}_ix", handleInvalid="keep") for c in categorical
    ]
    encoder = OneHotEncoder(
        inputCols=[f"{c}_ix" for c in categorical],
        outputCols=[f"{c}_oh" for c in categorical],
        handleInvalid="keep",
    )
    assembler = VectorAssembler(
        inputCols=numeric + [f"{c}_oh" for c in categorical],
        outputCol="features",
        handleInvalid="keep",
    )
    logistic = LogisticRegression(labelCol=label, featuresCol="features", maxIter=100,
                                  regParam=reg, standardization=True)
    return Pipeline(stages=[*indexers, encoder, assembler, logistic])


def _fill_categories(df: DataFrame, cols: list[str]) -> DataFrame:
    return df.fillna("unknown", subset=cols)


def _train_and_score(
    labelled: DataFrame,
    label: str,
    numeric: list[str],
    categorical: list[str],
    out_col: str,
    cutoff: dt.datetime,
    seed: int,
    reg: float = 0.01,
) -> DataFrame:
    # The labelled rows feed several fitting passes and the scoring: materialise them
    # once on shared storage instead of recomputing their joins for every pass.
    work_dir(labelled.sparkSession)
    data = (
        _fill_categories(labelled, categorical)
        .withColumn(label, F.col(label).cast("double"))
        .checkpoint(eager=True)
    )
    train = data.where(F.col("order_purchase_at") < F.lit(cutoff))
    score = data.where(F.col("order_purchase_at") >= F.lit(cutoff))
    model = _classifier(label, numeric, categorical, seed, reg).fit(train)
    return model.transform(score).select(
        "order_id", vector_to_array("probability")[1].alias(out_col)
    )


def late_delivery_model(
    order_perf: DataFrame,
    item_features: DataFrame,
    cutoff: dt.datetime = DEFAULT_CUTOFF,
    seed: int = 7,
) -> DataFrame:
    """Chance that a delivered order arrives after its estimate, from what is known at
    purchase: promised days, purchase calendar, customer state and the order's items.
    Trained on orders purchased before ``cutoff``, scoring the rest."""
    orders = (
        order_perf.where(
            (F.col("order_status") == "delivered") & F.col("is_on_time").isNotNull()
        )
        .groupBy("order_id")
        .agg(
            F.first("order_purchase_at").alias("order_purchase_at"),
            F.first("estimated_delivery_days").alias("estimated_delivery_days"),
            F.first(F.upper(F.trim("customer_state"))).alias("customer_state"),
            (~F.first("is_on_time")).alias("late"),
        )
    )
    ts = F.col("order_purchase_at")
    labelled = orders.join(item_features, "order_id", "left").withColumns(
        {
            "est_days": F.coalesce(F.col("estimated_delivery_days").cast("double"), F.lit(-1.0)),
            "est_days_log": F.log1p(F.greatest(F.col("estimated_delivery_days"), F.lit(0))),
            "est_days_sq": F.pow(F.coalesce(F.col("estimated_delivery_days"), F.lit(0)), 2),
            "month": F.month(ts).cast("double"),
            "weekday": F.weekday(ts).cast("double"),
            "hour": F.hour(ts).cast("double"),
        }
    ).fillna(0.0, subset=["n_items", "items_price", "items_freight", "items_weight",
                          "items_volume", "n_categories", "n_sellers"])
    numeric = ["est_days", "est_days_log", "est_days_sq", "month", "weekday", "hour",
               "n_items", "items_price",
               "items_freight", "items_weight", "items_volume", "n_categories", "n_sellers"]
    categorical = ["customer_state", "seller_state", "main_category"]
    return _train_and_score(labelled, "late", numeric, categorical, "late_probability",
                            cutoff, seed)


def _band(c: F.Column, edges: list[int], labels: list[str]) -> F.Column:
    """A categorical band of a day count; NULL becomes 'none'."""
    band = F.when(c.isNull(), "none")
    for edge, label in zip(edges, labels):
        band = band.when(c <= edge, label)
    return band.otherwise(labels[-1] + "+")


def low_review_model(
    order_perf: DataFrame,
    item_features: DataFrame,
    cutoff: dt.datetime = DEFAULT_CUTOFF,
    seed: int = 11,
) -> DataFrame:
    """Chance that an order gets a low review (mean score at most 2), from its status,
    delivery outcome, items and customer state; review columns are never features.

    Lateness acts in steps (a day late matters far more than a day early), so day
    counts enter as bands as well as numbers.
    """
    orders = (
        order_perf.where(F.col("avg_review_score").isNotNull())
        .groupBy("order_id")
        .agg(
            F.first("order_purchase_at").alias("order_purchase_at"),
            F.first("order_status").alias("order_status"),
            F.first("delivery_status").alias("delivery_status"),
            F.first(F.upper(F.trim("customer_state"))).alias("customer_state"),
            F.first("actual_delivery_days").alias("_actual"),
            F.first("estimated_delivery_days").alias("_estimated"),
            F.first("days_late").alias("_late"),
            F.first("is_on_time").alias("_on_time"),
            (F.first("avg_review_score") <= 2).alias("low"),
        )
    )
    labelled = orders.join(item_features, "order_id", "left").withColumns(
        {
            "late_band": _band(F.col("_late"), [-1, 0, 2, 5, 10], ["early", "0", "1-2", "3-5", "6-10"]),
            "days_band": _band(F.col("_actual"), [4, 9, 14, 19, 24], ["0-4", "5-9", "10-14", "15-19", "20-24"]),
            "days_late_pos": F.greatest(F.coalesce(F.col("_late").cast("double"), F.lit(0.0)),
                                        F.lit(0.0)),
            "actual_days": F.coalesce(F.col("_actual").cast("double"), F.lit(-1.0)),
            "est_days": F.coalesce(F.col("_estimated").cast("double"), F.lit(-1.0)),
            "has_items": F.col("n_items").isNotNull().cast("double"),
            "price_log": F.log1p(F.coalesce(F.col("items_price"), F.lit(0.0))),
            "freight_log": F.log1p(F.coalesce(F.col("items_freight"), F.lit(0.0))),
        }
    ).fillna(0.0, subset=["n_items"])
    numeric = ["days_late_pos", "actual_days", "est_days", "has_items", "n_items",
               "price_log", "freight_log"]
    categorical = ["order_status", "delivery_status", "late_band", "days_band", "customer_state",
                   "seller_state"]
    # The review signal is weak and noisy: regularise more strongly.
    return _train_and_score(labelled, "low", numeric, categorical, "low_probability",
                            cutoff, seed, reg=0.1)


SEGMENT_FEATURES = ("orders", "items", "avg_price", "freight_share_pct", "late_pct",
                    "avg_review_score")


def seller_profiles(items: DataFrame, orders_kpis: DataFrame, review_scores: DataFrame,
                    sellers: DataFrame) -> DataFrame:
    """Per seller: volume, price level, freight share, lateness and review score."""
    outcome = orders_kpis.groupBy("order_id").agg(F.max("is_on_time").alias("is_on_time"))
    rows = (
        items.join(outcome, "order_id", "left")
        .join(review_scores, "order_id", "left")
    )
    per_seller = rows.groupBy("seller_id").agg(
        F.count_distinct("order_id").alias("orders"),
        F.count(F.lit(1)).alias("items"),
        mean_rounded("price", 2).alias("avg_price"),
        round_half_up(
            F.try_divide(F.sum("freight_value") * 100, F.sum("total_item_value")), 2
        ).alias("freight_share_pct"),
        pct(~F.col("is_on_time")).alias("late_pct"),
        mean_rounded("avg_review_score", 2, scale=2).alias("avg_review_score"),
    )
    places = sellers.select("seller_id", "seller_state")
    return per_seller.join(places, "seller_id", "left")


def seller_segments(profiles: DataFrame, k: int = 4, seed: int = 3) -> DataFrame:
    """Sellers clustered with k-means on standardised profile features.

    Missing rates (a seller without known outcomes or reviews) take the overall mean,
    so they do not pull a seller into its own segment. Volume is log-scaled.
    """
    # k-means makes many passes over the profiles: materialise them once.
    work_dir(profiles.sparkSession)
    profiles = profiles.checkpoint(eager=True)
    means = profiles.agg(*[F.avg(c).alias(c) for c in SEGMENT_FEATURES])
    filled = profiles
    for c in SEGMENT_FEATURES:
        filled = filled.withColumn(
            f"_{c}", F.coalesce(F.col(c).cast("double"), means.select(c).scalar())
        )
    filled = filled.withColumn("_orders", F.log1p("_orders")).withColumn(
        "_items", F.log1p("_items")
    )
    assembler = VectorAssembler(inputCols=[f"_{c}" for c in SEGMENT_FEATURES],
                                outputCol="_raw_features")
    scaler = StandardScaler(inputCol="_raw_features", outputCol="_features",
                            withMean=True, withStd=True)
    kmeans = KMeans(featuresCol="_features", predictionCol="segment", k=k, seed=seed)
    model = Pipeline(stages=[assembler, scaler, kmeans]).fit(filled)
    return model.transform(filled).select(
        "seller_id", "seller_state", F.col("segment").cast("int").alias("segment"),
        *SEGMENT_FEATURES,
    )
