"""Held-out quality of the models and the exact set of scored orders."""

import datetime as dt

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from ordermart.operators import models
from ordermart.plans.warehouse import Warehouse

CUT = dt.datetime(2024, 7, 1)


def _auc(scores, labels, col):
    joined = scores.join(labels, "order_id")
    return BinaryClassificationEvaluator(rawPredictionCol=col, labelCol="label").evaluate(joined)


def test_late_delivery_model(spark, sf01):
    wh = Warehouse.from_folder(spark, sf01)
    op = wh.order_performance
    labels = (
        op.where((F.col("order_status") == "delivered") & F.col("is_on_time").isNotNull())
        .groupBy("order_id")
        .agg((~F.first("is_on_time")).cast("double").alias("label"),
             F.first("order_purchase_at").alias("p"))
        .where(F.col("p") >= F.lit(CUT))
    )
    feats = models.order_item_features(wh.items, wh.products, wh.sellers)
    scores = models.late_delivery_model(op, feats)
    got = {r["order_id"] for r in scores.collect()}
    assert got == {r["order_id"] for r in labels.collect()}
    assert scores.where((F.col("late_probability") < 0) | (F.col("late_probability") > 1)).count() == 0
    assert _auc(scores, labels, "late_probability") >= 0.70


def test_low_review_model(spark, sf01):
    wh = Warehouse.from_folder(spark, sf01)
    op = wh.order_performance
    labels = (
        op.where(F.col("avg_review_score").isNotNull())
        .groupBy("order_id")
        .agg((F.first("avg_review_score") <= 2).cast("double").alias("label"),
             F.first("order_purchase_at").alias("p"))
        .where(F.col("p") >= F.lit(CUT))
    )
    feats = models.order_item_features(wh.items, wh.products, wh.sellers)
    scores = models.low_review_model(op, feats)
    assert {r["order_id"] for r in scores.collect()} == {r["order_id"] for r in labels.collect()}
    assert _auc(scores, labels, "low_probability") >= 0.55


def test_seller_segments_cover_every_seller(spark, odd_dir):
    from ordermart.operators import enrich

    wh = Warehouse.from_folder(spark, odd_dir)
    profiles = models.seller_profiles(wh.items, enrich.delivery_kpis(wh.orders),
                                      wh.review_scores, wh.sellers)
    seg = models.seller_segments(profiles)
    rows = seg.collect()
    assert len(rows) == profiles.count() == len({r["seller_id"] for r in rows})
    assert {r["segment"] for r in rows} <= set(range(4))
