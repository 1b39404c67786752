"""Streaming jobs resume from their checkpoints without losing or repeating rows."""

import os
import shutil
import subprocess
import sys
import tempfile
from pathlib import Path

from pyspark.sql import functions as F

from ordermart.operators.analytics import distinct_orders
from ordermart.sources.raw import read_raw
from ordermart.streaming import jobs as streams
from tests.helpers import rows_of, same_rows


def _split_feed(spark, df, folder, parts=3):
    """Writes a table as a feed folder of several files, one per part, arriving in turn."""
    tagged = df.withColumn("_part", F.pmod(F.xxhash64(*df.columns), F.lit(parts)))
    paths = []
    for i in range(parts):
        path = os.path.join(folder, f"part{i}")
        tagged.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def _arrive(spark, paths, feed):
    os.makedirs(feed, exist_ok=True)
    for p in paths:
        for name in os.listdir(p):
            if name.endswith(".parquet"):
                shutil.copyfile(os.path.join(p, name),
                                os.path.join(feed, f"{os.path.basename(p)}-{name}"))


def test_dedupe_orders_survives_restart(spark, odd_dir):
    raw = read_raw(spark, odd_dir, "raw_orders")
    work = tempfile.mkdtemp(prefix="stream-")
    paths = _split_feed(spark, raw, os.path.join(work, "staging"))
    feed = os.path.join(work, "feed")
    _arrive(spark, paths[:1], feed)
    streams.dedupe_orders(spark, feed, os.path.join(work, "job"))
    _arrive(spark, paths[1:], feed)
    out = streams.dedupe_orders(spark, feed, os.path.join(work, "job"))
    again = streams.dedupe_orders(spark, feed, os.path.join(work, "job"))
    want = rows_of(distinct_orders(raw))
    assert same_rows(rows_of(out.select(*raw.columns)), want)
    assert again.count() == len(want)


def test_daily_intake_counts_late_rows(spark, odd_dir):
    raw = read_raw(spark, odd_dir, "raw_orders")
    work = tempfile.mkdtemp(prefix="stream-")
    paths = _split_feed(spark, raw, os.path.join(work, "staging"))
    feed = os.path.join(work, "feed")
    _arrive(spark, paths[:2], feed)
    streams.daily_order_intake(spark, feed, os.path.join(work, "job"))
    _arrive(spark, paths[2:], feed)
    got = streams.daily_order_intake(spark, feed, os.path.join(work, "job"))
    want = (
        raw.groupBy(F.to_date("order_purchase_timestamp").alias("purchase_date"), "order_status")
        .agg(F.count_distinct("order_id").alias("orders"))
    )
    assert same_rows(rows_of(got), rows_of(want))


def test_seller_revenue_matches_batch(spark, odd_dir):
    raw = read_raw(spark, odd_dir, "raw_order_items")
    work = tempfile.mkdtemp(prefix="stream-")
    paths = _split_feed(spark, raw, os.path.join(work, "staging"))
    feed = os.path.join(work, "feed")
    _arrive(spark, paths[:1], feed)
    streams.seller_revenue(spark, feed, os.path.join(work, "job"))
    _arrive(spark, paths[1:], feed)
    got = streams.seller_revenue(spark, feed, os.path.join(work, "job"))
    rows = raw.where(F.col("order_id").isNotNull()).distinct()
    want = rows.groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("items"),
        F.count_distinct("order_id").alias("orders"),
        F.round(F.sum(F.col("price").cast("decimal(18,2)")), 2).cast("double").alias("revenue"),
    )
    assert same_rows(rows_of(got), rows_of(want))


def test_hourly_revenue_joins_feeds_in_any_order(spark, odd_dir):
    items = read_raw(spark, odd_dir, "raw_order_items")
    orders = read_raw(spark, odd_dir, "raw_orders")
    work = tempfile.mkdtemp(prefix="stream-")
    item_paths = _split_feed(spark, items, os.path.join(work, "si"))
    order_paths = _split_feed(spark, orders, os.path.join(work, "so"))
    ifeed, ofeed = os.path.join(work, "items"), os.path.join(work, "orders")
    # Items arrive before their orders.
    _arrive(spark, item_paths, ifeed)
    _arrive(spark, order_paths[:1], ofeed)
    streams.hourly_revenue(spark, ifeed, ofeed, os.path.join(work, "job"))
    _arrive(spark, order_paths[1:], ofeed)
    got = streams.hourly_revenue(spark, ifeed, ofeed, os.path.join(work, "job"))
    hours = distinct_orders(orders).select(
        "order_id", streams.hour_start("order_purchase_timestamp").alias("purchase_hour")
    )
    joined = items.where(F.col("order_id").isNotNull()).join(hours, "order_id").distinct()
    want = joined.groupBy("purchase_hour").agg(
        F.count_distinct("order_id").alias("orders"),
        F.round(F.sum(F.col("price").cast("decimal(18,2)")), 2).cast("double").alias("revenue"),
    )
    assert same_rows(rows_of(got), rows_of(want))


def test_review_alerts_fire_once(spark, odd_dir):
    reviews = read_raw(spark, odd_dir, "raw_order_reviews")
    orders = read_raw(spark, odd_dir, "raw_orders")
    work = tempfile.mkdtemp(prefix="stream-")
    paths = _split_feed(spark, reviews, os.path.join(work, "staging"))
    feed = os.path.join(work, "feed")
    _arrive(spark, paths[:2], feed)
    streams.review_alerts(spark, feed, orders, os.path.join(work, "job"))
    _arrive(spark, paths[2:], feed)
    got = streams.review_alerts(spark, feed, orders, os.path.join(work, "job"))
    low = (
        reviews.where(F.col("review_id").isNotNull() & F.col("order_id").isNotNull()
                      & F.col("review_score").isin(1, 2))
        .dropDuplicates(["review_id", "order_id"])
        .select("review_id", "order_id", "review_score", "review_creation_date")
    )
    want = low.join(distinct_orders(orders).select("order_id", "order_status"), "order_id", "left")
    cols = ["review_id", "order_id", "review_score", "review_creation_date", "order_status"]
    assert same_rows(rows_of(got.select(*cols)), rows_of(want.select(*cols)))


RESUME = """
import sys
from pyspark.sql import SparkSession
from ordermart.streaming import jobs
spark = (SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false")
         .config("spark.sql.shuffle.partitions", "2").config("spark.sql.warehouse.dir", sys.argv[2])
         .config("spark.checkpoint.dir", sys.argv[3]).getOrCreate())
print("alerts", jobs.stream_review_alerts_job(spark, sys.argv[1]).count())
"""


def test_alerts_are_not_repeated_by_a_later_application(spark, tmp_path):
    reviews = "review_id string, order_id string, review_score int, review_creation_date timestamp_ntz"
    feed = str(tmp_path / "raw")
    spark.createDataFrame([("o1", "shipped")], "order_id string, order_status string").write.parquet(
        f"{feed}/raw_orders.parquet")
    counts = []
    for review in ("r1", "r2"):
        spark.createDataFrame([(review, "o1", 1, None)], reviews).coalesce(1).write.mode("append").parquet(
            f"{feed}/raw_order_reviews.parquet")
        run = subprocess.run(
            [sys.executable, "-c", RESUME, feed, str(tmp_path / "warehouse"), str(tmp_path / "checkpoints")],
            capture_output=True, text=True, check=True, cwd=Path(__file__).resolve().parents[1])
        counts.append(run.stdout.split("alerts")[-1].strip())
    assert counts == ["1", "2"]
