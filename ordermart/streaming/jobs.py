"""Streaming jobs: intake counts, deduplicated landing, running seller revenue,
low-score alerts and hourly revenue from two joined feeds.

Each job reads a feed folder (or file) of Parquet rows as a stream and keeps its
progress in a checkpoint folder, so a stop at any point resumes without losing or
repeating rows. State (seen rows, running counts, the join buffers) lives in Spark's
state store; no row is dropped for arriving late. ``trigger`` defaults to
``availableNow``: process everything present, then stop. Pass
``{"processingTime": "1 minute"}`` to run continuously.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ordermart.functions import exact_sum, round_half_up
from ordermart.operators.analytics import distinct_orders
from ordermart.session import store_dir
from ordermart.sources.raw import raw_path, read_raw

DEFAULT_TRIGGER = {"availableNow": True}
# Files read per micro-batch: bounds each batch's size on a large backlog.
MAX_FILES_PER_TRIGGER = 64


def file_status(spark: SparkSession, path: str):
    """What the file system of Spark says about a file or folder."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    settings = spark._jsparkSession.sessionState().newHadoopConf()
    return place.getFileSystem(settings).getFileStatus(place)


def read_feed(spark: SparkSession, path: str) -> DataFrame:
    """A Parquet feed as a stream; the schema is taken from the files present.

    ``path`` is a folder that receives new files, or a single file, which is then
    watched through its folder with a name filter.
    """
    reader = spark.readStream.schema(spark.read.parquet(path).schema).option(
        "maxFilesPerTrigger", MAX_FILES_PER_TRIGGER
    )
    target = path.rstrip("/")
    if file_status(spark, target).isFile():
        folder, name = target.rsplit("/", 1)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def hour_start(ts: str) -> F.Column:
    """The zone-less timestamp truncated to its hour, without any zone conversion."""
    c = F.col(ts)
    return F.make_timestamp_ntz(
        F.year(c), F.month(c), F.dayofmonth(c), F.hour(c), F.lit(0), F.lit(0)
    )


def _run(query: StreamingQuery, trigger: dict) -> None:
    if trigger.get("availableNow") or trigger.get("once"):
        query.awaitTermination()
        if query.exception():
            raise query.exception()


def _snapshot_sink(path: str):
    """foreachBatch sink writing each batch's full result to its own folder
    ``batch_id=<n>``; replaying a batch after a restart rewrites only that batch's own
    folder with the same rows."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")

    return write


def latest_snapshot(spark: SparkSession, path: str) -> DataFrame:
    """The result of the latest committed batch of a snapshot sink; only that batch's
    folder is read (partition pruning on the largest batch id)."""
    snapshots = spark.read.parquet(path)
    last = snapshots.select(F.max("batch_id")).scalar()
    return snapshots.where(F.col("batch_id") == last).drop("batch_id")


def daily_order_intake(
    spark: SparkSession, orders_feed: str, out_dir: str, trigger: dict = DEFAULT_TRIGGER
) -> DataFrame:
    """Running count of distinct orders per purchase day and status. Rows without an order
    id count nothing, but their day and status still have a row."""
    counts = (
        read_feed(spark, orders_feed)
        .select(
            F.to_date("order_purchase_timestamp").alias("purchase_date"),
            "order_status",
            "order_id",
        )
        .dropDuplicates(["purchase_date", "order_status", "order_id"])
        .groupBy("purchase_date", "order_status")
        .agg(F.count("order_id").alias("orders"))
    )
    result = f"{out_dir}/result"
    query = (
        counts.writeStream.outputMode("complete")
        .option("checkpointLocation", f"{out_dir}/checkpoint")
        .foreachBatch(_snapshot_sink(result))
        .trigger(**trigger)
        .start()
    )
    _run(query, trigger)
    return latest_snapshot(spark, result)


def dedupe_orders(
    spark: SparkSession, orders_feed: str, out_dir: str, trigger: dict = DEFAULT_TRIGGER
) -> DataFrame:
    """Lands the order feed as a Parquet table without exact repeats or NULL ids.

    The file sink commits each batch in its log once, so the table never repeats a
    row across restarts.
    """
    rows = read_feed(spark, orders_feed).where(F.col("order_id").isNotNull()).dropDuplicates()
    sink = f"{out_dir}/table"
    query = (
        rows.writeStream.outputMode("append")
        .format("parquet")
        .option("path", sink)
        .option("checkpointLocation", f"{out_dir}/checkpoint")
        .trigger(**trigger)
        .start()
    )
    _run(query, trigger)
    return spark.read.parquet(sink)


def seller_revenue(
    spark: SparkSession, items_feed: str, out_dir: str, trigger: dict = DEFAULT_TRIGGER
) -> DataFrame:
    """Running distinct items, distinct orders and revenue per seller.

    Two streaming aggregations share the feed: one over distinct rows (items,
    revenue), one over distinct seller-order pairs (orders). Their results are joined
    per seller when read.
    """
    feed = read_feed(spark, items_feed).where(F.col("order_id").isNotNull())
    money = (
        feed.dropDuplicates()
        .groupBy("seller_id")
        .agg(F.count(F.lit(1)).alias("items"), exact_sum("price").alias("_revenue"))
    )
    orders = (
        feed.select("seller_id", "order_id")
        .dropDuplicates()
        .groupBy("seller_id")
        .agg(F.count(F.lit(1)).alias("orders"))
    )
    queries = []
    for name, df in (("money", money), ("orders", orders)):
        queries.append(
            df.writeStream.outputMode("complete")
            .option("checkpointLocation", f"{out_dir}/checkpoint_{name}")
            .foreachBatch(_snapshot_sink(f"{out_dir}/{name}"))
            .trigger(**trigger)
            .start()
        )
    for q in queries:
        _run(q, trigger)
    m = latest_snapshot(spark, f"{out_dir}/money")
    o = latest_snapshot(spark, f"{out_dir}/orders")
    return m.join(o, "seller_id", "full").select(
        "seller_id",
        F.coalesce("items", F.lit(0)).cast("bigint").alias("items"),
        F.coalesce("orders", F.lit(0)).cast("bigint").alias("orders"),
        round_half_up("_revenue", 2).alias("revenue"),
    )


def review_alerts(
    spark: SparkSession,
    reviews_feed: str,
    orders: DataFrame,
    out_dir: str,
    trigger: dict = DEFAULT_TRIGGER,
) -> DataFrame:
    """Low-score (1-2) reviews as they arrive, with the order's status.

    Each (review, order) alerts once: repeats are dropped with streaming state and the
    file sink commits each batch once, also across restarts.
    """
    statuses = distinct_orders(orders).select("order_id", "order_status")
    alerts = (
        read_feed(spark, reviews_feed)
        .where(
            F.col("review_id").isNotNull()
            & F.col("order_id").isNotNull()
            & F.col("review_score").isin(1, 2)
        )
        .dropDuplicates(["review_id", "order_id"])
        .select("review_id", "order_id", "review_score", "review_creation_date")
        .join(statuses, "order_id", "left")
        .select("review_id", "order_id", "review_score", "review_creation_date", "order_status")
    )
    sink = f"{out_dir}/alerts"
    query = (
        alerts.writeStream.outputMode("append")
        .format("parquet")
        .option("path", sink)
        .option("checkpointLocation", f"{out_dir}/checkpoint")
        .trigger(**trigger)
        .start()
    )
    _run(query, trigger)
    return spark.read.parquet(sink)


def hourly_revenue(
    spark: SparkSession,
    items_feed: str,
    orders_feed: str,
    out_dir: str,
    trigger: dict = DEFAULT_TRIGGER,
) -> DataFrame:
    """Revenue per purchase hour from the item and order feeds, joined as both arrive.

    The stream-stream inner join buffers both sides in state, so an item and its order
    match whatever their arrival order or delay. Matched rows land in a Parquet table
    (committed once per batch); the hourly roll-up reads it, counting an exactly
    repeated item or order row once.
    """
    items = read_feed(spark, items_feed).where(F.col("order_id").isNotNull())
    orders = (
        read_feed(spark, orders_feed)
        .where(F.col("order_id").isNotNull())
        .select(
            F.col("order_id").alias("_oid"),
            hour_start("order_purchase_timestamp").alias("purchase_hour"),
        )
    )
    matched = items.join(orders, items["order_id"] == orders["_oid"], "inner").drop("_oid")
    sink = f"{out_dir}/matched"
    query = (
        matched.writeStream.outputMode("append")
        .format("parquet")
        .option("path", sink)
        .option("checkpointLocation", f"{out_dir}/checkpoint")
        .trigger(**trigger)
        .start()
    )
    _run(query, trigger)
    return (
        spark.read.parquet(sink)
        .distinct()
        .groupBy("purchase_hour")
        .agg(
            F.count_distinct("order_id").alias("orders"),
            round_half_up(exact_sum("price"), 2).alias("revenue"),
        )
    )


def _stream_dir(spark: SparkSession, job: str, *feeds: str) -> str:
    """Progress and sink folder of one streaming job over its feeds. It lies in the
    warehouse folder, so a later application resumes from it. A feed that is a single file
    starts anew when the file is replaced; a folder goes on with its new files."""
    parts = []
    for feed in feeds:
        status = file_status(spark, feed)
        parts.append(f"{status.getPath()} {status.getModificationTime() if status.isFile() else ''}")
    tag = hashlib.sha1("\n".join(parts).encode()).hexdigest()[:12]
    return f"{store_dir(spark)}/streams/{job}/{tag}"


def stream_daily_order_intake_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    feed = raw_path(raw_dir, "raw_orders")
    return daily_order_intake(spark, feed, _stream_dir(spark, "daily_order_intake", feed))


def stream_dedupe_orders_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    feed = raw_path(raw_dir, "raw_orders")
    return dedupe_orders(spark, feed, _stream_dir(spark, "dedupe_orders", feed))


def stream_seller_revenue_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    feed = raw_path(raw_dir, "raw_order_items")
    return seller_revenue(spark, feed, _stream_dir(spark, "seller_revenue", feed))


def stream_review_alerts_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    feed = raw_path(raw_dir, "raw_order_reviews")
    orders = read_raw(spark, raw_dir, "raw_orders")
    return review_alerts(spark, feed, orders, _stream_dir(spark, "review_alerts", feed))


def stream_hourly_revenue_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    items, orders = raw_path(raw_dir, "raw_order_items"), raw_path(raw_dir, "raw_orders")
    return hourly_revenue(spark, items, orders, _stream_dir(spark, "hourly_revenue", items, orders))
