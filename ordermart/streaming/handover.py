"""Alerts for orders that weren't handed to the carrier by the shipping limit.

A first query joins both feeds and finds the orders that missed a limit. The clock is the latest
purchase among all orders so far. Missed limits that the clock has passed are due; the others wait
in a folder of their batch, together with the clock, and the next batch takes them up. A second
query reads what is due and lets each order alert once. Nothing is dropped for being late.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.sources.raw import raw_path
from ordermart.streaming.jobs import DEFAULT_TRIGGER, _run, _stream_dir, read_feed

#: Orders that nobody has to hand over.
CLOSED = ("canceled", "unavailable")
ALERT = "customer_id string, order_id string, handed_over_at timestamp_ntz"
#: A missed limit, or the clock alone.
MISSED = f"{ALERT}, limit timestamp_ntz, clock timestamp_ntz"


def _deal_out(folder: str):
    """foreachBatch sink that parts missed limits into due and waiting ones. A batch that is
    replayed after a restart rewrites only its own folders, with the same rows."""

    def write(batch: DataFrame, batch_id: int) -> None:
        before = batch.sparkSession.read.schema(MISSED).parquet(f"{folder}/waiting/batch_id={batch_id - 1}")
        # An order waits for the earliest limit that it missed; the clock is the group without one.
        rows = before.unionByName(batch).groupBy("customer_id", "order_id").agg(
            F.min("handed_over_at").alias("handed_over_at"), F.min("limit").alias("limit"), F.max("clock").alias("clock")
        ).persist()
        try:
            passed = F.col("limit") < F.lit(rows.agg(F.max("clock")).first()[0]).cast("timestamp_ntz")
            due = F.coalesce(passed, F.lit(False))
            rows.where(due).drop("limit", "clock").write.mode("overwrite").parquet(f"{folder}/due/batch_id={batch_id}")
            rows.where(~due).write.mode("overwrite").parquet(f"{folder}/waiting/batch_id={batch_id}")
        finally:
            rows.unpersist()

    return write


def handover_alerts(spark: SparkSession, items_feed: str, orders_feed: str, out_dir: str, trigger: dict = DEFAULT_TRIGGER) -> DataFrame:
    """One alert for each order that wasn't handed over by an item's shipping limit, as soon as
    a later purchase shows that the limit has passed.

    Canceled and unavailable orders never alert. Repeated rows count once, rows may come in any
    order, and the file sink commits each batch once, so no alert is repeated after a restart.
    """
    limits = read_feed(spark, items_feed).where("order_id IS NOT NULL").select(
        F.col("order_id").alias("_order"), F.col("shipping_limit_date").alias("limit")
    )
    orders = read_feed(spark, orders_feed)
    closed = F.coalesce(F.lower(F.trim("order_status")).isin(*CLOSED), F.lit(False))
    open_orders = orders.where(F.col("order_id").isNotNull() & F.col("customer_id").isNotNull() & ~closed).select(
        "customer_id", "order_id", F.col("order_delivered_carrier_date").alias("handed_over_at")
    )
    late = F.col("handed_over_at").isNull() | (F.col("handed_over_at") > F.col("limit"))
    missed = open_orders.join(limits, (F.col("order_id") == F.col("_order")) & late).drop("_order")
    clock = orders.select(F.col("order_purchase_timestamp").alias("clock"))
    for part, columns in (("waiting", MISSED), ("due", ALERT)):
        spark.createDataFrame([], columns).write.mode("ignore").parquet(f"{out_dir}/{part}/batch_id=-1")
    sorting = (
        missed.unionByName(clock, allowMissingColumns=True).writeStream.outputMode("append")
        .option("checkpointLocation", f"{out_dir}/checkpoint_missed").foreachBatch(_deal_out(out_dir)).trigger(**trigger).start()
    )
    _run(sorting, trigger)
    # A replayed batch may replace files that were listed before; its new ones have the same rows.
    due = spark.readStream.schema(ALERT).option("recursiveFileLookup", True).option("ignoreMissingFiles", True).parquet(f"{out_dir}/due")
    sink = f"{out_dir}/alerts"
    query = (
        due.dropDuplicates(["customer_id", "order_id"]).writeStream.outputMode("append").format("parquet").option("path", sink)
        .option("checkpointLocation", f"{out_dir}/checkpoint").trigger(**trigger).start()
    )
    _run(query, trigger)
    return spark.read.schema(ALERT).parquet(sink)


def stream_handover_alerts_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    items, orders = raw_path(raw_dir, "raw_order_items"), raw_path(raw_dir, "raw_orders")
    return handover_alerts(spark, items, orders, _stream_dir(spark, "handover_alerts", items, orders))
