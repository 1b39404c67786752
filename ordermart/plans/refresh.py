"""Storing jobs: publish views, store marts, full refresh.

The full refresh rebuilds the warehouse from the raw tables in the order a data team
relies on: stage and enrich (storing the two intermediate results once, bucketed by
order id), store the five marts (replacing earlier contents), run the whole check
suite, and only then return the run summary. Marts are stored before
they are checked, so a failed run leaves its results visible for inspection.
"""

from __future__ import annotations

from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.operators import quality, reports
from ordermart.plans.checks import full_suite
from ordermart.plans.warehouse import Warehouse
from ordermart.sources.catalog import register_raw_tables, store_table, write_tables
from ordermart.sources.csv import load_raw
from ordermart.sources.raw import RAW_TABLES

class ChecksFailed(RuntimeError):
    """Raised when at least one data check fails; carries the failing verdicts."""

    def __init__(self, failures: list):
        self.failures = failures
        lines = ", ".join(
            f"{f['suite']}:{f['table_name']}.{f['column_name'] or '*'}:{f['check_name']}"
            f"={f['failures']}"
            for f in failures
        )
        super().__init__(f"{len(failures)} data checks failed: {lines}")


# Stored table name of each intermediate result, by its warehouse layer.
STORED_INTERMEDIATE = {
    "enriched": "int_orders_enriched",
    "financials": "int_order_financials",
}


def store_intermediate(
    spark: SparkSession, wh: Warehouse, schema: str = "intermediate",
    buckets: int | None = None,
) -> Warehouse:
    """Stores the enriched orders and item financials as tables bucketed and sorted by
    order id, and returns a warehouse whose later layers read them.

    Both feed several marts and checks; stored once, they are not recomputed per
    reader, survive lost executors, and share one bucketing so joining them on order
    id (seller orders) needs no shuffle. ``buckets`` defaults to the session's shuffle
    partition count.
    """
    n = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))

    def store(item):
        layer, table = item
        # Hash-partitioning by the bucket key first gives each task one bucket, so
        # each bucket is one file instead of one per writing task.
        rows = getattr(wh, layer).repartition(n, "order_id")
        writer = rows.write.bucketBy(n, "order_id").sortBy("order_id")
        return layer, store_table(spark, writer, schema, table)

    with ThreadPoolExecutor(max_workers=len(STORED_INTERMEDIATE)) as pool:
        stored = dict(pool.map(store, STORED_INTERMEDIATE.items()))
    return wh.with_layers(**stored)


# Stored table name of each mart, by the mart's result name.
STORED_MARTS = {
    "monthly_revenue": "mart_monthly_revenue",
    "order_performance": "mart_order_performance",
    "seller_performance": "mart_seller_performance",
    "category_performance": "mart_product_performance",
    "payment_analysis": "mart_payment_analysis",
}


def run_suite(spark: SparkSession, wh: Warehouse,
              marts: Mapping[str, DataFrame] | None = None, raw_schema: str = "raw",
              **floors) -> DataFrame:
    """All 76 verdict rows over the warehouse's layers; ``marts`` (by result name)
    replaces the computed marts, for example with stored ones."""
    tables = {**wh.raw, **wh.results(), **(marts or {})}
    return quality.run_checks(
        spark, tables, full_suite(raw_schema=raw_schema, **floors), with_suite=True
    )


def full_refresh(
    spark: SparkSession,
    raw_dir: str,
    marts_schema: str = "marts",
    raw_schema: str = "raw",
    manifest: Mapping[str, str] | None = None,
    **floors,
) -> DataFrame:
    """Rebuilds and stores the marts, runs the check suite, returns the run summary.

    ``raw_dir`` holds the raw tables as Parquet datasets, which are read in place and
    registered in the raw schema where it lacks them; with a ``manifest`` (file name ->
    table name) it holds a drop of header CSV files instead, which is loaded into the raw
    schema first.
    Raises ``ChecksFailed`` after storing when any check fails. Running it again
    replaces the stored marts with the same rows.
    """
    if manifest is None:
        register_raw_tables(spark, raw_dir, raw_schema)
        wh = Warehouse.from_folder(spark, raw_dir)
    else:
        load_raw(spark, raw_dir, manifest, raw_schema)
        wh = Warehouse({n: spark.table(f"{raw_schema}.{n}") for n in RAW_TABLES})
    wh = store_intermediate(spark, wh)
    # Order is a property of the delivered result, not of a stored table, so the months are
    # kept as delivered until they are checked.
    monthly = wh.monthly_revenue.persist()
    try:
        write_tables(spark, wh.marts(), marts_schema)
        stored = {
            result: spark.table(f"{marts_schema}.{table}")
            for result, table in STORED_MARTS.items()
        }
        verdicts = run_suite(spark, wh, {**stored, "monthly_revenue": monthly}, raw_schema, **floors)
        failed = [r.asDict() for r in verdicts.where(~F.col("passed")).collect()]
    finally:
        monthly.unpersist()
    if failed:
        raise ChecksFailed(failed)
    return reports.run_summary(
        stored["order_performance"],
        stored["monthly_revenue"],
        stored["seller_performance"],
        stored["category_performance"],
    )

