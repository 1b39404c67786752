"""Keeping the five marts up to date, drop by drop.

Received rows and what is derived from them lie in folders by month of purchase. A drop
names the months it affects: those of its orders, and those of earlier orders that get new
items, payments, reviews or customers. Only these months are read and derived again. Marts
over all time (sellers, categories, payments) are put together from exact sums per month.

Each attempt at a drop writes to folders of its own. One small file, written last, enters the
drop in the ledger with its months, and from then on its folders stand for these months. An
application that stops earlier leaves the marts as they were, and the next one starts the drop
anew. A drop that the ledger has is skipped. One application at a time may apply drops.
"""

from __future__ import annotations

from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor
from uuid import uuid4

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from ordermart.functions import exact_sum, mean_of, month_start, ratio_pct, round_half_up
from ordermart.operators import marts
from ordermart.operators.enrich import SELLER_KEYS
from ordermart.plans.refresh import store_intermediate
from ordermart.plans.warehouse import Warehouse
from ordermart.sources.catalog import publish_query, store_table, write_tables
from ordermart.sources.raw import RAW_TABLES

#: Tables whose rows belong to an order, and short lists that any order may refer to.
ORDER_FACTS = ("raw_order_items", "raw_order_payments", "raw_order_reviews")
LISTS = ("raw_sellers", "raw_products", "raw_product_category_translation")
#: The month of rows whose order hasn't arrived or has no purchase time.
NO_MONTH = "none"
LEDGER = "number int, drop string, attempt string, month string"


def month_key(month: Column) -> Column:
    return F.coalesce(F.date_format(month, "'m'yyyy-MM"), F.lit(NO_MONTH))


def with_month(orders: DataFrame) -> DataFrame:
    return orders.withColumn("month", month_key(month_start("order_purchase_timestamp")))


def first_months(orders: DataFrame) -> DataFrame:
    """The first month of each order id."""
    return orders.where("order_id IS NOT NULL").groupBy("order_id").agg(F.min("month").alias("month"))


class MartState:
    """What has been received and derived so far, under one folder of shared storage."""

    def __init__(self, spark: SparkSession, folder: str, tables: Mapping[str, DataFrame]):
        self.spark, self.folder = spark, folder.rstrip("/")
        # A part without rows has no file to take its columns from.
        parts = derived_parts(Warehouse(dict(tables)), first_months(with_month(tables["raw_orders"])))
        self.schemas = {name: df.drop("month").schema for name, df in {**tables, **parts}.items()}

    def ledger(self) -> list:
        """A row for each drop and affected month, in the order of the drops."""
        try:
            rows = self.spark.read.schema(LEDGER).parquet(f"{self.folder}/ledger")
        except AnalysisException:  # nothing applied yet
            return []
        return rows.orderBy("number").collect()

    def write(self, part: str, attempt: str, rows: DataFrame) -> None:
        """Stores rows by their column ``month``. Each task writes its own files for the months
        that it has, so the rows aren't moved once more."""
        rows.write.partitionBy("month").parquet(f"{self.folder}/{part}/attempt={attempt}")

    def _read(self, part: str, attempts: list[str]) -> DataFrame:
        paths = [f"{self.folder}/{part}/attempt={a}" for a in attempts]
        folders = [StructField(c, StringType()) for c in ("attempt", "month")]
        reader = self.spark.read.schema(StructType(self.schemas[part].fields + folders))
        return reader.option("basePath", f"{self.folder}/{part}").parquet(*paths)

    def received(self, table: str, attempts: list[str]) -> DataFrame:
        return self._read(table, attempts).drop("attempt")

    def derived(self, part: str, ledger: list) -> DataFrame:
        """The rows that stand for each month after the last drop of a ledger."""
        return self._read(part, sorted({r.attempt for r in ledger})).where(standing(ledger)).drop("attempt", "month")


def standing(ledger: list) -> str:
    """The condition on folders that keeps each month's last attempt."""
    last = {r.month: r.attempt for r in ledger}
    months = {a: ", ".join(f"'{m}'" for m in sorted(last) if last[m] == a) for a in sorted(set(last.values()))}
    return " OR ".join(f"(attempt = '{a}' AND month IN ({m}))" for a, m in months.items())


def joined_months(months: set[str], shared: list[tuple[str, str]]) -> set[str]:
    """Adds the months that share an order id with one of them, directly or through others."""
    while more := {m for pair in shared if months & set(pair) for m in pair} - months:
        months = months | more
    return months


def sums(rows: DataFrame, keys: list[str], **measures: tuple[str, int]) -> DataFrame:
    """Per group and month: the exact sum and the number of each measure's values, which is
    given with its decimal places."""
    return rows.groupBy(*keys, "month").agg(
        F.count_distinct("order_id").alias("orders"),
        *[f for name, (c, places) in measures.items() for f in (exact_sum(c, places).alias(name), F.count(c).alias(f"n_{name}"))],
    )


def seller_performance(monthly: DataFrame) -> DataFrame:
    """The seller mart from its sums per month; an order lies in one month."""
    total = {c: F.sum(c) for c in monthly.columns if c not in SELLER_KEYS}
    return monthly.groupBy(*SELLER_KEYS).agg(
        total["orders"].alias("total_orders"), total["items"].cast("bigint").alias("total_items_sold"),
        round_half_up(total["revenue"]).alias("total_revenue"),
        mean_of(total["revenue"], total["n_revenue"]).alias("avg_order_revenue"),
        round_half_up(total["freight"]).alias("total_freight"),
        mean_of(total["score"], total["n_score"]).alias("avg_review_score"),
        ratio_pct(total["on_time"], total["n_on_time"]).alias("on_time_delivery_pct"),
    )


def category_performance(monthly: DataFrame, products: DataFrame) -> DataFrame:
    """The category mart from its sums per month and its products per month."""
    total = {c: F.sum(c) for c in monthly.columns if c != "category"}
    found = monthly.groupBy("category").agg(
        total["orders"].alias("total_orders"), total["n_items"].alias("total_items_sold"),
        round_half_up(total["revenue"]).alias("total_revenue"), mean_of(total["revenue"], total["n_revenue"]).alias("avg_item_price"),
        round_half_up(total["freight"]).alias("total_freight"), mean_of(total["freight"], total["n_freight"]).alias("avg_freight"),
        ratio_pct(total["freight"], F.nullif(total["revenue"], F.lit(0))).alias("freight_to_revenue_pct"),
    )
    unique = products.groupBy("category").agg(F.count_distinct("product_id").alias("unique_products"))
    return found.join(unique, "category").select(
        "category", "total_orders", "unique_products", "total_items_sold", "total_revenue", "avg_item_price",
        "total_freight", "avg_freight", "freight_to_revenue_pct",
    ).orderBy(F.desc("total_revenue"), "category")


def payment_analysis(monthly: DataFrame) -> DataFrame:
    """The payment mart from its sums per month."""
    keys = ("payment_type", "payment_installments")
    return monthly.groupBy(*keys).agg(
        F.sum("orders").alias("order_count"), round_half_up(F.sum("value")).alias("total_value"),
        mean_of(F.sum("value"), F.sum("n_value")).alias("avg_value"),
    ).orderBy(*map(F.asc_nulls_last, keys))


def _receive(
    state: MartState, attempt: str, earlier: list[str], tables: Mapping[str, DataFrame], schema: str
) -> tuple[DataFrame, set[str]]:
    """Stores a drop's rows by month. Returns the first month of each order id received so
    far, stored in ``schema`` in buckets by order id, and the months that the drop affects."""
    state.write("raw_orders", attempt, with_month(tables["raw_orders"]))
    known = state.received("raw_orders", [*earlier, attempt]).where("order_id IS NOT NULL")
    buckets = int(state.spark.conf.get("spark.sql.shuffle.partitions"))
    writer = first_months(known).write.bucketBy(buckets, "order_id").sortBy("order_id")
    homes = store_table(state.spark, writer, schema, "order_months")

    def store(table: str) -> None:
        rows = tables[table]
        if table in ORDER_FACTS:
            rows = rows.join(homes, "order_id", "left").select(*rows.columns, F.coalesce("month", F.lit(NO_MONTH)).alias("month"))
        else:
            rows = rows.withColumn("month", F.lit(NO_MONTH))
        state.write(table, attempt, rows)

    with ThreadPoolExecutor(max_workers=4) as pool:
        list(pool.map(store, [t for t in RAW_TABLES if t != "raw_orders"]))

    def months(rows: DataFrame) -> set[str]:
        return {r.month for r in rows.select("month").distinct().collect()}

    if any(not state.received(t, [attempt]).isEmpty() for t in LISTS):
        return homes, months(known) | {NO_MONTH}
    customers = state.received("raw_customers", [attempt]).select("customer_id")
    affected = months(known.join(customers, "customer_id", "left_semi")) | {NO_MONTH}
    for table in ("raw_orders", *ORDER_FACTS):
        affected |= months(state.received(table, [attempt]))
    pairs = known.join(homes.withColumnRenamed("month", "home"), "order_id").where("month <> home").select("month", "home")
    return homes, joined_months(affected, [tuple(r) for r in pairs.distinct().collect()])


def derived_parts(wh: Warehouse, homes: DataFrame) -> dict[str, DataFrame]:
    """What is kept for each month: its rows of the monthly and the order mart, and the sums
    that the other marts are put together from."""

    def by_month(rows: DataFrame) -> DataFrame:
        return rows.join(homes, "order_id", "left").withColumn("month", F.coalesce("month", F.lit(NO_MONTH)))

    def own_month(rows: DataFrame) -> DataFrame:
        return rows.withColumn("month", month_key(F.col("order_month")))

    items = by_month(wh.financials).withColumnRenamed("product_category_english", "category").where("category IS NOT NULL")
    return {
        "monthly_revenue": own_month(wh.monthly_revenue),
        "order_performance": own_month(wh.order_performance),
        "seller_sums": sums(
            by_month(wh.seller_orders).withColumn("on_time", F.col("is_on_time").cast("int")), list(SELLER_KEYS),
            items=("items_in_order", 0), revenue=("order_revenue", 2), freight=("order_freight", 2),
            score=("avg_review_score", 2), on_time=("on_time", 0),
        ),
        "category_sums": sums(items, ["category"], items=("order_item_id", 0), revenue=("price", 2), freight=("freight_value", 2)),
        "category_products": items.select("category", "product_id", "month").distinct(),
        "payment_sums": sums(by_month(wh.payments), ["payment_type", "payment_installments"], value=("payment_value", 2)),
    }


def _derive(
    state: MartState, attempt: str, attempts: list[str], homes: DataFrame, months: set[str], schema: str
) -> None:
    """Derives everything for the affected months from the rows received for them. Their
    enriched orders and item financials are stored once, in ``schema``, for all parts."""
    raw = {}
    for table in RAW_TABLES:
        rows = state.received(table, attempts)
        if table == "raw_orders":
            rows = rows.where(F.col("month").isin(*months))
        elif table in ORDER_FACTS:
            # Some were stored before their order arrived, which may be in a month that isn't affected.
            early = rows.where(F.col("month") == NO_MONTH)
            elsewhere = homes.where(~F.col("month").isin(*months)).join(early, "order_id", "left_semi").select("order_id")
            rows = rows.where(F.col("month").isin(*months - {NO_MONTH})).unionByName(early.join(elsewhere, "order_id", "left_anti"))
        raw[table] = rows.drop("month")
    parts = derived_parts(store_intermediate(state.spark, Warehouse(raw), schema), homes)
    with ThreadPoolExecutor(max_workers=len(parts)) as pool:
        list(pool.map(lambda part: state.write(part[0], attempt, part[1]), parts.items()))


def monthly_mart(state: MartState, ledger: list) -> DataFrame:
    """The monthly mart as it stands after the last drop of a ledger."""
    return state.derived("monthly_revenue", ledger).orderBy("order_month")


def publish(spark: SparkSession, state: MartState, schema: str) -> None:
    """Gives the marts their names in the catalog, as the ledger has them. The order mart is
    read in place; the others are short and stored anew."""
    ledger = state.ledger()
    write_tables(spark, {
        "mart_monthly_revenue": monthly_mart(state, ledger),
        "mart_seller_performance": seller_performance(state.derived("seller_sums", ledger)),
        "mart_product_performance": category_performance(
            state.derived("category_sums", ledger), state.derived("category_products", ledger)
        ),
        "mart_payment_analysis": payment_analysis(state.derived("payment_sums", ledger)),
    }, schema)
    columns = ", ".join(marts.ORDER_PERFORMANCE_COLUMNS)
    publish_query(spark, schema, "mart_order_performance",
                  f"SELECT {columns} FROM parquet.`{state.folder}/order_performance` WHERE {standing(ledger)}")


def apply_drop(spark: SparkSession, folder: str, drop: str, tables: Mapping[str, DataFrame], schema: str = "marts") -> DataFrame:
    """Brings the stored marts up to date with a drop of new raw rows and returns the monthly
    mart as it stands after it.

    ``folder`` keeps received rows, derived rows and the ledger between applications; ``drop``
    names the drop, and ``tables`` has all eight raw tables, some of which may be empty. A drop
    that was applied before changes nothing and returns the monthly mart as it was after it.
    New sellers, products or categories affect all months. What a drop needs only while it is
    applied is stored in the schema ``<schema>_update``, and replaced by the next drop.
    """
    state = MartState(spark, folder, tables)
    ledger = state.ledger()
    if drop not in {r.drop for r in ledger}:
        attempt = f"a{uuid4().hex}"
        earlier = list(dict.fromkeys(r.attempt for r in ledger))
        working = f"{schema}_update"
        homes, months = _receive(state, attempt, earlier, tables, working)
        _derive(state, attempt, [*earlier, attempt], homes, months, working)
        number = max((r.number for r in ledger), default=0) + 1
        entry = spark.createDataFrame([(number, drop, attempt, m) for m in sorted(months)], LEDGER)
        entry.coalesce(1).write.mode("append").parquet(f"{state.folder}/ledger")
        ledger = state.ledger()
    publish(spark, state, schema)
    last = max(r.number for r in ledger if r.drop == drop)
    return monthly_mart(state, [r for r in ledger if r.number <= last])
