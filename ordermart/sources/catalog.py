"""Catalog tables and views: register, load, publish and store.

Schemas lie in the session's warehouse folder. Each write of a whole table goes to a new
folder, and the table's name moves there once all rows are written: a stopped write leaves
the earlier rows readable and never blocks the next one. Folders of replaced rows stay
until whoever looks after the storage removes them.
"""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from ordermart.session import work_dir
from ordermart.sources.raw import RAW_TABLES, raw_path


def ensure_schema(spark: SparkSession, schema: str) -> str:
    """Creates the catalog schema in the warehouse folder if needed."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{schema}`")
    return schema


def store_table(spark: SparkSession, writer: DataFrameWriter, schema: str, table: str) -> DataFrame:
    """Writes a whole table to a new folder and then gives it its name, in place of any
    earlier table of that name. Zstandard halves the many ids, which Snappy leaves as they are."""
    new = f"{table}_{uuid.uuid4().hex}"
    folder = spark.catalog.getDatabase(ensure_schema(spark, schema)).locationUri
    writer = writer.format("parquet").option("compression", "zstd")
    writer.option("path", f"{folder}/{new}").saveAsTable(f"`{schema}`.`{new}`")
    _free_name(spark, schema, table)
    spark.sql(f"ALTER TABLE `{schema}`.`{new}` RENAME TO `{schema}`.`{table}`")
    return spark.table(f"`{schema}`.`{table}`")


def _free_name(spark: SparkSession, schema: str, name: str) -> None:
    if spark.catalog.tableExists(f"{schema}.{name}"):
        kind = "VIEW" if spark.catalog.getTable(f"{schema}.{name}").tableType == "VIEW" else "TABLE"
        spark.sql(f"DROP {kind} IF EXISTS `{schema}`.`{name}`")


def publish_query(spark: SparkSession, schema: str, name: str, query: str) -> DataFrame:
    """Gives a query a name in the catalog, in place of any earlier table or view."""
    _free_name(spark, ensure_schema(spark, schema), name)
    spark.sql(f"CREATE VIEW `{schema}`.`{name}` AS {query}")
    return spark.table(f"`{schema}`.`{name}`")


def register_raw_tables(
    spark: SparkSession, raw_dir: str, schema: str = "raw", names: Sequence[str] = RAW_TABLES
) -> list[str]:
    """Registers the Parquet raw tables of a folder as external tables of a schema.

    Only catalog entries are written; the data stays where it is. A table that the schema
    already has, such as a loaded one, stays as it is.
    """
    ensure_schema(spark, schema)
    for name in names:
        if not spark.catalog.tableExists(f"{schema}.{name}"):
            spark.catalog.createTable(f"{schema}.{name}", path=raw_path(raw_dir, name),
                                      source="parquet")
    return list(names)


def row_counts(tables: Mapping[str, DataFrame], label: str = "table_name") -> DataFrame:
    """Load audit: one row per table with its number of rows (repeats included)."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias(label), "row_count"
        )
        for name, df in tables.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def publish_views(spark: SparkSession, views: Mapping[str, DataFrame]) -> DataFrame:
    """Registers session views by name, storing nothing, and returns their row counts.

    A view keeps its plan, so a later query by name reads the current inputs.
    """
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return row_counts({name: spark.table(name) for name in views}, label="view_name")


def write_tables(
    spark: SparkSession, tables: Mapping[str, DataFrame], schema: str
) -> DataFrame:
    """Stores each DataFrame as a Parquet table of the schema, replacing earlier
    contents, and returns the rows now stored per table.

    The writes are independent Spark jobs submitted together, so the cluster runs
    them side by side instead of idling through each job's last tasks.
    """

    def store(item):
        name, df = item
        return name, store_table(spark, df.write, schema, name)

    with ThreadPoolExecutor(max_workers=max(1, len(tables))) as pool:
        return row_counts(dict(pool.map(store, tables.items())))


def write_partitioned(
    spark: SparkSession,
    df: DataFrame,
    schema: str,
    table: str,
    partition_col: str,
    within: str | None = None,
) -> DataFrame:
    """Stores a table partitioned by one column, replacing all earlier partitions,
    and returns the stored rows per partition.

    Rows are range-partitioned by (partition column, ``within``) before the write:
    each task then holds a contiguous slice, so it writes to one or two partitions and
    each partition gets few files, while a large partition value (a busy month) is
    still split across many tasks by the ``within`` key.
    """
    keys = [partition_col] + ([within] if within else [])
    writer = df.repartitionByRange(*keys).write.partitionBy(partition_col)
    stored = store_table(spark, writer, schema, table)
    return stored.groupBy(partition_col).agg(F.count(F.lit(1)).alias("row_count"))


def read_stored(spark: SparkSession, schema: str, table: str, columns: Sequence[str]) -> DataFrame:
    """A stored table with its columns in the given order."""
    return spark.table(f"{schema}.{table}").select(*columns)


def upsert_by_key(
    spark: SparkSession,
    drop: DataFrame,
    schema: str,
    table: str,
    key: str,
    partition_col: str | None = None,
    version_cols: Sequence[str] = (),
) -> DataFrame:
    """Merges a drop of rows into a stored table by key: changed rows replace the
    stored row, new keys are inserted, other stored rows stay.

    Within a drop, exact repeats count once and a key with several rows keeps the one
    with the greatest ``version_cols`` (then the greatest row), so the result does not
    depend on row order. With ``partition_col`` only partitions touched by the drop are
    rewritten (dynamic partition overwrite). The merged rows are checkpointed before
    the write, so the table is never read while it is being replaced.
    Returns one row: ``inserted, updated, unchanged, rows_in_touched_partitions``.
    """
    work_dir(spark)
    ensure_schema(spark, schema)
    full = f"{schema}.{table}"
    cols = drop.columns
    order = F.struct(*[F.col(c) for c in version_cols], *[F.col(c) for c in cols])
    incoming = (
        drop.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.max_by(F.struct(*[F.col(c) for c in cols]), order).alias("_row"))
        .select("_row.*")
    )
    if not spark.catalog.tableExists(full):
        writer = incoming.write.partitionBy(partition_col) if partition_col else incoming.write
        stored = store_table(spark, writer, schema, table)
        return stored.agg(
            F.count(F.lit(1)).alias("inserted"),
            F.lit(0).cast("bigint").alias("updated"),
            F.lit(0).cast("bigint").alias("unchanged"),
            F.count(F.lit(1)).alias("rows_in_touched_partitions"),
        )
    existing = spark.table(full)
    old = existing.select(key, F.struct(*[F.col(c) for c in cols]).alias("_old"))
    compared = incoming.join(old, key, "left").withColumn(
        "_new", F.struct(*[F.col(c) for c in cols])
    )
    summary = compared.agg(
        F.count_if(F.col("_old").isNull()).alias("inserted"),
        F.count_if(F.col("_old").isNotNull() & (F.col("_old") != F.col("_new"))).alias("updated"),
        F.count_if(F.col("_old").isNotNull() & (F.col("_old") == F.col("_new"))).alias("unchanged"),
    ).checkpoint(eager=True)
    keys = incoming.select(key)
    if partition_col:
        touched = incoming.select(partition_col).unionByName(
            existing.join(keys, key, "left_semi").select(partition_col)
        ).distinct()
        base = existing.join(touched, partition_col, "left_semi")
    else:
        base = existing
    merged = (
        base.join(keys, key, "left_anti")
        .select(*cols)
        .unionByName(incoming.select(*cols))
        .select(*existing.columns)
        .checkpoint(eager=True)
    )
    if partition_col:
        # An overwrite by partition leaves those alone that no row is left in.
        emptied = touched.join(merged.select(partition_col).distinct(), partition_col, "left_anti").collect()
        mode_key = "spark.sql.sources.partitionOverwriteMode"
        previous = spark.conf.get(mode_key)
        spark.conf.set(mode_key, "dynamic")
        try:
            merged.write.insertInto(full, overwrite=True)
        finally:
            spark.conf.set(mode_key, previous)
        for row in emptied:
            value = "NULL" if row[0] is None else f"'{row[0]}'"
            spark.sql(f"ALTER TABLE {full} DROP IF EXISTS PARTITION (`{partition_col}` = {value})")
    else:
        store_table(spark, merged.write, schema, table)
    rows = merged.select(F.count(F.lit(1))).scalar()
    return summary.select(
        "inserted", "updated", "unchanged", rows.alias("rows_in_touched_partitions")
    )


def quarantine_raw(spark: SparkSession, raw: Mapping[str, DataFrame], out_dir: str) -> DataFrame:
    """Splits each raw table into clean and quarantined rows and counts rule breaches.

    Each run writes into a new folder ``out_dir/run-<id>``; each table is written
    once, partitioned by ``quarantined``: clean rows under ``quarantined=false``, rows
    breaking any staging rule under ``quarantined=true`` with every broken rule in
    ``reasons``. Counts are read back from what was stored, so clean plus quarantined
    rows always equal the raw rows.
    """
    from ordermart.operators.integrity import rule_breach_counts, tag_rule_breaches

    run = f"{out_dir.rstrip('/')}/run-{uuid.uuid4().hex}"
    parts = []
    for table, df in raw.items():
        path = f"{run}/{table}"
        tagged = tag_rule_breaches(df, table).withColumn("quarantined", F.size("reasons") > 0)
        tagged.write.partitionBy("quarantined").parquet(path)
        parts.append(rule_breach_counts(spark.read.parquet(path), table))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
