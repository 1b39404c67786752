"""Differences between two successive drops of a table.

A drop mostly repeats what the one before it held. Both are therefore first summed up to one
checksum a day, in one pass that sends a few numbers for each day and task. Rows are compared
only on days whose checksums differ; the others are neither read again nor shuffled, but for
the keys of ``_kept_elsewhere``.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Per table, the columns that tell its rows apart across drops and the one that dates them.
COMPARED_BY = {
    "raw_orders": (("customer_id",), "order_purchase_timestamp"),
    "raw_order_items": (("order_id", "order_item_id"), "shipping_limit_date"),
    "raw_order_reviews": (("review_id", "order_id"), "review_creation_date"),
}
UNDATED = -(2**31)


def _day(dated_by: str) -> Column:
    return F.coalesce(F.unix_date(F.to_date(dated_by)), F.lit(UNDATED))


def day_checksums(df: DataFrame, dated_by: str) -> DataFrame:
    """``day, checksum`` of a table: two independent sums of row hashes and the row count."""
    # A hash skips NULLs, so it also takes in which columns are NULL.
    row = [x for c in df.columns for x in (F.col(c), F.col(c).isNull())]
    sums = [F.sum(F.xxhash64(F.lit(seed), *row).cast("decimal(38,0)")) for seed in (1, 2)]
    return df.groupBy(_day(dated_by).alias("day")).agg(F.struct(F.count(F.lit(1)), *sums).alias("checksum"))


def changed_days(old: DataFrame, new: DataFrame, dated_by: str) -> list[int]:
    """Days, counted from 1970, on which the two drops may hold different rows."""
    both = day_checksums(old, dated_by).withColumnRenamed("checksum", "_old").join(
        day_checksums(new, dated_by), "day", "full"
    )
    # One number for each day of the calendar that the table covers.
    return [r.day for r in both.where(~F.col("_old").eqNullSafe(F.col("checksum"))).select("day").collect()]


def changed_keys(old: DataFrame, new: DataFrame, keys: tuple[str, ...], dated_by: str) -> DataFrame:
    """``key_1, key_2, change`` for each key whose distinct rows differ between the drops:
    inserted, changed or removed. Keys are given as text, ``key_2`` is NULL for a single key.

    NULL equals NULL, in keys too. The order of rows and repeats of a row make no difference.
    """
    days = changed_days(old, new, dated_by)
    touched = _day(dated_by).isin(days)
    key = [F.col(k).cast("string").alias(f"key_{n}") for n, k in enumerate(keys, 1)]
    if len(key) == 1:
        key.append(F.lit(None).cast("string").alias("key_2"))
    columns = old.columns
    sides = old.where(touched).select(*columns, F.lit(False).alias("_new")).unionByName(
        new.where(touched).select(*columns, F.lit(True).alias("_new"))
    )
    rows = sides.groupBy(*columns).agg(F.bool_or(~F.col("_new")).alias("_in_old"), F.bool_or("_new").alias("_in_new"))
    found = rows.groupBy(*key).agg(
        F.bool_or("_in_old").alias("_in_old"), F.bool_or("_in_new").alias("_in_new"),
        F.bool_or(F.col("_in_old") != F.col("_in_new")).alias("_differs"),
    ).where("_differs")
    change = F.when(F.col("_in_old") & F.col("_in_new") | F.col("_kept"), "changed").when(F.col("_in_new"), "inserted")
    return _kept_elsewhere(found, new.where(~touched).select(*key)).select(
        "key_1", "key_2", change.otherwise("removed").alias("change")
    )


def _kept_elsewhere(found: DataFrame, untouched: DataFrame) -> DataFrame:
    """Adds ``_kept``: whether the key also has rows on unchanged days, which both drops hold.

    Only keys seen in one drop need the look, and only keys travel.
    """
    single = found.where("_in_old != _in_new").select("key_1", "key_2")
    same = [F.col(f"a.key_{n}").eqNullSafe(F.col(f"b.key_{n}")) for n in (1, 2)]
    kept = untouched.alias("a").join(single.alias("b"), same, "left_semi").distinct().withColumn("_kept", F.lit(True))
    return found.alias("a").join(kept.alias("b"), same, "left").select("a.*", F.coalesce("_kept", F.lit(False)).alias("_kept"))


def drop_changes(old: Mapping[str, DataFrame], new: Mapping[str, DataFrame]) -> DataFrame:
    """Changed keys of orders, items and reviews between two drops, by table."""
    return reduce(DataFrame.unionByName, [
        changed_keys(old[table], new[table], keys, dated_by).select(F.lit(table).alias("table_name"), "*")
        for table, (keys, dated_by) in COMPARED_BY.items()
    ])
