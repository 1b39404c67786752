"""Ranking inside groups without funnelling a large group through one task.

A window partitioned by a group key sorts each whole group in a single task, which
stalls when one group (a state, a category) holds a large share of the rows. The
helpers here split that work.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordermart.session import work_dir


def top_k_within(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[Column],
    k: int,
    rank_name: str = "rank",
    salt_col: str | None = None,
    salts: int = 64,
) -> DataFrame:
    """The first ``k`` rows of each group in a total order, numbered 1..k.

    Two stages: rows are first cut to their top ``k`` within (group, salt), where the
    salt is a hash of ``salt_col``; the group's final top ``k`` is then chosen among at
    most ``salts * k`` survivors. A hot group is thus sorted by many tasks in parallel.
    ``order_cols`` must define a total order (end with a unique tie-break).
    """
    salt = F.pmod(F.xxhash64(salt_col), F.lit(salts)) if salt_col else F.lit(0)
    staged = df.withColumn("_salt", salt)
    first = staged.withColumn(
        "_r", F.row_number().over(Window.partitionBy(*group_cols, "_salt").orderBy(*order_cols))
    ).where(F.col("_r") <= k)
    return (
        first.withColumn(
            rank_name,
            F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_cols)).cast("int"),
        )
        .where(F.col(rank_name) <= k)
        .drop("_salt", "_r")
    )


def rank_within(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[Column],
    rank_name: str = "rank",
) -> DataFrame:
    """Numbers every row 1, 2, 3 ... inside its group in a total order.

    The rows are range-partitioned by (group, order), so a large group spreads over
    several tasks. Each row takes its position inside its partition; a small table of
    row counts per (partition, group) gives the offset of each partition's slice of a
    group. The tagged rows are checkpointed to shared storage first, so both uses of
    them see the same partitioning and positions. ``order_cols`` must define a total
    order (end with a unique tie-break).
    """
    work_dir(df.sparkSession)
    keys = [F.col(c) for c in group_cols]
    tagged = (
        df.orderBy(*[F.asc_nulls_first(c) for c in group_cols], *order_cols)
        .withColumn("_p", F.spark_partition_id())
        .withColumn("_i", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    slices = tagged.groupBy("_p", *keys).agg(
        F.count(F.lit(1)).alias("_n"), F.min("_i").alias("_first")
    )
    before = Window.partitionBy(*keys).orderBy("_p").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = slices.withColumn(
        "_offset", F.coalesce(F.sum("_n").over(before), F.lit(0))
    ).select(
        F.col("_p").alias("_op"),
        *[F.col(c).alias(f"_o{j}") for j, c in enumerate(group_cols)],
        "_first",
        "_offset",
    )
    # NULL is a group of its own, so group keys match null-safely.
    cond = F.col("_p") == F.col("_op")
    for j, c in enumerate(group_cols):
        cond = cond & F.col(c).eqNullSafe(F.col(f"_o{j}"))
    rank = (F.col("_i") - F.col("_first") + 1 + F.col("_offset")).cast("int")
    return (
        tagged.join(offsets, cond, "inner")
        .withColumn(rank_name, rank)
        .select(*df.columns, rank_name)
    )


def previous_within(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    value_col: str,
    prev_name: str = "previous",
) -> DataFrame:
    """Adds the previous row's ``value_col`` inside each group in a total order (NULL
    for a group's first row), without a window over whole groups.

    Rows are range-partitioned by (group, order); each row takes its predecessor
    inside its partition, and a partition's first row takes the last row of the
    nearest earlier non-empty partition when that row is of the same group. The
    tagged rows are checkpointed first so every use sees the same layout.
    ``order_cols`` must define a total order within a group.
    """
    work_dir(df.sparkSession)
    tagged = (
        df.orderBy(*[F.asc_nulls_first(c) for c in group_cols],
                   *[F.asc(c) for c in order_cols])
        .withColumn("_p", F.spark_partition_id())
        .withColumn("_i", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    group = F.struct(*[F.col(c) for c in group_cols])
    inner = Window.partitionBy("_p").orderBy("_i")
    with_inner = tagged.withColumn("_g", group).withColumn(
        prev_name,
        F.when(F.lag("_g").over(inner).eqNullSafe(F.col("_g")), F.lag(value_col).over(inner)),
    ).withColumn("_first", F.lag("_i").over(inner).isNull())
    ends = tagged.withColumn("_g", group).groupBy("_p").agg(
        F.max_by("_g", "_i").alias("_last_g"), F.max_by(value_col, "_i").alias("_last_v")
    )
    before = ends.withColumn(
        "_prev_g", F.lag("_last_g").over(Window.orderBy("_p"))
    ).withColumn("_prev_v", F.lag("_last_v").over(Window.orderBy("_p"))).select(
        F.col("_p").alias("_bp"), "_prev_g", "_prev_v"
    )
    joined = with_inner.join(before, F.col("_p") == F.col("_bp"), "left")
    boundary = F.col("_first") & F.col("_prev_g").eqNullSafe(F.col("_g"))
    return joined.withColumn(
        prev_name, F.when(boundary, F.col("_prev_v")).otherwise(F.col(prev_name))
    ).select(*df.columns, prev_name)
