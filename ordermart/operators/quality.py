"""Data-quality checks that return verdict rows instead of raising.

Every check yields ``table_name, column_name, check_name, failures, passed``. Row-level
checks on one table (not-null, accepted values, positive, no-duplicates, row count) are
folded into a single aggregation per table, and into the grouping of that table's
uniqueness check where they allow it, so a suite mostly scans each table once; the
order check needs its own pass.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

@dataclass(frozen=True)
class Check:
    """One check of a suite.

    ``kind`` is not_null, unique, accepted_values, positive, no_duplicates, row_count,
    required_values, sorted or tables_exist. ``values`` holds accepted or required
    values, ``minimum``/``inclusive`` a row floor, ``expected`` the table names a
    tables_exist check looks for in the schema named by ``table``.
    """

    table: str
    column: str | None
    kind: str
    values: tuple = ()
    minimum: int | None = None
    inclusive: bool = False
    suite: str = "declared"
    expected: tuple = ()


# --- failure expressions (aggregates over one table) -------------------------------

def not_null_failures(col: str) -> Column:
    """Rows where the column is NULL."""
    return F.count_if(F.col(col).isNull())


def accepted_values_failures(col: str, values: Sequence) -> Column:
    """Distinct non-NULL values outside the list, compared exactly; NULL passes."""
    c = F.col(col)
    return F.count_distinct(F.when(~c.isin(*values), c))


def positive_failures(col: str) -> Column:
    """Rows whose value is 0 or less; NULL passes."""
    return F.count_if(F.col(col).cast("double") <= 0)


def no_duplicates_failures(col: str) -> Column:
    """Rows minus distinct non-NULL values: NULL rows and surplus repeats both count."""
    return F.count(F.lit(1)) - F.count_distinct(F.col(col))


def row_count_failures(minimum: int, inclusive: bool) -> Column:
    """1 when the row count is below the floor (or equal to it when exclusive)."""
    n = F.count(F.lit(1))
    ok = n >= minimum if inclusive else n > minimum
    return F.when(ok, F.lit(0)).otherwise(F.lit(1))


_ROW_LEVEL = {
    "not_null": lambda ch: not_null_failures(ch.column),
    "accepted_values": lambda ch: accepted_values_failures(ch.column, ch.values),
    "positive": lambda ch: positive_failures(ch.column),
    "no_duplicates": lambda ch: no_duplicates_failures(ch.column),
    "row_count": lambda ch: row_count_failures(ch.minimum, ch.inclusive),
}


def _verdicts(agg_row: DataFrame, checks: Sequence[Check], with_suite: bool) -> DataFrame:
    """Turns a one-row aggregate (column ``f{i}`` per check) into one row per check."""
    structs = []
    for i, ch in enumerate(checks):
        fields = [
            F.lit(ch.table).alias("table_name"),
            F.lit(ch.column).cast("string").alias("column_name"),
            F.lit(ch.kind).alias("check_name"),
            F.col(f"f{i}").cast("bigint").alias("failures"),
        ]
        if with_suite:
            fields.insert(0, F.lit(ch.suite).alias("suite"))
        structs.append(F.struct(*fields))
    out = agg_row.select(F.inline(F.array(*structs)))
    return out.withColumn("passed", F.col("failures") == 0)


def row_level_checks(df: DataFrame, checks: Sequence[Check], with_suite: bool = False) -> DataFrame:
    """Evaluates row-level checks of one table in one aggregation."""
    exprs = [_ROW_LEVEL[ch.kind](ch).alias(f"f{i}") for i, ch in enumerate(checks)]
    return _verdicts(df.agg(*exprs), checks, with_suite)


def unique_check(df: DataFrame, check: Check, with_suite: bool = False) -> DataFrame:
    """Distinct non-NULL values that occur in more than one row."""
    c = F.col(check.column)
    dup = (
        df.where(c.isNotNull())
        .groupBy(c.alias("_v"))
        .agg(F.count(F.lit(1)).alias("_n"))
        .agg(F.count_if(F.col("_n") > 1).alias("f0"))
    )
    return _verdicts(dup, [check], with_suite)


def sorted_check(df: DataFrame, check: Check, with_suite: bool = False) -> DataFrame:
    """Rows whose value is smaller than the previous row's, in delivered order.

    Order is read from the partition index and position of each row, so it checks the
    order as delivered. Rows are compared within each partition in parallel; partition
    boundaries are then compared on a table of one row per partition.
    """
    c = F.col(check.column)
    tagged = df.select(
        c.alias("_v"),
        F.spark_partition_id().alias("_p"),
        F.monotonically_increasing_id().alias("_i"),
    )
    inner = tagged.withColumn(
        "_prev", F.lag("_v").over(Window.partitionBy("_p").orderBy("_i"))
    ).agg(F.count_if(F.col("_v") < F.col("_prev")).alias("_inner"))
    bounds = tagged.groupBy("_p").agg(
        F.min_by("_v", "_i").alias("_first"), F.max_by("_v", "_i").alias("_last")
    )
    edges = bounds.withColumn(
        "_before", F.lag("_last").over(Window.orderBy("_p"))
    ).agg(F.count_if(F.col("_first") < F.col("_before")).alias("_edge"))
    both = inner.unionByName(
        edges.select(F.col("_edge").alias("_inner"))
    ).agg(F.sum("_inner").alias("f0"))
    return _verdicts(both, [check], with_suite)


def required_values_present(df: DataFrame, column: str, values: Sequence) -> DataFrame:
    """One row per required value: whether some row holds exactly that value."""
    c = F.col(column)
    row = df.agg(
        *[F.coalesce(F.bool_or(c == F.lit(v)), F.lit(False)).alias(f"v{i}")
          for i, v in enumerate(values)]
    )
    return row.select(
        F.inline(
            F.array(
                *[F.struct(F.lit(v).cast("string").alias("value"), F.col(f"v{i}").alias("present"))
                  for i, v in enumerate(values)]
            )
        )
    )


def required_values_check(df: DataFrame, check: Check, with_suite: bool = False) -> DataFrame:
    """Required values that never occur."""
    c = F.col(check.column)
    row = df.agg(
        sum(
            (F.when(F.coalesce(F.bool_or(c == F.lit(v)), F.lit(False)), 0).otherwise(1)
             for v in check.values),
            F.lit(0),
        ).alias("f0")
    )
    return _verdicts(row, [check], with_suite)


def tables_present(spark: SparkSession, schema: str, names: Iterable[str]) -> DataFrame:
    """One row per expected table name: whether it exists in the catalog schema."""
    names = list(names)
    existing = set()
    if spark.catalog.databaseExists(schema):
        existing = {t.name for t in spark.catalog.listTables(schema)}
    rows = [(n, n in existing) for n in names]
    return spark.createDataFrame(rows, "table_name string, present boolean")


def tables_exist_check(spark: SparkSession, check: Check, with_suite: bool = False) -> DataFrame:
    """Expected tables absent from the catalog schema named by ``check.table``."""
    present = tables_present(spark, check.table, check.expected)
    row = present.agg(F.count_if(~F.col("present")).alias("f0"))
    return _verdicts(row, [check], with_suite)


_FOLDABLE = ("not_null", "positive", "row_count")


def _foldable(row_checks: Sequence[Check], unique: Check) -> bool:
    """Whether row-level checks can be answered from a grouping by the unique key."""
    return all(
        ch.kind in _FOLDABLE
        or (ch.kind in ("accepted_values", "no_duplicates") and ch.column == unique.column)
        for ch in row_checks
    )


def grouped_checks(
    df: DataFrame, row_checks: Sequence[Check], unique: Check, with_suite: bool = False
) -> DataFrame:
    """Evaluates a uniqueness check and row-level checks of the same table in one
    pass: the rows are grouped by the unique key, carrying partial counts, and every
    verdict is read off the groups."""
    key = F.col("_k")
    partial = [F.count(F.lit(1)).alias("_n")]
    for i, ch in enumerate(row_checks):
        if ch.kind == "not_null":
            partial.append(not_null_failures(ch.column).alias(f"p{i}"))
        elif ch.kind == "positive":
            partial.append(positive_failures(ch.column).alias(f"p{i}"))
    groups = df.groupBy(F.col(unique.column).alias("_k")).agg(*partial)
    rows = F.coalesce(F.sum("_n"), F.lit(0))
    finals = []
    for i, ch in enumerate(row_checks):
        if ch.kind in ("not_null", "positive"):
            expr = F.sum(f"p{i}")
        elif ch.kind == "row_count":
            ok = rows >= ch.minimum if ch.inclusive else rows > ch.minimum
            expr = F.when(ok, F.lit(0)).otherwise(F.lit(1))
        elif ch.kind == "accepted_values":
            expr = F.count_if(key.isNotNull() & ~key.isin(*ch.values))
        else:
            expr = rows - F.count(key)
        finals.append(F.coalesce(expr, F.lit(0)).alias(f"f{i}"))
    finals.append(
        F.count_if(key.isNotNull() & (F.col("_n") > 1)).alias(f"f{len(row_checks)}")
    )
    return _verdicts(groups.agg(*finals), [*row_checks, unique], with_suite)


def run_checks(
    spark: SparkSession,
    tables: Mapping[str, DataFrame],
    checks: Sequence[Check],
    with_suite: bool = True,
) -> DataFrame:
    """Evaluates every check, also when some fail; one verdict row per check.

    Checks of one table share a pass: row-level checks fold into one aggregation,
    and into the uniqueness check's grouping when the table has one such check whose
    key the others do not contradict.
    """
    parts: list[DataFrame] = []
    by_table: dict[str, list[Check]] = {}
    uniques: dict[str, list[Check]] = {}
    for ch in checks:
        if ch.kind in _ROW_LEVEL:
            by_table.setdefault(ch.table, []).append(ch)
        elif ch.kind == "unique":
            uniques.setdefault(ch.table, []).append(ch)
        elif ch.kind == "sorted":
            parts.append(sorted_check(tables[ch.table], ch, with_suite))
        elif ch.kind == "required_values":
            parts.append(required_values_check(tables[ch.table], ch, with_suite))
        elif ch.kind == "tables_exist":
            parts.append(tables_exist_check(spark, ch, with_suite))
        else:
            raise ValueError(f"unknown check kind {ch.kind!r}")
    for table in {**by_table, **uniques}:
        group = by_table.get(table, [])
        keyed = uniques.get(table, [])
        if len(keyed) == 1 and _foldable(group, keyed[0]):
            parts.append(grouped_checks(tables[table], group, keyed[0], with_suite))
            continue
        parts += [unique_check(tables[table], ch, with_suite) for ch in keyed]
        if group:
            parts.append(row_level_checks(tables[table], group, with_suite))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def row_count_report(tables: Mapping[str, DataFrame], floors: Mapping[str, tuple[int, bool]]) -> DataFrame:
    """Row floors per table: ``table_name, row_count, minimum, inclusive, failures,
    passed``; a count below the floor (or equal to it when exclusive) fails."""
    parts = []
    for name, (minimum, inclusive) in floors.items():
        n = F.count(F.lit(1))
        parts.append(
            tables[name].agg(n.alias("row_count")).select(
                F.lit(name).alias("table_name"),
                "row_count",
                F.lit(minimum).cast("bigint").alias("minimum"),
                F.lit(inclusive).alias("inclusive"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    ok = F.when(
        F.col("inclusive"), F.col("row_count") >= F.col("minimum")
    ).otherwise(F.col("row_count") > F.col("minimum"))
    return out.withColumn("failures", F.when(ok, 0).otherwise(1).cast("bigint")).withColumn(
        "passed", F.col("failures") == 0
    )


# --- one check at a time ---------------------------------------------------------

def check_not_null(df: DataFrame, column: str, table: str = "table") -> DataFrame:
    """Verdict: rows where ``column`` is NULL."""
    return row_level_checks(df, [Check(table, column, "not_null")])


def check_unique(df: DataFrame, column: str, table: str = "table") -> DataFrame:
    """Verdict: distinct non-NULL values of ``column`` occurring more than once."""
    return unique_check(df, Check(table, column, "unique"))


def check_accepted_values(df: DataFrame, column: str, values: Sequence,
                          table: str = "table") -> DataFrame:
    """Verdict: distinct non-NULL values outside ``values``."""
    return row_level_checks(df, [Check(table, column, "accepted_values", tuple(values))])


def check_row_count(df: DataFrame, minimum: int, inclusive: bool = False,
                    table: str = "table") -> DataFrame:
    """Verdict: 1 failure when the row count is under the floor."""
    return row_level_checks(
        df, [Check(table, None, "row_count", minimum=minimum, inclusive=inclusive)]
    )


def check_positive(df: DataFrame, column: str, table: str = "table") -> DataFrame:
    """Verdict: rows whose value is 0 or less (NULL passes)."""
    return row_level_checks(df, [Check(table, column, "positive")])


def check_no_duplicates(df: DataFrame, column: str, table: str = "table") -> DataFrame:
    """Verdict: rows minus distinct non-NULL values."""
    return row_level_checks(df, [Check(table, column, "no_duplicates")])


def check_required_values(df: DataFrame, column: str, values: Sequence,
                          table: str = "table") -> DataFrame:
    """Verdict: required values that never occur."""
    return required_values_check(df, Check(table, column, "required_values", tuple(values)))


def check_sorted(df: DataFrame, column: str, table: str = "table") -> DataFrame:
    """Verdict: rows smaller than the row before them, in delivered order."""
    return sorted_check(df, Check(table, column, "sorted"))


def check_tables_exist(spark: SparkSession, schema: str, names: Iterable[str]) -> DataFrame:
    """Verdict: expected tables absent from the catalog schema."""
    return tables_exist_check(spark, Check(schema, None, "tables_exist", expected=tuple(names)))
