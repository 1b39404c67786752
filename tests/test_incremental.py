"""Drops applied one after another give the marts of all rows received, also after a stop."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.readwriter import DataFrameWriter

from ordermart.plans.incremental import apply_drop
from ordermart.plans.warehouse import Warehouse
from ordermart.sources.raw import read_raw_tables
from tests.helpers import rows_of, same_rows

CUT = "2024-07-01"


@pytest.fixture(scope="module")
def drops(spark, odd_dir):
    """Orders before a date with half of their items, and then all other rows."""
    raw = read_raw_tables(spark, odd_dir)
    early = {
        "raw_orders": F.col("order_purchase_timestamp") < F.lit(CUT).cast("timestamp_ntz"),
        "raw_order_items": F.col("shipping_limit_date") < F.lit("2024-06-20").cast("timestamp_ntz"),
        "raw_order_reviews": F.col("review_creation_date") < F.lit(CUT).cast("timestamp_ntz"),
    }
    first = {t: df.where(F.coalesce(early[t], F.lit(False))) if t in early else df for t, df in raw.items()}
    second = {t: df.where(~F.coalesce(early[t], F.lit(False))) if t in early else df.limit(0) for t, df in raw.items()}
    return first, second, raw


def test_marts_follow_drops_through_a_stop_and_a_repeat(spark, drops, tmp_path, monkeypatch):
    first, second, raw = drops
    folder = str(tmp_path / "state")

    def agrees(tables):
        return all(
            same_rows(rows_of(spark.table(f"updated.{name}")), rows_of(df)) and spark.table(f"updated.{name}").columns == df.columns
            for name, df in Warehouse(tables).marts().items()
        )

    before = rows_of(apply_drop(spark, folder, "one", first, "updated"))
    assert agrees(first)

    with monkeypatch.context() as stopped:  # everything is written but the ledger
        write = DataFrameWriter.parquet

        def stop(self, path, *args, **kwargs):
            if path.endswith("/ledger"):
                raise KeyboardInterrupt
            return write(self, path, *args, **kwargs)

        stopped.setattr(DataFrameWriter, "parquet", stop)
        with pytest.raises(KeyboardInterrupt):
            apply_drop(spark, folder, "two", second, "updated")
    assert agrees(first)

    after = rows_of(apply_drop(spark, folder, "two", second, "updated"))
    assert agrees(raw) and after != before
    months = spark.read.parquet(f"{folder}/ledger").groupBy("drop").count().collect()
    assert dict(map(tuple, months))["two"] < dict(map(tuple, months))["one"]

    assert rows_of(apply_drop(spark, folder, "one", first, "updated")) == before
    assert agrees(raw)


def test_order_mart_is_written_without_moving_rows_again(spark, drops, tmp_path, monkeypatch, capsys):
    write, plans = DataFrameWriter.parquet, {}

    def explain(self, path, *args, **kwargs):
        capsys.readouterr()
        self._df.explain()
        plans[path.split("/")[-2]] = capsys.readouterr().out
        return write(self, path, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", explain)
    monkeypatch.setattr("ordermart.plans.incremental.ThreadPoolExecutor", OneByOne)
    apply_drop(spark, str(tmp_path / "state"), "one", drops[0], "updated")
    assert "Scan" in plans["order_performance"] and "Exchange" not in plans["order_performance"]
    assert "Exchange" not in plans["raw_customers"]


class OneByOne:
    """Does the work of a thread pool in the calling thread, so that its output can be told apart."""

    def __init__(self, max_workers):
        self.map = map

    def __enter__(self):
        return self

    def __exit__(self, *_):
        return None
