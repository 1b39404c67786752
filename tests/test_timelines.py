"""Moments and periods: against DuckDB statements, a skewed made-up feed, and held-out weeks."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ordermart.operators import timelines
from ordermart.plans import jobs
from ordermart.plans import oracle_sql as sql
from ordermart.sources.raw import read_raw_tables
from tests.helpers import duck, rows_of, same_rows, sort_key, sql_rows

CASES = [
    (jobs.sale_time_seller_rating_job, sql.SALE_TIME_SELLER_RATING_SQL),
    (jobs.seller_transit_peaks_job, sql.SELLER_TRANSIT_PEAKS_SQL),
    (jobs.second_purchase_curve_job, sql.SECOND_PURCHASE_CURVE_SQL),
]


@pytest.mark.parametrize("job, statement", CASES, ids=lambda v: getattr(v, "__name__", ""))
def test_equals_sql(spark, sf01, odd_dir, job, statement):
    for folder in (sf01, odd_dir):
        assert same_rows(rows_of(job(spark, folder)), sql_rows(duck(folder), statement))


def test_cube_is_exact_but_for_buyers_within_their_bound(spark, sf01, odd_dir):
    for folder in (sf01, odd_dir):
        got = sorted(rows_of(jobs.revenue_cube_job(spark, folder)), key=sort_key)
        want = sorted(sql_rows(duck(folder), sql.REVENUE_CUBE_SQL), key=sort_key)
        assert [r[:-1] for r in got] == [r[:-1] for r in want]
        assert all(abs(g[-1] - w[-1]) <= (1 if w[-1] < 100 else w[-1] / 10) for g, w in zip(got, want))


def test_running_totals_with_one_group_holding_most_rows(spark):
    rows = [("big" if i % 3 else f"s{i % 7}", dt.datetime(2024, 1, 1) + dt.timedelta(hours=i * 7 % 500), i % 5, i) for i in range(900)]
    df = spark.createDataFrame(rows, "g string, at timestamp_ntz, v long, i long")
    got = {r.i: r.v_so_far for r in timelines.running_totals(df, "g", "at", "i", ["v"]).collect()}
    assert got == {i: sum(v for g2, at2, v, i2 in rows if g2 == g and (at2, i2) <= (at, i)) for g, at, _, i in rows}


@pytest.fixture(scope="module")
def items(spark, sf01):
    raw = read_raw_tables(spark, sf01)
    return timelines.categorised_items(*(raw[t] for t in ("raw_order_items", "raw_orders", "raw_products", "raw_product_category_translation")))


def test_forecast_beats_repeating_the_last_quarter_and_ignores_later_orders(items):
    as_of = dt.date(2024, 9, 30)
    past = items.where(F.col("order_purchase_timestamp") < F.lit(as_of).cast("timestamp_ntz"))
    found = {tuple(r)[:2]: r[2] for r in timelines.category_demand_forecast(items, as_of).collect()}
    assert found == {tuple(r)[:2]: r[2] for r in timelines.category_demand_forecast(past, as_of).collect()}
    sold = {}
    for r in items.select("category", F.date_trunc("week", "order_purchase_timestamp").cast("date").alias("w")).groupBy("category", "w").count().collect():
        sold[r[0], r[1]] = r[2]
    naive = sum((sold.get((c, w - dt.timedelta(weeks=13)), 0) - sold.get((c, w), 0)) ** 2 for c, w in found)
    ours = sum((v - sold.get(k, 0)) ** 2 for k, v in found.items())
    assert min(found.values()) >= 0 and ours**0.5 <= 0.9 * naive**0.5, (ours / naive) ** 0.5


def test_forecast_of_short_and_missing_histories(items):
    early = items.orderBy("order_purchase_timestamp").limit(5)
    first = early.select(F.min("order_purchase_timestamp")).first()[0].date()
    monday = first - dt.timedelta(days=first.weekday()) + dt.timedelta(weeks=1)
    assert timelines.category_demand_forecast(early, monday).count() % 13 == 0
    assert timelines.category_demand_forecast(early, monday - dt.timedelta(weeks=9)).count() == 0
