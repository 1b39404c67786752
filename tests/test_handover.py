"""Late hand-over alerts: against SQL, in any order of arrival, and once across restarts."""

from collections import Counter

from ordermart.plans import oracle_sql as sql
from ordermart.streaming.handover import handover_alerts
from tests.helpers import duck, rows_of, same_rows, sql_rows


def test_alerts_once_whatever_the_order_and_the_stops(spark, odd_dir, tmp_path):
    want = sql_rows(duck(odd_dir), sql.STREAM_HANDOVER_ALERTS_SQL)
    items, orders = (spark.read.parquet(f"{odd_dir}/{t}.parquet") for t in ("raw_order_items", "raw_orders"))
    feeds = [str(tmp_path / "items"), str(tmp_path / "orders")]
    # The latest orders come first, so that all others are behind the clock.
    late = "order_purchase_timestamp >= TIMESTAMP_NTZ'2024-07-01'"
    orders.where(late).write.parquet(feeds[1])
    items.where("order_item_id > 1").write.parquet(feeds[0])
    seen = rows_of(handover_alerts(spark, *feeds, str(tmp_path / "out")))
    orders.where(f"NOT {late}").write.mode("append").parquet(feeds[1])
    more = rows_of(handover_alerts(spark, *feeds, str(tmp_path / "out")))
    assert not Counter(seen) - Counter(more)
    items.write.mode("append").parquet(feeds[0])
    final = rows_of(handover_alerts(spark, *feeds, str(tmp_path / "out")))
    assert not Counter(more) - Counter(final) and same_rows(final, want)


def test_timers_fire_when_the_clock_passes(spark, tmp_path):
    orders = "order_id string, customer_id string, order_status string, order_purchase_timestamp timestamp_ntz, order_delivered_carrier_date timestamp_ntz"
    items = "order_id string, shipping_limit_date timestamp_ntz"
    rows = spark.sql

    def order(number, day):
        return rows(f"SELECT 'o{number}' AS order_id, 'c{number}' AS customer_id, 'shipped' AS order_status, "
                    f"TIMESTAMP_NTZ'2024-01-{day:02} 00:00:00' AS order_purchase_timestamp, CAST(NULL AS TIMESTAMP_NTZ) AS order_delivered_carrier_date").to(
                        spark.createDataFrame([], orders).schema)

    feeds = [str(tmp_path / "items"), str(tmp_path / "orders")]
    rows("SELECT 'o1' AS order_id, TIMESTAMP_NTZ'2024-01-05 00:00:00' AS shipping_limit_date").to(
        spark.createDataFrame([], items).schema).write.parquet(feeds[0])
    order(1, 1).write.parquet(feeds[1])
    assert rows_of(handover_alerts(spark, *feeds, str(tmp_path / "out"))) == []
    order(2, 5).write.mode("append").parquet(feeds[1])
    assert rows_of(handover_alerts(spark, *feeds, str(tmp_path / "out"))) == []
    order(3, 6).write.mode("append").parquet(feeds[1])
    assert rows_of(handover_alerts(spark, *feeds, str(tmp_path / "out"))) == [("c1", "o1", None)]


def test_a_limit_passes_by_a_microsecond(spark, tmp_path):
    feeds = [str(tmp_path / "items"), str(tmp_path / "orders")]
    time = "TIMESTAMP_NTZ'2024-01-05 00:00:00.000{}'"
    spark.sql(f"SELECT 'o1' AS order_id, {time.format('001')} AS shipping_limit_date").write.parquet(feeds[0])
    spark.sql(f"SELECT 'o1' AS order_id, 'c1' AS customer_id, 'shipped' AS order_status, {time.format('002')} AS order_purchase_timestamp, "
              "CAST(NULL AS TIMESTAMP_NTZ) AS order_delivered_carrier_date").write.parquet(feeds[1])
    assert rows_of(handover_alerts(spark, *feeds, str(tmp_path / "out"))) == [("c1", "o1", None)]
