"""Integrity reports compared with pandas over the odd-rows sample."""

import os
import tempfile

import pandas as pd
from pyspark.sql import functions as F

from ordermart.operators import analytics, approx, integrity
from ordermart.plans.warehouse import Warehouse
from ordermart.sources.catalog import quarantine_raw, row_counts
from ordermart.sources.raw import read_raw

STATUSES = {"created", "approved", "invoiced", "processing", "shipped", "delivered",
            "unavailable", "canceled"}


def test_timeline_anomalies(spark, odd_dir):
    raw = read_raw(spark, odd_dir, "raw_orders")
    o = raw.where(F.col("order_id").isNotNull()).toPandas()
    p, a = o["order_purchase_timestamp"], o["order_approved_at"]
    c, d = o["order_delivered_carrier_date"], o["order_delivered_customer_date"]
    e, s = o["order_estimated_delivery_date"], o["order_status"]
    rules = {
        "approved_before_purchase": a < p,
        "carrier_before_approval": c < a,
        "delivered_before_carrier": d < c,
        "delivered_before_purchase": d < p,
        "estimate_before_purchase": e < p,
        "delivered_without_date": (s == "delivered") & d.isna(),
        "not_delivered_with_date": (s != "delivered") & d.notna(),
        "status_not_canonical": ~s.isin(STATUSES),
    }
    want = {k: o.loc[v.fillna(False), "order_id"].nunique() for k, v in rules.items()}
    got = {r["rule"]: r["orders"] for r in integrity.order_timeline_anomalies(raw).collect()}
    assert got == want


def test_payment_reconciliation(spark, odd_dir):
    items = read_raw(spark, odd_dir, "raw_order_items")
    pays = read_raw(spark, odd_dir, "raw_order_payments")
    i = items.where(F.col("order_id").isNotNull()).distinct().toPandas()
    q = pays.where(F.col("order_id").isNotNull()).distinct().toPandas()
    i["cents"] = ((i["price"].fillna(0) + i["freight_value"].fillna(0)) * 100).round().astype("int64")
    q["cents"] = (q["payment_value"].fillna(0) * 100).round().astype("int64")
    it = i.groupby("order_id")["cents"].sum()
    pt = q.groupby("order_id")["cents"].sum()
    both = pd.concat([it.rename("i"), pt.rename("p")], axis=1, join="inner")
    want = {k: (r["i"] / 100, r["p"] / 100) for k, r in both.iterrows() if abs(r["p"] - r["i"]) > 1}
    got = {r["order_id"]: (r["item_total"], r["paid"])
           for r in integrity.payment_reconciliation(items, pays).collect()}
    assert got.keys() == want.keys()
    for k, (a, b) in want.items():
        assert abs(got[k][0] - a) < 1e-9 and abs(got[k][1] - b) < 1e-9


def test_basket_sizes_and_shares(spark, odd_dir):
    items = read_raw(spark, odd_dir, "raw_order_items")
    i = items.where(F.col("order_id").isNotNull()).distinct().toPandas()
    sizes = i.groupby("order_id")["order_item_id"].nunique()
    want = sizes.value_counts().to_dict()
    got = {r["basket_size"]: r["orders"] for r in analytics.basket_size_distribution(items).collect()}
    assert got == want
    shares = [r["revenue_share_pct"] for r in analytics.basket_size_distribution(items).collect()]
    assert abs(sum(shares) - 100) < 0.01 * len(shares) + 1e-9


def test_new_and_returning_add_up(spark, odd_dir):
    orders = read_raw(spark, odd_dir, "raw_orders")
    customers = read_raw(spark, odd_dir, "raw_customers")
    p = analytics.purchases(orders, customers).toPandas()
    got = {r["order_month"]: (r["new_customers"] + r["returning_customers"],
                              r["new_orders"] + r["returning_orders"])
           for r in analytics.new_vs_returning_customers(orders, customers).collect()}
    want = {m: (g["customer_unique_id"].nunique(), g["order_id"].nunique())
            for m, g in p.groupby("order_month")}
    assert got == want


def test_delivery_quantiles_within_bound(spark, odd_dir):
    wh = Warehouse.from_folder(spark, odd_dir)
    e = wh.enriched.where(F.col("actual_delivery_days").isNotNull()).withColumn(
        "state", F.upper(F.trim("customer_state"))).toPandas()
    got = approx.approx_delivery_days_quantiles(wh.enriched).collect()
    for r in got:
        vals = sorted(e.loc[(e["state"] == r["state"]) if r["state"] is not None
                            else e["state"].isna(), "actual_delivery_days"])
        assert r["rows"] == len(vals)
        for q, v in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            ranks = [k + 1 for k, x in enumerate(vals) if x == v]
            assert any(abs(k - q * len(vals)) <= 0.01 * len(vals) + 1 for k in ranks)


def test_quarantine_splits_every_row(spark, odd_dir):
    raw = Warehouse.from_folder(spark, odd_dir).raw
    out = tempfile.mkdtemp(prefix="quarantine-")
    counts = {(r["table_name"], r["rule"]): r["rows"] for r in quarantine_raw(spark, raw, out).collect()}
    totals = {r["table_name"]: r["row_count"] for r in row_counts(raw).collect()}
    run = [d for d in os.listdir(out) if d.startswith("run-")][0]
    for table, n in totals.items():
        stored = spark.read.parquet(os.path.join(out, run, table))
        assert stored.count() == n
        clean = stored.where(~F.col("quarantined")).count()
        assert counts[(table, "clean")] == clean
    orders = raw["raw_orders"].toPandas()
    assert counts[("raw_orders", "not_null:order_id")] == orders["order_id"].isna().sum()
    bad = orders["order_status"].notna() & ~orders["order_status"].isin(STATUSES)
    assert counts[("raw_orders", "accepted_values:order_status")] == bad.sum()
