"""Analytics compared with brute-force Python over the odd-rows sample."""

import re
import unicodedata
from collections import Counter, defaultdict
from itertools import combinations

import pandas as pd
from pyspark.sql import functions as F

from ordermart.operators import analytics, approx, graph, integrity
from ordermart.operators.ranking import rank_within, top_k_within
from ordermart.plans.warehouse import Warehouse
from ordermart.sources.raw import read_raw


def pdf(df):
    return df.toPandas()


def test_review_groups_match_union_find(spark, odd_dir):
    reviews = read_raw(spark, odd_dir, "raw_order_reviews")
    links = pdf(reviews.select("review_id", "order_id").dropna().distinct())
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for _, grp in links.groupby("review_id"):
        ids = list(grp["order_id"])
        for other in ids[1:]:
            a, b = find(ids[0]), find(other)
            if a != b:
                parent[max(a, b)] = min(a, b)
    members = defaultdict(list)
    for node in list(parent):
        members[find(node)].append(node)
    want = {n: (min(m), len(m)) for m in members.values() if len(m) >= 2 for n in m}
    got = {r["order_id"]: (r["group_id"], r["group_size"])
           for r in graph.review_linked_order_groups(reviews).collect()}
    assert got == want


def test_chains_join_into_one_component(spark):
    edges = spark.createDataFrame(
        [("r1", "o5"), ("r1", "o4"), ("r2", "o4"), ("r2", "o3"), ("r3", "o3"), ("r3", "o2"),
         ("r4", "o9"), ("r5", "o8")], "review_id string, order_id string")
    got = {r["order_id"]: (r["group_id"], r["group_size"])
           for r in graph.review_linked_order_groups(edges).collect()}
    assert got == {o: ("o2", 4) for o in ("o2", "o3", "o4", "o5")}


def test_pairs_match_brute_force(spark, odd_dir):
    items = read_raw(spark, odd_dir, "raw_order_items")
    baskets = pdf(items.select("order_id", "product_id").dropna().distinct())
    counts = Counter()
    for _, grp in baskets.groupby("order_id"):
        for a, b in combinations(sorted(set(grp["product_id"])), 2):
            counts[(a, b)] += 1
    want = {k: v for k, v in counts.items() if v >= 2}
    got = {(r["product_a"], r["product_b"]): r["orders"]
           for r in analytics.product_pair_cooccurrence(items).collect()}
    assert got == want


def test_rank_within_groups(spark):
    rows = [(None if i % 7 == 0 else f"S{i % 3}", f"id{i:03d}", float(i % 5)) for i in range(60)]
    df = spark.createDataFrame(rows, "g string, id string, v double").repartition(5)
    got = {r["id"]: r["rank"] for r in
           rank_within(df, ["g"], [F.desc("v"), F.asc("id")]).collect()}
    frame = pd.DataFrame(rows, columns=["g", "id", "v"]).fillna({"g": "<null>"})
    frame = frame.sort_values(["g", "v", "id"], ascending=[True, False, True])
    frame["rank"] = frame.groupby("g").cumcount() + 1
    assert got == dict(zip(frame["id"], frame["rank"]))


def test_top_k_within_groups(spark):
    rows = [(f"c{i % 2}", f"p{i:03d}", float((i * 37) % 11)) for i in range(80)]
    df = spark.createDataFrame(rows, "c string, p string, v double")
    got = sorted((r["c"], r["rank"], r["p"]) for r in
                 top_k_within(df, ["c"], [F.desc("v"), F.asc("p")], 5, salt_col="p").collect())
    frame = pd.DataFrame(rows, columns=["c", "p", "v"]).sort_values(
        ["c", "v", "p"], ascending=[True, False, True])
    frame["rank"] = frame.groupby("c").cumcount() + 1
    want = sorted((c, r, p) for c, p, r in frame[frame["rank"] <= 5][["c", "p", "rank"]].values)
    assert got == want


def test_seller_rank_by_state_is_complete(spark, odd_dir):
    perf = Warehouse.from_folder(spark, odd_dir).seller_performance
    ranked = pdf(analytics.seller_rank_by_state(perf))
    assert len(ranked) == perf.count()
    for _, grp in ranked.groupby(ranked["seller_state"].fillna("<null>")):
        assert sorted(grp["state_rank"]) == list(range(1, len(grp) + 1))


def test_review_terms_match_python(spark, odd_dir):
    reviews = read_raw(spark, odd_dir, "raw_order_reviews")
    rows = pdf(reviews.dropna(subset=["review_id", "order_id", "review_score",
                                      "review_comment_message"]).distinct())
    occ, rev = Counter(), Counter()
    for _, r in rows.iterrows():
        group = "low" if r["review_score"] in (1, 2) else "high" if r["review_score"] in (4, 5) else None
        if group is None:
            continue
        terms = [t.lower() for t in re.findall(r"[^\W\d_]+", r["review_comment_message"])]
        for t in terms:
            occ[(group, t)] += 1
        for t in set(terms):
            rev[(group, t)] += 1
    got = {(r["score_group"], r["term"]): (r["occurrences"], r["reviews"])
           for r in analytics.review_comment_terms(reviews).collect()}
    assert got == {k: (occ[k], rev[k]) for k in occ}


def test_city_variants_match_python(spark, odd_dir):
    cust = read_raw(spark, odd_dir, "raw_customers")
    sell = read_raw(spark, odd_dir, "raw_sellers")
    places = pd.concat([
        pdf(cust.select(F.col("customer_state").alias("s"), F.col("customer_city").alias("c"))),
        pdf(sell.select(F.col("seller_state").alias("s"), F.col("seller_city").alias("c"))),
    ]).dropna()

    def norm(city):
        plain = "".join(ch for ch in unicodedata.normalize("NFD", city)
                        if not unicodedata.combining(ch))
        return " ".join(plain.lower().split())

    places["state"] = places["s"].str.strip(" ").str.upper()
    places["normal_city"] = places["c"].map(norm)
    agg = places.groupby(["state", "normal_city"]).agg(spellings=("c", "nunique"), rows=("c", "size"))
    want = {k: tuple(v) for k, v in agg[agg["spellings"] >= 2].iterrows()}
    got = {(r["state"], r["normal_city"]): (r["spellings"], r["rows"])
           for r in integrity.city_spelling_variants(cust, sell).collect()}
    assert got == want


def test_duplicate_report_matches_pandas(spark, odd_dir):
    raw = Warehouse.from_folder(spark, odd_dir).raw
    got = {r["table_name"]: tuple(r)[1:] for r in integrity.raw_duplicate_report(raw).collect()}
    orders = pdf(raw["raw_orders"])
    total = len(orders)
    distinct = len(orders.drop_duplicates())
    keyed = orders["order_id"].dropna()
    assert got["raw_orders"] == (total, distinct, total - distinct, len(keyed) - keyed.nunique())


def test_approximate_bounds(spark, odd_dir):
    wh = Warehouse.from_folder(spark, odd_dir)
    items = wh.raw["raw_order_items"]
    counts = pdf(items.where(F.col("product_id").isNotNull()).groupBy("product_id").count())
    n = counts["count"].sum()
    got = {r["product_id"]: r["approx_items"] for r in approx.approx_top_products(items).collect()}
    heavy = set(counts[counts["count"] >= 0.01 * n]["product_id"])
    assert heavy <= set(got)
    assert all(counts.set_index("product_id").loc[p, "count"] >= 0.005 * n for p in got)

    exact = pdf(
        wh.raw["raw_orders"].where(F.col("order_id").isNotNull())
        .join(wh.raw["raw_customers"].select("customer_id", "customer_unique_id"), "customer_id")
        .groupBy(F.trunc(F.to_date("order_purchase_timestamp"), "month").alias("m"))
        .agg(F.count_distinct("customer_unique_id").alias("n"))
    ).set_index("m")["n"]
    est = {r["order_month"]: r["approx_customers"] for r in
           approx.approx_unique_customers_by_month(wh.raw["raw_orders"], wh.raw["raw_customers"]).collect()}
    assert set(est) == set(exact.index)
    for m, e in est.items():
        x = exact[m]
        assert e == x if x < 100 else abs(e - x) <= 0.05 * x

    q = {r["q"]: r["revenue_at"] for r in approx.approx_seller_revenue_quantiles(items).collect()}
    revs = sorted(pdf(items.where(F.col("order_id").isNotNull()).groupBy("seller_id")
                      .agg(F.sum("price").alias("r")))["r"].dropna())
    assert abs(q[1.0] - revs[-1]) <= 1e-6 * revs[-1]
    for qq, v in q.items():
        ranks = [i + 1 for i, r in enumerate(revs) if abs(r - v) <= 1e-6 * max(1, abs(r))]
        assert any(abs(rk - qq * len(revs)) <= max(1, 0.01 * len(revs)) + 1 for rk in ranks)


def test_delivery_promise_accuracy_matches_pandas(spark, odd_dir):
    wh = Warehouse.from_folder(spark, odd_dir)
    e = pdf(wh.enriched)
    e = e[(e["order_status"] == "delivered") & e["actual_delivery_days"].notna()
          & e["estimated_delivery_days"].notna() & e["is_on_time"].notna()].copy()
    e["state"] = e["customer_state"].str.strip(" ").str.upper()
    e["m"] = e["order_purchase_at"].dt.to_period("M").dt.to_timestamp().dt.date
    e = e.drop_duplicates(["state", "m", "order_id", "estimated_delivery_days",
                           "actual_delivery_days", "is_on_time"])
    got = {(r["state"], r["order_month"]): (r["delivered_orders"], r["late_pct"])
           for r in analytics.delivery_promise_accuracy(wh.enriched).collect()}
    want = {}
    for (s, m), g in e.groupby(["state", "m"], dropna=False):
        late = (~g["is_on_time"].astype(bool)).sum()
        want[(None if pd.isna(s) else s, m)] = (g["order_id"].nunique(),
                                                round(100 * late / len(g) + 1e-9, 2))
    assert got == want


def test_seller_handover_time_counts(spark, odd_dir):
    items = read_raw(spark, odd_dir, "raw_order_items")
    orders = read_raw(spark, odd_dir, "raw_orders")
    o = pdf(orders.dropna(subset=["order_id", "order_approved_at",
                                  "order_delivered_carrier_date"]).distinct())
    o["lag"] = (o["order_delivered_carrier_date"] - o["order_approved_at"]).dt.total_seconds() / 3600
    pairs = pdf(items.select("seller_id", "order_id").dropna(subset=["order_id"]).distinct())
    j = pairs.merge(o[["order_id", "lag"]], on="order_id").drop_duplicates(["seller_id", "order_id"])
    want = {s: (len(g), int((g["lag"] > 48).sum())) for s, g in j.groupby("seller_id")}
    got = {r["seller_id"]: (r["orders"], round(r["over_target_pct"] * r["orders"] / 100))
           for r in analytics.seller_handover_time(items, orders).collect()}
    assert got == want


def test_previous_within_matches_window(spark):
    from ordermart.operators.ranking import previous_within

    rows = [(f"g{i % 3}" if i % 11 else None, i * 7 % 50, f"id{i:03d}") for i in range(90)]
    df = spark.createDataFrame(rows, "g string, t int, id string").repartition(6)
    got = {r["id"]: r["previous"] for r in previous_within(df, ["g"], ["t", "id"], "t").collect()}
    frame = pd.DataFrame(rows, columns=["g", "t", "id"]).fillna({"g": "<null>"})
    frame = frame.sort_values(["g", "t", "id"])
    frame["prev"] = frame.groupby("g")["t"].shift(1)
    want = {i: (None if pd.isna(p) else int(p)) for i, p in zip(frame["id"], frame["prev"])}
    assert got == want


def test_repeat_purchase_interval_matches_pandas(spark, odd_dir):
    orders = read_raw(spark, odd_dir, "raw_orders")
    customers = read_raw(spark, odd_dir, "raw_customers")
    p = analytics.purchases(orders, customers).toPandas().sort_values(
        ["customer_unique_id", "order_purchase_timestamp", "order_id"])
    p["d"] = p["order_purchase_timestamp"].dt.normalize()
    p["gap"] = p.groupby("customer_unique_id")["d"].diff().dt.days
    g = p.dropna(subset=["gap"])
    want = {int(k): (len(v), v["customer_unique_id"].nunique()) for k, v in g.groupby("gap")}
    got = {r["interval_days"]: (r["gaps"], r["customers"]) for r in
           analytics.repeat_purchase_interval(orders, customers).collect()}
    assert got == want
