"""What was known or under way at a moment: ratings at the time of sale, parcels on the road
together, returning customers, forecasts from past weeks, and weeks in which revenue moved.

Running totals along a group's time are worked out in two steps, within each day and over the
days' sums. A group that holds a large share of all rows is thus spread over its days, and no
row is compared with all earlier ones.
"""

from __future__ import annotations

import datetime as dt
import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordermart.functions import exact_sum, month_start, round_half_up
from ordermart.operators.analytics import distinct_items, distinct_orders

cloudpickle.register_pickle_by_value(sys.modules[__name__])

CUBE = ("state", "category", "order_month")


def running_totals(events: DataFrame, group: str, time: str, then: str, values: list[str]) -> DataFrame:
    """The events with a column ``<value>_so_far`` for each value: its sum over the group's
    events up to and including this one, in the order of ``time`` and then ``then``."""
    events = events.withColumn("_day", F.to_date(time))
    days = events.groupBy(group, "_day").agg(*[F.sum(v).alias(f"_{v}") for v in values])
    before = Window.partitionBy(group).orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    days = days.select(group, "_day", *[F.coalesce(F.sum(f"_{v}").over(before), F.lit(0)).alias(f"_{v}") for v in values])
    within = Window.partitionBy(group, "_day").orderBy(time, then).rowsBetween(Window.unboundedPreceding, 0)
    summed = events.withColumns({f"{v}_so_far": F.sum(v).over(within) for v in values})
    return summed.join(days, [group, "_day"]).withColumns(
        {f"{v}_so_far": F.col(f"{v}_so_far") + F.col(f"_{v}") for v in values}
    ).drop("_day", *[f"_{v}" for v in values])


def sale_time_seller_rating(raw_items: DataFrame, raw_orders: DataFrame, raw_reviews: DataFrame) -> DataFrame:
    """Each seller's sale in an order, with the number and mean score of the reviews that the
    seller had by then. A review counts from its answer on, strictly before the sale."""
    pairs = raw_items.where("order_id IS NOT NULL").select("order_id", "seller_id").distinct()
    sold = raw_orders.groupBy("order_id").agg(F.min("order_purchase_timestamp").alias("at"))
    reviews = raw_reviews.distinct().where("review_score IS NOT NULL").select(
        "order_id", F.col("review_answer_timestamp").alias("at"), F.col("review_score").cast("bigint").alias("score")
    )
    sales = pairs.join(sold, "order_id").select("*", F.lit(0).alias("score"), F.lit(0).alias("reviews"))
    answers = pairs.join(reviews, "order_id").withColumn("reviews", F.lit(1))
    # At the same moment a sale comes first.
    seen = running_totals(sales.unionByName(answers), "seller_id", "at", "reviews", ["score", "reviews"])
    return seen.where("reviews = 0").select(
        "order_id", "seller_id", F.col("at").alias("sold_at"), F.col("reviews_so_far").cast("bigint").alias("reviews_before"),
        F.try_divide("score_so_far", "reviews_so_far").alias("rating_before"),
    )


def seller_transit_peaks(raw_items: DataFrame, raw_orders: DataFrame) -> DataFrame:
    """Per seller, the parcels handed to the carrier, the most that were on the road at once,
    since when, and how many pairs of them shared a moment."""
    pairs = raw_items.where("order_id IS NOT NULL").select("order_id", "seller_id").distinct()
    start, end = F.col("order_delivered_carrier_date"), F.col("order_delivered_customer_date")
    trips = pairs.join(raw_orders.distinct().where(start < end), "order_id")
    edge = F.explode(F.array(F.struct(start.alias("at"), F.lit(1).alias("change")), F.struct(end.alias("at"), F.lit(-1).alias("change"))))
    # A trip that ends when another starts ends first. Each start meets all trips under way.
    road = running_totals(trips.select("seller_id", edge.alias("edge")).select("seller_id", "edge.*"), "seller_id", "at", "change", ["change"])
    return road.where("change = 1").groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("trips"), F.max("change_so_far").cast("bigint").alias("peak"),
        F.max_by("at", F.struct("change_so_far", -F.unix_micros(F.col("at").cast("timestamp")))).alias("peak_at"),
        F.sum(F.col("change_so_far") - 1).cast("bigint").alias("overlapping_pairs"),
    )


def second_purchase_curve(raw_orders: DataFrame, raw_customers: DataFrame) -> DataFrame:
    """The share of customers who have bought again within so many days, by the product-limit
    estimate: those who haven't returned yet count for as long as they have been observed."""
    people = raw_customers.distinct().select("customer_id", "customer_unique_id")
    day = F.to_date("order_purchase_timestamp")
    bought = raw_orders.distinct().join(people, "customer_id").groupBy("customer_unique_id", day.alias("day")).agg(F.count(F.lit(1)).alias("n"))
    of_person = Window.partitionBy("customer_unique_id").orderBy("day")
    first = bought.select("*", F.lead("day").over(of_person).alias("next"), F.row_number().over(of_person).alias("place")).where("place = 1")
    back = F.when(F.col("n") > 1, F.col("day")).otherwise(F.col("next"))
    last = raw_orders.select(F.max(day).alias("last"))
    observed = first.join(F.broadcast(last)).select(  # one row
        F.datediff(F.coalesce(back, "last"), "day").alias("days"), back.isNotNull().alias("returned")
    ).groupBy("days").agg(F.count(F.lit(1)).alias("n"), F.count_if("returned").alias("returned"))
    # From here on there is one row for each number of days.
    risk = observed.withColumn("at_risk", F.sum("n").over(Window.orderBy(F.desc("days")))).where("returned > 0")
    stay = F.product(1 - F.col("returned") / F.col("at_risk")).over(Window.orderBy("days"))
    return risk.select("days", "at_risk", "returned", (1 - stay).alias("returned_share")).orderBy("days")


def categorised_items(raw_items: DataFrame, raw_orders: DataFrame, raw_products: DataFrame, raw_categories: DataFrame) -> DataFrame:
    """Distinct items with their order's customer and purchase time, and their category under
    its English name, else its own."""
    names = raw_categories.select("product_category_name", F.col("product_category_name_english").alias("_english"))
    products = raw_products.select("product_id", "product_category_name").join(names, "product_category_name", "left")
    orders = raw_orders.where("order_id IS NOT NULL").distinct().select("order_id", "customer_id", "order_purchase_timestamp")
    return raw_items.where("order_id IS NOT NULL").distinct().join(orders, "order_id").join(products, "product_id", "left").select(
        "order_id", "customer_id", "order_purchase_timestamp", "price", F.coalesce("_english", "product_category_name").alias("category")
    )


def revenue_cube(items: DataFrame, raw_customers: DataFrame) -> DataFrame:
    """Items, revenue and approximate buyers for every combination and subtotal of customer
    state, category and month.

    Facts are summed up once, to the finest groups, with a sketch of their buyers. All
    subtotals are merged from these. Buyers are within 10 % of the exact number.
    """
    people = raw_customers.distinct().select("customer_id", "customer_unique_id", F.upper("customer_state").alias("state"))
    finest = items.join(people, "customer_id", "left").groupBy("state", "category", month_start("order_purchase_timestamp").alias("order_month")).agg(
        F.count(F.lit(1)).alias("items"), exact_sum("price").alias("revenue"), F.hll_sketch_agg("customer_unique_id", 12).alias("buyers")
    )
    names = ["month" if c == "order_month" else c for c in CUBE]
    grouped = F.concat_ws(",", *[F.when(F.col(f"_{c}") == 0, n) for c, n in zip(CUBE, names)])
    return finest.cube(*CUBE).agg(
        *[F.grouping(c).alias(f"_{c}") for c in CUBE], F.sum("items").alias("items"), F.sum("revenue").alias("revenue"),
        F.hll_sketch_estimate(F.hll_union_agg("buyers")).alias("buyers"),
    ).select(
        F.coalesce(F.nullif(grouped, F.lit("")), F.lit("all")).alias("grouped_by"), *CUBE, "items",
        round_half_up(F.coalesce("revenue", F.lit(0))).alias("revenue"), "buyers",
    )


def smoothed(series: np.ndarray, level_rate: float, trend_rate: float, ahead: int) -> np.ndarray:
    """The next values of a series by exponential smoothing with a trend that fades out."""
    level, trend, fade = series[:4].mean(), 0.0, 0.9
    for value in series:
        before, level = level, level_rate * value + (1 - level_rate) * (level + fade * trend)
        trend = trend_rate * (level - before) + (1 - trend_rate) * fade * trend
    return np.maximum(0, level + trend * np.cumsum(fade ** np.arange(1, ahead + 1)))


def yearly_shape(weeks: np.ndarray, total: np.ndarray) -> np.ndarray:
    """How far each week of the year lies above or below its surroundings in the sum of all
    categories, halfway to 1 for want of many years."""
    shape = np.ones(54)
    if len(total) >= 78:
        around = np.convolve(np.pad(total, 26, "edge"), np.ones(53) / 53, "valid")
        ratio = total / np.maximum(around, 1e-9)
        near = np.convolve(np.pad(ratio, 1, "edge"), np.ones(3) / 3, "valid")
        for week in range(1, 54):
            if (weeks == week).any():
                shape[week] = 0.5 + 0.5 * near[weeks == week].mean()
    return shape


def category_demand_forecast(items: DataFrame, as_of: dt.date = dt.date(2024, 9, 30), ahead: int = 13) -> DataFrame:
    """Items of each category that are likely to be sold in each of the weeks from ``as_of``, a
    Monday, on. Only orders purchased before it are used.

    Each category's weeks are smoothed after taking out the shape of the year, which all
    categories share. The rates are those that forecast the category's own last weeks best.
    """
    week = F.date_trunc("week", "order_purchase_timestamp").cast("date")
    past = items.where(F.col("category").isNotNull() & (F.col("order_purchase_timestamp") < F.lit(as_of).cast("timestamp_ntz")))
    weekly = past.groupBy("category", week.alias("week")).agg(F.count(F.lit(1)).alias("items"))
    # One row for each week: as many as the shop has been open.
    total = {r.week: r.n for r in weekly.groupBy("week").agg(F.sum("items").alias("n")).collect()}
    first = min(total, default=as_of)
    mondays = [first + dt.timedelta(weeks=n) for n in range((as_of - first).days // 7 + ahead)]
    year_week = np.array([min(53, m.timetuple().tm_yday // 7 + 1) for m in mondays])
    known = len(mondays) - ahead
    shape = yearly_shape(year_week[:known], np.array([total.get(m, 0) for m in mondays[:known]], float))[year_week]

    def forecast(rows: pd.DataFrame) -> pd.DataFrame:
        series = np.zeros(known)
        series[[(w - first).days // 7 for w in rows["week"]]] = rows["items"]
        even = series / shape[:known]
        cut = max(4, known - ahead)

        def error(rates: tuple[float, float]) -> float:
            return float(((smoothed(even[:cut], *rates, known - cut) - even[cut:]) ** 2).sum()) if known > cut else 0.0

        rates = min(((a, b) for a in (0.03, 0.06, 0.12, 0.25) for b in (0.0, 0.05)), key=error)
        return pd.DataFrame({
            "category": rows["category"].iloc[0], "week_start": mondays[known:], "forecast_items": smoothed(even, *rates, ahead) * shape[known:],
        })

    return weekly.groupBy("category").applyInPandas(forecast, "category string, week_start date, forecast_items double")


def level_breaks(weeks: np.ndarray, shortest: int = 8) -> list[int]:
    """Where to cut a series into runs of at least ``shortest`` weeks so that the squared
    differences from the runs' means, plus a price for each cut, are least.

    The price grows with the series' length and with how much neighbouring weeks differ, so
    ups and downs that don't last aren't worth a cut. Of equally good cuts the fewest are
    taken, then those with the earliest first cut, and so on.
    """
    n = len(weeks)
    if n < 2 * shortest or (weeks == weeks[0]).all():
        return []
    x = weeks - weeks.mean()
    x = x / np.abs(x).max()
    price = 3 * np.log(n) * (np.diff(x) ** 2).mean() / 2
    sums, squares = np.append(0, x.cumsum()), np.append(0, (x * x).cumsum())
    least, cuts = np.full(n + 1, np.inf), [()] * (n + 1)
    least[0] = -price
    for end in range(shortest, n + 1):
        starts = np.arange(end - shortest + 1)
        run = squares[end] - squares[starts] - (sums[end] - sums[starts]) ** 2 / (end - starts)
        total = least[starts] + price + run
        # Sums of floats differ in their last digits where the exact ones are equal.
        equal = np.flatnonzero(total <= total.min() + 1e-11 * squares[-1])
        least[end] = total.min()
        cuts[end] = min((cuts[s] + ((int(s),) if s else ()) for s in equal), key=lambda c: (len(c), c))
    return list(cuts[n])


def seller_revenue_breaks(raw_items: DataFrame, raw_orders: DataFrame) -> DataFrame:
    """Weeks in which a seller's revenue moved to a lasting new level, with the mean weekly
    revenue of the stretches before and after. Weeks without sales count as 0.

    Revenue is summed up by week first, so a seller is as many rows as there are weeks.
    """
    bought = distinct_orders(raw_orders).select("order_id", F.date_trunc("week", "order_purchase_timestamp").cast("date").alias("week"))
    cents = F.coalesce(exact_sum("price") * 100, F.lit(0)).cast("bigint")
    weekly = distinct_items(raw_items).join(bought.where("week IS NOT NULL"), "order_id").groupBy("seller_id", "week").agg(cents.alias("cents"))

    def breaks(rows: pd.DataFrame) -> pd.DataFrame:
        first = rows["week"].min()
        place = np.array([(w - first).days // 7 for w in rows["week"]])
        series = np.zeros(place.max() + 1)
        series[place] = rows["cents"]
        cuts = level_breaks(series)
        edges = [0, *cuts, len(series)]
        levels = [float(series[a:b].sum() / (b - a) / 100) for a, b in zip(edges, edges[1:])]
        return pd.DataFrame({
            "seller_id": [rows["seller_id"].iloc[0]] * len(cuts), "break_week": [first + dt.timedelta(weeks=c) for c in cuts],
            "level_before": levels[:-1], "level_after": levels[1:],
        }, dtype=object)

    return weekly.groupBy("seller_id").applyInPandas(breaks, "seller_id string, break_week date, level_before double, level_after double")
