"""Changed keys, misspelt names and lasting moves in revenue, against plain computations."""

import datetime as dt
import itertools

import numpy as np
import pytest

from ordermart.operators.changes import changed_keys, changed_days
from ordermart.operators.spelling import city_names, misspelt_names
from ordermart.operators.timelines import level_breaks, seller_revenue_breaks
from tests.helpers import rows_of

DAY = dt.datetime(2024, 5, 1)


def drop(spark, rows):
    return spark.createDataFrame(
        [(k, n, None if d is None else DAY + dt.timedelta(days=d), v) for k, n, d, v in rows],
        "k string, n int, at timestamp_ntz, v double",
    )


OLD = [("a", 1, 0, 1.0), ("a", 1, 0, 1.0), ("b", 1, 0, None), ("c", 1, 1, 2.0), ("d", 1, 2, 3.0), (None, 1, 3, 1.0),
       ("e", None, None, 5.0), ("f", 1, 4, 1.0), ("g", 1, 9, 1.0)]
# a: repeats only; b: a value for a NULL; c: moved to another day; d: gone; f: one more row on a
# changed day; h: new; g and the key without a name: as before.
NEW = [("a", 1, 0, 1.0), ("b", 1, 0, 0.0), ("c", 1, 5, 2.0), (None, 1, 3, 1.0), ("e", None, None, 6.0),
       ("f", 1, 4, 1.0), ("f", 1, 5, 1.0), ("g", 1, 9, 1.0), ("h", 1, 5, 1.0)]
CHANGES = {("b", "1"): "changed", ("c", "1"): "changed", ("d", "1"): "removed", ("e", None): "changed",
           ("f", "1"): "changed", ("h", "1"): "inserted"}


def found(old, new):
    return {r[:2]: r[2] for r in rows_of(changed_keys(old, new, ("k", "n"), "at"))}


def test_changed_keys_in_both_directions(spark):
    old, new = drop(spark, OLD), drop(spark, NEW)
    assert found(old, new) == CHANGES
    back = {"inserted": "removed", "removed": "inserted", "changed": "changed"}
    assert found(new, old) == {k: back[v] for k, v in CHANGES.items()}


def test_equal_and_empty_drops(spark):
    old, none = drop(spark, OLD), drop(spark, [])
    assert changed_days(old, old, "at") == [] and found(old, old) == {} and found(none, none) == {}
    assert set(found(none, old).values()) == {"inserted"} and len(found(none, old)) == 8


def test_days_without_a_change_are_left_out(spark):
    first = (DAY.date() - dt.date(1970, 1, 1)).days
    days = changed_days(drop(spark, OLD), drop(spark, NEW), "at")
    assert {d - first for d in days if d > 0} == {0, 1, 2, 5} and len(days) == 5


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def test_misspelt_names_equal_a_comparison_of_all_pairs(spark):
    rng = np.random.default_rng(3)
    names = {("SP", "".join(rng.choice(list("ab "), rng.integers(0, 7)))): int(rng.choice([1, 2, 9, 25, 90])) for _ in range(150)}
    long = "vila nova de são ção " * 60
    names |= {("SP", long): 40, ("SP", "x" + long[:-1]): 3, ("SP", long[:700] + long[702:]): 4, ("RJ", long[1:]): 1}
    got = {r[:2]: r[2:] for r in rows_of(misspelt_names(spark.createDataFrame([(*k, n) for k, n in names.items()], "state string, name string, rows long")))}
    want = {}
    for (state, name), n in names.items():
        near = [(distance(name, o), -m, o.encode(), o) for (s, o), m in names.items()
                if s == state and o != name and m >= 10 * n and abs(len(o) - len(name)) <= 2]
        near = [x for x in near if x[0] <= 2]
        if near:
            want[state, name] = (min(near)[3], min(near)[0], n)
    assert got == want and len(want) > 20 and ("SP", "x" + long[:-1]) in want


def test_names_are_counted_in_their_normal_form(spark):
    places = spark.createDataFrame([("sp ", " São  Luís"), ("SP", "SAO LUIS"), (None, "x"), ("SP", None)], "state string, city string")
    assert rows_of(city_names(places)) == [("SP", "sao luis", 2)]


def best_cuts(x, shortest):
    """Tries all ways of cutting the series."""
    n, v = len(x), (np.diff(x) ** 2).mean() / 2
    options = []
    for k in range(n // shortest):
        for cuts in itertools.combinations(range(shortest, n - shortest + 1), k):
            edges = [0, *cuts, n]
            if all(b - a >= shortest for a, b in zip(edges, edges[1:])):
                cost = sum(((x[a:b] - x[a:b].mean()) ** 2).sum() for a, b in zip(edges, edges[1:]))
                options.append((round(cost + 3 * np.log(n) * v * k, 6), k, cuts))
    return list(min(options)[2])


@pytest.mark.parametrize("seed", range(12))
def test_breaks_equal_the_best_of_all_cuts(seed):
    rng = np.random.default_rng(seed)
    x = np.repeat(rng.integers(0, 12, 5), 4)[: rng.integers(8, 21)]
    x = (x + rng.integers(0, 4, len(x))).astype(float)
    assert level_breaks(x, 4) == (best_cuts(x, 4) if len(set(x)) > 1 else [])
    assert level_breaks(x * 37, 4) == level_breaks(x, 4)


def test_flat_and_short_series_have_no_breaks():
    assert level_breaks(np.full(60, 5.0)) == [] and level_breaks(np.array([0.0] * 7 + [9.0] * 8)) == []
    assert level_breaks(np.array([0.0] * 20 + [9.0] * 20)) == [20]


def test_planted_break_of_a_seller(spark):
    start = dt.datetime(2023, 1, 4)
    orders = [(f"o{w}", start + dt.timedelta(weeks=w)) for w in range(30)]
    items = [(f"o{w}", s, p * (1 if w < 12 else 3)) for w in range(30) for s, p in (("moved", 10.1), (None, 5.0))]
    items += [(f"o{w}", "steady", 7.0) for w in range(30)] + [("unknown", "moved", 99.0), ("o3", "moved", None)]
    got = rows_of(seller_revenue_breaks(
        spark.createDataFrame(items, "order_id string, seller_id string, price double"),
        spark.createDataFrame(orders, "order_id string, order_purchase_timestamp timestamp_ntz"),
    ))
    monday = dt.date(2023, 1, 2) + dt.timedelta(weeks=12)
    assert sorted(got, key=str) == sorted([("moved", monday, 10.1, 30.3), (None, monday, 5.0, 15.0)], key=str)
