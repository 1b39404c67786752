"""Vector codes against plain loops over Python integers."""

import hashlib
import math
import os

import numpy as np
import pytest

from ordermart.llm import vector_codes

SCHEMA = "vec_id long, embedding array<float>, label int, code string"


def plain(rows, parts=8, entries=16, rounds=6):
    kept = sorted((i, [math.floor(4096 * x) for x in v], label) for i, v, label in rows
                  if v is not None and all(x is not None and math.isfinite(x) for x in v))
    width = len(kept[0][1]) // parts
    cut = [[v[p * width:(p + 1) * width] for p in range(parts)] for _, v, _ in kept]
    books = [[cut[e][p] for e in range(min(entries, len(kept)))] for p in range(parts)]

    def nearest(p, x):
        return min((sum((a - b) ** 2 for a, b in zip(x, e)), n) for n, e in enumerate(books[p]))

    for _ in range(rounds):
        given = [[[] for _ in books[p]] for p in range(parts)]
        for own in cut:
            for p in range(parts):
                given[p][nearest(p, own[p])[1]].append(own[p])
        books = [[[sum(c) // len(g) for c in zip(*g)] if g else e for e, g in zip(books[p], given[p])] for p in range(parts)]
    found, by_label = {}, {}
    for (i, _, label), own in zip(kept, cut):
        best = [nearest(p, own[p]) for p in range(parts)]
        error = sum(b[0] for b in best)
        found[i] = "".join(f"{b[1]:02x}" for b in best), error, label
        by_label[label] = by_label.get(label, 0) + error
    digest = hashlib.sha256(",".join(str(c) for b in books for e in b for c in e).encode()).hexdigest()
    return {i: (code, error, by_label[label], digest) for i, (code, error, label) in found.items()}


def codes(df):
    return {r[0]: tuple(r)[1:] for r in vector_codes.compress(df).collect()}


def test_sample_equals_plain_loops(spark, data_root):
    df = spark.read.parquet(os.path.join(data_root, "sf0.001", "embeddings.parquet"))
    assert codes(df.repartition(5)) == plain([tuple(r) for r in df.select("vec_id", "embedding", "label").collect()])


def test_ties_copies_and_odd_rows(spark):
    rng = np.random.default_rng(3)
    grid = (rng.integers(-2, 3, (300, 16)) / 4096).tolist()  # many equal parts and equal distances
    rows = [(i, v, int(i % 3) or None) for i, v in enumerate(grid)]
    rows += [(900, None, 1), (901, [None] * 16, 1), (902, [float("nan")] * 16, 2), (903, [float("inf")] + [0.0] * 15, 2)]
    df = spark.createDataFrame([(*r, "x") for r in rows], SCHEMA)
    assert codes(df) == plain(rows)
    assert codes(df.where("vec_id < 5")) == plain(rows[:5])
    assert codes(df.where("vec_id >= 900")) == {}
    other = spark.createDataFrame([(-1, [0.5] * 8, 1, "x"), (7, [0.5] * 16, 1, "x"), (8, [], 1, "x")], SCHEMA)
    assert set(codes(other)) == {-1}
    with pytest.raises(Exception, match="compressed exactly"):
        codes(spark.createDataFrame([(1, [1e9] * 8, 1, "x")], SCHEMA))


@pytest.mark.parametrize("spread", [3, 4096, 1 << 26])
def test_tree_finds_the_first_nearest_entry(spread):
    rng = np.random.default_rng(spread)
    entries, parts = rng.integers(-spread, spread, (200, 4)), rng.integers(-spread, spread, (500, 4))
    number, best = vector_codes.AccessTree(entries).nearest(parts)
    all_pairs = ((parts[:, None] - entries) ** 2).sum(axis=2)
    assert (number == all_pairs.argmin(axis=1)).all() and (best == all_pairs.min(axis=1)).all()
