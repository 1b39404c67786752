"""Nearest neighbours against all inner products."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from ordermart.llm import neighbours

EVERY_20TH = "vec_id % 20 = 0"


def _recall(rows, ids, x, k=20):
    place, found = {i: n for n, i in enumerate(ids)}, {}
    for r in rows:
        assert r.score == pytest.approx(x[place[r.query_id]] @ x[place[r.vec_id]], abs=1e-12)
        found.setdefault(r.query_id, []).append((r.rank, -r.score, r.vec_id))
    hits = total = 0
    for i in (i for i in ids if i % 20 == 0):
        got = sorted(found[i])
        assert [g[0] for g in got] == list(range(1, len(got) + 1)) and got == sorted(got, key=lambda g: g[1:])
        scores = x @ x[place[i]]
        scores[place[i]] = -np.inf
        best = sorted(range(len(ids)), key=lambda n: (-scores[n], ids[n]))[:k]
        hits += len({ids[n] for n in best} & {g[2] for g in got})
        total += min(k, len(ids) - 1)
    return hits / total


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_recall_on_the_sample(spark, data_root, scale):
    vectors = spark.read.parquet(os.path.join(data_root, scale, "embeddings.parquet"))
    data = vectors.collect()
    x = np.array([r.embedding for r in data], float)
    assert _recall(neighbours.nearest(vectors, F.expr(EVERY_20TH)).collect(), [r.vec_id for r in data], x) >= 0.9


def test_unequal_lengths_copies_and_blocks(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "BLOCK_ROWS", 40)
    rng = np.random.default_rng(1)
    x = rng.normal(size=(600, 16)) * rng.uniform(0.7, 1.5, (600, 1))
    x[100:140] = x[3]
    ids = [int(i) for i in rng.permutation(2000)[:600]]
    rows = [(i, v.tolist(), "t") for i, v in zip(ids, x)]
    odd = [(2001, None), (2020, [0.0] * 16), (2040, [float("nan")] * 16), (2003, [None] * 16), (2004, []),
           (2060, [1.0]), (None, [1.0] * 16), (2005, [float("inf")] * 16)]
    vectors = spark.createDataFrame(rows + [(i, v, "t") for i, v in odd], "vec_id long, embedding array<double>, id string")
    assert _recall(neighbours.nearest(vectors, F.expr(EVERY_20TH)).collect(), ids, x) >= 0.9


def test_few_and_no_rows(spark):
    vectors = spark.createDataFrame([(0, [1.0, 0.0]), (1, [1.0, 0.1])], "vec_id long, embedding array<double>")
    assert [tuple(r) for r in neighbours.nearest(vectors, F.expr(EVERY_20TH)).collect()] == [(0, 1, 1, 1.0)]
    assert neighbours.nearest(vectors.limit(0), F.expr(EVERY_20TH)).collect() == []
