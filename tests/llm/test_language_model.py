"""Exact counts, distributions that sum to one, and better scores on held-out text."""

import math
import os
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from ordermart.llm import language_model


def _held_out():
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 1


def _tokens(value):
    return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), value or "")) + [None]


@pytest.mark.parametrize("table,shard", [(1_000_000, 2_000_000), (500, 3000)])
def test_base_is_exact_and_the_model_beats_it(spark, data_root, monkeypatch, table, shard):
    monkeypatch.setattr(language_model, "TABLE_WORDS", table)
    monkeypatch.setattr(language_model, "SHARD_TOKENS", shard)
    docs = spark.read.parquet(os.path.join(data_root, "sf0.01", "documents.parquet")).select("doc_id", "text")
    odd = spark.createDataFrame([(-1, None), (-2, ""), (-3, "The the"), (-3, "The the")], docs.schema)
    docs = docs.unionByName(odd)
    held = {r.doc_id: zlib.crc32(str(r.doc_id).encode()) % 5 == 1 for r in docs.collect()}
    texts = [(r.doc_id, _tokens(r.text)) for r in docs.collect()]
    count = Counter(t for i, own in texts if not held[i] for t in own)
    total, types = sum(count.values()), len(count)
    expected = Counter()
    for i, own in texts:
        base = sum(math.log10((count[t] + 0.5) / (total + 0.5 * (types + 1))) for t in own)
        expected[i, held[i], len(own), sum(count[t] > 0 for t in own), total, round(base, 4)] += 1
    got = language_model.score_texts(docs, _held_out()).collect()
    assert Counter((*tuple(r)[:5], round(r.base_score, 4)) for r in got) == expected
    gain = [r.score - r.base_score for r in got if r.held_out and r.n_tokens > 50]
    assert sum(g > 0 for g in gain) > 0.9 * len(gain)
    assert all(math.isfinite(r.score) and r.score < 0 for r in got)


@pytest.mark.parametrize("shard", [10**6, 40])
def test_distributions_sum_to_one(monkeypatch, shard):
    monkeypatch.setattr(language_model, "SHARD_TOKENS", shard)
    rng = np.random.default_rng(1)
    size, rare = 30, 12  # twelve words outside the table, one of them never seen
    counts = np.sort(rng.integers(1, 90, size))[::-1]
    chances = rng.random(size)
    chances *= 0.8 / chances.sum()
    words = language_model.Words(np.arange(size), np.arange(size), counts, np.append(chances, 0.2 / rare), 0, 0)
    first = np.repeat(np.arange(size), counts)
    second = np.minimum(rng.geometric(0.15, len(first)), size + rare - 2)
    every = np.array([(a, b) for a in range(size) for b in range(size + rare)])
    scores = language_model.score_shard(
        np.append(first, every[:, 0]), np.append(second, every[:, 1]), np.arange(len(first) + len(every)) < len(first), words
    )[len(first):]
    assert np.allclose((10**scores).reshape(size, -1).sum(axis=1), 1)


def _plain_scores(texts, held):
    """A Katz model of word pairs over all texts at once, with plain dictionaries."""

    def kept(counts):
        of, top = Counter(counts), language_model.DISCOUNTED + 1
        tail = top * of[top] / of[1]
        share = {r: ((r + 1) * of[r + 1] / (r * of[r]) - tail) / (1 - tail) for r in range(1, top)}
        return lambda n: n * (share[n] if 0 < share[n] < 1 else 1 - 0.5 / n) if n < top else n

    learned = [own for i, own in texts if not held[i]]
    single = Counter(t for own in learned for t in own)
    pairs = Counter(p for own in learned for p in zip([None, *own], own))
    of_one, of_two, tokens = kept(single.values()), kept(pairs.values()), sum(single.values())
    rest = 1 - sum(map(of_one, single.values())) / tokens
    after = {}
    for (first, second), n in pairs.items():
        after.setdefault(first, {})[second] = n

    def alone(word):
        return of_one(single[word]) / tokens if word in single else rest

    back = {}
    for first, seen in after.items():
        total, mass = sum(seen.values()), sum(map(of_two, seen.values()))
        unit = min(1 / total, total / (total + 1) / mass)
        back[first] = unit, (1 - unit * mass) / (1 - sum(map(alone, seen)))

    def chance(first, second):
        if first not in after:
            return alone(second)
        unit, left = back[first]
        return of_two(after[first][second]) * unit if second in after[first] else alone(second) * left

    return {i: sum(math.log10(chance(*p)) for p in zip([None, *own], own)) for i, own in texts}


@pytest.mark.parametrize("table,shard", [(1_000_000, 2_000_000), (500, 3000)])
def test_scores_are_those_of_one_model_at_any_size(spark, data_root, monkeypatch, table, shard):
    monkeypatch.setattr(language_model, "TABLE_WORDS", table)
    monkeypatch.setattr(language_model, "SHARD_TOKENS", shard)
    docs = spark.read.parquet(os.path.join(data_root, "sf0.001", "documents.parquet")).select("doc_id", "text")
    texts = [(r.doc_id, _tokens(r.text)) for r in docs.collect()]
    expected = _plain_scores(texts, {i: zlib.crc32(str(i).encode()) % 5 == 1 for i, _ in texts})
    got = {r.doc_id: r.score for r in language_model.score_texts(docs, _held_out()).collect()}
    assert got == pytest.approx(expected, rel=1e-6)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert language_model.score_texts(docs, _held_out()).collect() == []
