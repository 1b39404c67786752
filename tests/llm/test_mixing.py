"""The mixed order: shares within one block, each document once."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from ordermart.llm import mixing


@pytest.mark.parametrize("weights", [[1], [5, 3, 2], [1, 1, 1, 97], [0.7, 0.1, 0.1, 0.05, 0.05]])
def test_every_source_stays_within_one_block_of_its_share(weights):
    parts = mixing.shares(weights, 200)
    slots = mixing.one_period(parts)
    assert sorted(s for own in slots for s in own) == list(range(sum(parts)))
    for part, own in zip(parts, slots):
        for time in range(sum(parts) + 1):
            assert abs(sum(s < time for s in own) - part * time / sum(parts)) < 1


@pytest.mark.parametrize("weights", [[0.9, 0.1], [5, 3, 2], [0.0625, 0.9375], [0.25, 0.25, 0.0001, 0.4999]])
def test_shares_that_fit_the_period_hold_exactly_over_many_periods(weights):
    blocks = [int(100_000 * w / sum(weights)) + 50 for w in weights]
    for source, own in enumerate(mixing.schedule(blocks, weights)):
        (_, _, length, slots), part = own[0], weights[source] / sum(weights)
        for k in range(0, int(99_000 * part), 7):
            time = (k // len(slots)) * length + slots[k % len(slots)]
            assert abs(k - part * time) < 1 and abs(k + 1 - part * (time + 1)) < 1


def test_schedule_places_every_block_once():
    rng = random.Random(1)
    for _ in range(60):
        n = rng.randrange(1, 7)
        blocks = [rng.randrange(1, 400) for _ in range(n)]
        stretches = mixing.schedule(blocks, [rng.random() + 0.01 for _ in range(n)], 50)
        used = []
        for own, count in zip(stretches, blocks):
            for (first, time, length, slots), end in zip(own, [s[0] for s in own[1:]] + [count]):
                used += [time + (k // len(slots)) * length + slots[k % len(slots)] for k in range(end - first)]
        assert sorted(used) == list(range(sum(blocks)))


def test_all_rows_are_kept_and_shares_hold(spark):
    rng = random.Random(2)
    rows = [(i, "x" * rng.randrange(200), rng.choice(["a", "a", "a", "b", None]), "old") for i in range(900)]
    rows += rows[:20] + [(1000, None, "b", "old"), (None, "y", "c", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, slot string")
    out = mixing.mix(docs, {"a": 2, "b": 1, None: 1}, block_chars=500).collect()
    assert Counter(r[:3] for r in out) == Counter(r[:3] for r in rows)
    early = Counter()
    for r in out:
        if r.slot < 40:
            early[r.source] += len(r.text or "")
    assert abs(early["a"] / sum(early.values()) - 0.5) < 0.05  # 2 parts of 4, as c has one block only


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, source string")
    assert mixing.mix(docs).where(F.lit(True)).collect() == []
