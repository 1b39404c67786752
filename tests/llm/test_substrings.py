"""Removed words against a plain search of all windows, and the index against counting."""

import hashlib
import random
import re

import numpy as np
import pyarrow as pa
import pytest

from ordermart.llm import passages, substrings, text


def _brute(docs, window):
    first, out = {}, {}
    for i, value in sorted(docs, key=lambda d: d[0]):
        words, gone = re.findall(r"[^\x20\x09-\x0D]+", value or ""), set()
        for at in range(len(words) - window + 1):
            if first.setdefault(tuple(words[at:at + window]), (i, at)) != (i, at):
                gone.update(range(at, at + window))
        kept = " ".join(w for at, w in enumerate(words) if at not in gone)
        out[i] = len(words), len(gone), hashlib.sha256(kept.encode()).hexdigest(), kept
    return out


@pytest.mark.parametrize("window,seed", [(3, 1), (20, 2)])
def test_removed_words_match_brute_force(spark, monkeypatch, window, seed):
    monkeypatch.setattr(passages, "SHARD_SYMBOLS", 2000)
    monkeypatch.setattr(text, "SLICE_BYTES", 5000)
    monkeypatch.setattr(text, "PACK_BYTES", 9000)
    rng = random.Random(seed)
    words = ["ab", "é", "c", "A", "ab,", "dd\x1ce"]
    shared = [" ".join(rng.choices(words, k=rng.randrange(5, 70))) for _ in range(9)]
    texts = [rng.choice(" \n\t").join(rng.choice([rng.choice(shared), " ".join(rng.choices(words, k=rng.randrange(20)))]) for _ in range(rng.randrange(8))) for _ in range(60)]
    texts += [None, "", " \n", "a " * 500, "a b " * 300, "x " + "a b " * 99, *texts[:5]]
    docs = list(zip(rng.sample(range(-50, 500), len(texts)), texts))
    frame = spark.createDataFrame([(*d, "k") for d in docs], "doc_id long, text string, kept string").repartition(3)
    got = substrings.remove_substrings(frame, window).collect()
    assert {r.doc_id: tuple(r)[1:] for r in got} == _brute(docs, window)
    assert len(got) == len(docs)


def test_index_counts_every_run():
    rng = np.random.default_rng(1)
    stream = rng.integers(0, 6, 400)
    stream[-1] = 0
    index = substrings.FMIndex(stream)
    for length in (1, 2, 3, 5):
        runs = [tuple(stream[i:i + length].tolist()) for i in range(len(stream) - length + 1)]
        starts = np.array([i for i, r in enumerate(runs) if 0 not in r])
        found, low = index.repeated(stream, starts, length)
        assert found.tolist() == [i for i in starts.tolist() if runs.count(runs[i]) > 1]
        assert len(set(zip(low.tolist(), (runs[i] for i in found)))) == len(set(low.tolist()))


def test_empty_table(spark):
    assert substrings.remove_substrings(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_sent_pieces_are_not_held_twice():
    batch = pa.record_batch({"doc_id": [1], "text": ["a b c " * 20], "tag": pa.array([0], pa.int32())})
    found = [passages.find(batch, passages.split_words, 20, 5)]
    assert passages.send(found, 1).num_rows == 1 and not found
