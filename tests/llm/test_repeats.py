"""Removed byte strings against a plain search of all windows."""

import hashlib
import random

import numpy as np
import pytest

from ordermart.llm import passages, repeats, text


def _brute(docs, window):
    """Removed places of each document, from the first place of every window."""
    first, out = {}, {}
    for i, value in sorted(docs, key=lambda d: d[0]):
        data = (value or "").encode()
        gone = set()
        for at in range(len(data) - window + 1):
            if first.setdefault(data[at:at + window], (i, at)) != (i, at):
                gone.update(range(at, at + window))
        out[i] = data, gone
    return out


def _made(rng, n=60):
    letters = "ab é"
    shared = ["".join(rng.choices(letters, k=rng.randrange(20, 300))) for _ in range(8)]
    docs = ["".join(rng.choice([rng.choice(shared), "".join(rng.choices(letters, k=rng.randrange(60)))]) for _ in range(rng.randrange(9))) for _ in range(n)]
    return [None, "", "a" * 900, "ab" * 700, "x" + "ab" * 300, "a" * 400 + "b" + "a" * 400, *docs, *docs[:5]]


@pytest.mark.parametrize("window,seed", [(12, 1), (30, 2), (100, 3)])
def test_removed_bytes_match_brute_force(spark, monkeypatch, window, seed):
    monkeypatch.setattr(passages, "SHARD_SYMBOLS", 2000)
    monkeypatch.setattr(text, "SLICE_BYTES", 4000)
    monkeypatch.setattr(text, "PACK_BYTES", 9000)
    rng = random.Random(seed)
    texts = _made(rng)
    docs = list(zip(rng.sample(range(-50, 500), len(texts)), texts))
    frame = spark.createDataFrame([(*d, "s") for d in docs], "doc_id long, text string, spans string").repartition(3)
    got = {r.doc_id: r for r in repeats.remove_repeats(frame, window).collect()}
    expected = _brute(docs, window)
    assert set(got) == set(expected)
    for i, (data, gone) in expected.items():
        r = got[i]
        assert (r.n_bytes, r.n_removed) == (len(data), len(gone)), (i, data)
        assert r.n_spans == sum(at - 1 not in gone for at in gone)
        assert r.kept_sha256 == hashlib.sha256(bytes(b for at, b in enumerate(data) if at not in gone)).hexdigest()


def test_groups_hold_all_occurrences():
    value = b"-abcdefgh1abcdefgh2xabcdefgh1y"
    data = np.frombuffer(value, np.uint8)
    pieces = passages.Pieces(data, text.byte_codes(data), np.array([0, len(data)]), np.arange(len(data)))
    places, _, groups = repeats.maximal_repeats(pieces, 5)
    found = {value[places[a]:places[a] + size]: sorted(places[a:b + 1].tolist()) for size, a, b in groups}
    assert found == {b"abcdefgh1": [1, 20], b"abcdefgh": [1, 10, 20]}


def test_repeated_rows_and_ids(spark):
    long, other = "one two three " * 20, "some quite different words, long enough to be found " * 4
    rows = [(1, other), (1, other), (2, long + "x"), (2, other), (None, None), (None, "z" + other)]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted((str(r.doc_id), r.n_bytes, r.n_removed) for r in repeats.remove_repeats(frame).collect())
    assert [g[:2] for g in got] == sorted((str(i), len(t or "")) for i, t in rows)
    assert repeats.remove_repeats(frame.limit(0)).collect() == []
