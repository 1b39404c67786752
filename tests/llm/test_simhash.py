"""Fingerprints, codes and groups against plain Python."""

import random
import re

import numpy as np
import pyarrow as pa
import xxhash

from ordermart.llm import simhash


def _fingerprint(value):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), value or ""))
    shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def _texts(rng):
    vocabulary = [f"w{i}" for i in range(400)] + ["É", "Über", "x"]
    base = [" ".join(rng.choices(vocabulary, k=rng.randrange(1, 300))) for _ in range(60)]
    near = [t.replace(" ", "\n", 1) + " end" for t in base[:30]] + base[:10]
    return [None, "", " \t\n", "One", "A b C", *base, *near]


def test_fingerprints_match_plain_hashing():
    texts = _texts(random.Random(1))
    got = simhash.fingerprints(pa.RecordBatch.from_pydict({"text": pa.array(texts)}))
    assert got.tolist() == [_fingerprint(t) for t in texts]


def test_words_two_bits_apart_share_a_codeword():
    rng = random.Random(2)
    words = [rng.randrange(1 << 23) for _ in range(3000)]
    near = [w ^ (1 << rng.randrange(23)) ^ (1 << rng.randrange(23)) for w in words]
    a, b = (simhash.codewords(np.array(x, np.uint32)).tolist() for x in (words, near))
    assert all(set(x) & set(y) for x, y in zip(a, b))
    assert {len(set(x)) for x in a} == {1, 6}


def test_any_four_differing_bits_share_a_key():
    rng = random.Random(3)
    for _ in range(1500):
        one = rng.getrandbits(64)
        other = one
        for bit in rng.sample(range(64), 4):
            other ^= 1 << bit
        key, row = simhash.keys(np.array([one, other], np.uint64))
        assert set(key[row == 0].tolist()) & set(key[row == 1].tolist())


def test_groups_match_brute_force(spark):
    texts = _texts(random.Random(4))
    ids = random.Random(5).sample(range(1000), len(texts))
    docs = spark.createDataFrame([(i, t, "x") for i, t in zip(ids, texts)], "doc_id long, text string, bits string")
    prints = {i: _fingerprint(t) for i, t in zip(ids, texts)}
    group = dict(zip(ids, ids))
    for _ in range(8):
        for i in ids:
            group[i] = min(group[j] for j in ids if (prints[i] ^ prints[j]).bit_count() <= 4)
    got = simhash.simhash_groups(docs).collect()
    assert {r.doc_id: (r.fingerprint, r.component_id) for r in got} == {
        i: (f"{prints[i]:016x}", group[i]) for i in ids
    }
    assert len(got) == len(ids)


def test_empty_table(spark):
    assert simhash.simhash_groups(spark.createDataFrame([], "doc_id long, text string")).collect() == []
