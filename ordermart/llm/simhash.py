"""Near-duplicate documents by SimHash fingerprints, matched with Golay codes.

A fingerprint has 64 bits. Two documents are linked when their fingerprints differ in at
most four. To find such pairs without comparing all, a fingerprint is cut into three
segments of 22, 21 and 21 bits, and each segment is read as a word of the perfect binary
Golay code of length 23. The codewords within distance 4 of a word number one or six, and
two words that differ in at most two bits always share one of them. Four errors over three
segments leave one of two cases, and each has keys that both fingerprints hold:

* one segment has no error: another has two at most, so the pair shares the first segment
  and a codeword of the second;
* no segment is free of errors: two have one error, which spares one half of each, and the
  third has two at most, so the pair shares two halves and a codeword.

Fingerprints that share a key are compared bit by bit. Within a key's bucket only links
that join separate fingerprints are reported, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.llm import text
from ordermart.operators.graph import connected_components
from ordermart.session import work_dir

SHINGLE_WORDS = 4
MAX_BITS = 4
SEED = 42

SEGMENTS = ((0, 22), (22, 21), (43, 21))  # first bit and width
GENERATOR = 0xAE3  # x^11 + x^9 + x^7 + x^6 + x^5 + x + 1

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def fingerprints(batch: pa.RecordBatch, shingle_words: int = SHINGLE_WORDS) -> np.ndarray:
    """The fingerprint of each text: bit i is set if it is set in over half the hashes of
    the text's shingles (repeats included). Without words it is zero."""
    data, offsets = text.text_bytes(batch.column("text"))
    data = _LOWER[data]
    starts, ends, first_word = text.words(data, offsets)
    joined, places = text.joined(data, starts, ends)  # so that a shingle is one slice
    begin, end = places[:-1].tolist(), (places[1:] - 1).tolist()
    out = np.zeros(batch.num_rows, np.uint64)
    hashed = xxhash.xxh64_intdigest
    for row, (a, b) in enumerate(zip(first_word[:-1].tolist(), first_word[1:].tolist())):
        if a == b:
            continue
        last = min(a + shingle_words, b) - 1
        hashes = np.array(
            [hashed(joined[i:j], SEED) for i, j in zip(begin[a:b], end[last:b])], np.uint64
        )
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        majority = 2 * bits.sum(axis=0, dtype=np.int64) > len(hashes)
        out[row] = np.packbits(majority, bitorder="little").view(np.uint64)[0]
    return out


@cache
def golay() -> tuple[np.ndarray, np.ndarray]:
    """For each syndrome, the error patterns that lead to codewords within distance 4 (six
    places, repeats where there is one), and the syndromes of all 23-bit words."""
    syndrome = np.zeros(1 << 23, np.uint16)
    for bit in range(23):
        rest = 1 << bit
        for high in range(22, 10, -1):
            if rest >> high & 1:
                rest ^= GENERATOR << (high - 11)
        syndrome[1 << bit:2 << bit] = syndrome[:1 << bit] ^ np.uint16(rest)
    patterns: list[list[int]] = [[] for _ in range(1 << 11)]
    for weight in range(5):
        for places in combinations(range(23), weight):
            error = sum(1 << p for p in places)
            patterns[syndrome[error]].append(error)
    return np.array([p if len(p) == 6 else p * 6 for p in patterns], np.uint32), syndrome


def codewords(words: np.ndarray) -> np.ndarray:
    """The 12-bit numbers of the codewords within distance 4 of each 23-bit word, in six
    columns; a word with one such codeword repeats it."""
    patterns, syndrome = golay()
    return ((words[:, None] ^ patterns[syndrome[words]]) >> np.uint32(11)).astype(np.uint64)


def keys(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All keys of the fingerprints, and for each key the place of its fingerprint."""
    parts = [((prints >> np.uint64(at)) & np.uint64((1 << width) - 1)) for at, width in SEGMENTS]
    near = [codewords(part.astype(np.uint32)) for part in parts]
    found = []
    for coded in range(3):
        others = [s for s in range(3) if s != coded]
        exact = [parts[s] for s in others]
        low, high = [p & np.uint64(0x7FF) for p in exact], [p >> np.uint64(11) for p in exact]
        exact += [a | (b << np.uint64(11)) for a in (low[0], high[0]) for b in (low[1], high[1])]
        for kind, shared in enumerate(exact):
            tag = np.uint64((coded * 6 + kind) << 40)
            found.append(near[coded] | (shared << np.uint64(12))[:, None] | tag)
    table = np.concatenate(found, axis=1)
    # A repeated codeword fills all six places of its group.
    table = table.reshape(len(prints), -1, 6)
    use = np.ones(table.shape, bool)
    use[:, :, 1:] = table[:, :, 1:] != table[:, :, :1]
    return table[use], np.nonzero(use)[0]


def links(bucket: np.ndarray, max_bits: int = MAX_BITS) -> tuple[list, list]:
    """Links between the distinct fingerprints of a bucket that join all of them that are
    connected by steps of at most ``max_bits``: a tree per group, not all pairs."""
    near, far = [], []
    while len(bucket) > 1:
        reached, bucket = [bucket[0]], bucket[1:]
        while reached and len(bucket):
            one = reached.pop()
            close = np.bitwise_count(bucket ^ one) <= max_bits
            if close.any():
                found = bucket[close]
                near.append(np.full(len(found), one))
                far.append(found)
                reached.extend(found)
                bucket = bucket[~close]
    return near, far


def _key_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        prints = batch.column(0).to_numpy(zero_copy_only=False).view(np.uint64)
        for start in range(0, len(prints), 2000):
            part = prints[start:start + 2000]
            key, row = keys(part)
            yield pa.RecordBatch.from_arrays(
                [pa.array(key.view(np.int64)), pa.array(part[row].view(np.int64))], ["key", "bits"]
            )


def _bucket_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links within each key of batches that are sorted by (key, bits)."""
    empty = np.zeros(0, np.int64)
    rest = (empty, empty)
    for batch in batches:
        key, bits = (batch.column(i).to_numpy(zero_copy_only=False) for i in (0, 1))
        key, bits = np.concatenate((rest[0], key)), np.concatenate((rest[1], bits))
        whole = int(np.searchsorted(key, key[-1]))  # the last key may go on in the next batch
        rest = key[whole:], bits[whole:]
        yield _linked(key[:whole], bits[:whole])
    yield _linked(*rest)


def _linked(key: np.ndarray, bits: np.ndarray) -> pa.RecordBatch:
    heads = np.flatnonzero(np.concatenate(([True], key[1:] != key[:-1]))) if len(key) else key
    sizes = np.diff(np.append(heads, len(key)))
    prints = bits.view(np.uint64)
    two = heads[sizes == 2]
    two = two[np.bitwise_count(prints[two] ^ prints[two + 1]) <= MAX_BITS]
    near, far = [prints[two]], [prints[two + 1]]
    for head, size in zip(heads[sizes > 2].tolist(), sizes[sizes > 2].tolist()):
        a, b = links(prints[head:head + size])
        near += a
        far += b
    pairs = np.unique(np.stack([np.concatenate(near), np.concatenate(far)]), axis=1).view(np.int64)
    return pa.RecordBatch.from_arrays([pa.array(pairs[0]), pa.array(pairs[1])], ["src", "dst"])


def simhash_groups(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hexadecimal digits) and ``component_id``, the
    smallest ``doc_id`` that links of at most four differing bits lead to.

    Reads ``doc_id`` and ``text``. Null and empty texts have the fingerprint zero and are
    linked like any other; equal texts share a fingerprint. Repeated rows give repeated
    results, rows without an id take part but never name a group, and an empty table gives
    an empty one.
    """
    work_dir(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text.slices(batches):
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").cast(pa.int64()), pa.array(fingerprints(batch).view(np.int64))],
                ["doc_id", "bits"],
            )

    prints = docs.select("doc_id", "text").mapInArrow(run, "doc_id long, bits long").checkpoint()
    firsts = prints.groupBy("bits").agg(F.min("doc_id").alias("first"))
    edges = (
        firsts.select("bits")
        .mapInArrow(_key_rows, "key long, bits long")
        .repartition("key")
        .sortWithinPartitions("key", "bits")
        .mapInArrow(_bucket_links, "src long, dst long")
    )
    groups = connected_components(edges).withColumnRenamed("node", "bits")
    named = firsts.join(groups, "bits", "left").withColumn("component", F.coalesce("component", "bits"))
    roots = named.groupBy("component").agg(F.min("first").alias("component_id"))
    names = named.join(roots, "component").select("bits", "component_id")
    return prints.join(names, "bits").select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id"
    )
