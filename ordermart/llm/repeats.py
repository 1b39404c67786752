"""Removing repeated byte strings, found as maximal repeats in a suffix array.

Suffixes in suffix order with their common prefixes form a tree of intervals: an interval
holds all places of one repeated string. Where different bytes stand before its places the
string cannot be extended to the left either, and is a maximal repeat. A stack scan visits
the intervals from the longest strings to the shortest. Every place leaves the scan where
it first meets an earlier one: that interval's string is the longest that stands earlier.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ordermart.llm import suffix, text
from ordermart.llm.passages import Pieces, marked, repeated_spans, split_bytes, window_starts

WINDOW = 100
GRAM = 16
#: Shards hold this share of the usual text, as every byte takes part in the index.
SHARD_SHARE = 0.6
#: Places are sorted by so many of the bytes after a window before whole suffixes are ranked.
NEAR = 128


def open_places(pieces: Pieces, hashes: text.RunHashes, window: int) -> np.ndarray:
    """Starts of windows that occur again and whose places differ in the byte before, with
    equal windows next to each other. All other repeats lie inside a longer one."""
    starts = np.flatnonzero(window_starts(pieces.offsets, window))
    keys = hashes.of(starts, starts + window)
    order = np.argsort(keys)
    keys, starts = keys[order], starts[order]
    if not len(keys):
        return starts
    heads = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    before = pieces.symbols[starts - 1]
    edges = np.isin(starts, pieces.offsets)
    before[edges] = text.mix(starts[edges].astype(np.uint64))  # a piece's beginning equals no other
    diverse = np.minimum.reduceat(before, heads) != np.maximum.reduceat(before, heads)
    return starts[np.repeat(diverse, np.diff(np.append(heads, len(keys))))]


def in_suffix_order(pieces: Pieces, hashes: text.RunHashes, places: np.ndarray, window: int) -> np.ndarray:
    """Places, grouped by equal windows, in the order of what follows the windows."""
    padded = np.append(pieces.data, np.zeros(NEAR + 8, np.uint8))
    keys = hashes.of(places, places + window)
    group = np.cumsum(np.append(False, keys[1:] != keys[:-1]))
    ends = pieces.offsets[np.searchsorted(pieces.offsets, places, "right")]
    tied = np.arange(len(places))
    for after in range(0, NEAR, 8):
        at = np.minimum(places[tied] + window + after, len(pieces.data))
        following = padded[at[:, None] + np.arange(8)]
        following[at[:, None] + np.arange(8) >= ends[tied][:, None]] = 0
        key = following.copy().view(">u8").ravel()
        # Among equals, those that end here come first, and leave the others side by side.
        order = np.lexsort((at + 8 < ends[tied], key, group[tied]))
        moved, key = tied[order], key[order]
        places[tied], ends[tied] = places[moved], ends[moved]
        new = np.append(True, (group[tied][1:] != group[tied][:-1]) | (key[1:] != key[:-1]))
        # A tied group keeps its first slot as its number, so slots stay in order.
        heads = np.flatnonzero(new)
        size = np.diff(np.append(heads, len(tied)))
        group[tied] = np.repeat(tied[heads], size) + len(places)
        tied = tied[np.repeat(size > 1, size) & (places[tied] + window + after + 8 < ends[tied])]
        if not len(tied):
            return places
    # Only in long pieces, which are periodic, can so many bytes agree.
    long = np.flatnonzero(np.diff(pieces.offsets) > window + NEAR)
    sizes = np.diff(pieces.offsets)[long]
    whole = text.runs(pieces.data, pieces.offsets[long], sizes).astype(np.int64)
    begin = np.cumsum(sizes) - sizes
    whole = np.insert(whole, begin + sizes, -1 - np.arange(len(long)))
    ranks = suffix.suffix_ranks(whole)
    piece = np.searchsorted(pieces.offsets, places[tied], "right") - 1
    at = np.searchsorted(long, piece)
    rank = ranks[begin[at] + at + places[tied] - pieces.offsets[piece]]
    places[tied] = places[tied][np.lexsort((rank, group[tied]))]
    return places


def scan(shared: np.ndarray, corpus_place: np.ndarray, least: int) -> tuple[np.ndarray, list[tuple[int, int, int]]]:
    """Stack scan of suffixes with the length each shares with the one before.

    Returns for each suffix the longest prefix that stands at an earlier place of the corpus
    (0 where none of ``least`` does), and all intervals as (length, first, last suffix).
    """
    found, intervals = np.zeros(len(shared), np.int64), []
    order = np.argsort(np.argsort(corpus_place, kind="stable")).tolist()
    same = corpus_place.tolist()
    stack: list[tuple[int, int, int]] = []  # length, first suffix, and the earliest so far
    for at, length in enumerate([*shared.tolist(), 0]):
        first = earliest = at - 1
        while stack and stack[-1][0] > length:
            depth, first, other = stack.pop()
            intervals.append((depth, first, at - 1))
            earliest = _meet(found, order, same, other, earliest, depth)
        if length < least or not at:
            continue
        if stack and stack[-1][0] == length:
            depth, first, other = stack.pop()
            earliest = _meet(found, order, same, other, earliest, depth)
        stack.append((length, first, earliest))
    return found, intervals


def _meet(found: np.ndarray, order: list, same: list, one: int, other: int, depth: int) -> int:
    """The earlier of two suffixes; the later one has found its longest earlier string."""
    if one == other:
        return one
    early, late = (one, other) if order[one] < order[other] else (other, one)
    if same[early] != same[late]:
        found[late] = max(found[late], depth)
    return early


def maximal_repeats(pieces: Pieces, window: int) -> tuple[np.ndarray, np.ndarray, list[tuple[int, int, int]]]:
    """Places in suffix order, the longest string at each that stands earlier, and the
    groups of maximal repeats as (length, first, last place): all occurrences of each."""
    hashes = text.RunHashes(pieces.symbols)
    places = open_places(pieces, hashes, window)
    if not len(places):
        return places, places, []
    places = in_suffix_order(pieces, hashes, places, window)
    ends = pieces.offsets[np.searchsorted(pieces.offsets, places, "right")]
    shared = np.zeros(len(places), np.int64)
    shared[1:] = np.minimum(
        suffix.common_prefixes(hashes, places[:-1], places[1:]), np.minimum((ends - places)[1:], (ends - places)[:-1])
    )
    shared[shared < window] = 0
    found, groups = scan(shared, pieces.places[places], window)
    return places, found, groups


def stands_earlier(pieces: Pieces, window: int) -> np.ndarray:
    places, found, _ = maximal_repeats(pieces, window)
    late = found >= window
    edges = np.zeros(len(pieces.symbols) + 1, np.int64)
    np.add.at(edges, places[late], 1)
    np.subtract.at(edges, places[late] + found[late] - window + 1, 1)
    return np.cumsum(edges[:-1]) > 0


def remove_repeats(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Removes every byte that lies in a string of ``window`` bytes which also starts
    earlier: in a smaller ``doc_id``, or further up in the same text.

    Returns ``doc_id, n_bytes, n_removed, n_spans`` (runs removed), ``kept_sha256`` and
    ``spans``, the byte ranges removed. Reads ``doc_id`` and ``text``. Null and empty texts
    have no bytes; equal rows are one document and get equal results; a null id comes before
    all others; an empty table gives an empty result.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text.slices(batches):
            data, offsets = text.text_bytes(batch.column("text"))
            gone = marked(batch.column("spans").to_pylist(), offsets)
            rows = []
            for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
                own = gone[a:b]
                edge = np.flatnonzero(np.diff(np.concatenate(([False], own, [False]))))
                digest = hashlib.sha256(data[a:b][~own].tobytes()).hexdigest()
                rows.append((b - a, int(own.sum()), len(edge) // 2, digest, edge.reshape(-1, 2).tolist()))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(pa.array(c, t) for c, t in zip(zip(*rows), KINDS))],
                ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "spans"],
            )

    return repeated_spans(docs, split_bytes, stands_earlier, window, min(GRAM, window), SHARD_SHARE).mapInArrow(
        run, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, spans array<array<long>>"
    )


KINDS = (pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.list_(pa.list_(pa.int64())))
