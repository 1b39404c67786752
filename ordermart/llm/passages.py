"""Finding passages that also stand earlier in a corpus, whatever index compares them.

A passage is a window of a fixed number of symbols (words or bytes). Every window takes the
least hash among its short runs of symbols as its anchor, so equal windows have equal
anchors. Neighbouring windows mostly share one, and are sent as one piece of text to the
shard that the anchor names. Equal windows thus meet in one shard, at the cost of about
three times the text, compressed, and no shard needs another.

A shard sets aside pieces whose anchor is unique, takes equal pieces together, and asks an
index which windows of the rest stand earlier. What it finds returns to the documents as
spans.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.llm import text

#: Symbols of text that a shard's pieces come from, about.
SHARD_SYMBOLS = 5 << 19

PLACE_OFF = ~np.uint64(0xFFFF)


@dataclass(frozen=True)
class Pieces:
    """Distinct pieces of text in one row: symbol hashes, where each piece begins (and the
    last ends), and each symbol's place in the corpus, which grows with id and start."""

    data: np.ndarray
    symbols: np.ndarray
    offsets: np.ndarray
    places: np.ndarray


#: Finds the symbols of texts in one buffer: their hashes, byte starts and ends, and the first of each text.
Split = Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]
#: Tells for each symbol of the pieces whether the window that starts there stands earlier.
Index = Callable[[Pieces, int], np.ndarray]


def split_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    starts, ends, first = text.words(data, offsets)
    return text.word_hashes(data, starts, ends), starts, ends, first


def split_bytes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    places = np.arange(len(data) + 1)
    return text.byte_codes(data), places[:-1], places[1:], offsets


def window_starts(offsets: np.ndarray, window: int) -> np.ndarray:
    """Which symbols have a whole window of their own text from there on."""
    valid = np.ones(offsets[-1], bool)
    for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        valid[max(start, end - window + 1):end] = False
    return valid


def cut(hashes: text.RunHashes, offsets: np.ndarray, window: int, gram: int) -> tuple[np.ndarray, ...]:
    """First and last window of each piece, its anchor, and whether it has that twice."""
    least, have = hashes.windows(gram), 1
    # The last bits hold the place, which tells apart equal anchors that follow each other.
    least = least & PLACE_OFF | np.arange(len(least), dtype=np.uint64) & ~PLACE_OFF
    reach = window - gram + 1
    while have < reach:  # the least of ever more neighbours
        step = min(have, reach - have)
        least = np.minimum(least[:len(least) - step], least[step:])
        have += step
    valid = window_starts(offsets, window)[:len(least)]
    if not valid.any():
        return (np.zeros(0, np.int64),) * 2 + (np.zeros(0, np.uint64), np.zeros(0, bool))
    head = np.ones(len(least), bool)
    head[1:] = ((least[1:] ^ least[:-1]) & PLACE_OFF != 0) | (valid[1:] != valid[:-1])
    heads = np.flatnonzero(head)
    lasts = np.append(heads[1:], len(least)) - 1
    keep = valid[heads]
    heads, lasts = heads[keep], lasts[keep]
    return heads, lasts, least[heads] & PLACE_OFF, least[heads] != least[lasts]


class Found(NamedTuple):
    """The pieces of a slice: where their text and symbols begin, by row."""

    raw: bytes
    hashes: np.ndarray
    begin: np.ndarray
    end: np.ndarray
    row: np.ndarray
    start: np.ndarray
    anchor: np.ndarray
    twice: np.ndarray
    ids: np.ndarray
    tags: np.ndarray


def find(batch: pa.RecordBatch, split: Split, window: int, gram: int) -> Found:
    data, offsets = text.text_bytes(batch.column("text"))
    symbols, starts, ends, first_symbol = split(data, offsets)
    hashes = text.RunHashes(symbols)
    first, last, anchor, twice = cut(hashes, first_symbol, window, gram)
    row = np.searchsorted(first_symbol, first, "right") - 1
    return Found(
        data.tobytes(), hashes.of(first, last + window), starts[first], ends[last + window - 1], row,
        first - first_symbol[row], anchor, twice,
        batch.column("doc_id").fill_null(-(2**63)).to_numpy(), batch.column("tag").to_numpy(),
    )


def send(found: list[Found], shards: int) -> pa.RecordBatch:
    """All pieces in one row per shard; equal ones are sent once, with each of their places.
    Empties the list, as the pieces are put together in new arrays."""
    rows = np.cumsum([0] + [len(f.ids) for f in found])
    texts = np.cumsum([0] + [len(f.raw) for f in found])
    raw = b"".join(f.raw for f in found)
    begin, end = (np.concatenate([getattr(f, c) + at for f, at in zip(found, texts)]) for c in ("begin", "end"))
    row = np.concatenate([f.row + at for f, at in zip(found, rows)])
    hashes, start, anchor, twice, ids, tags = (
        np.concatenate([getattr(f, c) for f in found]) for c in ("hashes", "start", "anchor", "twice", "ids", "tags")
    )
    found.clear()
    _, example, same = np.unique(hashes, return_index=True, return_inverse=True)
    shard = (text.mix(anchor) % np.uint64(shards)).astype(np.int64)
    by_shard, by_place = np.argsort(shard[example], kind="stable"), np.argsort(shard, kind="stable")
    pieces, place_ends = (np.searchsorted(s, np.arange(shards + 1)) for s in (shard[example][by_shard], shard[by_place]))
    number = np.empty(len(example), np.int64)
    squeeze = zstandard.ZstdCompressor(level=6).compress
    out = []
    for at in np.flatnonzero(np.diff(pieces)).tolist():
        own, places = by_shard[pieces[at]:pieces[at + 1]], by_place[place_ends[at]:place_ends[at + 1]]
        number[own] = np.arange(len(own))
        one = example[own]
        content = b"".join([raw[a:b] for a, b in zip(begin[one].tolist(), end[one].tolist())])
        docs, n = np.unique(row[places], return_counts=True)
        out.append((
            at, squeeze(content), text.pack(end[one] - begin[one]),
            text.pack((anchor[one] >> np.uint64(34)).astype(np.int64) << 1 | twice[one]), text.pack(number[same[places]]),
            text.pack(start[places]), text.pack(n), squeeze(ids[docs].tobytes()), tags[docs].tobytes(),
        ))
    return pa.RecordBatch.from_arrays(
        [pa.array([r[i] for r in out], pa.binary() if i else pa.int64()) for i in range(len(COLUMNS))], COLUMNS
    )


COLUMNS = ["shard", "content", "sizes", "anchors", "piece", "start", "n", "ids", "tags"]


def compare(shard: pa.Table, split: Split, index: Index, window: int) -> pa.Table:
    """The spans of all windows in a shard that stand earlier, a row for each document."""
    text.release_memory()
    rows, pieces, base = shard.to_pylist(), [], 0
    for r in rows:
        r |= {c: text.unpack(r[c]) for c in ("sizes", "anchors", "piece", "start", "n")}
        r["ids"] = np.frombuffer(zstandard.ZstdDecompressor().decompress(r["ids"]), np.int64)
        r["tags"] = np.frombuffer(r["tags"], np.int32)
        r["piece"] += base
        base += len(r["sizes"])
    anchors, piece, start = (np.concatenate([r[c] for r in rows]) for c in ("anchors", "piece", "start"))
    ids, tags = (np.concatenate([np.repeat(r[c], r["n"]) for r in rows]) for c in ("ids", "tags"))
    _, of, n = np.unique(anchors[piece] >> 1, return_inverse=True, return_counts=True)
    again = (n[of] > 1) | (anchors[piece] & 1 == 1)
    piece, start, ids, tags = piece[again], start[again], ids[again], tags[again]
    kept = np.zeros(base, bool)
    kept[piece] = True
    base = 0
    for r in rows:
        own = kept[base:base + len(r["sizes"])]
        base += len(own)
        raw, end = zstandard.ZstdDecompressor().decompress(r["content"]), np.cumsum(r["sizes"])
        pieces += [raw[a:b] for a, b in zip((end - r["sizes"])[own].tolist(), end[own].tolist())]
    if not pieces:
        return _spans(ids, tags, start, start)
    data = np.frombuffer(b"".join(pieces), np.uint8)
    symbols, _, _, offsets = split(data, np.append(0, np.cumsum([len(p) for p in pieces])))

    # Equal pieces, and the first place of each in the corpus.
    _, alike = np.unique(text.RunHashes(symbols).of(offsets[:-1], offsets[1:]), return_inverse=True)
    piece = (np.cumsum(kept) - 1)[piece]
    place = np.unique(ids, return_inverse=True)[1] << 32 | start
    order = np.lexsort((place, alike[piece]))
    group = alike[piece][order]
    heads = np.flatnonzero(np.append(True, group[1:] != group[:-1]))
    leader = order[heads]
    own = piece[leader]
    sizes = np.diff(offsets)[own]
    begin = np.append(0, np.cumsum(sizes))
    inside = np.arange(begin[-1]) - np.repeat(begin[:-1], sizes)
    byte_sizes = np.array([len(p) for p in pieces], np.int64)
    distinct = Pieces(
        text.runs(data, (np.cumsum(byte_sizes) - byte_sizes)[own], byte_sizes[own]),
        text.runs(symbols, offsets[own], sizes), begin, np.repeat(place[leader], sizes) + inside,
    )
    earlier = index(distinct, window)

    # Later places of a piece stand earlier as a whole; the first place (or a repeated row
    # of it) does where the index says so.
    first = place == place[leader][alike[piece]]
    later = np.flatnonzero(~first)
    edge = np.diff(np.concatenate(([0], earlier & window_starts(begin, window), [0])).astype(np.int8))
    a, b = np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)
    run_of = np.searchsorted(begin, a, "right") - 1
    bounds = np.searchsorted(run_of, np.arange(len(own) + 1))
    firsts = np.flatnonzero(first)
    count = np.diff(bounds)[alike[piece[firsts]]]
    run = text.runs(np.arange(len(a)), bounds[:-1][alike[piece[firsts]]], count)
    at = np.repeat(firsts, count)
    from_ = start[at] + a[run] - begin[run_of[run]]
    return _spans(
        np.append(ids[later], ids[at]), np.append(tags[later], tags[at]), np.append(start[later], from_),
        np.append(start[later] + np.diff(offsets)[piece[later]], from_ + (b - a)[run] + window - 1),
    )


def _spans(ids: np.ndarray, tags: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Table:
    order = np.lexsort((starts, tags, ids))
    ids, tags = ids[order], tags[order]
    heads = np.flatnonzero(np.append(True, (ids[1:] != ids[:-1]) | (tags[1:] != tags[:-1]))) if len(ids) else ids
    spans = np.stack([starts, ends], axis=1)[order].astype("<i4")
    raw, cuts = spans.tobytes(), [*heads.tolist(), len(ids)]
    return pa.table({
        "doc_id": pa.array(ids[heads], pa.int64()), "tag": pa.array(tags[heads], pa.int32()),
        "spans": pa.array([raw[8 * a:8 * b] for a, b in zip(cuts, cuts[1:])], pa.binary()),
    })


def repeated_spans(docs: DataFrame, split: Split, index: Index, window: int, gram: int,
                   symbol_bytes: float = 1, carry: tuple[str, ...] = ()) -> DataFrame:
    """``doc_id, text, spans`` and the columns to carry, for all rows: the symbol spans of windows that stand earlier,
    which is in a smaller ``doc_id`` or further up in the same document. ``spans`` is a list
    of pairs of 32-bit numbers, which may overlap, or null.

    A null id comes before all others. Rows with equal ids but different texts are kept
    apart, and equal rows don't repeat each other.
    """
    tagged = docs.select(F.col("doc_id").cast("long"), "text", *carry, F.hash("text").alias("tag"))
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shards = int(size / symbol_bytes / SHARD_SYMBOLS) + 1

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for found in text.packs(batches, lambda batch: find(batch, split, window, gram)):
            yield send(found, shards)

    kinds = ", ".join(f"{c} binary" for c in COLUMNS[1:])
    found = tagged.select("doc_id", "text", "tag").mapInArrow(spread, f"shard long, {kinds}").groupBy("shard").applyInArrow(
        lambda shard: compare(shard, split, index, window), "doc_id long, tag int, spans binary"
    ).groupBy("doc_id", "tag").agg(F.collect_list("spans").alias("spans"))
    found = found.withColumnsRenamed({"doc_id": "_id", "tag": "_tag"}).hint("shuffle_hash")
    own = F.coalesce("doc_id", F.lit(-(2**63)))
    return tagged.join(found, (own == F.col("_id")) & (F.col("tag") == F.col("_tag")), "left").select(
        "doc_id", "text", "spans", *carry
    )


def marked(spans: list[list[bytes] | None], offsets: np.ndarray) -> np.ndarray:
    """Which symbols lie in a span of their text."""
    edges = np.zeros(offsets[-1] + 1, np.int64)
    for row, parts in enumerate(spans):
        if parts:
            own = np.frombuffer(b"".join(parts), "<i4").reshape(-1, 2) + offsets[row]
            np.add.at(edges, own[:, 0], 1)
            np.subtract.at(edges, own[:, 1], 1)
    return np.cumsum(edges[:-1]) > 0
