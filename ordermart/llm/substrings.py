"""Removing repeated runs of words, found with a compressed FM-index per shard.

The index of a shard is the Burrows-Wheeler transform of its pieces in a wavelet tree. A
run of words is looked up from its last word to its first: each step narrows the interval
of suffixes that begin with what has been read. The documents' windows are streamed
against it, many at a time. A window leaves as soon as its interval holds one suffix, its
own; those that reach full length stand more than once, and their interval names the class
of equal windows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ordermart.llm import text
from ordermart.llm.passages import Pieces, marked, repeated_spans, split_words, window_starts
from ordermart.llm.suffix import suffix_ranks

WINDOW = 20
GRAM = 5
WORD_BYTES = 4  # of text for each symbol; under the usual, as the index takes more room


class WaveletTree:
    """Counts of any symbol in any prefix of a sequence, from one bit per symbol and level.

    Each level holds one bit of all symbols, the highest first, after a stable sort by the
    bits before; 64 bits share a word, with the ones before it counted.
    """

    def __init__(self, symbols: np.ndarray, size: int):
        self.levels = []
        for shift in range(max(1, int(size - 1).bit_length()) - 1, -1, -1):
            bits = (symbols >> shift & 1).astype(bool)
            packed = np.packbits(np.append(bits, np.zeros(64 - len(bits) % 64, bool)), bitorder="little").view(np.uint64)
            before = np.cumsum(np.bitwise_count(packed), dtype=np.int64) - np.bitwise_count(packed)
            self.levels.append((shift, packed, before, int(len(bits) - bits.sum())))
            symbols = np.concatenate([symbols[~bits], symbols[bits]])
        self.first = np.zeros(size, np.int64)
        self.first = self.rank(np.arange(size), np.zeros(size, np.int64))

    def rank(self, symbol: np.ndarray, end: np.ndarray) -> np.ndarray:
        """How often each symbol stands before each end."""
        at = end
        for shift, packed, before, zeros in self.levels:
            word = at >> 6
            mask = (np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1)
            ones = before[word] + np.bitwise_count(packed[word] & mask)
            at = np.where(symbol >> shift & 1, zeros + ones, at - ones)
        return at - self.first[symbol]


class FMIndex:
    """Index of texts laid end to end. Symbols are numbers from 1 on; 0 ends a text."""

    def __init__(self, symbols: np.ndarray):
        size = int(symbols.max(initial=0)) + 1
        # Ends differ from each other, so that no comparison runs on into the next text.
        distinct = symbols.astype(np.int64)
        ends = np.flatnonzero(distinct == 0)
        distinct[ends] = np.arange(len(ends)) - len(ends)
        order = np.empty(len(symbols), np.int64)
        order[suffix_ranks(distinct)] = np.arange(len(symbols))
        self.tree = WaveletTree(symbols[order - 1], size)
        self.smaller = np.concatenate(([0], np.cumsum(np.bincount(symbols, minlength=size))))

    def extend(self, symbol: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The suffixes that begin with a symbol and then with what the interval stands for."""
        start = self.smaller[symbol]
        return start + self.tree.rank(symbol, low), start + self.tree.rank(symbol, high)

    def repeated(self, stream: np.ndarray, starts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Which runs of the stream stand in the index more than once, and the first suffix
        of each one's interval."""
        symbol = stream[starts + length - 1]
        low, high = self.smaller[symbol], self.smaller[symbol + 1]
        for before in range(length - 2, -1, -1):
            more = high - low > 1
            starts, low, high = starts[more], low[more], high[more]
            low, high = self.extend(stream[starts + before], low, high)
        more = high - low > 1
        return starts[more], low[more]


def stands_earlier(pieces: Pieces, window: int) -> np.ndarray:
    words = np.unique(pieces.symbols, return_inverse=True)[1] + 1
    inner = pieces.offsets[1:]
    index = FMIndex(np.insert(words, inner, 0))
    starts, group = index.repeated(words, np.flatnonzero(window_starts(pieces.offsets, window)), window)
    out = np.zeros(len(words), bool)
    if len(starts):
        places = pieces.places[starts]
        order = np.lexsort((places, group))
        group, places = group[order], places[order]
        heads = np.flatnonzero(np.append(True, group[1:] != group[:-1]))
        first = np.repeat(places[heads], np.diff(np.append(heads, len(group))))
        out[starts[order]] = places != first
    return out


def without(data: np.ndarray, offsets: np.ndarray, words: tuple[np.ndarray, ...], gone: np.ndarray) -> list[bytes]:
    """Each text without its removed words. White space stays as it is; of that around a
    removed run, the part before it is kept, or the part behind it at the end of a text."""
    starts, ends, first = words
    row = np.repeat(np.arange(len(first) - 1), np.diff(first))
    same = np.append(row[1:] == row[:-1], False)  # as the next word's text
    again = np.append(False, gone[:-1] & same[:-1])
    heads = np.flatnonzero(gone & ~again)
    tails = np.flatnonzero(gone & ~(same & np.append(gone[1:], False)))
    inner, led = same[tails], heads > first[row[heads]]
    begin = np.where(~inner & led, ends[heads - 1], starts[heads])
    end = np.where(inner, starts[(tails + 1) % max(1, len(starts))], ends[tails])
    edges = np.zeros(len(data) + 1, np.int8)
    edges[begin] += 1  # one text's run may begin where the last one's ends
    edges[end] -= 1
    stays = np.cumsum(edges[:-1], dtype=np.int8) == 0
    return [data[a:b][stays[a:b]].tobytes() for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist())]


def remove_substrings(docs: DataFrame, window: int = WINDOW, carry: tuple[str, ...] = (), own_spaces: bool = False) -> DataFrame:
    """Removes every word that lies in a run of ``window`` words which also starts earlier:
    in a smaller ``doc_id``, or further up in the same text.

    Returns ``doc_id, n_words, n_removed, kept_sha256``, a digest of the kept words joined by
    one space, ``kept``, which has them, and the columns to ``carry``. Reads ``doc_id`` and ``text``. Null and empty
    texts have no words; equal rows are one document and get equal results; a null id comes
    before all others; an empty table gives an empty result.
    With ``own_spaces``, ``kept`` has the white space of the text instead.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text.slices(batches):
            data, offsets = text.text_bytes(batch.column("text"))
            starts, ends, first = text.words(data, offsets)
            gone = marked(batch.column("spans").to_pylist(), first)
            raw, places = text.joined(data, starts, ends, ~gone)
            removed = text.row_sums(gone, first)
            bounds = places[np.append(0, np.cumsum(np.diff(first) - removed))].tolist()
            kept = [raw[a:max(a, b - 1)] for a, b in zip(bounds, bounds[1:])]
            digests = [hashlib.sha256(k).hexdigest() for k in kept]
            if own_spaces:
                kept = without(data, offsets, (starts, ends, first), gone)
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"), pa.array(np.diff(first)), pa.array(removed),
                pa.array(digests), pa.array(kept, pa.binary()).cast(pa.string()),
                *map(batch.column, carry),
            ], ["doc_id", "n_words", "n_removed", "kept_sha256", "kept", *carry])

    columns = ["doc_id long, n_words long, n_removed long, kept_sha256 string, kept string"]
    columns += [f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in carry]
    return repeated_spans(docs, split_words, stands_earlier, window, min(GRAM, window), WORD_BYTES, carry).mapInArrow(
        run, ", ".join(columns)
    )
