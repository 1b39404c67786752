"""Words and rolling hashes of whole Arrow batches of text, without a Python loop per word.

A batch of texts is one UTF-8 buffer with row offsets. Words are runs of bytes other than
space, tab and the line breaks up to carriage return; all of these are single bytes in
UTF-8, so words are found on the bytes. Hashes are 64-bit polynomials over a prefix sum,
so the hash of any word or run of words costs two look-ups.
"""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import zstandard

SPACES = " \t\n\v\f\r"
IS_SPACE = np.zeros(256, bool)
IS_SPACE[list(SPACES.encode())] = True

#: Texts are worked on in slices of about this many bytes, which bounds a task's memory.
SLICE_BYTES = 2 << 20
#: What several slices send to other tasks is packed together after about as much text.
PACK_BYTES = 16 << 20

_BASE = 0x9E3779B97F4A7C15  # odd, so that it has an inverse modulo 2**64
_BYTE_CODES = np.random.default_rng(7).integers(1, 2**63, 256, np.uint64) * np.uint64(2) + np.uint64(1)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column and each row's start in them, with the end as the
    last entry. A null row is empty."""
    if column.null_count:
        column = column.fill_null("")
    column = column.cast(pa.large_binary())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]]
    return data, offsets - offsets[0]


def slices(batches: Iterator[pa.RecordBatch], text: str = "text") -> Iterator[pa.RecordBatch]:
    """The batches cut so that each holds about ``SLICE_BYTES`` of text, or one row."""
    for batch in batches:
        if not batch.num_rows:
            continue
        _, offsets = text_bytes(batch.column(text))
        start = 0
        while start < batch.num_rows:
            end = int(np.searchsorted(offsets, offsets[start] + SLICE_BYTES, "right")) - 1
            end = min(max(end, start + 1), batch.num_rows)
            yield batch.slice(start, end - start)
            start = end


def release_memory() -> None:
    """Gives memory that is free again back to the system. A Python worker lives on between
    tasks and stages, and would hold it beside what the next one needs."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only some systems keep it back
    if trim:
        trim(0)


def packs(batches: Iterator[pa.RecordBatch], work: Callable, text: str = "text") -> Iterator[list]:
    """Lists of what ``work`` makes of the slices of about ``PACK_BYTES`` of text each."""
    waiting, size = [], 0
    for batch in slices(batches, text):
        waiting.append(work(batch))
        size += batch.column(text).nbytes
        if size >= PACK_BYTES:
            release_memory()
            yield waiting
            waiting, size = [], 0
    if waiting:
        yield waiting


def words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Byte starts and ends of all words, and for each row the number of its first word
    (with the number of words as the last entry)."""
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = ~IS_SPACE[data]
    first = np.zeros(len(data) + 2, bool)
    first[offsets + 1] = True
    starts = np.flatnonzero(inside[1:-1] & (~inside[:-2] | first[1:-1]))
    ends = np.flatnonzero(inside[1:-1] & (~inside[2:] | first[2:])) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def joined(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, keep: np.ndarray | None = None) -> tuple[bytes, np.ndarray]:
    """The words (or those to keep), each followed by one space, and where each begins, with
    the end as the last entry."""
    content, sizes = data[~IS_SPACE[data]], ends - starts
    if keep is not None:
        content, sizes = content[np.repeat(keep, sizes)], sizes[keep]
    places = np.concatenate(([0], np.cumsum(sizes + 1)))
    out = np.full(places[-1], 32, np.uint8)
    inside = np.ones(places[-1], bool)
    inside[places[1:] - 1] = False
    out[inside] = content
    return out.tobytes(), places


_POWERS: dict[int, np.ndarray] = {}


def powers(n: int, base: int = _BASE) -> np.ndarray:
    """The first n of 1, base, base**2, ... modulo 2**64; the longest series is kept."""
    if base not in _POWERS or len(_POWERS[base]) < n:
        series = np.full(max(n, SLICE_BYTES + 1), base, np.uint64)
        series[0] = 1
        _POWERS[base] = np.cumprod(series, dtype=np.uint64)
    return _POWERS[base][:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads every bit of a 64-bit hash over all others."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class RunHashes:
    """Hashes of runs of a symbol sequence: equal runs have equal hashes, wherever they
    start, also across batches."""

    def __init__(self, symbols: np.ndarray):
        self.sums = np.zeros(len(symbols) + 1, np.uint64)
        np.cumsum(symbols * powers(len(symbols)), dtype=np.uint64, out=self.sums[1:])
        self.shift = powers(len(symbols) + 1, pow(_BASE, -1, 2**64))

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * self.shift[starts])

    def windows(self, size: int) -> np.ndarray:
        """The hash of every run of ``size`` symbols."""
        n = max(0, len(self.sums) - size)
        return mix((self.sums[size:] - self.sums[:n]) * self.shift[:n]) if n else np.zeros(0, np.uint64)


def byte_codes(data: np.ndarray) -> np.ndarray:
    """A fixed 64-bit code for each byte, to hash runs of bytes."""
    return _BYTE_CODES[data]


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word, from slices of the text so that no table of powers grows
    with it."""
    out, at = np.empty(len(starts), np.uint64), 0
    while at < len(starts):
        to = max(at + 1, int(np.searchsorted(ends, starts[at] + SLICE_BYTES, "right")))
        begin = starts[at]
        out[at:to] = RunHashes(byte_codes(data[begin:ends[to - 1]])).of(starts[at:to] - begin, ends[at:to] - begin)
        at = to
    return out


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sums of the values that lie between consecutive offsets."""
    total = np.zeros(len(values) + 1, np.int64)
    np.cumsum(values, out=total[1:])
    return np.diff(total[offsets])


def pack(values: np.ndarray) -> bytes:
    """32-bit numbers, compressed with their first, second, third and fourth bytes apart."""
    planes = np.ascontiguousarray(values.astype("<i4").view(np.uint8).reshape(-1, 4).T)
    return zstandard.ZstdCompressor(level=1).compress(planes.tobytes())


def unpack(value: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.ZstdDecompressor().decompress(value), np.uint8).reshape(4, -1)
    return np.ascontiguousarray(planes.T).view("<i4").ravel().astype(np.int64)


def runs(values: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The runs of ``values`` that begin at ``starts``, one after the other."""
    before = np.cumsum(sizes) - sizes
    return values[np.repeat(starts - before, sizes) + np.arange(sizes.sum())]
