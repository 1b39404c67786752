"""Packing tokenised documents into training sequences by vector best fit.

A sequence has three capacities: tokens, documents, and attention cost (the sum of squared
piece lengths, as pieces attend only to themselves). Pieces are placed longest first, each
into the open sequence that suits it best under all three: the one with the least weighted
norm of what is left afterwards, or with the largest weighted dot product of its room and
the piece.

All pieces of one length are alike, so the placement is worked out on the number of pieces
of each length, a table that ``max_tokens`` bounds whatever the corpus holds. Every piece
then finds its place from its number among the pieces of its length.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache
from itertools import count
from pathlib import Path
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel, Sequence, WhitespaceSplit

from ordermart.llm import text
from ordermart.session import work_dir

END_ID = 0
#: Words whose ids a task remembers; beyond that it starts afresh.
CACHED_WORDS = 1_500_000

STOPS = ".,;:!?"


@dataclass(frozen=True)
class Limits:
    """Capacities of one sequence; by default the tokens alone bind."""

    max_tokens: int = 2048
    max_documents: int | None = None
    max_attention: int | None = None
    weights: tuple[float, float, float] = (1.0, 0.25, 0.25)
    score: str = "norm"

    @property
    def capacity(self) -> np.ndarray:
        tokens = self.max_tokens
        return np.array([tokens, self.max_documents or tokens, self.max_attention or tokens**2], np.int64)


class WordIds:
    """Token ids of white-space separated words, each encoded once.

    Tokens of a word-level tokenizer never span white space. Words are known by their hash,
    in sorted arrays. New words made of letters, with or without stops behind, go straight
    to the tokenizer's model, many at a time; all others through its whole chain of steps.
    """

    def __init__(self, spec: str):
        self.tokenizer = Tokenizer.from_str(spec)
        self.model = Tokenizer(self.tokenizer.model)
        self.model.pre_tokenizer = Sequence([WhitespaceSplit(), ByteLevel(add_prefix_space=False, use_regex=False)])
        self.last = np.zeros(self.tokenizer.get_vocab_size(), bool)
        self.last[[i for token, i in self.tokenizer.get_vocab().items() if token.endswith("</w>")]] = True
        self.forget()

    def forget(self) -> None:
        self.hashes, self.ids = np.zeros(0, np.uint64), np.zeros(0, np.uint32)
        self.starts = self.sizes = np.zeros(0, np.int64)

    def encode(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words in a row, and how many each has."""
        hashes, example, word = np.unique(
            text.word_hashes(data, starts, ends), return_index=True, return_inverse=True
        )
        if len(self.hashes) > CACHED_WORDS:
            self.forget()
        new = np.flatnonzero(~np.isin(hashes, self.hashes, assume_unique=True))
        if len(new):
            raw, spans = data.tobytes(), zip(starts[example[new]].tolist(), ends[example[new]].tolist())
            ids, sizes = self._encode_new([raw[a:b].decode() for a, b in spans])
            at = np.searchsorted(self.hashes, hashes[new])
            self.starts = np.insert(self.starts, at, len(self.ids) + np.cumsum(sizes) - sizes)
            self.sizes = np.insert(self.sizes, at, sizes)
            self.hashes = np.insert(self.hashes, at, hashes[new])
            self.ids = np.append(self.ids, ids)
        place = np.searchsorted(self.hashes, hashes)[word]
        return text.runs(self.ids, self.starts[place], self.sizes[place]), self.sizes[place]

    def _encode_new(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        letters = [w.rstrip(STOPS) for w in words]
        # Some letters, such as the capital dotted I, get a mark beside them in lower case.
        plain = np.array([
            w.isalpha() and w.lower().isalpha() and "\u03a3" not in w and is_normalized("NFC", w) for w in letters
        ])
        parts, units = [], []
        for at in np.flatnonzero(plain).tolist():
            stops = words[at][len(letters[at]):]
            parts += (letters[at], stops) if stops else (letters[at],)
            units.append(2 if stops else 1)
        joined = [" ".join(parts[i:i + 200]).lower() for i in range(0, len(parts), 200)]
        fast = [np.array(e.ids, np.uint32) for e in self.model.encode_batch_fast(joined, add_special_tokens=False)]
        fast = np.concatenate([*fast, np.zeros(0, np.uint32)])
        whole = [words[at] for at in np.flatnonzero(~plain).tolist()]
        slow = [e.ids for e in self.tokenizer.encode_batch_fast(whole, add_special_tokens=False)]
        sizes = np.zeros(len(words), np.int64)
        ends = np.flatnonzero(self.last[fast])[np.cumsum(units, dtype=np.int64) - 1] + 1
        sizes[plain] = np.diff(ends, prepend=0)
        sizes[~plain] = [len(ids) for ids in slow]
        starts = np.zeros(len(words), np.int64)
        starts[plain] = ends - sizes[plain]
        starts[~plain] = len(fast) + np.cumsum(sizes[~plain]) - sizes[~plain]
        both = np.append(fast, np.array([i for ids in slow for i in ids], np.uint32))
        return text.runs(both, starts, sizes), sizes


_word_ids = cache(WordIds)


def encode(column: pa.Array, spec: str) -> Iterator[bytes]:
    """The ids of each text as little-endian 32-bit numbers, with the end id last."""
    data, offsets = text.text_bytes(column)
    starts, ends, first_word = text.words(data, offsets)
    ids, sizes = _word_ids(spec).encode(data, starts, ends)
    bounds = np.append(0, np.cumsum(sizes))[first_word].tolist()
    raw, end = ids.astype("<u4").tobytes(), END_ID.to_bytes(4, "little")
    for a, b in zip(bounds, bounds[1:]):
        yield raw[4 * a:4 * b] + end


def cut(doc_id: int | None, ids: bytes, max_tokens: int) -> Iterator[tuple]:
    """``doc_id, piece, start, length, ids_crc32`` of each piece of a document."""
    for piece, at in enumerate(range(0, len(ids), 4 * max_tokens)):
        part = ids[at:at + 4 * max_tokens]
        yield doc_id, piece, at // 4, len(part) // 4, zlib.crc32(part)


def place(lengths: np.ndarray, counts: np.ndarray, limits: Limits) -> np.ndarray:
    """Best-fit placement of ``counts`` pieces of each length.

    Rows of the result hold: pieces placed before (over all lengths, longest first),
    pieces each sequence takes, first sequence, and the tokens those sequences had before.
    Open sequences with the same content are kept as one range of numbers.
    """
    capacity, weights = limits.capacity, np.array(limits.weights)
    room = np.zeros((0, 3), np.int64)
    first, size = np.zeros(0, np.int64), np.zeros(0, np.int64)
    steps, placed, opened = [], 0, 0
    for at in np.argsort(-lengths):
        length, left = int(lengths[at]), int(counts[at])
        need = np.array([length, 1, length * length])
        if (need > capacity).any():
            raise ValueError(f"a piece of {length} tokens exceeds a sequence's capacity")
        while left:
            fits = np.flatnonzero((room >= need).all(axis=1))
            if not len(fits):
                each = int((capacity // need).min())
                more = -(-left // each)
                room = np.vstack([room, capacity])
                first, size = np.append(first, opened), np.append(size, more)
                opened += more
                continue
            rest = (room[fits] - need) / capacity
            if limits.score == "dot":
                best = fits[np.argmax((room[fits] / capacity * need / capacity) @ weights)]
            else:
                best = fits[np.argmin((rest * rest) @ weights)]
            each = min(int((room[best] // need).min()), left)
            used = min(int(size[best]), left // each)
            steps.append((placed, each, first[best], capacity[0] - room[best][0]))
            after = room[best] - each * need
            placed, left = placed + used * each, left - used * each
            if used < size[best]:
                room = np.vstack([room, room[best]])
                first, size = np.append(first, first[best] + used), np.append(size, size[best] - used)
            room[best], size[best] = after, used
        open_ = room[:, 0] > 0
        room, first, size = room[open_], first[open_], size[open_]
    return np.array(steps, np.int64).reshape(-1, 4)


def pack(docs: DataFrame, tokenizer_json: str, limits: Limits = Limits(), order: DataFrame | None = None) -> DataFrame:
    """One row per piece of a document: ``doc_id, piece, start, length, ids_crc32`` and its
    place, ``sequence_id`` and ``offset``.

    Reads ``doc_id`` and ``text``. A document is its ids and an end id, so null and empty
    texts give one piece of one token; only documents over ``max_tokens`` are cut. Repeated
    rows are packed once each, and an empty table gives an empty result. ``tokenizer_json``
    is the path of a word-level tokenizer, read on the driver.

    ``order`` has one row for each ``doc_id``, with its ``slot`` and ``place`` in a wanted
    order. Pieces of one length are then placed in that order, and sequences are numbered
    by the place of their first piece, which is their longest.
    """
    spark = docs.sparkSession
    work_dir(spark)
    spec = spark.sparkContext.broadcast(Path(tokenizer_json).read_text())
    most = limits.max_tokens

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, seen = TaskContext.get().partitionId(), {}
        for batch in text.slices(batches):
            encoded = encode(batch.column("text"), spec.value)
            rows = [r for d, ids in zip(batch.column("doc_id").to_pylist(), encoded) for r in cut(d, ids, most)]
            nth = [next(seen.setdefault(r[3], count())) for r in rows]
            columns = [pa.array(c, pa.int64()) for c in (*zip(*rows), [part] * len(rows), nth)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "piece", "start", "length", "ids_crc32", "part", "nth"])

    pieces = docs.select("doc_id", "text").mapInArrow(
        run, "doc_id long, piece long, start long, length long, ids_crc32 long, part long, nth long"
    )
    if order is not None:
        pieces = pieces.drop("part", "nth").join(order.hint("shuffle_hash"), "doc_id", "left").orderBy(
            "slot", "place", "doc_id", "piece"
        ).drop("slot", "place").mapInArrow(
            number, "doc_id long, piece long, start long, length long, ids_crc32 long, part long, nth long, rank long"
        )
    pieces = pieces.checkpoint()
    parts = pieces.groupBy("length", "part").agg(F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.withColumn("before", F.coalesce(F.sum("n").over(before), F.lit(0))).drop("n")
    totals = pieces.groupBy("length").agg(F.count(F.lit(1)).alias("n")).orderBy(F.desc("length")).collect()
    lengths = np.array([r["length"] for r in totals], np.int64)
    counts = np.array([r["n"] for r in totals], np.int64)
    steps = place(lengths, counts, limits)
    # Pieces of longer lengths come first in the placement's count.
    longer = np.zeros(most + 1, np.int64)
    longer[lengths] = np.cumsum(counts) - counts

    def locate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, nth = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("length", "nth"))
            number = longer[length] + nth
            step = steps[np.searchsorted(steps[:, 0], number, "right") - 1]
            among = number - step[:, 0]
            columns = [batch.column(c) for c in ("doc_id", "piece", "start", "length", "ids_crc32")]
            columns[1] = columns[1].cast(pa.int32())
            columns += [pa.array(step[:, 2] + among // step[:, 1]), pa.array(step[:, 3] + among % step[:, 1] * length)]
            columns += map(batch.column, ranks)
            yield pa.RecordBatch.from_arrays(
                columns, ["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset", *ranks]
            )

    ranks = [] if order is None else ["part", "rank"]
    kinds = "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long"
    packed = (
        pieces.join(parts, ["length", "part"])
        .withColumn("nth", F.col("nth") + F.col("before"))
        .mapInArrow(locate, ", ".join([kinds, *(f"{c} long" for c in ranks)]))
    )
    return packed if order is None else renumber(packed)


def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds the task's number, each piece's number among the task's pieces of its length, and
    among all of them."""
    part, seen, rank = TaskContext.get().partitionId(), {}, 0
    for batch in batches:
        nth = [next(seen.setdefault(length, count())) for length in batch.column("length").to_pylist()]
        more = [np.full(len(nth), part), np.array(nth, np.int64), np.arange(rank, rank + len(nth))]
        rank += len(nth)
        yield pa.RecordBatch.from_arrays(
            [*batch.columns, *map(pa.array, more)], [*batch.schema.names, "part", "nth", "rank"]
        )


def renumber(packed: DataFrame) -> DataFrame:
    """Numbers sequences by the part and rank of the piece they begin with."""
    first = packed.where(F.col("offset") == 0).select("sequence_id", "part", "rank")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = first.groupBy("part").agg(F.count(F.lit(1)).alias("n"))
    parts = parts.select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    within = F.row_number().over(Window.partitionBy("part").orderBy("rank"))
    numbers = first.withColumn("within", within).join(parts, "part").select(
        "sequence_id", (F.col("before") + F.col("within") - 1).alias("_number")
    )
    columns = [c for c in packed.columns if c not in ("part", "rank")]
    return packed.join(numbers.hint("shuffle_hash"), "sequence_id").withColumn("sequence_id", F.col("_number")).select(columns)
