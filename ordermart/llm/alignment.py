"""Aligning the tokens that two tokenizers make of the same texts.

One tokenizer works on bytes, the other on word pieces with single bytes as a fallback. Both
report where each token lies in the text. These spans are the coarse cuts; where a character
of several bytes is shared between tokens, or is spelt out in bytes, the tokens' own bytes
tell where they part.

Neither tokenizer joins what stands before a space with what follows from there on. Texts are
therefore cut at such spaces, and each different stretch is aligned once by each Python worker,
however often it occurs.
"""

from __future__ import annotations

import functools
import hashlib
import re
from collections.abc import Iterator
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from ordermart.llm import text
from ordermart.session import work_dir

#: Where texts may be cut: before a space that follows another character and isn't the last.
CUT = re.compile(r"(?<=\S)(?= .)", re.DOTALL)
#: Stretches whose alignment a Python worker remembers, also from one task to the next; it
#: forgets all beyond that.
REMEMBERED = 400_000
BYTE_PIECE = re.compile(r"<0x([0-9A-F]{2})>")


def byte_letters() -> dict[str, int]:
    """The byte that each letter of a byte-level token stands for: printable Latin-1
    characters stand for themselves, the other bytes for letters from U+0100 on."""
    own = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = sorted(set(range(256)) - set(own))
    return {chr(b): b for b in own} | {chr(256 + i): b for i, b in enumerate(others)}


LETTERS = byte_letters()


def piece_bytes(piece: str) -> bytes:
    byte = BYTE_PIECE.fullmatch(piece)
    return bytes([int(byte[1], 16)]) if byte else piece.replace("▁", " ").encode()


def ends(reported: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The byte at which each token ends. What the tokenizer reports counts where the tokens
    on both sides end elsewhere; those that share a character are told apart by their bytes."""
    moves = np.diff(reported, prepend=0, append=reported[-1] + 1) > 0
    return np.where(moves[:-1] & moves[1:], reported, np.cumsum(sizes))


class Aligner:
    """Both tokenizers and the stretches they have seen, by number. Number 0 stands for
    those whose tokens don't spell the text."""

    def __init__(self, byte_tokenizer: str, piece_model: str):
        self.by_bytes = Tokenizer.from_file(byte_tokenizer)
        self.by_bytes.encode_special_tokens = True
        self.by_pieces = SentencePieceProcessor(model_file=piece_model)
        pieces = [self.by_pieces.id_to_piece(i) for i in range(self.by_pieces.vocab_size())]
        joins = any("▁" in piece.lstrip("▁") for piece in pieces)  # words, so that texts can't be cut
        self.cut = re.compile("(?!)") if joins else CUT
        tokens = [self.by_bytes.id_to_token(i) or "" for i in range(self.by_bytes.get_vocab_size())]
        self.raw = [bytes(LETTERS.get(c, 0) for c in t) for t in tokens], [piece_bytes(p) for p in pieces]
        self.sizes_of = [np.array(list(map(len, raw))) for raw in self.raw]
        # Each id with the sign behind it: more of its kind, the other kind, the next group.
        self.spelt = [f"{i}{sign}".encode() for i in range(max(map(len, self.raw))) for sign in ",|;"]
        self.forget()

    def forget(self) -> None:
        self.numbers: dict[str, int] = {}
        self.groups = [b""]
        self.sizes = [np.zeros((1, 4), np.int64)]  # tokens of both, groups and links
        self.links = [np.zeros(0, np.int64)]

    def learn(self, stretches: list[str]) -> None:
        """Aligns new stretches, each of which begins with a space and ends without one (or
        stands alone), as one text."""
        joined = "".join(stretches)
        raw = joined.encode()
        coarse, pieces = self.by_bytes.encode(joined, add_special_tokens=False), self.by_pieces.encode(joined[1:], return_type="proto").pieces
        a, (b, b_to) = np.array(coarse.ids), np.array([x for p in pieces for x in (p.id, p.end)]).reshape(-1, 2).T
        if any(b"".join(map(own.__getitem__, ids.tolist())) != raw for own, ids in zip(self.raw, (a, b))):
            if len(stretches) == 1:
                self.numbers[joined] = 0
            else:
                half = len(stretches) // 2
                self.learn(stretches[:half])
                self.learn(stretches[half:])
            return

        place = np.append(np.flatnonzero(np.frombuffer(raw, np.uint8) & 0xC0 != 0x80), len(raw))  # of each character
        a_to = ends(place[np.array([end for _, end in coarse.offsets])], self.sizes_of[0][a])
        b_to = ends(b_to + 1, self.sizes_of[1][b])  # the model adds the leading space and doesn't count it
        a_from, b_from = np.append(0, a_to[:-1]), np.append(0, b_to[:-1])
        first = np.searchsorted(b_to, a_from, "right")
        n_links = np.searchsorted(b_from, a_to, "left") - first
        self.links.append(np.repeat(a << 32, n_links) | text.runs(b, first, n_links))

        cuts = np.intersect1d(a_to, b_to, assume_unique=True)
        group = np.append(np.searchsorted(cuts, a_to), np.searchsorted(cuts, b_to))
        second = np.repeat([0, 1], [len(a), len(b)])
        order = np.lexsort((second, group))
        last = np.append(np.diff(2 * group[order] + second[order]) != 0, True)
        spelt = list(map(self.spelt.__getitem__, (3 * np.append(a, b)[order] + last * (1 + second[order])).tolist()))

        bounds = np.cumsum([0] + [len(s.encode()) for s in stretches])
        counts = [np.searchsorted(to, bounds, "right") for to in (a_to, b_to, cuts)]
        counts.append(np.append(0, np.cumsum(n_links))[counts[0]])
        for number, (one, start, end) in enumerate(zip(stretches, *(v.tolist() for v in _ranges(counts[0] + counts[1]))), len(self.groups)):
            self.numbers[one] = number
            self.groups.append(b"".join(spelt[start:end]))
        self.sizes.append(np.diff(counts).T)

    def pack(self, ids: pa.Array, texts: list[str | None]) -> dict:
        """The alignment of some documents: a list entry for each in the first columns, and
        each linked pair of ids once, with the number of documents that hold it."""
        stretches = [self.cut.split(" " + t) if t else [] for t in texts]
        if len(self.numbers) > REMEMBERED:
            self.forget()
        new = {s for own in stretches for s in own}.difference(self.numbers)
        alone = {s for s in new if s[-1].isspace() or "▁" in s}
        for some in [sorted(new - alone), *([s] for s in sorted(alone))]:
            if some:
                self.learn(some)
        found = [list(map(self.numbers.__getitem__, own)) for own in stretches]
        found = [own if all(own) else [] for own in found]
        digests = [hashlib.sha256(b"".join([self.groups[n] for n in own])[:-1]).hexdigest() if own else "" for own in found]

        self.sizes, self.links = [np.concatenate(self.sizes)], [np.concatenate(self.links)]
        row = np.repeat(np.arange(len(found)), [len(own) for own in found])
        stretch = np.array([n for own in found for n in own], np.int64)
        sizes = np.zeros((len(found), 3), np.int64)
        np.add.at(sizes, row, self.sizes[0][stretch, :3])
        # Pairs are numbered among the different stretches, then counted by document.
        used, stretch = np.unique(stretch, return_inverse=True)
        n_links = self.sizes[0][:, 3]
        starts, n_links = (np.cumsum(n_links) - n_links)[used], n_links[used]
        pairs, linked = np.unique(text.runs(self.links[0], starts, n_links), return_inverse=True)
        linked = text.runs(linked, (np.cumsum(n_links) - n_links)[stretch], n_links[stretch])
        key = np.sort(np.repeat(row, n_links[stretch]) * max(1, len(pairs)) + linked)
        heads = np.flatnonzero(np.diff(key, prepend=-1))
        times = np.diff(heads, append=len(key))
        holder, linked = np.divmod(key[heads], max(1, len(pairs)))
        return {
            "doc_id": ids.to_pylist(), "n_a": sizes[:, 0], "n_b": sizes[:, 1], "n_groups": sizes[:, 2],
            "groups_sha256": digests, "n_pairs": np.bincount(holder, minlength=len(found)),
            "pair_at": text.pack(linked), "times": text.pack(times),
            "pairs": pairs, "held": np.bincount(linked, minlength=len(pairs)),
        }


def _ranges(bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return bounds[:-1], bounds[1:]


@functools.cache
def aligner_of(byte_tokenizer: str, piece_model: str) -> Aligner:
    return Aligner(byte_tokenizer, piece_model)


DOCS = "doc_id array<long>, n_a array<long>, n_b array<long>, n_groups array<long>, groups_sha256 array<string>, n_pairs array<long>"
PACKS = f"pack long, {DOCS}, pair_at binary, times binary, pairs array<long>, held array<long>"
_LONGS = pa.list_(pa.int64())
KINDS = [pa.int64(), *[_LONGS] * 4, pa.list_(pa.string()), _LONGS, pa.binary(), pa.binary(), _LONGS, _LONGS]
RESULT = "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string"


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds up, for the documents of each pack, what the pack's pairs count in the corpus."""
    for batch in batches:
        for number in range(batch.num_rows):
            own = {c: batch.column(c)[number] for c in batch.schema.names}
            docs = {c: own[c].values for c in ("doc_id", "n_a", "n_b", "n_groups", "groups_sha256")}
            pair_at, times = text.unpack(own["pair_at"].as_py()), text.unpack(own["times"].as_py())
            totals = own["totals"].values
            count, best = np.zeros(len(own["pairs"].values), np.int64), np.zeros(len(own["pairs"].values), np.int64)
            if totals is not None:
                at = totals.field("at").to_numpy()
                count[at], best[at] = totals.field("count").to_numpy(), totals.field("best").to_numpy(zero_copy_only=False)
            offsets = np.append(0, np.cumsum(own["n_pairs"].values.to_numpy()))
            sums = [pa.array(text.row_sums(v, offsets)) for v in (times, times * best[pair_at], times * count[pair_at])]
            yield pa.RecordBatch.from_arrays(
                [docs["doc_id"], docs["n_a"], docs["n_b"], docs["n_groups"], *sums, docs["groups_sha256"]],
                [c.split()[0] for c in RESULT.split(", ")],
            )


def align_tokens(docs: DataFrame, byte_tokenizer: str, piece_model: str) -> DataFrame:
    """Aligns the tokens of every text, as given by a byte-level tokenizer and a word-piece
    model, and tells how common its linked pairs of ids are in all documents.

    Both read the text with one space in front. A group ends where tokens of both end; a link
    is a pair of tokens that overlap. Returns ``doc_id``, the numbers of tokens ``n_a`` and
    ``n_b``, ``n_groups`` and ``n_links``; ``n_best``, the links that no other of the same
    first id beats in the number of documents; ``count_sum``, those numbers added up over all
    links; and ``groups_sha256``, a digest of the groups.

    Null and empty texts, and those that the tokens don't spell exactly, have no tokens: their
    numbers are 0 and their digest is empty. Repeated rows count each time, null ids stay, and
    an empty table gives an empty result. Only ``doc_id`` and ``text`` are read.

    Documents are worked on in packs of a few megabytes, which are stored once. A pack asks
    for the count of each of its pairs once, so the commonest pair is joined to packs, not to
    documents.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner, pack = aligner_of(byte_tokenizer, piece_model), TaskContext.get().partitionId() << 32
        for batch in text.slices(batches):
            found = aligner.pack(batch.column("doc_id"), batch.column("text").to_pylist())
            yield pa.RecordBatch.from_arrays(
                [pa.array([v if isinstance(v, (int, bytes)) else list(v)], k) for v, k in zip([pack, *found.values()], KINDS)],
                ["pack", *found],
            )
            pack += 1

    spark, folder = docs.sparkSession, f"{work_dir(docs.sparkSession)}/alignment-{uuid4().hex}"
    docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, PACKS).write.parquet(folder)
    packs = spark.read.parquet(folder)

    held = packs.select(F.explode(F.arrays_zip("pairs", "held")).alias("p")).groupBy(F.col("p.pairs").alias("pair"))
    # A first id has at most as many pairs as the word-piece model has pieces.
    of_first = Window.partitionBy(F.shiftright("pair", 32))
    counts = held.agg(F.sum("p.held").alias("count")).withColumn("best", F.col("count") == F.max("count").over(of_first))
    totals = (
        packs.select("pack", F.posexplode("pairs").alias("at", "pair")).join(counts, "pair")
        .groupBy("pack").agg(F.collect_list(F.struct("at", "count", "best")).alias("totals"))
    )
    return packs.drop("held").join(totals, "pack", "left").mapInArrow(_counted, RESULT)
