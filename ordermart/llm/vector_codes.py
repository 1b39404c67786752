"""Compressing vectors into short codes, with a search tree over each codebook.

Vectors are taken as integers and cut into equal parts. Each part is replaced by the number
of the nearest entry in its position's codebook, and the codebooks are fitted in rounds of
assignment and averaging. All distances, sums and averages are exact integers, so the result
doesn't depend on how Spark deals out the rows.

The nearest entry comes from a geometric near-neighbour access tree. A node picks a few
entries as split points and gives each of the others to the nearest one. It keeps, for each
split point and each child, the range of distances between them. A part's distance to a split
point then rules out a whole child when no distance in the range could lie nearer than the
best entry so far. Roots are rounded against ruling out, and a possible tie is never ruled out.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Entries that a tree node splits by, and up to how many it compares without a further node.
SPLITS = 4
#: Components up to this size keep every sum of squares within 64 bits.
LARGEST = 1 << 14
#: Copies of each label's total, so that the rows of a frequent label are joined in many tasks.
SALTS = 32
MORE = 1 + 2.0**-50


def squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared distances between all rows of two integer matrices."""
    out = np.zeros((len(a), len(b)), np.int64)
    for x, y in zip(a.T, b.T):
        out += (x[:, None] - y) ** 2
    return out


class AccessTree:
    """The nearest of some entries for many parts at once."""

    def __init__(self, entries: np.ndarray, numbers: np.ndarray | None = None):
        self.numbers = np.arange(len(entries)) if numbers is None else numbers
        own = entries[self.numbers]
        between = squares(own, own)
        picked = [0]  # each split point lies as far as can be from those before
        while len(picked) < min(SPLITS, len(own)):
            picked.append(int(between[picked].min(axis=0).argmax()))
            if picked[-1] in picked[:-1]:  # the rest are copies
                picked.pop()
                break
        self.splits, self.points = self.numbers[picked], own[picked]
        rest = np.setdiff1d(np.arange(len(own)), picked)
        owner = between[picked][:, rest].argmin(axis=0)
        self.children = []
        for child in range(len(picked)):
            members = rest[owner == child]
            if len(members):
                roots = np.sqrt(between[picked][:, members].astype(float))
                below = AccessTree(entries, self.numbers[members])
                self.children.append((roots.min(axis=1) / MORE, roots.max(axis=1) * MORE, below))

    def search(self, parts: np.ndarray, best: np.ndarray, nearest: np.ndarray, rows: np.ndarray) -> None:
        """Improves the least squared distance and the entry's number for some of the parts;
        ties go to the lower number."""
        distances = squares(parts[rows], self.points)
        for number, distance in zip(self.splits, distances.T):
            better = (distance < best[rows]) | (distance == best[rows]) & (number < nearest[rows])
            best[rows[better]], nearest[rows[better]] = distance[better], number
        roots = np.sqrt(distances.astype(float))
        for least, most, child in self.children:
            reach = np.sqrt(best[rows].astype(float))[:, None] * MORE
            beyond = roots > (most + reach) * MORE
            within = least > (roots * MORE + reach) * MORE
            maybe = ~(beyond | within).any(axis=1)
            if maybe.any():
                child.search(parts, best, nearest, rows[maybe])

    def nearest(self, parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        best = np.full(len(parts), np.iinfo(np.int64).max)
        number = np.zeros(len(parts), np.int64)
        self.search(parts, best, number, np.arange(len(parts)))
        return number, best


def whole_parts(column: pa.Array, parts: int, scale: int) -> np.ndarray:
    """Vectors as integers, by row, part and place in it."""
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    if np.abs(values).max(initial=0) > LARGEST:
        raise ValueError(f"components beyond {LARGEST} can't be compressed exactly")
    return np.floor(values * scale).astype(np.int64).reshape(len(column), parts, -1)


def finite(vector: str) -> Column:
    """Whether a vector is there and all its components are finite numbers."""
    whole = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(whole & (F.size(vector) > 0), F.lit(False))


def _assigned(batches: Iterator[pa.RecordBatch], books: np.ndarray, scale: int) -> Iterator[tuple]:
    """Each batch with its integer parts, their entries and their squared distances."""
    trees = [AccessTree(book) for book in books]
    for batch in batches:
        if batch.num_rows:
            x = whole_parts(batch.column("vector"), len(books), scale)
            found = [tree.nearest(x[:, part]) for part, tree in enumerate(trees)]
            yield batch, x, np.stack([f[0] for f in found], axis=1), np.stack([f[1] for f in found], axis=1)


def _sums(books: np.ndarray, scale: int) -> Callable:
    """Sums and numbers of the parts given to each entry, a row for each component."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals, counts = np.zeros(books.shape, np.int64), np.zeros(books.shape[:2], np.int64)
        for _, x, entries, _ in _assigned(batches, books, scale):
            for part in range(len(books)):
                np.add.at(totals[part], entries[:, part], x[:, part])
                counts[part] += np.bincount(entries[:, part], minlength=books.shape[1])
        used = np.flatnonzero(np.repeat(counts.ravel(), books.shape[2]))
        yield pa.RecordBatch.from_arrays(
            [pa.array(used), pa.array(totals.ravel()[used]), pa.array(counts.ravel()[used // books.shape[2]])],
            ["component", "total", "n"],
        )

    return run


def fit(vectors: DataFrame, parts: int, entries: int, rounds: int, scale: int) -> np.ndarray | None:
    """The codebooks, by part, entry and place, of rows ``id, vector``. The driver only gets
    the first vectors and the sums of each round, whose number the codebooks fix."""
    first = vectors.orderBy("id", "vector").limit(entries).select("vector").toArrow().column(0).combine_chunks()
    if not len(first):
        return None
    books = np.ascontiguousarray(whole_parts(first, parts, scale).swapaxes(0, 1))
    for _ in range(rounds):
        sums = vectors.mapInArrow(_sums(books, scale), "component long, total long, n long")
        sums = sums.groupBy("component").agg(F.sum("total").alias("total"), F.sum("n").alias("n")).toArrow()
        component, total, n = (sums.column(c).to_numpy() for c in ("component", "total", "n"))
        books = books.copy()
        books.ravel()[component] = total // n
    return books


def compress(rows: DataFrame, parts: int = 8, entries: int = 16, rounds: int = 6, scale: int = 4096) -> DataFrame:
    """Codes of all vectors in ``vec_id, embedding, label``, by codebooks fitted to all of them.

    A component x counts as the integer floor(scale * x). The codebooks begin with the parts
    of the ``entries`` vectors of smallest id. Returns ``vec_id``; ``code``, two hex digits for
    each part; ``error``, the squared distance between the vector and what its code stands
    for; ``label_error``, the sum of the errors of an equal label, where null is one too; and
    ``codebooks_sha256``, a digest of the codebooks.

    Vectors that are null, empty or hold null or non-finite components are left out. So are
    those of another length than the one of smallest id. Repeated rows count each time, a null
    id comes first, and fewer vectors than entries give smaller codebooks. An empty table gives
    an empty result. A component beyond 16,384 or a length that can't be cut evenly is an error.
    """
    kept = rows.where(finite("embedding")).select(
        F.col("vec_id").cast("long").alias("id"), F.col("embedding").alias("vector"), "label"
    )
    length = kept.select("id", F.size("vector").alias("n"), "vector").orderBy("id", "vector").select("n").first()
    kept = kept.where(F.size("vector") == (length.n if length else 0))
    books = fit(kept, parts, entries, rounds, scale)
    digest = hashlib.sha256(b"" if books is None else ",".join(map(str, books.ravel().tolist())).encode()).hexdigest()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, _, codes, errors in _assigned(batches, books, scale) if books is not None else ():
            digits = codes.astype(np.uint8).tobytes().hex()
            width = 2 * parts
            yield pa.RecordBatch.from_arrays([
                batch.column("id"), pa.array([digits[i:i + width] for i in range(0, len(digits), width)]),
                pa.array(errors.sum(axis=1)), batch.column("label"),
            ], ["vec_id", "code", "error", "label"])

    kind = rows.schema["label"].dataType.simpleString()
    coded = kept.mapInArrow(run, f"vec_id long, code string, error long, label {kind}")
    totals = coded.groupBy("label").agg(F.sum("error").alias("label_error")).withColumnRenamed("label", "_label")
    totals = totals.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    salted = coded.withColumn("_salt", F.pmod(F.xxhash64("vec_id", "code"), F.lit(SALTS)).cast("int"))
    return salted.join(
        totals, F.col("label").eqNullSafe(F.col("_label")) & (salted["_salt"] == totals["_salt"])
    ).select("vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
