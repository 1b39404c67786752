"""Nearest neighbours by inner product, with cross-polytope hashing.

A table turns every vector by a pseudo-random rotation, three rounds of random signs and a
fast Hadamard transform, and files it under the nearest signed axis. A query looks under
its nearest axes in every table, and all vectors it finds there are compared exactly.

Vectors of unequal length get one more coordinate that brings them to the same length, so
that the nearest direction is the largest inner product. Buckets are cut into blocks by
their measured sizes, so neither a crowded axis nor a large query set meets in one task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TABLES = 8
#: How many axes a query looks under is fitted to find this share of the neighbours, on a
#: sample of at most so many vectors, some of which are queries. Every row is indexed.
FOUND = 0.97
SAMPLE_ROWS = 4_000
SAMPLE_QUERIES = 400
BLOCK_ROWS = 20_000
SEED = 11


def rotate(vectors: np.ndarray, table: int) -> np.ndarray:
    """The vectors, padded to a power of two, after the table's pseudo-rotation."""
    size = 1 << max(0, (vectors.shape[1] - 1).bit_length())
    signs = np.random.default_rng([SEED, table]).choice([-1.0, 1.0], (3, size))
    out = np.zeros((len(vectors), size))
    out[:, :vectors.shape[1]] = vectors
    for sign in signs:
        out *= sign
        step = 1
        while step < size:
            halves = out.reshape(len(out), -1, 2, step)
            out = np.stack([halves[:, :, 0] + halves[:, :, 1], halves[:, :, 0] - halves[:, :, 1]], axis=2)
            out = out.reshape(len(vectors), size)
            step *= 2
        out /= np.sqrt(size)
    return out


def nearest_axes(vectors: np.ndarray, table: int, count: int) -> np.ndarray:
    """The numbers of each vector's nearest signed axes; the negative ones come second."""
    turned = rotate(vectors, table)
    both = np.concatenate([turned, -turned], axis=1)
    return np.argpartition(-both, min(count, both.shape[1]) - 1, axis=1)[:, :count]


def _lengthened(x: np.ndarray, longest: float | None, query: bool) -> np.ndarray:
    """Filed vectors brought to one length by a further coordinate, which is 0 in queries."""
    if not longest:
        return x
    rest = np.zeros(len(x)) if query else np.sqrt(np.maximum(longest**2 - (x * x).sum(axis=1), 0))
    return np.concatenate([x, rest[:, None]], axis=1)


def fit_probes(sample: np.ndarray, rows: int, k: int, longest: float | None) -> float:
    """The share of its axes that a query must look under in each table.

    A sample's neighbours are farther off than those among all rows, so the nearest
    ``k * sample / rows`` stand for the ``k`` nearest (one at least, which errs to the safe
    side). For each, the best place of its axis in the query's order over all tables is the
    share that finds it.
    """
    if rows <= k + 1:
        return 1.0
    queries = sample[:SAMPLE_QUERIES]
    products = queries @ sample.T
    np.fill_diagonal(products, -np.inf)
    near = min(len(sample) - 1, max(1, round(k * len(sample) / rows)))
    found = np.argpartition(-products, near - 1, axis=1)[:, :near]
    needed = np.ones(found.shape)
    for table in range(TABLES):
        filed = nearest_axes(_lengthened(sample, longest, False), table, 1)[:, 0]
        turned = rotate(_lengthened(queries, longest, True), table)
        order = np.argsort(np.argsort(-np.concatenate([turned, -turned], axis=1), axis=1), axis=1)
        place = np.take_along_axis(order, filed[found], axis=1)
        needed = np.minimum(needed, (place + 1) / order.shape[1])
    return float(np.quantile(needed, FOUND))


def usable(vector: str) -> Column:
    """Whether a vector has only finite components and one that isn't zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def _filed(vectors: DataFrame, probed: float | None, longest: float | None) -> DataFrame:
    """A row for each table and axis that a vector is filed (or, with ``probed``, looked
    for) under."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            x = _lengthened(_matrix(batch.column(1)), longest, probed is not None)
            axes = 2 << max(0, (x.shape[1] - 1).bit_length())
            count = 1 if probed is None else max(1, int(np.ceil(probed * axes)))
            for table in range(TABLES):
                near = nearest_axes(x, table, count)
                row = pa.array(np.repeat(np.arange(len(x)), near.shape[1]))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(near.ravel() + table * axes, pa.int32()), batch.column(0).take(row), batch.column(1).take(row)],
                    ["bucket", "id", "vector"],
                )

    return vectors.mapInArrow(run, "bucket int, id long, vector array<double>")


def _blocks(filed: DataFrame, name: str) -> DataFrame:
    sizes = filed.groupBy("bucket").agg(F.count(F.lit(1)).alias("n"))
    return sizes.select("bucket", F.ceil(F.col("n") / BLOCK_ROWS).cast("int").alias(name))


def nearest(vectors: DataFrame, queries: Column, k: int = 20) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` largest inner products that each row
    chosen by the condition ``queries`` has with other rows, ties to the smaller id.

    Reads ``vec_id`` and ``embedding``. Rows without an id, and vectors that are null,
    empty, zero, hold null or non-finite components, or have another dimension than most,
    take no part. A query is never its own neighbour; other copies of its vector are. An
    empty table gives an empty result.
    """
    clean = vectors.withColumn("_query", queries).select(
        F.col("vec_id").cast("long").alias("id"), F.col("embedding").cast("array<double>").alias("vector"), "_query"
    ).where(usable("vector") & F.col("id").isNotNull())
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x))
    sizes = clean.groupBy(F.size("vector").alias("d")).agg(
        F.count(F.lit(1)).alias("n"), F.max(length).alias("longest"), F.min(length).alias("shortest")
    ).orderBy(F.desc("n"), "d").first()
    if sizes is None:
        return clean.select(
            F.col("id").alias("query_id"), F.lit(1).alias("rank"), F.col("id").alias("vec_id"), F.lit(0.0).alias("score")
        )
    clean = clean.where(F.size("vector") == sizes["d"])
    longest = sizes["longest"] if sizes["longest"] > sizes["shortest"] * 1.0001 else None
    filed = _filed(clean.select("id", "vector"), None, longest)
    sample = clean.orderBy(F.xxhash64("id"), "id").limit(SAMPLE_ROWS).select("vector").collect()
    probed = fit_probes(np.array([r["vector"] for r in sample]), sizes["n"], k, longest)
    asked = _filed(clean.where("_query").select("id", "vector"), probed, longest)
    blocks = _blocks(filed, "file_blocks").join(_blocks(asked, "query_blocks"), "bucket")

    def spread(rows: DataFrame, own: str, other: str) -> DataFrame:
        """Each row in one block of its own side and against every block of the other."""
        return rows.join(blocks, "bucket").select(
            "bucket", F.pmod(F.xxhash64("id"), F.col(own)).cast("int").alias(own),
            F.explode(F.sequence(F.lit(0), F.col(other) - 1)).alias(other), "id", "vector",
        ).groupBy("bucket", "file_blocks", "query_blocks")

    def compare(query: pa.Table, found: pa.Table) -> pa.Table:
        ids, query_ids = (t.column("id").to_numpy() for t in (found, query))
        out = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
        if len(ids) and len(query_ids):
            x, y = (_matrix(t.column("vector").combine_chunks()) for t in (found, query))
            for start in range(0, len(y), 256):
                part, own = y[start:start + 256], query_ids[start:start + 256]
                out.append(_best(part, own, x, ids, k))
        return pa.table({n: np.concatenate(c) for n, c in zip(("query_id", "vec_id", "score"), zip(*out))})

    found = spread(asked, "query_blocks", "file_blocks").cogroup(
        spread(filed, "file_blocks", "query_blocks")
    ).applyInArrow(compare, "query_id long, vec_id long, score double").distinct()
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score"
    )


def _best(queries: np.ndarray, own: np.ndarray, x: np.ndarray, ids: np.ndarray, k: int) -> tuple:
    """The k best rows of a block for each query, with all ties of the last."""
    products = queries @ x.T
    products[own[:, None] == ids] = -np.inf
    last = np.partition(products, -k, axis=1)[:, -k] if len(ids) > k else np.full(len(own), -np.inf)
    # The margin covers rounding in the matrix product.
    query, row = np.nonzero((products > -np.inf) & (products >= (last - 1e-9 * (1 + np.abs(last)))[:, None]))
    # The same order of summation for every pair, so copies of a vector tie exactly.
    score = (queries[query] * x[row]).sum(axis=1)
    order = np.lexsort((ids[row], -score, query))
    query, row, score = query[order], row[order], score[order]
    nth = np.arange(len(query)) - np.searchsorted(query, query)
    return own[query[nth < k]], ids[row[nth < k]], score[nth < k]
