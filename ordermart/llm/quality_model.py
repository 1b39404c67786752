"""A quality classifier made of two compression dictionaries.

One zstandard dictionary is trained on well-rated text and one on badly rated text. Text
compresses better with the dictionary it resembles, so the difference of the two compressed
sizes, over the text's length, tells the classes apart. A logistic curve over it, together
with the two compression ratios that give its scale, turns it into a probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Rated documents to learn from at most: half for the dictionaries, half for the curve.
SAMPLE_DOCUMENTS = 8_000
#: Pieces of text for each dictionary at most; texts are also scored in pieces of this size,
#: so that a long text doesn't serve as its own dictionary.
SAMPLE_PIECES = 4_000
PIECE_BYTES = 2_000
DICTIONARY_BYTES = 65_536
LEVEL = 3


class Model(NamedTuple):
    """Dictionaries for bad and good text, and the curve's weights with the last for 1."""

    bad: bytes
    good: bytes
    weights: tuple[float, ...]


def pieces(value: bytes | None) -> list[bytes]:
    return [value[i:i + PIECE_BYTES] for i in range(0, len(value), PIECE_BYTES)] if value else []


def train_dictionary(samples: list[bytes]) -> bytes:
    """A dictionary of the samples, or their plain text where they are too few to train on."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except zstandard.ZstdError:
        return b" ".join(samples)[-DICTIONARY_BYTES:]


@cache
def _compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    data = zstandard.ZstdCompressionDict(dictionary)
    data.precompute_compress(level=LEVEL)
    return zstandard.ZstdCompressor(
        level=LEVEL, dict_data=data, write_content_size=False, write_dict_id=False
    )


def features(value: bytes | None, bad: bytes, good: bytes) -> tuple[float, ...]:
    """Size difference and both sizes per byte, the difference over the sizes' sum, and 1."""
    parts = pieces(value)
    with_bad = sum(len(_compressor(bad).compress(p)) for p in parts)
    with_good = sum(len(_compressor(good).compress(p)) for p in parts)
    length, both = max(1, len(value or b"")), max(1, with_bad + with_good)
    gain = with_bad - with_good
    return gain / length, with_bad / length, with_good / length, gain / both, 1.0


def fit_curve(x: np.ndarray, y: np.ndarray, ridge: float = 1e-2) -> tuple[float, ...]:
    """Logistic regression by Newton's method, on standardised features."""
    mean, spread = x.mean(axis=0), x.std(axis=0)
    mean[-1], spread[-1] = 0, 1
    spread = np.maximum(spread, 1e-6)
    scaled, weights = (x - mean) / spread, np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(scaled @ weights, -30, 30)))
        slope = scaled.T @ (p - y) + ridge * weights
        bend = (scaled * (p * (1 - p))[:, None]).T @ scaled + ridge * np.eye(len(weights))
        weights = weights - np.linalg.solve(bend, slope)
    weights = weights / spread
    weights[-1] -= (weights[:-1] * mean[:-1]).sum()
    return tuple(weights.tolist())


def held_out(doc_id: str = "doc_id", folds: int = 3) -> Column:
    """Whether a document is kept from learning: one in ``folds`` by its id's checksum."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds == 1, F.lit(False))


def fit(docs: DataFrame, labels: DataFrame) -> Model | None:
    """Learns from a fixed sample of the rated documents that are not held out; None when
    one of the two ratings is missing among them."""
    rated = (
        labels.where(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out())
        .groupBy("doc_id").agg(F.min("quality").cast("int").alias("quality"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE_DOCUMENTS)
        .withColumn("for_curve", F.pmod(F.xxhash64(F.lit(1), "doc_id"), F.lit(2)) == 1)
    )
    sample = docs.select("doc_id", F.col("text").cast("binary").alias("text")).join(rated, "doc_id")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for value, quality in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                yield pa.RecordBatch.from_pydict({"quality": pa.array([quality] * len(p := pieces(value)), pa.int32()), "piece": pa.array(p, pa.binary())})

    cuts = sample.where(~F.col("for_curve")).select("text", "quality").mapInArrow(cut, "quality int, piece binary")
    dictionaries = [
        train_dictionary([bytes(r["piece"]) for r in cuts.where(F.col("quality") == quality)
                          .orderBy(F.xxhash64("piece"), "piece").limit(SAMPLE_PIECES).collect()])
        for quality in (0, 1)
    ]

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [features(t, *dictionaries) for t in batch.column(0).to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array(rows, pa.list_(pa.float64())), batch.column(1)], ["x", "quality"])

    rows = sample.where("for_curve").select("text", "quality").mapInArrow(measure, "x array<double>, quality int").collect()
    x, y = np.array([r["x"] for r in rows]), np.array([r["quality"] for r in rows], float)
    if not all(dictionaries) or len(set(y.tolist())) < 2:
        return None
    return Model(*dictionaries, fit_curve(x, y))


def score(docs: DataFrame, model: Model | None) -> DataFrame:
    """``doc_id``, ``held_out``, ``score`` (the chance of a good rating) and ``predicted``.

    Reads the whole ``text`` of every row and nothing else of it. Null and empty texts
    compress to nothing and get the score that the curve has there; without a model every
    score is 0.5. Repeated rows give repeated results and an empty table an empty one.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = np.full(batch.num_rows, 0.5)
            if model:
                x = np.array([features(t, model.bad, model.good) for t in batch.column("text").to_pylist()])
                scores = 1 / (1 + np.exp(-np.clip(x @ np.array(model.weights), -30, 30)))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("held_out"), pa.array(scores)], ["doc_id", "held_out", "score"]
            )

    scored = docs.select(
        F.col("doc_id").cast("long"), held_out().alias("held_out"), F.col("text").cast("binary").alias("text")
    ).mapInArrow(run, "doc_id long, held_out boolean, score double")
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
