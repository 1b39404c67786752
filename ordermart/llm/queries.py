"""One job per corpus operator, over the Parquet tables of a folder.

Each takes ``(spark, folder)`` and works on the whole of its table.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.llm import (
    alignment, language_model, mixing, neighbours, packing, pages, private_data, quality_model, quality_rules, repeats,
    simhash, substrings, vector_codes,
)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def one_in(folds: int) -> Column:
    """One document in ``folds``, by the checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == 1


def tokenizer(name: str) -> str:
    """A tokenizer in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def word_tokenizer() -> str:
    return tokenizer("word_bpe_49k.json")


def substring_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Words left of each document without runs of 20 words that stand earlier."""
    return substrings.remove_substrings(_table(spark, folder, "documents")).drop("kept")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The chance that a document is well rated, learnt from two thirds of the ratings."""
    docs = _table(spark, folder, "documents")
    return quality_model.score(docs, quality_model.fit(docs, _table(spark, folder, "labels")))


def repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes left of each document without strings of 100 bytes that stand earlier."""
    return repeats.remove_repeats(_table(spark, folder, "documents")).drop("spans")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every vector whose id is divisible by 20."""
    return neighbours.nearest(_table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0, 20)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in sequences of at most 2,048 tokens."""
    return packing.pack(_table(spark, folder, "documents"), word_tokenizer())


def page_text(spark: SparkSession, folder: str) -> DataFrame:
    """The article of every web page."""
    return pages.extract(_table(spark, folder, "pages"))


def repetition_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Repetition measures of every document and whether it is good enough to keep."""
    return quality_rules.quality_rules(_table(spark, folder, "documents"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its fingerprint and group of near-duplicates."""
    return simhash.simhash_groups(_table(spark, folder, "documents"))


def text_chances(spark: SparkSession, folder: str) -> DataFrame:
    """Language-model scores of every document, learnt from four fifths of them."""
    return language_model.score_texts(_table(spark, folder, "documents"), one_in(5))


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's slot in an order that mixes the sources evenly."""
    return mixing.mix(_table(spark, folder, "documents")).select("doc_id", "source", "block", "slot", "place")


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two tokenizers lie to each other in every document."""
    return alignment.align_tokens(
        _table(spark, folder, "documents"), tokenizer("byte_bpe_50k.json"), tokenizer("piece_bpe_32k.model")
    )


def compressed_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Every vector as a code of eight entry numbers, with what the code loses."""
    return vector_codes.compress(_table(spark, folder, "embeddings"))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Addresses, card and phone numbers in every document."""
    return private_data.find_private_data(_table(spark, folder, "documents"))
