"""From raw documents to packed training sequences, in five stages.

Each stage takes ``(spark, docs, folder)``. All but the last return documents with the same
columns; ``run`` stores each result and reads it again, so a lost executor costs one stage.
Other columns of the documents stay as they are, whatever their names; sources that are null
count as one. An empty table gives an empty result in every stage. Whole texts are judged,
however long.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordermart.llm import mixing, packing, quality_rules, queries, simhash, substrings
from ordermart.session import work_dir


def drop_repetitive(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the repetition rules keep. Null and empty texts go; repeated rows get
    equal verdicts."""
    return quality_rules.accepted(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The document with the smallest id of each group of near-duplicates. Of rows with equal
    id and text one stays."""
    groups = simhash.simhash_groups(docs)
    dropped = groups.where(F.col("doc_id") != F.col("component_id")).select("doc_id").hint("shuffle_hash")
    alike = Window.partitionBy("doc_id", "_text").orderBy("doc_id")
    kept = docs.join(dropped, "doc_id", "left_anti").withColumn("_text", F.xxhash64("text"))
    return kept.withColumn("_copy", F.row_number().over(alike)).where("_copy = 1").select(docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without runs of 20 words that stand earlier; those left empty go. The first
    of several places, by id and then position, keeps its words."""
    others = {c: f"_carried_{i}" for i, c in enumerate(docs.columns) if c not in ("doc_id", "text", "n_chars")}
    cut = substrings.remove_substrings(docs.withColumnsRenamed(others), carry=tuple(others.values()), own_spaces=True)
    cut = cut.where(F.col("n_removed") < F.greatest("n_words", F.lit(1))).select(
        "doc_id", F.col("kept").alias("text"), F.length("kept").cast("long").alias("n_chars"), *others.values()
    )
    return cut.withColumnsRenamed({new: old for old, new in others.items()}).select(docs.columns)


def mixed_order(docs: DataFrame) -> DataFrame:
    """``doc_id, slot, place`` of each document in an order that mixes the sources evenly."""
    return mixing.mix(docs).groupBy("doc_id").agg(F.min("slot").alias("slot"), F.min("place").alias("place"))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, in an order that mixes the sources evenly; sources that run out leave
    their share to the others."""
    slots = mixed_order(docs).withColumnsRenamed({"slot": "_slot", "place": "_place"})
    return docs.join(slots.hint("shuffle_hash"), "doc_id", "left").orderBy("_slot", "_place").select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Each document's pieces and their places in sequences of 2,048 tokens, which are
    numbered in the mixed order. It is worked out again, as stored rows have no order."""
    return packing.pack(docs, queries.word_tokenizer(), order=mixed_order(docs))


STAGES = [
    ("quality rules", drop_repetitive),
    ("near-duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("source mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Applies all stages to the folder's documents; results lie under the working folder."""
    out = f"{work_dir(spark)}/corpus-{uuid4().hex}"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{out}/{number}")
        docs = spark.read.parquet(f"{out}/{number}")
    return docs
