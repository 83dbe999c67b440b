"""From raw documents to training sequences.

Five stages, each over all that the one before kept: quality rules, deletion of
repeated passages, removal of near duplicates and of documents with benchmark
passages, and packing into sequences of token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.decontamination import drop_leaks
from tessera.llm.line_dedup import drop_repeated_passages
from tessera.llm.near_dedup import drop_near_duplicates
from tessera.llm.packing import pack_documents
from tessera.llm.quality import keep_documents
from tessera.llm.tokens import tokenizer_file
from tessera.sources.storage import fresh_folder
from tessera.sources.tables import read_table


def good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return keep_documents(docs)


def without_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without later copies of passages; one that consists of such
    copies alone is dropped."""
    changed = drop_repeated_passages(docs)
    left = changed.filter((F.col("removed_lines") == 0) | F.col("text").rlike(r"\S"))
    return left.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of every group of near duplicates."""
    return drop_near_duplicates(docs)


def without_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents into which no item of the ``benchmark`` table leaked."""
    return drop_leaks(docs, read_table(spark, folder, "benchmark"))


def packed_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pieces of the documents with their ids and place in the sequences."""
    return pack_documents(docs, tokenizer_file("byte_bpe_50k.json"))


STAGES = [
    ("quality rules", good_documents),
    ("line dedup", without_repeated_passages),
    ("near-duplicate removal", without_near_duplicates),
    ("benchmark decontamination", without_benchmark),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Run all stages over the ``documents`` table; each result is stored in
    the session's shared work folder, from where the next stage reads it."""
    docs = read_table(spark, folder, "documents")
    target = fresh_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES, 1):
        path = f"{target}/{number}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
