"""From raw documents to packed training sequences.

``run(spark, tables_dir)`` passes the documents through the stages below.
Each stage's result is written as Parquet in the shared folder and read again
as the next one's input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from demandlab.llm import credentials, mixing, near_duplicates, packing, toxicity
from demandlab.llm.queries import in_test_fold
from demandlab.llm.storage import stored


OUTPUT_SHARDS = 8


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops the documents that a classifier fitted on the labels predicts to be toxic."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").where(~in_test_fold())
    return toxicity.drop_toxic(docs, toxicity.fit_toxicity(docs, labels))


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of near-duplicates."""
    return near_duplicates.drop_near_duplicates(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replaces credentials in the texts; every document stays."""
    return credentials.mask_secrets(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Takes words of every source in proportion to its weight, some sources more than once.

    Beside the documents' columns it says which output shard drew a stretch of words and whether a document ends there.
    """
    return mixing.mixed_texts(docs, shards=OUTPUT_SHARDS)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Places the token pieces of all texts, with their ids, in training sequences of their output shard."""
    return packing.pack_documents(docs, with_ids=True, ends="ends_document", within="mix_shard")


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("secrets", mask_secrets),
    ("mixing", mix_sources),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table of ``sf_dir``; returns the packed pieces with their token ids."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
