"""The operators applied to whole tables: each function takes a session and the folder of the tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from demandlab.llm import (
    mixing, near_duplicates, neighbours, packing, pieces, sharding, token_counts, toxicity,
)
from demandlab.llm.storage import stored


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def mix_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words each document gives to a mix of its sources in proportion 3 : 1 : 2, half as large again as the corpus.

    The words are counted in the mixed texts.
    """
    documents = _table(spark, tables_dir, "documents").select(
        "doc_id", "source", "text", mixing.word_count(F.col("text")).alias("size"))
    sized = stored(documents.drop("text"), "sizes")
    targets = stored(mixing.source_targets(sized), "targets")
    taken = mixing.mix_sources(documents, targets, sizes=sized).groupBy("doc_id").agg(F.sum(mixing.word_count(F.col("text"))).alias("taken"))
    return (sized.join(taken, "doc_id", "left").alias("d")
            .join(targets.alias("t"), F.col("d.source").eqNullSafe(F.col("t.source")))
            .select("doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken")))


def pack_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place of every piece of every document in training sequences of 2048 tokens, and a checksum of the ids placed there."""
    packed = packing.pack_documents(_table(spark, tables_dir, "documents"), with_ids=True)
    return packed.withColumn("ids_crc32", packing.ids_checksum(F.col("ids"))).drop("ids")


def token_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds 4096 tokens."""
    return token_counts.count_tokens(_table(spark, tables_dir, "documents"))


def piece_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document's pieces and of the text that they give back."""
    encoded = pieces.encode_pieces(_table(spark, tables_dir, "documents"))
    return pieces.decode_pieces(encoded.select("doc_id", "ids")).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def shard_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents in 8 shards of a hash tree, beside the shard each would have with a ninth."""
    shards = sharding.assign_shards(_table(spark, tables_dir, "documents"), sharding.even_shards(8), sharding.even_shards(9))
    text = F.coalesce("text", F.lit(""))
    return shards.select("doc_id", (F.octet_length(text).cast("long") + 1).alias("size"),
                         F.crc32(text.cast("binary")).alias("text_crc32"), F.lit("key").alias("law"), "shard", "slot", "grown_shard")


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share four fifths of their 4-word shingles, directly or through others."""
    return near_duplicates.near_duplicates(_table(spark, tables_dir, "documents"), shingle_words=4, percent=80)


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 5 nearest other vectors of every fiftieth embedding."""
    return neighbours.nearest_neighbours(_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 50 == 0)


def in_test_fold(doc_id: str = "doc_id") -> Column:
    """Every fifth document by checksum of its id, whose labels no model sees."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, by a model fitted on the labels outside the test fold."""
    documents = _table(spark, tables_dir, "documents")
    model = toxicity.fit_toxicity(documents, _table(spark, tables_dir, "labels").where(~in_test_fold()))
    return toxicity.score_toxicity(documents, model).select(
        "doc_id", in_test_fold().alias("held_out"), "score", "predicted")
