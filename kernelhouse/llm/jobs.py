"""Corpus jobs: each takes a session and the folder of stored tables and returns the result.

Rows to learn from are told apart from held-out rows by a checksum of the document id, so that every run and every
later evaluation agree on them.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kernelhouse.llm import (chat, hmm, interleaving, language, line_quality, manifest, mixing, packing, prefix_forest, projection_forest,
                             repeats, resampling, simhash)
from kernelhouse.llm.common import read

QUALITY_THRESHOLD = 0.3  # documents scoring below it are bad


def tokenizer_path(name: str) -> str:
    """A tokenizer file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def id_remainder(modulus: int) -> Column:
    """CRC-32 of the document id as text, modulo ``modulus``."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % modulus


def simhash_groups(spark: SparkSession, base: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(read(spark, base, "documents")).drop("text_key")


def nearest_vectors(spark: SparkSession, base: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one."""
    vectors = read(spark, base, "embeddings")
    return prefix_forest.nearest(vectors, vectors.where("vec_id % 20 = 0"), k=20)


def vector_groups(spark: SparkSession, base: str) -> DataFrame:
    """Links and group of every vector among those of cosine 0.9 or more."""
    return projection_forest.near_duplicates(read(spark, base, "embeddings"), threshold=0.9)


def packed_sequences(spark: SparkSession, base: str) -> DataFrame:
    """Every document's tokens packed into sequences of 4096."""
    return packing.pack(read(spark, base, "documents"), tokenizer_path("word_bpe_49k.json"), end_id=2)


def text_likelihoods(spark: SparkSession, base: str) -> DataFrame:
    """Log-probability of every text under the latent-state model and under plain word counts."""
    return hmm.score_texts(read(spark, base, "documents").withColumn("held_out", id_remainder(7) == 2))


def source_mix(spark: SparkSession, base: str) -> DataFrame:
    """Words that the mix takes from every document, with its source's size and target."""
    return (mixing.mix(read(spark, base, "documents"))
            .select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source", "copies"))


def passages_removed(spark: SparkSession, base: str) -> DataFrame:
    """What is left of every document without passages of 50 words that earlier documents hold."""
    left = repeats.remove_repeats(read(spark, base, "documents").select("doc_id", "text"))
    words = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), "[\\x20\\x09-\\x0D]+", " "))
    return left.select("doc_id", "n_words", "n_removed", F.sha2(words.cast("binary"), 256).alias("kept_sha256"))


def languages(spark: SparkSession, base: str) -> DataFrame:
    """Predicted language of every document."""
    docs = read(spark, base, "documents")
    trees = language.learn_languages(docs.where(id_remainder(4) != 2))
    return language.identify_languages(docs, trees).select(
        "doc_id", F.coalesce(id_remainder(4) == 2, F.lit(True)).alias("held_out"), "lang_pred", "score")


def quality_model(spark: SparkSession, base: str) -> dict:
    """The line model, fitted on marked documents that are not held out."""
    return line_quality.learn_quality(read(spark, base, "documents"),
                                      read(spark, base, "labels").where(id_remainder(5) != 0))


def quality_scores(spark: SparkSession, base: str) -> DataFrame:
    """Quality of every document."""
    docs = read(spark, base, "documents").select("doc_id", "text")
    return line_quality.score_quality(docs, quality_model(spark, base)).select(
        "doc_id", F.coalesce(id_remainder(5) == 0, F.lit(True)).alias("held_out"), "score",
        (F.col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted"))


def chat_digests(conversations: DataFrame) -> DataFrame:
    """Format all conversations and report, read back from the token ids, what each one says and trains on."""
    file = tokenizer_path("byte_bpe_50k.json")
    return chat.read_back(chat.format_conversations(conversations, file), file)


def mixed_shards(spark: SparkSession, base: str) -> DataFrame:
    """Shard and slot of every document, so that 8 shards of as many documents hold the same mixture of sources."""
    text = F.coalesce("text", F.lit("")).cast("binary")
    docs = read(spark, base, "documents").select("doc_id", "source", (F.octet_length(text) + 1).cast("long").alias("size"),
                                                 F.crc32(text).alias("text_crc32"))
    return interleaving.interleave(docs, shards=8).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "source")


def benchmark_like(spark: SparkSession, base: str) -> DataFrame:
    """Weight and score of every document by its likeness to the benchmark, and the rank of those drawn."""
    return (resampling.resample(read(spark, base, "documents"), read(spark, base, "benchmark"))
            .select("doc_id", "n_features", "weight", "score", "rank", "n_words"))


def manifest_checks(docs: DataFrame, found: str) -> DataFrame:
    """The manifest of ``docs``, and whether the texts in column ``found`` still lead to its root."""
    leaf = manifest.leaf_digest()
    claimed = F.when(~F.col(found).eqNullSafe(F.col("text")), manifest.leaf_digest(text=F.col(found))).otherwise(leaf)
    return manifest.prove(docs.select("doc_id", "source", leaf.alias("leaf"), claimed.alias("claimed"))).select(
        "doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified", "source")
