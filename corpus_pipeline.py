"""From raw documents to packed training sequences.

``run`` takes the stored ``documents`` through all stages.  Every stage reads what its predecessor wrote to the shared
checkpoint folder, so a lost executor repeats no earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kernelhouse.llm import jobs, line_quality, mixing, packing, repeats, simhash
from kernelhouse.llm.common import materialize, read, unused_name


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality model rejects."""
    score = unused_name(docs, "score")
    scored = line_quality.score_quality(docs, jobs.quality_model(spark, sf_dir), into=score)
    return scored.where(F.col(score) >= jobs.QUALITY_THRESHOLD).select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return simhash.drop_near_duplicates(docs)


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that earlier documents hold; documents of which nothing is left go."""
    words, removed = unused_name(docs, "n_words"), unused_name(docs, "n_removed")
    left = repeats.remove_repeats(docs, counts=(words, removed)).where((F.col(removed) == 0) | (F.col(removed) < F.col(words)))
    if "n_chars" in docs.columns:
        left = left.withColumn("n_chars", F.when(F.col(removed) > 0, F.length("text")).otherwise(F.col("n_chars"))
                               .cast(docs.schema["n_chars"].dataType))
    return left.select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or drop documents so that each source has its share of words."""
    return mixing.mixed_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place all documents' tokens in training sequences."""
    return packing.pack(docs, jobs.tokenizer_path("word_bpe_49k.json"), end_id=2)


STAGES = [
    ("quality", keep_good),
    ("near_duplicates", drop_near_copies),
    ("repeated_passages", cut_repeats),
    ("source_mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the stored documents; returns the packed pieces."""
    docs = read(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
