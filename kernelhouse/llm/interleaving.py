"""Dealing documents into shards that all hold the same mixture of sources.

Documents are shuffled by a seeded hash and ranked within their source.  A document's rank as a fraction of its source
places it between 0 and 1; in the order of these places every source is spread evenly, so the order can be cut anywhere
and each piece still holds the sources in their overall proportions.  Both orders are numbered across sorted partitions:
no source, however large, has to fit into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kernelhouse.llm.common import materialize, unused_name
from kernelhouse.operators.joins import bounded_broadcast
from kernelhouse.operators.sequence import assign_sequence

SEED = 42


def interleave(docs: DataFrame, shards: int, seed: int = SEED) -> DataFrame:
    """``docs`` with ``shard``, from 0 to ``shards - 1``, and ``slot``, the row's place in its shard, without gaps from 0.

    Shards differ by one row at most.  Any run of slots holds the sources in nearly their overall proportions; null is
    a source like any other.  Reruns agree, and another ``seed`` shuffles anew.  Rows that share a ``doc_id`` are ordered
    by their other columns; fully equal rows are interchangeable.  An empty table gives an empty result.

    All columns travel with their row through two sorts, so leave out long texts that the result does not need.  If
    ``docs`` has a ``shard`` or ``slot`` of its own, the new column's name gets ``_`` appended.
    """
    shard, slot = unused_name(docs, "shard"), unused_name(docs, "slot")
    comparable = [F.col(f"`{f.name}`") for f in docs.schema if "map<" not in f.dataType.simpleString()]
    rows = materialize(docs.select(
        F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("document"), F.col("source").alias("origin"),
        F.xxhash64("doc_id", F.lit(seed)).alias("shuffled"), F.xxhash64(*comparable).alias("tie")))
    ranked = assign_sequence(rows, ["origin", "shuffled", "document.doc_id", "tie"], "rank", start=0)
    sources = materialize(ranked.groupBy(F.col("origin").alias("of")).agg(F.min("rank").alias("first"), F.count("*").alias("held")))
    total = sources.agg(F.sum("held")).first()[0] or 0
    placed = (ranked.join(bounded_broadcast(sources), F.col("origin").eqNullSafe(F.col("of")))
              .select("document", "first", ((F.col("rank") - F.col("first") + 0.5) / F.col("held")).alias("place")))
    numbered = assign_sequence(placed, ["place", "first"], "position", start=0)
    return (numbered.withColumn("dealt", F.expr(f"position * {shards} div {max(total, 1)}"))
            .select("document.*", F.col("dealt").cast("int").alias(shard),
                    F.expr(f"position - (dealt * {total} + {shards - 1}) div {shards}").alias(slot)))


def write_shards(docs: DataFrame, path: str, shards: int, seed: int = SEED) -> None:
    """Write ``docs`` as Parquet under ``path``, one folder per shard, with the rows of each file in the order of their slots.

    Readers that take a shard's files in order see every source at its overall rate all the way through.
    """
    dealt = interleave(docs, shards, seed)
    shard, slot = dealt.columns[-2:]
    dealt.repartitionByRange(shard, slot).sortWithinPartitions(shard, slot).write.partitionBy(shard).parquet(path)
