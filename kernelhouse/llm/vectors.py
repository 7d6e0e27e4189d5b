"""Distinct usable vectors, the common ground of the vector operators."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kernelhouse.llm.common import materialize


def distinct_vectors(table: DataFrame, id_col: str, vector_col: str, members: int = 0) -> DataFrame:
    """``node`` (smallest id), ``copies``, ``vector`` (doubles) and the ``members`` smallest ids of equal vectors.

    Vectors that are null, zero or hold a null or non-finite component are left out; the others must be equally long.
    """
    vector = F.transform(F.col(vector_col), lambda x: x.cast("double") + F.lit(0.0))
    usable = (F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
              & F.exists("vector", lambda x: x != 0))
    rows = table.select(F.col(id_col).cast("long").alias("id"), vector.alias("vector")).where("id IS NOT NULL").where(usable)
    grouped = rows.groupBy("vector").agg(F.min("id").alias("node"), F.count("*").alias("copies"))
    if members:
        # Equal ids are one member; only the few smallest are gathered, chunk by chunk.
        chunks = rows.groupBy("vector", F.pmod(F.xxhash64("id"), F.lit(64)).alias("chunk")).agg(
            F.slice(F.sort_array(F.collect_set("id")), 1, members).alias("ids"))
        grouped = chunks.groupBy("vector").agg(F.slice(F.sort_array(F.flatten(F.collect_list("ids"))), 1, members).alias("ids"))
        grouped = grouped.withColumn("node", F.col("ids")[0])
    distinct = materialize(grouped)
    shortest, longest = distinct.agg(F.min(F.size("vector")), F.max(F.size("vector"))).first()
    if shortest != longest:
        raise ValueError(f"vectors have {shortest} to {longest} components; all need the same number")
    return distinct


def matrix(column) -> np.ndarray:
    """An Arrow column of equally long vectors as a matrix of doubles."""
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(float, copy=False)
    return flat.reshape(len(column), -1) if len(column) else np.empty((0, 0))
