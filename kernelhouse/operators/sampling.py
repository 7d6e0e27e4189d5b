"""Repeatable random samples of readings that do not depend on partitioning.

Randomness comes from a seeded 64-bit hash of each row's values rather than from a per-partition random
generator, so the same input gives the same sample however it is split into tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def uniform_hash(cols: list[str], seed: int) -> Column:
    """A pseudo-random number in [0, 1) determined by the row's values and the seed."""
    h = F.xxhash64(F.lit(seed), *[F.col(c) for c in cols])
    return (F.pmod(h, F.lit(1 << 53)).cast("double") / F.lit(float(1 << 53)))


def bernoulli_sample(df: DataFrame, p: float = 0.01, seed: int = 7) -> DataFrame:
    """Each row kept independently with probability ``p``; rows are returned unchanged."""
    return df.where(uniform_hash(df.columns, seed) < F.lit(p))


def stratified_sample(df: DataFrame, strata: list[str], k: int = 5, seed: int = 7, key: str = "reading_id") -> DataFrame:
    """Up to ``k`` rows per stratum chosen uniformly without replacement, with the stratum's row count.

    Ranking by a seeded hash and keeping ranks up to ``k`` lets Spark cut each stratum to ``k`` rows in
    every task before the shuffle, so a large stratum never moves whole.  Stratum sizes come from a
    separate combining count.
    """
    w = Window.partitionBy(*strata).orderBy(uniform_hash([key, *strata], seed), key)
    kept = df.select(*strata, key, F.row_number().over(w).alias("_rank")).where(F.col("_rank") <= k).drop("_rank")
    sizes = df.groupBy(*strata).agg(F.count(F.lit(1)).alias("stratum_rows"))
    return kept.join(sizes, strata)
