"""Idempotent sinks for streaming aggregates and appends.

Parquet has no in-place update, so an updatable result is kept as a change log: each micro-batch's
updated rows are written to their own ``_batch=<id>`` partition, replacing that partition if the batch is
replayed after a failure, and the current table is the newest row per key.  Every :data:`FULL_EVERY` batches the
partition holds the whole table instead, so reading it takes a bounded number of partitions however long the stream
runs.  Older partitions are left to the storage's retention rules.  Appends are written the same way, without whole
tables, so a replayed batch never adds rows twice.
"""

from __future__ import annotations

import re
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

FULL_EVERY = 20  # batches from one whole table in a change log to the next


def write_batch(df: DataFrame, path: str, batch_id: int, partition_by: tuple[str, ...] = ()) -> None:
    """Write one micro-batch under ``_batch=<batch_id>``, replacing what a previous attempt wrote.

    The first batch also leaves an empty file that holds the columns, so that a log without rows can be read.
    """
    if batch_id == 0:
        folder = "/".join([path, "_batch=-1", *(f"{c}=0" for c in partition_by)])
        df.drop(*partition_by).limit(0).write.mode("overwrite").parquet(folder)
    (df.withColumn("_batch", F.lit(batch_id).cast("long")).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy("_batch", *partition_by).parquet(path))


def append_writer(path: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that adds each batch's rows to the log at ``path``."""
    def write(df: DataFrame, batch_id: int) -> None:
        write_batch(df, path, batch_id)
    return write


def update_writer(path: str, keys: list[str]) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that keeps the table at ``path`` current; a batch holds all rows of the keys it updates."""
    def write(df: DataFrame, batch_id: int) -> None:
        if batch_id and batch_id % FULL_EVERY == 0:
            before = live_log(df.sparkSession, path, batch_id)
            df = newest(before.unionByName(df.withColumn("_batch", F.lit(batch_id))), keys)
        write_batch(df, path, batch_id)
    return write


def live_log(spark: SparkSession, path: str, before: int | None = None) -> DataFrame:
    """The part of an updated table's log that its current rows (those before batch ``before``) can lie in."""
    log = spark.read.parquet(path)
    batches = {int(re.search(r"/_batch=(-?\d+)/", file)[1]) for file in log.inputFiles()}
    last = max(batch for batch in batches if before is None or batch < before)
    return log.where(F.col("_batch").between(last - last % FULL_EVERY, last))


def newest(log: DataFrame, keys: list[str]) -> DataFrame:
    """Per key, the rows of the last batch that wrote any."""
    last = F.max("_batch").over(Window.partitionBy(*keys))
    return log.withColumn("_newest", last).where("_batch = _newest").drop("_newest", "_batch")


def current_rows(spark: SparkSession, path: str, keys: list[str]) -> DataFrame:
    """The current rows of a table that :func:`update_writer` keeps."""
    return newest(live_log(spark, path), keys)


def appended_rows(spark: SparkSession, path: str) -> DataFrame:
    """All rows of an append log."""
    return spark.read.parquet(path).drop("_batch")


def run_available(query) -> None:
    """Wait for a query started with an available-now trigger, re-raising its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
