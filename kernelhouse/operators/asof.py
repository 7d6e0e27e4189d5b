"""Joining each row with the last earlier row of another series.

Both series are dealt by key and time slot, so a busy key is spread over as many tasks as it has slots.  A slot is as
long as the oldest match may be old, and takes over only the last row of the slot before it; no pairs of rows are formed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kernelhouse.functions.columns import ntz_micros, recency_key


def last_before(left: DataFrame, right: DataFrame, left_key: str, right_key: str, within_s: int,
                time: str = "reading_time", tie: str = "reading_id") -> DataFrame:
    """``left`` with ``last``: the newest row of ``right`` with the same key that is not later and at most ``within_s`` older.

    Rows of ``right`` at the same time give way to the one with the highest ``tie``.  ``last`` is a struct of all columns of
    ``right``, null without a match; a null key or time matches nothing.
    """
    width = within_s * 1_000_000

    def slot(at: Column) -> Column:
        return F.expr("(at - pmod(at, {0}L)) div {0}L".format(width)) if width else at

    columns = right.columns
    theirs = (right.where(F.col(right_key).isNotNull() & F.col(time).isNotNull())
              .select(F.col(right_key).alias("who"), ntz_micros(F.col(time)).alias("at"), F.struct(*columns).alias("last"))
              .withColumn("slot", slot(F.col("at"))))
    newest = recency_key(F.col(f"last.{time}"), F.col(f"last.{tie}"))
    carried = (theirs.groupBy("who", "slot").agg(F.max("at").alias("at"), *(F.max_by(F.col(f"last.{c}"), newest).alias(f"_{c}") for c in columns))
               .select("who", "at", F.struct(*(F.col(f"_{c}").alias(c) for c in columns)).alias("last"), (F.col("slot") + 1).alias("slot")))
    ours = (left.select(F.col(left_key).alias("who"), ntz_micros(F.col(time)).alias("at"), F.struct(*left.columns).alias("own"))
            .withColumn("slot", slot(F.col("at"))))
    so_far = (Window.partitionBy("who", "slot").orderBy("at", F.col("own").isNotNull(), F.col(f"last.{tie}"))
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    keyed = F.col("who").isNotNull() & F.col("at").isNotNull()
    matched = (ours.where(keyed).unionByName(theirs.unionByName(carried), allowMissingColumns=True)
               .withColumn("found", F.last(F.when(F.col("own").isNull(), F.struct("at", "last")), ignorenulls=True).over(so_far))
               .where("own IS NOT NULL")
               .select("own", F.when(F.col("at") - F.col("found.at") <= width, F.col("found.last")).alias("last")))
    unkeyed = ours.where(~keyed).select("own")
    return matched.unionByName(unkeyed, allowMissingColumns=True).select("own.*", "last")
