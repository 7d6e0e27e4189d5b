"""Dense sequence numbers 1..n over a total order, without a single-partition window.

The rows are range-partitioned on the ordering and sorted within each partition, then written to the
reliable checkpoint folder so that partition contents are fixed even if executors are lost.  Each row's
position inside its partition comes from ``monotonically_increasing_id`` (partition index in the upper
bits), and each partition's offset is the running total of the partition sizes before it.  Only the small
table of partition sizes is combined across partitions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kernelhouse.session import checkpoint_root


def assign_sequence(df: DataFrame, order_by: list[Column | str], name: str = "seq", start: Column | int = 1) -> DataFrame:
    """Add column ``name`` numbering the rows ``start, start + 1, ...`` in ``order_by`` order.

    ``order_by`` must be a total order (end it with a unique column) for the numbering to be repeatable.
    ``start`` may be a literal or a scalar-subquery column such as the largest stored id plus one.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    cols = [F.col(c) if isinstance(c, str) else c for c in order_by]
    ranged = (df.repartitionByRange(*cols).sortWithinPartitions(*cols)
              .withColumn("_part", F.spark_partition_id())
              .withColumn("_pos", F.monotonically_increasing_id() - F.shiftleft(F.spark_partition_id().cast("long"), 33)))
    fixed = ranged.checkpoint(eager=True)
    sizes = fixed.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))).alias("_offset"),
    ).fillna(0, subset=["_offset"])
    start_col = start if isinstance(start, Column) else F.lit(start)
    return (fixed.join(F.broadcast(offsets), "_part")
            .withColumn(name, (start_col + F.col("_offset") + F.col("_pos")).cast("long"))
            .drop("_part", "_pos", "_offset"))
