"""Small stored summaries of every zone-day that can be merged for any period.

A summary holds a sketch of the distinct nodes and one of the error bounds.  Both merge without losing accuracy, so a
report over a month or a year reads a few kilobytes per zone-day instead of the readings.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kernelhouse.operators.joins import NODE_DIMENSION_ROWS, bounded_broadcast

QUANTILES = {"p50_epsilon": 0.5, "p95_epsilon": 0.95, "p99_epsilon": 0.99}
# Accuracy of the sketches: ranks within about 0.2 % of the readings, distinct counts within about 3 %.
RANK_ACCURACY = 2000
COUNT_ACCURACY = 12


def day_summaries(readings: DataFrame, nodes: DataFrame) -> DataFrame:
    """One summary per zone and day: readings, a sketch of the nodes and one of the error bounds in hundred-thousandths."""
    zones = bounded_broadcast(nodes.select("node_id", "zone_id"), NODE_DIMENSION_ROWS)
    return (readings.select("node_id", "reading_time", "epsilon_bound").join(zones, "node_id")
            .groupBy("zone_id", F.col("reading_time").cast("date").alias("reading_date"))
            .agg(F.count(F.lit(1)).alias("readings"), F.hll_sketch_agg("node_id", COUNT_ACCURACY).alias("nodes"),
                 F.kll_sketch_agg_bigint((F.col("epsilon_bound") * 100_000).cast("long"), RANK_ACCURACY).alias("bounds")))


def summarized_until(spark: SparkSession, path: str) -> dt.date | None:
    """The last day with stored summaries, read from folder names alone."""
    try:
        return spark.read.parquet(path).agg(F.max("reading_date")).first()[0]
    except AnalysisException:  # nothing stored yet
        return None


def add_summaries(readings: DataFrame, nodes: DataFrame, path: str, since: dt.date | None = None) -> None:
    """Store the summaries of all days from ``since`` on, by default of the days after the last one stored.

    Summaries of the same days are replaced, so a repeated run changes nothing.  Give ``since`` when late readings have
    reached days that are stored already.  The condition on the reading time reaches the scan, which skips older files.
    """
    last = summarized_until(readings.sparkSession, path)
    first = since or (last + dt.timedelta(days=1) if last else None)
    if first:
        readings = readings.where(F.col("reading_time") >= F.lit(dt.datetime.combine(first, dt.time())).cast("timestamp_ntz"))
    (day_summaries(readings, nodes).repartition("reading_date").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("reading_date").parquet(path))


def period_quality(summaries: DataFrame, period: Column | None = None, name: str = "month_start") -> DataFrame:
    """Readings, active nodes and error-bound percentiles per zone and ``period``, from stored summaries alone.

    ``period`` maps ``reading_date`` to its period, by default the first day of its month; filter ``summaries`` for a range of days.
    A percentile is the error bound of a reading whose rank is within 1 % of the target.
    """
    period = F.trunc("reading_date", "month") if period is None else period
    merged = summaries.groupBy("zone_id", period.alias(name)).agg(
        F.sum("readings").alias("readings"), F.hll_union_agg("nodes").alias("nodes"),
        F.kll_merge_agg_bigint("bounds", RANK_ACCURACY).alias("bounds"))
    return merged.select("zone_id", name, "readings", F.hll_sketch_estimate("nodes").alias("active_nodes_estimate"), *(
        (F.kll_sketch_get_quantile_bigint("bounds", F.lit(q)).cast("decimal(12,0)") / 100_000).cast("decimal(7,5)").alias(column)
        for column, q in QUANTILES.items()))
