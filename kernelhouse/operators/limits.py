"""Readings beyond the limits of their zone's type: single alerts, and incidents that last several readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kernelhouse.functions.columns import hour_bucket
from kernelhouse.operators.joins import NODE_DIMENSION_ROWS, bounded_broadcast

ALERT_RULES = (
    ("epsilon", "epsilon_bound", "max_epsilon", lambda v, lim: v > lim),
    ("battery", "battery_level_pct", "min_battery_pct", lambda v, lim: v < lim),
    ("temperature", "temperature_c", "max_temperature_c", lambda v, lim: v > lim),
)


def _with_limits(readings: DataFrame, nodes: DataFrame, zones: DataFrame, limits: DataFrame) -> DataFrame:
    """Each reading with its zone and the limits of the zone's type; readings without any are left out."""
    node_limits = (nodes.select("node_id", "zone_id")
                   .join(bounded_broadcast(zones.select("zone_id", "zone_type")), "zone_id")
                   .join(bounded_broadcast(limits), "zone_type"))
    return readings.join(bounded_broadcast(node_limits, NODE_DIMENSION_ROWS), "node_id")


def alert_rows(readings: DataFrame, nodes: DataFrame, zones: DataFrame, limits: DataFrame) -> DataFrame:
    """One row per reading and broken limit of its zone type (works on batch and streaming input)."""
    j = _with_limits(readings, nodes, zones, limits)
    hits = F.array(*[
        F.when(F.col(col).isNotNull() & test(F.col(col), F.col(lim)), F.struct(
            F.lit(rule).alias("rule"), F.col(col).try_cast("decimal(8,5)").alias("value"),
            F.col(lim).try_cast("decimal(8,5)").alias("limit_value")))
        for rule, col, lim, test in ALERT_RULES])
    return (j.select("reading_id", "node_id", "zone_id", "reading_time", F.explode(F.filter(hits, lambda h: h.isNotNull())).alias("h"))
            .select("reading_id", "node_id", "zone_id", "reading_time", "h.rule", "h.value", "h.limit_value"))


def incidents(readings: DataFrame, nodes: DataFrame, zones: DataFrame, limits: DataFrame) -> DataFrame:
    """Longest unbroken runs of a node's readings that break the same limit, in order of time and id.

    A reading without a value for the rule neither extends nor ends a run.  Runs are first formed within each node and
    hour, so that the busiest node's readings are sorted in many tasks.  Only a run at the start or the end of its hour
    can go on in another one, and these, at most two per hour, are then joined up over all hours.
    """
    hour = ["node_id", "zone_id", "hour"]
    ordered = Window.partitionBy(*hour).orderBy("reading_time", "reading_id").rowsBetween(Window.unboundedPreceding, 0)
    rows = _with_limits(readings, nodes, zones, limits).withColumn("hour", hour_bucket(F.col("reading_time")))
    marks = []
    for rule, value, limit, test in ALERT_RULES:
        broken = F.coalesce(test(F.col(value), F.col(limit)), F.lit(False))
        kept = F.col(value).isNotNull() & ~broken
        # The worst value is the largest one; battery levels are turned round for that.
        badness = F.col(value).cast("decimal(9,5)") * (-1 if rule == "battery" else 1)
        marks.append(F.when(F.col(value).isNotNull(), F.struct(
            F.lit(rule).alias("rule"), broken.alias("broken"), badness.cast("decimal(9,5)").alias("badness"),
            F.count_if(kept).over(ordered).alias("run"))))
    at = F.struct("reading_time", "reading_id")
    runs = (rows.select(*hour, at.alias("at"), F.array(*marks).alias("marks"))
            .select(*hour, "at", F.explode(F.filter("marks", lambda m: m.isNotNull())).alias("m"))
            .groupBy(*hour, "m.rule", "m.run").agg(
                F.count_if("m.broken").alias("readings"), F.count_if(~F.col("m.broken")).alias("kept"),
                F.min(F.when(F.col("m.broken"), F.col("at"))).alias("first"),
                F.max(F.when(F.col("m.broken"), F.col("at"))).alias("last"),
                F.max(F.when(F.col("m.broken"), F.col("m.badness"))).alias("badness"))
            .withColumn("edge", (F.col("run") == 0) | (F.col("run") == F.max("run").over(Window.partitionBy(*hour, "rule")))))
    node = ["node_id", "zone_id", "rule"]
    # A run that opens with a reading within the limit starts anew; one that does not continues the run before it.
    chained = (runs.where("edge").withColumn("chain", F.sum("kept").over(
                   Window.partitionBy(*node).orderBy("hour", "run").rowsBetween(Window.unboundedPreceding, 0)))
               .groupBy(*node, "chain").agg(F.sum("readings").alias("readings"), F.min("first").alias("first"),
                                            F.max("last").alias("last"), F.max("badness").alias("badness"))
               .withColumn("is_open", F.col("chain") == F.max("chain").over(Window.partitionBy(*node))).drop("chain"))
    within = runs.where("NOT edge").select(*node, "readings", "first", "last", "badness", F.lit(False).alias("is_open"))
    worst = F.when(F.col("rule") == "battery", -F.col("badness")).otherwise(F.col("badness")).cast("decimal(9,5)")
    return chained.unionByName(within).where("readings > 0").select(
        "rule", F.col("first.reading_id").alias("first_reading_id"), "node_id", "zone_id",
        F.col("first.reading_time").alias("first_time"), F.col("last.reading_time").alias("last_time"),
        "readings", worst.alias("worst_value"), "is_open")
