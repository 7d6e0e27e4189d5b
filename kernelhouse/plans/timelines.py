"""Reports on how nodes and zones behave over time: outages, lasting changes of level and totals at every level."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kernelhouse.functions.columns import hour_bucket, ntz_micros
from kernelhouse.operators import segments
from kernelhouse.operators.joins import NODE_DIMENSION_ROWS, bounded_broadcast
from kernelhouse.sources.tables import Warehouse


def node_outages(readings: DataFrame, gap_s: int = 86_400) -> DataFrame:
    """Each node's unbroken reporting sessions and the outages after them.

    A gap of ``gap_s`` seconds or more ends a session.  The last session of a node has an outage if the node was silent that
    long before the newest reading of all.  Readings in one time slot as long as the gap always belong together, so they
    are combined first and only slots are put in order.
    """
    gap = gap_s * 1_000_000
    at = ntz_micros(F.col("reading_time"))
    slots = readings.groupBy("node_id", ((at - F.pmod(at, F.lit(gap))) / gap).cast("long").alias("slot")).agg(
        F.min("reading_time").alias("first"), F.max("reading_time").alias("last"), F.count(F.lit(1)).alias("readings"))
    newest = F.lit(readings.agg(F.max("reading_time")).first()[0]).cast("timestamp_ntz")
    in_order = Window.partitionBy("node_id").orderBy("slot")
    pause = ntz_micros(F.col("first")) - ntz_micros(F.lag("last").over(in_order))
    sessions = (slots.withColumn("starts", (F.coalesce(pause, F.lit(gap)) >= gap).cast("int"))
                .withColumn("session", F.sum("starts").over(in_order)).groupBy("node_id", "session")
                .agg(F.min("first").alias("session_start"), F.max("last").alias("session_end"), F.sum("readings").alias("readings"))
                .withColumn("resumed_at", F.lead("session_start").over(Window.partitionBy("node_id").orderBy("session"))))
    silent = ntz_micros(F.coalesce("resumed_at", newest)) - ntz_micros(F.col("session_end"))
    return sessions.select("node_id", "session_start", "session_end", "readings", "resumed_at",
                           F.when(silent >= gap, silent / 1_000_000).cast("double").alias("outage_s"))


_LEVELS = T.StructType([
    T.StructField("zone_id", T.LongType()), T.StructField("level_start", T.TimestampNTZType()),
    T.StructField("level_end", T.TimestampNTZType()), T.StructField("hours", T.LongType()),
    T.StructField("mean_energy_nj", T.DoubleType()), T.StructField("change_nj", T.DoubleType()),
])


def energy_level_shifts(wh: Warehouse, shortest_h: int = 168) -> DataFrame:
    """The hours at which a zone's mean energy per reading moved to a lasting new level, with the size of each change.

    Readings are reduced to one mean per zone and hour first, so a zone's series is as long as its history in hours,
    however many nodes report.
    """
    zones = bounded_broadcast(wh.nodes.select("node_id", "zone_id"), NODE_DIMENSION_ROWS)
    hourly = (wh.readings.where("energy_consumed_nj IS NOT NULL")
              .groupBy("node_id", hour_bucket(F.col("reading_time")).alias("hour"))
              .agg(F.sum("energy_consumed_nj").alias("energy"), F.count(F.lit(1)).alias("n"))
              .join(zones, "node_id").groupBy("zone_id", "hour")
              .agg((F.sum("energy").cast("double") / F.sum("n")).alias("mean")))
    return hourly.groupBy("zone_id").applyInPandas(segments.level_rows(shortest_h, _LEVELS.fieldNames()), _LEVELS)


def energy_totals(wh: Warehouse) -> DataFrame:
    """Readings and energy of each zone, each zone type and all zones, by day, month, year and over all time, in one pass.

    ``place_level`` and ``time_level`` say what a row adds up; columns finer than its level are null.  Readings are combined
    by node and day before any total is formed, and zones and days come from the reading itself, not from its day key.
    """
    zones = wh.nodes.select("node_id", "zone_id").join(bounded_broadcast(wh.zones.select("zone_id", "zone_type")), "zone_id")
    daily = (wh.readings.groupBy("node_id", F.col("reading_time").cast("date").alias("day"))
             .agg(F.count(F.lit(1)).alias("n"), F.sum("energy_consumed_nj").alias("energy"))
             .join(bounded_broadcast(zones, NODE_DIMENSION_ROWS), "node_id")
             .withColumns({"year": F.year("day"), "month": F.month("day")}))
    places = ([], ["zone_type"], ["zone_type", "zone_id"])
    times = ([], ["year"], ["year", "month"], ["year", "month", "day"])
    totals = daily.groupingSets([[*p, *t] for p in places for t in times], "zone_type", "zone_id", "year", "month", "day").agg(
        F.sum("n").alias("readings"), F.sum("energy").cast("decimal(22,4)").alias("energy_nj"),
        *(F.grouping(c).alias(f"_{c}") for c in ("zone_type", "zone_id", "year", "month", "day")))

    def finest(*levels: tuple[str, str], otherwise: str):
        named = F.lit(otherwise)
        for column, name in levels:
            named = F.when(F.col(f"_{column}") == 0, name).otherwise(named)
        return named

    return totals.select(
        finest(("zone_type", "type"), ("zone_id", "zone"), otherwise="all").alias("place_level"),
        finest(("year", "year"), ("month", "month"), ("day", "day"), otherwise="all").alias("time_level"),
        "zone_type", "zone_id", "year", "month", "day", "readings", "energy_nj")
