"""Reports that compare nodes with those around them: drifting sensors, odd daily means and maintenance trips."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kernelhouse.functions.columns import battery_status, dec, exact_mean, iso_week_start, recency_key
from kernelhouse.operators.asof import last_before
from kernelhouse.operators.joins import NODE_DIMENSION_ROWS, bounded_broadcast
from kernelhouse.operators.nearby import linked_groups, middles_within, nearest_other
from kernelhouse.schema import FEATURES
from kernelhouse.session import checkpoint_root
from kernelhouse.sources.tables import Warehouse

DIFFERENCES = dict(zip(FEATURES, ("temperature_diff_c", "humidity_diff_pct", "pressure_diff_hpa")))


def neighbour_drift(wh: Warehouse, within_s: int = 3600) -> DataFrame:
    """Per node and week: mean difference between its readings and what its nearest neighbour last measured.

    A node whose difference grows from week to week drifts and needs calibration.  Only complete readings of registered
    nodes count; the neighbour is the nearest other node of the zone that has any, and its reading must not be later nor
    more than ``within_s`` seconds older.
    """
    complete = (wh.readings.dropna(subset=list(FEATURES)).select("reading_id", "node_id", "reading_time", *FEATURES)
                .join(bounded_broadcast(wh.nodes.select("node_id"), NODE_DIMENSION_ROWS), "node_id", "left_semi"))
    nodes = wh.nodes.join(complete.select("node_id").distinct(), "node_id", "left_semi")
    neighbours = nearest_other(nodes, within="zone_id")
    own = complete.join(bounded_broadcast(neighbours, NODE_DIMENSION_ROWS), "node_id", "left")
    compared = last_before(own, complete, left_key="neighbour_id", right_key="node_id", within_s=within_s)
    week = iso_week_start(F.col("reading_time").cast("date")).alias("week_start")
    sums = [F.sum(F.col(c) - F.col(f"last.{c}")).alias(f"_{c}") for c in FEATURES]
    weekly = compared.groupBy("node_id", week, "neighbour_id", "distance_m").agg(
        F.count(F.lit(1)).alias("readings"), F.count("last").alias("compared"), *sums)
    return weekly.select("node_id", "week_start", "neighbour_id", "distance_m", "readings", "compared", *(
        exact_mean(F.col(f"_{c}"), F.col("compared"), 4).cast("decimal(10,4)").alias(name) for c, name in DIFFERENCES.items()))


def neighbour_outliers(wh: Warehouse, metres: Decimal | int = 500, limit=5) -> DataFrame:
    """Per node and day: its mean temperature against the median of the daily means of all nodes within ``metres``.

    Nodes at one position share their surroundings, so the daily means around a position are ordered once, and each
    node's median is read off next to the middle after leaving out its own mean.
    """
    means = (wh.readings.where("temperature_c IS NOT NULL")
             .groupBy("node_id", F.col("reading_time").cast("date").alias("reading_date"))
             .agg(F.sum("temperature_c").alias("_sum"), F.count(F.lit(1)).alias("_n"))
             .select("node_id", "reading_date", exact_mean(F.col("_sum"), F.col("_n"), 4).cast("decimal(10,4)").alias("mean_temp_c")))
    place = ["latitude", "longitude"]
    sites = wh.nodes.groupBy(*place).agg(F.min("node_id").alias("site_id"))
    located = bounded_broadcast(wh.nodes.select("node_id", "zone_id", *place).join(sites, place, "left")
                                .select("node_id", "zone_id", "site_id", *place), NODE_DIMENSION_ROWS)
    daily = means.join(located, "node_id")

    whole = (F.col("mean_temp_c") * 10_000).cast("long").alias("value")
    values = daily.groupBy("site_id", *place, "reading_date", whole).agg(F.count(F.lit(1)).alias("held"))
    middles = middles_within(values, metres, on="reading_date").select("site_id", "reading_date", "all", *(
        (F.col(c).cast("decimal(20,0)") * dec("0.0001")).cast("decimal(10,4)").alias(c) for c in ("low_0", "low_1", "high_0", "high_1")))

    def without_own(side: str):
        """The value at a place once the node's own mean is left out, which moves later values up by one."""
        return F.when(F.col(f"{side}_1") <= F.col("mean_temp_c"), F.col(f"{side}_0")).otherwise(F.col(f"{side}_1"))

    neighbours = F.coalesce(F.col("all") - 1, F.lit(0))
    median = F.when(neighbours > 0, F.round((without_own("low") + without_own("high")) / dec(2), 4)).cast("decimal(10,4)")
    difference = F.col("mean_temp_c") - F.col("neighbours_temp_c")
    return (daily.join(middles, ["site_id", "reading_date"], "left")
            .select("node_id", "reading_date", "zone_id", "mean_temp_c", neighbours.cast("long").alias("neighbours"),
                    median.alias("neighbours_temp_c"))
            .withColumn("difference_c", difference.cast("decimal(10,4)"))
            .withColumn("disagrees", F.abs("difference_c") > dec(limit)))


def maintenance_visits(wh: Warehouse, metres: Decimal | int = 1000, critical=20, warning=40) -> DataFrame:
    """Nodes whose battery is below ``warning``, grouped into visits so that one trip serves all that lie close together.

    Nodes at most ``metres`` apart belong to one visit, also through chains of other such nodes and across zones.
    """
    checkpoint_root(wh.readings.sparkSession)
    level = F.col("battery_level_pct")
    latest = wh.readings.where(level.isNotNull()).groupBy("node_id").agg(
        F.max_by(level, recency_key(F.col("reading_time"), F.col("reading_id"))).alias("battery_level_pct"))
    due = wh.nodes.select("node_id", "zone_id", "latitude", "longitude").join(latest.where(level < dec(warning)), "node_id").checkpoint(eager=True)
    visits = due.join(linked_groups(due, metres).withColumnRenamed("group_id", "visit_id"), "node_id")
    visits = visits.withColumn("battery_status", battery_status(level, critical, warning))
    sizes = visits.groupBy("visit_id").agg(F.count(F.lit(1)).alias("visit_nodes"),
                                           F.count_if(F.col("battery_status") == "CRITICAL").alias("visit_critical_nodes"))
    return visits.join(sizes, "visit_id").select("node_id", "visit_id", "zone_id", "battery_level_pct", "battery_status",
                                                 "visit_nodes", "visit_critical_nodes")
