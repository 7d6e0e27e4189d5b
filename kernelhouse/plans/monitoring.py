"""Monitoring, radio-energy and summary queries over the warehouse.

As in the reports, the fact is reduced by node (and day) with combining aggregates before node, zone and
station attributes are attached, so joins run over one row per node or node-day.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kernelhouse.functions.columns import dec, epoch_day, exact_mean, exact_ratio_pct, haversine_m, hour_bucket
from kernelhouse.operators.joins import NODE_DIMENSION_ROWS, bounded_broadcast
from kernelhouse.operators.limits import incidents
from kernelhouse.operators.sampling import bernoulli_sample, stratified_sample
from kernelhouse.plans.reports import node_day_energy
from kernelhouse.sources.tables import Warehouse

# First-order radio model: electronics cost per bit (nJ) and amplifier cost per bit per square metre (nJ).
E_ELEC_NJ_PER_BIT = Decimal("50")
E_AMP_NJ_PER_BIT_M2 = Decimal("0.1")
PACKET_BITS = 4000


def _count():
    return F.count(F.lit(1))


def _node_zone(wh: Warehouse) -> DataFrame:
    return bounded_broadcast(wh.nodes.select("node_id", "zone_id"), NODE_DIMENSION_ROWS)


def node_daily_summary(readings: DataFrame) -> DataFrame:
    """Per node and reading day: counts, energy, battery range, worst error bound and first/last time."""
    return readings.groupBy("node_id", F.col("reading_time").cast("date").alias("reading_date")).agg(
        _count().alias("readings"),
        F.count_if(F.col("is_kernel_node")).alias("kernel_readings"),
        F.sum("energy_consumed_nj").cast("decimal(20,4)").alias("energy_nj"),
        F.min("battery_level_pct").alias("min_battery_pct"), F.max("battery_level_pct").alias("max_battery_pct"),
        F.max("epsilon_bound").alias("max_epsilon"),
        F.min("reading_time").alias("first_time"), F.max("reading_time").alias("last_time"),
    )


def kernel_energy_saving(wh: Warehouse) -> DataFrame:
    """Share of stored energy spent by readings marked as kernel selections, per zone and reading day."""
    kernel = F.col("is_kernel_node") == F.lit(True)
    per = wh.readings.groupBy("node_id", F.col("reading_time").cast("date").alias("reading_date")).agg(
        _count().alias("n"), F.count_if(kernel).alias("k"),
        F.sum("energy_consumed_nj").alias("e"), F.sum(F.when(kernel, F.col("energy_consumed_nj"))).alias("ke"),
        F.count("energy_consumed_nj").alias("e_n"),
    )
    z = per.join(_node_zone(wh), "node_id").groupBy("zone_id", "reading_date").agg(
        F.sum("n").alias("readings"), F.sum("k").alias("kernel_readings"),
        F.sum("e").cast("decimal(20,4)").alias("total_energy_nj"),
        F.sum("ke").cast("decimal(20,4)").alias("_ke"), F.sum("e_n").alias("_e_n"),
    )
    kernel_energy = F.when(F.col("_e_n") > 0, F.coalesce(F.col("_ke"), dec("0.0000", 20, 4)))
    saving = F.round(dec(100) * (F.col("total_energy_nj") - kernel_energy) / F.nullif(F.col("total_energy_nj"), dec(0)), 2)
    return z.select("zone_id", "reading_date", "readings", "kernel_readings", "total_energy_nj",
                    kernel_energy.cast("decimal(20,4)").alias("kernel_energy_nj"),
                    saving.cast("decimal(6,2)").alias("energy_saving_pct"))


# ---------------------------------------------------------------- radio model

def transmit_cost_nj(distance_m, bits: int = PACKET_BITS):
    """Energy to send ``bits`` over ``distance_m`` metres: E_elec * k + E_amp * k * d^2 (double)."""
    return F.lit(float(E_ELEC_NJ_PER_BIT) * bits) + F.lit(float(E_AMP_NJ_PER_BIT_M2) * bits) * distance_m * distance_m


def node_station_distance(wh: Warehouse) -> DataFrame:
    """Each node with its zone's base station and the great-circle distance to it in metres."""
    stations = bounded_broadcast(wh.base_stations.select(
        "zone_id", "station_id", F.col("latitude").alias("s_lat"), F.col("longitude").alias("s_lon")))
    return wh.nodes.select("node_id", "zone_id", "latitude", "longitude").join(stations, "zone_id").select(
        "node_id", "zone_id", "station_id",
        haversine_m(F.col("latitude"), F.col("longitude"), F.col("s_lat"), F.col("s_lon")).alias("distance_m"))


def transmit_energy(wh: Warehouse, bits: int = PACKET_BITS) -> DataFrame:
    """Modelled transmit energy per node: readings times the cost of one packet to the zone's station."""
    per_node = wh.readings.groupBy("node_id").agg(_count().alias("readings"))
    return per_node.join(bounded_broadcast(node_station_distance(wh), NODE_DIMENSION_ROWS), "node_id").select(
        "node_id", "zone_id", "station_id", "distance_m", "readings",
        (F.col("readings").cast("double") * transmit_cost_nj(F.col("distance_m"), bits)).alias("transmit_nj"))


def relays(hops):
    """Receptions on the way to the base station: hop_count - 1, none for 0, 1 or NULL hops."""
    return F.when(hops > 1, hops - 1).otherwise(F.lit(0)).cast("long")


def receive_energy(readings: DataFrame, bits: int = PACKET_BITS) -> DataFrame:
    """Modelled receive energy spent relaying each node's readings: relays * E_elec * k."""
    per_node = readings.groupBy("node_id").agg(_count().alias("readings"), F.sum(relays(F.col("hop_count"))).alias("relays"))
    return per_node.select("node_id", "readings", "relays",
                           (F.col("relays").cast("decimal(20,0)") * dec(E_ELEC_NJ_PER_BIT * bits)).cast("decimal(20,4)").alias("receive_nj"))


def radio_energy_by_zone_day(wh: Warehouse, bits: int = PACKET_BITS) -> DataFrame:
    """Stored energy against modelled transmit plus receive energy, per zone and reading day."""
    per = wh.readings.groupBy("node_id", F.col("reading_time").cast("date").alias("reading_date")).agg(
        _count().alias("n"), F.sum(relays(F.col("hop_count"))).alias("relays"),
        F.sum("energy_consumed_nj").alias("e"),
    )
    j = per.join(bounded_broadcast(node_station_distance(wh), NODE_DIMENSION_ROWS), "node_id")
    modelled = (F.col("n").cast("double") * transmit_cost_nj(F.col("distance_m"), bits)
                + F.col("relays").cast("double") * F.lit(float(E_ELEC_NJ_PER_BIT) * bits))
    z = j.groupBy("zone_id", "reading_date").agg(
        F.sum("n").alias("readings"), F.sum("e").cast("decimal(20,4)").alias("stored_energy_nj"),
        F.sum(modelled).alias("modelled_nj"))
    return z.select("zone_id", "reading_date", "readings", "stored_energy_nj", "modelled_nj",
                    (F.col("stored_energy_nj").cast("double") / F.col("modelled_nj")).alias("stored_to_modelled"))


# ---------------------------------------------------------------- alerts and trends

def zone_type_alerts(wh: Warehouse) -> DataFrame:
    """Readings per zone that break the alert limits of the zone's type (zones of unknown type give no row)."""
    limits = (wh.nodes.select("node_id", "zone_id")
              .join(bounded_broadcast(wh.zones.select("zone_id", "zone_name", "zone_type")), "zone_id")
              .join(bounded_broadcast(wh.zone_limits), "zone_type"))
    j = wh.readings.join(bounded_broadcast(limits, NODE_DIMENSION_ROWS), "node_id")
    per = j.groupBy("zone_id", "zone_name", "zone_type").agg(
        _count().alias("readings"),
        F.count_if(F.col("epsilon_bound") > F.col("max_epsilon")).alias("epsilon_alerts"),
        F.count_if(F.col("battery_level_pct") < F.col("min_battery_pct")).alias("battery_alerts"),
        F.count_if(F.col("temperature_c") > F.col("max_temperature_c")).alias("temperature_alerts"),
    )
    return per


def energy_trend(wh: Warehouse) -> DataFrame:
    """Whether each zone's daily mean energy per reading is falling: least-squares slope and last change."""
    means = _daily_unrounded_means(wh)
    w = Window.partitionBy("zone_name").orderBy("reading_date")
    with_prev = means.withColumn("_prev", F.lag("y").over(w))
    agg = with_prev.groupBy("zone_name").agg(
        _count().alias("days"), F.min("reading_date").alias("first_date"), F.max("reading_date").alias("last_date"),
        F.regr_slope("y", "x").alias("slope_nj_per_day"),
        F.max_by(F.col("y") - F.col("_prev"), "reading_date").alias("last_change_nj"),
    )
    return agg.select("zone_name", "days", "first_date", "last_date", "slope_nj_per_day", "last_change_nj",
                      (F.col("slope_nj_per_day") < 0).alias("falling"))


def _daily_unrounded_means(wh: Warehouse) -> DataFrame:
    partials = node_day_energy(wh.readings)
    labels = (wh.nodes.select("node_id", "zone_id")
              .join(bounded_broadcast(wh.zones.select("zone_id", "zone_name")), "zone_id"))
    cal = bounded_broadcast(wh.calendar.select("date_key", "full_date"))
    j = partials.join(bounded_broadcast(labels, NODE_DIMENSION_ROWS), "node_id").join(cal, "date_key")
    g = j.groupBy("zone_name", "date_key", "full_date").agg(F.sum("e_sum").alias("e"), F.sum("e_n").alias("en"))
    return g.where(F.col("en") > 0).select(
        "zone_name", F.col("full_date").alias("reading_date"),
        epoch_day(F.col("full_date")).cast("double").alias("x"),
        (F.col("e").cast("double") / F.col("en").cast("double")).alias("y"))


def top_energy_nodes(wh: Warehouse, k: int = 5) -> DataFrame:
    """The ``k`` nodes with the largest total energy in each zone (ties to the lower node id)."""
    per = wh.readings.groupBy("node_id").agg(F.sum("energy_consumed_nj").cast("decimal(20,4)").alias("total_energy_nj"),
                                             _count().alias("readings"))
    j = per.where(F.col("total_energy_nj").isNotNull()).join(
        bounded_broadcast(wh.nodes.select("node_id", "zone_id", "node_code"), NODE_DIMENSION_ROWS), "node_id")
    w = Window.partitionBy("zone_id").orderBy(F.desc("total_energy_nj"), "node_id")
    return (j.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("zone_id", "rank", "node_id", "node_code", "total_energy_nj", "readings"))


def silent_nodes(wh: Warehouse, hours: int = 24) -> DataFrame:
    """Registered nodes with no reading in the last ``hours`` hours of the data, never-reporting ones included."""
    t_max = wh.readings.select(F.max("reading_time")).scalar()
    per = wh.readings.groupBy("node_id").agg(F.max("reading_time").alias("last_seen"), _count().alias("readings"))
    j = wh.nodes.select("node_id", "node_code", "zone_id").join(per, "node_id", "left")
    cutoff = F.timestamp_add("HOUR", F.lit(-hours), t_max)
    return j.where(F.col("last_seen").isNull() | (F.col("last_seen") <= cutoff)).select(
        "node_id", "node_code", "zone_id", "last_seen", F.coalesce("readings", F.lit(0)).cast("long").alias("readings"))


def battery_depletion(wh: Warehouse, critical: int = 20) -> DataFrame:
    """Days until each node's battery reaches the ``critical`` level, from the slope of its daily lowest level.

    The least-squares sums run over whole hundredths, so a level battery has a slope of exactly 0.  Days are NULL for
    a battery that does not fall.
    """
    day = F.col("reading_time").cast("date")
    daily = (wh.readings.where(F.col("battery_level_pct").isNotNull()).groupBy("node_id", day.alias("last_date"))
             .agg(F.min("battery_level_pct").alias("level")))
    x, y = epoch_day(F.col("last_date")).cast("long"), (F.col("level") * 100).cast("long")
    sums = daily.groupBy("node_id").agg(
        _count().alias("days"), F.max(F.struct("last_date", "level")).alias("last"), F.sum(x).alias("x"), F.sum(y).alias("y"),
        F.sum(x * x).alias("xx"), F.sum(x * y).alias("xy"))
    slope = ((F.col("days") * F.col("xy") - F.col("x") * F.col("y"))
             / F.nullif(100 * (F.col("days") * F.col("xx") - F.col("x") * F.col("x")), F.lit(0)))
    nodes = bounded_broadcast(wh.nodes.select("node_id", "node_code", "zone_id"), NODE_DIMENSION_ROWS)
    level = F.col("last_min_battery_pct")
    return sums.join(nodes, "node_id").select(
        "node_id", "node_code", "zone_id", "days", "last.last_date", F.col("last.level").alias("last_min_battery_pct"),
        slope.alias("slope_pct_per_day")).withColumn(
        "days_to_critical", F.when(level <= critical, F.lit(0.0)).when(
            F.col("slope_pct_per_day") < 0, (level - critical).cast("double") / -F.col("slope_pct_per_day")))


def limit_incidents(wh: Warehouse) -> DataFrame:
    """Each node's consecutive readings beyond a limit of its zone type, as one row from start to end."""
    return incidents(wh.readings, wh.nodes, wh.zones, wh.zone_limits)


# ---------------------------------------------------------------- approximate and sampled views

def approx_active_nodes(wh: Warehouse, rsd: float = 0.01) -> DataFrame:
    """Exact readings and a HyperLogLog++ estimate of distinct reporting nodes per zone and day."""
    j = wh.readings.select("node_id", F.col("reading_time").cast("date").alias("reading_date")).join(_node_zone(wh), "node_id")
    return j.groupBy("zone_id", "reading_date").agg(
        _count().alias("readings"), F.approx_count_distinct("node_id", rsd).alias("active_nodes_estimate"))


def approx_epsilon_percentiles(readings: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 95th and 99th percentile of the error bound per node (rank error 1/accuracy)."""
    q = F.percentile_approx("epsilon_bound", [0.5, 0.95, 0.99], accuracy)
    return readings.groupBy("node_id").agg(_count().alias("readings"), q.alias("_q")).select(
        "node_id", "readings",
        *[F.col("_q")[i].cast("decimal(7,5)").alias(n) for i, n in enumerate(("p50_epsilon", "p95_epsilon", "p99_epsilon"))])


def bernoulli_sample_readings(readings: DataFrame, p: float = 0.01, seed: int = 7) -> DataFrame:
    """Each stored reading kept independently with probability ``p``, repeatable for a seed."""
    return bernoulli_sample(readings, p, seed)


def stratified_sample_readings(wh: Warehouse, k: int = 5, seed: int = 7) -> DataFrame:
    """Up to ``k`` random readings from every zone and hour, with the stratum's row count."""
    j = wh.readings.select("reading_id", "node_id", hour_bucket(F.col("reading_time")).alias("hour_bucket")).join(
        _node_zone(wh), "node_id")
    s = stratified_sample(j, ["zone_id", "hour_bucket"], k, seed)
    return s.select("reading_id", "zone_id", "hour_bucket", "stratum_rows")


def hop_energy_profile(wh: Warehouse) -> DataFrame:
    """Per zone and hop count: readings, energy, mean energy per reading and the hop count's share of the
    zone's readings, to show what relaying costs nodes far from the base station.

    Readings without an energy value count as readings but not in the mean.  The fact is reduced by node and
    hop count first, so the label join and the zone window see one row per node and hop count.
    """
    per_node = wh.readings.groupBy("node_id", "hop_count").agg(
        _count().alias("_n"), F.sum("energy_consumed_nj").alias("_e"), F.count("energy_consumed_nj").alias("_en"))
    zones = bounded_broadcast(wh.zones.select("zone_id", "zone_name"))
    labels = bounded_broadcast(wh.nodes.select("node_id", "zone_id").join(zones, "zone_id"), NODE_DIMENSION_ROWS)
    per_hop = per_node.join(labels, "node_id").groupBy("zone_id", "zone_name", "hop_count").agg(
        F.sum("_n").alias("readings"), F.sum("_e").cast("decimal(20,4)").alias("total_energy_nj"),
        F.sum("_en").alias("_en"))
    zone_readings = F.sum("readings").over(Window.partitionBy("zone_id"))
    return per_hop.select(
        "zone_id", "zone_name", "hop_count", "readings", "total_energy_nj",
        exact_mean(F.col("total_energy_nj"), F.col("_en"), 4).cast("decimal(14,4)").alias("avg_energy_per_reading_nj"),
        exact_ratio_pct(F.col("readings"), zone_readings, 2).cast("decimal(5,2)").alias("zone_reading_share_pct"),
    )


def zone_day_anomalies(wh: Warehouse, limit: float = 3.0) -> DataFrame:
    """Zone-days whose mean temperature or humidity lies more than ``limit`` sample standard deviations from
    the zone's mean of daily means, with both z-scores (3 places) and the day's exact means (2 places).

    Each measurement's mean skips only its own missing values; a z-score is NULL when the zone has fewer than
    two days with that measurement or no spread.  The fact is reduced by node and day first; the zone window
    then holds one row per zone-day.
    """
    day = F.col("reading_time").cast("date").alias("reading_date")
    per_node = wh.readings.groupBy("node_id", day).agg(
        _count().alias("_n"),
        F.sum("temperature_c").alias("_ts"), F.count("temperature_c").alias("_tn"),
        F.sum("humidity_pct").alias("_hs"), F.count("humidity_pct").alias("_hn"))
    zones = bounded_broadcast(wh.zones.select("zone_id", "zone_name"))
    labels = bounded_broadcast(wh.nodes.select("node_id", "zone_id").join(zones, "zone_id"), NODE_DIMENSION_ROWS)
    daily = per_node.join(labels, "node_id").groupBy("zone_id", "zone_name", "reading_date").agg(
        F.sum("_n").alias("readings"), F.sum("_ts").alias("_ts"), F.sum("_tn").alias("_tn"),
        F.sum("_hs").alias("_hs"), F.sum("_hn").alias("_hn"))
    zone = Window.partitionBy("zone_id")

    def z_score(total: str, count: str) -> Column:
        mean = F.col(total).cast("double") / F.nullif(F.col(count), F.lit(0)).cast("double")
        spread = F.stddev_samp(mean).over(zone)
        return F.round((mean - F.avg(mean).over(zone)) / F.nullif(spread, F.lit(0.0)), 3)

    scored = daily.select(
        "zone_id", "zone_name", "reading_date", "readings",
        exact_mean(F.col("_ts"), F.col("_tn"), 2).cast("decimal(8,2)").alias("avg_temp_c"),
        exact_mean(F.col("_hs"), F.col("_hn"), 2).cast("decimal(7,2)").alias("avg_humidity_pct"),
        z_score("_ts", "_tn").alias("temp_z"), z_score("_hs", "_hn").alias("humidity_z"))
    return scored.where((F.abs("temp_z") > F.lit(limit)) | (F.abs("humidity_z") > F.lit(limit)))
