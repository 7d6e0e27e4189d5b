"""The five warehouse reports and their variants.

Each report first reduces the fact by node (and by day or value where the report needs it) with hash
aggregates, which combine map-side, so a node holding a third of all readings sends one partial row per
task to the shuffle.  Node, zone and calendar labels are joined to those reduced rows afterwards.

Rounding is half away from zero on exact decimals throughout (see :mod:`kernelhouse.functions.columns`).
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kernelhouse.functions.columns import (
    battery_status, dec, epoch_day, exact_mean, exact_ratio_pct, hour_bucket, iso_week_start,
    ntz_micros, recency_id, recency_key, recency_time, saving_pct,
)
from kernelhouse.operators.joins import bounded_broadcast, node_zone_labels
from kernelhouse.sources.tables import Warehouse

# Charge of 1 mAh in nanojoules as the reports use it, and the physically correct value at 3.3 V
# (3.6 C x 3.3 V = 11.88 J).  The first is 1000 times too small but is the established default.
NJ_PER_MAH = 11_880_000
NJ_PER_MAH_CORRECTED = 11_880_000_000

ENERGY_COLUMNS = (
    "total_readings", "kernel_node_readings", "total_energy_nj", "avg_energy_per_reading_nj",
    "peak_energy_nj", "estimated_energy_saving_pct",
)


def _count() -> Column:
    return F.count(F.lit(1))


# ---------------------------------------------------------------- energy audit and calendar grains

def node_day_energy(readings: DataFrame) -> DataFrame:
    """Partial energy measures per node and stored day key."""
    return readings.groupBy("node_id", "date_key").agg(
        _count().alias("n"),
        F.count_if(F.col("is_kernel_node")).alias("k"),
        F.sum("energy_consumed_nj").alias("e_sum"),
        F.count("energy_consumed_nj").alias("e_n"),
        F.max("energy_consumed_nj").alias("e_max"),
    )


def _energy_measures(partials: DataFrame, keys: list[str]) -> DataFrame:
    agg = partials.groupBy(*keys).agg(
        F.sum("n").alias("total_readings"),
        F.sum("k").alias("kernel_node_readings"),
        F.sum("e_sum").cast("decimal(20,4)").alias("total_energy_nj"),
        F.sum("e_n").alias("_e_n"),
        F.max("e_max").alias("peak_energy_nj"),
    )
    return agg.select(
        *keys, "total_readings", "kernel_node_readings", "total_energy_nj",
        exact_mean(F.col("total_energy_nj"), F.col("_e_n"), 8).cast("decimal(14,8)").alias("avg_energy_per_reading_nj"),
        F.col("peak_energy_nj").cast("decimal(10,4)").alias("peak_energy_nj"),
        saving_pct(F.col("kernel_node_readings"), F.col("total_readings")).alias("estimated_energy_saving_pct"),
    )


def _zone_day_partials(wh: Warehouse, readings: DataFrame | None = None) -> DataFrame:
    """Node-day partials labelled with zone name and calendar attributes (inner joins throughout)."""
    partials = node_day_energy(wh.readings if readings is None else readings)
    labels = node_zone_labels(wh.nodes, wh.zones, node_cols=(), zone_cols=("zone_name",))
    calendar = bounded_broadcast(wh.calendar.select("date_key", "full_date", "year", "month", "month_name"))
    return partials.join(labels, "node_id").join(calendar, "date_key")


def energy_audit(wh: Warehouse, readings: DataFrame | None = None) -> DataFrame:
    """Energy use and estimated saving per zone name and calendar day.

    Zones with the same name merge; the day is that of the stored ``date_key``.  The saving is the share of
    readings that are not kernel readings.  Sorted by day, then zone name.
    """
    labelled = _zone_day_partials(wh, readings)
    out = _energy_measures(labelled, ["zone_name", "date_key", "year", "month_name", "full_date"])
    return (out.select("zone_name", "year", "month_name", F.col("full_date").alias("reading_date"), *ENERGY_COLUMNS)
            .orderBy("reading_date", "zone_name"))


def quality_gated_energy_audit(wh: Warehouse, max_epsilon=Decimal("0.02")) -> DataFrame:
    """:func:`energy_audit` over readings whose error bound is at most ``max_epsilon``."""
    return energy_audit(wh, quality_gate(wh.readings, max_epsilon))


def calendar_summary_month(wh: Warehouse) -> DataFrame:
    """Energy audit measures per zone name and calendar month."""
    out = _energy_measures(_zone_day_partials(wh), ["zone_name", "year", "month", "month_name"])
    return out.orderBy("year", "month", "zone_name")


def calendar_summary_year(wh: Warehouse) -> DataFrame:
    """Energy audit measures per zone name and calendar year."""
    return _energy_measures(_zone_day_partials(wh), ["zone_name", "year"]).orderBy("year", "zone_name")


def calendar_summary_week(wh: Warehouse) -> DataFrame:
    """Energy audit measures per zone name and ISO week (Monday start; the week's Thursday owns it)."""
    labelled = _zone_day_partials(wh).select(
        "*",
        F.extract(F.lit("YEAROFWEEK"), F.col("full_date")).cast("int").alias("iso_year"),
        F.weekofyear("full_date").cast("int").alias("iso_week"),
        iso_week_start(F.col("full_date")).alias("week_start"),
    )
    out = _energy_measures(labelled, ["zone_name", "iso_year", "iso_week", "week_start"])
    return out.orderBy("iso_year", "iso_week", "zone_name")


def quality_gate(readings: DataFrame, max_epsilon=Decimal("0.02")) -> DataFrame:
    """Readings whose error bound is within the consumer's limit (inclusive), unchanged."""
    return readings.where(F.col("epsilon_bound") <= dec(max_epsilon))


# ---------------------------------------------------------------- hourly trend

def _hourly(wh: Warehouse) -> DataFrame:
    labels = node_zone_labels(wh.nodes, wh.zones, node_cols=(), zone_cols=("zone_name",))
    facts = (wh.readings.where(F.col("temperature_c").isNotNull())
             .select("node_id", hour_bucket(F.col("reading_time")).alias("hour_bucket"), "temperature_c", "humidity_pct"))
    joined = facts.join(bounded_broadcast(labels, 1_000_000), "node_id")
    return joined.groupBy("zone_id", "zone_name", "hour_bucket").agg(
        F.sum("temperature_c").alias("t_sum"), _count().alias("readings"),
        F.sum("humidity_pct").alias("h_sum"), F.count("humidity_pct").alias("h_n"),
    )


def hourly_stats(wh: Warehouse) -> DataFrame:
    """Per zone and hour: rounded hourly means and the row count (no rolling mean)."""
    h = _hourly(wh)
    return h.select(
        "zone_id", "zone_name", "hour_bucket",
        exact_mean(F.col("t_sum"), F.col("readings"), 2).cast("decimal(10,2)").alias("hourly_avg_temp_c"),
        exact_mean(F.col("h_sum"), F.col("h_n"), 2).cast("decimal(9,2)").alias("hourly_avg_humidity_pct"),
        "readings",
    )


def hourly_trend(wh: Warehouse, periods: int = 3, frame: str = "rows") -> DataFrame:
    """Hourly temperature and humidity per zone with a rolling mean of hourly means.

    ``frame="rows"`` averages this hour and the ``periods - 1`` preceding hourly rows of the zone, whatever
    the gaps between them; ``frame="time"`` averages the rows whose hour lies within ``periods - 1`` clock
    hours before this one.  Each hourly mean is first rounded to 6 places.  The window is partitioned by
    zone over hourly rows, so its size is bounded by the time span, not by the number of readings.
    """
    h = _hourly(wh).withColumn("_m6", exact_mean(F.col("t_sum"), F.col("readings"), 6))
    if frame == "rows":
        w = Window.partitionBy("zone_id").orderBy("hour_bucket").rowsBetween(-(periods - 1), 0)
    elif frame == "time":
        h = h.withColumn("_hour", F.floor(ntz_micros(F.col("hour_bucket")) / F.lit(3_600_000_000)))
        w = Window.partitionBy("zone_id").orderBy("_hour").rangeBetween(-(periods - 1), 0)
    else:
        raise ValueError("frame must be 'rows' or 'time'")
    rolling = F.round(F.sum("_m6").over(w) / F.count("_m6").over(w).cast("decimal(20,0)"), 2)
    return (h.select(
        "zone_id", "zone_name", "hour_bucket",
        exact_mean(F.col("t_sum"), F.col("readings"), 2).cast("decimal(10,2)").alias("hourly_avg_temp_c"),
        exact_mean(F.col("h_sum"), F.col("h_n"), 2).cast("decimal(9,2)").alias("hourly_avg_humidity_pct"),
        rolling.cast("decimal(10,2)").alias("rolling_avg_3h_c"),
        "readings",
    ).orderBy("zone_name", "zone_id", "hour_bucket"))


# ---------------------------------------------------------------- epsilon quality

def exact_percentile(df: DataFrame, by: str, value: str, p=Decimal("0.95"), name: str = "percentile",
                     *more: Column) -> DataFrame:
    """Exact continuous percentile of ``value`` per ``by``, interpolated at rank ``p * (n - 1)``.

    Rows are first counted per distinct value (a map-side-combined aggregate), so the window that locates
    the two neighbouring ranks holds one row per distinct value of a group, never the group's readings.
    The interpolation is done in exact decimals.  ``more`` are further aggregates per ``by`` over these distinct
    values and their ``_rows``, so that one read of ``df`` serves them all.
    """
    counts = (df.groupBy(by, value).agg(_count().alias("_rows"))
              .withColumn("_c", F.when(F.col(value).isNotNull(), F.col("_rows")).otherwise(F.lit(0))))
    w_run = Window.partitionBy(by).orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    w_all = Window.partitionBy(by)
    located = counts.select(
        by, value, "_c", "_rows",
        F.sum("_c").over(w_run).alias("_end"),
        F.sum("_c").over(w_all).alias("_n"),
    ).withColumn("_rank", (F.col("_n") - 1).cast("decimal(20,0)") * dec(p))
    located = located.withColumn("_lo", F.floor("_rank").cast("long")).withColumn("_hi", F.ceil("_rank").cast("long"))
    start = F.col("_end") - F.col("_c")
    picked = located.groupBy(by).agg(
        F.max(F.when((start <= F.col("_lo")) & (F.col("_lo") < F.col("_end")), F.col(value))).alias("_x_lo"),
        F.max(F.when((start <= F.col("_hi")) & (F.col("_hi") < F.col("_end")), F.col(value))).alias("_x_hi"),
        F.max("_rank").alias("_rank"), F.max("_lo").alias("_lo"), *more,
    )
    frac = F.col("_rank") - F.col("_lo").cast("decimal(20,0)")
    return picked.withColumn(name, F.col("_x_lo") + frac * (F.col("_x_hi") - F.col("_x_lo"))).drop("_x_lo", "_x_hi", "_rank", "_lo")


def epsilon_quality(wh: Warehouse, threshold=Decimal("0.02"), p=Decimal("0.95")) -> DataFrame:
    """Distribution of the error bound and its threshold violations per node, sorted by the rounded mean."""
    eps, rows = F.col("epsilon_bound"), F.col("_rows")
    stats = exact_percentile(
        wh.readings, "node_id", "epsilon_bound", p, "_p",
        F.sum(rows).alias("total_readings"),
        F.sum(eps * rows.cast("decimal(12,0)")).cast("decimal(20,5)").alias("_e_sum"),
        F.min(eps).alias("min_epsilon"),
        F.max(eps).alias("max_epsilon"),
        F.sum(F.when(eps > dec(threshold), rows).otherwise(F.lit(0))).alias("violation_count"),
    )
    labels = node_zone_labels(wh.nodes, wh.zones, node_cols=("node_code",), zone_cols=("zone_name",))
    out = stats.join(labels, "node_id")
    return (out.select(
        "node_id", "node_code", "zone_name", "total_readings",
        exact_mean(F.col("_e_sum"), F.col("total_readings"), 5).cast("decimal(7,5)").alias("avg_epsilon"),
        F.col("min_epsilon").cast("decimal(7,5)"), F.col("max_epsilon").cast("decimal(7,5)"),
        "violation_count",
        exact_ratio_pct(F.col("violation_count"), F.col("total_readings"), 1).cast("decimal(4,1)").alias("violation_pct"),
        F.round(F.col("_p"), 5).cast("decimal(7,5)").alias("p95_epsilon"),
    ).orderBy(F.desc("avg_epsilon"), "node_id"))


def violation_alerts(wh: Warehouse, max_pct=Decimal("5"), threshold=Decimal("0.02"), p=Decimal("0.95")) -> DataFrame:
    """Nodes whose rounded violation percentage is strictly above ``max_pct``."""
    return epsilon_quality(wh, threshold, p).where(F.col("violation_pct") > dec(max_pct))


# ---------------------------------------------------------------- battery forecast

def latest_battery(readings: DataFrame) -> DataFrame:
    """Per node: the latest reading that has a battery level (ties to the higher id) and mean energy.

    The latest row is found with ``max`` and ``max_by`` over a packed decimal key, which keeps the whole
    reduction a hash aggregate with map-side combining.
    """
    has_level = F.col("battery_level_pct").isNotNull()
    key = F.when(has_level, recency_key(F.col("reading_time"), F.col("reading_id")))
    agg = readings.groupBy("node_id").agg(
        F.max(key).alias("_key"),
        F.max_by("battery_level_pct", key).alias("level"),
        F.sum("energy_consumed_nj").alias("e_sum"),
        F.count("energy_consumed_nj").alias("e_n"),
    )
    return agg.where(F.col("_key").isNotNull() & (F.col("e_n") > 0)).select(
        "node_id", "level", "e_sum", "e_n",
        recency_time(F.col("_key")).alias("last_seen"), recency_id(F.col("_key")).alias("reading_id"),
    )


def battery_forecast(wh: Warehouse, nj_per_mah: int = NJ_PER_MAH, critical=20, warning=40) -> DataFrame:
    """Latest battery level, estimated sensing rounds left and status per node, lowest level first.

    Rounds left = capacity x charge per mAh x level / 100 / mean energy per reading, from unrounded values;
    NULL when the mean energy is 0 or the capacity is unknown.
    """
    latest = latest_battery(wh.readings)
    labels = node_zone_labels(wh.nodes, wh.zones, node_cols=("node_code", "battery_capacity_mah"), zone_cols=("zone_name",))
    j = latest.join(labels, "node_id")
    charge = F.col("battery_capacity_mah").cast("decimal(10,0)") * dec(nj_per_mah, 14, 0) * F.col("level")
    # Half away from zero in whole numbers: a quotient cut to some digits first could round twice.
    j = j.withColumns({"_charge": charge * F.col("e_n").cast("decimal(12,0)"),
                       "_energy": dec(100, 3, 0) * F.nullif(F.col("e_sum"), dec(0, 1, 0))})
    rounds = F.expr("(2 * _charge + _energy) div (2 * _energy)")
    return (j.select(
        "node_id", "node_code", "zone_name",
        F.round("level", 1).cast("decimal(4,1)").alias("current_battery_pct"),
        "battery_capacity_mah",
        exact_mean(F.col("e_sum"), F.col("e_n"), 2).cast("decimal(12,2)").alias("avg_energy_per_round_nj"),
        rounds.cast("long").alias("estimated_rounds_left"),
        battery_status(F.col("level"), critical, warning).alias("battery_status"),
        "last_seen", F.col("level").alias("_level"),
    ).orderBy("_level", "node_id").drop("_level"))


def battery_alerts(wh: Warehouse, nj_per_mah: int = NJ_PER_MAH, critical=20, warning=40) -> DataFrame:
    """Rows of :func:`battery_forecast` whose status is CRITICAL or WARNING."""
    return battery_forecast(wh, nj_per_mah, critical, warning).where(F.col("battery_status") != "OK")


# ---------------------------------------------------------------- zone dashboard

def zone_dashboard(wh: Warehouse, weights=(Decimal("0.4"), Decimal("0.3"), Decimal("0.3"))) -> DataFrame:
    """Key figures and a weighted health score per zone over all history, best score first.

    Score = w_battery x mean battery + w_accuracy x 100 x (1 - mean epsilon) + w_efficiency x kernel share %,
    from unrounded means over readings; NULL when the zone has no battery value.
    """
    w_b, w_a, w_e = (dec(w) for w in weights)
    per_node = wh.readings.groupBy("node_id").agg(
        _count().alias("n"), F.count_if(F.col("is_kernel_node")).alias("k"),
        F.sum("energy_consumed_nj").alias("e_sum"),
        F.sum("temperature_c").alias("t_sum"), F.count("temperature_c").alias("t_n"),
        F.sum("humidity_pct").alias("h_sum"), F.count("humidity_pct").alias("h_n"),
        F.sum("epsilon_bound").alias("eps_sum"), F.count("epsilon_bound").alias("eps_n"),
        F.sum("battery_level_pct").alias("b_sum"), F.count("battery_level_pct").alias("b_n"),
    )
    nodes = bounded_broadcast(wh.nodes.select("node_id", "zone_id"), 1_000_000)
    z = per_node.join(nodes, "node_id").groupBy("zone_id").agg(
        F.count_distinct("node_id").alias("active_nodes"),
        F.sum("n").alias("total_readings"), F.sum("k").alias("kernel_readings"),
        F.sum("e_sum").cast("decimal(20,4)").alias("e_sum"),
        F.sum("t_sum").cast("decimal(20,2)").alias("t_sum"), F.sum("t_n").alias("t_n"),
        F.sum("h_sum").cast("decimal(20,2)").alias("h_sum"), F.sum("h_n").alias("h_n"),
        F.sum("eps_sum").cast("decimal(20,5)").alias("eps_sum"), F.sum("eps_n").alias("eps_n"),
        F.sum("b_sum").cast("decimal(20,2)").alias("b_sum"), F.sum("b_n").alias("b_n"),
    )
    z = z.join(bounded_broadcast(wh.zones.select("zone_id", "zone_name", "zone_type")), "zone_id")
    n = F.col("total_readings").cast("decimal(20,0)")
    mean_b = F.col("b_sum") / F.nullif(F.col("b_n"), F.lit(0)).cast("decimal(20,0)")
    mean_eps = F.col("eps_sum") / F.nullif(F.col("eps_n"), F.lit(0)).cast("decimal(20,0)")
    eff = F.col("kernel_readings").cast("decimal(20,0)") * dec(100) / n
    score = w_b * mean_b + w_a * dec(100) * (dec(1) - mean_eps) + w_e * eff
    return (z.select(
        "zone_id", "zone_name", "zone_type", "active_nodes", "total_readings", "kernel_readings",
        exact_ratio_pct(F.col("kernel_readings"), F.col("total_readings"), 1).cast("decimal(4,1)").alias("kernel_efficiency_ratio_pct"),
        F.round(F.col("e_sum") / dec(1000), 3).cast("decimal(20,3)").alias("total_energy_uj"),
        exact_mean(F.col("t_sum"), F.col("t_n"), 2).cast("decimal(10,2)").alias("avg_temp_c"),
        exact_mean(F.col("h_sum"), F.col("h_n"), 2).cast("decimal(9,2)").alias("avg_humidity_pct"),
        exact_mean(F.col("eps_sum"), F.col("eps_n"), 5).cast("decimal(7,5)").alias("avg_approx_quality"),
        exact_mean(F.col("b_sum"), F.col("b_n"), 1).cast("decimal(5,1)").alias("avg_battery_pct"),
        F.round(score, 1).cast("decimal(8,1)").alias("network_health_score"),
    ).orderBy(F.desc_nulls_last("network_health_score"), "zone_id"))


def refresh_energy_audit(wh: Warehouse, appended: DataFrame, report_path: str) -> DataFrame:
    """Recompute the energy-audit rows of the zone-days that ``appended`` readings touch.

    Only the touched days are read from the fact (a semi join on ``date_key``, which prunes day partitions),
    the rows are computed over all updated readings of those days, and the stored report at ``report_path``
    is rewritten with exactly those rows replaced.  Returns the recomputed rows.
    """
    labels = node_zone_labels(wh.nodes, wh.zones, node_cols=(), zone_cols=("zone_name",))
    calendar = bounded_broadcast(wh.calendar.select("date_key", "full_date"))
    touched = (appended.select("node_id", "date_key").distinct().join(labels, "node_id").join(calendar, "date_key")
               .select("zone_name", F.col("full_date").alias("reading_date"), "date_key").distinct())
    days = bounded_broadcast(touched.select("date_key").distinct(), 100_000)
    fresh = energy_audit(wh, wh.readings.join(days, "date_key", "left_semi"))
    recomputed = (fresh.join(touched.drop("date_key"), ["zone_name", "reading_date"], "left_semi")
                  .select(*fresh.columns).checkpoint(eager=True))
    spark = wh.readings.sparkSession
    old = spark.read.parquet(report_path)
    kept = (old.join(recomputed.select("zone_name", "reading_date"), ["zone_name", "reading_date"], "left_anti")
            .select(*recomputed.columns))
    kept.unionByName(recomputed).checkpoint(eager=True).write.mode("overwrite").parquet(report_path)
    return recomputed
