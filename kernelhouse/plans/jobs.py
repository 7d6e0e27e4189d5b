"""Job functions: each takes a session and the folder holding the stored tables and returns the result.

These are the entry points a scheduler calls.  They open the tables with their declared schemas, run one
plan, and return a lazy DataFrame; jobs that write tables do so under the session's shared checkpoint
folder and return what they wrote.  Loads take the path of an existing fact partitioned by day as ``fact`` and then
write only what changes in it; without one they leave the stored table alone and load into a partitioned copy.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kernelhouse.operators import checks, conform, kernel
from kernelhouse.plans import loading, monitoring, neighbours, reports, summaries, timelines, transmission
from kernelhouse.session import new_work_dir
from kernelhouse.sources.tables import load_warehouse, read_present, read_table


def energy_audit(spark: SparkSession, base: str) -> DataFrame:
    """Energy use and estimated saving per zone name and day."""
    return reports.energy_audit(load_warehouse(spark, base))


def quality_gated_energy_audit(spark: SparkSession, base: str) -> DataFrame:
    """Energy audit over readings with error bound at most 0.02."""
    return reports.quality_gated_energy_audit(load_warehouse(spark, base))


def calendar_summary_month(spark: SparkSession, base: str) -> DataFrame:
    """Energy audit measures per zone name and month."""
    return reports.calendar_summary_month(load_warehouse(spark, base))


def calendar_summary_year(spark: SparkSession, base: str) -> DataFrame:
    """Energy audit measures per zone name and year."""
    return reports.calendar_summary_year(load_warehouse(spark, base))


def check_calendar_dates(spark: SparkSession, base: str) -> DataFrame:
    """Calendar dates held by more than one row."""
    return checks.calendar_dates(read_table(spark, base, "calendar_days"))


def feed_arrival_delay(spark: SparkSession, base: str) -> DataFrame:
    """Percentiles of the feed's arrival delay per zone and reading day."""
    return loading.arrival_delay(read_table(spark, base, "reading_feed"), read_table(spark, base, "sensor_nodes"))


def calendar_summary_week(spark: SparkSession, base: str) -> DataFrame:
    """Energy audit measures per zone name and ISO week."""
    return reports.calendar_summary_week(load_warehouse(spark, base))


def hourly_trend(spark: SparkSession, base: str) -> DataFrame:
    """Hourly means per zone with a rolling mean over the last three hourly rows."""
    return reports.hourly_trend(load_warehouse(spark, base))


def hourly_trend_time_window(spark: SparkSession, base: str) -> DataFrame:
    """Hourly means per zone with a rolling mean over the last three clock hours."""
    return reports.hourly_trend(load_warehouse(spark, base), frame="time")


def epsilon_quality(spark: SparkSession, base: str) -> DataFrame:
    """Error-bound distribution and violations per node."""
    return reports.epsilon_quality(load_warehouse(spark, base))


def violation_alerts(spark: SparkSession, base: str) -> DataFrame:
    """Nodes with more than 5% error-bound violations."""
    return reports.violation_alerts(load_warehouse(spark, base))


def battery_forecast(spark: SparkSession, base: str) -> DataFrame:
    """Latest battery level, rounds left and status per node."""
    return reports.battery_forecast(load_warehouse(spark, base))


def battery_forecast_corrected(spark: SparkSession, base: str) -> DataFrame:
    """Battery forecast with the physically correct charge per mAh."""
    return reports.battery_forecast(load_warehouse(spark, base), nj_per_mah=reports.NJ_PER_MAH_CORRECTED)


def battery_alerts(spark: SparkSession, base: str) -> DataFrame:
    """Nodes whose latest battery level is below 40%."""
    return reports.battery_alerts(load_warehouse(spark, base))


def zone_dashboard(spark: SparkSession, base: str) -> DataFrame:
    """Key figures and a health score per zone."""
    return reports.zone_dashboard(load_warehouse(spark, base))


def quality_gate(spark: SparkSession, base: str) -> DataFrame:
    """Readings whose error bound is at most 0.02."""
    return reports.quality_gate(load_warehouse(spark, base).readings)


# ---------------------------------------------------------------- data-quality checks

def _stored(spark: SparkSession, base: str) -> dict[str, DataFrame]:
    wh = load_warehouse(spark, base)
    return {"sensor_zones": wh.zones, "sensor_nodes": wh.nodes, "kernel_readings": wh.readings}


def check_required_values(spark: SparkSession, base: str) -> DataFrame:
    """Missing required values per column of zones, nodes and readings."""
    return checks.required_values(_stored(spark, base))


def check_primary_keys(spark: SparkSession, base: str) -> DataFrame:
    """Missing or repeated primary keys of zones, nodes and readings."""
    return checks.primary_keys(_stored(spark, base))


def check_duplicate_messages(spark: SparkSession, base: str) -> DataFrame:
    """Feed message ids on more than one row, and whether the copies agree."""
    return checks.duplicate_messages(read_table(spark, base, "reading_feed"))


def check_node_codes(spark: SparkSession, base: str) -> DataFrame:
    """Hardware codes held by more than one node."""
    return checks.node_codes(read_table(spark, base, "sensor_nodes"))


def check_node_codes_folded(spark: SparkSession, base: str) -> DataFrame:
    """Hardware codes that collide ignoring case and trailing spaces."""
    return checks.node_codes_folded(read_table(spark, base, "sensor_nodes"))


def check_orphans(spark: SparkSession, base: str) -> DataFrame:
    """References to missing zones, nodes and calendar days."""
    wh = load_warehouse(spark, base)
    return checks.orphans(wh.zones, wh.nodes, wh.readings, wh.calendar)


def check_reading_uniqueness(spark: SparkSession, base: str) -> DataFrame:
    """Nodes with more than one stored reading at the same time."""
    return checks.reading_uniqueness(read_table(spark, base, "kernel_readings"))


def check_date_key_agreement(spark: SparkSession, base: str) -> DataFrame:
    """Readings whose day key disagrees with their reading time."""
    return checks.date_key_agreement(read_table(spark, base, "kernel_readings"))


def check_value_ranges(spark: SparkSession, base: str) -> DataFrame:
    """Readings with physically impossible values."""
    return checks.value_ranges(read_table(spark, base, "kernel_readings"))


def check_kernel_eligibility(spark: SparkSession, base: str) -> DataFrame:
    """Ineligible nodes with readings marked as kernel selections."""
    wh = load_warehouse(spark, base)
    return checks.kernel_eligibility(wh.readings, wh.nodes)


def check_text_lengths(spark: SparkSession, base: str) -> DataFrame:
    """Names, types and codes longer than their declared widths."""
    wh = load_warehouse(spark, base)
    return checks.text_lengths(wh.zones, wh.nodes)


def check_zone_types(spark: SparkSession, base: str) -> DataFrame:
    """Zones whose type is not one of the known types, with a suggestion."""
    return checks.zone_types(read_table(spark, base, "sensor_zones"))


# ---------------------------------------------------------------- feed and loads

def conform_feed(spark: SparkSession, base: str) -> DataFrame:
    """Every feed row typed, with its first defect."""
    return conform.conform_feed(read_table(spark, base, "reading_feed"), read_table(spark, base, "sensor_nodes"))


def reject_feed_rows(spark: SparkSession, base: str) -> DataFrame:
    """Refused feed messages with raw values and reasons."""
    return conform.rejected_messages(read_table(spark, base, "reading_feed"), read_table(spark, base, "sensor_nodes"))


def dedupe_feed(spark: SparkSession, base: str) -> DataFrame:
    """Accepted feed messages reduced to one per node and reading time."""
    return loading.fed_readings(read_table(spark, base, "reading_feed"), read_table(spark, base, "sensor_nodes"))


def late_feed_messages(spark: SparkSession, base: str) -> DataFrame:
    """Accepted messages that arrived more than six hours after their reading time."""
    return loading.late_messages(read_table(spark, base, "reading_feed"), read_table(spark, base, "sensor_nodes"))


def _working_fact(spark: SparkSession, base: str, label: str, fact: str | None) -> tuple[str, str]:
    """A new working folder, and the partitioned fact to load into: ``fact``, or a new copy of the stored one."""
    work = new_work_dir(spark, label)
    if fact is None:
        fact = f"{work}/kernel_readings"
        loading.write_fact_partitioned(read_table(spark, base, "kernel_readings"), fact)
    return work, fact


def write_fact_partitioned(spark: SparkSession, base: str) -> DataFrame:
    """Write the fact partitioned by day key; rows per partition."""
    fact = f"{new_work_dir(spark, 'fact')}/kernel_readings"
    return loading.write_fact_partitioned(read_table(spark, base, "kernel_readings"), fact)


def load_readings(spark: SparkSession, base: str, fact: str | None = None) -> DataFrame:
    """Append the feed's new readings to the partitioned fact; the appended rows."""
    work, fact = _working_fact(spark, base, "load", fact)
    return loading.load_readings(read_table(spark, base, "reading_feed"), read_table(spark, base, "sensor_nodes"),
                                 fact, f"{work}/quarantine")


def reload_readings(spark: SparkSession, base: str, fact: str | None = None) -> DataFrame:
    """Rewrite the fact with stored and fed readings renumbered from 1."""
    _, fact = _working_fact(spark, base, "reload", fact)
    return loading.reload_readings(read_table(spark, base, "reading_feed"), read_table(spark, base, "sensor_nodes"), fact)


def upsert_readings(spark: SparkSession, base: str, fact: str | None = None) -> DataFrame:
    """Merge the feed into the fact; the whole merged table."""
    _, fact = _working_fact(spark, base, "upsert", fact)
    return loading.upsert_readings(read_table(spark, base, "reading_feed"), read_table(spark, base, "sensor_nodes"), fact)


REPORTS = {
    "energy_audit": reports.energy_audit,
    "hourly_trend": reports.hourly_trend,
    "epsilon_quality": reports.epsilon_quality,
    "battery_forecast": reports.battery_forecast,
    "zone_dashboard": reports.zone_dashboard,
}


def refresh_warehouse(spark: SparkSession, base: str, fact: str | None = None) -> DataFrame:
    """Load the feed, then rebuild and write the five report tables; rows written per report."""
    work, fact = _working_fact(spark, base, "refresh", fact)
    wh = load_warehouse(spark, base)
    loading.load_readings(read_table(spark, base, "reading_feed"), wh.nodes, fact, f"{work}/quarantine")
    updated = wh.with_readings(loading.read_fact(spark, fact))
    counts = []
    for name, report in REPORTS.items():
        path = f"{work}/reports/{name}"
        report(updated).write.mode("overwrite").parquet(path)
        counts.append(spark.read.parquet(path).agg(F.count(F.lit(1)).alias("rows"))
                      .select(F.lit(name).alias("report"), "rows"))
    return reduce(DataFrame.unionByName, counts)


def incremental_energy_audit(spark: SparkSession, base: str, fact: str | None = None) -> DataFrame:
    """Load the feed and recompute only the energy-audit rows of the zone-days it touches."""
    work, fact = _working_fact(spark, base, "incremental", fact)
    wh = load_warehouse(spark, base).with_readings(loading.read_fact(spark, fact))
    report_path = f"{work}/reports/energy_audit"
    reports.energy_audit(wh).write.mode("overwrite").parquet(report_path)
    appended = loading.load_readings(read_table(spark, base, "reading_feed"), wh.nodes, fact)
    return reports.refresh_energy_audit(wh.with_readings(loading.read_fact(spark, fact)), appended, report_path)


def load_zones(spark: SparkSession, base: str) -> DataFrame:
    """Load the zone registry with quarantine; every row with its reason."""
    work = new_work_dir(spark, "zones")
    return loading.load_registry(loading.conform_zones(read_table(spark, base, "sensor_zones")),
                                 f"{work}/zones", f"{work}/zones_quarantine")


def load_nodes(spark: SparkSession, base: str) -> DataFrame:
    """Load the node registry with defaults and quarantine; every row with its reason."""
    work = new_work_dir(spark, "nodes")
    return loading.load_registry(
        loading.conform_nodes(read_present(spark, base, "sensor_nodes"), read_table(spark, base, "sensor_zones")),
        f"{work}/nodes", f"{work}/nodes_quarantine")


def build_warehouse(spark: SparkSession, base: str, path: str | None = None) -> DataFrame:
    """Build zones, nodes, calendar and readings from scratch under ``path``; rows read, written and refused."""
    return loading.build_warehouse(
        read_table(spark, base, "sensor_zones"), read_present(spark, base, "sensor_nodes"), read_table(spark, base, "calendar_days"),
        read_table(spark, base, "kernel_readings"), path or new_work_dir(spark, "warehouse"))


def build_calendar(spark: SparkSession, base: str) -> DataFrame:
    """A calendar row for every day from the earliest to the latest reading day."""
    return loading.build_calendar(read_table(spark, base, "kernel_readings"))


def number_readings(spark: SparkSession, base: str) -> DataFrame:
    """Dense sequence numbers of readings in time order."""
    return loading.number_readings(read_table(spark, base, "kernel_readings"))


def denormalize_readings(spark: SparkSession, base: str) -> DataFrame:
    """Each reading with its node, zone and calendar attributes."""
    wh = load_warehouse(spark, base)
    return loading.denormalize_readings(wh.readings, wh.nodes, wh.zones, wh.calendar)


# ---------------------------------------------------------------- kernels and widths

def _points(spark: SparkSession, base: str) -> DataFrame:
    wh = load_warehouse(spark, base)
    return kernel.kernel_points(wh.readings, wh.nodes)


def directional_width(spark: SparkSession, base: str) -> DataFrame:
    """Width of each zone-day's points along each probe direction, with the extreme readings."""
    dirs = kernel.probe_directions(read_table(spark, base, "probe_directions"))
    return kernel.directional_width(_points(spark, base), dirs)


def kernel_audit(spark: SparkSession, base: str) -> DataFrame:
    """Worst width lost by each zone-day's stored kernel readings."""
    dirs = kernel.probe_directions(read_table(spark, base, "probe_directions"))
    return kernel.kernel_audit(_points(spark, base), dirs)


def select_kernel(spark: SparkSession, base: str) -> DataFrame:
    """An epsilon-kernel (eps 0.05) of every zone-day's points."""
    return kernel.select_kernel(_points(spark, base))


def eligible_kernel_select(spark: SparkSession, base: str) -> DataFrame:
    """An epsilon-kernel of every zone-day's points chosen among eligible nodes only."""
    return kernel.select_kernel(_points(spark, base), eligible_only=True)


def merge_kernels(spark: SparkSession, base: str) -> DataFrame:
    """Local kernels of every zone-day's shards merged into one within eps 0.05 overall, as every selection does."""
    return kernel.select_kernel(_points(spark, base))


def kernel_tradeoff(spark: SparkSession, base: str) -> DataFrame:
    """Kernel size and energy saved for several error bounds."""
    return kernel.kernel_tradeoff(_points(spark, base))


def kernel_drift_weekly(spark: SparkSession, base: str) -> DataFrame:
    """Share of zone-days per ISO week whose stored kernel flags keep the width bound."""
    return transmission.kernel_drift_weekly(load_warehouse(spark, base))


def kernel_trend_error(spark: SparkSession, base: str) -> DataFrame:
    """Error of each zone's hourly trend if only kernel readings are sent."""
    return transmission.kernel_trend_error(load_warehouse(spark, base))


def next_round_kernel(spark: SparkSession, base: str) -> DataFrame:
    """The nodes of each zone that transmit in the next round."""
    return transmission.next_round_kernel(load_warehouse(spark, base))


# ---------------------------------------------------------------- monitoring

def battery_depletion_forecast(spark: SparkSession, base: str) -> DataFrame:
    """Days until each node's battery reaches the critical level."""
    return monitoring.battery_depletion(load_warehouse(spark, base))


def limit_incidents(spark: SparkSession, base: str) -> DataFrame:
    """Consecutive readings beyond a limit, merged into incidents."""
    return monitoring.limit_incidents(load_warehouse(spark, base))


def kernel_energy_saving(spark: SparkSession, base: str) -> DataFrame:
    """Share of stored energy spent by kernel readings per zone and day."""
    return monitoring.kernel_energy_saving(load_warehouse(spark, base))


def transmit_energy(spark: SparkSession, base: str) -> DataFrame:
    """Modelled transmit energy per node."""
    return monitoring.transmit_energy(load_warehouse(spark, base))


def receive_energy(spark: SparkSession, base: str) -> DataFrame:
    """Modelled relay receive energy per node."""
    return monitoring.receive_energy(read_table(spark, base, "kernel_readings"))


def radio_energy_by_zone_day(spark: SparkSession, base: str) -> DataFrame:
    """Stored against modelled radio energy per zone and day."""
    return monitoring.radio_energy_by_zone_day(load_warehouse(spark, base))


def node_daily_summary(spark: SparkSession, base: str) -> DataFrame:
    """Per node and day: counts, energy, battery range and worst error bound."""
    return monitoring.node_daily_summary(read_table(spark, base, "kernel_readings"))


def zone_type_alerts(spark: SparkSession, base: str) -> DataFrame:
    """Readings per zone breaking the limits of the zone's type."""
    return monitoring.zone_type_alerts(load_warehouse(spark, base))


def energy_trend(spark: SparkSession, base: str) -> DataFrame:
    """Whether each zone's daily mean energy per reading is falling."""
    return monitoring.energy_trend(load_warehouse(spark, base))


def top_energy_nodes(spark: SparkSession, base: str) -> DataFrame:
    """The five largest energy users per zone."""
    return monitoring.top_energy_nodes(load_warehouse(spark, base))


def silent_nodes(spark: SparkSession, base: str) -> DataFrame:
    """Registered nodes silent during the last 24 hours of the data."""
    return monitoring.silent_nodes(load_warehouse(spark, base))


def approx_active_nodes(spark: SparkSession, base: str) -> DataFrame:
    """Approximate distinct reporting nodes per zone and day."""
    return monitoring.approx_active_nodes(load_warehouse(spark, base))


def approx_epsilon_percentiles(spark: SparkSession, base: str) -> DataFrame:
    """Approximate error-bound percentiles per node."""
    return monitoring.approx_epsilon_percentiles(read_table(spark, base, "kernel_readings"))


def bernoulli_sample_readings(spark: SparkSession, base: str) -> DataFrame:
    """A 1% Bernoulli sample of stored readings."""
    return monitoring.bernoulli_sample_readings(read_table(spark, base, "kernel_readings"))


def stratified_sample_readings(spark: SparkSession, base: str) -> DataFrame:
    """Up to five random readings per zone and hour."""
    return monitoring.stratified_sample_readings(load_warehouse(spark, base))


def hop_energy_profile(spark: SparkSession, base: str) -> DataFrame:
    """Readings, energy and mean energy per reading by zone and hop count."""
    return monitoring.hop_energy_profile(load_warehouse(spark, base))


def zone_day_anomalies(spark: SparkSession, base: str) -> DataFrame:
    """Zone-days whose mean temperature or humidity is more than three standard deviations from the zone's."""
    return monitoring.zone_day_anomalies(load_warehouse(spark, base))


# ---------------------------------------------------------------- nodes and their neighbours

def neighbour_drift(spark: SparkSession, base: str) -> DataFrame:
    """Weekly mean difference between each node and its nearest neighbour."""
    return neighbours.neighbour_drift(load_warehouse(spark, base))


def neighbour_outliers(spark: SparkSession, base: str) -> DataFrame:
    """Each node's daily mean temperature against that of the nodes around it."""
    return neighbours.neighbour_outliers(load_warehouse(spark, base))


def maintenance_visits(spark: SparkSession, base: str) -> DataFrame:
    """Nodes with low batteries grouped into trips."""
    return neighbours.maintenance_visits(load_warehouse(spark, base))


# ---------------------------------------------------------------- behaviour over time

def node_outages(spark: SparkSession, base: str) -> DataFrame:
    """Each node's reporting sessions and the outages of 24 hours or more between them."""
    return timelines.node_outages(read_table(spark, base, "kernel_readings"))


def energy_level_shifts(spark: SparkSession, base: str) -> DataFrame:
    """Lasting levels of each zone's hourly mean energy per reading."""
    return timelines.energy_level_shifts(load_warehouse(spark, base))


def energy_totals(spark: SparkSession, base: str) -> DataFrame:
    """Energy by zone, zone type and in all, per day, month, year and in all."""
    return timelines.energy_totals(load_warehouse(spark, base))


def quality_summaries(spark: SparkSession, base: str, path: str | None = None) -> DataFrame:
    """Store summaries of the days that ``path`` lacks and report every zone's months from the stored ones."""
    wh = load_warehouse(spark, base)
    path = path or f"{new_work_dir(spark, 'summaries')}/zone_days"
    summaries.add_summaries(wh.readings, wh.nodes, path)
    return summaries.period_quality(spark.read.parquet(path))
