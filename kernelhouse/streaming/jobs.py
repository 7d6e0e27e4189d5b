"""Streaming job functions: each takes a session and the folder of stored tables, runs its stream over
everything available under a new working folder, and returns the resulting table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kernelhouse.plans import loading
from kernelhouse.session import new_work_dir
from kernelhouse.sources.tables import read_stream, read_table
from kernelhouse.streaming import pipelines
from kernelhouse.streaming.sinks import appended_rows, current_rows, newest, run_available


def stream_hourly_trend(spark: SparkSession, base: str) -> DataFrame:
    """Hourly means per zone maintained from the readings stream."""
    work = new_work_dir(spark, "stream-hourly")
    q = pipelines.hourly_trend_stream(read_stream(spark, base, "kernel_readings"), read_table(spark, base, "sensor_nodes"),
                                      read_table(spark, base, "sensor_zones"), f"{work}/table", f"{work}/checkpoint")
    run_available(q)
    return current_rows(spark, f"{work}/table", ["zone_id", "hour_bucket"])


def stream_zone_energy(spark: SparkSession, base: str) -> DataFrame:
    """Running energy totals per zone and day from the readings stream."""
    work = new_work_dir(spark, "stream-energy")
    q = pipelines.zone_energy_stream(read_stream(spark, base, "kernel_readings"), read_table(spark, base, "sensor_nodes"),
                                     f"{work}/table", f"{work}/checkpoint")
    run_available(q)
    return current_rows(spark, f"{work}/table", ["zone_id", "reading_date"])


def stream_zone_kernel(spark: SparkSession, base: str) -> DataFrame:
    """A current kernel (eps 0.05) of every zone-day from the readings stream."""
    work = new_work_dir(spark, "stream-kernel")
    q = pipelines.zone_kernel_stream(read_stream(spark, base, "kernel_readings"), read_table(spark, base, "sensor_nodes"),
                                     f"{work}/table", f"{work}/checkpoint")
    run_available(q)
    return current_rows(spark, f"{work}/table", ["zone_id", "reading_date"])


def stream_battery_status(spark: SparkSession, base: str) -> DataFrame:
    """Latest battery level and status per node from the readings stream."""
    work = new_work_dir(spark, "stream-battery")
    q = pipelines.battery_status_stream(read_stream(spark, base, "kernel_readings"), f"{work}/table", f"{work}/checkpoint")
    run_available(q)
    return current_rows(spark, f"{work}/table", ["node_id"])


def stream_threshold_alerts(spark: SparkSession, base: str) -> DataFrame:
    """One alert per reading and broken zone-type limit from the readings stream."""
    work = new_work_dir(spark, "stream-alerts")
    q = pipelines.threshold_alerts_stream(
        read_stream(spark, base, "kernel_readings"), read_table(spark, base, "sensor_nodes"),
        read_table(spark, base, "sensor_zones"), read_table(spark, base, "zone_limits"),
        f"{work}/table", f"{work}/checkpoint")
    run_available(q)
    return appended_rows(spark, f"{work}/table")


def stream_feed_hourly_watermark(spark: SparkSession, base: str) -> DataFrame:
    """Feed readings per zone and reading hour, closed after a two-hour lateness allowance."""
    work = new_work_dir(spark, "stream-feed-hourly")
    q = pipelines.feed_hourly_stream(read_stream(spark, base, "reading_feed"), read_table(spark, base, "sensor_nodes"),
                                     f"{work}/table", f"{work}/checkpoint")
    run_available(q)
    return appended_rows(spark, f"{work}/table")


def stream_ingest_readings(spark: SparkSession, base: str, fact: str | None = None) -> DataFrame:
    """Load the feed as a stream into the partitioned fact at ``fact``, or a new copy of the stored one; the added rows."""
    work = new_work_dir(spark, "stream-ingest")
    if fact is None:
        fact = f"{work}/kernel_readings"
        loading.write_fact_partitioned(read_table(spark, base, "kernel_readings"), fact)
    q = pipelines.ingest_feed_stream(read_stream(spark, base, "reading_feed"), read_table(spark, base, "sensor_nodes"),
                                     fact, f"{work}/arrivals", f"{work}/quarantine", f"{work}/checkpoint")
    run_available(q)
    return newest(spark.read.parquet(f"{work}/arrivals"), ["reading_id"]).select(*loading.READING_COLUMNS)
