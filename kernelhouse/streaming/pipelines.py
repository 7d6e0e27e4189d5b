"""Streaming versions of the warehouse's loads and running reports.

Each function takes a streaming DataFrame (for example from :func:`kernelhouse.sources.tables.read_stream`)
plus static dimensions and starts a query with the given checkpoint folder.  The checkpoint holds the
source offsets and aggregation state, so a stopped query restarts where it left off without losing or
double-counting rows.  Queries use the available-now trigger by default: they process what has arrived and
stop, which suits scheduled runs; pass another trigger for a continuously running job.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kernelhouse.functions.columns import battery_status, exact_mean, hour_bucket, recency_id, recency_key, recency_time
from kernelhouse.operators import conform
from kernelhouse.operators.joins import NODE_DIMENSION_ROWS, bounded_broadcast
from kernelhouse.operators.kernel import kernel_points
from kernelhouse.operators.limits import alert_rows
from kernelhouse.operators.moving_kernel import moving_kernels
from kernelhouse.plans import loading
from kernelhouse.schema import READING_COLUMNS, READINGS
from kernelhouse.session import checkpoint_root
from kernelhouse.streaming.sinks import append_writer, update_writer, write_batch

AVAILABLE_NOW = {"availableNow": True}


def _start(df: DataFrame, checkpoint: str, mode: str, sink, trigger: dict | None):
    writer = df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint).trigger(**(trigger or AVAILABLE_NOW))
    return writer.foreachBatch(sink).start()


def _zone_labels(nodes: DataFrame, zones: DataFrame) -> DataFrame:
    z = bounded_broadcast(zones.select("zone_id", "zone_name"))
    return bounded_broadcast(nodes.select("node_id", "zone_id").join(z, "zone_id"), NODE_DIMENSION_ROWS)


def hourly_trend_stream(readings: DataFrame, nodes: DataFrame, zones: DataFrame, out: str, checkpoint: str,
                        trigger: dict | None = None):
    """Hourly temperature and humidity means per zone, kept current in a change log keyed by zone and hour.

    No reading is dropped as late: state is kept for every hour seen.  Rows whose node or zone is unknown
    are left out, as in the batch report.
    """
    facts = (readings.where(F.col("temperature_c").isNotNull())
             .select("node_id", hour_bucket(F.col("reading_time")).alias("hour_bucket"), "temperature_c", "humidity_pct")
             .join(_zone_labels(nodes, zones), "node_id"))
    agg = facts.groupBy("zone_id", "zone_name", "hour_bucket").agg(
        F.sum("temperature_c").alias("t_sum"), F.count(F.lit(1)).alias("readings"),
        F.sum("humidity_pct").alias("h_sum"), F.count("humidity_pct").alias("h_n"))
    out_rows = agg.select(
        "zone_id", "zone_name", "hour_bucket",
        exact_mean(F.col("t_sum"), F.col("readings"), 2).cast("decimal(10,2)").alias("hourly_avg_temp_c"),
        exact_mean(F.col("h_sum"), F.col("h_n"), 2).cast("decimal(9,2)").alias("hourly_avg_humidity_pct"),
        "readings")
    return _start(out_rows, checkpoint, "update", update_writer(out, ["zone_id", "hour_bucket"]), trigger)


def zone_energy_stream(readings: DataFrame, nodes: DataFrame, out: str, checkpoint: str, trigger: dict | None = None):
    """Running readings, kernel readings and energy per zone and reading day."""
    nz = bounded_broadcast(nodes.select("node_id", "zone_id"), NODE_DIMENSION_ROWS)
    agg = (readings.select("node_id", F.col("reading_time").cast("date").alias("reading_date"), "is_kernel_node",
                           "energy_consumed_nj")
           .join(nz, "node_id")
           .groupBy("zone_id", "reading_date").agg(
               F.count(F.lit(1)).alias("readings"), F.count_if(F.col("is_kernel_node")).alias("kernel_readings"),
               F.sum("energy_consumed_nj").cast("decimal(20,4)").alias("energy_nj")))
    return _start(agg, checkpoint, "update", update_writer(out, ["zone_id", "reading_date"]), trigger)


def battery_status_stream(readings: DataFrame, out: str, checkpoint: str, trigger: dict | None = None,
                          critical=20, warning=40):
    """Each node's latest battery reading (latest time, then highest id) and status, whatever the arrival order."""
    has_level = F.col("battery_level_pct").isNotNull()
    key = F.when(has_level, recency_key(F.col("reading_time"), F.col("reading_id")))
    agg = readings.where(has_level).groupBy("node_id").agg(
        F.max(key).alias("_key"), F.max_by("battery_level_pct", key).alias("battery_level_pct"))
    rows = agg.select(
        "node_id", recency_id(F.col("_key")).alias("reading_id"), recency_time(F.col("_key")).alias("last_seen"),
        "battery_level_pct", battery_status(F.col("battery_level_pct"), critical, warning).alias("battery_status"))
    return _start(rows, checkpoint, "update", update_writer(out, ["node_id"]), trigger)


def threshold_alerts_stream(readings: DataFrame, nodes: DataFrame, zones: DataFrame, limits: DataFrame, out: str,
                            checkpoint: str, trigger: dict | None = None):
    """Alerts appended as readings arrive; a replayed batch rewrites only its own alerts."""
    return _start(alert_rows(readings, nodes, zones, limits), checkpoint, "append", append_writer(out), trigger)


def feed_hourly_stream(feed: DataFrame, nodes: DataFrame, out: str, checkpoint: str, lateness: str = "2 hours",
                       trigger: dict | None = None):
    """Accepted feed readings counted per zone and reading hour, each hour closed ``lateness`` after the
    newest reading time seen; readings arriving for a closed hour are dropped.

    A reading sent again counts once.  One dated more than an hour after its arrival is left out: its clock is
    wrong, and it would close hours that are still to come.
    """
    ok = conform.accepted(conform.conform_feed(feed, nodes))
    nz = bounded_broadcast(nodes.select("node_id", "zone_id"), NODE_DIMENSION_ROWS)
    # Watermarks need a zoned timestamp; the wall-clock time is read in the session zone and turned back.
    plausible = F.col("reading_time") <= F.timestamp_add("HOUR", F.lit(1), F.col("received_at"))
    counted = (ok.where(plausible).join(nz, "node_id").withColumn("_event", F.col("reading_time").cast("timestamp"))
               .withWatermark("_event", lateness).dropDuplicates(["node_id", "_event"])
               .groupBy("zone_id", F.window("_event", "1 hour").alias("w"))
               .agg(F.count(F.lit(1)).alias("readings")))
    rows = counted.select("zone_id", F.col("w.start").cast("timestamp_ntz").alias("hour_start"),
                          F.col("w.end").cast("timestamp_ntz").alias("hour_end"), "readings")
    return _start(rows, checkpoint, "append", append_writer(out), trigger)


def zone_kernel_stream(readings: DataFrame, nodes: DataFrame, out: str, checkpoint: str, eps: Decimal = Decimal("0.05"),
                       trigger: dict | None = None):
    """A small kernel of every zone-day, written whole to a change log whenever a batch brings it new readings.

    Readings may come in any order and none is dropped as late.  The checkpoint holds the kernels and point counts, never
    the readings they were chosen from.
    """
    return _start(moving_kernels(kernel_points(readings, nodes), eps), checkpoint, "update",
                  update_writer(out, ["zone_id", "reading_date"]), trigger)


ARRIVALS = T.StructType([*READINGS.fields, T.StructField("msg_id", T.LongType()),
                         T.StructField("received_at", T.TimestampNTZType()), T.StructField("replaces", T.BooleanType()),
                         T.StructField("_batch", T.LongType())])


def ingest_feed_stream(feed: DataFrame, nodes: DataFrame, fact: str, arrivals: str, quarantine_path: str,
                       checkpoint: str, trigger: dict | None = None):
    """Load the raw feed continuously into the fact (insert if absent), quarantining refused messages.

    Whatever the batches, the fact ends as one load of the whole feed would leave it: of the messages for one node and
    time, the earliest arrival counts, then the lowest message id.  Each batch's new readings, and those that replace a
    later arrival of an earlier batch under its id, are first written to the log ``arrivals`` and then put into the
    fact.  A batch that is repeated after a stop takes its rows from the log and adds only what the fact lacks.
    """
    spark = feed.sparkSession
    order = F.struct("received_at", "msg_id")

    def decide(batch: DataFrame, log: DataFrame) -> DataFrame:
        arrived = conform.dedupe(conform.accepted(conform.conform_feed(batch, nodes))).checkpoint(eager=True)
        held = (loading.stored_matches(log, arrived).groupBy(*loading.PAIR)
                .agg(F.min("reading_id").alias("reading_id"), F.min(order).alias("_held")))
        fresh = loading.number_absent(arrived.join(held, loading.PAIR, "left_anti"), loading.read_fact(spark, fact))
        earlier = arrived.join(held, loading.PAIR).where(order < F.col("_held"))
        columns = [*READING_COLUMNS, "msg_id", "received_at"]
        return (fresh.select(*columns, F.lit(False).alias("replaces"))
                .unionByName(earlier.select(*columns, F.lit(True).alias("replaces"))))

    def load(batch: DataFrame, batch_id: int) -> None:
        checkpoint_root(spark)
        write_batch(conform.rejected_messages(batch, nodes), quarantine_path, batch_id)
        if _arrivals(spark, arrivals).where(F.col("_batch") == batch_id).isEmpty():
            write_batch(decide(batch, _arrivals(spark, arrivals)), arrivals, batch_id)
        decided = _arrivals(spark, arrivals).where(F.col("_batch") == batch_id)
        loading.append_once(decided.where("NOT replaces"), fact)
        loading.replace_readings(decided.where("replaces"), fact)

    return _start(feed, checkpoint, "append", load, trigger)


def _arrivals(spark: SparkSession, path: str) -> DataFrame:
    """The log of ingested readings; empty before the first batch."""
    return spark.read.schema(ARRIVALS).parquet(path) if _exists(spark, path) else spark.createDataFrame([], ARRIVALS)


def _exists(spark, path: str) -> bool:
    try:
        spark.read.parquet(path).schema
        return True
    except AnalysisException:
        return False
