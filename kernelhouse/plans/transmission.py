"""What sending only kernel readings costs in accuracy, and which nodes should send next."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kernelhouse.functions.columns import exact_mean, exact_ratio_pct, hour_bucket, iso_week_start, recency_key
from kernelhouse.operators import kernel
from kernelhouse.operators.joins import NODE_DIMENSION_ROWS, bounded_broadcast, node_zone_labels
from kernelhouse.schema import FEATURES
from kernelhouse.sources.tables import Warehouse


def kernel_drift_weekly(wh: Warehouse) -> DataFrame:
    """Share of each zone's days per ISO week whose stored kernel flags keep the width bound, and their mean loss."""
    audit = kernel.kernel_audit(kernel.kernel_points(wh.readings, wh.nodes), kernel.probe_directions(wh.directions))
    day = F.col("reading_date")
    weeks = audit.groupBy("zone_id", F.extract(F.lit("YEAROFWEEK"), day).cast("int").alias("iso_year"),
                          F.weekofyear(day).cast("int").alias("iso_week"), iso_week_start(day).alias("week_start"))
    return weeks.agg(F.count(F.lit(1)).alias("zone_days"), F.count_if("within_bound").alias("days_within"),
                     F.avg("worst_loss").alias("mean_worst_loss")).select(
        "zone_id", "iso_year", "iso_week", "week_start", "zone_days", "days_within",
        exact_ratio_pct(F.col("days_within"), F.col("zone_days"), 2).cast("decimal(5,2)").alias("within_pct"), "mean_worst_loss")


def kernel_trend_error(wh: Warehouse) -> DataFrame:
    """How far each zone's hourly means are off if only kernel readings are sent.

    Both trends come from one aggregate over the fact, by node and hour before zones are attached.  Hours without a
    kernel temperature are missing hours; an hour's error is the difference of the means rounded to 2 places.
    """
    sent = F.col("is_kernel_node") == F.lit(True)
    kinds = {"temp": "temperature_c", "humidity": "humidity_pct"}
    sums = []
    for name, column in kinds.items():
        for part, value in ((name, F.col(column)), (f"sent_{name}", F.when(sent, F.col(column)))):
            sums += [F.sum(value).alias(part), F.count(value).alias(f"{part}_n")]
    per_node = (wh.readings.where(F.col("temperature_c").isNotNull())
                .groupBy("node_id", hour_bucket(F.col("reading_time")).alias("hour")).agg(*sums))
    labels = bounded_broadcast(node_zone_labels(wh.nodes, wh.zones, node_cols=()), NODE_DIMENSION_ROWS)
    parts = [f"{sent}{name}{n}" for name in kinds for sent in ("", "sent_") for n in ("", "_n")]
    hours = per_node.join(labels, "node_id").groupBy("zone_id", "zone_name", "hour").agg(*[F.sum(p).alias(p) for p in parts])

    def error(name: str):
        full, part = (exact_mean(F.col(p), F.col(f"{p}_n"), 2).cast("decimal(10,2)") for p in (name, f"sent_{name}"))
        return F.when(F.col("sent_temp_n") > 0, F.abs(full - part))

    found = hours.select("zone_id", "zone_name", (F.col("sent_temp_n") == 0).alias("missing"),
                         error("temp").alias("t"), error("humidity").alias("h"))
    return found.groupBy("zone_id", "zone_name").agg(
        F.count(F.lit(1)).alias("hours"), F.count_if("missing").alias("missing_hours"),
        exact_mean(F.sum("t"), F.count("t"), 4).cast("decimal(10,4)").alias("mean_temp_error_c"),
        F.max("t").cast("decimal(10,2)").alias("max_temp_error_c"),
        exact_mean(F.sum("h"), F.count("h"), 4).cast("decimal(9,4)").alias("mean_humidity_error_pct"),
        F.max("h").cast("decimal(9,2)").alias("max_humidity_error_pct"))


def next_round_kernel(wh: Warehouse, eps: Decimal = Decimal("0.05"), hours: int = 24, min_battery: int = 20) -> DataFrame:
    """The nodes of each zone that transmit in the next round.

    A node's point is its latest complete reading of the last ``hours`` hours of the data.  Nodes marked eligible whose
    latest battery level is not below ``min_battery`` are candidates, and the chosen ones keep at least ``1 - eps`` of
    the candidates' width in every direction.
    """
    newest = wh.readings.select(F.max("reading_time")).scalar()
    recent = F.col("reading_time") > F.timestamp_add("HOUR", F.lit(-hours), newest)
    complete = F.greatest(*[F.col(c).isNull() for c in FEATURES]) == F.lit(False)
    key = recency_key(F.col("reading_time"), F.col("reading_id"))
    latest = wh.readings.groupBy("node_id").agg(
        F.max_by(F.struct("reading_id", *FEATURES), F.when(recent & complete, key)).alias("point"),
        F.max_by("battery_level_pct", F.when(F.col("battery_level_pct").isNotNull(), key)).alias("battery"))
    nodes = bounded_broadcast(wh.nodes.select("node_id", "zone_id", "is_kernel_capable"), NODE_DIMENSION_ROWS)
    fit = F.coalesce("is_kernel_capable", F.lit(False)) & F.coalesce(F.col("battery") >= min_battery, F.lit(True))
    points = latest.where("point IS NOT NULL").join(nodes, "node_id").select(
        "node_id", "zone_id", "point.*", fit.alias("is_candidate"))
    # Selection works on groups of readings by zone and day; here a zone's nodes are one group, each named by its id.
    grouped = points.select(F.col("node_id").alias("reading_id"), "zone_id", F.lit("1970-01-01").cast("date").alias("reading_date"),
                            *FEATURES, F.col("is_candidate").alias("is_kernel_capable"))
    chosen = kernel.select_kernel(grouped, eps, eligible_only=True).where("in_kernel").select(
        F.col("reading_id").alias("node_id"), "in_kernel")
    return points.join(bounded_broadcast(chosen.distinct(), NODE_DIMENSION_ROWS), "node_id", "left").select(
        "node_id", "zone_id", "reading_id", "is_candidate", F.coalesce("in_kernel", F.lit(False)).alias("in_kernel"))
