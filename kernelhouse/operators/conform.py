"""Conforming raw feed messages to the reading fact's types.

Every value arrives as text.  Text is trimmed of surrounding white space and blank text counts as no value.
A number must be a plain decimal (optional sign, digits, optional point and digits); it is rounded half away
from zero to its column's scale and must then fit the column's precision.  A time must be a real date and
time ``yyyy-MM-dd HH:mm:ss`` with a space or ``T`` between and at most three fraction digits.  Each message
gets the first failing check as its ``reject_reason``; failed values become NULL.

Everything is a per-row expression except the node lookup, which is a join against the distinct node ids.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kernelhouse.functions.columns import date_key_of
from kernelhouse.operators.joins import NODE_DIMENSION_ROWS, bounded_broadcast
from kernelhouse.schema import READINGS

PLAIN_DECIMAL = r"^[+-]?[0-9]+(\.[0-9]+)?$"
READING_TIME_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,3})?$"
# Numeric feed columns in column order, which is the order their defects are reported in.
NUMERIC_COLUMNS = ("temperature_c", "humidity_pct", "pressure_hpa", "epsilon_bound", "energy_consumed_nj",
                   "battery_level_pct")
CHECK_ORDER = ("temperature_c", "humidity_pct", "pressure_hpa", "epsilon_bound", "hop_count",
               "energy_consumed_nj", "battery_level_pct")
CONFORMED_COLUMNS = ("msg_id", "node_id", "reading_time", "date_key", "temperature_c", "humidity_pct", "pressure_hpa",
                     "is_kernel_node", "epsilon_bound", "hop_count", "energy_consumed_nj", "battery_level_pct",
                     "received_at", "reject_reason")


def clean_text(col: Column) -> Column:
    """Text without surrounding white space; blank or NULL text becomes NULL."""
    trimmed = F.regexp_replace(col, r"^\s+|\s+$", "")
    return F.when(trimmed != "", trimmed)


def parse_decimal(text: Column, dtype: T.DecimalType) -> Column:
    """A plain decimal text rounded half away from zero to the type's scale; NULL if it does not parse or fit."""
    return F.when(text.rlike(PLAIN_DECIMAL), text.try_cast(dtype))


def parse_reading_time(text: Column) -> Column:
    """A zone-free timestamp from ``yyyy-MM-dd HH:mm:ss[.SSS]`` with a space or ``T``; NULL if impossible."""
    return F.when(text.rlike(READING_TIME_TEXT), F.regexp_replace(text, "T", " ").try_cast("timestamp_ntz"))


def _parse(feed: DataFrame, nodes: DataFrame) -> DataFrame:
    """The feed's raw columns plus typed ``_v_*`` values and ``reject_reason``."""
    types = {f.name: f.dataType for f in READINGS.fields}
    known = bounded_broadcast(nodes.select(F.col("node_id").alias("_known")).distinct(), NODE_DIMENSION_ROWS)
    cleaned = feed.select(
        "*",
        *[clean_text(F.col(c)).alias(f"_t_{c}") for c in (*NUMERIC_COLUMNS, "reading_time")],
    ).join(known, F.col("node_id") == F.col("_known"), "left")
    parsed = cleaned.select(
        "*",
        parse_reading_time(F.col("_t_reading_time")).alias("_v_reading_time"),
        *[parse_decimal(F.col(f"_t_{c}"), types[c]).alias(f"_v_{c}") for c in NUMERIC_COLUMNS],
        F.when(F.col("hop_count").between(0, 255), F.col("hop_count").cast("smallint")).alias("_v_hop_count"),
    )

    def bad(c: str) -> Column:
        if c == "hop_count":
            return F.col("hop_count").isNotNull() & F.col("_v_hop_count").isNull()
        return F.col(f"_t_{c}").isNotNull() & F.col(f"_v_{c}").isNull()

    reason = (F.when(F.col("node_id").isNull(), F.lit("node_missing"))
              .when(F.col("_known").isNull(), F.lit("node_unknown"))
              .when(F.col("_v_reading_time").isNull(), F.lit("time_invalid"))
              .when(F.col("_t_epsilon_bound").isNull(), F.lit("epsilon_missing"))
              .when(F.col("is_kernel_node").isNull(), F.lit("flag_missing")))
    for c in CHECK_ORDER:
        reason = reason.when(bad(c), F.lit(f"bad_{c}"))
    return parsed.withColumn("reject_reason", reason)


def conform_feed(feed: DataFrame, nodes: DataFrame) -> DataFrame:
    """Every feed row, repeats kept, with typed values and the first defect (or NULL) as ``reject_reason``."""
    parsed = _parse(feed, nodes)
    return parsed.select(
        "msg_id", "node_id",
        F.col("_v_reading_time").alias("reading_time"),
        date_key_of(F.col("_v_reading_time")).alias("date_key"),
        *[F.col(f"_v_{c}").alias(c) for c in ("temperature_c", "humidity_pct", "pressure_hpa")],
        "is_kernel_node",
        F.col("_v_epsilon_bound").alias("epsilon_bound"),
        F.col("_v_hop_count").alias("hop_count"),
        F.col("_v_energy_consumed_nj").alias("energy_consumed_nj"),
        F.col("_v_battery_level_pct").alias("battery_level_pct"),
        "received_at", "reject_reason",
    )


def rejected_messages(feed: DataFrame, nodes: DataFrame) -> DataFrame:
    """Quarantine: each refused message once, with its raw values and the reason."""
    refused = _parse(feed, nodes).where(F.col("reject_reason").isNotNull())
    return refused.select(*feed.columns, "reject_reason").dropDuplicates(["msg_id"])


def accepted(conformed: DataFrame) -> DataFrame:
    """Conformed rows that passed every check."""
    return conformed.where(F.col("reject_reason").isNull()).drop("reject_reason")


def dedupe(conformed_accepted: DataFrame) -> DataFrame:
    """One row per node and reading time: the earliest arrival wins, then the lowest message id.

    ``messages`` counts distinct message ids per pair.  Two combining aggregates do the work: copies of a
    message collapse first, then each pair keeps the least (arrival, message id, values) and counts its
    messages.  Both combine map-side, so a pair with very many copies is reduced before any shuffle rather
    than sorted whole in one task.
    """
    pair = ["node_id", "reading_time"]
    cols = [c for c in READINGS.fieldNames() if c not in ("reading_id",)]
    first = F.struct("received_at", "msg_id", *[c for c in cols if c not in pair])
    per_msg = conformed_accepted.groupBy(*pair, "msg_id").agg(F.min(first).alias("_first"))
    per_pair = per_msg.groupBy(*pair).agg(F.min("_first").alias("_first"), F.count(F.lit(1)).alias("messages"))
    return per_pair.select(
        *[F.col(c) if c in pair else F.col(f"_first.{c}").alias(c) for c in cols],
        F.col("_first.msg_id").alias("msg_id"), F.col("_first.received_at").alias("received_at"), "messages",
    )
