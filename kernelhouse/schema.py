"""Table specifications: column types, keys, declared text widths, required columns and defaults.

Types follow the stored Parquet tables.  The reading fact's declared widths (``decimal(6,2)`` and so on) are
what the feed is conformed to before it is appended.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T


def _struct(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in cols])


ZONES = _struct(
    ("zone_id", T.LongType()),
    ("zone_name", T.StringType()),
    ("zone_type", T.StringType()),
)

NODES = _struct(
    ("node_id", T.LongType()),
    ("node_code", T.StringType()),
    ("zone_id", T.LongType()),
    ("latitude", T.DecimalType(9, 6)),
    ("longitude", T.DecimalType(9, 6)),
    ("battery_capacity_mah", T.IntegerType()),
    ("is_kernel_capable", T.BooleanType()),
)

CALENDAR = _struct(
    ("date_key", T.IntegerType()),
    ("full_date", T.DateType()),
    ("year", T.ShortType()),
    ("month", T.ShortType()),
    ("month_name", T.StringType()),
)

READINGS = _struct(
    ("reading_id", T.LongType()),
    ("node_id", T.LongType()),
    ("date_key", T.IntegerType()),
    ("reading_time", T.TimestampNTZType()),
    ("temperature_c", T.DecimalType(6, 2)),
    ("humidity_pct", T.DecimalType(5, 2)),
    ("pressure_hpa", T.DecimalType(7, 2)),
    ("is_kernel_node", T.BooleanType()),
    ("epsilon_bound", T.DecimalType(7, 5)),
    ("hop_count", T.ShortType()),
    ("energy_consumed_nj", T.DecimalType(10, 4)),
    ("battery_level_pct", T.DecimalType(5, 2)),
)

FEED = _struct(
    ("msg_id", T.LongType()),
    ("node_id", T.LongType()),
    ("reading_time", T.StringType()),
    ("temperature_c", T.StringType()),
    ("humidity_pct", T.StringType()),
    ("pressure_hpa", T.StringType()),
    ("is_kernel_node", T.BooleanType()),
    ("epsilon_bound", T.StringType()),
    ("hop_count", T.IntegerType()),
    ("energy_consumed_nj", T.StringType()),
    ("battery_level_pct", T.StringType()),
    ("received_at", T.TimestampNTZType()),
)

ZONE_LIMITS = _struct(
    ("zone_type", T.StringType()),
    ("max_epsilon", T.DecimalType(7, 5)),
    ("min_battery_pct", T.DecimalType(5, 2)),
    ("max_temperature_c", T.DecimalType(6, 2)),
)

BASE_STATIONS = _struct(
    ("station_id", T.LongType()),
    ("zone_id", T.LongType()),
    ("latitude", T.DecimalType(9, 6)),
    ("longitude", T.DecimalType(9, 6)),
)

PROBE_DIRECTIONS = _struct(
    ("direction_id", T.LongType()),
    ("d_temperature", T.IntegerType()),
    ("d_humidity", T.IntegerType()),
    ("d_pressure", T.IntegerType()),
)


@dataclass(frozen=True)
class TableSpec:
    """What the warehouse declares about one table."""

    name: str
    schema: T.StructType
    key: str | None = None
    required: tuple[str, ...] = ()
    widths: dict[str, int] = field(default_factory=dict)
    defaults: dict[str, object] = field(default_factory=dict)


TABLES: dict[str, TableSpec] = {
    "sensor_zones": TableSpec(
        "sensor_zones", ZONES, key="zone_id",
        required=("zone_id", "zone_name", "zone_type"),
        widths={"zone_name": 80, "zone_type": 30},
    ),
    "sensor_nodes": TableSpec(
        "sensor_nodes", NODES, key="node_id",
        required=tuple(f.name for f in NODES.fields),
        widths={"node_code": 20},
        defaults={"battery_capacity_mah": 3000, "is_kernel_capable": True},
    ),
    "calendar_days": TableSpec("calendar_days", CALENDAR, key="date_key", required=("date_key", "full_date")),
    "kernel_readings": TableSpec(
        "kernel_readings", READINGS, key="reading_id",
        required=("reading_id", "node_id", "date_key", "reading_time", "is_kernel_node", "epsilon_bound"),
        defaults={"is_kernel_node": True, "hop_count": 1},
    ),
    "reading_feed": TableSpec("reading_feed", FEED),
    "zone_limits": TableSpec("zone_limits", ZONE_LIMITS, key="zone_type"),
    "base_stations": TableSpec("base_stations", BASE_STATIONS, key="station_id"),
    "probe_directions": TableSpec("probe_directions", PROBE_DIRECTIONS, key="direction_id"),
}

READING_COLUMNS = tuple(f.name for f in READINGS.fields)
# Measured values of a reading, in column order; conform and upsert work over these.
READING_VALUES = (
    "temperature_c", "humidity_pct", "pressure_hpa", "is_kernel_node", "epsilon_bound",
    "hop_count", "energy_consumed_nj", "battery_level_pct",
)
# The three measurements that form a reading's point for kernel selection.
FEATURES = ("temperature_c", "humidity_pct", "pressure_hpa")
