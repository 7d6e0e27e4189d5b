"""The project's small fixed seed, built from literal rows.

Three zones, ten nodes, two calendar days and twenty readings taken in two hourly rounds on 2026-05-01.
Nodes 3, 6 and 9 are not eligible for kernel selection; their readings carry an unset kernel flag and two
hops.  Useful for demonstrations and as a golden input for the reports.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from pyspark.sql import DataFrame, SparkSession

from kernelhouse.schema import CALENDAR, NODES, READINGS, ZONES
from kernelhouse.sources.tables import Warehouse

# Seed zones: id, name, type.
SEED_ZONES = [
    (1, "Forest Sector A", "Environmental"),
    (2, "Industrial Plant B", "Industrial"),
    (3, "Urban Campus C", "Smart City"),
]

# Seed nodes: id, code, zone, latitude, longitude, battery capacity (mAh), kernel eligibility.
SEED_NODES = [
    (1, "NODE-001", 1, D("37.680100"), D("-122.084100"), 3000, True),
    (2, "NODE-002", 1, D("37.683900"), D("-122.087900"), 3000, True),
    (3, "NODE-003", 1, D("37.681500"), D("-122.090200"), 3000, False),
    (4, "NODE-004", 2, D("37.703100"), D("-122.140100"), 5000, True),
    (5, "NODE-005", 2, D("37.706800"), D("-122.143900"), 5000, True),
    (6, "NODE-006", 2, D("37.704500"), D("-122.145500"), 5000, False),
    (7, "NODE-007", 3, D("37.336500"), D("-121.884500"), 2500, True),
    (8, "NODE-008", 3, D("37.340100"), D("-121.887100"), 2500, True),
    (9, "NODE-009", 3, D("37.337800"), D("-121.889800"), 2500, False),
    (10, "NODE-010", 3, D("37.335500"), D("-121.882000"), 2500, True),
]

# Seed calendar days: key, date, year, month, month name.
SEED_DAYS = [
    (20260501, dt.date(2026, 5, 1), 2026, 5, "May"),
    (20260502, dt.date(2026, 5, 2), 2026, 5, "May"),
]

# Seed readings, one round per hour: node, time, temperature, humidity, pressure, kernel flag, epsilon,
# hops, energy (nJ), battery (%).  Reading ids are assigned 1..20 in this order.
SEED_READINGS = [
    (1, "2026-05-01 08:00:00", "22.4", "65.3", "1013.2", True, "0.01000", 1, "184.50", "92.5"),
    (2, "2026-05-01 08:00:05", "21.9", "67.1", "1013.5", True, "0.01000", 1, "178.20", "88.3"),
    (3, "2026-05-01 08:00:10", "23.1", "63.8", "1012.9", False, "0.01000", 2, "201.60", "95.1"),
    (4, "2026-05-01 08:00:03", "38.7", "42.0", "1010.1", True, "0.01500", 1, "312.40", "76.8"),
    (5, "2026-05-01 08:00:08", "39.2", "40.5", "1009.8", True, "0.01500", 1, "318.90", "74.2"),
    (6, "2026-05-01 08:00:12", "37.5", "44.1", "1010.4", False, "0.01500", 2, "298.70", "80.5"),
    (7, "2026-05-01 08:01:00", "19.8", "71.2", "1014.7", True, "0.00800", 1, "162.30", "97.0"),
    (8, "2026-05-01 08:01:05", "20.1", "70.8", "1014.9", True, "0.00800", 1, "164.10", "96.4"),
    (9, "2026-05-01 08:01:10", "19.5", "72.0", "1015.1", False, "0.00800", 2, "158.90", "98.2"),
    (10, "2026-05-01 08:01:15", "20.4", "69.5", "1014.6", True, "0.00800", 1, "167.50", "95.8"),
    (1, "2026-05-01 09:00:00", "22.8", "64.9", "1013.0", True, "0.01000", 1, "185.10", "92.1"),
    (2, "2026-05-01 09:00:05", "22.2", "66.8", "1013.3", True, "0.01000", 1, "179.50", "87.9"),
    (3, "2026-05-01 09:00:10", "23.5", "63.2", "1012.7", False, "0.01000", 2, "203.20", "94.7"),
    (4, "2026-05-01 09:00:03", "40.1", "41.2", "1009.9", True, "0.01500", 1, "315.80", "76.1"),
    (5, "2026-05-01 09:00:08", "40.8", "39.8", "1009.5", True, "0.01500", 1, "322.40", "73.5"),
    (6, "2026-05-01 09:00:12", "38.9", "43.5", "1010.2", False, "0.01500", 2, "302.10", "80.0"),
    (7, "2026-05-01 09:01:00", "20.3", "70.5", "1014.5", True, "0.00800", 1, "163.90", "96.6"),
    (8, "2026-05-01 09:01:05", "20.6", "70.1", "1014.7", True, "0.00800", 1, "165.40", "96.0"),
    (9, "2026-05-01 09:01:10", "19.9", "71.6", "1014.9", False, "0.00800", 2, "160.20", "97.8"),
    (10, "2026-05-01 09:01:15", "20.8", "69.0", "1014.4", True, "0.00800", 1, "168.70", "95.3"),
]


def reading_row(reading_id, node_id, time, t, h, p, flag, eps, hops, energy, battery):
    """A typed reading tuple from text values; the day key follows the reading time."""
    ts = dt.datetime.fromisoformat(time)
    q = (lambda v, places: None if v is None else D(v).quantize(D(1).scaleb(-places)))
    return (reading_id, node_id, ts.year * 10000 + ts.month * 100 + ts.day, ts, q(t, 2), q(h, 2), q(p, 2), flag,
            q(eps, 5), hops, q(energy, 4), q(battery, 2))


def seed_warehouse(spark: SparkSession) -> Warehouse:
    """The seed as a warehouse of four small DataFrames."""
    readings = [reading_row(i + 1, *row) for i, row in enumerate(SEED_READINGS)]
    return Warehouse(
        zones=spark.createDataFrame(SEED_ZONES, ZONES),
        nodes=spark.createDataFrame(SEED_NODES, NODES),
        calendar=spark.createDataFrame(SEED_DAYS, CALENDAR),
        readings=spark.createDataFrame(readings, READINGS),
    )
