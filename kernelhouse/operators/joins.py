"""Joins whose broadcast side has a proven size bound.

A dimension is broadcast only after a look past its first ``max_rows`` rows has found no more; that look stops early
and shuffles nothing.  Beyond the bound the plain DataFrame is returned and Spark plans a shuffle join, which
adaptive execution can still turn into a broadcast or split on skewed keys.  Facts are reduced by node
before labels are attached wherever a report allows it, so the joined side stays small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Row bounds under which a side is broadcast.  Dimension rows are narrow (under 100 bytes), so these keep
# each broadcast well below 100 MB.
SMALL_DIMENSION_ROWS = 100_000
NODE_DIMENSION_ROWS = 1_000_000


def bounded_broadcast(df: DataFrame, max_rows: int = SMALL_DIMENSION_ROWS) -> DataFrame:
    """``broadcast(df)`` when ``df`` provably has at most ``max_rows`` rows, else ``df`` unchanged."""
    return F.broadcast(df) if df.offset(max_rows).isEmpty() else df


def node_zone_labels(nodes: DataFrame, zones: DataFrame, node_cols=("node_code",), zone_cols=("zone_name",)) -> DataFrame:
    """Nodes with their zone's attributes (inner join, as the reports require)."""
    z = bounded_broadcast(zones.select("zone_id", *zone_cols))
    return nodes.select("node_id", "zone_id", *node_cols).join(z, "zone_id")
