"""Typed readers for the warehouse's Parquet tables.

Every read names its schema explicitly; nothing is inferred.  A table is either one Parquet file or a
folder of files (such as the fact partitioned by ``date_key``), found at ``<base>/<name>.parquet`` or
``<base>/<name>``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kernelhouse.schema import TABLES


def _open(spark: SparkSession, base: str, name: str) -> tuple[str, DataFrame]:
    """Table ``name`` under ``base``, on whatever storage, and its path: ``<name>.parquet`` if present, else ``<name>``."""
    reader, path = spark.read.schema(TABLES[name].schema), f"{base.rstrip('/')}/{name}"
    try:
        return f"{path}.parquet", reader.parquet(f"{path}.parquet")
    except AnalysisException:  # no such path
        return path, reader.parquet(path)


def table_path(spark: SparkSession, base: str, name: str) -> str:
    """Where table ``name`` lives under ``base``."""
    return _open(spark, base, name)[0]


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one warehouse table with its declared schema."""
    return _open(spark, base, name)[1]


def read_present(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one table with only those declared columns that its files have, so that absent ones can get defaults."""
    stored = spark.read.parquet(table_path(spark, base, name))
    return stored.select(*[F.col(f.name).cast(f.dataType) for f in TABLES[name].schema.fields if f.name in stored.columns])


def read_stream(spark: SparkSession, base: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read one table as a stream of its Parquet files, with its declared schema.

    A table stored as a single file is watched through a pattern on its folder, so files that arrive
    later under the same name pattern are picked up too.
    """
    reader = spark.readStream.schema(TABLES[name].schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    path = table_path(spark, base, name)
    if path.endswith(".parquet"):
        return reader.option("basePath", base).parquet(f"{base.rstrip('/')}/{name}*.parquet")
    return reader.parquet(path)


@dataclass(frozen=True)
class Warehouse:
    """The star: zones, nodes, calendar days and the reading fact, plus the parameter tables."""

    zones: DataFrame
    nodes: DataFrame
    calendar: DataFrame
    readings: DataFrame
    zone_limits: DataFrame | None = None
    base_stations: DataFrame | None = None
    directions: DataFrame | None = None

    def with_readings(self, readings: DataFrame) -> "Warehouse":
        """The same warehouse over another reading fact (for example, after a load)."""
        return Warehouse(self.zones, self.nodes, self.calendar, readings,
                         self.zone_limits, self.base_stations, self.directions)


def load_warehouse(spark: SparkSession, base: str, readings_path: str | None = None) -> Warehouse:
    """Open every table under ``base``; ``readings_path`` points the fact elsewhere if given."""
    readings = (spark.read.schema(TABLES["kernel_readings"].schema).parquet(readings_path)
                if readings_path else read_table(spark, base, "kernel_readings"))
    return Warehouse(
        zones=read_table(spark, base, "sensor_zones"),
        nodes=read_table(spark, base, "sensor_nodes"),
        calendar=read_table(spark, base, "calendar_days"),
        readings=readings,
        zone_limits=read_table(spark, base, "zone_limits"),
        base_stations=read_table(spark, base, "base_stations"),
        directions=read_table(spark, base, "probe_directions"),
    )
