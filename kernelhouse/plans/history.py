"""A node registry that keeps old versions, and readings counted by the version in force when they were taken.

The registry is stored as a log of changes: a load adds a row for every node that is new, changed or gone since the load
before it.  Versions and their end dates follow from the log, so nothing stored is ever rewritten by a later load.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kernelhouse.schema import NODES
from kernelhouse.session import checkpoint_root

LOG = T.StructType([*NODES.fields, T.StructField("removed", T.BooleanType()), T.StructField("valid_from", T.DateType())])


def _log(spark: SparkSession, path: str) -> DataFrame:
    try:
        return spark.read.schema(LOG).parquet(path)
    except AnalysisException:  # no load yet
        return spark.createDataFrame([], LOG)


def load_registry_version(load: DataFrame, valid_from: dt.date, path: str) -> None:
    """Record a full registry load that holds from ``valid_from`` on.

    Columns are compared exactly, null equals null.  Repeating the latest load changes nothing.  A load dated before the
    last change, or another load for the day of that change, is refused: stored versions are never rewritten.
    """
    spark = load.sparkSession
    checkpoint_root(spark)
    log = _log(spark, path)
    latest = log.agg(F.max("valid_from")).first()[0]
    names = [f.name for f in NODES.fields]
    newest = F.row_number().over(Window.partitionBy("node_id").orderBy(F.desc("valid_from")))
    before = (log.withColumn("_n", newest).where("_n = 1 AND NOT removed")
              .select(F.struct(*names).alias("old"), F.col("node_id").alias("_id")))
    changes = (load.select(F.struct(*names).alias("new"), F.col("node_id").alias("id")).join(before, F.col("id") == F.col("_id"), "full")
               .where(~F.col("new").eqNullSafe(F.col("old")))
               .select(F.coalesce("new", "old").alias("node"), F.col("new").isNull().alias("removed")).checkpoint(eager=True))
    if changes.isEmpty():
        return
    if latest and latest >= valid_from:
        raise ValueError(f"the registry already has changes of {latest}; a load for {valid_from} comes too late")
    (changes.select("node.*", "removed", F.lit(valid_from).alias("valid_from"))
     .write.mode("append").partitionBy("valid_from").parquet(path))


def node_versions(spark: SparkSession, path: str) -> DataFrame:
    """Every version of every node with ``valid_from`` and ``valid_to``, the day it ended, or null while it holds."""
    ends = F.lead("valid_from").over(Window.partitionBy("node_id").orderBy("valid_from"))
    return _log(spark, path).withColumn("valid_to", ends).where("NOT removed").drop("removed")


def readings_per_version(versions: DataFrame, readings: DataFrame) -> DataFrame:
    """Readings and energy of every node version, counted while it held.

    Versions change at midnight, so readings are combined by node and day before they are joined with the versions.
    """
    daily = (readings.groupBy(F.col("node_id").alias("of"), F.col("reading_time").cast("date").alias("day"))
             .agg(F.count(F.lit(1)).alias("n"), F.sum("energy_consumed_nj").alias("energy")))
    held = (F.col("node_id") == F.col("of")) & (F.col("day") >= F.col("valid_from")) & (
        F.col("valid_to").isNull() | (F.col("day") < F.col("valid_to")))
    return (versions.select("node_id", "valid_from", "valid_to", "zone_id").join(daily, held, "left")
            .groupBy("node_id", "valid_from", "valid_to", "zone_id")
            .agg(F.coalesce(F.sum("n"), F.lit(0)).alias("readings"), F.sum("energy").cast("decimal(20,4)").alias("energy_nj")))
