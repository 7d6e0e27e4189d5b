"""Directional widths and epsilon-kernel selection over groups of readings.

A reading's point is its (temperature, humidity, pressure).  Widths along the probe directions are plain
aggregates: each direction contributes a few columns to one grouped aggregate, so the fact is read once
and never multiplied by the number of directions.

Kernel selection streams each task's partition, sorted by group, through NumPy geometry with
``mapInPandas``.  A group is dealt into parts of about ``PART`` points by a hash of ``reading_id`` and each part is
reduced to a local kernel; then the local kernels, at most ``SHARDS`` in number, are reduced together.  Parts are many
times larger than their kernels, so that hardly any points are left for the second step; groups of up to ``WHOLE``
points go to it as they are.  Parts depend only on ids and the group's size, so the result does not depend on how rows
are partitioned.
"""

from __future__ import annotations

from decimal import Decimal

from functools import reduce

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kernelhouse.operators import hull
from kernelhouse.operators.joins import bounded_broadcast
from kernelhouse.schema import FEATURES
from kernelhouse.session import checkpoint_root

# The per-group geometry, including the pandas function run for each group, travels to Python workers
# with the task by value, so executors need NumPy and pandas but not this package.
cloudpickle.register_pickle_by_value(hull)

GROUP = ("zone_id", "reading_date")
DIRECTIONS_AT_ONCE = 64  # directions computed in one pass over the points; more take further passes
SHARDS = 1024  # parts in which a group is reduced first, at most
PART = 10_000  # points in such a part, about, while SHARDS allows
WHOLE = 1000  # groups of up to so many points are reduced in one step


def kernel_points(readings: DataFrame, nodes: DataFrame) -> DataFrame:
    """Readings with all three measurements, with their zone and reading date."""
    nz = bounded_broadcast(nodes.select("node_id", "zone_id", "is_kernel_capable"), 1_000_000)
    complete = F.col("temperature_c").isNotNull() & F.col("humidity_pct").isNotNull() & F.col("pressure_hpa").isNotNull()
    return (readings.where(complete).join(nz, "node_id")
            .withColumn("reading_date", F.col("reading_time").cast("date")))


def probe_directions(directions: DataFrame) -> list[tuple[int, int, int, int]]:
    """The probe directions as (id, d_temperature, d_humidity, d_pressure), in order of their ids."""
    rows = directions.collect()
    return sorted((r.direction_id, r.d_temperature, r.d_humidity, r.d_pressure) for r in rows)


def _hundredths(name: str) -> Column:
    """A measurement, which has two decimal places, as an exact whole number of hundredths.

    Long arithmetic keeps the aggregates in generated code, where wide decimals would fall back to
    arbitrary-precision objects.
    """
    return (F.col(name) * F.lit(100)).cast("long")


def _from_hundredths(cents: Column, dtype: str) -> Column:
    """A whole number of hundredths as an exact decimal of type ``dtype``."""
    return (cents.cast("decimal(20,0)") * F.lit(Decimal("0.01"))).cast(dtype)


def _projected(points: DataFrame, directions: list[tuple[int, int, int, int]], *keep: str) -> DataFrame:
    """The group keys, ``keep`` and one column ``_p<direction id>`` of projection hundredths per direction.

    The measurements are turned into long hundredths once and each projection is named once, which keeps
    the expressions small and planning fast with many directions; the optimizer folds both projections
    into the scan stage.  Integer literals times longs stay longs.
    """
    cents = points.select(*GROUP, *keep, *[_hundredths(c).alias(f"_{c}") for c in FEATURES])
    return cents.select(*GROUP, *keep, *[
        (F.lit(a) * F.col("_temperature_c") + F.lit(b) * F.col("_humidity_pct") + F.lit(c) * F.col("_pressure_hpa"))
        .alias(f"_p{i}") for i, a, b, c in directions])


def _passes(directions: list[tuple[int, int, int, int]]) -> list[list[tuple[int, int, int, int]]]:
    return [directions[i:i + DIRECTIONS_AT_ONCE] for i in range(0, len(directions), DIRECTIONS_AT_ONCE)] or [[]]


def directional_width(points: DataFrame, directions: list[tuple[int, int, int, int]]) -> DataFrame:
    """Per group and direction: points, width and the readings at the largest and smallest projection."""
    return reduce(DataFrame.unionByName, [_widths(points, part) for part in _passes(directions)])


def _widths(points: DataFrame, directions: list[tuple[int, int, int, int]]) -> DataFrame:
    """Per group and direction: points, width and the readings at the largest and smallest projection.

    The extremes are found first and then the lowest reading id at each of them.  Both passes are hash aggregates over
    whole numbers; one pass over (projection, id) pairs would have to sort all points.
    """
    projected = _projected(points, directions, "reading_id")
    ids = [d[0] for d in directions]
    extremes = projected.groupBy(F.col("zone_id").alias("_zone"), F.col("reading_date").alias("_day")).agg(
        F.count(F.lit(1)).alias("_points"), *(end(f"_p{i}").alias(f"_{name}{i}") for i in ids for name, end in (("hi", F.max), ("lo", F.min))))
    same = F.col("zone_id").eqNullSafe(F.col("_zone")) & (F.col("reading_date") == F.col("_day"))
    wide = projected.join(bounded_broadcast(extremes), same).groupBy(*GROUP).agg(
        F.max("_points").alias("points"),
        *(value for i in ids for name in ("hi", "lo") for value in (
            F.max(f"_{name}{i}").alias(f"_{name}_{i}"),
            F.min(F.when(F.col(f"_p{i}") == F.col(f"_{name}{i}"), F.col("reading_id"))).alias(f"_{name}_id_{i}"))))
    per_dir = F.array(*[F.struct(
        F.lit(d[0]).cast("long").alias("direction_id"),
        _from_hundredths(F.col(f"_hi_{d[0]}") - F.col(f"_lo_{d[0]}"), "decimal(12,2)").alias("width"),
        F.col(f"_hi_id_{d[0]}").alias("max_reading_id"),
        F.col(f"_lo_id_{d[0]}").alias("min_reading_id"),
    ) for d in directions])
    return wide.select(*GROUP, "points", F.inline(per_dir)).select(
        *GROUP, "direction_id", "points", "width", "max_reading_id", "min_reading_id")


def kernel_audit(points: DataFrame, directions: list[tuple[int, int, int, int]], flag: str = "is_kernel_node") -> DataFrame:
    """Worst width lost by each group's flagged readings against all its readings, over the probe directions.

    Loss = 1 - kernel width / full width; 0 when the full width is 0, 1 when the kernel is empty.  Ties in
    the worst loss go to the lowest direction id.
    """
    parts = [_losses(points, part, flag) for part in _passes(directions)]
    audited = parts[0]
    if len(parts) > 1:
        audited = reduce(DataFrame.unionByName, parts).groupBy(*GROUP, "points", "kernel_points", "max_epsilon").agg(
            F.max("_w").alias("_w"), F.min("_kept").alias("_kept"))
    return audited.select(
        *GROUP, "points", "kernel_points",
        F.col("_w.loss").alias("worst_loss"), (-F.col("_w.neg_id")).alias("worst_direction_id"),
        F.col("max_epsilon").cast("decimal(7,5)"), F.col("_kept").alias("within_bound"))


def _losses(points: DataFrame, directions: list[tuple[int, int, int, int]], flag: str) -> DataFrame:
    """The worst loss over some directions, and whether all of them are within the bound."""
    in_k = F.col("_in_k")
    projected = _projected(points.withColumn("_in_k", F.col(flag) == F.lit(True)), directions, "_in_k", "epsilon_bound")
    aggs = [F.count(F.lit(1)).alias("points"), F.count_if(in_k).alias("kernel_points"),
            F.max("epsilon_bound").alias("max_epsilon")]
    for d in directions:
        i, proj = d[0], F.col(f"_p{d[0]}")
        aggs += [F.max(proj).alias(f"_a{i}"), F.min(proj).alias(f"_b{i}"),
                 F.max(F.when(in_k, proj)).alias(f"_ka{i}"), F.min(F.when(in_k, proj)).alias(f"_kb{i}")]
    wide = projected.groupBy(*GROUP).agg(*aggs)

    def loss(i: int) -> Column:
        full = _from_hundredths(F.col(f"_a{i}") - F.col(f"_b{i}"), "decimal(20,2)")
        kern = _from_hundredths(F.col(f"_ka{i}") - F.col(f"_kb{i}"), "decimal(20,2)")
        return (F.when(full == 0, F.lit(0.0)).when(F.col(f"_ka{i}").isNull(), F.lit(1.0))
                .otherwise(F.lit(1.0) - (kern / full).cast("double")))

    def kept(i: int) -> Column:
        """Whether the loss is within the bound, compared without a division."""
        full = F.col(f"_a{i}") - F.col(f"_b{i}")
        lost = full - F.coalesce(F.col(f"_ka{i}") - F.col(f"_kb{i}"), F.lit(0))
        return lost.cast("decimal(20,0)") <= F.col("max_epsilon") * full.cast("decimal(20,0)")

    losses = F.array(*[F.struct(loss(d[0]).alias("loss"), F.lit(-d[0]).cast("long").alias("neg_id"), kept(d[0]).alias("kept"))
                       for d in directions])
    return wide.select(*GROUP, "points", "kernel_points", "max_epsilon", losses.alias("_l")).select(
        *GROUP, "points", "kernel_points", "max_epsilon", F.array_max("_l").alias("_w"),
        F.forall("_l", lambda x: x.kept).alias("_kept"))


_KERNEL_SCHEMA = T.StructType([
    T.StructField("reading_id", T.LongType()),
    T.StructField("zone_id", T.LongType()),
    T.StructField("reading_date", T.DateType()),
    *[T.StructField(c, T.DoubleType()) for c in FEATURES],
])


def _reduce(rows: DataFrame, keys: list[str], eps: float, whole: int = 0) -> DataFrame:
    """The kernel rows of each group of ``rows`` by ``keys``; groups of up to ``whole`` rows stay as they are.

    Rows are hash-partitioned on the keys and sorted by keys and reading id; each task streams its
    partition through the geometry in Arrow batches, so Python is called per batch rather than per group.
    Selection is CPU-bound on little data, so groups are spread over at least two tasks per core.
    """
    spark = rows.sparkSession
    tasks = max(2 * spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))
    reducer = hull.sorted_group_reducer(eps, keys, list(FEATURES), _KERNEL_SCHEMA.fieldNames(), whole)
    return rows.repartition(tasks, *keys).sortWithinPartitions(*keys, "reading_id").mapInPandas(reducer, _KERNEL_SCHEMA)


def _dealt(rows: DataFrame, shards: int | None) -> DataFrame:
    """``rows`` with their part of the group as ``_shard``, one of ``shards`` or as many as the group's size asks for."""
    if shards is not None:
        return rows.withColumn("_shard", F.pmod(F.xxhash64("reading_id"), F.lit(shards)))
    large = (rows.groupBy(F.col("zone_id").alias("_zone"), F.col("reading_date").alias("_day")).agg(F.count(F.lit(1)).alias("_n"))
             .where(F.col("_n") > PART).select("_zone", "_day", F.least(F.ceil(F.col("_n") / PART), F.lit(SHARDS)).alias("_parts")))
    same = F.col("zone_id").eqNullSafe(F.col("_zone")) & (F.col("reading_date") == F.col("_day"))
    return (rows.join(bounded_broadcast(large), same, "left")
            .withColumn("_shard", F.pmod(F.xxhash64("reading_id"), F.coalesce("_parts", F.lit(1)))).drop("_zone", "_day", "_parts"))


def _kernels(points: DataFrame, epsilons: list[Decimal], shards: int | None) -> DataFrame:
    """``epsilon, reading_id`` of every group's kernel for each error bound, fixed in the checkpoint folder.

    Local kernels with error ``e`` keep at least ``(1 - e) / (1 + e) >= 1 - 2 e`` of every width.  With ``e`` a
    quarter of the least bound and half of each bound left to its last step, a kernel keeps at least
    ``(1 - epsilon / 2) ** 2 >= 1 - epsilon``.
    """
    checkpoint_root(points.sparkSession)
    rows = _dealt(points.select("reading_id", *GROUP, *[F.col(c).cast("double").alias(c) for c in FEATURES]), shards)
    local = _reduce(rows, [*GROUP, "_shard"], float(min(epsilons)) / 4, whole=WHOLE if shards is None else 4)
    if len(epsilons) > 1:
        local = local.checkpoint(eager=True)
    chosen = [_reduce(local, list(GROUP), float(eps) / 2).select(F.lit(eps).cast("decimal(7,5)").alias("epsilon"), "reading_id")
              for eps in epsilons]
    return reduce(DataFrame.unionByName, chosen).distinct().checkpoint(eager=True)


def select_kernel(points: DataFrame, eps: Decimal = Decimal("0.05"), eligible_only: bool = False, shards: int | None = None) -> DataFrame:
    """Every point with ``in_kernel``: whether it belongs to its group's epsilon-kernel.

    With ``eligible_only`` only points of nodes marked eligible may be chosen, and the width bound holds
    against the group's eligible points.  ``shards`` fixes the number of parts of every group.
    """
    pool = points.where(F.col("is_kernel_capable") == F.lit(True)) if eligible_only else points
    chosen = _kernels(pool, [eps], shards).select("reading_id", F.lit(True).alias("in_kernel"))
    return (points.select("reading_id", *GROUP).join(bounded_broadcast(chosen, 1_000_000), "reading_id", "left")
            .select("reading_id", *GROUP, F.coalesce("in_kernel", F.lit(False)).alias("in_kernel")))


def kernel_tradeoff(points: DataFrame, epsilons=(Decimal("0.01"), Decimal("0.02"), Decimal("0.05"), Decimal("0.1")),
                    shards: int | None = None) -> DataFrame:
    """For each error bound: groups, points, kernel size and the energy saved if only the kernel transmits."""
    total = points.agg(F.count_distinct(*GROUP).alias("groups"), F.count(F.lit(1)).alias("points"),
                       F.sum("energy_consumed_nj").alias("energy")).first()
    kept = (points.select("reading_id", "energy_consumed_nj")
            .join(bounded_broadcast(_kernels(points, list(epsilons), shards), 1_000_000), "reading_id")
            .groupBy("epsilon").agg(F.count(F.lit(1)).alias("kernel_points"),
                                    F.sum("energy_consumed_nj").cast("decimal(20,4)").alias("kernel_energy_nj")))
    bounds = points.sparkSession.createDataFrame([(eps,) for eps in epsilons], "epsilon decimal(7,5)")
    out = bounds.join(kept, "epsilon", "left").select(
        "epsilon", F.lit(total.groups).cast("long").alias("groups"), F.lit(total.points).cast("long").alias("points"),
        F.coalesce("kernel_points", F.lit(0)).cast("long").alias("kernel_points"),
        F.lit(total.energy).cast("decimal(20,4)").alias("total_energy_nj"), "kernel_energy_nj")
    return out.select(
        "epsilon", "groups", "points", "kernel_points",
        F.round(F.col("kernel_points") * F.lit(Decimal(100)) / F.nullif("points", F.lit(0)), 2).cast("decimal(6,2)").alias("kernel_share_pct"),
        "total_energy_nj", "kernel_energy_nj",
        F.round((F.col("total_energy_nj") - F.col("kernel_energy_nj")) * F.lit(Decimal(100))
                / F.nullif("total_energy_nj", F.lit(Decimal(0))), 2).cast("decimal(6,2)").alias("energy_saving_pct"),
    )
