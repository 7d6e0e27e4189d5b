"""Finding positions near each other without comparing all of them.

Positions are taken as points in space and sorted into cubes whose edge is the search distance.  A straight line is never
longer than the way over the surface, so everything within that distance lies in the same or an adjoining cube,
at the poles and the date line too.
"""

from __future__ import annotations

import math
from decimal import Decimal
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kernelhouse.functions.columns import E19, haversine_m
from kernelhouse.session import checkpoint_root

EARTH_RADIUS_M = 6_371_000.0
FARTHEST_M = 20_100_000  # just over half way round the earth
CUBE = ("_x", "_y", "_z")
REGION = 20  # edge of a region in search distances: the wider, the fewer values also go to the regions next to theirs


def _in_space() -> tuple[Column, Column, Column]:
    """The position on a sphere of radius 1."""
    lat, lon = F.radians(F.col("latitude").cast("double")), F.radians(F.col("longitude").cast("double"))
    return F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat)


def _with_cube(df: DataFrame, edge_m: float) -> DataFrame:
    return df.withColumns({name: F.floor(p * (EARTH_RADIUS_M / edge_m)) for name, p in zip(CUBE, _in_space())})


def pairs_within(left: DataFrame, right: DataFrame, metres: Decimal | int, on: tuple[str, ...] = ()) -> DataFrame:
    """Rows of ``left`` joined with every row of ``right`` at most ``metres`` away and equal in ``on``.

    Both need ``latitude`` and ``longitude`` in degrees; rows without a position match nothing.  Columns of ``right`` come
    as ``near_<name>``; ``distance_m`` is the great-circle distance rounded to 2 places.
    """
    edge = float(metres) + 0.01
    spread = _with_cube(left, edge)
    for axis in CUBE:
        spread = spread.withColumn("_step", F.explode(F.array(*map(F.lit, (-1, 0, 1))))).withColumn(axis, F.col(axis) + F.col("_step"))
    others = _with_cube(right, edge).select(*CUBE, *on, *(F.col(c).alias(f"near_{c}") for c in right.columns))
    joined = spread.drop("_step").join(others, [*CUBE, *on])
    distance = F.round(haversine_m(F.col("latitude"), F.col("longitude"), F.col("near_latitude"), F.col("near_longitude")), 2)
    return (joined.withColumn("distance_m", distance.cast("decimal(10,2)")).where(F.col("distance_m") <= F.lit(Decimal(metres)))
            .select(*left.columns, *(f"near_{c}" for c in right.columns), "distance_m"))


def _by_region(values: DataFrame, reach: float, on: str) -> DataFrame:
    """Every value in its ``own`` region and in those that begin within ``reach`` of it: at most 8 in all."""
    edge = REGION * (reach + 0.01)
    spread = values.dropna(subset=["latitude", "longitude"]).select("site_id", on, "value", "held", *(
        (p * EARTH_RADIUS_M).alias(name) for name, p in zip("xyz", _in_space())))
    for name, cube in zip("xyz", CUBE):
        ends = [F.floor((F.col(name) + way) / edge) for way in (-reach, reach)]
        spread = spread.withColumn(cube, F.explode(F.sequence(*ends)))
    return spread.withColumn("own", reduce(Column.__and__, (F.col(cube) == F.floor(F.col(name) / edge) for name, cube in zip("xyz", CUBE))))


def middles_within(values: DataFrame, metres: Decimal | int, on: str) -> DataFrame:
    """Per ``site_id`` and ``on``: how many values lie at most ``metres`` away, its own included, and those next to their middle.

    ``values`` has ``site_id``, its ``latitude`` and ``longitude``, ``on``, a whole number ``value`` and how often it is
    ``held``.  ``low_0, low_1`` are the values at the places ``all div 2`` and the next, ``high_0, high_1`` those at
    ``(all + 1) div 2`` and the next.  Values are sent to the few regions they matter in and never once per neighbour, so
    what is shuffled grows with the values, however close together sites lie.
    """
    # Distances count as rounded to 2 places; they are compared as straight lines.
    farthest = math.floor(Decimal(metres) * 100) / 100 + 0.005
    reach = 2 * EARTH_RADIUS_M * math.sin(min(farthest / (2 * EARTH_RADIUS_M), math.pi / 2))
    places = {"low_0": (0, 0), "low_1": (0, 1), "high_0": (1, 0), "high_1": (1, 1)}

    def middles(keys, table):
        order = np.argsort(table.column("value").to_numpy(), kind="stable")
        site, value, held, own = (table.column(c).to_numpy()[order] for c in ("site_id", "value", "held", "own"))
        x, y, z = (table.column(c).to_numpy()[order] for c in ("x", "y", "z"))
        asked, first = np.unique(site[own], return_index=True)
        asked_at = np.flatnonzero(own)[first]
        # Sites in order along the axis on which they spread most, so that each few of them need one strip of the region only.
        axis = max((x, y, z), key=lambda a: np.ptp(a[asked_at]) if len(asked_at) else 0)
        along = np.argsort(axis[asked_at], kind="stable")
        asked, asked_at = asked[along], asked_at[along]
        found = {name: [np.empty(0, np.int64)] for name in ("all", *places)}
        step = max(1, min(128, 2_000_000 // len(site)))
        for at in range(0, len(asked), step):
            here = asked_at[at:at + step]
            strip = np.flatnonzero((axis >= axis[here[0]] - reach) & (axis <= axis[here[-1]] + reach))
            gap = sum((a[here, None] - a[strip]) ** 2 for a in (x, y, z))
            row, near = np.nonzero(gap < reach * reach)
            near = strip[near]
            upto = np.cumsum(held[near])
            total = np.diff(upto[np.cumsum(np.bincount(row, minlength=len(here))) - 1], prepend=0)
            before = np.cumsum(total) - total
            found["all"].append(total)
            for name, (up, more) in places.items():
                place = ((total + up) // 2 + more).clip(1, total)
                found[name].append(value[near[np.searchsorted(upto, before + place)]])
        return pa.table({"site_id": asked, on: pa.array([keys[0].as_py()] * len(asked), table.schema.field(on).type),
                         **{name: np.concatenate(parts) for name, parts in found.items()}})

    kind = values.schema[on].dataType.simpleString()
    return (_by_region(values, reach, on).groupBy(on, *CUBE)
            .applyInArrow(middles, f"site_id long, {on} {kind}, all long, " + ", ".join(f"{name} long" for name in places)))


def nearest_other(nodes: DataFrame, within: str, first_m: int = 100) -> DataFrame:
    """``node_id, neighbour_id, distance_m``: the nearest other node with the same value of ``within``, ties to the lowest id.

    The search widens fourfold until every node has found one, and each step looks only for those still without.  Nodes
    that share a position are searched for once; nodes without a position or alone in their group are left out.
    """
    checkpoint_root(nodes.sparkSession)
    place = [within, "latitude", "longitude"]
    placed = nodes.select("node_id", *place).dropna().checkpoint(eager=True)
    lowest = placed.groupBy(*place).agg(F.min("node_id").alias("site_id"))
    second = (placed.join(lowest, place).where("node_id > site_id").groupBy("site_id").agg(F.min("node_id").alias("second_id")))
    sites = lowest.join(second, "site_id", "left").checkpoint(eager=True)
    several = sites.groupBy(within).count().where("count > 1").select(within)
    open_sites, found, metres = sites.join(several, within, "left_semi"), [], first_m
    while not open_sites.isEmpty():
        near = pairs_within(open_sites, sites, metres, on=(within,)).where("site_id != near_site_id")
        # One number orders by distance in centimetres, then by id.
        best = near.groupBy("site_id").agg(F.min(_ranked(F.col("distance_m"), F.col("near_site_id"))).alias("best")).checkpoint(eager=True)
        found.append(best)
        open_sites = open_sites.join(best, "site_id", "left_anti")
        metres = min(metres * 4, FARTHEST_M)
    nearest = reduce(DataFrame.unionByName, found) if found else sites.select("site_id", F.lit(None).cast("decimal(38,0)").alias("best")).limit(0)
    own = F.when(F.col("node_id") == F.col("site_id"), F.col("second_id")).otherwise(F.col("site_id"))
    best = F.least("best", _ranked(F.lit(0), own))
    return (placed.join(sites, place).join(nearest, "site_id", "left").select("node_id", best.alias("best")).where("best IS NOT NULL")
            .select("node_id", F.pmod("best", F.lit(E19).cast("decimal(38,0)")).cast("long").alias("neighbour_id"),
                    (F.floor(F.col("best") / F.lit(E19).cast("decimal(38,0)")) / F.lit(Decimal(100))).cast("decimal(10,2)").alias("distance_m")))


def _ranked(metres: Column, node_id: Column) -> Column:
    return (metres * 100).cast("decimal(18,0)").cast("decimal(38,0)") * F.lit(E19).cast("decimal(38,0)") + node_id.cast("decimal(38,0)")


def linked_groups(nodes: DataFrame, metres: Decimal | int) -> DataFrame:
    """``node_id, group_id``: the lowest node reachable from each node in steps of at most ``metres``, through chains of any length.

    Nodes that share a position move as one.  Every round takes over the lowest group among neighbours and then that group's
    own group, so long chains close in few rounds.  A node without a position is a group of its own.
    """
    checkpoint_root(nodes.sparkSession)
    place = ["latitude", "longitude"]
    sites = nodes.dropna(subset=place).groupBy(*place).agg(F.min("node_id").alias("site_id"))
    links = (pairs_within(sites, sites, metres).where("site_id != near_site_id")
             .select(F.col("site_id").alias("a"), F.col("near_site_id").alias("b")).checkpoint(eager=True))
    groups = sites.select("site_id", F.col("site_id").alias("group_id")).checkpoint(eager=True)
    total = None
    while (now := groups.agg(F.sum(F.col("group_id").cast("decimal(38,0)"))).first()[0]) != total:
        total = now
        around = links.join(groups, F.col("b") == F.col("site_id")).groupBy("a").agg(F.min("group_id").alias("around"))
        taken = (groups.join(around, F.col("site_id") == F.col("a"), "left")
                 .select("site_id", F.least("group_id", "around").alias("group_id")).checkpoint(eager=True))
        groups = (taken.join(taken.select(F.col("site_id").alias("head"), F.col("group_id").alias("further")), F.col("group_id") == F.col("head"))
                  .select("site_id", F.col("further").alias("group_id")).checkpoint(eager=True))
    grouped = sites.join(groups, "site_id").select(*place, "group_id")
    return nodes.join(grouped, place, "left").select("node_id", F.coalesce("group_id", "node_id").alias("group_id"))
