"""Data-quality checks for the warehouse's declared constraints.

Parquet tables enforce no keys, references, widths or value ranges, so each constraint is a query that
lists what breaks it.  Checks over the fact reduce it by key first (with map-side combining) and only then
join or compare, so a node or day holding a large share of the readings costs no more than a small one.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kernelhouse.functions.columns import date_key_of
from kernelhouse.operators.joins import bounded_broadcast
from kernelhouse.schema import TABLES

# The three zone types the registry knows, spelled exactly.
KNOWN_ZONE_TYPES = ("Environmental", "Industrial", "Smart City")


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def required_values(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows missing each required column, one row per (table, column), zero counts included.

    One aggregate pass per table counts every column's NULLs together.
    """
    frames = []
    for name, df in tables.items():
        cols = TABLES[name].required
        counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
        pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("null_rows")) for c in cols])
        frames.append(counts.select(F.lit(name).alias("table_name"), F.inline(pairs)))
    return _union(frames)


def primary_keys(tables: dict[str, DataFrame]) -> DataFrame:
    """Key values that are NULL or repeated, per table, with their row counts."""
    frames = []
    for name, df in tables.items():
        key = TABLES[name].key
        counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("occurrences"))
        frames.append(counts.where(F.col(key).isNull() | (F.col("occurrences") > 1)).select(
            F.lit(name).alias("table_name"), F.col(key).cast("long").alias("key_value"), "occurrences"))
    return _union(frames)


def duplicate_messages(feed: DataFrame) -> DataFrame:
    """Message ids on more than one feed row, and whether all their copies agree (NULL equals NULL).

    Equal rows are counted where they lie before any moves, so a message logged very often stays one row.
    """
    cols = feed.columns
    variants = feed.groupBy(*cols).agg(F.count(F.lit(1)).alias("_c"))
    per_msg = variants.groupBy("msg_id").agg(F.sum("_c").alias("copies"), F.count(F.lit(1)).alias("_variants"))
    return per_msg.where(F.col("copies") > 1).select("msg_id", "copies", (F.col("_variants") == 1).alias("identical"))


def node_codes(nodes: DataFrame) -> DataFrame:
    """Hardware codes held by more than one node, compared exactly."""
    g = nodes.groupBy("node_code").agg(
        F.count(F.lit(1)).alias("nodes"), F.sort_array(F.collect_list("node_id")).alias("node_ids"))
    return g.where(F.col("nodes") > 1)


def fold_code(code: Column) -> Column:
    """A node code with trailing spaces removed and every letter lower-cased by itself, whatever its neighbours."""
    letters = F.split(F.rtrim(code), "")
    return F.array_join(F.transform(letters, lambda c: F.substring(F.lower(c), 1, 1)), "")


def node_codes_folded(nodes: DataFrame) -> DataFrame:
    """Codes that collide when case and trailing spaces are ignored, with the distinct original codes."""
    g = nodes.where(F.col("node_code").isNotNull()).groupBy(fold_code(F.col("node_code")).alias("folded_code")).agg(
        F.count(F.lit(1)).alias("nodes"),
        F.sort_array(F.collect_list("node_id")).alias("node_ids"),
        F.sort_array(F.collect_set("node_code")).alias("codes"),
    )
    return g.where(F.col("nodes") > 1)


def _orphans(relation: str, child_counts: DataFrame, key: str, parent_keys: DataFrame) -> DataFrame:
    missing = child_counts.join(bounded_broadcast(parent_keys.select(key).distinct(), 1_000_000), key, "left_anti")
    return missing.select(F.lit(relation).alias("relation"), F.col(key).cast("long").alias("missing_key"), "rows")


def orphans(zones: DataFrame, nodes: DataFrame, readings: DataFrame, calendar: DataFrame) -> DataFrame:
    """References to missing parents: node to zone, reading to node and reading to calendar day.

    Child values are counted first, so the anti joins run over one row per distinct value.
    """
    def counted(df: DataFrame, key: str) -> DataFrame:
        return df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("rows"))

    return _union([
        _orphans("node_zone", counted(nodes, "zone_id"), "zone_id", zones),
        _orphans("reading_node", counted(readings, "node_id"), "node_id", nodes),
        _orphans("reading_date", counted(readings, "date_key"), "date_key", calendar),
    ])


def reading_uniqueness(readings: DataFrame) -> DataFrame:
    """Node and time pairs stored more than once, their ids, and whether the copies disagree.

    Repeated pairs are found with a combining count; only the rows of those pairs are then gathered.
    """
    pairs = ["node_id", "reading_time"]
    repeated = (readings.groupBy(*pairs).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1).drop("_n"))
    others = [c for c in readings.columns if c not in ("reading_id", *pairs)]
    rows = readings.join(repeated, pairs, "left_semi")
    values = F.struct(*others)
    return rows.groupBy(*pairs).agg(
        F.count(F.lit(1)).alias("copies"),
        F.sort_array(F.collect_list("reading_id")).alias("reading_ids"),
        (~F.min(values).eqNullSafe(F.max(values))).alias("conflicting"),
    )


def date_key_agreement(readings: DataFrame) -> DataFrame:
    """Readings whose stored day key differs from the date of their reading time."""
    expected = date_key_of(F.col("reading_time"))
    return readings.select("reading_id", "node_id", "reading_time", "date_key", expected.alias("expected_date_key")).where(
        ~F.col("date_key").eqNullSafe(F.col("expected_date_key")))


# Physically impossible values: rule name, column, and the test on a non-NULL value.
RANGE_RULES = (
    ("humidity_range", "humidity_pct", lambda c: (c < 0) | (c > 100)),
    ("battery_range", "battery_level_pct", lambda c: (c < 0) | (c > 100)),
    ("epsilon_range", "epsilon_bound", lambda c: (c <= 0) | (c >= 1)),
    ("energy_negative", "energy_consumed_nj", lambda c: c < 0),
    ("hops_range", "hop_count", lambda c: (c < 0) | (c > 255)),
)


def value_ranges(readings: DataFrame) -> DataFrame:
    """One row per reading and range rule it breaks, with the offending value, in one pass."""
    hits = F.array(*[
        F.when(F.col(col).isNotNull() & test(F.col(col)),
               F.struct(F.lit(rule).alias("rule"), F.col(col).cast("decimal(14,5)").alias("value")))
        for rule, col, test in RANGE_RULES
    ])
    return (readings.select("reading_id", F.explode(F.filter(hits, lambda h: h.isNotNull())).alias("h"))
            .select("reading_id", "h.rule", "h.value"))


def kernel_eligibility(readings: DataFrame, nodes: DataFrame) -> DataFrame:
    """Ineligible nodes that have readings marked as kernel selections."""
    per_node = readings.groupBy("node_id").agg(
        F.count_if(F.col("is_kernel_node")).alias("flagged_readings"), F.count(F.lit(1)).alias("readings"))
    ineligible = nodes.where(F.col("is_kernel_capable") == F.lit(False)).select("node_id", "node_code")
    return (per_node.where(F.col("flagged_readings") > 0).join(ineligible, "node_id")
            .select("node_id", "node_code", "flagged_readings", "readings"))


def text_lengths(zones: DataFrame, nodes: DataFrame) -> DataFrame:
    """Names, types and codes longer than their declared widths, in code points."""
    frames = []
    for name, df, key in (("sensor_zones", zones, "zone_id"), ("sensor_nodes", nodes, "node_id")):
        for col, width in TABLES[name].widths.items():
            frames.append(df.select(
                F.lit(name).alias("table_name"), F.col(key).cast("long").alias("key_value"),
                F.lit(col).alias("column_name"), F.char_length(col).cast("int").alias("length"),
            ).where(F.col("length") > width))
    return _union(frames)


def zone_types(zones: DataFrame) -> DataFrame:
    """Zones whose type is not a known type spelled exactly, with the known type it most likely means."""
    known = F.array(*[F.lit(t) for t in KNOWN_ZONE_TYPES])
    norm = F.lower(F.regexp_replace(F.trim("zone_type"), "-", " "))
    suggestion = F.try_element_at(F.filter(known, lambda k: F.lower(k) == norm), F.lit(1))
    return (zones.where(F.col("zone_type").isNull() | ~F.array_contains(known, F.col("zone_type")))
            .select("zone_id", "zone_type", suggestion.alias("suggested")))


def calendar_dates(calendar: DataFrame) -> DataFrame:
    """Dates held by more than one calendar row, with the day keys that hold them."""
    dates = calendar.where("full_date IS NOT NULL").groupBy("full_date").agg(
        F.count(F.lit(1)).alias("copies"), F.sort_array(F.collect_list("date_key")).alias("date_keys"))
    return dates.where("copies > 1")
