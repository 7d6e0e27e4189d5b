"""Loading the warehouse: registries with quarantine, the reading feed, reloads, merges and refreshes.

The fact is stored as Parquet partitioned by ``date_key``.  Every load is idempotent: appends insert only
node-time pairs that are not stored yet, full rewrites replace the folder, and merges replace only the
day partitions they touch.  Merges read the table that they write to: Spark puts days in place of the stored ones only
after all rows have been read and written.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kernelhouse.functions.columns import date_key_of, ntz_micros
from kernelhouse.operators import conform
from kernelhouse.operators.checks import fold_code
from kernelhouse.operators.joins import bounded_broadcast
from kernelhouse.operators.sequence import assign_sequence
from kernelhouse.schema import READING_COLUMNS, READING_VALUES, READINGS, TABLES
from kernelhouse.session import checkpoint_root, new_work_dir

MAX_RECORDS_PER_FILE = 5_000_000
RESENT_ROWS = 1_000_000  # readings sent again up to which their values are broadcast
PAIR = ["node_id", "reading_time"]


def read_fact(spark: SparkSession, path: str) -> DataFrame:
    """The stored fact at ``path`` (partitioned by ``date_key``) with its declared schema and column order."""
    return spark.read.schema(READINGS).parquet(path).select(*READING_COLUMNS)


def _write_fact(df: DataFrame, path: str, mode: str, overwrite_mode: str = "static") -> None:
    """Write by day.  Rows of a day are brought together first, large days in several parts, so files stay few."""
    (df.select(*READING_COLUMNS).hint("rebalance", "date_key").write.mode(mode)
     .option("partitionOverwriteMode", overwrite_mode)
     .option("maxRecordsPerFile", MAX_RECORDS_PER_FILE)
     .partitionBy("date_key").parquet(path))


def write_fact_partitioned(readings: DataFrame, path: str) -> DataFrame:
    """Write every reading, unchanged, to ``path`` partitioned by ``date_key``, replacing earlier contents.

    Returns the number of readings under each partition, read back from the written folder.
    """
    _write_fact(readings, path, "overwrite")
    return (read_fact(readings.sparkSession, path).groupBy("date_key").agg(F.count(F.lit(1)).alias("rows")))


# ---------------------------------------------------------------- feed to fact

def fed_readings(feed: DataFrame, nodes: DataFrame) -> DataFrame:
    """Accepted feed messages reduced to one per node and reading time (the earliest arrival wins)."""
    return conform.dedupe(conform.accepted(conform.conform_feed(feed, nodes)))


def _largest_id(stored: DataFrame) -> int:
    value = stored.agg(F.max("reading_id")).first()[0]
    return int(value or 0)


def _fixed_feed(feed: DataFrame, nodes: DataFrame) -> DataFrame:
    """:func:`fed_readings`, written to the checkpoint folder because a load reads them several times."""
    checkpoint_root(feed.sparkSession)
    return fed_readings(feed, nodes).checkpoint(eager=True)


def stored_matches(stored: DataFrame, fed: DataFrame) -> DataFrame:
    """Stored readings whose node and time occur in ``fed``.

    Only the feed's span of reading times is read from the fact.  The day key could narrow it further but may disagree
    with the reading time.
    """
    span = fed.agg(F.min("reading_time").cast("string").alias("lo"), F.max("reading_time").cast("string").alias("hi")).first()
    near = F.col("reading_time").between(F.lit(span.lo).cast("timestamp_ntz"), F.lit(span.hi).cast("timestamp_ntz"))
    return stored.where(near).join(fed.select(*PAIR), PAIR, "left_semi")


def number_absent(fed: DataFrame, stored: DataFrame) -> DataFrame:
    """Fed readings whose node and time are not stored yet, numbered after the largest stored id.

    The numbering is fixed (checkpointed) before anything is written, so it does not change when the
    stored table grows.
    """
    return _numbered(fed.join(stored_matches(stored, fed).select(*PAIR), PAIR, "left_anti"), stored)


def _numbered(fresh: DataFrame, stored: DataFrame) -> DataFrame:
    return assign_sequence(fresh, [F.col("reading_time"), F.col("node_id")], name="reading_id", start=_largest_id(stored) + 1)


def new_readings(feed: DataFrame, nodes: DataFrame, stored: DataFrame) -> DataFrame:
    """The feed's readings that are not stored yet, with their new ids."""
    return number_absent(_fixed_feed(feed, nodes), stored).select(*READING_COLUMNS)


def append_once(rows: DataFrame, fact_path: str) -> None:
    """Append numbered readings to the fact, except those whose id an interrupted earlier attempt has stored."""
    first = rows.agg(F.min("reading_id")).first()[0]
    if first is not None:
        there = read_fact(rows.sparkSession, fact_path).where(F.col("reading_id") >= first).select("reading_id")
        _write_fact(rows.join(there, "reading_id", "left_anti"), fact_path, "append")


def replace_readings(rows: DataFrame, fact_path: str) -> None:
    """Put ``rows`` in the place of the stored readings with their ids, rewriting only the days they lie in."""
    if rows.isEmpty():
        return
    spark = rows.sparkSession
    checkpoint_root(spark)
    rows = rows.select(*READING_COLUMNS)
    days = bounded_broadcast(rows.select("date_key").distinct())
    others = (read_fact(spark, fact_path).join(days, "date_key", "left_semi")
              .join(rows.select("reading_id"), "reading_id", "left_anti").select(*READING_COLUMNS))
    _write_fact(others.unionByName(rows).checkpoint(eager=True), fact_path, "overwrite", overwrite_mode="dynamic")


def load_readings(feed: DataFrame, nodes: DataFrame, fact_path: str, quarantine_path: str | None = None) -> DataFrame:
    """Append validated, deduplicated feed readings to the fact at ``fact_path`` (insert if absent).

    Refused messages are written to ``quarantine_path`` with their reasons when it is given.  A rerun of
    the same feed, or a restart after a stop, appends nothing.  Returns the appended rows.
    """
    spark = feed.sparkSession
    if quarantine_path:
        conform.rejected_messages(feed, nodes).write.mode("overwrite").parquet(quarantine_path)
    appended = new_readings(feed, nodes, read_fact(spark, fact_path))
    _write_fact(appended, fact_path, "append")
    return appended


def reload_readings(feed: DataFrame, nodes: DataFrame, fact_path: str) -> DataFrame:
    """Replace the fact by all stored and accepted fed readings, renumbered from 1.

    Order: reading time, node, stored rows before fed ones, then the old id.  Running it twice gives the
    same table.  Returns the new table.
    """
    spark = feed.sparkSession
    stored = read_fact(spark, fact_path)
    fed = _fixed_feed(feed, nodes)
    fresh = (fed.join(stored_matches(stored, fed).select(*PAIR), PAIR, "left_anti")
             .select(*[c for c in READING_COLUMNS if c != "reading_id"]))
    both = (stored.withColumn("_fed", F.lit(0))
            .unionByName(fresh.withColumn("reading_id", F.lit(None).cast("long")).withColumn("_fed", F.lit(1))))
    numbered = assign_sequence(
        both, [F.col("reading_time"), F.col("node_id"), F.col("_fed"), F.col("reading_id").asc_nulls_last()],
        name="_new_id", start=1)
    table = numbered.withColumn("reading_id", F.col("_new_id")).select(*READING_COLUMNS)
    _write_fact(table, fact_path, "overwrite")
    return read_fact(spark, fact_path)


def upsert_readings(feed: DataFrame, nodes: DataFrame, fact_path: str) -> DataFrame:
    """Merge the feed into the fact: matching node-time pairs take the feed's values, new pairs are appended.

    Only the day partitions that hold a matched or inserted reading are rewritten (dynamic partition
    overwrite); all others are left in place.  Merging the same feed twice gives the same table.  Returns
    the whole merged table.
    """
    spark = feed.sparkSession
    stored = read_fact(spark, fact_path)
    fed = _fixed_feed(feed, nodes)
    # Few stored readings are sent again, so the feed's values for them usually reach the fact without a shuffle.
    matches = stored_matches(stored, fed).select(*PAIR, "date_key").distinct().checkpoint(eager=True)
    inserted = _numbered(fed.join(matches, PAIR, "left_anti"), stored).select(*READING_COLUMNS)
    touched = matches.select("date_key").unionByName(inserted.select("date_key")).distinct()
    in_touched = stored.join(bounded_broadcast(touched), "date_key", "left_semi")
    f = (fed.join(matches, PAIR, "left_semi")
         .select(*PAIR, *[F.col(c).alias(f"_f_{c}") for c in READING_VALUES], F.lit(True).alias("_hit")))
    merged = in_touched.join(bounded_broadcast(f, RESENT_ROWS), PAIR, "left").select(
        "reading_id", "node_id", "date_key", "reading_time",
        *[F.when(F.col("_hit"), F.col(f"_f_{c}")).otherwise(F.col(c)).alias(c) for c in READING_VALUES],
    )
    _write_fact(merged.select(*READING_COLUMNS).unionByName(inserted), fact_path, "overwrite", overwrite_mode="dynamic")
    return read_fact(spark, fact_path)


def late_messages(feed: DataFrame, nodes: DataFrame, hours: int = 6) -> DataFrame:
    """Accepted messages received more than ``hours`` after their reading time, with the delay in seconds."""
    ok = conform.accepted(conform.conform_feed(feed, nodes)).dropDuplicates(["msg_id"])
    delay = F.floor((ntz_micros(F.col("received_at")) - ntz_micros(F.col("reading_time"))) / F.lit(1_000_000))
    late = F.col("received_at") > F.timestamp_add("HOUR", F.lit(hours), F.col("reading_time"))
    return ok.where(late).select("msg_id", "node_id", "reading_time", "received_at",
                                 delay.cast("long").alias("delay_seconds"))


def arrival_delay(feed: DataFrame, nodes: DataFrame, shares: tuple[float, ...] = (0.5, 0.95, 0.99)) -> DataFrame:
    """Percentiles of the seconds between reading time and first arrival, per zone and reading day.

    They show how long the streaming jobs must wait for late readings.  Delays are negative for readings dated after
    their arrival.  Percentiles lie between the delays at the two nearest ranks.  Equal delays are counted before they are
    put in order, so no task holds a zone-day's delays in memory.
    """
    delay = (ntz_micros(F.col("received_at")) - ntz_micros(F.col("reading_time"))) / F.lit(1_000_000.0)
    delays = (fed_readings(feed, nodes).join(bounded_broadcast(nodes.select("node_id", "zone_id"), 1_000_000), "node_id")
              .select("zone_id", F.col("reading_time").cast("date").alias("reading_date"), delay.alias("delay")))
    group = Window.partitionBy("zone_id", "reading_date")
    ranked = (delays.groupBy("zone_id", "reading_date", "delay").agg(F.count(F.lit(1)).alias("n"))
              .withColumns({"upto": F.sum("n").over(group.orderBy("delay")), "all": F.sum("n").over(group)}))

    def at(rank: Column) -> Column:
        """The delay at a rank counted from 0."""
        return F.min(F.when(F.col("upto") > rank, F.col("delay")))

    places = {f"p{round(100 * q)}_delay_s": (F.col("all") - 1) * F.lit(q) for q in shares}
    found = ranked.groupBy("zone_id", "reading_date").agg(
        F.max("all").alias("all"), F.max("delay").alias("max_delay_s"),
        *(at(end(place)).alias(f"{side}_{name}") for name, place in places.items() for side, end in (("low", F.floor), ("high", F.ceil))))
    between = [(F.col(f"low_{name}") + (place - F.floor(place)) * (F.col(f"high_{name}") - F.col(f"low_{name}"))).alias(name)
               for name, place in places.items()]
    return found.select("zone_id", "reading_date", F.col("all").alias("readings"), *between, "max_delay_s")


# ---------------------------------------------------------------- registries

def conform_zones(zones: DataFrame) -> DataFrame:
    """Every zone row with the first broken constraint: missing_value, name_too_long or type_too_long."""
    spec = TABLES["sensor_zones"]
    missing = F.greatest(*[F.col(c).isNull() for c in spec.required])
    reason = (F.when(missing, F.lit("missing_value"))
              .when(F.char_length("zone_name") > spec.widths["zone_name"], F.lit("name_too_long"))
              .when(F.char_length("zone_type") > spec.widths["zone_type"], F.lit("type_too_long")))
    return zones.select("zone_id", "zone_name", "zone_type", reason.alias("reject_reason"))


def apply_node_defaults(nodes: DataFrame) -> DataFrame:
    """Give columns the input lacks entirely their declared defaults; explicit NULLs stay NULL."""
    spec = TABLES["sensor_nodes"]
    for col, value in spec.defaults.items():
        if col not in nodes.columns:
            dtype = next(f.dataType for f in spec.schema.fields if f.name == col)
            nodes = nodes.withColumn(col, F.lit(value).cast(dtype))
    return nodes.select(*spec.schema.fieldNames())


def conform_nodes(nodes: DataFrame, zones: DataFrame) -> DataFrame:
    """Every node row with the first broken constraint.

    Checks in order: missing_value, code_too_long, zone_unknown (not an accepted zone), code_repeated (the
    lowest node id among rows passing the earlier checks keeps a code compared without case or trailing
    spaces).
    """
    spec = TABLES["sensor_nodes"]
    nodes = apply_node_defaults(nodes)
    ok_zones = conform_zones(zones).where(F.col("reject_reason").isNull()).select(F.col("zone_id").alias("_zone"))
    j = nodes.join(bounded_broadcast(ok_zones.distinct()), F.col("zone_id") == F.col("_zone"), "left")
    missing = F.greatest(*[F.col(c).isNull() for c in spec.required])
    early = (F.when(missing, F.lit("missing_value"))
             .when(F.char_length("node_code") > spec.widths["node_code"], F.lit("code_too_long"))
             .when(F.col("_zone").isNull(), F.lit("zone_unknown")))
    j = j.withColumn("_early", early)
    first_holder = F.min(F.when(F.col("_early").isNull(), F.col("node_id"))).over(
        Window.partitionBy(fold_code(F.col("node_code"))))
    reason = F.coalesce(F.col("_early"), F.when(F.col("node_id") != first_holder, F.lit("code_repeated")))
    return j.select(*spec.schema.fieldNames(), reason.alias("reject_reason"))


def load_registry(conformed: DataFrame, table_path: str, quarantine_path: str) -> DataFrame:
    """Write accepted rows to the table and refused ones to the quarantine, both replaced on each run."""
    conformed = conformed.checkpoint(eager=True)
    conformed.where(F.col("reject_reason").isNull()).drop("reject_reason").write.mode("overwrite").parquet(table_path)
    conformed.where(F.col("reject_reason").isNotNull()).write.mode("overwrite").parquet(quarantine_path)
    return conformed


def conform_days(calendar: DataFrame) -> DataFrame:
    """Every calendar row with the first broken constraint: name_too_long or date_repeated (the lowest key keeps a date)."""
    long_name = F.coalesce(F.char_length("month_name") > 10, F.lit(False))
    holder = F.min(F.when(~long_name, F.col("date_key"))).over(Window.partitionBy("full_date"))
    reason = F.when(long_name, F.lit("name_too_long")).when(F.col("date_key") != holder, F.lit("date_repeated"))
    return calendar.select(*calendar.columns, reason.alias("reject_reason"))


def conform_readings(readings: DataFrame, nodes: DataFrame, days: DataFrame) -> DataFrame:
    """Every reading with the first broken constraint: node_unknown, day_unknown or hop_count_out_of_range."""
    known_nodes = bounded_broadcast(nodes.select("node_id", F.lit(True).alias("_node")).distinct(), 1_000_000)
    known_days = bounded_broadcast(days.select("date_key", F.lit(True).alias("_day")).distinct())
    reason = (F.when(F.col("_node").isNull(), F.lit("node_unknown")).when(F.col("_day").isNull(), F.lit("day_unknown"))
              .when(~F.col("hop_count").between(0, 255), F.lit("hop_count_out_of_range")))
    return (readings.join(known_nodes, "node_id", "left").join(known_days, "date_key", "left")
            .select(*READING_COLUMNS, reason.alias("reject_reason")))


def build_warehouse(zones: DataFrame, nodes: DataFrame, calendar: DataFrame, readings: DataFrame, path: str) -> DataFrame:
    """Write the four tables under ``path``, each checked against the accepted rows of those it refers to.

    A refused zone refuses its nodes, and they their readings.  Refused rows go to ``quarantine/<table>`` with their
    reasons.  Everything is replaced, so a rerun leaves the same tables.  Returns the rows read, written and refused.
    """
    spark = readings.sparkSession
    checkpoint_root(spark)

    def accepted(name: str, conformed: DataFrame) -> DataFrame:
        load_registry(conformed, f"{path}/{name}", f"{path}/quarantine/{name}")
        return spark.read.schema(TABLES[name].schema).parquet(f"{path}/{name}")

    accepted("sensor_zones", conform_zones(zones))
    known_nodes = accepted("sensor_nodes", conform_nodes(nodes, zones))
    known_days = accepted("calendar_days", conform_days(calendar))
    # The readings are checked once and stored with their reasons; tables and counts come from there.
    staged = f"{new_work_dir(spark, 'checked')}/readings"
    checked = conform_readings(readings, known_nodes, known_days)
    checked.write.parquet(staged)
    checked = spark.read.schema(checked.schema).parquet(staged)
    _write_fact(checked.where("reject_reason IS NULL"), f"{path}/kernel_readings", "overwrite")
    checked.where("reject_reason IS NOT NULL").write.mode("overwrite").parquet(f"{path}/quarantine/kernel_readings")
    counts = []
    for label, name, source in (("zones", "sensor_zones", zones), ("nodes", "sensor_nodes", nodes), ("calendar", "calendar_days", calendar)):
        stored = [spark.read.schema(TABLES[name].schema).parquet(f"{path}/{part}{name}") for part in ("", "quarantine/")]
        counts.append((label, *[rows.count() for rows in (source, *stored)]))
    total, refused = checked.agg(F.count(F.lit(1)), F.count("reject_reason")).first()
    counts.append(("readings", total, total - refused, refused))
    return spark.createDataFrame(counts, "table_name string, input_rows long, written_rows long, rejected_rows long")


# ---------------------------------------------------------------- derived dimensions and views

def build_calendar(readings: DataFrame) -> DataFrame:
    """One row for every day from the earliest to the latest reading day, days without readings included."""
    span = readings.agg(F.min(F.col("reading_time").cast("date")).alias("lo"),
                        F.max(F.col("reading_time").cast("date")).alias("hi"))
    days = span.where(F.col("lo").isNotNull()).select(F.explode(F.sequence("lo", "hi")).alias("full_date"))
    return days.select(
        date_key_of(F.col("full_date")).alias("date_key"), "full_date",
        F.year("full_date").cast("smallint").alias("year"), F.month("full_date").cast("smallint").alias("month"),
        F.date_format("full_date", "MMMM").alias("month_name"),
    )


def number_readings(readings: DataFrame) -> DataFrame:
    """Dense sequence numbers 1..n in order of reading time, node, then reading id."""
    return assign_sequence(readings.select("reading_id", "reading_time", "node_id"),
                           [F.col("reading_time"), F.col("node_id"), F.col("reading_id")]).select("reading_id", "seq")


def denormalize_readings(readings: DataFrame, nodes: DataFrame, zones: DataFrame, calendar: DataFrame) -> DataFrame:
    """Each reading with its node, zone and calendar attributes; readings missing any of them are left out."""
    labels = nodes.select("node_id", "node_code", "zone_id", "is_kernel_capable").join(
        bounded_broadcast(zones.select("zone_id", "zone_name", "zone_type")), "zone_id")
    cal = bounded_broadcast(calendar.select("date_key", "full_date", "year", "month", "month_name"))
    return (readings.join(bounded_broadcast(labels, 1_000_000), "node_id").join(cal, "date_key")
            .select(*READING_COLUMNS, "node_code", "zone_id", "zone_name", "zone_type", "is_kernel_capable",
                    "full_date", "year", "month", "month_name"))
