"""Loads are idempotent and keep the fact's rows whole: append, reload, merge, registries, numbering."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from kernelhouse.operators.sequence import assign_sequence
from kernelhouse.plans import loading, reports
from kernelhouse.schema import FEED, NODES, READING_COLUMNS, ZONES
from kernelhouse.sources.seed import seed_warehouse
from kernelhouse.sources.tables import read_table

T0 = dt.datetime(2026, 5, 1, 10, 0, 0)


def msg(msg_id, node, time, t="20.5", received=T0):
    # Raw radio messages made up for the test.
    return (msg_id, node, time, t, "50", "1000", True, "0.01", 2, "100", "90", received)


@pytest.fixture()
def fact(spark, tmp_path):
    wh = seed_warehouse(spark)
    path = str(tmp_path / "kernel_readings")
    loading.write_fact_partitioned(wh.readings, path)
    return wh, path


def _feed(spark):
    rows = [msg(1, 1, "2026-05-01 08:00:00"),                   # same node and time as stored reading 1
            msg(2, 2, "2026-05-01 10:00:00"), msg(2, 2, "2026-05-01 10:00:00"),
            msg(3, 2, "2026-05-01 10:00:00", t="99", received=T0 + dt.timedelta(minutes=1)),
            msg(4, 1, "2026-05-02 00:30:00"), msg(5, 42, "2026-05-01 10:00:00"), msg(6, 3, "not a time")]
    return spark.createDataFrame(rows, FEED)


def test_write_fact_partitioned_round_trips(spark, fact):
    wh, path = fact
    counts = {r.date_key: r.rows for r in loading.write_fact_partitioned(wh.readings, path).collect()}
    assert counts == {20260501: 20}
    assert sorted(map(tuple, loading.read_fact(spark, path).collect())) == sorted(map(tuple, wh.readings.collect()))


def test_load_appends_new_pairs_once(spark, fact, tmp_path):
    wh, path = fact
    appended = loading.load_readings(_feed(spark), wh.nodes, path, str(tmp_path / "quarantine")).collect()
    assert [(r.reading_id, r.node_id, r.reading_time.hour, r.temperature_c, r.date_key) for r in appended] == [
        (21, 2, 10, D("20.50"), 20260501), (22, 1, 0, D("20.50"), 20260502)]
    assert loading.read_fact(spark, path).count() == 22
    assert loading.load_readings(_feed(spark), wh.nodes, path).count() == 0
    assert loading.read_fact(spark, path).count() == 22
    quarantined = sorted((r.msg_id, r.reject_reason) for r in spark.read.parquet(str(tmp_path / "quarantine")).collect())
    assert quarantined == [(5, "node_unknown"), (6, "time_invalid")]


def test_loads_leave_other_days_files_alone(spark, fact):
    wh, path = fact
    later = wh.readings.withColumn("reading_id", F.col("reading_id") + 100).withColumn("date_key", F.lit(20260601)).withColumn(
        "reading_time", F.col("reading_time") + F.expr("INTERVAL 31 DAYS"))
    loading.write_fact_partitioned(wh.readings.unionByName(later), path)
    def files():
        return {f for f in spark.read.parquet(path).inputFiles() if "date_key=20260601" in f}
    before = files()
    loading.load_readings(_feed(spark), wh.nodes, path)
    loading.upsert_readings(_feed(spark), wh.nodes, path)
    assert before and files() == before
    assert loading.read_fact(spark, path).count() == 42


def test_tables_are_found_with_and_without_their_ending(spark, tmp_path):
    wh = seed_warehouse(spark)
    wh.zones.write.parquet(str(tmp_path / "sensor_zones"))
    wh.nodes.write.parquet(str(tmp_path / "sensor_nodes.parquet"))
    for base in (str(tmp_path), f"file://{tmp_path}/"):
        assert read_table(spark, base, "sensor_zones").count() == 3
        assert read_table(spark, base, "sensor_nodes").count() == 10


def test_reload_renumbers_and_is_repeatable(spark, fact):
    wh, path = fact
    first = sorted(map(tuple, loading.reload_readings(_feed(spark), wh.nodes, path).collect()))
    assert [r[0] for r in first] == list(range(1, 23))
    second = sorted(map(tuple, loading.reload_readings(_feed(spark), wh.nodes, path).collect()))
    assert first == second
    times = [(r[3], r[1]) for r in first]
    assert times == sorted(times)


def test_upsert_updates_matches_inserts_new_and_is_repeatable(spark, fact):
    wh, path = fact
    merged = {r.reading_id: r for r in loading.upsert_readings(_feed(spark), wh.nodes, path).collect()}
    assert len(merged) == 22
    assert merged[1].temperature_c == D("20.50") and merged[1].hop_count == 2 and merged[1].date_key == 20260501
    assert merged[2].temperature_c == D("21.90")
    again = {r.reading_id: tuple(r) for r in loading.upsert_readings(_feed(spark), wh.nodes, path).collect()}
    assert again == {k: tuple(v) for k, v in merged.items()}


@pytest.mark.parametrize("broadcast_rows", [1000, 0])
def test_upsert_fixes_no_more_rows_than_the_feed_has(spark, fact, monkeypatch, broadcast_rows):
    wh, path = fact
    monkeypatch.setattr(loading, "RESENT_ROWS", broadcast_rows, raising=False)
    kind, fixed = type(wh.readings), []
    checkpoint = kind.checkpoint

    def counted(df, *args, **kwargs):
        fixed.append(df.count())
        return checkpoint(df, *args, **kwargs)

    monkeypatch.setattr(kind, "checkpoint", counted)
    merged = {r.reading_id: r.temperature_c for r in loading.upsert_readings(_feed(spark), wh.nodes, path).collect()}
    assert len(merged) == 22 and merged[1] == D("20.50") and merged[2] == D("21.90")
    assert fixed and max(fixed) <= 7


def test_incremental_energy_audit_matches_a_full_recompute(spark, fact, tmp_path):
    wh, path = fact
    live = wh.with_readings(loading.read_fact(spark, path))
    report = str(tmp_path / "energy_audit")
    reports.energy_audit(live).write.parquet(report)
    appended = loading.load_readings(_feed(spark), wh.nodes, path)
    updated = wh.with_readings(loading.read_fact(spark, path))
    touched = reports.refresh_energy_audit(updated, appended, report).collect()
    assert sorted((r.zone_name, r.reading_date.day) for r in touched) == [("Forest Sector A", 1), ("Forest Sector A", 2)]
    full = sorted(map(tuple, reports.energy_audit(updated).collect()))
    assert sorted(map(tuple, spark.read.parquet(report).collect())) == full


def test_registry_loads_quarantine_and_defaults(spark, tmp_path):
    zones = spark.createDataFrame([(1, "A", "Industrial"), (2, "B" * 81, "Industrial"), (3, None, "x"),
                                   (4, "D", "T" * 31)], ZONES)
    z = {r.zone_id: r.reject_reason for r in loading.conform_zones(zones).collect()}
    assert z == {1: None, 2: "name_too_long", 3: "missing_value", 4: "type_too_long"}
    nodes = spark.createDataFrame([
        (10, "SN-1", 1, D("1"), D("1"), 3000, True), (11, "sn-1 ", 1, D("1"), D("1"), 3000, True),
        (12, "SN-2", 2, D("1"), D("1"), 3000, True), (13, "SN-3", 1, D("1"), D("1"), None, True),
        (9, "SN-1", 1, None, D("1"), 3000, True), (14, "X" * 21, 1, D("1"), D("1"), 3000, True)], NODES)
    n = {r.node_id: r.reject_reason for r in loading.conform_nodes(nodes, zones).collect()}
    assert n == {10: None, 11: "code_repeated", 12: "zone_unknown", 13: "missing_value", 9: "missing_value",
                 14: "code_too_long"}
    lacking = nodes.drop("battery_capacity_mah", "is_kernel_capable")
    filled = {r.node_id: (r.battery_capacity_mah, r.is_kernel_capable) for r in loading.conform_nodes(lacking, zones).collect()}
    assert filled[13] == (3000, True)
    table, quarantine = str(tmp_path / "zones"), str(tmp_path / "zq")
    loading.load_registry(loading.conform_zones(zones), table, quarantine)
    loading.load_registry(loading.conform_zones(zones), table, quarantine)
    assert spark.read.parquet(table).count() == 1 and spark.read.parquet(quarantine).count() == 3


def test_build_calendar_spans_reading_days(spark):
    wh = seed_warehouse(spark)
    extra = wh.readings.withColumn("reading_time", F.col("reading_time") + F.expr("INTERVAL 3 DAYS")).limit(1)
    cal = loading.build_calendar(wh.readings.unionByName(extra)).collect()
    assert [(r.date_key, r.month_name) for r in cal] == [(20260501 + i, "May") for i in range(4)]


def test_dense_sequence_matches_a_sort(spark):
    rows = [(i, (i * 7919) % 101, i % 3) for i in range(1, 400)]
    df = spark.createDataFrame(rows, "id long, a long, b long").repartition(5)
    got = {r.id: r.seq for r in assign_sequence(df, ["a", "b", "id"], start=10).collect()}
    expected = {row[0]: 10 + k for k, row in enumerate(sorted(rows, key=lambda r: (r[1], r[2], r[0])))}
    assert got == expected


def test_number_readings_is_gapless(spark):
    wh = seed_warehouse(spark)
    seqs = sorted(r.seq for r in loading.number_readings(wh.readings).collect())
    assert seqs == list(range(1, 21))
    assert set(READING_COLUMNS) <= set(wh.readings.columns)
