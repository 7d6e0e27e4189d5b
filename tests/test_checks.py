"""Each data-quality check finds the defect planted for it, and nothing on clean rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from kernelhouse.operators import checks
from kernelhouse.schema import FEED, NODES, READINGS, ZONES
from kernelhouse.sources.seed import reading_row, seed_warehouse


def _readings(spark, rows):
    return spark.createDataFrame(rows, READINGS)


def test_required_values_counts_every_required_column(spark):
    wh = seed_warehouse(spark)
    nodes = wh.nodes.unionByName(spark.createDataFrame([(11, None, 1, D("1"), D("1"), None, True)], NODES))
    out = {(r.table_name, r.column_name): r.null_rows for r in checks.required_values(
        {"sensor_zones": wh.zones, "sensor_nodes": nodes, "kernel_readings": wh.readings}).collect()}
    assert len(out) == 3 + 7 + 6
    assert out[("sensor_nodes", "node_code")] == 1 and out[("sensor_nodes", "battery_capacity_mah")] == 1
    assert out[("kernel_readings", "epsilon_bound")] == 0


def test_primary_keys_report_null_and_repeated(spark):
    wh = seed_warehouse(spark)
    zones = wh.zones.unionByName(spark.createDataFrame([(1, "x", "y"), (None, "a", "b"), (None, "c", "d")], ZONES))
    out = sorted(((r.table_name, r.key_value, r.occurrences) for r in checks.primary_keys(
        {"sensor_zones": zones, "sensor_nodes": wh.nodes, "kernel_readings": wh.readings}).collect()), key=repr)
    assert out == sorted([("sensor_zones", 1, 2), ("sensor_zones", None, 2)], key=repr)


def test_duplicate_messages_tell_identical_from_conflicting(spark):
    t = dt.datetime(2026, 5, 29, 0, 0)
    base = (1, 5, "2026-05-29 00:00:00.000", "20", None, "1000", True, "0.01", 1, "1", "50", t)
    other = (1, 5, "2026-05-29 00:00:00.000", "21", None, "1000", True, "0.01", 1, "1", "50", t)
    single = (2,) + base[1:]
    feed = spark.createDataFrame([base, base, single, (3,) + base[1:], (3,) + other[1:]], FEED)
    out = {r.msg_id: (r.copies, r.identical) for r in checks.duplicate_messages(feed).collect()}
    assert out == {1: (2, True), 3: (2, False)}


def test_node_codes_exact_and_folded(spark):
    rows = [(1, "SN-1", 1, D("1"), D("1"), 1, True), (2, "SN-1", 1, D("1"), D("1"), 1, True),
            (3, "sn-1 ", 1, D("1"), D("1"), 1, True), (4, " SN-1", 1, D("1"), D("1"), 1, True),
            (5, "SN-2", 1, D("1"), D("1"), 1, True)]
    nodes = spark.createDataFrame(rows, NODES)
    exact = [(r.node_code, r.nodes, r.node_ids) for r in checks.node_codes(nodes).collect()]
    assert exact == [("SN-1", 2, [1, 2])]
    folded = [(r.folded_code, r.nodes, r.node_ids, r.codes) for r in checks.node_codes_folded(nodes).collect()]
    assert folded == [("sn-1", 3, [1, 2, 3], ["SN-1", "sn-1 "])]


def test_orphans_per_relation(spark):
    wh = seed_warehouse(spark)
    nodes = wh.nodes.unionByName(spark.createDataFrame([(11, "N11", 9, D("1"), D("1"), 1, True)], NODES))
    extra = [reading_row(21, 42, "2026-05-01 10:00:00", "1", "1", "1", True, "0.01", 1, "1", "1"),
             reading_row(22, 42, "2026-05-01 11:00:00", "1", "1", "1", True, "0.01", 1, "1", "1"),
             reading_row(23, 1, "2026-05-03 11:00:00", "1", "1", "1", True, "0.01", 1, "1", "1")]
    readings = wh.readings.unionByName(_readings(spark, extra))
    out = sorted(tuple(r) for r in checks.orphans(wh.zones, nodes, readings, wh.calendar).collect())
    assert out == [("node_zone", 9, 1), ("reading_date", 20260503, 1), ("reading_node", 42, 2)]


def test_reading_uniqueness_and_conflicts(spark):
    rows = [reading_row(1, 1, "2026-05-01 08:00:00", "1", "1", "1", True, "0.01", 1, "1", "1"),
            reading_row(2, 1, "2026-05-01 08:00:00", "1", "1", "1", True, "0.01", 1, "1", "1"),
            reading_row(3, 2, "2026-05-01 08:00:00", "1", "1", "1", True, "0.01", 1, "1", "1"),
            reading_row(4, 2, "2026-05-01 08:00:00", "2", "1", "1", True, "0.01", 1, "1", None),
            reading_row(5, 3, "2026-05-01 08:00:00", "1", "1", "1", True, "0.01", 1, "1", "1")]
    out = sorted((r.node_id, r.copies, r.reading_ids, r.conflicting)
                 for r in checks.reading_uniqueness(_readings(spark, rows)).collect())
    assert out == [(1, 2, [1, 2], False), (2, 2, [3, 4], True)]


def test_date_key_agreement_and_value_ranges(spark):
    good = reading_row(1, 1, "2026-05-01 23:59:59.999", "1", "50", "1", True, "0.01", 1, "1", "50")
    shifted = good[:2] + (20260502,) + good[3:]
    bad_values = reading_row(3, 1, "2026-05-01 08:00:00", "1", "100.01", "1", True, "1.00000", 256, "-1", "-0.01")
    df = _readings(spark, [good, (2,) + shifted[1:], bad_values])
    agree = [(r.reading_id, r.date_key, r.expected_date_key) for r in checks.date_key_agreement(df).collect()]
    assert agree == [(2, 20260502, 20260501)]
    ranges = sorted((r.rule, r.value) for r in checks.value_ranges(df).collect())
    assert ranges == [("battery_range", D("-0.01")), ("energy_negative", D("-1")), ("epsilon_range", D("1")),
                      ("hops_range", D("256")), ("humidity_range", D("100.01"))]


def test_kernel_eligibility_text_lengths_and_zone_types(spark):
    wh = seed_warehouse(spark)
    flagged = wh.readings.withColumn("is_kernel_node", wh.readings.node_id.isin(3, 4) | wh.readings.is_kernel_node)
    out = [(r.node_id, r.flagged_readings, r.readings) for r in checks.kernel_eligibility(flagged, wh.nodes).collect()]
    assert out == [(3, 2, 2)]
    zones = spark.createDataFrame([(1, "x" * 81, "Industrial"), (2, "ok", "industrial"), (3, "ok", "Smart-City"),
                                   (4, "ok", " Smart City "), (5, "ok", "Desert")], ZONES)
    nodes = wh.nodes.unionByName(spark.createDataFrame([(11, "N" * 21, 1, D("1"), D("1"), 1, True)], NODES))
    lengths = sorted(tuple(r) for r in checks.text_lengths(zones, nodes).collect())
    assert lengths == [("sensor_nodes", 11, "node_code", 21), ("sensor_zones", 1, "zone_name", 81)]
    types = sorted(tuple(r) for r in checks.zone_types(zones).collect())
    assert types == [(2, "industrial", "Industrial"), (3, "Smart-City", "Smart City"),
                     (4, " Smart City ", "Smart City"), (5, "Desert", None)]
