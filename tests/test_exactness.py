"""Worked examples at the edges of exact rules: rounding, bounds, letter case, defaults and empty streams."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from pyspark.sql import functions as F

from kernelhouse.operators import checks, kernel
from kernelhouse.operators.joins import bounded_broadcast
from kernelhouse.plans import jobs, reports
from kernelhouse.schema import CALENDAR, FEED, NODES, READINGS, ZONES
from kernelhouse.sources.seed import reading_row, seed_warehouse
from kernelhouse.streaming import pipelines
from kernelhouse.streaming.sinks import appended_rows, run_available


def test_battery_rounds_are_rounded_once(spark):
    row = reading_row(1, 1, "2026-05-01 08:00:00", "20.00", "50.00", "1000.00", True, "0.01000", 1, "373252.3433", "10.00")
    wh = seed_warehouse(spark)
    got = reports.battery_forecast(wh.with_readings(spark.createDataFrame([row], READINGS))).first()
    charge = got.battery_capacity_mah * reports.NJ_PER_MAH * 10 * 10_000
    energy = 100 * 3732523433
    assert got.estimated_rounds_left == (2 * charge + energy) // (2 * energy)


def test_loss_at_the_bound_is_within_it(spark):
    """100 points wide, of which the kernel keeps 95, against a bound of exactly 0.05; and many directions."""
    rows = [(i, 1, dt.date(2026, 5, 1), D(t), D("50.00"), D("1000.00"), flag, D("0.05000"))
            for i, (t, flag) in enumerate([("0.00", True), ("95.00", True), ("100.00", False)])]
    points = spark.createDataFrame(rows, "reading_id long, zone_id long, reading_date date, temperature_c decimal(6,2), "
                                   "humidity_pct decimal(5,2), pressure_hpa decimal(7,2), is_kernel_node boolean, epsilon_bound decimal(7,5)")
    for count in (1, 150):
        directions = [(i, 1 + i, 0, 0) for i in range(count)]
        audit = kernel.kernel_audit(points, directions).first()
        assert audit.within_bound is True and abs(audit.worst_loss - 0.05) < 1e-12
        assert kernel.directional_width(points, directions).count() == count


def test_codes_fold_letter_by_letter(spark):
    codes = ["AΣ", "aσ ", "İX", "ix", "b"]
    nodes = spark.createDataFrame([(i, c, 1, D("0"), D("0"), 1, True) for i, c in enumerate(codes)], NODES)
    assert {tuple(r.node_ids) for r in checks.node_codes_folded(nodes).collect()} == {(0, 1), (2, 3)}


def test_zone_types_are_trimmed_before_hyphens_count(spark):
    zones = spark.createDataFrame([(1, "a", "-Industrial"), (2, "b", " smart-city ")], ZONES)
    assert {r.zone_id: r.suggested for r in checks.zone_types(zones).collect()} == {1: None, 2: "Smart City"}


def test_repeated_calendar_dates(spark):
    day = dt.date(2026, 1, 5)
    rows = [(20260105, day, 2026, 1, "January"), (20260106, day, 2026, 1, "January"), (20260107, dt.date(2026, 1, 7), 2026, 1, "January")]
    assert [tuple(r) for r in checks.calendar_dates(spark.createDataFrame(rows, CALENDAR)).collect()] == [(day, 2, [20260105, 20260106])]


def test_absent_node_columns_get_defaults(spark, tmp_path):
    wh = seed_warehouse(spark)
    wh.nodes.drop("battery_capacity_mah", "is_kernel_capable").write.parquet(f"{tmp_path}/sensor_nodes.parquet")
    wh.zones.write.parquet(f"{tmp_path}/sensor_zones.parquet")
    rows = jobs.load_nodes(spark, str(tmp_path)).collect()
    assert rows and {(r.battery_capacity_mah, r.is_kernel_capable, r.reject_reason) for r in rows} == {(3000, True, None)}


def _feed_row(msg, time, received):
    return (msg, 1, time, "20.00", "50.00", "1000.00", True, "0.01000", 1, "100.0000", "90.00", received)


def test_hourly_counts_ignore_resends_and_wrong_clocks(spark, tmp_path):
    names = ["msg_id", "node_id", "reading_time", "temperature_c", "humidity_pct", "pressure_hpa", "is_kernel_node",
             "epsilon_bound", "hop_count", "energy_consumed_nj", "battery_level_pct", "received_at"]
    at = dt.datetime(2026, 5, 1, 8, 5)
    rows = [_feed_row(1, "2026-05-01 08:00:00", at), _feed_row(2, "2026-05-01 08:00:00", at), _feed_row(3, "2099-01-01 00:00:00", at)]
    later = [_feed_row(4, "2026-05-01 08:30:00", at.replace(minute=31)), _feed_row(5, "2026-05-01 15:00:00", at.replace(hour=15)),
             _feed_row(6, "2026-05-02 15:00:00", at.replace(day=2, hour=15))]
    wh = seed_warehouse(spark)
    for number, part in enumerate((rows, later)):
        frame = spark.createDataFrame([dict(zip(names, r)) for r in part], FEED)
        frame.coalesce(1).write.mode("append").parquet(f"{tmp_path}/feed")
        feed = spark.readStream.schema(FEED).parquet(f"{tmp_path}/feed")
        run_available(pipelines.feed_hourly_stream(feed, wh.nodes, f"{tmp_path}/out", f"{tmp_path}/state"))
        if number == 0:
            assert appended_rows(spark, f"{tmp_path}/out").count() == 0
    got = {r.hour_start.hour: r.readings for r in appended_rows(spark, f"{tmp_path}/out").where(F.dayofmonth("hour_start") == 1).collect()}
    assert got == {8: 2, 15: 1}


def test_only_sides_within_the_bound_are_broadcast(spark):
    def hinted(rows, most):
        plan = bounded_broadcast(spark.range(0, rows, 1, 3), most)._jdf.queryExecution().analyzed().toString()
        return "broadcast" in plan
    assert [hinted(0, 5), hinted(5, 5), hinted(6, 5)] == [True, True, False]
