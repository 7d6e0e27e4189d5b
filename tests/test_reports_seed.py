"""The five reports on the literal seed, against values worked out by hand in exact decimal arithmetic."""

from __future__ import annotations

import datetime as dt
from dataclasses import replace
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from kernelhouse.plans import jobs, loading, reports
from kernelhouse.schema import FEED, TABLES
from kernelhouse.sources.seed import seed_warehouse


@pytest.fixture(scope="module")
def wh(spark):
    return seed_warehouse(spark)


def test_energy_audit(wh):
    rows = [tuple(r) for r in reports.energy_audit(wh).collect()]
    day = dt.date(2026, 5, 1)
    assert rows == [
        ("Forest Sector A", 2026, "May", day, 6, 4, D("1132.1000"), D("188.68333333"), D("203.2000"), D("33.33")),
        ("Industrial Plant B", 2026, "May", day, 6, 4, D("1870.3000"), D("311.71666667"), D("322.4000"), D("33.33")),
        ("Urban Campus C", 2026, "May", day, 8, 6, D("1311.0000"), D("163.87500000"), D("168.7000"), D("25.00")),
    ]


def test_hourly_trend(wh):
    rows = [(r.zone_name, r.hour_bucket.hour, r.hourly_avg_temp_c, r.hourly_avg_humidity_pct, r.rolling_avg_3h_c, r.readings)
            for r in reports.hourly_trend(wh).collect()]
    assert rows == [
        ("Forest Sector A", 8, D("22.47"), D("65.40"), D("22.47"), 3),
        ("Forest Sector A", 9, D("22.83"), D("64.97"), D("22.65"), 3),
        ("Industrial Plant B", 8, D("38.47"), D("42.20"), D("38.47"), 3),
        ("Industrial Plant B", 9, D("39.93"), D("41.50"), D("39.20"), 3),
        ("Urban Campus C", 8, D("19.95"), D("70.88"), D("19.95"), 4),
        ("Urban Campus C", 9, D("20.40"), D("70.30"), D("20.18"), 4),
    ]


def test_epsilon_quality(wh):
    rows = reports.epsilon_quality(wh).collect()
    assert [r.node_id for r in rows] == [4, 5, 6, 1, 2, 3, 7, 8, 9, 10]
    eps = {1: D("0.01000"), 2: D("0.01500"), 3: D("0.00800")}
    zone_of = {n: 1 if n <= 3 else 2 if n <= 6 else 3 for n in range(1, 11)}
    for r in rows:
        e = eps[zone_of[r.node_id]]
        assert (r.total_readings, r.violation_count, r.violation_pct) == (2, 0, D("0.0"))
        assert r.avg_epsilon == r.min_epsilon == r.max_epsilon == r.p95_epsilon == e


def test_battery_forecast(wh):
    rows = [(r.node_code, r.current_battery_pct, r.battery_capacity_mah, r.avg_energy_per_round_nj,
             r.estimated_rounds_left, r.battery_status, r.last_seen.hour) for r in reports.battery_forecast(wh).collect()]
    assert rows == [
        ("NODE-005", D("73.5"), 5000, D("320.65"), 136157804, "OK", 9),
        ("NODE-004", D("76.1"), 5000, D("314.10"), 143914040, "OK", 9),
        ("NODE-006", D("80.0"), 5000, D("300.40"), 158189081, "OK", 9),
        ("NODE-002", D("87.9"), 3000, D("178.85"), 175161085, "OK", 9),
        ("NODE-001", D("92.1"), 3000, D("184.80"), 177621429, "OK", 9),
        ("NODE-003", D("94.7"), 3000, D("202.40"), 166754348, "OK", 9),
        ("NODE-010", D("95.3"), 2500, D("168.10"), 168376562, "OK", 9),
        ("NODE-008", D("96.0"), 2500, D("164.75"), 173062215, "OK", 9),
        ("NODE-007", D("96.6"), 2500, D("163.10"), 175905579, "OK", 9),
        ("NODE-009", D("97.8"), 2500, D("159.55"), 182053275, "OK", 9),
    ]


def test_battery_forecast_corrected_is_thousandfold(wh):
    plain = {r.node_id: r.estimated_rounds_left for r in reports.battery_forecast(wh).collect()}
    corrected = {r.node_id: r.estimated_rounds_left
                 for r in reports.battery_forecast(wh, nj_per_mah=reports.NJ_PER_MAH_CORRECTED).collect()}
    for node, rounds in plain.items():
        assert abs(corrected[node] - 1000 * rounds) <= 500


def test_zone_dashboard(wh):
    rows = [(r.zone_name, r.active_nodes, r.total_readings, r.kernel_readings, r.kernel_efficiency_ratio_pct,
             r.total_energy_uj, r.avg_temp_c, r.avg_humidity_pct, r.avg_approx_quality, r.avg_battery_pct,
             r.network_health_score) for r in reports.zone_dashboard(wh).collect()]
    assert rows == [
        ("Urban Campus C", 4, 8, 6, D("75.0"), D("1.311"), D("20.18"), D("70.59"), D("0.00800"), D("96.6"), D("90.9")),
        ("Forest Sector A", 3, 6, 4, D("66.7"), D("1.132"), D("22.65"), D("65.18"), D("0.01000"), D("91.8"), D("86.4")),
        ("Industrial Plant B", 3, 6, 4, D("66.7"), D("1.870"), D("39.20"), D("41.85"), D("0.01500"), D("76.9"), D("80.3")),
    ]


def test_report_schemas_survive_an_empty_fact(wh):
    empty = wh.with_readings(wh.readings.limit(0))
    for report in (reports.energy_audit, reports.hourly_trend, reports.epsilon_quality, reports.battery_forecast,
                   reports.zone_dashboard):
        df = report(empty)
        assert df.count() == 0
        assert df.schema == report(wh).schema


def test_calendar_summary_year(spark, wh):
    # Node 1 of the forest zone reports once more in the next year, without an energy value and not for the kernel.
    day = wh.calendar.limit(1).withColumns({"date_key": F.lit(20270101), "full_date": F.lit(dt.date(2027, 1, 1)),
                                            "year": F.lit(2027).cast("short"), "month": F.lit(1).cast(wh.calendar.schema["month"].dataType)})
    late = wh.readings.where("reading_id = 1").withColumns({
        "reading_id": F.lit(99).cast("long"), "date_key": F.lit(20270101), "is_kernel_node": F.lit(False),
        "energy_consumed_nj": F.lit(None).cast(wh.readings.schema["energy_consumed_nj"].dataType)})
    both = replace(wh, calendar=wh.calendar.unionByName(day), readings=wh.readings.unionByName(late))
    assert [tuple(r) for r in reports.calendar_summary_year(both).collect()] == [
        ("Forest Sector A", 2026, 6, 4, D("1132.1000"), D("188.68333333"), D("203.2000"), D("33.33")),
        ("Industrial Plant B", 2026, 6, 4, D("1870.3000"), D("311.71666667"), D("322.4000"), D("33.33")),
        ("Urban Campus C", 2026, 8, 6, D("1311.0000"), D("163.87500000"), D("168.7000"), D("25.00")),
        ("Forest Sector A", 2027, 1, 0, None, None, None, D("100.00")),
    ]


def test_refresh_warehouse_counts_the_rows_of_each_report(spark, wh, tmp_path):
    base, fact = str(tmp_path / "tables"), str(tmp_path / "fact")
    # Raw radio messages made up for the test: a new hour, a reading that is stored already and one of an unknown node.
    feed = [(number, node, time, "20.5", "50", "1000", True, "0.01", 1, "100", "90", dt.datetime(2026, 5, 1, 12))
            for number, node, time in [(1, 1, "2026-05-01 10:00:00"), (2, 1, "2026-05-01 08:00:00"), (3, 99, "2026-05-01 11:00:00")]]
    tables = {"sensor_zones": wh.zones, "sensor_nodes": wh.nodes, "calendar_days": wh.calendar, "kernel_readings": wh.readings,
              "reading_feed": spark.createDataFrame(feed, FEED)}
    for name, table in ({name: spark.createDataFrame([], t.schema) for name, t in TABLES.items()} | tables).items():
        table.write.parquet(f"{base}/{name}.parquet")
    loading.write_fact_partitioned(wh.readings, fact)
    for _ in range(2):  # a rerun adds nothing
        assert {r.report: r.rows for r in jobs.refresh_warehouse(spark, base, fact=fact).collect()} == {
            "energy_audit": 3, "hourly_trend": 7, "epsilon_quality": 10, "battery_forecast": 10, "zone_dashboard": 3}
        assert loading.read_fact(spark, fact).count() == 21
