"""Report behaviour on inputs the seed does not reach: NULLs, ties, gaps, boundaries and merged names."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from kernelhouse.plans import reports
from kernelhouse.schema import READINGS
from kernelhouse.sources.seed import reading_row, seed_warehouse


def _with(spark, rows):
    wh = seed_warehouse(spark)
    return wh.with_readings(spark.createDataFrame([reading_row(i + 1, *r) for i, r in enumerate(rows)], READINGS))


def _r(node, time, t="20.00", h="50.00", flag=True, eps="0.01000", energy="100.0000", battery="90.00"):
    return (node, time, t, h, "1000.00", flag, eps, 1, energy, battery)


def test_energy_mean_skips_nulls_and_saving_bounds(spark):
    wh = _with(spark, [_r(1, "2026-05-01 08:00:00", energy="100"), _r(1, "2026-05-01 08:10:00", energy=None),
                       _r(2, "2026-05-01 08:20:00", energy="200"),
                       _r(4, "2026-05-01 08:00:00", flag=False), _r(5, "2026-05-01 08:00:00", flag=False)])
    rows = {r.zone_name: r for r in reports.energy_audit(wh).collect()}
    forest = rows["Forest Sector A"]
    assert (forest.total_readings, forest.total_energy_nj, forest.avg_energy_per_reading_nj) == (3, D("300"), D("150"))
    assert forest.estimated_energy_saving_pct == D("0.00")
    assert rows["Industrial Plant B"].estimated_energy_saving_pct == D("100.00")


def test_same_zone_names_merge_in_energy_audit_only(spark):
    wh = seed_warehouse(spark)
    zones = wh.zones.replace("Industrial Plant B", "Forest Sector A", subset=["zone_name"])
    merged = reports.energy_audit(type(wh)(zones, wh.nodes, wh.calendar, wh.readings)).collect()
    assert [r.zone_name for r in merged] == ["Forest Sector A", "Urban Campus C"]
    dash = reports.zone_dashboard(type(wh)(zones, wh.nodes, wh.calendar, wh.readings)).collect()
    assert len(dash) == 3


def test_rolling_mean_counts_rows_or_clock_hours(spark):
    rows = [_r(1, f"2026-05-01 {h:02d}:30:00", t=t) for h, t in ((0, "10"), (1, "20"), (2, "30"), (9, "40"))]
    wh = _with(spark, rows)
    by_rows = [r.rolling_avg_3h_c for r in reports.hourly_trend(wh).collect()]
    by_time = [r.rolling_avg_3h_c for r in reports.hourly_trend(wh, frame="time").collect()]
    assert by_rows == [D("10.00"), D("15.00"), D("20.00"), D("30.00")]
    assert by_time == [D("10.00"), D("15.00"), D("20.00"), D("40.00")]


def test_rolling_mean_is_unweighted_and_buckets_split_at_the_hour(spark):
    rows = [_r(1, "2026-05-01 08:59:59.999", t="10")] + [_r(2, f"2026-05-01 09:00:0{i}", t="20") for i in range(3)]
    out = reports.hourly_trend(_with(spark, rows)).collect()
    assert [(r.hour_bucket.hour, r.readings, r.rolling_avg_3h_c) for r in out] == [(8, 1, D("10.00")), (9, 3, D("15.00"))]


def test_humidity_without_temperature_is_dropped(spark):
    out = reports.hourly_trend(_with(spark, [_r(1, "2026-05-01 08:00:00", t="20", h="50"),
                                             _r(2, "2026-05-01 08:05:00", t=None, h="90")])).collect()
    assert [(r.hourly_avg_humidity_pct, r.readings) for r in out] == [(D("50.00"), 1)]


def test_negative_means_round_away_from_zero(spark):
    out = reports.hourly_trend(_with(spark, [_r(1, "2026-05-01 08:00:00", t="-1.00"),
                                             _r(2, "2026-05-01 08:05:00", t="-1.01")])).collect()
    assert out[0].hourly_avg_temp_c == D("-1.01")


def test_violation_and_interpolated_percentile(spark):
    rows = [_r(1, f"2026-05-01 08:0{i}:00", eps=e) for i, e in enumerate(("0.01", "0.02", "0.03"))]
    r = reports.epsilon_quality(_with(spark, rows)).collect()[0]
    assert (r.violation_count, r.violation_pct, r.p95_epsilon) == (1, D("33.3"), D("0.02900"))


def test_battery_bands_and_latest_with_a_level(spark):
    rows = [_r(1, "2026-05-01 08:00:00", battery="19.99"), _r(2, "2026-05-01 08:00:00", battery="20.00"),
            _r(4, "2026-05-01 08:00:00", battery="39.99"), _r(5, "2026-05-01 08:00:00", battery="40.00"),
            _r(7, "2026-05-01 08:00:00", battery="50.00"), _r(7, "2026-05-01 09:00:00", battery=None)]
    out = {r.node_id: r for r in reports.battery_forecast(_with(spark, rows)).collect()}
    assert [out[n].battery_status for n in (1, 2, 4, 5)] == ["CRITICAL", "WARNING", "WARNING", "OK"]
    assert [out[n].current_battery_pct for n in (1, 2, 4, 5)] == [D("20.0"), D("20.0"), D("40.0"), D("40.0")]
    assert out[7].last_seen == dt.datetime(2026, 5, 1, 8, 0) and out[7].avg_energy_per_round_nj == D("100.00")


def test_battery_ties_zero_energy_and_missing_values(spark):
    rows = [_r(1, "2026-05-01 08:00:00", battery="50.00"), _r(1, "2026-05-01 08:00:00", battery="60.00"),
            _r(2, "2026-05-01 08:00:00", energy="0"), _r(4, "2026-05-01 08:00:00", energy=None),
            _r(5, "2026-05-01 08:00:00", battery=None)]
    out = {r.node_id: r for r in reports.battery_forecast(_with(spark, rows)).collect()}
    assert out[1].current_battery_pct == D("60.0")
    assert out[2].estimated_rounds_left is None
    assert 4 not in out and 5 not in out


def test_zone_without_battery_scores_null_and_sorts_last(spark):
    rows = [_r(1, "2026-05-01 08:00:00", battery=None), _r(4, "2026-05-01 08:00:00")]
    out = reports.zone_dashboard(_with(spark, rows)).collect()
    assert [r.zone_name for r in out] == ["Industrial Plant B", "Forest Sector A"]
    assert out[-1].network_health_score is None
