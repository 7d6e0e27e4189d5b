"""Choice of the next round's nodes, weekly kernel drift and the checked warehouse against results worked out row by row."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict
from decimal import ROUND_HALF_UP
from decimal import Decimal as D

import numpy as np
import pytest

from helpers import data_dir, rows_of
from kernelhouse.plans import jobs, loading, transmission
from kernelhouse.schema import CALENDAR, NODES, READINGS, ZONES
from kernelhouse.sources.seed import reading_row
from kernelhouse.sources.tables import Warehouse, load_warehouse


def latest_points(readings, hours=24):
    newest = max(r.reading_time for r in readings)
    points, battery = {}, {}
    for r in sorted(readings, key=lambda r: (r.reading_time, r.reading_id)):
        if r.battery_level_pct is not None:
            battery[r.node_id] = r.battery_level_pct
        values = (r.temperature_c, r.humidity_pct, r.pressure_hpa)
        if r.reading_time > newest - dt.timedelta(hours=hours) and None not in values:
            points[r.node_id] = (r.reading_id, values)
    return points, battery


def test_next_round_keeps_the_width_of_candidates(spark):
    wh = load_warehouse(spark, data_dir("sf0.001"))
    points, battery = latest_points(wh.readings.collect())
    nodes = {n.node_id: n for n in wh.nodes.collect()}
    rows = transmission.next_round_kernel(wh).collect()
    assert {r.node_id: r.reading_id for r in rows} == {n: p[0] for n, p in points.items() if n in nodes}
    zones = defaultdict(list)
    for r in rows:
        fit = bool(nodes[r.node_id].is_kernel_capable) and not battery.get(r.node_id, 100) < 20
        assert r.is_candidate == fit and (fit or not r.in_kernel)
        if fit:
            zones[r.zone_id].append((r.in_kernel, [float(v) for v in points[r.node_id][1]]))
    directions = np.random.default_rng(3).normal(size=(3, 2000))
    for members in zones.values():
        chosen = np.array([c for c, _ in members])
        along = np.array([v for _, v in members]) @ directions
        assert 1 <= chosen.sum() <= 200
        assert (np.ptp(along[chosen], axis=0) >= 0.95 * np.ptp(along, axis=0) - 1e-9).all()


def test_next_round_of_identical_and_collinear_points(spark):
    at = "2026-05-01 08:00:00"
    readings = [reading_row(i, i, at, "20", "50", "1000", True, "0.01", 1, "1", "19.99" if i == 3 else "20") for i in (1, 2, 3)]
    readings += [reading_row(i, i, at, str(i), str(i), "1000", True, "0.01", 1, "1", None) for i in range(10, 20)]
    readings += [reading_row(30, 30, "2026-04-30 08:00:00", "1", "1", "1", True, "0.01", 1, "1", "50"),
                 reading_row(31, 31, at, None, "1", "1", True, "0.01", 1, "1", "50")]
    nodes = [(n, f"N{n}", 1 if n < 10 else 2, D(1), D(1), 3000, n != 19) for n in (1, 2, 3, *range(10, 20), 30, 31)]
    wh = Warehouse(None, spark.createDataFrame(nodes, NODES), None, spark.createDataFrame(readings, READINGS))
    rows = {r.node_id: r for r in transmission.next_round_kernel(wh).collect()}
    assert rows.keys() == {1, 2, 3, *range(10, 20)}
    assert [n for n, r in rows.items() if not r.is_candidate] in ([3, 19], [19, 3])
    assert rows[1].in_kernel or rows[2].in_kernel
    assert rows[10].in_kernel and rows[18].in_kernel and not rows[19].in_kernel


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_weekly_drift_sums_up_the_audit(spark, folder):
    weeks = defaultdict(list)
    for r in jobs.kernel_audit(spark, data_dir(folder)).collect():
        year, week, weekday = r.reading_date.isocalendar()
        weeks[r.zone_id, year, week, r.reading_date - dt.timedelta(days=weekday - 1)].append(r)
    expected = []
    for key, days in weeks.items():
        within = sum(r.within_bound for r in days)
        share = (D(100 * within) / len(days)).quantize(D("0.01"), ROUND_HALF_UP)
        expected.append((*key, len(days), within, share.normalize(), round(sum(r.worst_loss for r in days) / len(days), 6)))
    assert rows_of(jobs.kernel_drift_weekly(spark, data_dir(folder))) == sorted(expected, key=repr)


def test_refusals_cascade_and_a_rerun_changes_nothing(spark, tmp_path):
    zones = spark.createDataFrame([(1, "North", "Forest"), (2, "x" * 81, "Forest")], ZONES)
    nodes = spark.createDataFrame([(1, "A", 1, D(1), D(1), 3000, True), (2, "B", 2, D(1), D(1), 3000, True),
                                   (3, "a ", 1, D(1), D(1), 3000, True)], NODES)
    day = dt.date(2026, 5, 1)
    calendar = spark.createDataFrame([(20260501, day, 2026, 5, "May"), (20260599, day, 2026, 5, "May"),
                                      (20260502, dt.date(2026, 5, 2), 2026, 5, "Month of May")], CALENDAR)

    def reading(i, node, when="2026-05-01 08:00:00", hops=1):
        return reading_row(i, node, when, "1", "1", "1", True, "0.01", hops, "1", "1")

    readings = spark.createDataFrame(
        [reading(1, 1), reading(2, 1), reading(3, 1, hops=None), reading(4, 2), reading(5, 3), reading(6, 1, hops=256),
         reading(7, 1, hops=-1), reading(8, 1, "2026-05-02 08:00:00"), reading(9, None), reading(10, 1, hops=255)], READINGS)
    path = str(tmp_path / "built")
    for _ in range(2):
        counts = loading.build_warehouse(zones, nodes, calendar, readings, path)
        assert rows_of(counts) == [("calendar", 3, 1, 2), ("nodes", 3, 1, 2), ("readings", 10, 4, 6), ("zones", 2, 1, 1)]
        stored = loading.read_fact(spark, f"{path}/kernel_readings")
        assert rows_of(stored) == rows_of(readings.where("reading_id IN (1, 2, 3, 10)"))
        refused = spark.read.parquet(f"{path}/quarantine/kernel_readings")
        assert {r.reading_id: r.reject_reason for r in refused.collect()} == {
            4: "node_unknown", 5: "node_unknown", 6: "hop_count_out_of_range", 7: "hop_count_out_of_range",
            8: "day_unknown", 9: "node_unknown"}
    assert (tmp_path / "built" / "kernel_readings" / "date_key=20260501").is_dir()
