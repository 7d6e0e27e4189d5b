"""Reports on neighbouring nodes against plain loops over all pairs, on the smallest stored tables and on the odd rows."""

from __future__ import annotations

import datetime as dt
import math
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal as D

import pytest

from helpers import data_dir
from kernelhouse.operators import asof, nearby
from kernelhouse.plans import jobs
from kernelhouse.sources.tables import load_warehouse

FEATURES = ("temperature_c", "humidity_pct", "pressure_hpa")


def rounded(value, places=4):
    return D(value).quantize(D(1).scaleb(-places), ROUND_HALF_UP)


def metres(a, b):
    p, q = math.radians(a.latitude), math.radians(b.latitude)
    h = math.sin((q - p) / 2) ** 2 + math.cos(p) * math.cos(q) * math.sin(math.radians(float(b.longitude - a.longitude)) / 2) ** 2
    return rounded(2 * 6_371_000 * math.asin(min(1, math.sqrt(h))), 2)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def stored(request, spark):
    base = data_dir(request.param)
    wh = load_warehouse(spark, base)
    return base, wh.readings.collect(), {n.node_id: n for n in wh.nodes.collect()}


def test_drift(spark, stored):
    base, readings, nodes = stored
    ok = [r for r in readings if r.node_id in nodes and all(r[f] is not None for f in FEATURES)]
    by_node = defaultdict(list)
    for r in ok:
        by_node[r.node_id].append(r)
    nearest = {}
    for n in by_node:
        others = [(metres(nodes[n], nodes[o]), o) for o in by_node if o != n and nodes[o].zone_id == nodes[n].zone_id]
        nearest[n] = min(others, default=(None, None))
    weeks = defaultdict(list)
    for r in ok:
        start = r.reading_time - dt.timedelta(hours=1)
        last = max(((o.reading_time, o.reading_id, o) for o in by_node.get(nearest[r.node_id][1], ()) if start <= o.reading_time <= r.reading_time),
                   key=lambda x: x[:2], default=None)
        day = r.reading_time.date()
        weeks[r.node_id, day - dt.timedelta(days=day.weekday())].append([r[f] - last[2][f] for f in FEATURES] if last else None)
    expected = []
    for (node, week), diffs in weeks.items():
        known = [d for d in diffs if d]
        means = [rounded(sum(column) / len(known)) for column in zip(*known)] if known else [None] * 3
        expected.append((node, week, nearest[node][1], nearest[node][0], len(diffs), len(known), *means))
    got = [tuple(r) for r in jobs.neighbour_drift(spark, base).collect()]
    assert sorted(got, key=str) == sorted(expected, key=str)
    assert any(r[5] for r in got)


def test_outliers(spark, stored):
    base, readings, nodes = stored
    temps = defaultdict(list)
    for r in readings:
        if r.node_id in nodes and r.temperature_c is not None:
            temps[r.reading_time.date(), r.node_id].append(r.temperature_c)
    means = {key: rounded(sum(v) / len(v)) for key, v in temps.items()}
    near = {(a, b) for a in nodes for b in nodes if a != b and metres(nodes[a], nodes[b]) <= 500}
    expected = []
    for (day, node), mean in means.items():
        others = sorted(means[day, o] for o in nodes if (node, o) in near and (day, o) in means)
        row = [node, day, nodes[node].zone_id, mean, len(others), None, None, None]
        if others:
            row[5] = rounded((others[(len(others) - 1) // 2] + others[len(others) // 2]) / 2)
            row[6] = mean - row[5]
            row[7] = abs(row[6]) > 5
        expected.append(tuple(row))
    got = [tuple(r) for r in jobs.neighbour_outliers(spark, base).collect()]
    assert sorted(got, key=str) == sorted(expected, key=str)


def test_crowded_sites_send_no_value_once_per_neighbour(spark):
    # 600 invented sites in steps of 3 m along a line, so that each has up to 332 others within 500 m.
    day, step = dt.date(2026, 5, 1), 3 / 111_194.93
    rows = [(i, D(f"{10 + i * step:.6f}"), D(20), day, (i * 7919) % 1009, 1 + i % 2) for i in range(600)]
    values = spark.createDataFrame(rows, "site_id long, latitude decimal(9,6), longitude decimal(9,6), day date, value long, held long")
    assert nearby._by_region(values, 500.0, "day").count() <= 8 * len(rows)
    got = {r.site_id: (r["all"], r.low_0, r.low_1, r.high_0, r.high_1) for r in nearby.middles_within(values, 500, on="day").collect()}
    for site, lat, *_ in rows:
        near = sorted(v for _, other, _, _, v, held in rows for _ in range(held) if abs(float(other - lat)) * 111_194.93 < 500.005)
        n = len(near)
        assert got[site] == (n, near[n // 2 - 1], near[n // 2], near[(n + 1) // 2 - 1], near[(n + 1) // 2])


def test_visits(spark, stored):
    base, readings, nodes = stored
    latest = {}
    for r in readings:
        if r.node_id in nodes and r.battery_level_pct is not None:
            latest[r.node_id] = max(latest.get(r.node_id, (dt.datetime.min, 0, 0)), (r.reading_time, r.reading_id, r.battery_level_pct))
    due = {n: level for n, (_, _, level) in latest.items() if level < 40}
    visit = {n: n for n in due}
    changed = True
    while changed:
        changed = False
        for a in due:
            for b in due:
                if visit[b] < visit[a] and metres(nodes[a], nodes[b]) <= 1000:
                    visit[a], changed = visit[b], True
    expected = []
    for n, level in due.items():
        members = [m for m in due if visit[m] == visit[n]]
        expected.append((n, visit[n], nodes[n].zone_id, level, "CRITICAL" if level < 20 else "WARNING", len(members), sum(due[m] < 20 for m in members)))
    got = [tuple(r) for r in jobs.maintenance_visits(spark, base).collect()]
    assert sorted(got) == sorted(expected)


def test_nearest_and_linked_on_a_globe(spark):
    # Invented positions: two at a pole, two across the date line, three at one spot, a chain of steps of 90 m.
    spots = [(1, 89.9999, 0.0), (2, 89.9999, 180.0), (3, 0.0, 179.9999), (4, 0.0, -179.9999), (9, 10.0, 10.0), (7, 10.0, 10.0), (8, 10.0, 10.0)]
    spots += [(20 + (i * 7) % 40, 50.0, 5 + i * 0.00125) for i in range(40)]
    rows = [(n, 1, D(f"{lat:.6f}"), D(f"{lon:.6f}")) for n, lat, lon in spots] + [(99, 1, None, None), (98, 2, D(1), D(1))]
    nodes = spark.createDataFrame(rows, "node_id long, zone_id long, latitude decimal(9,6), longitude decimal(9,6)")
    placed = [r for r in nodes.collect() if r.latitude is not None and r.zone_id == 1]
    expected = {a.node_id: min((metres(a, b), b.node_id) for b in placed if b.node_id != a.node_id) for a in placed}
    got = {r.node_id: (r.distance_m, r.neighbour_id) for r in nearby.nearest_other(nodes, within="zone_id").collect()}
    assert got == expected
    groups = {r.node_id: r.group_id for r in nearby.linked_groups(nodes, 100).collect()}
    assert groups == {1: 1, 2: 1, 3: 3, 4: 3, 7: 7, 8: 7, 9: 7, 98: 98, 99: 99, **{n: 20 for n in range(20, 60)}}


def test_last_before_takes_the_newest_at_slot_edges(spark):
    noon = dt.datetime(2026, 5, 1, 12)
    right = spark.createDataFrame([(1, 5, noon), (2, 5, noon), (3, 5, noon + dt.timedelta(minutes=90)), (4, None, noon)],
                                  "reading_id long, node_id long, reading_time timestamp_ntz")
    ask = [(0, 2), (60, 2), (61, None), (90, 3), (-1, None), (149, 3)]
    left = spark.createDataFrame([(m, 5, noon + dt.timedelta(minutes=m)) for m, _ in ask] + [(999, None, noon)],
                                 "reading_id long, of long, reading_time timestamp_ntz")
    got = {r.reading_id: r["last"] and r["last"].reading_id for r in asof.last_before(left, right, "of", "node_id", 3600).collect()}
    assert got == {**dict(ask), 999: None}
