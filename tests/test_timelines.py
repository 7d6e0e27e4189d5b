"""Outages, lasting levels, totals and stored summaries against plain loops over the smallest stored and the odd rows."""

from __future__ import annotations

import datetime as dt
import itertools
import math
from collections import defaultdict
from decimal import Decimal as D

import numpy as np
import pytest
from pyspark.sql import functions as F

from helpers import data_dir
from kernelhouse.operators.segments import level_starts
from kernelhouse.plans import jobs, summaries
from kernelhouse.sources.tables import load_warehouse

DAY = dt.timedelta(days=1)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def stored(request, spark):
    base = data_dir(request.param)
    wh = load_warehouse(spark, base)
    return base, wh.readings.collect(), {n.node_id: n.zone_id for n in wh.nodes.collect()}


def test_outages(spark, stored):
    base, readings, _ = stored
    newest = max(r.reading_time for r in readings)
    times = defaultdict(list)
    for r in readings:
        times[r.node_id].append(r.reading_time)
    expected = []
    for node, at in times.items():
        sessions = []
        for t in sorted(at):
            if sessions and t - sessions[-1][-1] < DAY:
                sessions[-1].append(t)
            else:
                sessions.append([t])
        for session, after in itertools.zip_longest(sessions, sessions[1:]):
            pause = (after[0] if after else newest) - session[-1]
            expected.append((node, session[0], session[-1], len(session), after and after[0], pause.total_seconds() if pause >= DAY else None))
    got = [tuple(r) for r in jobs.node_outages(spark, base).collect()]
    assert sorted(got, key=str) == sorted(expected, key=str)
    silent = {r.node_id for r in jobs.silent_nodes(spark, base).collect()} & set(times)
    registered = {n for n in times if n in stored[2]}
    assert silent == {r[0] for r in got if r[4] is None and r[5] is not None and r[0] in registered}


def test_a_gap_of_exactly_the_limit_ends_a_session(spark):
    noon = dt.datetime(2026, 5, 1, 12, 0, 0, 500_000)
    times = [noon, noon + DAY - dt.timedelta(milliseconds=1), noon + 2 * DAY - dt.timedelta(milliseconds=1)]
    readings = spark.createDataFrame([(1, t) for t in times], "node_id long, reading_time timestamp_ntz")
    from kernelhouse.plans.timelines import node_outages
    got = sorted((r.readings, r.outage_s) for r in node_outages(readings).collect())
    assert got == [(1, None), (2, 86400.0)]


def slow_starts(values, shortest):
    """The best split by trying all of them, with exact ties settled as documented."""
    n = len(values)
    price = 2 * (sum((b - a) ** 2 for a, b in zip(values, values[1:])) / (n - 1) / 2) * math.log(n)
    best = None
    for k in range(n // shortest):
        for cuts in itertools.combinations(range(shortest, n - shortest + 1), k):
            edges = [0, *cuts, n]
            if all(b - a >= shortest for a, b in zip(edges, edges[1:])):
                parts = [values[a:b] for a, b in zip(edges, edges[1:])]
                cost = sum(sum((x - sum(p) / len(p)) ** 2 for x in p) for p in parts) + price * len(parts)
                rank = (round(cost, 6), len(parts), edges)
                best = min(best or rank, rank)
    return best[2][:-1]


@pytest.mark.parametrize("seed", range(12))
def test_levels_are_the_best_split(seed):
    rng = np.random.default_rng(seed)
    levels = np.repeat(rng.integers(0, 9, 4) * 10.0, rng.integers(3, 7, 4))
    values = levels + rng.integers(-1, 2, len(levels)) * (seed % 3)
    assert level_starts(values, 3) == slow_starts(values.tolist(), 3)


def test_levels_of_short_and_constant_series():
    assert level_starts(np.full(50, 7.3), 3) == [0]
    assert level_starts(np.arange(5.0), 3) == [0]
    assert level_starts(np.r_[np.zeros(200), np.ones(168)] + np.tile([0, 0.1], 184), 168) == [0, 200]


def test_level_shifts_cover_each_zones_hours(spark, stored):
    base, readings, zones = stored
    hours = defaultdict(list)
    for r in readings:
        if r.node_id in zones and r.energy_consumed_nj is not None:
            hours[zones[r.node_id], r.reading_time.replace(minute=0, second=0, microsecond=0)].append(float(r.energy_consumed_nj))
    series = defaultdict(list)
    for (zone, hour), values in sorted(hours.items(), key=str):
        series[zone].append((hour, sum(values) / len(values)))
    got = defaultdict(list)
    for r in jobs.energy_level_shifts(spark, base).collect():
        got[r.zone_id].append(r)
    assert set(got) == set(series)
    for zone, rows in got.items():
        rows.sort(key=lambda r: r.level_start)
        assert sum(r.hours for r in rows) == len(series[zone])
        assert rows[0].change_nj is None
        for before, r in zip([None, *rows], rows):
            inside = [v for hour, v in series[zone] if r.level_start <= hour <= r.level_end]
            assert len(inside) == r.hours and r.mean_energy_nj == pytest.approx(sum(inside) / len(inside))
            assert before is None or r.change_nj == pytest.approx(r.mean_energy_nj - before.mean_energy_nj)


def test_totals_at_every_level(spark, stored):
    base, readings, zones = stored
    types = {z.zone_id: z.zone_type for z in load_warehouse(spark, base).zones.collect()}
    expected = defaultdict(lambda: [0, None])
    for r in readings:
        zone = zones.get(r.node_id)
        if zone not in types:
            continue
        day = r.reading_time.date()
        for place in (("all", None, None), ("type", types[zone], None), ("zone", types[zone], zone)):
            for time in (("all", None, None, None), ("year", day.year, None, None), ("month", day.year, day.month, None), ("day", day.year, day.month, day)):
                cell = expected[place[0], time[0], *place[1:], *time[1:]]
                cell[0] += 1
                if r.energy_consumed_nj is not None:
                    cell[1] = (cell[1] or D(0)) + r.energy_consumed_nj
    got = {tuple(r)[:7]: list(r)[7:] for r in jobs.energy_totals(spark, base).collect()}
    assert got == dict(expected)


def test_months_from_stored_summaries(spark, stored, tmp_path):
    base, readings, zones = stored
    wh, path = load_warehouse(spark, base), str(tmp_path / "zone_days")
    # Days arrive in two loads; the second reads only what is new.
    summaries.add_summaries(wh.readings.where(F.col("reading_time") < F.lit("2026-04-10").cast("timestamp_ntz")), wh.nodes, path)
    assert summaries.summarized_until(spark, path) == dt.date(2026, 4, 9)
    summaries.add_summaries(wh.readings, wh.nodes, path)
    bounds, nodes = defaultdict(list), defaultdict(set)
    for r in readings:
        if r.node_id in zones:
            key = zones[r.node_id], r.reading_time.date().replace(day=1)
            bounds[key].append(r.epsilon_bound)
            nodes[key].add(r.node_id)
    got = summaries.period_quality(spark.read.parquet(path)).collect()
    assert {(r.zone_id, r.month_start): r.readings for r in got} == {key: len(v) for key, v in bounds.items()}
    for r in got:
        key = r.zone_id, r.month_start
        assert abs(r.active_nodes_estimate - len(nodes[key])) <= max(2, 0.1 * len(nodes[key]))
        ordered = sorted(bounds[key])
        n = len(ordered)
        for q, value in ((0.5, r.p50_epsilon), (0.95, r.p95_epsilon), (0.99, r.p99_epsilon)):
            target, allowed = math.ceil(q * n), math.ceil(0.01 * n)
            assert any(ordered[i - 1] == value for i in range(max(1, target - allowed), min(n, target + allowed) + 1))
        assert r.p50_epsilon <= r.p95_epsilon <= r.p99_epsilon
