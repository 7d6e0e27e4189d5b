"""Monitoring, radio-model, sampling and approximate queries against brute-force results on small input."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal as D

from pyspark.sql import functions as F

from kernelhouse.plans import monitoring
from kernelhouse.schema import BASE_STATIONS, READINGS, ZONE_LIMITS
from kernelhouse.sources.seed import reading_row, seed_warehouse


def _wh(spark):
    wh = seed_warehouse(spark)
    stations = spark.createDataFrame([(100, 1, D("37.680100"), D("-122.084100")), (101, 2, D("37.700000"), D("-122.140000"))],
                                     BASE_STATIONS)
    limits = spark.createDataFrame([("Environmental", D("0.00900"), D("92.40"), D("23.00")),
                                    ("Industrial", D("0.02000"), D("75.00"), D("40.00"))], ZONE_LIMITS)
    return type(wh)(wh.zones, wh.nodes, wh.calendar, wh.readings, limits, stations, None)


def test_receive_energy_counts_relays(spark):
    rows = [reading_row(1, 1, "2026-05-01 08:00:00", "1", "1", "1", True, "0.01", 2, "1", "1"),
            reading_row(2, 1, "2026-05-01 09:00:00", "1", "1", "1", True, "0.01", None, "1", "1"),
            reading_row(3, 1, "2026-05-01 10:00:00", "1", "1", "1", True, "0.01", 0, "1", "1"),
            reading_row(4, 2, "2026-05-01 10:00:00", "1", "1", "1", True, "0.01", 4, "1", "1")]
    out = {r.node_id: (r.readings, r.relays, r.receive_nj)
           for r in monitoring.receive_energy(spark.createDataFrame(rows, READINGS)).collect()}
    assert out == {1: (3, 1, D("200000.0000")), 2: (1, 3, D("600000.0000"))}


def test_transmit_energy_uses_haversine_distance(spark):
    wh = _wh(spark)
    out = {r.node_id: r for r in monitoring.transmit_energy(wh).collect()}
    assert set(out) == {1, 2, 3, 4, 5, 6}
    assert out[1].distance_m == 0.0 and out[1].transmit_nj == 2 * 200_000.0
    lat1, lon1, lat2, lon2 = map(math.radians, (37.7031, -122.1401, 37.7, -122.14))
    a = math.sin((lat2 - lat1) / 2) ** 2 + math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2
    d = 2 * 6_371_000 * math.asin(math.sqrt(a))
    assert math.isclose(out[4].distance_m, d, rel_tol=1e-9)
    assert math.isclose(out[4].transmit_nj, 2 * (50 * 4000 + 0.1 * 4000 * d * d), rel_tol=1e-9)


def test_radio_energy_by_zone_day_totals(spark):
    wh = _wh(spark)
    out = {r.zone_id: r for r in monitoring.radio_energy_by_zone_day(wh).collect()}
    assert set(out) == {1, 2}
    assert out[1].stored_energy_nj == D("1132.1000") and out[1].readings == 6
    tx = {r.node_id: r.transmit_nj for r in monitoring.transmit_energy(wh).collect()}
    relays = 2 * 1 * 200_000.0
    assert math.isclose(out[1].modelled_nj, tx[1] + tx[2] + tx[3] + relays, rel_tol=1e-12)


def test_zone_type_alerts_and_kernel_energy(spark):
    wh = _wh(spark)
    alerts = {r.zone_id: (r.readings, r.epsilon_alerts, r.battery_alerts, r.temperature_alerts)
              for r in monitoring.zone_type_alerts(wh).collect()}
    assert alerts == {1: (6, 6, 3, 2), 2: (6, 0, 2, 2)}
    saving = {r.zone_id: r for r in monitoring.kernel_energy_saving(wh).collect()}
    forest = saving[1]
    assert (forest.total_energy_nj, forest.kernel_energy_nj) == (D("1132.1000"), D("727.3000"))
    assert forest.energy_saving_pct == D("35.76")


def test_summary_top_nodes_and_silent_nodes(spark):
    wh = _wh(spark)
    summary = {r.node_id: r for r in monitoring.node_daily_summary(wh.readings).collect()}
    assert (summary[1].readings, summary[1].min_battery_pct, summary[1].max_battery_pct) == (2, D("92.10"), D("92.50"))
    top = [(r.zone_id, r.rank, r.node_id) for r in monitoring.top_energy_nodes(wh, k=2).collect()]
    assert sorted(top) == [(1, 1, 3), (1, 2, 1), (2, 1, 5), (2, 2, 4), (3, 1, 10), (3, 2, 8)]
    late = wh.readings.where(F.col("node_id") != 9).unionByName(
        wh.readings.where(F.col("node_id") == 9).withColumn("reading_time", F.col("reading_time") - F.expr("INTERVAL 2 DAYS")))
    silent = [(r.node_id, r.readings) for r in monitoring.silent_nodes(wh.with_readings(late)).collect()]
    assert silent == [(9, 2)]


def test_energy_trend_slope_and_last_change(spark):
    wh = seed_warehouse(spark)
    rows = [reading_row(i + 1, 1, f"2026-05-0{d} 08:00:00", "1", "1", "1", True, "0.01", 1, e, "1")
            for i, (d, e) in enumerate(((1, "10"), (2, "8"), (2, "6"), (3, "4")))]
    cal = wh.calendar.unionByName(spark.createDataFrame([(20260503, dt.date(2026, 5, 3), 2026, 5, "May")], wh.calendar.schema))
    trend = monitoring.energy_trend(type(wh)(wh.zones, wh.nodes, cal, spark.createDataFrame(rows, READINGS))).collect()[0]
    assert (trend.days, trend.slope_nj_per_day, trend.last_change_nj, trend.falling) == (3, -3.0, -3.0, True)


def test_samples_are_repeatable_and_sized(spark):
    df = spark.range(0, 20000).select(F.col("id").alias("reading_id"), (F.col("id") % 7).alias("zone_id"),
                                      (F.col("id") % 13).alias("hour"))
    a = monitoring.bernoulli_sample(df, 0.01, 5)
    kept = a.count()
    n, p = 20000, 0.01
    assert abs(kept - n * p) <= 5 * math.sqrt(n * p * (1 - p)) + 1
    assert sorted(r.reading_id for r in a.collect()) == sorted(r.reading_id for r in
                                                              monitoring.bernoulli_sample(df.repartition(3), 0.01, 5).collect())
    small = df.where(F.col("reading_id") < 30)
    strat = monitoring.stratified_sample(small, ["zone_id", "hour"], k=2, seed=1).collect()
    sizes = {}
    for r in small.collect():
        sizes[(r.zone_id, r.hour)] = sizes.get((r.zone_id, r.hour), 0) + 1
    per = {}
    for r in strat:
        per[(r.zone_id, r.hour)] = per.get((r.zone_id, r.hour), 0) + 1
        assert r.stratum_rows == sizes[(r.zone_id, r.hour)]
    assert per == {k: min(2, v) for k, v in sizes.items()}


def test_approximate_percentiles_and_distinct_nodes(spark):
    rows = [reading_row(i + 1, 1 + i % 3, "2026-05-01 08:00:00", "1", "1", "1", True, f"0.{i:05d}", 1, "1", "1")
            for i in range(1, 1001)]
    wh = seed_warehouse(spark).with_readings(spark.createDataFrame(rows, READINGS))
    for r in monitoring.approx_epsilon_percentiles(wh.readings).collect():
        values = sorted(D(f"0.{i:05d}") for i in range(1, 1001) if 1 + i % 3 == r.node_id)
        n = len(values)
        for q, got in ((0.5, r.p50_epsilon), (0.95, r.p95_epsilon), (0.99, r.p99_epsilon)):
            rank = values.index(got) + 1
            assert abs(rank - math.ceil(q * n)) <= math.ceil(0.01 * n)
        assert r.p50_epsilon <= r.p95_epsilon <= r.p99_epsilon
    est = monitoring.approx_active_nodes(wh).collect()[0]
    assert (est.readings, est.active_nodes_estimate) == (1000, 3)
