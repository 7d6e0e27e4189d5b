"""Feed conforming, quarantine, deduplication and late-arrival listing on hand-made messages."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import numpy as np
import pytest

from kernelhouse.operators import conform
from kernelhouse.plans import loading
from kernelhouse.schema import FEED
from kernelhouse.sources.seed import seed_warehouse

T0 = dt.datetime(2026, 5, 29, 0, 1, 0)


def msg(msg_id, node=1, time="2026-05-29 00:00:00.000", t="20.5", h="50", p="1000", flag=True, eps="0.01", hops=1,
        energy="100", battery="90", received=T0):
    # Raw radio messages made up for the test.
    return (msg_id, node, time, t, h, p, flag, eps, hops, energy, battery, received)


@pytest.fixture(scope="module")
def nodes(spark):
    return seed_warehouse(spark).nodes


def conformed(spark, nodes, rows):
    return {r.msg_id: r for r in conform.conform_feed(spark.createDataFrame(rows, FEED), nodes).collect()}


def test_reasons_follow_the_stated_order(spark, nodes):
    rows = [
        msg(1), msg(2, node=None, time="junk"), msg(3, node=99, time="junk"), msg(4, time="2026-02-30 00:00:00"),
        msg(5, eps="  "), msg(6, flag=None), msg(7, t="abc", h="NaN"), msg(8, h="22,4"), msg(9, p="inf"),
        msg(10, eps="1e-3"), msg(11, hops=256), msg(12, hops=-1), msg(13, energy="9" * 201), msg(14, battery="1000"),
        msg(15, time="2026-05-29T00:00:00.5"), msg(16, time="2026-05-29 00:00:00.1234"), msg(17, time=None),
        msg(18, t="12345.678"),
    ]
    out = conformed(spark, nodes, rows)
    reasons = {k: v.reject_reason for k, v in out.items()}
    assert reasons == {
        1: None, 2: "node_missing", 3: "node_unknown", 4: "time_invalid", 5: "epsilon_missing", 6: "flag_missing",
        7: "bad_temperature_c", 8: "bad_humidity_pct", 9: "bad_pressure_hpa", 10: "bad_epsilon_bound",
        11: "bad_hop_count", 12: "bad_hop_count", 13: "bad_energy_consumed_nj", 14: "bad_battery_level_pct",
        15: None, 16: "time_invalid", 17: "time_invalid", 18: "bad_temperature_c",
    }
    assert out[15].reading_time == dt.datetime(2026, 5, 29, 0, 0, 0, 500000)
    assert out[7].temperature_c is None and out[7].humidity_pct is None
    assert out[1].date_key == 20260529


def test_numbers_are_trimmed_rounded_half_away_and_blank_is_missing(spark, nodes):
    rows = [msg(1, t=" 20.555 ", h="\t50.005\n", p="-0.005", energy="", battery=None, hops=None)]
    r = conformed(spark, nodes, rows)[1]
    assert (r.temperature_c, r.humidity_pct, r.pressure_hpa) == (D("20.56"), D("50.01"), D("-0.01"))
    assert r.energy_consumed_nj is None and r.battery_level_pct is None and r.hop_count is None
    assert r.reject_reason is None


def test_quarantine_lists_each_refused_message_once_with_raw_values(spark, nodes):
    rows = [msg(1), msg(2, t="abc"), msg(2, t="abc"), msg(3, node=None)]
    out = sorted((r.msg_id, r.temperature_c, r.reject_reason)
                 for r in conform.rejected_messages(spark.createDataFrame(rows, FEED), nodes).collect())
    assert out == [(2, "abc", "bad_temperature_c"), (3, "20.5", "node_missing")]


def test_dedupe_keeps_first_arrival_and_counts_messages(spark, nodes):
    later = T0 + dt.timedelta(minutes=5)
    rows = [msg(5, t="21", received=later), msg(4, t="20", received=later), msg(4, t="20", received=later),
            msg(6, t="22", received=T0 + dt.timedelta(minutes=9)),
            msg(7, node=2, time="2026-05-29 00:00:00", received=later), msg(8, t="bad", received=T0)]
    out = loading.fed_readings(spark.createDataFrame(rows, FEED), nodes).collect()
    got = sorted((r.node_id, r.msg_id, r.temperature_c, r.messages) for r in out)
    assert got == [(1, 4, D("20.00"), 3), (2, 7, D("20.50"), 1)]


def test_late_messages_strictly_after_six_hours(spark, nodes):
    rows = [msg(1, received=dt.datetime(2026, 5, 29, 6, 0, 0)), msg(2, received=dt.datetime(2026, 5, 29, 6, 0, 0, 1000)),
            msg(3, time="2026-05-01 12:00:00", received=dt.datetime(2026, 5, 29, 0, 0, 0, 999000))]
    out = sorted((r.msg_id, r.delay_seconds) for r in loading.late_messages(spark.createDataFrame(rows, FEED), nodes).collect())
    assert out == [(2, 21600), (3, 27 * 86400 + 12 * 3600)]


def test_dedupe_of_a_hot_pair_matches_brute_force(spark, nodes):
    # One node-time pair receives most of the traffic: 40 messages, each sent up to 5 times, spread over
    # partitions, alongside a few quiet pairs.
    rows = []
    for m in range(1, 41):
        arrival = T0 + dt.timedelta(seconds=(m * 37) % 11)
        rows += [msg(m, t=f"{20 + m % 7}", received=arrival)] * (1 + m % 5)
    rows += [msg(100 + k, time=f"2026-05-29 0{k}:00:00", received=T0) for k in range(1, 4)]
    feed = spark.createDataFrame(rows, FEED).repartition(6)
    out = {(r.reading_time.hour, r.msg_id, r.messages) for r in loading.fed_readings(feed, nodes).collect()}
    hot = [r for r in rows if r[2] == "2026-05-29 00:00:00.000"]
    first = min(hot, key=lambda r: (r[11], r[0]))
    expected = {(0, first[0], len({r[0] for r in hot}))} | {(k, 100 + k, 1) for k in range(1, 4)}
    assert out == expected


def test_arrival_delays_between_ranks(spark):
    noon = dt.datetime(2026, 5, 1, 12)
    delays = [0.5, 10, 10, 10, 40, 3600, -5]
    feed = spark.createDataFrame([msg(i, time=f"{noon + dt.timedelta(minutes=i)}.000", received=noon + dt.timedelta(minutes=i, seconds=delay))
                                  for i, delay in enumerate(delays)], FEED)
    nodes = spark.createDataFrame([(1, 7)], "node_id long, zone_id long")
    row = loading.arrival_delay(feed, nodes).first()
    ordered = np.array(sorted(delays))
    assert (row.zone_id, row.reading_date, row.readings, row.max_delay_s) == (7, noon.date(), 7, 3600)
    assert [row.p50_delay_s, row.p95_delay_s, row.p99_delay_s] == pytest.approx([np.percentile(ordered, q) for q in (50, 95, 99)])
