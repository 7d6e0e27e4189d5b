"""Streaming jobs survive a stop and restart and end with the batch result."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from pyspark.sql import functions as F

from kernelhouse.plans import loading, reports
from kernelhouse.schema import FEED, READINGS
from kernelhouse.sources.seed import seed_warehouse
from kernelhouse.streaming import pipelines, sinks
from kernelhouse.streaming.sinks import appended_rows, current_rows, newest, run_available


def _drop_files(spark, df, folder, parts):
    """Write ``df`` as ``parts`` separate Parquet files, one per call, into ``folder``."""
    pieces = df.withColumn("_p", F.col("reading_id") % parts) if "reading_id" in df.columns else \
        df.withColumn("_p", F.col("msg_id") % parts)
    for p in range(parts):
        yield pieces.where(F.col("_p") == p).drop("_p").coalesce(1).write.mode("append").parquet(folder)


def _stream(spark, folder, schema):
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(folder)


def test_hourly_and_battery_streams_restart_without_double_counting(spark, tmp_path):
    wh = seed_warehouse(spark)
    src, out_h, out_b = str(tmp_path / "src"), str(tmp_path / "hourly"), str(tmp_path / "battery")
    chk_h, chk_b = str(tmp_path / "chk_h"), str(tmp_path / "chk_b")
    files = _drop_files(spark, wh.readings, src, 4)
    next(files)
    next(files)
    run_available(pipelines.hourly_trend_stream(_stream(spark, src, READINGS), wh.nodes, wh.zones, out_h, chk_h))
    run_available(pipelines.battery_status_stream(_stream(spark, src, READINGS), out_b, chk_b))
    for _ in files:
        pass
    run_available(pipelines.hourly_trend_stream(_stream(spark, src, READINGS), wh.nodes, wh.zones, out_h, chk_h))
    run_available(pipelines.battery_status_stream(_stream(spark, src, READINGS), out_b, chk_b))
    got = sorted(map(tuple, current_rows(spark, out_h, ["zone_id", "hour_bucket"]).select(
        "zone_id", "hour_bucket", "hourly_avg_temp_c", "hourly_avg_humidity_pct", "readings").collect()))
    expected = sorted(map(tuple, reports.hourly_stats(wh).select(
        "zone_id", "hour_bucket", "hourly_avg_temp_c", "hourly_avg_humidity_pct", "readings").collect()))
    assert got == expected
    battery = {r.node_id: (r.reading_id, r.battery_level_pct, r.battery_status)
               for r in current_rows(spark, out_b, ["node_id"]).collect()}
    assert battery[5] == (15, D("73.50"), "OK") and len(battery) == 10


def test_zone_energy_after_many_batches_reads_few_of_them(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(sinks, "FULL_EVERY", 3)
    src, out, chk = (str(tmp_path / name) for name in ("src", "energy", "chk"))
    nodes = spark.createDataFrame([(1, 10), (2, 20)], "node_id long, zone_id long")
    columns = "reading_id long, node_id long, reading_time timestamp_ntz, is_kernel_node boolean, energy_consumed_nj decimal(14,4)"
    # Zone 20 reports in the first file only, and node 3 is unknown.
    rows = [(1, 2, dt.datetime(2026, 5, 1), True, D("7.5"))]
    rows += [(i, 1, dt.datetime(2026, 5, 1 + i % 2, 23, 59), i < 5, D(i)) for i in range(2, 10)] + [(10, 3, dt.datetime(2026, 5, 1), True, D(1))]
    for row in rows:
        spark.createDataFrame([row], columns).coalesce(1).write.mode("append").parquet(src)
    run_available(pipelines.zone_energy_stream(_stream(spark, src, spark.read.parquet(src).schema), nodes, out, chk))
    got = {(r.zone_id, r.reading_date.day): (r.readings, r.kernel_readings, r.energy_nj)
           for r in current_rows(spark, out, ["zone_id", "reading_date"]).collect()}
    assert got == {(20, 1): (1, 1, D("7.5")), (10, 1): (4, 2, D(2 + 4 + 6 + 8)), (10, 2): (4, 1, D(3 + 5 + 7 + 9))}
    written = spark.read.parquet(out).select("_batch").distinct().count()
    assert written >= 9 and sinks.live_log(spark, out).select("_batch").distinct().count() <= 3

    # A batch that is repeated after a stop, a whole table among them, leaves the same rows.
    changed = spark.createDataFrame([(10, dt.date(2026, 5, 1), 5, 2, D(30))], sinks.live_log(spark, out).drop("_batch").schema)
    for batch in (12, 12, 13, 13):
        sinks.update_writer(out, ["zone_id", "reading_date"])(changed, batch)
    again = {(r.zone_id, r.reading_date.day): r.energy_nj for r in current_rows(spark, out, ["zone_id", "reading_date"]).collect()}
    assert again == {(20, 1): D("7.5"), (10, 1): D(30), (10, 2): D(24)}


def test_alert_stream_emits_each_alert_once(spark, tmp_path):
    wh = seed_warehouse(spark)
    limits = spark.createDataFrame([("Industrial", D("0.01000"), D("75.00"), D("40.00"))],
                                   "zone_type string, max_epsilon decimal(7,5), min_battery_pct decimal(5,2), max_temperature_c decimal(6,2)")
    src, out, chk = str(tmp_path / "src"), str(tmp_path / "alerts"), str(tmp_path / "chk")
    files = _drop_files(spark, wh.readings, src, 3)
    next(files)
    run_available(pipelines.threshold_alerts_stream(_stream(spark, src, READINGS), wh.nodes, wh.zones, limits, out, chk))
    for _ in files:
        pass
    run_available(pipelines.threshold_alerts_stream(_stream(spark, src, READINGS), wh.nodes, wh.zones, limits, out, chk))
    run_available(pipelines.threshold_alerts_stream(_stream(spark, src, READINGS), wh.nodes, wh.zones, limits, out, chk))
    got = sorted((r.reading_id, r.rule) for r in appended_rows(spark, out).collect())
    batch = sorted((r.reading_id, r.rule) for r in pipelines.alert_rows(wh.readings, wh.nodes, wh.zones, limits).collect())
    assert got == batch
    assert ("epsilon" in {r for _, r in got}) and len(got) == len(set(got))


def test_ingest_stream_matches_the_batch_load(spark, tmp_path):
    wh = seed_warehouse(spark)
    fact = str(tmp_path / "fact")
    loading.write_fact_partitioned(wh.readings, fact)
    t0 = dt.datetime(2026, 5, 1, 12, 0)
    # Raw radio messages made up for the test.
    rows = [(i, 1 + i % 10, f"2026-05-01 1{i % 3}:00:0{i % 7}", "20.5", "50", "1000", True, "0.01", 1, "100", "90",
             t0 + dt.timedelta(seconds=i)) for i in range(1, 41)]
    rows += [(41, 1, "2026-05-01 08:00:00", "1", "1", "1", True, "0.01", 1, "1", "1", t0), (42, 99, "x", None, None, None,
             None, None, None, None, None, t0)]
    feed = spark.createDataFrame(rows, FEED)
    src = str(tmp_path / "feed")
    files = _drop_files(spark, feed, src, 3)
    next(files)
    args = (wh.nodes, fact, str(tmp_path / "ingested"), str(tmp_path / "quarantine"), str(tmp_path / "chk"))
    run_available(pipelines.ingest_feed_stream(_stream(spark, src, FEED), *args))
    for _ in files:
        pass
    run_available(pipelines.ingest_feed_stream(_stream(spark, src, FEED), *args))
    got = loading.read_fact(spark, fact).where("reading_id > 20")
    ids = [r.reading_id for r in got.collect()]
    assert len(ids) == len(set(ids)) and min(ids) > 20
    cols = [c for c in READINGS.fieldNames() if c != "reading_id"]
    expected = loading.new_readings(feed, wh.nodes, wh.readings).select(*cols)
    assert sorted(map(tuple, got.select(*cols).collect())) == sorted(map(tuple, expected.collect()))
    assert appended_rows(spark, str(tmp_path / "quarantine")).count() == 1


def test_ingest_stream_takes_the_earliest_arrival_whatever_the_batches(spark, tmp_path):
    wh = seed_warehouse(spark)
    fact, src = str(tmp_path / "fact"), str(tmp_path / "feed")
    loading.write_fact_partitioned(wh.readings, fact)
    t0 = dt.datetime(2026, 5, 1, 12, 0)
    args = (wh.nodes, fact, str(tmp_path / "arrivals"), str(tmp_path / "quarantine"), str(tmp_path / "chk"))
    # Raw radio messages made up for the test: three for one node and time, the latest arrival first.
    rows = [(i, node, time, temperature, "50", "1000", True, "0.01", 1, "100", "90", t0 + dt.timedelta(minutes=after))
            for i, node, time, temperature, after in [
                (1, 2, "2026-05-01 10:00:00", "99", 9), (2, 3, "2026-05-02 10:00:00", "7", 5),
                (3, 2, "2026-05-01 10:00:00", "20", 1), (4, 2, "2026-05-01 10:00:00", "55", 4),
                (5, 1, "2026-05-01 08:00:00", "1", 0), (6, 3, "2026-05-02 10:00:00", "8", 6)]]
    for row in rows:
        spark.createDataFrame([row], FEED).coalesce(1).write.mode("append").parquet(src)
        run_available(pipelines.ingest_feed_stream(_stream(spark, src, FEED), *args))
    stored = {r.reading_id: r for r in loading.read_fact(spark, fact).collect()}
    assert len(stored) == 22 and [stored[i].temperature_c for i in (21, 22)] == [D("20.00"), D("7.00")]
    assert stored[1] == next(r for r in wh.readings.collect() if r.reading_id == 1)
    log = newest(spark.read.parquet(args[2]), ["reading_id"]).select(*READINGS.fieldNames()).collect()
    assert {r.reading_id: r for r in log} == {i: stored[i] for i in (21, 22)}


def test_appending_again_after_a_stop_adds_only_what_is_missing(spark, tmp_path):
    wh = seed_warehouse(spark)
    fact = str(tmp_path / "fact")
    loading.write_fact_partitioned(wh.readings.where("reading_id <= 15"), fact)
    loading.append_once(wh.readings.where("reading_id > 12"), fact)
    assert sorted(r.reading_id for r in loading.read_fact(spark, fact).collect()) == list(range(1, 21))
