"""Streamed kernels keep the width law after every batch and after a restart."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict
from decimal import Decimal as D

import numpy as np

from kernelhouse.schema import READINGS
from kernelhouse.streaming import pipelines
from kernelhouse.streaming.sinks import current_rows, run_available

BATCHES = 6


def widths_lost(points: np.ndarray, kernel: np.ndarray) -> float:
    """Largest share of a width that the kernel loses, over many directions."""
    directions = np.concatenate([np.random.default_rng(4).normal(size=(3000, 3)), np.eye(3)])
    full, kept = np.ptp(points @ directions.T, axis=0), np.ptp(kernel @ directions.T, axis=0)
    return float((1 - kept[full > 1e-6] / full[full > 1e-6]).max(initial=0))


def measured(zone: int, batch: int, n: int) -> np.ndarray:
    """Points of one batch: a growing cloud, a plane, a line and a single spot, by zone."""
    rng = np.random.default_rng(10 * batch + zone)
    cloud = rng.normal(size=(n, 3)) * [3 + batch, 5, 2] + [20 + 2 * batch, 50, 1000]
    shapes = {1: cloud, 2: cloud * [1, 1, 0] + [0, 0, 990], 3: np.outer(rng.integers(0, 100, n), [1, 0.5, 2]), 4: np.full((n, 3), 7.0)}
    return np.round(shapes[zone], 2)


def test_law_holds_after_every_batch_and_restart(spark, tmp_path):
    nodes = spark.createDataFrame([(zone * 10, zone, True) for zone in (1, 2, 3, 4)], "node_id long, zone_id long, is_kernel_capable boolean")
    seen, src, out, state = defaultdict(list), str(tmp_path / "src"), str(tmp_path / "out"), str(tmp_path / "state")
    next_id = 1
    for batch in range(BATCHES):
        rows = []
        for zone in (1, 2, 3, 4):
            for t, h, p in measured(zone, batch, 300 if zone == 1 else 20):
                rows.append((next_id, zone * 10, 20260501, dt.datetime(2026, 5, 1, 23 - batch), D(f"{t:.2f}"), D(f"{h:.2f}"), D(f"{p:.2f}"),
                             False, D("0.01"), 1, D("5"), D("50")))
                seen[zone].append((t, h, p))
                next_id += 1
        rows.append((next_id, 10, 20260501, dt.datetime(2026, 5, 1), None, D("1"), D("1"), False, D("0.01"), 1, None, None))
        next_id += 1
        spark.createDataFrame(rows, READINGS).repartition(2).write.mode("append").parquet(src)
        # Each pass starts the query anew from its checkpoint, with one file per micro-batch.
        stream = spark.readStream.schema(READINGS).option("maxFilesPerTrigger", 1).parquet(src)
        run_available(pipelines.zone_kernel_stream(stream, nodes, out, state))
        kernels = defaultdict(list)
        for r in current_rows(spark, out, ["zone_id", "reading_date"]).collect():
            assert r.points == len(seen[r.zone_id])
            kernels[r.zone_id].append((float(r.temperature_c), float(r.humidity_pct), float(r.pressure_hpa)))
        assert set(kernels) == {1, 2, 3, 4}
        for zone, kernel in kernels.items():
            assert set(kernel) <= set(map(tuple, seen[zone])) and len(kernel) <= 300
            assert widths_lost(np.array(seen[zone]), np.array(kernel)) <= 0.05 + 1e-9, (batch, zone)
    assert len(kernels[4]) == 1 and len(kernels[3]) == 2
