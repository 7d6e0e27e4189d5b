"""Kernel selection keeps the width law in every direction, also on degenerate groups and when sharded."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kernelhouse.operators import kernel
from kernelhouse.operators.hull import kernel_indices

POINT_SCHEMA = T.StructType([
    T.StructField("reading_id", T.LongType()), T.StructField("zone_id", T.LongType()),
    T.StructField("reading_date", T.DateType()), T.StructField("temperature_c", T.DecimalType(6, 2)),
    T.StructField("humidity_pct", T.DecimalType(5, 2)), T.StructField("pressure_hpa", T.DecimalType(7, 2)),
    T.StructField("is_kernel_node", T.BooleanType()), T.StructField("epsilon_bound", T.DecimalType(7, 5)),
    T.StructField("is_kernel_capable", T.BooleanType()), T.StructField("energy_consumed_nj", T.DecimalType(10, 4)),
])


def worst_loss(points: np.ndarray, kernel_rows: np.ndarray, directions: int = 4000, seed: int = 3) -> float:
    """Largest relative width lost over many random directions and the coordinate axes (brute force)."""
    rng = np.random.default_rng(seed)
    dirs = np.concatenate([rng.normal(size=(directions, points.shape[1])), np.eye(points.shape[1])])
    full = points @ dirs.T
    kern = points[kernel_rows] @ dirs.T
    fw = full.max(0) - full.min(0)
    kw = kern.max(0) - kern.min(0)
    ok = fw > 1e-9 * max(1.0, np.abs(points).max())
    return float((1 - kw[ok] / fw[ok]).max()) if ok.any() else 0.0


@pytest.mark.parametrize("eps", [0.01, 0.05, 0.2])
@pytest.mark.parametrize("shape", ["cloud", "sphere", "plane", "line", "single", "repeated"])
def test_width_law_on_numpy_sets(shape, eps):
    rng = np.random.default_rng(11)
    sets = {
        "cloud": rng.normal(size=(3000, 3)) @ np.array([[4, 1, 0], [0, 1, 0], [0, 0.3, 9]]) + [20, 60, 1000],
        "sphere": (lambda x: x / np.linalg.norm(x, axis=1, keepdims=True))(rng.normal(size=(2000, 3))),
        "plane": np.c_[rng.normal(size=(500, 2)), np.zeros(500)] @ np.array([[1, 2, 3], [0, 1, 1], [0, 0, 1]]),
        "line": np.outer(rng.normal(size=200), [1.0, -2.0, 0.5]) + [3, 3, 3],
        "single": np.array([[1.0, 2.0, 3.0]]),
        "repeated": np.array([[1.0, 2.0, 3.0]] * 6 + [[4.0, 2.0, 3.0]] * 3),
    }
    pts = sets[shape]
    idx = kernel_indices(pts, eps)
    assert 1 <= len(idx) <= min(len(pts), 500)
    assert worst_loss(pts, idx) <= eps + 1e-9


def _points_df(spark, pts, zone=1, day=dt.date(2026, 5, 1), eligible=None, start_id=1):
    rows = []
    for i, (t, h, p) in enumerate(pts):
        ok = True if eligible is None else bool(eligible[i])
        rows.append((start_id + i, zone, day, D(f"{t:.2f}"), D(f"{h:.2f}"), D(f"{p:.2f}"), i % 3 == 0, D("0.01000"), ok,
                     D("100.0000")))
    return spark.createDataFrame(rows, POINT_SCHEMA)


def _decimal_points(n, seed):
    rng = np.random.default_rng(seed)
    return np.round(rng.normal(size=(n, 3)) * [5, 10, 3] + [20, 60, 1000], 2)


@pytest.mark.parametrize("shards", [1, 4, 1024])
def test_spark_selection_keeps_the_law_and_ignores_partitioning(spark, shards):
    pts = np.concatenate([_decimal_points(400, 1), _decimal_points(3, 2), _decimal_points(1, 3)])
    zones = [1] * 400 + [2] * 3 + [3]
    df = _points_df(spark, pts).withColumn("zone_id", F.array(*[F.lit(z) for z in zones])[F.col("reading_id") - 1].cast("long"))
    a = {r.reading_id: r.in_kernel for r in kernel.select_kernel(df, shards=shards).collect()}
    b = {r.reading_id: r.in_kernel for r in kernel.select_kernel(df.repartition(7), shards=shards).collect()}
    assert a == b and len(a) == len(pts)
    for zone in (1, 2, 3):
        rows = np.array([i for i, z in enumerate(zones) if z == zone])
        chosen = np.array([i for i in rows if a[i + 1]])
        assert len(chosen) >= 1
        local = {int(r): k for k, r in enumerate(rows)}
        assert worst_loss(pts[rows], np.array([local[int(c)] for c in chosen])) <= 0.05 + 1e-9


def test_only_eligible_points_are_chosen(spark):
    pts = _decimal_points(200, 9)
    eligible = np.arange(200) % 2 == 0
    out = kernel.select_kernel(_points_df(spark, pts, eligible=eligible), eligible_only=True).collect()
    chosen = np.array([r.reading_id - 1 for r in out if r.in_kernel])
    assert eligible[chosen].all()
    pool = np.flatnonzero(eligible)
    local = {int(r): k for k, r in enumerate(pool)}
    assert worst_loss(pts[pool], np.array([local[int(c)] for c in chosen])) <= 0.05 + 1e-9
    none = kernel.select_kernel(_points_df(spark, pts[:5], eligible=[False] * 5), eligible_only=True).collect()
    assert not any(r.in_kernel for r in none)


def test_widths_and_audit_against_brute_force(spark):
    pts = np.array([[0.0, 0.0, 0.0], [5.0, 0.0, 0.0], [10.0, 0.0, 0.0], [10.0, 0.0, 0.0]])
    df = _points_df(spark, pts).withColumn("is_kernel_node", F.col("reading_id") <= 2)
    dirs = [(1, 1, 0, 0), (2, 0, 1, 0), (3, -1, 0, 0)]
    widths = {r.direction_id: (r.points, r.width, r.max_reading_id, r.min_reading_id)
              for r in kernel.directional_width(df, dirs).collect()}
    assert widths == {1: (4, D("10.00"), 3, 1), 2: (4, D("0.00"), 1, 1), 3: (4, D("10.00"), 1, 3)}
    audit = kernel.kernel_audit(df, dirs).collect()[0]
    assert (audit.points, audit.kernel_points, audit.worst_loss, audit.worst_direction_id) == (4, 2, 0.5, 1)
    assert audit.within_bound is False


def test_small_and_incremental_hulls_bound_the_same_solid():
    from kernelhouse.operators import hull

    rng = np.random.default_rng(5)
    for m in (4, 9, 30, 50):
        pts = rng.normal(size=(m, 3))
        small = hull._supporting_planes(pts)
        limit = hull._SMALL_HULL
        try:
            hull._SMALL_HULL = 0
            full = hull._hull3d(pts)
        finally:
            hull._SMALL_HULL = limit
        probes = rng.normal(size=(4000, 3)) * 1.2

        def inside(facets):
            normals, offsets = facets
            return ((probes @ normals.T - offsets) <= 1e-9).all(axis=1)

        assert (inside(small) == inside(full)).all()


def test_one_large_group_keeps_the_law(spark):
    pts = _decimal_points(20_000, 8)
    out = kernel.select_kernel(_points_df(spark, pts)).collect()
    chosen = np.array([r.reading_id - 1 for r in out if r.in_kernel])
    assert len(out) == len(pts)
    assert 1 <= len(chosen) <= 500
    assert worst_loss(pts, chosen) <= 0.05 + 1e-9


def test_parts_grow_with_their_group(spark, monkeypatch):
    monkeypatch.setattr(kernel, "PART", 1500)
    monkeypatch.setattr(kernel, "WHOLE", 50)
    pts = np.concatenate([_decimal_points(6000, 4), _decimal_points(200, 5)])
    df = _points_df(spark, pts).withColumn("zone_id", F.when(F.col("reading_id") <= 6000, 1).cast("long"))
    parts = {r.zone_id: r.parts for r in kernel._dealt(df, None).groupBy("zone_id").agg(F.count_distinct("_shard").alias("parts")).collect()}
    assert parts == {1: 4, None: 1}
    chosen = np.array([r.reading_id - 1 for r in kernel.select_kernel(df).collect() if r.in_kernel])
    assert worst_loss(pts[:6000], chosen[chosen < 6000]) <= 0.05 + 1e-9
    assert worst_loss(pts[6000:], chosen[chosen >= 6000] - 6000) <= 0.05 + 1e-9


def test_tradeoff_counts_what_each_bound_keeps(spark):
    # A straight line keeps its two ends, whatever the bound; every reading cost 100.
    pts = np.outer(np.arange(40.0), [1, 1, 1])
    rows = {r.epsilon: r for r in kernel.kernel_tradeoff(_points_df(spark, pts), (D("0.01"), D("0.1"))).collect()}
    assert {(r.groups, r.points, r.kernel_points, r.kernel_share_pct, r.energy_saving_pct) for r in rows.values()} == {
        (1, 40, 2, D("5.00"), D("95.00"))}
    assert set(rows) == {D("0.01000"), D("0.10000")}
    empty = kernel.kernel_tradeoff(_points_df(spark, pts).where("false"), (D("0.05"),)).collect()
    assert [(r.points, r.kernel_points, r.energy_saving_pct) for r in empty] == [(0, 0, None)]


def test_group_geometry_runs_where_the_package_is_not_installed(tmp_path):
    import os
    import subprocess
    import sys

    from pyspark import cloudpickle

    from kernelhouse.operators import hull

    reducer = hull.sorted_group_reducer(0.05, ["zone_id"], ["t", "h", "p"], ["reading_id", "zone_id"])
    blob = cloudpickle.dumps(reducer)
    script = (
        "import sys, pickle, numpy as np, pandas as pd\n"
        "f = pickle.loads(sys.stdin.buffer.read())\n"
        "rng = np.random.default_rng(0)\n"
        "pdf = pd.DataFrame({'reading_id': np.arange(60), 'zone_id': [1] * 30 + [2] * 30,\n"
        "                    't': rng.normal(size=60), 'h': rng.normal(size=60), 'p': rng.normal(size=60)})\n"
        "out = pd.concat(f(iter([pdf.iloc[:25], pdf.iloc[25:]])))\n"
        "print(sorted(set(out.zone_id)))\n"
    )
    env = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    done = subprocess.run([sys.executable, "-c", script], input=blob, cwd=tmp_path, env=env, capture_output=True, timeout=120)
    assert done.returncode == 0, done.stderr.decode()
    assert done.stdout.decode().strip() == "[1, 2]"


def test_widths_sort_no_points(spark):
    plan = kernel.directional_width(_points_df(spark, _decimal_points(20, 1)), [(1, 1, 0, 0), (2, 0, 1, -1)])
    assert "SortAggregate" not in plan._jdf.queryExecution().toString()
