"""Registry versions start and end with the loads that change them, and readings count for the version in force."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest

from kernelhouse.plans import history
from kernelhouse.schema import NODES

MARCH, APRIL, MAY, JUNE = (dt.date(2026, month, 1) for month in (3, 4, 5, 6))


def registry(spark, *nodes):
    return spark.createDataFrame([(n, code, zone, D("1.5"), D("2.5"), capacity, True) for n, code, zone, capacity in nodes], NODES)


def test_versions_and_their_readings(spark, tmp_path):
    path = str(tmp_path / "nodes")
    first = registry(spark, (1, "a", 10, None), (2, "b", 10, 3000), (3, "c", 10, 3000))
    history.load_registry_version(first, MARCH, path)
    # Node 1 stays as it is, node 2 moves, node 3 goes.
    moved = registry(spark, (1, "a", 10, None), (2, "b", 20, 3000))
    history.load_registry_version(moved, APRIL, path)
    history.load_registry_version(moved, MAY, path)
    last = registry(spark, (1, "A", 10, None), (2, "b", 20, 3000), (3, "c", 10, 3000))
    history.load_registry_version(last, JUNE, path)
    history.load_registry_version(last, JUNE, path)
    with pytest.raises(ValueError):
        history.load_registry_version(first, MAY, path)

    versions = history.node_versions(spark, path)
    assert set(NODES.fieldNames()) <= set(versions.columns)
    readings = spark.createDataFrame(
        [(2, dt.datetime(2026, 3, 31, 23, 59, 59), D("1.5")), (2, dt.datetime(2026, 4, 1), D("2.5")), (2, dt.datetime(2026, 4, 1), None),
         (3, dt.datetime(2026, 4, 15), D("9")), (3, dt.datetime(2026, 6, 1), None), (1, dt.datetime(2026, 2, 1), D("7")), (4, dt.datetime(2026, 4, 1), D("7"))],
        "node_id long, reading_time timestamp_ntz, energy_consumed_nj decimal(10,4)")
    got = [tuple(r) for r in history.readings_per_version(versions, readings).collect()]
    assert sorted(got) == [
        (1, MARCH, JUNE, 10, 0, None), (1, JUNE, None, 10, 0, None),
        (2, MARCH, APRIL, 10, 1, D("1.5")), (2, APRIL, None, 20, 2, D("2.5")),
        (3, MARCH, APRIL, 10, 0, None), (3, JUNE, None, 10, 1, None)]
