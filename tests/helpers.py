"""Helpers shared by the tests: the test-data folder, comparable rows and a comparison with DuckDB."""

from __future__ import annotations

import os
from decimal import Decimal

TABLE_NAMES = (
    "sensor_zones", "sensor_nodes", "kernel_readings", "reading_feed", "calendar_days",
    "zone_limits", "base_stations", "probe_directions",
)


def data_dir(scale: str = "sf0.01") -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def normalize(value):
    if isinstance(value, float):
        return round(value, 6)
    if isinstance(value, Decimal):
        return Decimal(value).normalize() if value == value else value
    if isinstance(value, list):
        return tuple(normalize(v) for v in value)
    return value


def rows_of(df) -> list[tuple]:
    return sorted((tuple(normalize(v) for v in row) for row in df.collect()), key=repr)


def duckdb_rows(sql: str, base: str) -> tuple[list[str], list[tuple]]:
    import duckdb

    con = duckdb.connect()
    for name in TABLE_NAMES:
        path = os.path.join(base, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    rows = sorted((tuple(normalize(v) for v in row) for row in cur.fetchall()), key=repr)
    return cols, rows


def assert_same(df, sql: str, base: str) -> None:
    """The DataFrame and the DuckDB statement return the same columns and the same multiset of rows."""
    cols, expected = duckdb_rows(sql, base)
    assert df.columns == cols
    got = rows_of(df)
    assert len(got) == len(expected)
    for a, b in zip(got, expected):
        assert a == b, (a, b)
