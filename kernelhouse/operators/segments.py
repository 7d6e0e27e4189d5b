"""Splitting a time series into stretches of constant level."""

from __future__ import annotations

import sys

import numpy as np
from pyspark import cloudpickle

# Runs inside Python workers, which need not have this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def level_starts(values: np.ndarray, shortest: int) -> list[int]:
    """Where the levels of a series start, each at least ``shortest`` values long.

    The split minimizes the squared deviations from the levels' means plus ``2 v ln(n)`` a level, where ``v`` is half the
    mean squared step between successive values: a change must lower the deviations by more than noise would.  Ties go to
    fewer levels, then to the earlier start where they first differ.
    """
    n = len(values)
    if n < 2 * shortest:
        return [0] if n else []
    values = values - values.mean()
    price = np.mean(np.diff(values) ** 2) * np.log(n)
    total = np.concatenate([[0.0], np.cumsum(values)])
    squares = np.concatenate([[0.0], np.cumsum(values ** 2)])
    slack = 1e-9 * (squares[-1] + price)
    # From each start, the least cost of the rest of the series, its levels and where the next one starts.
    cost, levels, following = np.full(n + 1, np.inf), np.zeros(n + 1, int), np.full(n + 1, n)
    cost[n] = 0.0
    for start in range(n - shortest, -1, -1):
        ends = np.arange(start + shortest, n + 1)
        spread = squares[ends] - squares[start] - (total[ends] - total[start]) ** 2 / (ends - start)
        costs = np.maximum(spread, 0) + price + cost[ends]
        near = ends[costs <= costs.min() + slack]
        best = near[np.argmin(levels[near])]
        cost[start], levels[start], following[start] = costs[best - start - shortest], levels[best] + 1, best
    starts = [0]
    while (nxt := int(following[starts[-1]])) < n:
        starts.append(nxt)
    return starts


def level_rows(shortest: int, columns: list[str]):
    """A ``applyInPandas`` function: one row per level of a zone's series of ``hour`` and ``mean``."""
    import pandas as pd

    def run(key, series):
        series = series.sort_values("hour")
        values = series["mean"].to_numpy(float)
        starts = level_starts(values, shortest)
        ends = [*starts[1:], len(values)]
        means = [float(values[a:b].mean()) for a, b in zip(starts, ends)]
        hours = series["hour"].to_numpy()
        return pd.DataFrame({
            "zone_id": key[0], "level_start": hours[starts], "level_end": hours[np.array(ends) - 1],
            "hours": [b - a for a, b in zip(starts, ends)], "mean_energy_nj": means,
            "change_nj": [None, *(b - a for a, b in zip(means, means[1:]))]})[columns]
    return run
