"""An epsilon-kernel of every zone-day that is kept current while readings stream in.

Between batches a zone-day is only its kernel and a count of its points.  A new batch can add points to the kernel, and
points that end up inside the hull of the others leave it; since the hull never shrinks, whatever an earlier point
was covered by still covers it, and the error does not grow with the number of batches.

Each task first reduces its own rows to local kernels, so a busy zone-day reaches the task that holds its state as a few
points, not as all its readings.
"""

from __future__ import annotations

import sys
from decimal import Decimal

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout

from kernelhouse.operators import hull
from kernelhouse.schema import FEATURES

# As the hull geometry, this code travels to Python workers by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

HELD_ROWS = 200_000  # rows that a task gathers before it reduces them
FEW_ROWS = 256       # a zone-day's rows in a task are passed on as they are up to this number
_VALUES = [f"{name}_cents" for name in FEATURES]
_ROWS = "reading_id bigint, zone_id bigint, reading_date date, " + ", ".join(f"{v} bigint" for v in _VALUES) + ", points bigint"
_STATE = "points bigint, reading_id array<bigint>, " + ", ".join(f"{v} array<bigint>" for v in _VALUES)


def _local_kernels(eps: float):
    """A ``mapInPandas`` function that leaves each zone-day's local kernel; its first row counts the points."""
    def reduce_rows(held: list[pd.DataFrame]) -> pd.DataFrame:
        rows = pd.concat(held)
        many = rows.groupby(["zone_id", "reading_date"])["points"].transform("size") > FEW_ROWS
        kept = [rows[~many]]
        for _, group in rows[many].groupby(["zone_id", "reading_date"], sort=False):
            kernel = group.iloc[hull.kernel_indices(group[_VALUES].to_numpy(float), eps)].copy()
            kernel["points"] = [len(group), *[0] * (len(kernel) - 1)]
            kept.append(kernel)
        return pd.concat(kept)

    def run(batches):
        held, rows = [], 0
        for batch in batches:
            if len(batch):
                held.append(batch)
                rows += len(batch)
            if rows >= HELD_ROWS:
                yield reduce_rows(held)
                held, rows = [], 0
        if rows:
            yield reduce_rows(held)
    return run


def _updated(eps: float):
    """The state function: add a batch's points to a zone-day's kernel and return the whole kernel."""
    def run(key, batches, state):
        points, *columns = state.get if state.exists else (0, *([] for _ in range(len(_VALUES) + 1)))
        kernel = pd.DataFrame({name: np.array(column, np.int64) for name, column in zip(["reading_id", *_VALUES], columns)})
        for batch in batches:
            points += int(batch["points"].sum())
            pool = pd.concat([kernel, batch[kernel.columns]], ignore_index=True)
            kernel = pool.iloc[hull.kernel_indices(pool[_VALUES].to_numpy(float), eps, held=len(kernel))]
        state.update((points, *(kernel[name].tolist() for name in kernel.columns)))
        yield kernel.assign(zone_id=key[0], reading_date=key[1], points=points)
    return run


def moving_kernels(points: DataFrame, eps: Decimal = Decimal("0.05")) -> DataFrame:
    """The current kernel of every zone-day that a batch of the stream ``points`` touches, as update rows.

    Every kernel keeps at least ``1 - eps`` of its zone-day's width in every direction after every batch.  The local and
    the running kernel each cover points with error ``eps / 4``.  A running kernel's hull grows about changing centres, which
    at most doubles the error of each, so a width keeps at least ``(1 - eps / 2) ** 2 >= 1 - eps``.
    """
    share = float(eps) / 4
    rows = points.select("reading_id", "zone_id", "reading_date",
                         *((F.col(name) * 100).cast("long").alias(value) for name, value in zip(FEATURES, _VALUES)), F.lit(1).cast("long").alias("points"))
    kernels = (rows.mapInPandas(_local_kernels(share), _ROWS).groupBy("zone_id", "reading_date")
               .applyInPandasWithState(_updated(share), _ROWS, _STATE, "update", GroupStateTimeout.NoTimeout))
    types = {f.name: f.dataType for f in points.schema}
    return kernels.select("reading_id", "zone_id", "reading_date",
                          *((F.col(value) / F.lit(Decimal(100))).cast(types[name]).alias(name) for name, value in zip(FEATURES, _VALUES)), "points")
