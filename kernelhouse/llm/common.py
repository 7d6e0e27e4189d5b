"""Helpers shared by the text operators: table access, checkpoints and small graph routines for tasks."""

from __future__ import annotations

import uuid

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructField, StructType

from kernelhouse.session import checkpoint_root

# Words are maximal runs of bytes other than ASCII white space; ``bytes.split()`` cuts at exactly these bytes.
WORD = "[^\\x20\\x09-\\x0D]+"


def read(spark: SparkSession, base: str, name: str) -> DataFrame:
    """One stored table; the path is left to Spark's reader, so any file system works."""
    return spark.read.parquet(f"{base.rstrip('/')}/{name}.parquet")


def materialize(df: DataFrame) -> DataFrame:
    """``df`` as a table written to the shared checkpoint folder: a lost executor costs no recomputation."""
    path = f"{checkpoint_root(df.sparkSession)}/table-{uuid.uuid4().hex}"
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def uniform(*columns) -> Column:
    """A number from 0 up to 1 that depends on ``columns`` alone, fine enough to draw any share of any table."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 11) / F.lit(float(1 << 53))


def with_fields(df: DataFrame, **kinds: str) -> StructType:
    """``df``'s schema with further fields; the DataFrame's own is left alone."""
    return StructType([*df.schema.fields, *(StructField(name, DataType.fromDDL(kind)) for name, kind in kinds.items())])


def unused_name(df: DataFrame, name: str) -> str:
    """``name``, lengthened until ``df`` has no such column in any case."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def as_bytes(column) -> list[bytes | None]:
    """An Arrow text column as UTF-8 bytes, without decoding it."""
    import pyarrow as pa

    return column.cast(pa.large_binary()).to_pylist()


def local_components(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest node reachable from each of ``n`` nodes over edges ``a[i] - b[i]``."""
    label = np.arange(n)
    while True:
        la, lb = label[a], label[b]
        apart = la != lb
        if not apart.any():
            return label
        a, b, la, lb = a[apart], b[apart], la[apart], lb[apart]
        low = np.minimum(la, lb)
        np.minimum.at(label, np.maximum(la, lb), low)
        while True:
            jumped = label[label]
            if np.array_equal(jumped, label):
                break
            label = jumped
