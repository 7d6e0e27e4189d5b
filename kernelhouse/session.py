"""Session construction and the shared working folder.

Jobs that write tables or streaming checkpoints put them under the cluster's shared checkpoint folder,
named by ``spark.checkpoint.dir``.  The setting is read from the session; a local session without it gets a
fresh folder of its own so that tests and single-machine runs work unchanged.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings that every job relies on: wall-clock timestamps carry no zone, and adaptive execution
# re-plans joins and coalesces or splits skewed shuffle partitions at runtime.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "kernelhouse", master: str | None = None, **conf: str) -> SparkSession:
    """Create or reuse a session with the library's defaults; keyword settings override them."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **{k.replace("__", "."): v for k, v in conf.items()}}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    Reads ``spark.checkpoint.dir`` (or the context's checkpoint folder).  Only a local-mode session with
    neither set gets a new private folder; a cluster session must name a shared one.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(root)
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    root = tempfile.mkdtemp(prefix="kernelhouse-")
    spark.conf.set("spark.checkpoint.dir", root)
    sc.setCheckpointDir(root)
    return root


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A new sub-folder of the shared checkpoint folder for one run of one job; writing to it creates it."""
    return f"{checkpoint_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"
