"""Session helpers: a local session for development, and the shared folders
a job writes to (result tables, checkpoints), read from the session's
configuration so that a cluster decides where they live."""

from __future__ import annotations

import os

from pyspark.sql import SparkSession

#: Configuration key naming the folder that holds written result tables.
TABLE_ROOT_KEY = "spark.tillroll.tableRoot"


def local_session(app: str = "tillroll", cores: int | str = "*", shuffle_partitions: int = 8,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """A local session configured like the cluster jobs expect.

    Adaptive execution stays on so that joins whose measured side is small
    become broadcasts, small shuffle partitions coalesce and skewed join
    partitions split at run time. The web UI is off.
    """
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def table_root(spark: SparkSession) -> str:
    """Folder for result tables: ``spark.tillroll.tableRoot`` when set, else
    the session's warehouse directory."""
    root = spark.conf.get(TABLE_ROOT_KEY, None)
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir")
    if root.startswith("file:"):
        root = root[len("file:"):]
    return root.rstrip("/")


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    The cluster names it in ``spark.checkpoint.dir``. When nothing is set, this
    falls back to a folder beside the result tables. Away from a local master
    that needs ``spark.tillroll.tableRoot``, as the default warehouse may be a
    folder of one machine; without either this raises a ``ValueError``.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not (configured or spark.conf.get(TABLE_ROOT_KEY, None) or sc.master.startswith("local")):
        raise ValueError("set spark.checkpoint.dir to a folder that all machines of the cluster share")
    target = configured or os.path.join(table_root(spark), "_checkpoints")
    sc.setCheckpointDir(target)
    return sc.getCheckpointDir() or target


def stream_checkpoint(spark: SparkSession, name: str) -> str:
    """Checkpoint location of a named streaming query, under the session's
    ``spark.sql.streaming.checkpointLocation`` when set."""
    base = spark.conf.get("spark.sql.streaming.checkpointLocation", None)
    if not base:
        base = os.path.join(checkpoint_dir(spark), "streams")
    return f"{base.rstrip('/')}/{name}"
