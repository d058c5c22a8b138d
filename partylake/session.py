"""Session helpers: building a session and locating the shared work folder."""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import SparkSession


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app_name: str = "partylake",
                  extra: dict | None = None) -> SparkSession:
    """A session with UTC time, adaptive execution and no web UI."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs write their tables, staged runs and stream checkpoints below it, so
    every executor (and a restarted driver) sees the same files.
    """
    conf = spark.sparkContext.getConf()
    root = conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        current = spark.sparkContext.getCheckpointDir()
        if current:
            # getCheckpointDir() carries a per-application suffix; keep it.
            root = current
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by the cluster")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/partylake/{job}-{uuid.uuid4().hex[:12]}"


def table_dir(spark: SparkSession, table: str, base_dir: str) -> str:
    """Where a table fed from ``base_dir`` lies: the same folder in every session with this ``spark.checkpoint.dir``."""
    return f"{checkpoint_root(spark)}/partylake/{table}-{hashlib.sha256(base_dir.rstrip('/').encode()).hexdigest()[:16]}"
