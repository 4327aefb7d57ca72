"""Session helpers: a local session for tests and shared working folders.

Jobs that write tables (period loads, ledgers, streaming targets) need a
folder every executor can reach.  They take it from ``spark.checkpoint.dir``,
the shared folder the cluster names for checkpoints; a machine-local
temporary folder would break as soon as a task runs on another host.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

#: Lines that one task sorts or counts in memory.
LINES_PER_TASK = 500_000


def local_session(app_name: str = "kassaflow", cores: int = 8, shuffle_partitions: int = 8) -> SparkSession:
    """A local session with the settings the jobs expect (AQE on, UTC, no UI)."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.sources.partitionOverwriteMode", "dynamic")
        .getOrCreate()
    )


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder named by the session.

    A local-mode session runs every task on one machine, so when it names no
    folder a fresh temporary folder is set for it.  On a cluster the setting
    is required: the jobs must not fall back to a folder that only one
    machine can see.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root and spark.sparkContext.master.startswith("local"):
        root = ensure_checkpoint_dir(spark, tempfile.mkdtemp(prefix="kassaflow-"))
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; set it to a folder shared by all executors"
        )
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession, fallback: str) -> str:
    """Use the session's checkpoint folder, or ``fallback`` when none is set (tests)."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        spark.sparkContext.setCheckpointDir(fallback)
        spark.conf.set("spark.checkpoint.dir", fallback)
        root = fallback
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh, uniquely named folder under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/kassaflow/{label}-{uuid.uuid4().hex[:12]}"


def tasks_for(lines: DataFrame, most: int = LINES_PER_TASK) -> int:
    """Into how many parts ``lines``, a table as read, are dealt so that a part holds about ``most``; at least the session's number.

    The session's number is the same for any input, so the lines of a part, and what a
    task sorts or counts, would grow with the input.
    """
    return max(int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-lines.count() // most))
