"""Session construction and the per-run workspace for jobs that write tables."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Paths that jobs of this process created; only these may later be pruned.
_OWN_PATHS: set[str] = set()


def build_session(master: str | None = None, app_name: str = "tessera",
                  shuffle_partitions: int | None = None) -> SparkSession:
    """A session with the settings every job here assumes.

    Time zone UTC (business timestamps carry no zone), ANSI mode on, adaptive
    execution with partition coalescing and skew-join splitting, streaming state on
    disk, checkpoints removed once unused, and no UI server.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.ansi.enabled", "true")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.execution.arrow.pyspark.enabled", "true")
               .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
               .config("spark.sql.streaming.stateStore.providerClass",
                       "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    A cluster must name one; a local session without it gets a private
    folder so tests and laptops work out of the box.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
        if not root:
            if not sc.master.startswith("local"):
                raise RuntimeError("spark.checkpoint.dir must name a folder shared by the cluster")
            root = tempfile.mkdtemp(prefix="tessera-")
        sc.setCheckpointDir(root)
        root = sc.getCheckpointDir()
    return root


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder for the tables one job run writes; never reused."""
    path = f"{checkpoint_root(spark).rstrip('/')}/tessera-runs/{label}-{uuid.uuid4().hex[:12]}"
    _OWN_PATHS.add(path)
    return path


def owns(path: str) -> bool:
    """Whether ``path`` lies inside a folder this process created."""
    return any(path == p or path.startswith(p + "/") for p in _OWN_PATHS)
