"""Session helpers: a configured local session and the shared work folder.

Jobs that cut lineage or persist state write below the folder the cluster
names in ``spark.checkpoint.dir``. Only when that setting is absent on a
local master is a private temporary folder used, which suits tests and
single-machine runs.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def local_session(cores: int = 8, app_name: str = "tallyrank") -> SparkSession:
    """A local session with adaptive execution, UTC time and no web UI."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(cores))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )


def shared_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job state.

    Uses the session's checkpoint directory, or ``spark.checkpoint.dir``;
    falls back to a fresh temporary folder only on a local master.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tallyrank-ckpt-"))
        return sc.getCheckpointDir()
    raise RuntimeError(
        "set spark.checkpoint.dir to a folder shared by the cluster before running"
        " jobs that checkpoint or persist state"
    )


def work_folder(spark: SparkSession, name: str) -> str:
    """A new, unique folder below the shared root for one run of a job."""
    return f"{shared_root(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def default_parallelism(spark: SparkSession) -> int:
    return max(1, spark.sparkContext.defaultParallelism)
