"""Session and scratch-space helpers.

Jobs that write files (reports, round trips, streaming checkpoints) put them
in a fresh folder under the cluster's shared ``spark.checkpoint.dir``.  The
folder name carries a random suffix, so concurrent or repeated runs never
share or clobber each other's output.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(app_name: str = "smogscope", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """A session with adaptive execution and skew-join splitting on, UI off."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (
        builder.config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.ui.enabled", "false")
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (conf or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder: ``spark.checkpoint.dir``, or the context's checkpoint dir.

    When neither is set, a local session gets a fresh temporary folder (one
    machine, so it is shared); a cluster session raises, because a
    machine-local folder would not be visible to the executors.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="smogscope-"))
        return sc.getCheckpointDir().rstrip("/")
    raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder for one run of job ``name`` under the checkpoint root."""
    return f"{checkpoint_root(spark)}/smogscope/{name}-{uuid.uuid4().hex[:12]}"
