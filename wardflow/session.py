"""Session helpers: time zone, working folders for checkpoints and sinks."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

UTC = "UTC"


def use_utc(spark: SparkSession) -> None:
    """All instants in this library are UTC; pin the session zone so that
    ``to_date``, ``date_trunc`` and time literals agree with that."""
    spark.conf.set("spark.sql.session.timeZone", UTC)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be set (a shared file system or object store).
    Only a local-mode session without the setting gets a fresh temporary
    folder, which is then registered so later calls agree.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local[") and master != "local":
        raise RuntimeError(
            "spark.checkpoint.dir is not set; set it to a folder every executor can reach"
        )
    root = tempfile.mkdtemp(prefix="wardflow-ckpt-")
    spark.conf.set("spark.checkpoint.dir", root)
    spark.sparkContext.setCheckpointDir(root)
    return root


def work_dir(spark: SparkSession, name: str, fresh: bool = True) -> str:
    """A folder under the checkpoint root for one job's sinks and state.

    ``fresh`` gives a new sub-folder per call, so a run never clears or reuses
    another run's files; pass ``fresh=False`` to resume a named job.
    """
    base = f"{checkpoint_root(spark)}/wardflow/{name}"
    if fresh:
        base = f"{base}/run-{uuid.uuid4().hex[:12]}"
    return base
