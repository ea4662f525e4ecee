"""Session helpers: a configured SparkSession and per-run work folders.

Jobs that write intermediate or curated tables need a folder every executor
can reach.  On a cluster that is the shared folder named by
``spark.checkpoint.dir``; this module reads it from the session and only
falls back to a fresh local folder when the session has none (local runs and
tests).
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "martkit",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs assume.

    Adaptive execution is on so shuffle partitions coalesce for small inputs
    and skewed join partitions are split at run time; the session time zone
    is UTC so that zone-less timestamps never shift.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and work tables.

    Uses ``spark.checkpoint.dir`` when the cluster sets it; otherwise the
    checkpoint directory already registered on the context; otherwise, in local
    mode alone, creates a fresh folder and registers it, so later calls agree.
    """
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if root:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(root)
        return root.rstrip("/")
    current = sc.getCheckpointDir()
    if not current:
        if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
            raise RuntimeError(f"set {CHECKPOINT_CONF} to a folder that all executors share")
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="martkit-"))
        current = sc.getCheckpointDir()
    return current.rstrip("/")


def work_area(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the checkpoint root for one run of a job."""
    path = f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"
    if "://" not in path or path.startswith("file:"):
        os.makedirs(path.replace("file:", "", 1), exist_ok=True)
    return path


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system (local, HDFS or object store)."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path))


def path_state(spark: SparkSession, path: str) -> str:
    """Text that changes when files under ``path`` are added, removed or replaced.

    Made of the file count, their length and the time ``path`` itself last changed.
    """
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    summary = fs.getContentSummary(hadoop_path)
    return f"{summary.getFileCount()}/{summary.getLength()}/{fs.getFileStatus(hadoop_path).getModificationTime()}"


def delete_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that the caller got from :func:`work_area` in this run."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hadoop_path, True)
