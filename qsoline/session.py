"""Session and shared-folder helpers.

Jobs that write tables or streaming checkpoints put them in the shared folder
that the cluster names in ``spark.checkpoint.dir``.  A folder is only created
here when the session names none (a local run or a test).
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(master: str | None = None, app_name: str = "qsoline",
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Create or reuse a session with the settings these jobs expect.

    Adaptive execution stays on so shuffle partitions are coalesced and skewed
    join partitions are split at run time.  Streaming state lives in RocksDB,
    off the JVM heap, so per-key running state can grow past executor memory.  The session time zone is pinned to
    UTC, although every job here computes days and hours from epoch values and
    so does not depend on it.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.ui.enabled", "false")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.streaming.stateStore.providerClass",
                       "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for job outputs and checkpoints.

    Reads ``spark.checkpoint.dir`` (or the context's checkpoint folder).  Only
    when neither is set, a fresh local folder is created and registered, which
    is what a single-machine run or a test needs.  On a cluster that is an error:
    each executor would write to a disk of its own.
    """
    sc = spark.sparkContext
    path = sc.getConf().get("spark.checkpoint.dir", None)
    if not path:
        path = sc.getCheckpointDir()
        if path:
            path = path.rsplit("/", 1)[0]
    if not path:
        if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
            raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
        path = tempfile.mkdtemp(prefix="qsoline-")
        sc.setCheckpointDir(path)
    return path


def fresh_output_dir(spark: SparkSession, job: str) -> str:
    """A new, not yet existing folder for one run of ``job`` in the shared folder."""
    base = shared_dir(spark).rstrip("/")
    return f"{base}/qsoline/{job}/{uuid.uuid4().hex}"


def join_path(root: str, name: str) -> str:
    return os.path.join(root, name) if "://" not in root else root.rstrip("/") + "/" + name
