"""Session defaults and the shared work folder.

The library never builds the session a caller runs in; ``local_session`` is
for tests and the command line. Jobs that write (stages, reports, stream
checkpoints) put their files under the folder named by the session's
``spark.checkpoint.dir``, which on a cluster must be shared storage visible to
every executor.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def local_session(cores: int = 8, shuffle_partitions: int | None = None) -> SparkSession:
    """A local session tuned for small data: AQE on, UI off, UTC clock."""
    parts = shuffle_partitions or cores
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName("troika")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(parts))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.parallelismFirst", "false")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.driver.memory", "8g")
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for stages and checkpoints.

    Taken from ``spark.checkpoint.dir`` or the context's checkpoint folder.
    Only a local-mode session without either gets a fresh temporary folder;
    a cluster session without one is an error, since a machine-local folder
    is invisible to other executors.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; set it to a shared folder visible to all executors"
            )
        root = tempfile.mkdtemp(prefix="troika-")
        spark.sparkContext.setCheckpointDir(root)
    return root


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the checkpoint root for one run of a job."""
    root = checkpoint_root(spark)
    return join_path(root, "troika", name, uuid.uuid4().hex)


def join_path(base: str, *parts: str) -> str:
    """Join path parts without touching URIs such as ``hdfs://`` or ``file:``."""
    out = base.rstrip("/")
    for p in parts:
        out = out + "/" + p.strip("/")
    return out


def local_path(path: str) -> str | None:
    """The local file system path behind ``path``, or None for remote storage."""
    if path.startswith("file:"):
        path = path[len("file:"):]
        while path.startswith("//"):
            path = path[1:]
        return path
    if "://" in path:
        return None
    return os.path.abspath(path)


def materialize(df):
    """Reliably checkpoint a small intermediate result and return it.

    The rows are written once under the shared checkpoint folder and the
    lineage is cut there, so later steps (and retries after a lost
    executor) read the written rows instead of recomputing the upstream
    plan.
    """
    spark = df.sparkSession
    root = checkpoint_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        # The folder may be named only as a session setting; hand it to the context too.
        spark.sparkContext.setCheckpointDir(join_path(root, "rdd"))
    return df.checkpoint(eager=True)
