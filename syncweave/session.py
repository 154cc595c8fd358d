"""Spark session helpers and the shared work folder.

Jobs that must cut lineage or persist a step before a side effect write their
tables under the folder named by ``spark.checkpoint.dir``.  On a cluster that
folder must be shared storage, so it is read from the session and never
invented; only a local-mode session without one gets a private folder.
"""

from __future__ import annotations

import os
import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def build_session(master: str | None = None, app_name: str = "syncweave",
                  shuffle_partitions: int | None = None, work_folder: str | None = None) -> SparkSession:
    """Create or reuse a session with UTC time and adaptive execution on.

    ``work_folder`` is the shared folder for intermediate tables.  Spark takes it
    only when a session starts, as ``spark.checkpoint.dir``.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.ui.enabled", "false"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    if work_folder:
        builder = builder.config("spark.checkpoint.dir", work_folder)
    return builder.getOrCreate()


def work_dir(spark: SparkSession) -> str:
    """Return the shared folder for checkpoints and intermediate tables.

    The folder is ``spark.checkpoint.dir`` of the session.  A local-mode
    session without one gets its own folder; any other session without one is
    an error, because a machine-local folder is not visible to executors on
    other hosts.
    """
    sc = spark.sparkContext
    base = spark.conf.get("spark.checkpoint.dir", None)
    if base:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(base)
        return base.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", sc.master or ""):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running this job")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="syncweave-"))
    return sc.getCheckpointDir().rstrip("/")


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh, unused path under the work folder for one run of a job."""
    return os.path.join(work_dir(spark), f"{label}-{uuid.uuid4().hex[:12]}")


def saved(frame: DataFrame, label: str) -> DataFrame:
    """Write a step's rows once and read them back, so that later steps and lost tasks don't repeat it."""
    path = new_run_dir(frame.sparkSession, label)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)
