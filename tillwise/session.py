"""Session helpers: the shared working folder and a default session for the CLI."""

from __future__ import annotations

import os

from pyspark.sql import SparkSession

PACKAGE_FOLDER = "tillwise"


def work_dir(spark: SparkSession) -> str:
    """Shared folder for written tables, model stores, stream progress and checkpoints.

    It is the cluster's ``spark.checkpoint.dir``. Jobs never fall back to a
    machine-local folder, because executors on other hosts must see the files.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder every executor can reach")
    return folder.rstrip("/")


def job_dir(spark: SparkSession, *parts: str) -> str:
    """A folder under the working folder, for one job's outputs."""
    return "/".join([work_dir(spark), PACKAGE_FOLDER, *parts])


def ensure_checkpoint_dir(spark: SparkSession, folder: str) -> str:
    """Use ``folder`` as the checkpoint folder only when the session has none."""
    current = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if current:
        return current
    spark.sparkContext.setCheckpointDir(folder)
    return spark.sparkContext.getCheckpointDir()


def build_session(app_name: str = "tillwise", master: str | None = None) -> SparkSession:
    """A session with the settings the jobs assume: UTC clock, AQE and Arrow on."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (
        builder.config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
    )
    checkpoint = os.environ.get("TILLWISE_CHECKPOINT_DIR")
    if checkpoint:
        builder = builder.config("spark.checkpoint.dir", checkpoint)
    return builder.getOrCreate()


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists, through the cluster's Hadoop file system (any scheme)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def is_complete_table(spark: SparkSession, path: str) -> bool:
    """A table folder whose writing job finished (it holds Spark's _SUCCESS marker)."""
    return path_exists(spark, f"{path.rstrip('/')}/_SUCCESS")


def list_dir(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries of a folder (empty when it does not exist)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hpath))
