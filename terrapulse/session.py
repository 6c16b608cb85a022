"""Session settings the jobs rely on, and the shared folder for durable state."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def checkpoint_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as named by spark.checkpoint.dir.

    Jobs that keep state or cut lineage write below it. It must be a shared
    file system path on a cluster, so the jobs never invent a local one.
    """
    path = spark.sparkContext.getCheckpointDir()
    if not path:
        path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; set it to a shared folder for job state"
        )
    return path.rstrip("/")


def fresh_state_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder below the checkpoint folder for one run's state."""
    return f"{checkpoint_dir(spark)}/{purpose}/{uuid.uuid4().hex}"


def shuffle_parts(spark: SparkSession) -> int:
    """The session's number of shuffle partitions, for rows that pack so tightly that partitions merged by bytes would hold too many."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def builder(
    app_name: str = "terrapulse", master: str | None = None, shuffle_partitions: int | None = 8
):
    """Session builder with the settings the jobs are tuned for.

    Adaptive execution re-plans joins and shuffle partition counts from the
    sizes it measures at run time, and splits skewed join partitions.
    shuffle_partitions None leaves the cluster's own setting in place.
    """
    b = SparkSession.builder.appName(app_name)
    if master:
        b = b.master(master)
    if shuffle_partitions is not None:
        b = b.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return (
        b.config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.sources.partitionOverwriteMode", "dynamic")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
