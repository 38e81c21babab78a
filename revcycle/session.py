"""Spark session settings and the shared working folder.

Jobs that write tables take an explicit root folder.  When a caller does not
give one, jobs write under the cluster's shared checkpoint folder
(``spark.checkpoint.dir``), which every executor can reach; they never fall
back to a machine-local temporary folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC timestamps, adaptive execution (runtime
# broadcast choice from measured sizes, partition coalescing and skew-join
# splitting for hot providers and members).
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "3",
    "spark.sql.ansi.enabled": "true",
    "spark.ui.enabled": "false",
}


# Settings for a large cluster (hundreds of executors, tens of terabytes of
# claims).  Shuffles start wide and adaptive execution merges partitions down
# to the advisory size, so small months and large months both get sensible
# tasks; scans split files into 256 MB pieces; a partition five times the
# median and over 512 MB counts as skewed and is split for joins.  Pass as
# ``build_session(conf=SCALE_CONF)`` or set the same keys on the cluster.
SCALE_CONF = {
    "spark.sql.shuffle.partitions": "8000",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.adaptive.coalescePartitions.parallelismFirst": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "5",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "512m",
    "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "true",
    "spark.sql.autoBroadcastJoinThreshold": "64m",
}


def build_session(master: str | None = None, app_name: str = "revcycle",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the settings above plus `conf`."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    for key in ("spark.sql.session.timeZone", "spark.sql.ansi.enabled"):
        spark.conf.set(key, DEFAULT_CONF[key])
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder, from ``spark.checkpoint.dir``."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    active = spark.sparkContext.getCheckpointDir()
    if active:
        return active.rstrip("/")
    raise ValueError("spark.checkpoint.dir is not set; pass an explicit output folder")


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder under the shared folder for one run of one job."""
    return f"{shared_dir(spark)}/revcycle/{label}-{uuid.uuid4().hex[:12]}"
