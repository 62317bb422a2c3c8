"""Spark session settings for the jobs, and the shared work folder they write to."""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

# Settings every job relies on: UTC periods, adaptive execution for shuffle sizing
# and skewed keys, ANSI casts (the jobs use try_* functions where input is dirty).
# Scan splits and post-shuffle partitions both aim at 128 MB, which keeps tasks in
# executor memory; adaptive execution merges small shuffle partitions, splits skewed
# join partitions and balances the partitioned table writes.
JOB_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.files.maxPartitionBytes": "128m",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "static",
}


def build_session(
    master: str | None = None,
    app_name: str = "metropanel",
    shuffle_partitions: int | None = None,
    extra: dict[str, str] | None = None,
) -> SparkSession:
    """Return a session configured for the jobs.

    On a cluster leave ``master`` unset so the launcher decides; ``shuffle_partitions``
    should then follow the data size (roughly the largest shuffled input / 128 MB, for
    example 20000 for a few TB per stage); adaptive execution shrinks it where a stage
    is smaller.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(JOB_CONF)
    conf["spark.ui.enabled"] = "false"
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    for key, value in JOB_CONF.items():
        spark.conf.set(key, value)
    return spark


def work_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and published tables.

    It is the cluster's ``spark.checkpoint.dir`` (or the context's checkpoint
    directory). Only a local-mode session without a setting gets a fresh folder of its
    own; on a cluster the jobs stop instead of writing to a machine-local folder.
    """
    value = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not value and spark.sparkContext.master.startswith("local"):
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
        value = spark.sparkContext.getCheckpointDir()
    if not value:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    return value.rstrip("/")
