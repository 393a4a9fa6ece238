"""Session construction and shared scratch locations."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """A session with UTC time, AQE and Arrow on, and the web UI off.

    ``shuffle_partitions`` overrides the cluster's own setting, which local runs may want.
    """
    builder = SparkSession.builder.master(master).appName("recweave")
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs write their snapshots, quarantines and stream checkpoints below it, so
    that every executor sees them and lost executors can be recomputed from
    durable files.
    """
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; set it to a shared folder "
            "(for example with SparkContext.setCheckpointDir) before running this job"
        )
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str, folder: str | None = None) -> str:
    """A fresh output folder for one run of ``job``.

    When ``folder`` is given it is used as is; otherwise a new folder below the
    checkpoint root is named for the job and a random run id, so a run never
    writes over data that an earlier run (or the current input) reads.
    """
    if folder:
        return folder.rstrip("/")
    return f"{checkpoint_root(spark)}/recweave/{job}/{uuid.uuid4().hex}"
