"""Session settings and the shared work folder used for job outputs."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: adaptive execution re-plans joins at run
# time (broadcast only when the measured side is small, split skewed
# partitions), and timestamps are handled without a session zone shift.  The
# JVM never compiles methods over 8000 bytes, such as those that fill dozens of
# term columns at once, so Spark is told to split these into smaller ones.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.codegen.hugeMethodLimit": "8000",
    "spark.sql.session.timeZone": "UTC",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings the jobs expect and return the session."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)
    return spark


def work_dir(spark: SparkSession) -> str:
    """The shared folder named by the session's checkpoint directory.

    Jobs write their outputs and streaming progress below it, so it must be
    a location every executor can reach (for example an object store).
    """
    directory = spark.sparkContext.getCheckpointDir()
    if not directory:
        conf_dir = spark.conf.get("spark.checkpoint.dir", None)
        if conf_dir:
            spark.sparkContext.setCheckpointDir(conf_dir)
            directory = spark.sparkContext.getCheckpointDir()
    if not directory:
        raise RuntimeError(
            "set spark.checkpoint.dir (or SparkContext.setCheckpointDir) to a shared folder"
        )
    return directory.rstrip("/")


def new_output_dir(spark: SparkSession, job: str) -> str:
    """A fresh, never reused folder for one run of a job."""
    return f"{work_dir(spark)}/termgrid/{job}/{uuid.uuid4().hex}"
