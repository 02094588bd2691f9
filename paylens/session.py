"""Session settings the jobs rely on, and the shared folder they write to."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Event times carry no zone in the feeds and are read as UTC.
SESSION_TIME_ZONE = "UTC"

# Settings that keep plans adaptive and skew-tolerant: AQE re-plans joins at
# runtime (a small merchant dimension becomes a broadcast join once its real
# size is known), splits skewed join partitions (a hot merchant) and coalesces
# small shuffle partitions.
ADAPTIVE_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
}


# Bytes of Parquet that one task reads, at most. Feeds are packed well: a task that
# sorts its share holds about seven times its size, whatever the size of the feed.
SPLIT_BYTES = 2**25


def prepare(spark: SparkSession) -> SparkSession:
    """Pin the session zone to UTC, make sure adaptive execution is on and bound
    what one task reads."""
    spark.conf.set("spark.sql.session.timeZone", SESSION_TIME_ZONE)
    spark.conf.set("spark.sql.files.maxPartitionBytes", SPLIT_BYTES)
    for key, value in ADAPTIVE_SETTINGS.items():
        spark.conf.set(key, value)
    return spark


def shared_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs write their tables and checkpoints below it. Only a local session with
    no such setting gets a fresh folder of its own (as in tests); a cluster
    session without one is an error, because a machine-local folder is not
    visible to other executors.
    """
    conf = spark.sparkContext.getConf()
    root = conf.get("spark.checkpoint.dir", None) or spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    master = conf.get("spark.master", "")
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir must name a shared folder for the tables this job writes"
        )
    root = tempfile.mkdtemp(prefix="paylens-")
    spark.conf.set("spark.checkpoint.dir", root)
    spark.sparkContext.setCheckpointDir(root + "/rdd-checkpoints")
    return root


def new_run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job under the shared root."""
    return f"{shared_root(spark)}/paylens/{job}-{uuid.uuid4().hex[:12]}"
