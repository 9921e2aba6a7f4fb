"""Session and storage helpers shared by the jobs."""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the jobs are tuned for; callers may override any of them.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
}


# Heap of a local (single-JVM) session, small enough to leave room for Python
# workers; on a cluster executors are sized by the deployment instead.
LOCAL_DRIVER_MEMORY = "10g"


def build_session(master: str = "local[*]", app_name: str = "paygrid", **conf: str) -> SparkSession:
    """A session with the recommended settings (for local runs and tests)."""
    builder = SparkSession.builder.master(master).appName(app_name)
    defaults = {**RECOMMENDED_CONF, "spark.driver.memory": LOCAL_DRIVER_MEMORY}
    for key, value in {**defaults, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be set to shared storage. Only a ``local[...]``
    session without the setting gets a fresh local folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not re.fullmatch(r"local(\[[^\]]*\])?", spark.sparkContext.master):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        root = tempfile.mkdtemp(prefix="paygrid-checkpoints-")
        spark.conf.set("spark.checkpoint.dir", root)
    spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, never reused folder under the checkpoint root for one run."""
    root = checkpoint_root(spark)
    return f"{root}/paygrid/{purpose}-{uuid.uuid4().hex}"


def materialize(df):
    """Cut a DataFrame's lineage by writing it to the checkpoint folder.

    Used where one intermediate table feeds many statistics, so it is
    computed once and every consumer scans the written copy.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def store(df, purpose: str):
    """Write a DataFrame to a new shared folder and return a scan of it.

    Unlike a checkpoint, the scan tells the planner its size, so that a later
    join broadcasts the table only when it is small and can otherwise split
    hot keys.
    """
    path = new_work_dir(df.sparkSession, purpose)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
