"""Session settings and the shared working folder.

All jobs assume a UTC session: chart run labels, landing times and publish
instants are UTC, and local publish times are derived with an explicit zone.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

LOCAL_ZONE = "Asia/Kolkata"


def build_session(master: str = "local[*]", app: str = "trendstar") -> SparkSession:
    """A session configured the way every job here expects it."""
    return (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.sources.partitionOverwriteMode", "dynamic")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )


def use_utc(spark: SparkSession) -> None:
    """Pin the session zone so that instants and dates are read as UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def shared_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs that write tables or cut lineage put their output below it.  A local
    session without the setting gets a fresh folder.  On a cluster the setting
    is required, since executors do not see each other's disks.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.split("[")[0] == "local":
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        root = tempfile.mkdtemp(prefix="trendstar-")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A folder name of its own for one run of job ``name`` below the shared
    root; Spark's writers create it."""
    return f"{shared_root(spark)}/{name}/{uuid.uuid4().hex}"


def stored(frame: DataFrame, name: str) -> DataFrame:
    """``frame`` written once below the shared root and read back.

    Cuts the lineage of a table that several later steps read, so that a lost
    executor costs a read and not the work before it.  Its size is then known
    when Spark picks join strategies.
    """
    path = new_run_dir(frame.sparkSession, name)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)
