"""Session settings and the shared folder that jobs write their tables to."""

from __future__ import annotations

import re
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC calendar dates, adaptive execution with
# skew-join splitting, and ANSI arithmetic (bad casts go through try_* instead).
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings the jobs assume and return the session."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)
    return spark


def shared_root(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs write intermediate and result tables below it so that a lost executor
    never takes data with it.  The folder is set by whoever starts the
    session; when it is unset the session's table warehouse is used.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        # The table warehouse is the other location every executor can reach.
        root = spark.conf.get("spark.sql.warehouse.dir", None)
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by the cluster"
        )
    return root.rstrip("/")


def workspace(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared root.

    Each call returns a new path, so runs never overwrite each other and no
    clean-up of earlier runs is needed.
    """
    return f"{shared_root(spark)}/lakeshore/{job}/{uuid.uuid4().hex}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether there is a file or folder at ``path``, on whatever file system it names."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(place)


def on_local_disk(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is on a local or mounted disk, not in a remote store."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getUri().getScheme() == "file"


def matching_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Files and folders that match ``pattern``, in order of their names; none if there are none."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(pattern)
    found = place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(place)
    return sorted(f.getPath().toString() for f in found or [])


def literal_path(path: str) -> str:
    """``path`` for a reader that would take some of its characters as a pattern."""
    return re.sub(r"([\[\]{}*?\\])", r"\\\1", path)
