"""Spark session settings and the shared work folder.

Jobs that write intermediate or published files (count files, rankings,
stream checkpoints, stored tables) put them under the cluster's shared
checkpoint folder, ``spark.checkpoint.dir``, so that every executor can read
them and a lost executor does not lose them.  The folder is read from the
session; :func:`build_session` sets one only when the caller gives it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings that suit these jobs at any scale: adaptive execution re-plans
# joins and partition counts at run time, splits skewed partitions, zstd
# shrinks shuffle blocks of repeated file paths by about a third against
# lz4, and the RocksDB state store keeps streaming state off the JVM heap.
RECOMMENDED_CONF = {
    "spark.io.compression.codec": "zstd",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.ui.enabled": "false",
}


def build_session(
    app_name: str = "tagtally",
    master: str | None = None,
    shuffle_partitions: int | None = None,
    checkpoint_dir: str | None = None,
    extra_conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with :data:`RECOMMENDED_CONF`.

    ``checkpoint_dir`` is applied only when the session has none yet; on a
    cluster the shared folder comes from the cluster's own configuration."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(extra_conf or {})}.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    if checkpoint_dir and not spark.conf.get("spark.checkpoint.dir", None):
        spark.conf.set("spark.checkpoint.dir", checkpoint_dir)
    if checkpoint_dir and spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, from ``spark.checkpoint.dir``.

    Where that is unset, a folder in the warehouse serves, which executors
    share as well."""
    folder = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
        or f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_work"
    )
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(folder)
    return folder.rstrip("/")


_work_dirs: list[str] = []  # made by this process


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh, not yet existing folder under the shared folder, for one run."""
    _work_dirs.append(f"{shared_dir(spark)}/tagtally/{label}-{uuid.uuid4().hex}")
    return _work_dirs[-1]


def take_work_dirs() -> list[str]:
    """The work folders that this process has made since the last call."""
    taken = _work_dirs.copy()
    _work_dirs.clear()
    return taken
