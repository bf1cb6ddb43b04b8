"""Small file-system checks through Hadoop's FileSystem API.

They only look at folder metadata (existence, success markers, folder
names); no data passes through the driver.  Going through Hadoop keeps them
valid for any store Spark can write to.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

SUCCESS_MARKER = "_SUCCESS"


def _path_and_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return hpath, fs


def exists(spark: SparkSession, path: str) -> bool:
    hpath, fs = _path_and_fs(spark, path)
    return bool(fs.exists(hpath))


def is_complete(spark: SparkSession, folder: str) -> bool:
    """True when a job finished writing ``folder`` (its success marker exists)."""
    return exists(spark, f"{folder.rstrip('/')}/{SUCCESS_MARKER}")


def child_folders(spark: SparkSession, folder: str) -> list[str]:
    """Names of the sub-folders of ``folder``; empty when it does not exist."""
    hpath, fs = _path_and_fs(spark, folder)
    if not fs.exists(hpath):
        return []
    return sorted(st.getPath().getName() for st in fs.listStatus(hpath) if st.isDirectory())


def is_folder(spark: SparkSession, path: str) -> bool:
    hpath, fs = _path_and_fs(spark, path)
    return bool(fs.exists(hpath)) and bool(fs.getFileStatus(hpath).isDirectory())


def remove_folder(spark: SparkSession, folder: str) -> None:
    """Delete a folder and its files; callers pass only folders they wrote."""
    hpath, fs = _path_and_fs(spark, folder)
    fs.delete(hpath, True)


def require_absent(spark: SparkSession, path: str) -> None:
    """Fail before any work when an output folder already exists."""
    if exists(spark, path):
        raise FileExistsError(f"output folder already exists: {path}")
