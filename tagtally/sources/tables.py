"""Readers for the ingest tables kept as Parquet, one folder per table set.

* ``bib_lines``: one row per line read from the landing folder
  (path, byte_offset, modified_at, line), with re-ingested copies and lines
  of temporary files still in it.
* ``count_lines``: lines of count files written by earlier count runs
  (path, byte_offset, line).
* ``pub_types``: the record types (pub_type, in_default).

Only the columns a query uses are read: Spark prunes the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tagtally.session import new_work_dir
from tagtally.sources import fs

TASK_ROWS = 250_000  # dump lines that one task sorts or groups
SHUFFLE_ROWS = 1_000_000  # dump lines behind one part of a later shuffle, which moves fewer and shorter rows
SHUFFLE_PARTS = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"

# What one task reads at most, of files and of shuffled rows, and Spark's own defaults for it.
TASK_BYTES = {
    "spark.sql.files.maxPartitionBytes": ("32m", "134217728b"),
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": ("16m", "67108864b"),
}


def bound_tasks(spark: SparkSession) -> None:
    """Give tasks at most a quarter of the data that Spark gives them, unless the session chose a size.

    The dump is compressed tenfold and more, and a task that sorts or groups
    holds its rows unpacked, so Spark's own sizes come to gigabytes a task on
    large tables.  Smaller tasks do the same work in more pieces."""
    for setting, (size, default) in TASK_BYTES.items():
        if spark.conf.get(setting) == default:
            spark.conf.set(setting, size)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    bound_tasks(spark)
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def bib_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "bib_lines")


def count_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "count_lines")


def pub_types(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "pub_types")


def tasks_for(spark: SparkSession, rows: int) -> int:
    """The number of tasks for a shuffle of ``rows`` rows that are sorted or grouped.

    A task gets about ``TASK_ROWS`` rows, so its memory stays the same for
    tables of any size; small tables still use every core.  What these tasks
    make is shuffled again by later steps, so those are spread as well."""
    spread_shuffles(spark, rows)
    return max(spark.sparkContext.defaultParallelism, -(-rows // TASK_ROWS))


def spread_shuffles(spark: SparkSession, rows: int) -> None:
    """Let shuffles start with a part for every ``SHUFFLE_ROWS`` rows of the table, if that is more than the session has.

    With a fixed number of parts, each would grow with the table, and so would
    the memory of the task that groups or joins it.  Spark merges small parts."""
    parts = -(-rows // SHUFFLE_ROWS)
    if parts > int(spark.conf.get(SHUFFLE_PARTS, None) or spark.conf.get("spark.sql.shuffle.partitions")):
        spark.conf.set(SHUFFLE_PARTS, str(parts))


def save(df: DataFrame, label: str = "saved") -> DataFrame:
    """Write ``df`` once as a Parquet table in a new folder of the shared
    checkpoint folder and return the table read back.

    Every later use reads the written files instead of recomputing ``df``,
    a lost executor cannot lose them, and a failing row (a malformed line)
    fails here, before anything else is written."""
    spark = df.sparkSession
    folder = new_work_dir(spark, label)
    df.write.mode("errorifexists").parquet(folder)
    return spark.read.parquet(folder)


class WorkTables:
    """The intermediate tables of one job, saved in the shared folder by name.

    A table that takes the name of an earlier one replaces it, so a job in
    rounds holds two rounds at most."""

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.folders: dict[str, str] = {}

    def put(self, name: str, df: DataFrame) -> DataFrame:
        folder = new_work_dir(self.spark, name)
        df.write.mode("errorifexists").parquet(folder)
        self.drop(name)
        self.folders[name] = folder
        return self.spark.read.parquet(folder)

    def drop(self, *names: str) -> None:
        """Remove tables that nothing reads any more."""
        for name in names:
            if name in self.folders:
                fs.remove_folder(self.spark, self.folders.pop(name))
