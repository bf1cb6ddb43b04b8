"""Stored count tables kept up to date by merging newly landed files.

A store is a folder of versions; each version holds the full count table
and the ledger of files merged so far::

    <store>/v000003-<run id>/table/    (key, n)              Parquet
    <store>/v000003-<run id>/ledger/   (path, modified_at)   Parquet

A run reads the newest committed version and finds the files not in its
ledger at file granularity: the distinct paths of the lines (one partial
row per file and task) minus the ledger.  That list is saved in the shared
checkpoint folder and the lines are semi-joined to it by path; adaptive
execution broadcasts a short list and splits the partition of a very large
file.  The new
lines are counted, the counts are added to the stored table with a full
outer join on the key, and the next version is written: ledger first,
table last.  The table's success marker commits the version, so a run that
stops half way leaves an uncommitted folder that readers and later runs
ignore, and rerunning merges the same files again exactly once.  A
re-ingested copy of a line of a merged file has a merged path and adds
nothing; copies within the new files are dropped by the count itself.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagtally.plans.jobs import author_counts, default_types, publication_counts, save
from tagtally.session import new_work_dir
from tagtally.sources import fs, tables
from tagtally.sources.landing import visible_lines

Counter = Callable[[DataFrame], DataFrame]
_VERSION = re.compile(r"^v(\d{6})-[0-9a-f]{32}$")

LEDGER_SCHEMA = "path STRING, modified_at TIMESTAMP"


def committed_versions(spark: SparkSession, store: str) -> list[tuple[int, str]]:
    """(number, folder) of versions whose table was fully written, oldest first."""
    found = []
    for name in fs.child_folders(spark, store):
        m = _VERSION.match(name)
        if m and fs.is_complete(spark, f"{store}/{name}/table"):
            found.append((int(m.group(1)), f"{store}/{name}"))
    return sorted(found)


def read_store(spark: SparkSession, store: str, key: str) -> DataFrame:
    """The newest committed count table (empty before the first run)."""
    versions = committed_versions(spark, store)
    if not versions:
        return spark.createDataFrame([], f"`{key}` STRING, n BIGINT")
    return spark.read.parquet(f"{versions[-1][1]}/table")


def _ledger(spark: SparkSession, store: str) -> DataFrame:
    versions = committed_versions(spark, store)
    if not versions:
        return spark.createDataFrame([], LEDGER_SCHEMA)
    return spark.read.parquet(f"{versions[-1][1]}/ledger")


def new_files(lines: DataFrame, ledger: DataFrame, landed_until=None) -> DataFrame:
    """(path, modified_at) of the files of ``lines`` that the ledger does not
    hold and whose last line had landed by ``landed_until`` (default: all)."""
    files = lines.groupBy("path").agg(F.max("modified_at").alias("modified_at"))
    if landed_until is not None:
        files = files.where(F.col("modified_at") <= F.lit(landed_until))
    return files.join(ledger.select("path"), "path", "left_anti")


def merge_new_files(lines: DataFrame, store: str, count: Counter, key: str, landed_until=None) -> str:
    """Merge the lines of files not merged yet into the stored table.

    ``lines`` are visible dump lines (path, byte_offset, modified_at, line);
    ``count`` turns lines into (key, n); ``landed_until`` (a timestamp)
    limits the run to files that had landed completely by then.  A file is
    merged with all its lines at once.  Returns the folder of the version
    written; older versions stay for readers that still use them."""
    spark = lines.sparkSession
    versions = committed_versions(spark, store)
    number = versions[-1][0] + 1 if versions else 1
    ledger = _ledger(spark, store)
    current = read_store(spark, store, key)

    fresh_paths = save(new_files(lines, ledger, landed_until), "new-files")
    added = count(lines.join(fresh_paths.select("path"), "path", "left_semi"))
    merged = (
        current.alias("a").join(added.alias("b"), key, "full_outer")
        .select(key, (F.coalesce("a.n", F.lit(0)) + F.coalesce("b.n", F.lit(0))).cast("bigint").alias("n"))
    )
    target = f"{store.rstrip('/')}/v{number:06d}-{uuid.uuid4().hex}"
    ledger.unionByName(fresh_paths).write.mode("errorifexists").parquet(f"{target}/ledger")
    merged.write.mode("errorifexists").parquet(f"{target}/table")
    return target


def landing_cutoffs(lines: DataFrame, runs: int) -> list:
    """Landing times that split the files into about ``runs`` equal runs,
    from an approximate quantile sketch of ``modified_at``."""
    seconds = lines.select(F.unix_seconds("modified_at").alias("s"))
    probs = [i / runs for i in range(1, runs)]
    cuts = seconds.approxQuantile("s", probs, 0.001) if probs else []
    return sorted(set(cuts))


def _replay(spark: SparkSession, folder: str, label: str, count: Counter, key: str,
            runs: int = 4) -> DataFrame:
    """Merge a table folder's files into a new store in ``runs`` runs split by
    landing time, as a scheduled job would over time, and return the table.

    A version made here is removed once the next one is committed."""
    store = new_work_dir(spark, label)
    lines = visible_lines(tables.bib_lines(spark, folder))
    superseded = None
    for cut in [*landing_cutoffs(lines, runs), None]:
        until = None if cut is None else F.timestamp_seconds(F.lit(int(cut)))
        version = merge_new_files(lines, store, count, key, until)
        if superseded:
            fs.remove_folder(spark, superseded)
        superseded = version
    return read_store(spark, store, key)


def author_counts_incremental(spark: SparkSession, folder: str) -> DataFrame:
    """Author counts maintained by merging each newly landed file."""
    return _replay(spark, folder, "author-counts-store", author_counts, "author")


def publication_counts_incremental(spark: SparkSession, folder: str) -> DataFrame:
    """Default record type counts maintained by merging each newly landed file."""
    types = default_types(tables.pub_types(spark, folder))
    return _replay(spark, folder, "publication-counts-store",
                   lambda lines: publication_counts(lines, types), "pub_type")
