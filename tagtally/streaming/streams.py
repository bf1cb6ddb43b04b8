"""Counts kept current while dump lines land, as Structured Streaming jobs.

Each job reads newly landed line files (Parquet rows of the ingest table,
``path, byte_offset, modified_at, line``) as a file stream, drops temporary
files, drops re-ingested copies with streaming deduplication on
(path, byte_offset), and keeps its counts in Spark's state store.  After
every micro-batch the full current result is published as a new snapshot
folder named after the batch id.

Exactly once: the stream's checkpoint records which files each batch read
and which batches committed; a restarted job replays the last uncommitted
batch with the same id, and the snapshot of a batch id is written with
overwrite, so a replay replaces its own partial output instead of adding
to it.  Late files are never dropped: no watermark limits the state.  The
deduplication state holds one key per landed tagged line; the RocksDB
state store (:func:`keep_state_on_disk`) keeps it on local disk with
checkpointed changes, split over the shuffle partitions the query was first
started with, so a stream meant for a large cluster is first started with
a matching ``spark.sql.shuffle.partitions``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagtally.functions.text import utc_day
from tagtally.operators.ranking import top_distinct_counts
from tagtally.operators.tags import extract_first_element, match_end_tags
from tagtally.plans.bibliography import LANDED_LINES_SQL, type_mentions_sql
from tagtally.plans.jobs import default_types
from tagtally.session import new_work_dir
from tagtally.sources import fs, tables
from tagtally.sources.landing import LINE_KEY, LINE_SCHEMA, visible_lines

Publish = Callable[[DataFrame], DataFrame]


def read_line_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None,
                     file_glob: str | None = None) -> DataFrame:
    """Landed line files (a folder of Parquet files) as a stream; with
    ``file_glob`` only file names matching it are read."""
    reader = spark.readStream.schema(LINE_SCHEMA).format("parquet")
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(source)


def read_dump_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None,
                     file_glob: str | None = None) -> DataFrame:
    """Dump files landing in a folder, as a stream of (path, modified_at,
    line).  Files are read as text, decompressed by extension; files named
    ``_*`` or ``.*`` are skipped, and each new file is read once, so the
    stream holds no copies to drop."""
    reader = spark.readStream.format("text")
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(source).select(
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_modification_time").alias("modified_at"),
        F.make_valid_utf8(F.col("value")).alias("line"),
    )


def _once(df: DataFrame, *per: str) -> DataFrame:
    """Drop re-ingested copies of ingest-table lines; lines read from dump
    files carry no offsets and have none."""
    if "byte_offset" not in df.columns:
        return df
    return df.dropDuplicates([*LINE_KEY, *per])


# --- stateful transformations of the line stream ----------------------------------

def publication_count_state(stream: DataFrame, types) -> DataFrame:
    """(pub_type, n) over every landed line so far."""
    mentions = match_end_tags(visible_lines(stream), types)
    return _once(mentions, "pub_type").groupBy("pub_type").agg(
        F.count(F.lit(1)).alias("n"))


def author_count_state(stream: DataFrame) -> DataFrame:
    """(author, n) over every landed tagged line so far."""
    mentions = extract_first_element(visible_lines(stream), "author")
    return _once(mentions).groupBy("author").agg(F.count(F.lit(1)).alias("n"))


def daily_publication_state(stream: DataFrame, types) -> DataFrame:
    """(day, pub_type, n) by the UTC day each line's file landed."""
    lines = visible_lines(stream).withColumn("day", utc_day("modified_at"))
    mentions = match_end_tags(lines, types, carry=["day"])
    return _once(mentions, "pub_type").groupBy("day", "pub_type").agg(
        F.count(F.lit(1)).alias("n"))


def daily_author_state(stream: DataFrame) -> DataFrame:
    """(day, author, n): tagged lines per landing day and author."""
    lines = visible_lines(stream).withColumn("day", utc_day("modified_at"))
    mentions = extract_first_element(lines, "author", carry=["day"])
    return _once(mentions).groupBy("day", "author").agg(
        F.count(F.lit(1)).alias("n"))


def daily_author_summary(state: DataFrame) -> DataFrame:
    """(day, tagged_lines, authors) from the per-day author counts."""
    return state.groupBy("day").agg(
        F.sum("n").cast("bigint").alias("tagged_lines"),
        F.count(F.lit(1)).alias("authors"),
    )


# --- running and publishing ----------------------------------------------------------

def snapshot_folder(work: str) -> str:
    return f"{work.rstrip('/')}/published"


STATE_STORE_PROVIDER = "spark.sql.streaming.stateStore.providerClass"
IN_MEMORY_STATE = "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"
DISK_STATE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def keep_state_on_disk(spark: SparkSession) -> None:
    """Use the RocksDB state store unless the session chose a store itself.

    The deduplication state holds one key per landed line, far more than
    an executor heap holds at scale; RocksDB keeps it on local disk and
    checkpoints its changes.  A restarted query keeps the store its
    checkpoint was started with."""
    if spark.conf.get(STATE_STORE_PROVIDER) == IN_MEMORY_STATE and spark.conf.isModifiable(STATE_STORE_PROVIDER):
        spark.conf.set(STATE_STORE_PROVIDER, DISK_STATE)


def run_published(state: DataFrame, work: str, publish: Publish | None = None,
                  available_now: bool = True, keep_snapshots: int = 2):
    """Run a stateful stream in complete mode, publishing ``publish(state)``
    after every batch as ``<work>/published/batch-<id>``.

    The checkpoint lives in ``<work>/checkpoint``; running again with the
    same ``work`` resumes where the last run stopped.  Of the snapshots a
    run publishes, the newest ``keep_snapshots`` stay (all with 0); older
    ones it published itself are removed, earlier runs' are left alone.  With
    ``available_now`` the call processes every file present and returns."""
    out = snapshot_folder(work)
    keep_state_on_disk(state.sparkSession)

    written: list[str] = []

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        folder = f"{out}/batch-{batch_id:012d}"
        if publish:
            # a derived result may read the batch more than once; keep it so
            # the stateful part of the batch runs once
            kept = batch.persist(StorageLevel.MEMORY_AND_DISK)
            publish(kept).write.mode("overwrite").parquet(folder)
            kept.unpersist()
        else:
            batch.write.mode("overwrite").parquet(folder)
        # keep the newest snapshots; older ones this run wrote are removed
        if folder not in written:
            written.append(folder)
        while keep_snapshots and len(written) > keep_snapshots:
            fs.remove_folder(batch.sparkSession, written.pop(0))

    writer = (
        state.writeStream.outputMode("complete")
        .foreachBatch(write_batch)
        .option("checkpointLocation", f"{work.rstrip('/')}/checkpoint")
    )
    if available_now:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        return query
    return writer.start()


def latest_snapshot(spark: SparkSession, work: str, empty: DataFrame) -> DataFrame:
    """The most recent complete published snapshot, or ``empty`` if none."""
    out = snapshot_folder(work)
    done = [b for b in fs.child_folders(spark, out) if fs.is_complete(spark, f"{out}/{b}")]
    if not done:
        return empty
    return spark.read.parquet(f"{out}/{max(done)}")


def _empty_result(spark: SparkSession, state: DataFrame, publish: Publish | None) -> DataFrame:
    batch = spark.createDataFrame([], state.schema)
    return publish(batch) if publish else batch


def _run(spark: SparkSession, folder: str, label: str,
         build: Callable[[DataFrame], DataFrame], publish: Publish | None = None) -> DataFrame:
    work = new_work_dir(spark, label)
    table = f"{folder.rstrip('/')}/bib_lines.parquet"
    if fs.is_folder(spark, table):
        source = read_line_stream(spark, table)
    else:
        source = read_line_stream(spark, folder, file_glob="bib_lines.parquet")
    state = build(source)
    run_published(state, work, publish)
    return latest_snapshot(spark, work, _empty_result(spark, state, publish))


# --- named streams over a table folder -------------------------------------------

def publication_counts_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Default record type counts, kept current as lines land."""
    types = default_types(tables.pub_types(spark, folder))
    return _run(spark, folder, "publication-counts-stream",
                lambda s: publication_count_state(s, types))


def author_counts_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Author mention counts, kept current as lines land."""
    return _run(spark, folder, "author-counts-stream", author_count_state)


def top_authors_stream(spark: SparkSession, folder: str) -> DataFrame:
    """The five highest distinct author counts, one name each, republished
    after every batch from the full current counts."""
    return _run(spark, folder, "top-authors-stream", author_count_state,
                lambda counts: top_distinct_counts(counts, 5, "author"))


def publication_counts_per_landing_day(spark: SparkSession, folder: str) -> DataFrame:
    """(day, pub_type, n): default type counts by the day files landed."""
    types = default_types(tables.pub_types(spark, folder))
    return _run(spark, folder, "publication-counts-per-landing-day",
                lambda s: daily_publication_state(s, types))


def author_mentions_per_landing_day(spark: SparkSession, folder: str) -> DataFrame:
    """(day, tagged_lines, authors) by the day files landed."""
    return _run(spark, folder, "author-mentions-per-landing-day", daily_author_state,
                daily_author_summary)


PUBLICATION_COUNTS_PER_LANDING_DAY_SQL = LANDED_LINES_SQL + type_mentions_sql(True) + """
SELECT CAST(timezone('UTC', modified_at) AS DATE) AS day, pub_type, count(*) AS n
FROM type_mentions GROUP BY ALL"""

AUTHOR_MENTIONS_PER_LANDING_DAY_SQL = LANDED_LINES_SQL + """,
tagged AS (SELECT modified_at, line FROM lines WHERE contains(line, '<author>')),
mentions AS (
  SELECT CAST(timezone('UTC', modified_at) AS DATE) AS day,
         substr(line, instr(line, '<author>') + 8,
                instr(line, '</author>') - instr(line, '<author>') - 8) AS author
  FROM tagged
)
SELECT day, count(*) AS tagged_lines, count(DISTINCT author) AS authors FROM mentions GROUP BY day"""
