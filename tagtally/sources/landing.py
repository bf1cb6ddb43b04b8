"""Dump lines as they landed: from the ingest table or straight from files.

The ingest table holds every line read from the landing folder, including
lines of temporary files (names starting with '_' or '.') and re-ingested
copies that repeat a (path, byte_offset) with identical content.  The jobs
see each landed line once:

* :func:`visible_lines` drops temporary files.  It is row-local, so Spark
  fuses it into the scan stage, and it leaves the ``line`` column as stored,
  so that filters on the line text reach the Parquet scan.
* :func:`without_bom` removes a byte-order mark opening a file, for the
  jobs that return line text.  A leading mark never changes whether a line
  holds a tag or the value of an element on it, so the counting jobs skip it.
* :func:`drop_copies` keeps one row per (path, byte_offset).  It shuffles,
  so jobs first narrow the rows (filter tagged lines, cut out the value,
  keep only the columns they need) and only then drop copies: since copies
  are identical rows, deduplicating after a row-local step gives the same
  result and moves far fewer bytes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagtally.functions.text import is_hidden_file, strip_leading_bom
from tagtally.sources.tables import tasks_for

LINE_KEY = ["path", "byte_offset"]
LINE_SCHEMA = "path STRING, byte_offset BIGINT, modified_at TIMESTAMP, line STRING"


def visible_lines(raw: DataFrame) -> DataFrame:
    """Lines of non-temporary files, as stored."""
    return raw.where(~is_hidden_file("path"))


def without_bom(df: DataFrame) -> DataFrame:
    """The lines with a byte-order mark opening a file removed."""
    if "byte_offset" not in df.columns:
        return df
    return df.withColumn("line", strip_leading_bom("line", "byte_offset"))


def drop_copies(df: DataFrame, tasks: int | None = None) -> DataFrame:
    """One row per landed line and derived value.

    ``df`` holds the line key (path, byte_offset) and columns computed from
    the line alone (its text, a record type, a tag value, the landing day).
    The ingest table stores a re-ingested copy as an exact repeat of the
    original row, so every such row repeats too, and a plain ``distinct``
    removes exactly the copies.  ``distinct`` groups on the columns
    themselves, which Spark runs as a partial hash aggregate before the
    shuffle and a final one after; keeping any one value per key instead
    (``dropDuplicates``) would need a sort of every row.  A line that gives
    several rows (several record types or closing tags) keeps them all.

    With ``tasks`` the rows are first dealt to so many tasks by line.  This
    suits rows that hold nearly the whole table: the task that reads a file
    then groups nothing, and memory does not grow with the files.

    Input read straight from files has no byte offsets and no copies, and is
    returned as it is."""
    if not set(LINE_KEY) <= set(df.columns):
        return df
    return (df.repartition(tasks, *LINE_KEY) if tasks else df).distinct()


def landed_lines(raw: DataFrame, columns=("path", "byte_offset", "line")) -> DataFrame:
    """Every landed line once, as ``columns``, with the opening byte-order
    mark of a file removed."""
    tasks = tasks_for(raw.sparkSession, raw.count()) if "byte_offset" in columns else None
    return drop_copies(without_bom(visible_lines(raw)).select(*columns), tasks)


def read_dump_files(spark: SparkSession, path: str, glob: str | None = None) -> DataFrame:
    """Read dump files as text, one row per line: (path, modified_at, line).

    ``path`` is a file, a folder or a glob.  Spark picks the codec by file
    extension (``.gz``, ``.bz2``, ...), ends lines at LF, CR or CR LF, and skips
    files whose name starts with '_' or '.'.  ``glob`` keeps only file names
    matching it, e.g. ``"*.gz"``.  Invalid UTF-8 becomes U+FFFD so that lines
    that print alike group alike.  Hadoop's line reader already drops a
    byte-order mark opening a file.
    """
    reader = spark.read.format("text")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.load(path).select(
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_modification_time").alias("modified_at"),
        F.make_valid_utf8(F.col("value")).alias("line"),
    )
