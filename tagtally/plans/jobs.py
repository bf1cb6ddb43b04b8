"""The count jobs, as DataFrame functions and as folder-to-folder runs.

DataFrame level (lazy, composable):

* :func:`publication_counts`: publications per record type, from the
  closing tags on each line;
* :func:`author_counts` / :func:`element_counts`: lines per value of the
  first bare element of a tag (authors, editors, titles, ...);
* :func:`top_authors`: the five highest distinct counts, one name each;
* :func:`top_authors_from_lines`: the same ranking straight from lines.

Folder level (``write_*`` / ``run_*``): each reads its input, checks the
output folder is new before any work, writes ``key TAB n`` lines and a
success marker, and returns the computed table.  The table is first written
as Parquet to a new folder of the shared checkpoint folder (:func:`save`),
so writing the file and returning the result do not compute it twice, and a
failing input (a malformed line) fails the job before the output is written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagtally.operators.aggregate import count_by_key
from tagtally.operators.ranking import sort_by_key, top_distinct_counts
from tagtally.operators.tags import DEFAULT_TYPES, broken_element_lines, element_mentions, match_end_tags
from tagtally.sources import fs
from tagtally.sources.count_files import (
    invalid_count_lines,
    parse_count_lines,
    read_count_files,
    valid_count_lines,
    write_count_file,
)
from tagtally.sources.landing import drop_copies, read_dump_files
from tagtally.sources.tables import save


def default_types(pub_types: DataFrame, all_types: bool = False) -> list[str]:
    """Record type names from the ``pub_types`` dimension table.

    The table is a short, fixed list that does not grow with the data."""
    rows = pub_types
    if not all_types:
        rows = rows.where(F.col("in_default"))
    names = rows.where(F.col("pub_type").isNotNull()).select("pub_type").distinct()
    return sorted(r.pub_type for r in names.collect())


def publication_counts(lines: DataFrame, types=DEFAULT_TYPES) -> DataFrame:
    """(pub_type, n): lines holding the literal ``</type>``, per type.

    A line adds at most one to a type and may add to several; types without
    a match get no row."""
    return count_by_key(drop_copies(match_end_tags(lines, types)), "pub_type")


def element_counts(lines: DataFrame, tag: str, alias: str | None = None,
                   strict: bool = True) -> DataFrame:
    """(alias, n): tagged lines per exact value of the first bare ``<tag>``.

    Values are compared as exact strings.  With ``strict`` a broken element
    fails the job, otherwise such lines are left out."""
    name = alias or tag
    return count_by_key(element_mentions(lines, tag, name, strict), name)


def author_counts(lines: DataFrame, tag: str = "author") -> DataFrame:
    """(author, n): lines per author, by the first bare author element."""
    return element_counts(lines, tag, "author")


def top_authors(counts: DataFrame, k: int = 5) -> DataFrame:
    """(author, n): the k highest distinct counts, each with the smallest
    name holding it, in ``n`` descending order."""
    return top_distinct_counts(counts, k, "author")


def top_authors_from_lines(lines: DataFrame, k: int = 5) -> DataFrame:
    """The ranking of :func:`top_authors` computed straight from lines, in
    one plan with no intermediate file."""
    return top_authors(author_counts(lines), k)


# --- folder-to-folder runs -------------------------------------------------

def write_sorted_counts(counts: DataFrame, output_path: str, key: str,
                        bounded: bool = False) -> DataFrame:
    """Write ``key TAB n`` lines in ``key`` byte order; return the counts.

    The lines are range-partitioned by key and sorted, so that part files
    read in name order give the whole order.  ``bounded`` marks a table
    whose size is fixed by its keys (one row per listed record type), which
    is sorted and written as one file instead."""
    fs.require_absent(counts.sparkSession, output_path)
    saved = save(counts, "counts")
    ordered = saved.coalesce(1).sortWithinPartitions(key) if bounded else sort_by_key(saved, key)
    write_count_file(ordered, output_path, key)
    return saved


def write_ranking(ranking: DataFrame, output_path: str) -> DataFrame:
    """Write ``author TAB n`` lines in ``n`` descending order; return them."""
    fs.require_absent(ranking.sparkSession, output_path)
    saved = save(ranking, "ranking")
    write_count_file(saved.coalesce(1).sortWithinPartitions(F.col("n").desc()), output_path, "author")
    return saved


def write_publication_counts(lines: DataFrame, output_path: str, types=DEFAULT_TYPES) -> DataFrame:
    """Type counts: at most one row per listed type, so one sorted file."""
    return write_sorted_counts(publication_counts(lines, types), output_path, "pub_type", bounded=True)


def write_author_counts(lines: DataFrame, output_path: str) -> DataFrame:
    return write_sorted_counts(author_counts(lines), output_path, "author")


def write_top_authors(count_lines: DataFrame, output_path: str, k: int = 5) -> DataFrame:
    """Ranking job over count-file lines: every line is validated first."""
    return write_ranking(top_authors(parse_count_lines(count_lines), k), output_path)


def write_top_authors_from_lines(lines: DataFrame, output_path: str, k: int = 5) -> DataFrame:
    return write_ranking(top_authors_from_lines(lines, k), output_path)


def write_ranking_via_count_files(lines: DataFrame, count_path: str, ranking_path: str,
                                  k: int = 5) -> DataFrame:
    """The count job into ``count_path``, then the ranking job reading that
    file back into ``ranking_path``.

    A complete count folder (success marker present) from an earlier run is
    reused, so after a stop only the ranking runs again.  A count folder
    without a marker is a stopped write; it is left for the operator to
    remove rather than deleted here."""
    spark = lines.sparkSession
    fs.require_absent(spark, ranking_path)
    if not fs.is_complete(spark, count_path):
        if fs.exists(spark, count_path):
            raise RuntimeError(f"count folder {count_path} is incomplete (no success marker); "
                               "remove it and run again")
        write_author_counts(lines, count_path)
    return write_top_authors(read_count_files(spark, count_path), ranking_path, k)


def write_quarantine(bad: DataFrame, quarantine_path: str) -> None:
    """Write set-aside rows as Parquet, keeping their line keys."""
    fs.require_absent(bad.sparkSession, quarantine_path)
    bad.write.mode("errorifexists").parquet(quarantine_path)


def write_top_authors_with_quarantine(count_lines: DataFrame, output_path: str,
                                      quarantine_path: str, k: int = 5) -> DataFrame:
    """Ranking job that skips malformed count lines and writes them, with
    their path, offset and reason, to ``quarantine_path``."""
    for path in (output_path, quarantine_path):
        fs.require_absent(count_lines.sparkSession, path)
    write_quarantine(invalid_count_lines(count_lines), quarantine_path)
    return write_ranking(top_authors(valid_count_lines(count_lines), k), output_path)


def write_author_counts_with_quarantine(lines: DataFrame, output_path: str, quarantine_path: str) -> DataFrame:
    """Author counts that skip lines whose first author element is broken and
    write them, once each with path and offset, to ``quarantine_path``.

    Nothing is written if either folder exists."""
    for path in (output_path, quarantine_path):
        fs.require_absent(lines.sparkSession, path)
    keys = [c for c in ("path", "byte_offset") if c in lines.columns]
    write_quarantine(drop_copies(broken_element_lines(lines, "author").select(*keys, "line")), quarantine_path)
    return write_sorted_counts(element_counts(lines, "author", "author", strict=False), output_path, "author")


# --- the same jobs over files, as the command line runs them --------------

def run_publication_counts(spark: SparkSession, input_path: str, output_path: str,
                           types=DEFAULT_TYPES) -> DataFrame:
    return write_publication_counts(read_dump_files(spark, input_path), output_path, types)


def run_author_counts(spark: SparkSession, input_path: str, output_path: str) -> DataFrame:
    return write_author_counts(read_dump_files(spark, input_path), output_path)


def run_top_authors(spark: SparkSession, counts_path: str, output_path: str, k: int = 5) -> DataFrame:
    return write_top_authors(read_count_files(spark, counts_path), output_path, k)


def run_top_authors_from_lines(spark: SparkSession, input_path: str, output_path: str,
                               k: int = 5) -> DataFrame:
    return write_top_authors_from_lines(read_dump_files(spark, input_path), output_path, k)


def run_ranking_via_count_files(spark: SparkSession, input_path: str, count_path: str,
                                ranking_path: str, k: int = 5) -> DataFrame:
    return write_ranking_via_count_files(read_dump_files(spark, input_path), count_path,
                                         ranking_path, k)
