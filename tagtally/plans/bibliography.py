"""Named reports over a folder of ingest tables (``bib_lines``,
``count_lines``, ``pub_types``), one function ``name(spark, folder)`` each.

Every function reads the whole tables and returns a lazy DataFrame, except
where the job itself writes files (count files, rankings, quarantine
folders): those write under a fresh folder in the shared checkpoint folder
and return the table they wrote.

Next to most reports stands ``<NAME>_SQL``, the same result stated as SQL
over the same tables (table names as views), used to check the report.
"""

from __future__ import annotations

import fnmatch
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagtally.functions.text import (
    BOM,
    element_is_broken,
    file_name,
    first_element_value,
    has_bare_tag,
    checked_first_element_value,
    is_hidden_file,
)
from tagtally.operators.aggregate import count_by_key, count_histogram, one_per_count, sum_by_key
from tagtally.operators.approx import approx_distinct, approx_quantiles, heavy_hitters
from tagtally.operators.ranking import (
    number_in_order,
    rank_by_count,
    sort_by_key,
    top_k,
    with_top_count_ties,
)
from tagtally.operators.records import record_start, with_enclosing_record
from tagtally.operators.tags import (
    broken_element_lines,
    closing_tag_mentions,
    element_mentions,
    extract_first_element,
    filter_tagged_lines,
    match_end_tags,
)
from tagtally.plans import jobs
from tagtally.session import new_work_dir
from tagtally.sources import tables
from tagtally.sources.count_files import invalid_count_lines as count_line_problems
from tagtally.sources.count_files import parse_count_lines
from tagtally.sources.landing import drop_copies, landed_lines, visible_lines


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    return visible_lines(tables.bib_lines(spark, folder))


def _tasks(spark: SparkSession, folder: str) -> int:
    """The tasks for a shuffle of all dump lines; counting a stored table reads no lines."""
    return tables.tasks_for(spark, tables.bib_lines(spark, folder).count())


def _count_lines(spark: SparkSession, folder: str) -> DataFrame:
    return tables.count_lines(spark, folder).select("path", "byte_offset", "line")


def _types(spark: SparkSession, folder: str, all_types: bool = False) -> list[str]:
    return jobs.default_types(tables.pub_types(spark, folder), all_types)


# --- SQL building blocks ----------------------------------------------------

LANDED_LINES_SQL = """
WITH visible AS (
  SELECT path, byte_offset, modified_at,
         CASE WHEN byte_offset = 0 AND starts_with(line, chr(65279)) THEN substr(line, 2)
              ELSE line END AS line
  FROM bib_lines
  WHERE NOT (starts_with(regexp_extract(path, '[^/]*$'), '_')
             OR starts_with(regexp_extract(path, '[^/]*$'), '.'))
),
lines AS (
  SELECT path, byte_offset, any_value(modified_at) AS modified_at, any_value(line) AS line
  FROM visible GROUP BY path, byte_offset
)"""


# the same lines with their text as stored (no byte-order mark removed)
STORED_LINES_SQL = """
WITH lines AS (
  SELECT DISTINCT path, byte_offset, line
  FROM bib_lines
  WHERE NOT (starts_with(regexp_extract(path, '[^/]*$'), '_')
             OR starts_with(regexp_extract(path, '[^/]*$'), '.'))
)"""


def _mentions_sql(tag: str, alias: str) -> str:
    o, c = f"<{tag}>", f"</{tag}>"
    return f""",
tagged AS (SELECT path, byte_offset, modified_at, line FROM lines WHERE contains(line, '{o}')),
mentions AS (
  SELECT path, byte_offset, modified_at,
         CASE WHEN instr(line, '{c}') < instr(line, '{o}') + {len(o)}
              THEN error('malformed {o} line')
              ELSE substr(line, instr(line, '{o}') + {len(o)},
                          instr(line, '{c}') - instr(line, '{o}') - {len(o)}) END AS {alias}
  FROM tagged
),
counts AS (SELECT {alias}, count(*) AS n FROM mentions GROUP BY {alias})"""


AUTHOR_MENTIONS_SQL_PREFIX = LANDED_LINES_SQL + _mentions_sql("author", "author")

PARSED_COUNTS_SQL_PREFIX = """
WITH fields AS (
  SELECT path, byte_offset, line,
         split_part(line, chr(9), 1) AS author,
         CASE WHEN contains(line, chr(9)) THEN split_part(line, chr(9), 2) END AS field
  FROM count_lines
),
parsed AS (
  SELECT path, byte_offset, author,
         CASE WHEN field IS NULL OR NOT regexp_full_match(field, '[+-]?[0-9]+')
                   OR TRY_CAST(field AS BIGINT) IS NULL
              THEN error('malformed count line') ELSE CAST(field AS BIGINT) END AS n
  FROM fields
)"""


def type_mentions_sql(default_only: bool) -> str:
    where = "WHERE in_default" if default_only else ""
    return f""",
types AS (SELECT pub_type FROM pub_types {where}),
type_mentions AS (
  SELECT l.path, l.byte_offset, l.modified_at, t.pub_type
  FROM lines l JOIN types t ON contains(l.line, '</' || t.pub_type || '>')
)"""


# --- scans, sources and sinks -------------------------------------------------

def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Each landed line once, temporary files skipped, with its key."""
    return landed_lines(tables.bib_lines(spark, folder))


READ_LINES_SQL = LANDED_LINES_SQL + "\nSELECT path, byte_offset, line FROM lines"


def read_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count-file lines parsed into (author, n).

    All lines are parsed and saved before any row is handed out, so a
    malformed line fails the query whatever is then done with the result."""
    return jobs.save(parse_count_lines(_count_lines(spark, folder)), "parsed-counts")


READ_COUNTS_SQL = PARSED_COUNTS_SQL_PREFIX + "\nSELECT path, byte_offset, author, n FROM parsed"


def write_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Write the author count file and return its lines as written."""
    out = new_work_dir(spark, "author-counts")
    jobs.write_author_counts(_lines(spark, folder), out)
    return spark.read.text(out).select(F.col("value").alias("line"))


WRITE_COUNTS_SQL = AUTHOR_MENTIONS_SQL_PREFIX + \
    "\nSELECT author || chr(9) || CAST(n AS VARCHAR) AS line FROM counts"


# --- line operators -------------------------------------------------------------

def match_end_tags_report(spark: SparkSession, folder: str) -> DataFrame:
    """(path, byte_offset, pub_type) per line and default type closed on it."""
    mentions = match_end_tags(_lines(spark, folder), _types(spark, folder))
    return drop_copies(mentions)


MATCH_END_TAGS_SQL = LANDED_LINES_SQL + type_mentions_sql(True) + \
    "\nSELECT path, byte_offset, pub_type FROM type_mentions"


def filter_tagged_lines_report(spark: SparkSession, folder: str) -> DataFrame:
    """Landed lines holding a bare ``<author>`` tag."""
    return drop_copies(filter_tagged_lines(_lines(spark, folder)).select("path", "byte_offset", "line"))


FILTER_TAGGED_LINES_SQL = STORED_LINES_SQL + \
    "\nSELECT path, byte_offset, line FROM lines WHERE contains(line, '<author>')"


def extract_first_element_report(spark: SparkSession, folder: str) -> DataFrame:
    """(path, byte_offset, author): the first bare author of each line."""
    return element_mentions(_lines(spark, folder), "author")


EXTRACT_FIRST_ELEMENT_SQL = AUTHOR_MENTIONS_SQL_PREFIX + \
    "\nSELECT path, byte_offset, author FROM mentions"


def count_by_key_report(spark: SparkSession, folder: str) -> DataFrame:
    """Author mentions grouped and counted by exact name."""
    return count_by_key(element_mentions(_lines(spark, folder), "author"), "author")


AUTHOR_COUNTS_SQL = AUTHOR_MENTIONS_SQL_PREFIX + "\nSELECT author, n FROM counts"


def sort_by_key_report(spark: SparkSession, folder: str) -> DataFrame:
    """Author counts in name byte order, the order of a count file."""
    return sort_by_key(jobs.author_counts(_lines(spark, folder)), "author")


def top_k_report(spark: SparkSession, folder: str) -> DataFrame:
    """The five highest author counts, ties broken by name, not collapsed."""
    return top_k(jobs.author_counts(_lines(spark, folder)), 5, "author")


TOP_K_SQL = AUTHOR_MENTIONS_SQL_PREFIX + \
    "\nSELECT author, n FROM counts ORDER BY n DESC, author LIMIT 5"


def one_per_count_report(spark: SparkSession, folder: str) -> DataFrame:
    """Parsed count lines collapsed to one (smallest) name per count value."""
    return one_per_count(read_counts(spark, folder), "author")


ONE_PER_COUNT_SQL = PARSED_COUNTS_SQL_PREFIX + \
    "\nSELECT min(author) AS author, n FROM parsed GROUP BY n"


def sorted_count_lines(spark: SparkSession, folder: str) -> DataFrame:
    """(pos, author, n): all count-file rows merged into one list ordered by
    name in byte order, then count; ``pos`` is the 1-based position.

    The place in the files comes last in the order: it lets repeated rows
    spread over several tasks."""
    order = [F.col(c).asc() for c in ("author", "n", "path", "byte_offset")]
    return number_in_order(read_counts(spark, folder), order, "pos").select("pos", "author", "n")


SORTED_COUNT_LINES_SQL = PARSED_COUNTS_SQL_PREFIX + """
SELECT CAST(row_number() OVER (ORDER BY author, n) AS BIGINT) AS pos, author, n FROM parsed"""


# --- the count jobs -------------------------------------------------------------

def publication_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Default record types counted from closing tags, written as a type
    count file; returns (pub_type, n)."""
    out = new_work_dir(spark, "publication-counts")
    return jobs.write_publication_counts(_lines(spark, folder), out, _types(spark, folder))


PUBLICATION_COUNTS_SQL = LANDED_LINES_SQL + type_mentions_sql(True) + \
    "\nSELECT pub_type, count(*) AS n FROM type_mentions GROUP BY pub_type"


def author_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Lines per author, written as a name-sorted count file; returns
    (author, n)."""
    out = new_work_dir(spark, "author-counts")
    return jobs.write_author_counts(_lines(spark, folder), out)


def top_authors(spark: SparkSession, folder: str) -> DataFrame:
    """Ranking from count files: five highest distinct counts, one name each,
    written as a ranking file."""
    out = new_work_dir(spark, "top-authors")
    return jobs.write_top_authors(_count_lines(spark, folder), out)


TOP_AUTHORS_SQL = PARSED_COUNTS_SQL_PREFIX + \
    "\nSELECT min(author) AS author, n FROM parsed GROUP BY n ORDER BY n DESC LIMIT 5"


def top_authors_from_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Ranking straight from dump lines, written as a ranking file."""
    out = new_work_dir(spark, "top-authors-from-lines")
    return jobs.write_top_authors_from_lines(_lines(spark, folder), out)


TOP_AUTHORS_FROM_LINES_SQL = AUTHOR_MENTIONS_SQL_PREFIX + \
    "\nSELECT min(author) AS author, n FROM counts GROUP BY n ORDER BY n DESC LIMIT 5"


def author_ranking_via_count_files(spark: SparkSession, folder: str) -> DataFrame:
    """Author count file first, then the ranking job reading it back."""
    work = new_work_dir(spark, "ranking-via-count-files")
    return jobs.write_ranking_via_count_files(_lines(spark, folder), f"{work}/counts", f"{work}/ranking")


# the written 'name TAB n' lines split again at tabs, as the ranking job reads
# them: a tab inside a name shifts the count field and fails the job
RANKING_VIA_COUNT_FILES_SQL = AUTHOR_MENTIONS_SQL_PREFIX + """,
written AS (SELECT author || chr(9) || CAST(n AS VARCHAR) AS line FROM counts),
reread AS (
  SELECT split_part(line, chr(9), 1) AS author,
         CASE WHEN regexp_full_match(split_part(line, chr(9), 2), '[+-]?[0-9]+')
              THEN CAST(split_part(line, chr(9), 2) AS BIGINT)
              ELSE error('malformed count line') END AS n
  FROM written
)
SELECT min(author) AS author, n FROM reread GROUP BY n ORDER BY n DESC LIMIT 5"""


# --- more reports over author mentions ----------------------------------------

def line_counts(spark: SparkSession, folder: str) -> DataFrame:
    """How often each exact line text occurs, to spot boilerplate."""
    lines = landed_lines(tables.bib_lines(spark, folder))
    return count_by_key(lines.where(F.col("line").isNotNull()), "line")


LINE_COUNTS_SQL = LANDED_LINES_SQL + \
    "\nSELECT line, count(*) AS n FROM lines WHERE line IS NOT NULL GROUP BY line"


def top_k_authors(spark: SparkSession, folder: str) -> DataFrame:
    """(rank, author, n): top five authors, ties broken by name."""
    return top_k(jobs.author_counts(_lines(spark, folder)), 5, "author", rank="rank")


def _top_k_sql(prefix: str, name: str) -> str:
    return prefix + f"""
SELECT CAST(row_number() OVER (ORDER BY n DESC, {name}) AS INTEGER) AS rank, {name}, n
FROM counts ORDER BY n DESC, {name} LIMIT 5"""


TOP_K_AUTHORS_SQL = _top_k_sql(AUTHOR_MENTIONS_SQL_PREFIX, "author")


def top_authors_with_ties(spark: SparkSession, folder: str) -> DataFrame:
    """Every author whose count is among the five highest distinct counts."""
    return with_top_count_ties(jobs.author_counts(_lines(spark, folder)), 5, "author")


TOP_AUTHORS_WITH_TIES_SQL = AUTHOR_MENTIONS_SQL_PREFIX + """,
best AS (SELECT n, CAST(row_number() OVER (ORDER BY n DESC) AS INTEGER) AS rank
         FROM (SELECT DISTINCT n FROM counts) ORDER BY n DESC LIMIT 5)
SELECT c.author, c.n, b.rank FROM counts c JOIN best b USING (n)"""


def author_ranking_full(spark: SparkSession, folder: str) -> DataFrame:
    """Every author with its competition rank by count."""
    return rank_by_count(jobs.author_counts(_lines(spark, folder)), "author")


AUTHOR_RANKING_FULL_SQL = AUTHOR_MENTIONS_SQL_PREFIX + \
    "\nSELECT author, n, CAST(rank() OVER (ORDER BY n DESC) AS BIGINT) AS rank FROM counts"


def author_count_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """(n, authors): how many authors have each mention count."""
    return count_histogram(jobs.author_counts(_lines(spark, folder)), "authors")


AUTHOR_COUNT_HISTOGRAM_SQL = AUTHOR_MENTIONS_SQL_PREFIX + \
    "\nSELECT n, count(*) AS authors FROM counts GROUP BY n"


def author_summary(spark: SparkSession, folder: str) -> DataFrame:
    """One row: lines read, tagged lines, distinct authors, highest count.

    One dedupe over all lines carries the author value (null when the line
    is not tagged); the per-author counts then fold into one row, so the
    whole report is a single pass with no join."""
    lines = _lines(spark, folder)
    tagged = F.coalesce(has_bare_tag("line", "author"), F.lit(False))
    per_line = lines.select(
        "path", "byte_offset",
        F.when(tagged, checked_first_element_value("line", "author")).alias("author"),
    )
    per_author = drop_copies(per_line).groupBy("author").agg(F.count(F.lit(1)).alias("n"))
    named = F.col("author").isNotNull()
    return per_author.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("lines"),
        F.coalesce(F.sum(F.when(named, F.col("n"))), F.lit(0)).cast("bigint").alias("tagged_lines"),
        F.count("author").cast("bigint").alias("authors"),
        F.max(F.when(named, F.col("n"))).cast("bigint").alias("max_n"),
    )


AUTHOR_SUMMARY_SQL = AUTHOR_MENTIONS_SQL_PREFIX + """
SELECT (SELECT count(*) FROM lines) AS lines,
       (SELECT count(*) FROM mentions) AS tagged_lines,
       (SELECT count(*) FROM counts) AS authors,
       (SELECT max(n) FROM counts) AS max_n"""


def merged_author_counts(spark: SparkSession, folder: str) -> DataFrame:
    """(author, n, lines): counts summed per name over all count files."""
    return sum_by_key(read_counts(spark, folder), "author", "n")


MERGED_AUTHOR_COUNTS_SQL = PARSED_COUNTS_SQL_PREFIX + \
    "\nSELECT author, CAST(sum(n) AS BIGINT) AS n, count(*) AS lines FROM parsed GROUP BY author"


def top_authors_merged_counts(spark: SparkSession, folder: str) -> DataFrame:
    """(rank, author, n): top five names by summed counts."""
    return top_k(merged_author_counts(spark, folder), 5, "author", rank="rank")


TOP_AUTHORS_MERGED_COUNTS_SQL = PARSED_COUNTS_SQL_PREFIX + """,
counts AS (SELECT author, CAST(sum(n) AS BIGINT) AS n FROM parsed GROUP BY author)
SELECT CAST(row_number() OVER (ORDER BY n DESC, author) AS INTEGER) AS rank, author, n
FROM counts ORDER BY n DESC, author LIMIT 5"""


def publication_counts_all_types(spark: SparkSession, folder: str) -> DataFrame:
    """Counts for every listed record type, not only the default four."""
    return jobs.publication_counts(_lines(spark, folder), _types(spark, folder, all_types=True))


PUBLICATION_COUNTS_ALL_TYPES_SQL = LANDED_LINES_SQL + type_mentions_sql(False) + \
    "\nSELECT pub_type, count(*) AS n FROM type_mentions GROUP BY pub_type"


# --- other elements ------------------------------------------------------------

def _element_counts(tag: str):
    def report(spark: SparkSession, folder: str) -> DataFrame:
        return jobs.element_counts(_lines(spark, folder), tag)

    report.__name__ = f"{tag}_counts"
    report.__doc__ = f"({tag}, n): tagged lines per exact value of the first bare <{tag}>."
    return report


def _top_elements(tag: str):
    def report(spark: SparkSession, folder: str) -> DataFrame:
        return top_k(jobs.element_counts(_lines(spark, folder), tag), 5, tag, rank="rank")

    report.__name__ = f"top_{tag}s"
    report.__doc__ = f"(rank, {tag}, n): the five most frequent <{tag}> values, ties by name."
    return report


editor_counts = _element_counts("editor")
title_counts = _element_counts("title")
year_counts = _element_counts("year")
journal_counts = _element_counts("journal")
booktitle_counts = _element_counts("booktitle")
school_counts = _element_counts("school")
publisher_counts = _element_counts("publisher")
top_journals = _top_elements("journal")
top_booktitles = _top_elements("booktitle")
top_editors = _top_elements("editor")


def element_counts_sql(tag: str) -> str:
    return LANDED_LINES_SQL + _mentions_sql(tag, tag) + f"\nSELECT {tag}, n FROM counts"


def top_elements_sql(tag: str) -> str:
    return _top_k_sql(LANDED_LINES_SQL + _mentions_sql(tag, tag), tag)


EDITOR_COUNTS_SQL = element_counts_sql("editor")
TITLE_COUNTS_SQL = element_counts_sql("title")
YEAR_COUNTS_SQL = element_counts_sql("year")
JOURNAL_COUNTS_SQL = element_counts_sql("journal")
BOOKTITLE_COUNTS_SQL = element_counts_sql("booktitle")
SCHOOL_COUNTS_SQL = element_counts_sql("school")
PUBLISHER_COUNTS_SQL = element_counts_sql("publisher")
TOP_JOURNALS_SQL = top_elements_sql("journal")
TOP_BOOKTITLES_SQL = top_elements_sql("booktitle")
TOP_EDITORS_SQL = top_elements_sql("editor")


# --- data checks -------------------------------------------------------------------

def end_tag_census(spark: SparkSession, folder: str) -> DataFrame:
    """(tag, n): every distinct closing-tag text and the lines holding it."""
    mentions = drop_copies(closing_tag_mentions(_lines(spark, folder)), _tasks(spark, folder))
    return count_by_key(mentions, "tag")


END_TAG_CENSUS_SQL = LANDED_LINES_SQL + """,
parts AS (SELECT path, byte_offset, string_split(line, '</') AS p FROM lines WHERE contains(line, '</')),
rests AS (
  SELECT path, byte_offset, array_to_string(p[i:], '</') AS rest
  FROM parts, range(2, len(p) + 1) r(i)
),
tags AS (SELECT DISTINCT path, byte_offset, split_part(rest, '>', 1) AS tag FROM rests WHERE contains(rest, '>'))
SELECT tag, count(*) AS n FROM tags GROUP BY tag"""


AUDIT_REASONS = ("attributed_only", "extra_authors", "broken", "empty_name", "padded_name",
                 "markup_name", "entity_name", "tab_name")


def author_line_audit(spark: SparkSession, folder: str) -> DataFrame:
    """(reason, n): lines whose author mentions the count drops or keeps in
    an odd form, per reason.  Never fails.

    Flags are computed per line, copies dropped once on the narrow flag
    rows, and all reasons summed in a single global aggregate."""
    line = F.col("line")
    bare = line.contains("<author>")
    value = first_element_value("line", "author")
    good = bare & ~element_is_broken("line", "author")
    first = F.instr(line, "<author>")
    flags = {
        "attributed_only": line.contains("<author ") & ~bare,
        "extra_authors": bare & (F.instr(line.substr(first + 1, F.length(line)), "<author") > 0),
        "broken": element_is_broken("line", "author"),
        "empty_name": good & (value == ""),
        "padded_name": good & (value.rlike(r"^[ \t]") | value.rlike(r"[ \t]\z")),
        "markup_name": good & value.contains("<"),
        "entity_name": good & value.contains("&"),
        "tab_name": good & value.contains("\t"),
    }
    lines = _lines(spark, folder).where(line.contains("<author"))
    per_line = drop_copies(lines.select(
        "path", "byte_offset",
        *[F.coalesce(cond, F.lit(False)).alias(name) for name, cond in flags.items()],
    ))
    totals = per_line.agg(*[F.count(F.when(F.col(n), 1)).alias(n) for n in AUDIT_REASONS])
    stacked = ", ".join(f"'{n}', `{n}`" for n in AUDIT_REASONS)
    return (
        totals.select(F.expr(f"stack({len(AUDIT_REASONS)}, {stacked}) AS (reason, n)"))
        .where(F.col("n") > 0)
        .select("reason", F.col("n").cast("bigint").alias("n"))
    )


AUTHOR_LINE_AUDIT_SQL = LANDED_LINES_SQL + """,
cand AS (
  SELECT line,
         contains(line, '<author>') AS bare,
         instr(line, '<author>') AS o,
         instr(line, '</author>') AS c
  FROM lines WHERE contains(line, '<author')
),
vals AS (
  SELECT *, bare AND (c = 0 OR c < o + 8) AS broken,
         CASE WHEN bare AND c >= o + 8 THEN substr(line, o + 8, c - o - 8) END AS v
  FROM cand
),
flags AS (
  SELECT contains(line, '<author ') AND NOT bare AS attributed_only,
         bare AND contains(substr(line, o + 1), '<author') AS extra_authors,
         broken,
         coalesce(v = '', false) AS empty_name,
         coalesce(regexp_matches(v, '^[ \t]') OR regexp_matches(v, '[ \t]$'), false) AS padded_name,
         coalesce(contains(v, '<'), false) AS markup_name,
         coalesce(contains(v, '&'), false) AS entity_name,
         coalesce(contains(v, chr(9)), false) AS tab_name
  FROM vals
),
totals AS (
  SELECT 'attributed_only' AS reason, count(*) FILTER (WHERE attributed_only) AS n FROM flags
  UNION ALL SELECT 'extra_authors', count(*) FILTER (WHERE extra_authors) FROM flags
  UNION ALL SELECT 'broken', count(*) FILTER (WHERE broken) FROM flags
  UNION ALL SELECT 'empty_name', count(*) FILTER (WHERE empty_name) FROM flags
  UNION ALL SELECT 'padded_name', count(*) FILTER (WHERE padded_name) FROM flags
  UNION ALL SELECT 'markup_name', count(*) FILTER (WHERE markup_name) FROM flags
  UNION ALL SELECT 'entity_name', count(*) FILTER (WHERE entity_name) FROM flags
  UNION ALL SELECT 'tab_name', count(*) FILTER (WHERE tab_name) FROM flags
)
SELECT reason, n FROM totals WHERE n > 0"""


def invalid_author_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines on which first-author extraction fails (quarantine list)."""
    return drop_copies(broken_element_lines(_lines(spark, folder), "author").select(
        "path", "byte_offset", "line"))


INVALID_AUTHOR_LINES_SQL = STORED_LINES_SQL + """
SELECT path, byte_offset, line FROM lines
WHERE contains(line, '<author>')
  AND (instr(line, '</author>') = 0 OR instr(line, '</author>') < instr(line, '<author>') + 8)"""


def invalid_count_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Count-file lines that do not parse, with the reason."""
    return count_line_problems(_count_lines(spark, folder))


INVALID_COUNT_LINES_SQL = """
WITH fields AS (
  SELECT path, byte_offset, line,
         CASE WHEN contains(line, chr(9)) THEN split_part(line, chr(9), 2) END AS field
  FROM count_lines
),
checked AS (
  SELECT path, byte_offset, line,
         CASE WHEN field IS NULL THEN 'no_tab'
              WHEN NOT regexp_full_match(field, '[+-]?[0-9]+') THEN 'bad_count'
              WHEN TRY_CAST(field AS BIGINT) IS NULL THEN 'out_of_range' END AS reason
  FROM fields
)
SELECT path, byte_offset, line, reason FROM checked WHERE reason IS NOT NULL"""


def author_counts_with_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Author counts that set malformed lines aside in a quarantine folder
    instead of failing, written as a name-sorted count file."""
    work = new_work_dir(spark, "author-counts-with-quarantine")
    return jobs.write_author_counts_with_quarantine(_lines(spark, folder), f"{work}/counts", f"{work}/quarantine")


AUTHOR_COUNTS_WITH_QUARANTINE_SQL = LANDED_LINES_SQL + """,
good AS (
  SELECT substr(line, instr(line, '<author>') + 8,
                instr(line, '</author>') - instr(line, '<author>') - 8) AS author
  FROM lines
  WHERE contains(line, '<author>') AND instr(line, '</author>') >= instr(line, '<author>') + 8
)
SELECT author, count(*) AS n FROM good GROUP BY author"""


def top_authors_with_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Ranking from count files that skips malformed lines into a
    quarantine folder instead of failing."""
    work = new_work_dir(spark, "top-authors-with-quarantine")
    return jobs.write_top_authors_with_quarantine(
        _count_lines(spark, folder), f"{work}/ranking", f"{work}/quarantine")


TOP_AUTHORS_WITH_QUARANTINE_SQL = """
WITH fields AS (
  SELECT split_part(line, chr(9), 1) AS author,
         CASE WHEN contains(line, chr(9)) THEN split_part(line, chr(9), 2) END AS field
  FROM count_lines
),
parsed AS (
  SELECT author, TRY_CAST(field AS BIGINT) AS n FROM fields
  WHERE regexp_full_match(field, '[+-]?[0-9]+') AND TRY_CAST(field AS BIGINT) IS NOT NULL
)
SELECT min(author) AS author, n FROM parsed GROUP BY n ORDER BY n DESC LIMIT 5"""


def publication_counts_by_file(spark: SparkSession, folder: str) -> DataFrame:
    """(path, pub_type, n): default type counts per landed file."""
    mentions = drop_copies(match_end_tags(_lines(spark, folder), _types(spark, folder)))
    return mentions.groupBy("path", "pub_type").agg(F.count(F.lit(1)).alias("n"))


PUBLICATION_COUNTS_BY_FILE_SQL = LANDED_LINES_SQL + type_mentions_sql(True) + \
    "\nSELECT path, pub_type, count(*) AS n FROM type_mentions GROUP BY path, pub_type"


def glob_pattern(glob: str) -> str:
    """A file-name glob as an anchored Java regular expression."""
    return "^" + re.sub(r"\\[Zz]$", "", fnmatch.translate(glob)) + r"\z"


def author_counts_for_glob(spark: SparkSession, folder: str, glob: str = "*.gz") -> DataFrame:
    """Author counts over only the files whose name matches ``glob``."""
    lines = _lines(spark, folder).where(file_name("path").rlike(glob_pattern(glob)))
    return jobs.author_counts(lines)


AUTHOR_COUNTS_FOR_GLOB_SQL = LANDED_LINES_SQL.replace(
    "FROM visible GROUP BY path, byte_offset",
    "FROM visible WHERE ends_with(regexp_extract(path, '[^/]*$'), '.gz') GROUP BY path, byte_offset",
) + _mentions_sql("author", "author") + "\nSELECT author, n FROM counts"


def input_file_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per landed file: lines, copies, lost lines, BOM and whether readers
    skip it.

    Rows are first dealt and folded per (path, byte_offset), which spreads evenly even
    when one file holds a large share of all lines; the per-file totals are
    then partial aggregates, so a huge file never lands in one task."""
    marked = tables.bib_lines(spark, folder).select(
        "path", "byte_offset", "modified_at", F.col("line").isNull().cast("int").alias("null_line"),
        ((F.col("byte_offset") == 0) & F.col("line").startswith(BOM)).cast("int").alias("bom"))
    per_line = marked.repartition(_tasks(spark, folder), "path", "byte_offset").groupBy("path", "byte_offset").agg(
        F.max("modified_at").alias("modified_at"),
        F.count(F.lit(1)).alias("rows"),
        F.max("null_line").alias("null_line"),
        F.max("bom").alias("bom"),
    )
    return per_line.groupBy("path").agg(
        F.max("modified_at").alias("modified_at"),
        F.count(F.lit(1)).alias("lines"),
        (F.sum("rows") - F.count(F.lit(1))).cast("bigint").alias("copies"),
        F.sum("null_line").cast("bigint").alias("null_lines"),
        F.coalesce(F.max("bom"), F.lit(0)).cast("boolean").alias("bom"),
    ).select(
        "path", "modified_at", is_hidden_file("path").alias("skipped"),
        "lines", "copies", "null_lines", "bom",
    )


INPUT_FILE_REPORT_SQL = """
WITH per_line AS (
  SELECT path, byte_offset, max(modified_at) AS modified_at, count(*) AS rows,
         bool_or(line IS NULL) AS null_line,
         coalesce(bool_or(byte_offset = 0 AND starts_with(line, chr(65279))), false) AS bom
  FROM bib_lines GROUP BY path, byte_offset
)
SELECT path, max(modified_at) AS modified_at,
       starts_with(regexp_extract(path, '[^/]*$'), '_')
         OR starts_with(regexp_extract(path, '[^/]*$'), '.') AS skipped,
       count(*) AS lines, CAST(sum(rows) - count(*) AS BIGINT) AS copies,
       count(*) FILTER (WHERE null_line) AS null_lines, bool_or(bom) AS bom
FROM per_line GROUP BY path"""


# --- approximate reports --------------------------------------------------------

def approx_distinct_authors(spark: SparkSession, folder: str) -> DataFrame:
    """(authors): an estimate of the distinct authors (HyperLogLog++)."""
    # copies repeat a value already seen, so no dedupe shuffle is needed
    mentions = extract_first_element(_lines(spark, folder), "author")
    return approx_distinct(mentions, "author", "authors")


def approx_top_authors(spark: SparkSession, folder: str) -> DataFrame:
    """Authors on at least 1% of tagged lines, with their counts."""
    mentions = element_mentions(_lines(spark, folder), "author")
    return heavy_hitters(mentions, "author", support=0.01)


def approx_author_count_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """(q, n): approximate quantiles of mentions per author."""
    counts = jobs.author_counts(_lines(spark, folder))
    return approx_quantiles(counts, "n", (0.5, 0.9, 0.99, 0.999))


HEAVY_HITTER_AUTHORS_SQL = AUTHOR_MENTIONS_SQL_PREFIX + \
    "\nSELECT author, n FROM counts WHERE n >= 0.01 * (SELECT sum(n) FROM counts)"


# --- reports that need each line's enclosing record ------------------------

def record_lines(spark: SparkSession, folder: str) -> DataFrame:
    """(path, byte_offset, start, author, record_offset, record_type) for
    every landed line that starts a record or names a first bare author."""
    lines = _lines(spark, folder)
    types = _types(spark, folder, all_types=True)
    tagged = F.coalesce(has_bare_tag("line", "author"), F.lit(False))
    events = lines.select(
        "path", "byte_offset",
        record_start("line", types).alias("start"),
        F.when(tagged, checked_first_element_value("line", "author")).alias("author"),
    ).where(F.col("start").isNotNull() | F.col("author").isNotNull())
    return with_enclosing_record(events, types, tasks=_tasks(spark, folder))


def record_summary(spark: SparkSession, folder: str) -> DataFrame:
    """(record_type, records, author_lines, lines) per record type: records
    started, first bare author lines inside them, and all landed lines from
    each record's start line up to the next start line of its file.

    A record's own start line carries its type, so one partial aggregate by
    type gives all three totals without grouping by record."""
    lines = _lines(spark, folder)
    types = _types(spark, folder, all_types=True)
    tagged = F.coalesce(has_bare_tag("line", "author"), F.lit(False))
    events = lines.select(
        "path", "byte_offset",
        record_start("line", types).alias("start"),
        F.when(tagged, checked_first_element_value("line", "author")).alias("author"),
    )
    inside = with_enclosing_record(events, types, tasks=_tasks(spark, folder)).where(F.col("record_offset").isNotNull())
    return inside.groupBy("record_type").agg(
        F.count("start").alias("records"),
        F.count("author").alias("author_lines"),
        F.count(F.lit(1)).alias("lines"),
    )


YEAR_PATTERN = r"^[0-9]{4}\z"  # a publication year: exactly four ASCII digits


def author_active_years(spark: SparkSession, folder: str) -> DataFrame:
    """(author, author_lines, first_year, last_year): per first bare author, the
    author lines inside records, and the lowest and highest year of those
    records.  A record's year is the smallest four-digit value of its first
    bare ``<year>`` elements; records without one add to ``author_lines`` only.

    Years are gathered per record (one row per record) and joined to the
    record's author lines by record key; records are small, so no key of
    that join is hot, and the per-author totals are partial aggregates."""
    lines = _lines(spark, folder)
    types = _types(spark, folder, all_types=True)
    tagged = F.coalesce(has_bare_tag("line", "author"), F.lit(False))
    year = first_element_value("line", "year")
    events = lines.select(
        "path", "byte_offset",
        record_start("line", types).alias("start"),
        F.when(tagged, checked_first_element_value("line", "author")).alias("author"),
        F.when(year.rlike(YEAR_PATTERN), year.try_cast("int")).alias("year"),
    ).where(F.col("start").isNotNull() | F.col("author").isNotNull() | F.col("year").isNotNull())
    inside = with_enclosing_record(events, types, tasks=_tasks(spark, folder)).where(F.col("record_offset").isNotNull())
    record = ["path", "record_offset"]
    years = inside.where(F.col("year").isNotNull()).groupBy(*record).agg(F.min("year").alias("year"))
    authors = inside.where(F.col("author").isNotNull()).select(*record, "author")
    return authors.join(years, record, "left").groupBy("author").agg(
        F.count(F.lit(1)).alias("author_lines"),
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
    )


def author_counts_by_record_type(spark: SparkSession, folder: str) -> DataFrame:
    """(record_type, author, n): first bare author lines per author and type
    of the record that encloses them (null before a file's first record)."""
    mentions = record_lines(spark, folder).where(F.col("author").isNotNull())
    return mentions.groupBy("record_type", "author").agg(F.count(F.lit(1)).alias("n"))


def authors_per_record(spark: SparkSession, folder: str) -> DataFrame:
    """(authors, records): how many records hold each number of first bare
    author lines, zero included."""
    per_record = (
        record_lines(spark, folder).where(F.col("record_offset").isNotNull())
        .groupBy("path", "record_offset").agg(F.count("author").alias("authors"))
    )
    return per_record.groupBy("authors").agg(F.count(F.lit(1)).alias("records"))


RECORD_LINES_SQL_PREFIX = AUTHOR_MENTIONS_SQL_PREFIX + """,
pattern AS (SELECT '<(' || string_agg(pub_type, '|') || ')(?:[\\s>]|$)' AS p FROM pub_types),
starts AS (
  SELECT l.path, l.byte_offset, regexp_extract_all(l.line, pattern.p, 1)[-1] AS start
  FROM lines l, pattern WHERE regexp_matches(l.line, pattern.p)
),
events AS (
  SELECT coalesce(s.path, m.path) AS path, coalesce(s.byte_offset, m.byte_offset) AS byte_offset,
         s.start, m.author
  FROM starts s FULL OUTER JOIN mentions m ON s.path = m.path AND s.byte_offset = m.byte_offset
),
ctx AS (
  SELECT *, last_value(CASE WHEN start IS NOT NULL THEN byte_offset END IGNORE NULLS)
              OVER (PARTITION BY path ORDER BY byte_offset
                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS record_offset
  FROM events
),
records AS (
  SELECT c.*, s.start AS record_type
  FROM ctx c LEFT JOIN starts s ON s.path = c.path AND s.byte_offset = c.record_offset
)"""

AUTHOR_COUNTS_BY_RECORD_TYPE_SQL = RECORD_LINES_SQL_PREFIX + """
SELECT record_type, author, count(*) AS n FROM records WHERE author IS NOT NULL GROUP BY ALL"""

AUTHORS_PER_RECORD_SQL = RECORD_LINES_SQL_PREFIX + """
SELECT authors, count(*) AS records
FROM (SELECT path, record_offset, count(author) AS authors FROM records
      WHERE record_offset IS NOT NULL GROUP BY ALL)
GROUP BY authors"""

RECORD_SUMMARY_SQL = RECORD_LINES_SQL_PREFIX.replace(
    "FROM starts s FULL OUTER JOIN mentions m ON s.path = m.path AND s.byte_offset = m.byte_offset",
    "FROM lines l LEFT JOIN starts s ON s.path = l.path AND s.byte_offset = l.byte_offset\n"
    "  LEFT JOIN mentions m ON m.path = l.path AND m.byte_offset = l.byte_offset",
).replace(
    "SELECT coalesce(s.path, m.path) AS path, coalesce(s.byte_offset, m.byte_offset) AS byte_offset,",
    "SELECT l.path, l.byte_offset,",
) + """
SELECT record_type, count(start) AS records, count(author) AS author_lines, count(*) AS lines
FROM records WHERE record_offset IS NOT NULL GROUP BY record_type"""

AUTHOR_ACTIVE_YEARS_SQL = RECORD_LINES_SQL_PREFIX.replace(
    "FROM starts s FULL OUTER JOIN mentions m ON s.path = m.path AND s.byte_offset = m.byte_offset",
    "FROM lines l LEFT JOIN starts s ON s.path = l.path AND s.byte_offset = l.byte_offset\n"
    "  LEFT JOIN mentions m ON m.path = l.path AND m.byte_offset = l.byte_offset\n"
    "  LEFT JOIN years y ON y.path = l.path AND y.byte_offset = l.byte_offset",
).replace(
    "SELECT coalesce(s.path, m.path) AS path, coalesce(s.byte_offset, m.byte_offset) AS byte_offset,\n"
    "         s.start, m.author",
    "SELECT l.path, l.byte_offset, s.start, m.author, y.year",
).replace(
    "\nevents AS (",
    """
years AS (
  SELECT path, byte_offset, TRY_CAST(v AS INTEGER) AS year
  FROM (SELECT path, byte_offset,
               CASE WHEN contains(line, '<year>') AND instr(line, '</year>') >= instr(line, '<year>') + 6
                    THEN substr(line, instr(line, '<year>') + 6,
                                instr(line, '</year>') - instr(line, '<year>') - 6) END AS v
        FROM lines)
  WHERE regexp_full_match(v, '[0-9]{4}')
),
events AS (""",
) + """,
record_years AS (
  SELECT path, record_offset, min(year) AS year FROM records
  WHERE year IS NOT NULL AND record_offset IS NOT NULL GROUP BY ALL
)
SELECT r.author, count(*) AS author_lines, min(y.year) AS first_year, max(y.year) AS last_year
FROM records r LEFT JOIN record_years y ON y.path = r.path AND y.record_offset = r.record_offset
WHERE r.author IS NOT NULL AND r.record_offset IS NOT NULL
GROUP BY r.author"""
