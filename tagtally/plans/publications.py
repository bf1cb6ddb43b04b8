"""Reports over the publications of the dump, read as whole records.

Each report takes a session and the folder of the ingest tables.  A record is
what stands between a record's start tag and the next record tag; its ``key``
attribute names the publication, and records without one are left out.  A
publication may have several records (the full dump and its corrections).
Values are verbatim unless a report says otherwise; authors with an empty name
take no part in the reports on authors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tagtally.functions.markup import WHITE_SPACE, WORD, decode_entities, element_values, once, plain_text, without_markup
from tagtally.operators.aggregate import count_by_key
from tagtally.operators.graph import connected_components, pairs_in_groups, steps_from
from tagtally.operators.ranking import number_in_order
from tagtally.operators.records import attribute, record_texts
from tagtally.plans.bibliography import AUTHOR_MENTIONS_SQL_PREFIX, PARSED_COUNTS_SQL_PREFIX, STORED_LINES_SQL
from tagtally.plans.jobs import author_counts, default_types
from tagtally.sources import tables
from tagtally.sources.count_files import parse_count_lines
from tagtally.sources.landing import drop_copies, visible_lines

FIELDS = ("title", "year", "journal", "booktitle")
YEAR = r"\A[0-9]{4}\z"


def publication_records(spark: SparkSession, folder: str, *tags: str) -> DataFrame:
    """(key, pub_type, path, record, text) of every record with a key; ``text``
    holds the record's lines with elements of ``tags``."""
    types = default_types(tables.pub_types(spark, folder), all_types=True)
    records = record_texts(visible_lines(tables.bib_lines(spark, folder)), types, tags)
    return records.select(
        attribute("record.head", "key").alias("key"), F.regexp_extract("record.head", r"<([^\s>]+)", 1).alias("pub_type"),
        "path", "record", "text").where(F.col("key").isNotNull())


def first_value(tag: str) -> Column:
    return F.get(element_values(F.col("text"), tag), 0)


def author_names() -> Column:
    """The distinct names of a record's authors."""
    return F.array_distinct(F.array_remove(element_values(F.col("text"), "author"), ""))


def year_number(year: Column) -> Column:
    """A year of four digits as a number; null for anything else."""
    return F.when(year.rlike(YEAR), year.try_cast("int"))


def key_authors(spark: SparkSession, folder: str) -> DataFrame:
    """(key, member): the distinct authors of each publication, over all its records."""
    return publication_records(spark, folder, "author").select("key", F.explode(author_names()).alias("member")).distinct()


def current_records(spark: SparkSession, folder: str) -> DataFrame:
    """The catalogue of publications, written as a table: one row per key, from its newest record.

    The newest record has the latest ``mdate``, then the latest landing time,
    the greatest path and the last place in its file.  A missing or malformed
    ``mdate`` is null and older than any date."""
    date = attribute("record.head", "mdate")
    mdate = F.when(date.rlike(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), date.try_cast("date"))
    found = publication_records(spark, folder, "author", *FIELDS).select(
        "key", F.struct(mdate.alias("mdate"), "record.modified_at", "path", "record.byte_offset", "record.piece").alias("version"),
        "pub_type", "text")
    newest = found.groupBy("key").agg(F.max(F.struct("version", "pub_type", "text")).alias("newest")).select("key", "newest.*")
    return tables.save(newest.select(
        "key", "pub_type", "version.mdate", element_values(F.col("text"), "author").alias("authors"),
        *(first_value(f).alias(f) for f in FIELDS)), "catalogue")


def coauthor_network(spark: SparkSession, folder: str) -> DataFrame:
    """(author_a, author_b, n): authors who published together and how many publications they share."""
    pairs = pairs_in_groups(key_authors(spark, folder))
    return pairs.groupBy(F.col("a").alias("author_a"), F.col("b").alias("author_b")).agg(F.count(F.lit(1)).alias("n"))


def collaboration_distance(spark: SparkSession, folder: str) -> DataFrame:
    """(author, steps): coauthor links between each author and the one with the most
    publications (the smallest name of several); null where no chain of links leads there."""
    members = tables.save(key_authors(spark, folder), "authors")
    counts = count_by_key(members, "member")
    start = counts.orderBy(F.col("n").desc(), "member").limit(1)
    return counts.join(steps_from(start, members), "member", "left").select(F.col("member").alias("author"), "steps")


def author_disambiguation(spark: SparkSession, folder: str) -> DataFrame:
    """(author, key, person): the publications of each name, dealt to the persons behind it.

    Two publications of a name belong to one person if they share another
    author, directly or through others of that name's publications.  A person is
    called by the smallest of their keys.  A coauthor who shares very many
    publications links each of them to the first, not to each other."""
    work = tables.WorkTables(spark)
    # numbered by author and key: the smallest number of a person has the smallest key
    numbered = work.put("numbered", number_in_order(
        key_authors(spark, folder), [F.col("member"), F.col("key")], "id"))
    # an author's smallest number stands for the name, so that the many pairs are short rows
    first_ids = numbered.groupBy("member").agg(F.min("id").alias("author"))
    members = work.put("members", numbered.join(first_ids, "member").select("key", F.struct("author", "id").alias("member")))
    pairs = pairs_in_groups(members).select(*(F.col(f"{x}.{c}").alias(f"{c}_{x}") for x in "ab" for c in ("author", "id")))
    both = Window.partitionBy("author_a", "author_b")
    first = pairs.select("id_a", "id_b", F.min("id_a").over(both).alias("first_a"), F.min("id_b").over(both).alias("first_b"))
    links = first.selectExpr("explode(array(struct(id_a as a, first_a as b), struct(id_b as a, first_b as b))) as link").select("link.*").where("a <> b")
    persons = connected_components(links).select(F.col("node").alias("id"), "component")
    work.drop("members")
    first_keys = numbered.select(F.col("id").alias("component"), F.col("key").alias("person"))
    return numbered.join(persons.join(first_keys, "component"), "id", "left").select(
        F.col("member").alias("author"), "key", F.coalesce("person", "key").alias("person"))


def author_name_variants(spark: SparkSession, folder: str) -> DataFrame:
    """(author, canonical, n): every spelling of an author, the name without markup,
    entities and spare white space, and the mentions spelled so."""
    lines = visible_lines(tables.bib_lines(spark, folder)).where(F.col("line").contains("<author"))
    spelled = drop_copies(lines.select("path", "byte_offset", "line")).select(
        F.explode(element_values(F.col("line"), "author")).alias("author"))
    plain = decode_entities(without_markup(F.col("author")))
    return count_by_key(spelled, "author").select(
        "author", F.trim(F.regexp_replace(plain, WHITE_SPACE, " ")).alias("canonical"), "n")


def duplicate_publications(spark: SparkSession, folder: str) -> DataFrame:
    """(key, duplicate_of): publications entered again under another key.

    Records are equal if the letters and digits of their titles, their years
    and their sets of authors agree, without markup, entities and case.
    Records without authors or title text are not compared.  The fingerprints are
    saved, so that no filter or join takes the texts of a record apart again."""
    title = F.lower(F.regexp_replace(plain_text(first_value("title")), r"[^\p{L}\p{Nd}]+", ""))
    authors = F.sort_array(F.array_distinct(F.array_remove(F.transform(author_names(), plain_text), "")))
    record = F.struct(title.alias("title"), plain_text(first_value("year")).alias("year"), authors.alias("authors"))
    same = once(record, lambda r: F.when((r["title"] != "") & (F.size(r["authors"]) > 0), F.sha2(F.to_json(r), 256)))
    records = publication_records(spark, folder, "author", "title", "year")
    prints = tables.save(records.select("key", same.alias("same")), "prints").where("same is not null").distinct()
    first = prints.groupBy("same").agg(F.min("key").alias("duplicate_of"), F.count(F.lit(1)).alias("n")).where("n > 1")
    return prints.join(first, "same").where("key <> duplicate_of").select("key", "duplicate_of").distinct()


def venue_newcomers(spark: SparkSession, folder: str) -> DataFrame:
    """(venue, year, papers, authors, newcomers) per journal or conference and year.

    Newcomers are the authors with no paper there in an earlier year.  An
    author's years at a venue are gathered in one set of at most 10,000 numbers."""
    papers = publication_records(spark, folder, "author", "year", "journal", "booktitle").select(
        F.coalesce(first_value("journal"), first_value("booktitle")).alias("venue"),
        year_number(first_value("year")).alias("year"), "key", author_names().alias("authors"),
    ).where("venue is not null and year is not null")
    no, one = F.lit(0).cast("long"), F.lit(1).cast("long")
    keys = papers.select("venue", "year", "key").distinct().select("venue", "year", one.alias("papers"), no.alias("authors"), no.alias("newcomers"))
    years = papers.select("venue", "year", F.explode("authors").alias("author")).groupBy("venue", "author").agg(
        F.collect_set("year").alias("years"))
    people = years.select("venue", F.explode("years").alias("year"), F.array_min("years").alias("first")).select(
        "venue", "year", no.alias("papers"), one.alias("authors"), F.expr("cast(year = first as long)").alias("newcomers"))
    return keys.union(people).groupBy("venue", "year").agg(*(F.sum(c).alias(c) for c in ("papers", "authors", "newcomers")))


def title_words() -> Column:
    """The distinct words of a record's first title in lower case, without markup and entities."""
    return F.array_distinct(F.transform(F.regexp_extract_all(plain_text(first_value("title")), F.lit(WORD), 0), F.lower))


def title_term_trends(spark: SparkSession, folder: str) -> DataFrame:
    """(year, word, n, share): publications of a year with a word in their title, and their share of the year."""
    titled = publication_records(spark, folder, "title", "year").select(
        year_number(first_value("year")).alias("year"), "key", title_words().alias("words")).where("year is not null and words is not null")
    # years have four digits, so there are at most 10,000 totals
    totals = titled.select("year", "key").distinct().groupBy("year").agg(F.count(F.lit(1)).alias("total"))
    words = titled.select("year", F.explode("words").alias("word"), "key").distinct().groupBy("year", "word").agg(F.count(F.lit(1)).alias("n"))
    return words.join(F.broadcast(totals), "year").select("year", "word", "n", (F.col("n") / F.col("total")).alias("share"))


def author_count_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """(author, dump_n, file_n): names whose count in the dump differs from the sum over the count files.

    A malformed author line or count line fails the job."""
    dump = author_counts(visible_lines(tables.bib_lines(spark, folder))).select("author", F.col("n").alias("dump_n"))
    files = parse_count_lines(tables.count_lines(spark, folder)).groupBy("author").agg(F.sum("n").alias("file_n"))
    both = dump.join(files, "author", "full").na.fill(0, ["dump_n", "file_n"])
    return both.where("dump_n <> file_n").select("author", "dump_n", "file_n")


# --- the same results in SQL ---------------------------------------------------

PUBLICATION_RECORDS_SQL = STORED_LINES_SQL.replace("SELECT DISTINCT path,", "SELECT DISTINCT path, modified_at,") + r""",
pattern AS (
  SELECT '(<(?:' || string_agg(pub_type, '|') || ')(?:\s[^>]*)?>|</(?:' || string_agg(pub_type, '|') || ')>)' AS tag
  FROM pub_types
),
cut AS (
  SELECT path, byte_offset, modified_at, tag,
         string_split(regexp_replace(line, tag, chr(1) || '\1', 'g'), chr(1)) AS texts
  FROM lines, pattern WHERE line IS NOT NULL
),
pieces AS (
  SELECT path, byte_offset, modified_at, tag, unnest(texts) AS text, generate_subscripts(texts, 1) AS piece FROM cut
),
numbered AS (
  SELECT *, count(*) FILTER (regexp_matches(text, '^' || tag)) OVER (PARTITION BY path ORDER BY byte_offset, piece) AS record
  FROM pieces
),
texts AS (
  SELECT path, record, first(text ORDER BY byte_offset, piece) AS head, min(modified_at) AS modified_at,
         string_agg(text, chr(10) ORDER BY byte_offset, piece) AS text
  FROM numbered WHERE record > 0 GROUP BY path, record
),
records AS (
  SELECT path, record, modified_at, text, regexp_extract(head, '^<([^\s>]+)', 1) AS pub_type,
         regexp_extract(head, '^<[^>]*?\skey="([^">]*)"', 1) AS key,
         TRY_CAST(regexp_extract(head, '^<[^>]*?\smdate="([0-9]{4}-[0-9]{2}-[0-9]{2})"', 1) AS DATE) AS mdate,
         regexp_extract_all(text, '<author(?:\s[^>]*)?>(.*?)</author>', 1) AS authors,
         regexp_extract_all(text, '<title(?:\s[^>]*)?>(.*?)</title>', 1)[1] AS title,
         regexp_extract_all(text, '<year(?:\s[^>]*)?>(.*?)</year>', 1)[1] AS year,
         regexp_extract_all(text, '<journal(?:\s[^>]*)?>(.*?)</journal>', 1)[1] AS journal,
         regexp_extract_all(text, '<booktitle(?:\s[^>]*)?>(.*?)</booktitle>', 1)[1] AS booktitle
  FROM texts WHERE regexp_matches(head, '^<[^/][^>]*\skey="[^">]*"')
),
key_authors AS (SELECT DISTINCT key, unnest(authors) AS author FROM records)"""

CURRENT_RECORDS_SQL = PUBLICATION_RECORDS_SQL + """
SELECT key, pub_type, mdate, authors, title, year, journal, booktitle FROM records
QUALIFY row_number() OVER (
  PARTITION BY key ORDER BY mdate DESC NULLS LAST, modified_at DESC, path DESC, record DESC) = 1"""

COAUTHOR_NETWORK_SQL = PUBLICATION_RECORDS_SQL + """
SELECT a.author AS author_a, b.author AS author_b, count(*) AS n
FROM key_authors a JOIN key_authors b ON a.key = b.key AND a.author < b.author
WHERE a.author <> '' GROUP BY ALL"""

VENUE_NEWCOMERS_SQL = PUBLICATION_RECORDS_SQL + """,
papers AS (
  SELECT coalesce(journal, booktitle) AS venue, CAST(year AS INTEGER) AS year, key, authors FROM records
  WHERE coalesce(journal, booktitle) IS NOT NULL AND regexp_full_match(year, '[0-9]{4}')
),
people AS (SELECT DISTINCT venue, year, unnest(authors) AS author FROM papers),
arrivals AS (
  SELECT venue, year, author, year = min(year) OVER (PARTITION BY venue, author) AS new FROM people WHERE author <> ''
),
totals AS (SELECT venue, year, count(DISTINCT key) AS papers FROM papers GROUP BY venue, year)
SELECT venue, year, papers, count(author) AS authors, count(*) FILTER (new) AS newcomers
FROM totals LEFT JOIN arrivals USING (venue, year) GROUP BY ALL"""

AUTHOR_COUNT_RECONCILIATION_SQL = AUTHOR_MENTIONS_SQL_PREFIX + PARSED_COUNTS_SQL_PREFIX.replace("\nWITH", ",\n", 1) + """,
files AS (SELECT author, CAST(sum(n) AS BIGINT) AS file_n FROM parsed GROUP BY author)
SELECT author, coalesce(counts.n, 0) AS dump_n, coalesce(file_n, 0) AS file_n
FROM counts FULL JOIN files USING (author) WHERE coalesce(counts.n, 0) <> coalesce(file_n, 0)"""
