"""Reports on the people, topics and venues behind the publications of the dump.

Each report takes a session and the folder of the ingest tables and reads whole
records, as the publication catalogue does.  Names are compared verbatim, and
authors with an empty name take no part.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tagtally.functions.markup import element_values
from tagtally.operators.aggregate import count_by_key
from tagtally.operators.graph import BASE_SCORE, link_scores, pairs_in_groups, pairs_in_lists
from tagtally.plans.publications import (
    PUBLICATION_RECORDS_SQL, YEAR, author_names, first_value, key_authors, publication_records, title_words,
)
from tagtally.sources import tables

HOME_PAGE = "www"  # the record type of authors' home pages


def topic_experts(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """(word, rank, author, n): the ``k`` authors with the most publications whose title has a word.

    Ties go to the smaller name.  All publications of an author meet in one
    task that counts their words, so a row moves for each publication of an
    author and not for each of its words.  Authors on a large share of all
    publications, of whom there can be only a few, are counted in many tasks.
    The ranking keeps ``k`` rows a word in each task before the shuffle, so a
    word of every title is no burden."""
    # words are letters and digits, so spaces can part them; one text is shorter than an array
    titled = tables.save(publication_records(spark, folder, "author", "title").select(
        "key", F.array_join(title_words(), " ").alias("words"), author_names().alias("authors")), "titled")
    uses = titled.where("words <> ''").select("key", "words", F.explode("authors").alias("author"))
    # a summary of fixed size that holds every author with one in 200 uses or more
    frequent, pairs = uses.agg(F.expr("approx_top_k(author, 200, 2000)"), F.sum(F.size(F.split("words", " ")))).first()
    is_frequent = F.col("author").isin([x["item"] for x in frequent])

    def counts(uses: DataFrame) -> DataFrame:
        words = F.array_distinct(F.split(F.array_join(F.collect_set("words"), " "), " "))  # of all records of a publication
        return uses.groupBy("author", "key").agg(words.alias("words")).select("author", F.explode("words").alias("word")).groupBy(
            "author", "word").agg(F.count(F.lit(1)).alias("n"))

    tasks = tables.tasks_for(spark, pairs or 0)
    every = counts(uses.where(~is_frequent).repartition(tasks, "author")).union(counts(uses.where(is_frequent)))
    best = Window.partitionBy("word").orderBy(F.desc("n"), "author")
    return every.select("word", F.row_number().over(best).alias("rank"), "author", "n").where(F.col("rank") <= k)


def author_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """The author directory: publications, coauthors, active years, main venue and home pages of each name.

    Home pages are records of their own type and count as nothing else.  The
    main venue is the journal or conference with most of the author's
    publications, the smallest name on ties.  An author without a year or
    venue has null there, one without home pages an empty list."""
    text = F.col("text")
    years = F.transform(F.filter(element_values(text, "year"), lambda y: y.rlike(YEAR)), lambda y: y.cast("int"))
    records = tables.save(publication_records(spark, folder, "author", "year", "journal", "booktitle", "url").select(
        F.monotonically_increasing_id().alias("id"), "key", (F.col("pub_type") == HOME_PAGE).alias("home"),
        author_names().alias("authors"), years.alias("years"), element_values(text, "url").alias("urls"),
        F.array_remove(F.concat(element_values(text, "journal"), element_values(text, "booktitle")), "").alias("venues"),
    ), "records")
    papers = records.where("not home")
    # one use for the publication itself, without a venue, and one for each of its venues
    uses = papers.select(
        "key", F.array_min("years").alias("first_year"), F.array_max("years").alias("last_year"), F.explode("authors").alias("author"),
        F.concat(F.array(F.lit(None).cast("string")), "venues").alias("venues")).withColumn("venue", F.explode("venues"))
    span = F.min("first_year").alias("first_year"), F.max("last_year").alias("last_year")
    at_venue = uses.groupBy("author", "venue", "key").agg(*span).groupBy("author", "venue").agg(F.count(F.lit(1)).alias("n"), *span)
    published = at_venue.groupBy("author").agg(
        F.max(F.when(F.col("venue").isNull(), F.col("n"))).alias("publications"), *span,
        F.min(F.when(F.col("venue").isNotNull(), F.struct(-F.col("n"), "venue"))).getField("venue").alias("main_venue"))
    homes = records.where("home").select(F.explode("authors").alias("author"), "urls").groupBy("author").agg(
        F.sort_array(F.array_distinct(F.flatten(F.collect_set("urls")))).alias("home_pages"))
    pairs = pairs_in_lists(papers.select(F.col("id").alias("key"), F.col("authors").alias("members"))).select("a", "b").distinct()
    together = count_by_key(pairs.select(F.explode(F.array("a", "b")).alias("author")), "author").withColumnRenamed("n", "coauthors")
    whole = published.join(homes, "author", "full").join(together, "author", "left")
    return whole.na.fill(0, ["publications", "coauthors"]).select(
        "author", "publications", "coauthors", "first_year", "last_year", "main_venue",
        F.coalesce("home_pages", F.array().cast("array<string>")).alias("home_pages"))


def author_influence(spark: SparkSession, folder: str) -> DataFrame:
    """(author, score): the standing of every author in the collaboration network.

    Links to well-connected authors count more than links to others; an author
    who only published alone has the base score."""
    members = tables.save(key_authors(spark, folder), "authors")
    scores = link_scores(members)
    return members.select("member").distinct().join(scores, "member", "left").select(
        F.col("member").alias("author"), F.coalesce("score", F.lit(BASE_SCORE)).alias("score"))


def related_venues(spark: SparkSession, folder: str) -> DataFrame:
    """(venue_a, venue_b, shared, similarity): journals and conferences with authors in common.

    ``similarity`` is the share of the authors of either who published in both."""
    papers = publication_records(spark, folder, "author", "journal", "booktitle").select(
        F.coalesce(first_value("journal"), first_value("booktitle")).alias("member"), F.explode(author_names()).alias("key"))
    members = tables.save(papers.where("member is not null").distinct(), "venue_authors")
    shared = pairs_in_groups(members).groupBy(F.col("a").alias("venue_a"), F.col("b").alias("venue_b")).agg(
        F.count(F.lit(1)).alias("shared"))
    sizes = count_by_key(members, "member")
    size = lambda side: sizes.select(F.col("member").alias(f"venue_{side}"), F.col("n").alias(f"n_{side}"))
    return shared.join(size("a"), "venue_a").join(size("b"), "venue_b").select(
        "venue_a", "venue_b", "shared", F.expr("shared / (n_a + n_b - shared)").alias("similarity"))


# --- the same results in SQL ---------------------------------------------------

RELATED_VENUES_SQL = PUBLICATION_RECORDS_SQL + """,
venue_authors AS (
  SELECT DISTINCT coalesce(journal, booktitle) AS venue, unnest(authors) AS author FROM records
  WHERE coalesce(journal, booktitle) IS NOT NULL
),
sizes AS (SELECT venue, count(*) AS n FROM venue_authors WHERE author <> '' GROUP BY venue),
shared AS (
  SELECT a.venue AS venue_a, b.venue AS venue_b, count(*) AS shared
  FROM venue_authors a JOIN venue_authors b ON a.author = b.author AND a.venue < b.venue
  WHERE a.author <> '' GROUP BY ALL
)
SELECT venue_a, venue_b, shared, shared / (a.n + b.n - shared) AS similarity
FROM shared JOIN sizes a ON a.venue = venue_a JOIN sizes b ON b.venue = venue_b"""
