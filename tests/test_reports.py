"""Each named report over the smallest table set equals its SQL statement
run by DuckDB over the same Parquet files; the approximate reports meet
their error bounds against exact answers."""

from __future__ import annotations

import math
from collections import Counter

import duckdb
import pytest

from tagtally.plans import bibliography as bib
from tagtally.plans import publications, scholars
from tagtally.streaming import incremental, streams

TABLES = ("bib_lines", "count_lines", "pub_types")

CHECKED = {
    "read_lines": (bib.read_lines, bib.READ_LINES_SQL),
    "read_counts": (bib.read_counts, bib.READ_COUNTS_SQL),
    "write_counts": (bib.write_counts, bib.WRITE_COUNTS_SQL),
    "match_end_tags": (bib.match_end_tags_report, bib.MATCH_END_TAGS_SQL),
    "filter_tagged_lines": (bib.filter_tagged_lines_report, bib.FILTER_TAGGED_LINES_SQL),
    "extract_first_element": (bib.extract_first_element_report, bib.EXTRACT_FIRST_ELEMENT_SQL),
    "one_per_count": (bib.one_per_count_report, bib.ONE_PER_COUNT_SQL),
    "publication_counts": (bib.publication_counts, bib.PUBLICATION_COUNTS_SQL),
    "author_counts": (bib.author_counts, bib.AUTHOR_COUNTS_SQL),
    "top_authors": (bib.top_authors, bib.TOP_AUTHORS_SQL),
    "top_authors_from_lines": (bib.top_authors_from_lines, bib.TOP_AUTHORS_FROM_LINES_SQL),
    "author_ranking_via_count_files": (bib.author_ranking_via_count_files, bib.RANKING_VIA_COUNT_FILES_SQL),
    "line_counts": (bib.line_counts, bib.LINE_COUNTS_SQL),
    "sorted_count_lines": (bib.sorted_count_lines, bib.SORTED_COUNT_LINES_SQL),
    "top_k_authors": (bib.top_k_authors, bib.TOP_K_AUTHORS_SQL),
    "top_authors_with_ties": (bib.top_authors_with_ties, bib.TOP_AUTHORS_WITH_TIES_SQL),
    "author_ranking_full": (bib.author_ranking_full, bib.AUTHOR_RANKING_FULL_SQL),
    "author_count_histogram": (bib.author_count_histogram, bib.AUTHOR_COUNT_HISTOGRAM_SQL),
    "author_summary": (bib.author_summary, bib.AUTHOR_SUMMARY_SQL),
    "merged_author_counts": (bib.merged_author_counts, bib.MERGED_AUTHOR_COUNTS_SQL),
    "top_authors_merged_counts": (bib.top_authors_merged_counts, bib.TOP_AUTHORS_MERGED_COUNTS_SQL),
    "publication_counts_all_types": (bib.publication_counts_all_types, bib.PUBLICATION_COUNTS_ALL_TYPES_SQL),
    "editor_counts": (bib.editor_counts, bib.EDITOR_COUNTS_SQL),
    "title_counts": (bib.title_counts, bib.TITLE_COUNTS_SQL),
    "year_counts": (bib.year_counts, bib.YEAR_COUNTS_SQL),
    "journal_counts": (bib.journal_counts, bib.JOURNAL_COUNTS_SQL),
    "booktitle_counts": (bib.booktitle_counts, bib.BOOKTITLE_COUNTS_SQL),
    "school_counts": (bib.school_counts, bib.SCHOOL_COUNTS_SQL),
    "publisher_counts": (bib.publisher_counts, bib.PUBLISHER_COUNTS_SQL),
    "top_journals": (bib.top_journals, bib.TOP_JOURNALS_SQL),
    "top_booktitles": (bib.top_booktitles, bib.TOP_BOOKTITLES_SQL),
    "top_editors": (bib.top_editors, bib.TOP_EDITORS_SQL),
    "end_tag_census": (bib.end_tag_census, bib.END_TAG_CENSUS_SQL),
    "author_line_audit": (bib.author_line_audit, bib.AUTHOR_LINE_AUDIT_SQL),
    "invalid_author_lines": (bib.invalid_author_lines, bib.INVALID_AUTHOR_LINES_SQL),
    "invalid_count_lines": (bib.invalid_count_lines, bib.INVALID_COUNT_LINES_SQL),
    "author_counts_with_quarantine": (bib.author_counts_with_quarantine, bib.AUTHOR_COUNTS_WITH_QUARANTINE_SQL),
    "top_authors_with_quarantine": (bib.top_authors_with_quarantine, bib.TOP_AUTHORS_WITH_QUARANTINE_SQL),
    "publication_counts_by_file": (bib.publication_counts_by_file, bib.PUBLICATION_COUNTS_BY_FILE_SQL),
    "author_counts_for_glob": (bib.author_counts_for_glob, bib.AUTHOR_COUNTS_FOR_GLOB_SQL),
    "input_file_report": (bib.input_file_report, bib.INPUT_FILE_REPORT_SQL),
    "approx_top_authors": (bib.approx_top_authors, bib.HEAVY_HITTER_AUTHORS_SQL),
    "author_counts_by_record_type": (bib.author_counts_by_record_type, bib.AUTHOR_COUNTS_BY_RECORD_TYPE_SQL),
    "authors_per_record": (bib.authors_per_record, bib.AUTHORS_PER_RECORD_SQL),
    "record_summary": (bib.record_summary, bib.RECORD_SUMMARY_SQL),
    "author_active_years": (bib.author_active_years, bib.AUTHOR_ACTIVE_YEARS_SQL),
    "current_records": (publications.current_records, publications.CURRENT_RECORDS_SQL),
    "coauthor_network": (publications.coauthor_network, publications.COAUTHOR_NETWORK_SQL),
    "related_venues": (scholars.related_venues, scholars.RELATED_VENUES_SQL),
    "venue_newcomers": (publications.venue_newcomers, publications.VENUE_NEWCOMERS_SQL),
    "author_count_reconciliation": (publications.author_count_reconciliation,
                                    publications.AUTHOR_COUNT_RECONCILIATION_SQL),
    "publication_counts_per_landing_day": (streams.publication_counts_per_landing_day,
                                           streams.PUBLICATION_COUNTS_PER_LANDING_DAY_SQL),
    "author_mentions_per_landing_day": (streams.author_mentions_per_landing_day,
                                        streams.AUTHOR_MENTIONS_PER_LANDING_DAY_SQL),
    "publication_counts_stream": (streams.publication_counts_stream, bib.PUBLICATION_COUNTS_SQL),
    "author_counts_stream": (streams.author_counts_stream, bib.AUTHOR_COUNTS_SQL),
    "top_authors_stream": (streams.top_authors_stream, bib.TOP_AUTHORS_FROM_LINES_SQL),
    "author_counts_incremental": (incremental.author_counts_incremental, bib.AUTHOR_COUNTS_SQL),
    "publication_counts_incremental": (incremental.publication_counts_incremental, bib.PUBLICATION_COUNTS_SQL),
}


def _norm(v):
    if isinstance(v, list):
        return tuple(v)
    if isinstance(v, float):
        return round(v, 6)
    if getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def duck(folder, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    rel = con.execute(sql)
    return [d[0] for d in rel.description], [tuple(_norm(v) for v in r) for r in rel.fetchall()]


@pytest.fixture(scope="module")
def small(data_root):
    return f"{data_root}/sf0.001"


@pytest.mark.parametrize("name", sorted(CHECKED))
def test_report_equals_sql(spark, small, name):
    run, sql = CHECKED[name]
    df = run(spark, small)
    got = [tuple(_norm(v) for v in r) for r in df.collect()]
    cols, expected = duck(small, sql)
    assert df.columns == cols
    assert Counter(got) == Counter(expected)


def test_ordered_outputs(spark, small):
    ranked = bib.top_authors_from_lines(spark, small).collect()
    assert [r.n for r in ranked] == sorted((r.n for r in ranked), reverse=True)
    top = bib.top_k_authors(spark, small).collect()
    assert [r.rank for r in top] == list(range(1, len(top) + 1))
    merged = bib.sorted_count_lines(spark, small).orderBy("pos").collect()
    keys = [(r.author.encode(), r.n) for r in merged]
    assert keys == sorted(keys)


@pytest.fixture(scope="module")
def exact_author_counts(spark, data_root):
    folder = f"{data_root}/sf0.01"
    _, rows = duck(folder, bib.AUTHOR_COUNTS_SQL)
    return folder, dict(rows)


def test_approx_distinct_within_five_percent(spark, exact_author_counts):
    folder, exact = exact_author_counts
    est = bib.approx_distinct_authors(spark, folder).first().authors
    assert abs(est - len(exact)) <= 0.05 * len(exact)


def test_heavy_hitters_bounds(spark, exact_author_counts):
    folder, exact = exact_author_counts
    total = sum(exact.values())
    got = {r.author: r.n for r in bib.approx_top_authors(spark, folder).collect()}
    assert {a for a, f in exact.items() if f >= 0.01 * total} <= set(got)
    assert all(exact[a] >= 0.009 * total for a in got)
    assert all(exact[a] <= n <= exact[a] + 0.001 * total for a, n in got.items())


def test_quantiles_rank_error(spark, exact_author_counts):
    folder, exact = exact_author_counts
    counts = sorted(exact.values())
    m = len(counts)
    got = {r.q: r.n for r in bib.approx_author_count_quantiles(spark, folder).collect()}
    assert sorted(got) == [0.5, 0.9, 0.99, 0.999]
    for q, n in got.items():
        target = math.ceil(q * m)
        # ranks (1-based) holding the value n
        lo = counts.index(n) + 1
        hi = m - counts[::-1].index(n)
        assert lo - 0.01 * m <= target <= hi + 0.01 * m
