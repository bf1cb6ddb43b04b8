"""Reports over a small made-up table folder, against rows written by hand."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from conftest import sorted_rows
from pyspark.errors import PySparkException

from tagtally.operators.ranking import number_in_order, sort_by_key
from tagtally.plans import bibliography as bib
from tagtally.plans import jobs

LANDED = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
LINES = [  # invented dump lines; the fourth line of a.xml is broken
    ("/in/a.xml", ["<article key='1'>", "<author>Ana</author>", "<year>2001</year>", "<author>Bo", "</article>"]),
    ("/in/b.xml", ["<www key='2'>", "<author>Ana</author>", "<author>Cy</author>", "<year>1999\u0085</year>", "</www>"]),
]


@pytest.fixture
def folder(spark, scratch):
    def write(files, counts=("Ana\t2", "Bo\t1")):
        rows = [(p, 100 * i, LANDED, x) for p, lines in files for i, x in enumerate(lines)]
        spark.createDataFrame(rows, "path string, byte_offset long, modified_at timestamp, line string").write.parquet(
            f"{scratch}/bib_lines.parquet")
        spark.createDataFrame([("/c/part-0", 9 * i, x) for i, x in enumerate(counts)],
                              "path string, byte_offset long, line string").write.parquet(f"{scratch}/count_lines.parquet")
        spark.createDataFrame([("article", True), ("www", False)], "pub_type string, in_default boolean").write.parquet(
            f"{scratch}/pub_types.parquet")
        return scratch
    return write


def test_counts_with_quarantine(spark, folder, scratch):
    at = folder(LINES)
    assert sorted_rows(bib.author_counts_with_quarantine(spark, at)) == [("Ana", 2), ("Cy", 1)]
    lines = spark.read.parquet(f"{at}/bib_lines.parquet")
    jobs.write_author_counts_with_quarantine(lines, f"{scratch}/out", f"{scratch}/bad")
    assert sorted_rows(spark.read.parquet(f"{scratch}/bad")) == [("/in/a.xml", 300, "<author>Bo")]
    with pytest.raises(FileExistsError):
        jobs.write_author_counts_with_quarantine(lines, f"{scratch}/new", f"{scratch}/bad")
    with pytest.raises(FileExistsError):
        jobs.write_author_counts_with_quarantine(lines, f"{scratch}/out", f"{scratch}/new")
    assert not os.path.exists(f"{scratch}/new")


def test_reports_by_record_and_file(spark, folder):
    at = folder([(p, [x for x in lines if x != "<author>Bo"]) for p, lines in LINES])
    assert sorted_rows(bib.publication_counts_by_file(spark, at)) == [("/in/a.xml", "article", 1)]
    assert sorted_rows(bib.author_active_years(spark, at)) == [("Ana", 2, 2001, 2001), ("Cy", 1, None, None)]
    assert sorted_rows(bib.authors_per_record(spark, at)) == [(1, 1), (2, 1)]


def test_one_bad_count_line_fails_every_use(spark, folder):
    at = folder(LINES, ("Ana\t2", "no count"))
    with pytest.raises(PySparkException):
        bib.read_counts(spark, at).count()
    with pytest.raises(PySparkException):
        bib.read_counts(spark, at).limit(1).collect()


def test_repeated_rows_spread_over_partitions(spark, folder):
    at = folder(LINES, ["Ana\t2"] * 1800 + [f"N{i}\t1" for i in range(200)])
    got = bib.sorted_count_lines(spark, at)
    assert [r.pos for r in got.orderBy("pos").collect()] == list(range(1, 2001))
    rows = bib.read_counts(spark, at)
    parts = rows.repartitionByRange(8, "author", "n", "path", "byte_offset").rdd.glom().map(len).collect()
    assert max(parts) < 600


def test_names_sort_by_utf8_bytes_over_several_files(spark, scratch):
    names = ["Z", "a", "\u00c9", "\uff21", "\U00020000"]
    df = spark.createDataFrame([(n, 1) for n in reversed(names)], "author string, n long").repartition(3)
    sort_by_key(df, "author").write.parquet(f"{scratch}/sorted")
    assert [r.author for r in sort_by_key(spark.read.parquet(f"{scratch}/sorted"), "author").collect()] == names
    assert [r.author for r in number_in_order(df, [df.author.asc()]).orderBy("pos").collect()] == names
