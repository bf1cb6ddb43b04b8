"""Reading dump and count files, writing count files, and the
folder-to-folder jobs."""

from __future__ import annotations

import bz2
import gzip
import os

import pytest
from conftest import sorted_rows

from tagtally.plans import jobs
from tagtally.sources.landing import read_dump_files
from test_tags import SMALL_DUMP


def _write(path, data: bytes):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "wb") as f:
        f.write(data)


def test_line_ends_and_bom(spark, scratch):
    _write(f"{scratch}/in/a.xml", b"\xef\xbb\xbfa\r\nb\rc\n\nd")
    got = [r.line for r in read_dump_files(spark, f"{scratch}/in").collect()]
    assert got == ["a", "b", "c", "", "d"]


def test_invalid_utf8_groups_alike(spark, scratch):
    _write(f"{scratch}/in/a.xml", b"M\xfcller\nM\xf6ller\n")
    lines = read_dump_files(spark, f"{scratch}/in")
    rows = lines.groupBy("line").count().collect()
    assert [(r.line, r["count"]) for r in rows] == [("M�ller", 2)]


def test_codecs_hidden_files_and_glob(spark, scratch):
    d = f"{scratch}/in"
    _write(f"{d}/x.gz", gzip.compress(b"<author>X</author>\n"))
    _write(f"{d}/y.bz2", bz2.compress(b"<author>Y</author>\n"))
    _write(f"{d}/z", b"<author>Z</author>\n")
    _write(f"{d}/_h", b"<author>H</author>\n")
    _write(f"{d}/.h", b"<author>H</author>\n")
    _write(f"{d}/empty.xml", b"")
    assert sorted(r.line for r in read_dump_files(spark, d).collect()) == [
        "<author>X</author>", "<author>Y</author>", "<author>Z</author>"]
    assert [r.line for r in read_dump_files(spark, d, glob="*.gz").collect()] == ["<author>X</author>"]
    assert [r.line for r in read_dump_files(spark, f"{d}/y.*").collect()] == ["<author>Y</author>"]


def _read_text(folder):
    parts = sorted(p for p in os.listdir(folder) if p.startswith("part-"))
    return "".join(open(f"{folder}/{p}", encoding="utf-8").read() for p in parts)


def _dump(scratch):
    d = f"{scratch}/dump"
    half = len(SMALL_DUMP) // 2
    _write(f"{d}/part-1.xml.gz", gzip.compress(("\n".join(SMALL_DUMP[:half]) + "\n").encode()))
    _write(f"{d}/part-2.xml", ("\n".join(SMALL_DUMP[half:]) + "\n").encode())
    _write(f"{d}/_tmp.xml", b"<author>Ghost</author>\n</article>\n")
    return d


def test_jobs_write_sorted_files(spark, scratch):
    d = _dump(scratch)
    types = jobs.run_publication_counts(spark, d, f"{scratch}/types")
    assert sorted_rows(types) == [("article", 2), ("inproceedings", 1), ("phdthesis", 1)]
    assert _read_text(f"{scratch}/types") == "article\t2\ninproceedings\t1\nphdthesis\t1\n"

    authors = jobs.run_author_counts(spark, d, f"{scratch}/authors")
    assert len(authors.collect()) == 5
    assert _read_text(f"{scratch}/authors") == (
        "Ana Lima\t4\nBo Chen\t2\nCy Diaz\t1\nDi Egan\t1\nJ&ouml;rg Roth\t1\n")

    ranking = jobs.run_top_authors(spark, f"{scratch}/authors", f"{scratch}/ranking")
    assert [tuple(r) for r in ranking.collect()] == [("Ana Lima", 4), ("Bo Chen", 2), ("Cy Diaz", 1)]
    assert _read_text(f"{scratch}/ranking") == "Ana Lima\t4\nBo Chen\t2\nCy Diaz\t1\n"

    direct = jobs.run_top_authors_from_lines(spark, d, f"{scratch}/direct")
    assert [tuple(r) for r in direct.collect()] == [("Ana Lima", 4), ("Bo Chen", 2), ("Cy Diaz", 1)]

    with pytest.raises(FileExistsError):
        jobs.run_author_counts(spark, d, f"{scratch}/authors")


def test_ranking_via_count_files_resumes(spark, scratch):
    d = _dump(scratch)
    counts, ranking = f"{scratch}/counts", f"{scratch}/ranking"
    first = jobs.run_ranking_via_count_files(spark, d, counts, ranking)
    assert [tuple(r) for r in first.collect()] == [("Ana Lima", 4), ("Bo Chen", 2), ("Cy Diaz", 1)]
    # a stop after the count step: only the ranking runs again, on the stored file
    before = sorted(os.listdir(counts))
    again = jobs.run_ranking_via_count_files(spark, d, counts, f"{scratch}/ranking-2")
    assert sorted(os.listdir(counts)) == before
    assert [tuple(r) for r in again.collect()] == [tuple(r) for r in first.collect()]
    # an unfinished count folder is reported, not silently reused
    os.makedirs(f"{scratch}/half")
    with pytest.raises(RuntimeError, match="incomplete"):
        jobs.run_ranking_via_count_files(spark, d, f"{scratch}/half", f"{scratch}/ranking-3")


def test_ranking_fails_on_a_bad_count_file(spark, scratch):
    _write(f"{scratch}/c/part-r-00000", b"A\t3\nB\t3.5\n")
    with pytest.raises(Exception, match="malformed count line"):
        jobs.run_top_authors(spark, f"{scratch}/c", f"{scratch}/ranking")
    assert not os.path.exists(f"{scratch}/ranking/_SUCCESS")


def test_command_line(spark, scratch):
    from tagtally.__main__ import main

    d = _dump(scratch)
    assert main(["author-counts", d, f"{scratch}/authors"]) == 0
    assert _read_text(f"{scratch}/authors").startswith("Ana Lima\t4\n")
    assert main(["top-authors", f"{scratch}/authors", f"{scratch}/ranking", "--k", "2"]) == 0
    assert _read_text(f"{scratch}/ranking") == "Ana Lima\t4\nBo Chen\t2\n"
    assert main(["publication-counts", d, f"{scratch}/types", "--types", "www,article"]) == 0
    assert _read_text(f"{scratch}/types") == "article\t2\nwww\t1\n"
    # an existing output folder and a malformed author line both end in status 1
    assert main(["author-counts", d, f"{scratch}/authors"]) == 1
    _write(f"{scratch}/bad/part.xml", b"<author>A</author>\n<author>B\n")
    assert main(["author-counts", f"{scratch}/bad", f"{scratch}/bad-out"]) == 1


def test_file_name_globs_match_like_the_shell(spark):
    import fnmatch

    from pyspark.sql import functions as F

    from tagtally.plans.bibliography import glob_pattern

    names = ["a.gz", "a.GZ", "a.xml.gz", "bib-delta-1.xml", "b.bz2", "ab.bz2", "x.gz.tmp", ".h.gz", "gz", "a\nb.gz"]
    df = spark.createDataFrame([(n,) for n in names], "name STRING")
    for glob in ["*.gz", "bib-*.xml", "?.bz2", "[ab]*.gz", "*"]:
        got = sorted(r.name for r in df.where(F.col("name").rlike(glob_pattern(glob))).collect())
        assert got == sorted(n for n in names if fnmatch.fnmatchcase(n, glob)), glob
