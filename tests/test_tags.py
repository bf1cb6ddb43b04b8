"""Tag matching and element extraction on single lines."""

from __future__ import annotations

import pytest
from conftest import lines_df, sorted_rows
from pyspark.sql import functions as F

from tagtally.functions.text import closing_tags, first_element_value
from tagtally.operators.tags import (
    broken_element_lines,
    closing_tag_mentions,
    extract_first_element,
    filter_tagged_lines,
    match_end_tags,
)
from tagtally.plans.jobs import author_counts, publication_counts


def _types_of(spark, line):
    df = match_end_tags(lines_df(spark, [line]))
    return sorted(r.pub_type for r in df.collect())


@pytest.mark.parametrize(
    "line, expected",
    [
        ("</article></article>", ["article"]),
        ("</article></phdthesis>", ["article", "phdthesis"]),
        ("</masterthesis>", ["masterthesis"]),
        ("<!-- </article> -->", ["article"]),
        ("</mastersthesis>", []),
        ("</ARTICLE>", []),
        ("</article >", []),
        ("</book>", []),
        ("</proceedings>", []),
        ("</inproceedings><article key='x'>", ["inproceedings"]),
        ("", []),
    ],
)
def test_end_tags(spark, line, expected):
    assert _types_of(spark, line) == expected


def test_null_line_matches_nothing(spark):
    df = lines_df(spark, [None, "</article>"])
    assert match_end_tags(df).count() == 1
    assert filter_tagged_lines(df).count() == 0
    assert extract_first_element(df).count() == 0


@pytest.mark.parametrize(
    "line, expected",
    [
        ('<author id="1">A</author>', []),
        ("<editor>A</editor>", []),
        ("A</author>", []),
        ("<Author>A</Author>", []),
        ("<author>A</author><author>B</author>", ["A"]),
        ("<author> A </author>", [" A "]),
        ("<author></author>", [""]),
        ("<author><i>A</i></author>", ["<i>A</i>"]),
        ("<author>J&ouml;rg</author>", ["J&ouml;rg"]),
        ("\U0001F600<author>\U00020000x</author>", ["\U00020000x"]),
        ('<author orcid="1">A</author><editor>E</editor>', []),
        ("  <author>Tab\tName</author>", ["Tab\tName"]),
    ],
)
def test_first_author(spark, line, expected):
    df = extract_first_element(lines_df(spark, [line]))
    assert [r.author for r in df.collect()] == expected


@pytest.mark.parametrize(
    "line",
    ["<author>A", '<author id="1">A</author><author>B</author>', "</author><author>A"],
)
def test_broken_author_fails_the_job(spark, line):
    df = extract_first_element(lines_df(spark, ["<author>ok</author>", line]))
    with pytest.raises(Exception, match="malformed <author> element"):
        df.collect()
    # the lenient form leaves the line out, and the quarantine lists it
    lenient = extract_first_element(lines_df(spark, ["<author>ok</author>", line]), strict=False)
    assert [r.author for r in lenient.collect()] == ["ok"]
    assert [r.line for r in broken_element_lines(lines_df(spark, [line, "<author>x</author>"])).collect()] == [line]


def test_failure_surfaces_through_counts(spark):
    df = lines_df(spark, ["<author>A</author>", "<author>B"])
    with pytest.raises(Exception, match="malformed"):
        author_counts(df).collect()


def test_filter_keeps_lines_with_a_bare_tag(spark):
    lines = ['<author orcid="x">A</author>', '<author orcid="x">A</author> <author>B</author>',
             "<author>C</author>", "<editor>D</editor>", "<Author>E</Author>"]
    kept = [r.line for r in filter_tagged_lines(lines_df(spark, lines)).collect()]
    assert kept == lines[1:3]


def test_other_elements(spark):
    df = lines_df(spark, ["<editor>E1</editor>", "<title>T<sub>2</sub></title>", "<year>2020</year>"])
    got = df.select(
        first_element_value("line", "editor").alias("e"),
        first_element_value("line", "title").alias("t"),
        first_element_value("line", "year").alias("y"),
    ).collect()
    assert [tuple(r) for r in got] == [("E1", None, None), (None, "T<sub>2</sub>", None), (None, None, "2020")]


@pytest.mark.parametrize(
    "line, expected",
    [
        ("</article></article>", ["article"]),
        ("</ARTICLE>", ["ARTICLE"]),
        ("</article >", ["article "]),
        ("<!-- </x> -->", ["x"]),
        ("a</b", []),
        ("</>", [""]),
        ("</</a>", ["</a", "a"]),
        ("<author>A</author><year>1</year>", ["author", "year"]),
    ],
)
def test_closing_tag_texts(spark, line, expected):
    got = lines_df(spark, [line]).select(closing_tags("line").alias("t")).first().t
    assert sorted(got) == sorted(expected)
    mentions = closing_tag_mentions(lines_df(spark, [line]))
    assert sorted(r.tag for r in mentions.collect()) == sorted(expected)


SMALL_DUMP = """<bib>
<article key="a1">
<author>Ana Lima</author>
<author>Bo Chen</author>
</article>
<inproceedings key="c1">
<author>Ana Lima</author>
<author>J&ouml;rg Roth</author>
</inproceedings><article key="a2">
<author>Ana Lima</author>
<author>Bo Chen</author>
</article>
<phdthesis key="p1">
<author>Cy Diaz</author>
</phdthesis>
<mastersthesis key="m1">
<author>Di Egan</author>
</mastersthesis>
<www key="h1">
<author>Ana Lima</author>
</www>
</bib>""".split("\n")


def test_small_dump_counts(spark):
    df = lines_df(spark, SMALL_DUMP)
    assert sorted_rows(publication_counts(df)) == [("article", 2), ("inproceedings", 1), ("phdthesis", 1)]
    assert sorted_rows(author_counts(df)) == [
        ("Ana Lima", 4), ("Bo Chen", 2), ("Cy Diaz", 1), ("Di Egan", 1), ("J&ouml;rg Roth", 1)]


def test_copies_count_once(spark):
    df = lines_df(spark, SMALL_DUMP)
    doubled = df.unionByName(df.where(F.col("line").contains("Ana") | F.col("line").contains("</article>")))
    assert sorted_rows(author_counts(doubled)) == sorted_rows(author_counts(df))
    assert sorted_rows(publication_counts(doubled)) == sorted_rows(publication_counts(df))


def test_byte_order_mark_only_leaves_returned_text(spark):
    from tagtally.sources.landing import landed_lines

    # the first line of a file opens with a byte-order mark (U+FEFF)
    df = lines_df(spark, ["\ufeff<author>A</author></article>", "<author>B</author>"])
    assert [r.author for r in extract_first_element(df).collect()] == ["A", "B"]
    assert [r.pub_type for r in match_end_tags(df).collect()] == ["article"]
    assert [r.line for r in filter_tagged_lines(df).collect()][0].startswith("\ufeff")
    assert [r.line for r in landed_lines(df).orderBy("byte_offset").collect()] == [
        "<author>A</author></article>", "<author>B</author>"]
