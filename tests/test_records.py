"""Each line's enclosing record, checked against a plain scan of each file,
with chunks and blocks small enough that records span both."""

from __future__ import annotations

import random

import pytest
from conftest import sorted_rows
from pyspark.sql import functions as F

from tagtally.operators.records import record_start, record_texts, with_enclosing_record
from tagtally.sources import tables
from tagtally.sources.landing import landed_lines

TYPES = ["article", "inproceedings", "www", "mastersthesis", "masterthesis"]


def _files(seed):
    rng = random.Random(seed)
    rows = []
    for f in range(4):
        path = f"/land/f{f}.xml"
        offset = 0
        lines = ["<?xml version='1.0'?>", "<bib>"]
        if f == 1:
            lines.append("<author>Before Any</author>")
        for _ in range(rng.randint(0, 60 if f == 0 else 8)):
            t = rng.choice(TYPES)
            lines.append(f'<{t} key="k{rng.randint(0, 999)}">' if rng.random() < 0.8 else f"<{t}>")
            for _ in range(rng.randint(0, 4)):
                lines.append(f"<author>A{rng.randint(0, 5)}</author>")
            if rng.random() < 0.3:
                lines.append("<title>padding " + "x" * rng.randint(0, 80) + "</title>")
            nxt = rng.choice(TYPES)
            lines.append(f"</{t}><{nxt} key='n'>" if rng.random() < 0.1 else f"</{t}>")
            if rng.random() < 0.05:
                lines.append(f"<{t} key='x'><{nxt} key='y'><{t} key='z'>")
        lines.append("</bib>")
        for line in lines:
            rows.append((path, offset, line))
            offset += len(line.encode()) + 1
    return rows


def _expected(rows):
    out = {}
    for path in {r[0] for r in rows}:
        current = None
        for _, offset, line in sorted((r for r in rows if r[0] == path), key=lambda r: r[1]):
            # the start tag that begins last on the line
            best = None
            for t in TYPES:
                pos = max(line.rfind(f"<{t} "), line.rfind(f"<{t}>"))
                if pos >= 0 and (best is None or pos > best[0]):
                    best = (pos, t)
            if best:
                current = (offset, best[1])
            out[(path, offset)] = current
    return out


@pytest.mark.parametrize("seed, chunk, block", [(1, 8, 2), (2, 40, 3), (3, 1 << 20, 4096), (4, 1, 1)])
def test_enclosing_record_matches_a_scan(spark, seed, chunk, block):
    rows = _files(seed)
    df = spark.createDataFrame(rows, "path STRING, byte_offset BIGINT, line STRING")
    # re-ingested copies of some lines
    df = df.unionByName(df.where(F.col("byte_offset") % 3 == 0)).repartition(5)
    events = df.select("path", "byte_offset", record_start("line", TYPES).alias("start"), "line")
    got = with_enclosing_record(events, TYPES, chunk_bytes=chunk, block_chunks=block).collect()
    expected = _expected(rows)
    assert len(got) == len(rows)
    for r in got:
        want = expected[(r.path, r.byte_offset)]
        assert (r.record_offset, r.record_type) == (want or (None, None)), (r.path, r.byte_offset, r.line)


@pytest.mark.parametrize(
    "line, expected",
    [
        ('<article key="a">', "article"),
        ("<www>", "www"),
        ("</article>", None),
        ("<articles>", None),
        ("</inproceedings><article key='b'>", "article"),
        ("<www key='a'><article key='b'><www key='c'>", "www"),
        ("<article key='a'><www key='b'>", "www"),
        ("<mastersthesis key='m'>", "mastersthesis"),
        ("<masterthesis key='m'>", "masterthesis"),
        ("<author>A</author>", None),
        (None, None),
    ],
)
def test_record_start(spark, line, expected):
    df = spark.createDataFrame([(line,)], "line STRING")
    assert df.select(record_start("line", TYPES).alias("s")).first().s == expected


def test_counts_by_record_type(spark):
    from tagtally.operators.aggregate import count_by_key

    rows = [("/f", 0, "<article key='a'>"), ("/f", 20, "<author>X</author>"), ("/f", 40, "</article>"),
            ("/f", 60, "<www key='h'>"), ("/f", 80, "<author>X</author>"), ("/f", 100, "<author>Y</author>"),
            ("/f", 120, "</www>")]
    df = spark.createDataFrame(rows, "path STRING, byte_offset BIGINT, line STRING")
    events = df.select("path", "byte_offset", record_start("line", TYPES).alias("start"),
                       F.regexp_extract("line", "<author>(.*)</author>", 1).alias("author"))
    ctx = with_enclosing_record(events, TYPES, chunk_bytes=32, block_chunks=2)
    named = ctx.where(F.col("author") != "")
    assert sorted_rows(named.groupBy("record_type", "author").count()) == [
        ("article", "X", 1), ("www", "X", 1), ("www", "Y", 1)]
    assert sorted_rows(count_by_key(ctx.where(F.col("start").isNotNull()), "record_type")) == [
        ("article", 1), ("www", 1)]


def test_record_totals_match_a_scan(spark):
    from collections import Counter

    rows = _files(5)
    expected = _expected(rows)
    records, lines, authors = Counter(), Counter(), Counter()
    for path, offset, line in rows:
        rec = expected[(path, offset)]
        if rec is None:
            continue
        lines[rec[1]] += 1
        records[rec[1]] += rec[0] == offset
        authors[rec[1]] += "<author>" in line
    df = spark.createDataFrame(rows, "path STRING, byte_offset BIGINT, line STRING")
    events = df.select("path", "byte_offset", record_start("line", TYPES).alias("start"),
                       F.when(F.col("line").contains("<author>"), F.lit("a")).alias("author"))
    inside = with_enclosing_record(events, TYPES, chunk_bytes=16, block_chunks=2).where("record_offset is not null")
    got = inside.groupBy("record_type").agg(F.count("start"), F.count("author"), F.count(F.lit(1)))
    assert sorted_rows(got) == sorted((t, records[t], authors[t], lines[t]) for t in lines)


def test_author_active_years_on_a_table_folder(spark, scratch):
    import datetime as dt

    from tagtally.plans.bibliography import author_active_years

    landed = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
    lines = ["<bib>", "<article key='a'>", "<author>X</author>", "<year>2001</year>", "</article>",
             "<book key='b'>", "<year>1999</year>", "<author>X</author>", "<author>Y</author>", "</book>",
             "<www key='c'>", "<author>Y</author>", "</www>",
             "<article key='d'>", "<author>Z</author>", "<year>20x1</year>", "</article>"]
    rows, offset = [], 0
    for line in lines:
        rows.append(("/land/a.xml", offset, landed, line))
        offset += len(line) + 1
    spark.createDataFrame(rows, "path STRING, byte_offset BIGINT, modified_at TIMESTAMP, line STRING") \
        .write.parquet(f"{scratch}/bib_lines.parquet")
    spark.createDataFrame([("article", True), ("book", False), ("www", False)],
                          "pub_type STRING, in_default BOOLEAN").write.parquet(f"{scratch}/pub_types.parquet")
    got = sorted_rows(author_active_years(spark, scratch))
    assert got == [("X", 2, 1999, 2001), ("Y", 2, 1999, 1999), ("Z", 1, None, None)]


def test_any_white_space_or_the_line_end_may_follow_a_record_name(spark):
    df = spark.createDataFrame([("<article\tkey='a'>",), ("<www",), ("<article2 k>",)], "line STRING")
    got = [r.start for r in df.select(record_start("line", TYPES).alias("start")).collect()]
    assert got == ["article", "www", None]


def test_lines_are_shuffled_once(spark):
    rows = spark.createDataFrame(_files(1), "path STRING, byte_offset BIGINT, line STRING")
    events = rows.select("path", "byte_offset", record_start("line", TYPES).alias("start"), "line")
    plan = with_enclosing_record(events, TYPES)._jdf.queryExecution().executedPlan().toString()
    whole = [x for x in plan.split("\n") if "Exchange hashpartitioning(path" in x and "REPARTITION" in x]
    assert len(whole) == 1


def test_whole_records_are_read_with_one_shuffle_of_their_lines(spark):
    rows = spark.createDataFrame([(p, o, None, t) for p, o, t in _files(1)], "path STRING, byte_offset BIGINT, modified_at TIMESTAMP, line STRING")
    plan = record_texts(rows, TYPES, ["author"])._jdf.queryExecution().executedPlan().toString()
    assert plan.count("REPARTITION_BY_NUM") == 1 and plan.count("Generate posexplode") == 1


def test_more_lines_take_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(tables, "TASK_ROWS", 5)
    rows = spark.createDataFrame([("f", i, "x") for i in range(200)], "path STRING, byte_offset BIGINT, line STRING")
    assert landed_lines(rows).rdd.getNumPartitions() == 40
