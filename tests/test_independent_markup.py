"""The tag operators on markup this library did not generate: the HTML of
the shared ``pages`` table, split into lines, against plain Python."""

from __future__ import annotations

import re
from collections import Counter

import pyarrow.parquet as pq
from conftest import sorted_rows
from pyspark.sql import functions as F

from tagtally.plans import jobs

LINE_END = r"\r\n|\r|\n"


def _page_lines(spark, folder):
    pages = spark.read.parquet(f"{folder}/pages.parquet")
    return pages.select(
        F.col("url").alias("path"),
        F.posexplode(F.split("html", LINE_END)).alias("byte_offset", "line"),
    ).withColumn("byte_offset", F.col("byte_offset").cast("bigint"))


def _python_lines(folder):
    table = pq.read_table(f"{folder}/pages.parquet", columns=["html"]).to_pylist()
    return [line for row in table if row["html"] is not None for line in re.split(LINE_END, row["html"])]


def test_counts_on_web_pages(spark, data_root):
    folder = f"{data_root}/sf0.001"
    lines = _page_lines(spark, folder)
    plain = _python_lines(folder)

    types = Counter(t for line in plain for t in jobs.DEFAULT_TYPES if f"</{t}>" in line)
    assert sorted_rows(jobs.publication_counts(lines)) == sorted(types.items())

    titles = Counter()
    for line in plain:
        start = line.find("<title>")
        if start >= 0:
            titles[line[start + 7:line.find("</title>")]] += 1
    counts = sorted_rows(jobs.element_counts(lines, "title"))
    assert counts == sorted(titles.items())
    assert sum(n for _, n in counts) == sum(1 for line in plain if "<title>" in line)
