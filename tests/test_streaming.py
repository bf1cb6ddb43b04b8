"""Streams and stored count tables: the final result must not depend on how
the files are split into batches or runs, on restarts, or on copies."""

from __future__ import annotations

import datetime as dt


from conftest import sorted_rows
from pyspark.sql import functions as F

from tagtally.operators.ranking import top_distinct_counts
from tagtally.plans.jobs import author_counts, publication_counts
from tagtally.sources.landing import LINE_SCHEMA
from tagtally.streaming import incremental, streams

UTC = dt.timezone.utc


def _rows(path, landed, lines):
    rows, offset = [], 0
    for line in lines:
        rows.append((path, offset, landed, line))
        offset += len(line.encode()) + 1
    return rows


FILE_A = _rows("/land/a.xml", dt.datetime(2026, 3, 1, 23, 30, tzinfo=UTC),
               ["<article>", "<author>Ana</author>", "<author>Bo</author>", "</article>"])
FILE_B = _rows("/land/b.xml", dt.datetime(2026, 3, 2, 0, 30, tzinfo=UTC),
               ["<phdthesis>", "<author>Ana</author>", "</phdthesis><article>", "<author>Cy</author>",
                "</article>"])
FILE_C = _rows("/land/c.xml", dt.datetime(2026, 3, 4, 8, 0, tzinfo=UTC),
               ["<www>", "<author>Ana</author>", "</www>"])
HIDDEN = _rows("/land/_tmp.xml", dt.datetime(2026, 3, 4, 9, 0, tzinfo=UTC), ["<author>Ghost</author>", "</article>"])
# re-ingested copies of earlier lines, landing in a later file of the ingest table
COPIES = [FILE_A[1], FILE_A[3], FILE_B[1]]


def _land(spark, folder, name, rows):
    spark.createDataFrame(rows, LINE_SCHEMA).coalesce(1).write.parquet(f"{folder}/{name}")


def _landing(spark, scratch, batches):
    folder = f"{scratch}/landing"
    for i, rows in enumerate(batches):
        _land(spark, folder, f"batch-{i}", rows)
    return folder


def _stream(spark, folder):
    return streams.read_line_stream(spark, f"{folder}/*", max_files_per_trigger=1)


def _all_rows():
    return FILE_A + FILE_B + FILE_C + HIDDEN


def test_stream_counts_equal_batch_counts(spark, scratch):
    folder = _landing(spark, scratch, [FILE_A, FILE_B + HIDDEN, COPIES, FILE_C])
    batch = spark.createDataFrame(_all_rows(), LINE_SCHEMA)
    batch = batch.where(~F.col("path").endswith("_tmp.xml"))

    work = f"{scratch}/authors"
    streams.run_published(streams.author_count_state(_stream(spark, folder)), work)
    got = streams.latest_snapshot(spark, work, None)
    assert sorted_rows(got) == sorted_rows(author_counts(batch)) == [("Ana", 3), ("Bo", 1), ("Cy", 1)]

    work = f"{scratch}/types"
    types = ["article", "inproceedings", "phdthesis", "masterthesis"]
    streams.run_published(streams.publication_count_state(_stream(spark, folder), types), work)
    assert sorted_rows(streams.latest_snapshot(spark, work, None)) == sorted_rows(publication_counts(batch))

    work = f"{scratch}/top"
    streams.run_published(streams.author_count_state(_stream(spark, folder)), work,
                          lambda c: top_distinct_counts(c, 5, "author"))
    assert [tuple(r) for r in streams.latest_snapshot(spark, work, None).orderBy(F.desc("n")).collect()] == [
        ("Ana", 3), ("Bo", 1)]


def test_daily_counts_use_utc_landing_day(spark, scratch):
    folder = _landing(spark, scratch, [FILE_A, FILE_B, COPIES, FILE_C])
    work = f"{scratch}/daily"
    types = ["article", "inproceedings", "phdthesis", "masterthesis"]
    streams.run_published(streams.daily_publication_state(_stream(spark, folder), types), work)
    assert sorted_rows(streams.latest_snapshot(spark, work, None)) == [
        (dt.date(2026, 3, 1), "article", 1), (dt.date(2026, 3, 2), "article", 1),
        (dt.date(2026, 3, 2), "phdthesis", 1)]

    work = f"{scratch}/daily-authors"
    streams.run_published(streams.daily_author_state(_stream(spark, folder)), work, streams.daily_author_summary)
    assert sorted_rows(streams.latest_snapshot(spark, work, None)) == [
        (dt.date(2026, 3, 1), 2, 2), (dt.date(2026, 3, 2), 2, 2), (dt.date(2026, 3, 4), 1, 1)]


def test_restart_neither_loses_nor_double_counts(spark, scratch):
    folder = f"{scratch}/landing"
    _land(spark, folder, "batch-0", FILE_A)
    _land(spark, folder, "batch-1", FILE_B)
    work = f"{scratch}/authors"
    streams.run_published(streams.author_count_state(_stream(spark, folder)), work)
    assert sorted_rows(streams.latest_snapshot(spark, work, None)) == [("Ana", 2), ("Bo", 1), ("Cy", 1)]
    # the job stops; more files land, copies included; it starts again
    _land(spark, folder, "batch-2", COPIES)
    _land(spark, folder, "batch-3", FILE_C)
    streams.run_published(streams.author_count_state(_stream(spark, folder)), work)
    assert sorted_rows(streams.latest_snapshot(spark, work, None)) == [("Ana", 3), ("Bo", 1), ("Cy", 1)]
    # a run with nothing new changes nothing
    streams.run_published(streams.author_count_state(_stream(spark, folder)), work)
    assert sorted_rows(streams.latest_snapshot(spark, work, None)) == [("Ana", 3), ("Bo", 1), ("Cy", 1)]


def test_incremental_store_merges_each_file_once(spark, scratch):
    store = f"{scratch}/store"
    table = spark.createDataFrame(_all_rows(), LINE_SCHEMA).where(~F.col("path").endswith("_tmp.xml"))
    first = table.where(F.col("path") == "/land/a.xml")
    incremental.merge_new_files(first, store, author_counts, "author")
    assert sorted_rows(incremental.read_store(spark, store, "author")) == [("Ana", 1), ("Bo", 1)]
    # the next run sees all files plus copies of merged lines; a rerun adds nothing
    copies = spark.createDataFrame(COPIES, LINE_SCHEMA)
    everything = table.unionByName(copies)
    incremental.merge_new_files(everything, store, author_counts, "author")
    incremental.merge_new_files(everything, store, author_counts, "author")
    assert sorted_rows(incremental.read_store(spark, store, "author")) == sorted_rows(author_counts(table))
    assert len(incremental.committed_versions(spark, store)) == 3


def test_incremental_store_ignores_an_unfinished_version(spark, scratch):
    store = f"{scratch}/store"
    table = spark.createDataFrame(FILE_A + FILE_B, LINE_SCHEMA)
    incremental.merge_new_files(table.where(F.col("path") == "/land/a.xml"), store, author_counts, "author")
    # a run that stopped after its ledger, before its table was committed
    (spark.createDataFrame([("/land/b.xml",)], "path STRING")
     .write.parquet(f"{store}/v000002-{'0' * 32}/ledger"))
    incremental.merge_new_files(table, store, author_counts, "author")
    assert sorted_rows(incremental.read_store(spark, store, "author")) == [("Ana", 2), ("Bo", 1), ("Cy", 1)]


def test_incremental_runs_split_by_landing_time(spark, scratch):
    table = spark.createDataFrame(FILE_A + FILE_B + FILE_C + COPIES, LINE_SCHEMA)
    cuts = incremental.landing_cutoffs(table, 3)
    store = f"{scratch}/store"
    for cut in cuts:
        incremental.merge_new_files(table, store, author_counts, "author", F.timestamp_seconds(F.lit(int(cut))))
    incremental.merge_new_files(table, store, author_counts, "author")
    assert sorted_rows(incremental.read_store(spark, store, "author")) == [("Ana", 3), ("Bo", 1), ("Cy", 1)]


def test_incremental_store_takes_a_file_only_when_all_of_it_landed(spark, scratch):
    early, late = dt.datetime(2026, 1, 1, tzinfo=UTC), dt.datetime(2026, 1, 9, tzinfo=UTC)
    table = spark.createDataFrame(
        [("/land/a.xml", 0, early, "<author>Ana</author>"), ("/land/a.xml", 30, late, "<author>Bo</author>")], LINE_SCHEMA)
    store = f"{scratch}/store"
    incremental.merge_new_files(table, store, author_counts, "author", dt.datetime(2026, 1, 5, tzinfo=UTC))
    assert sorted_rows(incremental.read_store(spark, store, "author")) == []
    incremental.merge_new_files(table, store, author_counts, "author")
    assert sorted_rows(incremental.read_store(spark, store, "author")) == [("Ana", 1), ("Bo", 1)]


def test_old_snapshots_of_a_run_are_removed(spark, scratch):
    import os

    folder = _landing(spark, scratch, [FILE_A, FILE_B, FILE_C])
    work = f"{scratch}/authors"
    streams.run_published(streams.author_count_state(_stream(spark, folder)), work, keep_snapshots=1)
    published = sorted(os.listdir(streams.snapshot_folder(work)))
    assert published == ["batch-000000000002"]
    assert sorted_rows(streams.latest_snapshot(spark, work, None)) == [("Ana", 3), ("Bo", 1), ("Cy", 1)]


def test_stream_over_a_table_folder(spark, scratch):
    # the line table stored as a folder of part files
    spark.createDataFrame(FILE_A + FILE_B, LINE_SCHEMA).repartition(3).write.parquet(f"{scratch}/bib_lines.parquet")
    got = streams.author_counts_stream(spark, scratch)
    assert sorted_rows(got) == [("Ana", 2), ("Bo", 1), ("Cy", 1)]


def test_stream_over_landing_dump_files(spark, scratch):
    import gzip
    import os

    landing = f"{scratch}/landing"
    os.makedirs(landing)

    def land(name, text, compress=False):
        data = text.encode()
        with open(f"{landing}/{name}", "wb") as f:
            f.write(gzip.compress(data) if compress else data)

    land("a.xml", "<article key='a'>\n<author>Ana</author>\n<author>Bo</author>\n</article>\n")
    land("_partial.xml", "<author>Ghost</author>\n")
    work = f"{scratch}/authors"

    def run():
        stream = streams.read_dump_stream(spark, landing, max_files_per_trigger=1)
        streams.run_published(streams.author_count_state(stream), work)
        return sorted_rows(streams.latest_snapshot(spark, work, None))

    assert run() == [("Ana", 1), ("Bo", 1)]
    land("b.xml.gz", "<www key='h'>\n<author>Ana</author>\n</www>\n", compress=True)
    assert run() == [("Ana", 2), ("Bo", 1)]
    types = ["article", "www"]
    stream = streams.read_dump_stream(spark, landing)
    streams.run_published(streams.publication_count_state(stream, types), f"{scratch}/types")
    assert sorted_rows(streams.latest_snapshot(spark, f"{scratch}/types", None)) == [("article", 1), ("www", 1)]
