"""Long passages that occur earlier in the corpus, removed word by word.

Every word covered by a window of 20 words that also starts earlier (in a
document with a smaller id, or further up in the same one) goes.

Recompression parses each text: rounds name runs of equal symbols and then
pairs of symbols by their content, so equal passages get equal symbols inside
and the symbols grow.  For each high-level symbol, all windows that start in
it make one unit; a unit seen before settles its windows at once.  What is
left lies at the edges of repeats: a window there is compared only if the
lowest name among its eight-word runs occurs twice in the corpus.  Names are
hashes of content (128 bits where they decide), so no round needs a shared
dictionary, and results do not depend on how a text happens to be parsed.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagtally.llm.words import gram_hashes, map_batches, mix, shared_ids, slices, word_hashes, words
from tagtally.plans.jobs import save
from tagtally.session import new_work_dir
from tagtally.sources import fs
from tagtally.sources.tables import read_table

WINDOW = 20
RUN = 8       # words in the runs that windows are sampled by
ROUNDS = 13   # symbols then hold some 40 words on average
TOP = np.uint64(2**64 - 1)


def symbol_starts(values: np.ndarray, row: np.ndarray, rounds: int = ROUNDS) -> np.ndarray:
    """Where the symbols start that ``rounds`` of naming runs and pairs leave."""
    names, starts = values, np.arange(len(values))
    for turn in range(rounds):
        same = row[1:] == row[:-1]
        first = np.ones(len(names), bool)
        first[1:] = (names[1:] != names[:-1]) | ~same
        if not first.all():
            at = np.flatnonzero(first)
            length = np.diff(np.append(at, len(names))).astype(np.uint64)
            names = np.where(length > 1, mix(names[at] + length * np.uint64(0x9E3779B97F4A7C15)), names[at])
            starts, row = starts[at], row[at]
            same = row[1:] == row[:-1]
        side = mix(names + np.uint64(turn + 1)) >> np.uint64(63)
        pair = np.flatnonzero((side[:-1] == 0) & (side[1:] == 1) & same)
        names = names.copy()
        names[pair] = mix(names[pair] * np.uint64(3) + mix(names[pair + 1]))
        keep = np.ones(len(names), bool)
        keep[pair + 1] = False
        names, starts, row = names[keep], starts[keep], row[keep]
    return starts


def over(values: np.ndarray, width: int, pick) -> np.ndarray:
    """``pick`` (minimum or maximum) of the ``width`` values from every position."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = pick(values[:-step], values[step:])
        done += step
    return values


def windows_of(values: np.ndarray, offsets: np.ndarray, window: int):
    """For a run of texts: row of each word, windows inside a text, and their 128-bit names."""
    row = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    high, low = gram_hashes(values, window, 11), gram_hashes(values, window, 12)
    inside = np.arange(len(high)) + window <= offsets[row[:len(high)] + 1]
    return row, inside, high, low


def sampled_runs(values: np.ndarray, row: np.ndarray, offsets: np.ndarray, inside: np.ndarray, window: int):
    """Names of the eight-word runs, and the lowest one in each window."""
    runs = gram_hashes(values, RUN, 13)
    runs[np.arange(len(runs)) + RUN > offsets[row[:len(runs)] + 1]] = TOP
    return runs, over(runs, window - RUN + 1, np.minimum)[:len(inside)]


def again(row: np.ndarray, high: np.ndarray, low: np.ndarray) -> np.ndarray:
    """1 where the same text has the same name further up, else 0."""
    order = np.lexsort((low, high, row))  # stable, so places stay in order
    same = np.ones(max(len(order) - 1, 0), bool)
    for x in (row, high, low):
        same &= x[order[1:]] == x[order[:-1]]
    found = np.zeros(len(order), np.int64)
    found[order[1:]] = same
    return found


def lists(rows: np.ndarray, count: int, *columns: np.ndarray) -> list[pa.Array]:
    """List columns with the values of each row; ``rows`` is sorted."""
    ends = pa.array(np.searchsorted(rows, np.arange(count + 1)).astype(np.int32))
    return [pa.ListArray.from_arrays(ends, pa.array(c.view(np.int64) if c.dtype == np.uint64 else c.astype(np.int64))) for c in columns]


def parse(docs: DataFrame, window: int) -> DataFrame:
    """(doc_id, units, runs): units as lists of names, starts, window counts and repeats in the text; names of sampled runs."""

    def apply(batches):
        for batch in batches:
            for first, last, offsets, values in slices(batch.column(1)):
                n = last - first
                columns = [np.zeros(0, np.int64)] * 5, np.zeros(0, np.int64), [np.zeros(0, np.int64)], np.zeros(0, np.int64)
                if len(values) >= window:
                    row, inside, high, low = windows_of(values, offsets, window)
                    starts = symbol_starts(values, row)
                    starts = starts[starts < len(inside)]
                    size = np.add.reduceat(inside.astype(np.int64), starts)
                    at = np.arange(len(inside)) - np.repeat(starts, np.diff(np.append(starts, len(inside))))
                    names = [np.add.reduceat(np.where(inside, mix(x + at.astype(np.uint64)), np.uint64(0)), starts) for x in (high, low)]
                    real = size > 0
                    runs, lowest = sampled_runs(values, row, offsets, inside, window)
                    # a run is sampled if it is the lowest of some window
                    edge = np.zeros(window - RUN, np.uint64)
                    reach = over(np.concatenate([edge, np.where(inside, lowest, 0), edge]), window - RUN + 1, np.maximum)[:len(runs)]
                    chosen = np.flatnonzero((reach == runs[:len(reach)]) & (reach > 0) & (reach < TOP))
                    (high, low), starts, size = (x[real] for x in names), starts[real], size[real]
                    columns = ([high, low, starts - offsets[row[starts]], size, again(row[starts], high, low)],
                               row[starts], [runs[chosen]], row[chosen])
                units, unit_row, sampled, run_row = columns
                yield pa.record_batch(
                    [batch.column(0).slice(first, n), *lists(unit_row, n, *units), *lists(run_row, n, *sampled)],
                    ["doc_id", "high", "low", "start", "size", "again", "run"])

    many = ", ".join(f"{c} array<long>" for c in ("high", "low", "start", "size", "again", "run"))
    return map_batches(docs.select("doc_id", word_hashes(F.col("text")).alias("w")), apply, f"doc_id long, {many}")


def seen_before(units: DataFrame) -> DataFrame:
    """(doc_id, start, size) of the units (high, low, doc_id, start, size, again) that also occur earlier.

    ``again`` marks repeats inside a text, so the smallest document is all that has to be found."""
    first = units.groupBy("high", "low").agg(F.min("doc_id").alias("first"), F.count(F.lit(1)).alias("n"))
    return units.join(first.where("n > 1").select("high", "low", "first"), ["high", "low"]).where(
        "doc_id > first or again = 1").select("doc_id", "start", "size")


def open_windows(docs: DataFrame, marks: DataFrame, window: int) -> DataFrame:
    """(doc_id, high, low, start, again): windows not settled by a unit whose sampled run occurs twice."""

    def apply(batches):
        for batch in batches:
            marked = [batch.column(i) for i in (2, 3, 4)]
            for first, last, offsets, values in slices(batch.column(1)):
                n, rows, found = last - first, np.zeros(0, np.int64), [np.zeros(0, np.int64)] * 4
                if len(values) >= window:
                    row, inside, high, low = windows_of(values, offsets, window)
                    lowest = sampled_runs(values, row, offsets, inside, window)[1]
                    starts, sizes, runs = (m.slice(first, n) for m in marked)
                    at = starts.flatten().to_numpy() + np.repeat(offsets[:-1], np.diff(starts.offsets.to_numpy()))
                    change = np.zeros(len(values) + 1, np.int64)
                    np.add.at(change, at, 1)
                    np.add.at(change, at + sizes.flatten().to_numpy(), -1)
                    settled = np.cumsum(change)[:len(inside)] > 0
                    # a run marked in one text of the slice is marked in all that sample it
                    twice = np.isin(lowest, runs.flatten().to_numpy().view(np.uint64))
                    open_ = np.flatnonzero(inside & ~settled & twice & (lowest < TOP))
                    rows, high, low = row[open_], high[open_], low[open_]
                    found = [high, low, open_ - offsets[rows], again(rows, high, low)]
                yield pa.record_batch([batch.column(0).slice(first, n), *lists(rows, n, *found)], ["doc_id", "high", "low", "start", "again"])

    hashed = docs.select("doc_id", word_hashes(F.col("text")).alias("w")).join(marks, "doc_id")
    return map_batches(hashed.select("doc_id", "w", "starts", "sizes", "runs"), apply,
                       "doc_id long, high array<long>, low array<long>, start array<long>, again array<long>")


def remove_repeats(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """(doc_id, n_words, n_removed, kept): each text without its repeated windows.

    ``kept`` holds the words left, joined by single spaces.  A null text has
    no words; texts shorter than a window stay whole.  ``doc_id`` is a unique
    integer; windows are judged on the input, not on what is left."""
    spark, folder = docs.sparkSession, new_work_dir(docs.sparkSession, "parsed")
    parse(docs, window).write.parquet(folder)
    parsed = spark.read.parquet(folder)
    zipped = lambda *names: F.explode(F.arrays_zip(*names)).alias("x")
    units = parsed.select("doc_id", zipped("high", "low", "start", "size", "again")).select("doc_id", "x.*")
    settled = save(seen_before(units), "units")
    runs = parsed.select("doc_id", F.explode("run").alias("run"))
    twice = runs.groupBy("run").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("run")
    null = F.lit(None).cast("long")
    marks = save(
        settled.select("doc_id", "start", "size", null.alias("run"))
        .union(runs.join(twice, "run").select("doc_id", null, null, "run"))
        .groupBy("doc_id").agg(F.sort_array(F.collect_list(F.struct("start", "size", "run"))).alias("m"))
        .select("doc_id", *(F.filter(F.col(f"m.{a}"), lambda x: x.isNotNull()).alias(f"{a}s") for a in ("start", "size", "run"))),
        "marks")
    fs.remove_folder(spark, folder)  # nothing below reads it
    touched = docs.select("doc_id", "text").join(shared_ids(marks.select("doc_id")), "doc_id", "left_semi")
    open_ = save(open_windows(touched, marks, window), "windows")
    edges = seen_before(open_.select("doc_id", zipped("high", "low", "start", "again")).select("doc_id", "x.*", F.lit(1).cast("long").alias("size")))
    gone = save(settled.union(edges).groupBy("doc_id").agg(
        F.sort_array(F.collect_list(F.struct("start", "size"))).alias("gone")), "repeats")
    ids = shared_ids(gone.select("doc_id"))
    find = re.compile(r"[^\x20\x09-\x0D]+").findall

    def cut(batches):
        for batch in batches:
            total, removed, kept = [], [], []
            for text, gone in zip(batch.column(1).to_pylist(), batch.column(2)):
                w = find(text or "")
                change = np.zeros(len(w) + 1, np.int64)
                start, size = (gone.values.field(i).to_numpy() for i in (0, 1))
                np.add.at(change, start, 1)
                np.add.at(change, start + size + window - 1, -1)
                stay = np.cumsum(change)[:-1] == 0
                total.append(len(w))
                removed.append(len(w) - int(stay.sum()))
                kept.append(" ".join([x for x, s in zip(w, stay.tolist()) if s]))
            yield pa.record_batch([batch.column(0), pa.array(total, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.string())],
                                  ["doc_id", "n_words", "n_removed", "kept"])

    text = docs.select("doc_id", "text")
    shorter = map_batches(text.join(ids, "doc_id", "left_semi").join(gone, "doc_id"), cut,
                          "doc_id long, n_words long, n_removed long, kept string")
    whole = text.join(ids, "doc_id", "left_anti").select("doc_id", words(F.col("text")).alias("w")).select(
        "doc_id", F.size("w").cast("long").alias("n_words"), F.lit(0).cast("long").alias("n_removed"), F.concat_ws(" ", "w").alias("kept"))
    return shorter.union(whole)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Words removed from every document as repeats, and a digest of the rest."""
    return remove_repeats(read_table(spark, folder, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
