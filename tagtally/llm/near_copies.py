"""Near-duplicate documents by MinHash, every link confirmed on the full texts.

A text is the set of its distinct word shingles.  Its sketch is filled by
rounds of hashed bin placement: every round throws each shingle into a random
bin with a random value above those of earlier rounds, until no bin is empty.
Texts that share a band of coordinates become candidates.  Candidates are not
paired: each shares a bucket link with the smallest document there, and the
connected groups of those links hold every true link.  Such a group is cut into
blocks of bounded size.  A text meets the blocks that hold a text with one of
its bands; those that meet are compared exactly, and each comparison sends back
only as many links as keep its connected texts connected.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagtally.llm.words import (
    SHARED_IDS, gram_hashes, prepare_workers, lower_ascii, map_batches, mix, shared_ids, slices, word_hashes,
)
from tagtally.operators.graph import connected_components
from tagtally.plans.jobs import save
from tagtally.sources.tables import read_table

WORDS = 5          # in a shingle
BANDS, ROWS = 40, 7  # finds a pair of similarity 0.85 but for two in ten million, of 0.8 but for one in ten thousand
BLOCK = 256        # texts of a block, and
SHINGLES = 500_000  # its shingles, about; a task compares two blocks


def shingle_sets(column: pa.Array, k: int = WORDS):
    """Yield (first row, row after the last, sizes, shingles): distinct shingle hashes, by row.

    A text with fewer than ``k`` words is one shingle, one without words none."""
    for first, last, offsets, values in slices(column):
        grams = gram_hashes(values, k)
        lengths = np.diff(offsets)
        row = np.repeat(np.arange(last - first), lengths)
        inside = np.arange(len(grams)) <= offsets[row[:len(grams)] + 1] - k
        grams, row = grams[inside], row[:len(inside)][inside]
        short = np.flatnonzero((lengths > 0) & (lengths < k))
        whole = [gram_hashes(values[offsets[i]:offsets[i + 1]], int(lengths[i]), int(lengths[i]) + 100)[0] for i in short]
        grams, row = np.concatenate([grams, np.array(whole, np.uint64)]), np.concatenate([row, short])
        order = np.lexsort((grams, row))
        grams, row = grams[order], row[order]
        new = np.ones(len(grams), bool)
        new[1:] = (grams[1:] != grams[:-1]) | (row[1:] != row[:-1])
        yield first, last, np.bincount(row[new], minlength=last - first), grams[new]


def sketches(sizes: np.ndarray, shingles: np.ndarray, bins: int) -> np.ndarray:
    """(rows, bins) coordinates of each set; rows of empty sets stay at the largest value."""
    empty = np.uint64(2**64 - 1)
    result = np.full(len(sizes) * bins, empty)
    row = np.repeat(np.arange(len(sizes)), sizes)
    for turn in range(2 * bins):
        if not len(row):
            break
        drawn = mix(shingles + np.uint64((turn + 1) * 0x9E3779B97F4A7C15 % 2**64))
        # later rounds place every shingle into one bin after the other, which fills what chance left empty
        place = (drawn >> np.uint64(32)) * np.uint64(bins) >> np.uint64(32) if turn < bins else np.uint64(turn - bins)
        value = (np.uint64(turn) << np.uint64(40)) | (mix(drawn) >> np.uint64(24))
        np.minimum.at(result, row * bins + place.astype(np.int64), value)
        open_ = (result.reshape(-1, bins) == empty).any(axis=1)[row]
        shingles, row = shingles[open_], row[open_]
    return result.reshape(-1, bins)


def sketch_documents(docs: DataFrame, bands: int = BANDS, rows: int = ROWS) -> DataFrame:
    """(doc_id, n_shingles, high, low, bands): set size, a 128-bit name of the set, its band hashes."""

    def sketch(batches):
        for batch in batches:
            for first, last, sizes, shingles in shingle_sets(batch.column(1)):
                row = np.repeat(np.arange(last - first), sizes)
                names = []
                for seed in (1, 2):
                    name = np.zeros(last - first, np.uint64)
                    np.add.at(name, row, mix(shingles + np.uint64(seed)))
                    names.append(pa.array(name.view(np.int64)))
                coordinates = sketches(sizes, shingles, bands * rows).reshape(last - first, bands, rows)
                keys = np.arange(bands, dtype=np.uint64)[None, :] + np.zeros((last - first, 1), np.uint64)
                for i in range(rows):
                    keys = mix(keys * np.uint64(31) + coordinates[:, :, i])
                ends = pa.array(np.arange(last - first + 1, dtype=np.int32) * bands)
                yield pa.record_batch(
                    [batch.column(0).slice(first, last - first), pa.array(sizes), *names,
                     pa.ListArray.from_arrays(ends, pa.array(keys.ravel().view(np.int64)))],
                    ["doc_id", "n_shingles", "high", "low", "bands"])

    hashed = docs.select("doc_id", word_hashes(lower_ascii(F.col("text"))).alias("w"))
    return map_batches(hashed, sketch, "doc_id long, n_shingles long, high long, low long, bands array<long>")


def spanning_links(sizes: np.ndarray, shingles: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Links that connect all sets which chains of similar pairs connect.

    Two sets are similar if 100 * intersection >= ``percent`` * union."""
    n = len(sizes)
    row = np.repeat(np.arange(n), sizes)
    _, column, seen = np.unique(shingles, return_inverse=True, return_counts=True)
    shared = seen[column] > 1
    row, column = row[shared], column[shared]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    common = np.zeros((n, n), np.float32)  # exact up to 2**24 shingles
    start = 0
    while start < len(column):
        stop = int(np.searchsorted(column, column[start] + 4096))
        part = np.zeros((n, int(column[stop - 1] - column[start]) + 1), np.float32)
        part[row[start:stop], column[start:stop] - column[start]] = 1
        common += part @ part.T
        start = stop
    union = sizes[:, None] + sizes[None, :] - common
    parent = list(range(n))

    def root(i: int) -> int:
        while parent[i] != i:
            parent[i] = i = parent[parent[i]]
        return i

    links = []
    for a, b in np.argwhere(np.triu(100 * common.astype(np.float64) >= percent * union, 1)).tolist():
        x, y = root(a), root(b)
        if x != y:
            parent[max(x, y)] = min(x, y)
            links.append((a, b))
    return links


def meetings(classes: DataFrame, groups: DataFrame, block: int = BLOCK, shingles: int = SHINGLES) -> DataFrame:
    """(doc_id, component, one, two): the pairs of blocks in which each text is compared.

    ``classes`` has doc_id, n_shingles and bands, ``groups`` the candidate groups (node, component)."""
    members = groups.join(classes.select(F.col("doc_id").alias("node"), "n_shingles", "bands"), "node")
    sizes = members.groupBy("component").agg(F.greatest(
        F.ceil(F.count(F.lit(1)) / block), F.ceil(F.sum("n_shingles") / shingles)).cast("int").alias("blocks"))
    dealt = members.join(sizes, "component").select(
        F.col("node").alias("doc_id"), "component", F.pmod(F.xxhash64("node"), "blocks").cast("int").alias("block"), "blocks", "bands")
    keys = dealt.where("blocks > 1").select("doc_id", "block", F.explode("bands").alias("key"))
    there = keys.groupBy("key").agg(F.sort_array(F.collect_set("block")).alias("others"))
    met = keys.join(there, "key").groupBy("doc_id").agg(F.array_distinct(F.flatten(F.collect_set("others"))).alias("others"))
    return dealt.join(met, "doc_id", "left").select(
        "doc_id", "component", "block", F.explode(F.coalesce("others", F.array("block"))).alias("other")).select(
        "doc_id", "component", F.least("block", "other").alias("one"), F.greatest("block", "other").alias("two"))


def confirmed_links(docs: DataFrame, dealt: DataFrame, percent: int) -> DataFrame:
    """(a, b): exact links between the texts that meet in ``dealt``."""
    dealt = save(dealt, "candidates")
    places = dealt.groupBy("doc_id").agg(F.collect_list(F.struct("component", "one", "two")).alias("places"))
    if dealt.count() <= SHARED_IDS:
        places = F.broadcast(places)
    hashed = docs.select("doc_id", "text").join(places, "doc_id").select("doc_id", word_hashes(lower_ascii(F.col("text"))).alias("w"), "places")
    dealt = hashed.select("doc_id", "w", F.explode("places").alias("place")).select("doc_id", "w", "place.*")

    def compare(table: pa.Table) -> pa.Table:
        ids = table.column("doc_id").to_numpy()
        found = [(s, g) for _, _, s, g in shingle_sets(table.column("w").combine_chunks())]
        links = spanning_links(np.concatenate([s for s, _ in found]), np.concatenate([g for _, g in found]), percent)
        a, b = np.array(links, np.int64).reshape(-1, 2).T
        return pa.table({"a": ids[a], "b": ids[b]})

    prepare_workers(docs.sparkSession)
    return dealt.groupBy("component", "one", "two").applyInArrow(compare, "a long, b long")


def near_copy_groups(docs: DataFrame, percent: int = 85, bands: int = BANDS, rows: int = ROWS) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every row of ``docs``.

    Documents whose shingle sets have ``percent`` of their union in common
    are linked; a component is named for the smallest doc_id that chains of
    links reach.  Texts that are null or without words are linked with
    nothing.  ``doc_id`` is an integer; rows that repeat one are one document,
    and rows without one are linked with nothing and have no component."""
    sketched = save(sketch_documents(docs, bands, rows), "sketches")
    name = ["n_shingles", "high", "low"]
    classes = save(sketched.where("n_shingles > 0 and doc_id is not null").groupBy(*name).agg(
        F.min(F.struct("doc_id", "bands")).alias("first")).select(*name, "first.*"), "classes")
    keys = classes.select("doc_id", F.explode("bands").alias("key"))
    buckets = keys.groupBy("key").agg(F.min("doc_id").alias("a"), F.count(F.lit(1)).alias("n")).where("n > 1")
    near = keys.join(buckets, "key").where("doc_id <> a").select("a", F.col("doc_id").alias("b")).distinct()
    links = confirmed_links(docs, meetings(classes, connected_components(near)), percent)
    groups = connected_components(links).withColumnRenamed("node", "doc_id")
    named = classes.join(groups, "doc_id", "left").select(*name, F.coalesce("component", "doc_id").alias("component_id"))
    return sketched.select("doc_id", *name).join(named, name, "left").select(
        "doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id"))


def without_copies(docs: DataFrame, percent: int = 85) -> DataFrame:
    """``docs`` with one document, the smallest id, of each group of near copies.

    Rows without a ``doc_id`` all stay."""
    copies = near_copy_groups(docs, percent).where("doc_id <> component_id").select("doc_id")
    return docs.join(shared_ids(copies), "doc_id", "left_anti").select(*docs.columns)


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near copies of every document, and whether it is the one to keep."""
    return near_copy_groups(read_table(spark, folder, "documents")).withColumn("kept", F.expr("doc_id <=> component_id"))
