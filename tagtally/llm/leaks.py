"""Benchmark items that stand in documents.

Texts are compared by shingles of five words.  Documents are read once, to find
stretches where so many places hold some item's shingle that a window of an
item's length could be similar to one.  The windows of these stretches and the
items of that length get SimHash fingerprints; all pairs within a radius are
found, and the exact weighted Jaccard similarity of their shingles decides (each
counts as often as it occurs).

The benchmark stays a table.  Only a bit map of its shingles, of a fixed size,
and its different lengths go to every task.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tagtally.llm.words import gram_hashes, map_batches, mix, prepare_workers, shared_ids, slices, words
from tagtally.sources.tables import WorkTables, read_table, save

WORDS = 5
SIMILAR = 0.8
RADIUS = 40      # of 128 bits; texts with a similarity of 0.8 differ in 19, give or take 4
MAP_BITS = 26    # the bit map takes 8 MB
TOGETHER = 200_000  # shingles of stretches that a task compares
BETWEEN = r"[^\p{L}\p{N}]+"
LATER = r"[\x{0E00}-\x{10FFFF}]"  # where such scripts begin
UNSPACED = r"[\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}]"


def plain_words(text: Column) -> Column:
    """Hashes of a text's words in lower case; signs between words do not matter.

    In scripts that put no spaces between words, every character is a word."""
    spaced = F.when(text.rlike(LATER), F.regexp_replace(text, f"({UNSPACED})", " $1 ")).otherwise(text)
    return F.transform(words(F.lower(spaced), BETWEEN), lambda w: F.xxhash64(w))


def enough(size: int, n: int) -> int:
    """Places of a window of ``size`` shingles that must hold a shingle of a similar item with ``n``."""
    return int(np.ceil(SIMILAR * (size + n) / (1 + SIMILAR) - 1e-9))


def item_shingles(benchmark: DataFrame) -> DataFrame:
    """(item_id, k, n, grams): the n shingles of k words of each item; a shorter item is one shingle as a whole."""

    def apply(batches):
        for batch in batches:
            found = []
            for item, w in zip(*(c.to_pylist() for c in batch.columns)):
                k = min(WORDS, len(w))
                found.append((item, k, len(w) - k + 1, gram_hashes(np.array(w, np.int64).view(np.uint64), k, k).view(np.int64)))
            columns = list(zip(*found)) or [[]] * 4
            yield pa.record_batch([batch.column(0), pa.array(columns[1], pa.int32()), pa.array(columns[2], pa.int32()),
                                   pa.array(columns[3], pa.list_(pa.int64()))], ["item_id", "k", "n", "grams"])

    hashed = benchmark.where("item_id is not null").select("item_id", plain_words(F.col("text")).alias("w")).where(F.size("w") > 0)
    return map_batches(hashed, apply, f"item_id {benchmark.schema['item_id'].dataType.simpleString()}, k int, n int, grams array<long>")


def shingle_map(items: DataFrame) -> np.ndarray:
    """One bit for each possible start of a shingle's hash, set where an item has such a shingle."""
    bit = items.select(F.explode("grams").alias("g")).select(F.shiftrightunsigned("g", 64 - MAP_BITS).alias("bit"))
    rows = bit.groupBy(F.shiftright("bit", 6).alias("at")).agg(F.bit_or(F.expr("shiftleft(1L, cast(bit & 63 as int))")).alias("bits")).toArrow()
    result = np.zeros(1 << (MAP_BITS - 6), np.uint64)
    result[rows.column("at").to_numpy()] = rows.column("bits").to_numpy().view(np.uint64)
    return result


def stretches(docs: DataFrame, items: DataFrame) -> DataFrame:
    """(doc_id, k, n, first_word, grams): the stretches of documents in which every window of n
    shingles has enough places with an item's shingle."""
    sizes: dict[int, list[int]] = {}
    for r in items.select("k", "n").distinct().collect():
        sizes.setdefault(r.k, []).append(r.n)
    known = docs.sparkSession.sparkContext.broadcast(shingle_map(items))

    def apply(batches):
        for batch in batches:
            rows, found = [], []
            for first, last, offsets, values in slices(batch.column(1)):
                for k, lengths in sizes.items():
                    grams = gram_hashes(values, k, k)
                    place = grams >> np.uint64(64 - MAP_BITS)
                    hit = (known.value[(place >> np.uint64(6)).astype(np.int64)] >> (place & np.uint64(63))) & np.uint64(1)
                    before = np.append(0, np.cumsum(hit, dtype=np.int64))
                    begin, end = offsets[:-1], np.maximum(offsets[1:] - k + 1, offsets[:-1])
                    total = before[np.minimum(end, len(grams))] - before[np.minimum(begin, len(grams))]
                    for r in np.flatnonzero(total >= enough(0, min(lengths))).tolist():
                        count = before[begin[r]:end[r] + 1]
                        for n in lengths:
                            size = min(n, len(count) - 1)  # a shorter text is one window
                            dense = np.flatnonzero(count[size:] - count[:-size] >= enough(size, n))
                            for run in np.split(dense, np.flatnonzero(np.diff(dense) > 1) + 1) if len(dense) else ():
                                rows.append(first + r)
                                found.append((k, n, int(run[0]), grams[begin[r] + run[0]:begin[r] + run[-1] + size].view(np.int64)))
            k, n, at, grams = zip(*found) if found else [()] * 4
            yield pa.record_batch([batch.column(0).take(pa.array(rows, pa.int64())), pa.array(k, pa.int32()), pa.array(n, pa.int32()),
                                   pa.array(at, pa.int64()), pa.array(grams, pa.list_(pa.int64()))], ["doc_id", "k", "n", "first_word", "grams"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return map_batches(docs.select("doc_id", plain_words(F.col("text")).alias("w")), apply,
                       f"doc_id {kind}, k int, n int, first_word long, grams array<long>")


def fingerprints(grams: np.ndarray, n: int) -> np.ndarray:
    """128-bit SimHash fingerprints of every window of ``n`` shingles, as two numbers each."""
    result = np.zeros((len(grams) - n + 1, 2), np.uint64)
    for half in (0, 1):
        drawn = mix(grams + np.uint64(half))
        for bit in range(64):
            ones = np.append(0, np.cumsum((drawn >> np.uint64(bit)) & np.uint64(1), dtype=np.int64))
            result[:, half] |= (2 * (ones[n:] - ones[:-n]) > n).astype(np.uint64) << np.uint64(bit)
    return result


def similarity(a: Counter, b: Counter) -> float:
    """Weighted Jaccard similarity of two bags of shingles."""
    common = sum((a & b).values())
    return common / (sum(a.values()) + sum(b.values()) - common)


def similar_windows(found: pa.Table, items: pa.Table) -> pa.Table:
    """(doc_id, item_id, similarity, first_word) of windows in stretches and items of the same length."""
    column = items.column("grams").combine_chunks()
    own, n = column.flatten().to_numpy().view(np.uint64), int(column.value_lengths()[0].as_py()) if len(items) else 1
    marks = fingerprints(own, n)[::n] if len(own) else np.zeros((0, 2), np.uint64)
    column = found.column("grams").combine_chunks()
    grams, lengths = column.flatten().to_numpy().view(np.uint64), column.value_lengths().to_numpy()
    sizes = np.minimum(lengths, n)
    of_size = np.repeat(sizes, lengths)
    bags: dict[int, Counter] = {}
    hits = [(np.zeros(0, np.int64),) * 2 + (np.zeros(0),) * 2]
    for size in np.unique(sizes).tolist() if len(marks) else ():
        rows, part = np.flatnonzero(sizes == size), grams[of_size == size]
        counts = lengths[rows] - size + 1
        row = np.repeat(rows, counts)  # one for each window
        at = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
        start = np.repeat(np.cumsum(lengths[rows]) - lengths[rows], counts) + at
        windows = fingerprints(part, size)[start]
        step = max(1, (1 << 22) // len(marks))
        for first in range(0, len(windows), step):
            some = windows[first:first + step]
            distance = sum(np.bitwise_count(some[:, None, h] ^ marks[None, :, h]).astype(np.int16) for h in (0, 1))
            w, i = np.nonzero(distance <= RADIUS)
            w += first
            score = np.zeros(len(w))
            for place, (begin, item) in enumerate(zip(start[w].tolist(), i.tolist())):
                if item not in bags:
                    bags[item] = Counter(own[item * n:(item + 1) * n].tolist())
                score[place] = similarity(Counter(part[begin:begin + size].tolist()), bags[item])
            good = score >= SIMILAR
            hits.append((row[w[good]], i[good], score[good], at[w[good]]))
    row, item, score, at = (np.concatenate(x) for x in zip(*hits))
    return pa.table({"doc_id": found.column("doc_id").take(pa.array(row)), "item_id": items.column("item_id").take(pa.array(item)),
                     "similarity": score, "first_word": pa.array((found.column("first_word").to_numpy()[row] + at).astype(np.int64))})


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """(doc_id, item_id, similarity, first_word) of every item found in a document.

    An item is found if a window of its length, or the whole of a shorter text,
    has a similarity of 0.8 or more.
    Null texts and items without words match nothing; items with fewer words
    than a shingle are found where all their words stand in order.  An item found
    several times in a text is reported at its best place, the first of several.
    Equal items are all reported.  An empty benchmark gives no rows."""
    tables = WorkTables(docs.sparkSession)
    items = tables.put("items", item_shingles(benchmark))
    found = tables.put("stretches", stretches(docs, items))
    # a length with many stretches is dealt to several tasks, each with all items of that length
    parts = found.groupBy("k", "n").agg(F.ceil(F.sum(F.size("grams")) / TOGETHER).cast("int").alias("parts"))
    dealt = found.join(parts, ["k", "n"]).withColumn("part", F.pmod(F.xxhash64("doc_id", "first_word"), "parts").cast("int"))
    copies = items.join(parts, ["k", "n"]).withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    prepare_workers(docs.sparkSession)
    kinds = [f"{c} {t.schema[c].dataType.simpleString()}" for c, t in (("doc_id", docs), ("item_id", benchmark))]
    group = ["k", "n", "part"]
    pairs = dealt.select(*group, "doc_id", "first_word", "grams").groupBy(*group).cogroup(
        copies.select(*group, "item_id", "grams").groupBy(*group)).applyInArrow(
        similar_windows, f"{kinds[0]}, {kinds[1]}, similarity double, first_word long")
    return pairs.groupBy("doc_id", "item_id").agg(F.min(F.struct((-F.col("similarity")).alias("less"), "first_word")).alias("best")).select(
        "doc_id", "item_id", (-F.col("best.less")).alias("similarity"), "best.first_word")


def without_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` in which no benchmark item stands; rows without a ``doc_id`` all stay."""
    leaks = save(find_leaks(docs, benchmark).select("doc_id").distinct(), "leaks")
    return docs.join(shared_ids(leaks), "doc_id", "left_anti").select(*docs.columns)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every benchmark item that stands in a document."""
    return find_leaks(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
