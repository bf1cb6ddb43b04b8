"""Repeated lines removed from a corpus that documents join and leave.

A :class:`LineStore` keeps three kinds of tables in the shared folder: the
holders (which document has which line), exact reference counts (how many
documents hold a line, and the smallest of them), and cuckoo filters of the
counted lines, one to a shard.  Lines of new documents are looked up in the
filters; only those that may be known are joined with the counts.  Deleting
documents lowers the counts and takes lines that nobody holds out of the
filters, so a line comes back in the next document that has it.

Two lines are the same if they are equal without white space at their ends and
with A-Z in lower case.  Lines are known by 128 bits of hashes; the filters use
half of them, as does the comparison within one document.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tagtally.llm.cuckoo import FULL, CuckooFilter
from tagtally.llm.words import lower_ascii, map_batches, prepare_workers
from tagtally.sources.tables import WorkTables, read_table

SHORTEST = 10  # code points of a line that counts
LINE = ["high", "low"]


def on_lines(text: Column, shortest: int, of: Callable[[Column], Column]) -> Column:
    """``of`` each line of a text in the form in which lines are compared; null for short lines."""
    stripped = F.transform(F.split(lower_ascii(text), "\n"), lambda x: F.btrim(x, F.lit(" \t\n\x0b\x0c\r")))
    return F.transform(stripped, lambda x: F.when(F.length(x) >= shortest, of(x)))


def document_lines(docs: DataFrame, shortest: int) -> DataFrame:
    """(doc_id, high, low) for every different line of each row."""

    def distinct(batches):
        for batch in batches:
            ends = batch.column(1).offsets.to_numpy()
            lines = batch.column(1).flatten()
            row = np.repeat(np.arange(len(batch)), np.diff(ends))[lines.is_valid().to_numpy(zero_copy_only=False)]
            high, low = (lines.drop_null().field(i).to_numpy() for i in (0, 1))
            order = np.lexsort((low, high, row))
            row, high, low = row[order], high[order], low[order]
            new = np.ones(len(row), bool)
            new[1:] = (row[1:] != row[:-1]) | (high[1:] != high[:-1]) | (low[1:] != low[:-1])
            yield pa.record_batch([batch.column(0).take(pa.array(row[new])), pa.array(high[new]), pa.array(low[new])], ["doc_id", *LINE])

    hashed = on_lines(F.col("text"), shortest, lambda x: F.struct(F.xxhash64(x).alias("high"), F.xxhash64(F.lit(1), x).alias("low")))
    known = docs.where("doc_id is not null and text is not null").select("doc_id", hashed.alias("lines"))
    return map_batches(known, distinct, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, high long, low long")


class LineStore:
    """Counts of the documents that hold each line, while documents come and go.

    ``doc_id`` may be of any type with an order.  Rows that repeat one keep the
    lines they share; rows without one hold no lines and lose none.  A document
    must be deleted before a new version of it is inserted."""

    def __init__(self, spark: SparkSession, shortest: int = SHORTEST, full: int = FULL):
        self.tables, self.shortest, self.full = WorkTables(spark), shortest, full
        self.holders: dict[str, DataFrame] = {}  # one table for each insertion
        self.counts: DataFrame | None = None     # high, low, n, first
        self.filters: DataFrame | None = None    # shard, filter
        self.shards = 0

    def insert(self, docs: DataFrame) -> None:
        """Count the lines of new documents."""
        name = f"holders-{len(self.holders)}"
        self.holders[name] = self.tables.put(name, document_lines(docs, self.shortest))
        fresh = self.tables.put("fresh", self._count(self.holders[name]))
        if self.counts is None:
            self.counts, new = fresh, fresh
        else:
            maybe = fresh.join(self._maybe_known(fresh), "high", "left_semi")
            known = self.tables.put("known", maybe.join(self.counts.select(*LINE, F.col("n").alias("n_old"), F.col("first").alias("first_old")), LINE))
            merged = known.select(*LINE, (F.col("n") + F.col("n_old")).alias("n"), F.least("first", "first_old").alias("first"))
            new = fresh.join(known, LINE, "left_anti")
            self.counts = self.counts.join(known, LINE, "left_anti").union(merged).union(new)
        self.counts = self.tables.put("counts", self.counts)
        lines = self.counts.count()
        if self.filters is None or lines > self.shards * self.full:  # new filters, with room for as many lines again
            self.shards, self.filters = 2 * lines // self.full + 1, None
            new = self.counts
        self._change_filters(new, CuckooFilter.add)
        self.tables.drop("fresh", "known")

    def delete(self, doc_ids: DataFrame) -> None:
        """Forget the documents of a table with a ``doc_id``; unknown ones do no harm."""
        held, ids = self.held(), doc_ids.select("doc_id")
        touched = self.tables.put("touched", held.join(ids, "doc_id", "left_semi").select(*LINE).distinct())
        rest = self.tables.put("holders", held.join(ids, "doc_id", "left_anti"))
        self.tables.drop(*(name for name in self.holders if name != "holders"))
        self.holders = {"holders": rest}
        left = self.tables.put("left", self._count(rest.join(touched, LINE, "left_semi")))
        self.counts = self.tables.put("counts", self.counts.join(touched, LINE, "left_anti").union(left))
        self._change_filters(touched.join(left, LINE, "left_anti"), CuckooFilter.remove)
        self.tables.drop("touched", "left")

    def held(self) -> DataFrame:
        """(doc_id, high, low) of all documents in the store."""
        return reduce(DataFrame.union, self.holders.values())

    def clean(self, docs: DataFrame) -> DataFrame:
        """(doc_id, n_lines, n_dropped, kept) for every row of ``docs``, documents of the store.

        A line that several documents hold stays in the smallest of them only,
        as often as it stands there.  Null and empty texts have one empty line."""
        shared = self.counts.where("n > 1").select(*LINE, "first")
        gone = self.held().join(shared, LINE).where("doc_id > first").groupBy("doc_id").agg(F.collect_list("high").alias("gone"))

        def cut(batches):
            for batch in batches:
                total, dropped, kept = [], [], []
                for text, hashes, gone in zip(*batch.columns[1:]):
                    text = text.as_py()
                    total.append(text.count("\n") + 1)
                    if gone.is_valid:
                        drop = np.isin(pc.fill_null(hashes.values, 0).to_numpy(), gone.values.to_numpy())
                        text = "\n".join([line for line, d in zip(text.split("\n"), drop.tolist()) if not d])
                        dropped.append(int(drop.sum()))
                    else:
                        dropped.append(0)
                    kept.append(text)
                yield pa.record_batch([batch.column(0), pa.array(total, pa.int64()), pa.array(dropped, pa.int64()), pa.array(kept, pa.string())],
                                      ["doc_id", "n_lines", "n_dropped", "kept"])

        hashes = F.when(F.col("gone").isNotNull(), on_lines(F.col("text"), self.shortest, F.xxhash64))
        texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(gone, "doc_id", "left")
        return map_batches(texts.select("doc_id", "text", hashes.alias("hashes"), "gone"), cut,
                           f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_lines long, n_dropped long, kept string")

    @staticmethod
    def _count(holders: DataFrame) -> DataFrame:
        return holders.groupBy(*LINE).agg(F.count(F.lit(1)).alias("n"), F.min("doc_id").alias("first"))

    def _by_shard(self, lines: DataFrame):
        return lines.select("high", F.pmod(F.xxhash64("high"), F.lit(self.shards)).cast("int").alias("shard")).groupBy("shard")

    def _maybe_known(self, lines: DataFrame) -> DataFrame:
        """(high) of the lines that the filters do not rule out."""

        def look_up(own: pa.Table, stored: pa.Table) -> pa.Table:
            hashes = own.column("high").to_numpy().view(np.uint64)
            known = CuckooFilter(stored.column("filter")[0].as_py()).contains(hashes) if len(stored) else np.zeros(len(hashes), bool)
            return pa.table({"high": hashes[known].view(np.int64)})

        prepare_workers(lines.sparkSession)
        return self._by_shard(lines).cogroup(self.filters.groupBy("shard")).applyInArrow(look_up, "high long")

    def _change_filters(self, lines: DataFrame, change: Callable[[CuckooFilter, np.ndarray], None]) -> None:
        spark = lines.sparkSession
        stored = self.filters or spark.createDataFrame([], "shard int, filter binary")

        def apply(key, own: pa.Table, stored: pa.Table) -> pa.Table:
            found = CuckooFilter(stored.column("filter")[0].as_py() if len(stored) else None)
            change(found, own.column("high").to_numpy().view(np.uint64))
            return pa.table({"shard": pa.array([key[0].as_py()], pa.int32()), "filter": pa.array([found.to_bytes()], pa.binary())})

        prepare_workers(spark)
        self.filters = self.tables.put("filters", self._by_shard(lines).cogroup(stored.groupBy("shard")).applyInArrow(
            apply, "shard int, filter binary"))


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of every document, how many of them stand in an earlier one, and a digest of the rest.

    The documents enter the store in two halves, as deliveries do, so that
    lines of the second are looked up in the filters of the first."""
    docs = read_table(spark, folder, "documents")
    store, half = LineStore(spark), F.xxhash64("doc_id") < 0
    store.insert(docs.where(half))
    store.insert(docs.where(~half))
    return store.clean(docs).select("doc_id", "n_lines", "n_dropped", F.sha2("kept", 256).alias("kept_sha256"))
