"""Approximate nearest neighbours by inner product.

Vectors get one more component that gives all of them the same length, so the
largest inner product becomes the smallest distance.  A random stable
projection to eight dimensions keeps distances up to a chi-square factor; each
block of candidates has a kd-tree over its projections.  A query visits the
tree's leaves by projected distance, scores their vectors exactly, and stops
when the chi-square test says that a better vector would have shown up with
near certainty.  Queries are a stated part of the table and meet all rows in
blocks of bounded size, where several search at a time: each for itself, but
those that visit the same leaf share the work on its vectors.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tagtally.llm.words import prepare_workers
from tagtally.sources.tables import read_table

DIMENSIONS = 8   # of the projection; even
BLOCK = 8192     # candidates with a kd-tree of their own
QUERIES = 4096   # queries that meet a block in one task
LEAF = 64
TOGETHER = 64    # queries that search a block at the same time
CERTAINTY = 0.99


def chi_square(x: np.ndarray) -> np.ndarray:
    """Probability that a chi-square value with DIMENSIONS degrees of freedom is at most ``x``."""
    half = x / 2
    return 1 - np.exp(-half) * sum(half**i / math.factorial(i) for i in range(DIMENSIONS // 2))


def kd_leaves(points: np.ndarray) -> list[np.ndarray]:
    """Row numbers of the leaves of a kd-tree, halved along the widest side."""
    done, todo = [], [np.arange(len(points))]
    while todo:
        rows = todo.pop()
        if len(rows) <= LEAF:
            done.append(rows)
            continue
        own = points[rows]
        order = np.argpartition(own[:, np.argmax(np.ptp(own, axis=0))], len(rows) // 2)
        todo += [rows[order[:len(rows) // 2]], rows[order[len(rows) // 2:]]]
    return done


class Block:
    """Candidate vectors with a kd-tree over their projections."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, longest: float):
        self.longest = longest
        self.matrix = np.random.default_rng(5).normal(size=(vectors.shape[1] + 1, DIMENSIONS))
        rest = np.sqrt(np.maximum(longest - (vectors**2).sum(axis=1), 0))
        points = np.column_stack([vectors, rest]) @ self.matrix
        leaves = kd_leaves(points)
        order = np.concatenate(leaves)
        self.ids, self.vectors = ids[order], np.ascontiguousarray(vectors[order])
        self.ends = np.cumsum([len(x) for x in leaves])
        self.low = np.array([points[x].min(axis=0) for x in leaves])
        self.high = np.array([points[x].max(axis=0) for x in leaves])

    def nearest(self, own: np.ndarray, queries: np.ndarray, k: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each query, ids and inner products of the ``k`` best candidates found, its ``own`` id left out.

        Each query visits leaves in its own order and stops by itself; queries
        that are due at the same leaf score its vectors in one product."""
        points = np.array([query @ self.matrix[:-1] for query in queries])[:, None]
        far = (np.maximum(np.maximum(self.low - points, points - self.high), 0) ** 2).sum(axis=2)
        order = np.argsort(far, axis=1)
        turn = np.argsort(order, axis=1)
        sizes = np.diff(self.ends, prepend=0)
        starts = self.ends - sizes
        asks, at_own = np.nonzero(self.ids == own[:, None])
        own_leaf = np.searchsorted(self.ends, at_own, side="right")
        scores = np.full((len(queries), len(sizes), sizes.max()), -np.inf)  # by query, turn and place in the leaf
        top = np.full((len(queries), k), -np.inf)                           # the best so far, the k-th first
        squares = np.einsum("ij,ij->i", queries, queries)
        searching, at, step = np.arange(len(queries)), 0, 4
        while at < len(sizes) and len(searching):
            due = (turn[searching] >= at) & (turn[searching] < at + step)
            for leaf in np.flatnonzero(due.any(axis=0)):
                here = searching[due[:, leaf]]
                scores[here, turn[here, leaf], :sizes[leaf]] = queries[here] @ self.vectors[starts[leaf]:self.ends[leaf]].T
            scores[asks, turn[asks, own_leaf], at_own - starts[own_leaf]] = -np.inf
            seen = np.hstack([top[searching], scores[searching, at:at + step].reshape(len(searching), -1)])
            top[searching] = np.partition(seen, -k, axis=1)[:, -k:]
            at, step = at + step, step * 2
            if at < len(sizes):
                last = top[searching, 0]
                worst = np.maximum(self.longest + squares[searching] - 2 * last, 1e-12)
                done = chi_square(far[searching, order[searching, at]] / worst) >= CERTAINTY
                searching = searching[~done | np.isinf(last)]
        # a product's last digits depend on its place in a matrix, so all that may be among the best are scored again alone
        rounding = 4 * queries.shape[1] * np.finfo(float).eps * np.sqrt(self.longest * squares)
        least = np.maximum(top[:, 0] - rounding, np.finfo(float).min)
        for i, query in enumerate(queries):
            turns, places = np.nonzero(scores[i] >= least[i])
            rows = starts[order[i, turns]] + places
            exact = np.einsum("ij,j->i", self.vectors[rows], query)
            best = np.lexsort((self.ids[rows], -exact))[:k]
            yield self.ids[rows[best]], exact[best]


def usable(vectors: DataFrame) -> DataFrame:
    """(vec_id, v): rows with a vector that is finite and not zero, in double precision."""
    wide = vectors.where("vec_id is not null and embedding is not null").select(
        "vec_id", F.col("embedding").cast("array<double>").alias("v"))
    return wide.where(
        F.forall("v", lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False))) & F.exists("v", lambda x: x != 0))


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """(query_id, rank, vec_id, score): up to ``k`` rows with the largest inner products.

    Both tables have (vec_id, embedding).  Vectors that are null, zero, not
    finite take no part, nor do those of another length than most of
    ``vectors``.  A query never finds rows with its own id; ties go to the
    smaller id."""
    squares = F.aggregate("v", F.lit(0.0), lambda a, x: a + x * x)
    sizes = usable(vectors).groupBy(F.size("v").alias("size")).agg(F.count(F.lit(1)).alias("n"), F.max(squares))
    usual, count, longest = sizes.orderBy(F.desc("n"), "size").first() or (0, 0, None)
    rows, asked = (usable(table).where(F.size("v") == usual) for table in (vectors, queries))
    blocks, parts = -(-count // BLOCK) or 1, -(-asked.count() // QUERIES) or 1
    block = F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int").alias("block")
    part = F.pmod(F.xxhash64("vec_id", F.lit(1)), F.lit(parts)).cast("int").alias("part")
    every = lambda n, name: F.explode(F.sequence(F.lit(0), F.lit(n - 1))).alias(name)
    candidates = rows.select("vec_id", "v", block, every(parts, "part"))
    wanted = asked.select("vec_id", "v", part, every(blocks, "block"))

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        found = []
        if left.num_rows and right.num_rows:
            matrix = lambda t: t.column("v").combine_chunks().flatten().to_numpy().reshape(t.num_rows, -1)
            tree = Block(left.column("vec_id").to_numpy(), matrix(left), longest)
            own, queries = right.column("vec_id").to_numpy(), matrix(right)
            for at in range(0, len(own), TOGETHER):
                some = slice(at, at + TOGETHER)
                found += [(np.full(len(ids), x), ids, scores) for x, (ids, scores) in zip(own[some], tree.nearest(own[some], queries[some], k))]
        columns = [np.concatenate(x) for x in zip(*found)] or [np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)]
        return pa.table(dict(zip(("query_id", "vec_id", "score"), columns)))

    prepare_workers(vectors.sparkSession)
    found = candidates.groupBy("block", "part").cogroup(wanted.groupBy("block", "part")).applyInArrow(
        search, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every row whose id is divisible by 20."""
    vectors = read_table(spark, folder, "embeddings")
    return nearest_vectors(vectors, vectors.where("vec_id % 20 = 0"))
