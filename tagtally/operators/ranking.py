"""Sorts, top-k selections and ranks over count tables.

No operator here funnels a whole table through one task:

* top-k selections compile to ``TakeOrderedAndProject``: every partition
  keeps its own k best rows and only those are merged;
* ranks are computed on the histogram of counts (one row per distinct
  count, under sqrt(2N) rows for N mentions) and joined back, instead of a
  window over every key;
* global positions use a range-partitioned sort plus per-partition offsets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagtally.operators.aggregate import count_histogram, one_per_count


def sort_by_key(df: DataFrame, key: str) -> DataFrame:
    """Order rows by ``key`` ascending in UTF-8 byte order (Spark's binary
    string order), the order a count file is written in."""
    return df.orderBy(F.col(key).asc())


def _numbered(small: DataFrame, order: list[Column], rank: str) -> DataFrame:
    # ``small`` holds at most k rows, so a single-partition window is cheap.
    return small.withColumn(rank, F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_k(counts: DataFrame, k: int = 5, name: str = "author", rank: str | None = None) -> DataFrame:
    """The k rows with the highest ``n``, ties broken by name ascending.

    Equal counts are not collapsed.  With ``rank`` a 1-based INT position is
    added under that column name."""
    order = [F.col("n").desc(), F.col(name).asc()]
    best = counts.select(name, "n").orderBy(*order).limit(k)
    if rank:
        best = _numbered(best, order, rank).select(rank, name, "n")
    return best


def top_distinct_counts(counts: DataFrame, k: int = 5, name: str = "author") -> DataFrame:
    """The ranking of the count jobs: the k highest distinct counts, each with
    the smallest name holding it; other tied names are dropped.  Rows come
    in ``n`` descending order.

    The k highest counts are found first, over the counts alone (a hash
    aggregate of longs and a top-k per partition); only the rows holding one
    of them, joined against those at most k values, are grouped for their
    smallest name, so the names of the whole table are never sorted."""
    best = counts.select("n").distinct().orderBy(F.col("n").desc()).limit(k)
    holders = counts.select(name, "n").join(F.broadcast(best), "n")
    return one_per_count(holders, name).orderBy(F.col("n").desc()).limit(k)


def highest_counts(counts: DataFrame, k: int = 5, rank: str = "rank") -> DataFrame:
    """(n, rank) for the k highest distinct counts, rank 1 for the highest."""
    best = counts.select("n").distinct().orderBy(F.col("n").desc()).limit(k)
    return _numbered(best, [F.col("n").desc()], rank)


def with_top_count_ties(counts: DataFrame, k: int = 5, name: str = "author",
                        rank: str = "rank") -> DataFrame:
    """Every row whose count is among the k highest distinct counts, all
    tied names kept, with the position of its count among distinct counts.

    The right side of the join holds at most k rows, so it is broadcast."""
    return counts.join(F.broadcast(highest_counts(counts, k, rank)), "n").select(name, "n", rank)


def rank_by_count(counts: DataFrame, name: str = "author", rank: str = "rank") -> DataFrame:
    """Competition rank of every row: 1 plus the number of rows with a
    strictly higher count, so tied names share a rank and the next skips.

    Ranks are computed once per distinct count on the count histogram and
    joined back on ``n``; adaptive execution broadcasts the histogram when
    it is small and splits a skewed join partition otherwise."""
    hist = count_histogram(counts, "_keys")
    above = F.sum("_keys").over(
        Window.orderBy(F.col("n").desc()).rowsBetween(Window.unboundedPreceding, -1)
    )
    ranks = hist.select("n", (F.coalesce(above, F.lit(0)) + 1).cast("bigint").alias(rank))
    return counts.join(ranks, "n").select(name, "n", rank)


def number_in_order(df: DataFrame, order: list[Column], pos: str = "pos") -> DataFrame:
    """Add the 1-based position of each row in a global order.

    The rows are range-partitioned and sorted, each row gets its place in
    its partition, and a partition's offset is the number of rows in the
    partitions before it.  The sorted rows are checkpointed to the shared
    folder first, so both passes see the same partitions and a lost
    executor does not change the numbering."""
    ided = df.orderBy(*order).withColumn("_rid", F.monotonically_increasing_id()).checkpoint(eager=True)
    part = F.shiftright(F.col("_rid"), 33)
    in_part = F.col("_rid").bitwiseAND(F.lit((1 << 33) - 1))
    sizes = ided.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_rows"))
    offsets = sizes.select(
        "_part",
        F.coalesce(
            F.sum("_rows").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_offset"),
    )
    # one row per partition of the sorted data: a bounded, broadcastable side
    numbered = ided.join(F.broadcast(offsets), part == F.col("_part"))
    cols = [c for c in df.columns]
    return numbered.select((F.col("_offset") + in_part + 1).cast("bigint").alias(pos), *cols)
