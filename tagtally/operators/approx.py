"""Approximate and threshold aggregates for very large mention tables.

* :func:`approx_distinct`: HyperLogLog++ (``approx_count_distinct``): each
  task keeps a fixed-size register array, merged after the shuffle, so
  memory does not grow with the number of distinct values.
* :func:`approx_quantiles`: Spark's percentile sketch
  (``percentile_approx``), again one bounded summary per task.
* :func:`heavy_hitters`: values on at least a given share of rows.  The
  counts are exact partial-then-final aggregates, which meet any error
  bound; the threshold comes from a scalar subquery, so nothing is joined
  or collected.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagtally.operators.aggregate import count_by_key


def approx_distinct(df: DataFrame, column: str, alias: str, rsd: float = 0.01) -> DataFrame:
    """One row: the estimated number of distinct non-null values of
    ``column``, as DOUBLE; 0 for no rows.  ``rsd`` is the target relative
    standard deviation (0.01 keeps the estimate well inside 5%)."""
    return df.agg(F.approx_count_distinct(column, rsd).cast("double").alias(alias))


def approx_quantiles(df: DataFrame, column: str, qs: Sequence[float],
                     accuracy: int = 10_000) -> DataFrame:
    """(q, column): one row per quantile; rank error about 1/accuracy of the
    row count.  No rows for empty input."""
    qs = [float(q) for q in qs]
    values = F.percentile_approx(column, qs, accuracy)
    pairs = F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("q"), values.alias("v"))
    return (
        df.agg(pairs.alias("p"))
        .select(F.explode("p").alias("p"))
        .select(F.col("p.q").alias("q"), F.col("p.v").cast("bigint").alias(column))
    )


def heavy_hitters(mentions: DataFrame, column: str, support: float) -> DataFrame:
    """(column, n) for every value on at least ``support`` of the rows."""
    counts = count_by_key(mentions, column)
    total = counts.agg(F.sum("n")).scalar()
    return counts.where(F.col("n") >= F.lit(support) * total).select(column, "n")
