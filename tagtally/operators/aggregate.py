"""Grouped counts and their reductions.

Every aggregation here is decomposable, so Spark runs it as a partial
aggregate before the shuffle and a final one after.  A name that holds a
large share of all rows is folded into one partial row per input partition,
so hot keys never pile up in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def count_by_key(df: DataFrame, key: str) -> DataFrame:
    """(key, n): the number of rows per exact key value."""
    return df.groupBy(key).agg(F.count(F.lit(1)).alias("n"))


def sum_by_key(df: DataFrame, key: str, value: str = "n") -> DataFrame:
    """(key, n, lines): the sum of ``value`` per key and the rows summed."""
    return df.groupBy(key).agg(
        F.sum(value).cast("bigint").alias("n"), F.count(F.lit(1)).alias("lines")
    )


def one_per_count(counts: DataFrame, name: str = "author") -> DataFrame:
    """(name, n): one row per distinct count, with the smallest name in UTF-8
    byte order among rows with that count.  Repeated names are not summed.

    The result has at most one row per distinct count: for counts of N
    mentions that is under sqrt(2N) rows, so it stays small at any scale."""
    return counts.groupBy("n").agg(F.min(name).alias(name)).select(name, "n")


def count_histogram(counts: DataFrame, label: str = "authors") -> DataFrame:
    """(n, label): how many keys have each count."""
    return counts.groupBy("n").agg(F.count(F.lit(1)).alias(label))
