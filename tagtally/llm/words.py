"""Words of texts as Spark expressions, and word hashes as numpy arrays.

Texts are split and hashed inside the JVM; tasks that need array arithmetic
get the hashes of whole documents in Arrow batches and work on slices of a
bounded number of words.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

PACKAGE_PARENT = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
BATCH_SETTING, BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch", 1000
SHARED_IDS = 1_000_000  # ids that may be broadcast (some 16 MB)
SPACES = r"[\x20\x09-\x0D]+"


def lower_ascii(text: Column) -> Column:
    """``text`` with A-Z in lower case and every other letter as it is."""
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def words(text: Column, between: str = SPACES) -> Column:
    """The words of a text, those between matches of ``between``; none for null."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), between), "")


def word_hashes(text: Column) -> Column:
    """A 64-bit hash of each word of a text, in order."""
    return F.transform(words(text), lambda w: F.xxhash64(w))


def prepare_workers(spark: SparkSession) -> None:
    """Let Python workers import this package and get texts in small batches.

    The folder of the package joins their search path, which serves local
    sessions and executors with the package at the same place; elsewhere it
    comes with ``--py-files``.  Spark's usual 10,000 rows a batch can hold a
    whole partition of long texts; a session that still has that setting gets
    BATCH_ROWS instead."""
    if spark.conf.get(BATCH_SETTING) == "10000":
        spark.conf.set(BATCH_SETTING, str(BATCH_ROWS))
    environment = spark.sparkContext.environment
    paths = environment.get("PYTHONPATH", "").split(os.pathsep)
    if PACKAGE_PARENT not in paths:
        environment["PYTHONPATH"] = os.pathsep.join([PACKAGE_PARENT, *filter(None, paths)])


def map_batches(df: DataFrame, function: Callable, schema) -> DataFrame:
    """``mapInArrow`` with a function that may use this package.

    Workers serve one task after another, so each gives back the Arrow memory
    that it no longer uses."""

    def apply(batches):
        pool = pa.default_memory_pool()
        for batch in function(batches):
            yield batch
            pool.release_unused()

    prepare_workers(df.sparkSession)
    return df.mapInArrow(apply, schema)


def shared_ids(ids: DataFrame) -> DataFrame:
    """A table of ids for a join: broadcast up to SHARED_IDS rows, shuffled beyond."""
    return F.broadcast(ids) if ids.count() <= SHARED_IDS else ids


def slices(column: pa.Array, most: int = 1 << 18) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a list column into runs of whole rows with about ``most`` values.

    Yields (first row, row after the last, offsets from 0, values)."""
    offsets = column.offsets.to_numpy().astype(np.int64)
    values = column.values.to_numpy(zero_copy_only=False)
    first, rows = 0, len(offsets) - 1
    while first < rows:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + most, "right")) - 1)
        a, b = offsets[first], offsets[last]
        yield first, last, offsets[first:last + 1] - a, values[a:b].view(np.uint64)
        first = last


def mix(x: np.ndarray) -> np.ndarray:
    """Scatter 64-bit values over all their bits (a bijection)."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xC4CEB9FE1A85EC53)
    x ^= x >> np.uint64(33)
    return x


def gram_hashes(values: np.ndarray, k: int, seed: int = 1) -> np.ndarray:
    """Hash of the ``k`` consecutive values from every position that has them."""
    weights = np.random.default_rng(seed).integers(0, 1 << 63, k, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    n = len(values) - k + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    total = values[:n] * weights[0]
    for j in range(1, k):
        total += values[j:n + j] * weights[j]
    return mix(total)
