"""Documents dealt into shards of nearly equal bytes, equal texts together.

Longest-processing-time scheduling: groups of equal texts, largest first, go
to the least loaded shard.  Only groups larger than a small fixed fraction of
a shard are scheduled one by one; the others are first bundled by hash, so the
scheduler sees at most ``2 * shards * grain`` items however large the corpus
is, and shards differ by about one part in ``grain``.  A group larger than a
fair share cannot be cut and fills its shard alone.
"""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tagtally.plans.jobs import save
from tagtally.sources.tables import read_table

GRAIN = 1024
NUMBERED_TOGETHER = 5_000


def schedule(items: list[tuple], shards: int) -> dict:
    """Shard of each (key, size) item: largest first, to the least loaded."""
    loads = [(0, s) for s in range(shards)]
    placed = {}
    for key, size in sorted(items, key=lambda x: (-x[1], x[0])):
        load, shard = heapq.heappop(loads)
        placed[key] = shard
        heapq.heappush(loads, (load + size, shard))
    return placed


def assign_shards(docs: DataFrame, shards: int = 16, grain: int = GRAIN) -> DataFrame:
    """(doc_id, size, text_crc32, shard, slot) for every row of ``docs``.

    ``size`` is the text's UTF-8 bytes plus one, ``slot`` counts a shard's
    rows from 0 without gaps.  A null text counts as an empty one and shares
    its group.  Repeated rows each get a slot; an empty table gives no rows."""
    spark = docs.sparkSession
    text = F.coalesce("text", F.lit(""))
    rows = save(docs.select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"),
        F.xxhash64(text).alias("group"),  # a collision only keeps two texts together
    ), "shard-sizes")
    total, count = rows.agg(F.coalesce(F.sum("size"), F.lit(0)), F.count(F.lit(1))).first()
    bundles = shards * grain
    bundle = F.pmod("group", F.lit(bundles))
    large = F.col("size") > total / bundles
    items = (
        rows.groupBy("group").agg(F.sum("size").alias("size"))
        .groupBy(large.alias("large"), F.when(large, F.col("group")).otherwise(bundle).alias("item"))
        .agg(F.sum("size").alias("size"))
    )
    # at most `bundles` groups exceed total / bundles, and there are `bundles` bundles
    placed = schedule([((r.large, r.item), r.size) for r in items.collect()], shards)
    table = spark.createDataFrame(
        [(large, item, shard) for (large, item), shard in placed.items()],
        "large boolean, item long, placed int",
    )
    alone = F.broadcast(table.where("large").select(F.col("item").alias("group"), F.col("placed").alias("own")))
    bundled = F.broadcast(table.where("not large").select(F.col("item").alias("bundle"), "placed"))
    dealt = (
        rows.join(alone, "group", "left").withColumn("bundle", bundle).join(bundled, "bundle", "left")
        .withColumn("shard", F.coalesce("own", "placed"))
        .withColumn("part", F.pmod(F.xxhash64("doc_id", F.lit(1)),
                                   F.lit(count // (shards * NUMBERED_TOGETHER) + 4)))
    )
    before = dealt.groupBy("shard", "part").agg(F.count(F.lit(1)).alias("n")).select(
        "shard", "part",
        (F.sum("n").over(Window.partitionBy("shard").orderBy("part")) - F.col("n")).alias("before"),
    )
    place = F.row_number().over(Window.partitionBy("shard", "part").orderBy("doc_id", "text_crc32"))
    return dealt.withColumn("place", place).join(before, ["shard", "part"]).select(
        "doc_id", "size", "text_crc32", "shard", (F.col("before") + F.col("place") - 1).alias("slot"),
    )


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 16 shards of nearly equal bytes."""
    return assign_shards(read_table(spark, folder, "documents")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
