"""Graphs given as tables: pairs within groups, connected components, distances, influence.

Every round of an iterative operator writes its result to the shared folder
and removes the one before it; only influence keeps its rounds on the
executors' disks.  Only single figures come to the driver.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagtally.session import new_work_dir
from tagtally.sources import fs
from tagtally.sources.tables import WorkTables

BLOCK = 256        # members of a group that meet in one task
TASK_PAIRS = 1_000_000  # pairs of lists that one task makes
BASE_SCORE = 0.15  # what a member has without any link


def pairs_in_groups(members: DataFrame, block: int = BLOCK, tasks: int | None = None) -> DataFrame:
    """(key, a, b) for every two different members of a key, ``a`` below ``b``.

    ``members`` holds distinct rows (key, member).  The members of a large key
    are dealt into blocks of about ``block``, and any two blocks meet in a row
    of their own, so its pairs spread over many tasks: over ``tasks``, if given,
    else over as many as Spark makes of their bytes."""
    large = members.groupBy("key").agg(F.ceil(F.count(F.lit(1)) / block).cast("int").alias("blocks")).where("blocks > 1")
    dealt = (
        members.join(large, "key", "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
        .withColumn("block", F.pmod(F.xxhash64("member"), "blocks").cast("int"))
        .select("key", "member", "block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
        .select("key", "member", "block", F.least("block", "other").alias("one"), F.greatest("block", "other").alias("two"))
    )
    if tasks:
        dealt = dealt.repartition(tasks, "key", "one", "two")
    meetings = dealt.groupBy("key", "one", "two").agg(
        F.collect_list(F.struct("member", "block")).alias("all")).where(F.size("all") > 1)
    return (
        meetings.select("*", F.explode("all").alias("x")).select("key", "one", "two", "x", F.explode("all").alias("y"))
        .where("x.member < y.member and (one = two or x.block <> y.block)")
        .select("key", F.col("x.member").alias("a"), F.col("y.member").alias("b"))
    )


def pairs_in_lists(lists: DataFrame, block: int = BLOCK) -> DataFrame:
    """(key, a, b) for every two different members of a list, ``a`` below ``b``.

    ``lists`` holds rows (key, members), each key once and its members distinct.
    The members of a list lie together already, so a list is paired in one
    task; only lists of more than ``block`` members are spread over many tasks.
    Few bytes of lists can make very many pairs, so lists are dealt to tasks of
    about ``TASK_PAIRS`` pairs: in tasks sized by bytes, a later step that
    groups pairs would have to hold too many."""
    size = F.size("members")
    pairs = (lists.where(size > 1).agg(F.sum(size.cast("long") * (size - 1))).first()[0] or 0) // 2
    tasks = max(lists.sparkSession.sparkContext.defaultParallelism, -(-pairs // TASK_PAIRS))
    first = lists.where(size.between(2, block)).repartition(tasks, "key").select("key", F.sort_array("members").alias("members")).select(
        "key", "members", F.posexplode("members").alias("place", "a"))
    near = first.select("key", "a", F.explode(F.slice("members", F.col("place") + 2, F.lit(block))).alias("b"))
    far = pairs_in_groups(lists.where(size > block).select("key", F.explode("members").alias("member")), block, tasks)
    return near.union(far)


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b); a component is its smallest node.

    Every round gives a node the smallest label among its neighbours and then
    that label's own label, so chains shorten by half.  Repeated links and
    loops do no harm; null ends are ignored."""
    tables = WorkTables(links.sparkSession)
    # both directions from one reading: links that another reading would give in another form stay whole
    ways = F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b"))))
    both = tables.put("links", links.where("a is not null and b is not null").select(ways.alias("way")).select("way.*").distinct())
    labels = tables.put("labels", both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.first("a")).alias("component")))
    while True:
        near = both.join(labels.withColumnRenamed("node", "b"), "b").groupBy(F.col("a").alias("node")).agg(
            F.min("component").alias("near"))
        lower = labels.join(near, "node").select("node", F.col("component").alias("old"), F.least("component", "near").alias("to"))
        own = labels.select(F.col("node").alias("to"), F.col("component").alias("of_to"))
        after = tables.put("labels", lower.join(own, "to").select("node", "old", F.least("to", "of_to").alias("component")))
        labels = after.select("node", "component")
        if after.where("component <> old").limit(1).count() == 0:
            tables.drop("links")
            return labels


def steps_from(start: DataFrame, members: DataFrame) -> DataFrame:
    """(member, steps): the fewest links from ``start`` to each member it reaches.

    Members (key, member) of one key are linked with each other; ``start``
    holds one or more members.  The search goes out in rounds through keys, so
    the links themselves are never listed, and every round writes only the
    members that it reaches first."""
    spark = members.sparkSession
    tables = WorkTables(spark)
    linking = members.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("key")
    linked = tables.put("linked", members.join(linking, "key").select("key", "member"))
    folder, steps = new_work_dir(spark, "reached"), 0
    kind = f"member {members.schema['member'].dataType.simpleString()}"
    level = start.select("member").distinct()
    while True:
        level.write.mode("errorifexists").parquet(f"{folder}/steps={steps}")
        latest = spark.read.schema(kind).parquet(f"{folder}/steps={steps}")
        reached = spark.read.schema(f"{kind}, steps int").parquet(folder)
        if latest.limit(1).count() == 0:
            tables.drop("linked")
            return reached
        keys = linked.join(latest, "member").select("key").distinct()
        level = linked.join(keys, "key").select("member").distinct().join(reached, "member", "left_anti")
        steps += 1


def link_scores(members: DataFrame, base: float = BASE_SCORE, precision: float = 0.01) -> DataFrame:
    """(member, score) of all linked members, each within ``precision`` of the exact score.

    Members (key, member) of one key are linked once for every key they share.
    A member's score is ``base`` plus ``1 - base`` times what it gets over its
    links, each member handing out its whole score in equal parts to its links.
    What a key's members hand out is added up by key, so links are never
    listed and a round's work grows with the rows of ``members``.

    Members and keys are numbered, and both orders of their table and the
    scores stay where they are between rounds, so a round moves a number and a
    part for each row and not the table itself.  Seven digits of a part are
    plenty for the precision, and short numbers pack better.

    Scores start in proportion to the links, and rounds are combined by
    Chebyshev's rule, which needs about a third of the plain rounds.  Let no
    member have more than m times as many links as its score.  If no score
    differs from its successor by more than e * (1 + links / m), none is
    further than 2 * e / ``base`` of itself from the exact score; the rounds
    end when that is precise enough."""
    spark = members.sparkSession
    tables, tasks = WorkTables(spark), int(spark.conf.get("spark.sql.shuffle.partitions"))

    def kept(df: DataFrame, by: str) -> DataFrame:
        return df.repartition(tasks, by).sortWithinPartitions(by).localCheckpoint(storageLevel=StorageLevel.DISK_ONLY)

    number = F.monotonically_increasing_id()
    sizes = members.groupBy("key").agg((F.count(F.lit(1)) - 1).alias("others")).where("others > 0")
    keys = tables.put("keys", sizes.withColumn("key_id", number))
    names = tables.put("names", members.select("member").distinct().withColumn("id", number))
    linked = tables.put("linked", members.join(keys, "key").join(names, "member").select("key_id", "id", "others"))
    links = linked.groupBy("id").agg(F.count(F.lit(1)).alias("keys"), F.sum("others").alias("links"))
    mean = F.lit(links.agg(F.avg("links")).first()[0])
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # an adaptive plan forgets how its rows are dealt
    try:
        by_member, by_key = kept(linked.select("id", "key_id"), "id"), kept(linked.select("key_id", "id"), "key_id")
        scores = kept(links.withColumns({"score": base + (1 - base) * F.col("links") / mean, "before": F.lit(0.0)}), "id")
        weight, rounds = 1.0, 0
        while True:
            part = F.col("score") / F.col("links")
            handed = by_member.join(scores.select("id", part.cast("float").alias("part")), "id").groupBy("key_id").agg(F.sum("part").alias("total"))
            handed = handed.withColumn("total", F.col("total").cast("float"))
            got = by_key.join(handed, "key_id").groupBy("id").agg(F.sum("total").alias("total"))
            follows = base + (1 - base) * (F.col("total") - F.col("keys") * part)  # without the member's own parts
            after = scores.join(got, "id").withColumn("next", follows).select(
                "id", "keys", "links", "next", F.abs(F.col("next") - F.col("score")).alias("change"),
                (weight * (F.col("next") - F.col("before")) + F.col("before")).alias("combined"), F.col("score").alias("before"),
            ).localCheckpoint(storageLevel=StorageLevel.DISK_ONLY)
            most = after.agg(F.max(F.col("links") / F.greatest("next", F.lit(base)))).first()[0]
            change = after.agg(F.max(F.col("change") / (1 + F.col("links") / F.lit(most)))).first()[0]
            if change is None or 2 * change / base <= 0.9 * precision:
                found = tables.put("scores", names.join(after, "id").select("member", F.col("next").alias("score")))
                tables.drop("keys", "names", "linked")
                return found
            scores = after.select("id", "keys", "links", F.col("combined").alias("score"), "before")
            rounds += 1
            weight = 1 / (1 - (1 - base) ** 2 * (weight / 4 if rounds > 1 else 1 / 2))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
