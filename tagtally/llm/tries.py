"""The prefix trie of a set of conversations, and what caching shared prefixes saves.

A node of the trie is a different sequence of first turns.  Totals over subtrees
come from the Euler tour: every node gets an arc that enters it and one that
leaves it, the tour is a linked list of all arcs, and list ranking gives every
arc the sum of the weights from it to the end of the tour.  A subtree's total is
the difference between the two arcs of its top, however deep or wide it is.

Nodes are numbered level by level with siblings side by side, so each arc finds
the next by arithmetic from the numbers of its parent and its first child.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagtally.llm.chats import running
from tagtally.llm.words import map_batches
from tagtally.operators.ranking import number_in_order
from tagtally.sources.tables import WorkTables, save

GAP = 32         # on average one arc in so many is a ruler
TOGETHER = 20_000  # arcs that one task ranks
PRINT = ["high", "low"]


def suffix_sums(arcs: DataFrame, values: list[str], together: int = TOGETHER, level: int = 0) -> DataFrame:
    """(arc, *values): the sums of each of ``values`` from an arc to the end of its list.

    ``arcs`` holds arc and next (null at the end) as integers, and the values.
    An arc in ``GAP``, chosen by hash, is a ruler.  Every arc jumps from arc to
    arc, twice as far each round, until it points at a ruler or the end.  Then
    the list of rulers, much shorter, is ranked in the same way."""
    if arcs.count() <= together:
        return _ranked_together(arcs, values)
    tables = WorkTables(arcs.sparkSession)
    ruler = lambda arc: F.pmod(F.xxhash64(F.lit(level), arc), F.lit(GAP)) == 0
    state = tables.put("arcs", arcs.select("arc", "next", *values, (F.col("next").isNotNull() & ~ruler("next")).alias("open")))
    while state.where("open").limit(1).count():
        ahead = state.select(F.col("arc").alias("next"), F.col("next").alias("after"), F.col("open").alias("still"), *(F.col(v).alias(f"{v}_after") for v in values))
        jumped = state.where("open").join(ahead, "next").select(
            "arc", F.col("after").alias("next"), *((F.col(v) + F.col(f"{v}_after")).alias(v) for v in values), F.col("still").alias("open"))
        state = tables.put("arcs", state.where("not open").union(jumped))
    rest = suffix_sums(state.where(ruler("arc")).select("arc", "next", *values), values, together, level + 1)
    rest = rest.select(F.col("arc").alias("next"), *(F.col(v).alias(f"{v}_after") for v in values))
    return state.join(rest, "next", "left").select("arc", *((F.col(v) + F.coalesce(f"{v}_after", F.lit(0))).alias(v) for v in values))


def _ranked_together(arcs: DataFrame, values: list[str]) -> DataFrame:
    """Suffix sums of a list of bounded length, by the same jumps on arrays in one task."""

    def rank(batches):
        batches = list(batches)
        if not batches:
            return
        table = pa.Table.from_batches(batches)
        arc = table.column("arc").to_numpy()
        order = np.argsort(arc)
        following = table.column("next").fill_null(-1).to_numpy()
        last = following < 0
        # one more place stands for the end of the list
        to = np.append(np.where(last, len(arc), order[np.minimum(np.searchsorted(arc, following, sorter=order), len(arc) - 1)]), len(arc))
        sums = [np.append(table.column(v).to_numpy(), 0) for v in values]
        while (to[:-1] < len(arc)).any():
            sums, to = [s + s[to] for s in sums], to[to]
        yield pa.record_batch([pa.array(arc), *(pa.array(s[:-1]) for s in sums)], ["arc", *values])

    return map_batches(arcs.select("arc", "next", *values).coalesce(1), rank, ", ".join(f"{c} long" for c in ["arc", *values]))


def prefix_prints(turns: DataFrame) -> DataFrame:
    """(conv_id, depth, high, low, parent_high, parent_low, size): a fingerprint of the first
    ``depth`` turns of each conversation, that of the turns before, and the length of the last text."""
    half = lambda seed: F.xxhash64(F.lit(seed), "n", "role", "text")
    filled = turns.select("conv_id", "turn", *(F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")))
    ordered = save(filled.orderBy("conv_id", "turn", "role", "text").withColumn("place", F.monotonically_increasing_id()), "turns")
    numbered = running(ordered.withColumns({"part": F.shiftright("place", 33), "n": F.lit(1).cast("long")}), F.sum, lambda a, b: a + b, "n")
    own = numbered.select("conv_id", "part", "place", "n", half(1).alias("high"), half(2).alias("low"),
                          half(1).alias("own_high"), half(2).alias("own_low"), F.length("text").cast("long").alias("size"))
    return running(own, F.bit_xor, lambda a, b: a.bitwiseXOR(b), *PRINT).select(
        "conv_id", F.col("n").alias("depth"), *PRINT,
        *(F.col(c).bitwiseXOR(F.col(f"own_{c}")).alias(f"parent_{c}") for c in PRINT), "size")


def prefix_trie(turns: DataFrame, conversations: DataFrame, together: int = TOGETHER) -> tuple[DataFrame, DataFrame]:
    """The nodes of the trie, and where each conversation ends.

    ``turns`` holds conv_id, turn, role and text; turns follow by number (null
    first), then role and text, and repeated rows are repeated turns.  A null role
    or text is an empty one.  ``conversations`` holds every ``conv_id`` once, those
    without turns too.  No conversations give no nodes.

    Nodes: conv_id (the smallest member) and depth, which name the node;
    parent_conv_id; n_convs, the members; n_children; n_leaves, the childless
    nodes of the subtree; saved_tokens, the characters of the subtree that need
    not be stored again for further members.  Ends: conv_id and depth of the
    node at which each ``member`` ends."""
    tables = WorkTables(turns.sparkSession)
    prints = tables.put("prints", prefix_prints(turns))
    zero = lambda *names: [F.lit(0).cast("long").alias(n) for n in names]
    roots = conversations.select("conv_id", *zero("depth", *PRINT, "parent_high", "parent_low", "size"))
    grouped = tables.put("grouped", prints.union(roots).groupBy("depth", *PRINT).agg(
        F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"),
        *(F.first(c).alias(c) for c in ("parent_high", "parent_low", "size"))))
    above = grouped.select((F.col("depth") + 1).alias("depth"), *(F.col(c).alias(f"parent_{c}") for c in ("high", "low", "conv_id")))
    named = grouped.join(above, ["depth", "parent_high", "parent_low"], "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "size")
    nodes = tables.put("nodes", number_in_order(named, [F.col("depth"), F.col("parent_conv_id"), F.col("conv_id")], "pos"))

    families = nodes.where("depth > 0").groupBy(F.col("parent_conv_id").alias("conv_id"), (F.col("depth") - 1).alias("depth")).agg(
        F.min("pos").alias("first_child"), F.count(F.lit(1)).alias("n_children"))
    parents = tables.put("parents", nodes.join(families, ["conv_id", "depth"], "left").na.fill(0, ["n_children"]))
    over = parents.select(F.col("conv_id").alias("parent_conv_id"), (F.col("depth") + 1).alias("depth"), F.col("pos").alias("parent"),
                          (F.col("first_child") + F.col("n_children") - 1).alias("last_child"))
    placed = parents.join(over, ["parent_conv_id", "depth"], "left")
    enter, leave = lambda pos: F.col(pos) * 2, lambda pos: F.col(pos) * 2 + 1
    steps = F.array(
        F.struct(enter("pos").alias("arc"), F.coalesce(enter("first_child"), leave("pos")).alias("next"),
                 F.expr("cast(n_children = 0 as long)").alias("n_leaves"), ((F.col("n_convs") - 1) * F.col("size")).alias("saved_tokens")),
        F.struct(leave("pos").alias("arc"), F.when(F.col("pos") < F.col("last_child"), leave("pos") + 1).otherwise(leave("parent")).alias("next"),
                 *zero("n_leaves", "saved_tokens")))
    totals = ["n_leaves", "saved_tokens"]
    tour = tables.put("tour", placed.select(F.explode(steps).alias("step")).select("step.*"))
    ranked = suffix_sums(tour, totals, together)
    below = ranked.groupBy(F.shiftright("arc", 1).alias("pos")).agg(
        *(F.sum(F.when(F.col("arc") % 2 == 0, F.col(t)).otherwise(-F.col(t))).alias(t) for t in totals))
    trie = parents.join(below, "pos").select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", *totals)

    last = prints.union(roots).groupBy("conv_id").agg(F.max(F.struct("depth", *PRINT)).alias("last")).select(
        F.col("conv_id").alias("member"), "last.*")
    ends = last.join(grouped, ["depth", *PRINT]).select("conv_id", "depth", "member")
    return trie, ends


def member_digests(ends: DataFrame) -> DataFrame:
    """(conv_id, depth, ends_sha256): SHA-256 of the ascending member ids of each node, joined by commas.

    The ids of a node stream through one task, in order; no list of them is built."""

    def digest(batches):
        now, state = None, None
        for batch in batches:
            node, found = list(zip(batch.column(0).to_pylist(), batch.column(1).to_pylist())), []
            member = batch.column(2).to_pylist()
            starts = [0, *(i for i in range(1, len(node)) if node[i] != node[i - 1]), len(node)]
            for a, b in zip(starts, starts[1:]):
                text = ",".join(map(str, member[a:b])).encode()
                if a < b and node[a] == now:
                    state.update(b"," + text)
                elif a < b:
                    if now is not None:
                        found.append((*now, state.hexdigest()))
                    now, state = node[a], hashlib.sha256(text)
            yield rows(found)
        if now is not None:
            yield rows([(*now, state.hexdigest())])

    def rows(found):
        conv_id, depth, value = zip(*found) if found else ((), (), ())
        return pa.record_batch([pa.array(conv_id, pa.int64()), pa.array(depth, pa.int64()), pa.array(value, pa.string())], ["conv_id", "depth", "ends_sha256"])

    ordered = ends.select("conv_id", "depth", "member").repartition("conv_id", "depth").sortWithinPartitions("conv_id", "depth", "member")
    return map_batches(ordered, digest, "conv_id long, depth long, ends_sha256 string")
