"""Tie each dump line to the record it belongs to.

A record starts on the line holding its start tag (``<article key=...>``)
and every later line of the same file belongs to it until the next record
starts.  A line's record is the start line with the highest byte offset at
or before it in its file: a running maximum over the file in byte order.
A window over whole files would put a file in one task, and one file can
hold a large share of all lines, so the maximum is taken in bounded pieces:

1. Files are cut into chunks of ``chunk_bytes`` by byte offset.  Lines are
   shuffled once by (path, chunk), which also removes re-ingested copies
   (they share path and offset, so they meet in one task), and a window in
   each chunk takes the running maximum.
2. Lines before the first start line of a chunk belong to the record still
   open where the chunk begins: the highest start line of earlier chunks.
   That line is found for every chunk straight from the scanned lines (copies
   do not change a maximum), so only a row per chunk and task is shuffled; a
   window over the chunks of a block of ``block_chunks`` chunks, and one over
   the blocks of a file, carry it forward.  No window holds more than
   ``block_chunks`` rows, or one row per block of a file.
3. Lines are joined with the record open at the start of their chunk.  The
   lines are already partitioned by (path, chunk), so only the one-row-per-
   chunk side moves.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagtally.sources.tables import save, tasks_for

# 8 MiB of file per chunk and 4096 chunks (32 GiB of file) per block.
CHUNK_BYTES = 8 << 20
BLOCK_CHUNKS = 4096


def record_start_pattern(types: Sequence[str]) -> str:
    """Regular expression of a start tag (``<type `` or ``<type>``) of one of
    ``types``, with the type as group 1.  White space or the end of the line
    may follow the name."""
    names = "|".join(re.escape(t) for t in dict.fromkeys(types))
    return rf"<({names})(?:[\s>]|\z)"


def record_start(line: Column | str, types: Sequence[str]) -> Column:
    """The record type whose start tag (``<type `` or ``<type>``) begins last
    on the line, or null if the line starts no record.

    A plain substring test picks the few lines that can hold a start tag;
    only those are scanned with the regular expression."""
    line = F.col(line) if isinstance(line, str) else line
    types = list(dict.fromkeys(types))
    if not types:
        return F.lit(None).cast("string")
    candidate = reduce(lambda a, b: a | b, [line.contains(f"<{t}") for t in types])
    tags = F.regexp_extract_all(line, F.lit(record_start_pattern(types)), 1)
    return F.when(candidate, F.try_element_at(tags, F.lit(-1)))


def _running_max(value: str, order: str, *keys: str, before: bool = False) -> Column:
    frame_end = -1 if before else Window.currentRow
    w = Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, frame_end)
    return F.max(value).over(w)


def _open_at_chunk(chunks: DataFrame, block_chunks: int) -> DataFrame:
    """(path, _chunk, _open): the highest ``_last`` of the chunks of a file before each of its chunks."""
    chunks = (
        chunks.withColumn("_block", F.floor(F.col("_chunk") / F.lit(block_chunks)).cast("bigint"))
        .withColumn("_in_block", _running_max("_last", "_chunk", "path", "_block", before=True))
    )
    blocks = (
        chunks.groupBy("path", "_block").agg(F.max("_last").alias("_block_last"))
        .withColumn("_before_block", _running_max("_block_last", "_block", "path", before=True))
    )
    return chunks.join(blocks, ["path", "_block"]).select(
        "path", "_chunk", F.greatest("_in_block", "_before_block").alias("_open"))


def with_enclosing_record(lines: DataFrame, types: Sequence[str], start: str = "start",
                          chunk_bytes: int = CHUNK_BYTES, block_chunks: int = BLOCK_CHUNKS,
                          tasks: int | None = None) -> DataFrame:
    """Add ``record_offset`` and ``record_type``: the byte offset and type of
    the last start line at or before each line in its file.

    ``lines`` holds ``path``, ``byte_offset``, ``start`` (one of ``types``
    that the line starts, or null) and any columns computed from the line
    alone; identical rows (re-ingested copies) are kept once.  Lines before
    the first record of a file get nulls.  The lines are dealt to ``tasks``
    tasks, if given, else to as many as the session's settings say."""
    types = list(dict.fromkeys(types))
    if not types:
        return lines.distinct().select(*lines.columns, F.lit(None).cast("bigint").alias("record_offset"),
                                       F.lit(None).cast("string").alias("record_type"))
    names = F.array(*[F.lit(t) for t in types])
    # one number per start line, ordered by offset; null where ``start`` is
    mark = F.col("byte_offset") * len(types) + F.array_position(names, F.col(start)) - 1
    chunk = F.floor(F.col("byte_offset") / F.lit(chunk_bytes)).cast("bigint")
    in_chunk = (
        lines.withColumn("_chunk", chunk).repartition(*([tasks] if tasks else []), "path", "_chunk").distinct()
        .withColumn("_mark", mark).withColumn("_own", _running_max("_mark", "byte_offset", "path", "_chunk"))
    )
    open_at_chunk = _open_at_chunk(lines.groupBy("path", chunk.alias("_chunk")).agg(F.max(mark).alias("_last")), block_chunks)
    found = in_chunk.join(open_at_chunk, ["path", "_chunk"], "left").withColumn("_record", F.coalesce("_own", "_open"))
    return found.select(
        *lines.columns,
        F.expr(f"_record div {len(types)}").alias("record_offset"),
        F.get(names, F.pmod("_record", F.lit(len(types))).cast("int")).alias("record_type"),
    )


def record_texts(lines: DataFrame, types: Sequence[str], tags: Sequence[str],
                 chunk_bytes: int = CHUNK_BYTES, block_chunks: int = BLOCK_CHUNKS) -> DataFrame:
    """One row per record: where it starts, its start tag and the lines of its elements.

    A record runs from a start tag (``<type>`` or ``<type attributes>``) to the
    next start or end tag of any of ``types``, within a line or beyond it, and
    in comments too.  ``lines`` holds path, byte_offset, modified_at and line;
    copies count once and null lines not at all.  The result holds path,
    ``record`` (byte_offset, piece, head, modified_at; ``head`` is the start tag
    and ``piece`` counts the record tags before it on its line) and ``text``, the
    record's lines that hold one of ``tags``, joined by line ends.

    Lines are cut before each record tag.  A first reading finds the record tags
    at the borders of each chunk, one row per chunk.  What stands before the
    first tag of a chunk then joins the chunk of the tag before it, so every
    record lies in one chunk and all lines are shuffled once, in tasks of about
    ``TASK_ROWS`` lines however large the dump is."""
    names = "|".join(re.escape(t) for t in dict.fromkeys(types))
    if not names:
        names = r"(?!)"  # matches nothing
    head = rf"<(?:{names})(?:\s[^>]*)?>"
    tag = rf"<(?:(?:{names})(?:\s[^>]*)?|/(?:{names}))>"
    lines = lines.where("line is not null").withColumn("_chunk", F.floor(F.col("byte_offset") / F.lit(chunk_bytes)).cast("bigint"))
    has_tag = F.col("line").rlike(tag)
    tag_offset = F.when(has_tag, F.col("byte_offset"))
    chunks = save(lines.groupBy("path", "_chunk").agg(
        F.min(tag_offset).alias("_first"), F.max(tag_offset).alias("_last"), F.count(F.lit(1)).alias("_lines")), "chunks")
    tasks = tasks_for(lines.sparkSession, chunks.agg(F.sum("_lines")).first()[0] or 0)
    wanted = lines.where(F.col("line").rlike(rf"<(?:/?(?:{names})|{'|'.join(tags)})[\s>]"))
    # few lines hold a record tag, and looking for one costs less than a split
    cut = F.when(has_tag, F.split("line", f"(?={tag})")).otherwise(F.array("line"))
    pieces = wanted.select("path", "byte_offset", "modified_at", "_chunk", F.posexplode(cut).alias("piece", "text"))
    opens = F.col("text").rlike(rf"\A(?:{tag})")
    borders = chunks.select("path", "_chunk", "_first").join(
        _open_at_chunk(chunks.select("path", "_chunk", "_last"), block_chunks), ["path", "_chunk"])
    in_own = (F.col("byte_offset") > F.col("_first")) | ((F.col("byte_offset") == F.col("_first")) & opens)
    home = F.when(in_own, F.col("_chunk")).otherwise(F.floor(F.col("_open") / F.lit(chunk_bytes)).cast("bigint"))
    placed = pieces.join(F.broadcast(borders), ["path", "_chunk"]).withColumn("_home", home).where("_home is not null").select(
        "path", "_home", "byte_offset", "piece", "text", "modified_at").repartition(tasks, "path", "_home")
    # copies of a tag have the same mark, so they start one record
    mark = F.when(opens, F.struct("byte_offset", "piece", F.col("text").rlike(rf"\A{head}").alias("starts")))
    so_far = Window.partitionBy("path", "_home").orderBy("byte_offset", "piece").rowsBetween(Window.unboundedPreceding, 0)
    found = placed.withColumn("_tag", F.max(mark).over(so_far)).where("_tag.starts").groupBy("path", "_home", "_tag").agg(
        F.sort_array(F.collect_set(F.struct("byte_offset", "piece", "text"))).alias("parts"),
        F.max(F.when(F.col("byte_offset") == F.col("_tag.byte_offset"), F.col("modified_at"))).alias("modified_at"))
    start_tag = F.regexp_substr(F.col("parts")[0]["text"], F.lit(rf"\A{head}"))
    return found.select(
        "path", F.struct("_tag.byte_offset", "_tag.piece", start_tag.alias("head"), "modified_at").alias("record"),
        F.array_join("parts.text", "\n").alias("text"))


def attribute(head: Column | str, name: str) -> Column:
    """The value of ``name="..."`` in a start tag; null without it."""
    head = F.col(head) if isinstance(head, str) else head
    return F.get(F.regexp_extract_all(head, F.lit(rf'\s{name}="([^"]*)"'), 1), 0)
