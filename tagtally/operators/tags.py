"""Operators that look for tags in dump lines.

All of them are row-local (filter, project, generate), so Spark pipelines
them into the scan stage.  Each keeps the line key (path, byte_offset) when
the input has it, so that copies can be dropped afterwards on the narrow
result (see :mod:`tagtally.sources.landing`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagtally.functions.text import (
    checked_first_element_value,
    close_tag,
    closing_tags,
    element_is_broken,
    first_element_value,
    has_bare_tag,
)
from tagtally.sources.landing import drop_copies

DEFAULT_TYPES = ("article", "inproceedings", "phdthesis", "masterthesis")


def _key(df: DataFrame, carry=()) -> list[str]:
    return [c for c in ("path", "byte_offset") if c in df.columns] + list(carry)


def match_end_tags(lines: DataFrame, types=DEFAULT_TYPES, carry=()) -> DataFrame:
    """One row per line and type whose literal ``</type>`` the line contains.

    Matching is case-sensitive and blind to XML (a tag inside a comment
    counts).  A line gives a type at most once, however often the tag
    appears, and may give several types.  Null lines match nothing."""
    types = list(dict.fromkeys(types))
    if not types:
        return lines.select(*_key(lines, carry), F.lit(None).cast("string").alias("pub_type")).limit(0)
    hits = F.array(*[F.when(F.col("line").contains(close_tag(t)), F.lit(t)) for t in types])
    return (
        lines.where(F.col("line").contains("</"))
        .select(*_key(lines, carry), F.explode(F.array_compact(hits)).alias("pub_type"))
    )


def filter_tagged_lines(lines: DataFrame, tag: str = "author") -> DataFrame:
    """Lines holding the bare start tag ``<tag>`` (no attributes)."""
    return lines.where(has_bare_tag("line", tag))


def extract_first_element(lines: DataFrame, tag: str = "author", alias: str | None = None,
                          strict: bool = True, carry=()) -> DataFrame:
    """The first ``<tag>`` value of each tagged line, one row per line.

    With ``strict`` a broken element (no ``</tag>`` after the first
    ``<tag>``) fails the job; otherwise broken lines are left out.  Columns
    in ``carry`` are passed through."""
    name = alias or tag
    tagged = filter_tagged_lines(lines, tag)
    if strict:
        value = checked_first_element_value("line", tag)
    else:
        tagged = tagged.where(~element_is_broken("line", tag))
        value = first_element_value("line", tag)
    return tagged.select(*_key(lines, carry), value.alias(name))


def broken_element_lines(lines: DataFrame, tag: str = "author") -> DataFrame:
    """Tagged lines whose first element cannot be cut out."""
    return lines.where(element_is_broken("line", tag))


def element_mentions(lines: DataFrame, tag: str = "author", alias: str | None = None,
                     strict: bool = True) -> DataFrame:
    """First-element values of tagged lines, each landed line once."""
    return drop_copies(extract_first_element(lines, tag, alias, strict))


def closing_tag_mentions(lines: DataFrame) -> DataFrame:
    """One row per line and distinct closing-tag text on it (``tag``)."""
    return (
        lines.where(F.col("line").contains("</"))
        .select(*_key(lines), F.explode(closing_tags("line")).alias("tag"))
    )
