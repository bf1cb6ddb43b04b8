"""Element values, markup removal and entity decoding as Spark expressions."""

from __future__ import annotations

from collections.abc import Callable
from html.entities import name2codepoint

from pyspark.sql import Column
from pyspark.sql import functions as F

WHITE_SPACE = r"\p{IsWhite_Space}+"
WORD = r"[\p{L}\p{Nd}]+"
ENTITY = r"&(?:#0*[0-9]{1,7}|#[xX]0*[0-9A-Fa-f]{1,6}|[A-Za-z][A-Za-z0-9]*);"


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """What ``use`` makes of a value that is computed once, however often ``use`` names it."""
    return F.get(F.transform(F.array(value), use), 0)


def element_values(text: Column, tag: str) -> Column:
    """The values of all ``tag`` elements of a text, in order and verbatim.

    An element starts with ``<tag>`` or ``<tag attributes>`` and ends at the
    next ``</tag>`` of its line; a start tag without that end is none."""
    return F.regexp_extract_all(text, F.lit(rf"<{tag}(?:\s[^>\n]*)?>([^\n]*?)</{tag}>"), 1)


def without_markup(text: Column) -> Column:
    """A text without its tags ``<...>``."""
    return F.regexp_replace(text, "<[^>]*>", "")


def _character(code: Column) -> Column:
    """The character of a code point; null if there is none."""
    valid = code.between(1, 0xD7FF) | code.between(0xE000, 0x10FFFF)
    return F.when(valid, F.decode(F.unhex(F.lpad(F.hex(code), 8, "0")), "UTF-32"))


def decode_entities(text: Column) -> Column:
    """A text with numeric, XML and HTML 4 entities decoded, once each.

    Entities that name no character stay as they are."""
    named = F.create_map(*(F.lit(x) for name, code in (name2codepoint | {"apos": 39}).items() for x in (name, chr(code))))

    def decoded(entity: Column) -> Column:
        name = entity.substr(F.lit(2), F.length(entity) - 2)
        code = F.when(name.rlike("^#[xX]"), F.conv(F.regexp_replace(name, "^#[xX]", ""), 16, 10)).when(
            name.startswith("#"), name.substr(F.lit(2), F.length(name)))
        return F.coalesce(_character(code.cast("bigint")), F.element_at(named, name), entity)

    def whole(text: Column) -> Column:
        found = F.transform(F.regexp_extract_all(text, F.lit(ENTITY), 0), decoded)
        pieces = F.zip_with(F.split(text, ENTITY), found, lambda piece, entity: F.concat(piece, F.coalesce(entity, F.lit(""))))
        return F.when(text.contains("&"), F.array_join(pieces, "")).otherwise(text)

    return once(text, whole)


def plain_text(text: Column) -> Column:
    """A text without tags and with its entities decoded, in that order."""
    return decode_entities(without_markup(text))
