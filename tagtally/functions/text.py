"""Column expressions over dump lines and count-file lines.

Everything here builds a Spark ``Column`` from built-in functions, so the
work stays inside whole-stage code generation and no row ever crosses into
Python.  Positions follow Spark's 1-based, code-point ``instr``/``substr``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

BOM = "\ufeff"  # U+FEFF, the byte-order mark


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def file_name(path: Column | str = "path") -> Column:
    """Last segment of a file path."""
    return F.substring_index(_col(path), "/", -1)


def is_hidden_file(path: Column | str = "path") -> Column:
    """True for files whose name starts with '_' or '.', which readers skip
    (temporary uploads, success markers, editor swap files)."""
    name = file_name(path)
    return name.startswith("_") | name.startswith(".")


def strip_leading_bom(line: Column | str = "line", byte_offset: Column | str = "byte_offset") -> Column:
    """Drop a byte-order mark that opens the first line of a file."""
    line, byte_offset = _col(line), _col(byte_offset)
    return F.when(
        (byte_offset == 0) & line.startswith(BOM), line.substr(F.lit(2), F.length(line))
    ).otherwise(line)


def open_tag(tag: str) -> str:
    return f"<{tag}>"


def close_tag(tag: str) -> str:
    return f"</{tag}>"


def has_bare_tag(line: Column | str, tag: str) -> Column:
    """The line holds the literal start tag without attributes, e.g. ``<author>``.

    Case-sensitive and blind to markup: ``<author orcid=..>`` or ``<Author>``
    alone do not match.  A null line gives null, which filters it out."""
    return _col(line).contains(open_tag(tag))


def _bounds(line: Column, tag: str) -> tuple[Column, Column]:
    value_start = F.instr(line, open_tag(tag)) + F.lit(len(open_tag(tag)))
    close_at = F.instr(line, close_tag(tag))
    return value_start, close_at


def element_is_broken(line: Column | str, tag: str) -> Column:
    """On a line holding ``<tag>``: the first ``</tag>`` is missing or starts
    before the end of the first ``<tag>``, so no value can be cut out."""
    line = _col(line)
    value_start, close_at = _bounds(line, tag)
    return has_bare_tag(line, tag) & ((close_at == 0) | (close_at < value_start))


def first_element_value(line: Column | str, tag: str) -> Column:
    """Text between the end of the first ``<tag>`` and the first ``</tag>``.

    Verbatim: no trimming, case folding, entity decoding or markup removal.
    Null when the line has no bare start tag or the element is broken."""
    line = _col(line)
    value_start, close_at = _bounds(line, tag)
    return F.when(
        has_bare_tag(line, tag) & (close_at >= value_start),
        line.substr(value_start, close_at - value_start),
    )


def checked_first_element_value(line: Column | str, tag: str) -> Column:
    """Like :func:`first_element_value` on tagged lines, but a broken element
    fails the job with the offending line in the message."""
    line = _col(line)
    return F.when(
        element_is_broken(line, tag),
        F.raise_error(
            F.concat(
                F.lit(f"malformed <{tag}> element, no {close_tag(tag)} after {open_tag(tag)}: "),
                F.substring(line, 1, 300),
            )
        ),
    ).otherwise(first_element_value(line, tag))


# A closing tag is '</' plus everything up to the next '>'.  The zero-width
# look-ahead finds overlapping occurrences too, so '</</a>' yields both
# '</a' and 'a'.
CLOSING_TAG_PATTERN = r"(?=</([^>]*)>)"


def closing_tags(line: Column | str) -> Column:
    """Distinct closing-tag texts on a line, as an array (empty for null)."""
    return F.array_distinct(F.regexp_extract_all(_col(line), F.lit(CLOSING_TAG_PATTERN), 1))


# --- count files: 'name TAB count[TAB ...]' -------------------------------

COUNT_PATTERN = r"^[+-]?[0-9]+\z"


def count_name(line: Column | str = "line") -> Column:
    """Field 1 of a count line: the text before the first tab, verbatim."""
    return F.substring_index(_col(line), "\t", 1)


def count_field(line: Column | str = "line") -> Column:
    """Field 2 of a count line, null when the line has no tab."""
    line = _col(line)
    tab = F.instr(line, "\t")
    rest = line.substr(tab + 1, F.length(line))
    return F.when(tab > 0, F.substring_index(rest, "\t", 1))


def count_problem(line: Column | str = "line") -> Column:
    """Why a count line does not parse, or null when it does.

    ``no_tab``: one field only; ``out_of_range``: a well-formed integer
    beyond 64 bits; ``bad_count``: anything else in field 2 (blank, spaces,
    decimals, non-ASCII digits)."""
    field = count_field(line)
    well_formed = field.rlike(COUNT_PATTERN)
    return (
        F.when(F.instr(_col(line), "\t") == 0, F.lit("no_tab"))
        .when(~well_formed, F.lit("bad_count"))
        .when(field.try_cast("bigint").isNull(), F.lit("out_of_range"))
    )


def count_value(line: Column | str = "line") -> Column:
    """Field 2 parsed as BIGINT (sign and leading zeros allowed), null if invalid."""
    field = count_field(line)
    return F.when(field.rlike(COUNT_PATTERN), field.try_cast("bigint"))


def checked_count_value(line: Column | str = "line") -> Column:
    """Field 2 as BIGINT; any malformed line fails the job."""
    line = _col(line)
    return F.when(
        count_problem(line).isNotNull(),
        F.raise_error(F.concat(F.lit("malformed count line: "), F.substring(line, 1, 300))),
    ).otherwise(count_value(line))


def utc_day(ts: Column | str) -> Column:
    """UTC calendar date of a timestamp, independent of the session time zone."""
    seconds_per_day = 86_400
    return F.date_from_unix_date(F.floor(F.unix_seconds(_col(ts)) / F.lit(seconds_per_day)).cast("int"))
