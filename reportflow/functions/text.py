"""Text expressions: white space stripping, control characters, zones, cell splitting."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode White_Space plus the information separators U+001C..U+001F.
_WS_CLASS = r"[\p{IsWhite_Space}\x1c-\x1f]"
_STRIP = rf"^{_WS_CLASS}+|{_WS_CLASS}+\z"

# ISO 8601 date-time with a zone designator after the time.
_ZONED = r"^\d{4}-\d{2}-\d{2}[Tt ]\d{2}:\d{2}(:\d{2}(\.\d+)?)?([Zz]|[+-]\d{2}:\d{2})\z"


def with_value(value: Column, result: Callable[[Column], Column]) -> Column:
    """``result`` of a value that is computed once, however often ``result`` names it.

    It also keeps the expression out of the one method that Spark generates for a whole stage.
    The JVM never compiles methods over 8000 bytes, and a dozen casts make a longer one.
    """
    return F.get(F.transform(F.array(value), result), F.lit(0))


def strip_white_space(c: Column) -> Column:
    """Remove leading and trailing white space; NULL when nothing remains."""
    stripped = F.regexp_replace(c, _STRIP, "")
    return F.when(stripped != "", stripped)


def first_control_char(c: Column, allowed: str = "") -> Column:
    """Zero-based code-point index of the first general-category C character, -1 if none.

    Category C covers control, format, surrogate, private-use and unassigned
    characters; tab and newline count, characters in ``allowed`` don't. NULL stays NULL.
    """
    harmless = r"\P{C}" + "".join(rf"\x{{{ord(x):x}}}" for x in allowed)
    clean_prefix = F.char_length(F.regexp_extract(c, rf"^[{harmless}]*+", 0))
    return F.when(c.isNull(), F.lit(None).cast("int")).when(
        clean_prefix == F.char_length(c), F.lit(-1)
    ).otherwise(clean_prefix).cast("int")


def _with_seconds(c: Column) -> Column:
    """Add ':00' seconds to an hh:mm time so that Spark's timestamp cast accepts it."""
    return F.regexp_replace(c, r"^(\d{4}-\d{2}-\d{2}[Tt ]\d{2}:\d{2})(?=[Zz+-])", "$1:00")


def has_zone_designator(c: Column) -> Column:
    """True when the text is an ISO 8601 date-time ending in 'Z' or a +hh:mm/-hh:mm offset."""
    return c.rlike(_ZONED) & _with_seconds(c).try_cast("timestamp").isNotNull()


def zoned_timestamp(c: Column) -> Column:
    """The instant of a zoned ISO 8601 text; NULL when zoneless or unparsable."""
    return F.when(has_zone_designator(c), _with_seconds(c).try_cast("timestamp"))


def _inner(cell: Column) -> Column:
    return F.substring(cell, F.lit(2), F.char_length(cell) - 2)


def split_cells(line: Column, separator: str, quoted: bool) -> Column:
    """Split a delimited line into its raw cells (use ``clean_cell`` on each one read).

    Unquoted mode splits on every separator. Quoted mode (CSV) splits only on
    separators outside double quotes.
    """
    sep = _regex_literal(separator)
    if not quoted:
        return F.split(line, sep, -1)
    # Each cell is preceded by a separator once one is prepended to the line; a
    # quoted cell must end at a separator or the end of the line.
    # Possessive runs keep the match flat, so that cells may be of any length.
    pattern = rf'(?s){sep}("[^"]*+(?:""[^"]*+)*+"(?={sep}|\z)|(?:(?!{sep}).)*+)'
    return F.regexp_extract_all(F.concat(F.lit(separator), line), F.lit(pattern), 1)


def clean_cell(x: Column) -> Column:
    """An empty cell is NULL; a cell wrapped in double quotes loses them and doubled quotes become one."""
    wrapped = x.startswith('"') & x.endswith('"') & (F.octet_length(x) > 1)
    return F.when(wrapped, F.regexp_replace(_inner(x), '""', '"')).otherwise(F.nullif(x, F.lit("")))


def _regex_literal(s: str) -> str:
    return "".join("\\" + ch if ch in r"\^$.|?*+()[]{}" else ch for ch in s)
