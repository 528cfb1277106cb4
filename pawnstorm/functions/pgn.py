"""Column builders that read fields out of a raw PGN game record.

A record is the text of one game: ``[Name "value"]`` tag lines, a blank line
and a movetext line. Everything here is a native Spark expression, so parsing
runs inside whole-stage code generation with no Python worker involved.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# A whole signed integer such as "1500", "+6" or "-12".
_SIGNED_INT = r"^[+-]?[0-9]+$"

# The movetext line: the first line of the record that starts with "1.",
# without its line end (a CRLF record keeps no trailing CR). Only LF ends a line (?d):
# Unicode separators inside a value do not.
MOVETEXT_PATTERN = r"(?dm)^(1\.[^\r\n]*)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def tag_pattern(name: str) -> str:
    """Pattern of a tag line for the exact tag ``name`` (EventDate is not Event)."""
    return r'(?dm)^\[' + re.escape(name) + r' "([^"\r\n]*)"\]'


def tag_region(pgn: Column | str) -> Column:
    """The part of a record that holds all its tag lines.

    Tag lines precede the movetext, which is most of a record's text, so the
    tag patterns only need to search the text before the first line starting
    with '1.'. A record with a line starting with '[' after that point (a tag
    written after the moves, or a wrapped movetext line) is searched whole, so
    the first occurrence of every tag is still found.
    """
    pgn = _col(pgn)
    head = F.substring_index(pgn, "\n1.", 1)
    tags_after = F.position(F.lit("\n["), pgn, F.length(head) + F.lit(1)) > F.lit(0)
    return F.when(tags_after, pgn).otherwise(head)


def has_tag(pgn: Column | str, name: str) -> Column:
    """True when the record (or its tag region) carries the tag ``name``."""
    return _col(pgn).rlike(tag_pattern(name))


def tag_value(pgn: Column | str, name: str, missing: str | None = "") -> Column:
    """Value of the first ``[name "..."]`` line, or ``missing`` when absent.

    ``pgn`` is a whole record or its ``tag_region``.
    """
    pgn = _col(pgn)
    value = F.regexp_extract(pgn, tag_pattern(name), 1)
    if missing == "":
        # regexp_extract already yields '' without a match.
        return value
    return F.when(has_tag(pgn, name), value).otherwise(F.lit(missing))


def parse_int(text: Column | str) -> Column:
    """Whole signed integer, or NULL for anything else ('?', '', '12a', overflow)."""
    text = _col(text)
    return F.when(text.rlike(_SIGNED_INT), text.try_cast("int"))


def game_id(site: Column | str) -> Column:
    """Game code: the Site URL after its last '/'."""
    return F.substring_index(_col(site), "/", -1)


def movetext(pgn: Column | str) -> Column:
    """First line starting with '1.', or NULL when the record has none."""
    # A match always starts with "1.", so '' means no such line.
    return F.nullif(F.regexp_extract(_col(pgn), MOVETEXT_PATTERN, 1), F.lit(""))


def start_time(date: Column | str = "UTCDate", time: Column | str = "UTCTime") -> Column:
    """A game's start from its date and time tags, NULL if they give no valid UTC time."""
    return F.try_to_timestamp(F.concat_ws(" ", _col(date), _col(time), F.lit("+0000")), F.lit("yyyy.MM.dd HH:mm:ss Z"))
