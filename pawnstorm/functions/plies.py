"""Expressions that find and decode annotated plies in a movetext line.

An annotated ply carries an engine evaluation followed by a clock, written
exactly as ``12... Nc6?! { [%eval -0.5] [%clk 0:09:45] }``. Mate scores
(``#3``), clock-only comments and any other spacing are not annotated plies.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Move number, dots, move token, evaluation and clock, in Java regex syntax.
PLY_PATTERN = (
    r"[0-9]+\.+\s\S+\s\{\s\[%eval -?[0-9]+(?:\.[0-9]+)?\]\s\[%clk [0-9]+:[0-9]+:[0-9]+\]\s\}"
)

# The characters the pattern's \s matches: tab, line feed, vertical tab,
# form feed and carriage return (the space itself needs no mapping).
WHITESPACE = "\t\n\x0b\x0c\r"

# Cheap substring every annotated ply contains; tested before the regex.
EVAL_MARKER = "[%eval "
CLOCK_MARKER = "[%clk "
MATE_MARKER = "[%eval #"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ply_matches(movetext: Column | str) -> Column:
    """Array of the annotated ply texts, left to right, without overlap."""
    return F.regexp_extract_all(_col(movetext), F.lit(PLY_PATTERN), 0)


def has_annotated_ply(movetext: Column | str) -> Column:
    """True when the movetext holds at least one annotated ply."""
    mt = _col(movetext)
    return mt.contains(EVAL_MARKER) & mt.rlike(PLY_PATTERN)


def count_occurrences(text: Column | str, needle: str) -> Column:
    """Non-overlapping, case-sensitive occurrences of ``needle`` in ``text``."""
    text = _col(text)
    removed = F.length(text) - F.length(F.replace(text, F.lit(needle), F.lit("")))
    return (removed / F.lit(len(needle))).cast("int")


def move_color(dots: Column | str) -> Column:
    """One dot is White's move, two or more are Black's."""
    return F.when(_col(dots) == ".", F.lit("White")).otherwise(F.lit("Black"))


def clock_seconds(h: Column, m: Column, s: Column) -> Column:
    """Clock reading H:M:S in seconds, NULL if it does not fit an int."""
    total = h.try_cast("bigint") * 3600 + m.try_cast("bigint") * 60 + s.try_cast("bigint")
    return total.try_cast("int")


def eval_score(text: Column) -> Column:
    """A signed evaluation such as '-0.5' as a double (narrow to float only at the end)."""
    return text.cast("double")


def ply_tokens(text: Column) -> Column:
    """The eight tokens of one matched ply text.

    A matched text splits on single white-space characters into exactly eight
    tokens: ``<n><dots>``, move, ``{``, ``[%eval``, ``<E>]``, ``[%clk``,
    ``<H:M:S>]`` and ``}``. White space is first mapped to plain spaces so the
    split is on one literal character, not a pattern compiled per ply.
    """
    return F.split(F.translate(text, WHITESPACE, " " * len(WHITESPACE)), " ")


def decode_ply(tok: Column, index: Column) -> Column:
    """Struct of one ply, from its tokens (``ply_tokens``) and 1-based position."""
    number_dots = tok.getItem(0)
    clock = tok.getItem(6)
    hours = F.substring_index(clock, ":", 1)
    minutes = F.substring_index(F.substring_index(clock, ":", 2), ":", -1)
    seconds = F.substring_index(F.substring_index(clock, ":", -1), "]", 1)
    return F.struct(
        index.alias("ply_index"),
        F.substring_index(number_dots, ".", 1).try_cast("int").alias("MoveNumber"),
        F.when(number_dots.endswith(".."), F.lit("Black")).otherwise(F.lit("White")).alias("MoveColor"),
        tok.getItem(1).alias("Move"),
        eval_score(F.substring_index(tok.getItem(4), "]", 1)).alias("Centipawns"),
        clock_seconds(hours, minutes, seconds).alias("TimePressure"),
    )


def annotated_plies(movetext: Column | str) -> Column:
    """Array of decoded annotated plies in movetext order (see ``decode_ply``)."""
    tokens = F.transform(ply_matches(movetext), ply_tokens)
    return F.transform(tokens, lambda t, i: decode_ply(t, i + 1))
