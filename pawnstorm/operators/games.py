"""Typed games from raw records, and validation of raw records."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pawnstorm.functions import pgn as P
from pawnstorm.functions.timing import TIME_CONTROL_PATTERN

GAME_COLUMNS = [
    "ID", "White", "Black", "Result", "WhiteElo", "BlackElo",
    "WhiteRatingDiff", "BlackRatingDiff", "TimeControl", "Movetext",
]


def materialise(df: DataFrame) -> DataFrame:
    """The same rows, with every column computed once before later filters run.

    The optimizer pushes a filter below the projection that computes the
    columns it tests and substitutes their expressions, so a cohort filter
    would run each tag pattern again. Emitting the row through a one-element
    generator makes the columns plain generator outputs that a filter can
    only read; the plan stays one narrow stage.
    """
    return df.select(F.inline(F.array(F.struct(*[F.col(c) for c in df.columns]))))


def extract_games(records: DataFrame, keep: Sequence[str] = ("game_seq",),
                  drop_without_movetext: bool = True, tags: Sequence[str] = ()) -> DataFrame:
    """Build the typed games table from a DataFrame with a ``pgn`` column.

    Tags are matched by exact name on their own line; the first occurrence
    counts. Missing text tags give '', a rating that is missing or not an
    integer gives NULL, and a missing or malformed rating change gives 0.
    ``Movetext`` is the first line starting with '1.'; a record without one
    gives no row unless ``drop_without_movetext`` is false. Columns listed in
    ``keep`` (when present) are carried through in front, and the values of further
    ``tags`` follow at the end, under their own names.
    """
    carried = [c for c in keep if c in records.columns]
    located = records.select(*carried, "pgn", P.tag_region("pgn").alias("_tags"))
    value = lambda name: P.tag_value(F.col("_tags"), name)
    parsed = located.select(
        *carried,
        P.game_id(value("Site")).alias("ID"),
        value("White").alias("White"),
        value("Black").alias("Black"),
        value("Result").alias("Result"),
        P.parse_int(value("WhiteElo")).alias("WhiteElo"),
        P.parse_int(value("BlackElo")).alias("BlackElo"),
        F.coalesce(P.parse_int(value("WhiteRatingDiff")), F.lit(0)).alias("WhiteRatingDiff"),
        F.coalesce(P.parse_int(value("BlackRatingDiff")), F.lit(0)).alias("BlackRatingDiff"),
        value("TimeControl").alias("TimeControl"),
        P.movetext("pgn").alias("Movetext"),
        *[value(name).alias(name) for name in tags],
    )
    games = materialise(parsed)
    if drop_without_movetext:
        games = games.filter(F.col("Movetext").isNotNull())
    return games


# Reasons a raw record is set aside, in report order.
QUARANTINE_REASONS = ("no_movetext", "no_site", "bad_rating", "bad_time_control")


def record_problems(pgn: str = "pgn") -> F.Column:
    """Array of the reasons a raw record cannot be parsed cleanly (empty if none)."""
    text = F.col(pgn)
    tags = P.tag_region(text)
    white = P.parse_int(P.tag_value(tags, "WhiteElo"))
    black = P.parse_int(P.tag_value(tags, "BlackElo"))
    tc = P.tag_value(tags, "TimeControl")
    checks = [
        ("no_movetext", P.movetext(text).isNull()),
        ("no_site", ~P.has_tag(tags, "Site")),
        ("bad_rating", white.isNull() | black.isNull()),
        (
            "bad_time_control",
            ~P.has_tag(tags, "TimeControl") | ~((tc == "-") | tc.rlike(TIME_CONTROL_PATTERN)),
        ),
    ]
    return F.filter(
        F.array(*[F.when(cond, F.lit(reason)) for reason, cond in checks]),
        lambda r: r.isNotNull(),
    )


def with_problems(records: DataFrame, pgn: str = "pgn") -> DataFrame:
    """``records`` with the array of :func:`record_problems`, for ``split_quarantine``."""
    return records.withColumn("_problems", record_problems(pgn))


def split_quarantine(records: DataFrame, pgn: str = "pgn") -> tuple[DataFrame, DataFrame]:
    """Split raw records into (quarantine rows, clean records).

    Quarantine rows carry every input column except the text, plus ``reason``:
    one row per failed check. Clean records are the input rows that fail no
    check, unchanged. Records that ``with_problems`` has checked are not checked again.
    """
    checked = records if "_problems" in records.columns else with_problems(records, pgn)
    other = [c for c in records.columns if c not in (pgn, "_problems")]
    quarantine = checked.filter(F.size("_problems") > 0).select(
        *other, F.explode("_problems").alias("reason")
    )
    clean = checked.filter(F.size("_problems") == 0).drop("_problems")
    return quarantine, clean
