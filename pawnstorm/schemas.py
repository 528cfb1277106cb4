"""Declared schemas of every table the library reads or writes.

Reading with a declared schema avoids an inference pass over the data and keeps
types stable across CSV round trips (an all-digit game code stays a string, a
float column stays a float).
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


# Raw game feed: one exported game record per row.
PGN_GAMES = _schema(
    ("game_seq", LongType()),
    ("arrived_at", TimestampType()),
    ("pgn", StringType()),
)

# A PGN dump read as text lines, with file and line position.
PGN_LINES = _schema(
    ("line_id", LongType()),
    ("source_file", StringType()),
    ("line_no", IntegerType()),
    ("value", StringType()),
)

# Typed games, one row per record that has movetext.
GAMES = _schema(
    ("game_seq", LongType()),
    ("ID", StringType()),
    ("White", StringType()),
    ("Black", StringType()),
    ("Result", StringType()),
    ("WhiteElo", IntegerType()),
    ("BlackElo", IntegerType()),
    ("WhiteRatingDiff", IntegerType()),
    ("BlackRatingDiff", IntegerType()),
    ("TimeControl", StringType()),
    ("Movetext", StringType()),
)

# The per-move table: one row per annotated ply of a game in the move cohort.
MOVES = _schema(
    ("ID", StringType()),
    ("MarkAsDeleted", BooleanType()),
    ("White", StringType()),
    ("Black", StringType()),
    ("Result", StringType()),
    ("WhiteElo", IntegerType()),
    ("BlackElo", IntegerType()),
    ("Type", StringType()),
    ("StartingTime", IntegerType()),
    ("Increment", IntegerType()),
    ("ThinkingTime", IntegerType()),
    ("TimePressure", IntegerType()),
    ("MoveNumber", IntegerType()),
    ("Move", StringType()),
    ("MoveColor", StringType()),
    ("Centipawns", FloatType()),
    ("CentipawnsGain", FloatType()),
)
MOVES_COLUMNS = [f.name for f in MOVES.fields]

# Per-game table of the player job.
PLAYER_GAMES = _schema(
    ("game_seq", LongType()),
    ("ID", StringType()),
    ("MarkAsDeleted", BooleanType()),
    ("White", StringType()),
    ("Black", StringType()),
    ("Result", StringType()),
    ("WhiteEloRange", IntegerType()),
    ("BlackEloRange", IntegerType()),
    ("WhiteRatingDiff", IntegerType()),
    ("BlackRatingDiff", IntegerType()),
)

WIN_RATES = _schema(
    ("eloRange", IntegerType()),
    ("total_games", LongType()),
    ("total_wins", LongType()),
    ("winRate", DoubleType()),
)

PLAYER_STATS = _schema(
    ("player", StringType()),
    ("average_elo_range", LongType()),
    ("total_rating_diff", LongType()),
)

RATING_PROGRESS = _schema(
    ("average_elo_range", LongType()),
    ("average_rating_diff", DoubleType()),
    ("stddev_rating_diff", DoubleType()),
    ("95th_percentile_rating_diff", LongType()),
    ("5th_percentile_rating_diff", LongType()),
)

THINKING_TIME_STATS = _schema(
    ("MoveNumber", IntegerType()),
    ("MoveColor", StringType()),
    ("StartingTime", IntegerType()),
    ("AverageThinkingTime", DoubleType()),
    ("90thPercentileThinkingTime", IntegerType()),
    ("10thPercentileThinkingTime", IntegerType()),
    ("StdDevThinkingTime", DoubleType()),
)

CLUSTER_POINTS = _schema(
    ("scaled_WhiteElo", FloatType()),
    ("scaled_Centipawns", FloatType()),
    ("scaled_ThinkingTime", FloatType()),
    ("prediction", IntegerType()),
)

CLUSTER_CENTERS = _schema(
    ("cluster", LongType()),
    ("WhiteElo", DoubleType()),
    ("Centipawns", DoubleType()),
    ("ThinkingTime", DoubleType()),
)
