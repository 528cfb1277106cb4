"""Checks on the per-move table: rule violations, exact repeats, clock audit."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pawnstorm.functions.timing import speed_class
from pawnstorm.schemas import MOVES_COLUMNS


def move_rule_violations() -> list[tuple[str, F.Column]]:
    """Rules a per-move row must satisfy, as (reason, broken-condition) pairs."""
    implied = F.coalesce(speed_class("StartingTime"), F.lit(""))
    actual = F.coalesce(F.col("Type"), F.lit(""))
    return [
        ("missing_id", F.col("ID").isNull() | (F.col("ID") == "")),
        ("bad_color", ~F.coalesce(F.col("MoveColor").isin("White", "Black"), F.lit(False))),
        ("bad_move_number", F.col("MoveNumber") < 1),
        ("negative_clock", F.col("TimePressure") < 0),
        ("type_mismatch", implied != actual),
        ("uneven", F.abs(F.col("WhiteElo") - F.col("BlackElo")) > 200),
        ("negative_thinking_time", F.col("ThinkingTime") < 0),
    ]


def validate_moves(moves: DataFrame) -> DataFrame:
    """One row per input row and broken rule: the 17 columns plus ``reason``."""
    reasons = F.filter(
        F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(r)) for r, cond in move_rule_violations()]),
        lambda r: r.isNotNull(),
    )
    return moves.select(*MOVES_COLUMNS, F.explode(reasons).alias("reason"))


def dedupe_moves(moves: DataFrame) -> DataFrame:
    """Each distinct row once; NULL equals NULL, any other difference keeps both.

    Rows are dealt to tasks by game, since a game's rows are much alike and shrink to
    a fraction when sent together. Those without an ID are dealt one by one.
    """
    alone = F.xxhash64(*[c for c in MOVES_COLUMNS if c not in ("Centipawns", "CentipawnsGain")])
    game = F.xxhash64("ID", "White", "Black", "Result", "WhiteElo", "BlackElo", "StartingTime", "Increment")
    dealt = F.when(F.coalesce("ID", F.lit("")) == "", alone).otherwise(game)
    return moves.select(*MOVES_COLUMNS, dealt.alias("_dealt")).repartition("_dealt").distinct().drop("_dealt")


def clock_audit(moves: DataFrame) -> DataFrame:
    """Per (ID, MoveColor): do thinking times add up to the clock used?

    expected = base + plies * increment - last clock, where the last clock is
    the TimePressure of the row with the largest MoveNumber (smallest on ties).
    A clean game is consistent whatever plies were skipped; a game written
    twice is not.
    """
    last = F.min(F.struct((-F.col("MoveNumber")).alias("neg_move"), F.col("TimePressure").alias("clock")))
    grouped = moves.filter(F.col("ID").isNotNull()).groupBy("ID", "MoveColor").agg(
        F.count(F.lit(1)).alias("plies"),
        F.sum(F.col("ThinkingTime").cast("bigint")).alias("thinking_sum"),
        last["clock"].alias("last_clock"),
        F.max("StartingTime").cast("bigint").alias("base"),
        F.max("Increment").cast("bigint").alias("inc"),
    )
    expected = F.col("base") + F.col("plies") * F.col("inc") - F.col("last_clock")
    return grouped.select(
        "ID", "MoveColor", "plies", "thinking_sum", "last_clock",
        expected.alias("expected"),
        (F.col("thinking_sum") == expected).alias("consistent"),
    )
