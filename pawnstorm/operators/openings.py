"""Opening explorer: which sequences of first moves games have in common."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RESULTS = ("1-0", "0-1", "1/2-1/2", "*")


def played_moves(movetext: Column | str = "Movetext") -> Column:
    """Array of a game's moves without comments, move numbers, results and marks such as ``?!``."""
    text = F.regexp_replace(movetext, r"\{[^}]*\}?", "")
    tokens = F.filter(F.split(text, "[ \t]"), lambda t: ~t.isin(*RESULTS))
    bare = F.transform(tokens, lambda t: F.regexp_replace(F.regexp_replace(t, r"^[0-9]+\.+", ""), r"[!?]+\z", ""))
    return F.filter(bare, lambda t: t != "")


def _first(moves: str, n: Column | int) -> Column:
    return F.array_join(F.slice(moves, 1, n), " ")


def opening_tree(games: DataFrame, save: Callable[[DataFrame, str], DataFrame], depth: int = 8) -> DataFrame:
    """Every sequence of first moves that at least two ``games`` begin with, and how they ended.

    Sequences are counted up to ``depth`` half-moves, then up to twice as many, and so
    on. Only games whose moves so far are shared go on, so rare branches end early,
    while games that agree to the end are followed to the end. ``save(df, name)``
    stores what each step found.
    """
    result = lambda text: (F.col("Result") == text).cast("int")
    alive = save(games.select(played_moves().alias("played"), result("1-0").alias("white"), result("0-1").alias("black"), result("1/2-1/2").alias("draw")), "games")
    levels, done = [], 0
    while True:
        longer = alive.where(F.size("played") > done)
        plies = F.sequence(F.lit(done + 1), F.least(F.size("played"), F.lit(depth)))
        begun = longer.select("white", "black", "draw", "played", F.explode(plies).alias("ply"))
        counted = begun.groupBy(_first("played", F.col("ply")).alias("moves"), "ply").agg(
            F.count(F.lit(1)).alias("total_games"), F.avg("white").alias("whiteWinRate"), F.avg("black").alias("blackWinRate"), F.avg("draw").alias("drawRate"))
        levels.append(save(counted.where("total_games > 1"), "level"))
        shared = levels[-1].where(F.col("ply") == depth).select(F.col("moves").alias("shared"))
        alive = save(alive.where(F.size("played") > depth).join(shared, _first("played", depth) == F.col("shared"), "left_semi"), "games")
        if alive.isEmpty():
            return reduce(DataFrame.union, levels)
        done, depth = depth, 2 * depth
