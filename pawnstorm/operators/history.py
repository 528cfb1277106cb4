"""Players' games in time order: what came before, and unbroken sittings.

A busy account plays a large share of all games, so a player's history is never
sorted in one task. It is cut into blocks of an hour. Blocks are worked on by
themselves, and what a later one needs to know is carried over from the blocks'
summaries, of which a month has at most 720 per player.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

BLOCK_SECONDS = 3600


def outcome(color: str) -> Column:
    """A game's outcome for one colour: win, loss, draw, or other for anything else."""
    won, lost = ("1-0", "0-1") if color == "White" else ("0-1", "1-0")
    result = F.col("Result")
    return F.when(result == won, "win").when(result == lost, "loss").when(result == "1/2-1/2", "draw").otherwise("other")


def timed_appearances(games: DataFrame) -> DataFrame:
    """Two rows per game with a ``start``: each side's player, rating, rating change and outcome.

    Games without a start and players without a handle are left out.
    """
    side = lambda color: F.struct(
        F.lit(color).alias("color"), F.col(color).alias("player"), F.col(f"{color}Elo").alias("elo"),
        F.col(f"{color}RatingDiff").alias("ratingDiff"), outcome(color).alias("outcome"),
    )
    known = games.where("start is not null")
    plays = known.select("ID", "start", "WhiteElo", "BlackElo", F.inline(F.array(side("White"), side("Black"))))
    block = F.floor(F.unix_seconds("start") / BLOCK_SECONDS)
    return plays.where("player != ''").withColumn("block", block)


def _with_earlier(plays: DataFrame, carried: Mapping[str, tuple[Column, Callable]]) -> DataFrame:
    """``plays`` with values over all earlier blocks of the player, null in the first.

    ``carried`` names an aggregate of a block and the function that combines blocks.
    """
    blocks = plays.groupBy("player", "block").agg(*[whole.alias(name) for name, (whole, _) in carried.items()])
    earlier = Window.partitionBy("player").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    ends = blocks.select("player", "block", *[combine(name).over(earlier).alias(name) for name, (_, combine) in carried.items()])
    return plays.join(ends, ["player", "block"])


def _in_order() -> list[Column]:
    return [F.col("start"), F.col("ID"), F.col("color") == "Black"]


def _in_block() -> WindowSpec:
    return Window.partitionBy("player", "block").orderBy(*_in_order())


def with_previous_outcome(plays: DataFrame) -> DataFrame:
    """``plays`` with the outcome of the player's game just before, ``first`` if there is none."""
    carried = _with_earlier(plays, {"last_outcome": (F.max_by("outcome", F.struct(*_in_order())), F.last)})
    before = F.coalesce(F.lag("outcome").over(_in_block()), F.col("last_outcome"), F.lit("first"))
    return carried.withColumn("previous", before).drop("last_outcome")


def with_place_in_sitting(plays: DataFrame, pause_seconds: int = 3600) -> DataFrame:
    """``plays`` with each game's ``place`` in its sitting, from 1.

    A sitting ends when a game starts more than ``pause_seconds`` after the one before.
    """
    carried = _with_earlier(plays, {"earlier": (F.count("*"), F.sum), "last_start": (F.max("start"), F.last)})
    before = F.coalesce(F.lag("start").over(_in_block()), F.col("last_start"))
    opens = before.isNull() | (F.unix_micros("start") - F.unix_micros(before) > pause_seconds * 1_000_000)
    number = F.row_number().over(_in_block()) + F.coalesce("earlier", F.lit(0))
    numbered = carried.select(*plays.columns, number.alias("number"), F.when(opens, number).alias("opened"))
    sat = _with_earlier(numbered, {"last_opened": (F.max("opened"), F.max)})
    opened = F.coalesce(F.max("opened").over(_in_block().rowsBetween(Window.unboundedPreceding, 0)), F.col("last_opened"))
    return sat.withColumn("place", F.col("number") - opened + 1).select(*plays.columns, "place")


def clock_time_used(movetext: Column | str, base: Column, increment: Column) -> Column:
    """Seconds that both sides used by their clocks, NULL without a reading.

    Readings belong to White and Black in turn. A side without one used no time.
    """
    readings = F.regexp_extract_all(movetext, F.lit(r"\[%clk ([0-9]+:[0-9]+:[0-9]+)\]"), 1)
    n = F.size(readings)

    def used(count: Column, last: Column) -> Column:
        at = F.split(F.get(readings, last), ":")
        left = sum((at[i].try_cast("bigint") * s for i, s in enumerate((3600, 60, 1))), F.lit(0))
        return F.when(count > 0, base + increment * count - left).otherwise(0)

    white = F.floor((n + 1) / 2)
    black = F.floor(n / 2)
    return F.when(n > 0, used(white, (2 * white - 2).cast("int")) + used(black, (2 * black - 1).cast("int")))


def parallel_games(games: DataFrame) -> DataFrame:
    """``ID``, ``color``, ``player``, ``seconds`` and the player's number of other games at the same time.

    ``games`` have a ``start`` and a duration in ``seconds``. Others overlap if they
    started before the game's end, less those that had ended by its start. Both are
    running counts over a player's starts and ends, carried over from hour to hour.
    """
    sides = F.array(*[F.struct(F.lit(c).alias("color"), F.col(c).alias("player")) for c in ("White", "Black")])
    begun = F.unix_seconds("start")
    rows = games.where("seconds > 0 and start is not null").select("ID", "seconds", begun.alias("from"), (begun + F.col("seconds")).alias("to"), F.inline(sides)).where("player != ''")
    # A game against oneself is one game.
    once = rows.groupBy("player", "ID").agg(F.first("from").alias("from"), F.first("to").alias("to"))
    ends = F.array(F.struct(F.col("from").alias("time"), F.lit(1).alias("starts")), F.struct(F.col("to").alias("time"), F.lit(0).alias("starts")))
    events = once.select("player", "ID", F.inline(ends)).withColumn("block", F.floor(F.col("time") / BLOCK_SECONDS))
    carried = _with_earlier(events, {"started": (F.sum("starts"), F.sum), "ended": (F.sum(1 - F.col("starts")), F.sum)})
    block = Window.partitionBy("player", "block").orderBy("time")
    running = lambda amount, until, earlier: F.coalesce(F.sum(amount).over(block.rangeBetween(Window.unboundedPreceding, until)), F.lit(0)) + F.coalesce(earlier, F.lit(0))
    counted = carried.select("player", "ID", "starts", running(F.col("starts"), -1, "started").alias("started"), running(1 - F.col("starts"), 0, "ended").alias("ended"))
    at = lambda starts, n: F.max(F.when(F.col("starts") == starts, F.col(n)))
    overlaps = counted.groupBy("player", "ID").agg((at(0, "started") - at(1, "ended") - 1).alias("parallel_games"))
    return rows.join(overlaps, ["player", "ID"]).select("ID", "color", "player", "seconds", "parallel_games")
