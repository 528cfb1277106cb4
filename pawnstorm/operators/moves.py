"""The per-move table: plies, thinking time and evaluation change.

A game's plies already sit in one row, so the "previous ply of the same
colour" lag is computed with array functions on that row. This needs no
shuffle and no sort, and it does not rely on game IDs being unique: the whole
scan-to-moves pipeline is one narrow stage. A ``Window`` form over exploded
plies is kept for tables that are already one row per ply.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pawnstorm.functions import timing as T
from pawnstorm.functions.cohorts import MoveCohort, all_hold, apply_cohort
from pawnstorm.functions.plies import (
    CLOCK_MARKER,
    EVAL_MARKER,
    MATE_MARKER,
    annotated_plies,
    count_occurrences,
    has_annotated_ply,
    ply_matches,
)
from pawnstorm.schemas import MOVES_COLUMNS

PLY_COLUMNS = ["ply_index", "MoveNumber", "MoveColor", "Move", "Centipawns", "TimePressure"]


def with_time_control(games: DataFrame) -> DataFrame:
    """Add ``StartingTime``, ``Increment`` and ``Type`` parsed from ``TimeControl``."""
    parsed = games.withColumn("_tc", T.time_control("TimeControl"))
    return parsed.select(
        *[c for c in games.columns if c not in ("StartingTime", "Increment", "Type")],
        F.col("_tc.StartingTime").alias("StartingTime"),
        F.col("_tc.Increment").alias("Increment"),
        T.speed_class(F.col("_tc.StartingTime")).alias("Type"),
    )


def annotated_ply_rows(games: DataFrame, key: str = "game_seq") -> DataFrame:
    """One row per annotated ply of every game, with no cohort applied.

    Columns: ``key``, ``ply_index`` (1-based among the game's annotated plies),
    ``MoveNumber``, ``MoveColor``, ``Move``, ``Centipawns`` (double) and
    ``TimePressure`` (clock seconds after the move).
    """
    mt = F.col("Movetext")
    return games.filter(mt.contains(EVAL_MARKER)).select(key, F.inline(annotated_plies(mt)))


def move_cohort_flags(games: DataFrame, cohort: MoveCohort = MoveCohort()) -> DataFrame:
    """Every game with ``MarkAsDeleted`` set when the move cohort rejects it."""
    flagged = apply_cohort(with_time_control(games), cohort.predicates(), drop=False)
    return flagged.select("game_seq", "ID", "MarkAsDeleted")


def _lagged(side: str, base: Column, inc: Column) -> Column:
    """Moves of one colour's ply array, each with thinking time and evaluation gain.

    ``side`` names an array column holding one colour's plies in game order.
    "Previous" is the previous annotated ply of the same colour; before the
    first one the clock is the base time and the evaluation is 0.0.
    """
    arr = F.col(side)

    def with_lag(p: Column, i: Column) -> Column:
        prev = F.get(arr, i - 1)
        prev_clock = F.coalesce(prev["TimePressure"], base)
        prev_eval = F.coalesce(prev["Centipawns"], F.lit(0.0))
        thinking = (prev_clock.cast("bigint") + inc - p["TimePressure"]).try_cast("int")
        return F.struct(
            p["MoveNumber"].alias("MoveNumber"),
            p["Move"].alias("Move"),
            p["MoveColor"].alias("MoveColor"),
            p["TimePressure"].alias("TimePressure"),
            thinking.alias("ThinkingTime"),
            p["Centipawns"].cast("float").alias("Centipawns"),
            # Subtract in double precision, narrow to float last.
            (p["Centipawns"] - prev_eval).cast("float").alias("CentipawnsGain"),
        )

    return F.transform(arr, with_lag)


def expand_moves(games: DataFrame, carry: list[str]) -> DataFrame:
    """Expand typed games (with ``Movetext``, ``StartingTime``, ``Increment``) into moves.

    The ply array and each colour's sub-array are materialised as columns of
    their own projections, so the lag lambdas index a column instead of
    re-evaluating the pattern per element (Catalyst keeps projections apart
    when an expensive alias is referenced more than once).
    """
    with_plies = games.select(*carry, annotated_plies(F.col("Movetext")).alias("_plies"))
    by_color = with_plies.select(
        *carry,
        F.filter("_plies", lambda p: p["MoveColor"] == F.lit("White")).alias("_white"),
        F.filter("_plies", lambda p: p["MoveColor"] == F.lit("Black")).alias("_black"),
    )
    base, inc = F.col("StartingTime"), F.col("Increment")
    return by_color.select(
        *carry,
        F.inline(F.concat(_lagged("_white", base, inc), _lagged("_black", base, inc))),
    )


GAME_COLUMNS_IN_MOVES = ["ID", "MarkAsDeleted", "White", "Black", "Result", "WhiteElo", "BlackElo",
                         "Type", "StartingTime", "Increment"]


def build_moves(games: DataFrame, cohort: MoveCohort = MoveCohort(),
                extra: tuple[str, ...] = ()) -> DataFrame:
    """The 17-column per-move table of the games in the move cohort.

    Games are flagged with ``MarkAsDeleted`` and flagged games are dropped
    before the movetext is expanded. The cohort's "annotated" step is enforced
    by the expansion itself (a game without annotated plies yields no rows), so
    the ply pattern runs once per game. Columns in ``extra`` are carried in
    front of the moves columns (for example ``game_seq`` as a row identity).
    """
    steps = [p for name, p in cohort.steps() if name != "annotated"]
    kept = apply_cohort(with_time_control(games), steps, drop=True).filter(
        F.col("Movetext").contains(EVAL_MARKER)
    )
    expanded = expand_moves(kept, [*extra, *GAME_COLUMNS_IN_MOVES])
    return expanded.select(*extra, *MOVES_COLUMNS)


def move_cohort_predicate(cohort: MoveCohort = MoveCohort()) -> Column:
    """The whole move cohort as one predicate over typed games."""
    return all_hold(cohort.predicates())


def lag_by_window(plies: DataFrame, game: str = "game_seq") -> DataFrame:
    """Thinking time and evaluation gain over a one-row-per-ply table.

    ``plies`` needs ``game``, ``ply_index``, ``MoveColor``, ``TimePressure``,
    ``Centipawns``, ``StartingTime`` and ``Increment``. This form shuffles by
    game; prefer ``build_moves`` when games are still one row each.
    """
    w = Window.partitionBy(game, "MoveColor").orderBy("ply_index")
    prev_clock = F.coalesce(F.lag("TimePressure").over(w), F.col("StartingTime"))
    prev_eval = F.lag("Centipawns", 1, 0.0).over(w)
    return plies.withColumn(
        "ThinkingTime",
        (prev_clock.cast("bigint") + F.col("Increment") - F.col("TimePressure")).try_cast("int"),
    ).withColumn("CentipawnsGain", (F.col("Centipawns") - prev_eval).cast("float"))


def player_accuracy(games: DataFrame) -> DataFrame:
    """Games, scored moves and mean evaluation loss per move of every handle.

    A move is scored if the annotated ply before it is the half-move directly before.
    Its loss is how far the evaluation fell from the mover's side, in pawns, 0 if it
    did not fall. Each game sums its own moves first, so a busy handle is one row per
    task in the shuffle.
    """
    plies = F.col("_plies")

    def loss(ply: Column, i: Column) -> Column:
        before = F.get(plies, i - 1)
        white = ply["MoveColor"] == "White"
        gap = ply["MoveNumber"] - before["MoveNumber"]
        follows = (ply["MoveColor"] != before["MoveColor"]) & (gap == F.when(white, 1).otherwise(0))
        fall = (before["Centipawns"] - ply["Centipawns"]) * F.when(white, 1).otherwise(-1)
        return F.struct(white.alias("white"), F.when(follows, F.greatest(fall, F.lit(0.0))).alias("loss"))

    annotated = games.filter(F.col("Movetext").contains(EVAL_MARKER)).select("White", "Black", annotated_plies("Movetext").alias("_plies"))
    scored = annotated.select("White", "Black", F.filter(F.transform(plies, loss), lambda p: p["loss"].isNotNull()).alias("scored"))

    def side(handle: str, mine: Column) -> Column:
        total = F.aggregate(mine, F.lit(0.0), lambda s, p: s + p["loss"])
        return F.struct(F.col(handle).alias("player"), F.size(mine).alias("moves"), total.alias("loss"))

    both = F.array(side("White", F.filter("scored", lambda p: p["white"])), side("Black", F.filter("scored", lambda p: ~p["white"])))
    # A handle that plays itself has one game, not two.
    per_game = scored.select(F.inline(F.when(F.col("White") == F.col("Black"), F.array(side("White", F.col("scored")))).otherwise(both)))
    return per_game.where("moves > 0").groupBy("player").agg(
        F.count(F.lit(1)).alias("games"), F.sum("moves").alias("scored_moves"), (F.sum("loss") / F.sum("moves")).alias("average_loss"))


def ply_coverage(games: DataFrame) -> DataFrame:
    """Per game: clock comments, evaluations, mate scores and annotated plies."""
    mt = F.col("Movetext")
    return games.select(
        "game_seq",
        count_occurrences(mt, CLOCK_MARKER).alias("clock_comments"),
        count_occurrences(mt, EVAL_MARKER).alias("eval_comments"),
        count_occurrences(mt, MATE_MARKER).alias("mate_evals"),
        F.when(mt.contains(EVAL_MARKER), F.size(ply_matches(mt))).otherwise(F.lit(0)).alias("annotated"),
    )


__all__ = [
    "PLY_COLUMNS", "annotated_ply_rows", "build_moves", "has_annotated_ply", "lag_by_window", "player_accuracy",
    "expand_moves", "move_cohort_flags", "move_cohort_predicate", "ply_coverage", "with_time_control",
]
