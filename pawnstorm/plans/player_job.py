"""The player job: win rates and rating progress per rating bucket."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pawnstorm import schemas
from pawnstorm.functions.cohorts import PlayerCohort, apply_cohort
from pawnstorm.functions.pgn import start_time
from pawnstorm.functions.timing import is_parsed_time_control, rating_bucket
from pawnstorm.operators import games as G
from pawnstorm.operators import history as H
from pawnstorm.operators import moves as M
from pawnstorm.operators import openings as O
from pawnstorm.operators import players as PL
from pawnstorm.operators import reports as R
from pawnstorm.operators.strengths import fitted_strengths as fit_strengths
from pawnstorm.plans.incremental import newest_per_id
from pawnstorm.plans.move_job import framed_records
from pawnstorm.plans.workspace import input_key, output_dir, table_path
from pawnstorm.scratch import Scratch
from pawnstorm.sinks import replace_table
from pawnstorm.sources.pgn import read_pgn_games


def player_games_from_records(records: DataFrame, cohort: PlayerCohort = PlayerCohort()) -> DataFrame:
    """The per-game table of the player cohort from raw records."""
    return PL.build_player_games(G.extract_games(records), cohort)


def appearances_from_records(records: DataFrame, cohort: PlayerCohort = PlayerCohort()) -> DataFrame:
    """Two appearances per cohort game from raw records."""
    return PL.appearances(player_games_from_records(records, cohort))


@dataclass
class PlayerReports:
    """The three tables of the player job."""

    win_rates: DataFrame
    player_stats: DataFrame
    rating_progress: DataFrame


def run_player_job(spark: SparkSession, records: DataFrame, out_dir: str,
                   cohort: PlayerCohort = PlayerCohort()) -> PlayerReports:
    """Win rates, per-player statistics and rating progress of ``records``.

    The cohort's per-game table is written once (``player_games``) and both
    reports read it back, so the raw text is parsed once and a lost executor
    only costs a re-read of that table. ``player_stats`` is written too;
    rating progress is computed from the written table.
    """
    pg_out = f"{out_dir}/player_games"
    replace_table(player_games_from_records(records, cohort), pg_out)
    plays = PL.appearances(spark.read.schema(schemas.PLAYER_GAMES).parquet(pg_out))
    stats_out = f"{out_dir}/player_stats"
    replace_table(PL.player_stats(plays), stats_out)
    stats = spark.read.schema(schemas.PLAYER_STATS).parquet(stats_out)
    return PlayerReports(
        win_rates=PL.win_rates(plays).orderBy("eloRange"),
        player_stats=stats,
        rating_progress=PL.rating_progress(stats).orderBy("average_elo_range"),
    )


# ---------------------------------------------------------------- entry points


def _records(spark: SparkSession, folder: str) -> DataFrame:
    return read_pgn_games(spark, table_path(folder, "pgn_games"))


def player_cohort_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Every game of the feed, flagged when the player cohort rejects it."""
    return PL.player_cohort_flags(G.extract_games(_records(spark, folder)))


def player_games(spark: SparkSession, folder: str) -> DataFrame:
    """The per-game table of the player cohort."""
    return player_games_from_records(_records(spark, folder))


def player_appearances(spark: SparkSession, folder: str) -> DataFrame:
    """One row per player per cohort game, with bucket, change, colour and win."""
    return appearances_from_records(_records(spark, folder)).select(
        "game_seq", "color", "player", "eloRange", "ratingDiff", "win"
    )


def player_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per handle: floored mean bucket and net rating change over the cohort."""
    return PL.player_stats(appearances_from_records(_records(spark, folder)))


def pgn_to_win_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Whole player job, first report: win rate per 100-point bucket."""
    plays = appearances_from_records(_records(spark, folder))
    return PL.win_rates(plays).orderBy("eloRange")


def pgn_to_rating_progress(spark: SparkSession, folder: str) -> DataFrame:
    """Whole player job, second report: rating gained per average bucket."""
    out = output_dir(spark, "pgn_to_rating_progress", input_key(folder))
    return run_player_job(spark, _records(spark, folder), out).rating_progress


def win_rates_head(spark: SparkSession, folder: str, n: int = 50) -> DataFrame:
    """The first ``n`` win-rate buckets in ascending order."""
    return R.ordered_head(pgn_to_win_rates(spark, folder), ["eloRange"], n)


def rating_progress_head(spark: SparkSession, folder: str, n: int = 30) -> DataFrame:
    """The first ``n`` rating-progress rows in ascending bucket order."""
    plays = appearances_from_records(_records(spark, folder))
    report = PL.rating_progress(PL.player_stats(plays))
    return R.ordered_head(report, ["average_elo_range"], n)


def win_rates_by_color(spark: SparkSession, folder: str) -> DataFrame:
    """Win rate per bucket and colour."""
    plays = appearances_from_records(_records(spark, folder))
    return PL.win_rates(plays, by=("eloRange", "color"))


def player_cohort_funnel(spark: SparkSession, folder: str,
                         cohort: PlayerCohort = PlayerCohort()) -> DataFrame:
    """How many feed records survive each step of the player cohort."""
    games = PL.with_buckets(G.extract_games(_records(spark, folder), drop_without_movetext=False))
    steps = [("records", F.lit(True)), ("movetext", F.col("Movetext").isNotNull())]
    steps += list(cohort.steps())
    return R.funnel(games, steps)


def pgn_lines_to_win_rates(spark: SparkSession, folder: str) -> DataFrame:
    """The win-rate report over a dump stored as lines, framing records first."""
    plays = appearances_from_records(framed_records(spark, table_path(folder, "pgn_lines")))
    return PL.win_rates(plays).orderBy("eloRange")


def pgn_lines_to_rating_progress(spark: SparkSession, folder: str) -> DataFrame:
    """The rating-progress report over a dump stored as lines; writes player_stats."""
    out = output_dir(spark, "pgn_lines_to_rating_progress", input_key(folder))
    records = framed_records(spark, table_path(folder, "pgn_lines"))
    return run_player_job(spark, records, out).rating_progress


def opening_win_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Win and draw rates per opening code and rating bucket, over the player cohort."""
    kept = ("ECO", "Result")
    games = PL.build_player_games(G.extract_games(_records(spark, folder), tags=("ECO",)), keep=("ECO",))
    return PL.opening_win_rates(PL.appearances(games, keep=kept))


def busiest_players_head(spark: SparkSession, folder: str) -> DataFrame:
    """Every handle's games, share of all appearances and place among the busiest."""
    return PL.busiest_players(appearances_from_records(_records(spark, folder)))


def termination_by_speed_class(spark: SparkSession, folder: str) -> DataFrame:
    """How the feed's records ended per speed class, with or without moves."""
    games = G.extract_games(_records(spark, folder), drop_without_movetext=False, tags=("Termination",))
    return R.termination_by_speed_class(games)


def upset_rate_by_gap(spark: SparkSession, folder: str) -> DataFrame:
    """How often the lower-rated player wins, per 50 points of rating gap, over all rated games."""
    return PL.upset_rates(G.extract_games(_records(spark, folder), tags=("Event",)))


def player_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """How much evaluation each player gives away per move, over all games with evaluations."""
    return M.player_accuracy(G.extract_games(_records(spark, folder)))


def rating_pools(spark: SparkSession, folder: str) -> DataFrame:
    """Which players are linked by cohort games, since ratings compare only within such a pool."""
    out = output_dir(spark, "rating_pools", input_key(folder), "pools")
    with Scratch(spark) as scratch:
        replace_table(PL.rating_pools(player_games(spark, folder), scratch.save), out)
    return spark.read.parquet(out)


STARTED_GAMES = ["ID", "game_seq", "arrived_at", "White", "Black", "Result", "WhiteElo", "BlackElo",
                 "WhiteRatingDiff", "BlackRatingDiff", "UTCDate", "UTCTime"]


def _timed_appearances(spark: SparkSession, folder: str, job: str) -> DataFrame:
    """Both sides of every game's newest record, in a table that ``job`` replaces on each run."""
    records = G.extract_games(_records(spark, folder), keep=("game_seq", "arrived_at"), tags=("UTCDate", "UTCTime"))
    games = newest_per_id(records, STARTED_GAMES).withColumn("start", start_time())
    out = output_dir(spark, job, input_key(folder), "appearances")
    replace_table(H.timed_appearances(games), out)
    return spark.read.parquet(out)


def win_rate_after_result(spark: SparkSession, folder: str, cohort: PlayerCohort = PlayerCohort()) -> DataFrame:
    """Win rate per rating bucket by the outcome of the player's game before.

    The game before can be any; only then are games outside the player cohort left out.
    """
    plays = H.with_previous_outcome(_timed_appearances(spark, folder, "win_rate_after_result"))
    kept = apply_cohort(PL.with_buckets(plays), cohort.predicates())
    won = kept.select(rating_bucket("elo").alias("eloRange"), "previous", (F.col("outcome") == "win").cast("int").alias("win"))
    return PL.win_rates(won, by=("eloRange", "previous"))


def playing_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Win rate and mean rating change by a game's place in the player's unbroken sitting."""
    plays = H.with_place_in_sitting(_timed_appearances(spark, folder, "playing_sessions"))
    rated = plays.withColumn("win", (F.col("outcome") == "win").cast("int"))
    changes = rated.groupBy("place").agg(F.avg("ratingDiff").alias("average_rating_diff"), F.count(F.lit(1)).alias("total_games"),
                                         F.sum("win").cast("bigint").alias("total_wins"))
    return changes.select("place", "total_games", "total_wins", (F.col("total_wins") / F.col("total_games")).alias("winRate"),
                          "average_rating_diff")


def opening_tree(spark: SparkSession, folder: str) -> DataFrame:
    """Every sequence of first moves that two games or more share, and how each side scored."""
    games = newest_per_id(G.extract_games(_records(spark, folder), keep=("game_seq", "arrived_at")))
    out = output_dir(spark, "opening_tree", input_key(folder), "tree")
    with Scratch(spark) as scratch:
        replace_table(O.opening_tree(games, scratch.save), out)
    return spark.read.parquet(out)


def fitted_strengths(spark: SparkSession, folder: str, cohort: PlayerCohort = PlayerCohort()) -> DataFrame:
    """Every player's strength by the results of all cohort games together, beside the published rating."""
    games = newest_per_id(G.extract_games(_records(spark, folder), keep=("game_seq", "arrived_at")))
    out = output_dir(spark, "fitted_strengths", input_key(folder), "strengths")
    with Scratch(spark) as scratch:
        replace_table(fit_strengths(apply_cohort(PL.with_buckets(games), cohort.predicates()), scratch.save), out)
    return spark.read.parquet(out)


def parallel_games(spark: SparkSession, folder: str) -> DataFrame:
    """For each side of every timed game, how many other games its player had running."""
    records = G.extract_games(_records(spark, folder), keep=("game_seq", "arrived_at"), tags=("UTCDate", "UTCTime"))
    games = newest_per_id(records, [*STARTED_GAMES, "TimeControl", "Movetext"]).where(is_parsed_time_control("TimeControl"))
    base, increment = (F.substring_index("TimeControl", "+", side).try_cast("bigint") for side in (1, -1))
    timed = games.select("ID", "White", "Black", start_time().alias("start"), H.clock_time_used("Movetext", base, increment).alias("seconds"))
    out = output_dir(spark, "parallel_games", input_key(folder), "timed_games")
    replace_table(timed, out)
    return H.parallel_games(spark.read.parquet(out))
