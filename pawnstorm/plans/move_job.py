"""The move job: raw game records to the per-move table, and feed-level reports.

Each ``(spark, folder)`` function here reads the tables of an input folder and
is what a scheduler calls; the functions taking explicit paths are the jobs
themselves.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pawnstorm import schemas
from pawnstorm.functions.cohorts import MoveCohort
from pawnstorm.functions.pgn import movetext
from pawnstorm.operators import games as G
from pawnstorm.operators import moves as M
from pawnstorm.operators import reports as R
from pawnstorm.plans.workspace import input_key, output_dir, table_path
from pawnstorm.sinks import replace_table
from pawnstorm.sources.pgn import frame_pgn_lines, read_pgn_games, read_pgn_lines
from pawnstorm.sources.tables import read_moves_csv, write_csv


def moves_from_records(records: DataFrame, cohort: MoveCohort = MoveCohort(),
                       extra: tuple[str, ...] = ()) -> DataFrame:
    """Per-move rows of raw records (a ``pgn`` column): parse, flag, drop, expand."""
    return M.build_moves(G.extract_games(records, keep=extra), cohort, extra=extra)


def run_move_job(spark: SparkSession, records: DataFrame, moves_out: str,
                 cohort: MoveCohort = MoveCohort()) -> DataFrame:
    """Write the per-move table of ``records`` as a headed CSV folder and return it.

    A rerun replaces the folder. The returned DataFrame reads the written
    table back with its declared schema.
    """
    write_csv(moves_from_records(records, cohort), moves_out)
    return read_moves_csv(spark, moves_out)


def framed_records(spark: SparkSession, lines_path: str) -> DataFrame:
    """Game records rebuilt from a PGN dump stored as lines."""
    return frame_pgn_lines(read_pgn_lines(spark, lines_path))


# ---------------------------------------------------------------- entry points


def pgn_to_moves(spark: SparkSession, folder: str) -> DataFrame:
    """Whole move job over the game feed; writes and returns the moves table."""
    records = read_pgn_games(spark, table_path(folder, "pgn_games"))
    return run_move_job(spark, records, output_dir(spark, "pgn_to_moves", input_key(folder), "moves"))


def pgn_lines_to_moves(spark: SparkSession, folder: str) -> DataFrame:
    """The move job over a dump stored as lines, framing records first."""
    records = framed_records(spark, table_path(folder, "pgn_lines"))
    return run_move_job(spark, records, output_dir(spark, "pgn_lines_to_moves", input_key(folder), "moves"))


def frame_pgn_lines_report(spark: SparkSession, folder: str) -> DataFrame:
    """One row per game record framed from the dump lines."""
    return framed_records(spark, table_path(folder, "pgn_lines"))


def extract_games_table(spark: SparkSession, folder: str) -> DataFrame:
    """Typed games of the feed, written as a Parquet table and returned from it."""
    out = output_dir(spark, "extract_games", input_key(folder), "games")
    games = G.extract_games(read_pgn_games(spark, table_path(folder, "pgn_games")))
    replace_table(games, out)
    return spark.read.schema(schemas.GAMES).parquet(out)


def _games(spark: SparkSession, folder: str) -> DataFrame:
    return G.extract_games(read_pgn_games(spark, table_path(folder, "pgn_games")))


def annotated_plies(spark: SparkSession, folder: str) -> DataFrame:
    """Every annotated ply of every game of the feed, with no cohort."""
    return M.annotated_ply_rows(_games(spark, folder))


def move_cohort_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Every game of the feed, flagged when the move cohort rejects it."""
    return M.move_cohort_flags(_games(spark, folder))


def ply_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Per game: clock, evaluation and mate comments, and usable plies."""
    return M.ply_coverage(_games(spark, folder))


def games_by_time_control(spark: SparkSession, folder: str) -> DataFrame:
    """How the feed's games divide over time controls."""
    return R.games_by_time_control(_games(spark, folder))


def cohort_funnel(spark: SparkSession, folder: str, cohort: MoveCohort = MoveCohort()) -> DataFrame:
    """How many feed records survive each step of the move cohort."""
    records = read_pgn_games(spark, table_path(folder, "pgn_games"))
    games = M.with_time_control(G.extract_games(records, drop_without_movetext=False))
    steps = [("records", F.lit(True)), ("movetext", F.col("Movetext").isNotNull())]
    steps += [(name, pred) for name, pred in cohort.steps()]
    return R.funnel(games, steps)


def quarantine_pgn_records(spark: SparkSession, folder: str) -> DataFrame:
    """Set aside feed records that cannot be parsed cleanly, with their reasons.

    Writes the quarantine table and the clean records next to each other and
    returns the quarantine table.
    """
    records = read_pgn_games(spark, table_path(folder, "pgn_games"))
    checked = G.with_problems(records).persist(StorageLevel.DISK_ONLY)
    quarantine, clean = G.split_quarantine(checked)
    q_out = output_dir(spark, "quarantine_pgn_records", input_key(folder), "quarantine")
    c_out = output_dir(spark, "quarantine_pgn_records", input_key(folder), "clean_records")
    replace_table(quarantine.select("game_seq", "reason"), q_out)
    replace_table(clean, c_out)
    checked.unpersist()
    return spark.read.parquet(q_out)


def distinct_players_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct active players per UTC day of the feed's games."""
    records = read_pgn_games(spark, table_path(folder, "pgn_games"))
    return R.daily_distinct_players(records.filter(movetext("pgn").isNotNull()))

