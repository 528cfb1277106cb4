"""The timing job: thinking-time distributions over the per-move table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pawnstorm import schemas
from pawnstorm.operators import timing as TT
from pawnstorm.plans.move_job import moves_from_records
from pawnstorm.plans.workspace import input_key, output_dir, table_path
from pawnstorm.sources.pgn import read_pgn_games
from pawnstorm.sources.tables import read_csv, read_moves, write_csv


def run_timing_job(spark: SparkSession, moves: DataFrame, stats_out: str) -> DataFrame:
    """Write the statistics as a headed CSV folder ordered by their keys; return them.

    The statistics are a few rows per move number, so the final sort is cheap;
    the written folder is read back with its declared schema.
    """
    stats = TT.thinking_time_stats(moves).orderBy(*TT.STATS_KEYS)
    write_csv(stats, stats_out)
    return read_csv(spark, stats_out, schemas.THINKING_TIME_STATS)


def _moves(spark: SparkSession, folder: str) -> DataFrame:
    return read_moves(spark, table_path(folder, "moves"))


# ---------------------------------------------------------------- entry points


def thinking_time_report(spark: SparkSession, folder: str) -> DataFrame:
    """Whole timing job over the per-move table."""
    out = output_dir(spark, "thinking_time_report", input_key(folder), "thinking_time_stats")
    return run_timing_job(spark, _moves(spark, folder), out)


def pgn_to_thinking_time_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Move and timing jobs chained, straight from the game feed."""
    records = read_pgn_games(spark, table_path(folder, "pgn_games"))
    out = output_dir(spark, "pgn_to_thinking_time_stats", input_key(folder), "thinking_time_stats")
    return run_timing_job(spark, moves_from_records(records), out)


def thinking_time_extremes(spark: SparkSession, folder: str) -> DataFrame:
    """Statistics per move number, colour and base time, with longest and shortest."""
    return TT.thinking_time_stats(_moves(spark, folder), extremes=True)


def thinking_time_by_speed_class(spark: SparkSession, folder: str) -> DataFrame:
    """Statistics per move number, colour and speed class."""
    moves = _moves(spark, folder).withColumn("Type", TT.speed_group())
    return TT.thinking_time_stats(moves, by=("MoveNumber", "MoveColor", "Type"))


def thinking_time_by_elo_band(spark: SparkSession, folder: str) -> DataFrame:
    """Statistics split further by 200-point band of White's rating."""
    moves = _moves(spark, folder).withColumn("EloRange", TT.elo_band())
    return TT.thinking_time_stats(moves, by=("MoveNumber", "MoveColor", "StartingTime", "EloRange"))


def thinking_time_chart_series(spark: SparkSession, folder: str) -> DataFrame:
    """White and Black series per move number for 900-second games."""
    return TT.thinking_time_series(TT.thinking_time_stats(_moves(spark, folder)))


def gain_by_thinking_time(spark: SparkSession, folder: str) -> DataFrame:
    """Evaluation change from the mover's side per thinking-time band and colour."""
    return TT.gain_by_thinking_time(_moves(spark, folder))


def gain_by_time_pressure(spark: SparkSession, folder: str) -> DataFrame:
    """Evaluation change from the mover's side per band of clock left and colour."""
    return TT.gain_by_time_pressure(_moves(spark, folder))


def exact_thinking_time_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Exact 10th, 50th and 90th percentile of thinking time per move number, colour and base time."""
    shares = {"p10": 0.1, "p50": 0.5, "p90": 0.9}
    return TT.exact_percentiles(_moves(spark, folder), TT.STATS_KEYS, "ThinkingTime", shares)
