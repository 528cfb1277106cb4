"""One entry point that runs the month's move, timing, clustering and player jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StringType, StructField, StructType

from pawnstorm import schemas
from pawnstorm.plans.cluster_job import run_cluster_job
from pawnstorm.plans.move_job import moves_from_records
from pawnstorm.plans.player_job import run_player_job
from pawnstorm.plans.timing_job import run_timing_job
from pawnstorm.plans.workspace import input_key, output_dir, table_path
from pawnstorm.sinks import replace_table
from pawnstorm.sources.pgn import read_pgn_games
from pawnstorm.sources.tables import read_csv, read_moves, write_csv

SUMMARY = StructType([StructField("table_name", StringType()), StructField("rows", LongType())])


def run_monthly_batch(spark: SparkSession, pgn_games_path: str, out_dir: str) -> DataFrame:
    """Run every job of the month over a game feed and report what was written.

    Steps run in order, each writing its own folder under ``out_dir``. A rerun
    replaces a table only once the new one is complete, so a failed step leaves
    every table readable, its own of the last run included:

    1. ``moves``: the per-move table, as Parquet (columnar, so the timing job
       reads four columns and the clustering three);
    2. ``thinking_time_stats`` (headed CSV) from the written moves;
    3. ``cluster_centers`` and ``cluster_points_sample`` (headed CSV) from the
       written moves, the sample drawn by the rows' values;
    4. ``player_games``, ``player_stats`` (Parquet), ``win_rates`` and
       ``rating_progress`` (headed CSV) from the feed.

    Returns one row per table with its row count, counted from the written data.
    """
    records = read_pgn_games(spark, pgn_games_path)
    moves_out = f"{out_dir}/moves"
    replace_table(moves_from_records(records), moves_out)
    moves = read_moves(spark, moves_out)

    stats = run_timing_job(spark, moves, f"{out_dir}/thinking_time_stats")
    run_cluster_job(spark, moves, out_dir)

    reports = run_player_job(spark, records, out_dir)
    write_csv(reports.win_rates, f"{out_dir}/win_rates")
    write_csv(reports.rating_progress, f"{out_dir}/rating_progress")
    win_rates = read_csv(spark, f"{out_dir}/win_rates", schemas.WIN_RATES)
    progress = read_csv(spark, f"{out_dir}/rating_progress", schemas.RATING_PROGRESS)

    counts = [
        ("moves", moves.count()),
        ("thinking_time_stats", stats.count()),
        ("win_rates", win_rates.count()),
        ("player_stats", reports.player_stats.count()),
        ("rating_progress", progress.count()),
    ]
    return spark.createDataFrame(counts, SUMMARY)


def monthly_batch_run(spark: SparkSession, folder: str) -> DataFrame:
    """The monthly run over an input folder's game feed."""
    out = output_dir(spark, "monthly_batch_run", input_key(folder))
    return run_monthly_batch(spark, table_path(folder, "pgn_games"), out)
