"""Every job with a DuckDB statement of its result returns exactly what the SQL returns."""

from __future__ import annotations

import pytest

from pawnstorm.plans import cluster_job, incremental, monthly, move_job, player_job, timing_job
from pawnstorm.plans import duckdb_sql as S
from pawnstorm.streaming import jobs as streaming
from tests.conftest import assert_same_rows, duckdb_over, odd_dir

CASES = {
    "frame_pgn_lines": (move_job.frame_pgn_lines_report, S.FRAME_PGN_LINES_SQL),
    "extract_games": (move_job.extract_games_table, S.EXTRACT_GAMES_SQL),
    "annotated_plies": (move_job.annotated_plies, S.ANNOTATED_PLIES_SQL),
    "move_cohort_flags": (move_job.move_cohort_flags, S.MOVE_COHORT_FLAGS_SQL),
    "ply_coverage": (move_job.ply_coverage, S.PLY_COVERAGE_SQL),
    "games_by_time_control": (move_job.games_by_time_control, S.GAMES_BY_TIME_CONTROL_SQL),
    "cohort_funnel": (move_job.cohort_funnel, S.COHORT_FUNNEL_SQL),
    "quarantine_pgn_records": (move_job.quarantine_pgn_records, S.QUARANTINE_PGN_RECORDS_SQL),
    "pgn_to_moves": (move_job.pgn_to_moves, S.PGN_TO_MOVES_SQL),
    "pgn_lines_to_moves": (move_job.pgn_lines_to_moves, S.PGN_LINES_TO_MOVES_SQL),
    "pgn_to_thinking_time_stats": (timing_job.pgn_to_thinking_time_stats, S.PGN_TO_THINKING_TIME_STATS_SQL),
    "player_cohort_flags": (player_job.player_cohort_flags, S.PLAYER_COHORT_FLAGS_SQL),
    "player_games": (player_job.player_games, S.PLAYER_GAMES_SQL),
    "player_appearances": (player_job.player_appearances, S.PLAYER_APPEARANCES_SQL),
    "player_stats": (player_job.player_stats, S.PLAYER_STATS_SQL),
    "pgn_to_win_rates": (player_job.pgn_to_win_rates, S.PGN_TO_WIN_RATES_SQL),
    "win_rates_head": (player_job.win_rates_head, S.WIN_RATES_HEAD_SQL),
    "win_rates_by_color": (player_job.win_rates_by_color, S.WIN_RATES_BY_COLOR_SQL),
    "pgn_to_rating_progress": (player_job.pgn_to_rating_progress, S.PGN_TO_RATING_PROGRESS_SQL),
    "rating_progress_head": (player_job.rating_progress_head, S.RATING_PROGRESS_HEAD_SQL),
    "player_cohort_funnel": (player_job.player_cohort_funnel, S.PLAYER_COHORT_FUNNEL_SQL),
    "pgn_lines_to_win_rates": (player_job.pgn_lines_to_win_rates, S.PGN_LINES_TO_WIN_RATES_SQL),
    "pgn_lines_to_rating_progress": (player_job.pgn_lines_to_rating_progress,
                                     S.PGN_LINES_TO_RATING_PROGRESS_SQL),
    "thinking_time_report": (timing_job.thinking_time_report, S.THINKING_TIME_REPORT_SQL),
    "thinking_time_extremes": (timing_job.thinking_time_extremes, S.THINKING_TIME_EXTREMES_SQL),
    "thinking_time_by_speed_class": (timing_job.thinking_time_by_speed_class,
                                     S.THINKING_TIME_BY_SPEED_CLASS_SQL),
    "thinking_time_by_elo_band": (timing_job.thinking_time_by_elo_band, S.THINKING_TIME_BY_ELO_BAND_SQL),
    "thinking_time_chart_series": (timing_job.thinking_time_chart_series, S.THINKING_TIME_CHART_SERIES_SQL),
    "result_shape": (cluster_job.result_shape, S.RESULT_SHAPE_SQL),
    "dedupe_moves": (cluster_job.dedupe_moves, S.DEDUPE_MOVES_SQL),
    "moves_csv_round_trip": (cluster_job.moves_csv_round_trip, S.MOVES_CSV_ROUND_TRIP_SQL),
    "validate_moves": (cluster_job.validate_moves, S.VALIDATE_MOVES_SQL),
    "moves_clock_audit": (cluster_job.moves_clock_audit, S.MOVES_CLOCK_AUDIT_SQL),
    "scaled_features": (cluster_job.scaled_features, S.SCALED_FEATURES_SQL),
    "upsert_games": (incremental.upsert_games, S.UPSERT_GAMES_SQL),
    "incremental_player_stats": (incremental.incremental_player_stats, S.PLAYER_STATS_SQL),
    "stream_ingest_moves": (streaming.stream_ingest_moves, S.PGN_TO_MOVES_SQL),
    "stream_win_rates": (streaming.stream_win_rates, S.PGN_TO_WIN_RATES_SQL),
    "stream_player_stats": (streaming.stream_player_stats, S.PLAYER_STATS_SQL),
    "stream_thinking_time_stats": (streaming.stream_thinking_time_stats, S.PGN_TO_THINKING_TIME_STATS_SQL),
    "stream_dedupe_games": (streaming.stream_dedupe_games, S.STREAM_DEDUPE_GAMES_SQL),
    "stream_quarantine_records": (streaming.stream_quarantine_records, S.STREAM_QUARANTINE_RECORDS_SQL),
    "hourly_games_with_lateness": (streaming.hourly_games_with_lateness, S.HOURLY_GAMES_WITH_LATENESS_SQL),
    "monthly_batch_run": (monthly.monthly_batch_run, S.MONTHLY_BATCH_RUN_SQL),
    "gain_by_thinking_time": (timing_job.gain_by_thinking_time, S.GAIN_BY_THINKING_TIME_SQL),
    "gain_by_time_pressure": (timing_job.gain_by_time_pressure, S.GAIN_BY_TIME_PRESSURE_SQL),
    "exact_thinking_time_percentiles": (timing_job.exact_thinking_time_percentiles, S.EXACT_THINKING_TIME_PERCENTILES_SQL),
    "opening_win_rates": (player_job.opening_win_rates, S.OPENING_WIN_RATES_SQL),
    "busiest_players_head": (player_job.busiest_players_head, S.BUSIEST_PLAYERS_SQL),
    "termination_by_speed_class": (player_job.termination_by_speed_class, S.TERMINATION_BY_SPEED_CLASS_SQL),
    "upset_rate_by_gap": (player_job.upset_rate_by_gap, S.UPSET_RATE_BY_GAP_SQL),
    "player_accuracy": (player_job.player_accuracy, S.PLAYER_ACCURACY_SQL),
    "rating_pools": (player_job.rating_pools, S.RATING_POOLS_SQL),
    "win_rate_after_result": (player_job.win_rate_after_result, S.WIN_RATE_AFTER_RESULT_SQL),
    "playing_sessions": (player_job.playing_sessions, S.PLAYING_SESSIONS_SQL),
    "parallel_games": (player_job.parallel_games, S.PARALLEL_GAMES_SQL),
    "opening_tree": (player_job.opening_tree, S.OPENING_TREE_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(name, spark, duck, sf001):
    job, sql = CASES[name]
    actual = job(spark, sf001).toPandas()
    expected = duck.execute(sql).fetchdf()
    assert_same_rows(actual, expected)


@pytest.fixture(scope="module")
def odd_duck():
    con = duckdb_over(odd_dir())
    yield con
    con.close()


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql_on_odd_rows(name, spark, odd_duck):
    job, sql = CASES[name]
    actual = job(spark, odd_dir()).toPandas()
    expected = odd_duck.execute(sql).fetchdf()
    assert_same_rows(actual, expected)
