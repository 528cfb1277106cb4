"""Physical plans: scans read only the columns a job uses and are not shuffled."""

from __future__ import annotations

import re

import pytest

from pawnstorm.operators import games as G
from pawnstorm.operators import timing as TT
from pawnstorm.plans import cluster_job
from pawnstorm.plans.workspace import table_path
from pawnstorm.sources.pgn import read_pgn_games
from pawnstorm.sources.tables import read_moves


@pytest.fixture(autouse=True)
def no_cached_tables(spark):
    """Plans are checked against the files, not tables other tests cached."""
    spark.catalog.clearCache()


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _read_schemas(plan: str) -> list[set[str]]:
    return [set(re.findall(r"(\w+):", m)) for m in re.findall(r"ReadSchema: struct<([^>]*)>", plan)]


def test_thinking_time_stats_reads_four_columns(spark, sf001):
    plan = _plan(TT.thinking_time_stats(read_moves(spark, table_path(sf001, "moves"))))
    assert _read_schemas(plan) == [{"MoveNumber", "MoveColor", "StartingTime", "ThinkingTime"}]


def test_parsing_reads_only_the_record_text(spark, sf001):
    plan = _plan(G.extract_games(read_pgn_games(spark, table_path(sf001, "pgn_games"))))
    assert _read_schemas(plan) == [{"game_seq", "pgn"}]
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_scans_are_never_shuffled_by_size(spark, sf001):
    assert "Exchange" not in _plan(read_pgn_games(spark, table_path(sf001, "pgn_games")))
    assert "Exchange" not in _plan(read_moves(spark, table_path(sf001, "moves")))


def test_repeats_are_counted_after_the_shuffle(spark, sf001):
    """Rows travel together with their game, once, and are not grouped before."""
    plan = cluster_job.dedupe_moves(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1
    assert plan.rindex("HashAggregate") < plan.index("Exchange")
