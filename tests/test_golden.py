"""Hand-worked games: parsed games, moves, player tables and cohort boundaries.

The games, players and sites below are made up for the test.
"""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from pawnstorm import schemas
from pawnstorm.functions.cohorts import MoveCohort, PlayerCohort
from pawnstorm.operators import games as G
from pawnstorm.operators import moves as M
from pawnstorm.operators import players as PL
from pawnstorm.operators import timing as TT

GAME_A = """[Event "1. Liga"]
[Site "https://example.org/gA"]
[White "ann"]
[Black "bob"]
[Result "1-0"]
[WhiteElo "1500"]
[BlackElo "1520"]
[WhiteRatingDiff "+6"]
[BlackRatingDiff "-6"]
[TimeControl "600+5"]

1. e4 { [%eval 0.2] [%clk 0:10:00] } 1... e5 { [%eval 0.25] [%clk 0:10:00] } 2. Nf3 { [%eval 0.1] [%clk 0:09:58] } 2... Nc6?! { [%eval -0.5] [%clk 0:09:45] } 1-0
"""

GAME_B = """[Event "Rated game"]
[Site "https://example.org/gB"]
[White "bob"]
[Black "cy"]
[Result "0-1"]
[WhiteElo "1490"]
[BlackElo "1690"]
[WhiteRatingDiff "-3"]
[BlackRatingDiff "+3"]
[TimeControl "900+10"]

1. d4 { [%eval 0.0] [%clk 0:15:00] } 1... d5 { [%eval 0.3] [%clk 0:15:00] } 2. c4 { [%eval #3] [%clk 0:14:50] } 2... e6 { [%eval 1] [%clk 0:15:25] } 3. Nc3 { [%eval 2.5] [%clk 0:14:30] } 0-1
"""

GAME_C = """[Event "Rated game"]
[Site "https://example.org/gC"]
[White "cy"]
[Black "ann"]
[Result "1/2-1/2"]
[WhiteElo "1699"]
[BlackElo "1400"]
[TimeControl "-"]

1. e4 e5 1/2-1/2
"""

GAME_D = """[Event "Rated game"]
[Site "https://example.org/gD"]
[White "dee"]
[Black "ann"]
[Result "1-0"]
[WhiteElo "1510"]
[BlackElo "1505"]
[WhiteRatingDiff "+5"]
[BlackRatingDiff "-5"]
[TimeControl "600+5"]

1. c4 { [%clk 0:10:00] } 1-0
"""

GAME_E = """[Event "Rated game"]
[Site "https://example.org/gE"]
[White "dee"]
[Black "bob"]
[Result "0-1"]
[WhiteElo "1500"]
[BlackElo "1500"]
[WhiteRatingDiff "-5"]
[BlackRatingDiff "+5"]
[TimeControl "600+0"]

 0-1
"""

GOLDEN = [GAME_A, GAME_B, GAME_C, GAME_D, GAME_E]

EXPECTED_MOVES = [
    ("gA", 1, "White", "e4", 600, 5, 0.2, 0.2),
    ("gA", 1, "Black", "e5", 600, 5, 0.25, 0.25),
    ("gA", 2, "White", "Nf3", 598, 7, 0.1, -0.1),
    ("gA", 2, "Black", "Nc6?!", 585, 20, -0.5, -0.75),
    ("gB", 1, "White", "d4", 900, 10, 0.0, 0.0),
    ("gB", 1, "Black", "d5", 900, 10, 0.3, 0.3),
    ("gB", 2, "Black", "e6", 925, -15, 1.0, 0.7),
    ("gB", 3, "White", "Nc3", 870, 40, 2.5, 2.5),
]


def records(spark, texts, crlf=False):
    rows = [(i + 1, t.replace("\n", "\r\n") if crlf else t) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "game_seq bigint, pgn string")


def f32(x: float) -> float:
    import struct
    return struct.unpack("f", struct.pack("f", x))[0]


@pytest.mark.parametrize("crlf", [False, True])
def test_golden_moves(spark, crlf):
    games = G.extract_games(records(spark, GOLDEN, crlf))
    moves = M.build_moves(games)
    assert moves.columns == schemas.MOVES_COLUMNS
    rows = moves.collect()
    got = sorted((r.ID, r.MoveNumber, r.MoveColor, r.Move, r.TimePressure, r.ThinkingTime,
                  r.Centipawns, r.CentipawnsGain) for r in rows)
    want = sorted((i, n, c, m, tp, tt, f32(cp), f32(g)) for i, n, c, m, tp, tt, cp, g in EXPECTED_MOVES)
    assert got == want
    assert {r.Type for r in rows} == {"Rapid"}
    assert {r.MarkAsDeleted for r in rows} == {False}


@pytest.mark.parametrize("crlf", [False, True])
def test_golden_games(spark, crlf):
    games = {r.ID: r for r in G.extract_games(records(spark, GOLDEN, crlf)).collect()}
    assert sorted(games) == ["gA", "gB", "gC", "gD"]
    assert games["gA"].WhiteRatingDiff == 6 and games["gA"].BlackRatingDiff == -6
    assert games["gC"].WhiteRatingDiff == 0 and games["gC"].TimeControl == "-"
    assert games["gA"].Movetext.startswith("1. e4") and not games["gA"].Movetext.endswith("\r")


def test_golden_player_tables(spark):
    games = G.extract_games(records(spark, GOLDEN))
    pg = PL.build_player_games(games)
    assert sorted(r.ID for r in pg.collect()) == ["gA", "gB", "gC", "gD"]
    plays = PL.appearances(pg)
    assert plays.count() == 2 * pg.count()
    rates = sorted(tuple(r) for r in PL.win_rates(plays).collect())
    assert rates == [(14, 2, 0, 0.0), (15, 4, 2, 0.5), (16, 2, 1, 0.5)]
    stats = PL.player_stats(plays)
    assert sorted(tuple(r) for r in stats.collect()) == [
        ("ann", 14, 1), ("bob", 14, -9), ("cy", 16, 3), ("dee", 15, 5)]
    progress = {r.average_elo_range: r for r in PL.rating_progress(stats).collect()}
    assert sorted(progress) == [14, 15, 16]
    assert progress[14].average_rating_diff == -4.0
    assert math.isclose(progress[14].stddev_rating_diff, 7.0710678, rel_tol=1e-6)
    assert (progress[14]["95th_percentile_rating_diff"], progress[14]["5th_percentile_rating_diff"]) == (1, -9)
    assert progress[15].stddev_rating_diff is None
    assert (progress[16].average_rating_diff, progress[16]["95th_percentile_rating_diff"]) == (3.0, 3)


def test_golden_thinking_time_stats(spark):
    moves = M.build_moves(G.extract_games(records(spark, GOLDEN)))
    stats = {(r.MoveNumber, r.MoveColor, r.StartingTime): r for r in TT.thinking_time_stats(moves).collect()}
    base = {"gA": 600, "gB": 900}
    expected = {(n, c, base[g]): tt for g, n, c, _, _, tt, _, _ in EXPECTED_MOVES}
    assert sorted(stats) == sorted(expected)
    for key, tt in expected.items():
        row = stats[key]
        assert row.AverageThinkingTime == tt
        assert row["90thPercentileThinkingTime"] == tt == row["10thPercentileThinkingTime"]
        assert row.StdDevThinkingTime is None


# (WhiteElo, BlackElo, TimeControl, kept by the move cohort, kept by the player cohort)
BOUNDARIES = [
    ("1500", "1701", "600+0", False, True),
    ("1499", "1700", "600+0", False, False),
    ("1000", "1000", "600+0", True, True),
    ("999", "1000", "600+0", False, True),
    ("2000", "2001", "600+0", True, True),
    ("2001", "2001", "600+0", False, True),
    ("800", "800", "600+0", False, True),
    ("799", "800", "600+0", False, False),
    ("2299", "2300", "600+0", False, True),
    ("2300", "2300", "600+0", False, False),
    ("1500", "1500", "599+60", False, True),
    ("1500", "1500", "-", False, True),
    ("1500", "1500", "1200+0", True, True),
    ("1500", "1500", "1800+0", True, True),
    ("?", "1500", "600+0", False, False),
    ("1500", "1500", "600", False, True),
]


def _variant(white: str, black: str, tc: str) -> str:
    return (GAME_A.replace('[WhiteElo "1500"]', f'[WhiteElo "{white}"]')
            .replace('[BlackElo "1520"]', f'[BlackElo "{black}"]')
            .replace('[TimeControl "600+5"]', f'[TimeControl "{tc}"]'))


def test_cohort_boundaries(spark):
    texts = [_variant(w, b, tc) for w, b, tc, _, _ in BOUNDARIES]
    games = G.extract_games(records(spark, texts))
    move_flags = {r.game_seq: not r.MarkAsDeleted for r in M.move_cohort_flags(games, MoveCohort()).collect()}
    player_flags = {r.game_seq: not r.MarkAsDeleted
                    for r in PL.player_cohort_flags(games, PlayerCohort()).collect()}
    for i, (w, b, tc, in_moves, in_players) in enumerate(BOUNDARIES, start=1):
        assert move_flags[i] == in_moves, (w, b, tc)
        assert player_flags[i] == in_players, (w, b, tc)
    moves = M.build_moves(games, extra=("game_seq",))
    kept = {r.game_seq for r in moves.select("game_seq").distinct().collect()}
    assert kept == {i for i, row in enumerate(BOUNDARIES, start=1) if row[3]}
    types = {r.StartingTime: r.Type for r in moves.select("StartingTime", "Type").collect()}
    assert types[1200] == "" and types[1800] == "Classical" and types[600] == "Rapid"


def test_tag_after_movetext_and_exact_names(spark):
    # A made-up record: an EventDate tag that must not count as Event, a
    # repeated White tag (the first counts) and a tag written after the moves.
    text = ('[Event "x"]\n[EventDate "2024.09.01"]\n[White "first"]\n[White "second"]\n'
            '[WhiteElo "1500"]\n[TimeControl "600+0"]\n\n1. e4 { [%eval 0.1] [%clk 0:10:00] } 1-0\n'
            '[BlackElo "1490"]\n')
    row = G.extract_games(records(spark, [text])).collect()[0]
    assert row.White == "first" and row.BlackElo == 1490 and row.WhiteElo == 1500
    assert row.ID == "" and row.Black == ""


def test_build_moves_plan_is_narrow(spark):
    moves = M.build_moves(G.extract_games(records(spark, GOLDEN)))
    plan = moves._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan
    assert "Python" not in plan and "ArrowEval" not in plan


def test_array_lag_equals_window_lag(spark):
    games = G.extract_games(records(spark, GOLDEN))
    plies = M.annotated_ply_rows(M.with_time_control(games)).join(
        M.with_time_control(games).select("game_seq", "StartingTime", "Increment"), "game_seq")
    by_window = M.lag_by_window(plies).select(
        "game_seq", "MoveNumber", "MoveColor", "ThinkingTime", "CentipawnsGain")
    cohort = M.with_time_control(games).filter(F.col("StartingTime").isNotNull())
    by_array = M.expand_moves(cohort, ["game_seq", "StartingTime", "Increment"]).select(
        "game_seq", "MoveNumber", "MoveColor", "ThinkingTime", "CentipawnsGain")
    assert sorted(map(tuple, by_window.collect())) == sorted(map(tuple, by_array.collect()))
