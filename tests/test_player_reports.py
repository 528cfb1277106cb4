"""Player, opening and clustering reports on hand-worked games. All games and players are made up."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import functions as F

from pawnstorm.operators import clustering as C
from pawnstorm.operators import history as H
from pawnstorm.operators import moves as M
from pawnstorm.operators import openings as O
from pawnstorm.operators import players as PL
from pawnstorm.operators import timing as TT
from pawnstorm.operators.cluster_counts import compare_cluster_counts
from pawnstorm.operators.strengths import fitted_strengths
from pawnstorm.operators.win_chances import with_win_chances
from pawnstorm.plans import cluster_job, player_job
from pawnstorm.scratch import Scratch
from pawnstorm.sinks import exists


def rows(df) -> set[tuple]:
    found = [tuple(r) for r in df.collect()]
    assert len(found) == len(set(found))
    return set(found)


def test_pools_follow_chains_and_leave_strangers_alone(spark):
    # b - c - d - e is a chain; '' is nobody; A and a are two players; z only meets itself.
    pairs = [("c", "b"), ("c", "d"), ("e", "d"), ("c", "b"), ("", "q"), ("r", ""), ("A", "x"), ("a", "y"), ("z", "z"), ("", "")]
    with Scratch(spark) as scratch:
        found = rows(PL.rating_pools(spark.createDataFrame(pairs, "White string, Black string"), scratch.save))
        assert exists(spark, scratch.folder)
    assert not exists(spark, scratch.folder)
    assert found == {("b", "b", 4), ("c", "b", 4), ("d", "b", 4), ("e", "b", 4), ("q", "q", 1), ("r", "r", 1),
                     ("A", "A", 2), ("x", "A", 2), ("a", "a", 2), ("y", "a", 2), ("z", "z", 1)}


STARTED = "ID string, start timestamp, White string, Black string, Result string, WhiteElo int, BlackElo int, WhiteRatingDiff int, BlackRatingDiff int"


@pytest.fixture(scope="module")
def plays(spark):
    """ann wins at 10:00, loses at 10:59, draws at 11:59 (exactly an hour later), and plays herself at 13:00."""
    games = [("g3", "2024-09-01 11:59:00", "cy", "ann", "1/2-1/2"), ("g1", "2024-09-01 10:00:00", "ann", "bob", "1-0"),
             ("g2", "2024-09-01 10:59:00", "ann", "bob", "0-1"), ("g4", "2024-09-01 13:00:00", "ann", "ann", "1-0"),
             ("g5", "2024-09-03 09:00:00", "", "bob", "*"), ("g6", None, "ann", "bob", "1-0")]
    made = spark.createDataFrame([(*g, 1500, 1500, 5, -5) for g in games], STARTED.replace("start timestamp", "start string"))
    return H.timed_appearances(made.withColumn("start", made.start.cast("timestamp")))


def test_previous_outcome_is_carried_over_hours_and_days(plays):
    found = rows(H.with_previous_outcome(plays).select("ID", "color", "player", "outcome", "previous"))
    assert found == {
        ("g1", "White", "ann", "win", "first"), ("g1", "Black", "bob", "loss", "first"),
        ("g2", "White", "ann", "loss", "win"), ("g2", "Black", "bob", "win", "loss"),
        ("g3", "White", "cy", "draw", "first"), ("g3", "Black", "ann", "draw", "loss"),
        ("g4", "White", "ann", "win", "draw"), ("g4", "Black", "ann", "loss", "win"),
        ("g5", "Black", "bob", "other", "win"),
    }


def test_an_hour_continues_a_sitting_and_more_ends_it(plays):
    found = {(i, c): place for i, c, place in rows(H.with_place_in_sitting(plays).select("ID", "color", "place"))}
    assert found == {("g1", "White"): 1, ("g2", "White"): 2, ("g3", "Black"): 3, ("g4", "White"): 1, ("g4", "Black"): 2,
                     ("g1", "Black"): 1, ("g2", "Black"): 2, ("g5", "Black"): 1, ("g3", "White"): 1}


def test_equal_numbers_of_games_share_a_place(spark):
    found = PL.busiest_players(spark.createDataFrame([(p,) for p in "aaaabbbccde"] + [("",)] * 3, "player string"))
    assert {r.player: (r.games, r.place) for r in found.collect()} == {"a": (4, 1), "b": (3, 2), "": (3, 2), "c": (2, 4), "d": (1, 5), "e": (1, 5)}
    assert abs(sum(r.share for r in found.collect()) - 1) < 1e-12


def test_accuracy_counts_only_moves_right_after_an_annotated_one(spark):
    ply = lambda n, dots, move, score: f"{n}{dots} {move} {{ [%eval {score}] [%clk 0:10:00] }}"
    first = " ".join([ply(1, ".", "e4", 0.5), ply(1, "...", "e5", 0.75), ply(2, ".", "Nf3", 0.25), "2... Nc6 { [%clk 0:09:00] }",
                      ply(3, ".", "Bb5", -1), ply(3, "...", "a6", -1.5)])
    second = " ".join([ply(1, ".", "d4", 0), ply(1, "...", "d5", 1), ply(2, ".", "c4", 1)])
    games = spark.createDataFrame([("ann", "bob", first), ("cy", "cy", second), ("ann", "bob", "1. e4 e5 1-0")], "White string, Black string, Movetext string")
    # bob: 0.25 for e5, nothing for a6; ann: 0.5 for Nf3, Bb5 is not scored; cy: 1 for d5, 0 for c4.
    assert rows(M.player_accuracy(games)) == {("bob", 1, 2, 0.125), ("ann", 1, 1, 0.5), ("cy", 1, 2, 0.5)}


def test_upsets_are_wins_of_the_lower_rated(spark):
    games = [(1500, 1549, "1-0", "Rated"), (1549, 1500, "0-1", ""), (1500, 1510, "1/2-1/2", ""), (1500, 1550, "0-1", ""), (1500, 1500, "1-0", ""),
             (None, 1500, "1-0", ""), (1500, 1600, "1-0", "Casual game"), (1500, 1649, "1-0", "casual")]
    found = PL.upset_rates(spark.createDataFrame(games, "WhiteElo int, BlackElo int, Result string, Event string"))
    assert rows(found) == {(0, 3, 2, 2 / 3), (50, 1, 0, 0.0), (100, 1, 1, 1.0)}


def test_tree_has_every_shared_sequence_however_long(spark):
    line = " ".join(f"{i}. a{i} b{i}" for i in range(1, 21))
    games = [(line + " 1-0", "1-0"), (line + " 21. c 0-1", "0-1"), ("1. a1 { 1. x } b1?! 2. A2 *", "*"), ("1... b1!", "1-0"), ("1. c {open", "1-0")]
    with Scratch(spark) as scratch:
        found = {r.moves: (r.ply, r.total_games, r.whiteWinRate) for r in O.opening_tree(spark.createDataFrame(games, "Movetext string, Result string"), scratch.save, depth=3).collect()}
    played = [f"{c}{i}" for i in range(1, 21) for c in "ab"]
    assert set(found) == {" ".join(played[:n]) for n in range(1, 41)}
    assert found["a1"] == (1, 3, 1 / 3) and found["a1 b1"] == (2, 3, 1 / 3) and found["a1 b1 a2"] == (3, 2, 0.5)


def test_exact_percentiles_of_few_and_repeated_values(spark):
    df = spark.createDataFrame([("a", v) for v in [5, 1, 9, 1, 1, 7, 3, 2, 8, None]] + [("b", 4), ("c", None)], "k string, v int")
    found = TT.exact_percentiles(df, ["k"], "v", {"low": 0.1, "mid": 0.5, "high": 0.9})
    # Nine values 1 1 1 2 3 5 7 8 9: places 1, 5 and 9.
    assert rows(found) == {("a", 9, 1, 3, 9), ("b", 1, 4, 4, 4)}


def test_new_moves_are_labelled_with_the_saved_ranges(spark, sf001, tmp_path):
    path = f"{sf001}/moves.parquet"
    cluster_job.stored_clustering(spark, path, str(tmp_path))
    saved = cluster_job.stored_clustering(spark, path, str(tmp_path))
    lo, hi = saved.ranges["WhiteElo"]
    new = spark.createDataFrame([("g", 1, "White", int(2 * hi - lo), 0.5, 30), ("h", 2, "Black", int(lo), 0.5, None)],
                                "ID string, MoveNumber int, MoveColor string, WhiteElo int, Centipawns float, ThinkingTime int")
    high, missing = cluster_job.label_moves(saved, new).orderBy("ID").collect()
    point = np.array([high.scaled_WhiteElo, high.scaled_Centipawns, high.scaled_ThinkingTime])
    assert high.scaled_WhiteElo == 2.0
    assert high.prediction == ((np.array(C.centers_of(saved.model)) - point) ** 2).sum(axis=1).argmin()
    assert missing.prediction is None and missing.scaled_ThinkingTime is None


def test_cluster_counts_are_as_good_as_single_fits(spark, sf001):
    scaled = C.scale_features(spark.read.parquet(f"{sf001}/moves.parquet")).select(*["scaled_" + c for c in C.FEATURES])
    found = compare_cluster_counts(scaled, [2, 6, 16]).toPandas()
    points = VectorAssembler(inputCols=scaled.columns, outputCol="features").transform(scaled)
    for k, fit in found.groupby("k"):
        assert list(fit["cluster"]) == list(range(k)) and fit["points"].sum() == scaled.count()
        assert fit["cost"].sum() <= 1.1 * KMeans(k=k, seed=1, maxIter=20).fit(points).summary.trainingCost


def test_cluster_counts_of_few_points(spark):
    points = spark.createDataFrame([(0.0, 0.0), (0.0, 0.0), (1.0, 1.0), (None, 1.0)], "x double, y double")
    found = compare_cluster_counts(points, [2, 4]).toPandas()
    assert list(found.groupby("k")["points"].sum()) == [3, 3] and found["cost"].sum() == 0
    assert compare_cluster_counts(points.limit(0), [2]).count() == 0


def strength_gaps(games: list[tuple], found: dict) -> list[float]:
    """By how much each player's score and its expected score differ."""
    expected = lambda a, b: 1 / (1 + 10 ** ((b - a) / 400))
    out = []
    for player, (_, score, rating, strength) in found.items():
        met = [b if player == a else a for a, b in games if player in (a, b)]
        out.append(score + 1 - sum(expected(strength, found[o][3]) for o in met) - 2 * expected(strength, rating))
    return out


def test_strengths_answer_all_results(spark):
    # A chain of 16 players in which each beats the next one four times out of five, and a pair that only wins and loses.
    games = [(f"p{i:02}", f"p{i + 1:02}", "1-0" if j else "1/2-1/2", 1500, 1500) for i in range(15) for j in range(5)]
    games += [("x", "y", "1-0", 1800, 1200)] * 30 + [("x", "", "1-0", 1, 1), ("x", "x", "1-0", 1, 1), ("x", "y", "*", 1, 1)]
    table = spark.createDataFrame(games, "White string, Black string, Result string, WhiteElo int, BlackElo int")
    with Scratch(spark) as scratch:
        found = {r.player: tuple(r)[1:] for r in fitted_strengths(table, scratch.save).collect()}
    assert found["x"][:3] == (30, 30.0, 1800.0) and found["p01"][:3] == (10, 5.0, 1500.0)
    assert max(map(abs, strength_gaps([g[:2] for g in games[:-3]], found))) < 1e-3
    strengths = [found[f"p{i:02}"][3] for i in range(16)]
    assert strengths == sorted(strengths, reverse=True) and abs(strengths[7] + strengths[8] - 3000) < 1


def test_strengths_of_the_feed_answer_its_results(spark, sf001):
    found = {r.player: tuple(r)[1:] for r in player_job.fitted_strengths(spark, sf001).collect()}
    assert sum(v[1] for v in found.values()) * 2 == sum(v[0] for v in found.values())


def test_games_that_only_touch_are_not_parallel(spark):
    games = [("a", "2024-09-01 10:50:00", "ann", "bob", 1200), ("b", "2024-09-01 11:10:00", "ann", "cy", 60), ("c", "2024-09-01 11:09:59", "dee", "ann", 2),
             ("d", "2024-09-01 09:00:00", "ann", "ann", 20_000), ("e", "2024-09-01 11:00:00", "bob", "", 0)]
    made = spark.createDataFrame(games, "ID string, start string, White string, Black string, seconds long")
    found = H.parallel_games(made.withColumn("start", made.start.cast("timestamp"))).select("ID", "color", "parallel_games")
    assert rows(found) == {("a", "White", 2), ("a", "Black", 0), ("b", "White", 2), ("b", "Black", 0), ("c", "White", 0), ("c", "Black", 3),
                           ("d", "White", 3), ("d", "Black", 3)}


def test_win_chances_are_as_good_as_means_of_other_games(spark, sf001):
    scored = with_win_chances(spark.read.parquet(f"{sf001}/moves.parquet")).toPandas()
    points = scored["Result"].map({"1-0": 1.0, "0-1": 0.0, "1/2-1/2": 0.5})
    game, pawn = scored["ID"].fillna("?"), np.floor(scored["Centipawns"])
    # The simple forecast: the mean score of other games' moves with the same whole pawns.
    total = lambda by: (points.groupby(by).transform("sum"), points.groupby(by).transform("size"))
    (s, n), (own_s, own_n), (all_s, all_n) = total(pawn), total([game, pawn]), total(game)
    rest = (points.sum() - all_s) / (len(points) - all_n)
    simple = ((s - own_s) / (n - own_n).replace(0, np.nan)).fillna(rest)
    assert scored["white_score"].between(0, 1).all()
    assert ((scored["white_score"] - points) ** 2).mean() <= 1.02 * ((simple - points) ** 2).mean()


def test_a_game_does_not_learn_from_its_own_result(spark, sf001):
    moves = spark.read.parquet(f"{sf001}/moves.parquet")
    game = moves.where("ID is not null and Result = '1-0'").first()["ID"]
    changed = moves.withColumn("Result", F.when(F.col("ID") == game, "0-1").otherwise(F.col("Result")))
    own = lambda table: sorted(r.white_score for r in with_win_chances(table).where(F.col("ID") == game).collect())
    assert np.allclose(own(moves), own(changed), rtol=0, atol=1e-12)
    assert {r.white_score for r in with_win_chances(moves.where(F.col("ID") == game)).collect()} == {0.5}
