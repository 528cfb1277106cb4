"""Keyed upserts and day-by-day merges: reruns and repeated batches change nothing."""

from __future__ import annotations

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from pawnstorm.operators import games as G
from pawnstorm.operators import players as PL
from pawnstorm.plans import incremental as INC
from pawnstorm.plans.workspace import table_path
from pawnstorm.sinks import exists, read_keyed
from pawnstorm.sources.pgn import read_pgn_games
from tests.conftest import assert_same_rows


def test_upsert_games_rerun_is_a_no_op(spark, sf001):
    first = INC.upsert_games(spark, sf001).toPandas()
    again = INC.upsert_games(spark, sf001).toPandas()
    assert_same_rows(again, first)
    assert first["ID"].is_unique


def test_merging_a_batch_twice_or_under_a_new_id_keeps_the_newest(spark, sf001, tmp_path):
    games = G.extract_games(read_pgn_games(spark, table_path(sf001, "pgn_games")), keep=("game_seq", "arrived_at"))
    table = str(tmp_path / "games")
    early = F.col("arrived_at").isNull() | (F.col("arrived_at") < F.lit(INC.SPLIT_AT))
    assert INC.merge_games(spark, table, games.filter(early), "one")
    assert INC.merge_games(spark, table, games.filter(~early), "two")
    once = read_keyed(spark, table, INC.GAMES_TABLE).toPandas()
    assert not INC.merge_games(spark, table, games.filter(~early), "two")
    # The same rows under a new batch id: newest-wins makes the merge idempotent.
    assert INC.merge_games(spark, table, games.filter(~early), "two-again")
    twice = read_keyed(spark, table, INC.GAMES_TABLE).toPandas()
    assert_same_rows(twice, once)
    whole = INC.newest_per_id(games.select(*INC.GAME_TABLE_COLUMNS)).toPandas()
    assert_same_rows(once, whole)


def test_incremental_player_stats_rerun_and_exact_means(spark, sf001):
    first = INC.incremental_player_stats(spark, sf001).toPandas()
    again = INC.incremental_player_stats(spark, sf001).toPandas()
    assert_same_rows(again, first)
    records = spark.read.parquet(f"{sf001}/pgn_games.parquet")
    plays = INC.daily_appearances(records)
    assert_same_rows(first, PL.player_stats(plays).toPandas())


def test_totals_added_once_per_batch(spark, tmp_path):
    plays = spark.createDataFrame(
        [("a", 15, 4, "White", 1), ("a", 16, -2, "Black", 0), ("b", 9, 1, "White", 0)],
        "player string, eloRange int, ratingDiff int, color string, win int")
    table = str(tmp_path / "totals")
    INC.merge_player_totals(spark, table, plays, "day-1")
    INC.merge_player_totals(spark, table, plays, "day-1")
    INC.merge_player_totals(spark, table, plays.filter("player = 'a'"), "day-2")
    stats = {r.player: (r.average_elo_range, r.total_rating_diff)
             for r in PL.stats_from_totals(read_keyed(spark, table, INC.PLAYER_TOTALS)).collect()}
    # a: buckets 15, 16, 15, 16 -> floor(15.5) = 15; changes 4 - 2 + 4 - 2 = 4.
    assert stats == {"a": (15, 4), "b": (9, 1)}


def test_bucket_count_is_fixed_by_the_first_batch_and_staging_goes(spark, tmp_path):
    table = str(tmp_path / "totals")
    plays = spark.range(20).selectExpr("concat('p', id) player", "1 eloRange", "1 ratingDiff", "'White' color", "0 win")
    INC.merge_player_totals(spark, table, plays, "one", n_buckets=8)
    INC.merge_player_totals(spark, table, plays, "two", n_buckets=16)
    rows = read_keyed(spark, table, INC.PLAYER_TOTALS).collect()
    assert len(rows) == 20 and {r.appearances for r in rows} == {2}
    assert not exists(spark, table + "_staging/one") and not exists(spark, table + "_staging/two")


def test_utc_date_in_any_session_time_zone(spark):
    time = spark.sql("select timestamp '2024-09-02 01:00:00+00:00' t")
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        assert str(time.select(INC.utc_date("t")).first()[0]) == "2024-09-02"
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_a_grown_feed_gives_the_same_tables_as_a_fresh_one(spark, sf001, tmp_path):
    feed = pq.read_table(table_path(sf001, "pgn_games"))
    grown = tmp_path / "grown"
    grown.mkdir()
    pq.write_table(feed.slice(0, 200), grown / "pgn_games.parquet")
    jobs = INC.upsert_games, INC.incremental_player_stats
    assert all(job(spark, str(grown)).count() > 0 for job in jobs)
    pq.write_table(feed, grown / "pgn_games.parquet")
    for job in jobs:
        assert_same_rows(job(spark, str(grown)).toPandas(), job(spark, sf001).toPandas())
