"""Streaming jobs: stopped and restarted between batches, they end where the batch jobs do.

The feed is split into three files by arrival order. Each job first runs over
two of them (one file per micro-batch), stops, and is started again with the
same checkpoint after the third file lands. Its final table must equal the
batch job over the whole feed: nothing lost, nothing counted twice.
"""

from __future__ import annotations

import shutil

import pyarrow.parquet as pq
import pytest

from pawnstorm.operators import games as G
from pawnstorm.operators import players as PL
from pawnstorm.plans import move_job, player_job, timing_job
from pawnstorm.plans.workspace import table_path
from pawnstorm.sources.pgn import read_pgn_games
from pawnstorm.streaming import jobs as S
from tests.conftest import assert_same_rows


def _split_feed(sf001, folder, order):
    table = pq.read_table(table_path(sf001, "pgn_games")).to_pandas()
    table = table.sort_values(order, na_position="first").reset_index(drop=True)
    n = len(table)
    paths = []
    for i, (lo, hi) in enumerate([(0, n // 3), (n // 3, 2 * n // 3), (2 * n // 3, n)]):
        path = folder / f"feed-{i}.parquet"
        table.iloc[lo:hi].to_parquet(path, index=False)
        paths.append(path)
    return paths


@pytest.fixture(scope="module")
def feed_parts(sf001, tmp_path_factory):
    """The feed in three files, in arrival order (no arrival time first)."""
    return _split_feed(sf001, tmp_path_factory.mktemp("feed_parts"), ["arrived_at", "game_seq"])


@pytest.fixture(scope="module")
def feed_parts_by_seq(sf001, tmp_path_factory):
    """The feed in three files, in game_seq order."""
    return _split_feed(sf001, tmp_path_factory.mktemp("feed_parts_by_seq"), ["game_seq"])


def _run_twice(spark, feed_parts, tmp_path, start):
    """Run a job over two files, stop, add the third and run it again."""
    feed = tmp_path / "feed"
    feed.mkdir()
    for p in feed_parts[:2]:
        shutil.copy(p, feed / p.name)
    ckpt = str(tmp_path / "checkpoint")
    for _ in range(2):
        stream = S.read_feed_stream(spark, str(feed), "*.parquet", max_files_per_trigger=1)
        start(stream, ckpt).awaitTermination()
        shutil.copy(feed_parts[2], feed / feed_parts[2].name)


def test_stream_ingest_moves(spark, sf001, feed_parts, tmp_path):
    out = str(tmp_path / "moves")
    _run_twice(spark, feed_parts, tmp_path, lambda s, c: S.start_ingest_moves(s, out, c))
    got = spark.read.parquet(out).toPandas()
    want = move_job.moves_from_records(read_pgn_games(spark, table_path(sf001, "pgn_games"))).toPandas()
    assert_same_rows(got, want)


def test_stream_win_rates(spark, sf001, feed_parts, tmp_path):
    out = str(tmp_path / "win_rates")
    _run_twice(spark, feed_parts, tmp_path, lambda s, c: S.start_win_rates(s, out, c))
    got = spark.read.parquet(out).toPandas()
    plays = PL.appearances(PL.build_player_games(G.extract_games(
        read_pgn_games(spark, table_path(sf001, "pgn_games")))))
    assert_same_rows(got, PL.win_rates(plays).toPandas())


def test_stream_player_stats(spark, sf001, feed_parts, tmp_path):
    table = str(tmp_path / "players")
    _run_twice(spark, feed_parts, tmp_path, lambda s, c: S.start_player_stats(s, table, c))
    got = S.player_stats_table(spark, table).toPandas()
    plays = PL.appearances(PL.build_player_games(G.extract_games(
        read_pgn_games(spark, table_path(sf001, "pgn_games")))))
    assert_same_rows(got, PL.player_stats(plays).toPandas())


def test_stream_thinking_time_stats(spark, sf001, feed_parts, tmp_path):
    out = str(tmp_path / "stats")
    _run_twice(spark, feed_parts, tmp_path, lambda s, c: S.start_thinking_time_stats(s, out, c))
    got = spark.read.parquet(out).toPandas()
    want = timing_job.TT.thinking_time_stats(move_job.moves_from_records(
        read_pgn_games(spark, table_path(sf001, "pgn_games")))).toPandas()
    assert_same_rows(got, want)


def test_stream_dedupe_games(spark, sf001, feed_parts_by_seq, tmp_path):
    out = str(tmp_path / "deduped")
    _run_twice(spark, feed_parts_by_seq, tmp_path, lambda s, c: S.start_dedupe_games(s, out, c))
    got = spark.read.schema(S.DEDUPED).parquet(out).toPandas()
    records = read_pgn_games(spark, table_path(sf001, "pgn_games")).toPandas()
    records["ID"] = records["pgn"].str.extract(r'(?m)^\[Site "([^"\r\n]*)"\]', expand=False).fillna("")
    records["ID"] = records["ID"].str.split("/").str[-1]
    with_id = records[records["ID"] != ""].sort_values("game_seq").drop_duplicates("ID")
    want = with_id._append(records[records["ID"] == ""])[["game_seq", "ID", "arrived_at", "pgn"]]
    assert_same_rows(got, want)


def test_stream_quarantine_records(spark, sf001, feed_parts, tmp_path):
    q_out, g_out = str(tmp_path / "quarantine"), str(tmp_path / "games")
    _run_twice(spark, feed_parts, tmp_path,
               lambda s, c: S.start_quarantine_records(s, q_out, g_out, c))
    got = S._read_epochs(spark, q_out, S.QUARANTINE).toPandas()
    records = read_pgn_games(spark, table_path(sf001, "pgn_games"))
    quarantine, clean = G.split_quarantine(records)
    assert_same_rows(got, quarantine.select(*S.QUARANTINE.fieldNames()).toPandas())
    passed = spark.read.parquet(g_out).count()
    assert passed == G.extract_games(clean).count()


@pytest.mark.parametrize("newest_first", [False, True])
def test_hourly_games_with_lateness(spark, sf001, feed_parts, tmp_path, newest_first):
    out = str(tmp_path / "hourly")
    _run_twice(spark, feed_parts[::-1] if newest_first else feed_parts, tmp_path, lambda s, c: S.start_hourly_games(s, out, c))
    got = S.hourly_result(spark, out).toPandas()
    records = read_pgn_games(spark, table_path(sf001, "pgn_games")).toPandas()
    date = records["pgn"].str.extract(r'(?m)^\[UTCDate "([^"\r\n]*)"\]', expand=False)
    time = records["pgn"].str.extract(r'(?m)^\[UTCTime "([^"\r\n]*)"\]', expand=False)
    import pandas as pd
    t = pd.to_datetime(date + " " + time, format="%Y.%m.%d %H:%M:%S", errors="coerce")
    arrived = records["arrived_at"]
    if getattr(arrived.dt, "tz", None) is not None:
        arrived = arrived.dt.tz_convert("UTC").dt.tz_localize(None)
    frame = pd.DataFrame({"start": t.dt.floor("h"), "arrived": arrived}).dropna()
    frame["end"] = frame["start"] + pd.Timedelta(hours=1)
    frame["late"] = frame["arrived"] > frame["end"] + pd.Timedelta(hours=6)
    want = frame.groupby(["start", "end"]).agg(games=("late", lambda x: int((~x).sum())),
                                               late=("late", lambda x: int(x.sum()))).reset_index()
    want.columns = ["window_start", "window_end", "games", "late"]
    assert_same_rows(got, want)


@pytest.mark.parametrize("job, batch", [(S.stream_win_rates, player_job.pgn_to_win_rates),
                                        (S.stream_thinking_time_stats, timing_job.pgn_to_thinking_time_stats)])
def test_feed_stored_as_part_files(spark, sf001, feed_parts, tmp_path, job, batch):
    parts = tmp_path / "pgn_games.parquet"
    parts.mkdir()
    for i, path in enumerate(feed_parts):
        shutil.copy(path, parts / f"part-{i}.parquet")
    assert_same_rows(job(spark, str(tmp_path)).toPandas(), batch(spark, sf001).toPandas())


@pytest.mark.parametrize("job, batch", [(S.stream_win_rates, player_job.pgn_to_win_rates),
                                        (S.stream_thinking_time_stats, timing_job.pgn_to_thinking_time_stats)])
def test_feed_without_files_yet(spark, sf001, feed_parts, tmp_path, job, batch):
    parts = tmp_path / "pgn_games.parquet"
    parts.mkdir()
    before = job(spark, str(tmp_path))
    assert before.count() == 0 and before.columns == batch(spark, sf001).columns
    for path in feed_parts:
        shutil.copy(path, parts / path.name)
    assert_same_rows(job(spark, str(tmp_path)).toPandas(), batch(spark, sf001).toPandas())
