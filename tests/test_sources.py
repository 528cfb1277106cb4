"""Sources: PGN text read in parallel and dumps stored as lines give whole records."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from pawnstorm.operators import games as G
from pawnstorm.plans.workspace import table_path
from pawnstorm.sources.pgn import frame_pgn_lines, read_pgn_lines, read_pgn_text
from pawnstorm.sources.tables import read_csv, write_csv
from pawnstorm import schemas


@pytest.fixture(scope="module")
def pgn_file(sf001, tmp_path_factory):
    """The feed's records written back to back as one PGN text file."""
    table = pq.read_table(table_path(sf001, "pgn_games"), columns=["game_seq", "pgn"]).to_pandas()
    table = table.sort_values("game_seq")
    path = tmp_path_factory.mktemp("pgn") / "dump.pgn"
    with open(path, "w", encoding="utf-8", newline="") as out:
        for text in table["pgn"]:
            out.write(text if text.endswith("\n") else text + "\n")
            out.write("\n")
    return str(path), len(table)


@pytest.mark.parametrize("split_bytes", [1 << 30, 200_000, 37_000])
def test_read_pgn_text_never_cuts_a_game(spark, pgn_file, split_bytes):
    path, n = pgn_file
    spark.conf.set("spark.sql.files.maxPartitionBytes", str(split_bytes))
    spark.conf.set("spark.sql.files.openCostInBytes", "0")
    try:
        records = read_pgn_text(spark, path)
        if split_bytes < 1 << 30:
            assert records.rdd.getNumPartitions() > 1
        assert records.count() == n
        starts = records.filter(F.col("pgn").startswith('[Event "')).count()
        assert starts == n
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
        spark.conf.unset("spark.sql.files.openCostInBytes")


def test_read_pgn_text_matches_the_feed(spark, sf001, pgn_file):
    path, _ = pgn_file
    from_text = G.extract_games(read_pgn_text(spark, path).withColumn("game_seq", F.lit(0).cast("bigint")))
    feed = G.extract_games(spark.read.parquet(table_path(sf001, "pgn_games")))
    cols = [c for c in G.GAME_COLUMNS]
    # The text file adds a blank line after each record, which no parsed field sees.
    assert from_text.select(*cols).exceptAll(feed.select(*cols)).count() == 0
    assert feed.select(*cols).exceptAll(from_text.select(*cols)).count() == 0


def test_frame_pgn_lines_does_not_depend_on_bucket_size(spark, sf001):
    lines = read_pgn_lines(spark, table_path(sf001, "pgn_lines"))
    big = frame_pgn_lines(lines)
    small = frame_pgn_lines(lines.repartition(5), bucket_lines=7)
    assert big.exceptAll(small).count() == 0 and small.exceptAll(big).count() == 0
    n_starts = lines.filter(F.col("value").startswith('[Event "')).count()
    assert big.count() == n_starts


def test_csv_round_trip_keeps_types_and_empty_strings(spark, tmp_path):
    rows = [("a", False, "w", "b", "1-0", 1500, 1490, "", 1200, 0, 5, 600, 1, "e4", "White", 0.25, 0.25),
            (None, False, "w", "b", "*", 1500, 1490, None, 900, 3, -2, 0, 2, "Nf3?!", "Black", -1.5, None)]
    df = spark.createDataFrame(rows, schemas.MOVES)
    out = str(tmp_path / "moves")
    write_csv(df, out)
    write_csv(df, out)
    back = read_csv(spark, out, schemas.MOVES)
    assert back.schema == schemas.MOVES
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, df.collect()), key=str)


def test_csv_round_trip_keeps_line_ends_and_odd_strings(spark, tmp_path):
    texts = ["a\nb", "c\r\nd\r", "\n", "\u001bn", "\u001b\ne", "\\n", 'say "x"\n, twice', " edge \n ", "", None]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, text string")
    write_csv(df, str(tmp_path / "texts"))
    assert {r.i: r.text for r in read_csv(spark, str(tmp_path / "texts"), df.schema).collect()} == dict(enumerate(texts))


def test_a_game_with_an_unclosed_event_is_kept(spark, tmp_path):
    games = ['[Event "A"]\n[White "ann"]\n\n1. e4 1-0\n\n', '[Event "B]\n[White "bob"]\n\n1. d4 1-0\n\n', '[Event "C"]\n[White "cy"]\n\n1. c4 1-0\n']
    (tmp_path / "bare.pgn").write_text("".join(games))
    (tmp_path / "headed.pgn").write_text("% exported in September\n\n" + "".join(games[1:]))
    found = G.extract_games(read_pgn_text(spark, str(tmp_path)), keep=("source_file",))
    assert sorted((r.source_file, r.White) for r in found.collect()) == [
        ("bare.pgn", "ann"), ("bare.pgn", "bob"), ("bare.pgn", "cy"), ("headed.pgn", "bob"), ("headed.pgn", "cy")]
