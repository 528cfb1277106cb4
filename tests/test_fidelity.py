"""Text survives the jobs unchanged, and a failed write leaves the last table."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from pawnstorm.operators import games as G
from pawnstorm.operators import timing as TT
from pawnstorm.sinks import replace_table
from pawnstorm.sources.pgn import read_pgn_text
from pawnstorm.sources.tables import read_csv, write_csv


def test_csv_keeps_outer_spaces(spark, tmp_path):
    df = spark.createDataFrame([(1, " ann "), (2, ""), (3, None), (4, "\tx")], "n int, name string")
    write_csv(df, str(tmp_path / "names"))
    back = [r.name for r in read_csv(spark, str(tmp_path / "names"), df.schema).orderBy("n").collect()]
    assert back == [" ann ", "", None, "\tx"]


@pytest.mark.parametrize("separator", ["\u0085", "\u2028", "\u2029"])
def test_unicode_separators_end_no_line(spark, separator):
    # A made-up event name that goes on after a Unicode separator.
    pgn = f'[Event "Cup{separator}1. Liga"]\n[White "ann"]\n\n1. e4 1-0\n'
    row = G.extract_games(spark.createDataFrame([(1, pgn)], "game_seq long, pgn string")).first()
    assert row.Movetext == "1. e4 1-0" and row.White == "ann"


def test_text_games_start_only_at_line_starts(spark, tmp_path):
    # Made-up games; one comment quotes a tag.
    first = '[Event "A"]\n[White "ann"]\n\n1. e4 { see [Event "B"] } 1-0\n'
    second = '[Event "C"]\n[White "bob"]\n\n1. d4 0-1\n'
    (tmp_path / "games.pgn").write_text(first + "\n" + second)
    games = G.extract_games(read_pgn_text(spark, str(tmp_path / "games.pgn"))).orderBy("White").collect()
    assert [(g.White, g.Movetext) for g in games] == [("ann", '1. e4 { see [Event "B"] } 1-0'), ("bob", "1. d4 0-1")]


def test_failed_write_leaves_the_table(spark, tmp_path):
    path = str(tmp_path / "table")
    replace_table(spark.range(5), path)
    broken = spark.range(5).select(F.when(F.col("id") == 3, F.raise_error(F.lit("made up"))).otherwise(F.col("id")).cast("long").alias("id"))
    with pytest.raises(Exception, match="made up"):
        replace_table(broken, path)
    assert spark.read.parquet(path).count() == 5
    replace_table(spark.range(2), path)
    assert spark.read.parquet(path).count() == 2


def test_chart_series_has_no_row_for_other_colours(spark):
    stats = spark.createDataFrame([(1, "White", 900, 5.0, 9, 1, 2.0), (2, "Grey", 900, 5.0, 9, 1, 2.0)], TT_SCHEMA)
    assert [r.MoveNumber for r in TT.thinking_time_series(stats).collect()] == [1]


TT_SCHEMA = "MoveNumber int, MoveColor string, StartingTime int, AverageThinkingTime double, `90thPercentileThinkingTime` int, `10thPercentileThinkingTime` int, StdDevThinkingTime double"
