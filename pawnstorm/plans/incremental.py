"""Incremental maintenance: merging new feed records into stored tables."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from pawnstorm import schemas

from pawnstorm.operators import games as G
from pawnstorm.operators import players as PL
from pawnstorm.plans.workspace import input_fingerprint, input_key, output_dir, table_path
from pawnstorm.sinks import read_keyed, upsert
from pawnstorm.sources.pgn import read_pgn_games

PLAYER_TOTALS = StructType([
    StructField("player", StringType()),
    StructField("appearances", LongType()),
    StructField("bucket_sum", LongType()),
    StructField("total_rating_diff", LongType()),
])

GAME_TABLE_COLUMNS = ["ID", "game_seq", "arrived_at", "White", "Black", "Result", "WhiteElo",
                      "BlackElo", "WhiteRatingDiff", "BlackRatingDiff", "TimeControl", "Movetext"]


GAMES_TABLE = StructType(
    [schemas.GAMES["ID"], schemas.GAMES["game_seq"], StructField("arrived_at", TimestampType())]
    + [schemas.GAMES[c] for c in GAME_TABLE_COLUMNS[3:]]
)


def recency() -> F.Column:
    """Ordering key of a record: later arrival is newer, NULL oldest, then game_seq."""
    return F.struct(F.col("arrived_at").isNotNull(), F.col("arrived_at"), F.col("game_seq"))


def newest_per_id(games: DataFrame, columns: Sequence[str] = GAME_TABLE_COLUMNS) -> DataFrame:
    """One row per non-empty ID with ``columns`` of its newest record.

    ``max_by`` aggregates partially on each task, so an ID repeated many
    times never gathers all its records in one place.
    """
    payload = F.struct(*[F.col(c) for c in columns if c != "ID"])
    return (
        games.filter(F.col("ID") != "")
        .groupBy("ID")
        .agg(F.max_by(payload, recency()).alias("_row"))
        .select("ID", *[F.col("_row")[c].alias(c) for c in columns if c != "ID"])
    )


def merge_games(spark: SparkSession, table: str, games: DataFrame, batch_id: str,
                n_buckets: int = 16) -> bool:
    """Upsert ``games`` (extract_games columns plus ``arrived_at``) into a table keyed by ID."""
    rows = games.select(*GAME_TABLE_COLUMNS)
    return upsert(spark, table, newest_per_id(rows), ["ID"], newest_per_id, batch_id, n_buckets)


def merge_player_totals(spark: SparkSession, table: str, plays: DataFrame, batch_id: str,
                        n_buckets: int = 16) -> bool:
    """Add a batch of appearances into a per-handle totals table, once per batch.

    The table keeps appearances, bucket sum and net change per handle, which
    is what an exact floored mean over all batches needs.
    """
    def add(rows: DataFrame) -> DataFrame:
        return rows.groupBy("player").agg(
            F.sum("appearances").alias("appearances"),
            F.sum("bucket_sum").alias("bucket_sum"),
            F.sum("total_rating_diff").alias("total_rating_diff"),
        )

    return upsert(spark, table, PL.player_totals(plays), ["player"], add, batch_id, n_buckets)


def _records(spark: SparkSession, folder: str) -> DataFrame:
    return read_pgn_games(spark, table_path(folder, "pgn_games"))


# ---------------------------------------------------------------- entry points

SPLIT_AT = dt.datetime(2024, 9, 16, tzinfo=dt.timezone.utc)


def upsert_games(spark: SparkSession, folder: str) -> DataFrame:
    """Load the first half of the month's games, then merge the second half.

    Batch one is every record that arrived before the split (or has no
    arrival time); batch two is the rest. The merge is keyed by ID and the
    newest record wins. Both merges are logged under the state of the feed's files, so
    running this again changes nothing, and a feed that has grown is merged again.
    """
    table = output_dir(spark, "upsert_games", input_key(folder), "games")
    records = _records(spark, folder)
    state = input_fingerprint(spark, records)
    parsed = lambda some: G.extract_games(some, keep=("game_seq", "arrived_at"))
    first = F.col("arrived_at").isNull() | (F.col("arrived_at") < F.lit(SPLIT_AT))
    merge_games(spark, table, parsed(records.filter(first)), f"batch-1-{state}")
    merge_games(spark, table, parsed(records.filter(~first)), f"batch-2-{state}")
    return read_keyed(spark, table, GAMES_TABLE)


def utc_date(time: str) -> F.Column:
    """UTC date of a timestamp, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(time) / 86_400).cast("int"))


def daily_appearances(records: DataFrame) -> DataFrame:
    """Player-cohort appearances of raw records with the UTC date they arrived (``day``)."""
    games = G.extract_games(records.withColumn("day", utc_date("arrived_at")), keep=("game_seq", "day"))
    return PL.appearances(PL.build_player_games(games, keep=("day",)), keep=("day",))


def incremental_player_stats(spark: SparkSession, folder: str, n_buckets: int = 8) -> DataFrame:
    """Build the per-player table day by day from arrival days, then report it.

    Appearances are written once, partitioned by arrival day (records without
    an arrival time come before the first day). Each day's partition is then
    merged into a stored totals table in day order; a day already merged is
    skipped, so a rerun is a no-op. Sums cannot take back a day that has gained
    records since, so a feed whose files have changed gets a new table.
    """
    records = read_pgn_games(spark, table_path(folder, "pgn_games"))
    work = output_dir(spark, "incremental_player_stats", input_key(folder), input_fingerprint(spark, records))
    plays_path = f"{work}/appearances"
    daily_appearances(records).write.mode("overwrite").partitionBy("day").parquet(plays_path)
    plays = spark.read.parquet(plays_path)
    # Calendar days present: at most a few dozen values reach the driver.
    days = sorted(r.day for r in plays.select("day").distinct().collect() if r.day is not None)
    table = f"{work}/player_totals"
    # A batch of their own, so that a day that turns up later does not count them again.
    merge_player_totals(spark, table, plays.filter("day is null"), "day=none", n_buckets)
    for day in days:
        merge_player_totals(spark, table, plays.filter(F.col("day") == F.lit(day)), f"day={day.isoformat()}", n_buckets)
    return PL.stats_from_totals(read_keyed(spark, table, PLAYER_TOTALS))
