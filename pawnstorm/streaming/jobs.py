"""Structured Streaming jobs over the game feed.

Every job reads the feed as a file stream with its declared schema, keeps its
progress (and any state) in a checkpoint folder, and writes through a sink
that is exactly-once under restarts: the Parquet file sink's own commit log,
or ``foreachBatch`` writes that are idempotent per batch id. Stopping a job
and starting it again with the same checkpoint resumes where it stopped,
without losing or repeating a record.

Each ``start_*`` function starts a query and returns it; the ``(spark,
folder)`` functions run a job over a folder's feed until it has caught up
(``availableNow``) and return the job's result table.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

import pandas as pd
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.errors import AnalysisException
from pyspark.sql.types import LongType, StructField, StructType, TimestampType

from pawnstorm import schemas
from pawnstorm.functions import pgn as P
from pawnstorm.operators import games as G
from pawnstorm.operators import players as PL
from pawnstorm.operators import timing as TT
from pawnstorm.plans.incremental import PLAYER_TOTALS, merge_player_totals
from pawnstorm.plans.move_job import moves_from_records
from pawnstorm.plans.player_job import appearances_from_records
from pawnstorm.plans.workspace import input_key, output_dir, table_path
from pawnstorm.sinks import exists, is_folder, is_missing, read_keyed, replace_table

FEED_FILE = "pgn_games.parquet"


def read_feed_stream(spark: SparkSession, folder: str, file_glob: str | None = None,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """The game feed as a stream of Parquet files.

    Without ``file_glob`` it is the table ``pgn_games`` of ``folder``, stored as one
    file or as a folder of part files. Otherwise it is the files in ``folder`` itself
    that match. Each micro-batch takes at most ``max_files_per_trigger`` new files.
    """
    reader = spark.readStream.schema(schemas.PGN_GAMES)
    if file_glob is None:
        if is_folder(spark, table_path(folder, "pgn_games")):
            folder = table_path(folder, "pgn_games")
        else:
            file_glob = FEED_FILE
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def _trigger(writer, available_now: bool):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")


def write_epoch(df: DataFrame, path: str, epoch: int) -> None:
    """Write one micro-batch's rows under ``epoch=<id>``, replacing that folder only.

    Re-running a batch after a failure rewrites the same folder, so every
    batch lands exactly once.
    """
    (
        df.withColumn("epoch", F.lit(epoch).cast("bigint"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("epoch")
        .parquet(path)
    )


def _read_epochs(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    full = StructType(list(schema.fields) + [StructField("epoch", LongType())])
    try:
        return spark.read.schema(full).parquet(path).drop("epoch")
    except AnalysisException as error:
        if not is_missing(error):
            raise
        return spark.createDataFrame([], schema)


def _folders(spark: SparkSession, job: str, folder: str) -> tuple[str, str]:
    base = output_dir(spark, job, input_key(folder))
    return base + "/output", base + "/checkpoint"


def _published(spark: SparkSession, folder: str, path: str, schema: StructType) -> DataFrame:
    """The result table that the last batch wrote; no rows if the feed has had no files yet."""
    if not exists(spark, path) and exists(spark, table_path(folder, "pgn_games")):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


# ---------------------------------------------------------------- moves


def start_ingest_moves(stream: DataFrame, moves_out: str, checkpoint: str,
                       available_now: bool = True) -> StreamingQuery:
    """Append the per-move rows of each arriving record to a Parquet moves table."""
    writer = (
        moves_from_records(stream).writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    return _trigger(writer, available_now).start(moves_out)


def stream_ingest_moves(spark: SparkSession, folder: str) -> DataFrame:
    """The move job run as a stream over the feed; returns the moves table."""
    out, ckpt = _folders(spark, "stream_ingest_moves", folder)
    start_ingest_moves(read_feed_stream(spark, folder), out, ckpt).awaitTermination()
    return spark.read.schema(schemas.MOVES).parquet(out)


# ---------------------------------------------------------------- win rates


def start_win_rates(stream: DataFrame, result_out: str, checkpoint: str,
                    available_now: bool = True) -> StreamingQuery:
    """Keep the win-rate table current; running totals live in the state store.

    The aggregate has one row per bucket, so each batch rewrites the small
    result table whole (complete mode).
    """
    totals = PL.win_rates(appearances_from_records(stream))

    def publish(batch: DataFrame, epoch: int) -> None:
        replace_table(batch.coalesce(1), result_out)

    writer = (
        totals.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(publish)
    )
    return _trigger(writer, available_now).start()


def stream_win_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Win rates per bucket kept current as the feed streams in."""
    out, ckpt = _folders(spark, "stream_win_rates", folder)
    start_win_rates(read_feed_stream(spark, folder), out, ckpt).awaitTermination()
    return _published(spark, folder, out, schemas.WIN_RATES)


# ---------------------------------------------------------------- player stats


def start_player_stats(stream: DataFrame, table: str, checkpoint: str,
                       available_now: bool = True, n_buckets: int = 8) -> StreamingQuery:
    """Upsert each batch's handles into a per-handle totals table.

    The table keeps appearances, bucket sum and net change per handle, so the
    floored mean stays exact across batches; only the buckets of handles a
    batch touches are rewritten. The batch id makes each merge exactly-once.
    """
    plays = appearances_from_records(stream)

    def merge(batch: DataFrame, epoch: int) -> None:
        # Epochs start again with a new checkpoint; the query's ID lives in the checkpoint.
        query = batch.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId")
        merge_player_totals(batch.sparkSession, table, batch, f"query={query}-epoch={epoch}", n_buckets)

    writer = plays.writeStream.option("checkpointLocation", checkpoint).foreachBatch(merge)
    return _trigger(writer, available_now).start()


def player_stats_table(spark: SparkSession, table: str) -> DataFrame:
    """``player_stats`` rows of a per-handle totals table."""
    return PL.stats_from_totals(read_keyed(spark, table, PLAYER_TOTALS))


def stream_player_stats(spark: SparkSession, folder: str) -> DataFrame:
    """The per-player table maintained as the feed streams in."""
    out, ckpt = _folders(spark, "stream_player_stats", folder)
    start_player_stats(read_feed_stream(spark, folder), out, ckpt).awaitTermination()
    return player_stats_table(spark, out)


# ---------------------------------------------------------------- thinking time


def start_thinking_time_stats(stream: DataFrame, result_out: str, checkpoint: str,
                              available_now: bool = True) -> StreamingQuery:
    """Keep the thinking-time statistics current.

    Means and deviations come from exact running moments, percentiles from a
    mergeable sketch per group, all kept in the state store; each batch
    rewrites the (small) statistics table.
    """
    stats = TT.thinking_time_stats(moves_from_records(stream))

    def publish(batch: DataFrame, epoch: int) -> None:
        replace_table(batch.coalesce(1), result_out)

    writer = (
        stats.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(publish)
    )
    return _trigger(writer, available_now).start()


def stream_thinking_time_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Thinking-time statistics kept current as the feed streams in."""
    out, ckpt = _folders(spark, "stream_thinking_time_stats", folder)
    start_thinking_time_stats(read_feed_stream(spark, folder), out, ckpt).awaitTermination()
    return _published(spark, folder, out, schemas.THINKING_TIME_STATS)


# ---------------------------------------------------------------- dedupe

DEDUPED = StructType([
    StructField("game_seq", LongType()),
    StructField("ID", schemas.GAMES["ID"].dataType),
    StructField("arrived_at", TimestampType()),
    StructField("pgn", schemas.PGN_GAMES["pgn"].dataType),
])
_SEEN = StructType([StructField("first_seq", LongType())])


def _first_sighting(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Pass on a game's record with the smallest game_seq the first time its ID shows up."""
    if state.exists:
        for _ in batches:
            pass
        return
    first = None
    for pdf in batches:
        row = pdf.loc[[pdf["game_seq"].idxmin()]]
        if first is None or row["game_seq"].iloc[0] < first["game_seq"].iloc[0]:
            first = row
    if first is not None:
        state.update((int(first["game_seq"].iloc[0]),))
        yield first[["game_seq", "ID", "arrived_at", "pgn"]]


def start_dedupe_games(stream: DataFrame, out: str, checkpoint: str,
                       available_now: bool = True) -> StreamingQuery:
    """Append each game's first record to ``out``, dropping later re-exports.

    Seen IDs are kept durably in the state store (one small entry per game);
    records without a game ID are passed on as they come.
    """
    with_id = stream.select("game_seq", P.game_id(P.tag_value("pgn", "Site")).alias("ID"),
                            "arrived_at", "pgn")
    firsts = with_id.filter(F.col("ID") != "").groupBy("ID").applyInPandasWithState(
        _first_sighting, DEDUPED, _SEEN, "append", GroupStateTimeout.NoTimeout
    )
    passed = with_id.filter(F.col("ID") == "").select(*DEDUPED.fieldNames())
    writer = (
        firsts.unionByName(passed).writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    return _trigger(writer, available_now).start(out)


def stream_dedupe_games(spark: SparkSession, folder: str) -> DataFrame:
    """The feed with re-exported records dropped, each game passed on once."""
    out, ckpt = _folders(spark, "stream_dedupe_games", folder)
    start_dedupe_games(read_feed_stream(spark, folder), out, ckpt).awaitTermination()
    return spark.read.schema(DEDUPED).parquet(out)


# ---------------------------------------------------------------- quarantine

QUARANTINE = StructType([
    StructField("game_seq", LongType()),
    StructField("reason", schemas.GAMES["ID"].dataType),
    StructField("arrived_at", TimestampType()),
])


def start_quarantine_records(stream: DataFrame, quarantine_out: str, games_out: str,
                             checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Route each batch's unparsable records to a quarantine table, the rest to games."""

    def route(batch: DataFrame, epoch: int) -> None:
        checked = G.with_problems(batch).persist(StorageLevel.DISK_ONLY)
        quarantine, clean = G.split_quarantine(checked)
        write_epoch(quarantine.select(*QUARANTINE.fieldNames()), quarantine_out, epoch)
        write_epoch(G.extract_games(clean, keep=("game_seq", "arrived_at")), games_out, epoch)
        checked.unpersist()

    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(route)
    return _trigger(writer, available_now).start()


def stream_quarantine_records(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantined feed records with their reasons, checked as they stream in."""
    out, ckpt = _folders(spark, "stream_quarantine_records", folder)
    start_quarantine_records(read_feed_stream(spark, folder), out + "/quarantine", out + "/games",
                             ckpt).awaitTermination()
    return _read_epochs(spark, out + "/quarantine", QUARANTINE)


# ---------------------------------------------------------------- hourly games

HOURLY = StructType([
    StructField("window_start", TimestampType()),
    StructField("window_end", TimestampType()),
    StructField("games", LongType()),
    StructField("late", LongType()),
])
# Counts of one batch or of open windows; ``seen`` is the latest arrival read so far, in microseconds.
_COUNTED = StructType([*HOURLY.fields, StructField("seen", LongType())])
WINDOW = dt.timedelta(hours=1)
LATENESS = dt.timedelta(hours=6)


def _after(time: Column, span: dt.timedelta) -> Column:
    return F.timestamp_micros(F.unix_micros(time) + int(span.total_seconds() * 1_000_000))


def count_hours(records: DataFrame, lateness: dt.timedelta = LATENESS) -> DataFrame:
    """Records per start hour, those that arrived after the hour's end + ``lateness`` apart.

    ``seen`` is the latest arrival of an hour. Records without a valid start or an
    arrival time are left out.
    """
    tags = P.tag_region("pgn")
    started = records.select(P.start_time(P.tag_value(tags, "UTCDate"), P.tag_value(tags, "UTCTime")).alias("start"), "arrived_at")
    hour = F.timestamp_seconds(F.floor(F.unix_seconds("start") / 3600) * 3600)
    dated = started.where("start is not null and arrived_at is not null").select(hour.alias("window_start"), "arrived_at")
    late = F.col("arrived_at") > _after(_after(F.col("window_start"), WINDOW), lateness)
    counted = dated.groupBy("window_start").agg(F.count_if(~late).alias("games"), F.count_if(late).alias("late"), F.max(F.unix_micros("arrived_at")).alias("seen"))
    return counted.select("window_start", _after(F.col("window_start"), WINDOW).alias("window_end"), "games", "late", "seen")


def _epoch(spark: SparkSession, path: str, epoch: int) -> DataFrame:
    """Rows that one micro-batch wrote; none if there is no such batch."""
    if not exists(spark, f"{path}/epoch={epoch}"):
        return spark.createDataFrame([], _COUNTED)
    return spark.read.schema(_COUNTED).parquet(f"{path}/epoch={epoch}")


def start_hourly_games(stream: DataFrame, out: str, checkpoint: str,
                       lateness: dt.timedelta = LATENESS, available_now: bool = True) -> StreamingQuery:
    """Count games per start hour; a record arriving after its hour's end + lateness is late.

    Each micro-batch counts its own records, adds them to the windows still open and
    emits those whose lateness has passed by the latest arrival read so far. A record
    of an emitted window is emitted as an addition to it, so records count in any
    order of reading. What is open is a few rows per batch; a repeated batch writes
    the same folders again.
    """

    def merge(batch: DataFrame, epoch: int) -> None:
        spark = batch.sparkSession
        write_epoch(count_hours(batch, lateness), out + "/counted", epoch)
        rows = _epoch(spark, out + "/open", epoch - 1).unionByName(_epoch(spark, out + "/counted", epoch))
        latest = rows.agg(F.max("seen")).first()[0]
        windows = rows.groupBy("window_start", "window_end").agg(F.sum("games").alias("games"), F.sum("late").alias("late"))
        windows = windows.withColumn("seen", F.lit(latest).cast("bigint"))
        passed = F.coalesce(F.unix_micros(_after(F.col("window_end"), lateness)) < F.col("seen"), F.lit(False))
        # The latest arrival must outlive the last open window.
        mark = spark.createDataFrame([(None, None, 0, 0, latest)], _COUNTED)
        write_epoch(windows.where(passed & F.col("window_start").isNotNull()), out + "/emitted", epoch)
        write_epoch(windows.where(~passed & F.col("window_start").isNotNull()).unionByName(mark).coalesce(1), out + "/open", epoch)

    writer = stream.select("pgn", "arrived_at").writeStream.option("checkpointLocation", checkpoint).foreachBatch(merge)
    return _trigger(writer, available_now).start()


def hourly_result(spark: SparkSession, out: str) -> DataFrame:
    """Emitted windows with their additions, and the windows still open, one row per window."""
    full = StructType([*_COUNTED.fields, StructField("epoch", LongType())])
    try:
        opened = spark.read.schema(full).parquet(out + "/open")
    except AnalysisException as error:
        if not is_missing(error):
            raise
        return spark.createDataFrame([], HOURLY)
    last = opened.agg(F.max("epoch")).first()[0]
    still_open = opened.where((F.col("epoch") == last) & F.col("window_start").isNotNull()).select(*HOURLY.fieldNames())
    both = _read_epochs(spark, out + "/emitted", HOURLY).unionByName(still_open)
    return both.groupBy("window_start", "window_end").agg(F.sum("games").alias("games"), F.sum("late").alias("late"))


def hourly_games_with_lateness(spark: SparkSession, folder: str) -> DataFrame:
    """Games per start hour with late arrivals counted apart, as the feed streams in."""
    out, ckpt = _folders(spark, "hourly_games_with_lateness", folder)
    start_hourly_games(read_feed_stream(spark, folder), out, ckpt).awaitTermination()
    return hourly_result(spark, out)
