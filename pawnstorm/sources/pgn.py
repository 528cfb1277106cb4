"""Sources of raw game records.

Three layouts carry the same records:

* a game feed table, one record per row (``read_pgn_games``);
* a PGN dump as plain text files (``read_pgn_text``);
* a PGN dump already loaded as lines with file and line numbers
  (``frame_pgn_lines``).

Each yields a DataFrame with a ``pgn`` column that holds one whole game record,
so every downstream job is independent of how the input was split into tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pawnstorm import schemas

EVENT_PREFIX = '[Event "'


def read_pgn_games(spark: SparkSession, path: str) -> DataFrame:
    """Scan a game feed stored as Parquet with its declared schema."""
    return spark.read.schema(schemas.PGN_GAMES).parquet(path)


def read_pgn_lines(spark: SparkSession, path: str) -> DataFrame:
    """Scan a PGN dump stored as Parquet lines with its declared schema."""
    return spark.read.schema(schemas.PGN_LINES).parquet(path)


def read_pgn_text(spark: SparkSession, path: str) -> DataFrame:
    """Scan PGN text files in parallel, one row per game record.

    A game starts at each line that begins with ``[Event "``, whatever comments
    hold. The text reader splits on that line start itself, so a game is never
    cut where a file is split. The separator is put back so each record reads like
    a feed record. Text before a file's first game is dropped, unless it reads like a
    game itself, with a closed first line, tags or moves. Columns: ``source_file``, ``pgn``.
    """
    raw = spark.read.option("lineSep", "\n" + EVENT_PREFIX).text(path)
    # Only a file's first game still has its own prefix.
    record = F.when(F.col("value").startswith(EVENT_PREFIX), F.col("value")).otherwise(F.concat(F.lit(EVENT_PREFIX), F.col("value")))
    named = raw.select(F.col("_metadata.file_name").alias("source_file"), record.alias("pgn"))
    game = F.col("pgn").rlike(r'^\[Event "[^\n]*"|\n(\[|1\.)')
    return named.filter(game)


def frame_pgn_lines(lines: DataFrame, bucket_lines: int = 1 << 16) -> DataFrame:
    """Rebuild one record per game from a table of text lines.

    Within each ``source_file``, in ``line_no`` order, a record starts at each
    line beginning with ``[Event "`` and runs to the line before the next start
    or to the file's last line; lines before a file's first start are dropped.

    Lines are numbered into fixed-size buckets so that no task ever holds more
    than ``bucket_lines`` lines of one file, however large that file is: a
    running maximum inside each bucket finds the latest start so far, and a
    per-file running maximum over the (far fewer) bucket summaries carries the
    open record across bucket boundaries. Records are then assembled by
    grouping on their start line. Returns ``source_file``, ``first_line``,
    ``n_lines``, ``pgn`` (lines joined by LF, no trailing LF added).
    """
    start_no = F.when(F.col("value").startswith(EVENT_PREFIX), F.col("line_no"))
    numbered = lines.select(
        "source_file",
        "line_no",
        "value",
        F.floor(F.col("line_no") / F.lit(bucket_lines)).alias("bucket"),
        start_no.alias("start_no"),
    )

    # Latest start before each bucket, from per-bucket summaries.
    summaries = numbered.groupBy("source_file", "bucket").agg(F.max("start_no").alias("last_start"))
    earlier = Window.partitionBy("source_file").orderBy("bucket").rowsBetween(
        Window.unboundedPreceding, -1
    )
    carry = summaries.select(
        "source_file", "bucket", F.max("last_start").over(earlier).alias("carried_start")
    )

    # Latest start at or before each line inside its bucket.
    so_far = Window.partitionBy("source_file", "bucket").orderBy("line_no").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    assigned = (
        numbered.withColumn("bucket_start", F.max("start_no").over(so_far))
        .join(carry, ["source_file", "bucket"], "left")
        .select(
            "source_file",
            F.coalesce("bucket_start", "carried_start").alias("first_line"),
            "line_no",
            "value",
        )
        .filter(F.col("first_line").isNotNull())
    )

    ordered_lines = F.array_sort(F.collect_list(F.struct("line_no", "value")))
    return assigned.groupBy("source_file", "first_line").agg(
        F.count(F.lit(1)).cast("int").alias("n_lines"),
        F.array_join(F.transform(ordered_lines, lambda x: x["value"]), "\n").alias("pgn"),
    ).select("source_file", F.col("first_line").cast("int").alias("first_line"), "n_lines", "pgn")
