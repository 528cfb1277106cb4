"""Bounding the rows of a task before a fit that keeps them in memory."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows that one task of a fit holds at most, about.
TASK_ROWS = 1_000_000

# Spark's setting for the number of parts that it divides a table's files into at least.
FILE_PARTS = "spark.sql.files.minPartitionNum"


def _part_rows(df: DataFrame) -> tuple[int, int]:
    """Rows in the largest part of ``df`` and in all parts."""
    sizes = df.groupBy(F.spark_partition_id().alias("part")).count()
    largest, total = sizes.agg(F.max("count"), F.sum("count")).first()
    return largest or 0, total or 0


@contextmanager
def small_file_parts(df: DataFrame, most: int = TASK_ROWS) -> Iterator[None]:
    """Within the block, read the files of ``df`` in parts of at most about ``most`` rows.

    Needs no shuffle, but a file can only be cut between its row groups. What is
    still too large then is left to ``spread_rows``.
    """
    largest, total = _part_rows(df)
    if largest <= most:
        yield
        return
    conf = df.sparkSession.conf
    before = conf.get(FILE_PARTS, None)
    # Twice as many as needed, since rows are not spread evenly over the files.
    parts = max(-(-2 * total // most), int(before or df.sparkSession.sparkContext.defaultParallelism))
    conf.set(FILE_PARTS, str(parts))
    try:
        yield
    finally:
        if before is None:
            conf.unset(FILE_PARTS)
        else:
            conf.set(FILE_PARTS, before)


def spread_rows(df: DataFrame, most: int = TASK_ROWS) -> DataFrame:
    """``df`` in parts of about ``most`` rows, if one of its parts has more.

    MLlib keeps a fit's rows in memory, where they take many times the room of
    their files, so parts that suit a scan can be far too large for a fit. Rows
    are put in order within the new parts, so that a seeded fit can be repeated.
    """
    largest, total = _part_rows(df)
    if largest <= most:
        return df
    return df.repartition(-(-total // most)).sortWithinPartitions(*df.columns)
