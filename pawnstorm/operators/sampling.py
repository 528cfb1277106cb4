"""Seeded Bernoulli sampling that does not depend on partitioning."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_UNIT = float(1 << 53)

# Hashes that a sample broadcasts at most, 16 bytes each.
BROADCAST_ROWS = 2_000_000


def uniform_draw(key: Sequence[str | Column], seed: int) -> Column:
    """A value in [0, 1) that is a fixed function of ``key`` and ``seed``."""
    cols = [F.col(c) if isinstance(c, str) else c for c in key]
    h = F.xxhash64(F.lit(seed).cast("bigint"), *cols)
    return F.pmod(h, F.lit(1 << 53)).cast("double") / F.lit(_UNIT)


def sample_table(df: DataFrame, fraction: float = 0.001, seed: int = 1) -> DataFrame:
    """Keep each row with probability ``fraction``, the same rows however the table is stored.

    The draw is a hash of the row's values, and for exact repeats of the number of
    the repeat, so repeats are kept or dropped independently. To number repeats, only
    hashes are shuffled. The few chosen ones then fetch their rows: they are broadcast
    if the sample is expected to be small, so that no other row is shuffled at all.
    """
    columns = df.columns
    keyed = df.withColumn("_row", F.xxhash64(*columns))
    copies = keyed.groupBy("_row").agg(F.count(F.lit(1)).alias("_copies"))
    numbers = F.sequence(F.lit(1).cast("long"), F.col("_copies"))
    kept = F.size(F.filter(numbers, lambda copy: uniform_draw(["_row", copy], seed) < F.lit(fraction)))
    chosen = copies.select("_row", kept.alias("_kept")).where("_kept > 0")
    if fraction * df.count() <= BROADCAST_ROWS:
        chosen = F.broadcast(chosen)
    # Rows with one hash are alike, so any of them will do.
    number = F.row_number().over(Window.partitionBy("_row").orderBy(F.xxhash64(F.lit(seed), *columns)))
    return keyed.join(chosen, "_row").withColumn("_copy", number).where("_copy <= _kept").select(*columns)
