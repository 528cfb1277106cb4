"""Thinking-time statistics and the chart series built from them."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

STATS_KEYS = ("MoveNumber", "MoveColor", "StartingTime")


def thinking_time_stats(moves: DataFrame, by: Sequence[str | Column] = STATS_KEYS,
                        extremes: bool = False, accuracy: int = 10000) -> DataFrame:
    """Mean, 90th and 10th percentile and sample deviation of thinking time per group.

    Percentiles are observed values with rank error at most n / ``accuracy``;
    one sketch per group serves both. The deviation is NULL for a one-row
    group. ``extremes`` adds the exact longest and shortest thinking time.
    """
    t = F.col("ThinkingTime")
    aggs = [
        F.avg(t).alias("AverageThinkingTime"),
        F.percentile_approx(t, [0.9, 0.1], accuracy).alias("_pct"),
        F.stddev_samp(t).alias("StdDevThinkingTime"),
    ]
    if extremes:
        aggs += [F.max(t).alias("MaxThinkingTime"), F.min(t).alias("MinThinkingTime")]
    grouped = moves.groupBy(*by).agg(*aggs)
    key_names = [c for c in grouped.columns if c not in
                 ("AverageThinkingTime", "_pct", "StdDevThinkingTime", "MaxThinkingTime", "MinThinkingTime")]
    out = [
        *key_names,
        "AverageThinkingTime",
        F.col("_pct")[0].cast("int").alias("90thPercentileThinkingTime"),
        F.col("_pct")[1].cast("int").alias("10thPercentileThinkingTime"),
        "StdDevThinkingTime",
    ]
    if extremes:
        out += ["MaxThinkingTime", "MinThinkingTime"]
    return grouped.select(*out)


def elo_band(white_elo: str = "WhiteElo", width: int = 200) -> Column:
    """Lower bound of the ``width``-point band of White's rating (1599 -> 1400)."""
    return (F.floor(F.col(white_elo) / F.lit(width)) * F.lit(width)).cast("int")


def speed_group(type_col: str = "Type") -> Column:
    """Speed class with NULL and '' folded into one NULL group."""
    return F.nullif(F.col(type_col), F.lit(""))


def thinking_time_series(stats: DataFrame, starting_time: int = 900, max_move: int = 80) -> DataFrame:
    """White and Black mean, 10th-90th band and deviation per move number.

    One row per move number up to ``max_move`` that has a group for either
    colour at base time ``starting_time``; a colour without a group gives NULLs.
    The pivot values are fixed, so no extra pass discovers them.
    """
    sel = stats.filter((F.col("StartingTime") == starting_time) & (F.col("MoveNumber") <= max_move) & F.col("MoveColor").isin("White", "Black"))
    pivoted = sel.groupBy("MoveNumber").pivot("MoveColor", ["White", "Black"]).agg(
        F.first("AverageThinkingTime").alias("Average"),
        F.first("10thPercentileThinkingTime").alias("10th"),
        F.first("90thPercentileThinkingTime").alias("90th"),
        F.first("StdDevThinkingTime").alias("StdDev"),
    )
    cols = ["MoveNumber"]
    for color in ("White", "Black"):
        for stat in ("Average", "10th", "90th", "StdDev"):
            cols.append(F.col(f"{color}_{stat}").alias(f"{color}{stat}"))
    return pivoted.select(*cols)


# Lower bounds, in seconds, of the thinking-time bands of ``gain_by_thinking_time``;
# a band runs to the next bound, the last one is open, and the first catches negatives.
THINKING_BANDS = (0, 5, 10, 30, 60, 120, 300)


def time_band(column: str = "ThinkingTime", bounds: Sequence[int] = THINKING_BANDS) -> Column:
    """Lower bound of the band of ``bounds`` holding each value (negatives in the first)."""
    t = F.col(column)
    band = F.lit(bounds[0])
    for b in bounds[1:]:
        band = F.when(t >= F.lit(b), F.lit(b)).otherwise(band)
    return band.cast("int")


def mover_gain(gain: str = "CentipawnsGain", color: str = "MoveColor") -> Column:
    """Evaluation change from the mover's side: White's view as stored, negated for Black."""
    g = F.col(gain).cast("double")
    return F.when(F.col(color) == F.lit("Black"), -g).otherwise(g)


# Lower bounds, in seconds, of the clock-left bands of ``gain_by_time_pressure``.
PRESSURE_BANDS = (0, 10, 30, 60, 120, 300, 600)


def gain_by_band(moves: DataFrame, band: Column, name: str, loss: float = 1.0) -> DataFrame:
    """Per (``band``, MoveColor): moves, mean mover-side evaluation change, share losing ``loss``.

    One hash aggregation with partial aggregation, so its cost grows with the
    rows, not the groups.
    """
    g = mover_gain()
    return moves.groupBy(band.alias(name), "MoveColor").agg(
        F.count(F.lit(1)).alias("moves"),
        F.avg(g).alias("AverageMoverGain"),
        F.avg(F.when(g <= F.lit(-loss), F.lit(1.0)).otherwise(F.lit(0.0))).alias("LossShare"),
    )


def gain_by_time_pressure(moves: DataFrame, bounds: Sequence[int] = PRESSURE_BANDS,
                          loss: float = 1.0) -> DataFrame:
    """How the evaluation changes with the clock left after a move, per band and colour."""
    return gain_by_band(moves, time_band("TimePressure", bounds), "PressureBand", loss)


def gain_by_thinking_time(moves: DataFrame, bounds: Sequence[int] = THINKING_BANDS,
                          loss: float = 1.0) -> DataFrame:
    """How the evaluation changes with the time a move took, per band and colour.

    Per (band, MoveColor): moves, the mean evaluation change from the mover's side,
    and the share of moves that lose at least ``loss`` pawns.
    """
    return gain_by_band(moves, time_band(bounds=bounds), "ThinkingBand", loss)


def exact_percentiles(df: DataFrame, keys: Sequence[str], value: str, shares: Mapping[str, float]) -> DataFrame:
    """Exact percentiles of ``value`` per group, and its number of ``rows``.

    A percentile is the smallest value that at least its share of the rows does not
    exceed. Rows are first counted per distinct value, so what is sorted is
    bounded by the number of distinct values of a group, however many rows it has.
    NULL values do not count.
    """
    counts = df.where(F.col(value).isNotNull()).groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_n"))
    group = Window.partitionBy(*keys)
    so_far = F.sum("_n").over(group.orderBy(value).rowsBetween(Window.unboundedPreceding, 0))
    placed = counts.select(*keys, value, so_far.alias("_to"), F.sum("_n").over(group).alias("rows"))
    least = lambda p: F.min(F.when(F.col("_to") >= F.ceil(F.col("rows") * F.lit(Decimal(str(p)))), F.col(value)))
    return placed.groupBy(*keys, "rows").agg(*[least(p).alias(name) for name, p in shares.items()])
