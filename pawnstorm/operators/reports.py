"""Report helpers: ordered previews, table shape, cohort funnels and feed summaries."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pawnstorm.functions import pgn as P
from pawnstorm.functions import timing as T


def ordered_head(df: DataFrame, keys: Sequence[str] = (), n: int | None = None) -> DataFrame:
    """Sort ascending by ``keys`` and/or keep the first ``n`` rows (a top-n preview)."""
    if keys:
        df = df.orderBy(*keys)
    if n is not None:
        df = df.limit(n)
    return df


def table_shape(df: DataFrame) -> DataFrame:
    """One row: the number of rows and of columns of ``df``."""
    return df.agg(F.count(F.lit(1)).alias("n_rows")).select(
        "n_rows", F.lit(len(df.columns)).cast("int").alias("n_columns")
    )


def cluster_members(points: DataFrame, cluster: int | None = 0,
                    time_range: tuple[float, float] | None = (0.45, 0.55)) -> DataFrame:
    """Points of one cluster, optionally within a band of scaled thinking time."""
    if cluster is not None:
        points = points.filter(F.col("prediction") == cluster)
    if time_range is not None:
        lo, hi = time_range
        points = points.filter(F.col("scaled_ThinkingTime").between(lo, hi))
    return points


def funnel(df: DataFrame, steps: Sequence[tuple[str, Column]], first_step_no: int = 1) -> DataFrame:
    """How many rows survive each of ``steps``, applied in order.

    Every row computes how many consecutive steps it passes, in one scan; a
    single global aggregation then counts the survivors of each step (partial
    aggregation keeps it to one row per task). Returns ``step``, ``step_no``
    and ``games``.
    """
    passed = F.lit(0)
    # Count of leading steps passed: nested from the last step inward, so a
    # later predicate is only evaluated for rows that passed the earlier ones.
    for i in range(len(steps) - 1, -1, -1):
        cond = F.coalesce(steps[i][1], F.lit(False))
        passed = F.when(cond, F.lit(1) + passed).otherwise(F.lit(0))
    counted = df.select(passed.alias("_passed")).agg(
        *[F.sum(F.when(F.col("_passed") >= i + 1, 1).otherwise(0)).cast("bigint").alias(f"s{i}")
          for i in range(len(steps))]
    )
    rows = [
        F.struct(F.lit(name).alias("step"), F.lit(first_step_no + i).alias("step_no"),
                 F.col(f"s{i}").alias("games"))
        for i, (name, _) in enumerate(steps)
    ]
    return counted.select(F.inline(F.array(*rows)))


def games_by_time_control(games: DataFrame) -> DataFrame:
    """Games per distinct TimeControl text, with its parsed base, increment and class."""
    counted = games.groupBy("TimeControl").agg(F.count(F.lit(1)).alias("games"))
    base = T.starting_time("TimeControl")
    return counted.select(
        "TimeControl",
        base.alias("StartingTime"),
        T.increment("TimeControl").alias("Increment"),
        T.speed_class(base).alias("Type"),
        "games",
    )


def termination_by_speed_class(games: DataFrame) -> DataFrame:
    """Records per way of ending and speed class; ``games`` carry their ``Termination``.

    The class is NULL where the time control is not base+increment, and '' for
    other bases than those of a class.
    """
    base = F.coalesce(T.speed_class(T.starting_time("TimeControl")), F.lit(""))
    kind = F.when(T.is_parsed_time_control("TimeControl"), base)
    return games.groupBy("Termination", kind.alias("Type")).agg(F.count(F.lit(1)).alias("games"))


def daily_distinct_players(records: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct non-empty handles per UTC day of the games in ``records``.

    ``records`` are raw records with a ``pgn`` column that have movetext. A
    HyperLogLog++ sketch per day merges across tasks, so the cost does not
    grow with the number of distinct handles; ``rsd`` is its relative
    standard deviation.
    """
    tags = records.select(P.tag_region("pgn").alias("_tags"))
    day = F.try_to_date(P.tag_value("_tags", "UTCDate"), "yyyy.MM.dd")
    handles = tags.select(
        day.alias("day"),
        F.explode(F.array(P.tag_value("_tags", "White"), P.tag_value("_tags", "Black"))).alias("handle"),
    )
    return handles.filter(F.col("day").isNotNull() & (F.col("handle") != "")).groupBy("day").agg(
        F.approx_count_distinct("handle", rsd).alias("players")
    )
