"""The player job: cohort games, appearances, win rates and rating progress.

All reports are hash aggregations with partial (map-side) aggregation, so a
handle that plays in a large share of all games still reaches the shuffle as
one partial row per task, never as one oversized group.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pawnstorm.functions.cohorts import PlayerCohort, apply_cohort
from pawnstorm.functions.timing import rating_bucket
from pawnstorm.operators.components import connected_components


def with_buckets(games: DataFrame, width: int = 100) -> DataFrame:
    """Add ``WhiteEloRange`` and ``BlackEloRange`` (floor(rating / width))."""
    return games.withColumn("WhiteEloRange", rating_bucket("WhiteElo", width)).withColumn(
        "BlackEloRange", rating_bucket("BlackElo", width)
    )


def player_cohort_flags(games: DataFrame, cohort: PlayerCohort = PlayerCohort()) -> DataFrame:
    """Every game with ``MarkAsDeleted`` set when the player cohort rejects it."""
    flagged = apply_cohort(with_buckets(games), cohort.predicates(), drop=False)
    return flagged.select("game_seq", "ID", "MarkAsDeleted")


def build_player_games(games: DataFrame, cohort: PlayerCohort = PlayerCohort(),
                       keep: Sequence[str] = ("game_seq",)) -> DataFrame:
    """Per-game table of the player cohort with bucketed ratings (flag, then drop).

    Columns in ``keep`` that ``games`` has are carried in front.
    """
    kept = apply_cohort(with_buckets(games), cohort.predicates(), drop=True)
    cols = ["ID", "MarkAsDeleted", "White", "Black", "Result", "WhiteEloRange",
            "BlackEloRange", "WhiteRatingDiff", "BlackRatingDiff"]
    return kept.select(*[c for c in keep if c in kept.columns], *cols)


def _side(color: str) -> Column:
    win_result = "1-0" if color == "White" else "0-1"
    return F.struct(
        F.lit(color).alias("color"),
        F.col(color).alias("player"),
        F.col(f"{color}EloRange").alias("eloRange"),
        F.col(f"{color}RatingDiff").alias("ratingDiff"),
        F.when(F.col("Result") == win_result, F.lit(1)).otherwise(F.lit(0)).alias("win"),
    )


def side_view(player_games: DataFrame, color: str) -> DataFrame:
    """One colour's appearance per game: player, bucket, rating change, colour, win."""
    return player_games.select(F.inline(F.array(_side(color)))).select(
        "player", "eloRange", "ratingDiff", "color", "win"
    )


def appearances(player_games: DataFrame, keep: Sequence[str] = ("game_seq",)) -> DataFrame:
    """Two rows per game (White's, then Black's), duplicates kept.

    This is the UNION ALL of the two side views done as one generator over a
    single scan, so the input is read once. Columns in ``keep`` that the input
    has are carried in front.
    """
    keys = [c for c in keep if c in player_games.columns]
    return player_games.select(*keys, F.inline(F.array(_side("White"), _side("Black"))))


def win_rates(plays: DataFrame, by: tuple[str, ...] = ("eloRange",)) -> DataFrame:
    """Appearances, wins and win rate per group (draws count as non-wins)."""
    return plays.groupBy(*by).agg(
        F.count(F.lit(1)).alias("total_games"),
        F.sum("win").cast("bigint").alias("total_wins"),
    ).withColumn("winRate", F.col("total_wins") / F.col("total_games"))


def player_totals(plays: DataFrame) -> DataFrame:
    """Per handle: number of appearances, sum of buckets and net rating change.

    These three sums are what later merges need: the floored mean bucket is
    recovered exactly as floor(bucket_sum / appearances).
    """
    return plays.groupBy("player").agg(
        F.count(F.lit(1)).alias("appearances"),
        F.sum(F.col("eloRange").cast("bigint")).alias("bucket_sum"),
        F.sum(F.col("ratingDiff").cast("bigint")).alias("total_rating_diff"),
    )


def stats_from_totals(totals: DataFrame) -> DataFrame:
    """``player_stats`` rows from per-handle totals."""
    return totals.select(
        "player",
        F.floor(F.col("bucket_sum") / F.col("appearances")).cast("bigint").alias("average_elo_range"),
        F.col("total_rating_diff").cast("bigint").alias("total_rating_diff"),
    )


def player_stats(plays: DataFrame) -> DataFrame:
    """Per handle: floored mean bucket (of buckets, not of ratings) and net change."""
    return plays.groupBy("player").agg(
        F.floor(F.avg("eloRange")).cast("bigint").alias("average_elo_range"),
        F.sum(F.col("ratingDiff").cast("bigint")).alias("total_rating_diff"),
    )


def rating_progress(stats: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per average bucket: mean, sample deviation, 95th and 5th percentile of net change.

    Every handle weighs the same. One percentile sketch serves both
    percentiles; its rank error is at most n / ``accuracy``.
    """
    pct = F.percentile_approx("total_rating_diff", [0.95, 0.05], accuracy)
    return stats.groupBy("average_elo_range").agg(
        F.avg("total_rating_diff").alias("average_rating_diff"),
        F.stddev_samp("total_rating_diff").alias("stddev_rating_diff"),
        pct.alias("_pct"),
    ).select(
        "average_elo_range",
        "average_rating_diff",
        "stddev_rating_diff",
        F.col("_pct")[0].cast("bigint").alias("95th_percentile_rating_diff"),
        F.col("_pct")[1].cast("bigint").alias("5th_percentile_rating_diff"),
    )


def opening_win_rates(plays: DataFrame) -> DataFrame:
    """Games, wins and draws per opening and rating bucket, and the win rate of each colour.

    ``plays`` are appearances that carry ``ECO`` and ``Result``. A colour without
    games in a group has a NULL rate.
    """
    of = lambda color: F.avg(F.when(F.col("color") == color, F.col("win")))
    counted = plays.groupBy("ECO", "eloRange").agg(
        F.count(F.lit(1)).alias("total_games"),
        F.sum("win").cast("bigint").alias("total_wins"),
        F.count_if(F.col("Result") == "1/2-1/2").alias("total_draws"),
        of("White").alias("whiteWinRate"),
        of("Black").alias("blackWinRate"),
    )
    rate = lambda n: F.col(n) / F.col("total_games")
    return counted.select("ECO", "eloRange", "total_games", "total_wins", "total_draws", rate("total_wins").alias("winRate"),
                          rate("total_draws").alias("drawRate"), "whiteWinRate", "blackWinRate")


def busiest_players(plays: DataFrame) -> DataFrame:
    """Games, share of all appearances and place by number of games of every handle.

    Places follow from how many handles have each number of games. With n
    appearances there are fewer than sqrt(2n) such numbers, so ranking these takes
    one small sort and the players themselves are never sorted.
    """
    games = plays.groupBy("player").agg(F.count(F.lit(1)).alias("games"))
    sizes = games.groupBy("games").agg(F.count(F.lit(1)).alias("handles"))
    busier = Window.orderBy(F.desc("games")).rowsBetween(Window.unboundedPreceding, -1)
    total = Window.partitionBy()
    places = sizes.select(
        "games",
        (F.coalesce(F.sum("handles").over(busier), F.lit(0)) + 1).alias("place"),
        (F.col("games") / F.sum(F.col("games") * F.col("handles")).over(total)).alias("share"),
    )
    return games.join(F.broadcast(places), "games").select("player", "games", "share", "place")


def upset_rates(games: DataFrame, width: int = 50) -> DataFrame:
    """How often the lower-rated player wins, per band of ``width`` points of rating gap.

    ``games`` carry their ``Event``. Casual games and games between equal ratings are left out.
    """
    ahead = F.col("WhiteElo").cast("bigint") - F.col("BlackElo")
    rated = games.where(ahead.isNotNull() & (ahead != 0) & ~F.col("Event").startswith("Casual"))
    upset = F.col("Result") == F.when(ahead < 0, "1-0").otherwise("0-1")
    counted = rated.groupBy((F.floor(F.abs(ahead) / width) * width).alias("ratingGap")).agg(
        F.count(F.lit(1)).alias("total_games"), F.count_if(upset).alias("total_upsets"))
    return counted.withColumn("upsetRate", F.col("total_upsets") / F.col("total_games"))


def rating_pools(player_games: DataFrame, save: Callable[[DataFrame, str], DataFrame]) -> DataFrame:
    """``player``, ``pool`` and ``pool_size``: players linked by games, directly or through others.

    A pool is named after its smallest handle in code-point order. An empty handle
    is nobody. ``save`` stores intermediate tables (``connected_components``).
    """
    games = save(player_games.select("White", "Black").distinct(), "pairings")
    players = games.select(F.explode(F.array("White", "Black")).alias("player")).where("player != ''").distinct()
    links = games.where("White != '' and Black != ''").select(F.col("White").alias("u"), F.col("Black").alias("v"))
    roots = connected_components(links, save).withColumnRenamed("node", "player")
    pooled = save(players.join(roots, "player", "left").select("player", F.coalesce("root", "player").alias("pool")), "pools")
    sizes = pooled.groupBy("pool").agg(F.count(F.lit(1)).alias("pool_size"))
    return pooled.join(sizes, "pool").select("player", "pool", "pool_size")
