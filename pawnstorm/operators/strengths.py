"""Player strengths that explain all results at once."""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Earlier steps that a new one is combined from.
MEMORY = 5


def expected_score(own: Column, other: Column) -> Column:
    """What a player is expected to score against another: 10 times better odds per 400 points."""
    return 1 / (1 + F.pow(F.lit(10.0), (other - own) / 400))


def _step(pairs: DataFrame, players: DataFrame) -> DataFrame:
    """``players`` with ``r``, how far each moves if it alone answers its results."""
    slope = lambda e: e * (1 - e) * (math.log(10) / 400)
    other = players.select(F.col("player").alias("opponent"), F.col("x").alias("other"))
    own = players.select("player", F.col("x").alias("own"))
    met = pairs.join(other, "opponent").join(own, "player").withColumn("e", expected_score(F.col("own"), F.col("other")))
    sums = met.groupBy("player").agg(F.sum(F.col("n") * F.col("e")).alias("expected"), F.sum(F.col("n") * slope(F.col("e"))).alias("slope"))
    drawn = expected_score(F.col("x"), F.col("rating"))
    missing = F.col("score") + 1 - F.col("expected") - 2 * drawn
    # Far from the solution the slope says little; the limit keeps steps sensible.
    r = F.greatest(F.lit(-300.0), F.least(F.lit(300.0), missing / (F.col("slope") + 2 * slope(drawn))))
    return players.join(sums, "player").withColumn("r", r).drop("expected", "slope")


def fitted_strengths(games: DataFrame, save: Callable[[DataFrame, str], DataFrame], tolerance: float = 0.01, steps: int = 200) -> DataFrame:
    """``player``, ``games``, ``score``, ``rating`` and ``strength`` of everyone in finished ``games``.

    The strengths solve all games together: a player's score is what it was expected
    to score. Two imaginary draws against the player's mean rating make the solution
    unique. Each step moves every player by itself and combines this with what the
    last steps changed (Anderson acceleration), so long chains of opponents settle in
    few passes. Passes end once nobody moves by more than ``tolerance`` points.
    Games count if they were won or drawn and have two different known players.
    """
    white = F.when(F.col("Result") == "1-0", 1.0).when(F.col("Result") == "0-1", 0.0).when(F.col("Result") == "1/2-1/2", 0.5)
    known = games.select("White", "Black", "WhiteElo", "BlackElo", white.alias("points")).where("points is not null and White != '' and Black != '' and White != Black")
    side = lambda own, other, points: F.struct(F.col(own).alias("player"), F.col(other).alias("opponent"), F.col(f"{own}Elo").alias("elo"), points.alias("points"))
    plays = known.select(F.inline(F.array(side("White", "Black", F.col("points")), side("Black", "White", 1 - F.col("points")))))
    totals = save(plays.groupBy("player", "opponent").agg(F.count(F.lit(1)).alias("n"), F.sum("points").alias("points"), F.sum("elo").alias("elos")), "pairs")
    pairs = totals.select("player", "opponent", "n")
    players = totals.groupBy("player").agg(F.sum("n").alias("games"), F.sum("points").alias("score"), (F.sum("elos") / F.sum("n")).alias("rating"))
    state = save(_step(pairs, players.withColumn("x", F.col("rating"))), "strengths")
    kept = 0
    for _ in range(steps):
        changes = [(f"dx{i}", f"dr{i}") for i in range(kept)]
        products = [F.sum(F.col(a) * F.col(b)) for _, a in changes for b in [*[dr for _, dr in changes], "r"]]
        far, *found = state.agg(F.max(F.abs("r")), *products).first()
        if far is None or far <= tolerance:
            break
        gram = np.array(found, float).reshape(kept, kept + 1)
        share = np.linalg.lstsq(gram[:, :-1], gram[:, -1], rcond=1e-10)[0] if kept else []
        moved = F.col("x") + F.col("r") - sum(((F.col(dx) + F.col(dr)) * float(s) for (dx, dr), s in zip(changes, share)), F.lit(0.0))
        # The newest change comes first; the oldest goes once there are enough.
        older = [F.col(f"{d}{i}").alias(f"{d}{i + 1}") for i in range(min(kept, MEMORY - 1)) for d in ("dx", "dr")]
        ahead = state.select("player", "games", "score", "rating", moved.alias("x"), (moved - F.col("x")).alias("dx0"), F.col("r").alias("before"), *older)
        after = _step(pairs, ahead).withColumn("dr0", F.col("r") - F.col("before")).drop("before")
        state, kept = save(after, "strengths"), min(kept + 1, MEMORY)
    return state.select("player", "games", "score", "rating", F.col("x").alias("strength"))
