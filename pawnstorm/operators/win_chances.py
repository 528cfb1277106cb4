"""What score White can expect from a position, learned from how other games ended."""

from __future__ import annotations

from functools import reduce

from pyspark import StorageLevel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pawnstorm.operators.spreading import small_file_parts, spread_rows

FOLDS = 5

# Columns that the measures of a position are made of.
MEASURED = ("Centipawns", "MoveNumber", "MoveColor", "WhiteElo", "BlackElo", "TimePressure")


def white_points() -> Column:
    """White's score by ``Result``, NULL for an unfinished game."""
    result = F.col("Result")
    return F.when(result == "1-0", 1.0).when(result == "0-1", 0.0).when(result == "1/2-1/2", 0.5)


def position_measures() -> list[Column]:
    """Evaluation, also by stage of the game, rating difference and level, and the mover's clock."""
    pawns = F.col("Centipawns").cast("double")
    lead = F.tanh(pawns / 4)
    mover = F.when(F.col("MoveColor") == "White", 1.0).otherwise(-1.0)
    return [
        lead,
        F.greatest(F.lit(-1.0), F.least(F.lit(1.0), pawns / 10)),
        lead * F.least(F.col("MoveNumber"), F.lit(60)) / 60,
        (F.col("WhiteElo") - F.col("BlackElo")) / 400,
        lead * (F.col("WhiteElo") + F.col("BlackElo")) / 4000,
        mover * F.log1p(F.greatest(F.col("TimePressure"), F.lit(0)).cast("double")) / 10,
    ]


def with_win_chances(moves: DataFrame) -> DataFrame:
    """Finished games' ``moves`` with ``white_score``, White's expected score from 0 to 1.

    Games are dealt to folds by ID, those without an ID to one of them. Each fold is
    scored by a logistic regression on the others, so a game's own result has no
    say. With no other games the score is 0.5.
    """
    known = moves.withColumn("_points", white_points()).where("_points is not null")
    known = known.withColumn("_fold", F.pmod(F.xxhash64(F.coalesce("ID", F.lit(""))), F.lit(FOLDS)).cast("int"))
    # What the fits read, in parts of bounded size and kept on disk until the last fit is done.
    needed = known.select("_fold", "_points", *MEASURED)
    with small_file_parts(needed):
        read = spread_rows(needed).persist(StorageLevel.DISK_ONLY)
        filled = {r["_fold"] for r in read.select("_fold").distinct().collect()}
    # A draw is half a win and half a loss.
    halves = F.array(F.struct(F.lit(1.0).alias("label"), F.col("_points").alias("weight")), F.struct(F.lit(0.0).alias("label"), (1 - F.col("_points")).alias("weight")))
    samples = read.select("_fold", array_to_vector(F.array(*position_measures())).alias("features"), F.inline(halves)).where("weight > 0")

    def chance(fold: int) -> Column:
        if not filled - {fold}:
            return F.lit(0.5)
        fit = LogisticRegression(weightCol="weight", regParam=1e-4, maxIter=30).fit(samples.where(F.col("_fold") != fold))
        terms = (F.lit(float(w)) * x for w, x in zip(fit.coefficients, position_measures()))
        return 1 / (1 + F.exp(-reduce(lambda a, b: a + b, terms, F.lit(float(fit.intercept)))))

    score = reduce(lambda rest, fold: F.when(F.col("_fold") == fold, chance(fold)).otherwise(rest), sorted(filled), F.lit(None).cast("double"))
    read.unpersist()
    return known.withColumn("white_score", score).drop("_points", "_fold")
