"""The clustering job and the per-move table utilities built around it."""

from __future__ import annotations

import hashlib
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from pawnstorm import schemas
from pawnstorm.operators import clustering as C
from pawnstorm.operators.cluster_counts import compare_cluster_counts
from pawnstorm.operators import quality as Q
from pawnstorm.operators import reports as R
from pawnstorm.operators.sampling import sample_table
from pawnstorm.operators.win_chances import with_win_chances
from pawnstorm.plans.move_job import moves_from_records
from pawnstorm.plans.workspace import input_fingerprint, input_key, output_dir, table_path
from pawnstorm.sinks import exists, mark, replace_table
from pawnstorm.sources.pgn import read_pgn_games
from pawnstorm.sources.tables import read_csv, read_moves, read_moves_csv, write_csv

SAMPLE_FRACTION = 0.001
SAMPLE_SEED = 1


@dataclass
class MoveClustering:
    """A fitted clustering: the model, the feature ranges and the feature names."""

    model: PipelineModel
    ranges: dict[str, tuple[float, float]]
    features: tuple[str, ...]

    @property
    def scaled_cols(self) -> list[str]:
        return ["scaled_" + f for f in self.features]

    def prepare(self, moves: DataFrame, derived: Mapping[str, Column] | None = None) -> DataFrame:
        """Add the scaled feature columns to ``moves`` with the fitted ranges."""
        return C.scale_features(C.with_features(moves, derived), self.features, self.ranges)

    def assign(self, moves: DataFrame, derived: Mapping[str, Column] | None = None) -> DataFrame:
        """Label each row of ``moves`` with its nearest centre."""
        return C.assign_clusters(self.model, self.prepare(moves, derived))

    def points(self, moves: DataFrame, derived: Mapping[str, Column] | None = None,
               extra: Sequence[str] = ()) -> DataFrame:
        """Scaled float features and prediction of each row of ``moves``."""
        return C.cluster_points(self.assign(moves, derived), self.features, extra=extra)

    def centers(self, spark: SparkSession) -> DataFrame:
        """The centres in scaled space, numbered from 0."""
        return C.cluster_centers(spark, self.model, self.features)


def fit_move_clustering(moves: DataFrame, features: Sequence[str] = C.FEATURES,
                        derived: Mapping[str, Column] | None = None, k: int = 10,
                        seed: int = 1, max_iter: int = 20) -> MoveClustering:
    """Scale ``features`` by their global ranges and fit k-means on every row."""
    with_derived = C.with_features(moves, derived)
    ranges = C.feature_ranges(with_derived, features)
    prepared = C.scale_features(with_derived, features, ranges)
    points = prepared.select(*["scaled_" + f for f in features])
    model = C.fit_clusters(points, ["scaled_" + f for f in features], k=k, seed=seed, max_iter=max_iter)
    return MoveClustering(model=model, ranges=ranges, features=tuple(features))


def label_moves(fit: MoveClustering, moves: DataFrame) -> DataFrame:
    """``moves`` with scaled features and the nearest centre of an earlier ``fit``.

    The ranges are those of the moves it was fitted on, so a new move may be scaled
    below 0 or above 1, and its label does not depend on other new moves. A move
    without one of the features has no label.
    """
    labelled = C.with_nearest_centre(fit.prepare(moves), fit.scaled_cols, C.centers_of(fit.model))
    return labelled.select("ID", "MoveNumber", "MoveColor", *fit.features,
                           *[F.col(c).cast("float").alias(c) for c in fit.scaled_cols], "prediction")


RANGES = StructType([
    StructField("feature", StringType(), False),
    StructField("lo", DoubleType(), True),
    StructField("hi", DoubleType(), True),
])


def stored_clustering(spark: SparkSession, path: str, store: str,
                      features: Sequence[str] = C.FEATURES,
                      derived: Mapping[str, Column] | None = None, k: int = 10,
                      seed: int = 1, max_iter: int = 20) -> MoveClustering:
    """The clustering of the whole moves table at ``path``, fitted once per input and settings and then reused.

    The fitted pipeline and the feature ranges are saved under ``store`` in a
    folder named by the input files' fingerprint and the settings, so every
    report over the same moves table (centres, points, sizes, members,
    unscaled centres) describes the same fit, and a report after the first
    reads the saved model instead of fitting again. A changed input file gives
    a new fingerprint and a new fit, and so do other expressions in ``derived``.
    """
    moves = read_moves(spark, path)
    made = {name: str(value) for name, value in sorted((derived or {}).items())}
    settings = f"{input_fingerprint(spark, moves)}|{list(features)}|{made}|{k}|{seed}|{max_iter}"
    folder = f"{store.rstrip('/')}/{hashlib.sha1(settings.encode()).hexdigest()[:16]}"
    if exists(spark, folder + "/_FIT_COMPLETE"):
        model = PipelineModel.load(folder + "/model")
        rows = spark.read.schema(RANGES).parquet(folder + "/ranges").collect()
        ranges = {r.feature: (r.lo, r.hi) for r in rows}
        return MoveClustering(model=model, ranges=ranges, features=tuple(features))
    fit = fit_move_clustering(moves, features, derived, k, seed, max_iter)
    fit.model.write().overwrite().save(folder + "/model")
    ranges = [(f, None if lo is None else float(lo), None if hi is None else float(hi))
              for f, (lo, hi) in fit.ranges.items()]
    spark.createDataFrame(ranges, RANGES).coalesce(1).write.mode("overwrite").parquet(folder + "/ranges")
    mark(spark, folder + "/_FIT_COMPLETE")
    return fit


def run_cluster_job(spark: SparkSession, moves: DataFrame, out_dir: str,
                    fraction: float = SAMPLE_FRACTION, seed: int = SAMPLE_SEED,
                    fit: MoveClustering | None = None) -> DataFrame:
    """Fit the clustering, write its centres and a seeded sample of labelled points.

    The sample is drawn before scoring, so only the kept rows are labelled.
    Both outputs are headed CSV folders that a rerun replaces. A ``fit`` made
    before (``stored_clustering``) is used instead of a new one. Returns the centres read back from the written folder.
    """
    fit = fit or fit_move_clustering(moves)
    centers_out = f"{out_dir}/cluster_centers"
    write_csv(fit.centers(spark), centers_out)
    kept = sample_table(moves, fraction, seed)
    write_csv(fit.points(kept), f"{out_dir}/cluster_points_sample")
    return read_csv(spark, centers_out, schemas.CLUSTER_CENTERS)


# ---------------------------------------------------------------- entry points


def _moves(spark: SparkSession, folder: str) -> DataFrame:
    return read_moves(spark, table_path(folder, "moves"))


def _fit(spark: SparkSession, folder: str, features: Sequence[str] = C.FEATURES,
         derived: Mapping[str, Column] | None = None) -> MoveClustering:
    """The folder's shared clustering fit (see ``stored_clustering``)."""
    return stored_clustering(spark, table_path(folder, "moves"), output_dir(spark, "clustering_fits"),
                             features, derived)


def scaled_features(spark: SparkSession, folder: str) -> DataFrame:
    """Every move's rating, evaluation and thinking time, min-max scaled."""
    scaled = C.scale_features(_moves(spark, folder))
    return scaled.select(
        *C.FEATURES, *[F.col("scaled_" + c).cast("float").alias("scaled_" + c) for c in C.FEATURES]
    )


def move_clustering(spark: SparkSession, folder: str) -> DataFrame:
    """Whole clustering job; writes centres and the point sample, returns centres."""
    return run_cluster_job(spark, _moves(spark, folder), output_dir(spark, "move_clustering", input_key(folder)),
                           fit=_fit(spark, folder))


def cluster_move_points(spark: SparkSession, folder: str) -> DataFrame:
    """Every move's scaled features and nearest-centre label."""
    return _fit(spark, folder).points(_moves(spark, folder))


def cluster_members(spark: SparkSession, folder: str, cluster: int = 0,
                    time_range: tuple[float, float] | None = (0.45, 0.55)) -> DataFrame:
    """Points of one cluster within a band of scaled thinking time."""
    return R.cluster_members(cluster_move_points(spark, folder), cluster, time_range)


def cluster_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """Number of moves per cluster of the fit."""
    fit = _fit(spark, folder)
    return C.cluster_sizes(fit.assign(_moves(spark, folder)), fit.centers(spark))


def cluster_centers_unscaled(spark: SparkSession, folder: str) -> DataFrame:
    """Centres translated back into ratings, pawns and seconds."""
    fit = _fit(spark, folder)
    return C.unscale_centers(fit.centers(spark), fit.ranges, fit.features)


def cluster_moves_by_mover_rating(spark: SparkSession, folder: str) -> DataFrame:
    """The clustering with the mover's own rating as the first feature."""
    features = ("MoverElo", "Centipawns", "ThinkingTime")
    return _fit(spark, folder, features, derived={"MoverElo": C.mover_elo()}).centers(spark)


def cluster_points_sample(spark: SparkSession, folder: str) -> DataFrame:
    """The seeded 0.1% sample of labelled scaled points, written as headed CSV."""
    moves = _moves(spark, folder)
    fit = _fit(spark, folder)
    kept = sample_table(moves, SAMPLE_FRACTION, SAMPLE_SEED)
    out = output_dir(spark, "cluster_points_sample", input_key(folder), "points")
    write_csv(fit.points(kept), out)
    return read_csv(spark, out, schemas.CLUSTER_POINTS)


def cluster_chart_views(spark: SparkSession, folder: str) -> DataFrame:
    """Each centre projected onto the three feature pairs of the charts."""
    return C.feature_pairs(_fit(spark, folder).centers(spark))


def sample_moves(spark: SparkSession, folder: str, fraction: float = SAMPLE_FRACTION,
                 seed: int = SAMPLE_SEED) -> DataFrame:
    """A seeded 0.1% sample of the per-move rows, the same under any partitioning."""
    kept = sample_table(_moves(spark, folder), fraction, seed)
    return kept.select(*schemas.MOVES_COLUMNS)


def result_shape(spark: SparkSession, folder: str) -> DataFrame:
    """Row and column count of the per-move table."""
    return R.table_shape(_moves(spark, folder))


def moves_csv_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Write the per-move table as headed CSV and read it back with its schema."""
    out = output_dir(spark, "moves_csv_round_trip", input_key(folder), "moves")
    write_csv(_moves(spark, folder), out)
    return read_moves_csv(spark, out)


def dedupe_moves(spark: SparkSession, folder: str) -> DataFrame:
    """The per-move table without exact repeats."""
    return Q.dedupe_moves(_moves(spark, folder))


def validate_moves(spark: SparkSession, folder: str) -> DataFrame:
    """Rows breaking a per-move rule, with the rule; written to a quarantine table."""
    out = output_dir(spark, "validate_moves", input_key(folder), "quarantine")
    replace_table(Q.validate_moves(_moves(spark, folder)), out)
    return spark.read.parquet(out)


def moves_clock_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Per game and colour: do thinking times add up to the clock used?"""
    return Q.clock_audit(_moves(spark, folder))


def label_new_moves(spark: SparkSession, folder: str) -> DataFrame:
    """Moves of the game feed, labelled with the saved clustering of the per-move table."""
    _fit(spark, folder)  # fits and saves if there is no saved fit yet
    saved = _fit(spark, folder)
    return label_moves(saved, moves_from_records(read_pgn_games(spark, table_path(folder, "pgn_games"))))


def choose_cluster_count(spark: SparkSession, folder: str, counts: Sequence[int] = range(2, 17, 2)) -> DataFrame:
    """Centres, sizes and costs of the moves' clusterings into 2 to 16 groups."""
    scaled = C.scale_features(_moves(spark, folder))
    return compare_cluster_counts(scaled.select(*[F.col("scaled_" + c).alias(c) for c in C.FEATURES]), counts)


def position_win_chances(spark: SparkSession, folder: str) -> DataFrame:
    """White's expected score after every move of a finished game, learned from the other games."""
    return with_win_chances(_moves(spark, folder)).select("ID", "MoveNumber", "MoveColor", "Move", "Centipawns", "white_score")
