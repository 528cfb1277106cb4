"""Clustering, sampling and approximate reports, checked by their laws.

K-means labels and centres are not fixed by the data, so these tests check
what any right answer satisfies: coordinates in range, every label the
nearest centre, sizes adding up, a cost no worse than a standard fit, and
exact sample and distinct-count bounds against brute-force results.
"""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import functions as F

from pawnstorm import schemas
from pawnstorm.operators import clustering as C
from pawnstorm.operators import games as G
from pawnstorm.operators import reports as R
from pawnstorm.operators import win_chances
from pawnstorm.operators.sampling import sample_table
from pawnstorm.operators.spreading import FILE_PARTS, small_file_parts, spread_rows
from pawnstorm.operators.win_chances import with_win_chances
from pawnstorm.plans import cluster_job, move_job
from pawnstorm.plans.workspace import table_path
from pawnstorm.sources.pgn import read_pgn_games
from pawnstorm.sources.tables import read_moves


@pytest.fixture(scope="module")
def moves(spark, sf001):
    return read_moves(spark, table_path(sf001, "moves")).cache()


@pytest.fixture(scope="module")
def fit(moves):
    return cluster_job.fit_move_clustering(moves)


def _cost(points: np.ndarray, centers: np.ndarray) -> float:
    d = ((points[:, None, :] - centers[None, :, :]) ** 2).sum(axis=2)
    return float(d.min(axis=1).sum())


def test_scaling_case(spark):
    df = spark.createDataFrame([(1, 5.0, 0), (3, 5.0, 0), (2, 5.0, 4)],
                               "WhiteElo int, Centipawns float, ThinkingTime int")
    scaled = C.scale_features(df).select(*["scaled_" + c for c in C.FEATURES]).collect()
    assert sorted(map(tuple, scaled)) == [(0.0, 0.5, 0.0), (0.5, 0.5, 1.0), (1.0, 0.5, 0.0)]
    fitted = cluster_job.fit_move_clustering(df)
    assert len(C.centers_of(fitted.model)) == 3


def test_scaled_features_laws(spark, sf001):
    rows = cluster_job.scaled_features(spark, sf001).agg(
        *[F.min("scaled_" + c).alias("lo_" + c) for c in C.FEATURES],
        *[F.max("scaled_" + c).alias("hi_" + c) for c in C.FEATURES],
        F.count(F.lit(1)).alias("n"),
    ).first()
    for c in C.FEATURES:
        assert rows["lo_" + c] == 0.0 and rows["hi_" + c] == 1.0
    assert rows["n"] == read_moves(spark, table_path(sf001, "moves")).count()


def test_centres_in_range_and_cost(spark, moves, fit):
    centers = np.array(C.centers_of(fit.model))
    assert 1 <= len(centers) <= 10
    assert ((centers >= 0.0) & (centers <= 1.0)).all()
    scaled = fit.prepare(moves).select(*fit.scaled_cols).toPandas().to_numpy(dtype=float)
    assembled = VectorAssembler(inputCols=fit.scaled_cols, outputCol="features").transform(
        fit.prepare(moves).select(*fit.scaled_cols))
    standard = KMeans(k=10, seed=1, maxIter=20).fit(assembled)
    standard_cost = _cost(scaled, np.array(standard.clusterCenters()))
    assert _cost(scaled, centers) <= 1.1 * standard_cost


def test_points_take_the_nearest_centre(spark, moves, fit):
    centers = np.array(C.centers_of(fit.model))
    points = fit.points(moves).toPandas()
    assert len(points) == moves.count()
    xyz = points[["scaled_" + c for c in C.FEATURES]].to_numpy(dtype=np.float64)
    d = ((xyz[:, None, :] - centers[None, :, :]) ** 2).sum(axis=2)
    chosen = d[np.arange(len(d)), points["prediction"].to_numpy()]
    # Points are float32 in the output, so allow the rounding of one float.
    assert (chosen <= d.min(axis=1) + 1e-5).all()
    assert set(points["prediction"]) <= set(range(len(centers)))


def test_cluster_sizes_add_up(spark, moves, fit):
    sizes = C.cluster_sizes(fit.assign(moves), fit.centers(spark)).collect()
    assert sorted(r.cluster for r in sizes) == list(range(len(C.centers_of(fit.model))))
    assert sum(r.points for r in sizes) == moves.count()


def test_unscaled_centres_and_views(spark, moves, fit):
    unscaled = C.unscale_centers(fit.centers(spark), fit.ranges).collect()
    scaled = {r.cluster: r for r in fit.centers(spark).collect()}
    for r in unscaled:
        for c in C.FEATURES:
            lo, hi = fit.ranges[c]
            assert lo - 1e-9 <= r[c] <= hi + 1e-9
            assert math.isclose(r[c], lo + scaled[r.cluster][c] * (hi - lo), rel_tol=1e-12, abs_tol=1e-9)
    views = C.feature_pairs(fit.centers(spark)).collect()
    assert len(views) == 3 * len(scaled)
    for v in views:
        x, y = {"centipawns_elo": ("Centipawns", "WhiteElo"), "centipawns_time": ("Centipawns", "ThinkingTime"),
                "time_elo": ("ThinkingTime", "WhiteElo")}[v.view]
        assert (v.x, v.y) == (scaled[v.label][x], scaled[v.label][y])


def test_cluster_members_filter(spark, moves, fit):
    points = fit.points(moves).cache()
    members = R.cluster_members(points, 0, (0.45, 0.55))
    brute = points.filter((F.col("prediction") == 0) & (F.col("scaled_ThinkingTime") >= 0.45)
                          & (F.col("scaled_ThinkingTime") <= 0.55))
    assert sorted(map(tuple, members.collect())) == sorted(map(tuple, brute.collect()))
    assert R.cluster_members(points, 0, None).count() == points.filter("prediction = 0").count()


def test_mover_rating_clustering(spark, sf001):
    centers = cluster_job.cluster_moves_by_mover_rating(spark, sf001).collect()
    assert 1 <= len(centers) <= 10
    assert sorted(r.cluster for r in centers) == list(range(len(centers)))
    for r in centers:
        assert all(0.0 <= r[c] <= 1.0 for c in ("MoverElo", "Centipawns", "ThinkingTime"))


def test_sample_is_seeded_and_bounded(spark, sf001):
    moves = read_moves(spark, table_path(sf001, "moves"))
    one = sample_table(moves.repartition(1), 0.01, 7).collect()
    many = sample_table(moves.repartition(7), 0.01, 7).collect()
    assert sorted(map(str, one)) == sorted(map(str, many))
    other = sample_table(moves, 0.01, 8).collect()
    assert sorted(map(str, one)) != sorted(map(str, other))
    n = moves.count()
    bound = 4 * math.sqrt(n * 0.01 * 0.99)
    assert abs(len(one) - n * 0.01) <= bound
    sampled = cluster_job.sample_moves(spark, sf001)
    assert sampled.columns == schemas.MOVES_COLUMNS
    assert abs(sampled.count() - n * 0.001) <= 4 * math.sqrt(n * 0.001 * 0.999)
    # A sub-multiset of the input: no row more often than in moves.
    assert sampled.exceptAll(moves.select(*schemas.MOVES_COLUMNS)).count() == 0


def test_distinct_players_within_five_percent(spark, sf001):
    approx = {r.day: r.players for r in move_job.distinct_players_approx(spark, sf001).collect()}
    records = read_pgn_games(spark, table_path(sf001, "pgn_games"))
    games = G.extract_games(records, keep=("game_seq", "pgn"))
    day = F.try_to_date(F.regexp_extract("pgn", r'(?m)^\[UTCDate "([^"\r\n]*)"\]', 1), "yyyy.MM.dd")
    exact = (games.select(day.alias("day"), F.explode(F.array("White", "Black")).alias("h"))
             .filter(F.col("day").isNotNull() & (F.col("h") != ""))
             .groupBy("day").agg(F.countDistinct("h").alias("n")).collect())
    assert sorted(approx) == sorted(r.day for r in exact)
    for r in exact:
        assert abs(approx[r.day] - r.n) <= 0.05 * r.n


def test_read_result_parts_skips_other_files(spark, tmp_path):
    stats = spark.createDataFrame([(1, "White", 600, 5.0, 9, 1, 2.0), (2, "Black", 900, 7.5, 12, 3, None)],
                                  schemas.THINKING_TIME_STATS)
    out = str(tmp_path / "stats")
    stats.coalesce(1).write.option("header", True).csv(out)
    # Made-up extra files: a non-part CSV with other rows and an empty part.
    (tmp_path / "stats" / "summary.csv").write_text("MoveNumber\n99\n")
    (tmp_path / "stats" / "part-00099-empty.csv").write_text("")
    from pawnstorm.sources.tables import read_result_parts
    back = read_result_parts(spark, out, schemas.THINKING_TIME_STATS)
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, stats.collect()))
    empty = tmp_path / "nothing"
    empty.mkdir()
    (empty / "_SUCCESS").write_text("")
    assert read_result_parts(spark, str(empty), schemas.THINKING_TIME_STATS).count() == 0


def test_reports_share_the_fit_of_the_clustering_job(spark, sf001):
    centres = cluster_job.move_clustering(spark, sf001).orderBy("cluster").collect()
    table = np.array([[r[c] for c in C.FEATURES] for r in centres])
    views = cluster_job.cluster_chart_views(spark, sf001).filter("view = 'time_elo'").collect()
    assert sorted((v.label, v.x, v.y) for v in views) == [
        (r.cluster, r.ThinkingTime, r.WhiteElo) for r in centres]
    points = cluster_job.cluster_move_points(spark, sf001).toPandas()
    xyz = points[["scaled_" + c for c in C.FEATURES]].to_numpy(dtype=np.float64)
    d = ((xyz[:, None, :] - table[None, :, :]) ** 2).sum(axis=2)
    chosen = d[np.arange(len(d)), points["prediction"].to_numpy()]
    assert (chosen <= d.min(axis=1) + 1e-5).all()
    sizes = cluster_job.cluster_sizes(spark, sf001).collect()
    assert sorted(r.cluster for r in sizes) == [r.cluster for r in centres]
    assert sum(r.points for r in sizes) == len(points)


def test_input_fingerprint_follows_the_files(spark, tmp_path):
    out = str(tmp_path / "t")
    spark.range(100).repartition(4).write.parquet(out)
    first = cluster_job.input_fingerprint(spark, spark.read.parquet(out))
    assert cluster_job.input_fingerprint(spark, spark.read.parquet(out)) == first
    spark.range(101).repartition(4).write.mode("overwrite").parquet(out)
    assert cluster_job.input_fingerprint(spark, spark.read.parquet(out)) != first


def test_fits_deal_large_parts_to_more_tasks(spark):
    points = spark.range(0, 1000, 1, 2).select((F.col("id") % 7).alias("x"), "id")
    assert spread_rows(points, 500).rdd.getNumPartitions() == 2
    spread = spread_rows(points, 100)
    sizes = [r["count"] for r in spread.groupBy(F.spark_partition_id()).count().collect()]
    assert len(sizes) == 10 and max(sizes) <= 110
    assert sorted(spread.collect()) == sorted(points.collect())


@pytest.mark.parametrize("job", [lambda m: C.fit_clusters(m.select("WhiteElo", "ThinkingTime"), ["WhiteElo", "ThinkingTime"], k=2, max_iter=1), with_win_chances])
def test_fits_bound_the_rows_of_a_task(spark, sf001, monkeypatch, job):
    asked = []
    for module in (C, win_chances):
        monkeypatch.setattr(module, "spread_rows", lambda df: asked.append(df) or spread_rows(df, 20_000))
    job(read_moves(spark, table_path(sf001, "moves")))
    assert len(asked) == 1


@pytest.fixture
def few_file_parts(spark):
    """Scans that put several files into one part."""
    spark.conf.set(FILE_PARTS, "4")
    yield
    spark.conf.unset(FILE_PARTS)


def _largest_part(df) -> int:
    return df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]


def test_files_are_read_in_small_parts_within_the_block(spark, tmp_path, few_file_parts):
    spark.range(0, 2000, 1, 20).write.parquet(str(tmp_path / "t"))
    rows = spark.read.parquet(str(tmp_path / "t"))
    assert _largest_part(rows) > 150
    with small_file_parts(rows, 150):
        assert _largest_part(rows) <= 150 and rows.count() == 2000
    assert spark.conf.get(FILE_PARTS) == "4" and _largest_part(rows) > 150


@pytest.mark.parametrize("query", [cluster_job.cluster_points_sample, cluster_job.cluster_centers_unscaled,
                                   cluster_job.cluster_moves_by_mover_rating])
def test_fits_read_small_parts_without_a_shuffle(spark, sf001, tmp_path, monkeypatch, few_file_parts, query):
    read_moves(spark, table_path(sf001, "moves")).repartition(20).write.parquet(table_path(str(tmp_path), "moves"))
    fitted = []
    monkeypatch.setattr(C, "small_file_parts", lambda df: small_file_parts(df, 5000))
    monkeypatch.setattr(C, "spread_rows", lambda df: fitted.append(_largest_part(df)) or spread_rows(df, 5000))
    query(spark, str(tmp_path))
    assert len(fitted) == 1 and fitted[0] <= 5000
