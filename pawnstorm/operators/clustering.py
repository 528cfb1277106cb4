"""Min-max scaling and k-means clustering of moves with MLlib.

Scaling is written as plain column arithmetic over one aggregate pass that
finds each feature's range, so the scaled values are exactly
(x - min) / (max - min) (0.5 for a constant feature). K-means runs on the
scaled doubles with MLlib's distributed k-means; the only data the driver
holds are the feature ranges and the k centres.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

from pawnstorm.operators.spreading import small_file_parts, spread_rows

FEATURES = ("WhiteElo", "Centipawns", "ThinkingTime")


def mover_elo() -> Column:
    """The rating of the player who made the move."""
    return F.when(F.col("MoveColor") == "White", F.col("WhiteElo")).otherwise(F.col("BlackElo"))


def with_features(df: DataFrame, features: Mapping[str, Column] | None = None) -> DataFrame:
    """Add derived feature columns (for example ``MoverElo``) as doubles."""
    for name, expr in (features or {}).items():
        df = df.withColumn(name, expr.cast("double"))
    return df


def feature_ranges(df: DataFrame, cols: Sequence[str] = FEATURES) -> dict[str, tuple[float, float]]:
    """Global (min, max) of each feature, found in one aggregate pass."""
    aggs = []
    for c in cols:
        x = F.col(c).cast("double")
        aggs += [F.min(x).alias(f"min_{c}"), F.max(x).alias(f"max_{c}")]
    row = df.agg(*aggs).first()
    return {c: (row[f"min_{c}"], row[f"max_{c}"]) for c in cols}


def scaled(col: str, lo: float | None, hi: float | None) -> Column:
    """(x - lo) / (hi - lo) in double precision, 0.5 when the range is empty."""
    x = F.col(col).cast("double")
    if lo is None or hi is None:
        return F.lit(None).cast("double")
    if hi == lo:
        return F.when(x.isNotNull(), F.lit(0.5))
    return (x - F.lit(float(lo))) / F.lit(float(hi) - float(lo))


def scale_features(df: DataFrame, cols: Sequence[str] = FEATURES,
                   ranges: Mapping[str, tuple[float, float]] | None = None,
                   prefix: str = "scaled_") -> DataFrame:
    """Add ``scaled_<col>`` doubles, min-max scaled by each feature's global range."""
    ranges = ranges or feature_ranges(df, cols)
    for c in cols:
        df = df.withColumn(prefix + c, scaled(c, *ranges[c]))
    return df


def assemble_features(df: DataFrame, cols: Sequence[str] = FEATURES,
                      output: str = "features") -> DataFrame:
    """Pack ``cols`` into one ML vector column; a NULL feature is an error."""
    return VectorAssembler(inputCols=list(cols), outputCol=output).transform(df)


def fit_clusters(df: DataFrame, cols: Sequence[str], k: int = 10, seed: int = 1,
                 max_iter: int = 20) -> PipelineModel:
    """Fit vector assembly and k-means (Euclidean, k-means|| start) on ``cols``.

    A NULL feature is an error, as in MLlib. Fewer than ``k`` distinct points
    give fewer centres. The fitted model assembles the vector itself, so it
    applies to any frame with ``cols``. However large the table is, each task
    holds a bounded number of points.
    """
    assembler = VectorAssembler(inputCols=list(cols), outputCol="features")
    kmeans = KMeans(k=k, seed=seed, maxIter=max_iter, featuresCol="features",
                    predictionCol="prediction")
    points = df.select(*cols)
    with small_file_parts(points):
        return Pipeline(stages=[assembler, kmeans]).fit(spread_rows(points))


def assign_clusters(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Label each row with the number of its nearest centre (``prediction``)."""
    return model.transform(df)


def with_nearest_centre(df: DataFrame, cols: Sequence[str], centres: Sequence[Sequence[float]]) -> DataFrame:
    """Add ``prediction``, the number of the centre nearest to ``cols``; NULL if one of them is NULL.

    Plain column arithmetic over the few centres, so no row leaves the JVM.
    """
    distances = [sum(((F.col(c) - F.lit(float(x))) ** 2 for c, x in zip(cols, centre)), F.lit(0.0)) for centre in centres]
    near = df.withColumn("_distances", F.array(*distances))
    number = F.array_position("_distances", F.array_min("_distances")) - 1
    return near.withColumn("prediction", number.cast("int")).drop("_distances")


def cluster_points(assigned: DataFrame, cols: Sequence[str] = FEATURES,
                   prefix: str = "scaled_", extra: Sequence[str] = ()) -> DataFrame:
    """Scaled features as float columns beside ``prediction``."""
    arr = vector_to_array(F.col("features"), "float32")
    return assigned.select(
        *extra,
        *[arr[i].alias(prefix + c) for i, c in enumerate(cols)],
        F.col("prediction").cast("int").alias("prediction"),
    )


def centers_of(model: PipelineModel) -> list[list[float]]:
    """The fitted centres, in cluster-number order."""
    return [[float(v) for v in c] for c in model.stages[-1].clusterCenters()]


def cluster_centers(spark: SparkSession, model: PipelineModel,
                    names: Sequence[str] = FEATURES) -> DataFrame:
    """The centres as a table numbered from 0, in scaled space under unscaled names."""
    schema = StructType([StructField("cluster", LongType(), False)]
                        + [StructField(n, DoubleType(), True) for n in names])
    rows = [(i, *c) for i, c in enumerate(centers_of(model))]
    return spark.createDataFrame(rows, schema)


def unscale_centers(centers: DataFrame, ranges: Mapping[str, tuple[float, float]],
                    names: Sequence[str] = FEATURES) -> DataFrame:
    """Centres mapped back to feature units: min + c * (max - min); min if constant."""
    cols = [F.col("cluster")]
    for n in names:
        lo, hi = ranges[n]
        cols.append((F.lit(float(lo)) + F.col(n) * F.lit(float(hi) - float(lo))).alias(n))
    return centers.select(*cols)


def cluster_sizes(assigned: DataFrame, centers: DataFrame) -> DataFrame:
    """Rows predicted to each centre, 0 for a centre that got none.

    ``centers`` has at most k rows, so it is broadcast into the join.
    """
    counts = assigned.groupBy(F.col("prediction").cast("bigint").alias("cluster")).agg(
        F.count(F.lit(1)).alias("points")
    )
    return F.broadcast(centers.select("cluster")).join(counts, "cluster", "left").select(
        "cluster", F.coalesce("points", F.lit(0)).cast("bigint").alias("points")
    )


# The three pairwise chart views: (view, x feature, y feature).
CENTER_VIEWS = (
    ("centipawns_elo", "Centipawns", "WhiteElo"),
    ("centipawns_time", "Centipawns", "ThinkingTime"),
    ("time_elo", "ThinkingTime", "WhiteElo"),
)


def feature_pairs(df: DataFrame, label: str = "cluster",
                  views: Sequence[tuple[str, str, str]] = CENTER_VIEWS) -> DataFrame:
    """Three 2-D views of each row as (view, label, x, y), from one scan."""
    structs = [
        F.struct(F.lit(v).alias("view"), F.col(label).cast("bigint").alias("label"),
                 F.col(x).cast("double").alias("x"), F.col(y).cast("double").alias("y"))
        for v, x, y in views
    ]
    return df.select(F.inline(F.array(*structs)))
