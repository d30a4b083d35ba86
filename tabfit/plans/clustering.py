"""K-means jobs over the ``points`` and ``embeddings`` tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.evaluation import ClusteringEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabfit.functions import all_present
from tabfit.operators.features import assemble_features
from tabfit.operators.metrics import assign_clusters, cluster_sizes
from tabfit.operators.models import cluster_centres, fit_kmeans
from tabfit.sources import cache_table, read_table

SEED = 5043
COORDINATES = ["x", "y", "z"]
EMBEDDING_SIZE = 64


def complete_points(spark: SparkSession, base_dir: str) -> DataFrame:
    """Points with no null or NaN coordinate."""
    df = read_table(spark, base_dir, "points")
    return df.filter(all_present(df, COORDINATES))


def _point_model(spark: SparkSession, base_dir: str, k: int = 3):
    points = complete_points(spark, base_dir)
    model = fit_kmeans(assemble_features(points, COORDINATES), k=k, max_iter=20, seed=SEED)
    return points, cluster_centres(model)


def point_clusters(spark: SparkSession, base_dir: str) -> DataFrame:
    """Three k-means centres with their size and within-cluster sum of squares.

    Sizes and costs are recomputed at the final centres (nearest centre,
    ties to the lower number), not taken from the fit's last iteration.
    """
    points, centres = _point_model(spark, base_dir)
    assigned = assign_clusters(points, centres, cols=COORDINATES)
    return cluster_sizes(assigned, centres, with_coordinates=True)


def point_assignments(spark: SparkSession, base_dir: str) -> DataFrame:
    """Nearest fitted centre and squared distance of every complete point."""
    points, centres = _point_model(spark, base_dir)
    return assign_clusters(points, centres, cols=COORDINATES).select(
        "point_id", "cluster", "sq_distance"
    )


def cluster_count_choice(spark: SparkSession, base_dir: str, counts: Sequence[int] = range(2, 9)) -> DataFrame:
    """Cost and silhouette of the points for each number of clusters, and which number to choose.

    The highest silhouette (on squared distances) is chosen, ties to the
    smaller number. Points that all coincide have silhouette 0. Without points
    nothing is chosen and both measures are null.
    """
    evaluator = ClusteringEvaluator(predictionCol="cluster", distanceMeasure="squaredEuclidean")
    found = []
    with cache_table(assemble_features(complete_points(spark, base_dir), COORDINATES)) as points:
        rows = points.count()
        for k in counts if rows else ():
            centres = cluster_centres(fit_kmeans(points, k=k, max_iter=20, seed=SEED))
            assigned = assign_clusters(points, centres, cols=COORDINATES)
            cost, used = assigned.agg(F.sum("sq_distance"), F.count_distinct("cluster")).first()
            found.append((k, rows, cost, evaluator.evaluate(assigned) if used > 1 else 0.0))
    best = max(found, key=lambda row: (row[3], -row[0]), default=None)
    return spark.createDataFrame(
        [(*row, row is best) for row in found] or [(k, 0, None, None, False) for k in counts],
        "k int, points bigint, cost double, silhouette double, chosen boolean",
    )


def usable_embeddings(spark: SparkSession, base_dir: str, size: int = EMBEDDING_SIZE) -> DataFrame:
    """Embeddings of the expected length with no null or NaN element, as doubles."""
    df = read_table(spark, base_dir, "embeddings")
    vec = F.transform(F.col("embedding"), lambda x: x.cast("double"))
    ok = (
        F.col("embedding").isNotNull()
        & (F.size("embedding") == F.lit(size))
        & ~F.exists("embedding", lambda x: x.isNull() | F.isnan(x))
    )
    return df.filter(ok).select("vec_id", vec.alias("vector"))


def embedding_clusters(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """Ten k-means clusters of stored embeddings: size and cost at the final centres."""
    vectors = usable_embeddings(spark, base_dir)
    model = fit_kmeans(
        vectors.select(array_to_vector("vector").alias("features")), k=k, max_iter=20, seed=SEED
    )
    centres = cluster_centres(model)
    assigned = assign_clusters(vectors, centres, vector="vector")
    return cluster_sizes(assigned, centres)
