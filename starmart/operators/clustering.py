"""K-means clustering that handles empty inputs and inputs with too few distinct points."""

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Convergence threshold on centroid movement. Assumes features are roughly unit scale.
_TOLERANCE = 0.02


def assign_clusters(
    points: DataFrame, output_col: str, k: int, weight: str | None = None
) -> DataFrame:
    """Cluster rows by ``features`` into ``output_col``. Too few distinct points yield fewer than ``k`` clusters."""
    features_hash = F.xxhash64("features")
    first_row = points.select(features_hash).first()
    if first_row is None or points.filter(features_hash != first_row[0]).isEmpty():
        return points.withColumn(output_col, F.lit(0))

    # Use the row solver: the block solver fails if there are fewer distinct points than clusters.
    k_means = KMeans(
        k=k, seed=1, maxIter=30, tol=_TOLERANCE, predictionCol=output_col, solver="row"
    )
    return (
        (k_means.setWeightCol(weight) if weight else k_means)
        .fit(points)
        .transform(points)
    )
