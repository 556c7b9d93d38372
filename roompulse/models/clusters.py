"""Cluster rooms into climate types by mean temperature, temperature variability and mean humidity."""

from concurrent.futures import ThreadPoolExecutor

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, avg, col, count, lit, stddev_pop

from roompulse.schemas import ROOM
from roompulse.sources.folders import saved

FEATURES = ["temperature", "spread", "humidity"]


def cluster_rooms_by_climate(
    readings: DataFrame, n_clusters: int = 4, restarts: int = 4
) -> DataFrame:
    """Return each room's features and ``cluster`` from the best of several k-means runs on standardised features."""
    rooms = saved(
        readings.groupBy(*ROOM)
        .agg(
            avg("temperature").alias("temperature"),
            stddev_pop("temperature").alias("spread"),
            avg("humidity").alias("humidity"),
        )
        .dropna()
    )
    n_rooms, means, stddevs = rooms.agg(
        count("*"), array(*map(avg, FEATURES)), array(*map(stddev_pop, FEATURES))
    ).first()
    if n_rooms < 2:
        return rooms.withColumn("cluster", lit(0))

    # Zero out near-constant features so that floating-point noise is not scaled up to unit variance.
    scaled_features = [
        (col(name) - mean) / stddev if stddev > 1e-12 * abs(mean) else lit(0.0)
        for name, mean, stddev in zip(FEATURES, means, stddevs)
    ]
    points = rooms.withColumn("features", array_to_vector(array(*scaled_features)))

    def fit(seed: int) -> KMeansModel:
        return KMeans(
            k=n_clusters,
            seed=seed,
            initSteps=n_clusters,
            maxIter=300,
            predictionCol="cluster",
        ).fit(points)

    with ThreadPoolExecutor(restarts) as pool:
        best_model = min(
            pool.map(fit, range(restarts)), key=lambda model: model.summary.trainingCost
        )
    return best_model.transform(points).drop("features")
