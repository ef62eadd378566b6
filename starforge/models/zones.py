"""Cluster postal areas into compact delivery zones."""

from math import ceil

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.sql import DataFrame, SparkSession

from starforge.models.training import feature_vector
from starforge.parallel import run_concurrently
from starforge.quality.places import distinct_points, median_centres
from starforge.session import materialize
from starforge.sources.extracts import Extracts

# K-means converges to a local optimum, so fit with several fixed seeds and keep the best model.
_SEEDS = (1, 2, 3)
_POINTS_PER_TASK = 100_000


def delivery_zones(spark: SparkSession, source: str, num_zones: int = 12) -> DataFrame:
    """Assign each zip's centre to the nearest of `num_zones` k-means centroids, by Euclidean distance in degrees."""
    zip_centres = materialize(
        median_centres(distinct_points(Extracts(spark, source)["raw_geolocation"]))
    )
    zone_structs = ", ".join(
        f"struct(hypot(latitude - {latitude!r}D, longitude - {longitude!r}D) AS distance, {zone} AS zone, "
        f"{latitude!r}D AS zone_latitude, {longitude!r}D AS zone_longitude)"
        for zone, (latitude, longitude) in enumerate(
            sorted(_fit_zone_centres(zip_centres, num_zones)) or [(0.0, 0.0)], 1
        )
    )
    nearest = zip_centres.selectExpr(
        "zip",
        "latitude",
        "longitude",
        f"inline(array(array_min(array({zone_structs}))))",
    )
    return nearest.drop("distance")


def _fit_zone_centres(
    zip_centres: DataFrame, num_zones: int
) -> list[tuple[float, float]]:
    locations = zip_centres.groupBy("latitude", "longitude").count()
    location_count = locations.count()
    if location_count <= num_zones:
        return [(row.latitude, row.longitude) for row in locations.collect()]
    # K-means initialisation depends on partitioning and row order, so make both deterministic.
    partitioned = locations.repartition(
        ceil(location_count / _POINTS_PER_TASK), "latitude", "longitude"
    )
    sorted_locations = partitioned.sortWithinPartitions("latitude", "longitude")
    points = materialize(
        sorted_locations.select("count", feature_vector("latitude", "longitude"))
    )

    def fit(seed: int) -> KMeansModel:
        return KMeans(
            k=num_zones, seed=seed, weightCol="count", maxIter=300, tol=1e-6
        ).fit(points)

    models = run_concurrently(zip_centres.sparkSession, fit, _SEEDS).values()
    best_model = min(
        models,
        key=lambda model: (
            model.summary.clusterSizes.count(0),
            round(model.summary.trainingCost, 6),
        ),
    )
    return [tuple(map(float, centre)) for centre in best_model.clusterCenters()]
