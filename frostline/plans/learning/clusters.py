"""Cluster containers by their mean sensor values using k-means.

Clusters are initialized as equal-sized buckets ordered by temperature. Unlike random initialization,
this is deterministic and never does worse than the temperature buckets alone. Spark ML's k-means
does not accept initial centroids, so the algorithm is implemented here.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count_if,
    desc,
    expr,
    lit,
    stddev_pop,
    struct,
)

from frostline.functions.columns import all_not_null
from frostline.operators.ranking import asc_nulls_last, add_global_row_number
from frostline.sources.tables import RAW_TELEMETRY, SENSOR_COLUMNS

PROFILE_COLUMNS = ("avg_temp_c", "avg_humidity_pct", "avg_vibration_g")
DEFAULT_CONVERGENCE_TOLERANCE = 0.005

_STANDARDIZED_COLUMNS = [f"{name}_standardized" for name in PROFILE_COLUMNS]
# Relative tolerance below which differences between means are treated as floating-point error.
_EPSILON = 1e-12

Centroids = dict[int, tuple[float, ...]]


def build_condition_profiles(readings: DataFrame) -> DataFrame:
    """Compute mean sensor values per container, excluding readings with any null sensor value."""
    means = [
        avg(s).alias(name)
        for s, name in zip(SENSOR_COLUMNS, PROFILE_COLUMNS, strict=True)
    ]
    complete_readings = readings.filter(all_not_null("container_id", *SENSOR_COLUMNS))
    return complete_readings.groupBy("container_id").agg(*means)


def _standardize(profiles: DataFrame) -> tuple[DataFrame, int]:
    """Return the profiles with standardized feature columns added, and the container count."""
    moments = [struct(avg(name), stddev_pop(name)) for name in PROFILE_COLUMNS]
    [(count, *stats)] = profiles.agg(F.count("*"), *moments).collect()
    features = {}
    for feature, name, (mean, stddev) in zip(
        _STANDARDIZED_COLUMNS, PROFILE_COLUMNS, stats, strict=True
    ):
        has_variance = count and stddev > _EPSILON * abs(mean)
        features[feature] = (col(name) - mean) / stddev if has_variance else lit(0.0)
    return profiles.withColumns(features), count


def _equal_size_bucket(count: int, num_buckets: int) -> Column:
    """Split the 1-based row number `place` into near-equal buckets, with larger buckets first."""
    size, remainder = divmod(count, num_buckets)
    upper_bounds = [
        bucket * size + min(bucket, remainder) for bucket in range(1, num_buckets)
    ]
    return sum(((col("place") > bound).cast("int") for bound in upper_bounds), lit(0))


def _nearest_centroid(centroids: Centroids) -> Column:
    """Return a struct with the nearest centroid's squared `distance` and `cluster` ID."""
    candidates = []
    for cluster, centroid in centroids.items():
        squared_diffs = [
            f"pow({feature} - ({value!r}D), 2)"
            for feature, value in zip(_STANDARDIZED_COLUMNS, centroid)
        ]
        candidates.append(
            f"struct({' + '.join(squared_diffs)} AS distance, {cluster} AS cluster)"
        )
    return expr(f"array_min(array({', '.join(candidates)}))")


def _compute_centroids(
    points: DataFrame, assignment: Column, prev_assignment: Column
) -> tuple[Centroids, int]:
    """Return the centroid of each non-empty cluster and the number of reassigned containers."""
    cluster_stats = (
        points.groupBy(assignment.alias("cluster"))
        .agg(
            count_if(assignment != prev_assignment).alias("moved"),
            *[avg(feature) for feature in _STANDARDIZED_COLUMNS],
        )
        .collect()
    )
    return {row.cluster: tuple(row[2:]) for row in cluster_stats}, sum(
        row.moved for row in cluster_stats
    )


def _reseed_empty_clusters(
    points: DataFrame, centroids: Centroids, num_clusters: int
) -> Centroids:
    """Reseed each empty cluster with the point farthest from its nearest centroid."""
    centroids = dict(centroids)
    for cluster in sorted(set(range(num_clusters)) - set(centroids)):
        distances = points.withColumn(
            "distance", _nearest_centroid(centroids)["distance"]
        )
        farthest = distances.orderBy(desc("distance"), "place").first()
        if farthest.distance > _EPSILON**2:
            centroids[cluster] = tuple(
                farthest[feature] for feature in _STANDARDIZED_COLUMNS
            )
    return centroids


def cluster_profiles(
    profiles: DataFrame,
    num_clusters: int = 4,
    settled_share: float = DEFAULT_CONVERGENCE_TOLERANCE,
) -> DataFrame:
    """Assign each container a k-means `cluster`, using one centroid aggregation per iteration."""
    temperature_order = asc_nulls_last("avg_temp_c", "container_id")
    points, count = _standardize(
        add_global_row_number(profiles, temperature_order, "place")
    )
    assignment = _equal_size_bucket(count, num_clusters)
    centroids, _ = _compute_centroids(points, assignment, assignment)
    while centroids:
        reseeded_centroids = _reseed_empty_clusters(points, centroids, num_clusters)
        next_assignment = _nearest_centroid(reseeded_centroids)["cluster"]
        next_centroids, num_reassigned = _compute_centroids(
            points, next_assignment, assignment
        )
        if num_reassigned <= settled_share * count and reseeded_centroids == centroids:
            break
        assignment = next_assignment
        centroids = next_centroids
    return points.select(*profiles.columns, assignment.alias("cluster"))


def container_condition_clusters(
    spark: SparkSession,
    data_dir: str,
    settled_share: float = DEFAULT_CONVERGENCE_TOLERANCE,
) -> DataFrame:
    """Cluster containers by mean temperature, humidity and vibration for maintenance planning.

    `settled_share` is the convergence tolerance: iteration stops once at most this fraction of
    containers would be reassigned. Set it to 0 to run until no assignments change.
    """
    profiles = build_condition_profiles(RAW_TELEMETRY.read(spark, data_dir))
    return cluster_profiles(profiles, settled_share=settled_share)
