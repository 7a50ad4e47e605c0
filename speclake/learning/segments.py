"""Market segmentation of devices by price, battery capacity and display height, using deterministic k-means.

Spark ML samples its initial centroids per partition, so its clusters depend on how the input is partitioned. This
implementation samples by hashing the points and uses exact sums, which makes every step reproducible.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from speclake.catalogue.devices import filter_identified_devices, recency_key
from speclake.functions.values import quantize, random_key
from speclake.operators.sampling import DEFAULT_SEED
from speclake.schemas import DEVICE_KEY
from speclake.session import create_local_table
from speclake.sources.scratch import materialize, release

FEATURE_COLUMNS = ("price_rupees", "battery_capacity", "display_height")

# Restarts share each pass over the data, until all centroids of the best one move less than `TOLERANCE` std deviations.
STARTS, MAX_STEPS, TOLERANCE = 6, 50, 0.02

Centroids = dict[int, list[list[float]]]


def cluster_devices(
    devices: DataFrame, segments: int = 5, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Assign each device a 1-based `segment` by k-means on the standardized logs of its latest `FEATURE_COLUMNS`."""
    points = _build_feature_vectors(devices)
    weighted_points = materialize(
        points.groupBy("point").agg(F.count("*").alias("weight"))
    )
    centroids = (
        []
        if weighted_points.isEmpty()
        else _run_lloyd_iterations(
            weighted_points, _init_centroids(weighted_points, segments, seed)
        )
    )
    release(weighted_points)
    return _assign_nearest_centroid(points, {0: sorted(centroids)}).select(
        *DEVICE_KEY, "segment"
    )


def _init_centroids(points: DataFrame, k: int, seed: int) -> Centroids:
    """Initialize each restart with k-means++, sampling points in proportion to squared distance from its centroids."""
    centroids: Centroids = {restart: [] for restart in range(STARTS)}
    uniform = (
        F.shiftrightunsigned(
            random_key(seed, "centre", "start", F.size("centres"), "point"), 12
        )
        + 0.5
    ) / 2.0**52
    sampling_weight = F.col("weight") * F.coalesce("distance", F.lit(1.0))
    sampled_point = F.max_by("point", sampling_weight / -F.log(uniform))
    for _ in range(k):
        for restart, point in (
            _assign_nearest_centroid(points, centroids)
            .where(sampling_weight > 0)
            .groupBy("start")
            .agg(sampled_point)
            .collect()
        ):
            centroids[restart].append(point)
    return centroids


def _run_lloyd_iterations(points: DataFrame, centroids: Centroids) -> list[list[float]]:
    """Run Lloyd's algorithm for all restarts at once and return the centroids with the lowest final cost."""
    weight = F.col("weight")
    mean = F.array(
        *[
            F.sum(F.col("point")[axis] * weight) / F.sum(weight)
            for axis in range(len(FEATURE_COLUMNS))
        ]
    )
    cost = F.sum(quantize(F.col("distance"), 20) * weight)
    for _ in range(MAX_STEPS):
        costs = dict.fromkeys(centroids, 0.0)
        max_shifts = dict.fromkeys(centroids, 0.0)
        clusters = (
            _assign_nearest_centroid(points, centroids)
            .groupBy("start", "segment")
            .agg(mean, cost)
        )
        for restart, segment, centroid, cluster_cost in clusters.collect():
            costs[restart] += cluster_cost
            max_shifts[restart] = max(
                max_shifts[restart],
                math.dist(centroid, centroids[restart][segment - 1]),
            )
            centroids[restart][segment - 1] = centroid
        best_restart = min(costs, key=costs.get)
        if max_shifts[best_restart] < TOLERANCE:
            break
    return centroids[best_restart]


def _assign_nearest_centroid(points: DataFrame, centroids: Centroids) -> DataFrame:
    """Return one row per point and `start`, with the nearest centroid's index (`segment`) and squared `distance`."""

    def squared_distance(centroid: Column) -> Column:
        return sum(
            (centroid[axis] - F.col("point")[axis]) ** 2
            for axis in range(len(FEATURE_COLUMNS))
        )

    centroids_df = create_local_table(
        points.sparkSession,
        centroids.items(),
        "start int, centres array<array<double>>",
    )
    joined = points.withColumn("start", F.explode(F.lit(list(centroids)))).join(
        F.broadcast(centroids_df), "start"
    )
    with_distances = joined.withColumn(
        "distances", F.transform("centres", squared_distance)
    )
    min_distance = F.array_min("distances")
    return with_distances.withColumns(
        {
            "distance": min_distance,
            "segment": F.array_position("distances", min_distance).cast("int"),
        }
    )


def _build_feature_vectors(devices: DataFrame) -> DataFrame:
    """Build a `point` for each device with positive `FEATURE_COLUMNS`: their logs, scaled to mean 0 and variance 1."""
    valid_devices = filter_identified_devices(devices).where(
        " AND ".join(f"{name} > 0" for name in FEATURE_COLUMNS)
    )
    log_features = F.struct(
        *[quantize(F.log(name), 20).alias(name) for name in FEATURE_COLUMNS]
    )
    latest = valid_devices.groupBy(*DEVICE_KEY).agg(
        F.max_by(log_features, recency_key()).alias("logs")
    )
    latest = materialize(latest.select(*DEVICE_KEY, "logs.*"))
    means = latest.agg(*map(F.avg, FEATURE_COLUMNS)).first()
    centred = [
        F.col(name) - (mean or 0.0) for name, mean in zip(FEATURE_COLUMNS, means)
    ]
    variances = latest.agg(
        *[F.avg(quantize(value * value, 20)) for value in centred]
    ).first()
    scaled = [
        value * (variance**-0.5 if variance else 0.0)
        for value, variance in zip(centred, variances)
    ]
    return latest.select(
        *DEVICE_KEY, F.array(*[quantize(value, 20) for value in scaled]).alias("point")
    )
