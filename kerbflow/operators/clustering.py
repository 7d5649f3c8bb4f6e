"""K-means for datasets where iterating over every point is too expensive."""

import math
from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from kerbflow.functions.arithmetic import has_multiple_values
from kerbflow.functions.geo import Position
from kerbflow.operators.reuse import checkpointed

Centre = tuple[float, float]

_SUMMARY_CELLS_PER_DEGREE = 500
_SEED = 1
_MAX_PASSES = 100
# To converge, a centre must also be this close to its mean, relative to the cluster's RMS distance.
_RELATIVE_TOLERANCE = 0.2


def cluster_points(points: DataFrame, n_clusters: int, tolerance: float) -> DataFrame:
    """Find cluster centres, each within ``tolerance`` degrees of the mean of its assigned points.

    Returns ``n_clusters`` rows, or one per distinct position if there are fewer. The columns
    are ``cluster_no`` (from 1, west to east), ``longitude``, ``latitude``, ``points`` and
    ``squared_error``.

    Most iterations run on the weighted centroids of small grid cells. Full passes over the points
    then refine and evaluate the result; one is usually enough.
    """
    centres = _initial_centres(points, n_clusters, tolerance)
    for _ in range(_MAX_PASSES):
        stats_df = checkpointed(_compute_cluster_stats(points, sorted(set(centres))))
        cluster_stats = stats_df.collect()
        centres = _update_centres(cluster_stats, n_clusters)
        if _has_converged(cluster_stats, len(centres), tolerance):
            return stats_df.select(
                "cluster_no", "longitude", "latitude", "points", "squared_error"
            )
    raise RuntimeError(f"the centres haven't settled after {_MAX_PASSES} passes")


def _initial_centres(
    points: DataFrame, n_clusters: int, tolerance: float
) -> list[Centre]:
    centroid = array_to_vector(F.array(F.avg("longitude"), F.avg("latitude")))
    cells = checkpointed(
        points.groupBy(*Position.of_row().cell(_SUMMARY_CELLS_PER_DEGREE)).agg(
            centroid.alias("features"), F.count("*").alias("points")
        )
    )
    if min(n_clusters, cells.count()) < 2:
        # A single centre is assigned every point wherever it starts; later passes split it.
        return [(0.0, 0.0)]
    kmeans = KMeans(
        k=n_clusters,
        weightCol="points",
        tol=tolerance / 2,
        maxIter=_MAX_PASSES,
        seed=_SEED,
    )
    return [tuple(centre.tolist()) for centre in kmeans.fit(cells).clusterCenters()]


def _compute_cluster_stats(points: DataFrame, centres: Sequence[Centre]) -> DataFrame:
    """Aggregate points by nearest centre, omitting empty clusters. Ties go to the lower index."""
    position = Position.of_row()
    distances = {
        f"to_{n}": position.squared_distance(*centre)
        for n, centre in enumerate(centres, 1)
    }
    nearest = [
        F.when(F.col(name) == F.col("error"), n) for n, name in enumerate(distances, 1)
    ]
    assigned = (
        points.withColumns(distances)
        .withColumn("error", F.least(*distances, F.lit(math.inf)))
        .withColumn("cluster_no", F.coalesce(*nearest))
    )
    longitudes, latitudes = (F.lit(list(values)) for values in zip(*centres))
    return assigned.groupBy("cluster_no").agg(
        F.element_at(longitudes, F.col("cluster_no")).alias("longitude"),
        F.element_at(latitudes, F.col("cluster_no")).alias("latitude"),
        F.count("*").alias("points"),
        F.sum("error").alias("squared_error"),
        F.array(*map(F.avg, position)).alias("mean"),
        F.array(*map(F.min, position)).alias("low"),
        F.array(*map(F.max, position)).alias("high"),
        (has_multiple_values("longitude") | has_multiple_values("latitude")).alias(
            "divisible"
        ),
    )


def _update_centres(cluster_stats: Sequence[Row], n_clusters: int) -> list[Centre]:
    """Move each centre to its mean, splitting the highest-error clusters if there are too few."""
    centres: list[Centre] = []
    n_missing = n_clusters - len(cluster_stats)
    for cluster in sorted(
        cluster_stats, key=lambda row: (-row.squared_error, row.cluster_no)
    ):
        if not cluster.divisible:
            centres.append(tuple(cluster.low))
        elif n_missing > 0:
            centres.extend(_split_cluster(cluster))
            n_missing -= 1
        else:
            centres.append(tuple(cluster.mean))
    return centres


def _split_cluster(cluster: Row) -> list[Centre]:
    """Return two centres, one at each end of the longer axis of the cluster's bounding box."""
    (west, south), (east, north), (longitude, latitude) = (
        cluster.low,
        cluster.high,
        cluster.mean,
    )
    if east - west >= north - south:
        return [(west, latitude), (east, latitude)]
    return [(longitude, south), (longitude, north)]


def _has_converged(
    cluster_stats: Sequence[Row], n_expected: int, tolerance: float
) -> bool:
    if sorted(row.cluster_no for row in cluster_stats) != list(
        range(1, n_expected + 1)
    ):
        return False
    return all(_is_centred(cluster, tolerance) for cluster in cluster_stats)


def _is_centred(cluster: Row, tolerance: float) -> bool:
    if not cluster.divisible:
        return cluster.squared_error == 0
    rms_distance = math.sqrt(cluster.squared_error / cluster.points)
    offset = math.dist((cluster.longitude, cluster.latitude), cluster.mean)
    return offset <= min(tolerance, _RELATIVE_TOLERANCE * rms_distance)
