"""Lloyd's k-means with a given initial cluster assignment.

MLlib's k-means uses a random initialization that depends on how the rows are partitioned. An
explicit initial assignment makes the result reproducible, and never worse than that assignment.
Each iteration is a single aggregation that returns one row per cluster.
"""

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tillbook.functions.labels import constant, make_struct

Centres = list[list[float] | None]

# Round centroids to this many decimal places so that summation order cannot affect assignments.
_DIGITS = 13


def k_means(
    df: DataFrame,
    vector_column: str,
    dimensions: int,
    start: Column,
    k: int,
    tolerance: float = 0.002,
    max_steps: int = 500,
) -> DataFrame:
    """Add each row's zero-based ``cluster`` and its ``distance`` to that cluster's centroid.

    ``start`` gives each row's initial cluster. The algorithm converges when the fraction of rows
    closer to another centroid is at most ``tolerance``. ``df`` is scanned once per iteration.
    Raises ``RuntimeError`` if it does not converge within ``max_steps`` iterations.
    """
    point = F.col(vector_column)
    assignment = start.cast("int")
    cluster_stats = _compute_cluster_stats(
        df, point, dimensions, assignment, assignment, F.lit(0.0)
    )
    for _ in range(max_steps):
        distances = _distances(point, _reseed_empty_clusters(cluster_stats, k))
        min_distance = F.array_min(distances)
        nearest_cluster = (F.array_position(distances, min_distance) - 1).cast("int")
        next_stats = _compute_cluster_stats(
            df, point, dimensions, nearest_cluster, assignment, min_distance
        )
        n_reassigned, n_rows = (
            sum(row[name] for row in next_stats) for name in ("moved", "size")
        )
        if n_reassigned <= tolerance * n_rows and (
            len(cluster_stats) == k or not _farthest_points(next_stats)
        ):
            break
        assignment = nearest_cluster
        cluster_stats = next_stats
    else:
        raise RuntimeError(f"The clusters have not settled after {max_steps} steps")
    centroid_distance = _distances(point, _cluster_means(cluster_stats, k))[
        F.col("cluster")
    ]
    return df.withColumn("cluster", assignment).withColumn(
        "distance", centroid_distance
    )


def _distances(point: Column, centroids: Centres) -> Column:
    """Return the Euclidean distance from ``point`` to each centroid, or null for a missing one."""

    def euclidean_distance(centroid: Column) -> Column:
        squared_diffs = F.zip_with(point, centroid, lambda a, b: (a - b) * (a - b))
        return F.sqrt(F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x))

    return F.transform(constant(centroids, "array<array<double>>"), euclidean_distance)


def _compute_cluster_stats(
    df: DataFrame,
    point: Column,
    dimensions: int,
    assignment: Column,
    previous_assignment: Column,
    distance: Column,
) -> list[Row]:
    """Collect each cluster's size, mean, count of newly assigned rows and farthest point."""
    assigned_df = df.select(
        point.alias("point"),
        assignment.alias("cluster"),
        previous_assignment.alias("before"),
        distance.alias("distance"),
    )
    return (
        assigned_df.groupBy("cluster")
        .agg(
            F.count("*").alias("size"),
            F.count_if(F.col("cluster") != F.col("before")).alias("moved"),
            F.array(*(F.avg(F.col("point")[axis]) for axis in range(dimensions))).alias(
                "mean"
            ),
            F.max(make_struct(distance=F.col("distance"), point=F.col("point"))).alias(
                "remotest"
            ),
        )
        .collect()
    )


def _cluster_means(cluster_stats: list[Row], k: int) -> Centres:
    means = {row.cluster: row.mean for row in cluster_stats}
    return [means.get(cluster) for cluster in range(k)]


def _farthest_points(cluster_stats: list[Row]) -> list[list[float]]:
    """Return the farthest point of each cluster whose points differ, by ascending distance."""
    farthest = sorted(row.remotest for row in cluster_stats)
    return [point for distance, point in farthest if distance > 10 ** (2 - _DIGITS)]


def _reseed_empty_clusters(cluster_stats: list[Row], k: int) -> Centres:
    """Return rounded centroids, reseeding empty clusters from the farthest points."""
    seeds = _farthest_points(cluster_stats)
    centroids = (
        mean or (seeds.pop() if seeds else None)
        for mean in _cluster_means(cluster_stats, k)
    )
    return [
        centroid and [round(value, _DIGITS) for value in centroid]
        for centroid in centroids
    ]
