"""Exact k-nearest neighbour search for low-dimensional vectors, without an all-pairs comparison.

The space is recursively partitioned into cells of bounded size, as in a k-d tree (Friedman, Bentley
and Finkel, 1977). Each query point first searches its own cell, which gives an upper bound on the
distance to its true neighbours. It then searches only the other cells within that radius. Splits
are stored as DataFrames and the tree is traversed with joins, so the search stays distributed.
"""

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.labels import make_struct
from tillbook.operators.joins import lookup, salt_join_inputs
from tillbook.operators.skew import plan_salting, estimate_group_sizes
from tillbook.sources.scratch import materialize

CELL_POINTS = 1_024

# The root is cell 1, and the children of cell c are 4c to 4c + 3.
_ROOT, _FAN_OUT = 1, 4
_CHUNK_ROWS = 128
_ROUNDING_MARGIN = 1 + 1e-9


def nearest_neighbours(
    df: DataFrame,
    key: str,
    vector_col: str,
    dimensions: int,
    k: int,
    cell_points: int = CELL_POINTS,
) -> DataFrame:
    """Return each key's ``k`` nearest neighbours as ``ordinal``, ``peer_id`` and ``distance``.

    Keys must be unique, and self-matches are excluded. Distance is Euclidean, with ties broken by
    ascending key.
    """
    vectors = materialize(
        df.select(F.col(key).alias("id"), F.col(vector_col).alias("at")), "vectors"
    )
    # Keys with identical vectors share their k + 1 nearest points, including themselves. So query
    # once per distinct vector, and keep only its k + 1 smallest keys as neighbour candidates.
    wanted = k + 1
    duplicate_rank = F.row_number().over(Window.partitionBy("at").orderBy("id"))
    candidates = vectors.withColumn("twin", duplicate_rank).where(
        F.col("twin") <= wanted
    )
    points, levels = _partition_into_cells(
        candidates, dimensions, max(cell_points, _FAN_OUT * wanted)
    )
    queries = points.where(F.col("twin") == 1).drop("twin")
    infinity = F.lit(float("inf"))

    own_cell_matches = materialize(
        _search_cells(queries.withColumn("radius", infinity), points, wanted), "peers"
    )
    search_radius = F.when(F.count("*") == wanted, F.max("distance")).otherwise(
        infinity
    )
    radii = own_cell_matches.groupBy("id").agg(search_radius.alias("radius"))
    cross_cell_queries = _cells_within_radius(
        queries.join(radii, "id"), levels, dimensions
    )
    matches = own_cell_matches.unionByName(
        _search_cells(cross_cell_queries, points, wanted)
    )

    distance_rank = F.row_number().over(
        Window.partitionBy("id").orderBy("distance", "peer_id")
    )
    nearest = (
        matches.withColumn("closeness", distance_rank)
        .where(F.col("closeness") <= wanted)
        .groupBy("id")
        .agg(
            F.sort_array(F.collect_list(F.struct("distance", "peer_id"))).alias("peers")
        )
        .join(queries, "id")
        .select("at", "peers")
    )
    neighbours = F.slice(
        F.filter("peers", lambda peer: peer["peer_id"] != F.col("id")), 1, k
    )
    return (
        lookup(vectors, materialize(nearest, "nearest"), ["at"])
        .select(F.col("id").alias(key), F.posexplode(neighbours).alias("place", "peer"))
        .select(
            key, (F.col("place") + 1).alias("ordinal"), "peer.peer_id", "peer.distance"
        )
    )


def _axis_coordinate() -> Column:
    return F.col("at")[F.col("axis")]


def _partition_into_cells(
    points: DataFrame, dimensions: int, cell_points: int
) -> tuple[DataFrame, list[DataFrame]]:
    """Assign each point a ``cell``; also return each level's split ``axis`` and ``cuts`` by cell."""
    split_quantiles = [i / _FAN_OUT for i in range(1, _FAN_OUT)]
    axis_stats = (
        make_struct(
            spread=F.stddev_pop(F.col("at")[axis]),
            axis=axis,
            cuts=F.percentile_approx(F.col("at")[axis], split_quantiles, 100),
        )
        for axis in range(dimensions)
    )
    widest_axis = F.array_max(F.array(*axis_stats))
    # Hash points on a split boundary to either side, so that ties cannot keep a cell oversized.
    first_child = F.size(F.filter("cuts", lambda split: split < _axis_coordinate()))
    last_child = F.size(F.filter("cuts", lambda split: split <= _axis_coordinate()))
    child = (
        F.col("cell") * _FAN_OUT
        + first_child
        + F.pmod(F.xxhash64("id", "cell"), last_child - first_child + 1)
    )
    next_cell = F.when(F.col("cuts").isNull(), F.col("cell")).otherwise(child)

    points = points.withColumn("cell", F.lit(_ROOT).cast("bigint"))
    levels = []
    while (
        not points.groupBy("cell").count().where(F.col("count") > cell_points).isEmpty()
    ):
        splits = (
            points.groupBy("cell")
            .agg(F.count("*").alias("size"), widest_axis.alias("widest"))
            .where(F.col("size") > cell_points)
            .select("cell", "widest.axis", "widest.cuts")
        )
        levels.append(materialize(splits, "cuts"))
        reassigned = lookup(points, levels[-1], ["cell"]).withColumn("cell", next_cell)
        points = materialize(reassigned.select(*points.columns), "cells")
    return points, levels


def _cells_within_radius(
    queries: DataFrame, levels: Sequence[DataFrame], dimensions: int
) -> DataFrame:
    """Return one row per query point and cell within its ``radius``, excluding its own cell.

    ``gaps`` holds the distance from the query point to the current cell along each axis.
    """
    child_index = F.col("part")
    axis_gap = F.greatest(
        F.get("cuts", child_index - 1) - _axis_coordinate(),
        _axis_coordinate() - F.get("cuts", child_index),
    )
    updated_gaps = F.transform(
        "gaps",
        lambda gap, axis: F.greatest(gap, F.when(axis == F.col("axis"), axis_gap)),
    )
    distance = F.sqrt(F.aggregate("gaps", F.lit(0.0), lambda acc, gap: acc + gap * gap))
    child_indices = F.when(F.col("cuts").isNotNull(), F.lit(list(range(_FAN_OUT))))

    frontier = queries.withColumns(
        {
            "home": F.col("cell"),
            "cell": F.lit(_ROOT).cast("bigint"),
            "gaps": F.array_repeat(F.lit(0.0), dimensions),
        }
    )
    for splits in levels:
        next_frontier = (
            lookup(frontier, splits, ["cell"])
            .withColumn("part", F.explode_outer(child_indices))
            .withColumn("gaps", updated_gaps)
            .withColumn(
                "cell", F.coalesce(F.col("cell") * _FAN_OUT + child_index, "cell")
            )
            .where(distance <= F.col("radius") * _ROUNDING_MARGIN)
        )
        frontier = materialize(next_frontier.select(*frontier.columns), "visits")
    return frontier.where(F.col("cell") != F.col("home"))


def _search_cells(visitors: DataFrame, points: DataFrame, wanted: int) -> DataFrame:
    """For each query in ``visitors``, find the ``wanted`` nearest points in its cell and radius.

    If a cell has too many queries for one task, its queries are salted and its points replicated.
    """

    def search_cell(queries_pdf: pd.DataFrame, peers_pdf: pd.DataFrame) -> pd.DataFrame:
        if queries_pdf.empty or peers_pdf.empty:
            return pd.DataFrame()
        peers_pdf = peers_pdf.sort_values("peer_id")
        peer_ids = peers_pdf["peer_id"].to_numpy()
        peer_coords = np.stack(peers_pdf["peer_at"], axis=1)
        chunks = (
            queries_pdf[i : i + _CHUNK_ROWS]
            for i in range(0, len(queries_pdf), _CHUNK_ROWS)
        )
        return pd.concat(
            _nearest_peers(chunk, peer_ids, peer_coords, wanted) for chunk in chunks
        )

    id_type = points.schema["id"].dataType.simpleString()
    visitors, candidates, group_keys = salt_join_inputs(
        visitors.select("cell", "id", "at", "radius"),
        points.select("cell", "id", "at"),
        ["cell"],
        plan_salting(estimate_group_sizes(visitors, ["cell"])),
    )
    peers = candidates.toDF(*(f"peer_{name}" for name in candidates.columns))
    return (
        visitors.groupBy(group_keys)
        .cogroup(peers.groupBy(*(f"peer_{name}" for name in group_keys)))
        .applyInPandas(search_cell, f"id {id_type}, peer_id {id_type}, distance double")
    )


def _nearest_peers(
    visitors: pd.DataFrame, peers: np.ndarray, places: np.ndarray, wanted: int
) -> pd.DataFrame:
    """Find the ``wanted`` nearest peers within each query's radius by brute force.

    ``peers`` holds the sorted IDs, and ``places`` holds their coordinates with one row per axis.
    """
    coords_by_axis = zip(np.stack(visitors["at"], axis=1), places)
    distances = np.sqrt(
        sum((query[:, None] - peer) ** 2 for query, peer in coords_by_axis)
    )
    within_radius = distances <= visitors["radius"].to_numpy()[:, None]
    # Most queries have no peers within their radius, so skip the sort for those.
    matched_queries = np.flatnonzero(within_radius.any(axis=1))
    nearest_idx = np.argsort(distances[matched_queries], axis=1, kind="stable")[
        :, :wanted
    ]
    query_idx = np.repeat(matched_queries, nearest_idx.shape[1])
    peer_idx = nearest_idx.ravel()
    query_ids = visitors["id"].to_numpy()
    matches = pd.DataFrame(
        {
            "id": query_ids[query_idx],
            "peer_id": peers[peer_idx],
            "distance": distances[query_idx, peer_idx],
        }
    )
    return matches[within_radius[query_idx, peer_idx]]
