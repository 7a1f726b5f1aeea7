"""Distributed connected components for graphs of any size."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.llm.steps import Materializer
from tillbook.operators.joins import lookup_with_key_counts


def connected_components(
    edges: DataFrame, store: Materializer, edges_per_block: int = 1 << 18
) -> DataFrame:
    """Label each ``node`` with its ``component``, the smallest node reachable from it.

    ``edges`` is a materialized table of ``node`` and ``other``, which are integers or structs of
    integers. Isolated nodes are omitted. Each block of about ``edges_per_block`` edges is first
    contracted to star graphs with the same connectivity. The whole graph is then flattened with the
    alternating large-star and small-star steps of Kiveris et al., "Connected components in
    MapReduce and beyond" (2014), so long chains converge in few iterations. Adjacency lists are
    never collected, and the edges of high-degree nodes are spread across tasks.
    """
    node = F.col("node")
    neighbor = F.col("other")
    min_neighbor = F.col("lowest")

    def aggregate_neighbors(df: DataFrame) -> DataFrame:
        aggregates = F.min(neighbor).alias("lowest"), F.count("*").alias("rows")
        return store(df.groupBy("node").agg(*aggregates))

    def materialize_distinct_edges(df: DataFrame) -> DataFrame:
        return store(df.toDF("node", "other").distinct())

    block_id = F.pmod(
        F.xxhash64(node, neighbor), F.lit(1 + edges.count() // edges_per_block)
    )
    blocks = (
        edges.filter(node != neighbor)
        .select(node, neighbor, block_id.alias("block"))
        .groupBy("block")
    )
    directed_edges = materialize_distinct_edges(
        blocks.applyInArrow(_contract_to_stars, edges.select(node, neighbor).schema)
    )
    while True:
        reversed_edges = directed_edges.select(
            neighbor.alias("node"), node.alias("other")
        )
        neighbor_stats = aggregate_neighbors(directed_edges.unionByName(reversed_edges))
        if neighbor_stats.filter((min_neighbor < node) & (F.col("rows") > 1)).isEmpty():
            return neighbor_stats.select(
                "node", F.least(node, min_neighbor).alias("component")
            )
        # Link larger neighbors (large-star), then smaller ones (small-star), to the local minimum.
        directed_edges = materialize_distinct_edges(
            lookup_with_key_counts(reversed_edges, neighbor_stats, ["node"]).select(
                neighbor, F.least(node, min_neighbor)
            )
        )
        edges_with_min = lookup_with_key_counts(
            directed_edges, aggregate_neighbors(directed_edges), ["node"]
        )
        directed_edges = materialize_distinct_edges(
            edges_with_min.select(
                F.when(neighbor == min_neighbor, node).otherwise(neighbor), min_neighbor
            )
        )


def _contract_to_stars(edges: pa.Table) -> pa.Table:
    """Link each node to the smallest node of its component within this block of edges."""
    endpoints = pa.table(
        {"end": pa.chunked_array(edges["node"].chunks + edges["other"].chunks)}
    )
    node_keys = np.column_stack(
        [field.to_numpy() for field in endpoints.flatten().columns]
    )
    _, first_indices, ranks = np.unique(
        node_keys, axis=0, return_index=True, return_inverse=True
    )
    roots = np.arange(len(first_indices))
    unmerged_edges = ranks.reshape(2, -1)
    while unmerged_edges.size:
        np.minimum.at(roots, unmerged_edges.max(axis=0), unmerged_edges.min(axis=0))
        while not np.array_equal(roots[roots], roots):
            roots = roots[roots]
        unmerged_edges = roots[unmerged_edges]
        unmerged_edges = unmerged_edges[:, unmerged_edges[0] != unmerged_edges[1]]
    leaves = np.flatnonzero(roots != np.arange(len(roots)))
    nodes = endpoints["end"].take(first_indices)
    return pa.table({"node": nodes.take(leaves), "other": nodes.take(roots[leaves])})
