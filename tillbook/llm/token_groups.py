"""Token-group matrix: a set similarity index that bounds a query's overlap with an entire group.

Similar sets are grouped, and each group stores the union of its members' tokens. A query's overlap
with that union is an upper bound on its overlap with any member, so most groups can be pruned. See
Li, Yu and Koudas, "LES3: Learning-based exact set similarity search" (2021). The grouping affects
only performance, never the result.
"""

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.llm.arrays import let
from tillbook.llm.documents import KEY_TYPE
from tillbook.llm.steps import Materializer
from tillbook.operators.joins import lookup_with_key_counts

# Approximate token budget per member slot, so groups of long texts have fewer members.
_TOKENS_PER_MEMBER = 256
# Count overlaps in batches of this many tokens to bound the matrix size for long texts.
_TOKEN_BATCH_SIZE = 1 << 14


def build_groups(
    token_sets: DataFrame, group_size: int, materialize: Materializer
) -> DataFrame:
    """Group rows of ``node``, ``copies`` and ``tokens`` into ``members`` with a token ``union``.

    Sets are grouped by a ``label`` that similar sets tend to share, or by their minimum token if
    it is null. Oversized labels are salted into groups of about ``group_size``.
    """
    labelled = token_sets.withColumn(
        "label", F.coalesce("label", F.array_min("tokens"))
    )
    effective_size = F.greatest(
        F.count("*"), F.sum(F.size("tokens")) / _TOKENS_PER_MEMBER
    )
    label_stats = labelled.groupBy("label").agg(
        F.count("*").alias("rows"), F.ceil(effective_size / group_size).alias("lots")
    )
    oversized_labels = materialize(label_stats.filter(F.col("lots") > 1))
    group_id = F.xxhash64("label", F.pmod(F.xxhash64("node"), F.col("lots")))
    grouped = (
        lookup_with_key_counts(labelled, oversized_labels, ["label"], "left")
        .groupBy(group_id.alias("group"))
        .agg(F.collect_list(F.struct("node", "copies", "tokens")).alias("members"))
    )
    union = F.sort_array(F.array_distinct(F.flatten("members.tokens")))
    return materialize(
        grouped.select(
            "group", F.sort_array("members").alias("members"), union.alias("union")
        )
    )


def select_probe_tokens(
    groups: DataFrame, threshold_pct: int, materialize: Materializer
) -> DataFrame:
    """Select the tokens that each ``node`` in each ``group`` uses to probe for other groups.

    Uses prefix filtering, with tokens ordered by the number of groups containing them. If two sets
    share ``threshold_pct`` percent of their tokens, the rarest shared token is in the first
    ``100 - threshold_pct`` percent of each. Tokens in only one group cannot match another group,
    and tokens from common phrases rarely fall within the prefix.

    Each probe includes its set's ``size`` and ``room``, the maximum size of a matching set if this
    token is the rarest one they share.
    """
    group_tokens = groups.select("group", F.explode("union").alias("token"))
    token_counts = group_tokens.groupBy("token").agg(F.count("*").alias("rows"))
    rarest_first = F.sort_array(F.collect_list(F.struct("rows", "token")))["token"]
    shared_tokens = (
        lookup_with_key_counts(
            group_tokens, materialize(token_counts.filter(F.col("rows") > 1)), ["token"]
        )
        .groupBy("group")
        .agg(rarest_first.alias("shared"))
    )

    def select_prefix(member: Column) -> Column:
        size = F.size(member.tokens).cast("long")
        min_overlap = F.ceil(size * threshold_pct / 100).cast("int")
        return let(
            F.array_intersect("shared", member.tokens),
            lambda tokens: F.struct(
                member.node.alias("node"),
                size.alias("size"),
                F.size(tokens).cast("long").alias("n_shared"),
                F.slice(
                    tokens, 1, F.greatest(F.size(tokens) - min_overlap + 1, F.lit(0))
                ).alias("tokens"),
            ),
        )

    prefixes = groups.join(shared_tokens, "group").select(
        "group", F.inline(F.transform("members", select_prefix))
    )
    probes = prefixes.select("*", F.posexplode("tokens").alias("place", "token"))
    max_overlap = F.col("n_shared") - F.col("place")
    max_match_size = F.floor(
        max_overlap * (100 + threshold_pct) / threshold_pct
    ) - F.col("size")
    return materialize(
        probes.select("group", "node", "token", "size", max_match_size.alias("room"))
    )


def links_within(groups: DataFrame, threshold_pct: int) -> DataFrame:
    """Find similarity links among the members of each group; see ``links_between``."""
    return _compute_tile_links(
        groups.filter(F.size("members") > 1).select("members"), threshold_pct
    )


def links_between(
    groups: DataFrame, pairs: DataFrame, threshold_pct: int, group_size: int
) -> DataFrame:
    """Find similarity links between the members of each ``visitor`` and ``host`` group pair.

    Links are aggregated rather than listed individually. For each pair of groups, every linked
    ``node`` gets one row: ``n_links`` is the sum of its neighbours' ``copies``, and ``other`` is
    the representative node of its connected component within that pair.
    """

    def join_group_columns(
        tiles: DataFrame, join_key: str, *columns: Column | str
    ) -> DataFrame:
        key_sizes = pairs.groupBy(join_key).agg(
            (F.count("*") * group_size).alias("rows")
        )
        group_data = groups.select(F.col("group").alias(join_key), *columns).hint(
            "merge"
        )
        return lookup_with_key_counts(tiles, group_data, [join_key], sizes=key_sizes)

    with_queries = join_group_columns(
        pairs, "visitor", F.col("members").alias("queries")
    )
    tiles = join_group_columns(with_queries, "host", "members", "union")
    return _compute_tile_links(
        tiles.select("queries", "members", "union"), threshold_pct
    )


def _compute_tile_links(tiles: DataFrame, threshold_pct: int) -> DataFrame:
    is_self_join = "queries" not in tiles.columns

    def find_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            link_batches = []
            for row in range(len(batch)):
                members = batch["members"][row].values
                queries = members if is_self_join else batch["queries"][row].values
                union = (
                    _shared_tokens(members)
                    if is_self_join
                    else batch["union"][row].values.to_numpy()
                )
                is_similar = _similarity_mask(queries, members, union, threshold_pct)
                if is_similar.any():
                    link_batches.append(
                        _summarise_links(queries, members, is_similar, is_self_join)
                    )
            if link_batches:
                yield pa.concat_batches(link_batches)

    return tiles.mapInArrow(
        find_links, f"node {KEY_TYPE}, other {KEY_TYPE}, n_links long"
    )


def _shared_tokens(members: pa.StructArray) -> np.ndarray:
    """Return the tokens found in at least two members, which bound any overlap within the group."""
    tokens, counts = np.unique(
        members.field("tokens").flatten().to_numpy(), return_counts=True
    )
    return tokens[counts > 1]


class _SparseTokenMatrix(NamedTuple):
    """A set-by-token matrix over a token union in COO format, with each set's full size."""

    sizes: np.ndarray
    rows: np.ndarray
    columns: np.ndarray

    def matrix(self, start: int, stop: int) -> np.ndarray:
        """Return columns ``[start, stop)`` as a dense binary matrix."""
        in_range = (start <= self.columns) & (self.columns < stop)
        matrix = np.zeros((len(self.sizes), stop - start), np.float32)
        matrix[self.rows[in_range], self.columns[in_range] - start] = 1
        return matrix


def _build_token_matrix(
    token_sets: pa.StructArray, union: np.ndarray
) -> _SparseTokenMatrix:
    token_lists = token_sets.field("tokens")
    sizes = np.diff(token_lists.offsets.to_numpy()).astype(np.int64)
    tokens = token_lists.flatten().to_numpy()
    positions = np.searchsorted(union, tokens)
    in_union = (positions < len(union)) & (np.append(union, 0)[positions] == tokens)
    return _SparseTokenMatrix(
        sizes,
        np.repeat(np.arange(len(token_sets)), sizes)[in_union],
        positions[in_union],
    )


def _similarity_mask(
    queries: pa.StructArray,
    members: pa.StructArray,
    union: np.ndarray,
    threshold_pct: int,
) -> np.ndarray:
    """Flag query-member pairs that meet the Jaccard threshold, pruning by union overlap first."""
    is_similar = np.zeros((len(queries), len(members)), bool)
    union_overlap = _build_token_matrix(queries, union)
    is_candidate = (
        100 * np.bincount(union_overlap.rows, minlength=len(queries))
        >= threshold_pct * union_overlap.sizes
    )
    if not is_candidate.any():
        return is_similar
    query_tokens = union[
        np.flatnonzero(
            np.bincount(union_overlap.columns[is_candidate[union_overlap.rows]])
        )
    ]
    left = _build_token_matrix(queries.filter(is_candidate), query_tokens)
    right = _build_token_matrix(members, query_tokens)
    intersection_sizes = np.zeros((len(left.sizes), len(members)), np.int64)
    for bounds in pairwise(
        [*range(0, len(query_tokens), _TOKEN_BATCH_SIZE), len(query_tokens)]
    ):
        intersection_sizes += (left.matrix(*bounds) @ right.matrix(*bounds).T).astype(
            np.int64
        )
    union_sizes = left.sizes[:, None] + right.sizes - intersection_sizes
    is_similar[is_candidate] = 100 * intersection_sizes >= threshold_pct * union_sizes
    return is_similar


def _summarise_links(
    queries: pa.StructArray,
    members: pa.StructArray,
    adjacency: np.ndarray,
    is_self_join: bool,
) -> pa.RecordBatch:
    """Count each set's links in a tile and label it with its connected component's first query."""
    if is_self_join:
        adjacency = adjacency | np.eye(len(members), dtype=bool)
    query_roots = np.arange(len(queries))
    previous_roots = None
    while not np.array_equal(query_roots, previous_roots):
        previous_roots = query_roots
        member_roots = np.where(
            adjacency, previous_roots[:, None], len(queries) - 1
        ).min(axis=0)
        query_roots = np.where(adjacency, member_roots, previous_roots[:, None]).min(
            axis=1
        )
    query_copies, member_copies = (
        side.field("copies").to_numpy() for side in (queries, members)
    )
    nodes = queries.field("node")
    if is_self_join:
        roots = query_roots
        link_counts = adjacency @ member_copies - query_copies
    else:
        nodes = pa.concat_arrays([nodes, members.field("node")])
        roots = np.append(query_roots, member_roots)
        link_counts = np.append(adjacency @ member_copies, query_copies @ adjacency)
    rows = np.flatnonzero(link_counts)
    return pa.record_batch(
        {
            "node": nodes.take(rows),
            "other": nodes.take(roots[rows]),
            "n_links": link_counts[rows],
        }
    )
