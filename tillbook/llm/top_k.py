"""Exact top-k maximum inner product search for any number of queries."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.missing import named
from tillbook.llm.batches import lengths_to_offsets, ranges

# Maximum number of scores per matrix multiplication, which bounds memory use per tile.
_SCORE_BATCH_SIZE = 1 << 21
_LONG_RANGE = (-(2**63), 2**63 - 1)


def quantize(vector: Column, scale: int) -> Column:
    """Map each component x to floor(scale * x); return null if any is null or non-finite."""
    doubles = vector.cast("array<double>")
    all_finite = F.forall(doubles, lambda x: F.abs(x) < math.inf)
    return F.when(all_finite, F.transform(doubles, lambda x: F.floor(scale * x)))


def top_k(
    queries: DataFrame,
    corpus: DataFrame,
    k: int,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    block_rows: int = 8_192,
    shard_rows: int = 8_192,
    fan_in: int = 32,
) -> DataFrame:
    """Return each query's top ``k`` corpus rows by inner product, excluding its own id.

    Queries are hash-partitioned into blocks of about ``block_rows``, and the corpus into shards of
    about ``shard_rows``. Each block-shard pair forms a tile that keeps ``k`` rows per query. These
    partial results are merged ``fan_in`` at a time. Nothing is broadcast, and the load per task
    does not grow with either input.

    The result has ``query_id``, one-based ``rank``, ``vec_id`` and ``score``. Ties go to the
    smaller id. Integer vectors give exact long scores, clamped to that type's range; others give
    doubles.

    Rows with a null id, a null vector, or a null or non-finite component are skipped. Shorter
    vectors are zero-padded. Duplicate corpus rows are ranked separately. Queries are deduplicated,
    and different vectors with the same query id share one ranking. Other columns are ignored, and
    an empty input gives no rows.
    """
    if k < 1 or fan_in < 2:
        raise ValueError("k must be at least 1, and fan_in at least 2")
    valid_dfs = [
        _filter_valid_vectors(df, id_column, vector_column) for df in (queries, corpus)
    ]
    is_integral = all(dict(df.dtypes)["vector"] == "array<bigint>" for df in valid_dfs)
    n_blocks = max(1, math.ceil(valid_dfs[0].count() / block_rows))
    n_shards = max(1, math.ceil(valid_dfs[1].count() / shard_rows))
    # Cap duplicates at k copies: any more could not be ranked and would skew one shard.
    copy_number = F.explode(F.sequence(F.lit(1), F.least("count", F.lit(k))))
    candidates = (
        valid_dfs[1].groupBy("id", "vector").count().select("id", "vector", copy_number)
    )

    def search(block: pa.Table, shard: pa.Table) -> pa.Table:
        return _search_tile(block, shard, k, is_integral)

    cost_type = "long" if is_integral else "double"
    top_matches = (
        _replicate_to_tiles(
            valid_dfs[0].distinct(), "block", n_blocks, "shard", n_shards
        )
        .groupBy("block", "shard")
        .cogroup(
            _replicate_to_tiles(
                candidates, "shard", n_shards, "block", n_blocks
            ).groupBy("block", "shard")
        )
        .applyInArrow(
            search, f"id long, shard int, best array<struct<cost:{cost_type},id:long>>"
        )
    )
    while True:
        merged = F.slice(F.sort_array(F.flatten(F.collect_list("best"))), 1, k)
        parent_shard = F.floor(F.col("shard") / fan_in).alias("shard")
        top_matches = top_matches.groupBy("id", parent_shard).agg(merged.alias("best"))
        n_shards = math.ceil(n_shards / fan_in)
        if n_shards == 1:
            break
    cost = F.col("match.cost")
    return top_matches.select(
        "id", F.posexplode("best").alias("place", "match")
    ).select(
        F.col("id").alias("query_id"),
        (F.col("place") + 1).alias("rank"),
        F.col("match.id").alias("vec_id"),
        (F.bitwise_not(cost) if is_integral else -cost).alias("score"),
    )


def _filter_valid_vectors(
    df: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    is_integral = (
        df.schema[vector_column].dataType.elementType.simpleString().endswith("int")
    )
    vector = named(vector_column).cast(
        "array<long>" if is_integral else "array<double>"
    )
    typed_df = df.select(
        named(id_column).cast("long").alias("id"), vector.alias("vector")
    )
    all_finite = F.forall("vector", lambda x: F.abs(x.cast("double")) < math.inf)
    return typed_df.filter(F.col("id").isNotNull() & all_finite)


def _replicate_to_tiles(
    df: DataFrame,
    partition_column: str,
    n_partitions: int,
    replica_column: str,
    n_replicas: int,
) -> DataFrame:
    """Hash-partition the rows and replicate them once per partition of the other input."""
    return df.select(
        "id",
        "vector",
        F.pmod(F.hash("id", "vector"), F.lit(n_partitions)).alias(partition_column),
        F.explode(F.sequence(F.lit(0), F.lit(n_replicas - 1))).alias(replica_column),
    )


def _search_tile(
    block: pa.Table, shard: pa.Table, k: int, is_integral: bool
) -> pa.Table:
    """Return each query's top ``k`` matches in the shard; a lower ``cost`` means a higher score."""
    match_type = pa.struct(
        {"cost": pa.int64() if is_integral else pa.float64(), "id": pa.int64()}
    )
    if not block.num_rows or not shard.num_rows:
        columns = {"id": pa.int64(), "shard": pa.int32(), "best": pa.list_(match_type)}
        return pa.schema(columns).empty_table()
    shard = shard.sort_by("id")
    query_ids = block["id"].to_numpy()
    corpus_ids = shard["id"].to_numpy()
    query_matrix, corpus_matrix = _to_aligned_matrices(
        block["vector"], shard["vector"], is_integral
    )
    batch_size = max(1, _SCORE_BATCH_SIZE // len(corpus_ids))
    match_lists = []
    for start in range(0, len(query_matrix), batch_size):
        scores = query_matrix[start : start + batch_size] @ corpus_matrix.T
        if is_integral:
            scores = np.clip(scores, *_LONG_RANGE).astype(np.int64)
        costs = ~scores if is_integral else -np.nan_to_num(scores)
        top_k_mask = _lowest_k_mask(
            costs, query_ids[start : start + batch_size, None] != corpus_ids, k
        )
        matches = pa.StructArray.from_arrays(
            [costs[top_k_mask], corpus_ids[top_k_mask.nonzero()[1]]], fields=match_type
        )
        offsets = np.cumsum([0, *top_k_mask.sum(axis=1)], dtype=np.int32)
        match_lists.append(pa.ListArray.from_arrays(offsets, matches))
    return block.select(["id", "shard"]).append_column(
        "best", pa.chunked_array(match_lists)
    )


def _to_aligned_matrices(
    left: pa.ChunkedArray, right: pa.ChunkedArray, is_integral: bool
) -> list[np.ndarray]:
    """Build equal-width matrices of doubles, or of Python ints if doubles could lose precision."""
    arrays = [array.combine_chunks() for array in (left, right)]
    lengths = [array.value_lengths().to_numpy() for array in arrays]
    # Dimensions absent from every vector on one side contribute nothing to any inner product.
    width = int(min(length.max() for length in lengths))
    matrices = []
    for array, length in zip(arrays, lengths):
        clipped_lengths = np.minimum(length, width)
        values = array.flatten().to_numpy()[
            ranges(lengths_to_offsets(length)[:-1], clipped_lengths)
        ]
        matrix = np.zeros((len(array), width), values.dtype)
        matrix[np.arange(width) < clipped_lengths[:, None]] = values
        matrices.append(matrix)
    doubles = [matrix.astype(np.float64) for matrix in matrices]
    if (
        is_integral
        and width * math.prod(np.abs(array).max(initial=0) for array in doubles)
        >= 2**53
    ):
        return [matrix.astype(object) for matrix in matrices]
    return doubles


def _lowest_k_mask(costs: np.ndarray, allowed: np.ndarray, k: int) -> np.ndarray:
    """Flag each row's ``k`` lowest allowed costs without sorting; ties go to the lowest index."""
    kth = min(k, costs.shape[1]) - 1
    cutoff = np.partition(np.where(allowed, costs, costs.max()), kth, axis=1)[:, [kth]]
    below_cutoff = allowed & (costs < cutoff)
    at_cutoff = allowed & (costs == cutoff)
    n_remaining = k - below_cutoff.sum(axis=1, keepdims=True)
    return below_cutoff | (
        at_cutoff & (at_cutoff.cumsum(axis=1, dtype=np.int32) <= n_remaining)
    )
