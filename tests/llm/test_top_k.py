import math
import random

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import read_sample_rows
from tests.support import assert_rows_equal, make_df, sample_dir, tuples
from tillbook.llm import jobs
from tillbook.llm.top_k import quantize, top_k


def brute_force(queries, corpus, k):
    def filter_valid(rows):
        return [(i, tuple(v)) for i, v in rows if None not in (i, v) and None not in v]

    def score(left, right):
        return max(-(2**63), min(2**63 - 1, sum(a * b for a, b in zip(left, right))))

    for query_id, query in set(filter_valid(queries)):
        ranked = sorted(
            (-score(query, v), i) for i, v in filter_valid(corpus) if i != query_id
        )
        yield from (
            (query_id, rank, i, -neg_score)
            for rank, (neg_score, i) in enumerate(ranked[:k], 1)
        )


def _make_vectors_df(spark, rows, element_type="long"):
    df = make_df(spark, rows, f"vec_id long, embedding array<{element_type}>")
    return df.withColumns(dict.fromkeys(["id", "vector", "shard", "score"], F.lit("x")))


@pytest.mark.parametrize("kind", ["long", "double"])
def test_tiled_top_k_matches_brute_force_on_ties_and_edge_cases(spark, kind):
    rng = random.Random(0)
    rows = [(i, rng.choices([-1, 0, 1], k=3)) for i in range(-5, 90)]
    rows += [
        (None, [9, 9, 9]),
        (91, None),
        (92, [1, None, 1]),
        (93, []),
        (94, [1]),
        (95, [0, 1, 1, 7]),
    ]
    rows += [(96, [2, 0, -1])] * 30
    queries = rows[::4] + rows[-36:]
    tiling = {"block_rows": 20, "shard_rows": 15, "fan_in": 3}
    actual = top_k(
        _make_vectors_df(spark, queries, kind),
        _make_vectors_df(spark, rows, kind),
        5,
        **tiling,
    )
    assert_rows_equal(actual, brute_force(queries, rows, 5))


def test_scores_large_integers_exactly_and_returns_all_candidates_when_fewer_than_k(
    spark,
):
    rows = [
        (1, [2**30, 1]),
        (2, [2**30, 2]),
        (3, [2**30, 3]),
        (4, [2**62, 0]),
        (5, [-(2**63), 0]),
    ]
    df = _make_vectors_df(spark, rows)
    assert_rows_equal(top_k(df, df, 9), brute_force(rows, rows, 9))


def test_returns_no_rows_without_queries_or_candidates(spark):
    single_df = _make_vectors_df(spark, [(1, [1])])
    empty_df = _make_vectors_df(spark, [])
    assert all(
        top_k(*dfs, 5).isEmpty()
        for dfs in [
            (single_df, empty_df),
            (empty_df, single_df),
            (single_df, single_df),
        ]
    )


def test_quantize_floors_values_and_returns_null_for_non_finite_vectors(spark):
    vectors = [[0.5, -0.001], [math.nan], [-math.inf], [1.0, None], None, []]
    df = _make_vectors_df(spark, enumerate(vectors), "float")
    expected = [[128, -1], None, None, None, None, []]
    assert tuples(df.select(quantize(F.col("embedding"), 256))) == list(zip(expected))


def test_job_matches_brute_force(spark):
    rows = [
        (i, [math.floor(256 * x) for x in v])
        for i, v in read_sample_rows("embeddings", "vec_id", "embedding")
    ]
    expected = brute_force([row for row in rows if row[0] % 50 == 0], rows, 5)
    assert_rows_equal(jobs.nearest_embeddings(spark, sample_dir("sf0.001")), expected)
