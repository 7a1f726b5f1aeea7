"""Tests that check nearest neighbour search and clustering against brute-force results."""

import numpy as np
import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from tests.support import (
    assert_rows_equal,
    make_df,
    run_sql,
    sample_dir,
    settings,
    tuples,
)
from tillbook.analysis.stores import cluster_by_weekly_pattern
from tillbook.operators import neighbours
from tillbook.operators.clustering import k_means
from tillbook.operators.neighbours import nearest_neighbours
from tillbook.operators.skew import MAX_GROUP_ROWS_SETTING
from tillbook.plans.stores import jobs
from tillbook.sources.tables import read_history


def _expected_weekly_patterns(data_dir):
    _, rows = run_sql(
        data_dir,
        """
        SELECT store_id, list(mean ORDER BY weekday)
        FROM (
            SELECT store_id, isodow(date) AS weekday, avg(sales) AS mean FROM store_days
            WHERE store_id IS NOT NULL AND date IS NOT NULL GROUP BY ALL
        )
        GROUP BY store_id HAVING count(mean) = 7 AND sum(mean) > 0
        """,
    )
    return {store: np.array(means) / sum(means) for store, means in rows}


def _brute_force_knn(points, k):
    for key, point in points.items():
        candidates = (
            (np.linalg.norm(point - vec), peer)
            for peer, vec in points.items()
            if peer != key
        )
        for ordinal, (distance, peer) in enumerate(sorted(candidates)[:k], start=1):
            yield key, ordinal, peer, float(distance)


def test_similar_stores_match_brute_force_knn(spark, any_dir):
    assert_rows_equal(
        jobs.similar_stores(spark, any_dir),
        _brute_force_knn(_expected_weekly_patterns(any_dir), 5),
    )


def _make_points_with_outlier(rng):
    return np.vstack(
        [rng.normal(size=(250, 3)), rng.normal(size=(100, 3)) / 50, [[90, 0, -90]]]
    )


def _make_grid_points_with_duplicates(rng):
    return np.vstack([rng.integers(0, 5, size=(200, 3)), np.ones((100, 3))])


def _make_fewer_than_k_points(rng):
    return rng.normal(size=(3, 3))


@pytest.mark.parametrize(
    "draw",
    [
        _make_points_with_outlier,
        _make_grid_points_with_duplicates,
        _make_fewer_than_k_points,
    ],
)
def test_knn_matches_brute_force_across_many_small_cells(spark, draw):
    points = dict(enumerate(draw(np.random.default_rng(0))))
    df = make_df(
        spark,
        [(key, vec.tolist()) for key, vec in points.items()],
        "n int, v array<double>",
    )
    assert_rows_equal(
        nearest_neighbours(df, "n", "v", 3, k=4, cell_points=20),
        _brute_force_knn(points, 4),
    )


def test_knn_splits_skewed_cell_across_partitions(spark, monkeypatch):
    points = dict(enumerate(_make_points_with_outlier(np.random.default_rng(0))))
    df = make_df(
        spark,
        [(key, vec.tolist()) for key, vec in points.items()],
        "n int, v array<double>",
    )
    original_search = neighbours._nearest_peers
    query_counts = [spark.sparkContext.accumulator(0) for _ in range(16)]

    def search_spy(query_points, *args):
        query_counts[TaskContext.get().partitionId()].add(len(query_points))
        return original_search(query_points, *args)

    monkeypatch.setattr(neighbours, "_nearest_peers", search_spy)
    no_coalesce_conf = {
        MAX_GROUP_ROWS_SETTING: "50",
        "spark.sql.shuffle.partitions": "16",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, no_coalesce_conf):
        assert_rows_equal(
            nearest_neighbours(df, "n", "v", 3, k=4), _brute_force_knn(points, 4)
        )
    assert sum(acc.value > 0 for acc in query_counts) > 1


def _squared_distances(points, labels):
    centroids = {label: points[labels == label].mean(axis=0) for label in set(labels)}
    assigned_sq = np.array(
        [
            ((point - centroids[label]) ** 2).sum()
            for point, label in zip(points, labels)
        ]
    )
    nearest_sq = np.array(
        [min(((p - c) ** 2).sum() for c in centroids.values()) for p in points]
    )
    return assigned_sq, nearest_sq


def test_clusters_converge_and_beat_saturday_share_baseline(spark, any_dir):
    patterns = _expected_weekly_patterns(any_dir)
    actual = {
        row.store_id: row
        for row in jobs.store_weekday_clusters(spark, any_dir).collect()
    }
    assert actual.keys() == patterns.keys()

    stores = sorted(patterns, key=lambda store: (patterns[store][5], store))
    points = np.array([patterns[store] for store in stores])
    clusters = np.array([actual[store].cluster for store in stores])
    assigned_sq, nearest_sq = _squared_distances(points, clusters)
    baseline_sq, _ = _squared_distances(
        points, np.arange(len(stores)) * 4 // max(len(stores), 1)
    )
    assert set(clusters) == set(range(4 if stores else 0))
    assert [actual[store].distance for store in stores] == pytest.approx(
        np.sqrt(assigned_sq), abs=1e-12
    )
    assert all(
        actual[store].saturday_share == pytest.approx(patterns[store][5])
        for store in stores
    )
    assert (assigned_sq > nearest_sq + 1e-15).sum() <= 0.01 * len(stores)
    assert assigned_sq.sum() <= baseline_sq.sum()


def test_clusters_do_not_depend_on_partitioning(spark):
    history = read_history(spark, sample_dir("sf0.001"))
    assert_rows_equal(
        cluster_by_weekly_pattern(history.repartition(7)),
        tuples(cluster_by_weekly_pattern(history)),
    )


def test_k_means_reinitializes_empty_clusters(spark):
    df = make_df(
        spark, [([x],) for x in (0.0, 0.1, 5.0, 5.1, 9.0, 9.1)], "v array<double>"
    )
    sizes = k_means(df, "v", 1, start=F.lit(0), k=3).groupBy("cluster").count()
    assert_rows_equal(sizes, [(0, 2), (1, 2), (2, 2)])


def test_k_means_converges_on_identical_points(spark):
    df = make_df(spark, [(n, [0.1, 0.7]) for n in range(9)], "n int, v array<double>")
    distances = k_means(df, "v", 2, start=F.col("n") % 4, k=4).select("distance")
    assert_rows_equal(distances, [(0.0,)] * 9)


def test_k_means_raises_when_not_converged(spark):
    df = make_df(
        spark, [([x],) for x in (0.0, 0.1, 5.0, 5.1, 9.0, 9.1)], "v array<double>"
    )
    with pytest.raises(RuntimeError, match="not settled"):
        k_means(df, "v", 1, start=F.lit(0), k=3, max_steps=1)
