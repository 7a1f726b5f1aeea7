"""Tests for histograms, box plots and correlations."""

import random

import pandas as pd
import pytest

from tests.support import assert_rows_equal, make_df, tuples
from tillbook.operators import correlation, distribution
from tillbook.operators.joins import enrich


def _nonempty_bin_counts(df, column, bins=50):
    rows = distribution.histogram(df, column, bins).collect()
    assert sorted(row.bin for row in rows) == list(range(bins))
    return {row.bin: row["count"] for row in rows if row["count"]}


def test_histogram_keeps_empty_bins_and_includes_max_in_last_bin(history):
    assert _nonempty_bin_counts(history, "sales") == {
        0: 2,
        1: 1,
        2: 3,
        3: 2,
        4: 2,
        5: 2,
        6: 1,
        49: 1,
    }


def test_histogram_assigns_integers_on_bin_edge_to_upper_bin(spark):
    edges = make_df(spark, zip(range(0, 2451, 49)), "x int")
    assert _nonempty_bin_counts(edges, "x") == {**dict.fromkeys(range(49), 1), 49: 2}
    extremes = make_df(spark, zip([-(2**63), -1, 0, 2**63 - 1]), "x bigint")
    assert _nonempty_bin_counts(extremes, "x") == {0: 1, 24: 1, 25: 1, 49: 1}


def test_histogram_handles_fractional_and_constant_columns(spark):
    fractions = make_df(spark, zip([0.0, 0.25, 0.3, 1.0, float("nan")]), "x double")
    assert _nonempty_bin_counts(fractions, "x", 4) == {0: 1, 1: 2, 3: 1}
    constant_histogram = distribution.histogram(
        make_df(spark, [(7,), (7,)], "x int"), "x", 2
    )
    assert_rows_equal(constant_histogram, [(0, 6.5, 7.0, 0), (1, 7.0, 7.5, 2)])


def test_box_plot(history):
    assert tuples(distribution.box_stats(history, "sales")) == [
        (41.25, 60.0, 97.5, 0.0, 120.0, 1)
    ]
    outliers = distribution.box_outliers(history, "sales")
    assert tuples(outliers.select("sales", "side")) == [(1000, "high")]


def test_whisker_is_clamped_to_quartile(spark):
    stats = distribution.box_stats(
        make_df(spark, zip([0, 0, 0, 100]), "x int"), "x"
    ).first()
    assert (stats.q3, stats.whisker_high, stats.n_outliers) == (25.0, 25.0, 1)


def test_correlation_uses_pairwise_complete_rows_and_is_null_for_constant_column(spark):
    rng = random.Random(0)
    rows = [
        (rng.choice([None, n, n]), rng.choice([float("nan"), n * rng.random()]), 0.1)
        for n in range(200)
    ]
    df = make_df(spark, rows, "a int, b double, level double").repartition(7)
    expected = (
        pd.DataFrame(rows, columns=df.columns).drop(columns="level").corr().stack()
    )
    assert_rows_equal(
        correlation.correlation_matrix(df, df.columns),
        [(x, y, expected.get((x, y))) for x in df.columns for y in df.columns],
    )


@pytest.mark.parametrize("offset", [0, 10**9])
def test_joined_correlation_matrix_matches_explicit_join(spark, offset):
    rng = random.Random(1)

    def make_rows(n, keys):
        values = [None, *range(offset, offset + 900, 70)]
        return [
            (rng.choice(keys), rng.choice(values), rng.choice(values)) for _ in range(n)
        ]

    fact = make_df(
        spark, make_rows(300, [None, 1, 1, 1, 2, 3, 4]), "key int, a bigint, b bigint"
    )
    dim = make_df(
        spark, make_rows(25, [None, 1, 1, 2, 3, 9]), "key int, c bigint, d bigint"
    )
    columns = ["a", "b", "c", "d"]
    expected = tuples(correlation.correlation_matrix(enrich(fact, dim, "key"), columns))
    assert_rows_equal(
        correlation.joined_correlation_matrix(fact, dim, "key", columns), expected, 1e-8
    )


def test_correlation_ranking_puts_target_first_on_ties(spark):
    df = make_df(
        spark, [(n, -n, 5, n) for n in range(4)], "a int, b int, c int, target int"
    )
    matrix = correlation.correlation_matrix(df, df.columns)
    assert tuples(correlation.correlation_ranking(matrix, "target")) == [
        ("target", 1.0, 1),
        ("a", 1.0, 2),
        ("b", -1.0, 3),
        ("c", None, 4),
    ]
