"""Tests for computing per-store sales autocorrelation in a single shuffle."""

from datetime import timedelta

import pytest

from tests.support import (
    assert_matches_sql,
    make_df,
    rows_moved,
    settings,
    tuples,
    write_tables,
)
from tests.tiny import jan
from tillbook.analysis.series import compute_autocorrelation
from tillbook.operators.skew import MAX_GROUP_ROWS_SETTING
from tillbook.plans.catalog import get_reference_sql
from tillbook.plans.stores.jobs import store_autocorrelation
from tillbook.schemas import HISTORY_SCHEMA


def _make_series(store_id, n_days):
    return [(store_id, jan(1) + timedelta(n), n * n % 23) for n in range(n_days)]


@pytest.mark.parametrize("repeats", [1, 100], ids=["even", "one hot store"])
def test_each_store_day_is_shuffled_about_once(spark, repeats):
    rows = [row for n in range(1, 50) for row in _make_series(f"store_{n}", 100)]
    rows += _make_series("store_0", 100) * repeats
    history = make_df(spark, [(*row, 1, 1, 0, "0", 0) for row in rows], HISTORY_SCHEMA)
    with settings(spark, {MAX_GROUP_ROWS_SETTING: "1000"}), rows_moved(
        spark
    ) as metrics:
        pair_counts = tuples(compute_autocorrelation(history, [7]).select("n_pairs"))
    assert pair_counts == [(93,)] * 50
    assert metrics["shuffled"] < 1.25 * 50 * 100


@pytest.mark.parametrize(
    "limit", ["100000", "50", "1"], ids=["none large", "one", "all"]
)
def test_counts_duplicate_days_once_and_ignores_rows_with_nulls(spark, tmp_path, limit):
    rows = [row for row in _make_series("a", 400) if row[1].day != 13] + _make_series(
        "a", 20
    )
    rows += [
        ("a", jan(3), 1_000),
        ("a", jan(4), None),
        ("a", jan(13), None),
        ("a", None, 9),
    ]
    rows += (
        _make_series(None, 9)
        + _make_series("", 9)
        + _make_series("A", 1) * 2
        + [("silent", jan(1), None)]
    )
    rows += [
        ("level", jan(day), 5 + sign * day) for day in range(1, 6) for sign in (-1, 1)
    ]
    data_dir = write_tables(
        tmp_path, store_days=[(*row, 1, 1, 0, "0", 0) for row in rows]
    )
    with settings(spark, {MAX_GROUP_ROWS_SETTING: limit}):
        result = store_autocorrelation(spark, data_dir)
    assert_matches_sql(result, data_dir, get_reference_sql(store_autocorrelation))
