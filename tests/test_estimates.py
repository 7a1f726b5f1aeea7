"""Tests that approximate aggregations stay within their error bounds."""

import numpy as np
import pytest

from tests.support import run_sql, tuples
from tillbook.operators.sketches import approx_frequent_values
from tillbook.plans.estimates import jobs


def test_approx_quantiles_are_within_rank_error_bound(spark, any_dir):
    _, periods = run_sql(
        any_dir,
        """
        SELECT coalesce(month, 'all'), list(sales)
        FROM (SELECT *, strftime(date, '%Y-%m') AS month FROM store_days)
        WHERE open = 1 AND date IS NOT NULL AND sales IS NOT NULL
        GROUP BY ROLLUP (month) HAVING count(*) > 0
        """,
    )
    actual = {
        row[:2]: row[2:] for row in tuples(jobs.approx_sales_quantiles(spark, any_dir))
    }
    assert len(actual) == len(periods) * len(jobs.PERCENTS)
    for period, sales in periods:
        values, previous = np.array(sales), min(sales)
        for percent in jobs.PERCENTS:
            n, estimate = actual[period, percent]
            assert n == len(values) and previous <= estimate <= values.max()
            assert (values < estimate).sum() <= (percent / 100 + 0.001) * n + 1
            assert (values <= estimate).sum() >= (percent / 100 - 0.001) * n - 1
            previous = estimate


def test_approx_distinct_counts_are_within_five_percent(spark, any_dir):
    _, exact = run_sql(
        any_dir,
        """
        SELECT period, count(*), count(DISTINCT store_id),
            count(DISTINCT (store_id, date)) FILTER (store_id IS NOT NULL), count(DISTINCT sales)
        FROM (
            SELECT *, unnest([strftime(date, '%Y-%m'), strftime(date, '%Y'), 'all']) AS period
            FROM store_days WHERE date IS NOT NULL
        )
        GROUP BY period
        """,
    )
    actual = tuples(jobs.approx_distinct_profile(spark, any_dir))
    for estimates, counts in zip(sorted(actual), sorted(exact), strict=True):
        assert estimates[:2] == counts[:2]
        assert estimates[2:] == pytest.approx(counts[2:], rel=0.05, abs=2)


def test_approx_frequent_values_includes_heavy_hitters_and_excludes_rare_values(
    spark, any_dir
):
    _, exact = run_sql(
        any_dir,
        """
        SELECT name, value, count(*), sum(count(*)) OVER (PARTITION BY name)
        FROM (SELECT COLUMNS(*)::VARCHAR FROM store_days) UNPIVOT (value FOR name IN (COLUMNS(*)))
        GROUP BY name, value
        """,
    )
    actual = {
        row[:2]: row[2:] for row in tuples(jobs.approx_frequent_values(spark, any_dir))
    }
    for column, value, count, total in exact:
        if (column, value) in actual:
            assert count >= 0.01 * total
            assert actual.pop((column, value)) == (
                total,
                pytest.approx(count, abs=0.005 * total),
            )
        else:
            assert count < 0.02 * total
    assert not actual


def test_approx_frequent_values_rejects_threshold_within_sketch_error(history):
    with pytest.raises(ValueError, match="error of the sketch"):
        approx_frequent_values(history, ["sales"], 0.0001)
