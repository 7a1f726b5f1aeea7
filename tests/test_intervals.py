"""Tests for partition sizes when computing empirical intervals over a large history."""

from collections import Counter
from datetime import timedelta

from pyspark.sql import functions as F

from tests.support import assert_rows_equal, make_df, settings, tuples
from tests.tiny import jan
from tillbook.forecasting import intervals
from tillbook.operators.quantiles import summarise
from tillbook.operators.skew import MAX_GROUP_ROWS_SETTING
from tillbook.schemas import HISTORY_SCHEMA, HORIZON_SCHEMA


def test_empirical_intervals_use_bounded_partition_sizes(spark, monkeypatch):
    partition_sizes = Counter()

    def summarise_spy(df, *args, **kwargs):
        partition_sizes.update(tuples(df.select(F.spark_partition_id())))
        return summarise(df, *args, **kwargs)

    monkeypatch.setattr(intervals, "summarise", summarise_spy)
    stores = [f"store_{n}" for n in range(40)]
    history_rows = [
        (s, jan(1) - timedelta(n), 9, 1, 1, 0, "0", 0)
        for s in stores
        for n in range(1, 141)
    ]
    horizon_rows = [
        (s, jan(n), None, 1, 0, "0", 0) for s in stores for n in range(1, 29)
    ]
    history = make_df(spark, history_rows, HISTORY_SCHEMA)
    horizon = make_df(spark, horizon_rows, HORIZON_SCHEMA)
    with settings(spark, {MAX_GROUP_ROWS_SETTING: "100"}):
        result = intervals.compute_empirical_intervals(history, horizon)
    assert_rows_equal(result, [(*row[:2], 20, 9.0, 9.0, 9.0) for row in horizon_rows])
    assert partition_sizes.total() == 20 * len(horizon_rows)
    assert max(partition_sizes.values()) <= 2_500
