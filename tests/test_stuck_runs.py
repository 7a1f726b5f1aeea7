"""Test detection of constant sales runs, including for a store with a skewed row count."""

import random
from collections import Counter
from datetime import timedelta
from itertools import groupby

from pyspark.sql import functions as F

from tests.support import assert_rows_equal, make_df, settings, tuples
from tests.tiny import jan
from tillbook.analysis.suspects import find_constant_sales_runs
from tillbook.operators.skew import MAX_GROUP_ROWS_SETTING
from tillbook.schemas import HISTORY_SCHEMA


def test_finds_runs_of_any_length_with_bounded_partition_size(spark):
    rng, rows, expected = random.Random(0), [], []
    for store in range(300):
        daily_sales = [
            (jan(1) + timedelta(2 * n), rng.choice([10, 20])) for n in range(50)
        ]
        offsets = range(-5, 6) if store == 0 else [0]
        rows += [
            (str(store), d, s + offset, 1, 1, 0, "0", 0)
            for d, s in daily_sales
            for offset in offsets
        ]
        for sales, run in groupby(daily_sales, lambda row: row[1]):
            dates = [date for date, _ in run]
            expected.append((str(store), dates[0], dates[-1], len(dates), float(sales)))
    with settings(spark, {MAX_GROUP_ROWS_SETTING: "100"}):
        runs = find_constant_sales_runs(
            make_df(spark, rows, HISTORY_SCHEMA), min_days=1
        )
    actual = tuples(runs.withColumn("task", F.spark_partition_id()))
    assert_rows_equal([row[:-1] for row in actual], expected)
    days_per_partition = Counter()
    for *_, n_days, _, partition_id in actual:
        days_per_partition[partition_id] += n_days
    assert max(days_per_partition.values()) <= 2_000
