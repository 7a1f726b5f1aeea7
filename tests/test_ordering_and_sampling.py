"""Tests for sorting, row numbering and sampling."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_rows_equal,
    make_df,
    rows_moved,
    run_sql,
    sample_dir,
    tuples,
)
from tests.tiny import jan
from tillbook.operators import ordering
from tillbook.operators.sampling import sample_n
from tillbook.plans.chain.jobs import scatter_sample


def test_text_sorts_by_code_point_with_nulls_last(spark):
    names = ["Z", "store_10", "store_2", "\uff5e", "\U0001f6d2", None]
    df = make_df(spark, zip(reversed(names)), "name string")
    assert tuples(ordering.sort_rows(df, ["name"])) == list(zip(names))
    assert tuples(ordering.preview(df, ["name"], 2)) == [(1, "Z"), (2, "store_10")]


def test_recent_history_returns_last_n_rows_oldest_first(history):
    recent_df = ordering.recent_history(
        history, "store_id", "store_2", "date", ["sales"], 3
    )
    assert tuples(recent_df) == [(1, jan(2), 60), (2, jan(2), 60), (3, jan(5), 30)]


def test_ties_share_a_rank(spark):
    ranked_df = ordering.rank_descending(
        make_df(spark, zip([5, 9, 5, None, 1]), "x int"), "x"
    )
    assert_rows_equal(ranked_df, [(9, 1), (5, 2), (5, 2), (1, 4), (None, 5)])


@pytest.mark.usefixtures("large_data_routes")
def test_duplicate_rows_are_numbered_across_partitions(spark):
    duplicates_df = spark.range(4_000, numPartitions=1).select(F.lit("same").alias("x"))
    numbered_df = ordering.number_rows(duplicates_df, ["x"]).withColumn(
        "task", F.spark_partition_id()
    )
    _, ordinals, partition_ids = zip(*tuples(numbered_df))
    assert list(ordinals) == list(range(1, 4_001))
    assert max(Counter(partition_ids).values()) <= 1_500


def test_sample_has_expected_size_and_matches_source_distribution(spark):
    data_dir = sample_dir("sf0.01")
    sample = tuples(scatter_sample(spark, data_dir))
    _, population = run_sql(data_dir, "FROM store_days")
    assert len(sample) == 10_000
    assert Counter(sample) <= Counter(population)

    def get_categories(row):
        store, day, _, _, open_flag, promo, *_ = row
        return enumerate((store, day and day.weekday(), open_flag, promo))

    sample_counts, population_counts = (
        Counter(c for row in rows for c in get_categories(row))
        for rows in (sample, population)
    )
    for category, count in population_counts.items():
        assert sample_counts[category] / len(sample) == pytest.approx(
            count / len(population), abs=0.025
        )


def test_duplicates_are_sampled_independently_regardless_of_row_order(spark):
    rows = (
        [(0, None)] * 10_000
        + [(None, 0)] * 5_000
        + [(n % 5_000, n % 2) for n in range(15_000)]
    )
    df = make_df(spark, rows, "a int, b int")
    sample = Counter(tuples(sample_n(df, 3_000)))
    assert sample.total() == 3_000 and sample <= Counter(rows)
    assert sample[0, None] == pytest.approx(1_000, abs=100)
    assert sample[None, 0] == pytest.approx(500, abs=80)
    assert Counter(tuples(sample_n(df.repartition(5), 3_000))) == sample
    assert Counter(tuples(sample_n(df, 3_000, seed=7))) != sample


def test_sample_returns_all_rows_when_size_exceeds_row_count(history):
    assert_rows_equal(sample_n(history), tuples(history))
    assert sample_n(history.limit(0)).count() == 0


def test_sample_shuffles_small_fraction_of_large_table(spark):
    value = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id"))
    df = spark.range(1_000_000, numPartitions=4).select(value.alias("x"))
    with rows_moved(spark) as metrics:
        sample = Counter(tuples(sample_n(df, 900)))
    assert sample.total() == 900 and sample[0,] == pytest.approx(300, abs=60)
    assert metrics["shuffled"] < 10_000
