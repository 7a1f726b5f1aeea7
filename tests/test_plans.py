"""Tests for physical plans: scans, shuffles and skew handling."""

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests import tiny
from tests.support import (
    assert_matches_sql,
    get_executed_plan,
    make_df,
    rows_moved,
    sample_dir,
    settings,
    tuples,
    write_tables,
)
from tillbook.operators import skew
from tillbook.operators.joins import lookup
from tillbook.plans.catalog import all_jobs, get_reference_sql
from tillbook.sources.tables import read_history

JOBS = all_jobs()


def _get_job_plan(spark, name):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        return get_executed_plan(JOBS[name](spark, sample_dir("sf0.001")))


@pytest.fixture
def lopsided(spark):
    """Return a skewed DataFrame where a third of the keys are 0 and another third are null."""
    key = F.when(F.col("id") % 3 == 0, 0).when(F.col("id") % 3 == 1, F.col("id"))
    return spark.range(30_000, numPartitions=1).withColumn("key", key)


def test_prepare_history_broadcasts_small_stores_table_without_shuffle(spark):
    plan = _get_job_plan(spark, "prepare_history")
    assert "BroadcastHashJoin" in plan
    assert "ShuffleQueryStage" not in plan


def test_lookup_does_not_broadcast_table_with_underestimated_size(spark, lopsided):
    lookup_df = spark.range(1).select(
        F.explode(F.sequence("id", F.lit(5_000))).alias("key")
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "10k"}):
        assert "Broadcast" in get_executed_plan(lopsided.join(lookup_df, "key"))
        assert "Broadcast" not in get_executed_plan(
            lookup(lopsided, lookup_df, ["key"])
        )


@pytest.mark.usefixtures("large_data_routes")
@pytest.mark.parametrize(
    "columns", [["key", "id"], ["key"]], ids=["distinct rows", "copies"]
)
def test_lookup_splits_hot_key_across_partitions(spark, lopsided, columns):
    with settings(spark, {"spark.sql.shuffle.partitions": "32"}):
        joined_df = lookup(
            lopsided.select(columns), spark.range(100).toDF("key"), ["key"]
        )
        partition_sizes = Counter(tuples(joined_df.select(F.spark_partition_id())))
    assert partition_sizes.total() == 30_000
    assert max(partition_sizes.values()) < 30_000 / 8


@pytest.mark.usefixtures("large_data_routes")
@pytest.mark.parametrize("listed", [100_000, 10], ids=["all listed", "list full"])
def test_lookup_splits_all_hot_keys_across_partitions(spark, monkeypatch, listed):
    monkeypatch.setattr(skew, "_MAX_LISTED", listed)
    df = spark.range(1_500 * 400).select((F.col("id") % 1_500).alias("key"))
    with settings(spark, {"spark.sql.shuffle.partitions": "16"}):
        joined_df = lookup(df, spark.range(1_500).toDF("key"), ["key"], "inner")
        tagged_df = joined_df.withColumn("task", F.spark_partition_id())
        key_stats = tuples(
            tagged_df.groupBy("key").agg(F.count("*"), F.count_distinct("task"))
        )
    assert len(key_stats) == 1_500
    assert all(
        n_rows == 400 and n_partitions > 1 for _, n_rows, n_partitions in key_stats
    )


@pytest.mark.usefixtures("large_data_routes")
def test_lookup_splits_right_side_hot_key_across_partitions(spark):
    df, lookup_df = (make_df(spark, [(7,)] * n, "key int") for n in (40, 500))
    partition_sizes = Counter(
        tuples(lookup(df, lookup_df, ["key"]).select(F.spark_partition_id()))
    )
    assert partition_sizes.total() == 20_000 and len(partition_sizes) > 1


@pytest.mark.parametrize(
    ("name", "passes"),
    [
        ("inspect_history", 4),
        ("explore_history", 4),
        ("audit_inputs", 2),
        ("sales_box_stats", 1),
    ],
)
def test_reports_share_history_scans(spark, tmp_path, name, passes):
    history = tiny.HISTORY * 4_000
    data_dir = write_tables(tmp_path, **{**tiny.TABLES, "store_days": history})
    with rows_moved(spark) as metrics:
        JOBS[name](spark, data_dir).collect()
    assert metrics["read"] // len(history) == passes


@pytest.mark.parametrize(
    ("name", "share"),
    [
        ("sales_histogram", 0.01),
        ("duplicate_keys", 0.05),
        ("duplicate_store_days", 0.25),
        ("forecast_seasonal_naive", 0.3),
    ],
)
def test_job_shuffles_small_fraction_of_history(spark, name, share):
    with rows_moved(spark) as metrics:
        JOBS[name](spark, sample_dir("sf0.01")).collect()
    assert (
        0
        < metrics["shuffled"]
        < share * read_history(spark, sample_dir("sf0.01")).count()
    )


def test_salting_is_deterministic_when_task_retry_reorders_rows(spark):
    rows = [(1, None), (None, 1), (2, 2)] * 40
    is_hot = (F.col("a") + F.col("b")).isNull()

    def count_salted_rows(input_rows):
        single_partition_df = make_df(spark, input_rows, "a int, b int").coalesce(1)
        # A downstream shuffle would let Spark eliminate a sort that nothing appears to depend on.
        return Counter(
            tuples(
                skew.salt_hot_rows(single_partition_df, is_hot, 4, "lot").repartition(
                    "lot"
                )
            )
        )

    first_attempt = count_salted_rows(rows)
    expected_hot_rows = {(*row, salt) for row in rows[:2] for salt in range(4)}
    assert set(first_attempt) == expected_hot_rows | {(2, 2, 0)}
    assert count_salted_rows(rows[::-1]) == first_attempt


@pytest.mark.usefixtures("large_data_routes")
def test_hot_key_condition_matches_only_large_groups_unless_key_limit_exceeded(
    spark, lopsided
):
    hot_df = lopsided.where(skew.hot_key_condition(lopsided, ["key"]))
    assert set(tuples(hot_df.select("key"))) == {(0,), (None,)}
    many_hot_keys_df = spark.range(120_000).select((F.col("id") % 2_000).alias("key"))
    assert many_hot_keys_df.where(
        ~skew.hot_key_condition(many_hot_keys_df, ["key"])
    ).isEmpty()


@pytest.mark.parametrize(
    ("name", "columns"),
    [
        ("promo_effect", "sales promo"),
        ("holiday_effect", "sales state_holiday"),
        ("continuity_report", "store_id date"),
        ("missing_dates", "store_id date"),
        ("daily_sales_trend", "date sales"),
        ("store_autocorrelation", "store_id date sales"),
        ("describe_numeric", "sales customers open promo school_holiday"),
        ("value_shares", "open promo school_holiday"),
        ("covariate_shift", "store_id open promo state_holiday school_holiday"),
        ("correlation_matrix", "store_id sales customers promo school_holiday"),
        ("forecast_smoothing", "store_id date sales open"),
    ],
)
def test_history_is_scanned_once_with_column_pruning(spark, name, columns):
    plan = _get_job_plan(spark, name)
    (scan,) = [
        line
        for line in plan.splitlines()
        if "FileScan" in line and "store_days" in line
    ]
    assert re.findall(r"(\w+):", scan.split("ReadSchema: struct")[1]) == columns.split()
    assert not re.search("Python|Pandas|CartesianProduct|NestedLoop|percentile", plan)


def test_store_filter_is_pushed_down_to_scan(spark):
    assert "EqualTo(store_id,store_379)" in _get_job_plan(spark, "recent_store_history")


@pytest.mark.parametrize(
    "name",
    ["dense_store_calendar", "weekly_decomposition", "store_level_shifts", "gap_runs"],
)
def test_store_windows_share_one_shuffle_after_daily_aggregation(spark, name):
    keys = re.findall(
        r"Exchange hashpartitioning\((.*), \d+\)", _get_job_plan(spark, name)
    )
    assert [len(key.split(", ")) for key in keys] == [1, 2]


def test_window_group_limit_is_applied_before_shuffle(spark):
    assert re.search(
        r"WindowGroupLimit.*30, Partial", _get_job_plan(spark, "missing_open_context")
    )


def test_each_line_is_split_once_and_never_shuffled(spark):
    plan = _get_job_plan(spark, "validate_input_files")
    assert plan.count("split(") == 3
    assert "Exchange" not in plan


@pytest.mark.usefixtures("large_data_routes")
@pytest.mark.parametrize("name", ["sorted_history_export", "store_outlier_rows"])
def test_result_is_recoverable_after_executor_loss(spark, awkward_dir, name):
    result = JOBS[name](spark, awkward_dir)
    result.collect()
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for cached_rdd in spark._jsc.getPersistentRDDs().values():
        cached_rdd.unpersist(True)
    assert_matches_sql(result, awkward_dir, get_reference_sql(JOBS[name]))
